"""DuckDB reference SQL for the saved model queries."""

from reelwise.plans.catalog_sql import TITLE_WITHOUT_YEARS, YEAR
from reelwise.plans.interactions_sql import CHRONOLOGICAL_SPLIT

PREDICTION = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"


def top_predictions_sql(count: int, join_condition: str = "true") -> str:
    """Build brute-force SQL for each user's top movies among the ``u``/``m`` pairs matching ``join_condition``."""
    return f"""
SELECT user_id, movie_id,
       row_number() OVER (PARTITION BY user_id ORDER BY predicted DESC, movie_id)::INTEGER AS rank, predicted
FROM (SELECT user_id, movie_id, {PREDICTION} AS predicted FROM user_factors u JOIN movie_factors m ON {join_condition})
QUALIFY rank <= {count}
"""


TOP_TEN = top_predictions_sql(10)

RECOMMEND_ALL_USERS = f"""
SELECT user_id, list(movie_id ORDER BY rank) AS movie_ids, list(predicted ORDER BY rank) AS predictions
FROM ({TOP_TEN}) GROUP BY user_id
"""

MODEL_CANDIDATES = (
    f"SELECT * FROM ({top_predictions_sql(100)}) SEMI JOIN ratings USING (user_id)"
)

BINNED_RECOMMENDATIONS = f"""
SELECT user_id, movie_id, predicted,
       CASE WHEN predicted NOT BETWEEN 2 AND 8.2 THEN NULL WHEN predicted > 7 THEN '7+' WHEN predicted > 6 THEN '6-7'
            WHEN predicted > 5 THEN '5-6' WHEN predicted > 4 THEN '4-5' ELSE '2-4' END AS rating_bin,
       {TITLE_WITHOUT_YEARS} AS title, {YEAR} AS year, genres
FROM ({TOP_TEN}) LEFT JOIN movies USING (movie_id)
"""

ON_DEMAND_RECOMMEND = f"""
SELECT request_id, rank, user_id, best.movie_id, predicted, title,
       if(genres <> '', replace(genres, '|', ', '), 'Unknown') AS genre_label,
       CASE WHEN predicted >= 4.5 THEN 'high' WHEN predicted >= 3.5 THEN 'medium' ELSE 'low' END AS tier
FROM ({TOP_TEN}) best LEFT JOIN movies USING (movie_id) JOIN dashboard_requests USING (user_id)
"""

_SCORED_SPLIT = f"""
SELECT user_id, seq, movie_id, rating, {PREDICTION} AS predicted, is_train
FROM ({CHRONOLOGICAL_SPLIT}) LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
WHERE rating IS NOT NULL
"""

SAVED_MODEL_PREDICTIONS = f"""
SELECT * EXCLUDE (is_train) FROM ({_SCORED_SPLIT}) WHERE NOT is_train AND predicted IS NOT NULL
"""

SAVED_MODEL_RMSE = f"""
WITH scored AS (SELECT *, avg(rating) FILTER (is_train) OVER () AS mean_rating FROM ({_SCORED_SPLIT}))
SELECT split_name, count(rating) AS rated_rows, count(predicted) AS scored_rows,
       sqrt(avg(pow(rating - predicted, 2))) AS rmse,
       sqrt(avg(pow(rating - mean_rating, 2)) FILTER (predicted IS NOT NULL)) AS baseline_rmse
FROM (VALUES ('train', true), ('test', false)) sides(split_name, is_train) LEFT JOIN scored USING (is_train)
GROUP BY split_name
"""
