"""DuckDB reference SQL for the hybrid ranking queries."""

from itertools import product

from reelwise.plans.catalog_sql import (
    FEATURE_TOKENS,
    HASHED_TFIDF,
    MERGED_MOVIES,
    MERGED_TAGS,
    MOVIE_INFO,
    recipe_tokens_sql,
)
from reelwise.plans.files_sql import RATINGS_CSV_INGEST
from reelwise.plans.interactions_sql import (
    CHRONOLOGICAL_SPLIT,
    DISTINCT_RATINGS,
    USER_LAST_ACTIVITY,
    last_activity_sql,
    profiles,
    recency,
)
from reelwise.plans.network_sql import SIMILARITY_NETWORK
from reelwise.plans.saved_model_sql import MODEL_CANDIDATES, top_predictions_sql

_TRAIN_RATINGS = f"SELECT * FROM ({CHRONOLOGICAL_SPLIT}) WHERE is_train"
_RELEVANT_RATINGS = (
    f"SELECT * FROM ({CHRONOLOGICAL_SPLIT}) WHERE NOT is_train AND rating >= 3"
)
_RELEVANT_PAIRS = (
    f"SELECT DISTINCT user_id, movie_id, true AS liked FROM ({_RELEVANT_RATINGS})"
)
_USER_COUNT = "(SELECT count(DISTINCT user_id) FROM ratings)"


def _release_year_filter_sql(candidates: str, history: str) -> str:
    return f"""
SELECT user_id, movie_id, predicted, year, last_year,
       predicted / coalesce(nullif(max(predicted) OVER (PARTITION BY user_id), 0), 1) AS norm_rating
FROM ({candidates}) JOIN ({MOVIE_INFO}) USING (movie_id) JOIN ({last_activity_sql(history)}) USING (user_id)
WHERE year <= last_year + 1
"""


def _content_similarity_sql(pairs: str, history: str) -> str:
    return f"""
WITH pairs AS ({pairs}), user_units AS (
    SELECT user_id, bucket, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS user_unit
    FROM ({profiles(history)})
), movie_units AS (
    SELECT movie_id, bucket, weight / sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS movie_unit
    FROM ({HASHED_TFIDF}) WHERE weight > 0
), cosines AS (
    SELECT user_id, movie_id, sum(user_unit * movie_unit) AS cosine
    FROM pairs JOIN movie_units USING (movie_id) JOIN user_units USING (user_id, bucket) GROUP BY user_id, movie_id
)
SELECT pairs.*, coalesce(cosine, 0) AS similarity FROM pairs LEFT JOIN cosines USING (user_id, movie_id)
"""


def hybrid_ranking_sql(candidates: str, history: str) -> str:
    return f"""
WITH signals AS (
    SELECT user_id, movie_id, predicted, norm_rating, similarity, coalesce(recency, 0) AS recency
    FROM ({_content_similarity_sql(_release_year_filter_sql(candidates, history), history)})
    LEFT JOIN ({recency(history)}) USING (user_id, movie_id)
)
SELECT user_id, movie_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(final_score, 9) DESC, movie_id)::INTEGER AS rank,
       predicted, norm_rating, similarity, recency, final_score
FROM (SELECT *, 0.6 * norm_rating + 0.2 * similarity + 0.2 * recency AS final_score FROM signals)
"""


def _unseen_ranking_sql(history: str) -> str:
    unrated_condition = f"NOT EXISTS (FROM ({history}) seen WHERE seen.user_id = u.user_id AND seen.movie_id = m.movie_id)"
    return hybrid_ranking_sql(top_predictions_sql(100, unrated_condition), history)


RELEASE_YEAR_GATE = _release_year_filter_sql(MODEL_CANDIDATES, DISTINCT_RATINGS)

CONTENT_SIMILARITY = _content_similarity_sql(
    f"SELECT user_id, movie_id FROM ({MODEL_CANDIDATES}) SEMI JOIN movies USING (movie_id)",
    DISTINCT_RATINGS,
)

HYBRID_RECOMMEND = hybrid_ranking_sql(MODEL_CANDIDATES, DISTINCT_RATINGS)

_HYBRID_TOP_TEN = f"SELECT * FROM ({HYBRID_RECOMMEND}) WHERE rank <= 10"

STORED_RECOMMENDATION_PAGES = f"""
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY round(CASE sort_by WHEN 'rating' THEN predicted WHEN 'similarity' THEN similarity
                                       ELSE final_score END, 9) DESC, lists.movie_id
       )::INTEGER AS rank,
       user_id, lists.movie_id, title, predicted, similarity, final_score
FROM (SELECT * EXCLUDE (rank) FROM ({HYBRID_RECOMMEND})) lists
JOIN ({MOVIE_INFO}) USING (movie_id) JOIN dashboard_requests USING (user_id)
QUALIFY show_count = 'all' OR rank <= CASE show_count WHEN '5' THEN 5 WHEN '20' THEN 20 ELSE 10 END
"""

RECOMMEND_UNSEEN = f"""
SELECT user_id, rank, movie_id, title, predicted, similarity, final_score
FROM ({_unseen_ranking_sql(DISTINCT_RATINGS)}) JOIN ({MOVIE_INFO}) USING (movie_id) WHERE rank <= 10
"""

_COLD_START_CANDIDATES = f"""
SELECT user_id, movie_id, title
FROM ({USER_LAST_ACTIVITY}) ANTI JOIN user_factors USING (user_id)
JOIN ({MOVIE_INFO}) ON year <= last_year + 1 ANTI JOIN ratings USING (user_id, movie_id)
"""

COLD_USER_CONTENT_RECOMMEND = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, movie_id)::INTEGER AS rank,
       movie_id, title, similarity
FROM ({_content_similarity_sql(_COLD_START_CANDIDATES, DISTINCT_RATINGS)}) WHERE similarity > 0 QUALIFY rank <= 10
"""

USER_DIRECTORY = f"""
WITH everyone AS (
    SELECT user_id FROM ratings UNION SELECT user_id FROM movie_tags
    UNION SELECT user_id FROM rating_events WHERE user_id IS NOT NULL UNION SELECT user_id FROM user_factors
)
SELECT user_id,
       EXISTS (FROM ratings t WHERE t.user_id = everyone.user_id) AS has_ratings,
       EXISTS (FROM movie_tags t WHERE t.user_id = everyone.user_id) AS has_tags,
       EXISTS (FROM rating_events t WHERE t.user_id = everyone.user_id) AS in_stream,
       EXISTS (FROM user_factors t WHERE t.user_id = everyone.user_id) AS in_model,
       coalesce(n, 0) AS stored_rows
FROM everyone LEFT JOIN (SELECT user_id, count(*) AS n FROM ({HYBRID_RECOMMEND}) GROUP BY user_id) USING (user_id)
"""

HYBRID_PRECISION = f"""
WITH marks AS (
    SELECT user_id, rank, liked FROM ({_HYBRID_TOP_TEN}) FULL JOIN ({_RELEVANT_PAIRS}) USING (user_id, movie_id)
)
SELECT user_id, count(rank) AS recommended, count(liked) AS relevant, count(rank) FILTER (liked) AS hits,
       hits / 10 AS precision_at_ten
FROM (SELECT DISTINCT user_id FROM ratings) LEFT JOIN marks USING (user_id) GROUP BY user_id
"""

RELEVANT_HITS = f"""
SELECT user_id, seq, movie_id, rating, rated_at, rank, final_score
FROM ({_RELEVANT_RATINGS}) JOIN ({_HYBRID_TOP_TEN}) USING (user_id, movie_id)
"""

PRECISION_BY_STRATEGY = "UNION ALL".join(
    f"""
SELECT '{strategy}' AS strategy, {_USER_COUNT} AS user_count, count(DISTINCT user_id) AS served_users,
       count(liked) AS hits, hits / nullif(10 * {_USER_COUNT}, 0) AS mean_precision
FROM ({ranking}) LEFT JOIN ({_RELEVANT_PAIRS}) USING (user_id, movie_id) WHERE rank <= 10
"""
    for strategy, ranking in [
        ("model_only", MODEL_CANDIDATES),
        ("hybrid_all_history", HYBRID_RECOMMEND),
        ("hybrid_train_history", hybrid_ranking_sql(MODEL_CANDIDATES, _TRAIN_RATINGS)),
        ("hybrid_train_unseen", _unseen_ranking_sql(_TRAIN_RATINGS)),
    ]
)

HYBRID_WEIGHT_SEARCH = f"""
WITH blends AS (
    SELECT m::INTEGER AS model_pct, c::INTEGER AS content_pct, (100 - m - c)::INTEGER AS recency_pct
    FROM range(0, 101, 20) a(m) JOIN range(0, 101, 20) b(c) ON m + c <= 100
), shown AS (
    SELECT blends.*, user_id, movie_id
    FROM blends LEFT JOIN ({hybrid_ranking_sql(MODEL_CANDIDATES, _TRAIN_RATINGS)}) ON true
    QUALIFY row_number() OVER (
        PARTITION BY model_pct, content_pct, user_id
        ORDER BY round((model_pct * norm_rating + content_pct * similarity + recency_pct * recency) / 100, 9) DESC,
                 movie_id
    ) <= 10
)
SELECT model_pct, content_pct, recency_pct, count(liked) AS hits,
       hits / nullif(10 * {_USER_COUNT}, 0) AS mean_precision,
       row_number() OVER (ORDER BY hits DESC, model_pct DESC, content_pct DESC) = 1 AS is_best
FROM shown LEFT JOIN ({_RELEVANT_PAIRS}) USING (user_id, movie_id) GROUP BY model_pct, content_pct, recency_pct
"""


def _recipe_trial_sql(prefixed: bool, drop_empty: bool) -> str:
    tokens = recipe_tokens_sql(prefixed, drop_empty)
    return f"""
SELECT {prefixed} AS prefixed, {drop_empty} AS drop_empty, sizes.*, outcome.*
FROM (
    SELECT count(*) AS token_count, count(DISTINCT token) AS term_count FROM ({tokens}), unnest(tokens) uses(token)
) sizes, (
    SELECT count(liked) AS hits, hits / nullif(10 * {_USER_COUNT}, 0) AS mean_precision,
           avg(similarity) AS mean_similarity
    FROM ({_unseen_ranking_sql(_TRAIN_RATINGS).replace(FEATURE_TOKENS, tokens)})
    LEFT JOIN ({_RELEVANT_PAIRS}) USING (user_id, movie_id) WHERE rank <= 10
) outcome
"""


CONTENT_RECIPE_SEARCH = f"""
SELECT *, row_number() OVER (ORDER BY hits DESC, prefixed, drop_empty) = 1 AS is_best
FROM ({"UNION ALL".join(_recipe_trial_sql(*flags) for flags in product((False, True), repeat=2))})
"""

RANKING_METRICS = f"""
WITH per_user AS (
    SELECT list_length, count(*) AS relevant, count(*) FILTER (rank <= list_length) AS hits,
           coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= list_length), 0) AS gain
    FROM (SELECT *, unnest([5, 10, 20]) AS list_length FROM ({_RELEVANT_PAIRS}))
    LEFT JOIN ({_unseen_ranking_sql(_TRAIN_RATINGS)}) USING (user_id, movie_id) GROUP BY list_length, user_id
)
SELECT list_length, count(*) AS user_count, avg(hits / list_length) AS mean_precision,
       avg(hits / relevant) AS mean_recall,
       avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(relevant, list_length))])) AS mean_ndcg,
       avg((hits > 0)::INTEGER) AS hit_rate
FROM per_user GROUP BY list_length
"""

RECOMMENDATION_EXPOSURE = f"""
WITH marks AS (
    SELECT movie_id, rank, rated
    FROM ({_HYBRID_TOP_TEN}) FULL JOIN (SELECT DISTINCT user_id, movie_id, true AS rated FROM ratings) USING (user_id, movie_id)
)
SELECT movie_id, title, count(rated) AS raters, count(rank) AS shown_to, count(rank) FILTER (rated) AS shown_to_raters,
       avg(rank) AS mean_rank
FROM ({MOVIE_INFO}) LEFT JOIN marks USING (movie_id) GROUP BY movie_id, title
"""

RECOMMEND_RUN = f"""
SELECT count(*) AS user_count, avg(precision_at_ten) AS mean_precision,
       (SELECT count(*) FROM ({HYBRID_RECOMMEND})) AS recommendation_rows,
       (SELECT count(*) FROM ({CHRONOLOGICAL_SPLIT}) WHERE NOT is_train) AS test_rows,
       (SELECT count(*) FROM ({SIMILARITY_NETWORK})) AS edge_rows,
       (SELECT count(*) FROM movies) AS keyword_rows
FROM ({HYBRID_PRECISION})
"""

DELIVERY_RUN = f"""
WITH merged_ratings AS (
    SELECT * FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, rated_at FROM ({RATINGS_CSV_INGEST}) WHERE status = 'ok'
), merged_movies AS ({MERGED_MOVIES}), merged_tags AS ({MERGED_TAGS}), earlier AS MATERIALIZED ({HYBRID_RECOMMEND})
SELECT user_id, fresh.rank, movie_id, title, fresh.final_score, earlier.rank AS previous_rank
FROM (
    WITH ratings AS (FROM merged_ratings), movies AS (FROM merged_movies), movie_tags AS (FROM merged_tags)
    SELECT * FROM ({_HYBRID_TOP_TEN}) JOIN ({MOVIE_INFO}) USING (movie_id)
) fresh
LEFT JOIN earlier USING (user_id, movie_id)
"""
