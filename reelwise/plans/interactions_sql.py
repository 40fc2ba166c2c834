"""DuckDB reference SQL for the interaction queries."""

from reelwise.plans.catalog_sql import HASHED_TFIDF, MOVIE_INFO

IN_TIMESTAMP_RANGE = "BETWEEN -62135596800 AND 253402300799"
DISTINCT_RATINGS = "SELECT DISTINCT * FROM ratings"


def _format_timestamp_sql(epoch_seconds: str, pattern: str) -> str:
    return f"strftime(make_timestamp(if({epoch_seconds} {IN_TIMESTAMP_RANGE}, {epoch_seconds}, NULL) * 1000000), '{pattern}')"


INTERACTION_TIMELINE = f"""
SELECT user_id, movie_id, coalesce(rated_at, tagged_at, 0) AS rating_ts, coalesce(tagged_at, rated_at, 0) AS tag_ts,
       {_format_timestamp_sql("rating_ts", "%Y-%m-%d")} AS rating_date, {_format_timestamp_sql("tag_ts", "%Y-%m-%d")} AS tag_date
FROM ratings FULL JOIN movie_tags USING (user_id, movie_id)
"""


def top_ratings_sql(history: str) -> str:
    return f"""
SELECT user_id, rating, rated_at, title FROM ({history}) LEFT JOIN ({MOVIE_INFO}) USING (movie_id)
WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, rated_at DESC NULLS LAST, movie_id) = 1
"""


USER_STATS = f"""
WITH raters AS (
    SELECT user_id, count(DISTINCT movie_id) AS n FROM ratings GROUP BY user_id
), taggers AS (
    SELECT user_id, count(DISTINCT movie_id) AS n FROM movie_tags GROUP BY user_id
), latest AS (
    SELECT user_id, tag, tagged_at, title FROM movie_tags LEFT JOIN ({MOVIE_INFO}) USING (movie_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY tagged_at DESC NULLS LAST, movie_id, tag DESC NULLS LAST
    ) = 1
)
SELECT user_id, coalesce(raters.n, 0) AS rated_movies, best.rating AS max_rating, best.title AS max_rating_movie,
       {_format_timestamp_sql("rated_at", "%Y-%m-%d %H:%M:%S")} AS max_rating_time,
       coalesce(taggers.n, 0) AS tagged_movies, latest.tag AS last_tag, latest.title AS last_tag_movie,
       {_format_timestamp_sql("tagged_at", "%Y-%m-%d %H:%M:%S")} AS last_tag_time
FROM raters FULL JOIN taggers USING (user_id)
LEFT JOIN ({top_ratings_sql(DISTINCT_RATINGS)}) best USING (user_id)
LEFT JOIN latest USING (user_id)
"""


def last_activity_sql(history: str) -> str:
    return f"""
SELECT user_id, max(rated_at) AS last_rated_at, {_format_timestamp_sql("max(rated_at)", "%Y")}::INTEGER AS last_year
FROM ({history}) GROUP BY user_id
"""


def recency(history: str) -> str:
    return f"""
SELECT *, coalesce(exp(-0.003 * (max(rated_at) OVER (PARTITION BY user_id) - rated_at::HUGEINT)::DOUBLE / 86400), 0)
       AS recency
FROM (SELECT user_id, movie_id, max(rated_at) AS rated_at FROM ({history}) GROUP BY user_id, movie_id)
"""


def profiles(history: str) -> str:
    return f"""
WITH listed AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS history_rows
    FROM ({history}) SEMI JOIN movies USING (movie_id)
)
SELECT user_id, bucket, sum(entries.weight) / history_rows AS weight, history_rows
FROM listed JOIN ({HASHED_TFIDF}) entries USING (movie_id)
WHERE entries.weight > 0 GROUP BY user_id, bucket, history_rows
"""


USER_LAST_ACTIVITY = last_activity_sql(DISTINCT_RATINGS)

RECENCY_SCORES = recency(DISTINCT_RATINGS)

USER_PROFILES = profiles(DISTINCT_RATINGS)

CHRONOLOGICAL_SPLIT = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, movie_id, rating NULLS FIRST) AS seq,
       movie_id, rating, rated_at, seq <= 4 * count(*) OVER (PARTITION BY user_id) // 5 AS is_train
FROM ({DISTINCT_RATINGS})
"""
