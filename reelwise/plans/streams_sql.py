"""DuckDB SQL equivalents of the streaming queries' final results."""

from reelwise.plans.interactions_sql import (
    DISTINCT_RATINGS,
    IN_TIMESTAMP_RANGE,
    top_ratings_sql,
)
from reelwise.plans.ranking_sql import hybrid_ranking_sql
from reelwise.plans.saved_model_sql import PREDICTION, TOP_TEN, top_predictions_sql

_BATCH_START = "floor(epoch_ms(arrived_at) / 10000)::BIGINT * 10"

_VALID_EVENTS = f"""
SELECT DISTINCT user_id, movie_id, rating::DOUBLE AS rating, rated_at FROM rating_events
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at {IN_TIMESTAMP_RANGE}
"""

_ALL_HISTORY = f"({DISTINCT_RATINGS}) UNION ALL ({_VALID_EVENTS})"


def _json_object_sql(json_expr: str) -> str:
    return f"if(json_type(TRY_CAST({json_expr} AS JSON)) = 'OBJECT', {json_expr}, NULL)"


def _json_field_sql(name: str, *json_types: str) -> str:
    return f"if(json_type(object, '$.{name}') IN {list(json_types)}, json_extract_string(object, '$.{name}'), NULL)"


MOVIE_MESSAGES_CONSUME = f"""
SELECT msg_offset,
       CASE WHEN object IS NULL THEN 'unreadable'
            WHEN regexp_full_match({_json_field_sql("movieId", "VARCHAR")}, '[0-9]{{1,18}}') THEN 'ok'
            ELSE 'bad_id' END AS status,
       if(status = 'ok', {_json_field_sql("movieId", "VARCHAR")}, NULL)::BIGINT AS movie_id,
       if(status = 'ok', {_json_field_sql("title", "VARCHAR")}, NULL) AS title,
       if(status = 'ok', {_json_field_sql("genres", "VARCHAR")}, NULL) AS genres
FROM (SELECT msg_offset, {_json_object_sql("try(decode(payload))")} AS object FROM movie_messages)
"""

RATING_FILES_INGEST = f"""
SELECT file_name, object IS NOT NULL AS readable,
       TRY_CAST({_json_field_sql("userId", "BIGINT", "UBIGINT")} AS BIGINT) AS user_id,
       TRY_CAST({_json_field_sql("movieId", "BIGINT", "UBIGINT")} AS BIGINT) AS movie_id,
       TRY_CAST({_json_field_sql("rating", "BIGINT", "UBIGINT", "DOUBLE")} AS FLOAT) AS rating,
       TRY_CAST({_json_field_sql("timestamp", "BIGINT", "UBIGINT")} AS BIGINT) AS rated_at
FROM (SELECT file_name, {_json_object_sql("body")} AS object FROM rating_files)
"""

STREAM_RECOMMEND = f"""
SELECT user_id, rank, movie_id, predicted, title, genres
FROM ({TOP_TEN}) LEFT JOIN movies USING (movie_id) SEMI JOIN rating_events USING (user_id)
"""

STREAM_RECOMMEND_LOG = f"""
SELECT * FROM (SELECT DISTINCT {_BATCH_START} AS batch_start, user_id FROM rating_events)
JOIN ({STREAM_RECOMMEND}) USING (user_id)
"""

LOG_TOP_TEN = f"""
SELECT row_number() OVER (ORDER BY predicted DESC, batch_start, user_id, movie_id)::INTEGER AS place,
       batch_start, user_id, movie_id, predicted, title, genres
FROM ({STREAM_RECOMMEND_LOG}) QUALIFY place <= 10
"""

LOG_TOP_TEN_PER_USER = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY predicted DESC, batch_start, movie_id)::INTEGER AS place,
       batch_start, movie_id, predicted, title, genres
FROM ({STREAM_RECOMMEND_LOG}) QUALIFY place <= 10
"""

LOG_LATEST_LISTS = f"""
SELECT user_id, * EXCLUDE (user_id) FROM ({STREAM_RECOMMEND_LOG})
QUALIFY batch_start = max(batch_start) OVER (PARTITION BY user_id)
"""

STREAM_HYBRID_RECOMMEND = f"""
SELECT user_id, rank, movie_id, predicted, similarity, recency, final_score
FROM ({hybrid_ranking_sql(top_predictions_sql(100), _ALL_HISTORY)}) SEMI JOIN ({_VALID_EVENTS}) USING (user_id)
WHERE rank <= 10
"""

STREAM_ACTIVE_USERS = f"""
SELECT {_BATCH_START} AS batch_start, count(*) AS event_count, count(*) - count(e.user_id) AS null_user_events,
       count(DISTINCT e.user_id) AS user_count, count(DISTINCT u.user_id) AS known_users
FROM rating_events e LEFT JOIN user_factors u ON e.user_id = u.user_id GROUP BY batch_start
"""

STREAM_MODEL_ERROR = f"""
SELECT floor(rated_at / 3600)::BIGINT * 3600 AS hour_start, count(*) AS event_count,
       count({PREDICTION}) AS scored_events, sqrt(avg(pow(rating - {PREDICTION}, 2))) AS rmse
FROM ({_VALID_EVENTS}) LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
GROUP BY hour_start
"""

STREAM_RATINGS_UPSERT = f"""
SELECT * FROM (
    SELECT *, 'history' AS origin FROM ratings WHERE rating IS NOT NULL
    UNION ALL SELECT *, 'event' FROM ({_VALID_EVENTS})
)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, origin, rating DESC) = 1
"""

STREAM_MOVIES_UPSERT = f"""
SELECT * FROM (
    SELECT movie_id, title, genres, msg_offset AS last_offset FROM ({MOVIE_MESSAGES_CONSUME}) WHERE status = 'ok'
    UNION ALL SELECT *, NULL FROM movies
)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY last_offset DESC NULLS LAST) = 1
"""

STREAM_TAG_ROLLUP = """
SELECT movie_id, string_agg(phrase, ' ' ORDER BY phrase) AS tag, count(*) AS phrase_count
FROM (SELECT DISTINCT movie_id, trim(unnest(string_split(lower(tag), '|')), ' ') AS phrase FROM movie_tags)
WHERE phrase <> '' GROUP BY movie_id
"""

STREAM_USER_STATS = f"""
WITH activity AS (
    SELECT user_id, count(DISTINCT movie_id) AS rated_movies, max(rated_at) AS last_rated_at
    FROM ({_ALL_HISTORY}) GROUP BY user_id
)
SELECT activity.*, rating AS max_rating, rated_at AS max_rating_at, title AS max_rating_movie
FROM activity LEFT JOIN ({top_ratings_sql(_ALL_HISTORY)}) USING (user_id)
"""
