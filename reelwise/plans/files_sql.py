"""DuckDB reference SQL for the CSV queries."""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_ID = ("BIGINT", "[0-9]{1,18}")
_SECONDS = ("BIGINT", "[0-9]{0,18}")
_RATING = ("DOUBLE", r"([0-9]+(\.[0-9]+)?)?")
_TEXT = ("VARCHAR", "(?s).*")


def _line_statuses_sql(dataset: str, **fields: tuple[str, str]) -> str:
    record_pattern = "^" + ",".join([_CSV_FIELD_PATTERN] * len(fields)) + "$"
    extract_exprs = [
        f"regexp_extract(line_text, '{record_pattern}', {group}) AS {name}"
        for group, name in enumerate(fields, 1)
    ]
    unquote_exprs = [
        f"""if({name} LIKE '"%', replace({name}[2:-2], '""', '"'), {name}) AS {name}"""
        for name in fields
    ]
    validation_exprs = [
        f"regexp_full_match({name}, '{pattern}')"
        for name, (_, pattern) in fields.items()
    ]
    cast_exprs = [
        f"if(status = 'ok', nullif({name}, ''), NULL)::{sql_type} AS {name}"
        for name, (sql_type, _) in fields.items()
    ]
    return f"""
WITH raw_fields AS (
    SELECT file_name, line_no, regexp_matches(line_text, '{record_pattern}') AS in_shape, {", ".join(extract_exprs)}
    FROM upload_lines WHERE dataset = '{dataset}' AND line_no <> 1 AND line_text <> ''
), plain_fields AS (
    SELECT file_name, line_no, in_shape, {", ".join(unquote_exprs)} FROM raw_fields
), checked AS (
    SELECT *, CASE WHEN NOT in_shape THEN 'bad_shape'
                   WHEN {" AND ".join(validation_exprs)} THEN 'ok' ELSE 'bad_value' END AS status
    FROM plain_fields
)
SELECT file_name, line_no, status, {", ".join(cast_exprs)} FROM checked
"""


RATINGS_CSV_INGEST = _line_statuses_sql(
    "ratings", user_id=_ID, movie_id=_ID, rating=_RATING, rated_at=_SECONDS
)

TAGS_CSV_INGEST = _line_statuses_sql(
    "tags", user_id=_ID, movie_id=_ID, tag=_TEXT, tagged_at=_SECONDS
)

MOVIES_CSV_INGEST = _line_statuses_sql(
    "movies", movie_id=_ID, title=_TEXT, genres=_TEXT
)

CSV_EXPORT_ROUNDTRIP = (
    "SELECT user_id, movie_id, nullif(tag, '') AS tag, tagged_at FROM movie_tags"
)

PREPROCESS_RUN = r"""
SELECT 'timeline' AS output_name, count(*) AS row_count, count(DISTINCT movie_id) AS movie_count,
       count(*) FILTER (coalesce(rated_at, tagged_at, 0) = 0) AS incomplete_rows
FROM ratings FULL JOIN movie_tags USING (user_id, movie_id)
UNION ALL
SELECT 'ratings', count(*), count(DISTINCT movie_id), count(*) FILTER (rating IS NULL OR rated_at IS NULL)
FROM ratings
UNION ALL
SELECT 'movie_info', count(*), count(*), count(*) FILTER (NOT regexp_matches(coalesce(title, ''), '\([0-9]{4}\)'))
FROM movies
UNION ALL
SELECT 'catalog', count(*), count(*),
       count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movie_tags WHERE regexp_matches(tag, '[^ |]')))
FROM movies
"""
