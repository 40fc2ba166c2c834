"""DuckDB reference SQL for the audit queries."""

RATINGS_DEDUP = "SELECT *, count(*) AS copies FROM ratings GROUP BY ALL"

DUPLICATE_REPORT = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS total_rows, count(*) AS distinct_rows,
       total_rows - distinct_rows AS surplus_rows, count(*) FILTER (copies > 1) AS repeated_groups,
       coalesce(max(copies), 0) AS max_copies
FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
""" for table in ("ratings", "movie_tags", "movies", "rating_events"))

NULL_PATTERN_COUNTS = """
SELECT CASE WHEN rating IS NULL AND tag IS NULL THEN 'both_null'
            WHEN rating IS NULL THEN 'rating_null'
            WHEN tag IS NULL THEN 'tag_null' ELSE 'none_null' END AS null_status,
       count(*) AS row_count
FROM ratings FULL JOIN movie_tags USING (user_id, movie_id) GROUP BY null_status
"""

NULL_TAG_ROWS = """
SELECT movie_id, title, if(user_id IS NULL, 'untagged', 'null_tag') AS reason, user_id, tagged_at,
       count(*) OVER () AS total_rows
FROM movies LEFT JOIN movie_tags USING (movie_id) WHERE tag IS NULL
"""

MISSING_REFERENCE_REPORT = "UNION ALL".join(
    f"""
SELECT '{source}' AS source_table, '{target}' AS target_table, count(*) AS total_rows,
       count(*) - count(s.{key}) AS null_rows, count(s.{key}) FILTER (t.{key} IS NULL) AS missing_rows,
       count(DISTINCT s.{key}) FILTER (t.{key} IS NULL) AS missing_ids
FROM {source} s LEFT JOIN {target} t ON s.{key} = t.{key}
"""
    for source in ("ratings", "movie_tags", "rating_events", "dashboard_requests")
    for target, key in [
        ("movies", "movie_id"),
        ("movie_factors", "movie_id"),
        ("user_factors", "user_id"),
    ]
)
