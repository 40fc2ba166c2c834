"""DuckDB reference SQL for the catalog queries."""

from reelwise.plans.files_sql import MOVIES_CSV_INGEST, TAGS_CSV_INGEST

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
YEAR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"
TITLE_WITHOUT_YEARS = (
    rf"regexp_replace(title, '{_WHITESPACE_PATTERN}*\([0-9]{{4}}\)', '', 'g')"
)
_TITLE = rf"regexp_replace({TITLE_WITHOUT_YEARS}, '(?s)^(.*),{_WHITESPACE_PATTERN}(The|An|A)$', '\2 \1')"
STOP_WORDS = "('https', 'http', 'com', 'www', 'the', 'in')"

MOVIE_INFO = f"""
SELECT movie_id, {_TITLE} AS title, {YEAR} AS year, 'https://movies.example/movies/' || movie_id AS link FROM movies
"""


def _catalog_sql(movies: str, tags: str) -> str:
    return f"""
WITH phrases AS (
    SELECT DISTINCT movie_id, trim(unnest(string_split(lower(tag), '|')), ' ') AS phrase FROM {tags}
), rolled_up AS (
    SELECT movie_id, string_agg(phrase, ' ' ORDER BY phrase) AS tag FROM phrases WHERE phrase <> '' GROUP BY movie_id
)
SELECT movie_id, {_TITLE} AS title,
       coalesce(array_to_string(list_sort([trim(g, ' ') FOR g IN string_split(lower(genres), '|')]), ' '), '')
           AS genres,
       coalesce(tag, '') AS tag, {YEAR} AS year
FROM {movies} LEFT JOIN rolled_up USING (movie_id)
"""


MOVIE_CATALOG = _catalog_sql("movies", "movie_tags")

MERGED_MOVIES = f"""
WITH delivered AS (
    SELECT movie_id, title, genres FROM ({MOVIES_CSV_INGEST}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM delivered UNION ALL SELECT * FROM movies ANTI JOIN delivered USING (movie_id)
"""

MERGED_TAGS = f"""
SELECT movie_id, tag FROM movie_tags UNION ALL SELECT movie_id, tag FROM ({TAGS_CSV_INGEST}) WHERE status = 'ok'
"""

CATALOG_REFRESH = f"""
SELECT fresh.*,
       CASE WHEN original.movie_id IS NULL THEN 'inserted'
            WHEN fresh IS DISTINCT FROM original THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ({_catalog_sql(f"({MERGED_MOVIES})", f"({MERGED_TAGS})")}) fresh
LEFT JOIN ({MOVIE_CATALOG}) original ON fresh.movie_id = original.movie_id
"""

MOVIE_LOOKUP = f"""
SELECT request_id, movie_id, title, genres, tag, year FROM dashboard_requests JOIN ({MOVIE_CATALOG}) USING (movie_id)
"""

KEYWORD_TEXT = f"SELECT *, concat_ws(' ', nullif(tag, ''), nullif(genres, '')) AS wordcloud_text FROM ({MOVIE_CATALOG})"

KEYWORD_OCCURRENCES = rf"""
SELECT * FROM (
    SELECT movie_id, unnest(string_split_regex(wordcloud_text, '[\p{{Z}}\t-\r\x85]+')) AS word FROM ({KEYWORD_TEXT})
) WHERE regexp_full_match(word, '\p{{L}}+') AND length(word) BETWEEN 2 AND 15
"""

WORD_FREQUENCIES = (
    f"SELECT word, count(*) AS occurrences FROM ({KEYWORD_OCCURRENCES}) GROUP BY word"
)

WORD_CLOUD_WORDS = f"""
SELECT word, row_number() OVER (ORDER BY occurrences DESC, word)::INTEGER AS rank, occurrences,
       occurrences / max(occurrences) OVER () AS relative_size
FROM ({WORD_FREQUENCIES}) WHERE word NOT IN {STOP_WORDS} QUALIFY rank <= 200
"""

FIELD_PREFIXED_TOKENS = f"""
SELECT movie_id,
       array_to_string(['genres_' || word FOR word IN string_split(genres, ' ')], ' ') AS genres_prefixed,
       array_to_string(['tag_' || word FOR word IN string_split(tag, ' ')], ' ') AS tag_prefixed
FROM ({MOVIE_CATALOG})
"""


def _feature_tokens_sql(catalog: str) -> str:
    return f"""
WITH texts AS (
    SELECT movie_id, concat(title, ' ', genres, ' ', tag, ' ', year) AS combined_text,
           regexp_replace(lower(combined_text), '{_WHITESPACE_PATTERN}+$', '') AS trimmed
    FROM ({catalog})
)
SELECT movie_id, combined_text, if(trimmed = '', [], string_split_regex(trimmed, '{_WHITESPACE_PATTERN}')) AS tokens FROM texts
"""


def recipe_tokens_sql(prefixed: bool, drop_empty: bool) -> str:
    prefixed_catalog = f"""
SELECT movie_id, title, genres_prefixed AS genres, tag_prefixed AS tag, year
FROM ({MOVIE_CATALOG}) JOIN ({FIELD_PREFIXED_TOKENS}) USING (movie_id)
"""
    filtered_tokens = f"[token FOR token IN tokens IF token <> '' OR NOT {drop_empty}]"
    return f"SELECT movie_id, {filtered_tokens} AS tokens FROM ({_feature_tokens_sql(prefixed_catalog if prefixed else MOVIE_CATALOG)})"


FEATURE_TOKENS = _feature_tokens_sql(MOVIE_CATALOG)

RAW_MOVIE_TOKENS = """
WITH joined AS (SELECT movie_id, string_agg(tag, ' ' ORDER BY tag) AS tags FROM movie_tags GROUP BY movie_id)
SELECT movie_id, string_split(coalesce(genres, ''), '|') || string_split(coalesce(tags, ''), ' ') AS tokens,
       len(tokens)::INTEGER AS token_count
FROM movies LEFT JOIN joined USING (movie_id)
"""


def _rotate_left_sql(value: str, bits: int) -> str:
    return f"(({value}) * {2**bits} % {2**32} + ({value}) // {2 ** (32 - bits)})"


def _hashed_tokens_sql(token_lists: str, num_buckets: int) -> str:
    """Build SQL returning one row per token with its bucket as ``term``, using inline 32-bit MurmurHash3 (seed 42)."""
    block_value = "list_sum([coalesce(bytes[4 * block + n + 1], 0)::HUGEINT << (8 * n) FOR n IN range(4)])"
    mixed_block = f"{_rotate_left_sql(f'{block_value} * {0xCC9E2D51} % {2**32}', 15)} * {0x1B873593} % {2**32}"
    mixed_state = (
        f"({_rotate_left_sql('xor(state, word)', 13)} * 5 + {0xE6546B64}) % {2**32}"
    )
    return f"""
WITH token_uses AS (
    SELECT movie_id, unnest(tokens) AS token FROM ({token_lists})
), encoded AS (
    SELECT token, [('0x' || byte)::INTEGER FOR byte IN regexp_extract_all(hex(token), '..')] AS bytes
    FROM (SELECT DISTINCT token FROM token_uses)
), blocks AS (
    SELECT token, len(bytes) AS size, [{mixed_block} FOR block IN range(len(bytes) // 4 + 1)] AS words FROM encoded
), folded AS (
    SELECT token, xor(xor(list_reduce([42] || words[:-2], lambda state, word: {mixed_state}), words[-1]), size) AS a
    FROM blocks
), hashed AS (
    SELECT token, xor(a, a >> 16) * {0x85EBCA6B} % {2**32} AS b, xor(b, b >> 13) * {0xC2B2AE35} % {2**32} AS c,
           xor(c, c >> 16) AS d, if(d >= {2**31}, d - {2**32}, d) AS signed
    FROM folded
)
SELECT movie_id, ((signed % {num_buckets} + {num_buckets}) % {num_buckets})::INTEGER AS term
FROM token_uses JOIN hashed USING (token)
"""


def _tfidf_sql(term_occurrences: str) -> str:
    return f"""
SELECT movie_id, term, tf, count(*) OVER (PARTITION BY term) AS df, tf * ln((movie_count + 1) / (df + 1)) AS weight
FROM (
    SELECT movie_id, term, count(*) AS tf, (SELECT count(*) FROM movies) AS movie_count
    FROM ({term_occurrences}) GROUP BY movie_id, term
)
"""


TERM_TFIDF = _tfidf_sql(
    f"SELECT movie_id, unnest(tokens) AS term FROM ({FEATURE_TOKENS})"
)

CONTENT_WEIGHTS = _tfidf_sql(_hashed_tokens_sql(FEATURE_TOKENS, 100))

RAW_WEIGHTS = _tfidf_sql(_hashed_tokens_sql(RAW_MOVIE_TOKENS, 262_144))

HASHED_TFIDF = f"SELECT movie_id, term AS bucket, tf, weight FROM ({CONTENT_WEIGHTS})"
