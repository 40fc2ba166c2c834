"""DuckDB reference SQL for the similarity and graph queries."""

from reelwise.plans.catalog_sql import (
    CONTENT_WEIGHTS,
    KEYWORD_OCCURRENCES,
    MOVIE_CATALOG,
    RAW_WEIGHTS,
    STOP_WORDS,
    TERM_TFIDF,
)


def _cosine_similarities_sql(weights: str) -> str:
    """Build brute-force SQL for the cosine similarity of every ordered pair of distinct movies sharing a term."""
    return f"""
WITH units AS (
    SELECT movie_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY movie_id)) AS unit
    FROM ({weights}) WHERE weight > 0
)
SELECT a.movie_id AS source_movie, b.movie_id AS target_movie, sum(a.unit * b.unit) AS similarity
FROM units a JOIN units b ON a.term = b.term AND a.movie_id <> b.movie_id GROUP BY ALL
"""


def _edges_sql(weights: str) -> str:
    return f"SELECT * FROM ({_cosine_similarities_sql(weights)}) WHERE source_movie < target_movie AND round(similarity, 9) > 0.6"


SIMILARITY_NETWORK = _edges_sql(CONTENT_WEIGHTS)

TERM_SIMILARITY_NETWORK = _edges_sql(TERM_TFIDF)

NETWORK_NODES = f"""
WITH nodes AS (
    SELECT movie_id, count(*) AS degree, sum(similarity) AS weight_sum
    FROM (SELECT unnest([source_movie, target_movie]) AS movie_id, similarity FROM ({SIMILARITY_NETWORK}))
    GROUP BY movie_id
)
SELECT nodes.*, 10 + 5 * degree + 10 * weight_sum AS node_size, coalesce(title, 'Unknown') AS title, genres, year
FROM nodes JOIN ({MOVIE_CATALOG}) USING (movie_id)
"""

IMPORTANT_MOVIES = f"""
WITH scored AS (SELECT movie_id, title, degree + 2 * weight_sum AS importance FROM ({NETWORK_NODES}))
SELECT * FROM (
    SELECT *, (SELECT list(importance ORDER BY importance DESC)[3 * count(*) // 10 + 1] FROM scored) AS threshold
    FROM scored
) WHERE round(importance, 6) >= round(threshold, 6)
"""

SIMILAR_MOVIES = f"""
SELECT source_movie AS movie_id,
       row_number() OVER (PARTITION BY source_movie ORDER BY round(similarity, 9) DESC, target_movie)::INTEGER AS rank,
       target_movie AS similar_movie_id, similarity
FROM ({_cosine_similarities_sql(RAW_WEIGHTS)}) QUALIFY rank <= 10
"""

NEIGHBOUR_GRAPH = f"""
SELECT least(movie_id, similar_movie_id) AS source_movie, greatest(movie_id, similar_movie_id) AS target_movie,
       max(similarity) AS weight, count(*) = 2 AS is_mutual
FROM ({SIMILAR_MOVIES}) WHERE round(similarity, 9) > 0.6 GROUP BY source_movie, target_movie
"""

MOVIE_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([source_movie, target_movie]) AS movie_id, unnest([target_movie, source_movie]) AS neighbour
    FROM ({TERM_SIMILARITY_NETWORK})
), reached(movie_id, origin) AS (
    SELECT movie_id, movie_id FROM links GROUP BY movie_id HAVING movie_id < min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (movie_id)
), members AS (
    SELECT movie_id, min(origin) AS cluster_id FROM reached GROUP BY movie_id
), sizes AS (
    SELECT cluster_id, count(DISTINCT movie_id) AS cluster_size, count(*) // 2 AS cluster_edges
    FROM members JOIN links USING (movie_id) GROUP BY cluster_id
)
SELECT movie_id, cluster_id, cluster_size, cluster_edges FROM members JOIN sizes USING (cluster_id)
"""

CLUSTER_KEYWORDS = f"""
SELECT cluster_id, row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, word)::INTEGER AS rank,
       word, count(*) AS occurrences, cluster_size
FROM ({MOVIE_CLUSTERS}) JOIN ({KEYWORD_OCCURRENCES}) USING (movie_id)
WHERE word NOT IN {STOP_WORDS} GROUP BY cluster_id, cluster_size, word QUALIFY rank <= 5
"""
