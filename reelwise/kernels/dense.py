"""Top-k dot product search between a block of users and a block of movies.

A float32 matrix multiplication selects candidates. Every movie within the rounding error of a user's
top k is rescored in float64, so the result is exact.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelwise.kernels.arrays import (
    to_list_array,
    to_matrix,
    lengths_to_offsets,
    positions_within_groups,
    to_ragged_array,
    spans,
)
from reelwise.kernels.bounds import L2_NORM_BOUND, DotProductBound
from reelwise.kernels.cells import CellIndex, second_moments

USERS_PER_CHUNK = 512
CONTENDERS_PER_CHUNK = 2_000_000
MIN_PANEL = 256
VALUES_PER_STEP = 50_000
# Scoring a single pair costs about as much as computing this many elements of a matrix product.
PAIR_COST = 30


def _score_sort_keys(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    return scores if decimals is None else np.rint(scores * 10.0**decimals)


def _l2_normalize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their scale factors. Zero vectors are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    scales = np.where(norms > 0, norms, 1)
    return vectors / scales[:, None], scales


def _non_negative_indices(values: np.ndarray) -> np.ndarray:
    """Return the flat indices of non-negative values. Matches are sparse, so the mask is scanned 8 bytes at a time."""
    mask = np.zeros(values.size + -values.size % 8, bool)
    np.greater_equal(values.ravel(), 0, out=mask[: values.size])
    word_indices = np.flatnonzero(mask.view(np.uint64) != 0)
    byte_indices = np.flatnonzero(mask.view(np.uint64)[word_indices].view(bool))
    return 8 * word_indices[byte_indices >> 3] + (byte_indices & 7)


class _TopKSearcher(ABC):
    """Base class for top-k search over a movie block. Subclasses generate candidates, which are reranked exactly."""

    users_per_chunk: int

    def __init__(
        self, movies: pa.Table, count: int, max_duplicates: int, bound: DotProductBound
    ):
        ids = movies["movie_id"].to_numpy()
        vectors = to_matrix(movies["features"]).astype(np.float64)
        years = (
            movies["year"].to_numpy()
            if "year" in movies.column_names
            else np.zeros(len(ids), np.int32)
        )
        bound_terms = bound.of_movies(vectors)
        order = np.lexsort((ids, years, -bound_terms[:, -1]))
        # Among movies with the same vector and year, only the smallest ids can reach the top k.
        is_group_start = (np.diff(vectors[order], axis=0) != 0).any(axis=1) | (
            np.diff(years[order]) != 0
        )
        order = order[
            positions_within_groups(np.append(0, np.cumsum(is_group_start)))
            < max_duplicates
        ]

        self.count = count
        self.bound = bound
        self.scale = np.linalg.norm(vectors, axis=1).max() or 1
        order = order[self._arrange(vectors[order], bound_terms[order])]
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.years = years[order]
        self.by_id = np.argsort(self.ids)
        # All movies tie for a user with a zero vector. An extra dimension breaks those ties by id.
        self.rough = np.column_stack(
            [self.vectors / self.scale, -np.argsort(self.by_id) / len(order)]
        ).astype("f4")
        self.error = 2 * (self.rough.shape[1] + 2) * np.finfo(np.float32).eps

    @abstractmethod
    def _arrange(self, vectors: np.ndarray, bound_terms: np.ndarray) -> np.ndarray:
        """Precompute pruning bounds for vectors sorted by descending bound, and return their storage order."""

    @abstractmethod
    def contenders(
        self, users: pa.Table, queries: np.ndarray, decimals: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row (user) and column (movie) indices of all top-k candidates."""

    def _first_cuts(
        self,
        users: pa.Table,
        unit_queries: np.ndarray,
        scales: np.ndarray,
        tolerance: np.ndarray,
    ) -> np.ndarray:
        """Return initial score thresholds. Scaled scores are at least -1, so -2 admits all movies if no ``floor`` is set."""
        min_scores = (
            users["floor"].to_numpy() if "floor" in users.column_names else -np.inf
        )
        return np.where(
            unit_queries.any(axis=1),
            (min_scores / scales / self.scale - tolerance).clip(-2, 2),
            -2,
        ).astype(np.float32)

    def _excluded_cells(self, users: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the users' ``excluded`` movies, sorted by column."""
        if "excluded" not in users.column_names:
            return np.empty(0, int), np.empty(0, int)
        offsets, excluded_ids = to_ragged_array(users["excluded"])
        columns = self.by_id[
            np.searchsorted(self.ids, excluded_ids, sorter=self.by_id).clip(
                max=len(self.ids) - 1
            )
        ]
        matches = np.flatnonzero(self.ids[columns] == excluded_ids)
        matches = matches[np.argsort(columns[matches])]
        return (
            np.repeat(np.arange(len(users)), np.diff(offsets))[matches],
            columns[matches],
        )

    def _restrictions(
        self, users: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray, int], None]:
        """Return a function that sets the scores of ``excluded`` movies and those after ``max_year`` to -inf.

        It takes a score matrix to update in place, the sorted user indices of its rows, and its column offset.
        """
        max_years = (
            users["max_year"].to_numpy() if "max_year" in users.column_names else None
        )
        excluded_rows, excluded_columns = self._excluded_cells(users)

        def apply_filters(scores: np.ndarray, active: np.ndarray, start: int) -> None:
            stop = start + scores.shape[1]
            if len(excluded_rows):
                in_range = slice(*np.searchsorted(excluded_columns, [start, stop]))
                rows = np.searchsorted(active, excluded_rows[in_range]).clip(
                    max=len(active) - 1
                )
                is_active = active[rows] == excluded_rows[in_range]
                scores[
                    rows[is_active], excluded_columns[in_range][is_active] - start
                ] = -np.inf
            if max_years is not None:
                np.putmask(
                    scores, self.years[start:stop] > max_years[active, None], -np.inf
                )

        return apply_filters

    def _ranked(
        self,
        queries: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        decimals: int | None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of each user's top-k candidates, ordered by user and rank."""
        scores = np.empty(len(rows))
        batch_size = max(1, VALUES_PER_STEP // queries.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries.take(rows[batch], 0),
                self.vectors.take(columns[batch], 0),
            )
        order = np.lexsort(
            (
                self.ids[columns],
                -_score_sort_keys(scores, decimals),
                rows.astype(np.uint16),
            )
        )
        order = order[positions_within_groups(rows[order]) < self.count]
        return order, scores[order]

    def best(
        self, users: pa.Table, decimals: int | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length of each user's top-k list, and the flattened movie ids and scores."""
        queries = to_matrix(users["features"]).astype(np.float64)
        rows, columns = self.contenders(users, queries, decimals)
        order, scores = self._ranked(queries, rows, columns, decimals)
        return (
            np.bincount(rows[order], minlength=len(users)),
            self.ids[columns[order]],
            scores,
        )

    def chunks(self, users: pa.Table) -> Iterator[slice]:
        """Return slices that split the users into chunks of at most ``users_per_chunk``."""
        return (
            slice(start, start + self.users_per_chunk)
            for start in range(0, len(users), self.users_per_chunk)
        )


class _PanelSearcher(_TopKSearcher):
    """Scans movies in cache-sized panels, in descending order of a ``DotProductBound``."""

    users_per_chunk = USERS_PER_CHUNK

    def _arrange(self, vectors: np.ndarray, bound_terms: np.ndarray) -> np.ndarray:
        suffix_max = np.maximum.accumulate(bound_terms[::-1])[::-1]
        self.envelopes, self.panel = suffix_max * (
            self.bound.thoroughness / self.scale
        ), max(MIN_PANEL, 5 * self.count)
        return np.arange(len(vectors))

    def contenders(
        self, users: pa.Table, queries: np.ndarray, decimals: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collect candidates panel by panel, stopping for a user once the remaining bound is below their threshold.

        The running maxima at different panel positions belong to distinct movies, so the ``count``-th largest
        is a lower bound on the k-th best score and is safe to use as the threshold.
        """
        unit_queries, scales = _l2_normalize(queries)
        queries_f32 = np.column_stack([unit_queries, ~unit_queries.any(axis=1)]).astype(
            np.float32
        )
        thresholds = self._first_cuts(users, unit_queries, scales, self.error)
        apply_filters = self._restrictions(users)

        active = np.arange(len(users))
        running_max = np.full((len(users), self.panel), -np.inf, np.float32)
        candidates = []
        next_check = 0
        bound_terms = self.bound.of_users(unit_queries)
        for start in range(0, len(self.ids), self.panel):
            stop = min(start + self.panel, len(self.ids))
            scores = queries_f32 @ self.rough[start:stop].T
            apply_filters(scores, active, start)
            np.maximum(
                running_max[:, : stop - start],
                scores,
                out=running_max[:, : stop - start],
            )
            if stop >= next_check:
                lower_bounds = (
                    np.partition(running_max, -self.count, axis=1)[:, -self.count]
                    - self.error
                )
                thresholds[active], next_check = (
                    np.maximum(thresholds[active], lower_bounds),
                    2 * stop,
                )
            hits = np.flatnonzero(scores >= thresholds[active, None])
            candidates.append(
                (
                    active[hits // (stop - start)],
                    start + hits % (stop - start),
                    scores.ravel()[hits],
                )
            )

            can_improve = (
                thresholds[active] <= bound_terms[active] @ self.envelopes[stop - 1]
            )
            if can_improve.mean() < 0.9:
                active = active[can_improve]
                queries_f32 = queries_f32[can_improve]
                running_max = running_max[can_improve]
            if not len(active):
                break
        rows, columns, scores = map(np.concatenate, zip(*candidates))
        meets_threshold = scores >= thresholds[rows]
        return rows[meets_threshold], columns[meets_threshold]


class _CellSearcher(_TopKSearcher):
    """Scores each cell of a ``CellIndex`` only against the users whose top k it can still improve."""

    def __init__(
        self,
        movies: pa.Table,
        count: int,
        max_duplicates: int,
        user_moments: np.ndarray,
    ):
        self.user_moments = user_moments
        self.users_per_chunk = max(1, CONTENDERS_PER_CHUNK // (2 * count + MIN_PANEL))
        super().__init__(movies, count, max_duplicates, L2_NORM_BOUND)
        # An extra dimension makes the matrix product subtract each user's threshold, which adds rounding error.
        self.rough, self.error = (
            np.pad(self.rough, ((0, 0), (0, 1)), constant_values=-1),
            3 * self.error,
        )
        self.short = np.column_stack([self.cells.sketches, self.rough[:, -2:]])

    def _arrange(self, vectors: np.ndarray, bound_terms: np.ndarray) -> np.ndarray:
        self.cells = CellIndex(vectors / self.scale, self.user_moments)
        return self.cells.order

    def _last_products(
        self, rows: np.ndarray, scores: np.ndarray, user_count: int
    ) -> np.ndarray:
        """Return each user's ``count``-th highest score, or -2 if they have fewer, using one sort for all users."""
        sizes = np.bincount(rows, minlength=user_count)
        kth_scores = np.full(user_count, -2.0)
        full_rows = np.flatnonzero(sizes >= self.count)
        kth_scores[full_rows] = (
            4.0 * full_rows
            - np.sort(4.0 * rows - scores)[
                lengths_to_offsets(sizes)[full_rows] + self.count - 1
            ]
        )
        return kth_scores

    def _hits(
        self,
        queries_f32: np.ndarray,
        sketches_f32: np.ndarray,
        active: np.ndarray,
        cell: slice,
        apply_filters: Callable,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, columns and scores in a cell that meet the ``active`` users' thresholds.

        Pairs are prefiltered using sketches, then scored individually if few pass or by matrix product if many do.
        """
        margins = sketches_f32.take(active, 0) @ self.short[cell].T
        apply_filters(margins, active, cell.start)
        hits = _non_negative_indices(margins)
        use_matmul = len(hits) * PAIR_COST > margins.size
        if use_matmul:
            np.matmul(queries_f32.take(active, 0), self.rough[cell].T, out=margins)
            apply_filters(margins, active, cell.start)
            hits = _non_negative_indices(margins)
        rows = active[hits // margins.shape[1]]
        columns = cell.start + hits % margins.shape[1]
        if use_matmul:
            return rows, columns, margins.ravel()[hits] + queries_f32[rows, -1]
        margins = np.einsum(
            "ij,ij->i", queries_f32.take(rows, 0), self.rough.take(columns, 0)
        )
        selected = np.flatnonzero(margins >= 0)
        return (
            rows[selected],
            columns[selected],
            margins[selected] + queries_f32[rows[selected], -1],
        )

    def contenders(
        self, users: pa.Table, queries: np.ndarray, decimals: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collect candidates by cell, raising thresholds and pruning when the buffer exceeds twice the output size."""
        unit_queries, scales = _l2_normalize(queries)
        tolerance = (
            self.error
            + (0 if decimals is None else 10.0**-decimals) / scales / self.scale
        )
        thresholds = self._first_cuts(users, unit_queries, scales, tolerance)
        apply_filters = self._restrictions(users)
        sketches, offsets = self.cells.of_users(unit_queries)
        queries_f32 = np.column_stack(
            [unit_queries, ~unit_queries.any(axis=1), thresholds]
        ).astype(np.float32)
        sketches_f32 = np.column_stack(
            [sketches, queries_f32[:, -2], thresholds - offsets]
        ).astype(np.float32)
        upper_bounds = self.cells.limits(sketches, offsets)
        output_size = self.count * len(users)

        def prune_candidates(
            candidates: list[tuple],
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            rows, columns, scores = map(np.concatenate, zip(*candidates))
            thresholds[:] = np.maximum(
                thresholds, self._last_products(rows, scores, len(users)) - tolerance
            )
            queries_f32[:, -1], sketches_f32[:, -1] = thresholds, thresholds - offsets
            selected = np.flatnonzero(scores >= thresholds[rows])
            if len(selected) > 1.5 * output_size:
                # These scores are too close to separate in float32, so rerank them exactly.
                selected = selected[
                    self._ranked(queries, rows[selected], columns[selected], decimals)[
                        0
                    ]
                ]
            return rows[selected], columns[selected], scores[selected]

        candidates, candidate_count = [
            (np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))
        ], 0
        for cell in np.argsort(-upper_bounds.sum(axis=1)):
            active = np.flatnonzero(upper_bounds[cell] >= thresholds)
            if len(active):
                candidates.append(
                    self._hits(
                        queries_f32,
                        sketches_f32,
                        active,
                        slice(*self.cells.borders[cell : cell + 2]),
                        apply_filters,
                    )
                )
                candidate_count += len(candidates[-1][0])
            if candidate_count > 2 * output_size:
                candidates = [prune_candidates(candidates)]
                candidate_count = len(candidates[0][0])
        return prune_candidates(candidates)[:2]


def _make_searcher_factory(
    users: pa.Table, count: int, bound: DotProductBound | None
) -> Callable[[pa.Table], _TopKSearcher]:
    """Return a factory that builds a searcher over a movie block for these users."""
    max_duplicates = count + _max_exclusion_count(users)
    if bound is not None or not len(users):
        return lambda movies: _PanelSearcher(
            movies, count, max_duplicates, bound or L2_NORM_BOUND
        )
    moments = second_moments(
        _l2_normalize(to_matrix(users["features"]).astype(np.float64))[0]
    )
    return lambda movies: _CellSearcher(movies, count, max_duplicates, moments)


def merge_exclusions(rows: pa.Table) -> pa.Table:
    """Merge a union of user rows and partial ``excluded`` lists into user rows with complete exclusion lists."""
    if "excluded" not in rows.column_names:
        return rows
    users = rows.drop_columns("excluded").filter(rows["excluded"].is_null())
    exclusions = rows.select(["user_id", "excluded"]).drop_null().sort_by("user_id")
    offsets, movie_ids = to_ragged_array(exclusions["excluded"])
    user_ids, group_starts = np.unique(
        exclusions["user_id"].to_numpy(), return_index=True
    )
    # Append an empty group for users without exclusions.
    group_offsets = np.append(offsets[group_starts], [offsets[-1]] * 2)
    group_indices = (
        pc.index_in(users["user_id"], pa.array(user_ids))
        .fill_null(len(user_ids))
        .to_numpy()
    )
    lengths = np.diff(group_offsets)[group_indices]
    return users.append_column(
        "excluded",
        to_list_array(lengths, movie_ids[spans(group_offsets[group_indices], lengths)]),
    )


def _max_exclusion_count(users: pa.Table) -> int:
    return (
        np.diff(to_ragged_array(users["excluded"])[0]).max(initial=0)
        if "excluded" in users.column_names
        else 0
    )


def top_k_movies(
    users: pa.Table,
    movies: pa.Table,
    count: int,
    decimals: int | None,
    bound: DotProductBound | None,
) -> pa.Table:
    """Return each user's top ``count`` movies in the block by descending score, breaking ties by smaller id.

    Optional columns of ``users`` filter the candidates: ``excluded`` (movie ids to skip), ``max_year``
    (latest allowed movie year) and ``floor`` (score below which movies may be pruned).
    """
    chunk_results = [(np.zeros(len(users), int), np.empty(0, np.int64), np.empty(0))]
    if len(users) and len(movies):
        searcher = _make_searcher_factory(users, count, bound)(movies)
        chunk_results = [
            searcher.best(users[chunk], decimals) for chunk in searcher.chunks(users)
        ]
    lengths, movie_ids, scores = map(np.concatenate, zip(*chunk_results))
    list_columns = {
        "movie_ids": to_list_array(lengths, movie_ids),
        "scores": to_list_array(lengths, scores),
    }
    return pa.table({"user_id": users["user_id"]} | list_columns)


def _merge_top_k(
    ids: np.ndarray,
    scores: np.ndarray,
    block_top_k: tuple[np.ndarray, ...],
    decimals: int | None,
) -> None:
    """Merge a ``_TopKSearcher.best`` result into ``ids`` and ``scores`` in place. Empty slots have a score of -inf."""
    lengths, new_ids, new_scores = block_top_k
    rows = np.flatnonzero(lengths)
    count = ids.shape[1]
    is_new = np.arange(lengths.max()) < lengths[rows, None]
    pad_width = ((0, 0), (0, lengths.max()))
    all_ids = np.pad(ids[rows], pad_width)
    all_scores = np.pad(scores[rows], pad_width, constant_values=-np.inf)
    all_ids[:, count:][is_new], all_scores[:, count:][is_new] = new_ids, new_scores
    # A stable sort merges the two sorted runs in one pass. Ids are only needed to break ties between the runs.
    sort_keys = -_score_sort_keys(all_scores, decimals)
    order = np.argsort(sort_keys, kind="stable")
    merged_keys = np.take_along_axis(sort_keys, order, axis=1)
    is_old = order < count
    has_tie = (
        (merged_keys[:, :-1] == merged_keys[:, 1:]) & is_old[:, :-1] & ~is_old[:, 1:]
    ).any(axis=1)
    order[has_tie] = np.lexsort((all_ids[has_tie], sort_keys[has_tie]))
    ids[rows], scores[rows] = (
        np.take_along_axis(values, order[:, :count], axis=1)
        for values in (all_ids, all_scores)
    )


def top_k_across_blocks(
    users: pa.Table,
    movie_blocks: Iterable[pa.Table],
    count: int,
    decimals: int | None,
    bound: DotProductBound | None,
) -> pa.Table:
    """Compute ``top_k_movies`` over several blocks in turn, pruning scores below each user's current k-th best."""
    ids = np.zeros((len(users), count), np.int64)
    scores = np.full((len(users), count), -np.inf)
    for searcher in map(_make_searcher_factory(users, count, bound), movie_blocks):
        for chunk in searcher.chunks(users):
            block_top_k = searcher.best(
                users[chunk].append_column("floor", pa.array(scores[chunk, -1].copy())),
                decimals,
            )
            _merge_top_k(ids[chunk], scores[chunk], block_top_k, decimals)
    is_filled = scores > -np.inf
    lengths = is_filled.sum(axis=1)
    list_columns = {
        "movie_ids": to_list_array(lengths, ids[is_filled]),
        "scores": to_list_array(lengths, scores[is_filled]),
    }
    return pa.table({"user_id": users["user_id"]} | list_columns)
