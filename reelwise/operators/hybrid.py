"""Hybrid ranking: re-rank model candidates by content similarity and recency.

Each user has at most ``NUM_CANDIDATES`` candidates. They stay in a per-user ``entries`` array until they are ranked,
so filtering, normalizing and sorting them requires no shuffle. The steps also accept one row per candidate.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, struct, transform

from reelwise.functions.scores import SCORE_DECIMALS
from reelwise.functions.vectors import l2_normalize
from reelwise.kernels.bounds import SORTED_MAGNITUDE_BOUND
from reelwise.operators.collaborative import DEFAULT_TOP_K
from reelwise.operators.content import MovieContent
from reelwise.operators.history import get_last_activity, recency
from reelwise.operators.skew import spread_join
from reelwise.operators.top_movies import flatten, compute_top_k_lists
from reelwise.operators.user_histories import UserHistories
from reelwise.session import run_concurrently
from reelwise.sources.models import FactorModel
from reelwise.workspace import materialize

NUM_CANDIDATES = 100
YEARS_AFTER_LAST_ACTIVITY = 1
SIGNAL_COLUMNS = ["norm_rating", "similarity", "recency"]


@dataclass(frozen=True)
class SignalWeights:
    """Weights of the three signals in the final score."""

    model: float = 0.6
    content: float = 0.2
    recency: float = 0.2

    def score(self, prefix: str = "") -> str:
        """Return the SQL expression for the weighted sum of the signal columns, with an optional column prefix."""
        return " + ".join(
            f"{weight}D * {prefix}{signal}"
            for weight, signal in zip(astuple(self), SIGNAL_COLUMNS)
        )


def get_model_candidates(
    histories: UserHistories, model: FactorModel, unseen_only: bool = False
) -> DataFrame:
    """Materialize the model's candidate lists for the users in ``histories``, optionally excluding rated movies."""
    users = model.users.join(histories.users, "user_id", "left_semi")
    candidates = compute_top_k_lists(
        users,
        model.movies,
        NUM_CANDIDATES,
        exclude=histories.rated_lists() if unseen_only else None,
    )
    return materialize(candidates, "candidates")


def collect_entries(candidates: DataFrame) -> DataFrame:
    """Collect each user's candidates into an ``entries`` array, unless that column already exists."""
    if "entries" in candidates.columns:
        return candidates
    entry = struct(*candidates.drop("user_id").columns)
    return candidates.groupBy("user_id").agg(collect_list(entry).alias("entries"))


def explode_entries(df: DataFrame) -> DataFrame:
    """Explode ``entries`` into one row per entry, with its zero-based position as ``place``."""
    # With a non-outer explode, Spark would evaluate each array a second time to check whether it is empty.
    exploded = df.selectExpr("user_id", "posexplode_outer(entries) AS (place, entry)")
    return exploded.filter("place IS NOT NULL").select("user_id", "place", "entry.*")


def apply_release_limit(candidates: DataFrame) -> DataFrame:
    """Drop candidates whose ``year`` is too long after the user's ``last_year``, and add ``norm_rating``.

    ``norm_rating`` is the prediction divided by the user's maximum remaining prediction, or by 1 if that is 0.
    """
    if "entries" in candidates.columns:
        eligible_entries = expr(
            f"filter(entries, entry -> entry.year <= last_year + {YEARS_AFTER_LAST_ACTIVITY})"
        )
        filtered = candidates.withColumn("entries", eligible_entries).selectExpr(
            "*", "array_max(entries.predicted) AS best"
        )
        scale = expr("if(best = 0, 1, best)")
        normalized = transform(
            "entries",
            lambda entry: entry.withField("norm_rating", entry["predicted"] / scale),
        )
        return filtered.withColumn("entries", normalized).drop("best")
    max_predicted = "max(predicted) OVER (PARTITION BY user_id)"
    filtered = candidates.filter(
        f"year <= last_year + {YEARS_AFTER_LAST_ACTIVITY}"
    ).selectExpr("*", f"{max_predicted} AS best")
    return filtered.selectExpr(
        "*", "predicted / if(best = 0, 1, best) AS norm_rating"
    ).drop("best")


def filter_by_release_year(
    candidates: DataFrame, history: DataFrame, years: DataFrame
) -> DataFrame:
    """Join candidate lists with each user's last activity and each movie's ``year``, then ``apply_release_limit``."""
    with_activity = materialize(
        candidates.repartition("user_id").join(get_last_activity(history), "user_id"),
        "candidates",
    )
    with_year = spread_join(
        flatten(with_activity),
        years.select("movie_id", "year"),
        "movie_id",
        spread_by="user_id",
    )
    return apply_release_limit(
        with_year.select("user_id", "movie_id", "predicted", "year", "last_year")
    )


def blend_signals(
    signals: DataFrame, weights: SignalWeights = SignalWeights()
) -> DataFrame:
    """Return one row per candidate with its ``final_score`` and per-user ``rank``, breaking ties by lowest movie id."""
    sort_key = f"rint(({weights.score('entry.')}) * 1e{SCORE_DECIMALS}) AS score, ~entry.movie_id AS tie"
    sorted_entries = f"sort_array(transform(entries, entry -> struct({sort_key}, entry AS entry)), false).entry AS entries"
    return explode_entries(
        collect_entries(signals).selectExpr("user_id", sorted_entries)
    ).selectExpr(
        "user_id",
        "movie_id",
        "place + 1 AS rank",
        "predicted",
        *SIGNAL_COLUMNS,
        f"{weights.score()} AS final_score",
    )


@dataclass(frozen=True)
class HybridRanker:
    """Ranks movies for the users in a rating history.

    When evaluating on held-out ratings, exclude them from the history to avoid leakage: they are a user's
    latest ratings and would get the highest recency.
    """

    histories: UserHistories
    content: MovieContent

    @classmethod
    def of(
        cls, ratings: DataFrame, catalog: DataFrame, is_distinct: bool = False
    ) -> "HybridRanker":
        steps = [
            lambda: UserHistories.of(ratings, is_distinct),
            lambda: MovieContent.of(catalog),
        ]
        return cls(*run_concurrently(ratings.sparkSession, *steps))

    def candidates(self, model: FactorModel, unseen_only: bool = False) -> DataFrame:
        return get_model_candidates(self.histories, model, unseen_only)

    def similarities(self, candidates: DataFrame) -> DataFrame:
        """Return each candidate's cosine similarity to the user's profile, or 0 if either is a zero vector."""
        enriched = self.content.describe(candidates, self.histories, NUM_CANDIDATES)
        return explode_entries(enriched).select("user_id", "movie_id", "similarity")

    def signals(self, candidates: DataFrame) -> DataFrame:
        """Return per-user ``entries`` within the release limit, each with its prediction and ``SIGNAL_COLUMNS``."""

        def build_signals(entry: Column) -> Column:
            fields = (
                entry[name].alias(name)
                for name in ("movie_id", "predicted", "norm_rating", "similarity")
            )
            return struct(*fields, recency(rated_at=entry["rated_at"]).alias("recency"))

        eligible = apply_release_limit(
            self.content.describe(candidates, self.histories, NUM_CANDIDATES)
        )
        return eligible.select(
            "user_id", transform("entries", build_signals).alias("entries")
        )

    def recommend(
        self,
        model: FactorModel,
        unseen_only: bool = False,
        weights: SignalWeights = SignalWeights(),
    ) -> DataFrame:
        """Return each user's eligible candidates with their signals, final score and rank."""
        return blend_signals(self.signals(self.candidates(model, unseen_only)), weights)

    def recommend_by_content(self, count: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the unrated movies within the release limit most similar to each user's profile. Needs no model."""
        profiles = materialize(
            self.content.profiles(self.histories).filter("last_year IS NOT NULL"),
            "profiles",
        )
        max_year = f"last_year + {YEARS_AFTER_LAST_ACTIVITY} AS max_year"
        users = profiles.select(
            "user_id", l2_normalize("total").alias("features"), expr(max_year)
        )
        movies = self.content.unit_vectors().filter("year IS NOT NULL")
        top_k = compute_top_k_lists(
            users,
            movies,
            count,
            self.histories.rated_lists(),
            SCORE_DECIMALS,
            bound=SORTED_MAGNITUDE_BOUND,
        )
        return flatten(top_k, "similarity").filter("similarity > 0")
