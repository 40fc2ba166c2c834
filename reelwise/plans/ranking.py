"""Queries on the hybrid ranking, its components and its evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwise.jobs import batch_recommend, dashboard, preprocess
from reelwise.jobs.delivery import RecommenderStore, in_deliveries
from reelwise.operators import catalog, evaluation, history, hybrid, serving, users
from reelwise.operators.collaborative import (
    DEFAULT_TOP_K,
    ratings_of_unknown_users,
    recommend_top_k,
)
from reelwise.operators.content import MovieContent
from reelwise.operators.hybrid import HybridRanker
from reelwise.operators.top_movies import flatten
from reelwise.operators.user_histories import UserHistories
from reelwise.plans.catalog import build_catalog_from_tables
from reelwise.session import run_concurrently
from reelwise.sources.models import FactorModel
from reelwise.sources.tables import Tables
from reelwise.sources.user_store import UserStore
from reelwise.workspace import materialize, output_path


def _build_ranker(tables: Tables) -> HybridRanker:
    """Build a ranker from the full rating history."""
    return HybridRanker.of(tables["ratings"], build_catalog_from_tables(tables))


def _compute_hybrid_ranking(tables: Tables) -> DataFrame:
    return _build_ranker(tables).recommend(FactorModel.from_tables(tables))


def _generate_candidates(tables: Tables) -> DataFrame:
    return recommend_top_k(
        FactorModel.from_tables(tables), hybrid.NUM_CANDIDATES, users=tables["ratings"]
    )


def _materialize_split(tables: Tables) -> DataFrame:
    return materialize(history.split_chronologically(tables["ratings"]), "split")


def _split_with_histories(tables: Tables) -> tuple[DataFrame, UserHistories]:
    """Return the train/test split and the user histories built from its training rows."""
    split_df = _materialize_split(tables)
    return split_df, UserHistories.of(split_df.filter("is_train"), is_distinct=True)


def _split_with_ranker(tables: Tables) -> tuple[DataFrame, HybridRanker]:
    """Return the train/test split and a ranker that uses only its training rows as history."""
    (split_df, histories), content = run_concurrently(
        tables.spark,
        lambda: _split_with_histories(tables),
        lambda: MovieContent.of(build_catalog_from_tables(tables)),
    )
    return split_df, HybridRanker(histories, content)


def release_year_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates released at most a year after the user's last activity, with normalised predictions."""
    tables = Tables(spark, data_dir)
    return hybrid.filter_by_release_year(
        _generate_candidates(tables),
        tables["ratings"],
        catalog.movie_info(tables["movies"]),
    )


def content_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity between the user's profile and each candidate present in the catalog."""
    tables = Tables(spark, data_dir)
    ranker = _build_ranker(tables)
    return ranker.similarities(ranker.candidates(FactorModel.from_tables(tables)))


def hybrid_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each user's candidates by prediction, content similarity and recency, and store the results by user."""
    ranked_df = _compute_hybrid_ranking(Tables(spark, data_dir))
    return UserStore.write(
        ranked_df, output_path(spark, output_dir, "hybrid_lists"), clustered=True
    ).rows()


def stored_recommendation_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the hybrid recommendations and serve them with each dashboard request's sort order and page size."""
    tables = Tables(spark, data_dir)
    recommendations_df = hybrid_recommend(spark, data_dir, output_dir)
    return serving.stored_pages(
        tables["dashboard_requests"],
        recommendations_df,
        catalog.clean_titles(tables["movies"]),
    )


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated movies by hybrid score."""
    tables = Tables(spark, data_dir)
    top_k_df = (
        _build_ranker(tables)
        .recommend(FactorModel.from_tables(tables), unseen_only=True)
        .filter(f"rank <= {DEFAULT_TOP_K}")
    )
    enriched_df = serving.with_movie_details(
        top_k_df, catalog.clean_titles(tables["movies"])
    )
    return enriched_df.select(
        "user_id", "rank", "movie_id", "title", "predicted", "similarity", "final_score"
    )


def cold_user_content_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated movies by content similarity to cold-start users with ratings but no factor vector."""
    tables = Tables(spark, data_dir)
    ratings_df = materialize(
        ratings_of_unknown_users(tables["ratings"], FactorModel.from_tables(tables)),
        "cold-ratings",
    )
    top_k_df = HybridRanker.of(
        ratings_df, build_catalog_from_tables(tables)
    ).recommend_by_content()
    enriched_df = serving.with_movie_details(
        top_k_df, catalog.clean_titles(tables["movies"])
    )
    return enriched_df.select("user_id", "rank", "movie_id", "title", "similarity")


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with a presence flag per source and their hybrid recommendation count."""
    tables = Tables(spark, data_dir)
    sources = {
        "has_ratings": tables["ratings"],
        "has_tags": tables["movie_tags"],
        "in_stream": tables["rating_events"],
        "in_model": tables["user_factors"],
    }
    # Blending only reorders the candidates that pass the release year filter, so it is not needed to count them.
    return users.build_user_directory(sources, release_year_gate(spark, data_dir))


def hybrid_precision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the held-out ratings by user, and compute each user's precision@10 against them."""
    tables = Tables(spark, data_dir)
    path = output_path(spark, output_dir, "held_out")
    model = FactorModel.from_tables(tables)
    split_df, content = run_concurrently(
        spark,
        lambda: _materialize_split(tables),
        lambda: MovieContent.of(build_catalog_from_tables(tables)),
    )
    ranked_df, held_out_store = run_concurrently(
        spark,
        lambda: HybridRanker(
            UserHistories.of(split_df, is_distinct=True), content
        ).recommend(model),
        lambda: UserStore.write(history.get_held_out_rows(split_df), path),
    )
    return evaluation.precision_per_user(
        ranked_df, held_out_store.rows()
    ).withColumnRenamed("precision", "precision_at_ten")


def relevant_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out ratings of 3 or more whose movie is in the user's hybrid top 10."""
    tables = Tables(spark, data_dir)
    ranked_df, split_df = run_concurrently(
        spark,
        lambda: _compute_hybrid_ranking(tables),
        lambda: history.split_chronologically(tables["ratings"]),
    )
    return evaluation.relevant_hits(ranked_df, split_df)


def precision_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean precision@10 of the model alone and the hybrid ranking with and without held-out history."""
    tables = Tables(spark, data_dir)
    full_ranker, (split_df, train_histories), candidates_df = run_concurrently(
        spark,
        lambda: _build_ranker(tables),
        lambda: _split_with_histories(tables),
        lambda: materialize(_generate_candidates(tables), "candidates"),
    )
    train_ranker = HybridRanker(train_histories, full_ranker.content)
    rankings = {
        "model_only": flatten(candidates_df),
        "hybrid_all_history": hybrid.blend_signals(full_ranker.signals(candidates_df)),
        "hybrid_train_history": hybrid.blend_signals(
            train_ranker.signals(candidates_df)
        ),
        "hybrid_train_unseen": train_ranker.recommend(
            FactorModel.from_tables(tables), unseen_only=True
        ),
    }
    return evaluation.compare_rankings(rankings, split_df)


def hybrid_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 21 weightings of the three signals by held-out precision@10, using only training history."""
    tables = Tables(spark, data_dir)
    split_df, ranker = _split_with_ranker(tables)
    return evaluation.search_weights(
        ranker.signals(ranker.candidates(FactorModel.from_tables(tables))), split_df
    )


def content_recipe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare held-out precision@10 across tokenisation options: field prefixes and empty-token removal."""
    tables = Tables(spark, data_dir)
    split_df, histories = _split_with_histories(tables)
    return evaluation.search_recipes(
        build_catalog_from_tables(tables),
        histories,
        FactorModel.from_tables(tables),
        split_df,
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, NDCG and hit rate of the unseen-movie ranking at the dashboard's page sizes."""
    tables = Tables(spark, data_dir)
    split_df, ranker = _split_with_ranker(tables)
    return evaluation.ranking_metrics(
        ranker.recommend(FactorModel.from_tables(tables), unseen_only=True), split_df
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each movie's appearances in hybrid top-10 lists and the users who rated it."""
    tables = Tables(spark, data_dir)
    ranker = _build_ranker(tables)
    ranked_df = ranker.recommend(FactorModel.from_tables(tables))
    return evaluation.exposure(
        ranked_df, ranker.histories, catalog.clean_titles(tables["movies"])
    )


def recommend_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch recommender and return its mean precision and the row counts of its four outputs."""
    return batch_recommend.run_on_tables(
        spark, data_dir, output_path(spark, output_dir, "recommend_run")
    ).summary()


def tuned_recommend_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch recommender on CSV input with a tuned or reloaded model.

    Return the stored recommendations with the model's hyperparameters and mean precision.
    """
    run_dir = output_path(spark, output_dir, "tuned_recommend_run")
    preprocess.export_raw_tables(Tables(spark, data_dir), f"{run_dir}/raw")
    exports = batch_recommend.run_on_csv(
        spark, f"{run_dir}/raw", f"{run_dir}/model", run_dir, line_end="\n"
    )
    hyperparams = exports.model.settings
    return exports.lists.rows().withColumns(
        {
            "factor_rank": lit(hyperparams["rank"]),
            "max_iter": lit(hyperparams["sweeps"]),
            "reg_param": lit(hyperparams["regularisation"]),
            "mean_precision": exports.precision().select("mean_precision").scalar(),
        }
    )


def dashboard_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the batch recommender, and build the dashboard's user list, word cloud and network from its exports."""
    run_dir = output_path(spark, output_dir, "recommend_run")
    batch_recommend.run_on_tables(spark, data_dir, run_dir)
    return dashboard.panels(spark, run_dir)


def delivery_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Ingest the uploaded files in incremental batches, and return each user's updated top 10 with previous ranks."""
    tables = Tables(spark, data_dir)
    store = RecommenderStore(
        spark,
        output_path(spark, output_dir, "delivery_run"),
        FactorModel.from_tables(tables),
    )
    store = store.with_candidates()
    initial_df = store.start(
        tables["ratings"], tables["movies"], tables["movie_tags"]
    ).rows()
    previous_ranks_df = materialize(
        initial_df.selectExpr("user_id", "movie_id", "rank AS previous_rank"),
        "earlier-ranks",
    )
    for lines_df in in_deliveries(tables["upload_lines"], deliveries):
        store.apply(lines_df)
    top_k_df = (
        store.lists()
        .rows()
        .filter(f"rank <= {DEFAULT_TOP_K}")
        .join(previous_ranks_df, history.USER_MOVIE_KEY, "left")
    )
    enriched_df = serving.with_movie_details(top_k_df, store.catalog())
    return enriched_df.select(
        "user_id", "rank", "movie_id", "title", "final_score", "previous_rank"
    )
