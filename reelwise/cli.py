"""Command-line interface: ``python -m reelwise``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import batch_recommend, dashboard, end_to_end, preprocess
from reelwise.jobs.delivery import RecommenderStore
from reelwise.operators import keywords
from reelwise.operators.recommendation_log import Deployment, top_of_log
from reelwise.plans import (
    audits,
    catalog,
    files,
    interactions,
    network,
    ranking,
    saved_model,
    streams,
    training,
)
from reelwise.session import build_session
from reelwise.sources.messages import decode_rating_files
from reelwise.sources.models import FactorModel
from reelwise.sources.tables import Tables, replace_table
from reelwise.sources.user_store import UserStore
from reelwise.streaming import feeds
from reelwise.streaming.ingest import MovieMessageIngest
from reelwise.streaming.recommend import RecommendationLogger, stored_log

QUERY_MODULES = [
    files,
    catalog,
    interactions,
    audits,
    saved_model,
    training,
    ranking,
    network,
    streams,
]


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that have a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query. With --output, save its output files and result to that directory."""
    query = discover_queries()[options.name]
    available_kwargs = {"output_dir": options.output, "export_dir": options.exports}
    query_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in available_kwargs
    }
    result = query(spark, options.input, **query_kwargs)
    return (
        replace_table(result, f"{options.output}/results/{options.name}")
        if options.output
        else result
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run the preprocessing, training and recommendation stages, or just one of them."""
    return end_to_end.run(
        spark, options.input, options.output, options.mode, options.user_id
    )


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the timeline, ratings, movie list and catalog from raw CSV files."""
    overwrite = not options.keep_existing
    multiline = not options.single_line
    outputs = preprocess.preprocess(
        spark, options.input, options.output, overwrite, line_breaks=multiline
    )
    return preprocess.summarise_outputs(outputs)


def _recommend(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank with the saved model, measure precision and export the dashboard's files."""
    return batch_recommend.run_on_tables(
        spark, options.input, options.output, options.model
    ).summary()


def _from_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Preprocess raw CSV files, load or tune a model, then rank and export."""
    paths = options.input, options.model, options.output
    return batch_recommend.run_on_csv(
        spark, *paths, options.retrain, line_breaks=not options.single_line
    ).summary()


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the dashboard's panels from the batch recommender's exports."""
    stop_words = (
        keywords.english_stop_words()
        if options.english_stop_words
        else keywords.STOP_WORDS
    )
    panels = dashboard.panels(spark, options.exports, stop_words)
    return (
        replace_table(panels, f"{options.output}/panels") if options.output else panels
    )


def _load_model(tables: Tables, options: argparse.Namespace) -> FactorModel:
    return (
        FactorModel.load(tables.spark, options.model)
        if options.model
        else FactorModel.from_tables(tables)
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge uploaded lines into the stored tables, refresh recommendations and show all lines rejected so far."""
    tables = Tables(spark, options.input)
    store = RecommenderStore(spark, options.output, _load_model(tables, options))
    if options.start:
        store.start(tables["ratings"], tables["movies"], tables["movie_tags"])
    store.apply(tables["upload_lines"])
    return store.bad_lines()


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Log recommendations for the users in the rating stream."""
    tables = Tables(spark, options.input)
    if options.event_files:
        events = decode_rating_files(feeds.event_files(spark, options.event_files))
    else:
        events = tables.stream("rating_events")
    deployment = Deployment(options.model or "saved", _load_model(tables, options))
    return RecommendationLogger(
        spark, options.output, [deployment], tables["movies"]
    ).run(events, options.keep_running)


def _log_top(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the ten highest predictions in a stream's stored log, overall or for one user."""
    return top_of_log(stored_log(spark, options.stream).read(), user_id=options.user_id)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish all movies to a Kafka topic."""
    feeds.publish_to_kafka(
        Tables(spark, options.input)["movies"], options.servers, options.topic
    )


def _consume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Consume movie messages from a Kafka topic and store them as typed records."""
    messages = feeds.read_kafka_messages(spark, options.servers, options.topic)
    return MovieMessageIngest(spark, options.output).run(messages, options.keep_running)


def _user(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the stored recommendations or held-out ratings for one user."""
    return UserStore.open(spark, options.store).rows_of(options.user_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Movie recommendation analytics on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, action: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in required_options:
            subparser.add_argument(option, required=True)
        return subparser

    query_parser = add_command("query", _query, "--input")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("--output")
    query_parser.add_argument(
        "--exports",
        help="an earlier output folder whose similarity network the graph views reuse",
    )

    run_parser = add_command("run", _run, "--input", "--output")
    run_parser.add_argument("--mode", choices=end_to_end.MODES, default="all")
    run_parser.add_argument("--user-id", type=int, help="recommend for this user only")

    preprocess_parser = add_command("preprocess", _preprocess, "--input", "--output")
    preprocess_parser.add_argument(
        "--keep-existing", action="store_true", help="skip finished outputs"
    )
    from_csv_parser = add_command(
        "from-csv", _from_csv, "--input", "--model", "--output"
    )
    from_csv_parser.add_argument(
        "--retrain", action="store_true", help="tune a model even if one is saved"
    )
    for csv_parser in (preprocess_parser, from_csv_parser):
        csv_parser.add_argument(
            "--single-line",
            action="store_true",
            help="no field has a line break: split the files",
        )

    recommend_parser = add_command("recommend", _recommend, "--input", "--output")
    deliver_parser = add_command("deliver", _deliver, "--input", "--output")
    deliver_parser.add_argument(
        "--start",
        action="store_true",
        help="first store the input tables and their lists",
    )
    dashboard_parser = add_command("dashboard", _dashboard, "--exports")
    dashboard_parser.add_argument("--output")
    dashboard_parser.add_argument(
        "--english-stop-words",
        action="store_true",
        help="keep common words out of the word cloud",
    )
    add_command("user", _user, "--store").add_argument("user_id", type=int)

    stream_parser = add_command("stream", _stream, "--input", "--output")
    stream_parser.add_argument(
        "--event-files",
        help="a folder of JSON event files, to read instead of the events table",
    )
    for ranking_parser in (recommend_parser, deliver_parser, stream_parser):
        ranking_parser.add_argument(
            "--model", help="a model's folder, to use instead of the factor tables"
        )
    add_command("log-top", _log_top, "--stream").add_argument("--user-id", type=int)

    add_command("publish", _publish, "--input", "--servers", "--topic")
    consume_parser = add_command(
        "consume", _consume, "--output", "--servers", "--topic"
    )
    for streaming_parser in (stream_parser, consume_parser):
        streaming_parser.add_argument(
            "--keep-running",
            action="store_true",
            help="go on with a batch every ten seconds",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    result = options.action(SparkSession.getActiveSession() or build_session(), options)
    if result is not None:
        result.show(options.show, truncate=60)
