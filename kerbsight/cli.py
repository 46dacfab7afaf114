"""CLI with one subcommand per job. Run `python -m kerbsight <command> --help` for usage."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbsight.errors import KerbsightError
from kerbsight.frames import Sources, create_literal_df
from kerbsight.jobs import incremental, preparation, serving, training
from kerbsight.operators.forecaster import Fold, build_examples
from kerbsight.operators.forest import DEFAULT_FOREST, ForestSettings
from kerbsight.operators.requests import DEFAULT_PROFILE, SEARCH_DEPTHS
from kerbsight.operators.runs import get_model_readiness
from kerbsight.plans.catalog import named_queries
from kerbsight.schemas import (
    CONTEXT_FEATURES,
    OBSERVATIONS,
    REQUEST_SCHEMA,
    ROADS,
    WEATHER,
    Feed,
)
from kerbsight.sources.exports import read_delivery
from kerbsight.sources.model_store import ModelStore
from kerbsight.sources.scratch import new_folder
from kerbsight.sources.sinks import as_json, read_result, replace_table
from kerbsight.sources.tables import READERS, SourcePaths, read_feed, read_sources
from kerbsight.streaming import answering, readers, service, upkeep
from kerbsight.streaming.runner import AVAILABLE_NOW, Trigger

log = logging.getLogger(__name__)

STORED_TABLES = {
    "observations": incremental.ObservationTable,
    "roads": incremental.RoadTable,
    "weather": incremental.WeatherTable,
    "training-table": incremental.TrainingTable,
    "profile": incremental.ProfileTable,
    "traffic": incremental.TrafficTable,
    "responses": answering.ResponseTable,
    "json-responses": answering.JsonResponseTable,
}


def feature_value(text: str) -> tuple[str, float]:
    """Parse a feature override such as `temp_c=5`."""
    name, _, value = text.partition("=")
    if name not in CONTEXT_FEATURES:
        raise ValueError(f"not a weather or road feature: {name}")
    return name, float(value)


_OPTIONS = {
    "--groundtruth": dict(required=True, help="path of the parking counts"),
    "--road-features": dict(required=True, help="path of the road rows"),
    "--weather-features": dict(required=True, help="path of the weather readings"),
    "--format": dict(choices=READERS, default="parquet", help="format of the sources"),
    "--deliveries": dict(
        help="landing folder with later CSV exports, one subfolder per feed"
    ),
    "--input": dict(required=True, help="path of the rows to process"),
    "--output": dict(required=True, help="folder of the result"),
    "--model-dir": dict(required=True, help="folder of the published models"),
    "--trees": dict(
        type=int, default=DEFAULT_FOREST.num_trees, help="trees in the forest"
    ),
    "--depth": dict(
        type=int, default=DEFAULT_FOREST.max_depth, help="greatest depth of a tree"
    ),
    "--max-training-rows": dict(
        type=int, help="fit the forest to a sample of about this size"
    ),
    "--cutoff": dict(
        type=date.fromisoformat, help="hold out from this date on, not by hash"
    ),
    "--week-start": dict(
        type=date.fromisoformat, required=True, help="first day to forecast"
    ),
    "--assume": dict(
        type=feature_value,
        action="append",
        default=[],
        metavar="FEATURE=VALUE",
        help="replace a default weather or road value",
    ),
    "--iso-weekday": dict(
        action="store_true", help="number request weekdays from Monday"
    ),
    "--as-received": dict(
        action="store_true", help="use the model of each request's arrival time"
    ),
    "--once": dict(action="store_true", help="process what has arrived, then stop"),
    "--profile": dict(
        choices=SEARCH_DEPTHS, default=DEFAULT_PROFILE, help="depth of the search"
    ),
    "--save-to": dict(
        help="write the result to this folder, instead of showing its first rows"
    ),
    "segment": dict(help="id of the target segment"),
    "time": dict(help="ISO 8601 time of arrival"),
    "kind": dict(choices=STORED_TABLES, help="what the folder holds"),
    "query": dict(choices=named_queries(), metavar="query", help="one of %(choices)s"),
    "data_dir": dict(help="folder with one <name>.parquet per table"),
}
_PATH_OPTIONS = ("--groundtruth", "--road-features", "--weather-features")
_SOURCE_OPTIONS = (*_PATH_OPTIONS, "--format", "--deliveries")
_FOREST_OPTIONS = ("--trees", "--depth", "--max-training-rows")
_SERVING_OPTIONS = ("--model-dir", "--input", "--output", "--assume", "--iso-weekday")

type Command = Callable[[SparkSession, Namespace], int | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected subcommand and return its exit code."""
    parser = ArgumentParser(
        prog="kerbsight", description="Street-parking occupancy forecasts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbsight").setLevel(logging.INFO)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        return args.run(spark, args) or 0
    except KerbsightError as error:
        log.error("%s", error)
        return 1


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@_register_command(*_PATH_OPTIONS, "--output")
def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Load the three CSV feeds into cleaned tables, and account for every line."""
    preparation.load_exports(spark, _get_source_paths(args), args.output).show()


@_register_command(*_SOURCE_OPTIONS, "--output")
def build_training_table(spark: SparkSession, args: Namespace) -> None:
    """Clean and merge the three sources."""
    preparation.build_training_table(spark, _get_source_paths(args), args.output)


@_register_command(*_SOURCE_OPTIONS, "--output")
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write out the source rows that cleaning discards, with the reason."""
    preparation.quarantine_rejected(spark, _get_source_paths(args), args.output)


@_register_command(*_SOURCE_OPTIONS, *_FOREST_OPTIONS, "--cutoff", "--output")
def backtest(spark: SparkSession, args: Namespace) -> None:
    """Forecast held-out rows, and report the AUC and the feature importances."""
    raw_sources = read_sources(spark, _get_source_paths(args))
    fold = (
        Fold.by_time(build_examples(raw_sources), args.cutoff)
        if args.cutoff
        else Fold.by_hash(raw_sources)
    )
    training.run_backtest(fold, args.output, _get_forest_settings(args))


@_register_command(*_SOURCE_OPTIONS, *_FOREST_OPTIONS, "--model-dir")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Train on the current sources, and publish the model as a new version."""
    training.refresh_model(
        spark, _get_source_paths(args), args.model_dir, _get_forest_settings(args)
    )


@_register_command("--model-dir")
def status(spark: SparkSession, args: Namespace) -> int:
    """Print whether a model is ready and when it was trained; exit with 1 if none is."""
    return _print_single_row(
        get_model_readiness(ModelStore(spark, args.model_dir).runs())
    )


@_register_command(
    "--model-dir", "segment", "time", "--profile", "--assume", "--iso-weekday"
)
def ask(spark: SparkSession, args: Namespace) -> int:
    """Print the response to a single request; exit with 1 if it has no answer."""
    fields = (args.segment, args.time, args.profile)
    request_df = create_literal_df(spark, [(0, None, *fields)], REQUEST_SCHEMA)
    return _print_single_row(
        _answer_requests(request_df, new_folder(spark, "response"), args).drop(
            "request_id"
        )
    )


@_register_command(*_SERVING_OPTIONS)
def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer a Parquet table of requests."""
    _answer_requests(spark.read.parquet(args.input), args.output, args)


@_register_command("--model-dir", "--input", "--output", "--assume")
def answer_json(spark: SparkSession, args: Namespace) -> None:
    """Answer a Parquet table of raw JSON bodies with a folder of JSON responses."""
    recommender = ModelStore(spark, args.model_dir).recommender(
        overrides=dict(args.assume)
    )
    serving.write_json_responses(
        recommender, spark.read.parquet(args.input), args.output
    )


@_register_command("--model-dir", "--week-start", "--output", "--assume")
def forecast_week(spark: SparkSession, args: Namespace) -> None:
    """Forecast every known segment for each hour of a week."""
    serving.forecast_week(
        spark, args.model_dir, args.week_start, args.output, dict(args.assume)
    )


@_register_command("--model-dir", "--input", "--output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Forecast the output of build-training-table, each row in its real context."""
    serving.score_observations(
        args.model_dir, read_result(spark, args.input), args.output
    )


@_register_command("--input", "--format", "--output")
def add_observations(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of counts into the stored observation table."""
    incremental.ObservationTable(spark, args.output).add(
        _read_batch(spark, OBSERVATIONS, args)
    )


@_register_command("--input", "--format", "--output")
def add_roads(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of road rows into the stored road table."""
    incremental.RoadTable(spark, args.output).add(_read_batch(spark, ROADS, args))


@_register_command(*_SOURCE_OPTIONS, "--output")
def extend_training_table(spark: SparkSession, args: Namespace) -> None:
    """Append what a batch of the three sources adds to the stored training table."""
    incremental.TrainingTable(spark, args.output).add(
        read_sources(spark, _get_source_paths(args))
    )


@_register_command(*_SOURCE_OPTIONS, "--output")
def update_profile(spark: SparkSession, args: Namespace) -> None:
    """Upsert the cells of the stored profile that a batch of the three sources changes."""
    incremental.ProfileTable(spark, args.output).add(
        read_sources(spark, _get_source_paths(args))
    )


@_register_command("kind", "--output")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the batches of a stored table into one snapshot, and print the folders it frees."""
    ledger = STORED_TABLES[args.kind](spark, args.output).ledger
    ledger.compact()
    print(*ledger.superseded(), sep="\n")


@_register_command("--input", "--output", "--once")
def stream_weather(spark: SparkSession, args: Namespace) -> None:
    """Keep a clean weather table from CSV files as they land."""
    weather_df = readers.stream_export(spark, WEATHER, args.input)
    table = incremental.WeatherTable(spark, args.output)
    upkeep.maintain_weather_table(
        weather_df, table, _get_trigger(args)
    ).awaitTermination()


@_register_command(*_PATH_OPTIONS, "--output", "--once")
def stream_training_table(spark: SparkSession, args: Namespace) -> None:
    """Keep the training table current from Parquet files of counts and weather as they land."""
    raw_sources = Sources(
        readers.stream_table(spark, OBSERVATIONS, args.groundtruth),
        read_feed(spark, ROADS, args.road_features),
        readers.stream_table(spark, WEATHER, args.weather_features),
    )
    table = incremental.TrainingTable(spark, args.output)
    upkeep.maintain_training_table(
        raw_sources, table, _get_trigger(args)
    ).awaitTermination()


@_register_command(*_PATH_OPTIONS, "--output", "--once")
def stream_profile(spark: SparkSession, args: Namespace) -> None:
    """Keep the occupancy profile current from Parquet files of counts as they land."""
    raw_sources = Sources(
        readers.stream_table(spark, OBSERVATIONS, args.groundtruth),
        read_feed(spark, ROADS, args.road_features),
        read_feed(spark, WEATHER, args.weather_features),
    )
    table = incremental.ProfileTable(spark, args.output)
    upkeep.maintain_profile(raw_sources, table, _get_trigger(args)).awaitTermination()


@_register_command("--input", "--output", "--once")
def stream_traffic(spark: SparkSession, args: Namespace) -> None:
    """Keep hourly counts of calls from Parquet files of queue messages as they land."""
    messages_df = readers.stream_messages(spark, args.input)
    table = incremental.TrafficTable(spark, args.output)
    upkeep.maintain_traffic_counts(
        messages_df, table, _get_trigger(args)
    ).awaitTermination()


@_register_command(*_SERVING_OPTIONS, "--as-received", "--once")
def stream_answers(spark: SparkSession, args: Namespace) -> None:
    """Answer Parquet files of requests as they land."""
    requests_df = readers.stream_requests(spark, args.input)
    answering.start_response_stream(
        args.model_dir,
        requests_df,
        args.output,
        as_received=args.as_received,
        **_get_serving_kwargs(args),
    ).awaitTermination()


@_register_command(*_SERVING_OPTIONS, "--once")
def stream_json_answers(spark: SparkSession, args: Namespace) -> None:
    """Answer Parquet files of raw JSON bodies as they land, with one JSON response per message."""
    messages_df = readers.stream_messages(spark, args.input)
    query = answering.start_json_response_stream(
        args.model_dir, messages_df, args.output, **_get_serving_kwargs(args)
    )
    query.awaitTermination()


@_register_command(
    *_SOURCE_OPTIONS, *_FOREST_OPTIONS, "--model-dir", "--input", "--output", "--once"
)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Train a model, then answer requests as they land and retrain every hour."""
    requests_df = readers.stream_requests(spark, args.input)
    service.start_service(
        _get_source_paths(args),
        args.model_dir,
        requests_df,
        args.output,
        settings=_get_forest_settings(args),
        trigger=_get_trigger(args),
    ).await_termination()


@_register_command("query", "data_dir", "--save-to")
def report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries over a data folder."""
    result_df = named_queries()[args.query](spark, args.data_dir)
    if args.save_to:
        replace_table(result_df, args.save_to)
    else:
        result_df.show(truncate=False)


def _get_source_paths(args: Namespace) -> SourcePaths:
    source_options = {
        name: value
        for name, value in vars(args).items()
        if name in ("format", "deliveries")
    }
    return SourcePaths(
        args.groundtruth, args.road_features, args.weather_features, **source_options
    )


def _get_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(
        args.trees, args.depth, max_training_rows=args.max_training_rows
    )


def _get_trigger(args: Namespace) -> Trigger:
    return AVAILABLE_NOW if args.once else None


def _get_serving_kwargs(args: Namespace) -> dict:
    return dict(
        overrides=dict(args.assume),
        iso_weekday=args.iso_weekday,
        trigger=_get_trigger(args),
    )


def _read_batch(spark: SparkSession, feed: Feed, args: Namespace) -> DataFrame:
    """Read CSV input as a delivery with arrival times, and any other format as an initial load."""
    if args.format == "csv":
        return read_delivery(spark, feed, args.input)
    return read_feed(spark, feed, args.input, args.format)


def _answer_requests(
    requests_df: DataFrame, output_path: str, args: Namespace
) -> DataFrame:
    return serving.answer_requests(
        args.model_dir,
        requests_df,
        output_path,
        context=dict(args.assume),
        iso_weekday=args.iso_weekday,
    )


def _print_single_row(result_df: DataFrame) -> int:
    """Print a single-row DataFrame as JSON. Return exit code 0 if its `status` is `ok`, else 1."""
    row_json, row_status = result_df.select(as_json(result_df), "status").first()
    print(row_json)
    return int(row_status != "ok")
