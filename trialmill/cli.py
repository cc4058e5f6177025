"""Command-line interface: ``python -m trialmill <job> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from trialmill.errors import InputError
from trialmill.ml.model import FitSettings
from trialmill.ml.preparation import ID_FEATURES
from trialmill.operators.merge import MergeRule
from trialmill.plans import (
    datasets,
    end_to_end,
    evaluation,
    in_database,
    ingestion,
    landing,
    maintenance,
    replay,
    scoring,
    training,
)
from trialmill.plans.inputs import FILES, STAGING, STORE, Source
from trialmill.rules import CANDIDATE_MODELS, MIN_ACCURACY
from trialmill.runtime import build_session, freeing_scratch
from trialmill.schema import DELIVERY_SCHEMA, FEEDS, REQUEST_SCHEMA, SAFETY, TRIALS
from trialmill.sources.jdbc import SETTINGS_PREFIX, Database
from trialmill.sources.warehouse import Warehouse
from trialmill.streaming import events, loading
from trialmill.streaming.batches import Schedule, read_stream
from trialmill.streaming.scoring import score_stream

Job = Callable[[SparkSession, argparse.Namespace], object]

_FLAG = {"action": "store_true"}
_FIT_OPTIONS = {
    name.replace("_", "-"): {"type": int, "default": value}
    for name, value in asdict(FitSettings()).items()
}
_OPTIONS = {
    "database": {"default": "clinical", "help": "catalog database of the warehouse"},
    "feed": {"required": True, "choices": list(FEEDS)},
    "files": {"required": True, "help": "folder of delivered files"},
    "names": {
        "help": "glob of the files to take; by default those with the feed's extension"
    },
    "trial-files": {"required": True, "help": "folder of delivered trial files"},
    "safety-files": {"required": True, "help": "folder of delivered safety files"},
    "table": {"help": "target table, in place of the usual one"},
    "view-name": {"help": "view over the target table; by default <table>_view"},
    "tables": {"required": True, "nargs": "+", "help": "tables of the warehouse"},
    "prefix": {
        "default": "",
        "help": "what precedes raw_<feed>, stg_<feed> and psa_<feed>, such as a schema",
    },
    "source": {"required": True, "choices": [FILES, STAGING]},
    "format": {
        "required": True,
        "help": "csv for trials, json for safety; records to score may also be jsonl",
    },
    "location": {
        "help": "folder of the files, or a table to read in place of the warehouse's"
    },
    **{
        f"{name}-source": {"default": STORE, "choices": [FILES, STAGING, STORE]}
        for name in FEEDS
    },
    **{f"{name}-format": {"default": feed.file_format} for name, feed in FEEDS.items()},
    **{
        f"{name}-location": {"help": "folder of the files, or a table"}
        for name in FEEDS
    },
    "view": {"required": True, "help": "table or view, with its database"},
    "remote-table": {
        "required": True,
        "help": f"table in the database that {SETTINGS_PREFIX}url names",
    },
    "split-by": {
        "help": "integer column by which the table is read in parallel; by default its id"
    },
    "mode": {"default": "append", "choices": ["append", "reload", "recreate"]},
    "run-id": {
        "required": True,
        "help": "name of this run; give it again to resume after a stop",
    },
    "strict": _FLAG
    | {"help": "fail on an unreadable record instead of setting it aside"},
    "null-safe": _FLAG | {"help": "let null keys match each other"},
    "ignore-case": _FLAG | {"help": "compare keys in lower case"},
    "once-per-key": _FLAG | {"help": "insert only the first staged row of a new key"},
    "max-loads": {"type": int, "help": "stop after this many loads"},
    "input": {"required": True, "help": "folder to read"},
    "requests": {"required": True, "help": "Parquet folder of logged requests"},
    "model": {"required": True, "help": "model folder"},
    "output": {"required": True, "help": "folder to write"},
    "candidates": {
        "nargs": "+",
        "default": CANDIDATE_MODELS,
        "choices": CANDIDATE_MODELS,
    },
    "all-columns": _FLAG
    | {"help": "use every column as a feature, not only the declared ones"},
    "hashed": {
        "nargs": "*",
        "default": ID_FEATURES,
        "help": "category columns to hash instead of listing",
    },
    **_FIT_OPTIONS,
    "id-field": {
        "default": "case_id",
        "help": "field that names a record in the predictions",
    },
    "min-accuracy": {"type": float, "default": MIN_ACCURACY},
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "interval": {
        "help": "such as '1 minute'; without it the stream stops when its input is drained"
    },
}
_MERGE_OPTIONS = ("null-safe", "ignore-case", "once-per-key")
_SOURCE_OPTIONS = tuple(
    f"{name}-{suffix}" for name in FEEDS for suffix in ("source", "format", "location")
)
_STREAM_OPTIONS = ("database", "input", "checkpoint", "interval")

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


def _get_merge_rule(args: argparse.Namespace) -> MergeRule:
    return MergeRule(args.null_safe, args.ignore_case, args.once_per_key)


def _get_sources(args: argparse.Namespace) -> tuple[Source, Source]:
    return (
        Source(args.trials_source, args.trials_format, args.trials_location),
        Source(args.safety_source, args.safety_format, args.safety_location),
    )


def _get_fit_settings(args: argparse.Namespace) -> FitSettings:
    return FitSettings(**{name: getattr(args, name) for name in asdict(FitSettings())})


def _get_remote_database(spark: SparkSession) -> Database:
    if (database := Database.from_settings(spark)) is None:
        raise InputError(f"Name the database in {SETTINGS_PREFIX}url.")
    return database


def _read_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)


def _get_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.interval)


@_register_job("land", "database", "feed", "files", "names", "table")
def _land(spark, args):
    """Overwrite raw staging from a directory of source files."""
    landing.land_files(
        Warehouse(spark, args.database),
        FEEDS[args.feed],
        args.files,
        args.table,
        args.names,
    )


@_register_job("convert", "database", "files", "output")
def _convert(spark, args):
    """Convert trial CSV files to JSON lines and tab-separated text."""
    landing.export_records(
        landing.read_files(Warehouse(spark, args.database), TRIALS, args.files),
        args.output,
    )


@_register_job(
    "ingest",
    "database",
    "feed",
    "source",
    "format",
    "location",
    "run-id",
    "strict",
    *_MERGE_OPTIONS,
)
def _ingest(spark, args):
    """Append a batch to structured staging and promote new rows to the store."""
    warehouse = Warehouse(spark, args.database)
    source = Source(args.source, args.format, args.location)
    ingestion.ingest(
        warehouse,
        FEEDS[args.feed],
        source,
        args.run_id,
        args.strict,
        _get_merge_rule(args),
    )


@_register_job("promote", "database", "feed", "run-id", *_MERGE_OPTIONS)
def _promote(spark, args):
    """Insert staged rows that are not yet in the store."""
    ingestion.promote(
        Warehouse(spark, args.database),
        FEEDS[args.feed],
        args.run_id,
        _get_merge_rule(args),
    )


@_register_job("replay", "database", "feed", "max-loads")
def _backfill(spark, args):
    """Backfill pending loads in order, writing one audit row per load."""
    replay.replay_loads(
        Warehouse(spark, args.database), FEEDS[args.feed], args.max_loads
    )


@_register_job("rebuild", "database", "feed", "strict")
def _rebuild(spark, args):
    """Rebuild the store from raw staging."""
    ingestion.rebuild_store(
        Warehouse(spark, args.database), FEEDS[args.feed], strict=args.strict
    )


@_register_job("import-store", "database", "feed", "remote-table", "split-by", "strict")
def _import_store(spark, args):
    """Rebuild the store from a raw or structured table in a relational database."""
    source_df = _get_remote_database(spark).read(
        spark, args.remote_table, args.split_by
    )
    ingestion.rebuild_store(
        Warehouse(spark, args.database), FEEDS[args.feed], source_df, args.strict
    )


@_register_job("export", "view", "remote-table", "mode")
def _export(spark, args):
    """Copy a table or view to a relational database."""
    getattr(_get_remote_database(spark), args.mode)(
        spark.table(args.view), args.remote_table
    )


@_register_job("ingest-remote", "feed", "prefix", *_MERGE_OPTIONS)
def _ingest_remote(spark, args):
    """Ingest a batch using source and target tables in a relational database."""
    feed = FEEDS[args.feed]
    in_database.ingest(
        spark,
        _get_remote_database(spark),
        feed,
        in_database.FeedTables.of(feed, args.prefix),
        _get_merge_rule(args),
    )


@_register_job("build-remote", "prefix", "remote-table", "view-name", "output")
def _build_remote(spark, args):
    """Build the data mart from the stores of a relational database, publish it there, and split it."""
    store_tables = (
        in_database.FeedTables.of(feed, args.prefix).store for feed in (TRIALS, SAFETY)
    )
    view_name = args.view_name or f"{args.remote_table}_view"
    in_database.build_training_dataset(
        spark,
        _get_remote_database(spark),
        *store_tables,
        args.remote_table,
        view_name,
        args.output,
    )


@_register_job("maintain", "database", "tables")
def _maintain(spark, args):
    """Compact the tables' small files and print the directories they no longer use."""
    for table_name in args.tables:
        for unused_dir in maintenance.maintain(
            Warehouse(spark, args.database).table(table_name)
        ).left_unused:
            print(unused_dir)


@_register_job(
    "build", "database", *_SOURCE_OPTIONS, "output", "table", "view-name", "strict"
)
def _build(spark, args):
    """Build, publish and split the full dataset."""
    warehouse = Warehouse(spark, args.database)
    table_name = args.table or datasets.MODEL_READY_TABLE
    datasets.build_dataset(
        warehouse,
        *_get_sources(args),
        args.output,
        table_name,
        args.strict,
        args.view_name,
    )


@_register_job(
    "build-training", "database", "trials-location", "safety-location", "output"
)
def _build_training(spark, args):
    """Build, publish and split the lightly cleaned data mart."""
    warehouse = Warehouse(spark, args.database)
    datasets.build_training_dataset(
        warehouse, args.output, args.trials_location, args.safety_location
    )


@_register_job("refresh", "database", "run-id")
def _refresh(spark, args):
    """Promote pending rows and incrementally refresh the data mart."""
    datasets.refresh_training_dataset(Warehouse(spark, args.database), args.run_id)


@_register_job(
    "train", "input", "model", "candidates", "all-columns", "hashed", *_FIT_OPTIONS
)
def _train(spark, args):
    """Fit the candidate models on a CSV directory and save the first."""
    training.train(
        spark,
        args.input,
        args.model,
        args.candidates,
        args.all_columns,
        args.hashed,
        _get_fit_settings(args),
    )


@_register_job("evaluate", "model", "input", "output")
def _evaluate(spark, args):
    """Evaluate a saved model on a CSV directory and write its metrics document."""
    print(evaluation.evaluate(spark, args.model, args.input, args.output))


@_register_job("retrain", "database", "run-id", "min-accuracy")
def _retrain(spark, args):
    """Build the data mart from the stores, retrain, and register the model if it passes the accuracy gate."""
    training.retrain_from_store(
        Warehouse(spark, args.database), args.run_id, args.min_accuracy
    )


@_register_job("retrain-full", "database", "run-id", *_SOURCE_OPTIONS, "min-accuracy")
def _retrain_full(spark, args):
    """Build the full dataset from any sources, retrain, and register the model if it passes the accuracy gate."""
    warehouse = Warehouse(spark, args.database)
    training.retrain_from_sources(
        warehouse, args.run_id, *_get_sources(args), args.min_accuracy
    )


@_register_job(
    "experiment", "database", *_SOURCE_OPTIONS, "output", "candidates", *_FIT_OPTIONS
)
def _experiment(spark, args):
    """Compare the candidate models on a holdout set and save the best."""
    warehouse = Warehouse(spark, args.database)
    training.run_experiment(
        warehouse,
        *_get_sources(args),
        args.output,
        args.candidates,
        _get_fit_settings(args),
    ).show()


@_register_job("score", "requests", "model", "output")
def _score(spark, args):
    """Score logged requests with a saved model."""
    scoring.score_requests(_read_requests(spark, args), args.model, args.output)


@_register_job("score-files", "input", "format", "model", "output", "id-field")
def _score_files(spark, args):
    """Score the records in a CSV or JSON file or directory with a saved model."""
    scoring.score_files(
        spark, args.model, args.input, args.format, args.output, args.id_field
    )


@_register_job("suggest-grades", "database", "model")
def _predict_severity(spark, args):
    """Train on the graded events in the store and predict severity for the ungraded ones."""
    scoring.suggest_grades(Warehouse(spark, args.database), args.model)


@_register_job(
    "run-all",
    "database",
    "run-id",
    "trial-files",
    "safety-files",
    "requests",
    "min-accuracy",
)
def _run_all(spark, args):
    """Run the full pipeline: land, ingest, retrain, apply the accuracy gate and score."""
    warehouse = Warehouse(spark, args.database)
    input_dirs = (args.trial_files, args.safety_files)
    end_to_end.run_all(
        warehouse,
        args.run_id,
        *input_dirs,
        _read_requests(spark, args),
        args.min_accuracy,
    )


@_register_job("stream-land", "feed", *_STREAM_OPTIONS)
def _stream_land(spark, args):
    """Stream files from a deliveries table into the landing table."""
    target = Warehouse(spark, args.database).table(f"landed_{args.feed}")
    stream_df = read_stream(spark, args.input, DELIVERY_SCHEMA)
    loading.land_stream(
        stream_df, FEEDS[args.feed], target, _get_schedule(args)
    ).awaitTermination()


@_register_job("stream-ingest", "feed", *_STREAM_OPTIONS)
def _stream_ingest(spark, args):
    """Stream rows from a raw staging directory and merge them into the store."""
    warehouse = Warehouse(spark, args.database)
    feed = FEEDS[args.feed]
    stream_df = read_stream(spark, args.input, feed.raw_schema)
    loading.ingest_stream(
        warehouse, feed, stream_df, _get_schedule(args)
    ).awaitTermination()


@_register_job("stream-load", "feed", *_STREAM_OPTIONS)
def _stream_load(spark, args):
    """Stream files from a deliveries table, land them and merge them into the store."""
    warehouse = Warehouse(spark, args.database)
    stream_df = read_stream(spark, args.input, DELIVERY_SCHEMA)
    _, ingestion_query = loading.start_file_ingestion(
        warehouse, FEEDS[args.feed], stream_df, _get_schedule(args)
    )
    if args.interval:
        spark.streams.awaitAnyTermination()
    ingestion_query.awaitTermination()


@_register_job("stream-model-rows", *_STREAM_OPTIONS)
def _stream_model_rows(spark, args):
    """Incrementally update a model-ready table from a file stream of safety records."""
    warehouse = Warehouse(spark, args.database)
    stream_df = read_stream(spark, args.input, SAFETY.record_schema)
    trials_df = warehouse.store(TRIALS).read()
    target = warehouse.table("model_ready_live")
    events.model_rows_stream(
        stream_df, trials_df, target, _get_schedule(args)
    ).awaitTermination()


@_register_job("stream-counts", *_STREAM_OPTIONS)
def _stream_counts(spark, args):
    """Stream raw safety reports from a directory and count them by day and severity."""
    target = Warehouse(spark, args.database).table("daily_severity_counts")
    stream_df = read_stream(spark, args.input, SAFETY.raw_schema)
    events.daily_severity_stream(
        stream_df, target, _get_schedule(args)
    ).awaitTermination()


@_register_job("stream-score", "model", *_STREAM_OPTIONS)
def _stream_score(spark, args):
    """Stream requests from a directory and score each exactly once."""
    stream_df = read_stream(spark, args.input, REQUEST_SCHEMA)
    score_stream(
        Warehouse(spark, args.database), stream_df, args.model, _get_schedule(args)
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="trialmill", description="Run a clinical-trial data job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trialmill").setLevel(logging.INFO)
    spark = spark or build_session()
    with freeing_scratch(spark):
        args.run(spark, args)
