"""CLI subcommand handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import sys
from argparse import Namespace
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs import compare, export, load, merge, prepare, recommend, train
from earshot.model import PRODUCTION_SETTINGS, Settings
from earshot.operators.evaluation import coverage, model_errors
from earshot.operators.splits import FOLDERS
from earshot.operators.training import IMPLICIT
from earshot.plans.catalog import QUERIES
from earshot.scratch import scratch_path
from earshot.sources import lines
from earshot.sources.deployment import Deployment
from earshot.sources.models import ModelFolder, read_spark_model
from earshot.sources.plays import PlayBase
from earshot.sources.store import RecommendationStore
from earshot.sources.tables import PUTS_SCHEMA, read_parquet
from earshot.sources.text_files import read_lines
from earshot.sources.versions import VersionedFolder
from earshot.streaming.buffering import BufferPlays, CompactBase, LiveRatings
from earshot.streaming.feeds import parquet_feed, socket_feed, text_feed
from earshot.streaming.job import StreamJob
from earshot.streaming.monitors import (
    BatchCounts,
    DailyAdmissions,
    RequestHeavyHitters,
    HourlyPlays,
)
from earshot.streaming.serving import Serving

PARSERS = {
    "plays": lines.parse_plays,
    "delta": lines.parse_delta,
    "ratings": lines.parse_ratings,
}
WINDOWED_MONITORS = {"first-requests": DailyAdmissions, "hourly-charts": HourlyPlays}
MONITORS = {
    "load": BatchCounts,
    "heavy-users": RequestHeavyHitters,
    **WINDOWED_MONITORS,
}


def run_prepare(spark: SparkSession, args: Namespace) -> None:
    """Split a raw play export into training, validation and test folders."""
    paths = (args.export, args.training, args.validation, args.test, args.quarantine)
    prepare.prepare_splits(spark, *paths, args.weights, args.seed, args.manifest)


def run_load(spark: SparkSession, args: Namespace) -> int:
    """Load lines into a table; fail without writing if any line is malformed."""
    report = load.load_strict(
        PARSERS[args.format](read_lines(spark, args.lines)), args.output
    )
    print(report)
    return 0 if report.accepted else 1


def run_summarize(spark: SparkSession, args: Namespace) -> None:
    """Scan a base dataset, quarantine invalid rows and print the top users by row count."""
    load.summarize_base(spark, args.base, args.quarantine).sort(
        "row_count", ascending=False
    ).show()


def run_compare(spark: SparkSession, args: Namespace) -> None:
    """Train a model for each set of hyperparameters and print the error metrics."""
    splits = (_read_plays(spark, getattr(args, split_name)) for split_name in FOLDERS)
    compare.compare_models(*splits, args.candidates).show()


def run_select(spark: SparkSession, args: Namespace) -> None:
    """Train the candidate models and save the one with the lowest validation error."""
    splits = (_read_plays(spark, path) for path in (args.training, args.validation))
    selection = compare.select_model(*splits, args.model, args.candidates)
    print(
        f"chose model {selection.number}; validation errors: {selection.validation_mses}"
    )


def run_train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a base dataset and replace the saved model."""
    if args.warm_start:
        model = ModelFolder(spark, args.model).load()
        plays = _read_plays(spark, args.base)
        train.train_further(model, plays, args.model, _resolve_settings(args)).orderBy(
            "iteration"
        ).show()
    elif args.implicit:
        plays = _read_plays(spark, args.base)
        train.train_implicit(plays, args.model, _resolve_settings(args, IMPLICIT))
    else:
        train.train_model(spark, args.base, args.model, _resolve_settings(args))


def run_train_ratings(spark: SparkSession, args: Namespace) -> None:
    """Train a model on a ratings file."""
    train.train_from_ratings(
        spark, args.ratings, args.model, args.quarantine, _resolve_settings(args)
    )


def run_import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a matrix factorization model saved by Spark ML or MLlib."""
    ModelFolder(spark, args.model).save(read_spark_model(spark, args.source))


def run_export_model(spark: SparkSession, args: Namespace) -> None:
    """Export the saved model in MLlib format."""
    export.export_model(spark, args.model, args.output)


def run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Print the saved model's error metrics and unknown ID counts for a play dataset."""
    model = ModelFolder(spark, args.model).load()
    plays = _read_plays(spark, args.base)
    model_errors(model, plays).show()
    coverage(model, plays).show()


def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the delta into the base dataset, then clear the delta."""
    merge.merge_delta(
        spark, args.base, args.delta, args.quarantine, as_text=not args.parquet
    )


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge the delta, retrain the model and rebuild the artist dictionary."""
    merge.refresh_model(
        spark,
        args.base,
        args.delta,
        args.model,
        args.quarantine,
        _resolve_settings(args),
    )


def run_bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model from a raw play export, then populate the recommendation store."""
    paths = (args.export, args.model, args.store, args.quarantine)
    recommend.recommend_from_export(spark, *paths, _resolve_settings(args), args.top)


def run_recommend(spark: SparkSession, args: Namespace) -> None:
    """Write every user's recommendations to the store."""
    recommend.recommend_for_all_users(
        spark, args.base, args.model, args.store, args.top
    )


def run_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert another model's recommendations into the store without overwriting newer cells."""
    store = RecommendationStore(spark, args.store)
    puts = read_parquet(spark, PUTS_SCHEMA, [args.puts])
    if args.replace_lists:
        store.replace_lists(puts)
    else:
        store.apply(puts)


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the store's streaming increments so that each cell is stored only once."""
    RecommendationStore(spark, args.store).apply()


def run_show(spark: SparkSession, args: Namespace) -> None:
    """Print a user's top recommendations from the store."""
    RecommendationStore(spark, args.store).of_user(args.user).show(
        args.top, truncate=False
    )


def run_serve(spark: SparkSession, args: Namespace) -> None:
    """Serve a request stream, buffer its plays and retrain at the request threshold."""
    paths = Deployment(args.base, args.model, args.delta, args.store, args.state)
    job = Serving(
        spark, paths, args.threshold or None, _resolve_settings(args), args.top
    )
    _run_streaming_job(spark, args, job, paths.checkpoint)


def run_buffer(spark: SparkSession, args: Namespace) -> None:
    """Buffer streamed plays in the delta without serving requests; with --base, merge them."""
    quarantine_path = f"{args.state}/quarantine"
    if args.base:
        job = CompactBase(spark, args.base, args.delta, quarantine_path, args.threshold)
    else:
        job = BufferPlays(spark, args.delta, quarantine_path)
    _run_streaming_job(spark, args, job, f"{args.state}/checkpoint")


def run_live_ratings(spark: SparkSession, args: Namespace) -> None:
    """Continuously update ratings for users in a request stream; with --once, print a preview."""
    job = LiveRatings(_read_plays(spark, args.base), f"{args.state}/ratings")
    _run_streaming_job(spark, args, job, f"{args.state}/checkpoint")
    job.result().show()


def run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a summary of a request stream up to date; with --once, print it."""
    options = {"lateness": args.lateness} if args.summary in WINDOWED_MONITORS else {}
    job = MONITORS[args.summary](spark, f"{args.state}/summary", **options)
    _run_streaming_job(spark, args, job, f"{args.state}/checkpoint")
    job.result().show()


def run_export_ratings(spark: SparkSession, args: Namespace) -> None:
    """Export a base dataset's ratings as sorted text lines."""
    export.export_ratings(_read_plays(spark, args.base), args.output, args.quarantine)


def run_export_cells(spark: SparkSession, args: Namespace) -> None:
    """Export the store as sorted binary cells for a wide-column database."""
    export.export_cells(RecommendationStore(spark, args.store).read(), args.output)


def run_adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a base, delta or store directory from existing data without copying it."""
    VersionedFolder(spark, args.folder).adopt(args.source)


def run_files(spark: SparkSession, args: Namespace) -> None:
    """Print the current data paths of a versioned directory."""
    folder = VersionedFolder(spark, args.folder)
    for path in folder.superseded() if args.superseded else folder.paths():
        print(path)
    if folder.increments() and not args.superseded:
        print(
            "earshot: a store's later parts override earlier ones; see compact",
            file=sys.stderr,
        )


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_plays(spark: SparkSession, path: str) -> DataFrame:
    base = PlayBase(spark, path)
    base.check()
    return base.read()


def _resolve_settings(
    args: Namespace, defaults: Settings = PRODUCTION_SETTINGS
) -> Settings:
    overrides = {name: getattr(args, name) for name in asdict(defaults)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _run_streaming_job(
    spark: SparkSession, args: Namespace, job: StreamJob, checkpoint: str
) -> None:
    if args.socket:
        host, _, port = args.socket.rpartition(":")
        # Socket sources can't resume from an offset. Only state stored in tables survives restarts.
        stream_df = socket_feed(spark, host, int(port))
        checkpoint = scratch_path(spark, "socket")
    else:
        stream_df = (
            text_feed(spark, args.text)
            if args.text
            else parquet_feed(spark, args.parquet)
        )
    job.start(
        stream_df, checkpoint, None if args.once else args.interval
    ).awaitTermination()
