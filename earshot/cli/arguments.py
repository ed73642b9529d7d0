"""The arguments of every command."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import asdict

from earshot.cli import commands
from earshot.model import CANDIDATE_SETTINGS, PRODUCTION_SETTINGS, Settings
from earshot.operators.recommend import TOP_K
from earshot.operators.requests import RETRAIN_THRESHOLD
from earshot.operators.splits import FOLDERS, WEIGHTS
from earshot.plans.catalog import QUERIES, describe_queries
from earshot.streaming.job import LIVE_INTERVAL

AddCommand = Callable[..., ArgumentParser]

ARGUMENT_HELP = {
    "base": "tab-separated or Parquet play counts: a file, a folder, a glob or a list with commas",
    "delta": "folder of streamed plays that wait to be merged",
    "export": "raw export: tab-separated user, catalogue key, artist and plays",
    "folder": "a base, delta, model or store folder",
    "lines": "text files, or Parquet with line_no and line",
    "model": "folder of the saved model",
    "output": "folder for the result",
    "puts": "Parquet with put_no, user_name, artist, score and generation",
    "quarantine": "folder for the lines that can't be used",
    "ratings": "rating lines, as export-ratings writes them",
    "source": "existing data, which is only read",
    "state": "folder for the stream's progress and its own tables; reuse it to resume",
    "store": "folder of the recommendation store",
    "tables": "folder of Parquet tables",
    "test": "plays for the final error",
    "training": "plays that models are fitted to",
    "user": "a user's name",
    "validation": "plays on which settings are compared",
}


def build_parser() -> ArgumentParser:
    """A parser whose result holds the chosen command's function as ``run``."""
    parser = ArgumentParser(
        prog="earshot", description="Artist recommendations from play counts."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit doesn't set one"
    )
    parser.add_argument(
        "--conf",
        type=_spark_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, which also overrides the library's defaults; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positional: str) -> ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        purpose = inspect.getdoc(run)
        subparser = subparsers.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(run=run)
        for argument in positional:
            subparser.add_argument(argument, help=ARGUMENT_HELP[argument])
        return subparser

    for add_group in (
        _add_plays,
        _add_models,
        _add_store,
        _add_streams,
        _add_inspection,
    ):
        add_group(command)
    return parser


def _add_plays(command: AddCommand) -> None:
    preparing = command(commands.run_prepare, "export", *FOLDERS, "quarantine")
    preparing.add_argument(
        "--weights", type=float, nargs=3, default=WEIGHTS, help="folder shares"
    )
    preparing.add_argument(
        "--seed", type=int, default=0, help="equal seeds give equal splits"
    )
    preparing.add_argument(
        "--manifest", help="folder for a record of where each line went"
    )
    loading = command(commands.run_load, "lines", "output")
    loading.add_argument("--format", choices=commands.PARSERS, default="plays")
    command(commands.run_summarize, "base", "quarantine")
    command(commands.run_adopt, "source", "folder")
    merging = command(commands.run_merge, "base", "delta", "quarantine")
    merging.add_argument(
        "--parquet", action="store_true", help="write Parquet instead of text"
    )
    command(commands.run_export_ratings, "base", "output", "quarantine")


def _add_models(command: AddCommand) -> None:
    _add_candidate_args(command(commands.run_compare, *FOLDERS))
    _add_candidate_args(command(commands.run_select, "training", "validation", "model"))
    training = _add_hyperparameter_args(command(commands.run_train, "base", "model"))
    method = training.add_mutually_exclusive_group()
    method.add_argument(
        "--warm-start", action="store_true", help="continue the saved model"
    )
    method.add_argument(
        "--implicit", action="store_true", help="take plays as signs of interest"
    )
    _add_hyperparameter_args(
        command(commands.run_train_ratings, "ratings", "model", "quarantine")
    )
    _add_hyperparameter_args(
        command(commands.run_refresh, "base", "delta", "model", "quarantine")
    )
    command(commands.run_import_model, "source", "model")
    command(commands.run_export_model, "model", "output")
    command(commands.run_evaluate, "base", "model")


def _add_store(command: AddCommand) -> None:
    first_run = command(
        commands.run_bootstrap, "export", "model", "store", "quarantine"
    )
    _add_top_k_arg(_add_hyperparameter_args(first_run))
    _add_top_k_arg(command(commands.run_recommend, "base", "model", "store"))
    upserting = command(commands.run_upsert, "puts", "store")
    upserting.add_argument(
        "--replace-lists",
        action="store_true",
        help="keep only each user's newest generation",
    )
    command(commands.run_compact, "store")
    _add_top_k_arg(command(commands.run_show, "store", "user"))
    command(commands.run_export_cells, "store", "output")


def _add_streams(command: AddCommand) -> None:
    serving = command(commands.run_serve, "base", "model", "delta", "store", "state")
    _add_feed_args(_add_top_k_arg(_add_hyperparameter_args(serving)))
    _add_threshold_arg(
        serving, "requests after which the model is retrained; 0 never retrains"
    )
    buffering = _add_feed_args(command(commands.run_buffer, "delta", "state"))
    buffering.add_argument("--base", help="the base that the plays are merged into")
    _add_threshold_arg(buffering, "requests after which the plays are merged")
    _add_feed_args(command(commands.run_live_ratings, "base", "state"))
    monitoring = _add_feed_args(command(commands.run_monitor))
    monitoring.add_argument("summary", choices=commands.MONITORS)
    monitoring.add_argument("state", help=ARGUMENT_HELP["state"])
    monitoring.add_argument(
        "--lateness",
        help="for first-requests and hourly-charts: close a day or hour after, say, '2 days'",
    )


def _add_inspection(command: AddCommand) -> None:
    listing = command(commands.run_files, "folder")
    listing.add_argument(
        "--superseded", action="store_true", help="print the old versions instead"
    )
    querying = command(commands.run_query)
    querying.formatter_class, querying.epilog = (
        RawDescriptionHelpFormatter,
        describe_queries(),
    )
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    querying.add_argument("tables", help=ARGUMENT_HELP["tables"])
    querying.add_argument(
        "--output", help="a new folder for the result; otherwise it is shown"
    )


def _add_hyperparameter_args(parser: ArgumentParser) -> ArgumentParser:
    for name, value in asdict(PRODUCTION_SETTINGS).items():
        parser.add_argument(
            f"--{name}", type=type(value), help=f"{value} in the production model"
        )
    return parser


def _add_candidate_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--candidates",
        type=_candidate,
        nargs="+",
        default=CANDIDATE_SETTINGS,
        metavar="RANK:REGULARIZATION",
        help="the settings to try instead of the usual three",
    )
    return parser


def _add_top_k_arg(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--top", type=int, default=TOP_K, help="artists per user")
    return parser


def _add_threshold_arg(parser: ArgumentParser, meaning: str) -> ArgumentParser:
    parser.add_argument(
        "--threshold", type=int, default=RETRAIN_THRESHOLD, help=meaning
    )
    return parser


def _add_feed_args(parser: ArgumentParser) -> ArgumentParser:
    feed = parser.add_mutually_exclusive_group(required=True)
    feed.add_argument(
        "--socket", metavar="HOST:PORT", help="read request lines from a TCP server"
    )
    feed.add_argument(
        "--text", metavar="FOLDER", help="watch a folder of request text files"
    )
    feed.add_argument(
        "--parquet", metavar="FOLDER", help="watch a folder of logged requests"
    )
    parser.add_argument(
        "--interval", default=LIVE_INTERVAL, help="time between batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop after what has arrived so far"
    )
    return parser


def _candidate(text: str) -> Settings:
    rank, _, regularization = text.partition(":")
    return Settings(rank=int(rank), regularization=float(regularization))


def _spark_setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE: {text}")
    return key, value
