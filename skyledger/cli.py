"""Validate, clean, summarise and publish daily weather readings. Exits non-zero on error."""

import inspect
import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from skyledger import commands
from skyledger.queries.catalog import all_queries
from skyledger.session import session_builder

COMMANDS = (
    commands.daily_run,
    commands.summary,
    commands.gated_summary,
    commands.refresh,
    commands.quality,
    commands.damage,
    commands.validate,
    commands.sample_input,
    commands.ingest,
    commands.maintain,
    commands.baseline_alerts,
    commands.backfill,
    commands.reconcile,
    commands.export,
    commands.upsert,
    commands.archive,
    commands.compact,
    commands.apply_changes,
    commands.query,
)

OPTIONS = {
    "input_path": {"help": "folder of CSV files"},
    "inbox_path": {"help": "folder in which Parquet files of observations land"},
    "data_dir": {"help": "folder of the archive's Parquet tables"},
    "cities_path": {
        "help": "Parquet list of cities (for samples, ten built-in ones by default)"
    },
    "output_path": {"help": "folder in which the job keeps its outputs"},
    "report_path": {"help": "new Parquet folder for the full report"},
    "state_path": {
        "help": "folder that keeps the job's tables and progress between runs"
    },
    "execution_date": {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD, names the snapshot",
    },
    "files": {
        "type": int,
        "help": "data files of the snapshot (default: one, unless it is huge)",
    },
    "rows_per_file": {
        "type": int,
        "help": "split a larger snapshot (default: %(default)s)",
    },
    "file_bytes": {
        "type": int,
        "help": "size to merge files towards (default: %(default)s)",
    },
    "max_missing_pct": {
        "type": float,
        "help": "share that may be missing (default: %(default)s)",
    },
    "bootstrap": {
        "action": "store_true",
        "help": "fill an empty input folder with sample data",
    },
    "first_day": {
        "type": date.fromisoformat,
        "help": "start of the sample (default: %(default)s)",
    },
    "last_day": {
        "type": date.fromisoformat,
        "help": "end of the sample (default: %(default)s)",
    },
    "seed": {"type": int, "help": "seed of the sample (default: %(default)s)"},
    "every": {
        "help": "keep running, and look for new files at an interval such as '5 minutes'"
    },
    "view": {"choices": list(commands.STREAM_VIEWS), "help": "the table to maintain"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per entry in ``COMMANDS`` and one option per parameter."""
    parser = ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--spark_ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            is_required = parameter.default is parameter.empty
            option_kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name}", **option_kwargs, **OPTIONS[parameter.name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON. An existing SparkSession is left running."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark_ui = options.pop("spark_ui")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)

    active_session = SparkSession.getActiveSession()
    spark = (
        active_session
        or session_builder().config("spark.ui.enabled", spark_ui).getOrCreate()
    )
    try:
        print(json.dumps(command(spark, **options), default=str))
    finally:
        if active_session is None:
            spark.stop()
