"""Command-line interface for the three stages, the end-to-end pipeline and the named queries."""

import argparse
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tiercast.operators.ets.forecast import DEFAULT_HORIZON
from tiercast.operators.panel import DEFAULT_PERIODS
from tiercast.operators.series import PAIR_KEYS
from tiercast.plans.aggregate import build_hierarchy
from tiercast.plans.end_to_end import run_end_to_end
from tiercast.plans.forecast import batch_forecast
from tiercast.plans.prepare import prepare_panel
from tiercast.queries import discover_queries
from tiercast.runtime.session import build_session
from tiercast.sources.bundle import DEFAULT_LEVELS, DEFAULT_SEASON_LENGTH

_QUERIES = discover_queries()


def _save_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> None:
    _QUERIES[name](spark, data_dir).write.parquet(output_path)


# Argument names must match the job parameters, since they are passed as keyword arguments.
_ARGUMENTS = {
    "sales": {
        "help": "raw sales: CSV files, a stored table or a path ending in .parquet"
    },
    "panel": {
        "help": "a panel: CSV files, a stored table or a path ending in .parquet"
    },
    "name": {
        "choices": _QUERIES,
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "data_dir": {"help": "folder of the input tables"},
    "bundle_path": {"help": "folder of the bundle"},
    "work_path": {
        "help": "folder for the panel, the bundle and the record of progress"
    },
    "output_path": {"help": "folder to write to"},
    "--periods": {
        "type": int,
        "default": DEFAULT_PERIODS,
        "help": "months a pair must have",
    },
    "--at-least": {"action": "store_true", "help": "also keep pairs with more months"},
    "--strict": {"action": "store_true", "help": "stop on a bad date"},
    "--keys": {
        "nargs": "+",
        "default": PAIR_KEYS,
        "help": "columns that name a series",
    },
    "--levels": {
        "nargs": "+",
        "default": DEFAULT_LEVELS,
        "help": "columns from the root down",
    },
    "--season-length": {
        "type": int,
        "default": DEFAULT_SEASON_LENGTH,
        "help": "days in a cycle",
    },
    "--horizon": {"type": int, "default": DEFAULT_HORIZON, "help": "days to forecast"},
    "--run-time": {
        "type": dt.datetime.fromisoformat,
        "help": "ISO time that names the export",
    },
    "--all-levels": {
        "action": "store_true",
        "help": "export every node, not only the leaves",
    },
}

# Maps each subcommand to its job function, help summary and argument names.
_COMMANDS = {
    "prepare": (
        prepare_panel,
        "turn raw sales into zero-filled series of the complete pairs",
        "sales output_path --periods --at-least --strict --keys",
    ),
    "aggregate": (
        build_hierarchy,
        "sum a panel into every level and save the bundle",
        "panel bundle_path --levels --season-length",
    ),
    "forecast": (
        batch_forecast,
        "fit, forecast, reconcile and export a bundle",
        "bundle_path output_path --horizon --run-time --all-levels",
    ),
    "run": (
        run_end_to_end,
        "all three stages, resuming a run that stopped",
        "sales work_path output_path --periods --levels --season-length --horizon --run-time",
    ),
    "query": (
        _save_query,
        "run a named job or report and write its result to a new Parquet folder",
        "name data_dir output_path",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiercast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (job, summary, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in _QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand using the ``spark-submit`` session or a local SparkSession."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tiercast").setLevel(logging.INFO)
    job = args.pop("job")
    job(build_session(), **args)
