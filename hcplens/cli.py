"""CLI commands: ``hcplens list``, ``hcplens rules`` and ``hcplens run NAME DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from hcplens.catalog import entry_points
from hcplens.jobs.publish import PREVIEW_ROWS
from hcplens.plans.persona.rules import STANDARD_RULES, RuleSet
from hcplens.session import build_session, tune_shuffle_partitions
from hcplens.sources.sinks import write_csv, write_parquet


def _read_rulebook(path: str) -> RuleSet:
    return RuleSet.from_json(Path(path).read_text(encoding="utf-8"))


# argparse settings for each optional parameter an entry point may accept.
OPTIONS = {
    "output_dir": {"help": "where the job keeps its tables; reuse it to resume"},
    "model_dir": {"help": "score with this saved model instead of training"},
    "as_of": {"type": date.fromisoformat, "help": "score as of the end of this day"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "predict the 13 weeks after this day",
    },
    "redo": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "snapshots to write again",
    },
    "rulebook": {
        "type": _read_rulebook,
        "help": "a JSON file with other persona rules",
    },
    "drop_repeated_emails": {
        "action": "store_true",
        "help": "count each email event once",
    },
    "refresh": {
        "help": "the name of this refresh; repeating a name repeats its changes"
    },
    "compact": {
        "action": "store_true",
        "help": "write pending changes into the months now",
    },
    "retention": {
        "type": float,
        "help": "the share of the stock that lasts another week",
    },
    "grace_days": {
        "type": int,
        "help": "the days allowed for acting on an unsubscribe",
    },
    "running_days": {
        "type": int,
        "help": "a campaign sent within these days counts as running",
    },
    "seed": {"type": int, "help": "decides the random draw"},
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hcplens")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs and reports")
    subparsers.add_parser("rules", help="print the standard persona rules as JSON")
    run_parser = subparsers.add_parser("run", help="run a job or report")
    job_subparsers = run_parser.add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, function in entry_points().items():
        job_parser = job_subparsers.add_parser(
            name, description=inspect.getdoc(function)
        )
        job_parser.add_argument("data_dir", help="the folder with the input tables")
        for parameter in inspect.signature(function).parameters:
            if parameter in OPTIONS:
                flag = "--" + parameter.replace("_", "-")
                job_parser.add_argument(
                    flag, default=argparse.SUPPRESS, **OPTIONS[parameter]
                )
        outputs = job_parser.add_mutually_exclusive_group()
        outputs.add_argument(
            "--parquet", metavar="PATH", help="write the result to a new folder"
        )
        outputs.add_argument("--csv", metavar="PATH", help="the same as CSV files")
        outputs.add_argument(
            "--preview",
            type=int,
            default=PREVIEW_ROWS,
            metavar="ROWS",
            help="rows to print",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, building a Spark session if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:32}{_get_docstring_summary(job)}"
                for name, job in entry_points().items()
            )
        )
        return
    if args.command == "rules":
        print(STANDARD_RULES.to_json())
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hcplens").setLevel(logging.INFO)
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    spark = spark or build_session()
    tune_shuffle_partitions(spark, args.data_dir)
    result_df = entry_points()[args.name](spark, args.data_dir, **options)
    if args.parquet:
        write_parquet(result_df, args.parquet, mode="errorifexists")
    elif args.csv:
        write_csv(result_df, args.csv, mode="errorifexists")
    else:
        result_df.show(args.preview, truncate=40)
