"""Command-line interface with one subcommand per job, plus `report` to run a report by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoistway.catalog import JOBS, REPORTS
from hoistway.session import build_session
from hoistway.sources.csv_tables import write_csv
from hoistway.sources.tables import write_table
from hoistway.storage import require_disjoint_paths

_WRITERS = {"parquet": write_table, "csv": write_csv}

Catalog = Mapping[str, Callable]


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Catalog = JOBS,
    reports: Catalog = REPORTS,
) -> int:
    """Run a command and return its exit code. Creates a session if `spark` is not provided."""
    commands = {"report": _make_report_job(reports), **jobs}
    args = vars(build_parser(commands).parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name, report in reports.items():
            print(f"{name:36}{_get_doc_summary(report)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hoistway").setLevel(logging.INFO)
    job = commands[command]
    try:
        result = job(spark or build_session(), **_build_job_kwargs(job, args))
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"hoistway {command}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    return 0


def build_parser(jobs: Catalog) -> argparse.ArgumentParser:
    """Build the argument parser from the job signatures, skipping the leading session parameter.

    Required parameters become positional arguments, and those with defaults become options.
    """
    parser = argparse.ArgumentParser(prog="hoistway", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name and describe the reports.")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
                continue
            options = (
                asdict(default) if is_dataclass(default) else {parameter.name: default}
            )
            for option, value in options.items():
                subparser.add_argument(
                    "--" + option.replace("_", "-"), **_option_kwargs(value)
                )
    return parser


def _make_report_job(reports: Catalog) -> Callable:
    def run_report(
        spark: SparkSession,
        name: str,
        data_dir: str,
        output: str | None = None,
        output_format: str = "parquet",
        show: int = 20,
    ) -> None:
        """Run a report on a data directory and print its first rows or write the full result.

        `output_format` is 'parquet' or 'csv'. Use the `list` command to see available reports.
        """
        if name not in reports:
            raise ValueError(
                f"There is no report {name!r}; the command 'list' names them"
            )
        if output_format not in _WRITERS:
            raise ValueError(
                f"The format must be one of {list(_WRITERS)}, not {output_format!r}"
            )
        if output is None:
            reports[name](spark, data_dir).show(show, truncate=60)
        else:
            require_disjoint_paths(spark, output, data_dir)
            _WRITERS[output_format](reports[name](spark, data_dir), output)

    return run_report


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _build_job_kwargs(job: Callable, args: dict) -> dict:
    """Build a job's keyword arguments, reconstructing option dataclasses from their fields."""
    kwargs = {}
    for parameter in _get_job_parameters(job):
        if is_dataclass(parameter.default):
            field_values = {name: args[name] for name in asdict(parameter.default)}
            kwargs[parameter.name] = replace(parameter.default, **field_values)
        else:
            kwargs[parameter.name] = args[parameter.name]
    return kwargs


def _option_kwargs(default: object) -> dict:
    if default is False:
        return {"action": "store_true"}
    if default is None:
        return {}
    if isinstance(default, tuple):
        return {"nargs": "+", "default": default}
    return {"type": type(default), "default": default, "help": "default: %(default)s"}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
