"""Command-line interface. See ``python -m tillhouse --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillhouse import catalogue
from tillhouse.functions.dates import utc_now
from tillhouse.plans.etl import run_etl
from tillhouse.plans.scheduled import run_scheduled_load
from tillhouse.reports.dashboard import REPORTS, refresh_dashboard
from tillhouse.reports.star import SingleFilterScope, Star
from tillhouse.session import build_session
from tillhouse.settings import (
    START_SETTINGS_KEYS,
    build_etl_arguments,
    read_settings,
    build_start_arguments,
)
from tillhouse.sinks.housekeeping import find_unused_folders
from tillhouse.sinks.store import TableStore

# Parsers for job parameters passed on the command line, keyed by parameter type.
_PARAMETER_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[datetime]: lambda text: [
        datetime.fromisoformat(part) for part in text.split(",")
    ],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid arguments are reported before Spark starts."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        _list_jobs()
        return
    try:
        action = _ACTIONS[arguments.command](arguments)
    except (ValueError, OSError) as error:
        parser.error(str(error))

    spark = SparkSession.getActiveSession() or build_session(
        arguments.master, dict(arguments.conf)
    )
    result_df = action(spark)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=False)


def _list_jobs() -> None:
    for package in catalogue.PACKAGES:
        print(f"{package}:")
        for name, job in catalogue.get_package_jobs(package).items():
            print(f"  {name:28} {inspect.getdoc(job).splitlines()[0]}")


def _job(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    job = catalogue.get_all_jobs().get(arguments.job)
    if job is None:
        raise ValueError(f"There is no job {arguments.job}; 'list' shows them all.")
    parameters = {
        name: _parse_parameter(job, name, text) for name, text in arguments.parameters
    }
    return lambda spark: job(spark, arguments.data_dir, **parameters)


def _parse_parameter(job: catalogue.Job, name: str, text: str) -> Any:
    hints = get_type_hints(job).items()
    types = {
        param: hint if hint in _PARAMETER_PARSERS else next(iter(get_args(hint)), hint)
        for param, hint in hints
    }
    allowed_params = [
        param
        for param, param_type in types.items()
        if param_type in _PARAMETER_PARSERS and param != "data_dir"
    ]
    if name not in allowed_params:
        raise ValueError(
            f"{job.__name__} takes no {name}; it takes: {', '.join(allowed_params) or 'nothing'}"
        )
    try:
        return _PARAMETER_PARSERS[types[name]](text)
    except (KeyError, ValueError):
        raise ValueError(
            f"{name} must be of type {types[name].__name__}, not {text!r}"
        ) from None


def _etl(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    settings = read_settings(arguments.settings)
    return lambda spark: run_etl(
        spark, run_time=arguments.run_time, **build_etl_arguments(spark, settings)
    ).totals()


def _start(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    settings = read_settings(arguments.settings, START_SETTINGS_KEYS)
    run_time = arguments.run_time or utc_now()

    def run_load(spark: SparkSession) -> DataFrame:
        log_df = run_scheduled_load(
            run_time=run_time, **build_start_arguments(spark, settings)
        )
        return log_df.orderBy(log_df["start_no"].desc(), "table_name")

    return run_load


def _report(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    report = REPORTS[arguments.report]
    return lambda spark: report(
        SingleFilterScope(
            _load_star(spark, arguments.warehouse), arguments.year, arguments.category
        )
    )


def _dashboard(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    def refresh(spark: SparkSession) -> DataFrame:
        with TableStore(spark, arguments.output_dir).run() as run:
            refresh_dashboard(run, _load_star(spark, arguments.warehouse))
        return run.read("kpi_summary")

    return refresh


def _sql(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    def run_query(spark: SparkSession) -> DataFrame:
        TableStore(spark, arguments.store).published().create_views()
        return spark.sql(arguments.query)

    return run_query


def _unused(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    return lambda spark: spark.createDataFrame(
        zip(find_unused_folders(TableStore(spark, arguments.store))), "folder string"
    )


def _load_star(spark: SparkSession, warehouse_dir: str) -> Star:
    return Star.published(TableStore(spark, warehouse_dir).published())


_ACTIONS = {
    "run": _job,
    "etl": _etl,
    "start": _start,
    "report": _report,
    "dashboard": _dashboard,
    "sql": _sql,
    "unused": _unused,
}


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master URL, if not given to spark-submit"
    )
    common.add_argument(
        "--conf", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--rows", type=int, default=50, help="how many rows to show (default: 50)"
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A sales warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    run = subparsers.add_parser(
        "run", parents=[common], help="run a ready-made job over a data folder"
    )
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument(
        "parameters",
        type=_assignment,
        nargs="*",
        metavar="NAME=VALUE",
        help="such as output_dir=PATH",
    )

    etl = subparsers.add_parser(
        "etl",
        parents=[common],
        help="run the whole load as a settings file describes it",
    )
    start = subparsers.add_parser(
        "start",
        parents=[common],
        help="load the files and answers that have newly arrived",
    )
    for load_parser in (etl, start):
        load_parser.add_argument("settings")
        load_parser.add_argument(
            "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
        )

    report = subparsers.add_parser(
        "report",
        parents=[common],
        help="run one dashboard report on a loaded warehouse",
    )
    report.add_argument("report", choices=REPORTS)
    report.add_argument("warehouse")
    report.add_argument("--year", type=int)
    report.add_argument("--category")

    dashboard = subparsers.add_parser(
        "dashboard", parents=[common], help="update all reports for all filter choices"
    )
    dashboard.add_argument("warehouse")
    dashboard.add_argument("output_dir")

    sql = subparsers.add_parser(
        "sql",
        parents=[common],
        help="run Spark SQL over the published tables of a store",
    )
    sql.add_argument("store")
    sql.add_argument("query")

    unused = subparsers.add_parser(
        "unused", parents=[common], help="list the folders that a store no longer needs"
    )
    unused.add_argument("store")
    return parser
