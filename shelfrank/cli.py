"""The command line: list the jobs, run one, or look at the tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.jobs import JOBS
from shelfrank.session import build_session
from shelfrank.sources.schemas import SCHEMAS
from shelfrank.sources.shop import Shop
from shelfrank.sources.warehouse import Warehouse


class UsageError(ValueError):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    try:
        options.command(options)
    except (UsageError, FileNotFoundError) as error:
        parser.error(str(error))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    preview_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    preview_parser.add_argument(
        "--rows", type=int, default=10, help="how many rows to show"
    )
    preview_parser.add_argument(
        "--user", action="append", help="show this user only; may be repeated"
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", parents=[preview_parser], help="run a job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data",
        required=True,
        help="the folders of the input tables, separated by commas",
    )
    run_parser.add_argument("--output", help="the warehouse folder")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="also store the result in the warehouse"
    )
    run_parser.set_defaults(command=_run)

    show_parser = subparsers.add_parser(
        "show", parents=[preview_parser], help="show a stored table"
    )
    show_parser.add_argument("table")
    show_parser.add_argument("--output", required=True, help="the warehouse folder")
    show_parser.set_defaults(command=_show)

    sql_parser = subparsers.add_parser(
        "sql", parents=[preview_parser], help="query input and stored tables by name"
    )
    sql_parser.add_argument(
        "query", help="Spark SQL; a table such as metrics/mf is called metrics_mf"
    )
    sql_parser.add_argument(
        "--data", required=True, help="input and warehouse folders, separated by commas"
    )
    sql_parser.set_defaults(command=_sql)

    superseded_parser = subparsers.add_parser(
        "superseded",
        parents=[spark_parser],
        help="list the folders that may be removed",
    )
    superseded_parser.add_argument(
        "--output", required=True, help="the warehouse folder"
    )
    superseded_parser.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many versions of each table stay readable",
    )
    superseded_parser.set_defaults(command=_superseded)
    return parser


def _list(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(
            f"{name}({', '.join(_setting_types(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    settings = parse_settings(job, options.set)
    if "output_dir" in inspect.signature(job).parameters:
        settings["output_dir"] = options.output
    if options.output is None and (options.save_as or "output_dir" in settings):
        raise UsageError("--output is needed, because this run stores tables")
    spark = _create_session(options)
    result = job(spark, options.data, **settings)
    if options.save_as:
        result = Warehouse(spark, options.output).table(options.save_as).replace(result)
    _preview(result, options)


def _show(options: argparse.Namespace) -> None:
    _preview(
        Warehouse(_create_session(options), options.output).table(options.table).read(),
        options,
    )


def _sql(options: argparse.Namespace) -> None:
    shop = Shop(_create_session(options), options.data)
    for warehouse in (
        Warehouse(shop.spark, folder) for folder in reversed(shop.folders)
    ):
        for name in warehouse.names():
            warehouse.table(name).read().createOrReplaceTempView(
                re.sub(r"\W", "_", name)
            )
    for name in filter(shop.has, SCHEMAS):
        shop.table(name).createOrReplaceTempView(name)
    _preview(shop.spark.sql(options.query), options)


def _superseded(options: argparse.Namespace) -> None:
    for folder in Warehouse(_create_session(options), options.output).superseded(
        options.keep
    ):
        print(folder)


def _create_session(options: argparse.Namespace) -> SparkSession:
    assignments = (assignment.partition("=") for assignment in options.conf)
    return build_session(settings={name: value for name, _, value in assignments})


def _preview(df: DataFrame, options: argparse.Namespace) -> None:
    if options.user:
        user_column = "user_id" if "user_id" in df.columns else "account_id"
        if user_column not in df.columns:
            raise UsageError("--user needs a result with a user_id or an account_id")
        df = df.filter(F.col(user_column).isin(options.user))
    df.show(options.rows, truncate=100)


def parse_settings(job: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` strings into the job's keyword arguments. List values are comma-separated."""
    types, settings = _setting_types(job), {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in types:
            raise UsageError(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(types) or 'none'}"
            )
        try:
            settings[name] = _parse_value(raw_value, types[name])
        except ValueError as error:
            raise UsageError(f"{assignment}: {error}") from error
    return settings


def _setting_types(job: Callable) -> dict[str, type]:
    parameters = inspect.signature(job, eval_str=True).parameters.values()
    return {
        param.name: param.annotation
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_value(raw_value: str, value_type: type) -> object:
    if isinstance(value_type, UnionType):
        return _parse_value(raw_value, typing.get_args(value_type)[0])
    if typing.get_origin(value_type) is Sequence:
        return [
            _parse_value(item, typing.get_args(value_type)[0])
            for item in raw_value.split(",")
        ]
    if value_type is bool:
        if raw_value not in ("true", "false"):
            raise ValueError("expected true or false")
        return raw_value == "true"
    return (
        datetime.fromisoformat(raw_value)
        if value_type is datetime
        else value_type(raw_value)
    )
