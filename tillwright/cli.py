"""The command line: `python -m tillwright <command>`. A failed command exits with status 1."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwright import jobs
from tillwright.operators.coercion import HeaderError
from tillwright.plans.bronze import (
    LoadRefusedError,
    bronze_load_strict,
    load_bronze,
    load_bronze_strictly,
)
from tillwright.plans.change_feed import store_change_feed
from tillwright.plans.cleaning import read_bronze
from tillwright.plans.database_layers import refresh_database
from tillwright.plans.gold import load_gold, read_gold
from tillwright.plans.incremental import apply_edits, read_edits
from tillwright.plans.publish import LAYERS, export_csv, export_table, publish_layers
from tillwright.plans.refresh import STAGES, refresh
from tillwright.plans.silver import load_silver
from tillwright.reports.dashboard import ORDER_FILTERS, build_ad_hoc_slice
from tillwright.reports.profiles import profile_exports
from tillwright.session import build_session
from tillwright.sources.csv_records import CsvFormatError
from tillwright.sources.database import Database
from tillwright.sources.inputs import read_sheets
from tillwright.sources.synthetic import SheetGenerator
from tillwright.sources.warehouse import MissingTableError, Warehouse
from tillwright.streaming.live import LIVE_JOBS, start_live

log = logging.getLogger(__name__)

# Credentials come from the environment, where process listings do not show them.
CREDENTIAL_ENV_VARS = {
    "user": "TILLWRIGHT_DB_USER",
    "password": "TILLWRIGHT_DB_PASSWORD",
}


class UsageError(ValueError):
    """The options do not fit the chosen job."""


# Faults in the input or the arguments, which need a message rather than a stack trace.
_EXPECTED_ERRORS = (
    AnalysisException,
    CsvFormatError,
    FileExistsError,
    FileNotFoundError,
    HeaderError,
    LoadRefusedError,
    MissingTableError,
    UsageError,
)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write five related, partly dirty worksheets of any size."""
    SheetGenerator(args.rows, args.clean_share, args.seed).write(spark, args.source)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run bronze, silver, gold and the CSV export, or finish a run that stopped."""
    refresh(Warehouse(spark, args.warehouse), args.source)


def _bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the worksheets into bronze."""
    load = load_bronze_strictly if args.strict else load_bronze
    with Warehouse(spark, args.warehouse).transaction() as tx:
        load(tx, read_sheets(spark, args.source))


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the stored bronze tables into silver and audit."""
    with Warehouse(spark, args.warehouse).transaction() as tx:
        load_silver(tx, read_bronze(tx))


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build both aggregates from the stored silver tables."""
    with Warehouse(spark, args.warehouse).transaction() as tx:
        load_gold(tx)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the stored gold tables as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    export_csv(warehouse, read_gold(warehouse.snapshot()))


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the statistics of the CSV exports."""
    with Warehouse(spark, args.warehouse).transaction() as tx:
        profile_exports(tx)


def _export_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export any stored table as CSV, in place of an earlier export."""
    stored = Warehouse(spark, args.warehouse).snapshot()
    export_table(stored, f"{args.layer}.{args.table}", args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy whole layers to a relational database, all together or not at all."""
    publish_layers(
        Warehouse(spark, args.warehouse).snapshot(),
        _database_from_args(args),
        args.layers,
    )


def _refresh_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the refresh, or some of its stages, with all layers in a relational database."""
    refresh_database(
        spark, _database_from_args(args), args.source, args.exports, args.stages
    )


def _database_from_args(args: argparse.Namespace) -> Database:
    credentials = {
        name: os.environ[variable]
        for name, variable in CREDENTIAL_ENV_VARS.items()
        if variable in os.environ
    }
    return Database(args.url, credentials, args.connections)


def _apply_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry customer and order edits through all stored layers."""
    apply_edits(Warehouse(spark, args.warehouse), read_edits(spark, args.source))


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the changes between the clean tables of two warehouses, or two commits of one."""
    earlier = Warehouse(spark, args.earlier)
    later = Warehouse(spark, args.later)
    snapshots = earlier.snapshot(args.earlier_version), later.snapshot(
        args.later_version
    )
    _write_or_show(store_change_feed(*snapshots, later), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job or report by name."""
    job = jobs.discover_jobs()[args.job]
    filters = {
        name: getattr(args, name) for name in ORDER_FILTERS if getattr(args, name)
    }
    given = {
        "target": args.target,
        "cutoff": args.cutoff,
        "slices": build_ad_hoc_slice(spark, **filters) if filters else None,
    }
    options = {name: value for name, value in given.items() if value is not None}
    if unknown := [name for name in options if not jobs.accepts_option(job, name)]:
        raise UsageError(f"{args.job} takes no {' or '.join(unknown)}")
    _write_or_show(result := job(spark, args.source, **options), args)
    if job is bronze_load_strict and not result.first().published:
        raise LoadRefusedError("Bronze is as it was.", result)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the stored tables as views such as silver_orders."""
    Warehouse(spark, args.warehouse).snapshot().register_views()
    _write_or_show(spark.sql(args.query), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    warehouse = Warehouse(spark, args.warehouse)
    silver = Warehouse(spark, args.silver or args.warehouse)
    start_live(
        warehouse, args.job, args.inbox, args.interval, silver
    ).awaitTermination()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table that many appends or merges have fragmented."""
    with Warehouse(spark, args.warehouse).transaction() as tx:
        tx.compact(args.table)


def _unlisted(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the data folders that no table uses any more."""
    for folder in Warehouse(spark, args.warehouse).snapshot().unlisted_folders():
        print(folder)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per action, named after it and described by its docstring."""
    parser = argparse.ArgumentParser(prog="tillwright")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def name_of(action: Callable) -> str:
        return action.__name__.lstrip("_").replace("_", "-")

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(name_of(action), help=action.__doc__)
        added.set_defaults(action=action)
        for name in positional:
            added.add_argument(name)
        return added

    _add_layer_commands(command)
    commands.add_parser(
        "jobs", help="List the jobs and reports that can be run by name."
    )
    _add_job_commands(command)
    return parser


def _add_layer_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    generate = command(_generate, "source")
    generate.add_argument("--rows", type=int, default=SheetGenerator.rows)
    generate.add_argument(
        "--clean-share", type=float, default=SheetGenerator.clean_share
    )
    generate.add_argument("--seed", type=int, default=SheetGenerator.seed)

    command(_refresh, "source", "warehouse")
    bronze = command(_bronze, "source", "warehouse")
    bronze.add_argument(
        "--strict", action="store_true", help="fail rather than set rows aside"
    )
    for action in (_silver, _gold, _export, _profile, _unlisted):
        command(action, "warehouse")
    command(_compact, "warehouse", "table")
    command(_apply_edits, "source", "warehouse")
    command(_export_table, "warehouse", "layer", "table", "output")

    publish = command(_publish, "warehouse", "url")
    publish.add_argument("--layers", nargs="+", default=["gold"], choices=LAYERS)
    in_database = command(_refresh_database, "source", "url", "exports")
    in_database.add_argument("--stages", nargs="+", default=STAGES, choices=STAGES)
    for connecting in (publish, in_database):
        connecting.add_argument("--connections", type=int, default=Database.connections)


def _add_job_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    run = command(_run)
    run.add_argument("job", choices=jobs.discover_jobs(), metavar="job")
    run.add_argument(
        "source", help="a folder of raw inputs, or a warehouse for reports"
    )
    run.add_argument(
        "--target", help="the warehouse to store tables in; a scratch one by default"
    )
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="models learn from before this day"
    )
    filters = run.add_argument_group("dashboard filters, in place of the saved slices")
    for flag in ("--age-groups", "--cities", "--brands"):
        filters.add_argument(flag, nargs="+")
    filters.add_argument("--years", type=int, nargs="+")

    changes = command(_changes, "earlier", "later")
    for flag in ("--earlier-version", "--later-version"):
        changes.add_argument(
            flag, type=int, help="a commit number; the newest by default"
        )

    for query in (run, changes, command(_sql, "warehouse", "query")):
        query.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        query.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )

    stream = command(_stream)
    stream.add_argument("job", choices=LIVE_JOBS)
    stream.add_argument(
        "inbox", help="holds one folder of arriving Parquet files per feed"
    )
    stream.add_argument("warehouse")
    stream.add_argument(
        "--silver", help="another warehouse to read customers and products from"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every "1 minute", say'
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs.discover_jobs().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwright").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        args.action(spark, args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
