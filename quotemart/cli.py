"""Command-line interface for running scheduled or manual jobs against a persistent warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemart.plans import (
    backfill,
    compaction,
    imports,
    incremental,
    intake,
    nightly,
    publishing,
    reports,
    star,
    versions,
)
from quotemart.plans.dimensions import Calendar
from quotemart.plans.manifests import BACKFILL_YEARS
from quotemart.schema import CALENDAR_START, STAGE, STAR_TABLES
from quotemart.session import build_session
from quotemart.sources.landing import Landing, open_landing
from quotemart.sources.warehouse import Warehouse
from quotemart.streaming.archives import ingest_archives
from quotemart.streaming.quotes import start_live_results_stream, read_live_results

# Exit code used when a star schema build or an import fails validation.
EXIT_REJECTED = 3

_LOG_TABLES = (
    intake.ARCHIVE_PROBLEMS,
    imports.OVERLONG_VALUES,
    star.STAR_VIOLATIONS,
    star.QUARANTINE,
    nightly.RUN_LOG,
)

Command = Callable[[Warehouse, argparse.Namespace], int | None]


def _open_landing_from_args(warehouse: Warehouse, args: argparse.Namespace) -> Landing:
    return open_landing(warehouse.spark, args.landing, args.encoding)


def build_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )
    return parser


def output_result(result: DataFrame, args: argparse.Namespace) -> None:
    """Write a result to Parquet or print it, according to the options from `build_output_parser`."""
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Overwrite the staging table from the yearly archives."""
    backfill.backfill(
        warehouse,
        _open_landing_from_args(warehouse, args),
        range(args.first_year, args.last_year + 1),
    )


def _reload_year(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Reload one year of the staging table from its archives."""
    backfill.reload_year(warehouse, _open_landing_from_args(warehouse, args), args.year)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Stage the quotes for the weekday before the run date and rebuild the star schema."""
    landing = _open_landing_from_args(warehouse, args)
    build = nightly.refresh(
        warehouse, landing, args.run_date, args.on_repeat, args.calendar_start
    )
    return 0 if build.published else EXIT_REJECTED


def _rebuild_star(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Rebuild the star schema from the staging table."""
    return (
        0
        if star.rebuild_star(
            warehouse, Calendar(args.last_day, args.calendar_start)
        ).published
        else EXIT_REJECTED
    )


def _update_star(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Incrementally load the daily archives after a date into the staging table and star schema."""
    incremental.update_star(
        warehouse,
        _open_landing_from_args(warehouse, args),
        args.after,
        args.calendar_start,
    )


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream newly landed daily archives into the staging table."""
    ingest_archives(
        warehouse, _open_landing_from_args(warehouse, args), args.every
    ).awaitTermination()


def _deduplicate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Remove duplicate quotes from the staging table."""
    versions.deduplicate_stage(warehouse)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact the small files left by daily loads in the staging table, optionally for selected years."""
    compaction.compact_stage(warehouse, args.years or None)


def _import_stage(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Overwrite the staging table with a Parquet table of numbered quotes, unless any text value is too long."""
    return (
        0
        if imports.validate_and_import_stage(
            warehouse, warehouse.spark.read.parquet(args.table)
        )
        else EXIT_REJECTED
    )


def _sync_star(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Sync the star schema with the staging table, quarantining rows with missing keys."""
    incremental.sync_star(warehouse, Calendar(args.last_day, args.calendar_start))


def _update_live_tables(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream newly staged quotes into the daily totals, quote board, volume leaders and trading spells tables."""
    start_live_results_stream(warehouse).awaitTermination()


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write a script that registers the tables and reports as views in plain Spark SQL sessions."""
    publishing.publish_views(warehouse)


def _list_unused(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the folders that recent versions do not reference. Nothing is deleted."""
    for folder in warehouse.unused_folders(args.keep_versions):
        print(folder)


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run one of the standard reports against the star schema."""
    output_result(reports.build_reports(warehouse)[args.name], args)


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run Spark SQL against the staging table, star schema, live results and load logs."""
    warehouse.create_views((STAGE, *STAR_TABLES, *_LOG_TABLES))
    for table, df in read_live_results(warehouse).items():
        df.createOrReplaceTempView(table.name)
    output_result(warehouse.spark.sql(args.statement), args)


def _build_parser() -> argparse.ArgumentParser:
    landing_parser = argparse.ArgumentParser(add_help=False)
    calendar_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "landing", help="a folder of archives, or a .parquet table of them"
    )
    landing_parser.add_argument("--encoding", default="utf-8")
    calendar_parser.add_argument(
        "--calendar-start", type=date.fromisoformat, default=CALENDAR_START
    )

    parser = argparse.ArgumentParser(prog="quotemart")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the warehouse folder"
        )
        subparser.set_defaults(run=handler)
        return subparser

    backfill_parser = add_command("backfill", _backfill, landing_parser)
    backfill_parser.add_argument("--first-year", type=int, default=BACKFILL_YEARS[0])
    backfill_parser.add_argument("--last-year", type=int, default=BACKFILL_YEARS[-1])
    refresh_parser = add_command("refresh", _refresh, landing_parser, calendar_parser)
    refresh_parser.add_argument("run_date", type=date.fromisoformat)
    refresh_parser.add_argument(
        "--on-repeat",
        type=nightly.DuplicateDatePolicy,
        choices=nightly.DuplicateDatePolicy,
        default="skip",
    )
    add_command("reload-year", _reload_year, landing_parser).add_argument(
        "year", type=int
    )
    add_command("rebuild-star", _rebuild_star, calendar_parser).add_argument(
        "last_day", type=date.fromisoformat
    )
    add_command(
        "update-star", _update_star, landing_parser, calendar_parser
    ).add_argument("after", type=date.fromisoformat)
    add_command("ingest", _ingest, landing_parser).add_argument(
        "--every", help='keep running, e.g. "5 minutes"'
    )
    add_command("deduplicate", _deduplicate)
    add_command("compact", _compact).add_argument("years", type=int, nargs="*")
    add_command("import-stage", _import_stage).add_argument(
        "table", help="the Parquet files to take over"
    )
    add_command("catch-up-star", _sync_star, calendar_parser).add_argument(
        "last_day", type=date.fromisoformat
    )
    add_command("follow", _update_live_tables)
    add_command("publish", _publish)
    add_command("list-unused", _list_unused).add_argument(
        "--keep-versions", type=int, default=10
    )
    add_command("report", _report, build_output_parser()).add_argument(
        "name", choices=reports.REPORTS
    )
    add_command("sql", _sql, build_output_parser()).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    warehouse = Warehouse(spark or build_session(), args.warehouse)
    if "landing" not in args and "table" not in args and not warehouse.latest_version():
        parser.error(f"nothing has been loaded into {args.warehouse}")
    return args.run(warehouse, args) or 0
