"""Incrementally load new days into the star schema without rewriting existing data."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quotemart.functions.archive_names import archive_date
from quotemart.operators.joins import null_safe_anti_join
from quotemart.plans.dimensions import (
    Calendar,
    KeyProfile,
    build_calendar_rows,
    fact_rows,
    has_dimension_keys,
)
from quotemart.plans.intake import (
    append_by_archive_date,
    record_requested_archive_problems,
)
from quotemart.plans.staging import (
    LOADED_ARCHIVES,
    read_since_offset,
    set_consumer_offset,
)
from quotemart.plans.star import QUARANTINE, STAR_CONSUMER, reset_star
from quotemart.schema import CALENDAR, CALENDAR_START, DATE, FACT, STAGE
from quotemart.scratch import scratch_scope
from quotemart.session import run_concurrently
from quotemart.sources.archives import ARCHIVE_KEY, InspectedArchives
from quotemart.sources.landing import Landing
from quotemart.sources.merge import insert_new
from quotemart.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def _append_to_star(
    transaction: Transaction, new_quotes: DataFrame, calendar: Calendar
) -> None:
    """Append quotes that are newer than all those in the star schema, leaving existing rows unchanged.

    Dimensions keep the first loaded row per key, so inserting only new keys matches a full rebuild.
    Out-of-range trade dates are also added to the calendar to preserve referential integrity.
    """
    facts = fact_rows(new_quotes)
    dimensions = KeyProfile(new_quotes).dimensions(calendar)
    out_of_range_dates = facts.filter(calendar.excludes()).select(DATE).distinct()
    dimensions[CALENDAR] = dimensions[CALENDAR].union(
        build_calendar_rows(out_of_range_dates)
    )
    null_key_quotes = new_quotes.filter(~has_dimension_keys()).withColumn(
        "outcome", lit("null_key")
    )
    n_quarantined, *_ = run_concurrently(
        transaction.spark,
        partial(transaction.append, QUARANTINE, null_key_quotes),
        partial(transaction.append, FACT, facts),
        *(
            partial(insert_new, transaction, table, df)
            for table, df in dimensions.items()
        ),
    )
    if n_quarantined:
        log.warning(
            "%d quotes lack a dimension key; see the table %s",
            n_quarantined,
            QUARANTINE.name,
        )


def _sync_star(transaction: Transaction, calendar: Calendar) -> DataFrame:
    new_quotes = read_since_offset(transaction, STAR_CONSUMER)
    if new_quotes is None:
        reset_star(transaction)
        new_quotes = transaction.read(STAGE)
    _append_to_star(transaction, new_quotes, calendar)
    set_consumer_offset(transaction, STAR_CONSUMER)
    return transaction.read_written_after(FACT, transaction.version)


def sync_star(warehouse: Warehouse, calendar: Calendar) -> DataFrame:
    """Sync the star schema with the staging table and return the inserted fact rows.

    If the staging table has only had appends since the last build, only the new rows are read.
    Otherwise the star schema is rebuilt. Invalid rows never block the sync: those missing a
    dimension key are quarantined.
    """
    with warehouse.transaction() as transaction:
        return _sync_star(transaction, calendar)


@scratch_scope()
def update_star(
    warehouse: Warehouse,
    landing: Landing,
    after: date,
    calendar_start: date = CALENDAR_START,
) -> DataFrame:
    """Load daily archives dated later than `after` into staging and the star schema, and return the new facts.

    Any other rows staged since the last build are also added to the star schema, all in a single
    commit. Archives already loaded by any job are skipped, and existing fact rows are not read.
    Raises if the staging table has had changes other than appends, rather than rebuilding implicitly.
    """
    dated_archives = landing.listing().select(
        "archive_name", archive_date().alias("day")
    )
    dates_by_archive = dict(
        dated_archives.filter(col("day") > after).distinct().collect()
    )
    with warehouse.transaction() as transaction:
        if (
            transaction.has(FACT)
            and read_since_offset(transaction, STAR_CONSUMER) is None
        ):
            raise RuntimeError(
                "Stage and star differ by more than appended rows; rebuild the star first"
            )
        loaded_archives = transaction.read(LOADED_ARCHIVES)
        inspected = InspectedArchives(
            null_safe_anti_join(
                landing.archives(dates_by_archive), loaded_archives, ARCHIVE_KEY
            ),
            landing.encoding,
        )
        run_concurrently(
            warehouse.spark,
            lambda: append_by_archive_date(transaction, inspected, inspected.parcels()),
            lambda: record_requested_archive_problems(
                transaction, landing, dates_by_archive, inspected, loaded_archives
            ),
        )
        return _sync_star(
            transaction,
            Calendar(max(dates_by_archive.values(), default=after), calendar_start),
        )
