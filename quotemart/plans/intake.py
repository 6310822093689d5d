"""Ingest archives and quote files, and report any that cannot be loaded."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from quotemart.functions.archive_names import archive_date
from quotemart.operators.joins import null_safe_anti_join
from quotemart.plans.staging import LOADED_ARCHIVES, append_quotes
from quotemart.schema import DATE, QUOTE_COLUMNS, Table
from quotemart.scratch import materialize, scratch_scope
from quotemart.session import run_concurrently
from quotemart.sources.archives import (
    ARCHIVE_KEY,
    InspectedArchives,
    read_member_lines,
    find_unreadable_archives,
)
from quotemart.sources.fixed_width import is_valid_record, parse_records
from quotemart.sources.landing import Landing
from quotemart.sources.merge import insert_new
from quotemart.sources.quote_files import drop_header_and_trailer
from quotemart.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

_ARCHIVE_KEY_COLUMNS = {"feed_id": "bigint", "archive_name": "string"}
_LINE_KEY_COLUMNS = {"file_id": "bigint", "line_no": "bigint"}

# Deduplicated history of archive problems. The status is 'absent' or the validation failure reason.
ARCHIVE_PROBLEMS = Table(
    "archive_problems",
    {**_ARCHIVE_KEY_COLUMNS, "status": "string"},
    key=(*_ARCHIVE_KEY_COLUMNS, "status"),
)
PARSED_QUOTES = Table(
    "parsed_quotes",
    {**_LINE_KEY_COLUMNS, **QUOTE_COLUMNS},
    key=tuple(_LINE_KEY_COLUMNS),
)
BAD_RECORDS = Table(
    "bad_records", {**_LINE_KEY_COLUMNS, "line": "string"}, key=tuple(_LINE_KEY_COLUMNS)
)


def record_archive_problems(transaction: Transaction, statuses: DataFrame) -> None:
    """Record the archives whose `status` is not 'sound'."""
    if n_inserted := insert_new(
        transaction, ARCHIVE_PROBLEMS, statuses.filter("status <> 'sound'")
    ):
        log.warning(
            "%d archives are absent or unsound; see the table %s",
            n_inserted,
            ARCHIVE_PROBLEMS.name,
        )


def record_requested_archive_problems(
    transaction: Transaction,
    landing: Landing,
    archive_names: Collection[str],
    inspected: InspectedArchives,
    loaded_archives: DataFrame | None = None,
) -> None:
    """Record which requested archives are missing or invalid for each feed, excluding `loaded_archives`."""
    requested = landing.feeds().withColumn(
        "archive_name", explode(lit(list(archive_names)).cast("array<string>"))
    )
    if loaded_archives is not None:
        requested = null_safe_anti_join(requested, loaded_archives, ARCHIVE_KEY)
    statuses = requested.join(inspected.statuses(), list(ARCHIVE_KEY), "left").fillna(
        {"status": "absent"}
    )
    record_archive_problems(transaction, statuses)


def inspect_requested_archives(
    landing: Landing, archive_names: Collection[str], by_date: bool = True
) -> InspectedArchives:
    """Validate the named archives across all feeds."""
    return InspectedArchives(landing.archives(archive_names), landing.encoding, by_date)


def append_daily_archives(
    transaction: Transaction,
    inspected: InspectedArchives,
    chunks: DataFrame,
    order_cols: Sequence[str] = (),
) -> None:
    """Append chunks of daily archives to the staging table and mark them as loaded."""
    loaded_archives = chunks.selectExpr(
        *ARCHIVE_KEY, DATE, "false AS replaced"
    ).distinct()
    run_concurrently(
        transaction.spark,
        lambda: append_quotes(
            transaction, inspected.numbered_quotes(chunks, order_cols)
        ),
        lambda: insert_new(transaction, LOADED_ARCHIVES, loaded_archives),
    )


def append_by_archive_date(
    transaction: Transaction, inspected: InspectedArchives, chunks: DataFrame
) -> None:
    append_daily_archives(
        transaction, inspected, chunks.withColumn("day", archive_date()), ["day"]
    )


def extract_archive_members(
    warehouse: Warehouse, archives: DataFrame, encoding: str = "utf-8"
) -> DataFrame:
    """Return the numbered lines of each archive member. Unreadable archives are reported and skipped."""
    unreadable = materialize(find_unreadable_archives(archives, encoding))
    with warehouse.transaction() as transaction:
        record_archive_problems(transaction, unreadable)
    return read_member_lines(
        null_safe_anti_join(archives, unreadable, ARCHIVE_KEY), encoding
    )


@scratch_scope()
def parse_quote_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Parse extracted files into `parsed_quotes` and quarantine invalid records in `bad_records`."""
    records = drop_header_and_trailer(lines)
    is_valid = is_valid_record()
    with warehouse.transaction() as transaction:
        _, n_invalid = run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(
                PARSED_QUOTES, parse_records(records.filter(is_valid))
            ),
            lambda: transaction.replace(BAD_RECORDS, records.filter(~is_valid)),
        )
    if n_invalid:
        log.warning("%d records are bad; see the table %s", n_invalid, BAD_RECORDS.name)
