"""Streaming ingestion of daily archives into the staging table, as an alternative to the nightly load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemart.functions.archive_names import archive_date
from quotemart.operators.joins import (
    broadcast_daily,
    null_safe_semi_join,
    null_safe_anti_join,
)
from quotemart.plans.intake import append_by_archive_date, record_archive_problems
from quotemart.plans.staging import (
    LOADED_ARCHIVES,
    PRELOADED_DATES,
    get_reload_count,
    get_staged_dates,
)
from quotemart.schema import DATE, Table
from quotemart.scratch import materialize, scratch_scope
from quotemart.session import run_concurrently
from quotemart.sources.archives import ARCHIVE_KEY, InspectedArchives
from quotemart.sources.landing import Landing, LandingFolder
from quotemart.sources.warehouse import Transaction, Warehouse
from quotemart.streaming.sink import write_to_warehouse

# Metadata key for the staging table's reload count when the stream last started.
_INGEST_RELOAD_KEY = "archive_ingest.refill"

_DELIVERY_COLUMNS = {
    "feed_id": "bigint",
    "archive_name": "string",
    "landed_at": "timestamp",
    "n_bytes": "bigint",
}
# Landing folder files that the stream has processed, with their timestamp and size at that time.
PROCESSED_FILES = Table("opened_files", _DELIVERY_COLUMNS, key=tuple(_DELIVERY_COLUMNS))


def _stage_archives(
    landing: Landing, transaction: Transaction, archives: DataFrame
) -> None:
    inspected = InspectedArchives(archives, landing.encoding)
    loaded_archives = transaction.read(LOADED_ARCHIVES).filter("NOT replaced")
    pending_loads = null_safe_anti_join(
        inspected.parcels(), loaded_archives, [*ARCHIVE_KEY, DATE]
    )
    pending_loads = null_safe_anti_join(
        pending_loads, broadcast_daily(transaction.read(PRELOADED_DATES)), [DATE]
    )
    run_concurrently(
        archives.sparkSession,
        lambda: append_by_archive_date(transaction, inspected, pending_loads),
        lambda: record_archive_problems(transaction, inspected.statuses()),
    )


def _stage_unprocessed_files(landing: Landing, transaction: Transaction) -> None:
    """Stage new files from the directory listing, which unlike a file stream includes empty and overwritten files."""
    listed_files = landing.listing().filter(archive_date().isNotNull())
    new_files = materialize(
        null_safe_anti_join(
            listed_files, transaction.read(PROCESSED_FILES), PROCESSED_FILES.key
        )
    )
    # Safe to collect: the number of distinct names is bounded by the number of calendar dates.
    if archive_names := [
        name for (name,) in new_files.select("archive_name").distinct().collect()
    ]:
        _stage_archives(
            landing,
            transaction,
            null_safe_semi_join(
                landing.archives(archive_names), new_files, ARCHIVE_KEY
            ),
        )
        transaction.append(PROCESSED_FILES, new_files)


def ingest_archives(
    warehouse: Warehouse, landing: Landing, every: str | None = None
) -> StreamingQuery:
    """Stage the records of each valid, correctly named daily archive exactly once, however late it arrives.

    Records for dates staged before the stream first started are skipped. Invalid archives are
    reported, and are loaded once a valid file replaces them. A backfill, import or year reload fails
    a running stream and makes the next run rescan all archives.
    """
    is_folder = isinstance(landing, LandingFolder)
    with scratch_scope(), warehouse.transaction() as setup_transaction:
        reload_count = get_reload_count(setup_transaction)
        if (
            _INGEST_RELOAD_KEY not in setup_transaction.marks
            or not setup_transaction.has(PRELOADED_DATES)
        ):
            setup_transaction.replace(
                PRELOADED_DATES, get_staged_dates(setup_transaction)
            )
        if setup_transaction.marks.get(_INGEST_RELOAD_KEY) != reload_count:
            setup_transaction.marks[_INGEST_RELOAD_KEY] = reload_count
            setup_transaction.clear(PROCESSED_FILES)
        elif is_folder:
            # Overwriting a file does not trigger a micro-batch, so check for changes at startup.
            _stage_unprocessed_files(landing, setup_transaction)

    def stage_batch(transaction: Transaction, archives: DataFrame) -> None:
        if get_reload_count(transaction) != reload_count:
            raise RuntimeError(
                "Stage was filled anew while the stream ran; start it again"
            )
        if is_folder:
            _stage_unprocessed_files(landing, transaction)
        else:
            _stage_archives(landing, transaction, archives)

    daily_archives = landing.stream().filter(archive_date().isNotNull())
    return write_to_warehouse(
        daily_archives, warehouse, f"archive_ingest_{reload_count}", stage_batch, every
    )
