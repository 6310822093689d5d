"""Backfill the staging table from yearly archives."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotemart.functions.archive_names import YEARLY_NAME_FORMAT, archive_year
from quotemart.plans.intake import (
    inspect_requested_archives,
    record_requested_archive_problems,
)
from quotemart.plans.manifests import BACKFILL_YEARS
from quotemart.plans.staging import append_quotes, overwrite_year_partition, reset_stage
from quotemart.schema import DATE
from quotemart.scratch import scratch_scope
from quotemart.session import run_concurrently
from quotemart.sources.landing import Landing
from quotemart.sources.warehouse import Warehouse


@scratch_scope()
def backfill(
    warehouse: Warehouse, landing: Landing, years: range = BACKFILL_YEARS
) -> None:
    """Overwrite the staging table with the valid yearly archives for `years`.

    IDs are assigned in order of year, feed and position. Missing and invalid archives are reported
    and skipped. Readers see the previous table until the load commits. The star schema is not modified.
    """
    archive_names = [YEARLY_NAME_FORMAT % year for year in years]
    inspected = inspect_requested_archives(landing, archive_names, by_date=False)
    chunks = inspected.parcels().withColumn("year", archive_year())
    with warehouse.transaction() as transaction:
        reset_stage(transaction)
        run_concurrently(
            warehouse.spark,
            lambda: append_quotes(
                transaction, inspected.numbered_quotes(chunks, ["year"])
            ),
            lambda: record_requested_archive_problems(
                transaction, landing, archive_names, inspected
            ),
        )


@scratch_scope()
def reload_year(warehouse: Warehouse, landing: Landing, year: int) -> None:
    """Overwrite the staging partition for `year` with that year's records from its valid archives.

    The records get new IDs. If there are none, the partition is unchanged. Other years' files are not modified.
    """
    archive_names = [YEARLY_NAME_FORMAT % year]
    inspected = inspect_requested_archives(landing, archive_names)
    with warehouse.transaction() as transaction:
        quotes, _ = run_concurrently(
            warehouse.spark,
            lambda: inspected.numbered_quotes(
                inspected.parcels().filter(F.year(DATE) == year)
            ),
            lambda: record_requested_archive_problems(
                transaction, landing, archive_names, inspected
            ),
        )
        if quotes.count:
            overwrite_year_partition(transaction, year, quotes)
