"""End-to-end pipelines from landed archives to reports and live results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from quotemart.plans.backfill import backfill
from quotemart.plans.manifests import BACKFILL_YEARS
from quotemart.plans.nightly import execute_pending_runs, refresh
from quotemart.plans.reports import build_combined_report
from quotemart.sources.landing import Landing
from quotemart.sources.warehouse import Warehouse
from quotemart.streaming.quotes import start_live_results_stream


def build_and_report(
    warehouse: Warehouse,
    yearly_landing: Landing,
    daily_landing: Landing,
    run_date: date,
    years: range = BACKFILL_YEARS,
) -> DataFrame:
    """Backfill `years`, run the nightly refresh for `run_date`, and build the five reports from the stored star schema.

    If the star schema build is rejected, returns an empty DataFrame rather than stale reports. The
    backfill resets the staging table, so a rerun produces the same reports.
    """
    backfill(warehouse, yearly_landing, years)
    build_result = refresh(
        warehouse, daily_landing, run_date, calendar_start=date(years[0], 1, 1)
    )
    reports = build_combined_report(warehouse)
    return reports if build_result.published else reports.limit(0)


def load_and_update_live_results(
    warehouse: Warehouse, landing: Landing, runs: DataFrame
) -> None:
    """Execute pending nightly runs and stream their quotes into the totals, board, leaders and spells results.

    The stream first catches up with the current staging table, so afterwards it reads only the new
    runs' rows. Every step commits its progress, so the same call resumes after an interruption.
    """
    start_live_results_stream(warehouse).awaitTermination()
    execute_pending_runs(warehouse, landing, runs)
    start_live_results_stream(warehouse).awaitTermination()
