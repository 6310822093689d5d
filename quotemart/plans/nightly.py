"""Nightly refresh: append the previous weekday's quotes to the staging table, then rebuild the star schema."""

from __future__ import annotations

from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    struct,
    when,
)

from quotemart.operators.joins import (
    broadcast_daily,
    null_safe_semi_join,
    null_safe_anti_join,
)
from quotemart.plans.dimensions import Calendar, has_dimension_keys
from quotemart.plans.intake import (
    append_daily_archives,
    inspect_requested_archives,
    record_requested_archive_problems,
)
from quotemart.plans.manifests import build_daily_manifest
from quotemart.plans.staging import last_id, set_consumer_offset, get_staged_dates
from quotemart.plans.star import (
    STAR_CONSUMER,
    StarBuildResult,
    publish_star,
    rebuild_star,
)
from quotemart.schema import CALENDAR_START, DATE, ID, STAGE, Table
from quotemart.scratch import materialize, scratch_scope
from quotemart.session import run_concurrently
from quotemart.sources.archives import InspectedArchives
from quotemart.sources.landing import Landing
from quotemart.sources.warehouse import Transaction, Warehouse

RUNS_PER_COMMIT = 366

RUN_LOG = Table(
    "nightly_runs",
    {
        "run_id": "bigint",
        "run_date": "date",
        "trade_date": "date",
        "sound_archives": "bigint",
        "rows_appended": "bigint",
        "rows_skipped": "bigint",
        "stage_rows": "bigint",
        "published": "boolean",
        "fact_rows": "bigint",
        "last_id": "bigint",
    },
    key=("run_id",),
)

_RUN_ORDER = ("run_date", "run_id")


class DuplicateDatePolicy(StrEnum):
    """How to handle trade dates that are already staged, e.g. when Monday's run requests Friday again."""

    SKIP = "skip"
    APPEND = "append"


@scratch_scope()
def refresh(
    warehouse: Warehouse,
    landing: Landing,
    run_date: date,
    on_repeat: DuplicateDatePolicy = DuplicateDatePolicy.SKIP,
    calendar_start: date = CALENDAR_START,
) -> StarBuildResult:
    """Stage each feed's archive for the weekday before `run_date`, then rebuild the star schema.

    The append is committed first and persists even if the star schema fails validation. With 'skip',
    retrying after that commit therefore appends nothing and proceeds to the rebuild.
    """
    current_run = warehouse.spark.range(1, numPartitions=1).select(
        lit(run_date).alias("run_date")
    )
    names = [build_daily_manifest(current_run).first().archive_name]
    with warehouse.transaction() as transaction:
        inspected, _ = run_concurrently(
            warehouse.spark,
            lambda: inspect_requested_archives(landing, names),
            lambda: last_id(transaction),
        )
        incoming = inspected.parcels()
        if DuplicateDatePolicy(on_repeat) is DuplicateDatePolicy.SKIP:
            staged_dates = materialize(get_staged_dates(transaction, incoming))
            incoming = null_safe_anti_join(
                incoming, broadcast_daily(staged_dates), [DATE]
            )
        run_concurrently(
            warehouse.spark,
            lambda: append_daily_archives(transaction, inspected, incoming),
            lambda: record_requested_archive_problems(
                transaction, landing, names, inspected
            ),
        )
    return rebuild_star(warehouse, Calendar(run_date, calendar_start))


def execute_pending_runs(
    warehouse: Warehouse,
    landing: Landing,
    runs: DataFrame,
    on_repeat: DuplicateDatePolicy = DuplicateDatePolicy.SKIP,
    calendar_start: date = CALENDAR_START,
    runs_per_commit: int = RUNS_PER_COMMIT,
    publish: bool = True,
) -> None:
    """Execute, in order, the runs (`run_id`, `run_date`) not yet logged in `nightly_runs`.

    The result is equivalent to one `refresh` per run, but each batch of runs scans the archives and
    the staging table once and writes only its final star schema, or none if `publish` is false.
    The staging table, star schema and run log are committed atomically, so restarts are idempotent.
    """
    while True:
        with scratch_scope(), warehouse.transaction() as transaction:
            pending = null_safe_anti_join(runs, transaction.read(RUN_LOG), RUN_LOG.key)
            batch = build_daily_manifest(
                pending.orderBy(*_RUN_ORDER).limit(runs_per_commit)
            ).toArrow()
            if batch.num_rows:
                manifest, names = warehouse.spark.createDataFrame(batch), set(
                    batch["archive_name"].to_pylist()
                )
                run_metrics = _load_runs(
                    transaction, landing, manifest, names, on_repeat
                )
                if publish:
                    _log_runs(
                        transaction,
                        _validate_runs(transaction, run_metrics, calendar_start),
                    )
                    _publish_latest(transaction, manifest, calendar_start)
                else:
                    _log_runs(
                        transaction, run_metrics.withColumn("published", lit(False))
                    )
        if batch.num_rows < runs_per_commit:
            return


def _load_runs(
    transaction: Transaction,
    landing: Landing,
    manifest: DataFrame,
    names: set[str],
    on_repeat: DuplicateDatePolicy,
) -> DataFrame:
    """Append the runs' records to the staging table and return per-run metrics."""
    inspected, n_staged, previous_id = run_concurrently(
        transaction.spark,
        lambda: inspect_requested_archives(landing, names),
        transaction.read(STAGE).count,
        lambda: last_id(transaction),
    )
    incoming = inspected.parcels().join(broadcast(manifest), "archive_name")
    to_append = incoming
    if DuplicateDatePolicy(on_repeat) is DuplicateDatePolicy.SKIP:
        # Load each new trade date only in the earliest run whose archives contain it.
        first_runs = incoming.groupBy(DATE).agg(F.min(struct(*_RUN_ORDER)).alias("run"))
        staged_dates = get_staged_dates(transaction, inspected.parcels())
        new_dates = null_safe_anti_join(
            first_runs.select(DATE, "run.run_id"), staged_dates, [DATE]
        )
        to_append = null_safe_semi_join(
            incoming, broadcast_daily(materialize(new_dates)), [DATE, "run_id"]
        )
    run_concurrently(
        transaction.spark,
        lambda: append_daily_archives(transaction, inspected, to_append, _RUN_ORDER),
        lambda: record_requested_archive_problems(
            transaction, landing, names, inspected
        ),
    )
    cumulative_appended = F.sum("rows_appended").over(Window.orderBy(*_RUN_ORDER))
    return _compute_run_metrics(manifest, inspected, incoming, to_append).withColumns(
        {
            "stage_rows": cumulative_appended + n_staged,
            "last_id": cumulative_appended + previous_id,
        }
    )


def _compute_run_metrics(
    manifest: DataFrame,
    inspected: InspectedArchives,
    incoming: DataFrame,
    appended: DataFrame,
) -> DataFrame:
    """Compute `sound_archives`, `rows_appended` and `rows_skipped` for each run."""
    keys = (*_RUN_ORDER, "trade_date")
    valid_archives = (
        inspected.statuses()
        .filter("status = 'sound'")
        .join(broadcast(manifest), "archive_name")
    )
    counts = (
        manifest.selectExpr(
            *keys, "0 AS sound_archives", "0 AS rows_appended", "0 AS rows_skipped"
        )
        .union(valid_archives.selectExpr(*keys, "1", "0", "0"))
        .union(incoming.selectExpr(*keys, "0", "0", "n_records"))
        .union(appended.selectExpr(*keys, "0", "n_records", "-n_records"))
    )
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts.columns if name not in keys)
    )


def _validate_runs(
    transaction: Transaction, run_metrics: DataFrame, calendar_start: date
) -> DataFrame:
    """Validate the staging table's keys as of each run and add the `published` flag.

    The table is aggregated to the minimum id per date, separately for complete and incomplete keys.
    This small result is unioned with the runs and ordered by id, so a cumulative window covers
    everything staged up to each run's last id.
    """
    first_ids = (
        transaction.read(STAGE)
        .groupBy(DATE, has_dimension_keys().alias("has_keys"))
        .agg(F.min(ID).alias("last_id"))
    )
    cumulative_window = Window.orderBy("last_id")
    has_violations = (
        ~bool_and("has_keys").over(cumulative_window)
        | (F.min(DATE).over(cumulative_window) < calendar_start)
        | (F.max(DATE).over(cumulative_window) > col("run_date"))
    )
    return (
        run_metrics.unionByName(first_ids, allowMissingColumns=True)
        .withColumn("published", ~has_violations.eqNullSafe(True))
        .filter("run_id IS NOT NULL")
    )


def _log_runs(transaction: Transaction, runs: DataFrame) -> None:
    """Log the runs, setting `fact_rows` to the published fact table's row count after each run."""
    published_rows = last(when(col("published"), col("stage_rows")), ignorenulls=True)
    logged_rows = transaction.read(RUN_LOG).agg(
        max_by("fact_rows", struct("last_id", *_RUN_ORDER))
    )
    fact_rows = coalesce(
        published_rows.over(Window.orderBy(*_RUN_ORDER)), logged_rows.scalar(), lit(0)
    )
    transaction.append(RUN_LOG, runs.withColumn("fact_rows", fact_rows))


def _publish_latest(
    transaction: Transaction, runs: DataFrame, calendar_start: date
) -> None:
    """Publish the star schema as of the latest run in `runs` that passed validation, if any."""
    valid_runs = null_safe_semi_join(
        transaction.read(RUN_LOG), runs, RUN_LOG.key
    ).filter("published")
    if run := valid_runs.orderBy(*_RUN_ORDER, ascending=False).first():
        stage_snapshot = transaction.read(STAGE).filter(col(ID) <= run.last_id)
        if not publish_star(
            transaction, stage_snapshot, Calendar(run.run_date, calendar_start)
        ).published:
            raise RuntimeError(
                f"Run {run.run_id} cannot be published, because stage repeats an id"
            )
        set_consumer_offset(transaction, STAR_CONSUMER, run.last_id)
