"""Tests that streaming results match batch results regardless of batching, input order or restarts."""

from functools import partial

import pytest

from quotemart.plans.dimensions import Calendar
from quotemart.plans.intake import ARCHIVE_PROBLEMS
from quotemart.plans.nightly import refresh
from quotemart.plans.versions import deduplicate_stage
from quotemart.queries import inputs
from quotemart.queries.sql import statement
from quotemart.schema import COMPANIES, STAGE
from quotemart.sources.dataset import QUOTE_BATCHES, STAGE_QUOTES, stream_table
from quotemart.streaming import batches, quotes
from quotemart.streaming.archives import ingest_archives
from tests.support.build import (
    make_archive,
    day,
    append_table_file,
    write_archives,
    assign_ids,
    make_quote,
    seed_stage,
    read_table_rows,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.stops import stopped_at_commit


def make_table_reader(table):
    return lambda warehouse: warehouse.read(table)


def make_summary_reader(aggregate):
    return lambda warehouse: aggregate.read(warehouse.begin())


def added_companies(warehouse):
    added_df = warehouse.read(batches.COMPANIES_WITH_LINEAGE).filter(
        "batch_id IS NOT NULL"
    )
    assert (
        warehouse.read(COMPANIES).count()
        == warehouse.begin(1).read(COMPANIES).count() + added_df.count()
    )
    return added_df


# Maps each SQL statement name to (source table, streaming job, result reader).
STREAMS = {
    "daily_totals": (
        STAGE_QUOTES,
        quotes.track_daily_totals,
        make_summary_reader(quotes.DAILY_TOTALS_AGGREGATE),
    ),
    "latest_quotes": (
        STAGE_QUOTES,
        quotes.track_latest_quotes,
        make_summary_reader(quotes.QUOTE_BOARD_AGGREGATE),
    ),
    "volume_leaders": (
        STAGE_QUOTES,
        quotes.track_volume_leaders,
        make_table_reader(quotes.VOLUME_LEADERS),
    ),
    "trading_spells": (
        STAGE_QUOTES,
        quotes.track_trading_spells,
        make_summary_reader(quotes.TRADING_PERIODS_AGGREGATE),
    ),
    "companies_new_in_batches": (
        QUOTE_BATCHES,
        batches.complete_companies,
        added_companies,
    ),
    "distinct_batch_quotes": (
        QUOTE_BATCHES,
        batches.deduplicate_quotes,
        make_table_reader(batches.DISTINCT_QUOTES),
    ),
    "batch_row_outcomes": (
        QUOTE_BATCHES,
        partial(batches.validate_keys, calendar=Calendar(inputs.LAST_RUN_DAY)),
        batches.routed_quotes,
    ),
}


@pytest.mark.parametrize("sql_name", STREAMS)
def test_stream_matches_sql_with_out_of_order_input_and_failures_around_commits(
    spark, datasets, tmp_path, sql_name
):
    table, job, read_result = STREAMS[sql_name]
    data_dir = datasets["awkward"]
    rows = read_table_rows(data_dir, table.name)
    warehouse = inputs.create_dimension_warehouse(spark, data_dir)

    def run_stream():
        job(warehouse, stream_table(spark, tmp_path, table)).awaitTermination()

    append_table_file(tmp_path, table, rows[::3])
    with stopped_at_commit(after=True):
        run_stream()
    append_table_file(tmp_path, table, rows[1::3])
    with stopped_at_commit():
        run_stream()
    append_table_file(tmp_path, table, rows[2::3])
    run_stream()
    assert_matches_sql(read_result(warehouse), data_dir, statement(sql_name))


def test_late_quote_merges_trading_periods_across_years_in_running_stream(
    spark, warehouse, tmp_path
):
    append_table_file(
        tmp_path,
        STAGE_QUOTES,
        assign_ids(
            make_quote(on=trade_date)
            for trade_date in ("2019-05-05", "2022-12-26", "2023-01-09")
        ),
    )
    query = quotes.track_trading_spells(
        warehouse, stream_table(spark, tmp_path, STAGE_QUOTES), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert quotes.TRADING_PERIODS_AGGREGATE.read(warehouse.begin()).count() == 3
        append_table_file(
            tmp_path, STAGE_QUOTES, assign_ids([make_quote(on="2023-01-02")], 3)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        quotes.TRADING_PERIODS_AGGREGATE.read(warehouse.begin()),
        "first_date",
        "last_date",
        "n_quotes",
    ) == [
        (day("2019-05-05"), day("2019-05-05"), 1),
        (day("2022-12-26"), day("2023-01-09"), 3),
    ]


def test_archives_are_ingested_exactly_once_with_restarts_and_late_arrivals(
    warehouse, landing
):
    existing_rows = seed_stage(warehouse, make_quote(on="2023-12-01"))
    early_quote = make_quote("EARLY3", "2023-12-04")
    late_quote = make_quote("LATE3", "2023-12-04")
    write_archives(
        landing.location,
        make_archive(
            "2023-12-04", early_quote, make_quote(on="2023-12-01"), early_quote, feed=2
        ),
    )
    with stopped_at_commit(2, after=True):
        ingest_archives(warehouse, landing).awaitTermination()
    write_archives(
        landing.location,
        make_archive("2023-12-04", late_quote),
        make_archive("2023-12-05", "a bad record"),
    )
    for _ in range(2):
        ingest_archives(warehouse, landing).awaitTermination()
        assert_same_rows(
            warehouse.read(STAGE),
            existing_rows + assign_ids([early_quote, early_quote, late_quote], 1),
        )
    assert collect_tuples(warehouse.read(ARCHIVE_PROBLEMS)) == [
        (1, "COTAHIST_D05122023.ZIP", "bad_record")
    ]


def test_stream_skips_quotes_loaded_by_nightly_refresh(warehouse, landing):
    ingest_archives(warehouse, landing).awaitTermination()
    write_archives(landing.location, make_archive("2023-12-01", make_quote()))
    refresh(warehouse, landing, day("2023-12-02"))
    ingest_archives(warehouse, landing).awaitTermination()
    assert_same_rows(warehouse.read(STAGE), assign_ids([make_quote()]))


def test_live_results_track_stage_and_single_ticker_load_does_not_rewrite_aggregates(
    warehouse, landing
):
    def sync_live_results():
        quotes.start_live_results_stream(warehouse).awaitTermination()
        return quotes.read_live_results(warehouse)

    seed_stage(
        warehouse,
        make_quote("A", "2023-11-29"),
        make_quote("B", "2023-11-30"),
        make_quote("B", "2023-11-30"),
    )
    before = sync_live_results()
    write_archives(
        landing.location,
        make_archive("2023-12-01", make_quote("A", volume_total_negociado=900)),
    )
    refresh(warehouse, landing, day("2023-12-02"))
    with stopped_at_commit(after=True):
        sync_live_results()
    after = sync_live_results()
    for table in (quotes.DAILY_TOTALS, quotes.QUOTE_BOARD, quotes.TRADING_PERIODS):
        assert set(before[table].inputFiles()) < set(after[table].inputFiles())
    assert collect_tuples(after[quotes.DAILY_TOTALS], "total_volume") == [
        (100,),
        (200,),
        (900,),
    ]
    assert collect_tuples(after[quotes.QUOTE_BOARD], "cod_negociacao", "id_pregao") == [
        ("A", 4),
        ("B", 3),
    ]
    assert collect_tuples(after[quotes.VOLUME_LEADERS], "ranking", "total_volume") == [
        (1, 1000),
        (2, 200),
    ]
    assert collect_tuples(
        after[quotes.TRADING_PERIODS], "cod_negociacao", "n_quotes"
    ) == [("A", 2), ("B", 2)]

    deduplicate_stage(warehouse)
    assert collect_tuples(
        sync_live_results()[quotes.TRADING_PERIODS], "cod_negociacao", "n_quotes"
    ) == [("A", 2), ("B", 1)]
