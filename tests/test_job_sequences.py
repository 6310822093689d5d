"""Test that consecutive jobs on a persistent warehouse neither drop nor duplicate quotes."""

import pytest

from quotemart.plans import publishing
from quotemart.plans.backfill import backfill, reload_year
from quotemart.plans.compaction import compact_stage
from quotemart.plans.dimensions import Calendar
from quotemart.plans.imports import OVERLONG_VALUES, validate_and_import_stage
from quotemart.plans.incremental import sync_star
from quotemart.plans.nightly import refresh
from quotemart.plans.reports import build_reports
from quotemart.plans.staging import register_external_stage, last_id
from quotemart.plans.star import rebuild_star
from quotemart.plans.versions import deduplicate_stage
from quotemart.schema import STAGE
from quotemart.streaming.archives import ingest_archives
from tests.support.build import (
    make_archive,
    day,
    append_table_file,
    write_archives,
    make_quote,
    seed_stage,
)
from tests.support.compare import collect_tuples

YEARS = range(2023, 2024)
CALENDAR = Calendar(day("2024-01-31"))


def ingest(warehouse, landing):
    ingest_archives(warehouse, landing).awaitTermination()


def read_staged_tickers(warehouse):
    return [
        ticker for (ticker,) in collect_tuples(warehouse.read(STAGE), "cod_negociacao")
    ]


def test_reingests_daily_quotes_after_backfill_except_backfilled_dates(
    warehouse, landing
):
    write_archives(
        landing.location,
        make_archive(2023, make_quote("YEAR")),
        make_archive("2024-01-02", make_quote("DAY", "2024-01-02")),
    )
    ingest(warehouse, landing)
    backfill(warehouse, landing, YEARS)
    write_archives(landing.location, make_archive("2023-12-01", make_quote("YEAR")))
    ingest(warehouse, landing)
    assert read_staged_tickers(warehouse) == ["DAY", "YEAR"]


def test_valid_replacement_for_invalid_archive_loads_exactly_once(warehouse, landing):
    valid_archives = [
        make_archive("2023-12-01", make_quote(ticker), feed=feed)
        for feed, ticker in enumerate("AB")
    ]
    write_archives(
        landing.location,
        valid_archives[0] | {"content": b"<html>A made-up error page</html>"},
        valid_archives[1] | {"content": b""},
    )
    ingest(warehouse, landing)
    for _ in range(2):
        write_archives(landing.location, *valid_archives)
        ingest(warehouse, landing)
        assert read_staged_tickers(warehouse) == ["A", "B"]


@pytest.mark.parametrize(
    ("ids", "last"), [([5, 41, None, 41, 7], 41), ([-3], -3), ([None], 0), ([], 0)]
)
def test_publishing_external_stage_records_last_id_during_copy(
    warehouse, tmp_path, ids, last
):
    append_table_file(
        tmp_path,
        STAGE,
        [make_quote(None, None, id_pregao=quote_id) for quote_id in ids],
    )
    with warehouse.transaction() as transaction:
        register_external_stage(transaction, f"{tmp_path}/stage.parquet")
    publishing.publish_views(warehouse)
    assert warehouse.read(STAGE).count() == len(ids)
    for file in tmp_path.glob("warehouse/stage/*/*/*.parquet"):
        file.write_bytes(
            b"deliberately unreadable"
        )  # Corrupt the file so that a rescan would fail.
    assert last_id(warehouse.begin()) == last
