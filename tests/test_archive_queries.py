"""Test the archive queries against a pure-Python reference, since SQL cannot read the archives."""

from collections import Counter
from datetime import UTC, date, datetime, time, timedelta

import pytest

from quotemart.layout import QUOTE_FIELDS
from quotemart.plans.reports import REPORTS
from quotemart.queries import audits, star, streams
from quotemart.queries.sql import statement
from tests.support.build import assign_ids, read_table_rows, write_dataset
from tests.support.by_hand import (
    day_named,
    has_keys,
    get_max_id,
    filter_new_dates,
    open_archive,
    parse,
    read_valid_files,
    read_valid_records,
    previous_weekday,
    year_named,
)
from tests.support.compare import assert_same_rows, collect_dicts, fetch_sql_rows


def compute_expected_backfill(data_dir):
    yearly_archives = read_table_rows(data_dir, "yearly_archives")
    return assign_ids(
        read_valid_records(
            yearly_archives, year_named, lambda year: 2018 <= year <= 2023
        )
    )


def read_daily_files(data_dir, run_date):
    daily_archives = read_table_rows(data_dir, "daily_archives")
    return read_valid_files(
        daily_archives, day_named, lambda day: day == previous_weekday(run_date)
    )


def compute_expected_refresh(stage, data_dir, run_date):
    return stage + assign_ids(
        filter_new_dates(sum(read_daily_files(data_dir, run_date), []), stage),
        get_max_id(stage),
    )


def read_sorted_runs(data_dir):
    return sorted(
        read_table_rows(data_dir, "refresh_runs"),
        key=lambda run: (run["run_date"], run["run_id"]),
    )


def test_star_incremental_update(spark, data_dir):
    stage = read_table_rows(data_dir, "stage_quotes")
    records = read_valid_records(
        read_table_rows(data_dir, "daily_archives"),
        day_named,
        lambda d: d > date(2023, 12, 28),
    )
    new_rows = assign_ids(records, get_max_id(stage))
    rows_by_id_desc = sorted(stage + new_rows, key=lambda row: -row["id_pregao"])
    company_names = {
        row["cod_negociacao"]: row["nome_empresa"] for row in rows_by_id_desc
    }
    isins = {row["especificacao_papel"]: row["cod_isin"] for row in rows_by_id_desc}
    existing_tickers = {row["cod_negociacao"] for row in stage}
    expected = [
        {
            **row,
            "nome_empresa": company_names[row["cod_negociacao"]],
            "cod_isin": isins[row["especificacao_papel"]],
            "new_ticker": row["cod_negociacao"] not in existing_tickers,
        }
        for row in filter(has_keys, new_rows)
    ]
    assert_same_rows(star.star_incremental_update(spark, data_dir), expected)


def test_incremental_ingest_of_daily_archives(spark, data_dir):
    stage = read_table_rows(data_dir, "stage_quotes")
    expected = filter_new_dates(
        read_valid_records(read_table_rows(data_dir, "daily_archives"), day_named),
        stage,
    )
    assert_same_rows(
        streams.incremental_ingest(spark, data_dir),
        assign_ids(expected, get_max_id(stage)),
    )


def test_integrity_audit(spark, data_dir):
    expected = []
    for kind, parse_period in [("yearly", year_named), ("daily", day_named)]:
        for row in read_table_rows(data_dir, f"{kind}_archives"):
            status, lines = (
                open_archive(row)
                if parse_period(row["archive_name"])
                else ("bad_name", None)
            )
            counts = {"n_records": None, "n_bad_records": None}
            if lines is not None:
                records = list(map(parse, lines[1:-1]))
                counts = {
                    "n_records": len(records),
                    "n_bad_records": records.count(None),
                }
            expected.append({**row, "kind": kind, "status": status, **counts})
    assert_same_rows(audits.archive_integrity_audit(spark, data_dir), expected)


def test_edge_case_archives_cover_all_statuses(spark, datasets):
    statuses = {
        row["status"]
        for row in collect_dicts(
            audits.archive_integrity_audit(spark, datasets["awkward"])
        )
    }
    assert statuses == {
        "bad_name",
        "corrupt",
        "no_member",
        "not_utf8",
        "bad_record",
        "sound",
    }


def test_reconciliation(spark, data_dir):
    def count_occurrences(rows, trade_date):
        return Counter(
            tuple(row[name] for name in QUOTE_FIELDS)
            for row in rows
            if row["data_pregao"] == trade_date
        )

    records = read_valid_records(read_table_rows(data_dir, "daily_archives"), day_named)
    stage = read_table_rows(data_dir, "stage_quotes")
    expected = []
    for trade_date in {row["data_pregao"] for row in records}:
        archived = count_occurrences(records, trade_date)
        staged = count_occurrences(stage, trade_date)
        counts = {
            "archive_rows": archived,
            "stage_rows": staged,
            "matched_rows": archived & staged,
            "only_in_archives": archived - staged,
            "only_in_stage": staged - archived,
        }
        expected.append(
            {"data_pregao": trade_date}
            | {name: quotes.total() for name, quotes in counts.items()}
        )
    assert_same_rows(audits.archive_stage_reconciliation(spark, data_dir), expected)


def test_delivery_scorecard(spark, data_dir):
    archives = read_table_rows(data_dir, "daily_archives")
    deliveries = {
        (row["feed_id"], day_named(row["archive_name"])): row for row in archives
    }
    scores = {}
    for feed in {feed for feed, _ in deliveries}:
        for trade_date in {
            archive_date for _, archive_date in deliveries if archive_date
        }:
            score = scores.setdefault(
                (feed, trade_date.replace(day=1)),
                Counter(n_late=0, n_unsound=0, n_good=0),
            )
            row = deliveries.get((feed, trade_date))
            score.update(n_due=1, n_missing=row is None)
            if row:
                is_late = row["landed_at"].replace(tzinfo=UTC) > datetime.combine(
                    trade_date + timedelta(1), time(22), UTC
                )
                is_invalid = open_archive(row)[0] != "sound"
                score.update(
                    n_late=is_late,
                    n_unsound=is_invalid,
                    n_good=not is_late and not is_invalid,
                )
    expected = [
        {
            "feed_id": feed,
            "month_start": month,
            **score,
            "good_share": score["n_good"] / score["n_due"],
        }
        for (feed, month), score in scores.items()
    ]
    assert_same_rows(audits.feed_delivery_scorecard(spark, data_dir), expected)


def group_rows(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups.items()


def get_trade_year(row):
    return row["data_pregao"] and row["data_pregao"].year


def sum_volume(rows):
    return sum(row["volume_total_negociado"] or 0 for row in rows)


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_streaming_pipeline_end_to_end(spark, datasets, tmp_path, dataset):
    data_dir = datasets[dataset]
    stage = read_table_rows(data_dir, "stage_quotes")
    for run in read_sorted_runs(data_dir):
        stage = compute_expected_refresh(stage, data_dir, run["run_date"])
    staged_dir = write_dataset(tmp_path, stage_quotes=stage)
    result_df = streams.arrival_to_live_results(spark, data_dir)
    sql_names = {
        "stream_daily_totals": "daily_totals",
        "stream_latest_quote": "latest_quotes",
        "stream_volume_leaders": "volume_leaders",
        "stream_trading_spells": "trading_spells",
    }
    expected = [
        dict.fromkeys(result_df.columns) | row | {"result": name}
        for name, sql_name in sql_names.items()
        for row in fetch_sql_rows(staged_dir, statement(sql_name))
    ]
    assert_same_rows(result_df, expected)
