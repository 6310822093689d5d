"""Tests that the trade date load audit returns exact counts while shuffling few full quote rows."""

import pytest

from quotemart.layout import QUOTE_FIELDS
from quotemart.operators import sieve
from quotemart.plans.dimensions import Calendar
from quotemart.plans.stage_audits import audit_trade_date_loads
from tests.support.build import day, make_df, assign_ids, make_quote
from tests.support.compare import settings, collect_tuples

WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = map(
    day, ("2023-11-29", "2023-11-30", "2023-12-01", "2023-12-02")
)
EXPECTED_CALENDAR = Calendar(FRIDAY, WEDNESDAY)


def count_full_quote_shuffles(plan) -> int:
    is_wide_shuffle = plan.nodeName() == "Exchange" and plan.output().size() >= len(
        QUOTE_FIELDS
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if is_wide_shuffle else 0
    )
    return records_written + sum(
        count_full_quote_shuffles(plan.children().apply(n))
        for n in range(plan.children().size())
    )


def test_full_rows_are_shuffled_only_for_duplicate_keys(spark):
    quotes = [
        *(make_quote(f"T{n}") for n in range(2_000)),
        make_quote("T0"),
        make_quote("T1", price="11"),
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        audit_df = audit_trade_date_loads(
            make_df(spark, assign_ids(quotes)).coalesce(4), EXPECTED_CALENDAR
        )
        assert (FRIDAY, 2_002, 2_001, 0, "loaded") in audit_df.collect()
    assert (
        0
        < count_full_quote_shuffles(audit_df._jdf.queryExecution().executedPlan())
        < 20
    )


@pytest.mark.parametrize("sieve_words", [1, sieve.SIEVE_WORDS])
def test_counts_are_exact_with_nulls_duplicate_ids_and_hash_collisions(
    spark, as_if_large, monkeypatch, sieve_words
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", sieve_words)
    base_quote = make_quote(prazo_dias_merc_termo="")
    variants = [
        base_quote,
        base_quote | {"nome_empresa": "ALFA "},
        base_quote | {"nome_empresa": "alfa"},
    ]
    variants += [
        base_quote | {field: None} for field in QUOTE_FIELDS if field != "data_pregao"
    ]
    date_only_quote = dict.fromkeys(QUOTE_FIELDS) | {"data_pregao": SATURDAY}
    staged_rows = [
        *assign_ids(make_quote(f"T{n % 200}", THURSDAY) for n in range(240)),
        *(row | {"id_pregao": 230} for row in variants * 2),
        *(date_only_quote | {"id_pregao": quote_id} for quote_id in (None, 500, 500)),
        make_quote(None, THURSDAY, id_pregao=None),
        make_quote(on=None, id_pregao=0),
    ]
    audit_df = audit_trade_date_loads(make_df(spark, staged_rows), EXPECTED_CALENDAR)
    assert collect_tuples(audit_df, *audit_df.columns) == [
        (WEDNESDAY, 0, 0, 0, "missing"),
        (THURSDAY, 241, 201, 10, "loaded"),
        (FRIDAY, 56, 28, 0, "repeated"),
        (SATURDAY, 3, 1, 0, "repeated"),
    ]
