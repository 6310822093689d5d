"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from quotemart.queries import analytics, audits, inputs, reports, star
from quotemart.sources.archives import InspectedArchives
from quotemart.sources.fixed_width import is_valid_record, parse_records
from quotemart.sources.quote_files import drop_header_and_trailer

# Apart from ZIP extraction, which is a separate step, only the implied volatility solver runs outside the JVM.
PYTHON_UDF_QUERIES = [analytics.option_implied_volatility]
# These queries sort a table with one row per calendar day in a single partition, and may broadcast such a table.
CALENDAR_QUERIES = [
    audits.session_load_audit,
    audits.daily_archive_status,
    analytics.filled_daily_closes,
    analytics.market_breadth_index,
    analytics.split_adjusted_prices,
]
FULLY_PARTITIONED_QUERIES = [
    reports.top_volume_by_year,
    reports.top_companies_by_sessions,
    reports.quotes_per_company,
    star.dim_papeis,
    star.company_name_history,
    audits.yearly_archive_status,
    audits.archive_integrity_audit,
    audits.bad_field_report,
    audits.file_framing_audit,
    audits.check_primary_key,
    audits.check_foreign_keys,
    audits.dimension_conflicts,
    audits.stage_column_profile,
    analytics.market_volume_rollup,
    analytics.monthly_company_leaders,
    analytics.company_yearly_activity,
    analytics.volume_concentration,
    analytics.momentum_backtest,
    analytics.market_beta,
    analytics.return_correlations,
    analytics.option_moneyness,
    analytics.forward_premium,
]


def explain_plan(df, mode: str) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@pytest.fixture
def plan_of(spark, datasets, as_if_large):
    return lambda query: explain_plan(query(spark, datasets["sample"]), "formatted")


@pytest.mark.parametrize(
    "query", PYTHON_UDF_QUERIES + CALENDAR_QUERIES + FULLY_PARTITIONED_QUERIES
)
def test_no_cross_join_or_unexpected_python_udf_or_single_partition(plan_of, query):
    plan = plan_of(query)
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    assert ("Arrow" in plan) == (query in PYTHON_UDF_QUERIES)
    assert ("SinglePartition" in plan) == (query in CALENDAR_QUERIES)


@pytest.mark.parametrize(
    "query",
    [
        reports.top_volume_by_year,
        audits.dimension_conflicts,
        analytics.monthly_company_leaders,
        analytics.top_priced_tickers_by_class,
    ],
)
def test_rank_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"rank\(.*\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        analytics.daily_returns,
        analytics.rolling_price_statistics,
        analytics.exponential_moving_averages,
        analytics.max_drawdown,
    ],
)
def test_price_series_scan_five_columns_once_and_share_one_shuffle_by_ticker(
    plan_of, query
):
    plan = plan_of(query)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 5
    assert "EqualTo(tipo_mercado,10)" in plan
    assert len(re.findall(r"\d\) Exchange", plan)) == 2


def test_parser_codegen_stays_below_jit_method_size_limit(spark, datasets):
    parsed_df = parse_records(
        drop_header_and_trailer(inputs.read_lines(spark, datasets["sample"])).filter(
            is_valid_record()
        )
    )
    parsed_df.toArrow()
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", explain_plan(parsed_df, "codegen")
                ),
            )
        )
        < 8_000
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(explain_plan(writer._df, "formatted"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_decompressed_text_is_parsed_without_shuffle(spark, datasets):
    inspected = InspectedArchives(
        inputs.open_yearly_landing(spark, datasets["sample"]).archives()
    )
    plan = explain_plan(
        inspected.numbered_quotes(inspected.parcels()).rows, "formatted"
    )
    assert not re.search(r"\) Exchange\nInput .*\brecords#", plan)


def test_key_validation_scans_fact_and_stage_profile_once(
    spark, datasets, written_plans
):
    star.star_rebuild(spark, datasets["sample"])
    assert len(re.findall(r"ReadSchema: .*first_id:", written_plans[-1])) == 1
    assert len(re.findall(r"Location: .*/fato_pregao/", "".join(written_plans))) == 1
    (key_count_plan,) = [plan for plan in written_plans if "/fato_pregao/" in plan]
    assert (
        "explode([0,1,2,3])" in key_count_plan
    ), "a fact row is counted by id, ticker, date and its codes together"
