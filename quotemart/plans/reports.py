"""The five standard reports on the star schema.

The fact table is always aggregated by ticker before joining the company dimension. Dimension keys
are unique, so this is equivalent to joining first but avoids shuffling individual fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    year,
)

from quotemart.functions.numbers import exact_sum
from quotemart.operators.picking import get_top_k_per_group
from quotemart.schema import (
    COMPANIES,
    COMPANY,
    DATE,
    FACT,
    HIGH,
    SHARE_CLASS,
    TICKER,
    VOLUME,
)
from quotemart.sources.warehouse import Warehouse


def yearly_ticker_volume(fact: DataFrame) -> DataFrame:
    """Return the exact `total_volume` per ticker and year, or null where all volumes are null."""
    return fact.groupBy(TICKER, year(DATE).alias("year")).agg(
        exact_sum(VOLUME).alias("total_volume")
    )


def yearly_volume_leaders(fact: DataFrame, k: int = 1) -> DataFrame:
    """Return the tickers with a volume `ranking` of at most `k` in each year. Null totals rank first."""
    return get_top_k_per_group(
        yearly_ticker_volume(fact), ["year"], [desc_nulls_first("total_volume")], k
    )


def top_volume_by_year(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each year's highest-volume ticker and its company, including ties, sorted by year."""
    return (
        yearly_volume_leaders(fact)
        .join(companies, TICKER)
        .orderBy(asc_nulls_last("year"), TICKER)
        .select(
            COMPANY,
            TICKER,
            col("year").cast("string").alias("ano_formatado"),
            "total_volume",
        )
    )


def yearly_company_quote_counts(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Count fact rows per company and year as `n_quotes`."""
    ticker_counts = fact.groupBy(TICKER, year(DATE).alias("year")).count()
    return (
        ticker_counts.join(companies, TICKER)
        .groupBy(COMPANY, "year")
        .agg(F.sum("count").alias("n_quotes"))
    )


def top_company_years(
    fact: DataFrame, companies: DataFrame, years: int = 5
) -> DataFrame:
    """Return each company's top `years` years by quote count, with their `position`. Ties go to the earlier year."""
    order = [desc("n_quotes"), asc_nulls_last("year")]
    return get_top_k_per_group(
        yearly_company_quote_counts(fact, companies),
        [COMPANY],
        order,
        years,
        "position",
    )


def top_companies_by_sessions(
    fact: DataFrame, companies: DataFrame, years: int = 5, k: int = 5
) -> DataFrame:
    """Return the `k` companies with the most fact rows across their top `years` years by quote count."""
    top_years = top_company_years(fact, companies, years)
    totals = top_years.groupBy(COMPANY).agg(F.sum("n_quotes").alias("total_pregoes"))
    return totals.orderBy(desc("total_pregoes"), asc_nulls_last(COMPANY)).limit(k)


def quotes_per_company(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Count fact rows per company, sorted by count in descending order."""
    ticker_counts = fact.groupBy(TICKER).count()
    totals = (
        ticker_counts.join(companies, TICKER)
        .groupBy(COMPANY)
        .agg(F.sum("count").alias("total_negociacoes"))
    )
    return totals.orderBy(desc("total_negociacoes"), asc_nulls_last(COMPANY))


def max_price_by_class(fact: DataFrame) -> DataFrame:
    """Return the maximum daily high for each share class."""
    return fact.groupBy(SHARE_CLASS).agg(F.max(HIGH).alias("maior_preco_maximo"))


def highest_price_class(fact: DataFrame, k: int = 1) -> DataFrame:
    """Return the top `k` share classes by maximum daily high. A null maximum ranks first."""
    return (
        max_price_by_class(fact)
        .orderBy(desc_nulls_first("maior_preco_maximo"), SHARE_CLASS)
        .limit(k)
    )


def daily_quote_counts(fact: DataFrame) -> DataFrame:
    """Count fact rows per trade date."""
    return fact.groupBy(DATE).agg(count("*").alias("total_negociacoes"))


def busiest_days(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` trade dates with the most fact rows. Ties go to the earlier date."""
    return (
        daily_quote_counts(fact)
        .orderBy(desc("total_negociacoes"), asc_nulls_last(DATE))
        .limit(k)
    )


# Maps each report name to a function that takes the fact table and the company dimension.
REPORTS = {
    "top_volume_by_year": top_volume_by_year,
    "top_companies_by_sessions": top_companies_by_sessions,
    "quotes_per_company": quotes_per_company,
    "highest_price_class": lambda fact, _: highest_price_class(fact),
    "busiest_days": lambda fact, _: busiest_days(fact),
}


def build_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the five reports, keyed by name, from a single snapshot of the star schema."""
    snapshot = warehouse.begin()
    fact = snapshot.read(FACT)
    companies = snapshot.read(COMPANIES)
    return {name: report(fact, companies) for name, report in REPORTS.items()}


def build_combined_report(warehouse: Warehouse) -> DataFrame:
    """Union the five reports into one table with `report`, their key columns, and the measure as `value`."""
    report_dfs = []
    for name, report in build_reports(warehouse).items():
        *keys, measure = report.columns
        report_dfs.append(
            report.selectExpr(
                f"'{name}' AS report", *keys, f"{measure}::decimal(38,2) AS value"
            )
        )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined.select(
        "report", COMPANY, TICKER, "ano_formatado", SHARE_CLASS, DATE, "value"
    )
