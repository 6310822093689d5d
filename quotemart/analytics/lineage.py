"""Group tickers that belong to the same security across any number of ticker and ISIN changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from quotemart.operators.components import connected_components
from quotemart.operators.joins import lookup
from quotemart.schema import ISIN, TICKER
from quotemart.scratch import frees_scratch, materialize


@frees_scratch
def ticker_families(stage: DataFrame) -> DataFrame:
    """Return each ticker's `family` (the smallest ticker in its group) with the group's ticker and ISIN counts.

    Nearly every ticker has one ISIN, so each is mapped to its smallest ISIN and connected components
    are computed only on the much smaller graph of ISINs that share a ticker.
    """
    ticker_isins = materialize(
        stage.filter(col(TICKER).isNotNull()).select(TICKER, ISIN).distinct()
    )
    canonical_isins = ticker_isins.groupBy(TICKER).agg(F.min(ISIN).alias(ISIN))
    edges = lookup(
        ticker_isins.toDF(TICKER, "a"),
        canonical_isins.toDF(TICKER, "b"),
        [TICKER],
        "inner",
    )
    components = connected_components(edges).withColumnRenamed("node", ISIN)

    isins = ticker_isins.select(ISIN).dropna().distinct()
    nodes = lookup(
        canonical_isins.dropna().unionByName(isins, allowMissingColumns=True),
        components,
        [ISIN],
    )
    members = materialize(
        nodes.select(TICKER, coalesce("component", ISIN).alias("component"))
    )
    families = members.groupBy("component").agg(
        F.min(TICKER).alias("family"),
        count(TICKER).alias("n_tickers"),
        count_if(col(TICKER).isNull()).alias("n_isins"),
    )
    tickers_with_isin = lookup(members.dropna(), families, ["component"], "inner").drop(
        "component"
    )
    tickers_without_isin = canonical_isins.filter(col(ISIN).isNull()).selectExpr(
        TICKER, TICKER, "1L", "0L"
    )
    return tickers_with_isin.union(tickers_without_isin)
