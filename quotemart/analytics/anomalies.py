"""Score quotes against per-security baselines so that the most anomalous are reviewed first.

A security is a (ticker, market) pair. Its baseline is the median and interquartile scale of four
signals across its sessions. Both statistics are robust to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    struct,
    when,
)

from quotemart.functions.predicates import all_not_null, first_matching_case
from quotemart.operators.joins import lookup
from quotemart.plans.stage_audits import has_inconsistent_prices
from quotemart.schema import (
    AVERAGE,
    CLOSE,
    DATE,
    HIGH,
    ID,
    LOW,
    MARKET,
    OPEN,
    TICKER,
    TRADES,
    VOLUME,
    Table,
)
from quotemart.scratch import frees_scratch, materialize
from quotemart.sources.warehouse import Warehouse

SIGNALS = ("price_jump", "price_range", "volume", "trades")
# Fixed scores for rule-based checks that need no baseline, on the same z-score scale as the signals.
# An all-nines field is always invalid, so it scores higher than any signal can.
FAULT_SCORES = {
    "all_nines": 200.0,
    "contradictory_prices": 8.0,
    "no_trading": 6.0,
    "incomplete": 5.0,
}

_SECURITY_KEY = (TICKER, MARKET)
# Weight of the market-level scale prior, as an equivalent number of the security's sessions.
_MARKET_PRIOR_WEIGHT = 10
# All signals are on a log scale, so this is a change of about 40%.
_MIN_SCALE = 0.35
_NORMAL_IQR = 1.349

BASELINES = Table(
    "security_baselines",
    {
        TICKER: "string",
        MARKET: "bigint",
        "n_sessions": "bigint",
        **{
            f"{signal}_{stat}": "double"
            for signal in SIGNALS
            for stat in ("usual", "scale")
        },
    },
    key=_SECURITY_KEY,
)


def _log_price(column: str) -> Column:
    # Offset by five cents so that one tick on a penny stock does not look like a price jump.
    return expr(f"IF({column} > 0, log(double({column}) + 0.05D), NULL)")


def _log_magnitude(price_move: Column) -> Column:
    # Move sizes are long-tailed, so log-transform them. The offset flattens moves well below 2%.
    return log(price_move + 0.02)


def _fault_flags() -> list[Column]:
    return [
        expr(f"{HIGH} >= 99999999999.99 OR {VOLUME} >= 9999999999999999 AS all_nines"),
        has_inconsistent_prices().alias("contradictory_prices"),
        expr(f"{VOLUME} < 0 OR {TRADES} <= 0 AS no_trading"),
        (~all_not_null(*_SECURITY_KEY, DATE, CLOSE, VOLUME)).alias("incomplete"),
    ]


def compute_quote_signals(stage: DataFrame) -> DataFrame:
    """Compute the anomaly signals and data quality flags for each quote.

    `price_jump` is the smaller of the close's distances to the previous and next session, each divided by
    the square root of the gap in days. A mistyped price is far from both, a split from only one.
    """
    log_prices = [_log_price(column) for column in (OPEN, HIGH, LOW, AVERAGE, CLOSE)]
    quotes = stage.select(
        ID,
        *_SECURITY_KEY,
        DATE,
        _log_price(CLOSE).alias("close"),
        coalesce(_log_price(AVERAGE), _log_price(CLOSE)).alias("level"),
        _log_magnitude(greatest(*log_prices) - least(*log_prices)).alias("price_range"),
        expr(f"IF({TRADES} <= 0, NULL, log1p({VOLUME})) AS volume"),
        log(TRADES).alias("trades"),
        *_fault_flags(),
    )
    window = Window.partitionBy(*_SECURITY_KEY).orderBy(DATE)
    session = struct("level", DATE)
    sessions = (
        quotes.filter(all_not_null(*_SECURITY_KEY, DATE))
        .groupBy(*_SECURITY_KEY, DATE)
        .agg(F.max(ID).alias("last_id"), max_by("level", ID).alias("level"))
        .withColumns(
            {"previous": lag(session).over(window), "next": lead(session).over(window)}
        )
        .drop("level")
    )
    jumps = (
        expr(
            f"abs(close - {neighbour}.level) / sqrt(abs(datediff({DATE}, {neighbour}.{DATE})))"
        )
        for neighbour in ("previous", "next")
    )
    return (
        lookup(quotes, sessions, [*_SECURITY_KEY, DATE])
        .withColumns(
            {
                "price_jump": _log_magnitude(least(*jumps)),
                "is_current": col(ID) == col("last_id"),
            }
        )
        .drop("close", "level", "last_id", "previous", "next")
    )


def _weighted_mean(value: str, weight: str) -> str:
    return f"try_divide(sum({value} * {weight}), sum({weight}) FILTER (WHERE {value} IS NOT NULL))"


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Estimate each signal's location and scale per security, using one quote per session.

    With very few sessions the median may itself be an outlier, so it is shrunk towards the market's
    using a credibility weight of 0 for one session and 0.8 for three. A short history also gives an
    unreliable scale, which is shrunk towards the market's mean scale.
    """
    credibility = "(1 - 1 / (1 + pow(n_sessions - 1, 2)))"
    security_weight = f"n_sessions / (n_sessions + {_MARKET_PRIOR_WEIGHT})"
    security_aggs = [count("*").alias("n_sessions")]
    market_aggs, baseline_exprs = [], []
    for signal in SIGNALS:
        quartiles = f"percentile({signal}, array(0.25, 0.5, 0.75))"
        security_aggs += [
            expr(f"{quartiles}[1] AS {signal}_median"),
            expr(
                f"({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR} AS {signal}_spread"
            ),
        ]
        market_mean, mean_square = (
            _weighted_mean(f"pow({signal}_median, {power})", credibility)
            for power in (1, 2)
        )
        market_aggs += [
            expr(f"{market_mean} AS {signal}_typical"),
            expr(
                f"sqrt(greatest({mean_square} - pow({market_mean}, 2), 0)) AS {signal}_between"
            ),
            expr(
                f"{_weighted_mean(f'{signal}_spread', f'{credibility} * n_sessions')} AS {signal}_within"
            ),
        ]
        security_scale = (
            f"{signal}_within + ({signal}_spread - {signal}_within) * {security_weight}"
        )
        scale = f"{credibility} * ({security_scale}) + (1 - {credibility}) * hypot({signal}_within, {signal}_between)"
        baseline_exprs += [
            f"{signal}_typical + {credibility} * coalesce({signal}_median - {signal}_typical, 0) AS {signal}_usual",
            f"greatest({scale}, {_MIN_SCALE}) AS {signal}_scale",
        ]
    security_stats = materialize(
        signals.filter("is_current").groupBy(*_SECURITY_KEY).agg(*security_aggs)
    )
    market_stats = security_stats.groupBy(MARKET).agg(*market_aggs)
    return lookup(security_stats, market_stats, [MARKET]).selectExpr(
        *_SECURITY_KEY, "n_sessions", *baseline_exprs
    )


def score_signals(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each quote's highest check score as `anomaly_score`, and that check's name as `reason`.

    The `*_z` columns hold each signal's signed z-score relative to its baseline.
    """
    z_scores = {f"{s}_z": expr(f"({s} - {s}_usual) / {s}_scale") for s in SIGNALS}
    check_scores = {
        "price_jump": col("price_jump_z"),
        "price_range": col("price_range_z"),
        "unusual_volume": F.abs("volume_z"),
        "unusual_trades": F.abs("trades_z"),
        **{fault: when(col(fault), score) for fault, score in FAULT_SCORES.items()},
    }
    anomaly_score = col("anomaly_score")
    reason = first_matching_case(
        {name: score == anomaly_score for name, score in check_scores.items()}, "none"
    )
    return (
        lookup(signals, baselines, _SECURITY_KEY)
        .withColumns(z_scores)
        .withColumn("anomaly_score", greatest(lit(0.0), *check_scores.values()))
        .select(
            ID, *_SECURITY_KEY, DATE, anomaly_score, reason.alias("reason"), *z_scores
        )
    )


@frees_scratch
def score_quotes(warehouse: Warehouse, stage: DataFrame) -> DataFrame:
    """Fit and save per-security baselines, then score every staged quote against them."""
    signals = materialize(compute_quote_signals(stage))
    with warehouse.transaction() as transaction:
        transaction.replace(BASELINES, fit_baselines(signals))
        return score_signals(signals, transaction.read(BASELINES))
