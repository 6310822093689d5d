"""Test sketches, solvers and models against brute-force results, known values and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from quotemart.analytics import (
    adjustments,
    anomalies,
    clusters,
    derivatives,
    forecast,
    market,
    momentum,
    sketches,
)
from quotemart.functions.black_scholes import normal_cdf
from quotemart.queries import analytics, inputs
from quotemart.queries.sql import statement
from tests.support.build import (
    make_df,
    assign_ids,
    make_quote,
    read_table_rows,
    write_dataset,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
    collect_tuples,
)


def read_non_null_quotes(data_dir, *columns):
    return [
        row
        for row in read_table_rows(data_dir, "stage_quotes")
        if all(row[c] is not None for c in columns)
    ]


@pytest.fixture
def many_quotes(spark):
    """Quotes whose cardinality exceeds every sketch's capacity. HOT has 1% of the rows, WARM just under 0.8%."""
    return spark.range(300_000, numPartitions=6).selectExpr(
        "make_date(2023, id % 2 + 1, 1) AS data_pregao",
        "string(id div 3) AS cod_negociacao",
        "CASE WHEN id % 100 = 0 THEN 'HOT' WHEN id % 126 = 1 THEN 'WARM' ELSE string(id) END AS nome_empresa",
        "10L AS tipo_mercado",
        "9999999999999999 - 2 * id AS volume_total_negociado",
    )


def test_active_tickers(spark, data_dir):
    tickers_by_period = defaultdict(list)
    for row in read_non_null_quotes(data_dir, "cod_negociacao", "data_pregao"):
        iso_date = row["data_pregao"].isoformat()
        for period in ("all", iso_date[:4], iso_date[:7]):
            tickers_by_period[period].append(row["cod_negociacao"])
    expected = [
        (p, len(t), pytest.approx(len(set(t)), rel=0.03, abs=2))
        for p, t in sorted(tickers_by_period.items())
    ]
    assert (
        sorted(collect_tuples(analytics.approx_active_tickers(spark, data_dir)))
        == expected
    )


def test_volume_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_non_null_quotes(
        data_dir, "data_pregao", "tipo_mercado", "volume_total_negociado"
    ):
        groups[row["data_pregao"].year, row["tipo_mercado"]].append(
            row["volume_total_negociado"]
        )
    result = collect_dicts(analytics.approx_volume_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        volumes = sorted(groups[row["year"], row["tipo_mercado"]])
        n = len(volumes)
        assert row["n_quotes"] == n
        for p in (50, 90, 99):
            assert row[f"p{p}"] in [
                v
                for rank, v in enumerate(volumes, 1)
                if abs(rank - p * n / 100) <= n / 200 + 1
            ]


def test_frequent_companies(spark, data_dir):
    rows = read_non_null_quotes(data_dir, "data_pregao", "nome_empresa")
    year_counts = Counter(row["data_pregao"].year for row in rows)
    company_counts = Counter(
        (row["data_pregao"].year, row["nome_empresa"]) for row in rows
    )
    actual = {
        (y, name): rest
        for y, name, *rest in collect_tuples(
            analytics.approx_frequent_companies(spark, data_dir)
        )
    }
    assert {
        key for key, n in company_counts.items() if 100 * n >= year_counts[key[0]]
    } <= actual.keys()
    for key, (year_quotes, estimate) in actual.items():
        assert year_quotes == year_counts[key[0]]
        assert company_counts[key] >= 0.008 * year_quotes
        assert abs(estimate - company_counts[key]) <= 0.002 * year_quotes


def test_sketch_error_bounds_hold_at_high_cardinality(warehouse, many_quotes):
    sketches.store_ticker_sketches(warehouse, many_quotes)
    estimates = collect_dicts(
        sketches.estimate_active_tickers(warehouse.read(sketches.TICKER_SKETCHES))
    )
    assert [row["approx_tickers"] for row in estimates] == [
        pytest.approx(100_000, rel=0.03)
    ] * 4

    (quantiles,) = collect_dicts(sketches.estimate_volume_quantiles(many_quotes))
    for p in (50, 90, 99):
        n_larger, remainder = divmod(9999999999999999 - quantiles[f"p{p}"], 2)
        assert not remainder and n_larger == pytest.approx(3_000 * (100 - p), abs=1_500)

    assert collect_tuples(sketches.find_frequent_companies(many_quotes)) == [
        (2023, "HOT", 300_000, pytest.approx(3_000, abs=150))
    ]


def test_security_lineage_matches_connected_components(spark, data_dir):
    isins_by_ticker = defaultdict(set)
    for row in read_non_null_quotes(data_dir, "cod_negociacao"):
        isins_by_ticker[row["cod_negociacao"]] |= {row["cod_isin"]} - {None}
    components = []
    for ticker, isins in isins_by_ticker.items():
        tickers = {ticker}
        for component in [
            component for component in components if component[1] & isins
        ]:
            components.remove(component)
            tickers, isins = tickers | component[0], isins | component[1]
        components.append((tickers, isins))
    expected = [
        {
            "cod_negociacao": ticker,
            "family": min(tickers),
            "n_tickers": len(tickers),
            "n_isins": len(isins),
        }
        for tickers, isins in components
        for ticker in tickers
    ]
    assert_same_rows(analytics.security_lineage(spark, data_dir), expected)


def bisect_implied_volatility(row, spot, days_to_expiry):
    close = row["preco_ultimo_negocio"]
    strike = row["preco_exercicio"]
    sign = 1 if row["tipo_mercado"] == 70 else -1
    if close is None or not max(0, sign * (spot - strike)) < close < (
        spot if sign == 1 else strike
    ):
        return None
    low, high = 0.0, 60.0
    for _ in range(80):
        mid = (low + high) / 2
        d1 = math.log(spot / strike) / mid + mid / 2
        cdf_d1, cdf_d2 = (
            math.erfc(-sign * d / math.sqrt(2)) / 2 for d in (d1, d1 - mid)
        )
        too_low = sign * (float(spot) * cdf_d1 - float(strike) * cdf_d2) < close
        low, high = (mid, high) if too_low else (low, mid)
    return low / math.sqrt(days_to_expiry / 365)


def test_implied_volatility(spark, data_dir):
    spots = {
        (r["cod_isin"], r["data_pregao"]): r["spot"]
        for r in fetch_sql_rows(data_dir, statement("spot_prices"))
    }
    expected = []
    for row in read_non_null_quotes(data_dir, "data_vencimento", "preco_exercicio"):
        spot = spots.get((row["cod_isin"], row["data_pregao"]))
        expiry = row["data_vencimento"]
        if (
            spot
            and row["tipo_mercado"] in (70, 80)
            and row["preco_exercicio"] > 0
            and len(expiry) == 8
        ):
            if (
                expiry not in ("99991231", "20230230")
                and date.fromisoformat(expiry) > row["data_pregao"]
            ):
                days_to_expiry = (date.fromisoformat(expiry) - row["data_pregao"]).days
                volatility = bisect_implied_volatility(row, spot, days_to_expiry)
                expected.append(
                    {
                        **row,
                        "spot": spot,
                        "days_to_expiry": days_to_expiry,
                        "implied_volatility": volatility,
                    }
                )
    assert_same_rows(analytics.option_implied_volatility(spark, data_dir), expected)


def test_implied_volatility_within_one_cent_of_arbitrage_bounds(spark):
    spot = Decimal(100)
    cent = Decimal("0.01")
    options = []
    for strike in map(Decimal, ["0.02", "50", "99.99", "100", "200", "5000"]):
        for market_type, lower, upper in [
            (70, max(spot - strike, 0), spot),
            (80, max(strike - spot, 0), strike),
        ]:
            fields = {
                "tipo_mercado": market_type,
                "preco_exercicio": strike,
                "data_vencimento": "20231231",
            }
            options += [
                make_quote(price=close, **fields)
                for close in (lower, lower + cent, upper - cent, upper)
            ]
    stage = assign_ids([make_quote(price=spot), *options])
    expected = [
        {**row, "implied_volatility": bisect_implied_volatility(row, spot, 30)}
        for row in stage[1:]
    ]
    result_df = derivatives.compute_implied_volatilities(make_df(spark, stage))
    assert_same_rows(result_df.select("id_pregao", "implied_volatility"), expected)


def test_normal_cdf_is_accurate_in_extreme_tails():
    points = np.concatenate([np.linspace(-37, 9, 20_001), [0, -1e-300, 1e-9]])
    assert normal_cdf(points) == pytest.approx(
        [math.erfc(-x / math.sqrt(2)) / 2 for x in points], rel=2e-13, abs=0
    )


def test_factor_model_matches_known_values(spark, tmp_path):
    def make_cyclic_quotes(ticker, prices):
        return [
            make_quote(ticker, date(2023, 1, 1) + timedelta(n), prices[n % len(prices)])
            for n in range(25)
        ]

    # The 24 returns standardise to 1 and -1. A and B are perfectly anticorrelated, and C is orthogonal to both.
    stage = (
        make_cyclic_quotes("A", "12")
        + make_cyclic_quotes("B", "31")
        + make_cyclic_quotes("C", "1242")
    )
    factors_df = analytics.return_factor_model(
        spark, write_dataset(tmp_path, stage_quotes=assign_ids(stage))
    )
    expected = [(1, math.sqrt(48), 2 / 3), (2, math.sqrt(24), 1 / 3)]
    assert np.array(collect_tuples(factors_df, *factors_df.columns)) == pytest.approx(
        np.array(expected)
    )


def test_momentum_portfolios_match_known_values(spark):
    # Closing prices 13, 2, 1 and 0 months before February 2023. A and E tie, and C stops trading.
    closes = {
        "E": (2, 4, 4, 2),
        "D": (5, 1, 9, 9),
        "C": (1, 1, 7),
        "B": (1, 3, 2, 6),
        "A": (1, 2, 1, 2),
    }
    dates = ("2022-01-31", "2022-12-01", "2023-01-15", "2023-02-28")
    stage = [
        make_quote(ticker, trade_date, close)
        for ticker, prices in closes.items()
        for trade_date, close in zip(dates, prices)
    ]
    portfolios_df = momentum.momentum_portfolios(make_df(spark, assign_ids(stage)))
    assert collect_tuples(portfolios_df, *portfolios_df.columns) == [
        (date(2023, 2, 1), quintile, 1, ratio, ratio)
        for quintile, ratio in enumerate([1, 1, 2, 0.5, 3], 1)
    ]


def test_factor_model(spark, warehouse, data_dir):
    returns = defaultdict(dict)
    for row in fetch_sql_rows(data_dir, statement("bar_returns")):
        if row["log_return"] is not None:
            returns[row["cod_negociacao"]][row["data_pregao"]] = row["log_return"]
    eligible_returns = pd.DataFrame(
        {t: r for t, r in returns.items() if len(r) >= 20 and len(set(r.values())) > 1}
    )
    matrix = (
        (eligible_returns - eligible_returns.mean()) / eligible_returns.std(ddof=0)
    ).fillna(0)
    singular_values = np.linalg.svd(matrix.to_numpy(), compute_uv=False)

    market.fit_factor_model(warehouse, inputs.read_stage(spark, data_dir))
    expected = [
        {
            "factor": n,
            "singular_value": value,
            "explained_share": value**2 / (singular_values**2).sum(),
        }
        for n, value in enumerate(singular_values[:5], 1)
    ]
    assert_same_rows(warehouse.read(market.FACTORS), expected)
    if expected:
        series = pd.DataFrame(collect_dicts(warehouse.read(market.FACTOR_SERIES)))
        projected = matrix.T @ series.pivot(
            index="data_pregao", columns="factor", values="value"
        )
        assert np.linalg.norm(projected, axis=0) == pytest.approx(singular_values[:5])
        loadings = [
            {"cod_negociacao": t, "factor": f, "loading": x}
            for (t, f), x in projected.stack().items()
        ]
        assert_same_rows(warehouse.read(market.FACTOR_LOADINGS), loadings)


def test_cluster_features(spark, data_dir):
    features_df = analytics.liquidity_clusters(spark, data_dir).drop("cluster")
    assert_matches_sql(features_df, data_dir, statement("liquidity_features"))


def test_clusters_converge_with_lower_inertia_than_volume_quartiles(
    spark, warehouse, datasets
):
    result_df = clusters.cluster_tickers(
        warehouse, inputs.read_stage(spark, datasets["sample"])
    )
    tickers = pd.DataFrame(collect_dicts(result_df))
    points = tickers[list(clusters.FEATURES)] / tickers[list(clusters.FEATURES)].std()

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(tickers.cluster).mean()
    nearest_cluster = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_cluster == tickers.cluster).mean() >= 0.95
    assert compute_inertia(tickers.cluster) <= compute_inertia(
        pd.qcut(tickers.log_volume, 4, labels=False)
    )
    assert_same_rows(
        clusters.LiquidityModel.load(warehouse).assign(result_df.drop("cluster")),
        collect_dicts(result_df),
    )


def test_forecast_rows(spark, data_dir):
    result_df = analytics.volume_forecast(spark, data_dir)
    assert_matches_sql(
        result_df.drop("predicted"), data_dir, statement("forecast_targets")
    )
    assert all(math.isfinite(row["predicted"]) for row in collect_dicts(result_df))


def test_forecast_beats_naive_baseline_without_lookahead_bias(
    spark, warehouse, datasets
):
    stage_df = inputs.read_stage(spark, datasets["sample"])
    forecast_start = date(2023, 1, 1)
    cutoff_date = date(2023, 6, 1)
    result_df = forecast.forecast_volumes(warehouse, stage_df, forecast_start)
    model = forecast.VolumeModel.load(warehouse)
    mse, baseline_mse = result_df.selectExpr(
        *(f"avg(pow({c} - actual, 2))" for c in ("predicted", "baseline"))
    ).first()
    assert math.sqrt(mse / baseline_mse) <= 0.9

    perturbed_volume = col("volume_total_negociado") * when(
        col("data_pregao") >= cutoff_date, 50
    ).otherwise(1)
    perturbed_df = stage_df.withColumn(
        "volume_total_negociado", perturbed_volume
    ).repartition(3)
    rerun_df = forecast.forecast_volumes(warehouse, perturbed_df, forecast_start)
    on_or_before_cutoff = col("data_pregao") <= cutoff_date
    assert forecast.VolumeModel.load(warehouse) == model
    assert_same_rows(
        rerun_df.where(on_or_before_cutoff).drop("actual"),
        collect_dicts(result_df.where(on_or_before_cutoff)),
    )


def make_random_walk(ticker, seed, n_days=120, jumps=None, events=()):
    """Generate quotes with 1% daily volatility, price multipliers `jumps[day]` and corporate actions on `events`."""
    rng, price, rows = Random(seed), 300.0, []
    for n in range(n_days):
        price *= math.exp(rng.gauss(0, 0.01)) * (jumps or {}).get(n, 1)
        activity = {
            "num_distribuicao_papel": 100 + sum(event <= n for event in events),
            "volume_total_negociado": int(rng.lognormvariate(12, 0.4)),
            "numero_negocios": int(rng.lognormvariate(5, 0.4)),
        }
        rows.append(
            make_quote(
                ticker, date(2023, 1, 1) + timedelta(n), f"{price:.2f}", **activity
            )
        )
    return rows


def test_adjusts_only_for_corporate_actions_and_quote_factor_changes(spark):
    payout_days = range(4, 120, 4)
    typo_quotes = make_random_walk("TYPO3", 4, events=[50])
    lot_change_quotes = make_random_walk("LOT3", 5, jumps={60: 0.1})
    typo_quotes[50]["preco_ultimo_negocio"] *= 10
    typo_quotes[70]["num_distribuicao_papel"] = typo_quotes[71]["fator_cotacao"] = None
    for row in lot_change_quotes[:60]:
        row["fator_cotacao"] = 10
    stage = [
        *make_random_walk("SPLIT3", 1, jumps={30: 1 / 3, 90: 10}, events=[30, 90]),
        *make_random_walk("PAYER3", 2, jumps={40: 0.88}, events=[40]),
        *make_random_walk("CRASH3", 3, jumps={50: 0.5}),
        *make_random_walk(
            "OFTEN3", 6, jumps=dict.fromkeys(payout_days, 0.99), events=payout_days
        ),
        *typo_quotes,
        *lot_change_quotes,
    ]
    result = pd.DataFrame(
        collect_dicts(
            adjustments.compute_adjusted_closes(make_df(spark, assign_ids(stage)))
        )
    )
    rows_by_ticker = {
        ticker: rows.sort_values("data_pregao")
        for ticker, rows in result.groupby("cod_negociacao")
    }
    factors = {
        ticker: list(rows.adjustment_factor) for ticker, rows in rows_by_ticker.items()
    }

    assert list(rows_by_ticker["SPLIT3"].event.dropna()) == ["split", "reverse_split"]
    assert factors["SPLIT3"] == pytest.approx([10 / 3] * 30 + [10] * 60 + [1] * 30)
    assert factors["PAYER3"] == pytest.approx([0.88] * 40 + [1] * 80, abs=0.025)
    assert factors["OFTEN3"][0] == pytest.approx(0.99 ** len(payout_days), rel=0.15)
    assert factors["LOT3"] == pytest.approx([0.1] * 60 + [1] * 60)
    assert factors["CRASH3"] == factors["TYPO3"] == [1] * 120
    assert list(result.adjusted_close) == pytest.approx(
        result.close_price.astype(float) * result.adjustment_factor
    )


def test_detects_splits_across_long_trading_gaps(spark):
    def insert_gap(rows, n_days):
        return rows[:30] + [
            row | {"data_pregao": row["data_pregao"] + timedelta(n_days)}
            for row in rows[30:]
        ]

    gaps = [150, 400, 800]
    stage = [
        row
        for n in range(18)
        for row in insert_gap(
            make_random_walk(f"T{n}", n, jumps={30: 0.85 + n / 60}), gaps[n % 3]
        )
    ]
    for n_days in gaps:
        stage += insert_gap(
            make_random_walk(
                f"SPLIT{n_days}", n_days, jumps={30: 0.53}, events=[30, 30]
            ),
            n_days,
        )
        stage += insert_gap(
            make_random_walk(
                f"PAYER{n_days}", n_days + 1, jumps={30: 0.85}, events=[30, 30]
            ),
            n_days,
        )
    events_df = adjustments.compute_adjusted_closes(
        make_df(spark, assign_ids(stage))
    ).where("event IS NOT NULL")
    assert (
        collect_tuples(events_df, "event", "event_factor")
        == [("payout", 1)] * 3 + [("split", pytest.approx(0.5))] * 3
    )


def test_market_crash_does_not_affect_payout_factor(spark):
    stage = [
        row
        for n in range(12)
        for row in make_random_walk(
            f"T{n}", n, jumps={50: 0.85}, events=[50] * (n == 0)
        )
    ]
    adjusted_df = adjustments.compute_adjusted_closes(make_df(spark, assign_ids(stage)))
    assert collect_tuples(
        adjusted_df.where("event IS NOT NULL"), "event", "event_factor"
    ) == [("payout", 1.0)]


def test_every_bar_is_adjusted(spark, data_dir):
    result_df = analytics.split_adjusted_prices(spark, data_dir).where(
        "adjusted_close BETWEEN 1e-300 AND 1e300"
    )
    bars = fetch_sql_rows(data_dir, statement("daily_bars"))
    assert_same_rows(
        result_df.select("cod_negociacao", "data_pregao", "close_price"), bars
    )


def test_injected_errors_have_highest_anomaly_scores(spark, warehouse):
    stage = [
        row
        for n in range(8)
        for row in make_random_walk(f"T{n}", n, jumps={60: 0.5}, events=[60])
    ]
    # Inject errors: all prices of one quote scaled by 10, four bad fields, and a bad high in a ticker's only quote.
    stage[20] |= {
        name: 10 * value
        for name, value in stage[20].items()
        if isinstance(value, Decimal)
    }
    stage[150]["preco_maximo"] *= 100
    stage[290]["volume_total_negociado"] *= 1_000
    stage[400]["preco_ultimo_negocio"] = Decimal(0)
    stage[500]["volume_total_negociado"] = 10**16 - 1
    stage.append(make_random_walk("ONCE3", 9)[0] | {"preco_maximo": Decimal(30_000)})
    scores_df = anomalies.score_quotes(warehouse, make_df(spark, assign_ids(stage)))
    assert collect_tuples(
        scores_df.where("anomaly_score > 6"), "id_pregao", "reason"
    ) == [
        (21, "price_jump"),
        (151, "price_range"),
        (291, "unusual_volume"),
        (401, "contradictory_prices"),
        (501, "all_nines"),
        (961, "price_range"),
    ]


def test_every_quote_is_scored(spark, data_dir):
    scores_df = analytics.quote_anomaly_scores(spark, data_dir).where(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    assert_same_rows(
        scores_df.select("id_pregao"), read_table_rows(data_dir, "stage_quotes")
    )
