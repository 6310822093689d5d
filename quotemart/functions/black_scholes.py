"""Black-Scholes implied volatility, assuming no interest or dividends.

Spark has neither a normal CDF nor a root finder, so this runs as a pandas UDF on Arrow batches.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, log1p, pandas_udf, sqrt, when

from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bounds on total volatility over the option's life, wide enough for any price in whole cents.
_VOLATILITY_BRACKET = (1e-15, 50.0)
_TOLERANCE = 1e-12
# Rounding can keep Newton's method from converging, so fall back to bisection after this many steps.
_NEWTON_STEPS = 20

# With this step size, the quadrature's relative error is below 1e-17.
_QUADRATURE_STEP = 0.5
_QUADRATURE_NODES = _QUADRATURE_STEP * (np.arange(13) + 0.5)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Compute the standard normal CDF, accurate to double precision even in the far lower tail.

    Applies the midpoint rule to an integral for erfc, with a pole correction term (Hunter and Regan, 1972).
    """
    z = np.abs(x) / np.sqrt(2)
    z_squared = z * z
    total = sum(
        np.exp(-node * node) / (node * node + z_squared) for node in _QUADRATURE_NODES
    )
    pole = np.exp(-2 * np.pi * z / _QUADRATURE_STEP) * (z < np.pi / _QUADRATURE_STEP)
    tail = _QUADRATURE_STEP / np.pi * z * np.exp(-z_squared) * total + pole / (1 + pole)
    return np.where(x < 0, tail, 1 - tail)


def _solve_volatility(share: pd.Series, distance: pd.Series) -> pd.Series:
    """Solve for total volatility using Newton's method on the log price, with a bisection fallback.

    By put-call parity, the time value of any option is the price of a call on the smaller of spot
    and strike, struck at the larger. `share` is the time value divided by min(spot, strike), and
    `distance` is the absolute log-moneyness, abs(log(spot / strike)).
    """
    result = np.full(len(share), np.nan)
    active_idx = np.flatnonzero(share.notna())
    target, x = share.to_numpy()[active_idx], distance.to_numpy()[active_idx]
    low, high = (np.full(len(active_idx), bound) for bound in _VOLATILITY_BRACKET)
    guess = np.sqrt(2 * np.pi) * target + x / np.sqrt(1 - 2 * np.log(target))
    for step in count():
        d1 = guess / 2 - x / guess
        price = normal_cdf(d1) - np.exp(x) * normal_cdf(d1 - guess)
        low, high = np.where(price < target, guess, low), np.where(
            price < target, high, guess
        )
        with np.errstate(all="ignore"):
            newton_guess = guess + np.log(target / price) * price * np.sqrt(
                2 * np.pi
            ) * np.exp(d1**2 / 2)
        use_newton = (
            (low <= newton_guess) & (newton_guess <= high) & (step < _NEWTON_STEPS)
        )
        result[active_idx] = next_guess = np.where(
            use_newton, newton_guess, np.sqrt(low * high)
        )
        unconverged = np.abs(next_guess - guess) > _TOLERANCE * guess
        active_idx, target, x, low, high, guess = (
            a[unconverged] for a in (active_idx, target, x, low, high, next_guess)
        )
        if not len(active_idx):
            return pd.Series(result)


def implied_volatility(
    time_value: Column, spot: Column, strike: Column, years_to_expiry: Column
) -> Column:
    """Compute the annualised volatility at which a European option is worth its intrinsic value plus `time_value`.

    Returns null unless the time value lies strictly between 0 and the smaller of spot and strike, since
    there is no solution outside that range. Decimal arguments are compared exactly.
    """
    max_time_value = least(spot, strike)
    is_solvable = (time_value > 0) & (time_value < max_time_value)
    normalized_time_value = when(
        is_solvable, time_value.cast("double") / max_time_value.cast("double")
    )
    abs_log_moneyness = log1p(
        F.abs(spot - strike).cast("double") / max_time_value.cast("double")
    )
    return pandas_udf(_solve_volatility, "double")(
        normalized_time_value, abs_log_moneyness
    ) / sqrt(years_to_expiry)
