"""Exact arithmetic on volumes and prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

_MAX_BIGINT = 2**63 - 1


def exact_sum(column: str) -> Column:
    """Sum a bigint column as decimal(38,0), returning null if all values are null.

    A bigint sum can overflow, and a decimal sum allocates per row and is five times slower. Instead, the
    four 16-bit parts of the values are summed as bigints, which is safe for up to 10^14 rows per group,
    and recombined once per group.
    """
    parts = {shift: f"shiftright({column}, {shift}) & 65535" for shift in (0, 16, 32)}
    parts[48] = f"shiftright({column}, 48)"
    total = " + ".join(
        f"CAST(sum({part}) AS decimal(19,0)) * {2**shift}"
        for shift, part in parts.items()
    )
    return expr(f"CAST({total} AS decimal(38,0))")


def exact_total(column: str) -> Column:
    """Like `exact_sum`, but treat nulls as 0."""
    return exact_sum(f"coalesce({column}, 0L)")


def to_cents(price: str) -> Column:
    """Convert a price to integer cents.

    Cents convert to doubles exactly, so equal price ratios give identical quotients.
    """
    return expr(f"CAST(rint(CAST({price} AS double) * 100) AS bigint)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would lose precision."""
    dividend, divisor = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def exact_ratio_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for the ratio of two bigints. The denominator must be positive.

    The key is the integer part and first two fractional digits of the quotient in base 2^63 - 1. Distinct
    fractions lie at least one over the product of their denominators apart, so they differ in
    those digits even where doubles cannot distinguish them.
    """
    base = f"{_MAX_BIGINT}BD"
    first = f"(CAST({numerator} % {denominator} AS decimal(19,0)) * {base})"
    second = f"(CAST({first} % {denominator} AS decimal(19,0)) * {base})"
    return expr(
        f"array({numerator} div {denominator}, {first} div {denominator}, {second} div {denominator})"
    )
