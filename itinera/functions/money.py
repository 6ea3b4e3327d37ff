"""Exact arithmetic on monetary amounts. Values remain decimals until the final output."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def at_least_zero(amount: str) -> Column:
    """Clamp negative amounts to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(F.col(amount) < 0, 0).otherwise(F.col(amount))


def rounded_mean(total: str, count: str) -> Column:
    """Return `total / count` as a double, rounded to the cent with ties away from zero; null if `count` is 0.

    Integer division on cents avoids the double rounding of `round(avg(...), 2)`.
    """
    cents = f"(200 * abs({total}) + {count}) div nullif(2 * {count}, 0)"
    return F.expr(f"CAST(IF({total} < 0, -1, 1) * ({cents}) * 0.01BD AS double)")


def percent_of(amount: str, percent: str, whole_multiples: bool = False) -> Column:
    """Return `percent` percent of `amount`, without rounding.

    With `whole_multiples`, the percentage is first truncated toward zero to a multiple of 100, so 20 gives 0 and 150
    gives the amount itself.
    """
    factor = (
        f"CAST({percent} div 100 AS int)"
        if whole_multiples
        else f"({percent} * 0.01BD)"
    )
    return F.expr(f"{amount} * {factor}")
