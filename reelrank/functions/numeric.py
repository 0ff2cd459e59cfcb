"""Rounding rules of the service, written so Spark and SQL engines agree bit for bit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, digits: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d in double arithmetic (the scores' rounding).

    Values too large to have a fractional part (and infinities) pass through, so
    `floor`'s integer result can never overflow.
    """
    scale = float(10 ** digits)
    rounded = F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
    return F.when(F.abs(x) < F.lit(1e15), rounded).otherwise(x)


def round_half_up_exact_1(x: Column) -> Column:
    """Round a double to one decimal, half up, on its exact binary value.

    87/20 is stored as 4.34999..., so it gives 4.3. The test `2r - 1 <= 20x` is done
    exactly: 20x = 16x + 4x, where both products are exact and the rounding error
    of their sum is recovered with the two-sum identity.
    """
    a = x * F.lit(16.0)
    b = x * F.lit(4.0)
    s = a + b
    bb = s - a
    err = (a - (s - bb)) + (b - bb)
    guess = F.floor(x * F.lit(10.0) + F.lit(0.5)).cast("double")

    def fits(r: Column) -> Column:
        m = r * F.lit(2.0) - F.lit(1.0)
        return (m < s) | ((m == s) & (err >= F.lit(0.0)))

    r = (F.when(fits(guess + F.lit(1.0)), guess + F.lit(1.0))
         .when(fits(guess), guess)
         .otherwise(guess - F.lit(1.0)))
    return r / F.lit(10.0)
