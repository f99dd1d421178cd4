"""Money parsing and exact rounding expressions.

Money is kept as ``decimal(18,2)`` so sums never depend on partitioning.  Every
rounded metric of the views is a ratio of exact quantities (cents, counts,
microseconds), and :func:`round_ratio` rounds that ratio half away from zero
with integer arithmetic, avoiding the binary floating point ties that make
``round(double)`` differ between engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarflow.functions.text import strip_whitespace

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.  NaN, Infinity, commas and currency signs
# are rejected.
MONEY_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

MONEY_TYPE = "decimal(18,2)"

# Exact intermediate type for parsing: 38 digits with 18 after the point.
_WIDE_DECIMAL = "decimal(38,18)"
_WHOLE_DECIMAL = "decimal(38,0)"


def parse_money(col: Column | str) -> Column:
    """Parse export text into ``decimal(18,2)``, rounding half to even.

    Surrounding whitespace is ignored; anything that is not a plain decimal
    number (``12,50``, ``NaN``, ``R$ 45,00``, empty, NULL) becomes NULL.
    Zero and negative amounts are kept.
    """
    s = strip_whitespace(col)
    exact = s.try_cast(_WIDE_DECIMAL)
    return F.when(s.rlike(MONEY_PATTERN), F.bround(exact, 2).try_cast(MONEY_TYPE)).cast(
        MONEY_TYPE
    )


def round_ratio(
    numerator: Column, denominator: Column, places: int, scale: int = 1, decimals: int = 0
) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero, as a double.

    Both operands must be exact and carry at most ``decimals`` fractional
    digits (0 for counts and microseconds, 2 for money).  They are scaled to
    whole numbers and combined as
    ``sign * ((2*|n|*10^places + |d|) div (2*|d|)) / 10^places``.
    NULL when either operand is NULL or the denominator is zero.
    """
    unit = 10**places
    lift = 10**decimals
    n = (numerator * F.lit(lift)).cast(_WHOLE_DECIMAL) * F.lit(scale)
    d = (denominator * F.lit(lift)).cast(_WHOLE_DECIMAL)
    num = F.abs(n) * F.lit(2 * unit) + F.abs(d)
    # A zero denominator becomes NULL before any division, so ANSI mode never raises.
    den = F.when(d != 0, F.abs(d) * F.lit(2))
    magnitude = ((num - num % den) / den).cast("double") / F.lit(float(unit))
    negative = (n < 0) != (d < 0)
    return (
        F.when(d == 0, F.lit(None).cast("double"))
        .when(magnitude == 0, F.lit(0.0))
        .when(negative, -magnitude)
        .otherwise(magnitude)
    )


def round_half_away(value: Column, places: int) -> Column:
    """Round an exact decimal half away from zero to ``places`` digits, as a double."""
    return F.round(value.cast(_WIDE_DECIMAL), places).cast("double")
