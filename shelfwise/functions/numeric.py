"""Numeric column expressions shared by every analysis.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is scaled, rounded to a whole number and scaled back, so the
    binary value of the double decides ties (``1.005`` becomes ``1.0``),
    the same rule SQL engines apply to doubles.  ``+ 0.0`` turns a negative
    zero into zero so equal results hash equally.
    """
    scale = float(10**places)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r2(c: Column | str) -> Column:
    """Two decimals: amounts and percentages."""
    return round_half_away(c, 2)


def r3(c: Column | str) -> Column:
    """Three decimals: correlations."""
    return round_half_away(c, 3)


def r6(c: Column | str) -> Column:
    """Six decimals: differences of sales."""
    return round_half_away(c, 6)


def pct_change(new: Column | str, base: Column | str) -> Column:
    """``(new - base) / base * 100``; null when the base is 0 or null."""
    new, base = _col(new), _col(base)
    return F.when(base != F.lit(0.0), (new - base) / base * F.lit(100.0))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when the divisor is 0 or null."""
    num, den = _col(num), _col(den)
    return F.when(den != F.lit(0), num.cast("double") / den.cast("double"))


#: Fractional digits kept when sums run over whole units (see :func:`to_units`).
UNIT_DIGITS = 6
_UNIT_SCALE = float(10**UNIT_DIGITS)
_UNIT = Decimal(1).scaleb(-UNIT_DIGITS)


#: Values from this size on are not counted in millionths.
_LARGE = 1e6


def to_units(c: Column | str) -> Column:
    """A double as a whole number of millionths (``bigint``), so sums over
    fact rows run as exact integer additions inside generated code.  What
    millionths cannot hold is left to :func:`to_rest`."""
    c = _col(c)
    return F.when(F.abs(c) < _LARGE, F.rint(c * F.lit(_UNIT_SCALE)).cast("bigint")).when(c.isNotNull(), F.lit(0).cast("bigint"))


def to_rest(c: Column | str) -> Column:
    """What :func:`to_units` leaves of a double: digits past the sixth
    decimal, and NaN, infinite and very large values as a whole.  It is
    exactly 0 for every other value, so sums of the rest, as doubles, do not
    disturb exact totals."""
    c = _col(c)
    return F.when(F.abs(c) < _LARGE, c - F.rint(c * F.lit(_UNIT_SCALE)) / F.lit(_UNIT_SCALE)).otherwise(c)


def units_value(c: Column | str) -> Column:
    """A count of millionths back as an exact ``decimal(38,6)``."""
    return _col(c).cast(DecimalType(38, 0)) * F.lit(_UNIT)


def units_total(c: Column | str) -> Column:
    """Exact sum of a column of millionths, as ``decimal(38,6)``; null when
    nothing is summed.  Runs on rolled-up rows, where the width of the
    decimal costs little."""
    return F.sum(_col(c).cast(DecimalType(38, 0))) * F.lit(_UNIT)


def exact_sum(c: Column | str) -> Column:
    """Sum of a column of doubles that the order of rows does not change: exact in
    millionths, with what these cannot hold."""
    return units_value(F.sum(to_units(c))).cast("double") + F.sum(to_rest(c))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over the pairs where both values are present.

    Null when there are fewer than two pairs or either side is constant,
    instead of the division-by-zero error ``corr`` raises under ANSI mode.
    """
    x, y = _col(x), _col(y)
    n = F.regr_count(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when(
        (n >= F.lit(2)) & (sxx > F.lit(0.0)) & (syy > F.lit(0.0)),
        sxy / F.sqrt(sxx * syy),
    )
