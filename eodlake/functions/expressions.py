"""Column expressions shared by every operator.

All helpers return plain Spark ``Column`` objects, so they stay inside the JVM and
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Text that a provider uses for "no value"; anything else that is not a decimal
# number also becomes NULL.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals: ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up on the decimal value and ``bround`` works on the
    decimal expansion; this form rounds the scaled double, which is what a NumPy
    based report produces. Infinities and NULL pass through.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` with IEEE semantics under ANSI mode.

    ``x / 0`` is +/-infinity by the sign of ``x`` and ``0 / 0`` is NULL, so a zero
    previous close still shows as an (infinite) move instead of disappearing.
    """
    a, b = col(a), col(b)
    return (
        F.when(b.isNull() | a.isNull(), F.lit(None).cast("double"))
        .when(b != 0, a / b)
        .when(a > 0, F.lit(float("inf")))
        .when(a < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so comparisons such as ``NaN > 0.15`` cannot fire."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_decimal(text: str | Column) -> Column:
    """Decimal text to double; blank, ``nan``, ``null``, ``-``, ``N/A`` and junk become NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def parse_iso_date(text: str | Column) -> Column:
    """``YYYY-MM-DD`` naming a real day, else NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(ISO_DATE_TEXT), t.try_cast("date"))


def round_volume(c: str | Column) -> Column:
    """Whole number of shares, halves to even, as a 64-bit integer."""
    return F.rint(col(c)).cast("long")


def text_flag(c: str | Column) -> Column:
    """A flag that may come back from a text file: true for ``true``, ``1`` or ``yes``."""
    c = col(c)
    return F.coalesce(F.lower(F.trim(c.cast("string"))).isin("true", "1", "yes"), F.lit(False))


def scaled_rolling_mean(c: str | Column, digits: int, n: int, window: Window) -> Column:
    """Mean of the last ``n`` values, summed as exact scaled integers.

    Values carry at most ``digits`` decimals, so ``rint(x * 10^d)`` is exact and the
    BIGINT sum does not depend on summation order. The caller guards warm-up rows.
    """
    scale = float(10**digits)
    total = F.sum(F.rint(col(c) * F.lit(scale)).cast("long")).over(window.rowsBetween(-(n - 1), 0))
    return total / F.lit(float(n)) / F.lit(scale)


def rounded_rolling_mean(c: str | Column, digits: int, n: int, window: Window) -> Column:
    """Rolling mean rounded at ``digits`` decimals, exact for values of at most ``digits`` decimals."""
    scale = float(10**digits)
    total = F.sum(F.rint(col(c) * F.lit(scale)).cast("long")).over(window.rowsBetween(-(n - 1), 0))
    return F.rint(total / F.lit(float(n))) / F.lit(scale)


def upper_ticker(c: str | Column = "ticker") -> Column:
    return F.upper(col(c))


def clean_ticker(c: str | Column = "ticker") -> Column:
    return F.upper(F.trim(col(c)))
