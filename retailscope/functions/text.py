"""Percent text and digit rewriting.

Percent values are rounded in integer arithmetic: a decimal or double
division followed by a rounding could round twice (0.07349... to 0.0735 to
0.074), and halves must go away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_floor_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for ``a >= 0`` and ``b > 0`` integral decimals, exactly.

    The remainder is taken first, so the division that follows is exact and
    no intermediate rounding can move the result across an integer.
    """
    return ((a - a % b) / b).cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column, scale: int) -> Column:
    """``round(scale x num / den)`` to an integer, halves away from zero.

    ``num`` and ``den`` must be integral (longs or scale-0 decimals). NULL when
    ``den`` is 0 or either side is NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(d)
    magnitude = exact_floor_div(F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    return F.when(d != 0, (sign * magnitude).cast("bigint"))


def per_mille_text(per_mille: Column) -> Column:
    """Integer per-mille as percent text with at most one decimal.

    735 gives ``73.5%``, 70 gives ``7%``, -5 gives ``-0.5%`` and 0 gives
    ``0%``: no trailing ``.0`` and no ``-0``.
    """
    a = F.abs(per_mille)
    whole = F.floor(a / 10).cast("bigint").cast("string")
    frac = (a % 10).cast("bigint")
    body = F.when(frac == 0, whole).otherwise(F.concat(whole, F.lit("."), frac.cast("string")))
    return F.when(
        per_mille.isNotNull(),
        F.concat(F.when(per_mille < 0, F.lit("-")).otherwise(F.lit("")), body, F.lit("%")),
    )


def growth_text(current: Column | str, previous: Column | str, unit_scale: int = 0) -> Column:
    """Month-over-month growth ``(x - prev) / prev`` as percent text.

    The ratio is rounded to 3 places halves away from zero and printed as a
    percent with at most one decimal (0.0735 gives ``7.4%``). NULL when
    ``previous`` is NULL or 0. ``unit_scale`` is the number of decimal places
    of the inputs (2 for money), used to turn them into exact integers.
    """
    x = _col(current).cast("decimal(38,%d)" % unit_scale)
    p = _col(previous).cast("decimal(38,%d)" % unit_scale)
    factor = F.lit(10 ** unit_scale)
    num = ((x - p) * factor).cast("decimal(38,0)")
    den = (p * factor).cast("decimal(38,0)")
    return per_mille_text(rounded_ratio(num, den, 1000))


def whole_percent(num: Column | str, den: Column | str) -> Column:
    """``round(100 x num / den)`` as an integer, halves away from zero."""
    return rounded_ratio(_col(num), _col(den), 100)


def percent_suffix(value: Column) -> Column:
    """An integer followed by ``%``."""
    return F.concat(value.cast("string"), F.lit("%"))


def zero_digits_to_one(value: Column | str) -> Column:
    """Write an integer in decimal and replace every digit ``0`` with ``1``.

    0 gives 1, 10 gives 11, 109 gives 119 and 110 gives 111.
    """
    text = _col(value).cast("bigint").cast("string")
    return F.replace(text, F.lit("0"), F.lit("1"))


# The ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_white_space(value: Column | str) -> Column:
    """Remove leading and trailing white space (``WHITE_SPACE``); NULL stays NULL.

    ``trim`` alone removes only the space character, so a location written
    with a trailing tab would otherwise form a group of its own.
    """
    return F.btrim(_col(value), F.lit(WHITE_SPACE))
