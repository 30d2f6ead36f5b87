"""Numeric expressions: bins, NaN handling and half-up rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailscope.functions.text import rounded_ratio


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NULL for NaN, the value otherwise (Spark orders NaN above every number)."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def cut_right_closed(x: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label right-closed bins ``(edges[i], edges[i+1]]`` with ``labels[i]``.

    Values outside every bin, and NULLs, give NULL. An infinite last edge
    leaves the last bin open above.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    v = _col(x)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = v > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (v <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def bin_position(x: Column | str, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed bin holding ``x`` (NULL outside)."""
    v = _col(x)
    out = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]), start=1):
        cond = v > F.lit(lo)
        if hi != float("inf"):
            cond = cond & (v <= F.lit(hi))
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out


def half_up_tenths(num: Column | str, den: Column | str) -> Column:
    """``round(100 x num / den, 1)`` halves away from zero, as a double.

    Computed in integers, so 2/3 gives 66.7 and 1/8 gives 12.5 exactly.
    """
    return (rounded_ratio(_col(num), _col(den), 1000) / F.lit(10)).cast("double")
