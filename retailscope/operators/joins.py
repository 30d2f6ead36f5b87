"""Joins that keep hot keys off the shuffle.

A lookup join (``big`` to a table with one row per key) shuffles both sides
by the key, so every row of a key lands in one task. When one key holds a
large share of ``big`` (a reseller account, a best-selling product), that
task holds the share. ``join_hot_split`` finds such keys and joins their
rows against a broadcast of just their lookup rows, which is bounded by the
number of hot keys; all other keys take the ordinary join. The union of the
two parts is exactly the ordinary join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000


def hot_keys(counts: DataFrame, key: str, count_col: str, min_rows: int = HOT_ROWS,
             max_keys: int = MAX_HOT_KEYS) -> list:
    """Keys of ``counts`` (one row per key) with at least ``min_rows`` rows, largest first.

    At most ``max_keys`` keys are returned; keys beyond them still join
    correctly through the ordinary path.
    """
    top = (counts.filter(F.col(key).isNotNull() & (F.col(count_col) >= min_rows))
           .orderBy(F.col(count_col).desc()).limit(max_keys).select(key))
    return [r[0] for r in top.collect()]


def key_counts(df: DataFrame, key: str, count_col: str = "_rows") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def _is_hot(key: str, keys: list) -> Column:
    return F.coalesce(F.col(key).isin(keys), F.lit(False))


def join_hot_split(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                   hot: list | None = None, min_rows: int = HOT_ROWS) -> DataFrame:
    """``big.join(lookup, key, how)`` with the rows of hot keys joined by broadcast.

    ``lookup`` must hold at most one row per key (so the broadcast part is
    at most one row per hot key). ``hot`` may be given (for example from a
    per-key aggregate the caller already has); otherwise keys of ``big``
    with at least ``min_rows`` rows are found with one partial aggregation.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if hot is None:
        hot = hot_keys(key_counts(big, key), key, "_rows", min_rows)
    if not hot:
        return big.join(lookup, key, how)
    flag = _is_hot(key, hot)
    hot_part = big.filter(flag).join(F.broadcast(lookup.filter(flag)), key, how)
    cold_part = big.filter(~flag).join(lookup.filter(~flag), key, how)
    return hot_part.unionByName(cold_part)
