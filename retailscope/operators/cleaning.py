"""Row filters and audits for raw logs.

Deletion rules are written as filters that keep a row unless its condition
is *true*: a row whose test is unknown (NULL) stays, as with SQL ``DELETE``.
Consecutive filters fuse into one scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def drop_invalid_category(df: DataFrame, col: str, invalid: Sequence[str]) -> DataFrame:
    """Remove rows whose ``col`` is NULL or exactly one of ``invalid``."""
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.isin(list(invalid)))


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Remove rows with a NULL in any ``required`` column (NaN counts as present)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def duplicate_keys(df: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Keys that occur on two or more rows, with their row count.

    The count is of the key column, so a NULL key counts 0 and is never
    reported.
    """
    return df.groupBy(key).agg(F.count(key).alias(count_col)).filter(F.col(count_col) > 1)


def category_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Every distinct value of ``col`` (NULL included) with the count of non-null values."""
    return df.groupBy(col).agg(F.count(col).alias(count_col))


def value_range(df: DataFrame, col: str) -> DataFrame:
    """One row: the smallest and largest value of ``col``."""
    return df.agg(F.min(col).alias("min_value"), F.max(col).alias("max_value"))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns, failing on a name the frame does not have."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)
