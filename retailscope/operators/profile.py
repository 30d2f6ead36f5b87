"""Column profiles: type and missing-value count of every column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame, count_nan: bool = True, count_col: str = "missing") -> DataFrame:
    """``(column_name, dtype, <count_col>)`` for every column of ``df``.

    One global aggregate counts the NULLs (and, with ``count_nan``, NaNs in
    floating columns) of all columns at once; the one-row result is then
    turned into one row per column. Empty strings are not missing.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if count_nan and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).cast("bigint").alias(f"m{i}"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f"m{i}").alias(count_col))
        for i, f in enumerate(fields)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
