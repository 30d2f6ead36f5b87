"""Ranking operators that stay parallel on large tables.

``Window.orderBy`` without a partition key (as a global ``ntile`` or
``row_number`` needs) moves the whole table into one task. The operators here
let Spark partition the rows by ranges of the sort key and sort each partition.
A row then carries the number of its partition and its place in it, and its
position in the whole order follows from one count per partition. Ties spread
over partitions like other rows, since the order ends with a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.session import checkpoint_root

OrderKey = tuple[str, bool]  # (column, ascending)
PLACE_BITS = 33  # monotonically_increasing_id: partition above, place in it below


def _sort_columns(order: Sequence[OrderKey | str]) -> list[Column]:
    """Spark's default placement of NULL: first if ascending, last if descending."""
    keys = [(o, True) if isinstance(o, str) else o for o in order]
    return [F.col(k).asc_nulls_first() if ascending else F.col(k).desc_nulls_last() for k, ascending in keys]


def _in_ranges(df: DataFrame, order: Sequence[OrderKey | str], keep: Sequence[str] = ("*",)) -> DataFrame:
    """The columns ``keep`` of ``df`` sorted over range partitions, with each row's partition (``_part``) and place in it.

    The rows are checkpointed: partition bounds come from a sample, so only
    rows that are kept have places that later jobs can rely on.
    """
    checkpoint_root(df.sparkSession)
    keys = _sort_columns(order)
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .select(*keep, F.monotonically_increasing_id().alias("_id")).checkpoint())
    return (ranged.withColumn("_part", F.shiftright("_id", PLACE_BITS))
            .withColumn("_place", F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))).drop("_id"))


def ordered_positions(df: DataFrame, order: Sequence[OrderKey | str],
                      group_cols: Sequence[str] = (), weight_col: str | None = None,
                      start_col: str = "_start", size_col: str = "_group_n") -> DataFrame:
    """Add each row's 0-based start position within its group in ``order``.

    With ``weight_col`` a row covers ``weight`` consecutive positions (used
    for tables of distinct values with counts). ``size_col`` is the group's
    total weight. ``order`` should be total (end with a unique key) when
    positions of individual rows matter; ties then get distinct positions.
    """
    groups = list(group_cols)
    w = F.col(weight_col).cast("bigint") if weight_col else F.lit(1).cast("bigint")
    ranged = _in_ranges(df, [*groups, *order]).withColumn("_w", w)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part", *groups).agg(F.sum("_w").alias("_n")).select(
        F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias(size_col))
    run = Window.partitionBy("_part", *groups).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    # NULL is a group of its own, so the group keys join null-safely.
    same = [F.col("_part") == F.col("_o_part"), *[F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups]]
    return (ranged.withColumn("_run", F.coalesce(F.sum("_w").over(run), F.lit(0))).join(offsets, same)
            .select(*df.columns, (F.col("_offset") + F.col("_run")).alias(start_col), size_col))


def tile_of_position(pos: Column, total: Column, n: int) -> Column:
    """``ntile(n)`` of a 0-based position among ``total`` rows.

    The first ``total mod n`` tiles hold one extra row, as SQL ``ntile`` does.
    """
    q = F.floor(total / F.lit(n)).cast("bigint")
    r = (total - q * F.lit(n)).cast("bigint")
    cut = r * (q + 1)
    first = F.floor(pos / (q + 1)) + 1
    rest = r + F.floor((pos - cut) / q) + 1
    return F.when(pos < cut, first).otherwise(rest).cast("bigint")


def global_ntiles(df: DataFrame, tiles: Sequence[tuple[Sequence[OrderKey | str], int, str]]) -> DataFrame:
    """Add several ``ntile(n) OVER (ORDER BY order)`` columns without a global window.

    ``tiles`` lists ``(order, n, out_col)``; each ``order`` should end with a
    unique key so the result is deterministic. All orders share one range
    shuffle: a row goes into it once per tile, with no more than its number
    and sort keys, and the tiles come back to it by that number. Counts per
    partition and tile are broadcast. ``df`` is checkpointed and read once.
    """
    checkpoint_root(df.sparkSession)
    orders = [[(o, True) if isinstance(o, str) else o for o in order] for order, _, _ in tiles]
    rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    # A key at the same place of several orders is one column; it is NULL for the tiles that lack it.
    keys = sorted({(place, *key) for order in orders for place, key in enumerate(order)})
    entries = [F.struct(F.lit(tile).alias("_tile"), *[
        (F.col(name) if order[place:place + 1] == [(name, ascending)] else F.lit(None).cast(df.schema[name].dataType)).alias(f"_key{k}")
        for k, (place, name, ascending) in enumerate(keys)]) for tile, order in enumerate(orders)]
    entered = rows.select("_row", F.inline(F.array(*entries)))
    ranged = _in_ranges(entered, ["_tile", *[(f"_key{k}", ascending) for k, (_, _, ascending) in enumerate(keys)]], ["_row", "_tile"])

    before = Window.partitionBy("_tile").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part", "_tile").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first")).select(
        "_part", "_tile", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_n").over(Window.partitionBy("_tile")).alias("_total"))
    position = F.col("_offset") + F.col("_place")
    placed = ranged.join(F.broadcast(offsets), ["_part", "_tile"]).groupBy("_row").agg(*[
        F.max(F.when(F.col("_tile") == tile, tile_of_position(position, F.col("_total"), n))).alias(f"_tile{tile}")
        for tile, (_, n, _) in enumerate(tiles)])
    named = {out_col: F.col(f"_tile{tile}").alias(out_col) for tile, (_, _, out_col) in enumerate(tiles)}
    return rows.join(placed, "_row").select(*[c for c in df.columns if c not in named], *named.values())


def global_ntile(df: DataFrame, order: Sequence[OrderKey | str], n: int, out_col: str) -> DataFrame:
    """Add ``out_col`` = ``ntile(n) OVER (ORDER BY order)`` without a global window."""
    return global_ntiles(df, [(order, n, out_col)])


def dense_rank_top(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], k: int,
                   rank_col: str) -> DataFrame:
    """Rows whose dense rank within their partition is at most ``k``.

    Ties share a rank, so a partition can keep more than ``k`` rows.
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    return df.withColumn(rank_col, F.dense_rank().over(w).cast("bigint")).filter(F.col(rank_col) <= k)
