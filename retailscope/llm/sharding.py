"""Sharding by proportional stratified interleaving.

The rows of every source are put into a random order that a seed decides. A
row's rank in it, divided by the number of its source's rows, is its fractional
rank. Sorted by that, every stretch of the result holds each source in the same
proportion, so cutting it into equal parts gives shards that all match the
mixture.

A row's place in that order needs no second sort: from its fractional rank and
the sizes of the sources follows how many rows of each come before it. Whole
rows are therefore shuffled once. Sources are cut into buckets along their
random order, whose sizes are counted beforehand, so a source with much of the
corpus is ranked by many tasks.

That sum runs over the largest sources only. All others, however many, are
first sorted by their fractional ranks among themselves and then take part as
one source. Only their rows are shuffled twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.common import broadcast_if_small, checkpointed, unit_hash

STRATA = 100


def place_of(rank: Column, stratum: Column, sizes: Column) -> Column:
    """How many rows come before the one of this ``rank`` (from 0) in its stratum.

    Rows are ordered by (rank + 1/2) / size, equal ones by stratum. The
    arithmetic is exact, so every place is taken once.
    """
    odd = (rank * 2 + 1).cast("decimal(19,0)")
    own = F.get(sizes, stratum)

    def before(size: Column, other: Column) -> Column:
        last = odd * size - (other >= stratum).cast("int")
        return F.floor((F.floor((last - F.pmod(last, own)) / own).cast("long") + 1) / 2)

    return F.aggregate(F.transform(sizes, before), F.lit(0).cast("long"), lambda total, n: total + n)


def by_fractional_rank(rows: DataFrame, source: Column, seed: int) -> DataFrame:
    """``rows`` with ``drawn``, their random order, replaced by the fractional rank in their source.

    Every source starts at a point of its own. Otherwise all sources of one
    row would meet in the middle and crowd out the others there. A source is
    ranked by one task, so none should hold much of the corpus. Rows drawn
    alike are ordered by their content, so a repeated task ranks them as before.
    """
    own = Window.partitionBy("of")
    rank = F.row_number().over(own.orderBy("drawn", "content")) - 1 + unit_hash(F.lit(seed), F.col("of"))
    return (rows.withColumn("of", source).withColumn("content", F.xxhash64(F.col("row").cast("string")))
            .withColumn("drawn", rank / F.count("*").over(own)).drop("of", "content"))


def interleave(docs: DataFrame, shards: int = 40, seed: int = 0, key: str = "doc_id",
               source: str = "source") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (a row's place in its shard, from 0) to ``docs``.

    Columns of these names are replaced. Shards differ by one row at most,
    and each holds every source in proportion, however many there are. Rows
    without a source are a source too. The ``STRATA`` largest sources are
    interleaved with all others together, which are interleaved among
    themselves in the same way. The order follows from ``key`` and
    ``seed``, so keys should differ; rows that share one (or have none) stay
    next to each other in their source, in any order. An empty table gives
    an empty result.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_size = docs.groupBy(F.col(source).alias("of")).count()
    by_size = checkpointed(by_size)
    total = by_size.agg(F.sum("count")).first()[0] or 0
    largest = by_size.orderBy(F.desc("count"), "of").limit(STRATA).collect()
    sizes = [r["count"] for r in largest]
    sizes.append(max(total - sum(sizes), 0))
    strata = docs.sparkSession.createDataFrame(
        [(r["of"], i) for i, r in enumerate(largest)],
        by_size.select("of", F.lit(0).alias("stratum")).schema)
    amounts = F.array(*[F.lit(n).cast("decimal(18,0)") for n in sizes])

    drawn = unit_hash(F.lit(seed), F.col("row")[key])
    buckets = F.ceil(F.get(amounts, F.col("stratum")) * (8 * partitions) / max(total, 1))
    rows = (docs.select(F.struct(*kept).alias("row"))
            .join(F.broadcast(strata), F.col("row")[source].eqNullSafe(F.col("of")), "left")  # at most STRATA rows
            .select("row", F.coalesce("stratum", F.lit(len(largest))).alias("stratum"), drawn.alias("drawn")))
    if sizes[-1]:
        others = by_fractional_rank(rows.filter(F.col("stratum") == len(largest)), F.col("row")[source], seed)
        rows = rows.filter(F.col("stratum") < len(largest)).union(others)
    rows = rows.withColumn("bucket", F.floor(F.col("drawn") * buckets))
    earlier = Window.partitionBy("stratum").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = checkpointed(rows.groupBy("stratum", "bucket").count().select(
        "stratum", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")))

    within = Window.partitionBy("stratum", "bucket").orderBy("drawn")
    rank = F.col("offset") + F.row_number().over(within) - 1
    placed = (rows.join(broadcast_if_small(offsets), ["stratum", "bucket"]).withColumn("rank", rank)
              .withColumn("place", place_of(F.col("rank"), F.col("stratum"), amounts))
              .withColumn("shard", F.floor(F.col("place") * shards / max(total, 1)).cast("int")))
    first = F.ceil(F.col("shard").cast("long") * total / shards)
    return placed.select("row.*", "shard", (F.col("place") - first).alias("slot"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the rows of ``interleave`` to ``folder``, a sub-folder per shard, in the order of their slots."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
