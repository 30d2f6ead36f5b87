"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.session import checkpoint_root, work_root

SMALL_ROWS = 100_000


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, lengthened where a column of ``df`` has them already."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name in taken:
            name += "_"
        found.append(name)
    return found


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, as a Parquet table in a new folder of the cluster's shared storage.

    Compressed by column, this takes less room than a checkpoint.
    """
    folder = f"{work_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, spread: Column,
                few: int = 0) -> DataFrame:
    """``rows`` with the other columns of their row in ``groups`` (one per ``keys``), NULL where there is none.

    ``size`` is the number of rows of a group. Groups with over a thousandth
    of all rows, of which there are fewer than a thousand, are broadcast, and
    their rows stay spread by the hash ``spread``. The others are joined by
    a shuffle, or by broadcast as well if there are at most ``few``, which
    pays where rows are wide. ``groups`` is read more than once.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    other = [c for c in groups.columns if c not in keys]
    large = groups.filter(F.col(size) * 1000 > total).select(*keys, F.struct(*other).alias("of_large"))
    small = groups.filter(F.col(size) * 1000 <= total).select(
        *keys, F.lit(0).cast("long").alias("apart"), F.struct(*other).alias("of_small"))
    marked = rows.join(F.broadcast(large), keys, "left").withColumn(
        "apart", F.when(F.col("of_large").isNull(), 0).otherwise(spread))
    joined = marked.join(broadcast_if_small(small, few) if few else small, [*keys, "apart"], "left")
    found = F.coalesce("of_large", "of_small")
    return joined.select(*[joined[c] for c in rows.columns], *[found[c].alias(c) for c in other])


def broadcast_if_small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``rows`` rows.

    Larger frames are returned as they are and take a shuffle join. ``df``
    should be checkpointed or cheap, since its rows are counted.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of the key's text, modulo ``folds`` (NULL keys: fold 0)."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) that depends only on the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(2 ** 53))


_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's sources to the executors, once per application.

    The executors then run the same version and need no installed copy.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped_to:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    bundle = os.path.join(tempfile.mkdtemp(prefix="retailscope-"), "retailscope.zip")
    with zipfile.ZipFile(bundle, "w") as z:
        for folder, _, names in os.walk(package):
            for name in sorted(n for n in names if n.endswith(".py")):
                path = os.path.join(folder, name)
                z.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(bundle)
    _shipped_to.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` with this package available to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that only ``rows`` texts at a time exist as Python objects."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
