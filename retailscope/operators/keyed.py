"""A Parquet table keyed by a set of columns, updated by upserts.

Plain Parquet tables have no ``MERGE``. This table stores its rows in hash
buckets of the key, and an upsert writes new copies of only the buckets it
touches, beside the old ones, into a folder of its own:
``<path>/<number>.<batch id>/_bucket=<bucket>``. Spark marks the folder when
it is complete, and readers take the newest complete copy of each bucket. So
an upsert counts as a whole or not at all, whenever it is stopped, and a
batch that is replayed after a failure is applied once.

A long-running stream would leave a copy of a bucket per micro-batch. A table
object therefore removes copies that it wrote itself once two newer ones of the
bucket are complete; the one before the newest stays for readers that have just
begun. Copies of earlier runs are never touched.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.sources.files import names_in, remove_own_folder

KEPT_COPIES = 2
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """A bucketed Parquet table at ``path`` keyed by ``keys``.

    ``num_buckets`` fixes the bucket function and must stay the same for the
    life of the table; it bounds both the unit of rewrite and the number of
    bucket ids an upsert collects on the driver. ``bucket_by`` (a subset of
    the keys, default all keys) chooses the columns hashed into buckets, so
    rows that are rewritten together (one user's rows) share a bucket.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
                 num_buckets: int = 16, bucket_by: Sequence[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.num_buckets = num_buckets
        self.bucket_by = list(bucket_by) if bucket_by else self.keys
        self._own_copies: dict[str, list[str]] = defaultdict(list)  # folders written by this object, per bucket

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def _versions(self) -> list[tuple[str, int, list[str]]]:
        """Folder, batch id and names of every complete upsert, newest first."""
        found = []
        for name in reversed(names_in(self.spark, self.path)):
            inside = names_in(self.spark, f"{self.path}/{name}")
            if "_SUCCESS" in inside:
                found.append((f"{self.path}/{name}", int(name.split(".")[1]), inside))
        return found

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.bucket_by]), F.lit(self.num_buckets)).cast("int")

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """The table's current rows, or those of some ``buckets`` (none before the first upsert)."""
        newest: dict[str, str] = {}
        for folder, _, inside in self._versions():
            for name in inside:
                if name.startswith("_bucket="):
                    newest.setdefault(name, f"{folder}/{name}")
        wanted = [p for name, p in newest.items() if buckets is None or int(name.split("=")[1]) in buckets]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*wanted)

    def buckets(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` belong to, at most ``num_buckets``."""
        return sorted(r[0] for r in rows.select(self.bucket_of().alias("b")).distinct().collect())

    def upsert(self, updates: DataFrame, combine: Combine | None = None, batch_id: int | None = None) -> None:
        """Apply ``updates`` (at most one row per key) to the table.

        Without ``combine`` an update row replaces the stored row of its key.
        With ``combine(stored, updates)`` the caller returns the new rows of
        the touched buckets from their stored rows and the updates (for
        example adding counts). A ``batch_id`` that is already complete, or
        older than one that is, changes nothing.
        """
        if batch_id is not None and any(done >= batch_id for _, done, _ in self._versions()):
            return
        new = updates.select(*self.columns).withColumn("_bucket", self.bucket_of())
        touched = self.buckets(updates)
        if not touched:
            return
        old = self.read(touched).withColumn("_bucket", self.bucket_of())
        merged = (combine or replace_combine(self.keys))(old, new).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields], "_bucket")
        number = max((int(n.split(".")[0]) for n in names_in(self.spark, self.path)), default=-1) + 1
        folder = f"{self.path}/{number:010d}.{-1 if batch_id is None else int(batch_id)}"
        merged.write.partitionBy("_bucket").parquet(folder)
        self._forget_old_copies(folder)

    def _forget_old_copies(self, newest: str) -> None:
        """Remove own copies of the buckets just written, up to the last ``KEPT_COPIES``, and folders left empty."""
        for bucket in (n for n in names_in(self.spark, newest) if n.startswith("_bucket=")):
            copies = self._own_copies[bucket]
            copies.append(newest)
            while len(copies) > KEPT_COPIES:
                folder = copies.pop(0)
                remove_own_folder(self.spark, f"{folder}/{bucket}")
                if not any(folder in held for held in self._own_copies.values()):
                    remove_own_folder(self.spark, folder)


def _key_match(keys: Sequence[str]):
    return [F.col(f"o.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys] + [F.col("o._bucket") == F.col("u._bucket")]


def replace_combine(keys: Sequence[str]) -> Combine:
    """Update rows replace stored rows of the same key (NULL keys compare equal)."""
    keys = list(keys)

    def combine(old: DataFrame, upd: DataFrame) -> DataFrame:
        kept = old.alias("o").join(upd.alias("u"), _key_match(keys), "left_anti")
        return kept.unionByName(upd)

    return combine


def add_combine(keys: Sequence[str], sums: Sequence[str] = (), mins: Sequence[str] = (),
                maxs: Sequence[str] = ()) -> Combine:
    """A combine rule that adds, takes the minimum or the maximum per key.

    Stored rows of touched buckets whose key is not updated pass unchanged.
    """
    keys = list(keys)

    def combine(old: DataFrame, upd: DataFrame) -> DataFrame:
        o = old.alias("o")
        u = upd.alias("u")
        j = o.join(u, _key_match(keys), "full_outer")
        present = F.col("u._bucket").isNotNull()
        cols = [F.when(present, F.col(f"u.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in keys]
        for c in sums:
            cols.append((F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"u.{c}"), F.lit(0))).alias(c))
        for c in mins:
            cols.append(F.least(F.col(f"o.{c}"), F.col(f"u.{c}")).alias(c))
        for c in maxs:
            cols.append(F.greatest(F.col(f"o.{c}"), F.col(f"u.{c}")).alias(c))
        cols.append(F.coalesce(F.col("u._bucket"), F.col("o._bucket")).alias("_bucket"))
        return j.select(*cols)

    return combine
