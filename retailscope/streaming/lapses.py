"""Notices of buyers who stayed away, kept current from the order feed.

A buyer has lapsed when 90 days have passed without another purchase. Time is
cut into slices of exactly that length, and of every buyer and slice only the
first and last purchase are kept: any earlier purchase of a slice was followed
by its last one in time, and what follows the last one first is the first
purchase of a later slice. So the state of a buyer has at most one row per
slice, however much they order, and rows merge by minimum and maximum in
whatever order deliveries arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailscope.operators.keyed import KeyedTable, add_combine
from retailscope.plans.sales import COMPLETE
from retailscope.session import state_folder, use_utc
from retailscope.sources.tables import SHOP_ORDERS, table_path
from retailscope.streaming.feeds import read_feed
from retailscope.streaming.jobs import run_stream, with_trigger

AWAY_DAYS = 90
KEYS = ["user_id", "slice"]


def _schema(*times: str) -> T.StructType:
    return T.StructType([T.StructField("user_id", T.LongType()), T.StructField("slice", T.LongType()),
                         *[T.StructField(t, T.TimestampType()) for t in times]])


class LapseTables:
    """The tables of the stream under ``path``.

    ``visits`` holds the first and last purchase of every buyer and slice,
    ``notices`` one row for each of them that is or was a notice
    (``lapsed_at`` is NULL once a late purchase refuted it), and ``clock``
    the newest order time up to which notices are written. All are bucketed
    by slice, so a micro-batch rewrites only the time around it.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = 64):
        def table(name: str, *times: str) -> KeyedTable:
            return KeyedTable(spark, f"{path}/{name}", _schema(*times), KEYS, num_buckets, bucket_by=["slice"])

        self.visits = table("visits", "first_at", "last_at")
        self.notices = table("notices", "last_order_at", "lapsed_at")
        self.clock = KeyedTable(spark, f"{path}/clock", T.StructType([
            T.StructField("name", T.StringType()), T.StructField("newest", T.TimestampType())]), ["name"], num_buckets=1)

    def current(self) -> DataFrame:
        """The notices that stand: ``user_id``, ``last_order_at`` and ``lapsed_at``."""
        return self.notices.read().filter("lapsed_at is not null").select("user_id", "last_order_at", "lapsed_at")


def _slice(at: Column, days: int) -> Column:
    return F.floor(F.unix_seconds(at) / (days * 86_400)).cast("long")


def start_lapsed_buyers(orders: DataFrame, tables: LapseTables, checkpoint: str, days: int = AWAY_DAYS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write a notice for every purchase after which its buyer stayed away for ``days`` days.

    A notice is written by the micro-batch whose orders, of any status, show
    that the time has passed, and withdrawn by the one that brings a purchase
    from within it. A micro-batch looks at the slices it has purchases in, at
    the ones before them, and at those whose time ran out since the last one.
    ``days`` must stay the same for the life of the tables.
    """
    away = F.expr(f"INTERVAL {24 * days} HOURS")

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("user_id", "status", "created_at").filter("created_at is not null").persist()
        bought = (batch.filter((F.col("status") == COMPLETE) & F.col("user_id").isNotNull())
                  .groupBy("user_id", _slice(F.col("created_at"), days).alias("slice"))
                  .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")).persist())
        tables.visits.upsert(bought, add_combine(KEYS, mins=["first_at"], maxs=["last_at"]), batch_id)

        before = tables.clock.read().withColumn("known", F.lit(True))
        clock = (batch.select(F.lit("orders").alias("name"), F.col("created_at").alias("newest"), F.lit(False).alias("known"))
                 .union(before).groupBy("name").agg(F.max("newest").alias("newest"),
                                                    F.max(F.when(F.col("known"), F.col("newest"))).alias("before")))
        times = clock.select("newest", _slice(F.col("newest"), days).alias("now"),
                             _slice(F.coalesce("before", "newest"), days).alias("then")).persist()
        for now, then in times.select("now", "then").collect():  # one row, or none without any order
            touched = {s for row in bought.select("slice").distinct().collect() for s in (row[0] - 1, row[0])}
            due = touched | set(range(then - 1, now + 1))
            visits = tables.visits.read().filter(F.col("slice").isin(sorted(due | {s + 1 for s in due})))
            following = F.lead("first_at").over(Window.partitionBy("user_id").orderBy("slice"))
            lapsed_at = F.col("last_at") + away
            stands = (F.coalesce("following", lapsed_at) >= lapsed_at) & (lapsed_at <= F.col("newest"))
            judged = (visits.withColumn("following", following).filter(F.col("slice").isin(sorted(due)))
                      .crossJoin(F.broadcast(times.select("newest")))  # one row
                      .select(*KEYS, F.col("last_at").alias("last_order_at"), F.when(stands, lapsed_at).alias("lapsed_at")))
            tables.notices.upsert(judged)
            # Last, so that a batch that is stopped before finds the same notices due again.
            tables.clock.upsert(times.select(F.lit("orders").alias("name"), "newest"))
        for frame in (times, bought, batch):
            frame.unpersist()

    return with_trigger(orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), trigger).start()


def lapsed_buyers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All notices after the whole order feed."""
    use_utc(spark)
    path = table_path(source_dir, "shop_orders")
    folder = state_folder(spark, "stream_lapsed_buyers", path)
    tables = LapseTables(spark, f"{folder}/tables")
    run_stream(start_lapsed_buyers(read_feed(spark, path, SHOP_ORDERS), tables, f"{folder}/checkpoint"))
    return tables.current()


LAPSED_BUYERS_SQL = """
WITH p AS (SELECT DISTINCT user_id, created_at AS bought FROM shop_orders WHERE status = 'Complete' AND user_id IS NOT NULL),
n AS (SELECT user_id, bought, lead(bought) OVER (PARTITION BY user_id ORDER BY bought) AS following FROM p)
SELECT user_id, bought AS last_order_at, bought + INTERVAL 2160 HOURS AS lapsed_at FROM n
WHERE (following IS NULL OR following >= bought + INTERVAL 2160 HOURS)
  AND bought + INTERVAL 2160 HOURS <= (SELECT max(created_at) FROM shop_orders)
"""
