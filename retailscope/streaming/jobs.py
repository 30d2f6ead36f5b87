"""Structured Streaming jobs over the shop and bank feeds.

Every job reads its feed as a file stream, keeps its progress in a
checkpoint folder and writes to a table that survives restarts:

* Loads (``transactions_dedup``, ``order_items_load``) append the rows that
  their table does not hold yet. Copies of a row share its date, so only the
  months of a micro-batch are compared. There is no time limit: a repeat is
  recognised and a late row is taken however late it comes.
* Aggregates (``monthly_completed_orders``, ``rfm_metrics``,
  ``cohort_activity``) merge each micro-batch into a ``KeyedTable``, which
  applies a replayed batch once. ``daily_category_revenue`` computes the
  days that a micro-batch touches anew from the loaded items.

Each ``*_job(spark, source_dir)`` runs its stream over everything available
(``availableNow``) and returns the resulting table; the underlying
``start_*`` functions take any trigger for continuous operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailscope.functions.dates import in_period, month_index, period_label
from retailscope.operators.keyed import KeyedTable, add_combine
from retailscope.plans.rfm import customer_totals, metrics_from_totals
from retailscope.plans.sales import COMPLETE, PERIOD
from retailscope.plans.transactions import clean_transactions
from retailscope.session import state_folder, use_utc
from retailscope.sources.files import names_in
from retailscope.sources.tables import (BANK_TRANSACTIONS, SHOP_ORDER_ITEMS, SHOP_ORDERS, load,
                                        table_path)
from retailscope.streaming.feeds import read_feed

def run_stream(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def with_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


# --------------------------------------------------------------------------
# Loads with de-duplication
# --------------------------------------------------------------------------

def loaded_rows(spark: SparkSession, target: str, schema: T.StructType, months: list[str] | None = None) -> DataFrame:
    """The rows loaded into ``target`` so far (with their ``_month``), or those of some months."""
    stored = T.StructType([*schema.fields, T.StructField("_month", T.StringType())])
    if not names_in(spark, target):
        return spark.createDataFrame([], stored)
    rows = spark.read.schema(stored).parquet(target)
    return rows if months is None else rows.filter(F.col("_month").isin(months))


def rows_not_in(rows: DataFrame, held: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``held`` (same columns) lacks, as ``subtract`` finds them (NULLs compare equal).

    Both are grouped by all their columns at once, so rows are shuffled once
    and copies are already merged before that.
    """
    both = rows.withColumn("_held", F.lit(False)).unionByName(held.withColumn("_held", F.lit(True)))
    return both.groupBy(*rows.columns).agg(F.bool_or("_held").alias("_held")).filter(~F.col("_held")).drop("_held")


def append_new_rows(batch: DataFrame, target: str, date: str, key: str) -> None:
    """Append the distinct rows of ``batch`` that ``target`` does not hold (NULLs compare equal).

    Appending the same batch again, whole or after a stop half way, adds
    only what is missing. Copies of a row share its month and ``key``, so of
    the rows loaded before only those of the batch's months and range of
    keys are read. Before the first load there is nothing to compare with.
    """
    month = F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))
    rows = batch.withColumn("_month", month)
    if names_in(batch.sparkSession, target):
        rows.persist()
        months, low, high = rows.agg(F.collect_set("_month"), F.min(key), F.max(key)).first()
        held = loaded_rows(batch.sparkSession, target, batch.schema, months)
        new = rows_not_in(rows, held.filter(F.col(key).between(low, high) | F.col(key).isNull()))
    else:
        new = rows.distinct()
    new.hint("rebalance", "_month").write.mode("append").partitionBy("_month").parquet(target)
    rows.unpersist()


def _start_load(stream: DataFrame, target: str, checkpoint: str, date: str, key: str,
                trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: append_new_rows(batch, target, date, key))
    return with_trigger(writer, trigger).start()


def start_transactions_dedup(stream: DataFrame, target: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Load the distinct rows of the transaction feed into the Parquet folder ``target``."""
    return _start_load(stream, target, checkpoint, "transaction_date", "transaction_id", trigger)


def start_order_items_load(stream: DataFrame, target: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Load every item once into the Parquet folder ``target``; repeats of an item are identical."""
    return _start_load(stream, target, checkpoint, "created_at", "id", trigger)


# --------------------------------------------------------------------------
# Monthly completed orders
# --------------------------------------------------------------------------

MONTH_USER_SCHEMA = T.StructType([
    T.StructField("month_year", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("orders", T.LongType())])


def month_user_table(spark: SparkSession, path: str) -> KeyedTable:
    # Bucketed by month: a micro-batch rewrites only the months it touches.
    return KeyedTable(spark, path, MONTH_USER_SCHEMA, ["month_year", "user_id"], num_buckets=64,
                      bucket_by=["month_year"])


def start_monthly_completed_orders(orders: DataFrame, table: KeyedTable, checkpoint: str,
                                   start: str = PERIOD[0], end: str = PERIOD[1],
                                   trigger: dict | None = None) -> StreamingQuery:
    """Add each micro-batch's completed orders per month and user to ``table``."""
    done = (orders.filter((F.col("status") == COMPLETE) & in_period("created_at", start, end))
            .select(period_label("created_at").alias("month_year"), "user_id"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("month_year", "user_id").agg(F.count(F.lit(1)).alias("orders"))
        table.upsert(counts, add_combine(["month_year", "user_id"], sums=["orders"]), batch_id)

    writer = done.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return with_trigger(writer, trigger).start()


def monthly_completed_orders_result(table: KeyedTable) -> DataFrame:
    return (table.read().groupBy("month_year")
            .agg(F.count("user_id").alias("total_user"), F.sum("orders").cast("bigint").alias("total_order"))
            .orderBy("month_year"))


# --------------------------------------------------------------------------
# Daily category revenue
# --------------------------------------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("dates", T.StringType()), T.StructField("product_category", T.StringType()),
    T.StructField("items", T.LongType()), T.StructField("revenue", T.DecimalType(38, 2))])


def daily_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, DAILY_SCHEMA, ["dates", "product_category"], num_buckets=16)


def start_daily_category_revenue(items: DataFrame, products: DataFrame, table: KeyedTable, target: str,
                                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load each micro-batch's items into ``target`` and compute the days they touch anew.

    Items are counted per day and product before they meet the catalogue, so
    a best seller is a few rows in the join.
    """
    catalogue = products.select(F.col("id").alias("product_id"), F.col("category").alias("product_category"))
    day = period_label("created_at", "day").alias("dates")

    def merge(batch: DataFrame, _: int) -> None:
        append_new_rows(batch, target, "created_at", "id")
        touched = batch.select(day, F.date_format("created_at", "yyyy-MM").alias("month")).distinct().persist()
        months = [r[0] for r in touched.select("month").distinct().collect()]
        sold = (loaded_rows(batch.sparkSession, target, batch.schema, months)
                .groupBy(day, "product_id").agg(F.count(F.lit(1)).alias("items"), F.sum("sale_price").alias("revenue")))
        table.upsert(sold.join(touched.select("dates"), "dates", "left_semi").join(catalogue, "product_id")
                     .groupBy("dates", "product_category")
                     .agg(F.sum("items").alias("items"),
                          F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
        touched.unpersist()

    writer = items.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return with_trigger(writer, trigger).start()


# --------------------------------------------------------------------------
# RFM metrics
# --------------------------------------------------------------------------

TOTALS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("amount_sum", T.DecimalType(38, 2))])


def customer_totals_table(spark: SparkSession, path: str, num_buckets: int = 64) -> KeyedTable:
    return KeyedTable(spark, path, TOTALS_SCHEMA, ["customer_id"], num_buckets=num_buckets)


def start_rfm_metrics(txns: DataFrame, table: KeyedTable, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch's cleaned rows into per-customer totals in ``table``.

    Totals (first and last date, row count, amount sum) merge by min, max
    and addition, so only the customers of a micro-batch are touched; the
    RFM metrics are derived from them on read.
    """
    clean = clean_transactions(txns)

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = customer_totals(batch).persist()
        table.upsert(delta, add_combine(["customer_id"], sums=["rows", "amount_sum"], mins=["first_date"],
                                        maxs=["last_date"]), batch_id)
        delta.unpersist()

    writer = clean.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return with_trigger(writer, trigger).start()


# --------------------------------------------------------------------------
# Cohort activity
# --------------------------------------------------------------------------

PURCHASE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("date", T.TimestampType()), T.StructField("sale_price", T.DecimalType(18, 2))])
PURCHASE_KEYS = ["order_id", "product_id", "quantity", "user_id", "date"]

USER_MONTH_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("month_start", T.TimestampType()),
    T.StructField("amount", T.DecimalType(38, 2))])


def purchases_table(spark: SparkSession, path: str) -> KeyedTable:
    # One user's purchases share a bucket, so their month rollup is local.
    return KeyedTable(spark, path, PURCHASE_SCHEMA, PURCHASE_KEYS, num_buckets=64, bucket_by=["user_id"])


def user_month_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, USER_MONTH_SCHEMA, ["user_id", "month_start"], num_buckets=64,
                      bucket_by=["user_id"])


def start_cohort_activity(items: DataFrame, orders: DataFrame, purchases: KeyedTable, user_months: KeyedTable,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep clean purchases and per-(user, month) amounts current as items arrive.

    Items meet the static order table on ``order_id``; a micro-batch's
    purchases merge into ``purchases`` keeping the lowest price per
    (order, product, quantity), and the month amounts of the users it
    touched are recomputed from their purchases. Cohorts are assigned on
    read, so a late first purchase moves its user's later months.
    """
    o = orders.filter((F.col("status") == COMPLETE) & F.col("user_id").isNotNull() & (F.col("num_of_item") > 0)) \
        .select("order_id", "user_id", F.col("created_at").alias("date"), F.col("num_of_item").alias("quantity"))
    paired = items.filter(F.col("sale_price") > 0).select("order_id", "product_id", "sale_price").join(o, "order_id")

    def merge(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy(*PURCHASE_KEYS).agg(F.min("sale_price").alias("sale_price")).persist()
        purchases.upsert(delta, add_combine(PURCHASE_KEYS, mins=["sale_price"]), batch_id)
        users = delta.select("user_id").distinct()
        touched = purchases.read(purchases.buckets(delta)).join(users, "user_id", "left_semi")
        rollup = touched.groupBy("user_id", F.date_trunc("month", "date").alias("month_start")).agg(
            F.sum(F.col("sale_price") * F.col("quantity")).cast("decimal(38,2)").alias("amount"))
        user_months.upsert(rollup, batch_id=batch_id)
        delta.unpersist()

    writer = paired.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return with_trigger(writer, trigger).start()


def cohort_activity_result(user_months: KeyedTable) -> DataFrame:
    um = user_months.read()
    first = um.groupBy("user_id").agg(F.min("month_start").alias("_first"))
    tagged = um.join(first, "user_id").select(
        period_label("_first").alias("cohort_date"), month_index("month_start", "_first").alias("index"),
        "user_id", "amount")
    return tagged.groupBy("cohort_date", "index").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("amount").cast("decimal(38,2)").alias("revenue"))


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _feed(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return read_feed(spark, table_path(source_dir, name), schema)


def transactions_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    folder = state_folder(spark, "stream_transactions_dedup", table_path(source_dir, "bank_transactions"))
    run_stream(start_transactions_dedup(_feed(spark, source_dir, "bank_transactions", BANK_TRANSACTIONS),
                                  f"{folder}/table", f"{folder}/checkpoint"))
    return loaded_rows(spark, f"{folder}/table", BANK_TRANSACTIONS).drop("_month")


def order_items_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    folder = state_folder(spark, "stream_order_items_load", table_path(source_dir, "shop_order_items"))
    run_stream(start_order_items_load(_feed(spark, source_dir, "shop_order_items", SHOP_ORDER_ITEMS),
                                f"{folder}/table", f"{folder}/checkpoint"))
    return loaded_rows(spark, f"{folder}/table", SHOP_ORDER_ITEMS).drop("_month")


def monthly_completed_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    folder = state_folder(spark, "stream_monthly_completed_orders", table_path(source_dir, "shop_orders"))
    table = month_user_table(spark, f"{folder}/table")
    run_stream(start_monthly_completed_orders(_feed(spark, source_dir, "shop_orders", SHOP_ORDERS), table,
                                        f"{folder}/checkpoint"))
    return monthly_completed_orders_result(table)


def daily_category_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    folder = state_folder(spark, "stream_daily_category_revenue", table_path(source_dir, "shop_order_items"),
                          table_path(source_dir, "shop_products"))
    table = daily_table(spark, f"{folder}/table")
    run_stream(start_daily_category_revenue(_feed(spark, source_dir, "shop_order_items", SHOP_ORDER_ITEMS),
                                      load(spark, source_dir, "shop_products"), table, f"{folder}/items",
                                      f"{folder}/checkpoint"))
    return table.read()


def rfm_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    folder = state_folder(spark, "stream_rfm_metrics", table_path(source_dir, "bank_transactions"))
    table = customer_totals_table(spark, f"{folder}/table")
    run_stream(start_rfm_metrics(_feed(spark, source_dir, "bank_transactions", BANK_TRANSACTIONS), table,
                           f"{folder}/checkpoint"))
    return metrics_from_totals(table.read())


def cohort_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    folder = state_folder(spark, "stream_cohort_activity", table_path(source_dir, "shop_order_items"),
                          table_path(source_dir, "shop_orders"))
    purchases = purchases_table(spark, f"{folder}/purchases")
    user_months = user_month_table(spark, f"{folder}/user_months")
    run_stream(start_cohort_activity(_feed(spark, source_dir, "shop_order_items", SHOP_ORDER_ITEMS),
                               load(spark, source_dir, "shop_orders"), purchases, user_months,
                               f"{folder}/checkpoint"))
    return cohort_activity_result(user_months)


# Final results the streams must reach, stated over the raw tables.
TRANSACTIONS_DEDUP_SQL = "SELECT DISTINCT * FROM bank_transactions"
ORDER_ITEMS_LOAD_SQL = "SELECT DISTINCT * FROM shop_order_items"
DAILY_CATEGORY_REVENUE_SQL = """
WITH i AS (SELECT DISTINCT * FROM shop_order_items)
SELECT strftime(i.created_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS dates, p.category AS product_category,
       count(*) AS items, CAST(coalesce(sum(i.sale_price), 0) AS DECIMAL(38,2)) AS revenue
FROM i JOIN shop_products p ON p.id = i.product_id GROUP BY 1, 2
"""
