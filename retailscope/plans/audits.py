"""Data-quality audits and loads of the shop feeds.

The order and item feeds deliver repeated copies of rows (same key, same
values), late rows, missing values and references to unknown products.
These jobs report such rows, load clean tables next to a quarantine table,
and merge the order feed into a keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators.joins import hot_keys, join_hot_split, key_counts
from retailscope.operators.keyed import KeyedTable
from retailscope.session import state_folder, use_utc
from retailscope.sources.sinks import replace_table
from retailscope.sources.tables import SHOP_ORDERS, load, table_path

CANONICAL_STATUSES = ["Complete", "Shipped", "Processing", "Cancelled", "Returned"]
ITEM_COLUMNS = ["id", "order_id", "user_id", "product_id", "status", "created_at", "sale_price"]


def order_item_count_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose stated item count is NULL or differs from their distinct item rows."""
    o = orders.select("order_id", "num_of_item").dropDuplicates(["order_id"])
    counts = items.select("order_id", "id").groupBy("order_id").agg(F.count_distinct("id").alias("item_rows"))
    j = o.join(counts, "order_id", "left").withColumn("item_rows", F.coalesce("item_rows", F.lit(0)).cast("bigint"))
    return j.filter(F.col("num_of_item").isNull() | (F.col("num_of_item") != F.col("item_rows")))


ORDER_ITEM_COUNT_MISMATCH_SQL = """
WITH o AS (SELECT DISTINCT order_id, num_of_item FROM shop_orders),
c AS (SELECT order_id, count(DISTINCT id) AS item_rows FROM shop_order_items GROUP BY order_id)
SELECT o.order_id, o.num_of_item, CAST(coalesce(c.item_rows, 0) AS BIGINT) AS item_rows
FROM o LEFT JOIN c ON o.order_id = c.order_id
WHERE o.num_of_item IS NULL OR o.num_of_item <> coalesce(c.item_rows, 0)
"""


def orphan_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct item rows whose product id is not in the catalogue.

    The anti join sends a best-selling product's rows through a broadcast of
    its catalogue row instead of one shuffle partition.
    """
    known = products.select(F.col("id").alias("product_id")).dropDuplicates(["product_id"])
    # Copies of a row are identical, so ``distinct`` keeps one per id.
    return join_hot_split(items.select(*ITEM_COLUMNS), known, "product_id", "left_anti") \
        .distinct().select(*ITEM_COLUMNS)


ORPHAN_ORDER_ITEMS_SQL = """
SELECT DISTINCT * FROM shop_order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = i.product_id)
"""


def item_checks(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct item id with its row count and the checks it fails.

    The feed is reduced to one row per id first, then looked up against the
    catalogue and the distinct order ids with two left joins; the result
    carries ``reasons``, an array of failed checks. Copies of an item row are
    identical, so grouping on all its columns gives one row per id; with
    only the count as aggregate it stays a hash aggregate that combines
    copies on each executor before the shuffle (taking ``first`` of the text
    columns would turn it into a sort of the whole feed).
    """
    per_id = items.groupBy(*ITEM_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    known_products = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_has_product")) \
        .dropDuplicates(["product_id"])
    known_orders = orders.select("order_id").distinct().withColumn("_has_order", F.lit(True))
    hot = hot_keys(key_counts(items, "product_id"), "product_id", "_rows")
    j = join_hot_split(per_id, known_products, "product_id", "left", hot=hot).join(known_orders, "order_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("sale_price").isNull() | (F.col("sale_price") <= 0), F.lit("bad_price")),
        F.when(F.col("_has_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("_has_order").isNull(), F.lit("unknown_order")),
        F.when(F.col("n") > 1, F.lit("repeated")),
    ))
    return j.select(*ITEM_COLUMNS, "n", reasons.alias("reasons"))


def order_items_quarantine(items: DataFrame, orders: DataFrame, products: DataFrame,
                           clean_table: str = "shop_items_clean",
                           quarantine_table: str = "shop_items_quarantine") -> DataFrame:
    """Load the item feed into a clean table and a quarantine table of ``(id, reason, n)``.

    The clean table holds each distinct item id that has a valid price, a
    known product and a known order, once; repeats collapse into it. The
    quarantine table holds one row per item id and failed check (a repeated
    id is reported as ``repeated`` even when it is otherwise clean). The raw
    feed is not changed. Returns the quarantine table.
    """
    checked = item_checks(items, orders, products).checkpoint()
    blocking = F.filter(F.col("reasons"), lambda r: r != F.lit("repeated"))
    replace_table(checked.filter(F.size(blocking) == 0).select(*ITEM_COLUMNS), clean_table)
    quarantine = checked.select("id", F.explode("reasons").alias("reason"), "n")
    return replace_table(quarantine, quarantine_table)


ORDER_ITEMS_QUARANTINE_SQL = """
WITH d AS (SELECT id, count(*) AS n, any_value(sale_price) AS sale_price, any_value(product_id) AS product_id,
                  any_value(order_id) AS order_id FROM shop_order_items GROUP BY id)
SELECT id, 'bad_price' AS reason, n FROM d WHERE sale_price IS NULL OR sale_price <= 0
UNION ALL SELECT id, 'unknown_product', n FROM d WHERE product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
UNION ALL SELECT id, 'unknown_order', n FROM d WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT id, 'repeated', n FROM d WHERE n > 1
"""


def order_status_audit(orders: DataFrame) -> DataFrame:
    """Distinct orders per raw status value, flagging values outside the canonical five."""
    return orders.groupBy("status").agg(F.count_distinct("order_id").alias("orders")).withColumn(
        "canonical", F.coalesce(F.col("status").isin(CANONICAL_STATUSES), F.lit(False)))


ORDER_STATUS_AUDIT_SQL = """
SELECT status, count(DISTINCT order_id) AS orders,
       coalesce(status IN ('Complete', 'Shipped', 'Processing', 'Cancelled', 'Returned'), false) AS canonical
FROM shop_orders GROUP BY status
"""


def orders_feed_merge(feed: DataFrame, target: KeyedTable) -> DataFrame:
    """Upsert the order feed into ``target`` keyed by ``order_id`` and return its contents.

    Repeated deliveries of an order are identical, so the feed is reduced to
    one row per key (``distinct``, a hash aggregate) before the merge;
    existing keys are replaced and new ones inserted. Merging the same feed
    again changes nothing.
    """
    latest = feed.distinct()
    target.upsert(latest)
    return target.read()


ORDERS_FEED_MERGE_SQL = "SELECT DISTINCT * FROM shop_orders"


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def order_item_count_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return order_item_count_mismatch(load(spark, source_dir, "shop_orders"), load(spark, source_dir, "shop_order_items"))


def orphan_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return orphan_order_items(load(spark, source_dir, "shop_order_items"), load(spark, source_dir, "shop_products"))


def order_items_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    from retailscope.session import checkpoint_root
    checkpoint_root(spark)
    return order_items_quarantine(load(spark, source_dir, "shop_order_items"), load(spark, source_dir, "shop_orders"),
                                  load(spark, source_dir, "shop_products"))


def order_status_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return order_status_audit(load(spark, source_dir, "shop_orders"))


def orders_feed_merge_job(spark: SparkSession, source_dir: str, target_path: str | None = None) -> DataFrame:
    """Merge the order feed into a keyed orders table (kept in the job's state folder)."""
    use_utc(spark)
    feed_path = table_path(source_dir, "shop_orders")
    path = target_path or state_folder(spark, "orders_table", feed_path)
    target = KeyedTable(spark, path, SHOP_ORDERS, keys=["order_id"])
    return orders_feed_merge(load(spark, source_dir, "shop_orders"), target)
