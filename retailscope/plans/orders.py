"""Reports on whole orders: the sales table, net order value, products bought
together and the value of sign-up channels.

The feeds repeat rows; copies are identical, so ``distinct`` over the columns
a report needs keeps one of each and stays a hash aggregate that combines
copies before the shuffle. The ``*_SQL`` constants state the same results in
plain SQL (DuckDB dialect over views named after the tables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import period_label
from retailscope.operators.joins import HOT_ROWS, hot_keys, join_hot_split, key_counts
from retailscope.operators.stats import exact_quantiles
from retailscope.plans.audits import CANONICAL_STATUSES
from retailscope.session import checkpoint_root, use_utc
from retailscope.sources.sinks import replace_table
from retailscope.sources.tables import load

COMPLETE = "Complete"


def canonical_status(status: Column | str) -> Column:
    """One of the five canonical statuses where only case or edge spaces differ; other text stays."""
    c = F.col(status) if isinstance(status, str) else status
    tidy = F.initcap(F.trim(c))
    return F.when(tidy.isin(CANONICAL_STATUSES), tidy).otherwise(c)


# --------------------------------------------------------------------------
# Sales table
# --------------------------------------------------------------------------

def sales_facts(items: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame,
                hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every item sold once, with its order, product and buyer.

    All lookups are left joins on keys that are unique there, so no item is
    lost or doubled; what is unknown is NULL. Buyers are looked up per order,
    not per item. Best sellers and reseller accounts with at least
    ``hot_rows`` rows meet their lookup row by broadcast.
    """
    buyers = users.select(F.col("id").alias("user_id"), "gender", "age", "country", "traffic_source")
    known_orders = orders.select("order_id", "user_id", F.col("created_at").alias("ordered_at"),
                                 canonical_status("status").alias("order_status")).distinct()
    bought = join_hot_split(known_orders, buyers, "user_id", "left",
                            hot=hot_keys(key_counts(orders, "user_id"), "user_id", "_rows", hot_rows))
    catalogue = products.select(F.col("id").alias("product_id"), "cost", F.col("name").alias("product_name"), "category")
    sold = items.select(F.col("id").alias("item_id"), "order_id", "product_id", "sale_price",
                        canonical_status("status").alias("item_status")).distinct()
    described = join_hot_split(sold, catalogue, "product_id", "left",
                               hot=hot_keys(key_counts(items, "product_id"), "product_id", "_rows", hot_rows))
    return described.join(bought, "order_id", "left").select(
        "item_id", "order_id", "user_id", "product_id", "ordered_at", "order_status", "item_status", "sale_price",
        "cost", (F.col("sale_price") - F.col("cost")).cast("decimal(38,4)").alias("margin"), "product_name",
        "category", "gender", "age", "country", "traffic_source")


def sales_fact_load_job(spark: SparkSession, source_dir: str, table: str = "shop_sales") -> DataFrame:
    """Build the sales table from the raw feeds and write it as ``table``."""
    use_utc(spark)
    items, orders, products, users = (load(spark, source_dir, t) for t in
                                      ("shop_order_items", "shop_orders", "shop_products", "shop_users"))
    return replace_table(sales_facts(items, orders, products, users), table)


def _canonical_sql(column: str) -> str:
    whens = " ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in CANONICAL_STATUSES)
    return f"CASE lower(trim({column})) {whens} ELSE {column} END"


SALES_FACT_SQL = f"""
SELECT i.id AS item_id, i.order_id, o.user_id, i.product_id, o.created_at AS ordered_at,
       {_canonical_sql('o.status')} AS order_status, {_canonical_sql('i.status')} AS item_status, i.sale_price, p.cost,
       CAST(i.sale_price - p.cost AS DECIMAL(38,4)) AS margin, p.name AS product_name, p.category,
       u.gender, u.age, u.country, u.traffic_source
FROM (SELECT DISTINCT id, order_id, product_id, status, sale_price FROM shop_order_items) i
LEFT JOIN (SELECT DISTINCT order_id, user_id, status, created_at FROM shop_orders) o ON o.order_id = i.order_id
LEFT JOIN shop_products p ON p.id = i.product_id
LEFT JOIN shop_users u ON u.id = o.user_id
"""


# --------------------------------------------------------------------------
# Net order value
# --------------------------------------------------------------------------

def net_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: the value of its items, less the cancelled and the returned ones.

    The status of each item decides, not the order's. An order is partly
    returned when some of its items came back and others did not.
    """
    price = F.coalesce("sale_price", F.lit(0).cast("decimal(18,2)"))
    returned = F.coalesce(F.col("status") == "Returned", F.lit(False))
    values = (
        items.select("id", "order_id", "sale_price", canonical_status("status").alias("status")).distinct()
        .groupBy("order_id").agg(
            F.sum(price).alias("gross"), F.sum(F.when(F.col("status") == "Cancelled", price)).alias("cancelled"),
            F.sum(F.when(returned, price)).alias("returned"),
            (F.max(returned) & ~F.min(returned)).alias("partly_returned")))
    known = orders.select("order_id").distinct().join(values, "order_id", "left")
    gross, cancelled, back = (F.coalesce(c, F.lit(0)).cast("decimal(38,2)") for c in ("gross", "cancelled", "returned"))
    return known.select("order_id", gross.alias("gross"), cancelled.alias("cancelled"), back.alias("returned"),
                        (gross - cancelled - back).cast("decimal(38,2)").alias("net"),
                        F.coalesce("partly_returned", F.lit(False)).alias("partly_returned"))


def net_order_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return net_order_value(load(spark, source_dir, "shop_orders"), load(spark, source_dir, "shop_order_items"))


NET_ORDER_VALUE_SQL = """
WITH i AS (SELECT DISTINCT id, order_id, lower(trim(status)) AS status, coalesce(sale_price, 0) AS price
           FROM shop_order_items),
v AS (SELECT o.order_id, coalesce(sum(price), 0) AS gross,
             coalesce(sum(price) FILTER (WHERE status = 'cancelled'), 0) AS cancelled,
             coalesce(sum(price) FILTER (WHERE status = 'returned'), 0) AS returned,
             count(*) FILTER (WHERE status = 'returned') AS n_returned, count(i.id) AS n
      FROM (SELECT DISTINCT order_id FROM shop_orders) o LEFT JOIN i ON i.order_id = o.order_id GROUP BY o.order_id)
SELECT order_id, gross, cancelled, returned, gross - cancelled - returned AS net,
       n_returned > 0 AND n_returned < n AS partly_returned FROM v
"""


# --------------------------------------------------------------------------
# Products bought together
# --------------------------------------------------------------------------

def also_bought_products(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5,
                         status: str = COMPLETE) -> DataFrame:
    """For every product, the ``k`` others most often in the same completed order.

    An order becomes one basket of distinct products, and a basket gives each
    pair of its products once, a product with itself included: that pair
    counts the orders which hold the product. Pairs are counted before they
    are shuffled, and only the counts (at most the square of the catalogue)
    meet the catalogue and are ranked, so a best seller's many orders never
    come together in one task.
    """
    completed = orders.filter(F.col("status") == status).select("order_id")
    baskets = (items.select("order_id", "product_id").filter("product_id is not null")
               .join(completed, "order_id", "left_semi")
               .groupBy("order_id").agg(F.collect_set("product_id").alias("basket")))
    pairs = (baskets.select("basket", F.explode("basket").alias("a"))
             .select("a", F.explode(F.filter("basket", lambda b: b >= F.col("a"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    directed = pairs.select(F.explode(F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b", "n"))).otherwise(
        F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n")))).alias("p"))
    named = products.select(F.col("id").alias("other_product_id"), F.col("name").alias("other_name"))
    known = (directed.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("other_product_id"),
                             F.col("p.n").alias("orders_together"))
             .join(named, "other_product_id")
             .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    itself = F.col("product_id") == F.col("other_product_id")
    order = Window.partitionBy("product_id").orderBy(itself.desc(), F.desc("orders_together"), "other_product_id")
    ranked = known.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    held = F.max(F.when(itself, F.col("orders_together"))).over(Window.partitionBy("product_id"))
    return ranked.withColumn("held", held).filter(~itself).select(
        "product_id", (F.col("place") - 1).cast("bigint").alias("rank"), "other_product_id", "other_name",
        "orders_together", (F.col("orders_together") / F.col("held")).alias("share"))


def also_bought_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return also_bought_products(*(load(spark, source_dir, t) for t in
                                  ("shop_orders", "shop_order_items", "shop_products")))


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM shop_order_items i
           WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Complete')
             AND i.product_id IN (SELECT id FROM shop_products)),
t AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, other_product_id) AS rank FROM t)
SELECT r.product_id, r.rank, r.other_product_id, p.name AS other_name, r.n AS orders_together,
       r.n / (SELECT count(*) FROM b WHERE b.product_id = r.product_id) AS share
FROM r JOIN shop_products p ON p.id = r.other_product_id WHERE r.rank <= 5
"""


# --------------------------------------------------------------------------
# Value of sign-up channels
# --------------------------------------------------------------------------

def acquisition_channel_value(users: DataFrame, orders: DataFrame, items: DataFrame,
                              status: str = COMPLETE) -> DataFrame:
    """Per sign-up month and traffic source: users won, buyers among them and what they spent.

    Completed orders are summed per user before they meet the users, so an
    account with very many orders is one row in that join.
    """
    completed = orders.filter((F.col("status") == status) & F.col("user_id").isNotNull()) \
        .select("order_id", "user_id").distinct()
    paid = items.select("id", "order_id", "sale_price").distinct().groupBy("order_id").agg(F.sum("sale_price").alias("paid"))
    spent = completed.join(paid, "order_id", "left").groupBy(F.col("user_id").alias("id")).agg(F.sum("paid").alias("spent"),
                                                                                   F.lit(1).alias("bought"))
    users_won, revenue = F.col("users"), F.col("revenue").cast("double")
    return (
        users.select("id", "traffic_source", period_label("created_at").alias("signup_month")).join(spent, "id", "left")
        .groupBy("signup_month", "traffic_source").agg(
            F.count(F.lit(1)).alias("users"), F.count("bought").alias("buyers"),
            F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
        .select("*", (F.col("buyers") / users_won).alias("conversion_rate"),
                (revenue / users_won).alias("revenue_per_user"))
    )


def acquisition_channel_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return acquisition_channel_value(*(load(spark, source_dir, t) for t in
                                       ("shop_users", "shop_orders", "shop_order_items")))


ACQUISITION_CHANNEL_VALUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders WHERE status = 'Complete' AND user_id IS NOT NULL),
s AS (SELECT o.user_id, sum(i.sale_price) AS spent
      FROM o LEFT JOIN (SELECT DISTINCT id, order_id, sale_price FROM shop_order_items) i ON i.order_id = o.order_id
      GROUP BY o.user_id)
SELECT strftime(u.created_at AT TIME ZONE 'UTC', '%Y-%m') AS signup_month, u.traffic_source, count(*) AS users,
       count(s.user_id) AS buyers, coalesce(sum(s.spent), 0) AS revenue, count(s.user_id) / count(*) AS conversion_rate,
       CAST(coalesce(sum(s.spent), 0) AS DOUBLE) / count(*) AS revenue_per_user
FROM shop_users u LEFT JOIN s ON s.user_id = u.id GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Delivery times
# --------------------------------------------------------------------------

def delivery_times(orders: DataFrame, users: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per order month and buyer's country: orders, delivered ones, and median and 95th percentile of the hours taken.

    Every order counts once, whatever its status. Percentiles are exact over
    the orders that have both times, NULL without any. Equal durations of a
    month and country are counted together, and the counts are ranked in
    parallel, so no task holds the orders of a large country.
    """
    checkpoint_root(orders.sparkSession)
    seconds = {name: F.unix_micros(f"{name}_at") - F.unix_micros("created_at") for name in ("shipped", "delivered")}
    known = orders.select("order_id", "user_id", period_label("created_at").alias("month"),
                          *[c.alias(name) for name, c in seconds.items()]).distinct()
    place = join_hot_split(known, users.select(F.col("id").alias("user_id"), "country"), "user_id", "left",
                           hot=hot_keys(key_counts(orders, "user_id"), "user_id", "_rows", hot_rows))
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("taken")) for name in seconds])
    values = (place.select("month", "country", F.explode(measures).alias("m")).groupBy("month", "country", "m.measure", "m.taken")
              .agg(F.count(F.lit(1)).alias("orders")).checkpoint())
    counts = values.filter("measure = 'delivered'").groupBy("month", "country").agg(
        F.sum("orders").alias("orders"), F.sum(F.when(F.col("taken").isNotNull(), F.col("orders")).otherwise(0)).alias("delivered"))
    quantiles = exact_quantiles(values.filter("taken is not null"), ["month", "country", "measure"], "taken", "orders",
                                {"median": 0.5, "p95": 0.95})
    hours = [(F.max(F.when(F.col("measure") == name, F.col(q))) / 3.6e9).alias(f"{q}_hours_to_{verb}")
             for name, verb in (("shipped", "ship"), ("delivered", "deliver")) for q in ("median", "p95")]
    wide = quantiles.groupBy(F.col("month").alias("m"), F.col("country").alias("c")).agg(*hours)
    same = (F.col("month") == F.col("m")) & F.col("country").eqNullSafe(F.col("c"))
    return counts.join(wide, same, "left").drop("m", "c")


def delivery_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return delivery_times(load(spark, source_dir, "shop_orders"), load(spark, source_dir, "shop_users"))


DELIVERY_TIMES_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at, shipped_at, delivered_at FROM shop_orders),
t AS (SELECT strftime(o.created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, u.country,
             (epoch_us(o.shipped_at) - epoch_us(o.created_at)) / 3.6e9 AS ship,
             (epoch_us(o.delivered_at) - epoch_us(o.created_at)) / 3.6e9 AS deliver
      FROM o LEFT JOIN shop_users u ON u.id = o.user_id)
SELECT month, country, count(*) AS orders, count(deliver) AS delivered, quantile_cont(ship, 0.5) AS median_hours_to_ship,
       quantile_cont(ship, 0.95) AS p95_hours_to_ship, quantile_cont(deliver, 0.5) AS median_hours_to_deliver,
       quantile_cont(deliver, 0.95) AS p95_hours_to_deliver
FROM t GROUP BY month, country
"""
