"""Prices over time and revenue by every combination of dimensions.

Items are taken once each: repeated feed rows are copies, and ``distinct`` over
fixed-width columns combines them before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.functions.dates import in_period, period_label, ts_literal
from retailscope.plans.sales import PERIOD
from retailscope.session import use_utc
from retailscope.sources.tables import load

DIMENSIONS = ["category", "country", "traffic_source"]


def with_previous_price(items: DataFrame) -> DataFrame:
    """Items with the ``previous_price`` of their product: that of the latest earlier item, NULL for the first.

    Earlier is by ``created_at``, then ``id``. A best seller may hold much of
    the table, so every product's history is cut into days, which are ordered
    by different tasks. The last item of a day is handed on to the product's
    next day as its first row, which keeps the days connected.
    """
    sold = items.select("product_id", "created_at", "id", "sale_price").distinct().withColumn(
        "day", F.to_date("created_at"))
    last = sold.groupBy("product_id", "day").agg(F.max(F.struct("created_at", "id", "sale_price")).alias("last"))
    days = Window.partitionBy("product_id").orderBy("day")  # one row per day
    handed_on = (last.withColumn("day", F.lead("day").over(days)).filter("day is not null")
                 .select("product_id", "last.*", "day", F.lit(True).alias("handed_on")))
    in_day = Window.partitionBy("product_id", "day").orderBy("created_at", "id")
    return (sold.withColumn("handed_on", F.lit(False)).unionByName(handed_on)
            .withColumn("previous_price", F.lag("sale_price").over(in_day))
            .filter(~F.col("handed_on")).drop("handed_on", "day"))


def price_change_effect(items: DataFrame, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Per UTC month: how many items sold below or above their product's previous price, and what that did.

    ``average_order_value`` is the mean price per item;
    ``average_at_previous_price`` is what it would have been had every item
    kept its product's previous price. Prices of 0 and NULL are no prices.
    Previous prices may be older than ``start``.
    """
    priced = with_previous_price(items.filter((F.col("sale_price") > 0) & (F.col("created_at") <= ts_literal(end))))
    price, before = F.col("sale_price"), F.col("previous_price")
    count = F.count(F.lit(1))
    return priced.filter(in_period("created_at", start, end)).groupBy(period_label("created_at").alias("month_year")).agg(
        count.alias("items"), F.count_if(price < before).alias("cut_items"), F.count_if(price > before).alias("raised_items"),
        (F.sum(price).cast("double") / count).alias("average_order_value"),
        (F.sum(F.coalesce(before, price)).cast("double") / count).alias("average_at_previous_price"))


def revenue_cube(items: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Items, revenue and buyers for every combination of category, country and traffic source, with all subtotals.

    ``totalled`` names the dimensions summed over (they are NULL); a missing
    value is a group of its own at every level. Country and source belong to
    the buyer, so once there is one row per buyer and category, and one per
    buyer over all categories, distinct buyers are plain counts: no level
    needs a distinct aggregation, and a heavy account is a few rows.
    """
    sold = items.select("id", "product_id", "user_id", "sale_price").distinct()
    per_product = sold.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("sale_price").alias("revenue"))
    catalogue = products.select(F.col("id").alias("product_id"), "category")
    choices = F.array(F.struct("category", F.lit(False).alias("all_categories")),
                      F.struct(F.lit(None).cast("string").alias("category"), F.lit(True).alias("all_categories")))
    per_buyer = (per_product.join(catalogue, "product_id", "left")
                 .select("user_id", "items", "revenue", F.explode(choices).alias("choice"))
                 .groupBy("user_id", "choice.category", "choice.all_categories")
                 .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue")))
    profiles = users.select(F.col("id").alias("user_id"), "country", "traffic_source")
    rows = per_buyer.join(profiles, "user_id", "left")
    fixed, free = ["all_categories", "category"], ["country", "traffic_source"]
    levels = rows.groupingSets([fixed + free, fixed + free[:1], fixed + free[1:], fixed], *fixed, *free).agg(
        F.sum("items").alias("items"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.count("user_id").alias("buyers"), *[F.grouping(c).alias(f"all_{c}") for c in free])
    totalled = F.concat_ws(",", F.when(F.col("all_categories"), "category"),
                           *[F.when(F.col(f"all_{c}") == 1, c) for c in free])
    return levels.select(totalled.alias("totalled"), *DIMENSIONS, "items", "revenue", "buyers")


def price_change_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return price_change_effect(load(spark, source_dir, "shop_order_items"))


def revenue_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_cube(*[load(spark, source_dir, t) for t in ("shop_order_items", "shop_products", "shop_users")])


PRICE_CHANGE_EFFECT_SQL = """
WITH i AS (SELECT DISTINCT id, product_id, created_at, sale_price FROM shop_order_items WHERE sale_price > 0),
p AS (SELECT *, lag(sale_price) OVER (PARTITION BY product_id ORDER BY created_at, id) AS earlier FROM i)
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month_year, count(*) AS items,
       count(*) FILTER (WHERE sale_price < earlier) AS cut_items, count(*) FILTER (WHERE sale_price > earlier) AS raised_items,
       CAST(sum(sale_price) AS DOUBLE) / count(*) AS average_order_value,
       CAST(sum(coalesce(earlier, sale_price)) AS DOUBLE) / count(*) AS average_at_previous_price
FROM p WHERE created_at BETWEEN TIMESTAMPTZ '2019-01-01 00:00:00+00' AND TIMESTAMPTZ '2022-04-30 00:00:00+00'
GROUP BY 1
"""

REVENUE_CUBE_SQL = """
WITH s AS (
  SELECT p.category, u.country, u.traffic_source, i.sale_price, i.user_id
  FROM (SELECT DISTINCT id, product_id, user_id, sale_price FROM shop_order_items) i
  LEFT JOIN shop_products p ON p.id = i.product_id LEFT JOIN shop_users u ON u.id = i.user_id)
SELECT concat_ws(',', CASE WHEN grouping(category) = 1 THEN 'category' END, CASE WHEN grouping(country) = 1 THEN 'country' END,
                 CASE WHEN grouping(traffic_source) = 1 THEN 'traffic_source' END) AS totalled,
       category, country, traffic_source, count(*) AS items, CAST(coalesce(sum(sale_price), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM s GROUP BY CUBE (category, country, traffic_source)
"""
