"""Looking ahead for the shop: category revenue of the coming months and each
buyer's chance of buying again.

Both learn only from rows created before a cut-off, which is filtered where
the tables are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.dates import ts_literal
from retailscope.session import checkpoint_root, use_utc
from retailscope.sources.tables import load

CUTOFF = "2022-05-01"
COMPLETE = "Complete"


def _months_from(ts: Column, cutoff: str) -> Column:
    """Calendar months from the cut-off's month, negative before it."""
    day = dt.date.fromisoformat(cutoff)
    return (F.year(ts) - day.year) * 12 + F.month(ts) - day.month


def category_revenue_forecast(items: DataFrame, products: DataFrame, cutoff: str = CUTOFF, months: int = 3,
                              history: int = 12) -> DataFrame:
    """Expected revenue of every category in the ``months`` months from ``cutoff`` on.

    The shop's total follows an exponential trend fitted to the last
    ``history`` months (by at most a factor of two a month), and each
    category takes the share it had over these months. Single categories are
    too noisy from month to month for a trend of their own. Items are summed
    per month and product first; what follows is as small as the catalogue.
    """
    checkpoint_root(items.sparkSession)
    catalogue = products.filter("category is not null").select(F.col("id").alias("product_id"), "category")
    monthly = (
        items.filter(F.col("created_at") < ts_literal(cutoff))
        .select("id", "product_id", "sale_price", _months_from(F.col("created_at"), cutoff).alias("month")).distinct()
        .groupBy("month", "product_id").agg(F.sum("sale_price").cast("double").alias("revenue"))
        .join(catalogue, "product_id")
        .groupBy("month", "category").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))).checkpoint()

    recent = F.col("month") >= -history
    totals = monthly.filter(recent).groupBy("month").agg(F.sum("revenue").alias("revenue")).filter("revenue > 0")
    log = F.log("revenue")
    trend = totals.agg(F.avg("month").alias("middle"), F.avg(log).alias("level"),
                       F.coalesce(F.regr_slope(log, F.col("month")), F.lit(0.0)).alias("growth"),
                       F.sum("revenue").alias("total"))
    shares = monthly.groupBy("category").agg(F.coalesce(F.sum(F.when(recent, F.col("revenue"))), F.lit(0.0)).alias("own"))
    growth = F.least(F.greatest("growth", F.log(F.lit(0.5))), F.log(F.lit(2.0)))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    expected = F.exp(F.col("level") + growth * (F.col("ahead") - F.col("middle"))) * F.col("own") / F.col("total")
    label = F.date_format(F.add_months(F.lit(cutoff).cast("date"), F.col("ahead")), "yyyy-MM")
    return (shares.crossJoin(F.broadcast(trend)).select("*", ahead)  # the trend is one row
            .select(label.alias("month"), "category", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast")))


def category_revenue_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return category_revenue_forecast(load(spark, source_dir, "shop_order_items"), load(spark, source_dir, "shop_products"))


# --------------------------------------------------------------------------
# Repeat purchases
# --------------------------------------------------------------------------

FEATURES = ["since_bought", "since_ordered", "since_first", "bought", "ordered", "lately", "since_signup", "age", "no_profile"]


def buyer_snapshots(orders: DataFrame, users: DataFrame, days: list[str], months: int = 3) -> DataFrame:
    """What was known of every buyer on each of ``days``, and whether they ``returned`` within ``months`` months.

    One aggregation serves all days: an order row is read once and counts for
    each day it lies before, or shortly after.
    """
    day, at = F.col("day"), F.col("created_at")
    before, complete = at < day, F.col("status") == COMPLETE
    seen = (
        orders.filter("user_id is not null").select("order_id", "user_id", "status", "created_at").distinct()
        .withColumn("day", F.explode(F.array(*[ts_literal(d) for d in days])))
        .filter(at < F.add_months(day, months).cast("timestamp")))

    def since(moment: Column) -> Column:
        return F.log1p(F.greatest(F.datediff(day, moment), F.lit(0)).cast("double"))

    buyers = seen.groupBy("day", "user_id").agg(
        F.max(F.when(before & complete, at)).alias("last_bought"), F.max(F.when(before, at)).alias("last_ordered"),
        F.min(F.when(before, at)).alias("first_ordered"), F.count_if(before & complete).alias("n_bought"),
        F.count_if(before).alias("n_ordered"), F.count_if(before & (F.datediff(day, at) <= 90)).alias("n_lately"),
        F.max((~before & complete).cast("double")).alias("returned")).filter("n_bought > 0")
    profiles = users.select(F.col("id").alias("user_id"), F.col("created_at").alias("signed_up"), F.col("age").alias("years"))
    known = F.coalesce(F.col("signed_up") < day, F.lit(False))
    return buyers.join(profiles, "user_id", "left").select(
        "day", "user_id", "returned", since(F.col("last_bought")).alias("since_bought"),
        since(F.col("last_ordered")).alias("since_ordered"), since(F.col("first_ordered")).alias("since_first"),
        F.log("n_bought").alias("bought"), F.log("n_ordered").alias("ordered"), F.log1p("n_lately").alias("lately"),
        F.when(known, since(F.col("signed_up"))).otherwise(0.0).alias("since_signup"),
        F.when(known, F.coalesce("years", F.lit(40))).otherwise(40).cast("double").alias("age"),
        (~known).cast("double").alias("no_profile"))


def repeat_purchase_prediction(orders: DataFrame, users: DataFrame, cutoff: str = CUTOFF,
                               learn_from: tuple[str, ...] = ("2022-02-01", "2021-11-01", "2021-08-01")) -> DataFrame:
    """Every buyer's chance of another completed order in the three months from ``cutoff`` on.

    A logistic regression learns from who came back after earlier days
    (``learn_from``, each at least three months before the cut-off) and is
    applied as a plain expression. Without any earlier buyers every chance is
    one half.
    """
    checkpoint_root(orders.sparkSession)
    past = F.col("created_at") < ts_literal(cutoff)
    buyers = buyer_snapshots(orders.filter(past), users.filter(past), [cutoff, *learn_from]).checkpoint()
    now = F.col("day") == ts_literal(cutoff)
    earlier = buyers.filter(~now)
    odds = F.lit(0.0)
    if not earlier.isEmpty():
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(earlier)
        model = LogisticRegression(labelCol="returned", regParam=0.001, maxIter=50).fit(rows)
        odds = sum((F.lit(float(w)) * F.col(f) for w, f in zip(model.coefficients, FEATURES)), F.lit(float(model.intercept)))
    return buyers.filter(now).select("user_id", (1 / (1 + F.exp(-odds))).alias("purchase_probability"))


def repeat_purchase_prediction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return repeat_purchase_prediction(load(spark, source_dir, "shop_orders"), load(spark, source_dir, "shop_users"))
