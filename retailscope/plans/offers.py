"""What to offer a shop buyer next: the ways buyers take through the categories, and products for each of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.dates import ts_literal
from retailscope.operators.joins import HOT_ROWS, hot_keys, join_hot_split
from retailscope.plans.orders import COMPLETE
from retailscope.session import checkpoint_root, use_utc
from retailscope.sources.tables import load

MAX_BROADCAST_PATHS = 10_000

# --------------------------------------------------------------------------
# Paths through the categories
# --------------------------------------------------------------------------


def category_history(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``user_id``, ``category`` and ``at`` of every completed order's categories, each once."""
    completed = (orders.filter((F.col("status") == COMPLETE) & F.col("user_id").isNotNull())
                 .select("order_id", "user_id", F.col("created_at").alias("at")).distinct())
    catalogue = products.filter("category is not null").select(F.col("id").alias("product_id"), "category")
    held = items.select("order_id", "product_id").distinct().join(catalogue, "product_id").select("order_id", "category").distinct()
    return held.join(completed, "order_id").select("user_id", "category", "at").distinct()


def first_of_days(history: DataFrame) -> DataFrame:
    """Each buyer's first purchase (``next_at``) of a category on each day (``later``)."""
    return history.groupBy("user_id", F.to_date("at").alias("later"), "category").agg(F.min("at").alias("next_at"))


def next_purchases(history: DataFrame, since: DataFrame, days: DataFrame) -> DataFrame:
    """When each buyer next bought each category after the moments in ``since`` (``user_id``, ``at``).

    ``days`` are the ``first_of_days`` of ``history``. Moments meet single
    purchases of their own day only and one row per category of every later
    day, so an account with very many orders adds days, not orders, to each
    of its moments.
    """
    day = F.to_date("at").alias("day")
    bought = history.select("user_id", day, "category", F.col("at").alias("next_at"))
    moments = since.select("user_id", "at", day)
    same_day = moments.join(bought, ["user_id", "day"]).filter("next_at > at")
    later_day = moments.join(days, "user_id").filter("later > day")
    columns = ["user_id", "at", "category", "next_at"]
    return (same_day.select(columns).union(later_day.select(columns))
            .groupBy("user_id", "at", "category").agg(F.min("next_at").alias("next_at")))


def next_category_paths(history: DataFrame, least_buyers: int = 5, least_per_thousand: int = 1) -> DataFrame:
    """The category sequences that many buyers followed, one order after the other.

    ``history`` is that of ``category_history``. A buyer followed a path if
    its categories were bought in turn, each later than the one before;
    other purchases may lie between. Paths of two or more categories with at
    least ``least_buyers`` buyers and ``least_per_thousand`` per thousand of
    all buyers are returned, whatever their length.

    Paths grow by one category a round, and only frequent ones grow further,
    as a longer path never has more buyers. Of each buyer and path only the
    earliest moment at which it was complete is kept: whatever follows a
    later one follows that one too. A path that was complete with a buyer's
    last purchase ends there, so only the others look for a next purchase.
    """
    checkpoint_root(history.sparkSession)
    history = history.checkpoint()
    buyers = history.groupBy("user_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("purchases")).checkpoint()
    total = buyers.count()
    returned = buyers.filter("first < last").select("user_id", "first", "last")
    history = join_hot_split(history, returned, "user_id", hot=hot_keys(buyers, "user_id", "purchases")).checkpoint()
    later = history.filter("at > first").select("user_id", "category", "at")
    days = first_of_days(later).checkpoint()

    def enough(count: str) -> Column:
        return (F.col(count) >= least_buyers) & (F.col(count) * 1000 >= least_per_thousand * total)

    followed = history.groupBy("user_id", "last", F.array("category").alias("path")).agg(F.min("at").alias("at")).checkpoint()
    found = []
    while True:
        paths = followed.groupBy("path").agg(
            F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("at") < F.col("last")).alias("unfinished")).filter(
            enough("buyers")).checkpoint()
        found.append(paths)
        growing = paths.filter(enough("unfinished")).select("path")
        number = growing.count()
        if not number:
            break
        followed = followed.filter("at < last").join(
            F.broadcast(growing) if number <= MAX_BROADCAST_PATHS else growing, "path", "left_semi")
        steps = next_purchases(later, followed.select("user_id", "at").distinct(), days)
        followed = followed.join(steps, ["user_id", "at"]).select(
            "user_id", "last", F.concat("path", F.array("category")).alias("path"), F.col("next_at").alias("at")).checkpoint()
    return reduce(DataFrame.union, found).filter(F.size("path") > 1).select(
        F.array_join("path", " > ").alias("path"), "buyers", (F.col("buyers") / F.lit(total)).alias("share"))


def next_category_paths_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return next_category_paths(category_history(
        *[load(spark, source_dir, t) for t in ("shop_orders", "shop_order_items", "shop_products")]))


# --------------------------------------------------------------------------
# Products for each buyer
# --------------------------------------------------------------------------

def buyer_recommendations(orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: str = "2022-05-01",
                          offers: int = 10, prior: float = 1000.0, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The ``offers`` products to offer each buyer next, learnt from completed orders before ``cutoff``.

    Buyers who began with the same category form a group. Products are ranked
    per group by what its members bought after their first order, to which
    ``prior`` purchases in the proportions of the whole shop are added: a
    group differs from the best sellers only as far as it has the purchases
    to show it. A buyer gets the first products of the group's list that are
    new to them, and fewer than ``offers`` only if the catalogue has no more.

    Purchases are counted per buyer and product before anything is joined, so
    no buyer has more rows than the catalogue has products.
    """
    checkpoint_root(orders.sparkSession)
    completed = (orders.filter((F.col("status") == COMPLETE) & F.col("user_id").isNotNull()
                               & (F.col("created_at") < ts_literal(cutoff)))
                 .select("order_id", "user_id", F.col("created_at").alias("at")).distinct())
    catalogue = products.select(F.col("id").alias("product_id"), F.coalesce("category", F.lit("")).alias("category")).distinct()
    moments = items.select("id", "order_id", "product_id").distinct().join(completed, "order_id").groupBy(
        "user_id", "product_id", "at").agg(F.count(F.lit(1)).alias("n"))
    bought = join_hot_split(moments, catalogue, "product_id", min_rows=hot_rows).checkpoint()

    buyers = bought.groupBy("user_id").agg(F.min(F.struct("at", "product_id", "category")).alias("first"),
                                           F.collect_set("product_id").alias("owned"))
    began = buyers.select("user_id", F.col("first.at").alias("began"), F.col("first.category").alias("group"))
    later = join_hot_split(bought, began, "user_id", min_rows=hot_rows).filter("at > began").groupBy(
        "group", "product_id").agg(F.sum("n").alias("in_group"))
    overall = bought.groupBy("product_id").agg(F.sum("n").alias("in_shop"))
    shop = bought.agg(F.sum("n").alias("in_all"), F.collect_set("category").alias("groups"))  # one row
    score = F.coalesce("in_group", F.lit(0)) + prior * F.coalesce("in_shop", F.lit(0)) / F.col("in_all")
    ranked = (catalogue.select("product_id").crossJoin(F.broadcast(shop)).withColumn("group", F.explode("groups"))
              .join(overall, "product_id", "left").join(later, ["group", "product_id"], "left")
              .groupBy("group").agg(F.array_sort(F.collect_list(F.struct((-score).alias("order"), "product_id"))).alias("list"))
              .select("group", F.col("list.product_id").alias("list")))

    new = F.slice(F.array_except(F.slice("list", 1, F.size("owned") + offers), "owned"), 1, offers)
    return (buyers.select("user_id", F.col("first.category").alias("group"), "owned").join(ranked, "group")
            .select("user_id", F.posexplode(new).alias("place", "product_id"))
            .select("user_id", (F.col("place") + 1).cast("long").alias("rank"), "product_id"))


def buyer_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return buyer_recommendations(*[load(spark, source_dir, t) for t in ("shop_orders", "shop_order_items", "shop_products")])
