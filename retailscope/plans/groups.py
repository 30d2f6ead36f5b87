"""Groups that the data itself forms: customers of like behaviour, and categories bought together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.plans.orders import COMPLETE
from retailscope.plans.rfm import SEGMENT_CELLS, rfm_scores_since_last, segment_of
from retailscope.plans.transactions import clean_transactions
from retailscope.session import checkpoint_root, use_utc
from retailscope.sources.sinks import replace_table
from retailscope.sources.tables import load

MEASURES = ["recency", "frequency", "monetary"]


def customer_clusters(scores: DataFrame, groups: int = len(SEGMENT_CELLS), seeds: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Customers grouped by recency, frequency and monetary alone, beside the segment that the fixed map gives them.

    ``scores`` are those of ``rfm_scores_since_last``. The measures are taken
    as ln(1 + x), so that heavy accounts do not form all groups, and scaled
    to mean 0 and deviation 1. Of one clustering per seed, the tightest is
    taken. ``cluster`` runs from 1 to at most ``groups``;
    the numbers have no order.
    """
    logs = scores.select("customer_id", segment_of(F.col("rfm_cell")).alias("rfm_segment"),
                         *[F.log1p(F.col(m).cast("double")).alias(m) for m in MEASURES])
    spread = logs.agg(*[f(m).alias(f"{name}_{m}") for m in MEASURES for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    if spread["mean_recency"] is None:
        return logs.select("customer_id", F.lit(1).cast("long").alias("cluster"), "rfm_segment")
    scaled = logs.select("customer_id", "rfm_segment", *[
        ((F.col(m) - spread[f"mean_{m}"]) / (spread[f"std_{m}"] or 1.0)).alias(m) for m in MEASURES])
    checkpoint_root(scores.sparkSession)
    rows = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(scaled).checkpoint()
    models = [KMeans(k=groups, seed=seed, maxIter=40, initSteps=5).fit(rows) for seed in seeds]
    model = min(models, key=lambda m: m.summary.trainingCost)
    return model.transform(rows).select("customer_id", (F.col("prediction") + 1).cast("long").alias("cluster"), "rfm_segment")


def buyer_baskets(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per buyer with completed orders: the set of known categories bought, as ``basket``.

    Pairs of buyer and category are reduced before they are gathered, so a
    basket is no longer than the list of categories.
    """
    completed = orders.filter((F.col("status") == COMPLETE) & F.col("user_id").isNotNull()).select("order_id", "user_id").distinct()
    bought = items.select("order_id", "product_id").distinct().join(completed, "order_id").select("user_id", "product_id").distinct()
    catalogue = products.filter("category is not null").select(F.col("id").alias("product_id"), "category")
    return bought.join(catalogue, "product_id").groupBy("user_id").agg(F.collect_set("category").alias("basket"))


def basket_rules(baskets: DataFrame, least_buyers: int = 5, least_per_thousand: int = 2) -> DataFrame:
    """Which further category goes with two or more that a buyer combines.

    One row per rule whose categories are all in the baskets of at least
    ``least_buyers`` buyers and of ``least_per_thousand`` per thousand.
    ``confidence`` is the share of the combination's buyers who also bought
    the further category, ``lift`` that share against all buyers'.
    """
    checkpoint_root(baskets.sparkSession)
    baskets = baskets.select("basket").checkpoint()
    total = baskets.count()
    least = max(least_buyers, -(-total * least_per_thousand // 1000))
    # Half a buyer less, as the share is multiplied again and rounded up.
    share = min((least - 0.5) / max(total, 1), 1.0)
    rules = FPGrowth(itemsCol="basket", minSupport=share, minConfidence=0.0).fit(baskets).associationRules
    buyers = F.round(F.col("support") * total).cast("long")
    return rules.filter(F.size("antecedent") >= 2).select(
        F.array_join(F.array_sort("antecedent"), " + ").alias("combination"), F.col("consequent")[0].alias("also_bought"),
        buyers.alias("buyers"), "confidence", "lift").filter(F.col("buyers") >= least)


def customer_clusters_job(spark: SparkSession, source_dir: str, table: str = "customers_per_cluster") -> DataFrame:
    """Clusters of all bank customers; writes how many of each cluster are in which segment as ``table``."""
    use_utc(spark)
    checkpoint_root(spark)
    scores = rfm_scores_since_last(clean_transactions(load(spark, source_dir, "bank_transactions")))
    found = customer_clusters(scores).checkpoint()
    replace_table(found.groupBy("cluster", "rfm_segment").agg(F.count(F.lit(1)).alias("customers")), table)
    return found


def basket_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_rules(buyer_baskets(*[load(spark, source_dir, t) for t in ("shop_orders", "shop_order_items", "shop_products")]))
