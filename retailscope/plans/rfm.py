"""RFM (recency, frequency, monetary) metrics, quintile scores and segments
for bank customers, plus the intended and approximate variants.

The reported metrics keep their established definitions: recency is the
span from a customer's first to last transaction with every digit 0 of the
day count written as 1, and monetary is the *mean* amount rounded to a
whole number. ``rfm_scores_since_last`` computes the textbook metrics.

Quintiles are exact ``ntile(5)`` results with ties broken by customer id.
They are computed by ``global_ntiles``, which ranks in parallel range
partitions; a plain ``ntile() OVER (ORDER BY ...)`` would pull every customer
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.functions.text import rounded_ratio, zero_digits_to_one
from retailscope.operators.ranking import global_ntiles
from retailscope.plans.transactions import (clean_transactions, duplicate_transaction_ids,
                                            gender_and_birth_date_audit)
from retailscope.session import use_utc
from retailscope.sources.sinks import recreate_table, replace_table
from retailscope.sources.tables import load

# Segment names and the score cells (recency, frequency, monetary digits)
# assigned to each, as the established segment map lists them. The 125
# cells each belong to exactly one segment.
SEGMENT_CELLS = {
    "Champions": ["555", "554", "544", "545", "454", "455", "445"],
    "Loyal Customers": ["543", "444", "435", "355", "354", "345", "344", "335"],
    "Potential Loyalist": ["553", "551", "552", "541", "542", "533", "532", "531", "452", "451", "442", "441",
                           "431", "453", "433", "432", "423", "353", "352", "351", "342", "341", "333", "323"],
    "Recent Customers": ["512", "511", "422", "421", "412", "411", "311"],
    "Promising": ["525", "524", "523", "522", "521", "515", "514", "513",
                  "425", "424", "413", "414", "415", "315", "314", "313"],
    "Customers Needing Attention": ["535", "534", "443", "434", "343", "334", "325", "324"],
    "About To Sleep": ["331", "321", "312", "221", "213"],
    "At Risk": ["255", "254", "245", "244", "253", "252", "243", "242", "235", "234", "225",
                "224", "153", "152", "145", "143", "142", "135", "134", "133", "125", "124"],
    "Cannot Lose Them": ["155", "154", "144", "214", "215", "115", "114", "113"],
    "Hibernating": ["332", "322", "231", "241", "251", "233", "232",
                    "223", "222", "132", "123", "122", "212", "211"],
    "Lost": ["111", "112", "121", "131", "141", "151"],
}
OTHER_SEGMENT = "Other"

RFM_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("recency", T.DecimalType(18, 0)),
    T.StructField("frequency", T.DecimalType(18, 0)),
    T.StructField("monetary", T.DecimalType(18, 0)),
])


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer: first and last transaction date, row count and amount sum."""
    return clean.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"), F.sum("transaction_amount_inr").alias("amount_sum"))


def metrics_from_totals(totals: DataFrame, recency: str = "span", as_of: str = "2022-01-01",
                        zero_days: str = "digits", monetary: str = "mean", keep: tuple[str, ...] = ()) -> DataFrame:
    """The reported RFM metrics from per-customer totals.

    By default: recency is the first-to-last day span with every digit 0
    written as 1; frequency is the row count; monetary is the mean amount
    rounded to a whole number (halves away from zero, computed exactly in
    integers). Options give the apparent intent: ``recency='since_last'``
    counts days from the last transaction to ``as_of`` (score it with
    ``recency_ascending=False``); ``zero_days='floor'`` turns only a 0-day
    count into 1 (``greatest(days, 1)``); ``monetary='sum'`` is the total
    amount rounded the same way. ``keep`` names totals to carry along.
    """
    if recency == "span":
        days = F.datediff("last_date", "first_date")
    elif recency == "since_last":
        days = F.datediff(F.lit(as_of).cast("date"), F.col("last_date"))
    else:
        raise ValueError(f"recency must be 'span' or 'since_last', not {recency!r}")
    if zero_days == "digits":
        rec = zero_digits_to_one(days)
    elif zero_days == "floor":
        rec = F.greatest(days, F.lit(1))
    else:
        raise ValueError(f"zero_days must be 'digits' or 'floor', not {zero_days!r}")
    if monetary not in ("mean", "sum"):
        raise ValueError(f"monetary must be 'mean' or 'sum', not {monetary!r}")
    cents = (F.col("amount_sum") * 100).cast("decimal(38,0)")
    den = F.col("rows") * 100 if monetary == "mean" else F.lit(100)
    return totals.select(
        "customer_id",
        rec.cast("decimal(18,0)").alias("recency"),
        F.col("rows").cast("decimal(18,0)").alias("frequency"),
        rounded_ratio(cents, den, 1).cast("decimal(18,0)").alias("monetary"), *keep,
    )


def rfm_metrics(clean: DataFrame, **options) -> DataFrame:
    """Per customer: the reported recency, frequency and monetary values (options as ``metrics_from_totals``)."""
    return metrics_from_totals(customer_totals(clean), **options)


_CLEAN_SQL = """
WITH c AS (SELECT * FROM bank_transactions
  WHERE cust_gender IS NOT NULL AND cust_gender <> 'T'
    AND customer_id IS NOT NULL AND customer_dob IS NOT NULL AND cust_location IS NOT NULL
    AND cust_account_balance IS NOT NULL AND transaction_date IS NOT NULL AND transaction_time IS NOT NULL
    AND transaction_amount_inr IS NOT NULL
    AND CAST(customer_dob AS DATE) BETWEEN DATE '1920-01-01' AND DATE '2023-01-01')
"""

RFM_METRICS_SQL = _CLEAN_SQL + """
SELECT customer_id,
  CAST(replace(CAST(max(transaction_date) - min(transaction_date) AS VARCHAR), '0', '1') AS DECIMAL(18,0)) AS recency,
  CAST(count(*) AS DECIMAL(18,0)) AS frequency,
  CAST(sign(sum(transaction_amount_inr)) * ((abs(CAST(sum(transaction_amount_inr) * 100 AS HUGEINT)) * 2 + count(*) * 100)
       // (count(*) * 200)) AS DECIMAL(18,0)) AS monetary
FROM c GROUP BY customer_id
"""


def scored_metrics(metrics: DataFrame, n: int = 5, recency_ascending: bool = True) -> DataFrame:
    """``metrics`` with the ascending quintile of each (ties broken by customer id) and the cell text.

    ``recency_ascending=False`` tiles recency from the largest value, so
    that days since the last transaction give the most recent customers 5.
    """
    scored = global_ntiles(metrics, [
        ([("recency", recency_ascending), ("customer_id", True)], n, "rfm_recency"),
        ([("frequency", True), ("customer_id", True)], n, "rfm_frequency"),
        ([("monetary", True), ("customer_id", True)], n, "rfm_monetary"),
    ])
    cell = F.concat(*[F.col(c).cast("string") for c in ("rfm_recency", "rfm_frequency", "rfm_monetary")])
    return scored.withColumn("rfm_cell", cell)


def rfm_scores(metrics: DataFrame, n: int = 5, recency_ascending: bool = True) -> DataFrame:
    """The scores of ``scored_metrics`` without the metrics."""
    return scored_metrics(metrics, n, recency_ascending).select(
        "customer_id", "rfm_recency", "rfm_frequency", "rfm_monetary", "rfm_cell")


RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
s AS (SELECT customer_id,
        CAST(ntile(5) OVER (ORDER BY recency, customer_id) AS BIGINT) AS rfm_recency,
        CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS BIGINT) AS rfm_frequency,
        CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS BIGINT) AS rfm_monetary FROM m)
SELECT *, CAST(rfm_recency AS VARCHAR) || CAST(rfm_frequency AS VARCHAR) || CAST(rfm_monetary AS VARCHAR) AS rfm_cell
FROM s
"""


def segment_of(cell) -> F.Column:
    """The segment name of a three-digit RFM cell (``Other`` outside the map)."""
    expr = None
    for name, cells in SEGMENT_CELLS.items():
        cond = cell.isin(cells)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_SEGMENT))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Scores with their segment name, sorted by cell descending."""
    return scores.withColumn("rfm_segment", segment_of(F.col("rfm_cell"))).orderBy(F.col("rfm_cell").desc())


def rfm_cell_summary(scored: DataFrame) -> DataFrame:
    """Per cell of ``scored_metrics``: customers and the plain means of the three metrics."""
    return scored.groupBy("rfm_cell").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"))


RFM_CELL_SUMMARY_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}), s AS ({RFM_SCORES_SQL})
SELECT s.rfm_cell, count(*) AS customers, avg(CAST(m.recency AS DOUBLE)) AS mean_recency,
       avg(CAST(m.frequency AS DOUBLE)) AS mean_frequency, avg(CAST(m.monetary AS DOUBLE)) AS mean_monetary
FROM s JOIN m ON s.customer_id = m.customer_id GROUP BY s.rfm_cell
"""


def rfm_segment_counts(scored: DataFrame) -> DataFrame:
    """Per segment: customers, their transactions and their summed transaction amount.

    ``scored`` are the rows of ``scored_metrics`` with ``rows`` and
    ``amount_sum`` from ``customer_totals``.
    """
    return scored.groupBy(segment_of(F.col("rfm_cell")).alias("rfm_segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("rows").cast("bigint").alias("transactions"),
        F.sum("amount_sum").cast("decimal(38,2)").alias("total_amount"))


def rfm_scores_since_last(clean: DataFrame, as_of: str = "2022-01-01", n: int = 5) -> DataFrame:
    """Textbook RFM: days since the last transaction, transaction count and total spend.

    Recency is tiled descending, so the most recent customers score 5.
    """
    metrics = clean.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("transaction_date")).cast("bigint").alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("transaction_amount_inr").cast("decimal(38,2)").alias("monetary"),
    )
    scored = global_ntiles(metrics, [
        ([("recency", False), ("customer_id", True)], n, "r"),
        ([("frequency", True), ("customer_id", True)], n, "f"),
        ([("monetary", True), ("customer_id", True)], n, "m"),
    ])
    return scored.select("customer_id", "recency", "frequency", "monetary", "r", "f", "m",
                         F.concat(*[F.col(c).cast("string") for c in ("r", "f", "m")]).alias("rfm_cell"))


RFM_SCORES_SINCE_LAST_SQL = _CLEAN_SQL + """,
m AS (SELECT customer_id, CAST(DATE '2022-01-01' - max(transaction_date) AS BIGINT) AS recency,
             count(*) AS frequency, CAST(sum(transaction_amount_inr) AS DECIMAL(38,2)) AS monetary
      FROM c GROUP BY customer_id),
s AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id) AS BIGINT) AS r,
             CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS BIGINT) AS f,
             CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS BIGINT) AS m FROM m)
SELECT customer_id, recency, frequency, monetary, r, f, m,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_cell FROM s
"""


HALVES_2021 = (("2021-01-01", "2021-07-01"), ("2021-07-01", "2022-01-01"))
ABSENT = "Absent"


def rfm_segment_migration(clean: DataFrame, periods: tuple = HALVES_2021) -> DataFrame:
    """How many customers moved from which segment to which between two periods.

    Each period (from its first day to before its last) is scored on its own
    transactions, as of its end. Customers of one period only are ``Absent``
    in the other.
    """
    def segments(start: str, end: str, name: str) -> DataFrame:
        day = F.col("transaction_date")
        own = clean.filter((day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date")))
        return rfm_scores_since_last(own, as_of=end).select("customer_id", segment_of(F.col("rfm_cell")).alias(name))

    (first, second) = periods
    moved = segments(*first, "from_segment").join(segments(*second, "to_segment"), "customer_id", "full")
    return moved.groupBy(F.coalesce("from_segment", F.lit(ABSENT)).alias("from_segment"),
                         F.coalesce("to_segment", F.lit(ABSENT)).alias("to_segment")).agg(
        F.count(F.lit(1)).alias("customers"))


def approx_rfm_scores(metrics: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quintile scores from approximate cut points of each metric.

    One global aggregate computes the four cut points of all three metrics
    (mergeable sketches, bounded size); the one-row result is broadcast and
    each score is ``1 +`` the number of cut points below the value, so
    equal values always share a score.
    """
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = metrics.agg(*[F.percentile_approx(m, probs, accuracy).alias(f"_c_{m}")
                         for m in ("recency", "frequency", "monetary")])
    j = metrics.crossJoin(F.broadcast(cuts))

    def score(m: str):
        s = F.lit(1)
        for i in range(len(probs)):
            s = s + F.when(F.col(m) > F.col(f"_c_{m}")[i], 1).otherwise(0)
        return s.cast("bigint")

    out = j.select("customer_id", score("recency").alias("rfm_recency"), score("frequency").alias("rfm_frequency"),
                   score("monetary").alias("rfm_monetary"))
    return out.withColumn("rfm_cell", F.concat(*[F.col(c).cast("string")
                                                 for c in ("rfm_recency", "rfm_frequency", "rfm_monetary")]))


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_transactions(load(spark, source_dir, "bank_transactions"))


def rfm_metrics_job(spark: SparkSession, source_dir: str, table: str = "rfm") -> DataFrame:
    """Clean the raw log and insert the metrics into a new typed ``rfm`` table."""
    return recreate_table(rfm_metrics(_clean(spark, source_dir)), table, RFM_SCHEMA)


def rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_scores(rfm_metrics(_clean(spark, source_dir)))


def rfm_cell_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_cell_summary(scored_metrics(rfm_metrics(_clean(spark, source_dir))))


def rfm_segments_job(spark: SparkSession, source_dir: str, prefix: str = "bank_") -> DataFrame:
    """The transaction job end to end.

    Writes the audits (duplicate ids, gender values, birth-date range), the
    cleaned log and the ``rfm`` metrics table, then scores quintiles and
    names each customer's segment, sorted by cell descending.
    """
    use_utc(spark)
    raw = load(spark, source_dir, "bank_transactions")
    replace_table(duplicate_transaction_ids(raw), f"{prefix}audit_duplicate_ids")
    genders, birth_dates = gender_and_birth_date_audit(raw)
    replace_table(genders, f"{prefix}audit_gender_values")
    replace_table(birth_dates, f"{prefix}audit_birth_date_range")
    clean = replace_table(clean_transactions(raw), f"{prefix}clean_transactions")
    metrics = recreate_table(rfm_metrics(clean), f"{prefix}rfm", RFM_SCHEMA)
    return rfm_segments(rfm_scores(metrics))


def rfm_segment_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    metrics = metrics_from_totals(customer_totals(_clean(spark, source_dir)), keep=("rows", "amount_sum"))
    return rfm_segment_counts(scored_metrics(metrics))


def rfm_scores_since_last_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_scores_since_last(_clean(spark, source_dir))


def rfm_segment_migration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_segment_migration(_clean(spark, source_dir))


def approx_rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_rfm_scores(rfm_metrics(_clean(spark, source_dir)))

