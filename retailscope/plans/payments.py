"""Bank payments against the customer's own past, and the history of balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.functions.dates import period_label
from retailscope.session import checkpoint_root, use_utc
from retailscope.sources.sinks import append_rows, recreate_table
from retailscope.sources.tables import load

BALANCE_HISTORY = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("balance", T.DecimalType(18, 2)), T.StructField("last_transaction_date", T.DateType())])


def unusual_transactions(txns: DataFrame, days: int = 30, least: int = 3, times: int = 10) -> DataFrame:
    """Payments over ``times`` the mean of what the customer paid in the ``days`` days before.

    Rows that repeat another one exactly count once; a payment needs
    ``least`` earlier ones, and those of its own day are none. The window
    runs over totals per customer and day, so an account with many payments
    is a row per day in it, and its payments are judged day by day by
    different tasks. Amounts are compared exactly.
    """
    known = F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("transaction_amount_inr").isNotNull()
    rows = txns.filter(known).distinct()
    number = F.datediff("transaction_date", F.lit("1970-01-01").cast("date")).cast("long")
    before = Window.partitionBy("customer_id").orderBy("number").rangeBetween(-days, -1)
    past = (rows.groupBy("customer_id", "transaction_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_amount_inr").alias("paid")).withColumn("number", number)
            .select("customer_id", "transaction_date", F.sum("n").over(before).alias("earlier_payments"),
                    F.sum("paid").over(before).cast("decimal(30,2)").alias("earlier_paid"))
            .filter(F.col("earlier_payments") >= least))
    count = F.col("earlier_payments").cast("decimal(18,0)")
    return (rows.join(past, ["customer_id", "transaction_date"])
            .filter(F.col("transaction_amount_inr") * count > F.col("earlier_paid") * times)
            .select("transaction_id", "customer_id", "transaction_date", "transaction_amount_inr", "earlier_payments",
                    (F.col("earlier_paid").cast("double") / F.col("earlier_payments")).alias("earlier_mean")))


def last_balances(txns: DataFrame) -> DataFrame:
    """Per month and customer: balance and date of the customer's last transaction in that month.

    Last is by date, then time of day (NULL comes first), then balance. Rows
    without a customer, date or balance say nothing.
    """
    latest = F.max(F.struct("transaction_date", "transaction_time", "cust_account_balance"))
    return (txns.filter("customer_id is not null and transaction_date is not null and cust_account_balance is not null")
            .groupBy(period_label("transaction_date").alias("month"), "customer_id").agg(latest.alias("last"))
            .select("month", "customer_id", F.col("last.cust_account_balance").alias("balance"),
                    F.col("last.transaction_date").alias("last_transaction_date")))


def append_balances(table: str, month: str, latest: DataFrame) -> DataFrame:
    """Append one month to the history ``table``: the month's ``last_balances``, and the month before for other customers.

    A month that the table holds already is not appended again. Returns the
    table.
    """
    spark = latest.sparkSession
    earlier = F.date_format(F.add_months(F.to_date(F.lit(f"{month}-01")), -1), "yyyy-MM")
    carried = spark.table(table).filter(F.col("month") == earlier)
    own = latest.filter(F.col("month") == month)
    rows = own.unionByName(carried.join(own, "customer_id", "left_anti")).withColumn("month", F.lit(month))
    return append_rows(rows.select(BALANCE_HISTORY.names), table, once_per="month")


def customer_balance_history(txns: DataFrame, table: str) -> DataFrame:
    """Month-end balance of every customer from the first transaction on, as a new history ``table``.

    The table is filled by appending month after month, as it is continued
    later on. Months without transactions repeat the last balance.
    """
    spark = txns.sparkSession
    checkpoint_root(spark)
    latest = last_balances(txns).checkpoint()
    history = recreate_table(latest.limit(0), table, BALANCE_HISTORY)
    ends = latest.agg(F.min("month"), F.max("month")).first()
    if ends[0] is None:
        return history
    months = F.sequence(*[F.to_date(F.lit(f"{m}-01")) for m in ends], F.expr("interval 1 month"))
    for month in spark.range(1).select(F.transform(months, lambda d: F.date_format(d, "yyyy-MM"))).first()[0]:
        history = append_balances(table, month, latest)
    return history


def unusual_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unusual_transactions(load(spark, source_dir, "bank_transactions"))


def customer_balance_history_job(spark: SparkSession, source_dir: str,
                                 table: str = "customer_balance_history") -> DataFrame:
    use_utc(spark)
    return customer_balance_history(load(spark, source_dir, "bank_transactions"), table)


UNUSUAL_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions
           WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount_inr IS NOT NULL),
e AS (SELECT *, count(*) OVER before AS n, sum(transaction_amount_inr) OVER before AS paid FROM t
      WINDOW before AS (PARTITION BY customer_id ORDER BY transaction_date
                        RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT transaction_id, customer_id, transaction_date, transaction_amount_inr, n AS earlier_payments,
       CAST(paid AS DOUBLE) / n AS earlier_mean
FROM e WHERE n >= 3 AND transaction_amount_inr * n > 10 * paid
"""

CUSTOMER_BALANCE_HISTORY_SQL = """
WITH t AS (SELECT * FROM bank_transactions
           WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND cust_account_balance IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH)) AS d FROM t)
SELECT strftime(m.d, '%Y-%m') AS month, t.customer_id, t.cust_account_balance AS balance, t.transaction_date AS last_transaction_date
FROM m JOIN t ON t.transaction_date < m.d + INTERVAL 1 MONTH
QUALIFY row_number() OVER (PARTITION BY m.d, t.customer_id ORDER BY t.transaction_date DESC, t.transaction_time DESC NULLS LAST,
                           t.cust_account_balance DESC) = 1
"""
