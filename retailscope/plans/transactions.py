"""Bank transaction log: audits, cleaning and location summaries.

The cleaning job removes rows with an invalid gender, rows missing any of
seven required values and rows with an implausible birth date, drops the
time-of-day column and writes the cleaned rows as a new table; the raw
table is never changed. Everything here is a narrow scan-filter-project
pipeline or a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.dates import iso_text_to_date, period_label
from retailscope.functions.text import strip_white_space
from retailscope.operators.cleaning import (category_counts, delete_where, drop_columns,
                                            drop_incomplete, drop_invalid_category, duplicate_keys,
                                            value_range)
from retailscope.operators.profile import column_profile
from retailscope.session import checkpoint_root, use_utc
from retailscope.sources.sinks import replace_table
from retailscope.sources.tables import load

INVALID_GENDERS = ["T"]
REQUIRED = ["customer_id", "customer_dob", "cust_location", "cust_account_balance",
            "transaction_date", "transaction_time", "transaction_amount_inr"]
BIRTH_RANGE = ("1920-01-01", "2023-01-01")


def duplicate_transaction_ids(txns: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more rows (identical or not); nothing is removed."""
    return duplicate_keys(txns, "transaction_id")


DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(transaction_id) AS n FROM bank_transactions
GROUP BY transaction_id HAVING count(transaction_id) > 1
"""


def gender_value_counts(txns: DataFrame) -> DataFrame:
    """Every gender value as stored (NULL included) with its non-null count."""
    return category_counts(txns, "cust_gender")


GENDER_VALUE_COUNTS_SQL = "SELECT cust_gender, count(cust_gender) AS n FROM bank_transactions GROUP BY cust_gender"


def drop_invalid_gender(txns: DataFrame) -> DataFrame:
    """Remove rows whose gender is NULL or exactly ``'T'`` (``'t'`` stays)."""
    return drop_invalid_category(txns, "cust_gender", INVALID_GENDERS)


DROP_INVALID_GENDER_SQL = "SELECT * FROM bank_transactions WHERE cust_gender IS NOT NULL AND cust_gender <> 'T'"


def drop_incomplete_transactions(txns: DataFrame) -> DataFrame:
    """Remove rows missing any of the seven required values."""
    return drop_incomplete(txns, REQUIRED)


DROP_INCOMPLETE_TRANSACTIONS_SQL = "SELECT * FROM bank_transactions WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in REQUIRED)


def birth_date_range(txns: DataFrame) -> DataFrame:
    """Earliest and latest birth date text after the gender and completeness filters."""
    return value_range(drop_incomplete_transactions(drop_invalid_gender(txns)), "customer_dob")


BIRTH_DATE_RANGE_SQL = ("SELECT min(customer_dob) AS min_value, max(customer_dob) AS max_value "
                        f"FROM ({DROP_INCOMPLETE_TRANSACTIONS_SQL}) WHERE cust_gender IS NOT NULL AND cust_gender <> 'T'")


def gender_and_birth_date_audit(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The results of ``gender_value_counts`` and ``birth_date_range`` from one scan of the log.

    One aggregate per gender value holds both; it is checkpointed, and what
    is read again is a few rows.
    """
    checkpoint_root(txns.sparkSession)
    complete = F.lit(True)
    for name in REQUIRED:
        complete = complete & F.col(name).isNotNull()
    birth_date = F.when(complete, F.col("customer_dob"))
    per_gender = txns.groupBy("cust_gender").agg(
        F.count("cust_gender").alias("n"), F.min(birth_date).alias("low"), F.max(birth_date).alias("high")).checkpoint()
    return per_gender.select("cust_gender", "n"), drop_invalid_gender(per_gender).agg(
        F.min("low").alias("min_value"), F.max("high").alias("max_value"))


def restrict_birth_dates(txns: DataFrame, lo: str = BIRTH_RANGE[0], hi: str = BIRTH_RANGE[1]) -> DataFrame:
    """Keep rows whose birth date (ISO text, at midnight) lies in ``[lo, hi]``; return it as a date.

    Rows with a NULL birth date stay, as the test is unknown for them.
    """
    dob = iso_text_to_date(F.col("customer_dob"))
    birth = dob.cast("timestamp")
    kept = delete_where(txns, (birth < F.lit(lo).cast("timestamp")) | (birth > F.lit(hi).cast("timestamp")))
    return kept.withColumn("customer_dob", iso_text_to_date(F.col("customer_dob")))


RESTRICT_BIRTH_DATES_SQL = """
SELECT transaction_id, customer_id, CAST(customer_dob AS DATE) AS customer_dob, cust_gender, cust_location,
       cust_account_balance, transaction_date, transaction_time, transaction_amount_inr
FROM bank_transactions
WHERE customer_dob IS NULL OR CAST(customer_dob AS DATE) BETWEEN DATE '1920-01-01' AND DATE '2023-01-01'
"""


def clean_transactions(txns: DataFrame) -> DataFrame:
    """Gender, completeness and birth-date filters, then drop ``transaction_time``.

    The order matters: rows with a NULL time go before the column is dropped.
    Repeated rows and repeated ids stay. A birth date that is no date, such
    as 30 February, counts as missing.
    """
    kept = restrict_birth_dates(drop_incomplete_transactions(drop_invalid_gender(txns))).filter("customer_dob is not null")
    return drop_columns(kept, "transaction_time")


CLEAN_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, CAST(customer_dob AS DATE) AS customer_dob, cust_gender, cust_location,
       cust_account_balance, transaction_date, transaction_amount_inr
FROM bank_transactions
WHERE cust_gender IS NOT NULL AND cust_gender <> 'T'
  AND customer_id IS NOT NULL AND customer_dob IS NOT NULL AND cust_location IS NOT NULL
  AND cust_account_balance IS NOT NULL AND transaction_date IS NOT NULL AND transaction_time IS NOT NULL
  AND transaction_amount_inr IS NOT NULL
  AND CAST(customer_dob AS DATE) BETWEEN DATE '1920-01-01' AND DATE '2023-01-01'
"""


def transaction_null_profile(txns: DataFrame) -> DataFrame:
    """Type and NULL count of every column of the raw log."""
    return column_profile(txns, count_nan=False, count_col="null_count")


def location_monthly_summary(txns: DataFrame) -> DataFrame:
    """Per trimmed location and month: rows, distinct customers, total and mean amount."""
    rows = txns.filter(F.col("transaction_date").isNotNull()).select(
        strip_white_space("cust_location").alias("location"),
        period_label(F.col("transaction_date")).alias("month"),
        "customer_id", "transaction_amount_inr")
    return rows.groupBy("location", "month").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("transaction_amount_inr").cast("decimal(38,2)").alias("total_amount"),
        (F.sum("transaction_amount_inr").cast("double") / F.count("transaction_amount_inr")).alias("mean_amount"),
    )


LOCATION_MONTHLY_SUMMARY_SQL = """
SELECT trim(cust_location, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS location, strftime(transaction_date, '%Y-%m') AS month,
       count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(sum(transaction_amount_inr) AS DECIMAL(38,2)) AS total_amount,
       CAST(sum(transaction_amount_inr) AS DOUBLE) / count(transaction_amount_inr) AS mean_amount
FROM bank_transactions WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""


def approx_amount_quantiles_by_location(txns: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per trimmed location: exact count and approximate quartiles and 99th percentile.

    ``percentile_approx`` keeps a bounded sketch per group that merges
    across executors, so a city holding a tenth of all rows is no hotspot.
    With ``accuracy=1000`` a returned value's rank is within ``n / 1000`` of
    the exact one.
    """
    rows = txns.filter(F.col("transaction_amount_inr").isNotNull()).select(
        strip_white_space("cust_location").alias("location"), "transaction_amount_inr")
    q = rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("transaction_amount_inr", [0.25, 0.5, 0.75, 0.99], accuracy).alias("_q"))
    return q.select("location", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                       for i, name in enumerate(("p25", "p50", "p75", "p99"))])


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _txns(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, source_dir, "bank_transactions")


def duplicate_transaction_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_transaction_ids(_txns(spark, source_dir))


def gender_value_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gender_value_counts(_txns(spark, source_dir))


def drop_invalid_gender_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return drop_invalid_gender(_txns(spark, source_dir))


def drop_incomplete_transactions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return drop_incomplete_transactions(_txns(spark, source_dir))


def birth_date_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return birth_date_range(_txns(spark, source_dir))


def restrict_birth_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return restrict_birth_dates(_txns(spark, source_dir))


def clean_transactions_job(spark: SparkSession, source_dir: str,
                           table: str = "clean_transactions") -> DataFrame:
    """Clean the raw log and write the result as table ``table`` (the raw table is untouched)."""
    return replace_table(clean_transactions(_txns(spark, source_dir)), table)


def transaction_null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return transaction_null_profile(_txns(spark, source_dir))


def location_monthly_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return location_monthly_summary(_txns(spark, source_dir))


def approx_amount_quantiles_by_location_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_amount_quantiles_by_location(_txns(spark, source_dir))
