"""Churn study of bank customers: profile, correlations, distribution and
churn against seven factors.

Each chart of the study becomes the table of numbers it would draw. NaN
balances are treated as missing, NULL factor values are left out of their
factor's groups, and all results are distributed aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.numeric import bin_position, cut_right_closed, nan_to_null
from retailscope.operators.profile import column_profile
from retailscope.operators.stats import (approx_box_stats, box_stats, correlation_matrix, independence,
                                         outcome_by_factor, outcome_by_factors, separation, value_shares)
from retailscope.session import use_utc
from retailscope.sources.csv import read_csv_declared, write_csv
from retailscope.sources.sinks import replace_table
from retailscope.sources.tables import CHURN_CUSTOMERS, load

OUTCOME = "exited"
AGE_EDGES = [0, 30, 40, 50, 60, float("inf")]
AGE_LABELS = ["<30", "30-40", "40-50", "50-60", ">60"]
PRUNED = ["row_number", "surname"]
NUMERIC_TYPES = ("bigint", "int", "double", "float", "smallint", "tinyint")


def churn_prepare(customers: DataFrame) -> DataFrame:
    """The analysis input: every customer row without row number and surname; NaN balance as NULL."""
    return customers.drop(*PRUNED).withColumn("balance", nan_to_null("balance"))


def churn_preview(customers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the smallest row number (a distributed top-k)."""
    return customers.orderBy("row_number").limit(n)


def churn_column_profile(customers: DataFrame) -> DataFrame:
    """Type and missing count (NULL, or NaN in floating columns) of every column."""
    return column_profile(customers, count_nan=True, count_col="missing")


def numeric_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in NUMERIC_TYPES]


def churn_correlations(prepared: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, the churn flag included."""
    return correlation_matrix(prepared, numeric_columns(prepared))


def churn_distribution(customers: DataFrame) -> DataFrame:
    """Retained (0) and churned (1) customers: count and share, labelled by value."""
    shares = value_shares(customers, OUTCOME)
    label = F.when(F.col(OUTCOME) == 0, "Retained").when(F.col(OUTCOME) == 1, "Churned")
    return shares.select(OUTCOME, label.alias("label"), "n", "pct")


CHURN_DISTRIBUTION_SQL = """
SELECT exited, CASE exited WHEN 0 THEN 'Retained' WHEN 1 THEN 'Churned' END AS label, count(*) AS n,
       CAST((2000 * count(*) + (SELECT count(*) FROM churn_customers)) // (2 * (SELECT count(*) FROM churn_customers)) AS DOUBLE) / 10 AS pct
FROM churn_customers WHERE exited IS NOT NULL GROUP BY exited
"""


def age_group(age_col: str = "age"):
    return cut_right_closed(age_col, AGE_EDGES, AGE_LABELS)


def churn_by_factor(customers: DataFrame, factor: str) -> DataFrame:
    """Retained, churned and churn rate per value of ``factor`` (NULL values left out)."""
    return outcome_by_factor(customers, factor, OUTCOME)


def churn_by_age_group(customers: DataFrame) -> DataFrame:
    """Churn per right-closed age band; empty bands are absent, NULL or non-positive ages left out."""
    with_bin = customers.select(bin_position("age", AGE_EDGES).cast("int").alias("bin_index"), OUTCOME)
    rates = outcome_by_factor(with_bin, "bin_index", OUTCOME)
    labels = F.element_at(F.array(*[F.lit(x) for x in AGE_LABELS]), F.col("bin_index"))
    return rates.select("bin_index", labels.alias("age_group"), "retained", "churned", "churn_rate")


def _age_label(bin_index: str = "bin_index"):
    return F.element_at(F.array(*[F.lit(x) for x in AGE_LABELS]), F.col(bin_index)).alias("age_group")


def churn_by_gender_and_age_group(customers: DataFrame) -> DataFrame:
    """Churn per gender and age band together; rows without a gender or a positive age are left out."""
    band = bin_position("age", AGE_EDGES).cast("int")
    pairs = customers.select(F.when(F.col("gender").isNotNull() & band.isNotNull(),
                                    F.struct("gender", band.alias("bin_index"))).alias("pair"), OUTCOME)
    rates = outcome_by_factor(pairs, "pair", OUTCOME)
    return rates.select("pair.*", "retained", "churned", "churn_rate").select(
        "gender", "bin_index", _age_label(), "retained", "churned", "churn_rate")


def salary_by_age_group(customers: DataFrame) -> DataFrame:
    """Exact box-plot statistics of the estimated salary per age band and churn flag."""
    band = bin_position("age", AGE_EDGES).cast("int")
    stats = box_stats(customers.select((band * 2 + F.col(OUTCOME)).alias("both"), "estimated_salary"),
                      "both", "estimated_salary")
    return (stats.withColumn("bin_index", F.floor(F.col("both") / 2).cast("int"))
            .select("bin_index", _age_label(), (F.col("both") % 2).cast("int").alias("exited"), "n", "q1", "median",
                    "q3", "whisker_lo", "whisker_hi", "n_outliers"))


# Balance bands: zero balances on their own, then right-closed steps of 50,000.
BALANCE_EDGES = [0, 50_000, 100_000, 150_000, float("inf")]
BALANCE_LABELS = ["0", "0-50k", "50k-100k", "100k-150k", ">150k"]


def churn_by_balance_band(customers: DataFrame) -> DataFrame:
    """Churn per account-balance band, zero balances as their own band.

    Bands: exactly 0, then (0, 50k], (50k, 100k], (100k, 150k] and above
    150k. NULL, NaN and negative balances are left out; empty bands are
    absent.
    """
    b = nan_to_null("balance")
    index = F.when(b == 0, F.lit(1)).otherwise(bin_position(b, BALANCE_EDGES) + 1)
    rows = customers.select(index.cast("int").alias("bin_index"), OUTCOME)
    rates = outcome_by_factor(rows, "bin_index", OUTCOME)
    labels = F.element_at(F.array(*[F.lit(x) for x in BALANCE_LABELS]), F.col("bin_index"))
    return rates.select("bin_index", labels.alias("balance_band"), "retained", "churned", "churn_rate")


def _rate_sql(factor_expr: str, name: str, where: str) -> str:
    return (f"SELECT {factor_expr} AS {name}, count(*) FILTER (WHERE exited = 0) AS retained, "
            f"count(*) FILTER (WHERE exited = 1) AS churned, avg(CAST(exited AS DOUBLE)) AS churn_rate "
            f"FROM churn_customers WHERE {where} GROUP BY 1")


CHURN_BY_GEOGRAPHY_SQL = _rate_sql("geography", "geography", "geography IS NOT NULL")
CHURN_BY_GENDER_SQL = _rate_sql("gender", "gender", "gender IS NOT NULL")
CHURN_BY_PRODUCT_COUNT_SQL = _rate_sql("num_of_products", "num_of_products", "num_of_products IS NOT NULL")
CHURN_BY_ACTIVITY_SQL = _rate_sql("is_active_member", "is_active_member", "is_active_member IS NOT NULL")
CHURN_BY_TENURE_SQL = _rate_sql("tenure", "tenure", "tenure IS NOT NULL")
_AGE_BIN_SQL = ("CASE WHEN age > 0 AND age <= 30 THEN 1 WHEN age > 30 AND age <= 40 THEN 2 "
                "WHEN age > 40 AND age <= 50 THEN 3 WHEN age > 50 AND age <= 60 THEN 4 WHEN age > 60 THEN 5 END")
_BALANCE_BIN_SQL = ("CASE WHEN balance = 0 THEN 1 WHEN balance > 0 AND balance <= 50000 THEN 2 "
                    "WHEN balance > 50000 AND balance <= 100000 THEN 3 "
                    "WHEN balance > 100000 AND balance <= 150000 THEN 4 WHEN balance > 150000 THEN 5 END")
CHURN_BY_BALANCE_BAND_SQL = (
    "SELECT CAST(bin_index AS INTEGER) AS bin_index, "
    "['0','0-50k','50k-100k','100k-150k','>150k'][bin_index] AS balance_band, retained, churned, churn_rate FROM ("
    + _rate_sql(_BALANCE_BIN_SQL, "bin_index", "balance >= 0 AND NOT isnan(balance)") + ")")
CHURN_BY_AGE_GROUP_SQL = (
    "SELECT CAST(bin_index AS INTEGER) AS bin_index, "
    "['<30','30-40','40-50','50-60','>60'][bin_index] AS age_group, retained, churned, churn_rate FROM ("
    + _rate_sql(_AGE_BIN_SQL, "bin_index", "age > 0") + ")")


def churn_factor_rates(customers: DataFrame) -> DataFrame:
    """Churn counts and rates of all seven factors in one long ``(factor, value)`` table."""
    return outcome_by_factors(customers, _factors(), OUTCOME)


def _factors() -> dict[str, Column]:
    return {
        "geography": F.col("geography"),
        "gender": F.col("gender"),
        "age_group": age_group("age"),
        "num_of_products": F.col("num_of_products"),
        "is_active_member": F.col("is_active_member"),
        "has_cr_card": F.col("has_cr_card"),
        "tenure": F.col("tenure"),
    }


def churn_factor_significance(customers: DataFrame) -> DataFrame:
    """Which differences in churn between the values of a factor are more than chance, and how strong they are.

    A chi-squared test per factor over the counts of ``churn_factor_rates``;
    a factor that no customer has a value of keeps its row with 0 customers.
    """
    names = customers.sparkSession.range(1).select(F.explode(F.lit(list(_factors()))).alias("factor"))
    tested = independence(churn_factor_rates(customers)).withColumnRenamed("n", "customers")
    return names.join(tested, "factor", "left").fillna(0, ["customers"])


NUMERIC_FACTORS = ["credit_score", "age", "tenure", "balance", "estimated_salary"]


def churn_numeric_effects(customers: DataFrame) -> DataFrame:
    """How well each amount tells leavers from stayers: how often a leaver has the higher one."""
    return separation(customers, NUMERIC_FACTORS, OUTCOME).toDF("factor", "retained", "churned", "churned_higher")


CHURN_NUMERIC_EFFECTS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS factor, count(*) FILTER (WHERE exited = 0) AS retained, count(*) FILTER (WHERE exited = 1) AS churned,
       (sum(place) FILTER (WHERE exited = 1) - count(*) FILTER (WHERE exited = 1) * (count(*) FILTER (WHERE exited = 1) + 1) / 2)
       / (count(*) FILTER (WHERE exited = 1) * count(*) FILTER (WHERE exited = 0)) AS churned_higher
FROM (SELECT exited, rank() OVER (ORDER BY v) + (count(*) OVER (PARTITION BY v) - 1) / 2 AS place
      FROM (SELECT exited, CAST({c} AS DOUBLE) AS v FROM churn_customers) WHERE v IS NOT NULL AND NOT isnan(v))"""
                                                for c in NUMERIC_FACTORS)


CHURN_FACTOR_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS factor, CAST({expr} AS VARCHAR) AS value, count(*) FILTER (WHERE exited = 0) AS retained, "
    f"count(*) FILTER (WHERE exited = 1) AS churned, avg(CAST(exited AS DOUBLE)) AS churn_rate "
    f"FROM churn_customers WHERE ({expr}) IS NOT NULL GROUP BY 2"
    for name, expr in [
        ("geography", "geography"), ("gender", "gender"),
        ("age_group", "CASE WHEN age > 0 AND age <= 30 THEN '<30' WHEN age > 30 AND age <= 40 THEN '30-40' "
                      "WHEN age > 40 AND age <= 50 THEN '40-50' WHEN age > 50 AND age <= 60 THEN '50-60' "
                      "WHEN age > 60 THEN '>60' END"),
        ("num_of_products", "num_of_products"), ("is_active_member", "is_active_member"),
        ("has_cr_card", "has_cr_card"), ("tenure", "tenure"),
    ])


def churn_by_credit_score(customers: DataFrame) -> DataFrame:
    """Exact box-plot statistics of credit score per churn flag."""
    return box_stats(customers, OUTCOME, "credit_score")


def churn_by_balance(customers: DataFrame) -> DataFrame:
    """Exact box-plot statistics of balance per churn flag (NULL and NaN left out)."""
    return box_stats(customers, OUTCOME, "balance")


def churn_by_balance_approx(customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics of balance from approximate quartiles."""
    return approx_box_stats(customers, OUTCOME, "balance", accuracy)


def _box_sql(col: str) -> str:
    return f"""
WITH v AS (SELECT exited, CAST({col} AS DOUBLE) AS x FROM churn_customers
           WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE)) AND exited IS NOT NULL),
q AS (SELECT exited, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY exited),
w AS (SELECT v.exited, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lo,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS hi
      FROM v JOIN q ON v.exited = q.exited GROUP BY v.exited)
SELECT q.exited, q.n, q.q1, q.median, q.q3, least(coalesce(w.lo, q.q1), q.q1) AS whisker_lo,
       greatest(coalesce(w.hi, q.q3), q.q3) AS whisker_hi,
       (SELECT count(*) FROM v WHERE v.exited = q.exited
          AND (v.x < least(coalesce(w.lo, q.q1), q.q1) OR v.x > greatest(coalesce(w.hi, q.q3), q.q3))) AS n_outliers
FROM q JOIN w ON q.exited = w.exited
"""


CHURN_BY_CREDIT_SCORE_SQL = _box_sql("credit_score")
CHURN_BY_BALANCE_SQL = _box_sql("balance")

CHURN_CORRELATION_COLUMNS = ["customer_id", "credit_score", "age", "tenure", "balance", "num_of_products",
                             "has_cr_card", "is_active_member", "estimated_salary", "exited"]


def _corr_sql() -> str:
    cols = CHURN_CORRELATION_COLUMNS
    parts = []
    for x in cols:
        for y in cols:
            parts.append(
                f"SELECT '{x}' AS col_x, '{y}' AS col_y, CASE WHEN regr_count(b, a) >= 2 AND regr_sxx(b, a) > 0 "
                f"AND regr_syy(b, a) > 0 THEN {'1.0' if x == y else 'regr_sxy(b, a) / sqrt(regr_sxx(b, a) * regr_syy(b, a))'} END AS corr "
                f"FROM (SELECT CAST({x} AS DOUBLE) AS a, CAST({y} AS DOUBLE) AS b FROM churn_customers "
                f"WHERE NOT isnan(CAST({x} AS DOUBLE)) AND NOT isnan(CAST({y} AS DOUBLE)))")
    return " UNION ALL ".join(parts)


CHURN_CORRELATIONS_SQL = _corr_sql()

CHURN_PREPARE_SQL = """
SELECT customer_id, credit_score, geography, gender, age, tenure,
       CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance, num_of_products, has_cr_card,
       is_active_member, estimated_salary, exited
FROM churn_customers
"""

CHURN_PREVIEW_SQL = "SELECT * FROM churn_customers ORDER BY row_number LIMIT 5"


def churn_factor_report(customers: DataFrame, prefix: str = "churn_") -> DataFrame:
    """The churn study end to end.

    Profiles the export, prunes it, and writes the correlations, the churn
    distribution, the box-plot statistics of credit score and balance and
    the churn rates of every factor as tables named ``<prefix>...``. Returns
    the factor table, with the overall distribution as factor ``overall``.
    """
    replace_table(churn_column_profile(customers), f"{prefix}column_profile")
    prepared = churn_prepare(customers)
    replace_table(churn_correlations(prepared), f"{prefix}correlations")
    dist = replace_table(churn_distribution(prepared), f"{prefix}distribution")
    replace_table(churn_by_credit_score(prepared), f"{prefix}credit_score_box")
    replace_table(churn_by_balance(prepared), f"{prefix}balance_box")
    rates = replace_table(churn_factor_rates(prepared), f"{prefix}factor_rates")
    overall = dist.groupBy().agg(
        F.sum(F.when(F.col(OUTCOME) == 0, F.col("n")).otherwise(0)).cast("bigint").alias("retained"),
        F.sum(F.when(F.col(OUTCOME) == 1, F.col("n")).otherwise(0)).cast("bigint").alias("churned"),
    ).select(F.lit("overall").alias("factor"), F.lit("all").alias("value"), "retained", "churned",
             (F.col("churned") / (F.col("retained") + F.col("churned"))).alias("churn_rate"))
    return overall.unionByName(rates)


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, source_dir, "churn_customers")


def churn_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_column_profile(_customers(spark, source_dir))


def churn_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_preview(_customers(spark, source_dir))


def churn_prepare_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_prepare(_customers(spark, source_dir))


def churn_correlations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_correlations(churn_prepare(_customers(spark, source_dir)))


def churn_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_distribution(_customers(spark, source_dir))


def churn_by_credit_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_credit_score(_customers(spark, source_dir))


def churn_by_geography_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_factor(_customers(spark, source_dir), "geography")


def churn_by_gender_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_factor(_customers(spark, source_dir), "gender")


def churn_by_age_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_age_group(_customers(spark, source_dir))


def churn_by_product_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_factor(_customers(spark, source_dir), "num_of_products")


def churn_by_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_factor(_customers(spark, source_dir), "is_active_member")


def churn_by_tenure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn per year of tenure: a factor the churn model uses that the study never rates."""
    return churn_by_factor(_customers(spark, source_dir), "tenure")


def churn_by_gender_and_age_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_gender_and_age_group(load(spark, source_dir, "churn_customers"))


def salary_by_age_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return salary_by_age_group(load(spark, source_dir, "churn_customers"))


def churn_by_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_balance(_customers(spark, source_dir))


def churn_by_balance_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_balance_approx(_customers(spark, source_dir))


def churn_by_balance_band_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_by_balance_band(_customers(spark, source_dir))


def churn_factor_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_factor_rates(_customers(spark, source_dir))


def churn_factor_significance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_factor_significance(_customers(spark, source_dir))


def churn_numeric_effects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_numeric_effects(load(spark, source_dir, "churn_customers"))


def churn_factor_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_factor_report(_customers(spark, source_dir))


def churn_csv_load(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the churn export from CSV files with a header under the declared schema."""
    return read_csv_declared(spark, csv_dir, CHURN_CUSTOMERS)


def churn_csv_export(customers: DataFrame, csv_dir: str, mode: str = "errorifexists") -> None:
    """Write the churn table as CSV with a header (NULL as an empty field, NaN as ``nan``)."""
    write_csv(customers, csv_dir, mode)
