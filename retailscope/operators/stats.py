"""Summary statistics behind the churn study's charts.

Each chart of the study is re-expressed as the table of numbers it draws:
rates per factor value (count plots), shares (pie), a correlation matrix
(heat map) and box-plot statistics. All are distributed aggregates; only
their small results leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import half_up_tenths, nan_to_null
from retailscope.operators.ranking import ordered_positions
from retailscope.session import checkpoint_root


def outcome_by_factor(df: DataFrame, factor: Column | str, outcome: str = "exited",
                      name: str | None = None) -> DataFrame:
    """Per factor value: rows with outcome 0 (``retained``), 1 (``churned``) and the rate.

    Rows whose factor value is NULL are left out. ``churn_rate`` is the mean
    of the 0/1 outcome over the group's rows.
    """
    f = F.col(factor) if isinstance(factor, str) else factor
    key = name or (factor if isinstance(factor, str) else "value")
    o = F.col(outcome)
    return (
        df.select(f.alias(key), o.alias("_o"))
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_if(F.col("_o") == 0).cast("bigint").alias("retained"),
            F.count_if(F.col("_o") == 1).cast("bigint").alias("churned"),
            F.avg(F.col("_o").cast("double")).alias("churn_rate"),
        )
    )


def outcome_by_factors(df: DataFrame, factors: dict[str, Column], outcome: str = "exited") -> DataFrame:
    """``outcome_by_factor`` for many factors in one pass, as a long table.

    Each row is expanded into one ``(factor, value)`` pair per factor before
    a single aggregation, so the table is scanned and shuffled once (the
    shuffle carries partial aggregates only).
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("factor"), col.cast("string").alias("value"))
        for name, col in factors.items()
    ])
    exploded = df.select(F.col(outcome).alias("_o"), F.explode(pairs).alias("_p")) \
        .select("_p.factor", "_p.value", "_o").filter(F.col("value").isNotNull())
    return exploded.groupBy("factor", "value").agg(
        F.count_if(F.col("_o") == 0).cast("bigint").alias("retained"),
        F.count_if(F.col("_o") == 1).cast("bigint").alias("churned"),
        F.avg(F.col("_o").cast("double")).alias("churn_rate"),
    )


def approx_distinct(df: DataFrame, group_cols: Sequence[str], col: str, out_col: str,
                    log_entries: int = 14, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Per group: an estimate of the distinct non-null ``col`` values, in one aggregation.

    A theta sketch keeps up to ``2 ** log_entries`` hashes per group. It is
    exact until it is full and within about one percent beyond, and partial
    sketches merge, so distinct values are never shuffled.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(col, log_entries))
    return df.groupBy(*group_cols).agg(*extra_aggs, F.coalesce(sketch, F.lit(0)).cast("bigint").alias(out_col))


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """``(value, n, pct)``: rows per non-null value and their share of all rows.

    ``pct`` is ``100 x n / total`` rounded to one decimal, halves away from
    zero. The total is a one-row aggregate joined to every group.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.filter(F.col(col).isNotNull())
        .crossJoin(F.broadcast(total))
        .select(col, F.col("n").cast("bigint").alias("n"), half_up_tenths(F.col("n"), F.col("_total")).alias("pct"))
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` as ``(col_x, col_y, corr)``.

    Each pair uses the rows where both values are present (NULL and NaN are
    missing). Every task sums the products of all pairs over whole Arrow
    batches and hands on one row per pair. Values are taken from their
    column's mean, so large ones such as ids keep their precision. ``corr``
    is NULL with fewer than two complete rows or a column that is constant
    in them; the diagonal is 1 wherever it is defined.
    """
    cols = list(cols)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    means = values.agg(*[F.avg(nan_to_null(F.col(c))).alias(c) for c in cols]).first()
    middle = np.array([m or 0.0 for m in means])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(middle)
        sums, low, high = np.zeros((4, k, k)), np.full((k, k), np.inf), np.full((k, k), -np.inf)
        rows = 0
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float) - middle
            there = ~np.isnan(x)
            zeroed, held = np.where(there, x, 0.0), there.astype(float)
            sums += [held.T @ held, zeroed.T @ held, (zeroed ** 2).T @ held, zeroed.T @ zeroed]
            for j in range(k):  # the range of every column over the rows that have column j
                low[:, j] = np.fmin(low[:, j], np.fmin.reduce(x[there[:, j]], axis=0, initial=np.inf))
                high[:, j] = np.fmax(high[:, j], np.fmax.reduce(x[there[:, j]], axis=0, initial=-np.inf))
            rows += batch.num_rows
        if rows:
            i, j = (a.astype(np.int32) for a in np.triu_indices(k))
            n, sx, sxx, sxy = sums
            parts = [n, sx, sx.T, sxx, sxx.T, sxy, low, high, low.T, high.T]
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), *[pa.array(p[i, j]) for p in parts]],
                                             names=["i", "j", *names])

    names = ["n", "sx", "sy", "sxx", "syy", "sxy", "low_x", "high_x", "low_y", "high_y"]
    partial = values.mapInArrow(products, "i int, j int, " + ", ".join(f"{c} double" for c in names))
    total = partial.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in names[:6]], *[F.min(c).alias(c) for c in names if c.startswith("low")],
        *[F.max(c).alias(c) for c in names if c.startswith("high")])
    n = F.col("n")
    spread_x, spread_y = (n * F.col(q) - F.col(s) * F.col(s) for q, s in (("sxx", "sx"), ("syy", "sy")))
    defined = ((n >= 2) & (F.col("high_x") > F.col("low_x")) & (F.col("high_y") > F.col("low_y"))
               & (spread_x > 0) & (spread_y > 0))
    value = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.sqrt(spread_x) * F.sqrt(spread_y)))
    labels = F.array(*[F.lit(c) for c in cols])
    name_x, name_y = (F.element_at(labels, F.col(c) + 1) for c in "ij")
    # One half is summed and mirrored, so both directions of a pair agree.
    both = F.array(F.struct(name_x.alias("col_x"), name_y.alias("col_y")), F.struct(name_y.alias("col_x"), name_x.alias("col_y")))
    return total.withColumn("names", F.explode(F.when(F.col("i") == F.col("j"), F.slice(both, 1, 1)).otherwise(both))).select(
        "names.col_x", "names.col_y", F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), value))).alias("corr"))


def _whiskers(values: DataFrame, by: str, col: str, quartiles: DataFrame, weight: str | None,
              whis: float = 1.5) -> DataFrame:
    """Whiskers and outliers given per-group quartiles (``whis`` x IQR fences)."""
    w = F.col(weight) if weight else F.lit(1)
    fenced = values.join(quartiles.select(by, "q1", "q3"), by)
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - whis * iqr
    hi_fence = F.col("q3") + whis * iqr
    v = F.col(col)
    return fenced.groupBy(by).agg(
        F.min(F.when(v >= lo_fence, v)).alias("_lo"),
        F.max(F.when(v <= hi_fence, v)).alias("_hi"),
        F.sum(F.when((v < lo_fence) | (v > hi_fence), w).otherwise(F.lit(0))).cast("bigint").alias("_out"),
    )


def _finish_box(quartiles: DataFrame, whiskers: DataFrame, by: str) -> DataFrame:
    j = quartiles.join(whiskers, by)
    return j.select(
        by, "n", "q1", "median", "q3",
        F.least(F.coalesce(F.col("_lo"), F.col("q1")), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.coalesce(F.col("_hi"), F.col("q3")), F.col("q3")).alias("whisker_hi"),
        F.col("_out").alias("n_outliers"),
    )


def exact_quantiles(values: DataFrame, by: Sequence[str], col: str, count: str, shares: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``col`` per group, as ``n`` and one column per entry of ``shares``.

    ``values`` holds each distinct value of a group once, with its ``count``;
    it should be checkpointed, as it is read more than once. A quantile
    interpolates linearly between order statistics (position ``p x (n - 1)``).
    Positions come from ``ordered_positions``, which ranks in parallel range
    partitions instead of gathering a group's values in one task.
    """
    placed = ordered_positions(values, [col], group_cols=by, weight_col=count, start_col="_start", size_col="n")
    ends = {}
    for name, share in shares.items():
        at = F.lit(float(share)) * (F.col("n") - 1)
        ends |= {f"{name}_low": F.floor(at), f"{name}_high": F.ceil(at)}
    covers = {name: (F.col("_start") <= k) & (k < F.col("_start") + F.col(count)) for name, k in ends.items()}
    picked = placed.filter(F.greatest(*covers.values())).groupBy(*by).agg(
        F.first("n").cast("bigint").alias("n"), *[F.max(F.when(held, F.col(col))).alias(name) for name, held in covers.items()])

    def between(name: str, share: float) -> Column:
        at, low = F.lit(float(share)) * (F.col("n") - 1), F.col(f"{name}_low")
        return (low + (at - F.floor(at)) * (F.col(f"{name}_high") - low)).alias(name)

    return picked.select(*by, "n", *[between(name, share) for name, share in shares.items()])


def separation(df: DataFrame, factors: Sequence[str], outcome: str) -> DataFrame:
    """How well each numeric column tells rows of outcome 1 from those of outcome 0.

    Returns ``factor``, the number of rows of either outcome with a value
    (``negatives``, ``positives``) and ``higher``: the share of all pairs of
    one row each in which that of outcome 1 has the higher value, equal ones
    counting half. It is exact, without forming a pair: of every distinct
    value, the rows below it are known from its position in the order. NULL
    and NaN are no values; a factor without any has counts of 0.
    """
    checkpoint_root(df.sparkSession)
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), nan_to_null(F.col(f).cast("double")).alias("value")) for f in factors])
    flag = F.col(outcome)
    values = (df.select(flag, F.explode(pairs).alias("pair")).select("pair.*", flag)
              .filter(F.col("value").isNotNull()).groupBy("factor", "value")
              .agg(F.count_if(flag == 0).alias("negatives"), F.count_if(flag == 1).alias("positives")).checkpoint())
    below = ordered_positions(values, ["value"], group_cols=["factor"], weight_col="negatives",
                              start_col="lower", size_col="all_negatives")
    won = F.col("positives").cast("decimal(19,0)") * (2 * F.col("lower") + F.col("negatives"))
    found = below.groupBy("factor").agg(F.sum("negatives").alias("negatives"), F.sum("positives").alias("positives"),
                                        F.sum(won).cast("double").alias("won"))
    names = df.sparkSession.range(1).select(F.explode(F.lit(list(factors))).alias("factor"))
    count = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("negatives", "positives")}
    every = 2 * F.col("negatives").cast("double") * F.col("positives")
    return names.join(found, "factor", "left").select(
        "factor", *count.values(), F.when(every > 0, F.col("won") / every).alias("higher"))


def independence(rates: DataFrame) -> DataFrame:
    """Pearson's chi-squared test of every factor of ``outcome_by_factors`` against the outcome.

    Returns ``factor``, ``n``, ``chi_squared``, ``degrees_of_freedom``,
    ``p_value`` and ``cramers_v`` (0: no relation, 1: one decides the other).
    All but ``n`` are NULL where a factor has a single value or all its rows
    the same outcome.
    """
    whole = Window.partitionBy("factor")
    n, churned = F.sum(F.col("retained") + F.col("churned")).over(whole), F.sum("churned").over(whole)
    held = rates.withColumn("n", n).withColumn("share", churned / n)
    size, share = F.col("retained") + F.col("churned"), F.col("share")
    # Both cells of a value are off by the same amount, in opposite directions.
    off = F.when((share > 0) & (share < 1), F.pow(F.col("churned") - size * share, 2) / (size * share * (1 - share)))
    tested = held.groupBy("factor").agg(F.first("n").alias("n"), F.sum(off).alias("x"), (F.count(F.lit(1)) - 1).alias("freedom"))
    defined = F.col("x").isNotNull() & (F.col("freedom") > 0)

    def tail(x: float, freedom: int) -> float:
        """The probability that a chi-squared variable is at least ``x``, by the recurrence over degrees of freedom."""
        half = x / 2
        if half == 0:
            return 1.0
        total, a = (math.erfc(math.sqrt(half)), 0.5) if freedom % 2 else (math.exp(-half), 1.0)
        while a < freedom / 2:
            total += math.exp(a * math.log(half) - half - math.lgamma(a + 1))
            a += 1
        return min(total, 1.0)

    def with_tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if x is None else tail(x, k) for x, k in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=[*batch.schema.names, "p"])

    few = tested.select("factor", "n", F.when(defined, F.col("x")).alias("x"), F.when(defined, F.col("freedom")).alias("freedom"))
    return few.mapInArrow(with_tail, "factor string, n long, x double, freedom long, p double").select(
        "factor", "n", F.col("x").alias("chi_squared"), F.col("freedom").alias("degrees_of_freedom"),
        F.round("p", 6).alias("p_value"), F.sqrt(F.when(F.col("x") > F.col("n"), 1.0).otherwise(F.col("x") / F.col("n"))).alias("cramers_v"))


def box_stats(df: DataFrame, by: str, col: str, whis: float = 1.5, exact: bool = True) -> DataFrame:
    """Exact box-plot statistics of ``col`` per ``by`` value.

    Values are first reduced to distinct ``(group, value, count)`` rows, of
    which ``exact_quantiles`` takes the quartiles. Whiskers are the furthest values within ``whis`` x IQR of the
    box (never inside it); values beyond them are outliers. NULL and NaN
    values and NULL groups are left out. ``exact=False`` takes the quartiles
    from mergeable sketches instead (``approx_box_stats``).
    """
    if not exact:
        return approx_box_stats(df, by, col, whis=whis)
    vals = df.select(F.col(by), nan_to_null(F.col(col).cast("double")).alias(col)) \
        .filter(F.col(by).isNotNull() & F.col(col).isNotNull())
    # The distinct values are read by the ranking and by the whiskers; a
    # reliable checkpoint computes them once.
    checkpoint_root(df.sparkSession)
    distinct = vals.groupBy(by, col).agg(F.count(F.lit(1)).alias("_cnt")).checkpoint()
    quartiles = exact_quantiles(distinct, [by], col, "_cnt", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    whiskers = _whiskers(distinct, by, col, quartiles, "_cnt", whis)
    return _finish_box(quartiles, whiskers, by)


def approx_box_stats(df: DataFrame, by: str, col: str, accuracy: int = 10_000, whis: float = 1.5) -> DataFrame:
    """Box-plot statistics from approximate quartiles (``percentile_approx``).

    Quartiles are values of the group whose rank is within ``n / accuracy``
    of the exact rank; counts, whiskers and outliers are exact given them.
    The sketch merges partially on each executor, so no task holds a
    group's values.
    """
    vals = df.select(F.col(by), nan_to_null(F.col(col).cast("double")).alias(col)) \
        .filter(F.col(by).isNotNull() & F.col(col).isNotNull())
    q = vals.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    quartiles = q.select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    whiskers = _whiskers(vals, by, col, quartiles, None, whis)
    return _finish_box(quartiles, whiskers, by)
