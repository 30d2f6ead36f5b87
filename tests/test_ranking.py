"""Parallel ranking operators give exactly what a single global window gives.

``global_ntiles`` and ``ordered_positions`` split rows into ranges of a sampled
key; the results must not depend on where they are cut, so they are
compared with Spark's own ``ntile`` / ``row_number`` over one window. All
inputs are made up for the test.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailscope.operators.ranking import global_ntiles, ordered_positions


def _spark_ntile(df, order, n):
    cols = [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]
    return F.ntile(n).over(Window.orderBy(*cols))


def _check_ntiles(df, tiles):
    got = global_ntiles(df, [(order, n, f"t{i}") for i, (order, n) in enumerate(tiles)])
    want = df.select("id", *[_spark_ntile(df, order, n).alias(f"w{i}") for i, (order, n) in enumerate(tiles)])
    joined = got.join(want, "id")
    assert joined.count() == df.count()
    for i in range(len(tiles)):
        bad = joined.filter(F.col(f"t{i}") != F.col(f"w{i}")).count()
        assert bad == 0, f"tile {i}: {bad} rows differ"


@pytest.mark.parametrize("n_rows", [0, 1, 5, 33, 1000, 20000])
def test_ntiles_equal_spark_ntile_with_ties_and_nulls(spark, n_rows):
    rng = random.Random(n_rows)
    rows = []
    for i in range(n_rows):
        v = None if rng.random() < 0.05 else rng.choice([1, 1, 1, 2, 3, rng.randint(0, 10**6)])
        rows.append((i, v, f"k{rng.randint(0, 50)}"))
    df = spark.createDataFrame(rows, "id bigint, v bigint, k string")
    _check_ntiles(df, [([("v", True), ("id", True)], 5), ([("v", False), ("id", True)], 4),
                       ([("k", True), ("v", False), ("id", True)], 7)])


def test_ntiles_over_awkward_key_values(spark):
    # Strings that need quoting, NaN and infinities, negative decimals,
    # dates, booleans and timestamps, each with NULLs and heavy repeats.
    texts = ["", "a'b", "back\\slash", "é", "日本", "x\ny", "''", "\\'", "Z", None]
    doubles = [float("nan"), float("-inf"), float("inf"), -0.0, 0.0, 1.5, -2.25, 1e-300, None]
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        rows.append((i, rng.choice(texts), rng.choice(doubles),
                     None if i % 17 == 0 else Decimal(rng.randint(-500, 500)) / 100,
                     None if i % 13 == 0 else dt.date(2000, 1, 1) + dt.timedelta(days=rng.randint(0, 40)),
                     None if i % 11 == 0 else rng.random() < 0.5,
                     None if i % 7 == 0 else dt.datetime(2021, 1, 1) + dt.timedelta(seconds=rng.randint(0, 99))))
    df = spark.createDataFrame(rows, "id bigint, s string, d double, m decimal(10,2), day date, b boolean, "
                                     "t timestamp")
    _check_ntiles(df, [([("s", True), ("id", True)], 5), ([("s", False), ("id", False)], 5),
                       ([("d", True), ("id", True)], 6), ([("d", False), ("id", True)], 6),
                       ([("m", True), ("id", True)], 5), ([("day", False), ("b", True), ("id", True)], 3),
                       ([("t", True), ("id", True)], 5)])


def test_ordered_positions_equal_row_number_per_group(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "b", None, "c"]), None if rng.random() < 0.1 else rng.randint(0, 20))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, g string, v int")
    got = ordered_positions(df, [("v", True), ("id", True)], group_cols=["g"])
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")
    want = df.select("id", (F.row_number().over(w) - 1).alias("want"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("want_n"))
    joined = got.join(want, "id")
    assert joined.count() == 5000
    assert joined.filter((F.col("_start") != F.col("want")) | (F.col("_group_n") != F.col("want_n"))).count() == 0


def test_ntiles_follow_a_string_collation(spark):
    # Under a case-insensitive collation, Spark's order differs from binary order.
    words = ["apple", "Apple", "APPLE", "banana", "Banana", "cherry", "Cherry", "zeta", "Zeta", "ápple", None]
    rng = random.Random(5)
    rows = [(i, rng.choice(words)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, s string").withColumn("s", F.collate("s", "UTF8_LCASE"))
    _check_ntiles(df, [([("s", True), ("id", True)], 5), ([("s", False), ("id", True)], 7)])
