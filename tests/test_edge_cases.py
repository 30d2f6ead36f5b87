"""Hand-built cases for the semantic corners of each report.

Every input here is made up for the test; the expected values follow from
the definitions in the library's docstrings.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailscope.functions.dates import month_index
from retailscope.functions.numeric import cut_right_closed
from retailscope.functions.text import zero_digits_to_one
from retailscope.operators.cleaning import category_counts, delete_where, duplicate_keys
from retailscope.operators.ranking import global_ntile
from retailscope.operators.stats import box_stats, correlation_matrix, outcome_by_factor
from retailscope.plans import churn, rfm, transactions
from retailscope.sources.tables import (BANK_TRANSACTIONS
                                        )

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, schema, rows):
    """Rows given as dicts; missing columns are NULL."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def order(order_id, user_id, created, status="Complete", n=1):
    return {"order_id": order_id, "user_id": user_id, "status": status, "gender": "F",
            "created_at": ts(created), "num_of_item": n}


def item(item_id, order_id, user_id, product_id, price, created):
    return {"id": item_id, "order_id": order_id, "user_id": user_id, "product_id": product_id,
            "status": "Complete", "created_at": ts(created),
            "sale_price": None if price is None else Decimal(str(price))}


def product(pid, retail, cost, category="Tops", name="p"):
    return {"id": pid, "name": name, "brand": "b", "category": category, "department": "Women", "sku": "s",
            "cost": Decimal(str(cost)), "retail_price": Decimal(str(retail))}


def test_month_index_ignores_day(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31), dt.datetime(2021, 1, 1))], "a timestamp, b timestamp")
    assert df.select(month_index("b", "a")).first()[0] == 2


def txn(tid, cid, date, amount, gender="M", dob="1980-05-05", loc="CITY", time=101010):
    return {"transaction_id": tid, "customer_id": cid, "customer_dob": dob, "cust_gender": gender,
            "cust_location": loc, "cust_account_balance": Decimal("100.00"),
            "transaction_date": None if date is None else dt.date.fromisoformat(date), "transaction_time": time,
            "transaction_amount_inr": None if amount is None else Decimal(str(amount))}


def test_recency_replaces_every_zero_digit(spark):
    df = spark.createDataFrame([(0,), (10,), (109,), (110,)], "d long")
    assert [r[0] for r in df.select(zero_digits_to_one("d")).collect()] == ["1", "11", "119", "111"]


def test_rfm_metrics_reported_definitions(spark):
    txns = frame(spark, BANK_TRANSACTIONS, [txn("T1", "C1", "2021-01-01", 2), txn("T2", "C1", "2021-01-06", 3)])
    m = rfm.rfm_metrics(transactions.clean_transactions(txns)).collect()[0]
    assert (m.recency, m.frequency, m.monetary) == (Decimal(5), Decimal(2), Decimal(3))
    since = rfm.rfm_scores_since_last(transactions.clean_transactions(txns), as_of="2021-01-31").collect()[0]
    assert (since.recency, since.frequency, since.monetary) == (25, 2, Decimal("5.00"))


def test_quintiles_break_ties_by_customer_id(spark):
    metrics = spark.createDataFrame([(f"C{i}", Decimal(1), Decimal(1), Decimal(1)) for i in range(7)],
                                    "customer_id string, recency decimal(18,0), frequency decimal(18,0), "
                                    "monetary decimal(18,0)")
    tiles = [r.rfm_frequency for r in rfm.rfm_scores(metrics).orderBy("customer_id").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_ntile_small_and_empty(spark):
    three = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2)], "k string, v int")
    assert [r.t for r in global_ntile(three, [("v", True), ("k", True)], 5, "t").orderBy("v").collect()] == [1, 2, 3]
    empty = three.filter("v > 10")
    out = global_ntile(empty, [("v", True), ("k", True)], 5, "t")
    assert out.count() == 0 and out.columns == ["k", "v", "t"]


def test_segment_map_covers_every_cell_once():
    cells = [c for cs in rfm.SEGMENT_CELLS.values() for c in cs]
    assert len(cells) == 125 and len(set(cells)) == 125
    assert set(cells) == {f"{r}{f}{m}" for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)}


def test_duplicate_ids_skip_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "transaction_id string")
    assert [tuple(r) for r in duplicate_keys(df, "transaction_id").collect()] == [("a", 2)]
    counts = {r[0]: r[1] for r in category_counts(df, "transaction_id").collect()}
    assert counts == {"a": 2, None: 0}


def test_invalid_gender_is_exact(spark):
    txns = frame(spark, BANK_TRANSACTIONS, [txn(f"T{i}", "C1", "2021-01-01", 1, gender=g)
                                            for i, g in enumerate(["F", "T", "t", None])])
    assert sorted(r.cust_gender for r in transactions.drop_invalid_gender(txns).collect()) == ["F", "t"]


def test_birth_date_bounds_inclusive(spark):
    dobs = ["1919-12-31", "1920-01-01", "2023-01-01", "2023-01-02", None]
    txns = frame(spark, BANK_TRANSACTIONS, [txn(f"T{i}", "C1", "2021-01-01", 1, dob=d) for i, d in enumerate(dobs)])
    kept = sorted((r.customer_dob for r in transactions.restrict_birth_dates(txns).collect()),
                  key=lambda d: (d is not None, d))
    assert kept == [None, dt.date(1920, 1, 1), dt.date(2023, 1, 1)]
    clean = transactions.clean_transactions(txns).collect()
    assert len(clean) == 2 and "transaction_time" not in transactions.clean_transactions(txns).columns


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    kept = sorted(delete_where(df, F.col("x") > 3).collect(), key=lambda r: (r.x is not None, r.x))
    assert [r.x for r in kept] == [None, 1]


def test_age_bins_right_closed(spark):
    df = spark.createDataFrame([(0,), (30,), (31,), (60,), (61,), (None,)], "age long")
    got = [r[0] for r in df.select(cut_right_closed("age", churn.AGE_EDGES, churn.AGE_LABELS)).collect()]
    assert got == [None, "<30", "30-40", "50-60", ">60", None]


def test_distribution_labels_by_value(spark):
    df = spark.createDataFrame([(1,), (1,), (0,)], "exited int")
    got = {r.label: r.pct for r in churn.churn_distribution(df).collect()}
    assert got == {"Churned": 66.7, "Retained": 33.3}


def test_correlation_pairwise_complete(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, None, 7.0), (3.0, 5.0, 7.0), (4.0, 4.0, 7.0), (9.0, 7.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, k double")
    got = {(r.col_x, r.col_y): r.corr for r in correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert round(got[("a", "b")], 6) == 0.917457
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "k")] is None and got[("a", "a")] == 1.0 and got[("k", "k")] is None


def test_rates_skip_null_factor(spark):
    df = spark.createDataFrame([("Spain", 1), ("Spain", 0), (None, 1)], "geography string, exited int")
    rows = outcome_by_factor(df, "geography").collect()
    assert [(r.geography, r.retained, r.churned, r.churn_rate) for r in rows] == [("Spain", 1, 1, 0.5)]


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(0, float(v)) for v in (1, 2, 3, 4, 100)], "g int, x double")
    r = box_stats(df, "g", "x").collect()[0]
    assert (r.n, r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.n_outliers) == (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_box_stats_interpolates(spark):
    df = spark.createDataFrame([(0, float(v)) for v in (1, 2, 3, 4)] + [(1, float("nan")), (1, 5.0)],
                               "g int, x double")
    rows = {r.g: r for r in box_stats(df, "g", "x").collect()}
    assert (rows[0].q1, rows[0].median, rows[0].q3) == (1.75, 2.5, 3.25)
    assert rows[1].n == 1 and rows[1].median == 5.0


def test_hot_key_split_equals_plain_join(spark):
    from retailscope.operators.joins import join_hot_split
    big = spark.createDataFrame([(k, i) for i, k in enumerate([7] * 50 + [1, 2, 3, None, 99] * 3)], "k long, v long")
    lookup = spark.createDataFrame([(7, "hot"), (1, "a"), (2, "b"), (3, "c")], "k long, name string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        split = join_hot_split(big, lookup, "k", how, min_rows=10)
        plain = big.join(lookup, "k", how)
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0, how


def test_locations_lose_every_kind_of_edge_white_space(spark):
    rows = [{"transaction_id": f"T{i}", "customer_id": "C1", "cust_location": loc,
             "transaction_date": dt.date(2021, 3, 1), "transaction_amount_inr": Decimal("5.00")}
            for i, loc in enumerate(["Pune", "Pune ", "\tPune\n", " Pune\r", "Pu ne", None])]
    txns = frame(spark, BANK_TRANSACTIONS, rows)
    got = {r.location: r.transactions for r in transactions.location_monthly_summary(txns).collect()}
    assert got == {"Pune": 4, "Pu ne": 1, None: 1}
