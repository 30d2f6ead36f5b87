"""Hand-worked rows for prices, payments, visits, survival and churn tests. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailscope.operators.keyed import KeyedTable, add_combine
from retailscope.operators.stats import independence, outcome_by_factors, separation
from retailscope.plans import groups, orders, payments, pricing, visits
from retailscope.sources.sinks import append_rows, replace_table
from retailscope.sources.tables import BANK_TRANSACTIONS, SHOP_ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS, SHOP_USERS
from tests.test_worked_examples import item, product, rows


def user(id, country, source):
    return id, "a", "b", None, 30, "F", country, source, dt.datetime(2020, 1, 1)


def payment(id, customer, day, amount, balance="1.00", time=1):
    return id, customer, None, "F", "x", None if balance is None else D(balance), dt.date.fromisoformat(day), time, \
        None if amount is None else D(amount)


def test_items_against_their_products_previous_price(spark):
    items = spark.createDataFrame([
        item(1, 1, 1, 7, "10.00", "2018-12-01"), item(2, 1, 1, 7, "8.00", "2019-01-05"), item(3, 1, 1, 7, "9.00", "2019-01-05"),
        item(3, 1, 1, 7, "9.00", "2019-01-05"), item(4, 1, 1, 7, "0.00", "2019-01-06"), item(5, 1, 1, 7, None, "2019-01-06"),
        item(6, 1, 1, 7, "9.00", "2019-01-20"), item(7, 1, 1, 8, "5.00", "2019-01-01"), item(8, 1, 1, 8, "4.00", "2022-04-30"),
        item(9, 1, 1, 8, "4.00", "2022-04-30 00:00:01")], SHOP_ORDER_ITEMS)
    assert rows(pricing.price_change_effect(items)) == [
        ("2019-01", 4, 1, 1, 31 / 4, (10 + 8 + 9 + 5) / 4), ("2022-04", 1, 1, 0, 4.0, 5.0)]


def test_cube_counts_each_buyer_once_per_level(spark):
    items = spark.createDataFrame([
        item(1, 1, 1, 1, "5.00", "2021-01-01"), item(2, 1, 1, 2, None, "2021-01-01"), item(2, 1, 1, 2, None, "2021-01-01"),
        item(3, 2, 2, 1, "7.00", "2021-01-01"), item(4, 3, None, 99, "1.00", "2021-01-01")], SHOP_ORDER_ITEMS)
    products = spark.createDataFrame([product(1, "Tops", "1", "2"), product(2, "Socks", "1", "2")], SHOP_PRODUCTS)
    users = spark.createDataFrame([user(1, "Spain", "Email"), user(2, "Spain", "Search")], SHOP_USERS)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in pricing.revenue_cube(items, products, users).collect()}
    assert found["category,country,traffic_source", None, None, None] == (4, D("13.00"), 2)
    assert found["country,traffic_source", "Tops", None, None] == (2, D("12.00"), 2)
    assert found["category,traffic_source", None, "Spain", None] == (3, D("12.00"), 2)
    assert found["category,traffic_source", None, None, None] == (1, D("1.00"), 0)
    assert found["", "Socks", "Spain", "Email"] == (1, D("0.00"), 1) and len(found) == 4 + 3 + 4 + 3 + 3 + 2 + 3 + 1


def test_payments_far_above_the_month_before(spark):
    txns = spark.createDataFrame([
        payment("a", "C1", "2021-01-01", "1.00"), payment("b", "C1", "2021-01-10", "2.00"), payment("b", "C1", "2021-01-10", "2.00"),
        payment("c", "C1", "2021-01-31", "0.00"), payment("d", "C1", "2021-01-31", "10.00"),  # same day: 2 earlier payments
        payment("e", "C1", "2021-02-01", "40.01"), payment("f", "C1", "2021-02-01", "40.00"),  # 1 January is 31 days ago
        payment("g", "C2", "2021-02-01", "99.00"), payment("h", None, "2021-02-01", "99.00"), payment("i", "C1", "2021-02-01", None)],
        BANK_TRANSACTIONS)
    assert rows(payments.unusual_transactions(txns)) == [("e", "C1", dt.date(2021, 2, 1), D("40.01"), 3, 4.0)]


def test_balances_go_on_through_quiet_months(spark):
    txns = spark.createDataFrame([
        payment("a", "C1", "2021-01-05", "1", "10.00", 90000), payment("b", "C1", "2021-01-05", "1", "20.00", None),
        payment("c", "C2", "2021-03-31", "1", "7.00"), payment("d", "C2", "2021-03-31", "1", "8.00"),
        payment("e", "C2", "2021-03-31", "1", None), payment("f", None, "2021-05-31", "1", "8.00")], BANK_TRANSACTIONS)
    jan, mar = dt.date(2021, 1, 5), dt.date(2021, 3, 31)
    want = [("2021-01", "C1", D("10.00"), jan), ("2021-02", "C1", D("10.00"), jan), ("2021-03", "C1", D("10.00"), jan),
            ("2021-03", "C2", D("8.00"), mar)]
    assert rows(payments.customer_balance_history(txns, "worked_balances")) == want
    again = payments.append_balances("worked_balances", "2021-03", payments.last_balances(txns))
    assert rows(again) == want
    on = payments.append_balances("worked_balances", "2021-04", payments.last_balances(txns))
    assert rows(on)[4:] == [("2021-04", "C1", D("10.00"), jan), ("2021-04", "C2", D("8.00"), mar)]
    assert payments.customer_balance_history(txns.limit(0), "worked_balances").count() == 0


def test_append_casts_by_position_and_fails_as_a_whole(spark):
    replace_table(spark.range(2).selectExpr("cast(id as int) a", "cast(id as string) b"), "worked_append")
    found = append_rows(spark.createDataFrame([("7", 8)], "b string, x int"), "worked_append")
    assert found.dtypes == [("a", "int"), ("b", "string")] and rows(found) == [(0, "0"), (1, "1"), (7, "8")]
    bad = spark.createDataFrame([(str(i) if i < 900 else "none", i) for i in range(1000)], "a string, b int").repartition(8)
    with pytest.raises(Exception, match="none"):
        append_rows(bad, "worked_append")
    assert spark.table("worked_append").count() == 3
    with pytest.raises(ValueError):
        append_rows(spark.range(1), "worked_append")


def test_sessions_end_after_more_than_half_an_hour(spark):
    events = [(1, "12:00:00", 5, "view"), (2, "12:30:00", 5, "click"), (2, "12:30:00", 5, "click"), (4, "12:30:00", 5, None),
              (3, "13:00:00.000001", 5, "buy"), (5, "12:00:00", 6, None), (6, "12:00:00", None, "view"), (7, None, 6, "view")]
    table = spark.createDataFrame(events, "event_id long, ts string, user_id long, event_type string").withColumn(
        "ts", F.concat(F.lit("2024-01-31 "), "ts").cast("timestamp_ntz"))
    found = [(r.user_id, str(r.session_start.time()), str(r.session_end.time()), r.events, r.steps)
             for r in visits.event_sessions(table).orderBy("user_id", "session_start").collect()]
    assert found == [(5, "12:00:00", "12:30:00", 3, ["view", "click"]), (5, "13:00:00.000001", "13:00:00.000001", 1, ["buy"]),
                     (6, "12:00:00", "12:00:00", 1, [])]


def test_chi_squared_of_known_tables(spark):
    people = [("a", i % 2, int(i < 30)) for i in range(100)] + [("b", i % 2, int(i < 50)) for i in range(100)]
    table = spark.createDataFrame(people, "kind string, even int, exited int")
    rates = outcome_by_factors(table, {"kind": F.col("kind"), "even": F.col("even"), "one": F.lit("x")})
    found = {r.factor: r for r in independence(rates).collect()}
    assert found["kind"].chi_squared == pytest.approx(25 / 3) and found["kind"].p_value == 0.003892
    assert found["kind"].cramers_v == pytest.approx((25 / 600) ** 0.5) and found["kind"].degrees_of_freedom == 1
    assert (found["even"].chi_squared, found["even"].p_value) == (0.0, 1.0)
    assert tuple(found["one"])[1:] == (200, None, None, None, None)


def test_separation_counts_equal_values_half(spark):
    table = spark.createDataFrame([(1.0, 0), (2.0, 0), (2.0, 1), (3.0, 1), (float("nan"), 1), (None, 0)], "x double, exited int")
    found = {r.factor: tuple(r)[1:] for r in separation(table.withColumn("none", F.lit(None)), ["x", "none"], "exited").collect()}
    assert found == {"x": (2, 2, 3.5 / 4), "none": (0, 0, None)}


def test_hours_to_delivery_per_country(spark):
    def sent(id, user_id, shipped, delivered):
        at = dt.datetime(2021, 3, 1)
        return (id, user_id, "Shipped", "F", at, *[None if h is None else at + dt.timedelta(hours=h) for h in (shipped, delivered)], None, 1)

    table = spark.createDataFrame([sent(1, 1, 10, 20), sent(1, 1, 10, 20), sent(2, 1, 20, None), sent(3, 1, 40, 40), sent(4, None, None, None)],
                                  SHOP_ORDERS)
    found = rows(orders.delivery_times(table, spark.createDataFrame([user(1, "Spain", "Email")], SHOP_USERS)))
    assert found[1][:4] == ("2021-03", None, 1, 0) and found[1][4:] == (None,) * 4
    assert found[0][:4] == ("2021-03", "Spain", 3, 2) and found[0][4:] == pytest.approx((20, 38, 30, 39))


def test_rules_over_baskets_match_a_plain_count(spark):
    baskets = [["a", "b", "c"]] * 6 + [["a", "b"]] * 2 + [["b", "c", "d"]] * 5 + [["c"]] * 7 + [["a", "c", "d"]] * 4
    found = rows(groups.basket_rules(spark.createDataFrame([(b,) for b in baskets], "basket array<string>")))
    want = []
    for pair, further in (("ab", "c"), ("ac", "b"), ("bc", "a"), ("bc", "d"), ("bd", "c"), ("cd", "b")):
        both, all_three, third = (sum(set(s) <= set(b) for b in baskets) for s in (pair, pair + further, further))
        want.append((" + ".join(pair), further, all_three, all_three / both, all_three / both / (third / len(baskets))))
    assert [r[:3] for r in found] == [w[:3] for w in want]
    assert [x for r in found for x in r[3:]] == pytest.approx([x for w in want for x in w[3:]])
    assert groups.basket_rules(spark.createDataFrame([], "basket array<string>")).count() == 0


def test_clusters_separate_customers_of_unlike_behaviour(spark):
    made = [(f"C{i}", (1, 300)[i % 2] + i % 3, (1, 90)[i // 2 % 2], D(100), "111") for i in range(80)]
    scores = spark.createDataFrame(made, "customer_id string, recency long, frequency long, monetary decimal(38,2), rfm_cell string")
    found = {r.customer_id: r for r in groups.customer_clusters(scores, groups=4, seeds=(1, 2, 3, 4, 5)).collect()}
    kinds = {(i % 2, i // 2 % 2, found[f"C{i}"].cluster) for i in range(80)}
    assert len(found) == 80 and len(kinds) == 4 and {k[2] for k in kinds} <= {1, 2, 3, 4} and found["C0"].rfm_segment == "Lost"
    assert groups.customer_clusters(scores.limit(0)).count() == 0


def test_a_keyed_table_keeps_a_fixed_number_of_copies(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    table = KeyedTable(spark, str(tmp_path / "t"), schema, ["k"], num_buckets=3)
    sizes = []
    for batch in range(12):
        table.upsert(spark.createDataFrame([(k, 1) for k in range(batch % 4, 12)], schema), add_combine(["k"], sums=["n"]), batch)
        sizes.append(len(list((tmp_path / "t").glob("*/_bucket=*"))))
    assert max(sizes) <= 6 and len(list((tmp_path / "t").iterdir())) <= 6
    again = KeyedTable(spark, str(tmp_path / "t"), schema, ["k"], num_buckets=3)
    again.upsert(spark.createDataFrame([(0, 1)], schema), add_combine(["k"], sums=["n"]), 11)  # replayed after a restart
    assert {r.k: r.n for r in again.read().collect()} == {k: sum(b % 4 <= k for b in range(12)) for k in range(12)}
