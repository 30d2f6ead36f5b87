"""Streaming jobs over small multi-file feeds built by the tests.

Each feed is split into delivery files with increasing modification times;
the stream reads one file per micro-batch, is stopped half way and
restarted, and must end with the same table the batch job computes over all
rows. All rows are made up for the test.
"""

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from retailscope.operators.keyed import KeyedTable, add_combine
from retailscope.plans import rfm, transactions
from retailscope.sources.tables import BANK_TRANSACTIONS, SHOP_ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS
from retailscope.streaming import jobs, lapses
from retailscope.streaming.feeds import read_feed
from tests.oracle import compare, rows_of_spark

UTC = dt.timezone.utc


def _arrow_schema(spark, schema):
    return spark.createDataFrame([], schema).toArrow().schema


def write_deliveries(spark, folder, schema, chunks, start_index=0):
    """Write each chunk of row tuples as one Parquet delivery file, in order."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = _arrow_schema(spark, schema)
    for i, rows in enumerate(chunks, start=start_index):
        cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, arrow_schema)],
                                     schema=arrow_schema)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + i * 60
        os.utime(path, (stamp, stamp))


def all_rows(spark, schema, chunks):
    return spark.createDataFrame([r for c in chunks for r in c], schema)


def t(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text):
    return dt.date.fromisoformat(text)


def txn(tid, cid, date, amount, dob="1980-01-01", gender="M"):
    return (tid, cid, dob, gender, "CITY", Decimal("10.00"), None if date is None else d(date), 1200,
            None if amount is None else Decimal(str(amount)))


def run_in_two_parts(spark, tmp_path, schema, chunks, start, result):
    """Feed the first half, run, feed the rest, run again (a restart), return the result."""
    feed = str(tmp_path / "feed")
    half = len(chunks) // 2
    write_deliveries(spark, feed, schema, chunks[:half])
    jobs.run_stream(start(read_feed(spark, feed, schema, max_files=1)))
    write_deliveries(spark, feed, schema, chunks[half:], start_index=half)
    jobs.run_stream(start(read_feed(spark, feed, schema, max_files=1)))
    return result()


def test_transactions_dedup_across_deliveries(spark, tmp_path):
    a = txn("T1", "C1", "2021-03-01", 5)
    b = txn("T1", "C1", "2021-03-01", 6)  # same id, other content: kept
    n = ("T9", None, None, None, None, None, None, None, None)  # NULLs compare equal
    chunks = [[a, n, txn("T2", "C2", "2021-03-02", 1)], [a, b], [n, txn("T3", "C3", None, 2)], [b, a]]
    target, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    got = run_in_two_parts(
        spark, tmp_path, BANK_TRANSACTIONS, chunks,
        lambda s: jobs.start_transactions_dedup(s, target, ck),
        lambda: jobs.loaded_rows(spark, target, BANK_TRANSACTIONS).drop("_month"))
    want = all_rows(spark, BANK_TRANSACTIONS, chunks).distinct()
    assert compare(rows_of_spark(got), rows_of_spark(want)) is None


def test_first_load_compares_with_nothing(spark, tmp_path, monkeypatch):
    a, n = txn("T1", "C1", "2021-03-01", 5), ("T9", None, None, None, None, None, None, None, None)
    batch, target = spark.createDataFrame([a, n, a, n], BANK_TRANSACTIONS), str(tmp_path / "table")
    with monkeypatch.context() as m:
        m.setattr(jobs, "loaded_rows", None)
        jobs.append_new_rows(batch, target, "transaction_date", "transaction_id")
    for again in (batch, batch.limit(0)):
        jobs.append_new_rows(again, target, "transaction_date", "transaction_id")
    got = jobs.loaded_rows(spark, target, BANK_TRANSACTIONS).drop("_month")
    assert compare(rows_of_spark(got), rows_of_spark(batch.distinct())) is None


def test_new_rows_are_found_with_one_shuffle(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (None, None), (None, None), (2, "b"), (None, "c")], "k long, v string")
    held = spark.createDataFrame([(1, "a"), (None, None), (2, None), (3, "d"), (3, "d")], "k long, v string")
    new = jobs.rows_not_in(rows, held)
    assert sorted(new.collect(), key=str) == sorted(rows.subtract(held).collect(), key=str) and new.count() == 3
    assert new._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange") == 1


def item(i, order_id, user_id, product_id, price, created):
    return (i, order_id, user_id, product_id, "Complete", t(created),
            None if price is None else Decimal(str(price)))


def test_order_items_load_keeps_first_arrival(spark, tmp_path):
    chunks = [[item(1, 1, 1, 1, 5, "2021-05-01"), item(2, 1, 1, 2, None, "2021-05-01")],
              [item(1, 1, 1, 1, 5, "2021-05-01"), item(3, 2, None, 99, 0, "2021-06-01")],
              [item(4, 3, 2, 1, 7, "2021-04-25"), item(2, 1, 1, 2, None, "2021-05-01")]]
    target, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    got = run_in_two_parts(spark, tmp_path, SHOP_ORDER_ITEMS, chunks,
                           lambda s: jobs.start_order_items_load(s, target, ck),
                           lambda: jobs.loaded_rows(spark, target, SHOP_ORDER_ITEMS).drop("_month"))
    want = all_rows(spark, SHOP_ORDER_ITEMS, chunks).distinct()
    assert compare(rows_of_spark(got), rows_of_spark(want)) is None


def order(order_id, user_id, created, status="Complete", n=1):
    return (order_id, user_id, status, "F", t(created), None, None, None, n)


def test_daily_category_revenue_counts_each_item_once(spark, tmp_path):
    products = spark.createDataFrame(
        [(1, "a", "b", "Tops", "Women", "s", Decimal("1.0000"), Decimal("3.00")),
         (2, "a", "b", None, "Men", "s", Decimal("1.0000"), Decimal("3.00"))], SHOP_PRODUCTS)
    chunks = [[item(1, 1, 1, 1, 5, "2021-05-01 10:00:00"), item(2, 1, 1, 2, None, "2021-05-01 11:00:00")],
              [item(1, 1, 1, 1, 5, "2021-05-01 10:00:00"), item(3, 2, 2, 1, 4, "2021-05-02 08:00:00")],
              [item(4, 3, 2, 99, 7, "2021-05-02 09:00:00"), item(5, 3, 2, 1, 2, "2021-04-30 23:00:00")]]
    table = jobs.daily_table(spark, str(tmp_path / "table"))
    got = run_in_two_parts(spark, tmp_path, SHOP_ORDER_ITEMS, chunks,
                           lambda s: jobs.start_daily_category_revenue(s, products, table, str(tmp_path / "items"),
                                                                               str(tmp_path / "ck")),
                           table.read)
    items = all_rows(spark, SHOP_ORDER_ITEMS, chunks).dropDuplicates(["id"])
    want = (items.join(products.select(F.col("id").alias("product_id"), F.col("category").alias("product_category")),
                       "product_id")
            .groupBy(F.date_format("created_at", "yyyy-MM-dd").alias("dates"), "product_category")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.coalesce(F.sum("sale_price"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    assert compare(rows_of_spark(got), rows_of_spark(want)) is None


def test_rfm_metrics_stream_equals_batch(spark, tmp_path):
    chunks = [[txn("T1", "C1", "2021-01-01", 2), txn("T2", "C2", "2021-03-01", 10)],
              [txn("T3", "C1", "2021-01-11", 3), txn("T4", "C1", "2021-01-11", 3, gender="T")],
              [txn("T5", "C2", "2020-12-20", 7), txn("T5", "C2", "2020-12-20", 7), txn("T6", "C3", None, 1)],
              [txn("T7", "C3", "2021-06-01", 4, dob="1800-01-01"), txn("T8", "C4", "2021-02-02", 1)]]
    table = jobs.customer_totals_table(spark, str(tmp_path / "table"), num_buckets=4)
    got = run_in_two_parts(spark, tmp_path, BANK_TRANSACTIONS, chunks,
                           lambda s: jobs.start_rfm_metrics(s, table, str(tmp_path / "ck")),
                           lambda: rfm.metrics_from_totals(table.read()))
    want = rfm.rfm_metrics(transactions.clean_transactions(all_rows(spark, BANK_TRANSACTIONS, chunks)))
    assert compare(rows_of_spark(got), rows_of_spark(want)) is None


def standing_notices(orders, days=90):
    """All notices by comparing every purchase with every other of its buyer."""
    bought = {(o[1], o[4]) for o in orders if o[2] == "Complete" and o[1] is not None}
    newest, away = max(o[4] for o in orders), dt.timedelta(days=days)
    return sorted((u, at, at + away) for u, at in bought if at + away <= newest
                  and not any(v == u and at < other < at + away for v, other in bought))


def notices(tables):
    return sorted((r.user_id, r.last_order_at.astimezone(UTC), r.lapsed_at.astimezone(UTC)) for r in tables.current().collect())


def test_notices_are_written_as_buyers_lapse_and_withdrawn_by_late_orders(spark, tmp_path):
    tables, feed, ck = lapses.LapseTables(spark, str(tmp_path / "t"), 4), str(tmp_path / "feed"), str(tmp_path / "ck")
    deliveries = [
        ([order(1, 1, "2021-01-01"), order(2, 2, "2021-01-05")], []),
        ([order(3, None, "2021-04-01", "Cancelled")], [(1, "2021-01-01")]),  # 90 days to the second; the other is not due
        ([order(4, 1, "2021-03-31 23:59:59")], []),  # late, a second before the time was up
        ([order(5, 3, "2022-01-01", "complete")], [(1, "2021-03-31 23:59:59"), (2, "2021-01-05")]),
        ([order(6, 2, "2021-04-05"), order(2, 2, "2021-01-05")],  # exactly 90 days later, so the notice stands
         [(1, "2021-03-31 23:59:59"), (2, "2021-01-05"), (2, "2021-04-05")])]
    for n, (rows, want) in enumerate(deliveries):
        write_deliveries(spark, feed, SHOP_ORDERS, [rows], start_index=n)
        jobs.run_stream(lapses.start_lapsed_buyers(read_feed(spark, feed, SHOP_ORDERS), tables, ck))
        assert [n[:2] for n in notices(tables)] == [(u, t(at)) for u, at in want]


def test_notices_do_not_depend_on_the_order_of_deliveries(spark, tmp_path):
    chance = random.Random(5)
    rows = [order(n, chance.choice([None, 1, 1, 1, 2, 3, 4, 5]),
                  str(dt.datetime(2020, 1, 1) + dt.timedelta(hours=chance.randrange(24 * 1100))),
                  chance.choice(["Complete", "Complete", "Shipped"])) for n in range(60)]
    rows += rows[:9]
    chance.shuffle(rows)
    tables = lapses.LapseTables(spark, str(tmp_path / "t"), 4)
    got = run_in_two_parts(spark, tmp_path, SHOP_ORDERS, [rows[n::6] for n in range(6)],
                           lambda s: lapses.start_lapsed_buyers(s, tables, str(tmp_path / "ck")), lambda: notices(tables))
    assert got and got == standing_notices(rows)


def test_keyed_table_replayed_batch_applies_once(spark, tmp_path):
    schema = "k string, n long"
    table = KeyedTable(spark, str(tmp_path / "kt"), spark.createDataFrame([], schema).schema, ["k"], num_buckets=4)
    combine = add_combine(["k"], sums=["n"])
    batch = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], schema)
    table.upsert(batch, combine, batch_id=0)
    table.upsert(batch, combine, batch_id=1)
    table.upsert(batch, combine, batch_id=1)  # replay of batch 1
    got = {r.k: r.n for r in table.read().collect()}
    assert got == {"a": 2, "b": 4, None: 6}


def test_keyed_table_replace_is_idempotent(spark, tmp_path):
    schema = spark.createDataFrame([], "k long, v string").schema
    table = KeyedTable(spark, str(tmp_path / "kt"), schema, ["k"], num_buckets=3)
    feed = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], schema)
    table.upsert(feed)
    table.upsert(feed)
    table.upsert(spark.createDataFrame([(2, "z")], schema))
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(1, "x"), (2, "z"), (3, None)]


def test_stopped_upsert_leaves_the_old_rows_and_its_replay_applies_once(spark, tmp_path):
    schema, path = spark.createDataFrame([], "k string, n long").schema, tmp_path / "kt"
    table = KeyedTable(spark, str(path), schema, ["k"], num_buckets=1)
    combine, rows = add_combine(["k"], sums=["n"]), spark.createDataFrame([("a", 1)], schema)
    table.upsert(rows, combine, batch_id=0)
    table.upsert(rows, combine, batch_id=1)
    (path / "0000000001.1" / "_SUCCESS").unlink()  # as if the second upsert had stopped before its end
    assert [r.n for r in table.read().collect()] == [1]
    table.upsert(rows, combine, batch_id=1)
    table.upsert(rows, combine, batch_id=1)
    assert [r.n for r in table.read().collect()] == [2]


def test_jobs_read_tables_that_are_folders(spark, tmp_path, sf001):
    names = ["bank_transactions", "shop_orders", "shop_order_items", "shop_products"]
    for name in names:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.transactions_dedup_job, jobs.order_items_load_job, jobs.monthly_completed_orders_job,
                jobs.daily_category_revenue_job, jobs.rfm_metrics_job, jobs.cohort_activity_job):
        whole, parts = rows_of_spark(job(spark, sf001)), rows_of_spark(job(spark, str(tmp_path)))
        assert whole and compare(parts, whole) is None, job.__name__
