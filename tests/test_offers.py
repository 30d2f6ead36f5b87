"""Category paths and product offers over small made-up histories, against brute force and by hand."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import product as every

from retailscope.plans import offers
from retailscope.sources.tables import SHOP_ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS

START = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def order(id, user, hours, status="Complete"):
    return id, user, status, "F", START + dt.timedelta(hours=hours), None, None, None, 1


def item(id, order, product):
    return id, order, 1, product, "Complete", START, Decimal("1.00")


def product(id, category):
    return id, f"p{id}", "b", category, "Women", "s", Decimal("1.0000"), Decimal("9.00")


def frames(spark, orders, items, products):
    return (spark.createDataFrame(orders, SHOP_ORDERS), spark.createDataFrame(items, SHOP_ORDER_ITEMS),
            spark.createDataFrame(products, SHOP_PRODUCTS))


def follows(history, path):
    now = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
    for category in path:
        later = [at for at, c in history if c == category and at > now]
        if not later:
            return False
        now = min(later)
    return True


def test_paths_match_a_search_over_all_sequences(spark):
    chance = random.Random(3)
    history = {(u, c, START + dt.timedelta(hours=chance.randrange(60)))  # several orders a day, some at the same hour
               for u in range(25) for c in chance.choices("abc", k=chance.randrange(1, 9))}
    history |= {(99, c, START + dt.timedelta(hours=h)) for c in "abc" for h in range(40)}  # one account that buys everything
    found = offers.next_category_paths(spark.createDataFrame(sorted(history), "user_id long, category string, at timestamp"),
                                       least_buyers=4, least_per_thousand=200)
    users = {u: [(at, c) for v, c, at in history if v == u] for u, _, _ in history}
    want = {}
    for length in range(2, 7):
        for path in every("abc", repeat=length):
            buyers = sum(follows(h, path) for h in users.values())
            if buyers >= 4 and buyers * 5 >= len(users):
                want[" > ".join(path)] = (buyers, buyers / len(users))
    got = found.collect()
    assert max(map(len, want)) > len("a > b") and len(got) == len(want)
    assert {r.path: (r.buyers, r.share) for r in got} == want


def test_only_buyers_who_came_back_look_for_a_next_purchase(spark, monkeypatch):
    history = [(u, c, START + dt.timedelta(hours=30 * h)) for u in range(6) for h, c in enumerate("abc"[:1 + u % 3])]
    asked, search = [], offers.next_purchases

    def watched(bought, since, *others):
        asked.extend((r.user_id, r["at"].astimezone(dt.timezone.utc)) for r in since.collect())
        return search(bought, since, *others)

    monkeypatch.setattr(offers, "next_purchases", watched)
    found = offers.next_category_paths(spark.createDataFrame(history, "user_id long, category string, at timestamp"),
                                       least_buyers=2, least_per_thousand=0)
    assert {r.path: r.buyers for r in found.collect()} == {"a > b": 4, "a > c": 2, "b > c": 2, "a > b > c": 2}
    last = {u: max(at for v, _, at in history if v == u) for u in range(6)}
    assert asked and all(at < last[u] for u, at in asked)


def test_paths_over_missing_values_and_repeated_rows(spark):
    at = [START + dt.timedelta(hours=h) for h in range(3)]
    history = [(u, c, t) for u in (1, 2, None) for c, t in [("a", at[0]), ("b", at[1]), (None, at[2]), ("c", None)]] * 2
    found = offers.next_category_paths(spark.createDataFrame([*history, (3, "a", None)], "user_id long, category string, at timestamp"),
                                       least_buyers=2, least_per_thousand=0).collect()
    # A missing category is a step without a name, a missing time follows nothing, and all unknown buyers count as one.
    assert sorted((r.path, r.buyers, r.share) for r in found) == [("a", 2, 0.5), ("a > b", 2, 0.5), ("a > b", 2, 0.5), ("b", 2, 0.5)]


def test_history_takes_completed_orders_of_known_buyers_and_categories(spark):
    orders = [order(1, 1, 0), order(1, 1, 0), order(2, 1, 5, "complete"), order(3, None, 1), order(4, 2, 2), order(5, 3, 3)]
    items = [item(1, 1, 1), item(1, 1, 1), item(2, 1, 2), item(3, 2, 1), item(4, 3, 1), item(5, 4, 3), item(6, 5, 9)]
    got = offers.category_history(*frames(spark, orders, items, [product(1, "a"), product(2, "a"), product(3, None)])).collect()
    assert [(r.user_id, r.category, r["at"].astimezone(dt.timezone.utc)) for r in got] == [(1, "a", START)]
    assert offers.next_category_paths(offers.category_history(*frames(spark, [], [], []))).count() == 0


def test_offers_are_new_to_the_buyer_and_learnt_before_the_cutoff(spark):
    products = [product(n, "ab"[n % 2]) for n in range(1, 7)] + [product(7, None)]
    bought = {1: [1, 2], 2: [1, 2], 3: [1, 3], 4: [1, 2, 3, 4, 5, 6, 7], 5: [6]}
    orders = [order(u, u, u) for u in bought] + [order(n, 8, 24 * 200) for n in range(100, 120)] + [order(200, 9, 0, "Shipped")]
    items = [item(100 * u + p, u, p) for u, ps in bought.items() for p in ps]
    items += [item(9000 + n, n, 5) for n in range(100, 120)] + [item(9999, 200, 1), item(9998, 1, 77)]
    best = [p for p, _ in sorted(Counter(p for ps in bought.values() for p in ps).items(), key=lambda x: (-x[1], x[0]))]
    for hot_rows in (1, 1000):  # with and without keys joined by broadcast
        got = {}
        for r in sorted(offers.buyer_recommendations(*frames(spark, orders, items, products), cutoff="2021-05-01", offers=3,
                                                     hot_rows=hot_rows).collect()):
            got.setdefault(r.user_id, []).append((r.rank, r.product_id))
        # Nobody ordered twice, so every group's list is that of the best sellers; 4 has the whole catalogue.
        assert got == {u: list(enumerate([p for p in best if p not in ps][:3], 1)) for u, ps in bought.items() if u != 4}


def test_offers_follow_what_others_with_the_same_start_bought_later(spark):
    products = [product(1, "a"), product(2, "b"), product(3, "c"), product(4, "d")]
    orders, items = [], []
    for user in range(20):  # who begins with 1 goes on to 3, who begins with 2 to 4; 4 sells better by one
        for step, bought in enumerate([1, 3] if user < 9 else [2, 4]):
            orders.append(order(10 * user + step, user, step))
            items.append(item(10 * user + step, 10 * user + step, bought))
    orders += [order(900, 50, 0), order(901, 51, 0)]
    items += [item(900, 900, 1), item(901, 901, 2)]
    got = {r.user_id: r.product_id for r in offers.buyer_recommendations(
        *frames(spark, orders, items, products), offers=1, prior=1.0).collect()}
    assert (got[50], got[51]) == (3, 4)
