"""Planning figures on small made-up rows with known answers."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from marketlake.operators import planning as P


def test_sellers_move_between_segments_and_stay_without_sales(spark):
    day = dt.date
    rows = [("a", f"c{i}", day(2017, 2, 1), 100.0) for i in range(5)]  # small at once
    rows += [("a", f"c{i}", day(2017, 8, 1), 100.0) for i in range(3, 10)]  # regular after a quarter without sales
    rows += [("b", "c1", day(2017, 5, 1), None), ("b", None, day(2017, 12, 31), 9999.0)]  # one customer: micro for good
    found = P.seller_progression(spark.createDataFrame(rows, "seller_id string, customer_id string, order_date date, price double"))
    assert {tuple(r) for r in found.collect()} == {
        ("2017-Q1", "new", "small_seller", 1),
        ("2017-Q2", "small_seller", "small_seller", 1), ("2017-Q2", "new", "micro_seller", 1),
        ("2017-Q3", "small_seller", "regular_seller", 1), ("2017-Q3", "micro_seller", "micro_seller", 1),
        ("2017-Q4", "regular_seller", "regular_seller", 1), ("2017-Q4", "micro_seller", "micro_seller", 1),
    }


def test_weekly_demand_counts_weeks_without_sales(spark):
    day = dt.date
    # 7 January 2018 is a Sunday; the fact spans four weeks.
    rows = [("p", " sp", day(2018, 1, 6)), ("p", "SP", day(2018, 1, 7)), ("p", "Sp ", day(2018, 1, 13)), ("p", "SP", day(2018, 1, 21)), ("p", "SP", day(2018, 1, 27)), ("q", None, day(2018, 1, 9))]
    found = {(r.product_id, r.customer_state): r[2:] for r in P.regional_stock_demand(spark.createDataFrame(rows, "product_id string, customer_state string, order_date date")).collect()}
    assert found == {
        ("p", "SP"): (5, 3, 1.25, pytest.approx((11 / 16) ** 0.5), 2, day(2018, 1, 7)),
        ("q", None): (1, 1, 0.25, pytest.approx((3 / 16) ** 0.5), 1, day(2018, 1, 7)),
    }


def test_review_words_in_any_case_and_encoding(spark):
    rows = [
        ("r1", "o1", 5, "Ótimo", "ótimo produto, produto_bom 10x"),
        ("r1", "o1", 5, "Ótimo", "ótimo produto, produto_bom 10x"),
        ("r2", "o2", 1, None, "otimo? \U0001f600produto"),
        ("r3", "o3", 3, "PRODUTO", None),
        ("r4", "o4", 9, "produto", None),
    ]
    reviews = spark.createDataFrame(rows, "review_id string, order_id string, review_score long, review_comment_title string, review_comment_message string")
    assert {r.word: tuple(r[1:]) for r in P.review_terms(reviews).collect()} == {
        "ótimo": (1, 5.0, 1, 0), "produto": (3, 3.0, 1, 1), "bom": (1, 5.0, 1, 0), "x": (1, 5.0, 1, 0), "otimo": (1, 1.0, 0, 1),
    }


def test_recommendations_equal_those_of_all_candidates(spark):
    rng = random.Random(3)
    orders = {f"o{i}": {min(int(rng.expovariate(0.25)), 25) for _ in range(rng.randint(1, 5))} for i in range(80)}
    buyer = {order: f"p{rng.randint(0, 25)}" for order in orders}
    items = spark.createDataFrame([(order, f"{p:02}") for order, products in orders.items() for p in products], "order_id string, product_id string")
    headers = spark.createDataFrame([(order, person.replace("p", "c")) for order, person in buyer.items()], "order_id string, customer_id string")
    people = spark.createDataFrame([(f"c{i}", f"p{i}" if i else None) for i in range(26)], "customer_id string, customer_unique_id string")

    holding = defaultdict(set)
    for order, products in orders.items():
        for product in products:
            holding[product].add(order)
    expected = set()
    for person in set(buyer.values()) - {"p0"}:
        own = set().union(*(orders[order] for order in orders if buyer[order] == person))
        scores = {c: max(len(holding[c] & holding[a]) / len(holding[a]) for a in own) for c in holding if c not in own}
        best = sorted((c for c in scores if scores[c]), key=lambda c: (-scores[c], -len(holding[c]), c))[:3]
        expected |= {(person, rank, f"{c:02}", scores[c]) for rank, c in enumerate(best, 1)}
    assert {tuple(r) for r in P.product_recommendations(items, headers, people, 3).collect()} == expected


def test_builds_are_compared_by_key(spark):
    schema = "k long, n long, b string, a double, made_at long"
    old = spark.createDataFrame([(1, 1, "x", 1.0, 0), (1, 2, "x", 1.0, 0), (None, 1, None, None, 0), (2, 1, None, 1.0, 0), (3, 1, None, None, 0)], schema)
    new = spark.createDataFrame([(1, 1, "x", 1.0, 9), (1, 2, "y", None, 9), (None, 1, None, None, 9), (2, 1, "", 1.0, 9), (4, 1, None, None, 9)], schema)
    found = {tuple(r) for r in P.compare_builds(old, new, ["k", "n"], ["made_at"]).collect()}
    assert found == {(1, 2, "changed", "a,b"), (2, 1, "changed", "b"), (3, 1, "removed", None), (4, 1, "added", None)}
    assert P.compare_builds(old, old, ["k", "n"]).count() == 0
    swapped = {tuple(r)[:3] for r in P.compare_builds(new, old, ["k", "n"], ["made_at"]).collect()}
    assert {(3, 1, "added"), (4, 1, "removed")} <= swapped
