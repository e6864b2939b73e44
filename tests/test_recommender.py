"""Recommendations for users: exact ranking by score, what is withheld, and quality on the stored tables."""

from __future__ import annotations

import numpy as np

from basketlens import queries as Q
from basketlens.operators.conform import clean_orders
from basketlens.plans import recommender
from basketlens.sources.tables import Tables
from basketlens.sources.warehouse import Warehouse
from tests.conftest import data_dir

VECTORS = "features array<float>"


def test_best_new_products_against_all_scores(spark, monkeypatch):
    chance = np.random.default_rng(1)
    products = {int(p): chance.integers(-3, 4, 2).astype(float).tolist() for p in chance.choice(1000, 40, replace=False)}
    users = {u: (chance.integers(-3, 4, 2).astype(float).tolist(), [int(p) for p in chance.choice(list(products), u)] + [5000]) for u in range(40)}
    expected = {(u, i + 1, p) for u, (vector, bought) in users.items() for i, (_, p) in enumerate(sorted(
        (-np.dot(vector, v), p) for p, v in products.items() if p not in bought)[:7])}
    left = spark.createDataFrame([(u, v, b) for u, (v, b) in users.items()], f"user_id bigint, {VECTORS}, bought array<bigint>")
    right = spark.createDataFrame(list(products.items()), f"product_id bigint, {VECTORS}")
    for at_a_time in (1000, 15):
        monkeypatch.setattr(recommender, "PRODUCTS_AT_A_TIME", at_a_time)
        monkeypatch.setattr(recommender, "SCORES_AT_A_TIME", 100)
        got = recommender.best_new_products(left, right, 7).select("user_id", "rank", "product_id").collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert recommender.best_new_products(left, right.limit(0), 7).count() == 0


def test_numbers_have_no_gaps(spark):
    ids = spark.range(0, 500, 3).unionByName(spark.range(9)).repartition(7)
    numbers = [r["n"] for r in recommender.numbered(ids, "n").collect()]
    assert sorted(numbers) == list(range(len(set(range(0, 500, 3)) | set(range(9)))))


def test_last_purchases_are_withheld(spark):
    t = Tables(spark, data_dir("sf0.001"))
    orders = clean_orders(t.user_orders)
    training, withheld = recommender.split_purchases(orders, t.order_products_prior)
    numbers, bought = {}, {}
    orders = {r["order_id"]: (r["user_id"], r["order_number"]) for r in orders.collect()}
    for line in t.order_products_prior.where("product_id is not null").collect():
        if line["order_id"] in orders:
            user, number = orders[line["order_id"]]
            numbers.setdefault(user, set()).add(number)
            bought.setdefault((user, number), set()).add(line["product_id"])
    kept, hidden = {}, {}
    for row in training.collect():
        kept.setdefault((row["user_id"], row["held_out"]), set()).add(row["product_id"])
    for row in withheld.collect():
        hidden.setdefault(row["user_id"], set()).add(row["product_id"])
    assert hidden.keys() == {user for user, held_out in kept if held_out} and hidden
    assert all(products == bought[user, max(numbers[user])] for user, products in hidden.items())
    assert all(products == set().union(*(bought[user, n] for n in numbers[user] if not (held_out and n == max(numbers[user]))))
               for (user, held_out), products in kept.items())


def test_recommendations_find_withheld_purchases(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.01"))
    warehouse = Warehouse(spark, scratch_dir)
    rows = recommender.user_recommendations(warehouse, t.user_orders, t.order_products_prior).collect()
    metrics = warehouse.read("recommendation_metrics").first()
    assert metrics["held_out_users"] >= 200 and metrics["hits"] >= metrics["popular_hits"] / 2
    lists = {}
    for row in rows:
        lists.setdefault(row["user_id"], {})[row["rank"]] = row["product_id"]
    assert all(sorted(ranks) == list(range(1, 11)) and len(set(ranks.values())) == 10 for ranks in lists.values())
    assert len({tuple(ranks.values()) for ranks in lists.values()}) > 0.9 * len(lists)


def test_odd_rows(spark):
    rows = Q.user_recommendations(spark, data_dir("odd"))
    assert rows.columns == ["user_id", "product_id", "rank", "score", "held_out"]
    assert rows.groupBy("user_id", "product_id").count().where("count > 1").isEmpty()
