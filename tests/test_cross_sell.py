"""Pair counts by matrix products, and the recommendations that follow, against plain counting."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tillroll.operators.basket import cross_sell_recommendations, market_basket_pairs, pair_counts, pair_rules

SCHEMA = "invoice string, customer_id string, stock_code string"


def lines(spark, seed=1):
    rng, rows = random.Random(seed), []
    for invoice in range(400):
        customer = "900001" if invoice % 3 == 0 else f"c{rng.randint(0, 40)}"
        for _ in range(rng.randint(1, 9)):
            rows.append((str(invoice), customer, f"p{min(rng.randint(0, 30), rng.randint(0, 30)):02d}"))
    return rows, spark.createDataFrame(rows + rows[:200], SCHEMA)


def plain_counts(rows):
    baskets = {}
    for invoice, _, code in rows:
        baskets.setdefault(invoice, set()).add(code)
    single = Counter(code for items in baskets.values() for code in items)
    both = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    return len(baskets), single, both


@pytest.mark.parametrize("block", [2048, 7])
def test_pairs_equal_plain_counts(spark, block):
    rows, tx = lines(spark)
    total, single, both = plain_counts(rows)
    want = {(a, b, n, single[a], single[b], total) for (a, b), n in both.items() if n / total >= 0.01}
    assert {tuple(r) for r in pair_counts(tx, 0.01, block).collect()} == want


def test_recommendations_equal_a_search_through_all_rules(spark):
    rows, tx = lines(spark)
    total, single, both = plain_counts(rows)
    rules = [(a, b, Fraction(n, single[a])) for pair, n in both.items() if n / total >= 0.03 for a, b in (pair, pair[::-1])]
    own = {}
    for _, customer, code in rows:
        own.setdefault(customer, set()).add(code)
    want = set()
    for customer, codes in own.items():
        best = {}
        for a, b, confidence in rules:
            if a in codes and b not in codes:
                best[b] = min(best.get(b, (1, "")), (-confidence, a))
        ranked = sorted((order, code, because) for code, (order, because) in best.items())[:4]
        want |= {(customer, i + 1, code, float(-order), because) for i, (order, code, because) in enumerate(ranked)}
    bought = tx.select("customer_id", "stock_code").distinct()
    found = cross_sell_recommendations(bought, pair_rules(pair_counts(tx, 0.03)), n=4)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 50


def test_no_lines_have_no_pairs(spark):
    tx = spark.createDataFrame([], SCHEMA)
    assert market_basket_pairs(tx).count() == 0
