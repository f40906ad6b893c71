"""Queries without a single fixed answer: bounds, brute force, round trips."""

import itertools
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import duck
from frames import line, ts, write_source
from tillroll.config import Config
from tillroll.operators import basket, churn
from tillroll.plans import queries as Q
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.raw import FEED_SCHEMA, RetailSource
from tillroll.streaming import feed as feed_stream


def test_approx_distinct_within_five_percent(spark, mid_dir):
    a = Q.approx_customers_monthly(spark, mid_dir).join(Q.monthly_revenue(spark, mid_dir), "period")
    for r in a.collect():
        assert abs(r.approx_customers - r.total_customers) <= 0.05 * r.total_customers
        assert abs(r.approx_orders - r.total_orders) <= 0.05 * r.total_orders
    p = Q.approx_product_reach(spark, mid_dir).join(
        Q._wh(spark, mid_dir).transactions.groupBy("stock_code").agg(F.count_distinct("customer_id").alias("exact")),
        "stock_code",
    )
    assert p.filter(F.abs(F.col("approx_customers") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_approx_percentiles_rank_bounds(spark, mid_dir):
    cust = Q.build_customers(spark, mid_dir)
    values = sorted(r.lifetime_revenue for r in cust.select("lifetime_revenue").collect())
    n = len(values)
    row = Q.approx_ltv_percentiles(spark, mid_dir).collect()[0]
    assert row.customers == n
    for q, v in zip((0.25, 0.5, 0.75, 0.9, 0.95), (row.p25, row.p50, row.p75, row.p90, row.p95)):
        assert v in values
        below = sum(1 for x in values if x <= v)
        assert (q - 0.01) * n <= below <= (q + 0.01) * n + 1


def _brute_itemsets(baskets, min_count):
    counts = {}
    frontier = {frozenset([i]) for b in baskets for i in b}
    size = 1
    while frontier:
        level = {}
        for s in frontier:
            c = sum(1 for b in baskets if s <= b)
            if c >= min_count:
                level[s] = c
        counts.update(level)
        size += 1
        items = sorted({i for s in level for i in s})
        frontier = {frozenset(c) for c in itertools.combinations(items, size)
                    if all(frozenset(sub) in level for sub in itertools.combinations(c, size - 1))}
    return counts


def test_frequent_itemsets_equal_brute_force(spark, small_dir):
    tx = Q._wh(spark, small_dir).transactions
    bs = [frozenset(r.items) for r in basket.baskets(tx).collect()]
    min_support = 0.05
    import math

    want = _brute_itemsets(bs, math.ceil(min_support * len(bs) - 1e-9))
    want = {s: c for s, c in want.items() if c / len(bs) >= min_support}
    got = {frozenset(r.items): r.baskets for r in basket.frequent_itemsets(tx, min_support).collect()}
    assert got == want
    for r in basket.frequent_itemsets(tx, min_support).collect():
        assert list(r.items) == sorted(r.items) and r.size == len(r.items)


def test_market_basket_pairs_symmetric(spark, mid_dir):
    rows = {(r.antecedent, r.consequent): r for r in Q.market_basket_pairs(spark, mid_dir).collect()}
    for (a, c), r in rows.items():
        assert (c, a) in rows and rows[(c, a)].support == r.support
        assert r.support >= 0.01


def test_churn_model_beats_chance_and_is_saved(spark, mid_dir):
    w = Q._wh(spark, mid_dir)
    features = churn.churn_features(w.orders, Q.CHURN_CUTOFF, Q.CHURN_HORIZON_DAYS)
    out = tempfile.mkdtemp(prefix="tillroll-churn-")
    model, auc = churn.train_churn_model(features, out)
    assert auc >= 0.65
    assert os.path.isdir(out + "/model") and spark.read.json(out + "/metrics").collect()[0].auc == pytest.approx(auc)
    scores = churn.churn_scores(model, features)
    assert scores.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scores.count() == features.count()


def test_churn_label_by_hand(spark):
    a = [line("1", "10001", 1, ts(2011, 5, 1, 9), 5.0, "1"), line("2", "10001", 1, ts(2011, 9, 15, 9), 5.0, "1"),
         line("3", "10001", 1, ts(2011, 5, 1, 9), 5.0, "2"), line("4", "10001", 1, ts(2011, 12, 5, 9), 5.0, "2"),
         line("5", "10001", 1, ts(2011, 9, 20, 9), 5.0, "3")]
    folder = write_source(spark, tempfile.mkdtemp(prefix="tillroll-churn-frame-"), a, [])
    w = Warehouse(spark, RetailSource(folder), Config(), materialize=False)
    f = {r.customer_id: r.churned for r in churn.churn_features(w.orders, Q.CHURN_CUTOFF, 90).collect()}
    assert f == {"1": False, "2": True}


def test_seasonal_parts_add_up(spark, mid_dir):
    rows = Q.revenue_seasonal_decomposition(spark, mid_dir).collect()
    hist = [r for r in rows if not r.is_forecast and r.trend is not None]
    assert hist and all(abs(r.trend + r.seasonal + r.remainder - r.revenue) < 1e-6 for r in hist)
    assert len([r for r in rows if r.is_forecast]) == 6


def test_taxonomy_covers_all_revenue(spark, mid_dir):
    total = sum(r.total_revenue for r in Q.product_keyword_taxonomy(spark, mid_dir).collect())
    assert total == pytest.approx(Q.kpi_summary_exact(spark, mid_dir).collect()[0].total_revenue)


def test_stream_restart_neither_loses_nor_repeats(spark, mid_dir):
    """Split the feed into loads, stop after some, restart: same result as one pass."""
    feed = spark.read.parquet(os.path.join(mid_dir, "invoice_feed.parquet"))
    landing = tempfile.mkdtemp(prefix="tillroll-landing-")
    loads = sorted(r.batch_id for r in feed.select("batch_id").distinct().collect())
    groups = [loads[i::6] for i in range(6)]
    codes = spark.read.parquet(os.path.join(mid_dir, "charge_codes.parquet"))
    out = tempfile.mkdtemp(prefix="tillroll-feed-out-")
    ckpt = tempfile.mkdtemp(prefix="tillroll-feed-ckpt-")
    for i, g in enumerate(groups[:3]):
        feed.filter(F.col("batch_id").isin(g)).write.parquet(f"{landing}/part={i:02d}")
    feed_stream.run_feed_to_end(spark, landing, codes, out, ckpt, max_files_per_trigger=2)
    for i, g in enumerate(groups[3:], start=3):
        feed.filter(F.col("batch_id").isin(g)).write.parquet(f"{landing}/part={i:02d}")
    feed_stream.run_feed_to_end(spark, landing, codes, out, ckpt, max_files_per_trigger=2)
    feed_stream.run_feed_to_end(spark, landing, codes, out, ckpt)
    got = feed_stream.accepted_lines(feed_stream.ledger_of(spark, out))
    want = duck(mid_dir).execute(f"SELECT count(*), sum(revenue) FROM ({feed_stream.INGEST_INVOICE_FEED_SQL})").fetchall()[0]
    assert got.count() == want[0]
    got_rev = got.agg(F.sum("revenue")).collect()[0][0]
    assert float(got_rev) == pytest.approx(float(want[1]))
    monthly = {r.period: r.total_orders for r in feed_stream.monthly_of(spark, out).collect()}
    want_m = dict(duck(mid_dir).execute(
        f"SELECT period, total_orders FROM ({feed_stream.STREAMING_MONTHLY_REVENUE_SQL})").fetchall())
    assert monthly == want_m


def test_merge_twice_changes_nothing(spark, mid_dir):
    from tillroll.operators.feed import merge_feed_orders

    w = Q._wh(spark, mid_dir)
    once, customers = w.with_feed(Q.FEED_REF_TIME)
    twice = merge_feed_orders(once, w.transactions, w.feed_transactions)
    assert once.count() == twice.count() > w.orders.count() and once.exceptAll(twice).count() == 0
    assert customers.count() > w.customers.count()
