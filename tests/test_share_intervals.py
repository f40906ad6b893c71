"""Intervals of revenue shares, against resampling every customer."""

from decimal import Decimal

import numpy as np
import pytest

from tillroll.operators.intervals import segment_share_intervals
from tillroll.plans import queries as Q


def _found(spark, rows, **options):
    frame = spark.createDataFrame([(s, Decimal(int(c)).scaleb(-2)) for s, c in rows], "segment string, ltv decimal(18,2)")
    return {r["segment"]: r for r in segment_share_intervals(frame, **options).collect()}


def _check(found, rows, draws=20_000):
    rng = np.random.default_rng(1)
    segment, cents = np.array([s for s, _ in rows]), np.array([c for _, c in rows], float)
    names = sorted(set(segment))
    times = np.stack([np.bincount(rng.integers(0, len(rows), len(rows)), minlength=len(rows)) for _ in range(draws)])
    revenue = np.stack([times[:, segment == s] @ cents[segment == s] for s in names], 1)
    total = revenue.sum(axis=1, keepdims=True)
    shares = np.divide(100 * revenue, total, out=np.zeros_like(revenue), where=total > 0)
    assert sorted(found) == names
    for s, share in zip(names, shares.T):
        r, eps = found[s], 1e-9
        assert (share < r["low"] - eps).mean() <= 0.04 and (share <= r["low"] + eps).mean() >= 0.01, (s, r)
        assert (share > r["high"] + eps).mean() <= 0.04 and (share >= r["high"] - eps).mean() >= 0.01, (s, r)
        assert r["customers"] == (segment == s).sum()


@pytest.mark.parametrize("single_values", [2000, 40])
def test_intervals_hold_the_middle_of_all_resamples(spark, single_values):
    rng = np.random.default_rng(5)
    rows = [("a", c) for c in rng.lognormal(8, 1, 400).astype(int)] + [("b", c) for c in rng.integers(1, 9000, 60)]
    rows += [("few", 70_000), ("few", 5), ("hot", 900_000), ("none", 0)]
    found = _found(spark, rows, single_values=single_values)
    _check(found, rows)
    if single_values == 2000:
        scaled = _found(spark, [(s, 8 * c) for s, c in rows])
        assert all(scaled[s][k] == pytest.approx(found[s][k], rel=1e-12) for s in found for k in ("revenue_share_pct", "low", "high"))


def test_tiny_and_worthless_tables(spark):
    for rows in ([("a", 100)], [("a", 100), ("b", 300)], [("a", 0), ("b", 0)]):
        _check(_found(spark, rows), rows)
    assert _found(spark, []) == {}


def test_intervals_of_all_customers(spark, small_dir):
    rows = Q.segment_share_intervals(spark, small_dir).collect()
    assert sum(r["revenue_share_pct"] for r in rows) == pytest.approx(100)
    assert all(r["low"] <= r["revenue_share_pct"] <= r["high"] for r in rows)
