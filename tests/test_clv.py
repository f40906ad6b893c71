"""Lifetime-value model: simulated customers, brute-force formulas and odd histories."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.functions.special import hyp2f1, log_gamma
from tillroll.operators import clv
from tillroll.plans import queries as Q

END = dt.date(2011, 12, 9)


def _simulated_orders(spark, n=4000, r=0.8, alpha=4.0, a=0.6, b=2.5, weeks=78, seed=7):
    """Orders of invented customers drawn from BG/NBD with known parameters."""
    rng = np.random.default_rng(seed)
    lam = rng.gamma(r, 1.0 / alpha, n)
    p = rng.beta(a, b, n)
    rows = []
    for c in range(n):
        t = 0.0
        times = [0.0]
        while True:
            t += rng.exponential(1.0 / lam[c])
            if t >= weeks:
                break
            times.append(t)
            if rng.random() < p[c]:
                break
        days = sorted({int(x * 7) for x in times})
        for d in days:
            rows.append((c, END - dt.timedelta(days=weeks * 7 - d), float(rng.gamma(4.0, 10.0))))
    pdf = pd.DataFrame(rows, columns=["customer_id", "invoice_date_only", "order_revenue"])
    return spark.createDataFrame(pdf)


def test_bgnbd_recovers_simulated_parameters(spark):
    orders = _simulated_orders(spark)
    stats = clv.customer_stats(orders, END).checkpoint()
    fit = clv.fit_bgnbd(stats)
    # Day rounding blurs the purchase times a little; the mean rate and dropout stay close.
    assert fit.r / fit.alpha == pytest.approx(0.8 / 4.0, rel=0.15)
    assert fit.a / (fit.a + fit.b) == pytest.approx(0.6 / 3.1, rel=0.25)


def test_log_likelihood_matches_math_lgamma(spark):
    x = np.array([0.0, 1.0, 5.0, 40.0])
    tx = np.array([0.0, 3.0, 50.0, 100.0])
    T = np.array([10.0, 20.0, 60.0, 104.0])
    r, alpha, a, b = 0.7, 3.0, 0.5, 2.0
    got = clv._bgnbd_ll((r, alpha, a, b), x, tx, T)
    for i in range(len(x)):
        xi, txi, Ti = x[i], tx[i], T[i]
        base = (math.lgamma(r + xi) + r * math.log(alpha) - math.lgamma(r)
                + math.lgamma(a + b) + math.lgamma(b + xi) - math.lgamma(b) - math.lgamma(a + b + xi))
        like = (alpha + Ti) ** -(r + xi)
        if xi > 0:
            like += a / (b + xi - 1) * (alpha + txi) ** -(r + xi)
        assert got[i] == pytest.approx(base + math.log(like), rel=1e-10, abs=1e-9)
    z = np.array([1e-3, 0.5, 3.0, 170.0])
    assert np.max(np.abs(log_gamma(z) - np.array([math.lgamma(v) for v in z]))) < 1e-10


def test_expected_purchases_equals_direct_series():
    m = clv.BgNbd(r=0.9, alpha=5.0, a=1.7, b=3.0, log_likelihood=0.0)
    x, tx, T, t = np.array([0.0, 3.0, 12.0]), np.array([0.0, 20.0, 70.0]), np.array([30.0, 40.0, 80.0]), 52.0
    got = clv.expected_purchases(m, t, x, tx, T)
    for i in range(3):
        xi, txi, Ti = x[i], tx[i], T[i]
        z = t / (m.alpha + Ti + t)
        # Textbook form with the untransformed hypergeometric series, summed slowly.
        term, total, k = 1.0, 1.0, 0
        while abs(term) > 1e-16 * abs(total) or k < 10:
            term *= (m.r + xi + k) * (m.b + xi + k) / ((m.a + m.b + xi - 1 + k) * (k + 1)) * z
            total += term
            k += 1
        numer = (m.a + m.b + xi - 1) / (m.a - 1) * (
            1 - ((m.alpha + Ti) / (m.alpha + Ti + t)) ** (m.r + xi) * total)
        alive = 1.0 if xi == 0 else 1 / (1 + m.a / (m.b + xi - 1) * ((m.alpha + Ti) / (m.alpha + txi)) ** (m.r + xi))
        assert got[i] == pytest.approx(numer * alive, rel=1e-9)
    assert hyp2f1(1.0, 1.0, 2.0, np.array([0.5]))[0] == pytest.approx(-math.log(0.5) / 0.5, rel=1e-12)


def test_odd_histories(spark):
    # Invented customers: one purchase only, two orders on one day, a zero-value repeat day.
    orders = spark.createDataFrame(
        [("007", dt.date(2011, 1, 3), 10.0), ("2", dt.date(2011, 2, 1), 5.0), ("2", dt.date(2011, 2, 1), 7.0),
         ("2", dt.date(2011, 6, 1), 20.0), ("3", dt.date(2010, 5, 1), 8.0), ("3", dt.date(2010, 9, 1), 0.0),
         ("3", dt.date(2011, 11, 1), 30.0)],
        "customer_id string, invoice_date_only date, order_revenue double",
    )
    stats = {r.customer_id: r for r in clv.customer_stats(orders, END).collect()}
    assert (stats["007"].x, stats["007"].t_x_days, stats["007"].m) == (0, 0, 0.0)
    assert (stats["2"].x, stats["2"].t_x_days, stats["2"].m) == (1, 120, 20.0)
    assert stats["3"].x == 2 and stats["3"].m == pytest.approx(15.0)
    bg = clv.BgNbd(r=0.5, alpha=4.0, a=0.8, b=2.0, log_likelihood=0.0)
    gg = clv.GammaGamma(p=3.0, q=4.0, gamma=20.0, log_likelihood=0.0)
    scored = {r.customer_id: r for r in clv.score(clv.customer_stats(orders, END), bg, gg).collect()}
    assert scored["007"].p_alive == 1.0
    assert scored["007"].expected_avg_value == pytest.approx(3.0 * 20.0 / 3.0)
    assert all(0 < r.p_alive <= 1 and r.clv > 0 for r in scored.values())


def test_probabilistic_clv_covers_every_customer(spark, small_dir):
    out = Q.probabilistic_clv(spark, small_dir)
    ids = Q._wh(spark, small_dir).orders.select("customer_id").distinct()
    assert out.count() == ids.count()
    assert out.join(ids, "customer_id", "left_anti").count() == 0
    bad = out.filter(~((F.col("p_alive") > 0) & (F.col("p_alive") <= 1) & (F.col("clv") >= 0)
                       & F.col("expected_purchases").isNotNull()))
    assert bad.count() == 0
    fitted = {r.model: r for r in spark.read.json(Q._wh(spark, small_dir).path_of("clv_parameters")).collect()}
    assert set(fitted) == {"purchases", "value"} and all(r.converged for r in fitted.values())
