"""Months restated by late deliveries, and the log-rank test, on small made-up tables."""

import datetime as dt

import numpy as np
import pytest
from frames import CHARGE_CODES, line, ts

from tillroll.functions.special import chi_square_tail
from tillroll.operators.feed import restate_closed_months
from tillroll.operators.survival import cohort_logrank_test
from tillroll.sources.raw import CHARGE_CODE_SCHEMA, FEED_SCHEMA
from tillroll.streaming.feed import FeedIngest, accepted_lines, monthly_report


def ingested(spark, folder, loads):
    ingest = FeedIngest(spark, spark.createDataFrame(CHARGE_CODES, CHARGE_CODE_SCHEMA), f"{folder}/ledger", f"{folder}/monthly")
    for epoch, rows in enumerate(loads):
        ingest.process(spark.createDataFrame(rows, FEED_SCHEMA), epoch)
    return accepted_lines(spark.read.parquet(f"{folder}/ledger"))


def test_late_lines_restate_a_month_and_redelivered_ones_do_not(spark, tmp_path):
    sold = line("1", "10001", 2, ts(2012, 1, 30, 9), 5.0, "7")
    late = line("2", "10001", 1, ts(2012, 1, 31, 9), 5.0, "7")
    only_late = line("3", "10001", 1, ts(2012, 2, 29, 9), 4.0, "8")
    on_time, at_close, after = ts(2012, 1, 30, 10), ts(2012, 2, 2), ts(2012, 2, 2) + dt.timedelta(microseconds=1)
    edge = line("4", "10002", 1, ts(2012, 1, 31, 23), 1.0, "9")
    loads = [[(*sold, on_time, 1), (*edge, at_close, 2)], [(*late, after, 3), (*sold, after, 3)], [(*only_late, ts(2012, 3, 9), 9)]]
    lines = ingested(spark, str(tmp_path), loads)
    found = {r.period: tuple(r)[1:] for r in restate_closed_months(lines).collect()}
    assert found == {
        "2012-01": (ts(2012, 2, 2), 2, 11.0, 1, 3, 16.0, 45.45),
        "2012-02": (ts(2012, 3, 2), 0, 0.0, 1, 1, 4.0, None),
    }
    final = {r.period: (r.total_orders, r.total_revenue) for r in monthly_report(lines).collect()}
    assert final == {period: row[4:6] for period, row in found.items()}
    assert {r.late_lines for r in restate_closed_months(lines, close_delay_hours=24 * 30).collect()} == {0}


@pytest.mark.parametrize("x, p", [(0.0, 1.0), (3.841458820694124, 0.05), (6.634896601021213, 0.01), (10.827566170662733, 0.001)])
def test_tail_of_chi_square(x, p):
    assert chi_square_tail([x])[0] == pytest.approx(p, rel=1e-12)


def months(customer, first, active):
    return [(customer, (first + m) // 12, (first + m) % 12 + 1) for m in active]


def test_logrank_equals_sums_by_hand(spark):
    rng, start, rows, lives = np.random.default_rng(2), 2010 * 12, [], []
    for i in range(300):
        cohort = int(rng.integers(0, 4))
        last = min(11 - cohort, int(rng.geometric((0.1, 0.4, 0.4, 0.9)[cohort]) - 1))
        rows += months(f"c{i}", start + cohort, range(last + 1))
        lives.append((cohort, last, last < 11 - cohort))
    rows += months("last", start + 11, [0])
    lives.append((11, 0, False))
    orders = spark.createDataFrame(rows, "customer_id string, invoice_year int, invoice_month int")
    found = {(r.cohort_a, r.cohort_b): r for r in cohort_logrank_test(orders).collect()}
    cohorts = sorted({c for c, _, _ in lives})
    assert len(found) == len(cohorts) * (len(cohorts) - 1) / 2
    for a in cohorts:
        for b in (c for c in cohorts if c > a):
            row, observed, expected, variance = found[f"2010-{a + 1:02d}", f"2010-{b + 1:02d}"], 0, 0.0, 0.0
            for t in range(12):
                risk = [sum(c == k and d >= t for c, d, _ in lives) for k in (a, b)]
                gone = [sum(c == k and d == t and lapsed for c, d, lapsed in lives) for k in (a, b)]
                n, k = sum(risk), sum(gone)
                observed += gone[0]
                expected += k * risk[0] / n if n else 0
                variance += k * risk[0] * risk[1] * (n - k) / (n * n * (n - 1)) if n > 1 else 0
            assert (row.observed_a, row.expected_a, row.variance) == (observed, pytest.approx(expected), pytest.approx(variance))
            if variance:
                assert row.chi_square == pytest.approx((observed - expected) ** 2 / variance)
                assert row.p_value == pytest.approx(chi_square_tail([row.chi_square])[0])
            else:
                assert row.chi_square is None and row.p_value is None
