"""The table stored by month and the month summaries, on small made-up lines."""

import datetime as dt
import os
import random

import pytest
from frames import CHARGE_CODES, line, ts
from pyspark.sql import functions as F

from tillroll.operators import summaries as S
from tillroll.sources.raw import CHARGE_CODE_SCHEMA, FEED_SCHEMA
from tillroll.streaming.monthly_table import add_loads, feed_rows, load_report, sheet_rows, write_by_month


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_loads_append_to_their_months_only_and_once(spark, tmp_path):
    path, codes = str(tmp_path / "months"), spark.createDataFrame(CHARGE_CODES, CHARGE_CODE_SCHEMA)
    old = [(*line(f"9{m}", "10001", 1, ts(2011, m, 5, 9), 2.0, "7"), ts(2011, 12, 9), 0) for m in (10, 11, 12)]
    write_by_month(sheet_rows(feed_rows(spark.createDataFrame(old, FEED_SCHEMA), codes)), path)

    def row(invoice, when, batch, customer="7", price=2.0, code="10001"):
        return (*line(invoice, code, 3, when, price, customer), ts(2012, 1, 1) + dt.timedelta(hours=batch), batch)

    december, january = ts(2011, 12, 20, 9), ts(2012, 1, 3, 9)
    loads = [
        [row("1", december, 1), row("1", december, 1), row("2", december, 1, "7 "), row("2", december, 1)],
        [row("1", december, 2), row("3", january, 2), row("4", january, 2, None), row("5", january, 2, code="post ")],
        [row("3", january, 3), row("6", january, 3, price=0.0)],
        [row("7", december, 4, price=1.115)],
    ]
    before = files(path)
    for rows in loads[:2]:
        add_loads(spark, path, spark.createDataFrame(rows, FEED_SCHEMA), codes)
    after = files(path)
    assert before.items() <= after.items()  # nothing is rewritten
    assert {f.split("yearmonth=")[1][:7] for f in after.keys() - before.keys()} == {"2011-12", "2012-01"}
    for rows in [loads[1], *loads[2:], loads[0]]:  # loads that come again add nothing
        add_loads(spark, path, spark.createDataFrame(rows, FEED_SCHEMA), codes)
    table = spark.read.parquet(path)
    want = {(1, "2011-12", 3, 18.0, 4, 20.0), (2, "2012-01", 1, 6.0, 1, 6.0), (4, "2011-12", 1, 3.35, 5, 23.35)}
    assert {tuple(r) for r in load_report(table).collect()} == want
    at_once = feed_rows(spark.createDataFrame(sum(loads, []), FEED_SCHEMA), codes)
    assert sorted(map(str, table.where("batch_id > 0").select(at_once.columns).collect())) == sorted(map(str, at_once.collect()))
    plan = table.where("invoice_year = 2012")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(invoice_year" in plan and "DataFilters: []" in plan


@pytest.fixture(scope="module")
def lines(spark):
    rng, rows = random.Random(8), []
    for month in range(1, 6):
        for _ in range(4000 * month):
            rows.append((f"2010-{month:02d}", f"c{rng.randint(0, 9000) + 1500 * month}", round(rng.lognormvariate(1, 1), 2)))
    return rows, spark.createDataFrame(rows, "invoice_yearmonth string, customer_id string, price double")


def test_summaries_answer_for_pairs_and_ranges_within_their_error(spark, tmp_path, lines):
    rows, tx = lines
    S.write_summaries(tx, str(tmp_path / "s"))
    stored = S.read_summaries(spark, str(tmp_path / "s"))
    customers, prices = {}, {}
    for month, customer, price in rows:
        customers.setdefault(month, set()).add(customer)
        prices.setdefault(month, []).append(price)
    pairs = S.returning_between_months(stored).collect()
    assert len(pairs) == 10
    for r in pairs:
        a, b = customers[r.month_a], customers[r.month_b]
        assert r.month_a < r.month_b and r.customers_a == pytest.approx(len(a), rel=0.05)
        assert r.customers_both == pytest.approx(len(a & b), abs=0.05 * len(a | b))
        assert r.return_rate_pct == pytest.approx(100 * r.customers_both / r.customers_a)
    ranges = S.price_percentiles_by_range(stored).collect()
    assert len(ranges) == 15
    for r in ranges:
        held = [p for month, own in prices.items() if r.from_month <= month <= r.to_month for p in own]
        assert r.lines == len(held) and r.p25 <= r.p50 <= r.p75 <= r.p95
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert v in held and sum(p < v for p in held) <= (q + 0.01) * len(held) and sum(p <= v for p in held) >= (q - 0.01) * len(held)


def test_new_lines_of_a_month_change_its_summary_only(spark, tmp_path, lines):
    path, tx = str(tmp_path / "s"), lines[1]
    S.write_summaries(tx, path)
    before = files(path)
    S.write_summaries(tx.union(tx.where("invoice_yearmonth = '2010-03'")), path, ["2010-03"])
    after = files(path)
    assert {f.split("month=")[1][:7] for f in before.items() ^ after.items() for f in [f[0]]} == {"2010-03"}
    found = {r.month: r.lines for r in S.read_summaries(spark, path).select("month", "lines").collect()}
    assert found == {f"2010-{m:02d}": 4000 * m * (2 if m == 3 else 1) for m in range(1, 6)}
    assert S.returning_between_months(S.read_summaries(spark, path).where(F.lit(False))).count() == 0
