"""Cancellations set against purchases, compared with a plain loop over made-up histories."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from frames import CHARGE_CODES, line, ts
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_lines, grouped_raw
from tillroll.operators.returns import match_cancellations, sales_and_cancellations
from tillroll.operators.tables import add_line_fields
from tillroll.sources.raw import CHARGE_CODE_SCHEMA, SHEET_SCHEMA, tag_and_union


def cents(units, price):
    return (units * Decimal(str(price))).quantize(Decimal("0.01"), ROUND_HALF_UP)


def histories(seed):
    rng, rows = random.Random(seed), []
    for i in range(900):
        code = rng.choice(["10001", "10001a", "10002", "POST"])
        customer = rng.choice(["7", "7 ", "8", None, "nan"])
        when = ts(2010, 12, rng.randint(1, 5), rng.randint(9, 11))
        price = rng.choice([1.0, 1.115, 2.5, 2.5, 0.0])
        units = rng.choice([1, 2, 3, 5, 12])
        kind = rng.random()
        invoice, n = (f"{i}", units) if kind < 0.45 else (rng.choice("Cc") + str(i), -units)
        if kind > 0.97:
            n = -n  # neither a sale nor a cancellation
        rows.append(line(invoice, code, n, when, price, customer, rng.choice(["France", "Spain"])))
    return rows + rows[:50]


def loop(rows):
    found = defaultdict(lambda: [0, 0, 0, Decimal(0), Decimal(0)])
    events = defaultdict(list)
    for invoice, code, _, n, when, price, customer, _ in set(rows):
        customer = (customer or "").strip()
        cancelled = invoice[0] in "Cc"
        if customer in ("", "nan") or price <= 0 or code == "POST" or n == 0 or cancelled != (n < 0):
            continue
        events[customer, code].append((when, cancelled, -price if cancelled else 0, n, price))
    for pair, own in events.items():
        open_units, total = 0, found[pair]
        for _, cancelled, _, n, price in sorted(own):
            if cancelled:
                settled = min(open_units, -n)
                open_units -= settled
                total[1] -= n
                total[2] += settled
                total[4] += cents(settled, price)
            else:
                open_units += n
                total[0] += n
                total[3] += cents(n, price)
    return {pair: tuple(map(float, total)) for pair, total in found.items()}


@pytest.mark.parametrize("seed", range(3))
def test_settled_units_equal_a_plain_loop(spark, seed):
    rows = histories(seed)
    sheets = tag_and_union({name: spark.createDataFrame(part, SHEET_SCHEMA) for name, part in (("a", rows), ("b", rows[:400]))})
    codes = spark.createDataFrame(CHARGE_CODES, CHARGE_CODE_SCHEMA)
    found = match_cancellations(sales_and_cancellations(grouped_raw(sheets, codes)))
    got = {}
    for r in found.collect():
        got[r.customer_id, r.stock_code] = (r.sold_units, r.cancelled_units, r.settled_units, r.sold_revenue, r.refund)
        assert r.unmatched_units == r.cancelled_units - r.settled_units >= 0
        assert r.net_revenue == pytest.approx(r.sold_revenue - r.refund, abs=0.001)
    assert got == loop(rows)
    assert 0 < sum(g[2] for g in got.values()) < sum(g[1] for g in got.values())
    clean = add_line_fields(clean_lines(sheets, codes, cross_source=True)).agg(F.sum("revenue")).first()[0]
    assert sum(g[3] for g in got.values()) == pytest.approx(float(clean))
