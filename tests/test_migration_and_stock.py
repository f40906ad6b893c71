"""Movements between segments and stock levels on small made-up tables."""

import datetime as dt

from frames import frame, line, ts, write_source

from tillroll.operators import stock
from tillroll.plans import queries as Q
from tillroll.sources.raw import SHEET_SCHEMA


def test_periods_chain_and_later_lines_change_nothing(spark, tmp_path):
    first = [line(f"1{i}{m}", "A", 1 + i, ts(2010, m, 1 + i), 2.0, f"c{i}") for i in range(12) for m in (1, 2, 5) if i % m != 1]
    later = [line("9", "A", 500, ts(2010, 8, 3), 9.0, "c1"), line("8", "A", 1, ts(2010, 6, 30, 23, 59), 9.0, "new")]
    short = Q.segment_migration(spark, write_source(spark, str(tmp_path / "short"), first, [])).collect()
    long = Q.segment_migration(spark, write_source(spark, str(tmp_path / "long"), first, later)).collect()
    assert sorted(r for r in long if r["period"] <= "2010-05") == sorted(short)
    periods = sorted({r["period"] for r in long})
    assert periods == [f"2010-{m:02d}" for m in range(1, 9)]  # months without lines too

    def counts(period, side):
        found = {}
        for r in long:
            if r["period"] == period and r[side] != "(first purchase)":
                found[r[side]] = found.get(r[side], 0) + r["customers"]
        return found

    assert all(counts(b, "from_segment") == counts(a, "to_segment") for a, b in zip(periods, periods[1:]))
    last = {}
    for r in Q.rfm_segments_intended(spark, str(tmp_path / "long")).collect():
        last[r["segment"]] = last.get(r["segment"], 0) + 1
    assert sum(last.values()) == sum(counts("2010-08", "to_segment").values())


def _levels(spark, rows):
    lines = frame(spark, rows, SHEET_SCHEMA)
    return {r["product_code"]: tuple(r)[1:] for r in stock.stock_levels(lines, dt.datetime(2011, 1, 21), 10).collect()}


def test_stock_level_is_a_quantile_of_whole_windows(spark):
    # Two whole windows of ten days, from 1 and 11 January; the cutoff itself belongs to what follows.
    rows = [
        line("1", " a ", 10, ts(2011, 1, 1), 1.0, None),
        line("2", "A", 4, ts(2011, 1, 20, 23, 59, 59), 1.0, "c"),
        line("3", "b", 7, ts(2011, 1, 10), 1.0, "c"),
    ]
    after = [line("4", "A", 100, ts(2011, 1, 21), 1.0, "c"), line("5", "A", 9, ts(2011, 1, 31), 1.0, "c"), line("6", "new", 9, ts(2011, 1, 22), 1.0, "c")]
    found = _levels(spark, rows)
    assert {k: (a, b, round(c, 9)) for k, (a, b, c) in found.items()} == {"A": (4, 0, 9.4), "B": (0, 0, 6.3)}
    assert {k: v[2] for k, v in _levels(spark, rows + after).items()} == {k: v[2] for k, v in found.items()}
    assert _levels(spark, rows + after)["A"][1] == 100
    assert _levels(spark, rows[1:2])["A"] == (4, 0, 4.0) and _levels(spark, after) == {}


def test_stock_levels_cost_less_than_repeating_recent_units(spark, mid_dir):
    loss, repeated = stock.forecast_losses(Q.stock_levels(spark, mid_dir)).first()
    assert loss < repeated
