"""Product master, revenue change and the dashboard refresh on small made-up tables."""

import datetime as dt

import pytest
from frames import line, ts, write_source

from tillroll.operators.product import build_products, revenue_change_by_product
from tillroll.operators.tables import customer_products
from tillroll.plans import jobs
from tillroll.plans import queries as Q

SHEET = [
    line("1", "85123a", 2, ts(2010, 1, 4, 9), 2.5, "7", desc="white  Heart\tholder "),
    line("2", " 85123A", 1, ts(2010, 3, 4, 9), 3.0, "7", "France", desc="WHITE HEART HOLDER"),
    line("3", "85123A", 4, ts(2011, 2, 1, 9), 2.0, "8", desc="A white heart holder"),
    line("4", "10001", 1, ts(2010, 6, 1, 9), 9.0, "8", desc=None),
    line("5", "10001", 1, ts(2010, 6, 2, 9), 9.0, "8", desc=" "),
    line("6", "10002", 1, ts(2011, 6, 2, 9), 1.0, "9", desc="B"),
    line("7", "10002", 1, ts(2011, 6, 3, 9), 1.5, "9", desc="a"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("source")), SHEET, [])


def test_case_and_white_space_never_split_a_product(spark, folder):
    found = {r.product_code: tuple(r)[1:] for r in Q.build_products(spark, folder).collect()}
    assert found == {
        "85123A": ("WHITE HEART HOLDER", 3, 3, 2, dt.date(2010, 1, 4), dt.date(2011, 2, 1), 2.0, 3.0, 16.0),
        "10001": (None, 1, 2, 1, dt.date(2010, 6, 1), dt.date(2010, 6, 2), 9.0, 9.0, 18.0),
        "10002": ("A", 2, 2, 1, dt.date(2011, 6, 2), dt.date(2011, 6, 3), 1.0, 1.5, 2.5),
    }
    assert Q._wh(spark, folder).products.inputFiles()  # written, like the other tables


def test_effects_add_up_to_the_change(spark, folder):
    found = {r.product_code: tuple(r)[1:] for r in Q.revenue_change_by_product(spark, folder).collect()}
    assert found == {
        "85123A": (3, 4, 8.0, 8.0, 2.67, -2.67, 0.0),
        "10001": (2, 0, 18.0, 0.0, 0.0, 0.0, -18.0),
        "10002": (0, 2, 0.0, 2.5, 0.0, 0.0, 2.5),
    }
    back = {r.product_code: r for r in Q.revenue_change_by_product(spark, folder, 2011, 2010).collect()}["85123A"]
    assert (back.volume_effect, back.price_effect) == (-2.0, 2.0)


def test_tables_without_lines(spark, folder):
    none = Q._wh(spark, folder).transactions.where("false")
    assert build_products(none, customer_products(none)).count() == revenue_change_by_product(none).count() == 0


def test_dashboard_reads_the_written_reports_only(spark, folder, tmp_path, monkeypatch):
    reports = str(tmp_path / "reports")
    jobs.refresh_reports_to(spark, folder, reports)
    visuals = {name: getattr(Q, name)(spark, folder) for name in jobs.VISUAL_KEYS if name != "kpi_cards"}
    want = {}
    for name, df in visuals.items():
        for row in df.collect():
            keys = jobs.VISUAL_KEYS[name]
            item = "|".join(str(row[k]) for k in keys)
            want |= {(name, item, c): None if row[c] is None else float(row[c]) for c in df.columns if c not in keys}
    kpis = Q.kpi_summary(spark, folder).first()
    cards = ("total_customers", "total_orders", "avg_order_value", "repeat_purchase_rate_pct")
    want |= {("kpi_cards", "", c): float(kpis[c]) for c in cards}
    want["kpi_cards", "", "total_revenue"] = 36.5  # customer 7 bought in two countries: once here, twice in the KPIs
    assert kpis.total_revenue > 36.5

    def unreachable(*_, **__):
        raise AssertionError("the dashboard must not go back to the tables")

    monkeypatch.setattr(jobs, "warehouse", unreachable)
    monkeypatch.setattr(Q, "warehouse", unreachable)
    found = jobs.refresh_dashboard_from(spark, reports).collect()
    assert {(r.visual, r.item, r.measure): r.value for r in found} == want and len(found) == len(want)


def test_a_missing_report_stops_the_dashboard(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "kpi_summary"))
    with pytest.raises(FileNotFoundError, match="monthly_revenue, new_vs_returning"):
        jobs.refresh_dashboard_from(spark, str(tmp_path))
