"""Exports that read back, and reports on short, empty or inconsistently spelled data."""

import numpy as np
import pytest

from tillroll.functions.special import hyp2f1
from tillroll.operators.audit import revenue_reconciliation
from tillroll.operators.seasonal import revenue_seasonal_decomposition
from tillroll.operators.taxonomy import product_keyword_taxonomy
from tillroll.plans import jobs


def test_csv_export_keeps_padded_and_quoted_text(spark, tmp_path, monkeypatch):
    rows = [(1, "RED MUG "), (2, ' "BIG", BOX'), (3, "two\nlines")]
    table = spark.createDataFrame(rows, "id long, description string")
    monkeypatch.setattr(jobs, "_TABLE_QUERIES", {"lines": lambda spark, base_dir: table})
    report = jobs.export_tables_csv_to(spark, "", str(tmp_path)).collect()
    assert [tuple(r) for r in report] == [("lines", 3, "id,description")]
    back = spark.read.options(header=True, escape='"', multiLine=True, inferSchema=False).csv(str(tmp_path / "lines"))
    assert sorted(tuple(r) for r in back.collect()) == [(str(i), text) for i, text in rows]


def test_decomposition_of_thirteen_months_has_a_flat_trend(spark):
    months = [(2010 + i // 12, i % 12 + 1, 100.0) for i in range(13)]
    orders = spark.createDataFrame(months, "invoice_year int, invoice_month int, order_revenue double")
    ahead = revenue_seasonal_decomposition(orders, horizon=2).where("is_forecast").collect()
    assert [round(r.forecast, 6) for r in ahead] == [100.0, 100.0]


def test_a_product_with_several_spellings_has_one_category(spark):
    lines = [("1", "RED CANDLE", 1, 2.0), ("1", "RED CANDLE", 1, 2.0), ("1", "party thing", 1, 2.0), ("2", None, 1, 4.0)]
    tx = spark.createDataFrame(lines, "stock_code string, description string, quantity long, revenue double")
    tx = tx.withColumn("revenue", tx["revenue"].cast("decimal(18,2)"))
    found = {r.category: (r.products, r.lines, r.total_revenue) for r in product_keyword_taxonomy(tx).collect()}
    assert found == {"Home Decor": (1, 3, 6.0), "Other": (1, 1, 4.0)}


def test_empty_tables_reconcile(spark):
    tables = [spark.createDataFrame([], f"{c} decimal(18,2)") for c in ("revenue", "order_revenue", "lifetime_revenue")]
    assert [r.matches for r in revenue_reconciliation(*tables).collect()] == [True] * 3


def test_unconverged_series_is_an_error():
    with pytest.raises(ArithmeticError):
        hyp2f1(1.0, 1.0, 1.0, np.array([0.999999]), max_terms=100)
