"""Lines are dealt out before they are grouped, so no task holds all it reads; text files stay small enough for one task."""

from __future__ import annotations

import pytest
from frames import CHARGE_CODES, frame, line, ts
from pyspark.sql import functions as F

from tillroll.operators import basket
from tillroll.operators.audit import duplicate_count_of
from tillroll.operators.basket import baskets, cross_sell_recommendations
from tillroll.operators.cleaning import grouped_raw
from tillroll.operators.feed import merge_feed_orders
from tillroll.operators.product import product_measures
from tillroll.operators.stock import sold_lines
from tillroll.operators.tables import PARTS_A_CUSTOMER, build_customers, build_orders, customer_products, transactions_of
from tillroll.plans import jobs
from tillroll.plans.warehouse import DEALT_A_SCAN, Warehouse, warehouse
from tillroll.sources import raw as sources
from tillroll.sources.raw import RetailSource


def exchanges(df, capsys) -> tuple[list[str], str]:
    """What a plan shuffles its rows by, and the part of the plan below its last shuffle."""
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    keys = [part.split("#")[0] for part in plan.split("Exchange hashpartitioning(")[1:]]
    return keys, plan.rpartition("Exchange hashpartitioning(")[2]


@pytest.fixture
def groups(spark):
    rows = [line(str(i // 3), f"p{i % 5}", 1, ts(2011, 1, 3), 2.0, str(i // 6)) for i in range(60)]
    raw = frame(spark, rows + rows[:9]).selectExpr("*", "'a' AS source_sheet")
    return grouped_raw(raw, spark.createDataFrame(CHARGE_CODES, "code string, meaning string"), 3)


def test_raw_lines_are_grouped_after_one_shuffle(groups, capsys):
    keys, below = exchanges(groups, capsys)
    assert keys == ["invoice"] and "Aggregate" not in below
    assert groups.selectExpr("count(*)", "sum(_copies)").first() == (60, 69)


@pytest.mark.parametrize(
    "step, key, rows",
    [
        (lambda g: build_orders(transactions_of(g), 3), "invoice", 20),
        (lambda g: customer_products(transactions_of(g), 3), "customer_id", 50),
        (lambda g: sold_lines(g, 3), "invoice", 60),
        (lambda g: duplicate_count_of(g, 3), "invoice", 1),
        (lambda g: baskets(transactions_of(g), 3), "invoice", 20),
        (lambda g: transactions_of(g, cross_source=True, tasks=3), "invoice", 60),
    ],
    ids=["orders", "customer_products", "sold_lines", "duplicate_count", "baskets", "cross_source"],
)
def test_clean_lines_are_grouped_after_one_shuffle(groups, tmp_path, capsys, step, key, rows):
    groups.write.parquet(str(tmp_path / "groups"))
    found = step(groups.sparkSession.read.parquet(str(tmp_path / "groups")))
    keys, below = exchanges(found, capsys)
    assert keys == [key] and "Aggregate" not in below
    assert found.count() == rows


def test_tables_are_written_by_tasks_that_read_few_lines(spark, small_dir, tmp_path):
    spark.range(0, 64, 1, 64).write.parquet(str(tmp_path / "many"))
    w = Warehouse(spark, RetailSource(small_dir))
    w.tasks = 64 * DEALT_A_SCAN
    setting = spark.conf.get("spark.sql.files.minPartitionNum", None)
    written = w._persist("many", spark.read.parquet(str(tmp_path / "many")))
    assert len(written.inputFiles()) == 64 and written.count() == 64
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) == setting


def test_reports_are_written_by_tasks_whose_number_grows_with_the_source(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse(spark, small_dir), "tasks", 64 * DEALT_A_SCAN)
    names = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum")
    seen, before = [], [spark.conf.get(name, None) for name in names]

    def datasets(spark, base_dir):
        seen.extend(spark.conf.get(name) for name in names)
        return {name: spark.range(2) for name in (*jobs.TABLES, *jobs.REPORTS)}

    monkeypatch.setattr(jobs, "_datasets", datasets)
    assert {r.row_count for r in jobs.refresh_reports_to(spark, small_dir, str(tmp_path)).collect()} == {2}
    assert seen == ["64", "64"] and [spark.conf.get(name, None) for name in names] == before


def test_product_measures_sort_no_lines(groups, tmp_path, capsys):
    transactions_of(groups).write.parquet(str(tmp_path / "lines"))
    found = product_measures(groups.sparkSession.read.parquet(str(tmp_path / "lines")), 3)
    found.explain()
    plan = capsys.readouterr().out
    assert "Expand" not in plan
    got = {tuple(r) for r in found.select("stock_code", "orders", "distinct_customers", "total_quantity").collect()}
    assert got == {(f"p{i}", 12, 10, 12) for i in range(5)}


def test_lines_of_untouched_invoices_are_not_shuffled(groups, tmp_path, capsys):
    transactions_of(groups).write.parquet(str(tmp_path / "lines"))
    lines = groups.sparkSession.read.parquet(str(tmp_path / "lines"))
    build_orders(lines).write.parquet(str(tmp_path / "orders"))
    orders = groups.sparkSession.read.parquet(str(tmp_path / "orders"))
    threshold = groups.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    groups.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_feed_orders(orders, lines, lines.where("invoice = '3'").withColumn("stock_code", F.lit("new")), 3)
        capsys.readouterr()
        merged.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin [invoice" in plan
        got = {r.invoice: (r.line_item_count, r.distinct_products) for r in merged.collect()}
    finally:
        groups.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(got) == 20 and got["3"] == (6, 4) and got["4"] == (3, 3)


def test_customers_are_built_without_dealing_their_products_out_again(spark, small_dir, capsys):
    w = Warehouse(spark, RetailSource(small_dir))
    w.customer_products, w.orders
    w._persist = lambda name, df: df
    capsys.readouterr()
    w.customers.explain()
    assert "REPARTITION" not in capsys.readouterr().out
    want = build_customers(w.transactions, w.orders, w.cfg.ref_time)
    assert w.customers.count() == want.count() and w.customers.exceptAll(want).isEmpty()


def test_products_of_a_customer_stay_in_a_few_tasks(spark):
    lines = [("c", "x", f"p{i % 200}") for i in range(600)]
    found = customer_products(spark.createDataFrame(lines, "customer_id string, country string, stock_code string"), 64)
    assert found.count() == found.distinct().count() == 200
    assert 1 < found.select(F.spark_partition_id()).distinct().count() <= PARTS_A_CUSTOMER


def test_candidates_of_a_customer_are_not_shuffled(spark, capsys):
    bought = spark.createDataFrame([("c", "a"), ("c", "b"), ("d", "a")], "customer_id string, stock_code string")
    rules = [("a", "b", 2, 4, 4), ("b", "a", 2, 3, 4), ("a", "x", 1, 4, 4), ("b", "x", 1, 3, 4)]
    rules = spark.createDataFrame(rules, "antecedent string, consequent string, both long, n long, baskets long")
    found = cross_sell_recommendations(bought, rules, tasks=3)
    keys, _ = exchanges(found, capsys)
    assert [k for k in keys if k == "customer_id"] == ["customer_id"] and set(keys) <= {"customer_id", "antecedent"}
    got = {(r.customer_id, r.rank, r.stock_code, r.because_of) for r in found.collect()}
    assert got == {("c", 1, "x", "b"), ("d", 1, "b", "a"), ("d", 2, "x", "a")}


def test_sets_grow_in_passes_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(basket, "SETS_A_PASS", 2)
    bought = {"1": "abcd", "2": "abc", "3": "abd", "4": "d", "5": "e"}
    lines = [(invoice, code) for invoice, codes in bought.items() for code in codes] + [("1", "a"), ("6", None)]
    found = basket.frequent_itemsets(spark.createDataFrame(lines, "invoice string, stock_code string"), 2 / 6, 3)
    got = {"".join(r["items"]): (r["size"], r["baskets"], r["support"]) for r in found.collect()}
    counts = {"a": 3, "b": 3, "c": 2, "d": 3, "ab": 3, "ac": 2, "ad": 2, "bc": 2, "bd": 2, "abc": 2, "abd": 2}
    assert got == {items: (len(items), n, n / 6) for items, n in counts.items()}


def test_text_files_have_a_bounded_number_of_lines(spark, tmp_path, monkeypatch):
    table = spark.range(95).coalesce(1)
    monkeypatch.setattr(sources, "LINES_A_FILE", 10)
    sources.write_delimited(table, str(tmp_path / "sheet"))
    assert len(list((tmp_path / "sheet").glob("part-*"))) == 10

    monkeypatch.setattr(jobs, "LINES_A_FILE", 10)
    monkeypatch.setattr(jobs, "_TABLE_QUERIES", {"lines": lambda spark, base_dir: table})
    assert [tuple(r) for r in jobs.export_tables_csv_to(spark, "", str(tmp_path)).collect()] == [("lines", 95, "id")]
    assert len(list((tmp_path / "lines").glob("part-*"))) == 10
