"""Hand-made frames for the traps of the business rules."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import line, ts, write_source
from tillroll.config import Config
from tillroll.operators import cleaning, kpi, lifecycle, rfm, timeseries
from tillroll.operators import tables as T
from tillroll.operators.ranking import exact_ntile, exact_percentiles
from tillroll.plans import queries as Q
from tillroll.plans.warehouse import Warehouse
from tillroll.sources.raw import RetailSource


def wh(spark, a, b, feed=()):
    folder = write_source(spark, tempfile.mkdtemp(prefix="tillroll-frame-"), a, b, feed)
    return Warehouse(spark, RetailSource(folder), Config(), materialize=False), folder


def test_ntile_matches_builtin_with_ties(spark):
    rows = [(f"c{i % 37:03d}", f"k{i % 3}", float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id string, country string, v double").dropDuplicates(["customer_id", "country"])
    order = [F.col("v").asc(), F.col("customer_id").asc(), F.col("country").asc()]
    for k in (3, 5, 10):
        mine = exact_ntile(df.repartition(5), k, order, "t", partitions=4)
        ref = df.withColumn("t", F.ntile(k).over(Window.orderBy(*order)))
        assert sorted(mine.collect()) == sorted(ref.collect())


def test_ntile_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 2.0), ("c", "x", 3.0)], "customer_id string, country string, v double")
    out = exact_ntile(df, 5, [F.col("v").asc(), F.col("customer_id").asc()], "t")
    assert sorted((r.customer_id, r.t) for r in out.collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_seven_equal_values_in_five_tiles(spark):
    df = spark.createDataFrame([(f"id{i}", "x", 1.0) for i in range(7)], "customer_id string, country string, v double")
    out = exact_ntile(df.repartition(3), 5, [F.col("v").asc(), F.col("customer_id").asc()], "t")
    sizes = sorted(((r.t, r.n) for r in out.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()))
    assert [n for _, n in sizes] == [2, 2, 1, 1, 1]


def test_exact_percentiles_match_builtin(spark):
    df = spark.createDataFrame([(float(x % 13) * 1.5,) for x in range(301)], "v double")
    mine = exact_percentiles(df, "v", [0.25, 0.5, 0.9, 0.95], ["a", "b", "c", "d"], partitions=3).collect()[0]
    ref = df.agg(F.percentile("v", [0.25, 0.5, 0.9, 0.95]).alias("p")).collect()[0].p
    assert list(mine) == pytest.approx(ref)


def test_two_country_customer_doubles_kpi_revenue(spark):
    a = [line("1", "10001", 1, ts(2010, 1, 4, 10), 10.0, "7", "France"),
         line("2", "10001", 1, ts(2010, 2, 4, 10), 10.0, "7", "Spain")]
    w, _ = wh(spark, a, [])
    k = kpi.kpi_summary(w.transactions, w.orders, w.customers).collect()[0]
    e = kpi.kpi_summary_exact(w.transactions, w.orders, w.customers).collect()[0]
    assert k.total_revenue == 40.0 and k.repeat_purchase_rate_pct == 0.0
    assert e.total_revenue == 20.0 and e.repeat_purchase_rate_pct == 100.0


def test_cleaning_rules_and_trimming(spark):
    a = [
        line("1", "10001", 2, ts(2010, 1, 4, 10), 1.115, " 12 "),        # kept, id trimmed
        line("2", "10002", 1, ts(2010, 1, 4, 10), 2.0, "12\t"),          # kept, tab trimmed
        line("3", "10003", 1, ts(2010, 1, 4, 10), 2.0, "nan"),           # guest marker
        line("4", "10004", 1, ts(2010, 1, 4, 10), 2.0, None),            # guest
        line("c5", "10005", -1, ts(2010, 1, 4, 10), 2.0, "12"),          # lower-case cancellation
        line("6", " post ", 1, ts(2010, 1, 4, 10), 2.0, "12"),           # padded charge code
        line("7", "10007", 0, ts(2010, 1, 4, 10), 2.0, "12"),            # zero quantity
        line("8", "10008", 1, ts(2010, 1, 4, 10), 0.0, "12"),            # zero price
    ]
    twin = line("9", "10009", 1, ts(2010, 12, 2, 10), 3.0, "13")
    w, _ = wh(spark, a + [a[0]], [twin])
    rows = T.transactions_output(w.transactions).collect()
    assert sorted(r.invoice for r in rows) == ["1", "2", "9"]
    assert {r.customer_id for r in rows} == {"12", "13"}
    assert [r.revenue for r in rows if r.invoice == "1"] == [2.23]
    led = {r.step: (r.rows_after, r.removed) for r in cleaning.cleaning_log(w.raw, w.charge_codes).collect()}
    assert led == {
        "raw": (10, 0), "duplicates": (9, 1), "cancellations": (8, 1), "missing_customer": (6, 2),
        "quantity": (5, 1), "price": (4, 1), "non_product": (3, 1), "total": (3, 7),
    }
    reasons = {r.reason: r.n for r in cleaning.cleaning_rejects(w.raw, w.charge_codes).groupBy("reason")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert reasons == {"duplicates": 1, "cancellations": 1, "missing_customer": 2, "quantity": 1, "price": 1,
                       "non_product": 1}


def test_ledger_laws_and_rejects_on_odd_tables(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    w = Warehouse(spark, RetailSource(odd), Config(), materialize=False)
    led = {r.step: r for r in cleaning.cleaning_log(w.raw, w.charge_codes).collect()}
    raw_rows = w.raw.count()
    clean_rows = w.transactions.count()
    assert led["raw"].rows_after == raw_rows and led["non_product"].rows_after == clean_rows
    assert sum(led[s].removed for s in cleaning.STEP_NAMES) == led["total"].removed == raw_rows - clean_rows
    rej = cleaning.cleaning_rejects(w.raw, w.charge_codes)
    per = {r.reason: r.n for r in rej.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    for s in cleaning.STEP_NAMES[1:]:
        assert per.get(s, 0) == led[s].removed
    assert rej.count() + clean_rows == raw_rows


def test_twin_sheets(spark):
    row = line("9", "10009", 1, ts(2010, 12, 2, 10), 3.0, "13")
    w, _ = wh(spark, [row], [row])
    assert w.transactions.count() == 2
    assert T.build_transactions(w.raw, w.charge_codes, cross_source=True).count() == 1


def test_recency_floor_and_late_purchase(spark):
    w, _ = wh(spark, [line("1", "10001", 1, ts(2011, 12, 9, 12, 50), 1.0, "5")], [])
    assert w.customers.collect()[0].recency_days == 0


def test_rfm_direction(spark):
    a = [line(str(i), "10001", 1, ts(2011, 1 + i, 3, 10), 1.0, f"{i}") for i in range(5)]
    w, _ = wh(spark, a, [])
    shipped = {r.customer_id: r.r_score for r in rfm.rfm_scores(w.customers).collect()}
    intended = {r.customer_id: r.r_score for r in rfm.rfm_scores(w.customers, recency_descending=True).collect()}
    assert shipped["4"] == 1 and intended["4"] == 5


def test_segment_table_of_every_cell_and_dead_label(spark):
    rows = [(f"{r}{f}", "x", r, f, 1) for r in range(1, 6) for f in range(1, 6)]
    df = spark.createDataFrame(rows, "customer_id string, country string, r int, f int, m int")
    labels = {(row.r, row.f): row.s for row in df.select("r", "f", rfm.segment_label(F.col("r"), F.col("f"), F.lit(5)).alias("s")).collect()}
    assert "Cannot Lose Them" not in labels.values()
    assert labels[(1, 5)] == "At Risk" and labels[(5, 1)] == "New Customers" and labels[(1, 1)] == "Lost"
    assert labels[(2, 1)] == "About to Sleep" and labels[(3, 3)] == "Loyal Customers"


def test_new_vs_returning_first_month_orders_are_new(spark):
    a = [line("1", "10001", 1, ts(2010, 3, 1, 9), 1.0, "5"), line("2", "10001", 1, ts(2010, 3, 20, 9), 1.0, "5"),
         line("3", "10001", 1, ts(2010, 4, 2, 9), 1.0, "5")]
    w, _ = wh(spark, a, [])
    got = {(r.period, r.customer_type): r.orders for r in lifecycle.new_vs_returning(w.orders).collect()}
    assert got == {("2010-03", "New"): 2, ("2010-04", "Returning"): 1}


def test_same_day_orders_give_one_gap(spark):
    a = [line("1", "10001", 1, ts(2010, 3, 1, 9), 1.0, "5"), line("2", "10001", 1, ts(2010, 3, 1, 15), 1.0, "5"),
         line("3", "10001", 1, ts(2010, 3, 6, 9), 1.0, "5")]
    w, _ = wh(spark, a, [])
    g = lifecycle.interpurchase_gap(w.orders).collect()[0]
    assert (g.total_repeat_purchase_events, g.min_gap_days, g.avg_gap_days) == (1, 5, 5.0)


def test_growth_labels_flat_gap_and_exact_20pct(spark):
    a = [line("1", "10001", 1, ts(2010, 1, 4, 9), 100.0, "5"), line("2", "10001", 1, ts(2010, 2, 4, 9), 100.0, "5"),
         line("3", "10001", 1, ts(2010, 4, 5, 9), 120.0, "5"), line("4", "10001", 1, ts(2010, 5, 5, 9), 200.0, "5")]
    w, _ = wh(spark, a, [])
    got = {r.period: (r.growth_label, r.prev_month_revenue) for r in timeseries.monthly_revenue(w.orders).collect()}
    assert got["2010-01"] == ("Baseline", None)
    assert got["2010-02"] == ("Flat", 100.0)
    assert got["2010-04"] == ("Growth", 100.0)
    assert got["2010-05"][0] == "Strong Growth"


def test_no_saturday_dense_week(spark):
    a = [line(str(d), "10001", 1, ts(2010, 3, d, 9), 1.0, "5") for d in (1, 2, 3, 4, 5, 7)]
    w, _ = wh(spark, a, [])
    assert timeseries.day_of_week(w.orders).count() == 6
    dense = {r.day_name: r.revenue for r in timeseries.day_of_week_dense(w.orders).collect()}
    assert len(dense) == 7 and dense["Saturday"] is None


def test_month_edge_is_month_one(spark):
    from tillroll.operators.cohort import cohort_retention_full

    a = [line("1", "10001", 1, ts(2010, 1, 31, 9), 1.0, "5"), line("2", "10001", 1, ts(2010, 2, 1, 9), 1.0, "5")]
    w, _ = wh(spark, a, [])
    assert sorted(r.month_number for r in cohort_retention_full(w.orders).collect()) == [0, 1]


def test_schema_mismatch_is_rejected(spark):
    from tillroll.sources.raw import SHEET_SCHEMA, SchemaMismatch, read_declared

    folder = tempfile.mkdtemp(prefix="tillroll-bad-")
    spark.createDataFrame([("1", 2)], "invoice string, customer_id int").write.parquet(folder + "/bad")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, folder + "/bad", SHEET_SCHEMA)


def test_replicate_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0)], "k string, n long")
    out = cleaning.replicate(df, "n", chunk=3)
    assert sorted((r.k, r.c) for r in out.groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()) == [("a", 10), ("b", 1)]


def test_critical_null_check_fails_on_nulls(spark):
    from tillroll.operators.audit import critical_null_check

    bad = spark.createDataFrame([("1", None, 1, 1.0, 1.0, dt.datetime(2010, 1, 1), "5", "UK")],
                                "invoice string, stock_code string, quantity long, price double, revenue double, "
                                "invoice_date timestamp_ntz, customer_id string, country string")
    with pytest.raises(Exception):
        critical_null_check(bad).collect()


@pytest.mark.parametrize("cross_source", [False, True])
def test_ledger_gives_the_filter_chain_lines(spark, cross_source):
    """Clean lines read off the line ledger equal the plain filter chain, copies included."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    w = Warehouse(spark, RetailSource(odd), Config(), materialize=False)
    groups = cleaning.grouped_raw(w.raw, w.charge_codes)
    a = cleaning.clean_lines(w.raw, w.charge_codes, cross_source)
    b = cleaning.clean_lines_cross_source_of(groups) if cross_source else cleaning.clean_lines_of(groups)
    assert a.columns == b.columns
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feed_lines_of_a_known_invoice_join_its_order(spark):
    from tillroll.operators.feed import merge_feed_orders

    old = [line("1", "10001", 2, ts(2011, 12, 8, 9), 1.0, "7"), line("2", "10001", 1, ts(2011, 12, 8, 9), 1.0, "8")]
    new = [line("1", "10001", 1, ts(2011, 12, 8, 10), 1.5, "7"), line("1", "10002", 1, ts(2011, 12, 8, 10), 3.0, "7")]
    w, _ = wh(spark, old, [])
    feed_w, _ = wh(spark, new, [])
    both, _ = wh(spark, old + new, [])
    merged = merge_feed_orders(w.orders, w.transactions, feed_w.transactions)
    assert sorted(map(str, merged.select(both.orders.columns).collect())) == sorted(map(str, both.orders.collect()))


def test_lines_without_quantity_or_price_are_rejected(spark):
    w, _ = wh(spark, [line("1", "10001", None, ts(2010, 1, 4), 1.0, "7"), line("2", "10001", 1, ts(2010, 1, 4), None, "7")], [])
    assert {r.invoice: r.reason for r in w.rejects.collect()} == {"1": "quantity", "2": "price"}
    assert w.transactions.count() == 0
