"""Batch views over the later invoice feed: load audit and late lines.

A feed line is identified by its eight content columns (nulls equal); a line
delivered again in a later load is a redelivery. Grouping collapses copies
map-side, so a line repeated many times still costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, money, pct
from tillroll.operators.scalars import broadcast_if_small
from tillroll.operators.tables import TX_COLUMNS, build_orders
from tillroll.sources.raw import LINE_COLUMNS

FEED_COLUMNS = LINE_COLUMNS + ["loaded_at", "batch_id"]
MAX_BROADCAST_INVOICES = 500_000


def feed_load_audit(feed: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per load: rows, redelivered lines, exact repeats, late rows, load time span."""
    late = F.col("loaded_at") > F.col("invoice_date") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    basic = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    exact = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    repeated = exact.groupBy("batch_id").agg(F.sum(F.col("_n") - 1).alias("repeated"))
    per_load = exact.groupBy(*LINE_COLUMNS, "batch_id").agg(F.sum("_n").alias("_rows"))
    first_load = F.min("batch_id").over(Window.partitionBy(*LINE_COLUMNS))
    redelivered = (
        per_load.withColumn("_first", first_load)
        .groupBy("batch_id")
        .agg(F.sum(F.when(F.col("batch_id") > F.col("_first"), F.col("_rows")).otherwise(0)).alias("redelivered"))
    )
    out = basic.join(redelivered, "batch_id").join(repeated, "batch_id")
    return out.select(
        "batch_id", "rows", F.col("redelivered").cast("bigint"), F.col("repeated").cast("bigint"), "late",
        "first_loaded_at", "last_loaded_at",
    )


def distinct_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per line (eight content columns) with its first arrival."""
    return feed.groupBy(*LINE_COLUMNS).agg(F.min("loaded_at").alias("first_loaded_at"))


def feed_late_lines(feed: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Lines first delivered later than invoice_date + max_delay."""
    lines = distinct_feed_lines(feed)
    delay_us = F.expr("timestampdiff(MICROSECOND, invoice_date, first_loaded_at)")
    lines = lines.withColumn("delay_hours", delay_us.cast("double") / F.lit(3.6e9))
    return lines.filter(F.col("delay_hours") > F.lit(float(max_delay_hours))).select(
        *LINE_COLUMNS, "first_loaded_at", "delay_hours"
    )


def restate_closed_months(feed_tx: DataFrame, close_delay_hours: float = 24.0) -> DataFrame:
    """Each month as it was reported when its books closed, against all lines known now.

    A month closes `close_delay_hours` after its end. Lines carry the time they were
    first delivered, so a later copy of a line that was on time changes nothing.
    Orders are added up first: a month of a single huge order is still one row.
    """
    month_end = F.expr("add_months(trunc(invoice_date, 'MONTH'), 1)").cast("timestamp_ntz")
    closed = month_end + F.expr(f"INTERVAL {round(close_delay_hours * 3600)} SECONDS")
    on_time = F.col("first_loaded_at") <= F.col("closed_at")
    orders = feed_tx.withColumn("closed_at", closed).groupBy(F.col("invoice_yearmonth").alias("period"), "closed_at", "invoice").agg(
        F.count_if(on_time).alias("on_time"),
        F.count_if(~on_time).alias("late"),
        F.sum(F.when(on_time, F.col("revenue"))).alias("reported"),
        F.sum("revenue").alias("final"),
    )
    months = orders.groupBy("period", "closed_at").agg(
        F.count_if((F.col("on_time") > 0) & F.col("invoice").isNotNull()).alias("reported_orders"),
        F.coalesce(F.sum("reported"), F.lit(0)).cast(MONEY).alias("reported"),
        F.sum("late").alias("late_lines"),
        F.count("invoice").alias("final_orders"),
        F.sum("final").cast(MONEY).alias("final"),
    )
    return months.select(
        "period", "closed_at", "reported_orders", money("reported").alias("reported_revenue"), "late_lines", "final_orders",
        money("final").alias("final_revenue"), pct(F.col("final") - F.col("reported"), "reported", 2).alias("change_pct"),
    )


def merge_feed_orders(orders: DataFrame, tx: DataFrame, feed_tx: DataFrame, tasks: int | None = None) -> DataFrame:
    """Orders over the lines ``tx`` and the feed's clean lines, from the ``orders`` over ``tx``.

    Invoices with feed lines are built anew from their lines in both; all other
    orders stay. Merging the same feed again gives the same table. Customers over
    sheets and feed follow from the merged orders.

    Most invoices of a feed are new. Those that are not are found among the orders, so
    that the lines in ``tx`` are only shuffled if very many of them are needed.
    """
    touched = feed_tx.select("invoice").distinct()
    known = orders.select("invoice").join(touched, "invoice", "left_semi").distinct()
    known = broadcast_if_small(known, MAX_BROADCAST_INVOICES)
    lines = tx.select(*TX_COLUMNS).join(known, "invoice", "left_semi").unionByName(feed_tx.select(*TX_COLUMNS))
    return orders.join(touched, "invoice", "left_anti").unionByName(build_orders(lines, tasks))


def feed_new_customers(feed_tx: DataFrame, tx: DataFrame) -> DataFrame:
    """Customers whose clean lines are all in the feed."""
    known = tx.select("customer_id").distinct()
    g = feed_tx.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("revenue").cast("decimal(18,2)").cast("double").alias("revenue"),
    )
    return g.join(known, "customer_id", "left_anti")


_CONTENT = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"

FEED_LOAD_AUDIT_SQL = f"""
WITH ex AS (SELECT {_CONTENT}, loaded_at, batch_id, count(*) AS n FROM invoice_feed GROUP BY ALL),
pl AS (SELECT {_CONTENT}, batch_id, sum(n) AS r FROM ex GROUP BY ALL),
fl AS (SELECT *, min(batch_id) OVER (PARTITION BY {_CONTENT}) AS first_batch FROM pl),
red AS (SELECT batch_id, sum(CASE WHEN batch_id > first_batch THEN r ELSE 0 END) AS redelivered FROM fl GROUP BY 1),
rep AS (SELECT batch_id, sum(n - 1) AS repeated FROM ex GROUP BY 1),
b AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE loaded_at > invoice_date + INTERVAL 24 HOUR) AS late,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at FROM invoice_feed GROUP BY 1)
SELECT b.batch_id, CAST(b.rows AS BIGINT) AS rows, CAST(red.redelivered AS BIGINT) AS redelivered,
       CAST(rep.repeated AS BIGINT) AS repeated, CAST(b.late AS BIGINT) AS late, b.first_loaded_at, b.last_loaded_at
FROM b JOIN red USING (batch_id) JOIN rep USING (batch_id)"""

FEED_LATE_LINES_SQL = f"""
WITH l AS (SELECT {_CONTENT}, min(loaded_at) AS first_loaded_at FROM invoice_feed GROUP BY ALL)
SELECT {_CONTENT}, first_loaded_at,
       CAST(date_diff('microsecond', invoice_date, first_loaded_at) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM l WHERE first_loaded_at > invoice_date + INTERVAL 24 HOUR"""


def _with_feed(select: str, ref: str = "TIMESTAMP '2011-12-10 00:00:00'") -> str:
    from tillroll.functions.sqltext import FEED_CTES, with_clean_tables

    return with_clean_tables(",\n" + FEED_CTES + "\n" + select, ref)


FEED_NEW_CUSTOMERS_SQL = _with_feed(
    """
SELECT customer_id, min(invoice_date) AS first_purchase, min(first_loaded_at) AS first_loaded_at,
       CAST(count(DISTINCT invoice) AS BIGINT) AS orders, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM ftx WHERE customer_id NOT IN (SELECT customer_id FROM tx) GROUP BY customer_id"""
)


def _restate_sql() -> str:
    from tillroll.functions.sqltext import half_up

    on_time = "first_loaded_at <= closed_at"
    return _with_feed(
        f"""
, dated AS (SELECT *, date_trunc('month', invoice_date) + INTERVAL 1 MONTH + INTERVAL 24 HOUR AS closed_at FROM ftx),
months AS (SELECT invoice_yearmonth AS period, closed_at, count(DISTINCT invoice) FILTER (WHERE {on_time}) AS reported_orders,
                  coalesce(sum(revenue) FILTER (WHERE {on_time}), 0) AS reported, count(*) FILTER (WHERE NOT {on_time}) AS late_lines,
                  count(DISTINCT invoice) AS final_orders, sum(revenue) AS final FROM dated GROUP BY 1, 2)
SELECT period, closed_at, reported_orders, CAST(reported AS DOUBLE) AS reported_revenue, late_lines, final_orders,
       CAST(final AS DOUBLE) AS final_revenue, {half_up('final - reported', 'reported', 2, 100)} AS change_pct FROM months"""
    )


RESTATE_CLOSED_MONTHS_SQL = _restate_sql()


def _merge_sql() -> str:
    from tillroll.functions.sqltext import half_up

    return _with_feed(
        f"""
, allx AS (SELECT invoice, stock_code, quantity, revenue, invoice_date, invoice_date_only, invoice_yearmonth,
                  customer_id, country FROM tx
           UNION ALL
           SELECT invoice, stock_code, quantity, revenue, invoice_date, invoice_date_only, invoice_yearmonth,
                  customer_id, country FROM ftx)
SELECT customer_id, country, min(invoice_date_only) AS first_purchase_date, max(invoice_date_only) AS last_purchase_date,
       CAST(count(DISTINCT invoice) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT invoice_yearmonth) AS BIGINT) AS active_months,
       CAST(count(DISTINCT stock_code) AS BIGINT) AS total_products, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(revenue) AS DOUBLE) AS lifetime_revenue,
       {half_up('sum(revenue)', 'count(DISTINCT invoice)', 2)} AS avg_order_value,
       CAST(date_sub('day', max(invoice_date), TIMESTAMP '2012-04-01 00:00:00') AS BIGINT) AS recency_days
FROM allx GROUP BY customer_id, country"""
    )


MERGE_FEED_CUSTOMERS_SQL = _merge_sql()
