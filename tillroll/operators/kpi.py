"""Headline KPIs.

``kpi_summary`` reproduces the customer-table join the published KPIs were
computed with: a customer buying in two countries has two customer rows, so
their lines count twice. Instead of joining every line to the customer table
(a line-grain join keyed on a possibly huge account), the multiplied revenue
is computed exactly at customer grain: each id's revenue times its number of
country rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, money, pct, ratio
from tillroll.functions.sqltext import half_up, with_clean_tables
from tillroll.operators.scalars import combine_rows

KPI_COLUMNS = [
    "total_orders", "total_customers", "total_products", "total_revenue", "avg_order_value",
    "avg_revenue_per_customer", "repeat_purchase_rate_pct", "dataset_start_date", "dataset_end_date",
]


def _line_facts(tx: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.agg(
        F.count_distinct("invoice").alias("total_orders"),
        F.min("invoice_date_only").alias("dataset_start_date"),
        F.max("invoice_date_only").alias("dataset_end_date"),
    )
    p = tx.agg(F.count_distinct("stock_code").alias("total_products"))
    return combine_rows(o, p)


def _finish(facts: DataFrame) -> DataFrame:
    return facts.select(
        F.col("total_orders").cast("bigint"),
        F.col("total_customers").cast("bigint"),
        F.col("total_products").cast("bigint"),
        money("total_revenue").alias("total_revenue"),
        ratio("total_revenue", "total_orders", 2).alias("avg_order_value"),
        ratio("total_revenue", "total_customers", 2).alias("avg_revenue_per_customer"),
        pct("repeat_ids", "total_customers", 2).alias("repeat_purchase_rate_pct"),
        "dataset_start_date",
        "dataset_end_date",
    )


def kpi_summary(tx: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """KPIs with the two-country row multiplication of the published figures."""
    per_id = customers.groupBy("customer_id").agg(
        F.sum("lifetime_revenue").alias("rev"),
        F.count(F.lit(1)).alias("rows"),
        F.max("total_orders").alias("max_orders"),
    )
    c = per_id.agg(
        F.sum(F.col("rev") * F.col("rows")).cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("max_orders") > 1).alias("repeat_ids"),
    )
    return _finish(combine_rows(_line_facts(tx, orders), c))


def kpi_summary_exact(tx: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """KPIs with every line counted once; repeat = orders over all countries > 1."""
    per_id = customers.groupBy("customer_id").agg(
        F.sum("lifetime_revenue").alias("rev"), F.sum("total_orders").alias("orders")
    )
    c = per_id.agg(
        F.sum("rev").cast(MONEY).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("orders") > 1).alias("repeat_ids"),
    )
    return _finish(combine_rows(_line_facts(tx, orders), c))


def yoy_summary(orders: DataFrame, years) -> DataFrame:
    """Orders, customers, revenue and averages per chosen calendar year."""
    o = orders.filter(F.col("invoice_year").isin(*years))
    g = o.groupBy(F.col("invoice_year").alias("year")).agg(
        F.count_distinct("invoice").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("order_revenue").alias("rev"),
    )
    return g.select(
        F.col("year").cast("int"),
        "total_orders",
        "total_customers",
        money("rev").alias("total_revenue"),
        ratio("rev", "total_orders", 2).alias("avg_order_value"),
        ratio("rev", "total_customers", 2).alias("avg_revenue_per_customer"),
    )


_KPI_TAIL = f"""
SELECT CAST(l.total_orders AS BIGINT) AS total_orders, CAST(c.total_customers AS BIGINT) AS total_customers,
       CAST(l.total_products AS BIGINT) AS total_products, CAST(c.total_revenue AS DOUBLE) AS total_revenue,
       {half_up('c.total_revenue', 'l.total_orders', 2)} AS avg_order_value,
       {half_up('c.total_revenue', 'c.total_customers', 2)} AS avg_revenue_per_customer,
       {half_up('c.repeat_ids', 'c.total_customers', 2, 100)} AS repeat_purchase_rate_pct,
       l.dataset_start_date, l.dataset_end_date
FROM l, c"""

_LINES = """
, l AS (SELECT count(DISTINCT invoice) AS total_orders, count(DISTINCT stock_code) AS total_products,
               min(invoice_date_only) AS dataset_start_date, max(invoice_date_only) AS dataset_end_date FROM tx)"""

# Reference SQL: the literal line-to-customer join, row multiplication included.
KPI_SUMMARY_SQL = with_clean_tables(
    _LINES
    + """
, j AS (SELECT t.customer_id, t.revenue FROM tx t JOIN cust k ON t.customer_id = k.customer_id),
rep AS (SELECT DISTINCT customer_id FROM cust WHERE total_orders > 1),
c AS (SELECT (SELECT sum(revenue) FROM j) AS total_revenue,
             (SELECT count(DISTINCT customer_id) FROM j) AS total_customers,
             (SELECT count(*) FROM rep) AS repeat_ids)"""
    + _KPI_TAIL
)

KPI_SUMMARY_EXACT_SQL = with_clean_tables(
    _LINES
    + """
, per AS (SELECT customer_id, sum(total_orders) AS n FROM cust GROUP BY customer_id),
c AS (SELECT (SELECT sum(revenue) FROM tx) AS total_revenue,
             (SELECT count(DISTINCT customer_id) FROM tx) AS total_customers,
             (SELECT count(*) FROM per WHERE n > 1) AS repeat_ids)"""
    + _KPI_TAIL
)

YOY_SUMMARY_SQL = with_clean_tables(
    f"""
SELECT invoice_year AS year, CAST(count(DISTINCT invoice) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       {half_up('sum(revenue)', 'count(DISTINCT invoice)', 2)} AS avg_order_value,
       {half_up('sum(revenue)', 'count(DISTINCT customer_id)', 2)} AS avg_revenue_per_customer
FROM tx WHERE invoice_year IN (2010, 2011) GROUP BY invoice_year"""
)
