"""Builders of the line, order and customer tables.

Internal tables keep money as DECIMAL(18,2); the ``*_output`` projections give
the published column set with money as DOUBLE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import add_date_features
from tillroll.functions.numeric import MONEY, line_revenue, money, ratio
from tillroll.operators.cleaning import clean_lines, clean_lines_cross_source_of, clean_lines_of, deal_out

TX_COLUMNS = [
    "invoice", "stock_code", "description", "quantity", "price", "revenue", "invoice_date",
    "invoice_date_only", "invoice_year", "invoice_month", "invoice_yearmonth", "day_of_week",
    "customer_id", "country",
]
ORDER_KEYS = ["invoice", "customer_id", "country", "invoice_date_only"]
ORDER_COLUMNS = [
    "invoice", "customer_id", "country", "invoice_date", "invoice_date_only", "invoice_year",
    "invoice_month", "invoice_yearmonth", "day_of_week", "line_item_count", "distinct_products",
    "total_quantity", "order_revenue",
]
CUSTOMER_COLUMNS = [
    "customer_id", "country", "first_purchase_date", "last_purchase_date", "total_orders",
    "active_months", "total_products", "total_quantity", "lifetime_revenue", "avg_order_value",
    "recency_days",
]

# Tasks that a customer's lines are dealt out to at most, so that no task gets all lines of a very large one.
PARTS_A_CUSTOMER = 4


def add_line_fields(clean: DataFrame) -> DataFrame:
    """Line revenue (exact, cents) and calendar fields, in table column order."""
    df = clean.withColumn("revenue", line_revenue("quantity", "price"))
    return add_date_features(df).select(*TX_COLUMNS)


def build_transactions(raw: DataFrame, charge_codes: DataFrame, cross_source: bool = False) -> DataFrame:
    """Clean invoice lines with revenue and calendar fields (revenue DECIMAL)."""
    return add_line_fields(clean_lines(raw, charge_codes, cross_source))


def transactions_of(groups: DataFrame, cross_source: bool = False, tasks: int | None = None) -> DataFrame:
    """``build_transactions`` from the line ledger of ``cleaning.grouped_raw``."""
    if cross_source:
        return add_line_fields(clean_lines_cross_source_of(groups, tasks))
    return add_line_fields(clean_lines_of(groups))


def build_orders(tx: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (invoice, customer, country, date) group of clean lines.

    Carries ``last_line_at`` (latest line time) besides the published columns
    so customer recency can be taken from orders instead of lines.
    """
    lines = tx.select(*ORDER_KEYS, "invoice_date", "stock_code", "quantity", "revenue")
    orders = deal_out(lines, ["invoice"], tasks).groupBy(*ORDER_KEYS).agg(
        F.min("invoice_date").alias("invoice_date"),
        F.max("invoice_date").alias("last_line_at"),
        F.count(F.lit(1)).alias("line_item_count"),
        F.count_distinct("stock_code").alias("distinct_products"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("revenue").cast(MONEY).alias("order_revenue"),
    )
    return add_date_features(orders).select(*ORDER_COLUMNS, "last_line_at")


def customer_products(tx: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct (customer_id, country, stock_code) of clean lines.

    A customer's products stay in a few tasks. Spread over all of them, they would
    take more room and be counted in more parts the larger the tables are.
    """
    part = F.pmod(F.hash("stock_code"), F.lit(PARTS_A_CUSTOMER)).alias("_part")
    lines = tx.select("customer_id", "country", "stock_code", part)
    return deal_out(lines, ["customer_id", "_part"], tasks).distinct().drop("_part")


def build_customers(
    tx: DataFrame, orders: DataFrame, ref_time: dt.datetime, tasks: int | None = None, distinct: bool = False
) -> DataFrame:
    """One row per (customer_id, country), plus ``last_purchase_at`` (latest line time).

    Order-level measures come from the orders table (one row per order, far
    fewer than lines); only the distinct product count needs ``tx``, the lines
    or their ``customer_products``, taken as a separate distinct projection so
    no multi-distinct Expand runs over the line table. With ``distinct``, ``tx`` has
    each product of a customer once, and its rows are counted where they are read.
    """
    ref = ref_time.strftime("%Y-%m-%d %H:%M:%S")
    per_order = orders.groupBy("customer_id", "country").agg(
        F.min("invoice_date_only").alias("first_purchase_date"),
        F.max("invoice_date_only").alias("last_purchase_date"),
        F.max("last_line_at").alias("_last_at"),
        F.count_distinct("invoice").alias("total_orders"),
        F.count_distinct("invoice_yearmonth").alias("active_months"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("order_revenue").cast(MONEY).alias("lifetime_revenue"),
    )
    products = tx if distinct else customer_products(tx, tasks)
    products = products.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("total_products"))
    out = per_order.join(products, ["customer_id", "country"], "inner")
    out = out.withColumns(
        {
            "avg_order_value": ratio("lifetime_revenue", "total_orders", 2),
            "recency_days": F.expr(f"timestampdiff(DAY, _last_at, TIMESTAMP_NTZ'{ref}')").cast("bigint"),
        }
    )
    return out.select(*CUSTOMER_COLUMNS, F.col("_last_at").alias("last_purchase_at"))


def transactions_output(tx: DataFrame) -> DataFrame:
    return tx.withColumn("revenue", money("revenue")).select(*TX_COLUMNS)


def orders_output(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_revenue", money("order_revenue")).select(*ORDER_COLUMNS)


def customers_output(cust: DataFrame) -> DataFrame:
    return cust.withColumn("lifetime_revenue", money("lifetime_revenue")).select(*CUSTOMER_COLUMNS)


def _sql():
    from tillroll.functions.sqltext import with_clean_tables

    tx = with_clean_tables(
        "SELECT invoice, stock_code, description, quantity, price, CAST(revenue AS DOUBLE) AS revenue, invoice_date, "
        "invoice_date_only, invoice_year, invoice_month, invoice_yearmonth, day_of_week, customer_id, country FROM tx"
    )
    orders = with_clean_tables(
        "SELECT invoice, customer_id, country, invoice_date, invoice_date_only, invoice_year, invoice_month, "
        "invoice_yearmonth, day_of_week, line_item_count, distinct_products, total_quantity, "
        "CAST(order_revenue AS DOUBLE) AS order_revenue FROM ord"
    )
    customers = with_clean_tables(
        "SELECT customer_id, country, first_purchase_date, last_purchase_date, total_orders, active_months, "
        "total_products, total_quantity, CAST(lifetime_revenue AS DOUBLE) AS lifetime_revenue, avg_order_value, "
        "recency_days FROM cust"
    )
    cross = tx.replace(
        "dedup AS (SELECT DISTINCT * FROM raw)",
        "dedup AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, "
        "min(source_sheet) AS source_sheet FROM raw GROUP BY ALL)",
    )
    return tx, orders, customers, cross


# Reference SQL (DuckDB) of the three clean tables and the cross-sheet variant.
BUILD_TRANSACTIONS_SQL, BUILD_ORDERS_SQL, BUILD_CUSTOMERS_SQL, CLEAN_DEDUP_CROSS_SOURCE_SQL = _sql()
