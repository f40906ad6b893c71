"""Country performance and the international views.

Countries are a small dimension, so ranks and shares use windows over the
per-country aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, money, pct, ratio
from tillroll.functions.sqltext import half_up, with_clean_tables


def country_revenue(orders: DataFrame) -> DataFrame:
    g = orders.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("order_revenue").cast(MONEY).alias("rev"),
    )
    return g.select(
        "country",
        "customers",
        "orders",
        money("rev").alias("total_revenue"),
        ratio("rev", "orders", 2).alias("avg_order_value"),
        ratio("rev", "customers", 2).alias("avg_ltv"),
        pct("rev", F.sum("rev").over(Window.partitionBy()), 2).alias("revenue_share_pct"),
        F.rank().over(Window.orderBy(F.col("rev").desc())).cast("int").alias("revenue_rank"),
    )


def international_quarterly(orders: DataFrame, home: str) -> DataFrame:
    o = orders.filter(F.col("country") != home)
    quarter = F.concat(F.lit("Q"), F.floor((F.col("invoice_month") - 1) / 3).cast("int") + 1)
    g = o.groupBy(F.col("invoice_year").cast("int").alias("year"), quarter.alias("quarter")).agg(
        F.count_distinct("customer_id").alias("international_customers"),
        F.count_distinct("invoice").alias("international_orders"),
        F.sum("order_revenue").cast(MONEY).alias("rev"),
    )
    return g.select(
        "year", "quarter", "international_customers", "international_orders",
        money("rev").alias("international_revenue"),
        ratio("rev", "international_orders", 2).alias("avg_order_value"),
    )


def international_ltv(customers: DataFrame, home: str, min_orders: int = 2, min_customers: int = 5, n: int = 15) -> DataFrame:
    c = customers.filter((F.col("country") != home) & (F.col("total_orders") >= min_orders))
    g = c.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("lifetime_revenue").alias("_ltv"),
        F.sum("total_orders").alias("_orders"),
        F.sum(F.col("avg_order_value").cast(MONEY)).alias("_aov"),
        F.sum("recency_days").alias("_days"),
    ).filter(F.col("customers") >= min_customers)
    g = g.withColumn("_mean", F.col("_ltv") / F.col("_rows"))
    order = [F.col("_mean").desc(), F.col("country").asc()]
    top = g.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select(
        "rank", "country", "customers",
        ratio("_ltv", "_rows", 2).alias("avg_ltv"),
        ratio("_orders", "_rows", 1).alias("avg_orders"),
        ratio("_aov", "_rows", 2).alias("avg_order_value"),
        ratio("_days", "_rows", 0).alias("avg_recency_days"),
    )


def top_countries(orders: DataFrame, home: str, n: int = 10) -> DataFrame:
    g = orders.groupBy("country").agg(F.sum("order_revenue").cast(MONEY).alias("rev"))
    order = [F.col("rev").desc(), F.col("country").asc()]
    top = g.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("rank", "country", money("rev").alias("revenue"), (F.col("country") == home).alias("is_home"))


COUNTRY_REVENUE_SQL = with_clean_tables(
    f"""
, g AS (SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS orders,
               sum(revenue) AS rev FROM tx GROUP BY country)
SELECT country, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders,
       CAST(rev AS DOUBLE) AS total_revenue, {half_up('rev', 'orders', 2)} AS avg_order_value,
       {half_up('rev', 'customers', 2)} AS avg_ltv, {half_up('rev', 'sum(rev) OVER ()', 2, 100)} AS revenue_share_pct,
       CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank
FROM g"""
)

INTERNATIONAL_QUARTERLY_SQL = with_clean_tables(
    f"""
, g AS (SELECT invoice_year AS year, 'Q' || CAST((invoice_month - 1) // 3 + 1 AS VARCHAR) AS quarter,
               count(DISTINCT customer_id) AS c, count(DISTINCT invoice) AS o, sum(revenue) AS rev
        FROM tx WHERE country <> 'United Kingdom' GROUP BY 1, 2)
SELECT year, quarter, CAST(c AS BIGINT) AS international_customers, CAST(o AS BIGINT) AS international_orders,
       CAST(rev AS DOUBLE) AS international_revenue, {half_up('rev', 'o', 2)} AS avg_order_value
FROM g"""
)

INTERNATIONAL_LTV_SQL = with_clean_tables(
    f"""
, g AS (SELECT country, count(DISTINCT customer_id) AS customers, count(*) AS n, sum(lifetime_revenue) AS ltv,
               sum(total_orders) AS orders, sum(CAST(avg_order_value AS DECIMAL(18,2))) AS aov, sum(recency_days) AS days,
               avg(CAST(lifetime_revenue AS DOUBLE)) AS mean_ltv
        FROM cust WHERE country <> 'United Kingdom' AND total_orders >= 2 GROUP BY country
        HAVING count(DISTINCT customer_id) >= 5),
r AS (SELECT *, row_number() OVER (ORDER BY ltv / n DESC, country) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, country, CAST(customers AS BIGINT) AS customers,
       {half_up('ltv', 'n', 2)} AS avg_ltv, {half_up('orders', 'n', 1)} AS avg_orders,
       {half_up('aov', 'n', 2)} AS avg_order_value, {half_up('days', 'n', 0)} AS avg_recency_days
FROM r WHERE rank <= 15"""
)

TOP_COUNTRIES_SQL = with_clean_tables(
    """
, g AS (SELECT country, sum(revenue) AS rev FROM tx GROUP BY country),
r AS (SELECT *, row_number() OVER (ORDER BY rev DESC, country) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, country, CAST(rev AS DOUBLE) AS revenue, country = 'United Kingdom' AS is_home
FROM r WHERE rank <= 10"""
)
