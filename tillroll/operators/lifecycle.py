"""Acquisition and repeat behaviour: new vs returning, gaps, frequency tiers.

Steps keyed by customer first reduce to (customer, month) or (customer, day)
pairs, so an account with a very large share of all lines still contributes
at most one row per month or day to any window or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, money, pct, ratio
from tillroll.functions.sqltext import half_up, with_clean_tables

# Order-count tiers: (upper bound inclusive, label); the last has no bound.
FREQUENCY_TIERS = (
    (1, "1 - One-Time"),
    (3, "2 - Occasional (2-3)"),
    (6, "3 - Regular (4-6)"),
    (12, "4 - Frequent (7-12)"),
    (None, "5 - High Frequency (13+)"),
)


def new_customers_monthly(orders: DataFrame) -> DataFrame:
    first = orders.groupBy("customer_id").agg(F.min("invoice_yearmonth").alias("acquisition_month"))
    return first.groupBy("acquisition_month").agg(F.count(F.lit(1)).alias("new_customers"))


def customer_month_types(orders: DataFrame) -> DataFrame:
    """(customer_id, period, customer_type, rev): New in the customer's first month."""
    cp = orders.groupBy("customer_id", F.col("invoice_yearmonth").alias("period")).agg(
        F.sum("order_revenue").alias("rev")
    )
    first = F.min("period").over(Window.partitionBy("customer_id"))
    return cp.withColumn("customer_type", F.when(F.col("period") == first, "New").otherwise("Returning"))


def new_vs_returning(orders: DataFrame) -> DataFrame:
    """Per (period, customer_type): customers, orders, revenue and share of the period.

    Customers and revenue come straight from the (customer, month) table; only
    the distinct invoice count joins orders back, on (customer, month), which
    spreads any single account over its months.
    """
    ct = customer_month_types(orders)
    by_type = ct.groupBy("period", "customer_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("rev").cast(MONEY).alias("rev")
    )
    inv = (
        orders.select("customer_id", F.col("invoice_yearmonth").alias("period"), "invoice")
        .join(ct.select("customer_id", "period", "customer_type"), ["customer_id", "period"])
        .groupBy("period", "customer_type")
        .agg(F.count_distinct("invoice").alias("orders"))
    )
    out = by_type.join(inv, ["period", "customer_type"])
    in_period = Window.partitionBy("period")
    return out.select(
        "period",
        "customer_type",
        "customers",
        "orders",
        money("rev").alias("revenue"),
        pct("rev", F.sum("rev").over(in_period), 2).alias("revenue_share_pct"),
    )


def interpurchase_gap(orders: DataFrame) -> DataFrame:
    """Days between successive distinct purchase days of each customer."""
    days = orders.select("customer_id", "invoice_date_only").distinct()
    w = Window.partitionBy("customer_id").orderBy("invoice_date_only")
    gaps = days.withColumn("gap", F.datediff("invoice_date_only", F.lag("invoice_date_only").over(w)))
    kept = gaps.filter(F.col("gap") > 0)
    return kept.agg(
        ratio(F.sum("gap"), F.count("gap"), 1).alias("avg_gap_days"),
        F.min("gap").cast("bigint").alias("min_gap_days"),
        F.max("gap").cast("bigint").alias("max_gap_days"),
        F.count("gap").alias("total_repeat_purchase_events"),
        F.count_distinct("customer_id").alias("repeat_customers"),
    )


def frequency_bucket(orders_col: str = "total_orders", tiers=FREQUENCY_TIERS):
    expr = None
    for bound, label in tiers:
        if bound is None:
            expr = expr.otherwise(label)
        else:
            cond = F.col(orders_col) <= bound
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def customer_frequency(customers: DataFrame, tiers=FREQUENCY_TIERS) -> DataFrame:
    g = customers.groupBy(frequency_bucket(tiers=tiers).alias("frequency_bucket")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_revenue").alias("rev"),
        F.sum(F.col("avg_order_value").cast(MONEY)).alias("aov_sum"),
    )
    everything = Window.partitionBy()
    return g.select(
        "frequency_bucket",
        "customers",
        money("rev").alias("total_revenue"),
        ratio("rev", "customers", 2).alias("avg_ltv"),
        ratio("aov_sum", "customers", 2).alias("avg_order_value"),
        pct("customers", F.sum("customers").over(everything), 1).alias("customer_share_pct"),
        pct("rev", F.sum("rev").over(everything), 1).alias("revenue_share_pct"),
    )


NEW_CUSTOMERS_MONTHLY_SQL = with_clean_tables(
    """
, f AS (SELECT customer_id, min(invoice_yearmonth) AS acquisition_month FROM tx GROUP BY 1)
SELECT acquisition_month, CAST(count(*) AS BIGINT) AS new_customers FROM f GROUP BY 1"""
)

NEW_VS_RETURNING_SQL = with_clean_tables(
    f"""
, f AS (SELECT customer_id, min(invoice_yearmonth) AS fp FROM ord GROUP BY 1),
o AS (SELECT o.*, CASE WHEN o.invoice_yearmonth = f.fp THEN 'New' ELSE 'Returning' END AS customer_type
      FROM ord o JOIN f USING (customer_id)),
g AS (SELECT invoice_yearmonth AS period, customer_type, count(DISTINCT customer_id) AS customers,
             count(DISTINCT invoice) AS orders, sum(order_revenue) AS rev FROM o GROUP BY 1, 2)
SELECT period, customer_type, CAST(customers AS BIGINT) AS customers, CAST(orders AS BIGINT) AS orders,
       CAST(rev AS DOUBLE) AS revenue,
       {half_up('rev', 'sum(rev) OVER (PARTITION BY period)', 2, 100)} AS revenue_share_pct
FROM g"""
)

INTERPURCHASE_GAP_SQL = with_clean_tables(
    f"""
, o AS (SELECT customer_id, invoice_date_only AS d,
               lag(invoice_date_only) OVER (PARTITION BY customer_id ORDER BY invoice_date_only) AS p FROM ord),
g AS (SELECT customer_id, date_diff('day', p, d) AS gap FROM o WHERE p IS NOT NULL AND date_diff('day', p, d) > 0)
SELECT {half_up('sum(gap)', 'count(gap)', 1)} AS avg_gap_days, CAST(min(gap) AS BIGINT) AS min_gap_days,
       CAST(max(gap) AS BIGINT) AS max_gap_days, CAST(count(gap) AS BIGINT) AS total_repeat_purchase_events,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS repeat_customers
FROM g"""
)

CUSTOMER_FREQUENCY_SQL = with_clean_tables(
    f"""
, b AS (SELECT *, CASE WHEN total_orders = 1 THEN '1 - One-Time' WHEN total_orders <= 3 THEN '2 - Occasional (2-3)'
                       WHEN total_orders <= 6 THEN '3 - Regular (4-6)' WHEN total_orders <= 12 THEN '4 - Frequent (7-12)'
                       ELSE '5 - High Frequency (13+)' END AS frequency_bucket FROM cust),
g AS (SELECT frequency_bucket, count(*) AS customers, sum(lifetime_revenue) AS rev,
             sum(CAST(avg_order_value AS DECIMAL(18,2))) AS aov_sum FROM b GROUP BY 1)
SELECT frequency_bucket, CAST(customers AS BIGINT) AS customers, CAST(rev AS DOUBLE) AS total_revenue,
       {half_up('rev', 'customers', 2)} AS avg_ltv, {half_up('aov_sum', 'customers', 2)} AS avg_order_value,
       {half_up('customers', 'sum(customers) OVER ()', 1, 100)} AS customer_share_pct,
       {half_up('rev', 'sum(rev) OVER ()', 1, 100)} AS revenue_share_pct
FROM g"""
)
