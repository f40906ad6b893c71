"""Revenue over time: months and weekdays.

All measures come from the orders table (one row per order), whose grain
already carries the invoice, the customer and the calendar fields; the
windows then run over a few dozen monthly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, money, pct, ratio
from tillroll.functions.sqltext import half_up, with_clean_tables

# English weekday names, Monday first (ISO day 1..7).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

MONTHLY_COLUMNS = [
    "period", "total_orders", "total_customers", "total_revenue", "avg_order_value",
    "prev_month_revenue", "mom_growth_pct", "growth_label", "cumulative_revenue",
]


def monthly_totals(orders: DataFrame) -> DataFrame:
    """period, total_orders, total_customers, rev (DECIMAL) per month present."""
    return orders.groupBy(F.col("invoice_yearmonth").alias("period")).agg(
        F.count_distinct("invoice").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("order_revenue").cast(MONEY).alias("rev"),
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Monthly report with the previous present month, growth label and running total."""
    m = monthly_totals(orders)
    by_period = Window.orderBy("period")
    running = by_period.rowsBetween(Window.unboundedPreceding, 0)
    m = m.withColumns({"prev": F.lag("rev").over(by_period), "cum": F.sum("rev").over(running)})
    label = (
        F.when(F.col("prev").isNull(), "Baseline")
        .when(F.col("rev") > F.col("prev") * F.lit(1.20).cast("decimal(3,2)"), "Strong Growth")
        .when(F.col("rev") > F.col("prev"), "Growth")
        .when(F.col("rev") == F.col("prev"), "Flat")
        .otherwise("Decline")
    )
    return m.select(
        "period",
        "total_orders",
        "total_customers",
        money("rev").alias("total_revenue"),
        ratio("rev", "total_orders", 2).alias("avg_order_value"),
        money("prev").alias("prev_month_revenue"),
        pct(F.col("rev") - F.col("prev"), F.col("prev"), 2).alias("mom_growth_pct"),
        label.alias("growth_label"),
        money("cum").alias("cumulative_revenue"),
    )


def rolling_revenue(orders: DataFrame) -> DataFrame:
    m = monthly_totals(orders)
    w3 = Window.orderBy("period").rowsBetween(-2, 0)
    running = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(
        "period",
        money("rev").alias("total_revenue"),
        ratio(F.sum("rev").over(w3), F.count("rev").over(w3), 2).alias("revenue_3m_rolling_avg"),
        F.round(F.sum("rev").over(running), 2).cast("double").alias("cumulative_revenue"),
    )


def monthly_revenue_series(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.col("invoice_yearmonth").alias("period")).agg(
        F.sum("order_revenue").cast(MONEY).cast("double").alias("revenue")
    )


def day_of_week(orders: DataFrame) -> DataFrame:
    """Weekday report: day 0 = Sunday. Lines per weekday come from line_item_count."""
    g = orders.groupBy(
        (F.dayofweek("invoice_date_only") - 1).cast("int").alias("day_number"),
        F.col("day_of_week").alias("day_name"),
    ).agg(
        F.count_distinct("invoice").alias("orders"),
        F.sum("order_revenue").alias("rev"),
        F.sum("line_item_count").alias("lines"),
    )
    everything = Window.partitionBy()
    return g.select(
        "day_number",
        "day_name",
        "orders",
        money("rev").alias("total_revenue"),
        ratio("rev", "lines", 2).alias("avg_revenue_per_line"),
        pct("rev", F.sum("rev").over(everything), 1).alias("revenue_share_pct"),
    )


def weekday_dimension(spark: SparkSession) -> DataFrame:
    """The seven ISO weekdays: day_index 1 (Monday) .. 7 (Sunday)."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return spark.range(1, 8).select(
        F.col("id").cast("int").alias("day_index"), F.element_at(names, F.col("id").cast("int")).alias("day_name")
    )


def day_of_week_dense(orders: DataFrame) -> DataFrame:
    """Revenue for all seven weekdays, NULL where a weekday has no sales."""
    rev = orders.groupBy(F.col("day_of_week").alias("day_name")).agg(F.sum("order_revenue").alias("rev"))
    dim = weekday_dimension(orders.sparkSession)
    return dim.join(F.broadcast(rev), "day_name", "left").select(
        "day_index", "day_name", money("rev").alias("revenue")
    )


_MONTHLY_CTES = """
, mt AS (SELECT invoice_yearmonth AS period, count(DISTINCT invoice) AS total_orders,
                count(DISTINCT customer_id) AS total_customers, sum(revenue) AS rev
         FROM tx GROUP BY invoice_yearmonth),
mw AS (SELECT *, lag(rev) OVER (ORDER BY period) AS prev,
              sum(rev) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
       FROM mt),
monthly AS (
  SELECT period, CAST(total_orders AS BIGINT) AS total_orders, CAST(total_customers AS BIGINT) AS total_customers,
         CAST(rev AS DOUBLE) AS total_revenue,
         {aov} AS avg_order_value,
         CAST(prev AS DOUBLE) AS prev_month_revenue,
         {mom} AS mom_growth_pct,
         CASE WHEN prev IS NULL THEN 'Baseline' WHEN rev > prev * 1.20 THEN 'Strong Growth'
              WHEN rev > prev THEN 'Growth' WHEN rev = prev THEN 'Flat' ELSE 'Decline' END AS growth_label,
         CAST(cum AS DOUBLE) AS cumulative_revenue
  FROM mw
)""".replace("{aov}", half_up("rev", "total_orders", 2)).replace("{mom}", half_up("rev - prev", "prev", 2, 100))


def monthly_sql(select: str) -> str:
    """Reference SQL with the monthly report available as CTE ``monthly``."""
    return with_clean_tables(_MONTHLY_CTES + "\n" + select)


MONTHLY_REVENUE_SQL = monthly_sql("SELECT * FROM monthly")

ROLLING_REVENUE_SQL = with_clean_tables(
    f"""
, mt AS (SELECT invoice_yearmonth AS period, sum(revenue) AS rev FROM tx GROUP BY 1)
SELECT period, CAST(rev AS DOUBLE) AS total_revenue,
       {half_up('sum(rev) OVER (ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', 'count(rev) OVER (ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', 2)} AS revenue_3m_rolling_avg,
       CAST(sum(rev) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM mt"""
)

MONTHLY_REVENUE_SERIES_SQL = with_clean_tables(
    "SELECT invoice_yearmonth AS period, CAST(sum(revenue) AS DOUBLE) AS revenue FROM tx GROUP BY 1"
)

DAY_OF_WEEK_SQL = with_clean_tables(
    f"""
, d AS (SELECT CAST(dayofweek(invoice_date) AS INTEGER) AS day_number, day_of_week AS day_name,
               count(DISTINCT invoice) AS orders, sum(revenue) AS rev, count(*) AS lines
        FROM tx GROUP BY 1, 2)
SELECT day_number, day_name, CAST(orders AS BIGINT) AS orders, CAST(rev AS DOUBLE) AS total_revenue,
       {half_up('rev', 'lines', 2)} AS avg_revenue_per_line,
       {half_up('rev', 'sum(rev) OVER ()', 1, 100)} AS revenue_share_pct
FROM d"""
)

DAY_OF_WEEK_DENSE_SQL = with_clean_tables(
    """
, dim AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                                (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_index, day_name)),
r AS (SELECT day_of_week AS day_name, sum(revenue) AS rev FROM tx GROUP BY 1)
SELECT CAST(dim.day_index AS INTEGER) AS day_index, dim.day_name, CAST(r.rev AS DOUBLE) AS revenue
FROM dim LEFT JOIN r USING (day_name)"""
)
