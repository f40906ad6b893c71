"""Monthly acquisition cohorts and their retention.

A customer's cohort is the first calendar month with a clean line; month
number is the calendar-month distance to it. The plan first reduces orders to
distinct (customer, month) pairs, which bounds every later step by customers x
months, whatever the number of lines a single account carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_index, month_label
from tillroll.functions.numeric import RATE, ratio, ratio_dec


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, month index) of activity."""
    return orders.select("customer_id", month_index("invoice_year", "invoice_month").alias("m")).distinct()


def cohort_assign(active: DataFrame) -> DataFrame:
    """customer_id -> cohort month index."""
    return active.groupBy("customer_id").agg(F.min("m").alias("cohort"))


def cohort_activity(active: DataFrame) -> DataFrame:
    """(customer_id, cohort, month_number) for every active month."""
    c = cohort_assign(active)
    return active.join(c, "customer_id").select("customer_id", "cohort", (F.col("m") - F.col("cohort")).alias("n"))


def cohort_retention_full(orders: DataFrame) -> DataFrame:
    """Active customers and retention rate per (cohort_month, month_number).

    retention_rate is DECIMAL(7,2) here; ``retention_output`` makes it DOUBLE.
    """
    act = cohort_activity(customer_months(orders))
    cells = act.groupBy("cohort", "n").agg(F.count(F.lit(1)).alias("active_customers"))
    w = Window.partitionBy("cohort")
    cells = cells.withColumn("cohort_size", F.max(F.when(F.col("n") == 0, F.col("active_customers"))).over(w))
    return cells.select(
        month_label("cohort").alias("cohort_month"),
        F.col("n").cast("int").alias("month_number"),
        F.col("active_customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        ratio_dec("active_customers", "cohort_size", 2, factor=100).cast(RATE).alias("retention_rate"),
    )


def cohort_revenue_retention(orders: DataFrame) -> DataFrame:
    """Revenue kept per (cohort_month, month_number), beside head-count retention.

    Per cohort and month number: active customers, their revenue, that revenue
    as a share of the cohort's month-0 revenue, the running revenue since
    acquisition and that running revenue per acquired customer. Orders are
    first reduced to one row per (customer, month), so a heavy account costs
    one row per active month.
    """
    m = month_index("invoice_year", "invoice_month")
    cm = orders.groupBy("customer_id", m.alias("m")).agg(F.sum("order_revenue").alias("rev"))
    c = cm.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    act = cm.join(c, "customer_id").select("cohort", (F.col("m") - F.col("cohort")).alias("n"), "rev")
    cells = act.groupBy("cohort", "n").agg(F.count(F.lit(1)).alias("active"), F.sum("rev").alias("revenue"))
    w = Window.partitionBy("cohort")
    run = Window.partitionBy("cohort").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumns({
        "size": F.max(F.when(F.col("n") == 0, F.col("active"))).over(w),
        "rev0": F.max(F.when(F.col("n") == 0, F.col("revenue"))).over(w),
        "cum": F.sum("revenue").over(run),
    })
    return cells.select(
        month_label("cohort").alias("cohort_month"),
        F.col("n").cast("int").alias("month_number"),
        F.col("active").cast("bigint").alias("active_customers"),
        F.col("size").cast("bigint").alias("cohort_size"),
        F.col("revenue").cast("double").alias("revenue"),
        ratio("revenue", "rev0", 2, factor=100).alias("revenue_retention_pct"),
        F.col("cum").cast("double").alias("cumulative_revenue"),
        ratio("cum", "size", 2).alias("cumulative_revenue_per_customer"),
    )


def retention_output(cells: DataFrame) -> DataFrame:
    return cells.withColumn("retention_rate", F.col("retention_rate").cast("double"))


def cohort_retention(cells: DataFrame, max_month: int = 12) -> DataFrame:
    return cells.filter(F.col("month_number").between(0, max_month))


def cohort_avg_curve(cells: DataFrame) -> DataFrame:
    """Unweighted mean, min and max of the rounded rates per month number."""
    return cells.groupBy("month_number").agg(
        F.count(F.lit(1)).alias("cohorts_counted"),
        ratio(F.sum("retention_rate"), F.count(F.lit(1)), 2, num_scale=2).alias("avg_retention_pct"),
        F.min("retention_rate").cast("double").alias("min_retention_pct"),
        F.max("retention_rate").cast("double").alias("max_retention_pct"),
    )


def cohort_avg_curve_full(cells: DataFrame) -> DataFrame:
    return cells.groupBy("month_number").agg(
        F.count(F.lit(1)).alias("cohorts_with_data"),
        ratio(F.sum("active_customers"), F.count(F.lit(1)), 1).alias("avg_active_customers"),
        ratio(F.sum("retention_rate"), F.count(F.lit(1)), 2, num_scale=2).alias("avg_retention_pct"),
        F.min("retention_rate").cast("double").alias("min_retention_pct"),
        F.max("retention_rate").cast("double").alias("max_retention_pct"),
    )


def cohort_quality_ranking(cells: DataFrame) -> DataFrame:
    """Rates at months 1, 3, 6, 12 per cohort and ranks by months 3 and 6.

    The relation has one row per cohort (a few dozen), so the unpartitioned
    rank window is cheap.
    """
    def at(k):
        return F.max(F.when(F.col("month_number") == k, F.col("retention_rate"))).cast("double")

    per = cells.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("cohort_size"),
        at(1).alias("retention_month_1_pct"),
        at(3).alias("retention_month_3_pct"),
        at(6).alias("retention_month_6_pct"),
        at(12).alias("retention_month_12_pct"),
    )
    w3 = Window.orderBy(F.coalesce(F.col("retention_month_3_pct"), F.lit(0.0)).desc())
    w6 = Window.orderBy(F.coalesce(F.col("retention_month_6_pct"), F.lit(0.0)).desc())
    return per.withColumns(
        {"rank_by_month_3": F.rank().over(w3).cast("int"), "rank_by_month_6": F.rank().over(w6).cast("int")}
    )


def cohort_heatmap_matrix(cells: DataFrame, min_cells: int = 3, max_month: int = 12) -> DataFrame:
    """Cohort x month 0..max_month matrix of rates; sparse rows dropped."""
    months = list(range(max_month + 1))
    capped = cells.filter(F.col("month_number").between(0, max_month))
    wide = capped.groupBy("cohort_month").pivot("month_number", months).agg(F.max("retention_rate"))
    filled = sum((F.col(str(k)).isNotNull().cast("int") for k in months), F.lit(0))
    wide = wide.filter(filled >= min_cells)
    return wide.select("cohort_month", *[F.col(str(k)).cast("double").alias(f"m{k}") for k in months])


def cohort_size_by_year(cells: DataFrame) -> DataFrame:
    """Customers acquired per acquisition year, summed over monthly cohorts."""
    m0 = cells.filter(F.col("month_number") == 0)
    return m0.groupBy(F.substring("cohort_month", 1, 4).cast("int").alias("acquisition_year")).agg(
        F.count(F.lit(1)).alias("cohorts"), F.sum("cohort_size").cast("bigint").alias("customers")
    )


# Reference SQL (DuckDB) for the cohort table, appended to the clean-table CTEs.
COHORT_CELLS_CTES = """
, act AS (SELECT DISTINCT customer_id, invoice_year * 12 + invoice_month - 1 AS m FROM tx),
coh AS (SELECT customer_id, min(m) AS cohort FROM act GROUP BY customer_id),
cells0 AS (
  SELECT c.cohort, a.m - c.cohort AS n, count(*) AS active
  FROM act a JOIN coh c USING (customer_id) GROUP BY 1, 2
),
cells1 AS (SELECT *, max(CASE WHEN n = 0 THEN active END) OVER (PARTITION BY cohort) AS size FROM cells0),
cells AS (
  SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month,
         CAST(n AS INTEGER) AS month_number, CAST(active AS BIGINT) AS active_customers,
         CAST(size AS BIGINT) AS cohort_size,
         CAST(CAST(({rate}) AS DECIMAL(7,2)) AS DOUBLE) AS retention_rate
  FROM cells1
)"""


def _cohort_sql(select: str) -> str:
    from tillroll.functions.sqltext import half_up, with_clean_tables

    select = select.replace("{avg}", half_up("sum(CAST(retention_rate AS DECIMAL(7,2)))", "count(*)", 2))
    select = select.replace("{avg_active}", half_up("sum(active_customers)", "count(*)", 1))
    return with_clean_tables(COHORT_CELLS_CTES.replace("{rate}", half_up("active", "size", 2, 100)) + "\n" + select)


COHORT_RETENTION_FULL_SQL = _cohort_sql("SELECT * FROM cells")
COHORT_RETENTION_SQL = _cohort_sql("SELECT * FROM cells WHERE month_number BETWEEN 0 AND 12")
COHORT_AVG_CURVE_SQL = _cohort_sql(
    """SELECT month_number, CAST(count(*) AS BIGINT) AS cohorts_counted,
       {avg} AS avg_retention_pct,
       min(retention_rate) AS min_retention_pct, max(retention_rate) AS max_retention_pct
FROM cells WHERE month_number BETWEEN 0 AND 12 GROUP BY month_number"""
)
COHORT_AVG_CURVE_FULL_SQL = _cohort_sql(
    """SELECT month_number, CAST(count(*) AS BIGINT) AS cohorts_with_data,
       {avg_active} AS avg_active_customers,
       {avg} AS avg_retention_pct,
       min(retention_rate) AS min_retention_pct, max(retention_rate) AS max_retention_pct
FROM cells GROUP BY month_number"""
)
COHORT_QUALITY_RANKING_SQL = _cohort_sql(
    """, q AS (
  SELECT cohort_month, max(cohort_size) AS cohort_size,
         max(retention_rate) FILTER (WHERE month_number = 1) AS retention_month_1_pct,
         max(retention_rate) FILTER (WHERE month_number = 3) AS retention_month_3_pct,
         max(retention_rate) FILTER (WHERE month_number = 6) AS retention_month_6_pct,
         max(retention_rate) FILTER (WHERE month_number = 12) AS retention_month_12_pct
  FROM cells GROUP BY cohort_month)
SELECT *, CAST(rank() OVER (ORDER BY coalesce(retention_month_3_pct, 0) DESC) AS INTEGER) AS rank_by_month_3,
       CAST(rank() OVER (ORDER BY coalesce(retention_month_6_pct, 0) DESC) AS INTEGER) AS rank_by_month_6
FROM q"""
)
COHORT_HEATMAP_MATRIX_SQL = _cohort_sql(
    ", h AS (SELECT cohort_month, "
    + ", ".join(f"max(retention_rate) FILTER (WHERE month_number = {k}) AS m{k}" for k in range(13))
    + ", count(*) FILTER (WHERE month_number BETWEEN 0 AND 12) AS cells FROM cells GROUP BY cohort_month)\n"
    + "SELECT cohort_month, " + ", ".join(f"m{k}" for k in range(13)) + " FROM h WHERE cells >= 3"
)
DASH_COHORT_SIZE_BY_YEAR_SQL = _cohort_sql(
    """SELECT CAST(substr(cohort_month, 1, 4) AS INTEGER) AS acquisition_year, CAST(count(*) AS BIGINT) AS cohorts,
       CAST(sum(cohort_size) AS BIGINT) AS customers FROM cells WHERE month_number = 0 GROUP BY 1"""
)


def _revenue_retention_sql() -> str:
    from tillroll.functions.sqltext import half_up, with_clean_tables

    return with_clean_tables(
        f"""
, cm AS (SELECT customer_id, invoice_year * 12 + invoice_month - 1 AS m, sum(order_revenue) AS rev
         FROM ord GROUP BY 1, 2),
coh AS (SELECT customer_id, min(m) AS cohort FROM cm GROUP BY 1),
c0 AS (SELECT c.cohort, a.m - c.cohort AS n, count(*) AS active, sum(a.rev) AS revenue
       FROM cm a JOIN coh c USING (customer_id) GROUP BY 1, 2),
c1 AS (SELECT *, max(CASE WHEN n = 0 THEN active END) OVER (PARTITION BY cohort) AS size,
              max(CASE WHEN n = 0 THEN revenue END) OVER (PARTITION BY cohort) AS rev0,
              sum(revenue) OVER (PARTITION BY cohort ORDER BY n ROWS UNBOUNDED PRECEDING) AS cum
       FROM c0)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, CAST(n AS INTEGER) AS month_number,
       CAST(active AS BIGINT) AS active_customers, CAST(size AS BIGINT) AS cohort_size,
       CAST(revenue AS DOUBLE) AS revenue, {half_up("revenue", "rev0", 2, 100)} AS revenue_retention_pct,
       CAST(cum AS DOUBLE) AS cumulative_revenue, {half_up("cum", "size", 2)} AS cumulative_revenue_per_customer
FROM c1"""
    )


# Reference SQL (DuckDB): revenue retention per cohort cell.
COHORT_REVENUE_RETENTION_SQL = _revenue_retention_sql()
