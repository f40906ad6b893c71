"""How customers move between RFM segments, month by month.

Every calendar month has a snapshot: the segments as they were when it ended,
from orders up to then only. A customer's state changes in months with orders, so
running sums over those months give all snapshots without reading any order twice.
Quintiles of a snapshot are positions in one sort of all snapshots, so no task
holds all customers of a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, money
from tillroll.functions.sqltext import with_clean_tables
from tillroll.operators.ranking import tile_of, with_position
from tillroll.operators.rfm import segment_label
from tillroll.operators.scalars import attach_row

CUSTOMER = ["customer_id", "country"]
FIRST_PURCHASE = "(first purchase)"


def _month_start(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def customer_states(orders: DataFrame) -> DataFrame:
    """One row per customer and month from the first order to the last month of all: orders, revenue and recency so far.

    `month` counts months (12 x year + month - 1).
    """
    month = (F.col("invoice_year") * 12 + F.col("invoice_month") - 1).alias("month")
    # An invoice that runs into another month counts once, in its first.
    invoices = orders.groupBy(*CUSTOMER, "invoice", month).agg(
        F.sum("order_revenue").alias("revenue"), F.max("last_line_at").alias("last_at")
    )
    earlier = F.lag("month").over(Window.partitionBy(*CUSTOMER, "invoice").orderBy("month"))
    changes = invoices.withColumn("is_new", earlier.isNull()).groupBy(*CUSTOMER, "month").agg(
        F.count_if("is_new").alias("orders"), F.sum("revenue").alias("revenue"), F.max("last_at").alias("last_at")
    )
    by_month = Window.partitionBy(*CUSTOMER).orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    last = orders.agg(F.max(month).alias("last_month"))
    states = attach_row(changes.select(
        *CUSTOMER,
        "month",
        F.lead("month").over(by_month).alias("next"),
        F.sum("orders").over(so_far).alias("total_orders"),
        F.sum("revenue").over(so_far).cast(MONEY).alias("lifetime_revenue"),
        F.max("last_at").over(so_far).alias("last_at"),
    ), last)
    until = F.coalesce(F.col("next") - 1, F.col("last_month"))
    states = states.withColumn("month", F.explode(F.sequence("month", until))).drop("next", "last_month")
    end = _month_start(F.col("month") + 1).cast("timestamp_ntz")
    return states.withColumn("recency_days", F.timestamp_diff("DAY", F.col("last_at"), end)).drop("last_at")


def _score(states: DataFrame, sizes: DataFrame, value: Column, out: str) -> DataFrame:
    """Quintile of each row within its month."""
    ranked = with_position(states, [F.col("month"), value, *[F.col(c) for c in CUSTOMER]])
    ranked = ranked.join(F.broadcast(sizes), "month")  # one row per calendar month
    return ranked.withColumn(out, tile_of(F.col("_pos") - F.col("_before"), F.col("_rows"), 5)).drop("_pos", "_total", "_before", "_rows")


def segment_migration(orders: DataFrame) -> DataFrame:
    """Customers and their revenue so far by month, previous segment and segment."""
    states = customer_states(orders)
    sizes = states.groupBy("month").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    scored = _score(states, sizes, F.col("recency_days").desc(), "r_score")
    scored = _score(scored, sizes, F.col("total_orders").asc(), "f_score")
    scored = _score(scored, sizes, F.col("lifetime_revenue").asc(), "m_score")
    segments = scored.select(*CUSTOMER, "month", "lifetime_revenue", segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("to_segment"))
    before = F.lag("to_segment").over(Window.partitionBy(*CUSTOMER).orderBy("month"))
    moves = segments.withColumn("from_segment", F.coalesce(before, F.lit(FIRST_PURCHASE)))
    return moves.groupBy(F.date_format(_month_start(F.col("month")), "yyyy-MM").alias("period"), "from_segment", "to_segment").agg(
        F.count("*").alias("customers"), money(F.sum("lifetime_revenue")).alias("revenue")
    )


# --- reference SQL ---------------------------------------------------------------

SEGMENT_MIGRATION_SQL = with_clean_tables(f"""
, months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(invoice_date)), max(invoice_date), INTERVAL 1 MONTH)) AS TIMESTAMP) AS m
  FROM tx
),
snap AS (
  SELECT m, customer_id, country, count(DISTINCT invoice) AS n, sum(revenue) AS ltv,
         date_sub('day', max(invoice_date), m + INTERVAL 1 MONTH) AS recency
  FROM months JOIN tx ON invoice_date < m + INTERVAL 1 MONTH
  GROUP BY m, customer_id, country
),
scored AS (
  SELECT *, ntile(5) OVER (PARTITION BY m ORDER BY recency DESC, customer_id, country) AS r,
         ntile(5) OVER (PARTITION BY m ORDER BY n, customer_id, country) AS f
  FROM snap
),
named AS (
  SELECT *, CASE WHEN r >= 4 AND f >= 4 THEN 'Champions'
                 WHEN r >= 3 AND f >= 3 THEN 'Loyal Customers'
                 WHEN r >= 4 AND f >= 2 THEN 'Potential Loyalists'
                 WHEN r = 5 THEN 'New Customers'
                 WHEN r >= 3 AND f = 1 THEN 'Promising'
                 WHEN r >= 2 AND f BETWEEN 2 AND 3 THEN 'Needs Attention'
                 WHEN r = 2 AND f = 1 THEN 'About to Sleep'
                 WHEN f >= 4 THEN 'At Risk'
                 WHEN f >= 2 THEN 'Hibernating'
                 ELSE 'Lost' END AS segment
  FROM scored
)
SELECT strftime(a.m, '%Y-%m') AS period, coalesce(b.segment, '{FIRST_PURCHASE}') AS from_segment, a.segment AS to_segment,
       count(*) AS customers, CAST(sum(a.ltv) AS DOUBLE) AS revenue
FROM named a LEFT JOIN named b ON b.m = a.m - INTERVAL 1 MONTH AND b.customer_id = a.customer_id AND b.country = a.country
GROUP BY ALL""")
