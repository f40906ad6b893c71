"""RFM scoring and segmentation, lifetime-value spread and Pareto deciles.

All quintiles, quartiles and deciles are exact NTILEs over customer rows,
ties broken by (customer_id, country), computed with the distributed ranking
of ``ranking.exact_ntile``.

As published, recency is scored ascending: the most recent buyers get
r_score 1. ``recency_descending=True`` gives the intended direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, money, pct, ratio
from tillroll.functions.sqltext import half_up, with_clean_tables
from tillroll.operators.ranking import exact_ntile, exact_percentiles



def _tie():
    """Tie-breaker appended to every customer ordering."""
    return [F.col("customer_id").asc(), F.col("country").asc()]


def rfm_scores(customers: DataFrame, recency_descending: bool = False) -> DataFrame:
    r_order = F.col("recency_days").desc() if recency_descending else F.col("recency_days").asc()
    df = customers.select("customer_id", "country", "recency_days", "total_orders", "lifetime_revenue")
    df = exact_ntile(df, 5, [r_order, *_tie()], "r_score")
    df = exact_ntile(df, 5, [F.col("total_orders").asc(), *_tie()], "f_score")
    df = exact_ntile(df, 5, [F.col("lifetime_revenue").asc(), *_tie()], "m_score")
    return df


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """First matching rule; the 'Cannot Lose Them' rule is shadowed by 'At Risk'."""
    return (
        F.when((r >= 4) & (f >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r >= 4) & f.between(2, 3), "Potential Loyalists")
        .when((r == 5) & (f == 1), "New Customers")
        .when(r.between(3, 4) & (f <= 1), "Promising")
        .when(r.between(2, 3) & f.between(2, 3), "Needs Attention")
        .when(r.between(2, 3) & (f <= 1), "About to Sleep")
        .when((r <= 2) & (f >= 4), "At Risk")
        .when((r == 1) & (f >= 4) & (m >= 4), "Cannot Lose Them")
        .when((r <= 2) & f.between(2, 3), "Hibernating")
        .otherwise("Lost")
    )


def rfm_segments(customers: DataFrame, recency_descending: bool = False) -> DataFrame:
    """Scores, total and segment; lifetime_revenue kept as DECIMAL in ``ltv``."""
    s = rfm_scores(customers, recency_descending)
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return s.select(
        "customer_id",
        "country",
        F.col("lifetime_revenue").alias("ltv"),
        "total_orders",
        F.col("recency_days").alias("days_since_last_purchase"),
        "r_score",
        "f_score",
        "m_score",
        (r + f + m).cast("int").alias("rfm_total_score"),
        segment_label(r, f, m).alias("segment"),
    )


def segments_output(seg: DataFrame) -> DataFrame:
    return seg.select(
        "customer_id", "country", F.round("ltv", 2).cast("double").alias("lifetime_revenue"), "total_orders",
        "days_since_last_purchase", "r_score", "f_score", "m_score", "rfm_total_score", "segment",
    )


def scores_output(s: DataFrame) -> DataFrame:
    return s.select(
        "customer_id", "country", "recency_days", "total_orders", money("lifetime_revenue").alias("lifetime_revenue"),
        "r_score", "f_score", "m_score",
    )


def rfm_segment_summary(seg: DataFrame) -> DataFrame:
    g = seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("ltv").alias("rev"),
        F.sum("total_orders").alias("orders"),
        F.sum("days_since_last_purchase").alias("days"),
    )
    everything = Window.partitionBy()
    return g.select(
        "segment",
        "customers",
        money("rev").alias("total_revenue"),
        ratio("rev", "customers", 2).alias("avg_ltv"),
        ratio("orders", "customers", 1).alias("avg_orders"),
        ratio("days", "customers", 0).alias("avg_recency_days"),
        pct("customers", F.sum("customers").over(everything), 1).alias("customer_share_pct"),
        pct("rev", F.sum("rev").over(everything), 1).alias("revenue_share_pct"),
    )


def absolute_recency_flag(seg: DataFrame, threshold_days: int = 90) -> DataFrame:
    return seg.select(
        "customer_id", "country", "days_since_last_purchase", "segment",
        (F.col("days_since_last_purchase") >= threshold_days).alias("inactive"),
    )


def revenue_deciles(customers: DataFrame) -> DataFrame:
    t = exact_ntile(
        customers.select("customer_id", "country", "lifetime_revenue"),
        10,
        [F.col("lifetime_revenue").desc(), *_tie()],
        "revenue_decile",
    )
    g = t.groupBy("revenue_decile").agg(F.count(F.lit(1)).alias("customers"), F.sum("lifetime_revenue").alias("rev"))
    everything = Window.partitionBy()
    upto = Window.orderBy("revenue_decile").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        "revenue_decile",
        "customers",
        money("rev").alias("revenue"),
        pct("rev", F.sum("rev").over(everything), 1).alias("revenue_pct"),
        pct(F.sum("rev").over(upto), F.sum("rev").over(everything), 1).alias("cumulative_revenue_pct"),
    )


def ltv_quartile_profile(customers: DataFrame) -> DataFrame:
    t = exact_ntile(
        customers.select("customer_id", "country", "lifetime_revenue"),
        4,
        [F.col("lifetime_revenue").asc(), *_tie()],
        "tile",
    )
    ltv = F.col("lifetime_revenue")

    def tile_mean(k):
        return ratio(F.sum(F.when(F.col("tile") == k, ltv)), F.count_if(F.col("tile") == k), 2)

    return t.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.round(F.min(ltv), 2).cast("double").alias("min_ltv"),
        ratio(F.sum(ltv), F.count(F.lit(1)), 2).alias("avg_ltv"),
        F.round(F.max(ltv), 2).cast("double").alias("max_ltv"),
        tile_mean(1).alias("approx_p25"),
        tile_mean(2).alias("approx_p50"),
        tile_mean(3).alias("approx_p75"),
        tile_mean(4).alias("approx_p90_plus"),
    )


LTV_FRACTIONS = (0.25, 0.5, 0.75, 0.9, 0.95)


def ltv_percentiles(customers: DataFrame) -> DataFrame:
    from tillroll.operators.scalars import combine_rows

    p = exact_percentiles(customers, "lifetime_revenue", list(LTV_FRACTIONS), ["p25", "p50", "p75", "p90", "p95"])
    s = customers.agg(
        F.count(F.lit(1)).alias("customers"),
        (F.sum("lifetime_revenue").cast(MONEY).cast("double") / F.count(F.lit(1))).alias("mean_ltv"),
    )
    return combine_rows(s, p).select("customers", "p25", "p50", "p75", "p90", "p95", "mean_ltv")


# --- reference SQL ---------------------------------------------------------------

def _scores_ctes(r_dir: str) -> str:
    return f"""
, sc AS (
  SELECT customer_id, country, recency_days, total_orders, lifetime_revenue,
         CAST(ntile(5) OVER (ORDER BY recency_days {r_dir}, customer_id, country) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY total_orders, customer_id, country) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY lifetime_revenue, customer_id, country) AS INTEGER) AS m_score
  FROM cust
),
seg AS (
  SELECT customer_id, country, lifetime_revenue AS ltv, total_orders, recency_days AS days_since_last_purchase,
         r_score, f_score, m_score, r_score + f_score + m_score AS rfm_total_score,
         CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
              WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
              WHEN r_score >= 4 AND f_score BETWEEN 2 AND 3 THEN 'Potential Loyalists'
              WHEN r_score = 5 AND f_score = 1 THEN 'New Customers'
              WHEN r_score BETWEEN 3 AND 4 AND f_score <= 1 THEN 'Promising'
              WHEN r_score BETWEEN 2 AND 3 AND f_score BETWEEN 2 AND 3 THEN 'Needs Attention'
              WHEN r_score BETWEEN 2 AND 3 AND f_score <= 1 THEN 'About to Sleep'
              WHEN r_score <= 2 AND f_score >= 4 THEN 'At Risk'
              WHEN r_score = 1 AND f_score >= 4 AND m_score >= 4 THEN 'Cannot Lose Them'
              WHEN r_score <= 2 AND f_score BETWEEN 2 AND 3 THEN 'Hibernating'
              ELSE 'Lost' END AS segment
  FROM sc
)"""


def segments_sql(select: str, intended: bool = False) -> str:
    """Reference SQL with CTEs ``sc`` (scores) and ``seg`` (segments)."""
    return with_clean_tables(_scores_ctes("DESC" if intended else "ASC") + "\n" + select)


_SEG_SELECT = """SELECT customer_id, country, CAST(ltv AS DOUBLE) AS lifetime_revenue, total_orders,
       days_since_last_purchase, r_score, f_score, m_score, CAST(rfm_total_score AS INTEGER) AS rfm_total_score, segment
FROM seg"""

RFM_SCORES_SQL = segments_sql(
    "SELECT customer_id, country, recency_days, total_orders, CAST(lifetime_revenue AS DOUBLE) AS lifetime_revenue, "
    "r_score, f_score, m_score FROM sc"
)
RFM_SEGMENTS_SQL = segments_sql(_SEG_SELECT)
RFM_SEGMENTS_INTENDED_SQL = segments_sql(_SEG_SELECT, intended=True)
ABSOLUTE_RECENCY_FLAG_SQL = segments_sql(
    "SELECT customer_id, country, days_since_last_purchase, segment, days_since_last_purchase >= 90 AS inactive FROM seg",
    intended=True,
)
RFM_SEGMENT_SUMMARY_SQL = segments_sql(
    f"""
, g AS (SELECT segment, count(*) AS customers, sum(ltv) AS rev, sum(total_orders) AS orders,
               sum(days_since_last_purchase) AS days FROM seg GROUP BY 1)
SELECT segment, CAST(customers AS BIGINT) AS customers, CAST(rev AS DOUBLE) AS total_revenue,
       {half_up('rev', 'customers', 2)} AS avg_ltv, {half_up('orders', 'customers', 1)} AS avg_orders,
       {half_up('days', 'customers', 0)} AS avg_recency_days,
       {half_up('customers', 'sum(customers) OVER ()', 1, 100)} AS customer_share_pct,
       {half_up('rev', 'sum(rev) OVER ()', 1, 100)} AS revenue_share_pct
FROM g"""
)

REVENUE_DECILES_SQL = with_clean_tables(
    f"""
, t AS (SELECT lifetime_revenue, ntile(10) OVER (ORDER BY lifetime_revenue DESC, customer_id, country) AS d FROM cust),
g AS (SELECT CAST(d AS INTEGER) AS revenue_decile, count(*) AS customers, sum(lifetime_revenue) AS rev FROM t GROUP BY 1)
SELECT revenue_decile, CAST(customers AS BIGINT) AS customers, CAST(rev AS DOUBLE) AS revenue,
       {half_up('rev', 'sum(rev) OVER ()', 1, 100)} AS revenue_pct,
       {half_up('sum(rev) OVER (ORDER BY revenue_decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'sum(rev) OVER ()', 1, 100)} AS cumulative_revenue_pct
FROM g"""
)

LTV_QUARTILE_PROFILE_SQL = with_clean_tables(
    f"""
, t AS (SELECT lifetime_revenue AS v, ntile(4) OVER (ORDER BY lifetime_revenue, customer_id, country) AS k FROM cust)
SELECT CAST(count(*) AS BIGINT) AS total_customers, CAST(min(v) AS DOUBLE) AS min_ltv,
       {half_up('sum(v)', 'count(*)', 2)} AS avg_ltv, CAST(max(v) AS DOUBLE) AS max_ltv,
       {half_up('sum(v) FILTER (WHERE k = 1)', 'count(*) FILTER (WHERE k = 1)', 2)} AS approx_p25,
       {half_up('sum(v) FILTER (WHERE k = 2)', 'count(*) FILTER (WHERE k = 2)', 2)} AS approx_p50,
       {half_up('sum(v) FILTER (WHERE k = 3)', 'count(*) FILTER (WHERE k = 3)', 2)} AS approx_p75,
       {half_up('sum(v) FILTER (WHERE k = 4)', 'count(*) FILTER (WHERE k = 4)', 2)} AS approx_p90_plus
FROM t"""
)

LTV_PERCENTILES_SQL = with_clean_tables(
    """
SELECT CAST(count(*) AS BIGINT) AS customers,
       quantile_cont(CAST(lifetime_revenue AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(lifetime_revenue AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(lifetime_revenue AS DOUBLE), 0.75) AS p75,
       quantile_cont(CAST(lifetime_revenue AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST(lifetime_revenue AS DOUBLE), 0.95) AS p95,
       CAST(sum(lifetime_revenue) AS DOUBLE) / count(*) AS mean_ltv
FROM cust"""
)
