"""Dashboard roll-ups, built from the report datasets rather than from lines.

Like the dashboard they feed, these read only the monthly, new-vs-returning,
cohort, customer and segment reports, all of which are small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, pct, ratio
from tillroll.operators.cohort import cohort_size_by_year
from tillroll.operators.ranking import exact_percentiles
from tillroll.operators.scalars import attach_row


def dash_revenue_by_year(monthly: DataFrame) -> DataFrame:
    g = monthly.groupBy(F.substring("period", 1, 4).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("total_orders").cast("bigint").alias("orders"),
        F.sum(F.col("total_revenue").cast(MONEY)).alias("rev"),
    )
    return g.select("year", "months", "orders", F.col("rev").cast("double").alias("revenue"),
                    ratio("rev", "orders", 2).alias("avg_order_value"))


def dash_growth_label_mix(monthly: DataFrame) -> DataFrame:
    g = monthly.groupBy("growth_label").agg(F.count(F.lit(1)).alias("months"))
    return g.select("growth_label", "months", pct("months", F.sum("months").over(Window.partitionBy()), 1).alias("share_pct"))


def dash_year_slice(monthly: DataFrame, years) -> DataFrame:
    return monthly.filter(F.substring("period", 1, 4).cast("int").isin(*years))


def dash_new_returning_by_year(nvr: DataFrame) -> DataFrame:
    g = nvr.groupBy(F.substring("period", 1, 4).cast("int").alias("year"), "customer_type").agg(
        F.sum("customers").cast("bigint").alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum(F.col("revenue").cast(MONEY)).alias("rev"),
    )
    return g.select("year", "customer_type", "customers", "orders", F.col("rev").cast("double").alias("revenue"),
                    pct("rev", F.sum("rev").over(Window.partitionBy("year")), 2).alias("revenue_share_pct"))


def dash_new_returning_total(nvr: DataFrame) -> DataFrame:
    g = nvr.groupBy("customer_type").agg(F.sum(F.col("revenue").cast(MONEY)).alias("rev"))
    return g.select("customer_type", F.col("rev").cast("double").alias("revenue"),
                    pct("rev", F.sum("rev").over(Window.partitionBy()), 2).alias("revenue_share_pct"))


def dash_one_time_share(customers: DataFrame) -> DataFrame:
    return customers.agg(
        F.count_if(F.col("total_orders") == 1).alias("one_time_rows"), F.count(F.lit(1)).alias("all_rows")
    ).select("one_time_rows", "all_rows", pct("one_time_rows", "all_rows", 2).alias("one_time_share_pct"))


def dash_segment_cards(seg: DataFrame) -> DataFrame:
    """Revenue of Champions and At Risk (sums of the 2-decimal values)."""
    v = F.round("ltv", 2)
    return seg.agg(
        F.coalesce(F.sum(F.when(F.col("segment") == "Champions", v)), F.lit(0)).cast("double").alias("champions_revenue"),
        F.coalesce(F.sum(F.when(F.col("segment") == "At Risk", v)), F.lit(0)).cast("double").alias("at_risk_revenue"),
    )


# Segment labels the high value card counts: the two best recency-frequency tiers.
HIGH_VALUE_SEGMENTS = ("Champions", "Loyal Customers")


def high_value_customers_card(seg: DataFrame, segments=HIGH_VALUE_SEGMENTS) -> DataFrame:
    """Customer rows in the high value segments, their revenue and shares of all rows.

    `seg` should score recent buyers highest, or the segments hold customers long gone.
    """
    v = F.round("ltv", 2)
    hv = F.col("segment").isin(list(segments))
    r = seg.agg(
        F.count_if(hv).alias("high_value_customers"),
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(F.when(hv, v)), F.lit(0)).alias("_hv_rev"),
        F.coalesce(F.sum(v), F.lit(0)).alias("_rev"),
    )
    return r.select(
        "high_value_customers",
        "customers",
        pct("high_value_customers", "customers", 2).alias("high_value_share_pct"),
        F.col("_hv_rev").cast("double").alias("high_value_revenue"),
        pct("_hv_rev", "_rev", 2).alias("revenue_share_pct"),
    )


def dash_segment_table(seg: DataFrame) -> DataFrame:
    """Per segment plus a 'Total' row, from one grouping-set aggregate."""
    v = F.round("ltv", 2)
    g = seg.rollup("segment").agg(
        F.grouping("segment").alias("_g"),
        F.count(F.lit(1)).alias("customers"),
        F.sum(v).alias("rev"),
        F.sum("total_orders").alias("orders"),
        F.sum("days_since_last_purchase").alias("days"),
    )
    return g.select(
        F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("segment")).alias("segment"),
        "customers",
        F.col("rev").cast("double").alias("revenue"),
        ratio("rev", "customers", 2).alias("avg_ltv"),
        ratio("orders", "customers", 2).alias("avg_orders"),
        ratio("days", "customers", 2).alias("avg_days"),
    )


# Each visual of the dashboard with the columns that name its rows.
VISUAL_KEYS = {
    "kpi_cards": [],
    "dash_revenue_by_year": ["year"],
    "dash_growth_label_mix": ["growth_label"],
    "dash_cohort_size_by_year": ["acquisition_year"],
    "dash_new_returning_by_year": ["year", "customer_type"],
    "dash_new_returning_total": ["customer_type"],
    "dash_one_time_share": [],
    "dash_segment_cards": [],
    "dash_segment_table": ["segment"],
}


def kpi_cards(monthly: DataFrame, kpis: DataFrame) -> DataFrame:
    """Headline cards; revenue comes from the months, where each line counts once."""
    total = monthly.agg(F.coalesce(F.sum(F.col("total_revenue").cast(MONEY)), F.lit(0)).cast("double").alias("total_revenue"))
    return attach_row(
        kpis.select("total_customers", "total_orders", "avg_order_value", "repeat_purchase_rate_pct"), total
    )


def one_time_share_of(frequency: DataFrame) -> DataFrame:
    """`dash_one_time_share` from the frequency report, whose first bucket holds customers with one order."""
    once = F.col("frequency_bucket").startswith("1 ")
    total = frequency.agg(
        F.coalesce(F.sum(F.when(once, F.col("customers"))), F.lit(0)).alias("one_time_rows"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("all_rows"),
    )
    return total.select("one_time_rows", "all_rows", pct("one_time_rows", "all_rows", 2).alias("one_time_share_pct"))


def dashboard_visuals(reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every visual of the dashboard, from the published report datasets alone."""
    segments = reports["rfm_segments"].withColumn("ltv", F.col("lifetime_revenue").cast(MONEY))
    monthly, by_type = reports["monthly_revenue"], reports["new_vs_returning"]
    return {
        "kpi_cards": kpi_cards(monthly, reports["kpi_summary"]),
        "dash_revenue_by_year": dash_revenue_by_year(monthly),
        "dash_growth_label_mix": dash_growth_label_mix(monthly),
        "dash_cohort_size_by_year": cohort_size_by_year(reports["cohort_retention"]),
        "dash_new_returning_by_year": dash_new_returning_by_year(by_type),
        "dash_new_returning_total": dash_new_returning_total(by_type),
        "dash_one_time_share": one_time_share_of(reports["customer_frequency"]),
        "dash_segment_cards": dash_segment_cards(segments),
        "dash_segment_table": dash_segment_table(segments),
    }


def long_form(visual: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per value of a report: (visual, item, measure, value), `item` joining the row's keys with '|'."""
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in keys]
    return df.select(F.lit(visual).alias("visual"), item.alias("item"), F.inline(F.array(*values)))


def ltv_histogram(customers: DataFrame, bins: int = 60, cap_fraction: float = 0.95) -> DataFrame:
    """Counts of lifetime revenue up to its exact P95 in equal-width bins.

    The cap, min and max form one row that is broadcast to the customer rows;
    the result is densified against the bin numbers 1..bins.
    """
    v = F.col("lifetime_revenue").cast("double")
    cap = exact_percentiles(customers, "lifetime_revenue", [cap_fraction], ["cap"])
    rows = attach_row(customers.select(v.alias("v")), cap).filter(F.col("v") <= F.col("cap"))
    rng = rows.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    guess = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.floor((F.col("v") - F.col("lo")) / width) + 1)
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins))
    start = F.col("lo") + (F.col("_b") - 1) * width
    end = F.col("lo") + F.col("_b") * width
    # Settle values that floating-point division put next to their bin edge.
    fixed = (
        F.when((F.col("_b") > 1) & (F.col("v") < start), F.col("_b") - 1)
        .when((F.col("_b") < bins) & (F.col("v") >= end) & (F.col("hi") > F.col("lo")), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    binned = attach_row(rows, rng).withColumn("_b", guess).withColumn("bin", fixed.cast("int"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("customers"))
    spark = customers.sparkSession
    dim = attach_row(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), rng)
    out = dim.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_start"),
        (F.col("lo") + F.col("bin") * width).alias("bin_end"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def _dash_sql():
    from tillroll.functions.sqltext import half_up
    from tillroll.operators.lifecycle import NEW_VS_RETURNING_SQL
    from tillroll.operators.rfm import segments_sql
    from tillroll.operators.timeseries import monthly_sql
    from tillroll.functions.sqltext import with_clean_tables

    out = {}
    out["dash_revenue_by_year"] = monthly_sql(
        f"""SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS months,
       CAST(sum(total_orders) AS BIGINT) AS orders, CAST(sum(rev) AS DOUBLE) AS revenue,
       {half_up('sum(rev)', 'sum(total_orders)', 2)} AS avg_order_value
FROM (SELECT m.*, t.rev FROM monthly m JOIN mt t USING (period)) GROUP BY 1"""
    )
    out["dash_growth_label_mix"] = monthly_sql(
        f"""SELECT growth_label, CAST(count(*) AS BIGINT) AS months,
       {half_up('count(*)', 'sum(count(*)) OVER ()', 1, 100)} AS share_pct FROM monthly GROUP BY growth_label"""
    )
    out["dash_year_slice"] = monthly_sql("SELECT * FROM monthly WHERE CAST(substr(period, 1, 4) AS INTEGER) IN (2011)")
    nvr = NEW_VS_RETURNING_SQL.replace("SELECT period, customer_type, CAST(customers", ", nvr AS (SELECT period, customer_type, CAST(customers", 1)
    out["dash_new_returning_by_year"] = nvr + f"""),
y AS (SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, customer_type, sum(customers) AS c, sum(orders) AS o,
             sum(rev) AS r FROM g GROUP BY 1, 2)
SELECT year, customer_type, CAST(c AS BIGINT) AS customers, CAST(o AS BIGINT) AS orders, CAST(r AS DOUBLE) AS revenue,
       {half_up('r', 'sum(r) OVER (PARTITION BY year)', 2, 100)} AS revenue_share_pct
FROM y"""
    out["dash_new_returning_total"] = nvr + f""")
SELECT customer_type, CAST(sum(rev) AS DOUBLE) AS revenue,
       {half_up('sum(rev)', 'sum(sum(rev)) OVER ()', 2, 100)} AS revenue_share_pct
FROM g GROUP BY 1"""
    out["dash_one_time_share"] = with_clean_tables(
        f"""SELECT CAST(count(*) FILTER (WHERE total_orders = 1) AS BIGINT) AS one_time_rows,
       CAST(count(*) AS BIGINT) AS all_rows,
       {half_up('count(*) FILTER (WHERE total_orders = 1)', 'count(*)', 2, 100)} AS one_time_share_pct FROM cust"""
    )
    out["dash_segment_cards"] = segments_sql(
        """SELECT CAST(coalesce(sum(ltv) FILTER (WHERE segment = 'Champions'), 0) AS DOUBLE) AS champions_revenue,
       CAST(coalesce(sum(ltv) FILTER (WHERE segment = 'At Risk'), 0) AS DOUBLE) AS at_risk_revenue FROM seg"""
    )
    hv = "segment IN ('Champions', 'Loyal Customers')"
    out["high_value_customers_card"] = segments_sql(
        f"""SELECT CAST(count(*) FILTER (WHERE {hv}) AS BIGINT) AS high_value_customers,
       CAST(count(*) AS BIGINT) AS customers,
       {half_up(f'count(*) FILTER (WHERE {hv})', 'count(*)', 2, 100)} AS high_value_share_pct,
       CAST(coalesce(sum(ltv) FILTER (WHERE {hv}), 0) AS DOUBLE) AS high_value_revenue,
       {half_up(f'coalesce(sum(ltv) FILTER (WHERE {hv}), 0)', 'sum(ltv)', 2, 100)} AS revenue_share_pct FROM seg""",
        intended=True,
    )
    out["dash_segment_table"] = segments_sql(
        f""", st AS (SELECT segment, count(*) AS c, sum(ltv) AS rev, sum(total_orders) AS o,
                   sum(days_since_last_purchase) AS d FROM seg GROUP BY segment
            UNION ALL SELECT 'Total', count(*), sum(ltv), sum(total_orders), sum(days_since_last_purchase) FROM seg)
SELECT segment, CAST(c AS BIGINT) AS customers, CAST(rev AS DOUBLE) AS revenue, {half_up('rev', 'c', 2)} AS avg_ltv,
       {half_up('o', 'c', 2)} AS avg_orders, {half_up('d', 'c', 2)} AS avg_days FROM st"""
    )
    out["ltv_histogram"] = with_clean_tables(
        """, cap AS (SELECT quantile_cont(CAST(lifetime_revenue AS DOUBLE), 0.95) AS cap FROM cust),
kept AS (SELECT CAST(lifetime_revenue AS DOUBLE) AS v FROM cust, cap WHERE CAST(lifetime_revenue AS DOUBLE) <= cap.cap),
rng AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 60 AS w FROM kept),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * w AS bin_start, lo + b * w AS bin_end, hi, lo
         FROM rng, range(1, 61) t(b))
SELECT bin, bin_start, bin_end,
       CAST((SELECT count(*) FROM kept WHERE (hi = lo AND bin = 1)
              OR (hi > lo AND v >= bin_start AND (v < bin_end OR (bin = 60 AND v = hi)))) AS BIGINT) AS customers
FROM bins"""
    )
    return out


_D = _dash_sql()
DASH_REVENUE_BY_YEAR_SQL = _D["dash_revenue_by_year"]
DASH_GROWTH_LABEL_MIX_SQL = _D["dash_growth_label_mix"]
DASH_YEAR_SLICE_SQL = _D["dash_year_slice"]
DASH_NEW_RETURNING_BY_YEAR_SQL = _D["dash_new_returning_by_year"]
DASH_NEW_RETURNING_TOTAL_SQL = _D["dash_new_returning_total"]
DASH_ONE_TIME_SHARE_SQL = _D["dash_one_time_share"]
DASH_SEGMENT_CARDS_SQL = _D["dash_segment_cards"]
DASH_SEGMENT_TABLE_SQL = _D["dash_segment_table"]
HIGH_VALUE_CUSTOMERS_CARD_SQL = _D["high_value_customers_card"]
LTV_HISTOGRAM_SQL = _D["ltv_histogram"]
