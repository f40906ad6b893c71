"""Survival of customers per acquisition cohort: Kaplan-Meier curves and the log-rank test.

A customer's lifetime ends at the month number of its last active month; it
counts as lapsed then unless that month is the last month of the data (then
it is censored). Everything after the per-customer step runs on the
cohort x month grid, which is bounded by the calendar, not by the data.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.functions.calendar import month_index, month_label
from tillroll.functions.special import chi_square_tail
from tillroll.operators.cohort import customer_months
from tillroll.operators.scalars import attach_row


def customer_lifetimes(orders: DataFrame) -> DataFrame:
    """(customer_id, cohort, d, lapsed) with d the month number of the last activity."""
    act = customer_months(orders)
    last_month = orders.agg(F.max(month_index("invoice_year", "invoice_month")).alias("_last"))
    per = act.groupBy("customer_id").agg(F.min("m").alias("cohort"), F.max("m").alias("_lm"))
    per = attach_row(per, last_month)
    return per.select(
        "customer_id", "cohort", (F.col("_lm") - F.col("cohort")).alias("d"), (F.col("_lm") < F.col("_last")).alias("lapsed")
    )


def _lifetime_counts(orders: DataFrame) -> DataFrame:
    """Customers (n) and lapsed ones (l) by cohort and month number of the last activity."""
    return customer_lifetimes(orders).groupBy("cohort", "d").agg(F.count(F.lit(1)).alias("n"), F.count_if("lapsed").alias("l"))


def cohort_survival_curve(orders: DataFrame) -> DataFrame:
    counts = _lifetime_counts(orders)
    grid = counts.groupBy("cohort").agg(F.max("d").alias("_max")).select(
        "cohort", F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("t")
    )
    cells = grid.join(counts.withColumnRenamed("d", "t"), ["cohort", "t"], "left").fillna(0, ["n", "l"])
    later = Window.partitionBy("cohort").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("at_risk", F.sum("n").over(later))
    upto = Window.partitionBy("cohort").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    factor = F.lit(1.0) - F.col("l") / F.col("at_risk")
    term = F.when(F.col("at_risk") > F.col("l"), F.col("l") / (F.col("at_risk") * (F.col("at_risk") - F.col("l"))))
    cells = cells.withColumns({"_f": F.collect_list(factor).over(upto), "_g": F.collect_list(term).over(upto)})
    survival = F.aggregate("_f", F.lit(1.0), lambda acc, x: acc * x)
    greenwood = F.aggregate("_g", F.lit(0.0), lambda acc, x: acc + x)
    cells = cells.withColumns({"survival": survival, "_gw": greenwood})
    return cells.select(
        month_label("cohort").alias("cohort_month"),
        F.col("t").cast("int").alias("month_number"),
        F.col("at_risk").cast("bigint"),
        F.col("l").cast("bigint").alias("lapsed"),
        "survival",
        F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("_gw")).alias("std_error"),
    )


@F.pandas_udf(DoubleType())
def _tail(x: pd.Series) -> pd.Series:
    return pd.Series(chi_square_tail(x))


def cohort_logrank_test(orders: DataFrame) -> DataFrame:
    """Log-rank test of equal survival for each pair of cohorts.

    Works on customers at risk and lapsed per cohort and month number, a table
    bounded by the calendar, as are its pairs.
    """
    counts = _lifetime_counts(orders)
    cohorts = counts.groupBy("cohort").agg(F.max("d").alias("last"))
    months = attach_row(cohorts, cohorts.agg(F.max("last").alias("longest")))
    grid = months.select("cohort", F.explode(F.sequence(F.lit(0), "longest")).alias("t"))
    cells = grid.join(counts.withColumnRenamed("d", "t"), ["cohort", "t"], "left").fillna(0, ["n", "l"])
    later = Window.partitionBy("cohort").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.select("cohort", "t", F.sum("n").over(later).cast("double").alias("risk"), "l")
    a, b = (cells.select("t", *(F.col(c).alias(f"{c}_{k}") for c in ("cohort", "risk", "l"))) for k in "ab")
    both = a.join(b, (a["t"] == b["t"]) & (a["cohort_a"] < b["cohort_b"])).drop(b["t"])
    n, k = F.col("risk_a") + F.col("risk_b"), F.col("l_a") + F.col("l_b")
    both = both.withColumns(
        {
            "expected": F.when(n > 0, k * F.col("risk_a") / n).otherwise(0.0),
            "spread": F.when(n >= 2, k * F.col("risk_a") * F.col("risk_b") * (n - k) / (n * n * (n - 1))).otherwise(0.0),
        }
    )
    # Added up by month number, so that a run gives the same last digits as the one before.
    in_order = lambda c: F.aggregate(F.array_sort(F.collect_list(F.struct("t", c))), F.lit(0.0), lambda s, x: s + x[c])
    tests = both.groupBy("cohort_a", "cohort_b").agg(
        F.sum("l_a").alias("observed_a"), in_order("expected").alias("expected_a"), in_order("spread").alias("variance")
    )
    gap = F.col("observed_a") - F.col("expected_a")
    tests = tests.withColumn("chi_square", F.when(F.col("variance") > 0, gap * gap / F.col("variance")))
    return tests.select(
        month_label("cohort_a").alias("cohort_a"), month_label("cohort_b").alias("cohort_b"), "observed_a", "expected_a",
        "variance", "chi_square", F.when(F.col("chi_square").isNotNull(), _tail("chi_square")).alias("p_value"),
    )


def _survival_sql() -> str:
    from tillroll.functions.sqltext import with_clean_tables

    return with_clean_tables(
        """
, act AS (SELECT DISTINCT customer_id, invoice_year * 12 + invoice_month - 1 AS m FROM tx),
lastm AS (SELECT max(m) AS lm FROM act),
per AS (SELECT customer_id, min(m) AS cohort, max(m) - min(m) AS d, max(m) < (SELECT lm FROM lastm) AS lapsed
        FROM act GROUP BY customer_id),
cnt AS (SELECT cohort, d, count(*) AS n, count(*) FILTER (WHERE lapsed) AS l FROM per GROUP BY 1, 2),
grid AS (SELECT cohort, unnest(range(0, max(d) + 1)) AS t FROM cnt GROUP BY cohort),
c AS (SELECT g.cohort, g.t, coalesce(c.n, 0) AS n, coalesce(c.l, 0) AS l FROM grid g LEFT JOIN cnt c ON c.cohort = g.cohort AND c.d = g.t),
r AS (SELECT *, sum(n) OVER (PARTITION BY cohort ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM c),
s AS (SELECT *, product(1.0 - l / at_risk) OVER w AS survival,
             sum(CASE WHEN at_risk > l THEN l / (at_risk * (at_risk - l)) END) OVER w AS gw
      FROM r WINDOW w AS (PARTITION BY cohort ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, CAST(t AS INTEGER) AS month_number,
       CAST(at_risk AS BIGINT) AS at_risk, CAST(l AS BIGINT) AS lapsed, survival,
       CASE WHEN survival > 0 THEN survival * sqrt(gw) END AS std_error
FROM s"""
    )


# Reference SQL (DuckDB) of the survival table.
COHORT_SURVIVAL_CURVE_SQL = _survival_sql()
