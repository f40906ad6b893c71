"""Approximate distinct counts and percentiles for very large line tables.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): it
keeps an exact list of hashed values while a group is small and switches to
HLL registers only when it grows, so small groups (the long tail of products)
are counted without register collisions and big groups stay within a fraction
of a percent. Percentiles use Greenwald-Khanna (``percentile_approx``). Both
aggregate partially on every task and merge small sketches, so they avoid the
Expand and the per-value shuffles that exact distinct counts need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY

# log2 of the HLL register count: 2**14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Rank accuracy of the percentile sketch: error about 1 / accuracy of N.
PERCENTILE_ACCURACY = 10000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_customers_monthly(tx: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return tx.groupBy(F.col("invoice_yearmonth").alias("period")).agg(
        approx_distinct("customer_id", lg_k).alias("approx_customers"),
        approx_distinct("invoice", lg_k).alias("approx_orders"),
        F.sum("revenue").cast(MONEY).cast("double").alias("total_revenue"),
    )


def approx_ltv_percentiles(customers: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    v = F.col("lifetime_revenue").cast("double")
    qs = F.percentile_approx(v, [0.25, 0.5, 0.75, 0.9, 0.95], accuracy)
    r = customers.agg(F.count(F.lit(1)).alias("customers"), qs.alias("_q"))
    return r.select("customers", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90", "p95"])])


def approx_product_reach(tx: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return tx.groupBy("stock_code").agg(
        approx_distinct("customer_id", lg_k).alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("revenue").cast(MONEY).cast("double").alias("total_revenue"),
    )
