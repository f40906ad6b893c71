"""Questions about any months, answered from one small stored summary a month.

A summary holds the number of lines, a theta sketch of the customers and a KLL
sketch of the prices. Sketches of several months combine, so comparing months or
taking percentiles over a range never goes back to lines, and new lines of a month
change only its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# 2**14 hashes a month: a standard error below 1 % of the customers of both months.
CUSTOMER_HASHES_LOG2 = 14
# Rank error below 0.4 %, after merging too.
PRICE_SKETCH_SIZE = 800
PERCENTILES = (0.25, 0.5, 0.75, 0.95)


def summarise_months(tx: DataFrame) -> DataFrame:
    """One row per month with lines."""
    return tx.groupBy(F.col("invoice_yearmonth").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.theta_sketch_agg("customer_id", CUSTOMER_HASHES_LOG2).alias("customers"),
        F.kll_sketch_agg_double("price", PRICE_SKETCH_SIZE).alias("prices"),
    )


def write_summaries(tx: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Write the summaries of `months`, or of all; those of other months stay as they are."""
    tx = tx if months is None else tx.where(F.col("invoice_yearmonth").isin(months))
    summaries = summarise_months(tx).hint("rebalance", "month")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    # Month folders are texts; Spark must not take them for dates.
    schema = "lines bigint, customers binary, prices binary, month string"
    return spark.read.schema(schema).parquet(path)


def returning_between_months(summaries: DataFrame) -> DataFrame:
    """Estimated customers of each pair of months, and how many the months share.

    There are as many rows as the calendar has pairs of months.
    """
    ordered = Window.orderBy("month")
    months = summaries.select("month", "customers", F.row_number().over(ordered).alias("i"), F.count("*").over(Window.partitionBy()).alias("n"))
    later = months.where("i < n").select(
        F.col("month").alias("month_a"), F.col("customers").alias("a"), F.explode(F.sequence(F.col("i") + 1, F.col("n").cast("int"))).alias("i")
    )
    pairs = later.join(months.select("i", F.col("month").alias("month_b"), F.col("customers").alias("b")), "i")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    both = size(F.theta_intersection("a", "b"))
    return pairs.select(
        "month_a", "month_b", size("a").alias("customers_a"), size("b").alias("customers_b"), both.alias("customers_both"),
        F.try_divide(100 * both, size("a")).alias("return_rate_pct"),
    )


def price_percentiles_by_range(summaries: DataFrame) -> DataFrame:
    """Approximate price percentiles of every range of months, single months included."""
    ordered = Window.orderBy("month")
    months = summaries.select(
        "month", "lines", "prices", F.row_number().over(ordered).alias("i"), F.collect_list("month").over(Window.partitionBy()).alias("all")
    )
    months = months.withColumn("all", F.array_sort("all"))
    # Each month goes to the ranges that hold it.
    ranges = months.select("*", F.explode(F.slice("all", F.lit(1), F.col("i"))).alias("from_month"))
    ranges = ranges.select("*", F.explode(F.slice("all", F.col("i"), F.size("all"))).alias("to_month"))
    merged = ranges.groupBy("from_month", "to_month").agg(F.sum("lines").alias("lines"), F.kll_merge_agg_double("prices").alias("prices"))
    found = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(f"p{round(100 * q)}") for q in PERCENTILES]
    return merged.select("from_month", "to_month", "lines", *found)
