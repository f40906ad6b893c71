"""Distributed ranking against Spark's own single-task window, above the size that is sampled whole."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import exact_ntile
from tillroll.operators.rfm import rfm_scores


def test_tiles_equal_the_builtin_window_on_many_rows_with_ties(spark, tmp_path):
    rows = spark.range(0, 200_000, numPartitions=12).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit("x").alias("country"),
        F.pmod(F.xxhash64("id"), F.lit(700)).alias("recency_days"),
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(40))).alias("total_orders"),
        (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(10_000)) / 100).alias("lifetime_revenue"),
        F.repeat(F.lit("extra"), 5).alias("note"),
    )
    rows.write.parquet(str(tmp_path / "customers"))
    customers = spark.read.parquet(str(tmp_path / "customers"))
    ties = [F.col("customer_id"), F.col("country")]
    want = customers
    for name, column in (("r", "recency_days"), ("f", "total_orders"), ("m", "lifetime_revenue")):
        want = want.withColumn(name, F.ntile(5).over(Window.orderBy(F.col(column), *ties)))
    both = want.join(rfm_scores(customers), ["customer_id", "country"])
    assert both.count() == 200_000
    assert both.where("r != r_score OR f != f_score OR m != m_score").count() == 0
    tiled = exact_ntile(customers, 7, [F.col("total_orders"), *ties], "tile").where("note IS NOT NULL")
    want = customers.withColumn("want", F.ntile(7).over(Window.orderBy("total_orders", *ties))).select("customer_id", "want")
    assert tiled.join(want, "customer_id").where("tile != want").count() == 0


def test_tiles_of_an_empty_table(spark):
    assert exact_ntile(spark.range(0), 5, [F.col("id")], "tile").count() == 0
