"""Classical additive decomposition of monthly revenue, with a forecast.

trend = centred 2x12 moving average; seasonal = mean detrended value of the
calendar month, centred to sum to zero over the twelve months; remainder =
revenue - trend - seasonal. The forecast extends a least-squares line fitted
to the trend and adds the seasonal index. Everything runs on the monthly
series (a few dozen rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_index, month_label
from tillroll.operators.scalars import attach_row


def monthly_series(orders: DataFrame) -> DataFrame:
    return orders.groupBy(month_index("invoice_year", "invoice_month").alias("m")).agg(
        F.sum("order_revenue").cast("double").alias("revenue")
    )


def revenue_seasonal_decomposition(orders: DataFrame, horizon: int = 6) -> DataFrame:
    s = monthly_series(orders)
    # Centred 2x12 moving average from the 13 months m-6 .. m+6 (ends weighted 1/2).
    full = Window.orderBy("m").rangeBetween(-6, 6)
    inner = Window.orderBy("m").rangeBetween(-5, 5)
    edge_sum = F.sum("revenue").over(full) - F.sum("revenue").over(inner)
    complete = F.count("revenue").over(full) == 13
    s = s.withColumn(
        "trend", F.when(complete, (F.sum("revenue").over(inner) + edge_sum / 2) / 12)
    ).withColumn("cal_month", (F.col("m") % 12 + 1).cast("int"))
    idx = s.filter(F.col("trend").isNotNull()).groupBy("cal_month").agg(
        F.avg(F.col("revenue") - F.col("trend")).alias("raw_idx")
    )
    idx = idx.withColumn("seasonal", F.col("raw_idx") - F.avg("raw_idx").over(Window.partitionBy()))
    s = s.join(F.broadcast(idx.select("cal_month", "seasonal")), "cal_month", "left")
    fit = s.filter(F.col("trend").isNotNull()).agg(
        F.covar_pop("m", "trend").alias("_c"), F.var_pop("m").alias("_v"),
        F.avg("m").alias("_mx"), F.avg("trend").alias("_my"), F.max("m").alias("_last"),
    )
    # A single month with a trend gives a flat one; none gives no forecast.
    slope = F.coalesce(F.try_divide("_c", "_v"), F.lit(0.0))
    fit = fit.select(slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"), F.col("_last"))
    hist = s.select(
        "m", "revenue", "trend", "seasonal",
        (F.col("revenue") - F.col("trend") - F.col("seasonal")).alias("remainder"),
        F.lit(False).alias("is_forecast"),
    )
    last = s.agg(F.max("m").alias("_end"))
    ahead = attach_row(last, fit).select(
        F.explode(F.sequence(F.col("_end") + 1, F.col("_end") + horizon)).alias("m"), "slope", "intercept"
    )
    ahead = ahead.withColumn("cal_month", (F.col("m") % 12 + 1).cast("int")).join(
        F.broadcast(idx.select("cal_month", "seasonal")), "cal_month", "left"
    )
    fc = ahead.select(
        "m", F.lit(None).cast("double").alias("revenue"),
        (F.col("intercept") + F.col("slope") * F.col("m")).alias("trend"), "seasonal",
        F.lit(None).cast("double").alias("remainder"), F.lit(True).alias("is_forecast"),
    )
    out = hist.unionByName(fc)
    return out.select(
        month_label("m").alias("period"), "revenue", "trend", "seasonal", "remainder", "is_forecast",
        F.when(F.col("is_forecast"), F.col("trend") + F.coalesce(F.col("seasonal"), F.lit(0.0))).alias("forecast"),
    )
