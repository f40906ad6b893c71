"""How far chance explains the segments' shares of revenue: bootstrap intervals.

A resample draws as many customers as there are, with replacement. Only how often
each revenue is drawn matters, so customers of equal revenue are one row with a count.
In a segment of very many revenues, those below a small part of the segment's sum are
drawn together: the sum of many small draws is normal. What is resampled is so bounded
by the number of segments, whatever the number of customers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESAMPLES = 4000
#: Revenues of a segment that are drawn one by one, at most twice as many.
SINGLE_VALUES = 2000
_TASKS = 40


def _drawn_values(segments: DataFrame, single_values: int) -> DataFrame:
    """Rows (segment, n, mean, variance) of revenues in cents: single ones, and one row for each segment's small ones."""
    cents = (F.col("ltv") * 100).cast("long").alias("cents")
    values = segments.groupBy("segment", cents).agg(F.count("*").alias("n"))
    sums = values.groupBy("segment").agg(F.sum(F.col("n") * F.col("cents")).alias("total"), F.count("*").alias("kinds"))
    values = values.join(F.broadcast(sums), "segment")  # one row per segment
    single = (F.col("kinds") <= single_values) | ((F.col("cents") > 0) & (F.col("cents") * single_values >= F.col("total")))
    x, n = F.col("cents").cast("double"), F.col("n")
    drawn = values.groupBy("segment", F.when(single, F.col("cents")).alias("single")).agg(
        F.sum("n").alias("n"), (F.sum(n * x) / F.sum("n")).alias("mean"), (F.sum(n * x * x) / F.sum("n")).alias("square")
    )
    mean = F.coalesce(F.col("single").cast("double"), F.col("mean"))
    spread = F.when(F.col("single").isNull(), F.greatest(F.col("square") - mean * mean, F.lit(0.0))).otherwise(0.0)
    return drawn.select("segment", "n", mean.alias("mean"), spread.alias("variance"))


def segment_share_intervals(segments: DataFrame, resamples: int = RESAMPLES, single_values: int = SINGLE_VALUES) -> DataFrame:
    """Share of revenue of each segment in percent, with the middle 95 % of its shares over all resamples.

    `segments` comes from `rfm.rfm_segments`. A segment that isn't drawn has share 0, as have
    all if nothing drawn has revenue. Draws are seeded, so reruns agree.
    """
    spark = segments.sparkSession
    # Bounded: at most 2 x single_values + 1 rows a segment, and segments are a fixed list.
    drawn = _drawn_values(segments, single_values).toPandas().sort_values(["segment", "mean", "variance"])
    names, of_segment = np.unique(drawn["segment"].to_numpy(str), return_inverse=True)
    n, mean, variance = (drawn[c].to_numpy() for c in ("n", "mean", "variance"))
    begins = np.searchsorted(of_segment, np.arange(len(names)))

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number in batch["id"]:
                rng = np.random.default_rng(number)
                times = rng.multinomial(n.sum(), n / n.sum())
                revenue = np.maximum(times * mean + np.sqrt(times * variance) * rng.standard_normal(len(n)), 0)
                revenue = np.add.reduceat(revenue, begins)
                yield pd.DataFrame({"segment": names, "share": 100 * revenue / (revenue.sum() or 1)})

    numbers = spark.range(0, resamples if len(names) else 0, 1, _TASKS)
    bounds = numbers.mapInPandas(resample, "segment string, share double").groupBy("segment").agg(
        F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY share)").alias("low"),
        F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY share)").alias("high"),
    )
    shares = segments.groupBy("segment").agg(F.count("*").alias("customers"), F.sum("ltv").cast("double").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())  # over one row per segment
    share = F.when(total > 0, 100 * F.col("revenue") / total).otherwise(0.0)
    return shares.withColumn("revenue_share_pct", share).join(bounds, "segment").select(
        "segment", "customers", "revenue_share_pct", "low", "high"
    )
