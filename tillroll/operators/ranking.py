"""Exact global ranking without a single-partition sort.

``NTILE(k) OVER (ORDER BY x)`` and exact percentiles need every row's position
in one total order. Spark's plain window would move all rows into one task.
Here rows are range-partitioned on the sort key (Spark samples the bounds),
numbered inside each partition, and shifted by the row count of all earlier
partitions. The offset table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.

The partitioned rows are written once, with their partition number, and both the
counts and the numbering read that table. Computed twice, the two could sample
different bounds, and offsets would then belong to other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import new_run_path


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(df: DataFrame, order: list[Column], weight: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position in ``order``) and ``_total`` (row count).

    ``order`` must be a total order (append a unique tie-breaker). With
    ``weight`` each row stands for that many rows: ``_pos`` is then the
    position of the row's last copy and ``_total`` the summed weight.
    """
    n = _partitions(df, partitions)
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    ranged = df.repartitionByRange(n, *order).withColumns({"_pid": F.spark_partition_id(), "_w": w})
    path = new_run_path(df.sparkSession, "ranking")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    sizes = ranged.groupBy("_pid").agg(F.sum("_w").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranged.withColumn("_run", F.sum("_w").over(inside))
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn("_pos", (F.col("_off") + F.col("_run")).cast("bigint")).drop("_pid", "_off", "_run", "_w")


def tile_of(pos: Column, total: Column, k: int) -> Column:
    """NTILE(k) bucket of a 1-based position among ``total`` rows.

    The first total mod k tiles hold one row more; with fewer rows than k the
    tile is the position.
    """
    q = F.floor(total / k)
    m = total - q * k
    big = m * (q + 1)
    first = F.floor((pos - 1) / (q + 1)) + 1
    rest = m + F.floor((pos - 1 - big) / q) + 1
    return F.when(pos <= big, first).otherwise(rest).cast("int")


def exact_ntile(df: DataFrame, k: int, order: list[Column], out: str, partitions: int | None = None) -> DataFrame:
    """Add column ``out`` = NTILE(k) over ``order`` (a total order)."""
    p = with_position(df, order, partitions=partitions)
    return p.withColumn(out, tile_of(F.col("_pos"), F.col("_total"), k)).drop("_pos", "_total")


def exact_percentiles(df: DataFrame, col: str, fractions: list[float], names: list[str], partitions: int | None = None) -> DataFrame:
    """One row: linear-interpolation percentiles of ``col`` (0-based position (n-1)q).

    Equal values are first collapsed with their counts, so heavily repeated
    values (quantities, prices) cost one row each. Non-null values only; an
    empty input gives NULLs.
    """
    v = F.col(col).cast("double")
    vc = df.select(v.alias("_v")).filter(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    p = with_position(vc, [F.col("_v")], weight="_c", partitions=partitions)
    # 0-based rank range covered by a distinct value: [_pos - _c, _pos - 1]
    lo_rank = F.col("_pos") - F.col("_c")
    hi_rank = F.col("_pos") - 1
    aggs = [F.max("_total").alias("_n")]
    for i, q in enumerate(fractions):
        position = (F.col("_total") - 1).cast("double") * F.lit(float(q))
        lower = F.floor(position)
        upper = F.ceil(position)
        aggs.append(F.max(F.when((lo_rank <= lower) & (lower <= hi_rank), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((lo_rank <= upper) & (upper <= hi_rank), F.col("_v"))).alias(f"_hi{i}"))
        aggs.append(F.max(position).alias(f"_pos{i}"))
    r = p.agg(*aggs)
    cols = []
    for i, name in enumerate(names):
        lo, hi, pos = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_pos{i}")
        frac = pos - F.floor(pos)
        cols.append(F.when(frac == 0, lo).otherwise((F.lit(1.0) - frac) * lo + frac * hi).alias(name))
    return r.select(*cols)
