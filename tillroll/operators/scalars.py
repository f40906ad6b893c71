"""Helpers for one-row results built from several independent aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_rows(*parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge one-row DataFrames with disjoint columns into one row, or with ``by`` those of one row per key.

    The parts are stacked (missing columns NULL) and folded with ``max``,
    which keeps every part's only non-NULL value; no join is needed.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.groupBy(*by).agg(*[F.max(c).alias(c) for c in stacked.columns if c not in by])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row of ``df``.

    The single row is broadcast on a constant key, so the cost is one pass
    over ``df``.
    """
    k = "_one"
    return df.withColumn(k, F.lit(1)).join(F.broadcast(one_row.withColumn(k, F.lit(1))), k).drop(k)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else as is.

    Costs one count of ``df``; meant for dimension lists whose size is not
    fixed by construction, so a join against them never ships an unbounded
    side to every executor.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def fail_unless(cond, message: str):
    """Column that is ``cond`` when true and fails the job otherwise."""
    return F.when(cond, F.lit(True)).otherwise(F.raise_error(F.lit(message))).cast("boolean")
