"""Intermediate tables of one job run, written to the cluster's shared folder.

A written table cuts lineage and outlives lost executors. Tables that a job no
longer needs are dropped at once; those its result still reads stay until the
folder's own expiry rule removes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import new_run_path

#: Column with a number of its own for each row, equal rows included.
ROW = "__row__"

_OPENED: ContextVar[list[Scratch] | None] = ContextVar("opened", default=None)


@contextmanager
def dropped_at_end() -> Iterator[None]:
    """Delete, on leaving, the tables of every Scratch made inside; what is read later must be saved elsewhere."""
    opened: list[Scratch] = []
    before = _OPENED.set(opened)
    try:
        yield
    finally:
        _OPENED.reset(before)
        for scratch in opened:
            scratch.drop(*list(scratch.written))


class Scratch:
    def __init__(self, spark: SparkSession, job: str):
        if (opened := _OPENED.get()) is not None:
            opened.append(self)
        self.spark = spark
        self.root = new_run_path(spark, job)
        self.written: set[str] = set()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` once and return it as read back."""
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def number_rows(self, df: DataFrame) -> DataFrame:
        """`df` with the column ROW, written once, so that a row keeps its number when tasks run again."""
        return self.save("numbered", df.withColumn(ROW, F.monotonically_increasing_id()))

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote."""
        for name in names:
            if name in self.written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.written.remove(name)
