"""Batch jobs that write datasets: the report refresh, its manifest, CSV export.

Outputs are written with ``mode("overwrite")`` under a folder chosen by the
caller, so running a job again replaces its earlier output. Row counts in the
manifests are read back from storage, lazily, as one small DataFrame.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio
from tillroll.operators.dashboard import VISUAL_KEYS, dashboard_visuals, long_form
from tillroll.operators.scalars import attach_row
from tillroll.plans import queries as Q
from tillroll.plans.warehouse import warehouse
from tillroll.session import find_paths, scratch_path
from tillroll.sources.raw import LINES_A_FILE, stored_files

TABLES = ("transactions", "orders", "customers")
# The nine published report datasets, in publication order.
REPORTS = (
    "kpi_summary", "monthly_revenue", "new_vs_returning", "cohort_retention", "cohort_avg_curve",
    "rfm_segments", "customer_frequency", "country_revenue", "product_performance",
)
_TABLE_QUERIES = {"transactions": Q.build_transactions, "orders": Q.build_orders, "customers": Q.build_customers}


def _datasets(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    out = {name: fn(spark, base_dir) for name, fn in _TABLE_QUERIES.items()}
    for name in REPORTS:
        out[name] = getattr(Q, name)(spark, base_dir)
    return out


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def refresh_reports_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the three tables and nine reports below ``out_dir``; return the manifest."""
    out_dir = out_dir.rstrip("/")
    with warehouse(spark, base_dir).enough_tasks():
        for name, df in _datasets(spark, base_dir).items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    manifest = _stack(
        [
            spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("dataset"), "row_count")
            for name in (*TABLES, *REPORTS)
        ]
    )
    manifest.write.mode("overwrite").parquet(f"{out_dir}/_manifest")
    return spark.read.parquet(f"{out_dir}/_manifest")


def export_manifest_of(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and size (KiB, 1 decimal) of each dataset stored below ``out_dir``."""
    out_dir = out_dir.rstrip("/")
    parts = []
    for name in (*TABLES, *REPORTS):
        df = spark.read.parquet(f"{out_dir}/{name}")
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        size = stored_files(spark, f"{out_dir}/{name}").agg(F.sum("length").alias("bytes"))
        parts.append(
            attach_row(rows, size).select(F.lit(name).alias("dataset"), "rows", ratio("bytes", F.lit(1024), 1).alias("size_kb"))
        )
    return _stack(parts)


def export_tables_csv_to(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the three tables as CSV with header; return rows written and header per table."""
    out_dir = out_dir.rstrip("/")
    opts = {
        "header": "true",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "dateFormat": "yyyy-MM-dd",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    parts = []
    for name, fn in _TABLE_QUERIES.items():
        df = fn(spark, base_dir)
        df.write.mode("overwrite").options(**opts, maxRecordsPerFile=LINES_A_FILE).csv(f"{out_dir}/{name}")
        back = spark.read.options(**opts).option("multiLine", "true").csv(f"{out_dir}/{name}")
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(",".join(df.columns)).alias("header")
            )
        )
    return _stack(parts)


def output_dir_for(spark: SparkSession, job: str, base_dir: str) -> str:
    """Stable output folder of a job over one source, below the shared folder."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return scratch_path(spark, "jobs", job, digest)


def _reports_dir(spark: SparkSession, base_dir: str) -> str:
    """Folder of the reports over the source as it is now; a changed source has another."""
    return warehouse(spark, base_dir).path_of("reports")


def _refreshed(spark: SparkSession, base_dir: str) -> str:
    """Folder of a finished refresh over the present source; refreshes if there is none."""
    out = _reports_dir(spark, base_dir)
    if not find_paths(spark, f"{out}/_manifest/_SUCCESS"):
        refresh_reports_to(spark, base_dir, out)
    return out


def refresh_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_reports_to(spark, base_dir, _reports_dir(spark, base_dir))


def export_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes of what the last refresh wrote."""
    return export_manifest_of(spark, _refreshed(spark, base_dir))


def refresh_dashboard_from(spark: SparkSession, reports_dir: str) -> DataFrame:
    """All figures of the dashboard, from the nine report datasets below ``reports_dir`` and nothing else.

    Returns visual, item, measure, value. Fails if a report dataset is missing or unfinished.
    """
    reports_dir = reports_dir.rstrip("/")
    missing = [name for name in REPORTS if not find_paths(spark, f"{reports_dir}/{name}/_SUCCESS")]
    if missing:
        raise FileNotFoundError(f"no finished report dataset in {reports_dir}: {', '.join(missing)}")
    visuals = dashboard_visuals({name: spark.read.parquet(f"{reports_dir}/{name}") for name in REPORTS})
    return _stack([long_form(name, df, VISUAL_KEYS[name]) for name, df in visuals.items()])


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_dashboard_from(spark, _refreshed(spark, base_dir))


def export_tables_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_tables_csv_to(spark, base_dir, output_dir_for(spark, "export_tables_csv", base_dir))
