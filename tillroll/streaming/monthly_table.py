"""The transactions table stored by month, brought up to date load by load.

The table starts with the clean lines of the sheets, in one folder a month. A
load of the invoice feed is compared with the feed lines that its months already
hold, and only lines that are new are appended there. So other months keep their
files, a load that comes again or was only half written adds what is missing and
nothing else, and a filter on the year or month opens only those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import add_date_features
from tillroll.functions.numeric import MONEY, line_revenue, money
from tillroll.functions.text import strip_ws
from tillroll.operators.cleaning import _with_charge_flag, failing_step
from tillroll.operators.tables import TX_COLUMNS
from tillroll.sources.raw import LINE_COLUMNS

MONTH = ["invoice_year", "invoice_yearmonth"]
# `account` is the customer id as delivered, which tells lines apart that cleaning makes equal.
CONTENT = [c if c != "customer_id" else "account" for c in LINE_COLUMNS]


def sheet_rows(tx: DataFrame) -> DataFrame:
    """Clean sheet lines in the layout of the table; they came with no load."""
    return tx.select(*TX_COLUMNS, F.lit(None).cast("string").alias("account"), F.lit(None).cast("bigint").alias("batch_id"))


def feed_rows(feed: DataFrame, charge_codes: DataFrame) -> DataFrame:
    """Clean feed lines, each once, with the first load that brought it."""
    lines = feed.groupBy(*LINE_COLUMNS).agg(F.min("batch_id").alias("batch_id"))
    clean = _with_charge_flag(lines, charge_codes).where(failing_step().isNull())
    clean = clean.withColumns({"account": F.col("customer_id"), "revenue": line_revenue("quantity", "price")})
    clean = add_date_features(clean.withColumn("customer_id", strip_ws("customer_id")))
    return clean.select(*TX_COLUMNS, "account", "batch_id")


def write_by_month(df: DataFrame, path: str) -> None:
    """Append to the month folders; large months are split over several files, small ones not."""
    df.hint("rebalance", *MONTH).write.mode("append").partitionBy(*MONTH).parquet(path)


def add_loads(spark: SparkSession, path: str, feed: DataFrame, charge_codes: DataFrame) -> None:
    """Add the lines of one or more loads that the table doesn't hold yet."""
    rows = feed_rows(feed, charge_codes)
    months = [r[0] for r in feed.select(F.date_format("invoice_date", "yyyy-MM")).distinct().collect()]
    known = spark.read.parquet(path).where(F.col("invoice_yearmonth").isin(months) & F.col("batch_id").isNotNull())
    known = known.select(*[F.col(c).alias(f"known_{c}") for c in CONTENT])
    same = F.lit(True)
    for c in CONTENT:
        same = same & F.col(c).eqNullSafe(F.col(f"known_{c}"))
    write_by_month(rows.join(known, same, "left_anti"), path)


def load_report(table: DataFrame) -> DataFrame:
    """Per load and month: what the load added, and what the month then held."""
    added = table.groupBy("batch_id", F.col("invoice_yearmonth").alias("period")).agg(
        F.count("*").alias("lines_added"), F.sum("revenue").cast(MONEY).alias("added")
    )
    # Rows of the sheets have no load and come first.
    so_far = Window.partitionBy("period").orderBy(F.col("batch_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    added = added.withColumns({"lines_after": F.sum("lines_added").over(so_far), "after": F.sum("added").over(so_far)})
    return added.where("batch_id is not null").select(
        "batch_id", "period", "lines_added", money("added").alias("revenue_added"), "lines_after", money("after").alias("revenue_after")
    )


def _sql() -> str:
    from tillroll.functions.sqltext import FEED_CTES, with_clean_tables

    return with_clean_tables(
        ",\n" + FEED_CTES.replace("min(loaded_at) AS first_loaded_at", "min(batch_id) AS first_loaded_at") + """
, added AS (SELECT first_loaded_at AS batch_id, invoice_yearmonth AS period, count(*) AS n, sum(revenue) AS r FROM ftx GROUP BY 1, 2),
base AS (SELECT invoice_yearmonth AS period, count(*) AS n, sum(revenue) AS r FROM tx GROUP BY 1)
SELECT a.batch_id, a.period, CAST(a.n AS BIGINT) AS lines_added, CAST(a.r AS DOUBLE) AS revenue_added,
       CAST(sum(a.n) OVER w + coalesce(b.n, 0) AS BIGINT) AS lines_after, CAST(sum(a.r) OVER w + coalesce(b.r, 0) AS DOUBLE) AS revenue_after
FROM added a LEFT JOIN base b USING (period) WINDOW w AS (PARTITION BY a.period ORDER BY a.batch_id)"""
    )


# Reference SQL (DuckDB) of the report over all loads.
UPDATE_MONTHLY_TRANSACTIONS_SQL = _sql()
