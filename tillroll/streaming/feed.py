"""Streaming ingestion of the invoice feed.

The feed lands as Parquet files, one or more per hourly load. A Structured
Streaming query reads them in arrival order and hands each micro-batch to
``FeedIngest.process``, which

1. collapses the batch to distinct lines (eight content columns, nulls
   equal), each with its earliest ``loaded_at``;
2. drops lines already recorded by an earlier micro-batch (redeliveries),
   with an anti-join against the line ledger restricted to the invoice months
   present in the batch (the ledger is partitioned by month, so the scan is
   pruned);
3. judges each new line by cleaning steps 2-6 and writes it, accepted or
   rejected with its reason, to the ledger partition of this micro-batch;
4. recomputes the monthly report for the months the batch touched and
   overwrites only those month partitions.

Every write of micro-batch ``e`` replaces the output of ``e`` (dynamic
partition overwrite), and the ledger read in step 2 only sees micro-batches
before ``e``, so replaying a micro-batch after a restart gives the same
files. The streaming checkpoint records which files each micro-batch read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import add_date_features
from tillroll.functions.numeric import MONEY, line_revenue
from tillroll.functions.text import strip_ws
from tillroll.operators.cleaning import _with_charge_flag, failing_step
from tillroll.session import find_paths
from tillroll.sources.raw import FEED_SCHEMA, LINE_COLUMNS

FEED_TX_COLUMNS = [
    "invoice", "stock_code", "description", "quantity", "price", "revenue", "invoice_date",
    "invoice_date_only", "invoice_year", "invoice_month", "invoice_yearmonth", "day_of_week",
    "customer_id", "country", "first_loaded_at",
]


def _null_safe_keys(left: DataFrame, right: DataFrame, cols):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


class FeedIngest:
    """Micro-batch writer for the feed; paths are folders it owns."""

    def __init__(self, spark: SparkSession, charge_codes: DataFrame, ledger_dir: str, monthly_dir: str):
        self.spark = spark
        self.charge_codes = charge_codes
        self.ledger_dir = ledger_dir
        self.monthly_dir = monthly_dir

    def _ledger_before(self, spark: SparkSession, epoch: int) -> DataFrame | None:
        if not find_paths(spark, self.ledger_dir):
            return None
        return spark.read.parquet(self.ledger_dir).filter(F.col("epoch") < epoch)

    def process(self, batch: DataFrame, epoch: int) -> None:
        # The stream runs in its own session; the overwrite mode goes on each write, not on a session.
        spark = batch.sparkSession
        month = F.date_format("invoice_date", "yyyy-MM")
        # A handful of values; as literals they select the ledger's partitions.
        in_batch = _is_one_of("invoice_yearmonth", [r[0] for r in batch.select(month).distinct().collect()])
        lines = batch.groupBy(*LINE_COLUMNS).agg(F.min("loaded_at").alias("first_loaded_at"))
        lines = add_date_features(lines)
        seen = self._ledger_before(spark, epoch)
        if seen is not None:
            prior = seen.where(in_batch).select(*LINE_COLUMNS, "first_loaded_at")
            cond = _null_safe_keys(lines, prior, LINE_COLUMNS)
            # A copy that landed earlier than the known one is kept, for its time.
            lines = lines.join(prior, cond & (prior["first_loaded_at"] <= lines["first_loaded_at"]), "left_anti")
        judged = _with_charge_flag(lines, self.charge_codes).withColumn("reason", failing_step()).drop("_charge_code")
        judged = judged.withColumns(
            {
                "customer_id_clean": strip_ws("customer_id"),
                "revenue": F.when(F.col("reason").isNull(), line_revenue("quantity", "price")),
                "epoch": F.lit(int(epoch)).cast("bigint"),
            }
        )
        _replace_partitions(judged, ["invoice_yearmonth", "epoch"], self.ledger_dir)
        accepted = accepted_lines(spark.read.parquet(self.ledger_dir).where(in_batch))
        _replace_partitions(monthly_report(accepted), ["period"], self.monthly_dir)


def _is_one_of(column: str, values: list) -> Column:
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _replace_partitions(df: DataFrame, keys: list[str], path: str) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def _split_landing(spark: SparkSession, landing: str):
    """A landing folder as is; a single file as (its folder, its name)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(landing)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return landing, None


def accepted_lines(ledger: DataFrame) -> DataFrame:
    """Clean feed lines from the ledger, in the transactions layout (revenue DECIMAL)."""
    ok = ledger.filter(F.col("reason").isNull())
    same = [c for c in ok.columns if c not in ("first_loaded_at", "epoch")]
    ok = ok.groupBy(*same).agg(F.min("first_loaded_at").alias("first_loaded_at"))
    return ok.withColumn("customer_id", F.col("customer_id_clean")).select(*FEED_TX_COLUMNS)


def monthly_report(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.col("invoice_yearmonth").alias("period")).agg(
        F.count_distinct("invoice").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("revenue").cast(MONEY).cast("double").alias("total_revenue"),
    )


def start_feed_stream(
    spark: SparkSession,
    landing: str,
    charge_codes: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingestion stream; returns the StreamingQuery.

    ``out_dir`` receives ``ledger/`` (every distinct line with its verdict)
    and ``monthly/`` (the running monthly report).
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, pattern = _split_landing(spark, landing)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    stream = reader.parquet(folder)
    sink = FeedIngest(spark, charge_codes, out_dir + "/ledger", out_dir + "/monthly")
    w = stream.writeStream.foreachBatch(sink.process).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_feed_to_end(spark, landing, charge_codes, out_dir, checkpoint_dir, max_files_per_trigger=None):
    """Process everything that has landed, then stop."""
    q = start_feed_stream(spark, landing, charge_codes, out_dir, checkpoint_dir, max_files_per_trigger, True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return out_dir


def ledger_of(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir + "/ledger")


def monthly_of(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir + "/monthly").select("period", "total_orders", "total_customers", "total_revenue")


def _feed_sql(select: str) -> str:
    from tillroll.functions.sqltext import FEED_CTES

    return "WITH" + FEED_CTES + "\n" + select


# Reference SQL: the clean feed lines over the whole feed at once.
INGEST_INVOICE_FEED_SQL = _feed_sql(
    "SELECT invoice, stock_code, description, quantity, price, CAST(revenue AS DOUBLE) AS revenue, invoice_date, "
    "invoice_date_only, invoice_year, invoice_month, invoice_yearmonth, day_of_week, customer_id, country, "
    "first_loaded_at FROM ftx"
)
STREAMING_MONTHLY_REVENUE_SQL = _feed_sql(
    "SELECT invoice_yearmonth AS period, CAST(count(DISTINCT invoice) AS BIGINT) AS total_orders, "
    "CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers, CAST(sum(revenue) AS DOUBLE) AS total_revenue "
    "FROM ftx GROUP BY 1"
)
