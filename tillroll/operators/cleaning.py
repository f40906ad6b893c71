"""The six-step cleaning pipeline, its ledger and its quarantine.

Steps, in order: (1) drop exact repeats, (2) cancellations, (3) guest or blank
accounts (after stripping whitespace), (4) quantity <= 0 or null, (5) price <= 0 or null,
(6) charge lines (postage, discounts, bank fees, ...).

``clean_lines`` is the plain filter chain: Catalyst pushes the row filters into
the Parquet scan and below the de-duplication. The ledger and the quarantine
are answered from one grouped pass over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import pct
from tillroll.functions.text import charge_key, is_cancellation, is_real_customer, strip_ws
from tillroll.operators.scalars import broadcast_if_small
from tillroll.sources.raw import LINE_COLUMNS

RAW_COLUMNS = LINE_COLUMNS + ["source_sheet"]

# Largest charge-code list that is broadcast to the line scans.
MAX_BROADCAST_CODES = 100_000

# Ledger step names, in pipeline order.
STEP_NAMES = ("raw", "duplicates", "cancellations", "missing_customer", "quantity", "price", "non_product")
FILTER_STEPS = STEP_NAMES[2:]


def _with_charge_flag(df: DataFrame, charge_codes: DataFrame, out: str = "_charge_code") -> DataFrame:
    """Attach the matching charge code (or NULL) through a join on the code key.

    The code list is a short reference list; it is broadcast after its size is
    checked, so the line table is never shuffled on product codes.
    """
    codes = broadcast_if_small(charge_codes.select(F.col("code").alias(out), F.col("code").alias("_ck")), MAX_BROADCAST_CODES)
    return df.withColumn("_ck", charge_key("stock_code")).join(codes, on="_ck", how="left").drop("_ck")


def drop_charge_lines(df: DataFrame, charge_codes: DataFrame) -> DataFrame:
    codes = broadcast_if_small(charge_codes.select(F.col("code").alias("_ck")), MAX_BROADCAST_CODES)
    return df.withColumn("_ck", charge_key("stock_code")).join(codes, on="_ck", how="left_anti").drop("_ck")


def deal_out(lines: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Lines shuffled by ``keys`` before they are grouped by these and more columns.

    Where few lines fall together, grouping them where they are read saves no
    traffic and holds nearly all lines of a scan task in memory. ``tasks`` bounds
    what a task gets; without it the session's setting counts.
    """
    return lines.repartition(tasks, *keys) if tasks else lines.repartition(*keys)


def dedupe_exact(raw: DataFrame, cross_source: bool = False) -> DataFrame:
    """Step 1: one copy of each identical row (source_sheet in the key unless cross_source)."""
    if not cross_source:
        return raw.dropDuplicates()
    return raw.groupBy(*LINE_COLUMNS).agg(F.min("source_sheet").alias("source_sheet"))


def clean_lines(raw: DataFrame, charge_codes: DataFrame, cross_source: bool = False) -> DataFrame:
    """Steps 1-6; customer_id replaced by its stripped form."""
    df = dedupe_exact(raw.select(*RAW_COLUMNS), cross_source)
    df = df.filter(~is_cancellation("invoice"))
    df = df.withColumn("customer_id", strip_ws("customer_id")).filter(is_real_customer("customer_id"))
    df = df.filter(F.col("quantity") > 0).filter(F.col("price") > 0)
    return drop_charge_lines(df, charge_codes)


def failing_step(charge_col: str = "_charge_code") -> Column:
    """Name of the first of steps 2-6 a raw row fails, NULL if it passes."""
    return (
        F.when(is_cancellation("invoice"), F.lit("cancellations"))
        .when(~is_real_customer(strip_ws("customer_id")), F.lit("missing_customer"))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("quantity"))
        .when(~F.coalesce(F.col("price") > 0, F.lit(False)), F.lit("price"))
        .when(F.col(charge_col).isNotNull(), F.lit("non_product"))
    )


def grouped_raw(raw: DataFrame, charge_codes: DataFrame, tasks: int | None = None) -> DataFrame:
    """The line ledger: distinct raw rows with their verdict.

    Columns: the raw columns, ``_copies`` (identical rows), ``_is_charge``
    (the stock code is a charge code) and ``reason`` (first of steps 2-6 the
    row fails, NULL for a clean line). One shuffle of the lines serves the
    cleaning ledger, the rejects, the duplicate and quality audits and the
    clean lines themselves.

    An invoice's lines, dealt out together, take less room in the shuffle and in
    the files.
    """
    g = deal_out(raw.select(*RAW_COLUMNS), ["invoice"], tasks).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    g = _with_charge_flag(g, charge_codes)
    return g.withColumns({"reason": failing_step(), "_is_charge": F.col("_charge_code").isNotNull()}).drop("_charge_code")


def clean_lines_of(groups: DataFrame) -> DataFrame:
    """Steps 1-6 from the line ledger: the same rows and columns as ``clean_lines``."""
    ok = groups.filter(F.col("reason").isNull())
    return ok.withColumn("customer_id", strip_ws("customer_id")).select(*RAW_COLUMNS)


def clean_lines_cross_source_of(groups: DataFrame, tasks: int | None = None) -> DataFrame:
    """``clean_lines(cross_source=True)`` from the line ledger.

    A row's verdict does not depend on its sheet, so the accepted distinct
    rows are collapsed over the sheet afterwards (keeping the smallest tag);
    the shuffle moves distinct clean rows, not raw rows.
    """
    ok = groups.filter(F.col("reason").isNull()).select(*RAW_COLUMNS)
    one = deal_out(ok, ["invoice"], tasks).groupBy(*LINE_COLUMNS).agg(F.min("source_sheet").alias("source_sheet"))
    return one.withColumn("customer_id", strip_ws("customer_id")).select(*RAW_COLUMNS)


def cleaning_log(raw: DataFrame, charge_codes: DataFrame) -> DataFrame:
    """Rows left and removed after each step, plus a total row; one pass."""
    return cleaning_log_of(grouped_raw(raw, charge_codes))


def cleaning_log_of(g: DataFrame) -> DataFrame:
    """``cleaning_log`` from the line ledger of ``grouped_raw``."""
    aggs = [F.sum("_copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows")]
    aggs += [F.count_if(F.col("reason") == s).alias(s) for s in FILTER_STEPS]
    t = g.agg(*aggs)
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint")
    after = {"raw": raw_rows, "duplicates": F.col("distinct_rows")}
    prev = after["duplicates"]
    for s in FILTER_STEPS:
        prev = prev - F.col(s)
        after[s] = prev
    entries = []
    before = raw_rows
    for s in STEP_NAMES:
        removed = before - after[s]
        entries.append(_ledger_entry(s, after[s], removed, before))
        before = after[s]
    final = after[STEP_NAMES[-1]]
    entries.append(_ledger_entry("total", final, raw_rows - final, raw_rows))
    return t.select(F.inline(F.array(*entries)))


def _ledger_entry(step: str, rows_after: Column, removed: Column, before: Column) -> Column:
    return F.struct(
        F.lit(step).alias("step"),
        rows_after.cast("bigint").alias("rows_after"),
        removed.cast("bigint").alias("removed"),
        F.coalesce(pct(removed, before, 2), F.lit(0.0)).alias("removed_pct"),
    )


def replicate(df: DataFrame, count_col: str, chunk: int = 1 << 16, partitions: int | None = None) -> DataFrame:
    """Each row repeated ``count_col`` times, spread over tasks in chunks.

    A row with a very large count is first cut into chunk descriptors, which
    are shuffled apart before being expanded, so no task expands more than
    ``chunk`` copies of one row.
    """
    n = F.col(count_col)
    pieces = df.filter(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint")))
    )
    pieces = pieces.withColumn("_size", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk))
    cols = [c for c in df.columns if c != count_col]
    key = F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk"))
    pieces = pieces.repartition(partitions, key) if partitions else pieces.repartition(key)
    out = pieces.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size"))))
    return out.select(*cols)


def cleaning_rejects(raw: DataFrame, charge_codes: DataFrame) -> DataFrame:
    """Every raw line that does not become a clean line, with the step that removed it.

    Of each group of identical rows one copy is judged by steps 2-6 and the
    other copies are rejected as 'duplicates'.
    """
    return cleaning_rejects_of(grouped_raw(raw, charge_codes))


def cleaning_rejects_of(g: DataFrame) -> DataFrame:
    """``cleaning_rejects`` from the line ledger of ``grouped_raw``."""
    failed = g.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")
    dups = replicate(
        g.filter(F.col("_copies") > 1).select(*RAW_COLUMNS, (F.col("_copies") - 1).alias("_extra")), "_extra"
    ).withColumn("reason", F.lit("duplicates"))
    return failed.unionByName(dups)


def _ledger_sql() -> str:
    from tillroll.functions.sqltext import half_up, strip, with_clean_tables

    steps = [
        ("cancellations", "starts_with(upper(invoice), 'C')"),
        ("missing_customer", f"coalesce({strip('customer_id')} IN ('', 'nan', 'NaN', 'None'), true)"),
        ("quantity", "coalesce(quantity, 0) <= 0"),
        ("price", "coalesce(price, 0) <= 0"),
        ("non_product", f"upper({strip('stock_code')}) IN (SELECT code FROM charge_codes)"),
    ]
    case = "CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in steps) + " END"
    return with_clean_tables(
        f"""
, tagged AS (SELECT {case} AS reason FROM dedup),
counts AS (SELECT (SELECT count(*) FROM raw) AS r0, (SELECT count(*) FROM dedup) AS r1,
                  count(*) FILTER (WHERE reason = 'cancellations') AS c2,
                  count(*) FILTER (WHERE reason = 'missing_customer') AS c3,
                  count(*) FILTER (WHERE reason = 'quantity') AS c4,
                  count(*) FILTER (WHERE reason = 'price') AS c5,
                  count(*) FILTER (WHERE reason = 'non_product') AS c6 FROM tagged),
steps AS (
  SELECT 'raw' AS step, r0 AS after, r0 AS before FROM counts
  UNION ALL SELECT 'duplicates', r1, r0 FROM counts
  UNION ALL SELECT 'cancellations', r1 - c2, r1 FROM counts
  UNION ALL SELECT 'missing_customer', r1 - c2 - c3, r1 - c2 FROM counts
  UNION ALL SELECT 'quantity', r1 - c2 - c3 - c4, r1 - c2 - c3 FROM counts
  UNION ALL SELECT 'price', r1 - c2 - c3 - c4 - c5, r1 - c2 - c3 - c4 FROM counts
  UNION ALL SELECT 'non_product', r1 - c2 - c3 - c4 - c5 - c6, r1 - c2 - c3 - c4 - c5 FROM counts
  UNION ALL SELECT 'total', r1 - c2 - c3 - c4 - c5 - c6, r0 FROM counts
)
SELECT step, CAST(after AS BIGINT) AS rows_after, CAST(before - after AS BIGINT) AS removed,
       coalesce({half_up('before - after', 'before', 2, 100)}, 0.0) AS removed_pct
FROM steps"""
    )


# Reference SQL (DuckDB) of the cleaning ledger.
CLEANING_LOG_SQL = _ledger_sql()
