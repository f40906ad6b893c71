"""Profiling and audit of the raw sheets and of the clean tables.

Counts over raw rows are taken in one aggregate each; anything that needs the
identical-row groups reads the grouped raw table of ``cleaning.grouped_raw``,
where copies already collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, money, pct
from tillroll.functions.text import is_cancellation
from tillroll.operators.cleaning import RAW_COLUMNS, _with_charge_flag, deal_out, grouped_raw
from tillroll.operators.ranking import exact_percentiles
from tillroll.operators.scalars import combine_rows, fail_unless
from tillroll.sources.raw import LINE_COLUMNS


def _entries(rows):
    return F.inline(F.array(*[F.struct(*[v.alias(k) for k, v in r.items()]) for r in rows]))


def profile_shape(raw: DataFrame) -> DataFrame:
    fields = raw.schema.fields
    rows = [
        {"column_name": F.lit(f.name), "data_type": F.lit(f.dataType.simpleString()),
         "position": F.lit(i + 1).cast("int"), "row_count": F.col("_n")}
        for i, f in enumerate(fields)
    ]
    return raw.agg(F.count(F.lit(1)).alias("_n")).select(_entries(rows))


def null_audit(raw: DataFrame) -> DataFrame:
    cols = raw.columns
    t = raw.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = [{"column_name": F.lit(c), "null_count": F.col(c), "null_pct": pct(F.col(c), F.col("_n"), 2)} for c in cols]
    return t.select(_entries(rows)).filter(F.col("null_count") > 0)


def duplicate_count(raw: DataFrame) -> DataFrame:
    return duplicate_count_of(raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))


def duplicate_count_of(g9: DataFrame, tasks: int | None = None) -> DataFrame:
    """``duplicate_count`` from distinct raw rows with their ``_copies`` (the line ledger).

    As rows are distinct, those of a line each have another sheet.
    """
    g8 = deal_out(g9.select(*RAW_COLUMNS, "_copies"), ["invoice"], tasks).groupBy(*LINE_COLUMNS).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"), F.count("source_sheet").alias("_sheets")
    )
    return g8.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("_sheets") >= 2).alias("cross_sheet_twins"),
    ).select(
        "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "cross_sheet_twins",
    )


def cancellation_audit(raw: DataFrame) -> DataFrame:
    c = is_cancellation("invoice")
    t = raw.agg(
        F.count_if(c).alias("cancelled_lines"),
        F.count_distinct(F.when(c, F.col("invoice"))).alias("cancelled_invoices"),
        F.count(F.lit(1)).alias("_n"),
    )
    return t.select("cancelled_lines", "cancelled_invoices", pct("cancelled_lines", "_n", 2).alias("cancelled_pct"))


def numeric_profile(raw: DataFrame, columns=("quantity", "price")) -> DataFrame:
    parts = []
    for c in columns:
        v = F.col(c).cast("double")
        s = raw.agg(
            F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max"),
        )
        q = exact_percentiles(raw, c, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
        one = combine_rows(s, q).select(
            F.lit(c).alias("column_name"), F.col("count").cast("bigint"), "mean", "std", "min", "p25", "p50", "p75", "max"
        )
        parts.append(one)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nonpositive_counts(raw: DataFrame) -> DataFrame:
    q, p = F.col("quantity") <= 0, F.col("price") <= 0
    return raw.agg(
        F.count_if(q).alias("quantity_nonpositive"), F.count_if(p).alias("price_nonpositive"),
        F.count_if(q & p).alias("both_nonpositive"),
    )


def non_product_audit(raw: DataFrame, charge_codes: DataFrame) -> DataFrame:
    flagged = _with_charge_flag(raw.select("stock_code", "description", "price"), charge_codes, "charge_code")
    return flagged.filter(F.col("charge_code").isNotNull()).groupBy(
        "stock_code", "description", "price", "charge_code"
    ).agg(F.count(F.lit(1)).alias("lines"))


def category_distribution(raw: DataFrame, n: int = 10) -> DataFrame:
    g = raw.groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
    g = g.withColumn("distinct_countries", F.count(F.lit(1)).over(Window.partitionBy()))
    order = [F.col("lines").desc(), F.col("country").asc()]
    top = g.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "country", "lines",
        F.col("distinct_countries").cast("bigint"),
    )


def raw_quality_report(raw: DataFrame, charge_codes: DataFrame) -> DataFrame:
    return raw_quality_report_of(grouped_raw(raw, charge_codes))


def raw_quality_report_of(g: DataFrame) -> DataFrame:
    """``raw_quality_report`` from the line ledger of ``cleaning.grouped_raw``."""
    w = F.col("_copies")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("bigint")

    t = g.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("_n"),
        F.count(F.lit(1)).alias("_distinct"),
        weighted(F.col("customer_id").isNull()).alias("missing_customer_id"),
        weighted(is_cancellation("invoice")).alias("cancellations"),
        weighted(F.col("quantity") <= 0).alias("quantity_nonpositive"),
        weighted(F.col("price") <= 0).alias("price_nonpositive"),
        weighted(F.col("_is_charge")).alias("non_product"),
    ).withColumn("duplicate_rows", F.col("_n") - F.col("_distinct"))
    names = ["missing_customer_id", "duplicate_rows", "cancellations", "quantity_nonpositive", "price_nonpositive", "non_product"]
    rows = [{"issue": F.lit(k), "count": F.col(k).cast("bigint"), "share_pct": pct(F.col(k), F.col("_n"), 2)} for k in names]
    return t.select(_entries(rows))


def preview_rows(tx: DataFrame, n: int = 5) -> DataFrame:
    return tx.limit(n)


def clean_profile(tx: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.agg(
        F.count_distinct("invoice").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("country").alias("countries"),
    )
    t = tx.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("stock_code").alias("products"),
        F.to_date(F.min("invoice_date")).alias("first_date"),
        F.to_date(F.max("invoice_date")).alias("last_date"),
        F.sum("revenue").cast(MONEY).alias("rev"),
        sum((F.count_if(F.col(c).isNull()) for c in tx.columns), F.lit(0)).alias("null_cells"),
    )
    return combine_rows(o, t).select(
        F.col("rows").cast("bigint"), F.col("invoices").cast("bigint"), F.col("customers").cast("bigint"),
        F.col("products").cast("bigint"), F.col("countries").cast("bigint"), "first_date", "last_date",
        money("rev").alias("total_revenue"), (F.col("rev").cast("double") / F.col("rows")).alias("mean_line_revenue"),
        F.col("null_cells").cast("bigint"),
    )


CRITICAL_COLUMNS = ("invoice", "stock_code", "quantity", "price", "revenue", "invoice_date", "customer_id", "country")


def critical_null_check(tx: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    """Null counts of the critical columns; evaluating it fails if any is non-zero."""
    t = tx.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    clear = sum((F.col(c) for c in columns), F.lit(0)) == 0
    t = t.withColumn("_clear", fail_unless(clear, "critical columns of the transactions table hold nulls"))
    rows = [{"column_name": F.lit(c), "null_count": F.col(c).cast("bigint"), "all_clear": F.col("_clear")} for c in columns]
    return t.select(_entries(rows))


def table_row_counts(tx: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    parts = [("transactions", tx), ("orders", orders), ("customers", customers)]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out


def range_validation(tx: DataFrame) -> DataFrame:
    return tx.agg(
        F.min("invoice_date").alias("min_date"), F.max("invoice_date").alias("max_date"),
        F.min("quantity").alias("min_quantity"), F.max("quantity").alias("max_quantity"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.min("revenue").cast("double").alias("min_revenue"), F.max("revenue").cast("double").alias("max_revenue"),
    )


def revenue_reconciliation(tx: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue totals of the three tables; evaluating it fails when they disagree."""
    parts = [("transactions", tx, "revenue"), ("orders", orders, "order_revenue"), ("customers", customers, "lifetime_revenue")]
    out = None
    for name, df, col in parts:
        one = df.agg(F.coalesce(F.sum(col), F.lit(0)).cast(MONEY).alias("_t")).select(F.lit(name).alias("table_name"), "_t")
        out = one if out is None else out.unionByName(one)
    everything = Window.partitionBy()
    spread = F.max("_t").over(everything) - F.min("_t").over(everything)
    return out.select(
        "table_name", money("_t").alias("total_revenue"),
        fail_unless(spread < 1, "revenue totals of transactions, orders and customers disagree").alias("matches"),
    )


# --- reference SQL (DuckDB) ------------------------------------------------------

def _raw_sql(select: str) -> str:
    from tillroll.functions.sqltext import with_clean_tables

    return with_clean_tables(select)


def _audit_sql():
    from tillroll.functions.sqltext import half_up, strip

    types = [("invoice", "string"), ("stock_code", "string"), ("description", "string"), ("quantity", "bigint"),
             ("invoice_date", "timestamp_ntz"), ("price", "double"), ("customer_id", "string"), ("country", "string"),
             ("source_sheet", "string")]
    values = ", ".join(f"('{c}', '{t}', {i + 1})" for i, (c, t) in enumerate(types))
    out = {}
    out["profile_shape"] = _raw_sql(
        f"""SELECT v.column_name, v.data_type, CAST(v.position AS INTEGER) AS position,
       (SELECT CAST(count(*) AS BIGINT) FROM raw) AS row_count
FROM (VALUES {values}) v(column_name, data_type, position)"""
    )
    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n, count(*) AS total FROM raw" for c, _ in types
    )
    out["null_audit"] = _raw_sql(
        f""", na AS ({unions})
SELECT column_name, CAST(n AS BIGINT) AS null_count, {half_up('n', 'total', 2, 100)} AS null_pct FROM na WHERE n > 0"""
    )
    content = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"
    out["duplicate_count"] = _raw_sql(
        f""", g AS (SELECT {content}, count(DISTINCT source_sheet) AS sheets FROM raw GROUP BY ALL)
SELECT CAST((SELECT count(*) FROM raw) AS BIGINT) AS total_rows, CAST((SELECT count(*) FROM dedup) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM raw) - (SELECT count(*) FROM dedup) AS BIGINT) AS duplicate_rows,
       CAST((SELECT count(*) FROM g WHERE sheets >= 2) AS BIGINT) AS cross_sheet_twins"""
    )
    out["cancellation_audit"] = _raw_sql(
        f"""SELECT CAST(count(*) FILTER (WHERE starts_with(upper(invoice), 'C')) AS BIGINT) AS cancelled_lines,
       CAST(count(DISTINCT invoice) FILTER (WHERE starts_with(upper(invoice), 'C')) AS BIGINT) AS cancelled_invoices,
       {half_up("count(*) FILTER (WHERE starts_with(upper(invoice), 'C'))", 'count(*)', 2, 100)} AS cancelled_pct
FROM raw"""
    )
    prof = " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS p25,
       quantile_cont({c}::DOUBLE, 0.5) AS p50, quantile_cont({c}::DOUBLE, 0.75) AS p75, max({c}::DOUBLE) AS max FROM raw"""
        for c in ("quantity", "price")
    )
    out["numeric_profile"] = _raw_sql(prof)
    out["nonpositive_counts"] = _raw_sql(
        """SELECT CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS quantity_nonpositive,
       CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS price_nonpositive,
       CAST(count(*) FILTER (WHERE quantity <= 0 AND price <= 0) AS BIGINT) AS both_nonpositive FROM raw"""
    )
    out["non_product_audit"] = _raw_sql(
        f"""SELECT r.stock_code, r.description, r.price, c.code AS charge_code, CAST(count(*) AS BIGINT) AS lines
FROM raw r JOIN charge_codes c ON upper({strip('r.stock_code')}) = c.code GROUP BY ALL"""
    )
    out["category_distribution"] = _raw_sql(
        """, g AS (SELECT country, count(*) AS lines FROM raw GROUP BY country),
r AS (SELECT *, row_number() OVER (ORDER BY lines DESC, country) AS rank, count(*) OVER () AS dc FROM g)
SELECT CAST(rank AS INTEGER) AS rank, country, CAST(lines AS BIGINT) AS lines, CAST(dc AS BIGINT) AS distinct_countries
FROM r WHERE rank <= 10"""
    )
    issues = [
        ("missing_customer_id", "(SELECT count(*) FROM raw WHERE customer_id IS NULL)"),
        ("duplicate_rows", "((SELECT count(*) FROM raw) - (SELECT count(*) FROM dedup))"),
        ("cancellations", "(SELECT count(*) FROM raw WHERE starts_with(upper(invoice), 'C'))"),
        ("quantity_nonpositive", "(SELECT count(*) FROM raw WHERE quantity <= 0)"),
        ("price_nonpositive", "(SELECT count(*) FROM raw WHERE price <= 0)"),
        ("non_product", f"(SELECT count(*) FROM raw WHERE upper({strip('stock_code')}) IN (SELECT code FROM charge_codes))"),
    ]
    iu = " UNION ALL ".join(f"SELECT '{k}' AS issue, {q} AS n" for k, q in issues)
    out["raw_quality_report"] = _raw_sql(
        f""", i AS ({iu})
SELECT issue, CAST(n AS BIGINT) AS count, {half_up('n', '(SELECT count(*) FROM raw)', 2, 100)} AS share_pct FROM i"""
    )
    tx_cols = ["invoice", "stock_code", "description", "quantity", "price", "revenue", "invoice_date",
               "invoice_date_only", "invoice_year", "invoice_month", "invoice_yearmonth", "day_of_week", "customer_id",
               "country"]
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in tx_cols)
    out["clean_profile"] = _raw_sql(
        f"""SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT invoice) AS BIGINT) AS invoices,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT stock_code) AS BIGINT) AS products,
       CAST(count(DISTINCT country) AS BIGINT) AS countries, CAST(min(invoice_date) AS DATE) AS first_date,
       CAST(max(invoice_date) AS DATE) AS last_date, CAST(sum(revenue) AS DOUBLE) AS total_revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS mean_line_revenue, CAST({nulls} AS BIGINT) AS null_cells
FROM tx"""
    )
    crit = ["invoice", "stock_code", "quantity", "price", "revenue", "invoice_date", "customer_id", "country"]
    cu = " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n FROM tx" for c in crit)
    out["critical_null_check"] = _raw_sql(
        f""", c AS ({cu})
SELECT column_name, CAST(n AS BIGINT) AS null_count, (SELECT sum(n) FROM c) = 0 AS all_clear FROM c"""
    )
    out["table_row_counts"] = _raw_sql(
        """SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM tx
UNION ALL SELECT 'orders', CAST(count(*) AS BIGINT) FROM ord
UNION ALL SELECT 'customers', CAST(count(*) AS BIGINT) FROM cust"""
    )
    out["range_validation"] = _raw_sql(
        """SELECT min(invoice_date) AS min_date, max(invoice_date) AS max_date, min(quantity) AS min_quantity,
       max(quantity) AS max_quantity, min(price) AS min_price, max(price) AS max_price,
       CAST(min(revenue) AS DOUBLE) AS min_revenue, CAST(max(revenue) AS DOUBLE) AS max_revenue FROM tx"""
    )
    out["revenue_reconciliation"] = _raw_sql(
        """, t AS (SELECT 'transactions' AS table_name, sum(revenue) AS v FROM tx
           UNION ALL SELECT 'orders', sum(order_revenue) FROM ord
           UNION ALL SELECT 'customers', sum(lifetime_revenue) FROM cust)
SELECT table_name, CAST(v AS DOUBLE) AS total_revenue, (SELECT max(v) - min(v) FROM t) < 1 AS matches FROM t"""
    )
    return out


_A = _audit_sql()
PROFILE_SHAPE_SQL = _A["profile_shape"]
NULL_AUDIT_SQL = _A["null_audit"]
DUPLICATE_COUNT_SQL = _A["duplicate_count"]
CANCELLATION_AUDIT_SQL = _A["cancellation_audit"]
NUMERIC_PROFILE_SQL = _A["numeric_profile"]
NONPOSITIVE_COUNTS_SQL = _A["nonpositive_counts"]
NON_PRODUCT_AUDIT_SQL = _A["non_product_audit"]
CATEGORY_DISTRIBUTION_SQL = _A["category_distribution"]
RAW_QUALITY_REPORT_SQL = _A["raw_quality_report"]
CLEAN_PROFILE_SQL = _A["clean_profile"]
CRITICAL_NULL_CHECK_SQL = _A["critical_null_check"]
TABLE_ROW_COUNTS_SQL = _A["table_row_counts"]
RANGE_VALIDATION_SQL = _A["range_validation"]
REVENUE_RECONCILIATION_SQL = _A["revenue_reconciliation"]
