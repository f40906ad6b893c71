"""Product performance and top lists.

Products (stock codes as written) are a bounded dimension: the catalogue does
not grow with the line volume. A top list is chosen first, by the one measure
that orders it (Spark's distributed take-ordered); the other measures, distinct
counts among them, are taken over the lines of the listed products only.
Shares of all revenue divide by one total, broadcast to the rows of the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, exact_price, money, pct, ratio
from tillroll.functions.sqltext import half_up, strip, with_clean_tables
from tillroll.functions.text import charge_key, strip_ws
from tillroll.operators.cleaning import deal_out
from tillroll.operators.scalars import attach_row, combine_rows


def product_measures(tx: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per stock_code: description, orders, quantity, revenue, mean price, reach.

    Sums are added up by spelling first, so that names are compared in a catalogue,
    not in lines. Orders and customers are counted apart: counted in one pass with
    the rest, all lines of a scan task would be sorted in its memory.
    """
    spelled = tx.groupBy("stock_code", "description").agg(
        F.sum("quantity").alias("total_quantity"), F.sum("revenue").alias("rev"), F.sum(exact_price("price")).alias("_price_sum"),
        F.count(F.lit(1)).alias("_lines"),
    )
    sums = spelled.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("rev").cast(MONEY).alias("rev"),
        ratio(F.sum("_price_sum"), F.sum("_lines"), 2, num_scale=10).alias("avg_unit_price"),
    )
    orders = deal_out(tx.select("stock_code", "invoice"), ["invoice"], tasks).distinct()
    buyers = deal_out(tx.select("stock_code", "customer_id"), ["customer_id", "stock_code"], tasks).distinct()
    parts = [
        sums,
        orders.groupBy("stock_code").agg(F.count("invoice").alias("orders")),
        buyers.groupBy("stock_code").agg(F.count("customer_id").alias("distinct_customers")),
    ]
    return combine_rows(*parts, by=["stock_code"])


def build_products(tx: DataFrame, customer_products: DataFrame) -> DataFrame:
    """Product master: one row per product, whatever case and white space its code and text were keyed in.

    The name is the plain form (upper case, single spaces) that most lines carry,
    ties by the smallest. Lines are first added up by spelling, so the choice of a
    name works on a catalogue, not on lines. Revenue is DECIMAL.
    """
    code = charge_key("stock_code").alias("product_code")
    spelled = tx.groupBy(code, "description").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("invoice_date_only").alias("first_sold"),
        F.max("invoice_date_only").alias("last_sold"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("revenue").alias("revenue"),
    )
    plain = F.nullif(strip_ws(F.regexp_replace(F.upper("description"), r"\s+", " ")), F.lit(""))
    named = spelled.groupBy("product_code", plain.alias("plain")).agg(
        F.count("description").alias("spellings"), F.sum("lines").alias("lines"), F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.sum("revenue").alias("revenue"),
    )
    most = F.min(F.when(F.col("plain").isNotNull(), F.struct((-F.col("lines")).alias("order"), "plain")))
    products = named.groupBy("product_code").agg(
        most["plain"].alias("name"),
        F.sum("spellings").alias("spellings"),
        F.sum("lines").alias("lines"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )
    reach = customer_products.select(code, "customer_id").distinct().groupBy(F.col("product_code").alias("code"))
    reach = reach.agg(F.count("customer_id").alias("customers"))
    return products.join(reach, F.col("product_code").eqNullSafe(F.col("code")), "left").select(
        "product_code", "name", "spellings", "lines", F.coalesce("customers", F.lit(0)).alias("customers"),
        "first_sold", "last_sold", "min_price", "max_price", "revenue",
    )


def revenue_change_by_product(tx: DataFrame, year_before: int = 2010, year_after: int = 2011) -> DataFrame:
    """Why a product's revenue changed between two years: units sold, price, or entering or leaving the range.

    The three effects of a row add up to its change, to the cent.
    """
    def of(year, value, kind):
        return F.coalesce(F.sum(F.when(F.col("invoice_year") == year, F.col(value))), F.lit(0)).cast(kind)

    sold = tx.where(F.col("invoice_year").isin(year_before, year_after))
    years = sold.groupBy(charge_key("stock_code").alias("product_code")).agg(
        of(year_before, "quantity", "bigint").alias("units_before"),
        of(year_after, "quantity", "bigint").alias("units_after"),
        of(year_before, "revenue", MONEY).alias("before"),
        of(year_after, "revenue", MONEY).alias("after"),
    )
    both = (F.col("units_before") > 0) & (F.col("units_after") > 0)
    change = F.col("after") - F.col("before")
    # In whole cents times units, halves away from zero: the quotient is exact however many units there are.
    gained = "CAST(before * 100 AS DECIMAL(18,0)) * CAST(units_after - units_before AS DECIMAL(15,0))"
    cents = F.expr(f"sign({gained}) * ((2 * abs({gained}) + units_before) div (2 * units_before))")
    years = years.withColumn("volume", F.when(both, (cents.cast("decimal(16,0)") / 100).cast(MONEY)).otherwise(F.lit(0).cast(MONEY)))
    return years.select(
        "product_code", "units_before", "units_after", money("before").alias("revenue_before"), money("after").alias("revenue_after"),
        money("volume").alias("volume_effect"),
        money(F.when(both, change - F.col("volume")).otherwise(0)).alias("price_effect"),
        money(F.when(both, 0).otherwise(change)).alias("range_effect"),
    )


def _top_lines(tx: DataFrame, measure: Column, n: int) -> DataFrame:
    """Lines of the n products with the greatest measure, ties by code; the list of n is broadcast."""
    top = tx.groupBy("stock_code").agg(measure.alias("_by")).orderBy(F.col("_by").desc(), "stock_code").limit(n)
    listed = F.broadcast(top.select(F.col("stock_code").alias("_code")))
    return tx.join(listed, F.col("stock_code").eqNullSafe(F.col("_code")), "left_semi")


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def product_performance(tx: DataFrame, n: int = 200, tasks: int | None = None) -> DataFrame:
    m = product_measures(_top_lines(tx, F.sum("revenue"), n), tasks)
    top = _ranked(m, [F.col("rev").desc(), F.col("stock_code").asc()], n)
    # Share of all revenue: one total, attached to the n rows of the top list.
    total = tx.agg(F.sum("revenue").cast(MONEY).alias("_all"))
    top = attach_row(top, total).withColumn("revenue_share_pct", pct("rev", "_all", 3))
    return top.select(
        "rank", "stock_code", "description", "orders", "total_quantity", money("rev").alias("total_revenue"),
        "avg_unit_price", "distinct_customers", "revenue_share_pct",
    )


def top_products_reach(tx: DataFrame, n: int = 20, tasks: int | None = None) -> DataFrame:
    m = product_measures(_top_lines(tx, F.count_distinct("customer_id"), n), tasks)
    top = _ranked(m, [F.col("distinct_customers").desc(), F.col("stock_code").asc()], n)
    return top.select(
        "rank", "stock_code", "description", "distinct_customers", "orders", "total_quantity",
        money("rev").alias("total_revenue"), "avg_unit_price",
    )


def top_product_monthly(tx: DataFrame, n: int = 10) -> DataFrame:
    """Monthly orders and revenue of the n products with most revenue.

    The top list has at most n rows, so the semi-join broadcasts it.
    """
    totals = tx.groupBy("stock_code").agg(F.sum("revenue").alias("rev"))
    top = totals.orderBy(F.col("rev").desc(), F.col("stock_code").asc()).limit(n).select("stock_code")
    lines = tx.join(F.broadcast(top), "stock_code", "left_semi")
    return lines.groupBy(F.col("invoice_yearmonth").alias("period"), "stock_code").agg(
        F.max("description").alias("description"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("revenue").cast(MONEY).cast("double").alias("monthly_revenue"),
    )


_PRODUCT_CTE = f"""
, pm AS (
  SELECT stock_code, max(description) AS description, CAST(count(DISTINCT invoice) AS BIGINT) AS orders,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(revenue) AS rev,
         {half_up('sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(18,6)))', 'count(*)', 2)} AS avg_unit_price,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_customers
  FROM tx GROUP BY stock_code
),
pr AS (SELECT *, {half_up('rev', 'sum(rev) OVER ()', 3, 100)} AS revenue_share_pct,
              CAST(row_number() OVER (ORDER BY rev DESC, stock_code) AS INTEGER) AS rank,
              CAST(row_number() OVER (ORDER BY distinct_customers DESC, stock_code) AS INTEGER) AS reach_rank
       FROM pm)"""

PRODUCT_PERFORMANCE_SQL = with_clean_tables(
    _PRODUCT_CTE
    + """
SELECT rank, stock_code, description, orders, total_quantity, CAST(rev AS DOUBLE) AS total_revenue,
       avg_unit_price, distinct_customers, revenue_share_pct FROM pr WHERE rank <= 200"""
)
TOP_PRODUCTS_REVENUE_SQL = PRODUCT_PERFORMANCE_SQL.replace("WHERE rank <= 200", "WHERE rank <= 20")
TOP_PRODUCTS_REACH_SQL = with_clean_tables(
    _PRODUCT_CTE
    + """
SELECT reach_rank AS rank, stock_code, description, distinct_customers, orders, total_quantity,
       CAST(rev AS DOUBLE) AS total_revenue, avg_unit_price FROM pr WHERE reach_rank <= 20"""
)
TOP_PRODUCT_MONTHLY_SQL = with_clean_tables(
    """
, top AS (SELECT stock_code FROM tx GROUP BY stock_code ORDER BY sum(revenue) DESC, stock_code LIMIT 10)
SELECT invoice_yearmonth AS period, stock_code, max(description) AS description,
       CAST(count(DISTINCT invoice) AS BIGINT) AS orders, CAST(sum(revenue) AS DOUBLE) AS monthly_revenue
FROM tx WHERE stock_code IN (SELECT stock_code FROM top) GROUP BY 1, 2"""
)


_CODE = f"upper({strip('stock_code')})"

# Reference SQL (DuckDB) of the product master and of the change between two years.
BUILD_PRODUCTS_SQL = with_clean_tables(
    f"""
, plain AS (SELECT {_CODE} AS product_code, *,
                   nullif(trim(regexp_replace(upper(description), '\\s+', ' ', 'g')), '') AS plain FROM tx),
names AS (SELECT product_code, plain, row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, plain) AS i
          FROM plain WHERE plain IS NOT NULL GROUP BY 1, 2)
SELECT p.product_code, any_value(n.plain) AS name, CAST(count(DISTINCT p.description) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT p.customer_id) AS BIGINT) AS customers,
       min(p.invoice_date_only) AS first_sold, max(p.invoice_date_only) AS last_sold, min(p.price) AS min_price,
       max(p.price) AS max_price, CAST(sum(p.revenue) AS DOUBLE) AS revenue
FROM plain p LEFT JOIN names n ON n.product_code = p.product_code AND n.i = 1 GROUP BY p.product_code"""
)
REVENUE_CHANGE_BY_PRODUCT_SQL = with_clean_tables(
    f"""
, y AS (SELECT {_CODE} AS product_code,
               CAST(coalesce(sum(quantity) FILTER (WHERE invoice_year = 2010), 0) AS BIGINT) AS u0,
               CAST(coalesce(sum(quantity) FILTER (WHERE invoice_year = 2011), 0) AS BIGINT) AS u1,
               coalesce(sum(revenue) FILTER (WHERE invoice_year = 2010), 0) AS r0,
               coalesce(sum(revenue) FILTER (WHERE invoice_year = 2011), 0) AS r1
        FROM tx WHERE invoice_year IN (2010, 2011) GROUP BY 1),
v AS (SELECT *, u0 > 0 AND u1 > 0 AS kept, CAST({half_up('r0 * (u1 - u0)', 'u0', 2)} AS DECIMAL(18,2)) AS volume FROM y)
SELECT product_code, u0 AS units_before, u1 AS units_after, CAST(r0 AS DOUBLE) AS revenue_before, CAST(r1 AS DOUBLE) AS revenue_after,
       CASE WHEN kept THEN CAST(volume AS DOUBLE) ELSE 0.0 END AS volume_effect,
       CASE WHEN kept THEN CAST(r1 - r0 - volume AS DOUBLE) ELSE 0.0 END AS price_effect,
       CASE WHEN kept THEN 0.0 ELSE CAST(r1 - r0 AS DOUBLE) END AS range_effect
FROM v"""
)
