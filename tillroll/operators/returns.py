"""Returns: cancelled units set against what the customer had bought before.

A customer's units of one product are open from the sale on. A cancellation
settles as many as are open, at its own price; the rest is unmatched, such as the
return of something bought before the data begins. What is open after each event
is a running sum that never falls below zero: with S the sum of signed units so
far, it is S - min(0, least S so far), two window aggregates.

Events of one customer and product that can't be told apart are one row with a
count, so the sorted groups grow with the calendar, not with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import MONEY, line_revenue, money
from tillroll.functions.text import is_cancellation, is_real_customer, strip_ws
from tillroll.sources.raw import LINE_COLUMNS

PAIR = ["customer_id", "stock_code"]


def sales_and_cancellations(groups: DataFrame) -> DataFrame:
    """Product lines of known customers at a price, each line of both sheets once, from the line ledger.

    `sold` tells sales from cancellations; lines that are neither (a cancellation
    that adds units, a write-off) are left out.
    """
    lines = groups.where(~F.col("_is_charge") & (F.col("price") > 0)).select(*LINE_COLUMNS).distinct()
    lines = lines.withColumn("customer_id", strip_ws("customer_id")).where(is_real_customer("customer_id"))
    cancelled = is_cancellation("invoice")
    return lines.withColumn("sold", ~cancelled).where(
        (~cancelled & (F.col("quantity") > 0)) | (cancelled & (F.col("quantity") < 0))
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Sold, cancelled and settled units with net revenue, per customer and product.

    `lines` comes from `sales_and_cancellations`. Events go by time, at equal
    times sales first, then cancellations by falling price.
    """
    sold, n = F.col("sold"), F.abs("quantity")
    events = lines.groupBy(
        *PAIR, "invoice_date", "sold", F.when(~sold, F.col("price")).alias("price"), F.when(~sold, n).alias("each")
    ).agg(F.sum(n).alias("units"), F.sum(F.when(sold, line_revenue("quantity", "price"))).alias("revenue"))

    order = [F.col("invoice_date"), F.col("sold").desc(), F.col("price").desc(), F.col("each").desc()]
    so_far = Window.partitionBy(*PAIR).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("balance", F.sum(F.when(sold, F.col("units")).otherwise(-F.col("units"))).over(so_far))
    # A cancellation settles all its units but those that push the balance to a new low below zero.
    low = F.least(F.lit(0), F.min("balance").over(so_far))
    events = events.withColumn("low", low)
    before = F.coalesce(F.lag("low").over(Window.partitionBy(*PAIR).orderBy(*order)), F.lit(0))
    events = events.withColumn("settled", F.when(~sold, F.col("units") - (before - F.col("low"))))
    # Equal cancellations settle one after another: some in full, one in part.
    full = F.floor(F.col("settled") / F.col("each"))
    refund = full * line_revenue("each", "price") + line_revenue(F.col("settled") - full * F.col("each"), "price")

    def total(value, kind="bigint"):
        return F.coalesce(F.sum(value), F.lit(0)).cast(kind)

    pairs = events.withColumn("refund", refund).groupBy(*PAIR).agg(
        total(F.when(sold, F.col("units"))).alias("sold_units"),
        total(F.when(~sold, F.col("units"))).alias("cancelled_units"),
        total("settled").alias("settled_units"),
        total("revenue", MONEY).alias("sold"),
        total("refund", MONEY).alias("refunded"),
    )
    return pairs.select(
        *PAIR, "sold_units", "cancelled_units", "settled_units",
        (F.col("cancelled_units") - F.col("settled_units")).alias("unmatched_units"),
        money("sold").alias("sold_revenue"), money("refunded").alias("refund"),
        money(F.col("sold") - F.col("refunded")).alias("net_revenue"),
    )


def _sql() -> str:
    from tillroll.functions.sqltext import strip

    columns = ", ".join(LINE_COLUMNS)
    return f"""
WITH raw AS (SELECT {columns} FROM sheet_2009_2010 UNION SELECT {columns} FROM sheet_2010_2011),
events AS (
  SELECT {strip('customer_id')} AS customer_id, stock_code, invoice_date, quantity, abs(quantity) AS n,
         CAST(CAST(price AS VARCHAR) AS DECIMAL(18,6)) AS price
  FROM raw
  WHERE {strip('customer_id')} NOT IN ('', 'nan', 'NaN', 'None') AND price > 0
    AND upper({strip('stock_code')}) NOT IN (SELECT code FROM charge_codes)
    AND CASE WHEN starts_with(upper(invoice), 'C') THEN quantity < 0 ELSE quantity > 0 END
),
sums AS (
  SELECT *, row_number() OVER w AS i, sum(quantity) OVER w AS balance FROM events
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY invoice_date, quantity > 0 DESC, price DESC, n DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
opened AS (
  SELECT *, balance - least(0, min(balance) OVER w) AS after FROM sums
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
settled AS (
  SELECT *, CASE WHEN quantity < 0 THEN coalesce(lag(after) OVER (PARTITION BY customer_id, stock_code ORDER BY i), 0) - after
            ELSE 0 END AS settled FROM opened
)
SELECT customer_id, stock_code, CAST(sum(greatest(quantity, 0)) AS BIGINT) AS sold_units,
       CAST(sum(greatest(-quantity, 0)) AS BIGINT) AS cancelled_units, CAST(sum(settled) AS BIGINT) AS settled_units,
       CAST(sum(greatest(-quantity, 0)) - sum(settled) AS BIGINT) AS unmatched_units,
       CAST(sum(round(greatest(quantity, 0) * price, 2)) AS DOUBLE) AS sold_revenue,
       CAST(sum(round(settled * price, 2)) AS DOUBLE) AS refund,
       CAST(sum(round(greatest(quantity, 0) * price, 2)) - sum(round(settled * price, 2)) AS DOUBLE) AS net_revenue
FROM settled GROUP BY customer_id, stock_code"""


# Reference SQL (DuckDB): every line an event of its own.
MATCH_CANCELLATIONS_SQL = _sql()
