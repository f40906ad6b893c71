"""How many units of each product to keep for the weeks to come.

The history before the cutoff is cut into windows as long as the horizon. What a
product sold in each of them, nothing included, is its own record of demand, and the
stock level is the quantile of that record that should suffice. Any line counts,
also one without a customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sqltext import strip
from tillroll.functions.text import charge_key, is_cancellation
from tillroll.operators.cleaning import deal_out
from tillroll.operators.scalars import attach_row
from tillroll.sources.raw import LINE_COLUMNS

CUTOFF = dt.datetime(2011, 10, 15)
HORIZON_DAYS = 56
SERVICE = 0.9


def sold_lines(groups: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sold product lines of all buyers, guests too, each line of both sheets once, from the line ledger."""
    sold = ~is_cancellation("invoice") & (F.col("quantity") > 0) & (F.col("price") > 0) & ~F.col("_is_charge")
    return deal_out(groups.where(sold).select(*LINE_COLUMNS), ["invoice"], tasks).distinct()


def stock_levels(
    lines: DataFrame, cutoff: dt.datetime = CUTOFF, horizon_days: int = HORIZON_DAYS, service: float = SERVICE
) -> DataFrame:
    """Stock level of each product sold before the cutoff, with the units sold in the horizon before and after it.

    `stock_level` is the `service` quantile, interpolated, of the units sold in the whole windows
    before the cutoff; a history shorter than one window counts as one. Later lines don't touch it.
    """
    length = horizon_days * 86_400_000_000
    before = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.lit(str(cutoff)).cast("timestamp_ntz"))
    # Window 1 ends at the cutoff, window 0 begins there.
    dated = lines.select(charge_key("stock_code").alias("product_code"), "quantity", F.ceil(before / length).alias("window"), before.alias("before"))
    dated = dated.where("window >= 0")
    units = dated.groupBy("product_code", "window").agg(F.sum("quantity").alias("units"), F.max("before").alias("before"))

    whole = units.agg(F.greatest(F.floor(F.max("before") / length), F.lit(1)).cast("int").alias("windows"))
    of_product = attach_row(units, whole).groupBy("product_code", "windows").agg(
        F.coalesce(F.sum(F.when(F.col("window") == 1, F.col("units"))), F.lit(0)).alias("recent_units"),
        F.coalesce(F.sum(F.when(F.col("window") == 0, F.col("units"))), F.lit(0)).alias("units_needed"),
        F.sort_array(F.collect_list(F.when(F.col("window").between(1, F.col("windows")), F.col("units")))).alias("sold"),
        F.max("window").alias("oldest"),
    )
    idle = F.array_repeat(F.lit(0).cast("long"), F.col("windows") - F.size("sold"))
    place = (F.col("windows") - 1) * F.lit(service)
    low = F.floor(place).cast("int")
    ranked = of_product.where("oldest > 0").withColumn("sold", F.concat(idle, "sold"))
    below, above = F.get("sold", low), F.get("sold", F.ceil(place).cast("int"))
    return ranked.select("product_code", "recent_units", "units_needed", (below + (place - low) * (above - below)).alias("stock_level"))


def forecast_losses(levels: DataFrame, service: float = SERVICE) -> DataFrame:
    """One row: what the stock levels cost against the units needed, and what repeating the recent units would have.

    A missing unit costs `service`, a surplus one 1 - `service`.
    """

    def loss(forecast: str):
        missing = F.col("units_needed") - F.col(forecast)
        return F.sum(F.when(missing > 0, service * missing).otherwise((service - 1) * missing))

    return levels.agg(loss("stock_level").alias("loss"), loss("recent_units").alias("loss_of_recent_units"))


# --- reference SQL ---------------------------------------------------------------

STOCK_LEVELS_SQL = f"""
WITH raw AS (SELECT * FROM sheet_2009_2010 UNION SELECT * FROM sheet_2010_2011),
sold AS (
  SELECT upper({strip('stock_code')}) AS code, quantity AS q, invoice_date AS t FROM raw
  WHERE NOT starts_with(upper(invoice), 'C') AND quantity > 0 AND price > 0
    AND upper({strip('stock_code')}) NOT IN (SELECT code FROM charge_codes)
),
spans AS (
  SELECT k, TIMESTAMP '{CUTOFF}' - k * INTERVAL {HORIZON_DAYS} DAY AS a, TIMESTAMP '{CUTOFF}' - (k - 1) * INTERVAL {HORIZON_DAYS} DAY AS b
  FROM generate_series(0, 1000) s(k)
  WHERE k <= 1 OR a >= (SELECT min(t) FROM sold)
),
products AS (SELECT DISTINCT code FROM sold WHERE t < TIMESTAMP '{CUTOFF}'),
record AS (
  SELECT p.code, k, coalesce(sum(q), 0) AS units
  FROM products p CROSS JOIN spans LEFT JOIN sold ON sold.code = p.code AND t >= a AND t < b
  GROUP BY p.code, k
)
SELECT code AS product_code, CAST(sum(units) FILTER (k = 1) AS BIGINT) AS recent_units,
       CAST(sum(units) FILTER (k = 0) AS BIGINT) AS units_needed,
       quantile_cont(CAST(units AS DOUBLE), {SERVICE}) FILTER (k > 0) AS stock_level
FROM record GROUP BY code"""
