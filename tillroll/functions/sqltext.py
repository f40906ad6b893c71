"""DuckDB SQL text shared by the reference queries that test the operators.

Each reference query is an independent statement of what an operator
returns, written against the raw tables registered as views under their own
names. Ratios are rounded half away from zero with integer arithmetic, so the
reference does not depend on floating-point division.
"""

from __future__ import annotations


def half_up(num: str, den: str, digits: int, factor: int = 1) -> str:
    """SQL for round(factor * num / den, digits), half away from zero, as DOUBLE."""
    n = f"CAST(round(({num}) * 1000) AS HUGEINT)"
    d = f"CAST(round(({den}) * 1000) AS HUGEINT)"
    scale = factor * 10**digits
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"sign({n}) * ((2 * abs({n}) * {scale} + {d}) // (2 * {d})) END)::DOUBLE / {10**digits}"
    )


STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def strip(col: str) -> str:
    return STRIP.format(c=col)


# The raw union, the six cleaning steps and the three clean tables, as CTEs.
# Customer recency is measured to {ref} (a TIMESTAMP literal).
CLEAN_TABLES_CTES = f"""
raw AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         'sheet_2009_2010' AS source_sheet FROM sheet_2009_2010
  UNION ALL
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         'sheet_2010_2011' AS source_sheet FROM sheet_2010_2011
),
dedup AS (SELECT DISTINCT * FROM raw),
clean AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price,
         {strip('customer_id')} AS customer_id, country
  FROM dedup
  WHERE NOT starts_with(upper(invoice), 'C')
    AND {strip('customer_id')} NOT IN ('', 'nan', 'NaN', 'None')
    AND quantity > 0
    AND price > 0
    AND upper({strip('stock_code')}) NOT IN (SELECT code FROM charge_codes)
),
tx AS (
  SELECT invoice, stock_code, description, quantity, price,
         round(quantity * CAST(CAST(price AS VARCHAR) AS DECIMAL(18,6)), 2) AS revenue,
         invoice_date, CAST(invoice_date AS DATE) AS invoice_date_only,
         CAST(year(invoice_date) AS INTEGER) AS invoice_year,
         CAST(month(invoice_date) AS INTEGER) AS invoice_month,
         strftime(invoice_date, '%Y-%m') AS invoice_yearmonth,
         dayname(invoice_date) AS day_of_week, customer_id, country
  FROM clean
),
ord AS (
  SELECT invoice, customer_id, country, min(invoice_date) AS invoice_date, invoice_date_only,
         invoice_year, invoice_month, invoice_yearmonth, day_of_week,
         CAST(count(*) AS BIGINT) AS line_item_count,
         CAST(count(DISTINCT stock_code) AS BIGINT) AS distinct_products,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(revenue) AS order_revenue
  FROM tx
  GROUP BY invoice, customer_id, country, invoice_date_only, invoice_year, invoice_month,
           invoice_yearmonth, day_of_week
),
cust AS (
  SELECT customer_id, country,
         min(invoice_date_only) AS first_purchase_date, max(invoice_date_only) AS last_purchase_date,
         CAST(count(DISTINCT invoice) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT invoice_yearmonth) AS BIGINT) AS active_months,
         CAST(count(DISTINCT stock_code) AS BIGINT) AS total_products,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         sum(revenue) AS lifetime_revenue,
         {half_up('sum(revenue)', 'count(DISTINCT invoice)', 2)} AS avg_order_value,
         CAST(date_sub('day', max(invoice_date), {{ref}}) AS BIGINT) AS recency_days
  FROM tx
  GROUP BY customer_id, country
)"""

DEFAULT_REF = "TIMESTAMP '2011-12-10 00:00:00'"


def with_clean_tables(body: str, ref: str = DEFAULT_REF) -> str:
    """A full statement: the clean-table CTEs followed by more CTEs or a SELECT.

    ``body`` either starts with ', name AS (...)' to add CTEs or is the final
    SELECT.
    """
    prefix = "WITH" + CLEAN_TABLES_CTES.replace("{ref}", ref)
    if body.lstrip().startswith(","):
        return prefix + body
    return prefix + "\n" + body


# Distinct feed lines with first arrival, cleaned by steps 2-6, as CTE ``ftx``.
FEED_CTES = f"""
feed_lines AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         min(loaded_at) AS first_loaded_at
  FROM invoice_feed GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
),
fclean AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price,
         {strip('customer_id')} AS customer_id, country, first_loaded_at
  FROM feed_lines
  WHERE NOT starts_with(upper(invoice), 'C')
    AND {strip('customer_id')} NOT IN ('', 'nan', 'NaN', 'None')
    AND quantity > 0 AND price > 0
    AND upper({strip('stock_code')}) NOT IN (SELECT code FROM charge_codes)
),
ftx AS (
  SELECT invoice, stock_code, description, quantity, price,
         round(quantity * CAST(CAST(price AS VARCHAR) AS DECIMAL(18,6)), 2) AS revenue,
         invoice_date, CAST(invoice_date AS DATE) AS invoice_date_only,
         CAST(year(invoice_date) AS INTEGER) AS invoice_year, CAST(month(invoice_date) AS INTEGER) AS invoice_month,
         strftime(invoice_date, '%Y-%m') AS invoice_yearmonth, dayname(invoice_date) AS day_of_week,
         customer_id, country, first_loaded_at
  FROM fclean
)"""
