"""Calendar fields derived from the invoice timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_date_features(df: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """Date, year, month, 'yyyy-MM' and English weekday name of the timestamp."""
    t = F.col(ts)
    return df.withColumns(
        {
            "invoice_date_only": F.to_date(t),
            "invoice_year": F.year(t),
            "invoice_month": F.month(t),
            "invoice_yearmonth": F.date_format(t, "yyyy-MM"),
            "day_of_week": F.date_format(t, "EEEE"),
        }
    )


def month_index(year, month) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)


def month_label(index) -> Column:
    """'yyyy-MM' of a month index."""
    i = F.col(index) if isinstance(index, str) else index
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))
