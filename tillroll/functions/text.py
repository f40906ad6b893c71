"""Text normalisation used by cleaning and auditing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Guest markers found in the account column instead of a real null.
GUEST_MARKERS = ("", "nan", "NaN", "None")

_EDGE_WS = r"^\s+|\s+$"


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_WS, "")


def charge_key(c) -> Column:
    """Stock code as compared with the charge-code list: stripped, upper case."""
    return F.upper(strip_ws(c))


def is_cancellation(c) -> Column:
    """Invoice number starts with C or c."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(col).startswith("C")


def is_real_customer(trimmed) -> Column:
    """A trimmed account value that identifies a customer (not a guest)."""
    col = F.col(trimmed) if isinstance(trimmed, str) else trimmed
    return col.isNotNull() & ~col.isin(*GUEST_MARKERS)
