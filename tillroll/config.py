"""Business parameters shared by the operators.

Nothing in the operators hard-codes a reference date, a home market or a year;
they read it from a Config so the same code serves any data set.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Config:
    # Point in time recency is measured to (one day after the last sheet day).
    ref_time: dt.datetime = dt.datetime(2011, 12, 10, 0, 0, 0)
    # Home market for the international views.
    home_country: str = "United Kingdom"
    # The two full calendar years compared year over year.
    yoy_years: tuple[int, ...] = (2010, 2011)
    # Retention months kept by the capped cohort report.
    max_cohort_month: int = 12
    # Row cap of the product report, and of the shorter top lists.
    product_top_n: int = 200
    top_n: int = 20
    top_product_months_n: int = 10
    # International lifetime-value view: repeat threshold, market size, length.
    intl_min_orders: int = 2
    intl_min_customers: int = 5
    intl_top_n: int = 15
    # Heatmap: minimum number of filled month cells per cohort row.
    heatmap_min_cells: int = 3
    # Years shown by the dashboard year slicer.
    slice_years: tuple[int, ...] = (2011,)
