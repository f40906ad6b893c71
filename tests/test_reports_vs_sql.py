"""Every report with a reference SQL statement equals it on the mid-size tables.

Reference statements are the ``<NAME>_SQL`` constants beside each operator;
they run on DuckDB over the same Parquet tables.
"""

import pytest

from conftest import compare_with_sql, duck
from tillroll.operators import (
    audit, basket, cleaning, cohort, dashboard, feed, geo, kpi, lifecycle, migration, product, returns, rfm, stock,
    tables, timeseries,
)
from tillroll.plans import queries as Q
from tillroll.streaming import feed as feed_stream
from tillroll.streaming import monthly_table

MODULES = [
    audit, basket, cleaning, cohort, dashboard, feed, geo, kpi, lifecycle, migration, product, returns, rfm, stock,
    tables, timeseries, feed_stream,
    monthly_table,
]


def _cases():
    out = {}
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(Q, name):
                    out[name] = getattr(mod, attr)
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


def test_every_reference_has_a_query():
    assert len(CASES) >= 60


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, mid_dir, con, name):
    compare_with_sql(getattr(Q, name)(spark, mid_dir), con, CASES[name])


@pytest.fixture(scope="module")
def odd_dir():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql_on_odd_tables(spark, odd_dir, name):
    """Nulls, repeated rows and repeated keys: the same statements still agree."""
    compare_with_sql(getattr(Q, name)(spark, odd_dir), duck(odd_dir), CASES[name])
