import pytest

from conftest import compare_with_sql, duck
from tillroll.operators import cohort
from tillroll.plans import queries as Q

CASES = [
    ("cohort_retention_full", cohort.COHORT_RETENTION_FULL_SQL),
    ("cohort_retention", cohort.COHORT_RETENTION_SQL),
    ("cohort_avg_curve", cohort.COHORT_AVG_CURVE_SQL),
    ("cohort_avg_curve_full", cohort.COHORT_AVG_CURVE_FULL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_cohort_matches_sql(spark, mid_dir, name, sql):
    df = getattr(Q, name)(spark, mid_dir)
    compare_with_sql(df, duck(mid_dir), sql)


def test_month_zero_is_full(spark, small_dir):
    rows = Q.cohort_retention_full(spark, small_dir).filter("month_number = 0").collect()
    assert rows and all(r.retention_rate == 100.0 and r.active_customers == r.cohort_size for r in rows)
