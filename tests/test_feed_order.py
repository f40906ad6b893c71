"""The feed ledger does not depend on the order in which copies of a line arrive."""

import datetime as dt

import pytest

from tillroll.sources.raw import LINE_COLUMNS
from tillroll.streaming.feed import FeedIngest, accepted_lines


@pytest.mark.parametrize("hours", [(9, 12, 15), (15, 12, 9), (12, 9, 15)])
def test_earliest_load_time_is_kept_in_any_order(spark, tmp_path, hours):
    codes = spark.createDataFrame([("POST", "postage")], "code string, meaning string")
    ingest = FeedIngest(spark, codes, str(tmp_path / "ledger"), str(tmp_path / "monthly"))
    line = {
        "invoice": "600001", "stock_code": "22423", "description": "CAKE STAND", "quantity": 2,
        "invoice_date": dt.datetime(2012, 1, 5, 8, 0), "price": 4.5, "customer_id": "17000", "country": "France",
    }
    for epoch, hour in enumerate(hours):
        loaded = dt.datetime(2012, 1, 5, hour, 0)
        schema = ("invoice string, stock_code string, description string, quantity long, invoice_date timestamp_ntz, "
                  "price double, customer_id string, country string, loaded_at timestamp_ntz")
        ingest.process(spark.createDataFrame([tuple(line[c] for c in schema_names(schema)) + (loaded,)], schema), epoch)
    rows = accepted_lines(spark.read.parquet(str(tmp_path / "ledger"))).collect()
    assert [r.first_loaded_at.hour for r in rows] == [9]
    monthly = spark.read.parquet(str(tmp_path / "monthly")).collect()
    assert [(r.total_orders, r.total_revenue) for r in monthly] == [(1, 9.0)]


def schema_names(schema):
    names = [part.split()[0] for part in schema.split(", ")][:-1]
    assert sorted(names) == sorted(LINE_COLUMNS)
    return names
