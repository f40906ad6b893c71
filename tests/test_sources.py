"""Raw files of other spellings and formats, bad files among good ones, and sources that change."""

import random

import pytest
from frames import CHARGE_CODES, line, ts, write_source
from pyspark.sql import functions as F

from tillroll.functions.numeric import line_revenue
from tillroll.plans import jobs
from tillroll.plans import queries as Q
from tillroll.sources.raw import (
    CHARGE_CODE_SCHEMA, SHEET_SCHEMA, RetailSource, SchemaMismatch, import_exports, load_raw_sheets, read_declared,
    standard_name, write_delimited,
)

EXPORT_HEADERS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
LINES = [
    line("00123", "10001", 2, ts(2010, 1, 4, 9), 2.5, "007", desc=' "BIG", BOX '),
    line("C124", "10002A", -1, ts(2010, 1, 5, 9, 30), 1.0, None, desc=None),
]


def test_headers_become_snake_case():
    assert [standard_name(h) for h in EXPORT_HEADERS] == [f.name for f in SHEET_SCHEMA.fields]


def test_exported_csv_loads_with_ids_as_text(spark, tmp_path):
    sheet = spark.createDataFrame(LINES, SHEET_SCHEMA).toDF(*EXPORT_HEADERS)
    options = {"header": True, "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name in ("sheet_2009_2010", "sheet_2010_2011"):
        sheet.write.options(**options).csv(str(tmp_path / f"{name}.csv"))
    rows = load_raw_sheets(spark, RetailSource(str(tmp_path), ".csv")).collect()
    assert sorted((tuple(r)[:8] for r in rows), key=str) == sorted(LINES * 2, key=str)


def test_csv_with_a_wrong_value_or_header_is_rejected(spark, tmp_path):
    head = ",".join(EXPORT_HEADERS)
    for name, header, quantity in (("value", head, "many"), ("header", head.replace("Customer ID", "Client"), "1")):
        folder = tmp_path / name
        folder.mkdir()
        (folder / "sheet_2009_2010.csv").write_text(f"{header}\n1,2,X,{quantity},2010-01-04 09:00:00,2.5,7,France\n")
        with pytest.raises(Exception):
            RetailSource(str(folder), ".csv").sheet(spark, "sheet_2009_2010").collect()


def test_one_bad_file_among_many_is_always_rejected(spark, tmp_path):
    good = spark.createDataFrame(LINES, SHEET_SCHEMA)
    good.repartition(6).write.parquet(str(tmp_path / "sheet"))
    assert read_declared(spark, str(tmp_path / "sheet"), SHEET_SCHEMA).count() == 2
    good.drop("customer_id").coalesce(1).write.mode("append").parquet(str(tmp_path / "sheet"))
    with pytest.raises(SchemaMismatch):
        read_declared(spark, str(tmp_path / "sheet"), SHEET_SCHEMA)


def test_reports_and_jobs_follow_a_source_that_grows(spark, tmp_path):
    folder = write_source(spark, str(tmp_path), LINES[:1], [])
    first = Q._wh(spark, folder)
    assert Q.build_transactions(spark, folder).count() == 1
    assert {r.dataset: r.row_count for r in jobs.refresh_reports(spark, folder).collect()}["transactions"] == 1
    assert Q._wh(spark, folder) is first
    more = spark.createDataFrame([line("125", "10003", 1, ts(2010, 2, 4, 9), 1.0, "8")], SHEET_SCHEMA)
    more.write.mode("append").parquet(f"{folder}/sheet_2009_2010.parquet")
    assert Q.build_transactions(spark, folder).count() == 2
    assert {r.dataset: r.row_count for r in jobs.refresh_reports(spark, folder).collect()}["transactions"] == 2
    manifest = {r.dataset: r for r in jobs.export_manifest(spark, folder).collect()}
    assert len(manifest) == 12 and manifest["transactions"].rows == 2 and manifest["transactions"].size_kb > 0


def test_written_tables_are_found_again(spark, tmp_path):
    from tillroll.plans import warehouse

    folder = write_source(spark, str(tmp_path), LINES, [])
    files = sorted(Q._wh(spark, folder).transactions.inputFiles())
    warehouse._MEMO.clear()  # as in a new session
    assert sorted(Q._wh(spark, folder).transactions.inputFiles()) == files
    assert {r.reason for r in Q.cleaning_rejects(spark, folder).collect()} == {"cancellations"}


def test_revenue_uses_all_decimals_of_a_price(spark):
    df = spark.createDataFrame([(1000000, 0.0000005), (3, 1.115)], "quantity long, price double")
    assert [float(r[0]) for r in df.select(line_revenue("quantity", "price")).collect()] == [0.5, 3.35]


def test_charge_codes_are_text(spark, tmp_path):
    spark.createDataFrame(CHARGE_CODES, CHARGE_CODE_SCHEMA).write.parquet(str(tmp_path / "charge_codes.parquet"))
    assert RetailSource(str(tmp_path)).charge_codes(spark).where(F.col("code") == "POST").count() == 1


def test_exports_come_back_unchanged_in_any_column_order(spark, tmp_path):
    rng, pieces = random.Random(4), ['"', "\\", ",", "\n", "\r\n", "\r", " ", "\t", "é", "nan", "007", "#", "'", '""', ";", "x"]

    def text():
        return rng.choice([None, "", "".join(rng.choice(pieces) for _ in range(rng.randint(1, 6)))])

    rows = [
        (str(i), text() or "1", text(), rng.randint(-9, 2**40), ts(2010, 1, 4, 9, i % 60, 1, i), rng.choice([0.1, 1e-7, -3.0]), text(), "x")
        for i in range(400)
    ]
    sheet = spark.createDataFrame(rows + rows[:5], SHEET_SCHEMA).toDF(*EXPORT_HEADERS)
    files = {"first": str(tmp_path / "a"), "second": str(tmp_path / "b")}
    write_delimited(sheet, files["first"])
    write_delimited(sheet.select(*reversed(EXPORT_HEADERS)), files["second"])
    found = import_exports(spark, files)
    assert found.columns == [f.name for f in SHEET_SCHEMA.fields] + ["source_sheet"]
    for name in files:
        got = [tuple(r)[:8] for r in found.where(F.col("source_sheet") == name).collect()]
        assert sorted(got, key=repr) == sorted(rows + rows[:5], key=repr)


def test_an_export_without_a_heading_is_refused(spark, tmp_path):
    sheet = spark.createDataFrame(LINES, SHEET_SCHEMA).toDF(*EXPORT_HEADERS)
    write_delimited(sheet.drop("Customer ID"), str(tmp_path / "a"))
    with pytest.raises(SchemaMismatch):
        import_exports(spark, {"a": str(tmp_path / "a")})
