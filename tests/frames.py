"""Small hand-made raw tables for edge cases (all rows invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.raw import CHARGE_CODE_SCHEMA, FEED_SCHEMA, SHEET_SCHEMA

# The ten canonical charge codes of the code list.
CHARGE_CODES = [
    ("POST", "POSTAGE"), ("D", "DISCOUNT"), ("C2", "CARRIAGE"), ("M", "MANUAL ENTRY"), ("BANK CHARGES", "BANK FEE"),
    ("PADS", "PAD SET FEE"), ("DOT", "WEB ORDER POSTAGE"), ("CRUK", "CHARITY COMMISSION"), ("S", "SAMPLES"),
    ("ADJUST", "ACCOUNT ADJUSTMENT"),
]


def ts(*a) -> dt.datetime:
    return dt.datetime(*a)


def line(invoice, code, qty, when, price, cust, country="United Kingdom", desc="MADE UP ITEM"):
    return (invoice, code, desc, qty, when, price, cust, country)


def write_source(spark: SparkSession, folder: str, sheet_a, sheet_b, feed=()) -> str:
    """Write a two-sheet source (and optional feed) as Parquet below folder."""
    spark.createDataFrame(sheet_a, SHEET_SCHEMA).write.mode("overwrite").parquet(f"{folder}/sheet_2009_2010.parquet")
    spark.createDataFrame(sheet_b, SHEET_SCHEMA).write.mode("overwrite").parquet(f"{folder}/sheet_2010_2011.parquet")
    spark.createDataFrame(CHARGE_CODES, CHARGE_CODE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/charge_codes.parquet")
    spark.createDataFrame(list(feed), FEED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/invoice_feed.parquet")
    return folder


def frame(spark: SparkSession, rows, schema=SHEET_SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema)
