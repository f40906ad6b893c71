"""Readers for the raw invoice tables.

Every table is read against a declared schema. A file whose columns or types
differ is rejected before any job runs, instead of being silently coerced:
account numbers, invoice numbers and product codes must stay text. Headers may
be spelled as exports spell them (`Customer ID`, `StockCode`).
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_FIELDS = [
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
]
LINE_COLUMNS = [f.name for f in LINE_FIELDS]

SHEET_SCHEMA = T.StructType(LINE_FIELDS)
FEED_SCHEMA = T.StructType(
    LINE_FIELDS
    + [T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())]
)
CHARGE_CODE_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("meaning", T.StringType())]
)

# The two yearly exports, in period order.
SHEET_NAMES = ("sheet_2009_2010", "sheet_2010_2011")
FEED_NAME = "invoice_feed"
CHARGE_CODES_NAME = "charge_codes"

FOOTERS_AT_ONCE = 16
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Quoted line breaks keep a file from being split, so one task reads all of it: no file gets more lines than this.
LINES_A_FILE = 250_000
# What the reader takes a field without quotes or content for, so that a quoted empty text stays a text.
NO_VALUE = "\ue000null\ue000"


class SchemaMismatch(ValueError):
    """A source file does not carry the declared columns and types."""


def check_schema(df: DataFrame, expected: T.StructType, where: str) -> DataFrame:
    """Fail unless df has exactly the expected column names and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        raise SchemaMismatch(
            f"{where}: expected {[(n, t.simpleString()) for n, t in want]}, "
            f"found {[(n, t.simpleString()) for n, t in got]}"
        )
    return df.select(*[f.name for f in expected.fields])


def standard_name(header: str) -> str:
    """A header in snake case: `Customer ID` and `CustomerID` become `customer_id`."""
    return re.sub(r"[^0-9A-Za-z]+|(?<=[a-z0-9])(?=[A-Z])", "_", header.strip()).strip("_").lower()


def standardize_columns(df: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns to snake case; `names` maps headers for which that is not enough."""
    names = names or {}
    return df.toDF(*[names.get(c, standard_name(c)) for c in df.columns])


def stored_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Path, length and modification time of the data files of datasets; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select("path", "length", "modificationTime")


def source_state(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when files of the datasets are added, removed or replaced."""
    files = stored_files(spark, *paths)
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{state[0]}-{(state[1] or 0) & (2**64 - 1):016x}"


def read_declared(spark: SparkSession, path: str, schema: T.StructType, names: Mapping[str, str] | None = None) -> DataFrame:
    """Read a Parquet dataset and verify the footer of each of its files.

    Spark takes the schema from one footer, and a column that another file lacks
    would read as nulls. So the others are read too, some at a time.
    """

    def read(file: str) -> DataFrame:
        return check_schema(standardize_columns(spark.read.parquet(file), names), schema, file)

    files = [row.path for row in stored_files(spark, path).select("path").collect()]
    if len(files) > 1:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            list(pool.map(read, files))
    return read(path)


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, names: Mapping[str, str] | None = None, **options: str
) -> DataFrame:
    """Read CSV files with a header line, ids as text; another header or a value of another type fails.

    `options` go to Spark's CSV reader, such as `sep` or `timestampNTZFormat`.
    """
    options = CSV_OPTIONS | {"nullValue": NO_VALUE} | options
    names = names or {}
    types = {f.name: f.dataType for f in schema.fields}
    headers = spark.read.options(**options).csv(path).columns
    declared = [T.StructField(h, types.get(names.get(h, standard_name(h)), T.StringType())) for h in headers]
    df = spark.read.schema(T.StructType(declared)).options(**options, enforceSchema="false", mode="FAILFAST").csv(path)
    return check_schema(standardize_columns(df, names), schema, path)


def write_delimited(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV that `read_delimited` reads back unchanged: null is nothing, an empty text is `""`."""
    df.write.options(**CSV_OPTIONS | {"maxRecordsPerFile": str(LINES_A_FILE)} | options).csv(path)


def import_exports(spark: SparkSession, files: Mapping[str, str], **options: str) -> DataFrame:
    """Raw lines of delimited exports, one file or folder for each sheet name.

    Columns are found by their headings, in any order. Values are taken as they
    are: ids stay text, 'nan' is a text, spaces and line breaks survive. A missing
    heading or a value that doesn't fit its column fails the import.
    """
    return tag_and_union({name: read_delimited(spark, path, SHEET_SCHEMA, **options) for name, path in files.items()})


@dataclass(frozen=True)
class RetailSource:
    """Location of the raw tables: one dataset per table name, Parquet or, with suffix `.csv`, CSV."""

    base_dir: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{name}{self.suffix}"

    def sheet(self, spark: SparkSession, name: str) -> DataFrame:
        return self._read(spark, name, SHEET_SCHEMA)

    def feed(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, FEED_NAME, FEED_SCHEMA)

    def charge_codes(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, CHARGE_CODES_NAME, CHARGE_CODE_SCHEMA)

    def _read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        reader = read_delimited if self.suffix == ".csv" else read_declared
        return reader(spark, self.path(name), schema)


def tag_and_union(parts: dict[str, DataFrame]) -> DataFrame:
    """Concatenate sheets, tagging each row with its sheet; repeats are kept."""
    tagged = [df.select(*LINE_COLUMNS).withColumn("source_sheet", F.lit(tag)) for tag, df in parts.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def load_raw_sheets(spark: SparkSession, source: RetailSource, names=SHEET_NAMES) -> DataFrame:
    """Both yearly sheets with declared types plus source_sheet; nothing filtered."""
    return tag_and_union({name: source.sheet(spark, name) for name in names})
