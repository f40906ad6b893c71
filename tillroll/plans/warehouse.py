"""The clean tables of one source, built once and reused.

``Warehouse`` derives the transactions, orders and customers tables from the
raw sheets and writes each one as Parquet below the shared checkpoint folder
the first time it is needed. Later reports read the written tables, so the
cleaning plan runs once, lineage is cut, and scans get column pruning and
filter pushdown. Lost executors only cost re-reading files.

The folder is named for the source's files, their sizes and times. A later
session finds complete tables there and reads them instead of adding a copy;
when a source file changes, the tables are built anew.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import Config
from tillroll.operators import summaries
from tillroll.operators import tables as T
from tillroll.operators.cleaning import cleaning_log_of, cleaning_rejects_of, grouped_raw
from tillroll.operators.cohort import cohort_retention_full
from tillroll.operators.feed import merge_feed_orders
from tillroll.operators.product import build_products
from tillroll.operators.stock import forecast_losses, sold_lines, stock_levels
from tillroll.session import find_paths, least_tasks, scratch_path
from tillroll.sources.raw import CHARGE_CODES_NAME, FEED_NAME, SHEET_NAMES, RetailSource, load_raw_sheets, source_state
from tillroll.streaming import monthly_table
from tillroll.streaming.feed import accepted_lines, ledger_of, run_feed_to_end

#: Part of the folder name; raise it when a table's columns or rules change.
TABLES_VERSION = 2

#: Raw lines dealt to one task when lines are grouped, so that a task's memory doesn't grow with the source.
LINES_A_TASK = 250_000

#: Tasks that grouped lines are dealt out to for each task that reads lines: it keeps what it deals out in memory.
DEALT_A_SCAN = 4

_LOCK = threading.Lock()
_MEMO: dict[tuple, "Warehouse"] = {}


def _digest(*parts: object) -> str:
    return hashlib.sha256("\n".join(map(str, parts)).encode()).hexdigest()[:16]


class Warehouse:
    """Tables over ``source``; with ``materialize`` off, nothing is written and tables are plans."""

    def __init__(
        self, spark: SparkSession, source: RetailSource, cfg: Config = Config(), materialize: bool = True, state: str = ""
    ):
        self.spark = spark
        self.source = source
        self.cfg = cfg
        self.materialize = materialize
        self.name = _digest(TABLES_VERSION, source, cfg.ref_time, state or uuid.uuid4())
        self._lock = threading.RLock()
        self._feed_state = ""

    def _persist(self, name: str, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        done = find_paths(self.spark, self.path_of(f"{name}-*/_SUCCESS"))
        if done:
            return self.spark.read.parquet(done[0].removesuffix("/_SUCCESS"))
        path = self.path_of(f"{name}-{uuid.uuid4().hex[:12]}")
        with self.enough_tasks():
            df.write.parquet(path)
        return self.spark.read.parquet(path)

    def enough_tasks(self) -> AbstractContextManager[None]:
        """Within it, the number of tasks grows with the source, for what is read and written from its tables."""
        return least_tasks(self.spark, self.tasks // DEALT_A_SCAN)

    def path_of(self, name: str) -> str:
        return scratch_path(self.spark, "warehouse", self.name, name)

    @cached_property
    def raw(self) -> DataFrame:
        return load_raw_sheets(self.spark, self.source)

    @cached_property
    def charge_codes(self) -> DataFrame:
        return self.source.charge_codes(self.spark)

    @cached_property
    def tasks(self) -> int:
        """Number of tasks that lines are dealt out to; counting the raw lines reads no column."""
        return max(self.spark.sparkContext.defaultParallelism, -(-self.raw.count() // LINES_A_TASK))

    @cached_property
    def raw_groups(self) -> DataFrame:
        """The line ledger: distinct raw rows, their copy count and verdict."""
        with self._lock:
            return self._persist("raw_groups", grouped_raw(self.raw, self.charge_codes, self.tasks))

    @cached_property
    def cleaning_log(self) -> DataFrame:
        """Rows left after each cleaning step."""
        with self._lock:
            return self._persist("cleaning_log", cleaning_log_of(self.raw_groups))

    @cached_property
    def rejects(self) -> DataFrame:
        """Quarantine: every raw line that cleaning removed, with the step that did."""
        with self._lock:
            return self._persist("rejects", cleaning_rejects_of(self.raw_groups))

    @cached_property
    def transactions(self) -> DataFrame:
        """Clean lines; the cleaning log is recorded with them."""
        with self._lock:
            if not self.materialize:
                return T.build_transactions(self.raw, self.charge_codes)
            self.cleaning_log
            return self._persist("transactions", T.transactions_of(self.raw_groups))

    @cached_property
    def orders(self) -> DataFrame:
        with self._lock:
            return self._persist("orders", T.build_orders(self.transactions, self.tasks))

    @cached_property
    def customer_products(self) -> DataFrame:
        """Which products each customer has bought, once each."""
        with self._lock:
            return self._persist("customer_products", T.customer_products(self.transactions, self.tasks))

    @cached_property
    def customers(self) -> DataFrame:
        with self._lock:
            customers = T.build_customers(self.customer_products, self.orders, self.cfg.ref_time, distinct=True)
            return self._persist("customers", customers)

    @cached_property
    def products(self) -> DataFrame:
        """The product master: one name and code per product."""
        with self._lock:
            return self._persist("products", build_products(self.transactions, self.customer_products))

    @cached_property
    def stock_levels(self) -> DataFrame:
        """Units of each product to keep in stock; what they cost is recorded with them."""
        with self._lock:
            levels = self._persist("stock_levels", stock_levels(sold_lines(self.raw_groups, self.tasks)))
            self._persist("stock_level_losses", forecast_losses(levels))
            return levels

    @cached_property
    def cohorts(self) -> DataFrame:
        """Retention of every acquisition cohort in every month."""
        with self._lock:
            return self._persist("cohorts", cohort_retention_full(self.orders))

    @cached_property
    def feed(self) -> DataFrame:
        return self.source.feed(self.spark)

    @property
    def feed_out(self) -> str:
        """Folder of the feed ledger and monthly report, after all that has landed is ingested.

        The folder and the stream's progress are kept for the source, so a later
        session goes on where an earlier one stopped. Landed files are read once;
        a new delivery is a new file.
        """
        landing = self.source.path(FEED_NAME)
        out = scratch_path(self.spark, "feed", _digest(TABLES_VERSION, self.source))
        with self._lock:
            state = source_state(self.spark, landing)
            if state != self._feed_state:
                run_feed_to_end(self.spark, landing, self.charge_codes, out, f"{out}/progress")
                self._feed_state = state
        return out

    def monthly_transactions(self) -> DataFrame:
        """Clean lines of sheets and feed, stored by month; loads that have landed since are added first."""
        with self._lock:
            started = find_paths(self.spark, self.path_of("by-month-*/_SUCCESS"))
            path = started[0].removesuffix("/_SUCCESS") if started else self.path_of(f"by-month-{uuid.uuid4().hex[:12]}")
            if not started:
                monthly_table.write_by_month(monthly_table.sheet_rows(self.transactions), path)
            monthly_table.add_loads(self.spark, path, self.feed, self.charge_codes)
            return self.spark.read.parquet(path)

    @cached_property
    def month_summaries(self) -> DataFrame:
        """A small summary of each month's clean lines, written once."""
        with self._lock:
            path = self.path_of("month-summaries")
            if not find_paths(self.spark, f"{path}/_SUCCESS"):
                summaries.write_summaries(self.transactions, path)
            return summaries.read_summaries(self.spark, path)

    @property
    def feed_transactions(self) -> DataFrame:
        return accepted_lines(ledger_of(self.spark, self.feed_out))

    def with_feed(self, ref_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
        """Orders and customers after the feed is merged into them."""
        lines = self.feed_transactions
        with self._lock:
            state = self._feed_state
            orders = self._persist(f"orders-with-feed-{state}", merge_feed_orders(self.orders, self.transactions, lines, self.tasks))
            products = self.customer_products.unionByName(lines.select(*self.customer_products.columns))
            merged = T.build_customers(products, orders, ref_time, self.tasks)
            return orders, self._persist(f"customers-with-feed-{state}-{ref_time:%Y%m%d%H%M%S}", merged)


def warehouse(spark: SparkSession, base_dir: str, cfg: Config = Config()) -> Warehouse:
    """The warehouse over the raw tables in ``base_dir`` as they are now."""
    source = RetailSource(base_dir.rstrip("/"))
    state = source_state(spark, *[source.path(name) for name in (*SHEET_NAMES, CHARGE_CODES_NAME)])
    key = (spark.sparkContext.applicationId, source, cfg.ref_time, state)
    with _LOCK:
        if key not in _MEMO:
            _MEMO[key] = Warehouse(spark, source, cfg, state=state)
        return _MEMO[key]
