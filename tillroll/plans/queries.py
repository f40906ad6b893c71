"""One function per report: ``(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the raw tables (one Parquet dataset per
table name). Clean tables come from the session's ``Warehouse``, so the
cleaning plan runs once however many reports are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import Config
import datetime as dt

from tillroll.operators import (
    approx, audit, basket, churn, cleaning, clv, cohort, dashboard, feed, geo, intervals, kpi, lifecycle, migration, product, returns,
    rfm, seasonal, summaries, survival, taxonomy, timeseries,
)
from tillroll.streaming import feed as feed_stream
from tillroll.streaming import monthly_table
from tillroll.operators import tables as T
from tillroll.plans.warehouse import warehouse
from tillroll.session import scratch_path
from tillroll.sources.raw import RetailSource, load_raw_sheets as _load_raw

DEFAULT = Config()


def _wh(spark: SparkSession, base_dir: str, cfg: Config = DEFAULT):
    return warehouse(spark, base_dir, cfg)


def _cells(spark, base_dir, cfg=DEFAULT) -> DataFrame:
    return _wh(spark, base_dir, cfg).cohorts


# --- sources, cleaning, tables -------------------------------------------------

def load_raw_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    return _load_raw(spark, RetailSource(base_dir))


def build_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.transactions_output(_wh(spark, base_dir).transactions)


def build_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.orders_output(_wh(spark, base_dir).orders)


def build_customers(spark: SparkSession, base_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return T.customers_output(_wh(spark, base_dir, cfg).customers)


def build_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).products.withColumn("revenue", F.col("revenue").cast("double"))


def clean_dedup_cross_source(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _wh(spark, base_dir)
    return T.transactions_output(T.transactions_of(w.raw_groups, cross_source=True, tasks=w.tasks))


def cleaning_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).cleaning_log


def cleaning_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return _wh(spark, base_dir).rejects


def match_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns.match_cancellations(returns.sales_and_cancellations(_wh(spark, base_dir).raw_groups))


# --- cohorts ---------------------------------------------------------------------

def cohort_retention_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.retention_output(_cells(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return cohort.retention_output(cohort.cohort_retention(_cells(spark, base_dir, cfg), cfg.max_cohort_month))


def cohort_avg_curve(spark: SparkSession, base_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return cohort.cohort_avg_curve(cohort.cohort_retention(_cells(spark, base_dir, cfg), cfg.max_cohort_month))


def cohort_avg_curve_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.cohort_avg_curve_full(_cells(spark, base_dir))


def cohort_revenue_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.cohort_revenue_retention(_wh(spark, base_dir).orders)


def cohort_quality_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort.cohort_quality_ranking(_cells(spark, base_dir))


def cohort_heatmap_matrix(spark: SparkSession, base_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return cohort.cohort_heatmap_matrix(_cells(spark, base_dir, cfg), cfg.heatmap_min_cells, cfg.max_cohort_month)


def dash_cohort_size_by_year(spark: SparkSession, base_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    return cohort.cohort_size_by_year(cohort.cohort_retention(_cells(spark, base_dir, cfg), cfg.max_cohort_month))


# --- raw audit -------------------------------------------------------------------

def profile_shape(spark, base_dir):
    return audit.profile_shape(_wh(spark, base_dir).raw)


def null_audit(spark, base_dir):
    return audit.null_audit(_wh(spark, base_dir).raw)


def duplicate_count(spark, base_dir):
    w = _wh(spark, base_dir)
    return audit.duplicate_count_of(w.raw_groups, w.tasks)


def cancellation_audit(spark, base_dir):
    return audit.cancellation_audit(_wh(spark, base_dir).raw)


def numeric_profile(spark, base_dir):
    return audit.numeric_profile(_wh(spark, base_dir).raw)


def nonpositive_counts(spark, base_dir):
    return audit.nonpositive_counts(_wh(spark, base_dir).raw)


def non_product_audit(spark, base_dir):
    w = _wh(spark, base_dir)
    return audit.non_product_audit(w.raw, w.charge_codes)


def category_distribution(spark, base_dir):
    return audit.category_distribution(_wh(spark, base_dir).raw)


def raw_quality_report(spark, base_dir):
    return audit.raw_quality_report_of(_wh(spark, base_dir).raw_groups)


# --- clean-table checks ------------------------------------------------------------

def preview_rows(spark, base_dir, n: int = 5):
    return audit.preview_rows(build_transactions(spark, base_dir), n)


def clean_profile(spark, base_dir):
    w = _wh(spark, base_dir)
    return audit.clean_profile(w.transactions, w.orders)


def critical_null_check(spark, base_dir):
    return audit.critical_null_check(_wh(spark, base_dir).transactions)


def table_row_counts(spark, base_dir):
    w = _wh(spark, base_dir)
    return audit.table_row_counts(w.transactions, w.orders, w.customers)


def range_validation(spark, base_dir):
    return audit.range_validation(_wh(spark, base_dir).transactions)


def revenue_reconciliation(spark, base_dir):
    w = _wh(spark, base_dir)
    return audit.revenue_reconciliation(w.transactions, w.orders, w.customers)


# --- KPIs and revenue over time ------------------------------------------------------

def kpi_summary(spark, base_dir):
    w = _wh(spark, base_dir)
    return kpi.kpi_summary(w.transactions, w.orders, w.customers)


def kpi_summary_exact(spark, base_dir):
    w = _wh(spark, base_dir)
    return kpi.kpi_summary_exact(w.transactions, w.orders, w.customers)


def yoy_summary(spark, base_dir, cfg: Config = DEFAULT):
    return kpi.yoy_summary(_wh(spark, base_dir).orders, cfg.yoy_years)


def monthly_revenue(spark, base_dir):
    return timeseries.monthly_revenue(_wh(spark, base_dir).orders)


def rolling_revenue(spark, base_dir):
    return timeseries.rolling_revenue(_wh(spark, base_dir).orders)


def monthly_revenue_series(spark, base_dir):
    return timeseries.monthly_revenue_series(_wh(spark, base_dir).orders)


def day_of_week(spark, base_dir):
    return timeseries.day_of_week(_wh(spark, base_dir).orders)


def day_of_week_dense(spark, base_dir):
    return timeseries.day_of_week_dense(_wh(spark, base_dir).orders)


# --- acquisition and repeat behaviour ------------------------------------------------

def new_customers_monthly(spark, base_dir):
    return lifecycle.new_customers_monthly(_wh(spark, base_dir).orders)


def new_vs_returning(spark, base_dir):
    return lifecycle.new_vs_returning(_wh(spark, base_dir).orders)


def interpurchase_gap(spark, base_dir):
    return lifecycle.interpurchase_gap(_wh(spark, base_dir).orders)


def customer_frequency(spark, base_dir):
    return lifecycle.customer_frequency(_wh(spark, base_dir).customers)


# --- value, RFM, Pareto ------------------------------------------------------------

def ltv_quartile_profile(spark, base_dir):
    return rfm.ltv_quartile_profile(_wh(spark, base_dir).customers)


def ltv_percentiles(spark, base_dir):
    return rfm.ltv_percentiles(_wh(spark, base_dir).customers)


def revenue_deciles(spark, base_dir):
    return rfm.revenue_deciles(_wh(spark, base_dir).customers)


def _segments(spark, base_dir, intended=False):
    return rfm.rfm_segments(_wh(spark, base_dir).customers, recency_descending=intended)


def rfm_scores(spark, base_dir):
    return rfm.scores_output(rfm.rfm_scores(_wh(spark, base_dir).customers))


def rfm_segments(spark, base_dir):
    return rfm.segments_output(_segments(spark, base_dir))


def rfm_segments_intended(spark, base_dir):
    return rfm.segments_output(_segments(spark, base_dir, intended=True))


def rfm_segment_summary(spark, base_dir):
    return rfm.rfm_segment_summary(_segments(spark, base_dir))


def absolute_recency_flag(spark, base_dir, threshold_days: int = 90):
    return rfm.absolute_recency_flag(_segments(spark, base_dir, intended=True), threshold_days)


def segment_migration(spark, base_dir):
    return migration.segment_migration(_wh(spark, base_dir).orders)


def segment_share_intervals(spark, base_dir):
    return intervals.segment_share_intervals(_segments(spark, base_dir))


# --- products and countries ---------------------------------------------------------

def product_performance(spark, base_dir, cfg: Config = DEFAULT):
    w = _wh(spark, base_dir)
    return product.product_performance(w.transactions, cfg.product_top_n, w.tasks)


def revenue_change_by_product(spark, base_dir, year_before: int = 2010, year_after: int = 2011):
    return product.revenue_change_by_product(_wh(spark, base_dir).transactions, year_before, year_after)


def top_products_revenue(spark, base_dir, cfg: Config = DEFAULT):
    w = _wh(spark, base_dir)
    return product.product_performance(w.transactions, cfg.top_n, w.tasks)


def top_products_reach(spark, base_dir, cfg: Config = DEFAULT):
    w = _wh(spark, base_dir)
    return product.top_products_reach(w.transactions, cfg.top_n, w.tasks)


def top_product_monthly(spark, base_dir, cfg: Config = DEFAULT):
    return product.top_product_monthly(_wh(spark, base_dir).transactions, cfg.top_product_months_n)


def country_revenue(spark, base_dir):
    return geo.country_revenue(_wh(spark, base_dir).orders)


def international_quarterly(spark, base_dir, cfg: Config = DEFAULT):
    return geo.international_quarterly(_wh(spark, base_dir).orders, cfg.home_country)


def international_ltv(spark, base_dir, cfg: Config = DEFAULT):
    return geo.international_ltv(
        _wh(spark, base_dir).customers, cfg.home_country, cfg.intl_min_orders, cfg.intl_min_customers, cfg.intl_top_n
    )


def top_countries(spark, base_dir, cfg: Config = DEFAULT):
    return geo.top_countries(_wh(spark, base_dir).orders, cfg.home_country)


# --- dashboard ---------------------------------------------------------------------

def dash_revenue_by_year(spark, base_dir):
    return dashboard.dash_revenue_by_year(monthly_revenue(spark, base_dir))


def dash_growth_label_mix(spark, base_dir):
    return dashboard.dash_growth_label_mix(monthly_revenue(spark, base_dir))


def dash_year_slice(spark, base_dir, cfg: Config = DEFAULT):
    return dashboard.dash_year_slice(monthly_revenue(spark, base_dir), cfg.slice_years)


def dash_new_returning_by_year(spark, base_dir):
    return dashboard.dash_new_returning_by_year(new_vs_returning(spark, base_dir))


def dash_new_returning_total(spark, base_dir):
    return dashboard.dash_new_returning_total(new_vs_returning(spark, base_dir))


def dash_one_time_share(spark, base_dir):
    return dashboard.dash_one_time_share(_wh(spark, base_dir).customers)


def dash_segment_cards(spark, base_dir):
    return dashboard.dash_segment_cards(_segments(spark, base_dir))


def high_value_customers_card(spark, base_dir):
    return dashboard.high_value_customers_card(_segments(spark, base_dir, intended=True))


def dash_segment_table(spark, base_dir):
    return dashboard.dash_segment_table(_segments(spark, base_dir))


def ltv_histogram(spark, base_dir):
    return dashboard.ltv_histogram(_wh(spark, base_dir).customers)


# --- invoice feed ------------------------------------------------------------------

# Point in time recency is measured to once the feed is merged.
FEED_REF_TIME = dt.datetime(2012, 4, 1, 0, 0, 0)


def _feed_tx(spark, base_dir):
    return _wh(spark, base_dir).feed_transactions


def feed_load_audit(spark, base_dir):
    return feed.feed_load_audit(_wh(spark, base_dir).feed)


def feed_late_lines(spark, base_dir):
    return feed.feed_late_lines(_wh(spark, base_dir).feed)


def ingest_invoice_feed(spark, base_dir):
    return _feed_tx(spark, base_dir).withColumn("revenue", F.col("revenue").cast("double"))


def streaming_monthly_revenue(spark, base_dir):
    return feed_stream.monthly_of(spark, _wh(spark, base_dir).feed_out)


def feed_new_customers(spark, base_dir):
    return feed.feed_new_customers(_feed_tx(spark, base_dir), _wh(spark, base_dir).transactions)


def update_monthly_transactions(spark, base_dir):
    """Brings the table stored by month up to date; returns what each load added to which month."""
    return monthly_table.load_report(_wh(spark, base_dir).monthly_transactions())


def restate_closed_months(spark, base_dir, close_delay_hours: float = 24.0):
    return feed.restate_closed_months(_feed_tx(spark, base_dir), close_delay_hours)


def merge_feed_customers(spark, base_dir, ref_time: dt.datetime = FEED_REF_TIME):
    _, customers = _wh(spark, base_dir).with_feed(ref_time)
    return T.customers_output(customers)


# --- batch jobs (defined in plans.jobs) -----------------------------------------------

def refresh_reports(spark, base_dir):
    from tillroll.plans import jobs

    return jobs.refresh_reports(spark, base_dir)


def dashboard_refresh(spark, base_dir):
    from tillroll.plans import jobs

    return jobs.dashboard_refresh(spark, base_dir)


def export_manifest(spark, base_dir):
    from tillroll.plans import jobs

    return jobs.export_manifest(spark, base_dir)


def export_tables_csv(spark, base_dir):
    from tillroll.plans import jobs

    return jobs.export_tables_csv(spark, base_dir)


# --- approximate aggregates -----------------------------------------------------------

def approx_customers_monthly(spark, base_dir):
    return approx.approx_customers_monthly(_wh(spark, base_dir).transactions)


def approx_ltv_percentiles(spark, base_dir):
    return approx.approx_ltv_percentiles(_wh(spark, base_dir).customers)


def approx_product_reach(spark, base_dir):
    return approx.approx_product_reach(_wh(spark, base_dir).transactions)


def returning_between_months(spark, base_dir):
    return summaries.returning_between_months(_wh(spark, base_dir).month_summaries)


def price_percentiles_by_range(spark, base_dir):
    return summaries.price_percentiles_by_range(_wh(spark, base_dir).month_summaries)


# --- baskets, survival, models -----------------------------------------------------------

def frequent_itemsets(spark, base_dir, min_support: float = 0.02):
    w = _wh(spark, base_dir)
    return basket.frequent_itemsets(w.transactions, min_support, w.tasks)


def market_basket_pairs(spark, base_dir, min_support: float = 0.01):
    return basket.market_basket_pairs(_wh(spark, base_dir).transactions, min_support)


def cross_sell_recommendations(spark, base_dir, n: int = 5):
    w = _wh(spark, base_dir)
    rules = basket.pair_rules(basket.pair_counts(w.transactions, basket.MIN_SUPPORT, tasks=w.tasks))
    return basket.cross_sell_recommendations(w.customer_products.select("customer_id", "stock_code"), rules, n, w.tasks)


def stock_levels(spark, base_dir):
    """Stock levels; their loss and that of repeating the recent units are kept beside the clean tables."""
    return _wh(spark, base_dir).stock_levels


def cohort_survival_curve(spark, base_dir):
    return survival.cohort_survival_curve(_wh(spark, base_dir).orders)


def cohort_logrank_test(spark, base_dir):
    return survival.cohort_logrank_test(_wh(spark, base_dir).orders)


# Churn: features before the cutoff, label from the following horizon.
CHURN_CUTOFF = dt.datetime(2011, 9, 1, 0, 0, 0)
CHURN_HORIZON_DAYS = 90


def churn_classifier(spark, base_dir):
    """Trains, saves the model and its held-out AUC, returns scores for all customers."""
    w = _wh(spark, base_dir)
    features = churn.churn_features(w.orders, CHURN_CUTOFF, CHURN_HORIZON_DAYS)
    model, _auc = churn.train_churn_model(features, w.path_of("churn_model"))
    return churn.churn_scores(model, features)


def probabilistic_clv(spark, base_dir, horizon_days: int = clv.HORIZON_DAYS):
    """BG/NBD + Gamma-Gamma value over the next ``horizon_days``, observed up to the last sheet day."""
    from tillroll.session import checkpoint_root

    checkpoint_root(spark)
    end = (DEFAULT.ref_time - dt.timedelta(days=1)).date()
    w = _wh(spark, base_dir)
    return clv.probabilistic_clv(w.orders, end, horizon_days, save_to=w.path_of("clv_parameters"))


def revenue_seasonal_decomposition(spark, base_dir, horizon: int = 6):
    return seasonal.revenue_seasonal_decomposition(_wh(spark, base_dir).orders, horizon)


def product_keyword_taxonomy(spark, base_dir):
    return taxonomy.product_keyword_taxonomy(_wh(spark, base_dir).transactions)
