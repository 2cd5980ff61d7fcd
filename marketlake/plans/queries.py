"""Named jobs over a folder of raw exports.

Every function takes a ``SparkSession`` and the folder holding the nine
raw tables, plus optional parameters, and returns a lazy DataFrame (the
build jobs write their tables first and return a summary of what they
wrote). Jobs that store tables write under ``out_root``, else under the
``marketlake.output.dir`` setting, else under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.rules import STAGING_VALID_STATES
from marketlake.operators import checks as K
from marketlake.operators import documented as D
from marketlake.operators import locations as LOC
from marketlake.operators import market_analysis as A
from marketlake.operators import marts as M
from marketlake.operators import extracts as X
from marketlake.operators import planning as N
from marketlake.operators import profiling as P
from marketlake.operators import reports as R
from marketlake.operators.staging import published
from marketlake.operators.warehouse import dim_date as _dim_date
from marketlake.plans.layers import Layers
from marketlake.plans.pipeline import MART_TABLES, STAGING_TABLES, WAREHOUSE_TABLES, Pipeline, inventory
from marketlake.session import as_of_timestamp, configure_session
from marketlake.sources.raw import ingest_report, load_raw_tables, table_path
from marketlake.sources.schemas import NATURAL_KEYS
from marketlake.streaming.daily_sales import run_daily_sales
from marketlake.streaming.order_updates import run_order_updates


_PLANS: dict = {}


def _snapshot(spark: SparkSession, root: str) -> tuple:
    """Size and modification time of every raw table under ``root``."""
    from marketlake.sources.schemas import RAW_TABLES

    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for name in RAW_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(spark, root, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            out.append((name, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


def layers(spark: SparkSession, root: str, as_of=None) -> Layers:
    """The lazy layer graph over ``root``.

    Building the graph of DataFrames costs the driver a few seconds of
    planning calls, so one graph is kept per session, folder, ``as_of`` and
    snapshot of the folder's files (sizes, counts, modification times): jobs
    in one application share it, and a changed folder gets a fresh graph.
    Set ``marketlake.plan.reuse`` to false to build a fresh graph per call
    (the snapshot lists the folder, which is slow on some object stores).
    """
    if spark.conf.get("marketlake.plan.reuse", "true").lower() == "false":
        return Layers.from_path(spark, root, as_of)
    key = (id(spark._jsparkSession), root, str(as_of_timestamp(as_of)), _snapshot(spark, root))
    graph = _PLANS.get(key)
    if graph is None:
        if len(_PLANS) > 16:
            _PLANS.clear()
        graph = _PLANS[key] = Layers.from_path(spark, root, as_of)
    return graph


# Sources and staging ---------------------------------------------------------


def ingest_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and NULL cells per raw table, read with declared schemas."""
    configure_session(spark)
    tables = load_raw_tables(spark, root)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return ingest_report(tables)


def stg_customers(spark, root):
    return published("stg_customers", layers(spark, root).stg_customers)


def stg_orders(spark, root):
    return published("stg_orders", layers(spark, root).stg_orders)


def stg_order_items(spark, root, as_of=None):
    return published("stg_order_items", layers(spark, root, as_of).stg_order_items)


def stg_order_payments(spark, root):
    return published("stg_order_payments", layers(spark, root).stg_order_payments)


def stg_order_reviews(spark, root):
    return published("stg_order_reviews", layers(spark, root).stg_order_reviews)


def stg_products(spark, root):
    return published("stg_products", layers(spark, root).stg_products)


def stg_sellers(spark, root):
    return published("stg_sellers", layers(spark, root).stg_sellers)


def stg_category_translation(spark, root):
    return published("stg_category_translation", layers(spark, root).stg_category_translation)


def stg_geolocation(spark, root):
    return layers(spark, root).stg_geolocation


def missing_postal_locations(spark, root):
    L = layers(spark, root)
    return LOC.missing_postal_locations(L.raw["geolocation"], L.stg_customers, L.stg_sellers)


def geolocation_repair_then_dedupe(spark, root):
    return LOC.repair_then_dedupe(layers(spark, root).raw["geolocation"])


RULES_BY_TABLE = {
    "order_items": {
        "order_id": [("is_null", None), ("is_empty", None)],
        "order_item_id": [("is_null", None), ("below_min", 1)],
        "price": [("is_null", None), ("below_min", 0), ("is_zero", None), ("above_max", 10000)],
        "freight_value": [("is_null", None), ("below_min", 0), ("above_max", 1000)],
    },
    "customers": {
        "customer_id": [("is_null", None), ("invalid_format", r"^[0-9a-f]{32}\z")],
        "customer_state": [("is_null", None), ("invalid_value", ("AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA", "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO"))],
        "customer_city": [("is_null", None), ("too_short", 2), ("too_long", 60)],
    },
}


def rule_driven_staging(spark, root, table: str = "order_items", rules: Mapping | None = None, as_of=None):
    """Config-driven staging of one raw table: configured columns kept raw
    with their flags and the ingestion time; repeats are kept."""
    from marketlake.functions.columns import ts_lit
    from marketlake.operators.cleaning import stage_with_rules

    L = layers(spark, root, as_of)
    return stage_with_rules(L.raw[table], rules or RULES_BY_TABLE[table], ts_lit(L.as_of))


# Warehouse -------------------------------------------------------------------


def dim_date(spark, root, start=None, end=None):
    configure_session(spark)
    kwargs = {}
    if start:
        kwargs["start"] = start
    if end:
        kwargs["end"] = end
    return _dim_date(spark, **kwargs)


def dim_customer(spark, root):
    return layers(spark, root).dim_customer


def dim_seller(spark, root):
    return layers(spark, root).dim_seller


def dim_product(spark, root):
    return layers(spark, root).dim_product


def dim_orders(spark, root):
    return layers(spark, root).dim_orders


def dim_payment(spark, root):
    return layers(spark, root).dim_payment


def dim_order_reviews(spark, root):
    return layers(spark, root).dim_order_reviews


def dim_geolocation(spark, root):
    return layers(spark, root).dim_geolocation


def fact_order_items(spark, root):
    return layers(spark, root).fact_order_items


# Marts -----------------------------------------------------------------------


def revenue_mart(spark, root, as_of=None):
    return layers(spark, root, as_of).revenue_mart


def customer_mart(spark, root, as_of=None):
    return layers(spark, root, as_of).customer_mart


def seller_mart(spark, root, as_of=None):
    return layers(spark, root, as_of).seller_mart


def payment_mart(spark, root, as_of=None):
    return layers(spark, root, as_of).payment_mart


def geographic_mart(spark, root, as_of=None):
    return layers(spark, root, as_of).geographic_mart


def orders_mart(spark, root, as_of=None):
    return layers(spark, root, as_of).orders_mart


def delivery_mart(spark, root, as_of=None):
    return layers(spark, root, as_of).delivery_mart


def customer_value_segments(spark, root, as_of=None):
    """Per person: value, tenure, recency, predicted annual value, segment
    and churn risk, as the customer mart computes them."""
    return layers(spark, root, as_of).customer_mart.select(*R.CUSTOMER_VALUE_COLUMNS)


def seller_performance_tiers(spark, root, as_of=None):
    return layers(spark, root, as_of).seller_mart.select(
        "seller_id", "total_orders", "total_revenue", "unique_customers", "avg_review_score", "first_sale_date",
        "last_sale_date", "days_active", "days_since_last_sale", "performance_tier", "activity_level", "growth_trend",
    )


def order_fulfillment_stages(spark, root):
    d = layers(spark, root).dim_orders.withColumnRenamed("order_estimated_delivery_date", "estimated_delivery_date")
    return M.order_fulfillment(d).select(
        "order_id", "order_status", "approval_time_hours", "carrier_pickup_days", "delivery_days",
        "total_fulfillment_days", "delivery_performance", "fulfillment_stage",
    )


def delivery_speed_tiers(spark, root):
    return M.delivery_durations(layers(spark, root).dim_orders)


def product_mart(spark, root, cutoffs: Sequence[float] = (5000.0, 2000.0, 1000.0, 500.0, 100.0)):
    return R.product_mart(layers(spark, root).sales, cutoffs)


def delivery_days_model(spark, root):
    from marketlake.operators.delivery_model import delivery_days_model as _model

    predictions, _ = _model(layers(spark, root))
    return predictions


def delivery_days_model_report(spark, root):
    """Holdout error of the delivery model beside the train-mean baseline."""
    from marketlake.operators.delivery_model import delivery_days_model as _model

    _, report = _model(layers(spark, root))
    return report


def revenue_forecast(spark, root, horizon: int = 6, as_of=None):
    L = layers(spark, root, as_of)
    days = L.stg_orders.select("order_id", F.to_date("purchase_ts").alias("order_date"))
    return R.revenue_forecast(M.calendar_filter(L.stg_order_items.join(days, "order_id")), horizon, L.as_of)


# Reports ---------------------------------------------------------------------


def top_products(spark, root, k: int = 10):
    return R.top_products(layers(spark, root).fact_detail, k)


def order_summary(spark, root):
    return R.order_summary(layers(spark, root).fact_detail)


def state_rankings(spark, root):
    return R.state_rankings(layers(spark, root).fact_detail)


def all_time_summary(spark, root):
    return R.all_time_summary(layers(spark, root).fact_detail)


def category_sales(spark, root, keywords: Sequence[str] = ("brinquedo", "toy", "game")):
    return R.category_sales(layers(spark, root).fact_detail, keywords)


def top_products_in_state(spark, root, state: str = "SP", year: int = 2016, k: int = 5):
    return R.top_products_in_state(layers(spark, root).fact_detail, state, year, k)


def top_products_in_city(spark, root, state="SP", spellings=("sao paulo", "são paulo"), abbreviation="sp", year=2016, k=5):
    return R.top_products_in_city(layers(spark, root).fact_detail, state, spellings, abbreviation, year, k)


def order_frequency(spark, root):
    return R.order_frequency(layers(spark, root).sales)


def multi_state_customers(spark, root):
    return R.multi_state_customers(layers(spark, root).sales)


def multi_state_summary(spark, root):
    """People ordering from several states, their appearances and excess."""
    return R.multi_state_summary(R.multi_state_customers(layers(spark, root).sales))


def customer_count_reconciliation(spark, root, as_of=None):
    L = layers(spark, root, as_of)
    return R.customer_count_reconciliation(L.revenue_mart, L.customer_mart, L.geographic_mart)


def churn_watchlist(spark, root, levels=("high_churn_risk", "medium_churn_risk"), ids=None, as_of=None):
    return R.churn_watchlist(customer_value_segments(spark, root, as_of), levels, ids)


def market_penetration(spark, root, as_of=None):
    return R.market_penetration(layers(spark, root, as_of).geographic_mart)


def revenue_by_segment(spark, root, state: str = "SP", label: str = "product_category_english"):
    return R.revenue_by_segment(layers(spark, root).sales, state, label)


def delivery_lane_performance(spark, root):
    """Orders, delivery days and late share per (seller state, customer state) lane."""
    L = layers(spark, root)
    return R.delivery_lane_performance(L.sales, M.delivery_durations(L.dim_orders))


def revenue_trend(spark, root):
    return R.revenue_trend(layers(spark, root).sales)


def customer_cohorts(spark, root):
    return R.customer_cohorts(layers(spark, root).sales)


def mart_breakdown(
    spark,
    root,
    mart: str = "customer_mart",
    by: str | Sequence[str] = "customer_segment",
    measures: Mapping[str, str] | None = None,
    filters=None,
    as_of=None,
):
    """Rows, share and measures per label of one mart (the dashboard pages'
    figures). Default: customers per segment with spend and satisfaction."""
    if measures is None:
        measures = {"total_spent": "sum", "total_orders": "sum", "avg_review_score": "avg"}
    return R.mart_breakdown(getattr(layers(spark, root, as_of), mart), by, measures, filters)


# Market analysis -------------------------------------------------------------


def sales_drilldown(spark, root):
    return A.sales_drilldown(layers(spark, root).fact_detail)


def seasonal_sales(spark, root):
    return A.seasonal_sales(layers(spark, root).fact_detail)


def marketplace_concentration(spark, root):
    return A.marketplace_concentration(layers(spark, root).fact_detail)


def products_bought_together(spark, root):
    return A.products_bought_together(layers(spark, root).stg_order_items)


def satisfaction_drivers(spark, root):
    L = layers(spark, root)
    return A.satisfaction_drivers(L.raw["order_headers"], L.stg_order_items, L.raw["order_reviews"])


def freight_by_distance(spark, root, band_km: int = 100):
    L = layers(spark, root)
    return A.freight_by_distance(L.stg_order_items, L.stg_orders, L.stg_customers, L.stg_sellers, L.raw["geolocation"], band_km)


def underserved_markets(spark, root):
    return A.underserved_markets(layers(spark, root).fact_detail)


def seller_dispatch_delays(spark, root):
    L = layers(spark, root)
    return A.seller_dispatch_delays(L.stg_order_items, L.raw["order_headers"])


def daily_order_backlog(spark, root, first_day: str = "2016-09-01", last_day: str = "2018-10-31"):
    return A.daily_order_backlog(layers(spark, root).raw["order_headers"], first_day, last_day)


def geolocation_state_shares(spark, root):
    return A.geolocation_state_shares(layers(spark, root).raw["geolocation"])


def invalid_state_origins(spark, root):
    return A.invalid_state_origins(layers(spark, root).raw["geolocation"], missing_postal_locations(spark, root), STAGING_VALID_STATES)


# Planning --------------------------------------------------------------------


def seller_progression(spark, root):
    return N.seller_progression(layers(spark, root).sales)


def regional_stock_demand(spark, root):
    return N.regional_stock_demand(layers(spark, root).fact_detail)


def review_terms(spark, root):
    return N.review_terms(layers(spark, root).raw["order_reviews"])


def product_recommendations(spark, root, k: int = 5):
    L = layers(spark, root)
    return N.product_recommendations(L.stg_order_items, L.raw["order_headers"], L.stg_customers, k)


def clean_by_flags(spark, root, as_of=None):
    L = layers(spark, root, as_of)
    return D.clean_by_flags(L.stg_order_items, L.stg_orders, L.stg_customers, L.as_of)


def reconcile_layers(spark, root, as_of=None):
    return D.reconcile_layers(layers(spark, root, as_of))


# Profiling and checks ----------------------------------------------------------


def null_profile(spark, root):
    return P.null_profile(layers(spark, root).raw)


def duplicate_profile(spark, root):
    L = layers(spark, root)
    staged = {name: df for name, df in L.staging_tables().items() if name != "stg_geolocation"}
    return P.duplicate_profile(staged)


def default_value_profile(spark, root):
    return P.default_value_profile(layers(spark, root).stg_products)


def category_translation_coverage(spark, root):
    L = layers(spark, root)
    return P.lookup_coverage(L.stg_products, L.stg_category_translation)


def postal_coverage(spark, root):
    L = layers(spark, root)
    return P.postal_coverage(L.stg_customers, L.stg_sellers, L.stg_geolocation)


def location_agreement(spark, root):
    L = layers(spark, root)
    return P.location_agreement(L.stg_sellers, L.stg_geolocation)


def top_location_mismatches(spark, root, k: int = 10):
    L = layers(spark, root)
    return P.top_location_mismatches(L.stg_sellers, L.stg_geolocation, k)


def raw_location_profile(spark, root):
    return P.raw_location_profile(layers(spark, root).raw["geolocation"])


def invalid_state_diagnosis(spark, root):
    return P.invalid_code_diagnosis(layers(spark, root).raw["geolocation"])


def location_value_diagnosis(spark, root):
    return P.invalid_code_values(layers(spark, root).raw["geolocation"])


def cardinality_detail(spark, root, column: str = "geolocation_zip_code_prefix"):
    return P.cardinality_detail(layers(spark, root).raw["geolocation"], column)


def cardinality_profile(spark, root):
    return P.cardinality_profile(layers(spark, root).raw["geolocation"])


def location_quality_score(spark, root):
    return P.location_quality_score(layers(spark, root).raw["geolocation"])


APPROX_COLUMNS = {
    "customers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix"),
    "order_headers": ("order_id", "customer_id"),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("review_id", "order_id"),
    "geolocation": ("geolocation_zip_code_prefix",),
}


def approx_cardinality_profile(spark, root):
    return P.approx_cardinality(layers(spark, root).raw, APPROX_COLUMNS)


def key_integrity_checks(spark, root):
    return K.key_integrity(layers(spark, root).raw, NATURAL_KEYS)


def _staged(L: Layers) -> dict[str, DataFrame]:
    return L.staging_tables()


def relationship_checks(spark, root):
    return K.relationship_checks(_staged(layers(spark, root)))


def accepted_values_checks(spark, root):
    return K.accepted_values_checks(_staged(layers(spark, root)))


def range_checks(spark, root):
    return K.range_checks(_staged(layers(spark, root)))


def freshness_and_volume(spark, root, previous: DataFrame | None = None, as_of=None):
    L = layers(spark, root, as_of)
    return P.freshness_and_volume(L.raw, previous, L.as_of)


# Build jobs (write tables) -----------------------------------------------------


def build_staging_layer(spark, root, out_root: str | None = None, as_of=None):
    return Pipeline(spark, root, out_root, as_of).build_staging()


def build_warehouse_layer(spark, root, out_root: str | None = None, as_of=None):
    p = Pipeline(spark, root, out_root, as_of)
    p.build_staging().collect()
    return p.build_warehouse()


def build_marts(spark, root, out_root: str | None = None, as_of=None):
    p = Pipeline(spark, root, out_root, as_of)
    p.build_staging().collect()
    p.build_warehouse().collect()
    return p.build_marts()


def nightly_full_refresh(spark, root, out_root: str | None = None, as_of=None, fail_on_error: bool = True):
    return Pipeline(spark, root, out_root, as_of).full_refresh(fail_on_error)


def table_inventory(spark, root, out_root: str | None = None, as_of=None):
    p = Pipeline(spark, root, out_root, as_of)
    p.build_staging().collect()
    p.build_warehouse().collect()
    return inventory(p.store)
