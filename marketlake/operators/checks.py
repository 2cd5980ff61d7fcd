"""Declarative data tests over built tables.

Each check reports (table, column, check, severity, failures, status).
Row-level checks of one table (not-NULL, accepted range, accepted values,
non-NULL share) are fused into a single aggregate per table, so a table is
scanned once for all of them; uniqueness needs a grouped count and
relationships an anti join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketlake.functions.rules import ALL_STATES, ORDER_STATUSES, PAYMENT_TYPES

RESULT_SCHEMA = (
    "layer string, table_name string, column_name string, check_name string, severity string, "
    "failures bigint, status string"
)


@dataclass(frozen=True)
class Check:
    """One declared test. ``kind`` is not_null, unique, unique_combination,
    accepted_values, accepted_range, relationship or not_null_share."""

    table: str
    columns: tuple[str, ...]
    kind: str
    severity: str = "error"
    values: tuple = ()
    lo: float | None = None
    hi: float | None = None
    parent: str | None = None
    parent_key: str | None = None
    at_least: float | None = None
    layer: str = ""
    name: str = field(default="")

    @property
    def label(self) -> str:
        return self.name or self.kind


def not_null_failures(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def accepted_values_failures(col: str, values: Sequence) -> Column:
    """Rows whose non-NULL value is outside the list; NULL passes."""
    return F.count_if(~F.col(col).isin(*values))


def range_failures(col: str, lo=None, hi=None) -> Column:
    """Rows with a non-NULL value outside the inclusive bounds."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    return F.count_if(bad)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once (one row per value)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct values outside the list with their row counts; NULL passes."""
    return df.where(~F.col(col).isin(*values)).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def check_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    return df.where(bad)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent (exact match)."""
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def check_not_null_share(df: DataFrame, col: str, at_least: float) -> DataFrame:
    """One row: the non-NULL share and whether it reaches the threshold."""
    share = F.count(F.col(col)) / F.greatest(F.count(F.lit(1)), F.lit(1))
    return df.agg(share.alias("share")).withColumn("passes", F.col("share") >= at_least)


def _status(failures: Column) -> Column:
    return F.when(failures == 0, "pass").otherwise("fail")


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run checks over tables as one result table.

    Row-level checks of a table share one aggregate; uniqueness and
    relationship checks each add a grouped count or an anti join. The checks
    of one table run together and one table after the other, so the cluster
    never holds the shuffles of all of them at once; the report itself has one
    row per check.
    """
    spark = next(iter(tables.values())).sparkSession
    rows: list[Row] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, table_checks in by_table.items():
        df = tables[table]
        parts: list[DataFrame] = []
        fused = []
        for c in table_checks:
            col = c.columns[0]
            i = len(fused)
            if c.kind == "not_null":
                fused.append((c, not_null_failures(col).alias(f"_f{i}")))
            elif c.kind == "accepted_values":
                fused.append((c, accepted_values_failures(col, c.values).alias(f"_f{i}")))
            elif c.kind == "accepted_range":
                fused.append((c, range_failures(col, c.lo, c.hi).alias(f"_f{i}")))
            elif c.kind == "not_null_share":
                share = F.count(F.col(col)) / F.greatest(F.count(F.lit(1)), F.lit(1))
                fused.append((c, F.when(share < c.at_least, 1).otherwise(0).cast("long").alias(f"_f{i}")))
            elif c.kind in ("unique", "unique_combination"):
                grouped = df.where(F.col(col).isNotNull()) if c.kind == "unique" else df
                dup = grouped.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                parts.append(_row(dup.agg(F.count(F.lit(1)).alias("failures")), c))
            elif c.kind == "relationship":
                orphans = check_relationship(df, col, tables[c.parent], c.parent_key)
                parts.append(_row(orphans.agg(F.count(F.lit(1)).alias("failures")), c))
            else:
                raise ValueError(f"unknown check kind {c.kind!r}")
        if fused:
            one = df.agg(*[expr for _, expr in fused])
            items = F.array(
                *[
                    F.struct(
                        F.lit(c.layer).alias("layer"),
                        F.lit(c.table).alias("table_name"),
                        F.lit(",".join(c.columns)).alias("column_name"),
                        F.lit(c.label).alias("check_name"),
                        F.lit(c.severity).alias("severity"),
                        F.col(f"_f{i}").cast("long").alias("failures"),
                    )
                    for i, (c, _) in enumerate(fused)
                ]
            )
            parts.append(one.select(F.explode(items).alias("m")).select("m.*"))
        rows += reduce(DataFrame.unionByName, parts).collect()
    status = F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    return spark.createDataFrame(rows, RESULT_SCHEMA.removesuffix(", status string")).withColumn("status", status)


def _row(counted: DataFrame, c: Check) -> DataFrame:
    return counted.select(
        F.lit(c.layer).alias("layer"),
        F.lit(c.table).alias("table_name"),
        F.lit(",".join(c.columns)).alias("column_name"),
        F.lit(c.label).alias("check_name"),
        F.lit(c.severity).alias("severity"),
        F.col("failures").cast("long"),
    )


# Ranges of the layers' columns, both ends included. Values come from the source.
WARNED_RANGES = {
    "stg_order_payments": {"payment_installments": (0, 24)},
    "fact_order_items": {"order_item_id": (1, 50), "payment_value": (0, 15000)},
    "dim_geolocation": {"geolocation_lat": (-35, 5), "geolocation_lng": (-75, -30)},
    "dim_product": {
        "product_name_length": (0, 1000),
        "product_description_length": (0, 10000),
        "product_photos_qty": (0, 50),
        "product_length_cm": (0, 200),
        "product_height_cm": (0, 200),
        "product_width_cm": (0, 200),
    },
    "dim_payment": {"payment_sequential": (1, 30)},
    "revenue_mart": {"item_price": (0, 10000), "allocated_payment": (0, 15000)},
    "customer_mart": {"total_spent": (0, 50000)},
    "seller_mart": {"total_revenue": (0, 100000)},
    "orders_mart": {"total_order_value": (0, 15000), "total_items": (1, 50), "total_sellers": (1, 20)},
}
CALENDAR_RANGES = {"year": (2016, 2025), "quarter": (1, 4), "month": (1, 12), "day_of_month": (1, 31), "day_of_week": (1, 7)}

# Labels that the marts give: any other one is a fault of the build.
SATISFACTION = ("highly_satisfied", "satisfied", "neutral", "dissatisfied", "highly_dissatisfied", "no_feedback")
LABELS = {
    "revenue_mart": {
        "market_segment": ("sao_paulo_market", "major_southeast", "south_market", "other_markets"),
        "shipping_complexity": ("same_state", "southeast_region", "south_region", "cross_region"),
    },
    "customer_mart": {"satisfaction_tier": SATISFACTION},
    "seller_mart": {
        "seller_segment": ("enterprise_seller", "power_seller", "professional_seller", "regular_seller", "small_seller", "micro_seller"),
    },
    "payment_mart": {
        "installment_category": ("single_payment", "short_installment", "medium_installment", "long_installment", "extended_installment", "unknown"),
        "payment_risk_level": ("minimal_risk", "low_risk", "medium_risk", "high_risk"),
        "customer_payment_profile": ("credit_card_primary", "boleto_preferred", "debit_card_preferred", "voucher_user", "mixed_payment_user"),
    },
    "geographic_mart": {
        "market_development_tier": ("tier_1_developed", "tier_2_growing", "tier_3_emerging", "tier_4_developing", "tier_5_nascent"),
        "geographic_region": ("southeast", "south", "center_west", "northeast", "north", "unknown"),
        "market_tier": ("tier_1_sao_paulo", "tier_1_major_southeast", "tier_2_south", "tier_2_major_regional", "tier_3_secondary", "tier_4_emerging"),
    },
    "orders_mart": {
        "delivery_performance": (
            "early_delivery", "on_time_delivery", "slightly_late", "late_delivery", "very_late_delivery", "delivered_no_estimate",
            "in_transit", "canceled", "processing",
        ),
        "order_complexity": ("simple_order", "standard_order", "moderate_order", "complex_order", "very_complex_order"),
        "order_value_tier": ("premium_order", "high_value_order", "medium_value_order", "standard_order", "low_value_order"),
        "market_tier": ("tier_1_sao_paulo", "tier_1_major_southeast", "tier_2_south", "tier_2_major_regional", "tier_3_emerging"),
        "satisfaction_level": SATISFACTION,
    },
}

# Columns that the source may leave empty, and the least share that has a value.
WARNED_NULLS = {
    "stg_orders": ("purchase_ts",),
    "stg_geolocation": ("geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"),
    "stg_order_payments": ("payment_installments",),
    "stg_order_reviews": ("created_ts",),
    "fact_order_items": ("order_item_id", "payment_sk", "customer_geography_sk", "seller_geography_sk", "price", "freight_value", "payment_value"),
    "dim_order_reviews": ("order_id", "review_creation_date"),
    "dim_orders": ("order_status", "order_purchase_timestamp"),
    "revenue_mart": ("customer_state", "item_price", "allocated_payment"),
    "customer_mart": ("total_spent",),
    "seller_mart": ("total_revenue",),
    "payment_mart": ("payment_type",),
    "delivery_mart": ("order_status",),
    "orders_mart": ("order_status", "total_order_value", "customer_state"),
}
FILLED_SHARES = {
    "dim_customer": {"customer_zip_code_prefix": 0.95, "customer_city": 0.95, "customer_state": 0.95},
    "dim_seller": {"seller_zip_code_prefix": 0.95, "seller_city": 0.95, "seller_state": 0.95},
    "dim_product": {"product_category_name": 0.95, "product_category_name_english": 0.95},
    "dim_geolocation": {"geolocation_city": 0.9, "geolocation_state": 0.9},
}

# What the build guarantees.
FILLED = {
    "dim_date": ("date_value",),
    "dim_customer": ("customer_id",),
    "dim_seller": ("seller_id",),
    "dim_product": ("product_id",),
    "dim_orders": ("order_id",),
    "dim_payment": ("order_id",),
    "dim_geolocation": ("geolocation_zip_code_prefix",),
    "revenue_mart": ("order_date",),
    "orders_mart": ("order_id", "customer_id", "order_date", "total_items", "total_sellers"),
}
UNIQUE = {
    "dim_date": "date_value",
    "dim_customer": "customer_id",
    "dim_seller": "seller_id",
    "dim_product": "product_id",
    "dim_orders": "order_id",
    "dim_order_reviews": "review_id",
    "dim_geolocation": "geolocation_zip_code_prefix",
    "orders_mart": "order_id",
}
SOURCE_LISTS = {
    "dim_seller": {"seller_state": ALL_STATES},
    "dim_geolocation": {"geolocation_state": ALL_STATES},
    "dim_payment": {"payment_type": PAYMENT_TYPES},
    "revenue_mart": {"customer_state": ALL_STATES},
    "payment_mart": {"payment_type": PAYMENT_TYPES},
    "delivery_mart": {"order_status": ORDER_STATUSES},
    "orders_mart": {"order_status": ORDER_STATUSES, "customer_state": ALL_STATES},
}


def _layer(table: str) -> str:
    return "stg" if table.startswith("stg_") else "analytics" if table.endswith("_mart") else "dwh"


def column_checks() -> list[Check]:
    """The tests stated above as tables of columns."""
    listed = [
        *[(t, c, "accepted_range", "warn", {"lo": lo, "hi": hi}) for t, columns in WARNED_RANGES.items() for c, (lo, hi) in columns.items()],
        *[("dim_date", c, "accepted_range", "error", {"lo": lo, "hi": hi}) for c, (lo, hi) in CALENDAR_RANGES.items()],
        *[(t, c, "accepted_values", "error", {"values": values}) for t, columns in LABELS.items() for c, values in columns.items()],
        *[(t, c, "accepted_values", "warn", {"values": values}) for t, columns in SOURCE_LISTS.items() for c, values in columns.items()],
        *[(t, c, "not_null", "warn", {}) for t, columns in WARNED_NULLS.items() for c in columns],
        *[(t, c, "not_null", "error", {}) for t, columns in FILLED.items() for c in columns],
        *[(t, c, "not_null_share", "warn", {"at_least": share, "name": "not_null_proportion"}) for t, columns in FILLED_SHARES.items() for c, share in columns.items()],
        *[(t, c, "unique", "error", {}) for t, c in UNIQUE.items()],
        # People may have several buyer records.
        *[(t, "customer_unique_id", "unique", "warn", {}) for t in ("stg_customers", "dim_customer")],
        ("fact_order_items", "order_id", "relationship", "error", {"parent": "dim_orders", "parent_key": "order_id"}),
        ("fact_order_items", "shipping_limit_date_sk", "relationship", "warn", {"parent": "dim_date", "parent_key": "date_sk"}),
    ]
    checks = [Check(table, (column,), kind, severity, layer=_layer(table), **rest) for table, column, kind, severity, rest in listed]
    place = ("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")
    return [*checks, Check("stg_geolocation", place, "unique_combination", layer="stg")]


# Declared tests of the three layers ------------------------------------------


def _nn(layer, table, *cols, severity="error"):
    return [Check(table, (c,), "not_null", severity, layer=layer) for c in cols]


def declared_checks() -> list[Check]:
    """The tests declared on staging, warehouse and mart tables.

    Error severity guards what the build itself guarantees (keys present
    and unique, the fact's grain, derived classes from known labels);
    source data quality, which staging flags and keeps, is a warning.
    """
    st, dw, an = "stg", "dwh", "analytics"
    checks: list[Check] = []
    # Staging.
    checks += _nn(st, "stg_customers", "customer_id", "had_duplicates")
    checks += _nn(st, "stg_customers", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", severity="warn")
    checks += [
        Check("stg_customers", ("customer_id",), "unique", layer=st),
        Check("stg_customers", ("customer_state",), "accepted_values", "warn", values=ALL_STATES, layer=st),
    ]
    checks += _nn(st, "stg_orders", "order_id", "had_duplicates")
    checks += _nn(st, "stg_orders", "customer_id", "order_status", "purchase_ts", severity="warn")
    checks += [
        Check("stg_orders", ("order_id",), "unique", layer=st),
        Check("stg_orders", ("customer_id",), "relationship", "warn", parent="stg_customers", parent_key="customer_id", layer=st),
        Check("stg_orders", ("order_status",), "accepted_values", "warn", values=ORDER_STATUSES, layer=st),
    ]
    checks += _nn(st, "stg_products", "product_id", "product_category_name", "product_name_length", "had_duplicates")
    checks += [
        Check("stg_products", ("product_id",), "unique", layer=st),
        Check("stg_products", ("product_name_length",), "accepted_range", "warn", lo=0, hi=1000, layer=st),
        Check("stg_products", ("product_weight_g",), "accepted_range", "warn", lo=0, hi=50000, layer=st),
    ]
    checks += _nn(st, "stg_order_items", "order_id")
    checks += _nn(st, "stg_order_items", "order_item_id", "product_id", "seller_id", "price", "freight_value", severity="warn")
    checks += [
        Check("stg_order_items", ("order_id",), "relationship", "warn", parent="stg_orders", parent_key="order_id", layer=st),
        Check("stg_order_items", ("product_id",), "relationship", "warn", parent="stg_products", parent_key="product_id", layer=st),
        Check("stg_order_items", ("order_item_id",), "accepted_range", "warn", lo=1, hi=50, layer=st),
        Check("stg_order_items", ("price",), "accepted_range", "warn", lo=0, hi=10000, layer=st),
        Check("stg_order_items", ("freight_value",), "accepted_range", "warn", lo=0, hi=1000, layer=st),
        Check("stg_order_items", ("order_id", "order_item_id"), "unique_combination", layer=st),
    ]
    checks += _nn(st, "stg_sellers", "seller_id")
    checks += _nn(st, "stg_sellers", "seller_zip_code_prefix", "seller_city", "seller_state", severity="warn")
    checks += [
        Check("stg_sellers", ("seller_id",), "unique", layer=st),
        Check("stg_sellers", ("seller_state",), "accepted_values", "warn", values=ALL_STATES, layer=st),
    ]
    checks += _nn(st, "stg_geolocation", "geolocation_zip_code_prefix")
    checks += [
        Check("stg_geolocation", ("geolocation_lat",), "accepted_range", "warn", lo=-35, hi=5, layer=st),
        Check("stg_geolocation", ("geolocation_lng",), "accepted_range", "warn", lo=-75, hi=-30, layer=st),
    ]
    checks += _nn(st, "stg_order_payments", "order_id")
    checks += _nn(st, "stg_order_payments", "payment_sequential", "payment_type", "payment_value", severity="warn")
    checks += [
        Check("stg_order_payments", ("order_id",), "relationship", "warn", parent="stg_orders", parent_key="order_id", layer=st),
        Check("stg_order_payments", ("payment_type",), "accepted_values", "warn", values=PAYMENT_TYPES, layer=st),
        Check("stg_order_payments", ("payment_sequential",), "accepted_range", "warn", lo=1, hi=50, layer=st),
        Check("stg_order_payments", ("payment_installments",), "accepted_range", "warn", lo=0, hi=24, layer=st),
        Check("stg_order_payments", ("payment_value",), "accepted_range", "warn", lo=0, hi=20000, layer=st),
        Check("stg_order_payments", ("order_id", "payment_sequential"), "unique_combination", layer=st),
    ]
    checks += _nn(st, "stg_order_reviews", "review_id")
    checks += _nn(st, "stg_order_reviews", "order_id", "review_score", severity="warn")
    checks += [
        Check("stg_order_reviews", ("review_id",), "unique", layer=st),
        Check("stg_order_reviews", ("order_id",), "relationship", "warn", parent="stg_orders", parent_key="order_id", layer=st),
        Check("stg_order_reviews", ("review_score",), "accepted_range", "warn", lo=1, hi=5, layer=st),
    ]
    checks += _nn(st, "stg_category_translation", "product_category_name")
    checks += _nn(st, "stg_category_translation", "product_category_name_english", severity="warn")
    checks += [Check("stg_category_translation", ("product_category_name",), "unique", layer=st)]
    # Warehouse.
    for table, key in (
        ("dim_customer", "customer_sk"), ("dim_seller", "seller_sk"), ("dim_product", "product_sk"),
        ("dim_orders", "order_sk"), ("dim_payment", "payment_sk"), ("dim_order_reviews", "review_sk"),
        ("dim_geolocation", "geolocation_sk"), ("dim_date", "date_sk"), ("fact_order_items", "order_item_sk"),
    ):
        checks += _nn(dw, table, key)
        checks.append(Check(table, (key,), "unique", layer=dw))
    # The fact keeps only items whose order, buyer, product and seller exist, so a
    # missing or dangling key means a broken join. The other keys may be missing.
    guaranteed = ("order_sk", "customer_sk", "product_sk", "seller_sk")
    checks += _nn(dw, "fact_order_items", "order_id", "order_date_sk", *guaranteed)
    for col, parent, key in (
        ("customer_sk", "dim_customer", "customer_sk"), ("product_sk", "dim_product", "product_sk"),
        ("seller_sk", "dim_seller", "seller_sk"), ("order_sk", "dim_orders", "order_sk"),
        ("payment_sk", "dim_payment", "payment_sk"), ("review_sk", "dim_order_reviews", "review_sk"),
        ("order_date_sk", "dim_date", "date_sk"), ("customer_geography_sk", "dim_geolocation", "geolocation_sk"),
        ("seller_geography_sk", "dim_geolocation", "geolocation_sk"),
    ):
        severity = "error" if col in guaranteed else "warn"
        checks.append(Check("fact_order_items", (col,), "relationship", severity, parent=parent, parent_key=key, layer=dw))
    checks += [
        Check("fact_order_items", ("price",), "accepted_range", "warn", lo=0, hi=10000, layer=dw),
        Check("fact_order_items", ("freight_value",), "accepted_range", "warn", lo=0, hi=1000, layer=dw),
        Check("fact_order_items", ("payment_installments",), "accepted_range", "warn", lo=0, hi=24, layer=dw),
        Check("fact_order_items", ("review_score",), "accepted_range", "warn", lo=1, hi=5, layer=dw),
        Check("fact_order_items", ("payment_sk",), "not_null_share", "warn", at_least=0.95, layer=dw, name="not_null_proportion"),
        Check("fact_order_items", ("review_sk",), "not_null_share", "warn", at_least=0.9, layer=dw, name="not_null_proportion"),
        Check("dim_customer", ("customer_state",), "accepted_values", "warn", values=ALL_STATES, layer=dw),
        Check("dim_orders", ("order_status",), "accepted_values", "warn", values=ORDER_STATUSES, layer=dw),
        Check("dim_product", ("product_weight_g",), "accepted_range", "warn", lo=0, hi=50000, layer=dw),
    ]
    # Marts.
    for table, key in (
        ("revenue_mart", "revenue_sk"), ("customer_mart", "customer_sk"), ("seller_mart", "seller_sk"),
        ("payment_mart", "payment_transaction_sk"), ("geographic_mart", "state_code"), ("orders_mart", "order_sk"),
        ("delivery_mart", "delivery_transaction_sk"),
    ):
        checks += _nn(an, table, key, severity="warn" if table in ("customer_mart", "geographic_mart") else "error")
        checks.append(Check(table, (key,), "unique", layer=an))
    checks += [
        Check("revenue_mart", ("review_score",), "accepted_range", "warn", lo=0, hi=5, layer=an),
        Check("revenue_mart", ("satisfaction_level",), "accepted_values", values=("satisfied", "neutral", "dissatisfied", "no_review"), layer=an),
        Check("customer_mart", ("customer_segment",), "accepted_values", values=(
            "champion", "loyal_customer", "potential_loyalist", "new_customer_high_value", "new_customer_low_value",
            "hibernating", "at_risk", "needs_attention"), layer=an),
        Check("customer_mart", ("churn_risk_level",), "accepted_values", values=(
            "high_churn_risk", "medium_churn_risk", "low_churn_risk", "active"), layer=an),
        Check("seller_mart", ("performance_tier",), "accepted_values", values=(
            "top_performer", "high_performer", "good_performer", "average_performer", "underperformer", "new_seller"), layer=an),
        Check("payment_mart", ("payment_installments",), "accepted_range", "warn", lo=0, hi=24, layer=an),
        Check("geographic_mart", ("state_code",), "accepted_values", "warn", values=ALL_STATES, layer=an),
        Check("orders_mart", ("logistics_complexity_score",), "accepted_range", lo=1, hi=10, layer=an),
        Check("delivery_mart", ("flag_delivered",), "accepted_values", values=(0, 1), layer=an),
    ]
    stated = {(c.table, c.columns, c.kind) for c in checks}
    return checks + [c for c in column_checks() if (c.table, c.columns, c.kind) not in stated]


def run_data_tests(tables: Mapping[str, DataFrame], checks: Sequence[Check] | None = None) -> DataFrame:
    """Every declared test whose table is present, with failures and status
    ('pass', 'warn' for a failing warn-severity test, 'fail')."""
    checks = [c for c in (checks or declared_checks()) if c.table in tables and (c.parent is None or c.parent in tables)]
    return quality_report(tables, checks)


# Integrity of raw and staged tables --------------------------------------------


def key_integrity(raw: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per raw table: rows, rows with a NULL key part, repeated keys, rows
    carrying them, and exact repeat rows."""
    parts = []
    for name, key in keys.items():
        df = raw[name]
        null_any = F.lit(False)
        for k in key:
            null_any = null_any | F.col(k).isNull()
        per_key = (
            df.where(~null_any)
            .groupBy(*key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(
                F.count_if(F.col("n") > 1).alias("repeated_keys"),
                F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("rows_in_repeats"),
            )
        )
        exact = (
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("exact_repeat_rows"))
        )
        totals = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(null_any).alias("null_keys"))
        parts.append(
            totals.crossJoin(per_key).crossJoin(exact).select(
                F.lit(name).alias("table_name"),
                "total_rows",
                "null_keys",
                F.col("repeated_keys").cast("long"),
                "rows_in_repeats",
                "exact_repeat_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Relationship checks between staged tables: (name, child, column, parent, key).
RELATIONSHIPS = (
    ("items_to_orders", "stg_order_items", "order_id", "stg_orders", "order_id"),
    ("items_to_products", "stg_order_items", "product_id", "stg_products", "product_id"),
    ("items_to_sellers", "stg_order_items", "seller_id", "stg_sellers", "seller_id"),
    ("payments_to_orders", "stg_order_payments", "order_id", "stg_orders", "order_id"),
    ("reviews_to_orders", "stg_order_reviews", "order_id", "stg_orders", "order_id"),
    ("orders_to_customers", "stg_orders", "customer_id", "stg_customers", "customer_id"),
)


def relationship_checks(staged: Mapping[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    parts = []
    for name, child, col, parent, key in relationships:
        orphans = check_relationship(staged[child], col, staged[parent], key).agg(F.count(F.lit(1)).alias("failures"))
        rows = staged[child].agg(F.count(F.lit(1)).alias("child_rows"))
        parts.append(
            orphans.crossJoin(rows).select(
                F.lit(name).alias("check_name"), "failures", "child_rows", _status(F.col("failures")).alias("status")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ACCEPTED_LISTS = (
    ("stg_orders", "order_status", ORDER_STATUSES),
    ("stg_order_payments", "payment_type", PAYMENT_TYPES),
    ("stg_customers", "customer_state", ALL_STATES),
    ("stg_sellers", "seller_state", ALL_STATES),
)


def accepted_values_checks(staged: Mapping[str, DataFrame], lists=ACCEPTED_LISTS) -> DataFrame:
    parts = [
        check_accepted_values(staged[table], col, values).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("bad_value"), "rows"
        )
        for table, col, values in lists
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RANGES = (
    ("stg_order_items", "order_item_id", 1, 50),
    ("stg_order_items", "price", 0, 10000),
    ("stg_order_items", "freight_value", 0, 1000),
    ("stg_order_payments", "payment_sequential", 1, 50),
    ("stg_order_payments", "payment_installments", 0, 24),
    ("stg_order_payments", "payment_value", 0, 20000),
    ("stg_order_reviews", "review_score", 1, 5),
    ("stg_products", "product_weight_g", 0, 50000),
)


def range_checks(staged: Mapping[str, DataFrame], ranges=RANGES) -> DataFrame:
    """Rows outside inclusive bounds; one aggregate per table."""
    by_table: dict[str, list] = {}
    for table, col, lo, hi in ranges:
        by_table.setdefault(table, []).append((col, lo, hi))
    parts = []
    for table, cols in by_table.items():
        one = staged[table].agg(*[range_failures(c, lo, hi).alias(f"_f{i}") for i, (c, lo, hi) in enumerate(cols)])
        items = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(float(lo)).alias("min_allowed"),
                    F.lit(float(hi)).alias("max_allowed"),
                    F.col(f"_f{i}").cast("long").alias("failures"),
                )
                for i, (c, lo, hi) in enumerate(cols)
            ]
        )
        parts.append(one.select(F.lit(table).alias("table_name"), F.explode(items).alias("m")).select("table_name", "m.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("failures")))
