"""Operators for data work the documentation describes without a model:
rule-based cleaning of staged items and the cross-layer reconciliation
tests."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import flag, money_sum, ts_lit

# Totals of doubles agree to about this share of their size.
RELATIVE_TOLERANCE = 1e-9


def clean_by_flags(
    stg_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """Apply the cleaning rules to staged items.

    State: 'Unknown' when NULL, missing or flagged invalid. Price: NULL when
    negative or above 10000; 10% of a positive freight when zero. Purchase
    time: NULL when unparsable or after ``as_of``. Delivery label from the
    order's flags and status.
    """
    orders = stg_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "purchase_ts",
        "order_delivered_customer_date",
        "approval_before_purchase",
        "delivered_after_estimated",
    )
    customers = stg_customers.select("customer_id", "customer_state", "state_invalid")
    j = stg_items.select("order_id", "order_item_id", "price", "freight_value").join(orders, "order_id", "left").join(
        customers, "customer_id", "left"
    )
    p, fr = F.col("price"), F.col("freight_value")
    return j.select(
        "order_id",
        "order_item_id",
        F.when(F.col("customer_state").isNull() | flag(F.col("state_invalid")), F.lit("Unknown"))
        .otherwise(F.col("customer_state"))
        .alias("customer_state_clean"),
        F.when(p < 0, F.lit(None))
        .when((p == 0) & (fr > 0), fr * 0.1)
        .when(p > 10000, F.lit(None))
        .otherwise(p)
        .cast("double")
        .alias("price_clean"),
        F.when(F.col("purchase_ts") > ts_lit(as_of), F.lit(None)).otherwise(F.col("purchase_ts")).alias("purchase_ts_final"),
        F.when(flag(F.col("delivered_after_estimated")), "Late Delivery")
        .when(flag((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()), "On Time")
        .when(flag(F.col("approval_before_purchase")), "Data Error")
        .otherwise("Processing")
        .alias("delivery_label"),
    )


def reconcile_layers(layers, tolerance: float = 0.01) -> DataFrame:
    """The seven cross-layer tests, one row each: check_name, expected,
    actual, failures (rows, orders or keys breaking the test) and status.

    1. items_vs_payments: orders whose staged price + freight differs from
       their staged payments by more than 10% (interest and vouchers allowed).
    2. fact_foreign_keys: fact keys with no dimension row.
    3. fact_grain: repeated (order_id, order_item_id) in the fact.
    4. revenue_mart_vs_fact: fact rows with a payment dated within the
       calendar against revenue mart rows.
    5. segment_completeness: people of the revenue mart without a segment.
    6. revenue_totals: item revenue of the revenue, customer, seller and
       geographic marts against the fact (within ``tolerance``, or a billionth
       of a larger total).
    7. state_coverage: customer states of the revenue mart missing from the
       geographic mart.
    """
    fact = layers.fact_order_items
    rev = layers.revenue_mart
    rows = []

    items = layers.stg_order_items.groupBy("order_id").agg((money_sum("price") + money_sum("freight_value")).alias("it"))
    pays = layers.stg_order_payments.groupBy("order_id").agg(money_sum("payment_value").alias("pv"))
    both = items.join(pays, "order_id", "inner")
    rows.append(
        both.agg(
            F.count(F.lit(1)).cast("double").alias("expected"),
            F.count_if(F.abs(F.col("pv") - F.col("it")) > F.abs(F.col("it")) * 0.10 + tolerance).cast("double").alias("actual"),
        ).select(F.lit("items_vs_payments").alias("check_name"), "expected", "actual", F.col("actual").cast("long").alias("failures"))
    )

    fk = F.lit(0).cast("long")
    orphan_parts = []
    for col, dim, key in (
        ("customer_sk", layers.dim_customer, "customer_sk"),
        ("product_sk", layers.dim_product, "product_sk"),
        ("seller_sk", layers.dim_seller, "seller_sk"),
        ("order_sk", layers.dim_orders, "order_sk"),
        ("payment_sk", layers.dim_payment, "payment_sk"),
        ("review_sk", layers.dim_order_reviews, "review_sk"),
        ("order_date_sk", layers.dim_date, "date_sk"),
        ("shipping_limit_date_sk", layers.dim_date, "date_sk"),
        ("customer_geography_sk", layers.dim_geolocation, "geolocation_sk"),
        ("seller_geography_sk", layers.dim_geolocation, "geolocation_sk"),
    ):
        keys = dim.select(F.col(key).alias("_k")).distinct()
        orphan_parts.append(
            fact.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti").agg(
                F.count(F.lit(1)).alias("n")
            )
        )
    orphans = orphan_parts[0]
    for p in orphan_parts[1:]:
        orphans = orphans.unionByName(p)
    rows.append(
        orphans.agg(F.sum("n").cast("long").alias("failures")).select(
            F.lit("fact_foreign_keys").alias("check_name"),
            F.lit(0.0).alias("expected"),
            F.col("failures").cast("double").alias("actual"),
            (F.col("failures") + fk).alias("failures"),
        )
    )

    dup = fact.groupBy("order_id", "order_item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    rows.append(
        dup.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("fact_grain").alias("check_name"), F.lit(0.0).alias("expected"),
            F.col("failures").cast("double").alias("actual"), "failures",
        )
    )

    expected = layers.sales.agg(F.count(F.lit(1)).cast("double").alias("expected"))
    actual = rev.agg(F.count(F.lit(1)).cast("double").alias("actual"))
    rows.append(
        expected.crossJoin(actual).select(
            F.lit("revenue_mart_vs_fact").alias("check_name"), "expected", "actual",
            F.abs(F.col("expected") - F.col("actual")).cast("long").alias("failures"),
        )
    )

    people = rev.select("customer_unique_id").distinct()
    seg = layers.customer_mart.where(F.col("customer_segment").isNotNull()).select(
        F.col("customer_unique_id").alias("_p")
    )
    missing = people.join(seg, F.col("customer_unique_id").eqNullSafe(F.col("_p")), "left_anti")
    rows.append(
        people.agg(F.count(F.lit(1)).cast("double").alias("expected"))
        .crossJoin(missing.agg(F.count(F.lit(1)).alias("failures")))
        .select(
            F.lit("segment_completeness").alias("check_name"), "expected",
            (F.col("expected") - F.col("failures")).alias("actual"), "failures",
        )
    )

    base = layers.sales.agg(money_sum("price").alias("expected"))
    totals = (
        rev.agg(money_sum("item_price").alias("t"))
        .unionByName(layers.customer_mart.agg(money_sum("total_spent").alias("t")))
        .unionByName(layers.seller_mart.agg(money_sum("total_revenue").alias("t")))
        .unionByName(layers.geographic_mart.agg(money_sum("total_revenue").alias("t")))
    )
    rows.append(
        totals.crossJoin(base)
        .agg(
            F.first("expected").alias("expected"),
            F.max(F.abs(F.col("t") - F.col("expected"))).alias("actual"),
            F.count_if(F.abs(F.col("t") - F.col("expected")) > F.greatest(F.lit(tolerance), F.abs("expected") * RELATIVE_TOLERANCE)).cast("long").alias("failures"),
        )
        .select(F.lit("revenue_totals").alias("check_name"), "expected", "actual", "failures")
    )

    states = rev.select("customer_state").distinct()
    covered = layers.geographic_mart.select(F.col("state_code").alias("_s"))
    uncovered = states.join(covered, F.col("customer_state").eqNullSafe(F.col("_s")), "left_anti")
    rows.append(
        states.agg(F.count(F.lit(1)).cast("double").alias("expected"))
        .crossJoin(uncovered.agg(F.count(F.lit(1)).alias("failures")))
        .select(
            F.lit("state_coverage").alias("check_name"), "expected",
            (F.col("expected") - F.col("failures")).alias("actual"), "failures",
        )
    )

    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
