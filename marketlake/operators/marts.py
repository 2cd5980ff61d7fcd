"""Analytics marts: wide, denormalised tables for dashboards.

The revenue mart (one row per sold item) is the base of the customer,
seller, payment, geographic and delivery marts; the orders mart is built
from the fact. Ratios are NULL on a zero denominator and rounded to 2
places; a missing review scores 0 in the revenue mart, so marts built on it
average those zeros in.

Distinct counts over unbounded domains (orders, sellers, products,
categories) use ``countDistinct``, which Spark plans as a two-level
aggregate with map-side combining. Distinct counts over small bounded
domains (payment types, quarters, months, calendar days) use
``size(collect_set(...))``, whose per-group set cannot outgrow the domain.
Per-group totals that the source computes with windows over sellers,
products and persons are grouped aggregates joined back, so a hot key is
combined map-side instead of buffered in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import rules as R
from marketlake.functions.columns import (
    money_sum,
    bool01,
    date_lit,
    pct,
    ratio,
    round2,
    ts_lit,
    year_quarter_label,
    year_week_label,
)
from marketlake.operators.ranking import number_in_steps
from marketlake.operators.warehouse import CALENDAR_END, CALENDAR_START


def aggregate_with_distincts(df: DataFrame, keys, figures, distincts: dict, by: list[str] | None = None) -> DataFrame:
    """``groupBy(keys)`` with plain figures, plus exact distinct counts
    (``name: column``) from a second aggregate joined back, NULL keys
    matching. Keeping the distinct counts (planned with Expand) apart from
    the many plain figures keeps each generated aggregate small. ``by``
    names a subset of the keys that determines the rest (for example
    ``order_id`` for order attributes); the distinct counts are grouped by
    it alone."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    plain = df.groupBy(*key_cols).agg(*figures)
    key_names = plain.columns[: len(key_cols)]
    if by:
        count_keys = [F.col(k).alias(f"_k{i}") for i, k in enumerate(by)]
        key_names = list(by)
    else:
        count_keys = [k.alias(f"_k{i}") for i, k in enumerate(key_cols)]
    counts = df.groupBy(*count_keys).agg(*[F.countDistinct(c).alias(name) for name, c in distincts.items()])
    cond = None
    for i, name in enumerate(key_names):
        part = F.col(name).eqNullSafe(F.col(f"_k{i}"))
        cond = part if cond is None else cond & part
    return plain.join(counts, cond, "left").drop(*[f"_k{i}" for i in range(len(key_names))])


def n_distinct_small(c) -> F.Column:
    """Distinct non-NULL values of a column over a small bounded domain."""
    return F.size(F.collect_set(c)).cast("long")


def calendar_filter(df: DataFrame, date_col: str = "order_date", start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Keep rows dated within the calendar dimension's range (the marts
    inner-join the calendar)."""
    return df.where(F.col(date_col).between(date_lit(start), date_lit(end)))


def sales_rows(layers) -> DataFrame:
    """Fact rows that reach the marts: with a first payment and dated within
    the calendar. Carries the attributes of the joined dimensions."""
    return calendar_filter(layers.fact_detail.where(F.col("payment_sk").isNotNull()))


def with_calendar_parts(df: DataFrame, date_col: str = "order_date", prefix: str = "order_") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns(
        {
            f"{prefix}year": F.year(d).cast("long"),
            f"{prefix}quarter": F.quarter(d).cast("long"),
            f"{prefix}month": F.month(d).cast("long"),
            f"{prefix}day_of_week": F.dayofweek(d).cast("long"),
        }
    )


REVENUE_COLUMNS = [
    "revenue_sk", "order_id", "order_item_id", "customer_id", "customer_unique_id", "product_id", "seller_id",
    "order_date", "order_year", "order_quarter", "order_month", "order_day_of_week", "is_weekend_order",
    "year_quarter", "year_month", "year_week", "customer_city", "customer_state", "customer_zip_code_prefix",
    "product_category_portuguese", "product_category_english", "product_weight_g", "product_length_cm",
    "product_height_cm", "product_width_cm", "product_weight_category", "seller_city", "seller_state",
    "seller_zip_code_prefix", "payment_type", "payment_sequential", "payment_installments", "order_status",
    "review_score", "satisfaction_level", "item_price", "freight_cost", "allocated_payment", "total_item_cost",
    "payment_premium", "payment_markup_pct", "freight_to_price_ratio_pct", "price_per_installment",
    "payment_behavior_type", "shipping_complexity", "market_segment", "item_sequence_in_order",
    "total_items_in_order", "total_order_value", "customer_order_sequence", "seller_monthly_orders",
    "product_monthly_sales", "flag_invalid_price", "flag_invalid_payment", "flag_invalid_freight",
    "flag_invalid_installments", "last_updated_timestamp",
]


def item_economics(df: DataFrame) -> DataFrame:
    """Per-item money measures from price, freight, allocated payment and
    installments."""
    p, fr, pay, n = F.col("item_price"), F.col("freight_cost"), F.col("allocated_payment"), F.col("payment_installments")
    return df.withColumns(
        {
            "total_item_cost": p + fr,
            "payment_premium": round2(pay - p),
            "payment_markup_pct": round2((ratio(pay, p) - 1) * 100),
            "freight_to_price_ratio_pct": round2(ratio(fr, p) * 100),
            "price_per_installment": round2(ratio(p, n)),
            "payment_behavior_type": R.payment_behavior_item(n),
        }
    )


def classify_geography(df: DataFrame, buyer_state: str = "customer_state", seller_state: str = "seller_state") -> DataFrame:
    return df.withColumns(
        {
            "shipping_complexity": R.shipping_complexity(buyer_state, seller_state),
            "market_segment": R.market_segment(buyer_state),
        }
    )


def calendar_periods(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns(
        {
            "year_quarter": year_quarter_label(d),
            "year_month": F.date_format(d, "yyyy-MM"),
            "year_week": year_week_label(d),
        }
    )


def item_context(df: DataFrame) -> DataFrame:
    """Item position, count and price sum within its order; row sequence per
    customer record; distinct orders per seller-month and items per
    product-month.

    An order and a customer record (which belongs to one order) have few
    items, so windows serve them. Sellers and products may have very many:
    their figures are grouped aggregates joined back.
    """
    seller_month = df.groupBy("seller_id", "order_year", "order_month").agg(
        F.countDistinct("order_id").alias("seller_monthly_orders")
    )
    product_month = df.groupBy("product_id", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("product_monthly_sales")
    )
    order = Window.partitionBy("order_id")
    position = order.orderBy(F.asc_nulls_first("order_item_id"), F.asc_nulls_first("revenue_sk"))
    record = Window.partitionBy("customer_id").orderBy(
        *[F.asc_nulls_first(c) for c in ("order_date", "order_id", "order_item_id", "revenue_sk")]
    )
    return (
        df.withColumns(
            {
                "item_sequence_in_order": F.row_number().over(position).cast("long"),
                "total_items_in_order": F.count(F.lit(1)).over(order),
                "total_order_value": F.sum(F.col("item_price").cast("decimal(38,6)")).over(order).cast("double"),
                "customer_order_sequence": F.row_number().over(record).cast("long"),
            }
        )
        .join(seller_month, on=["seller_id", "order_year", "order_month"], how="left")
        .join(product_month, on=["product_id", "order_year", "order_month"], how="left")
    )


def flag_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "flag_invalid_price": bool01(F.col("item_price") <= 0),
            "flag_invalid_payment": bool01(F.col("allocated_payment") <= 0),
            "flag_invalid_freight": bool01(F.col("freight_cost") < 0),
            "flag_invalid_installments": bool01(F.col("payment_installments") <= 0),
        }
    )


def revenue_base(sales: DataFrame) -> DataFrame:
    """The columns that the rest of the revenue mart follows from. Only these
    are shuffled for the per-order and per-group context."""
    return with_calendar_parts(sales).select(
        F.concat_ws("-", "order_id", F.col("order_item_id").cast("string")).alias("revenue_sk"),
        "order_id",
        "order_item_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
        "order_date",
        "order_year",
        "order_quarter",
        "order_month",
        "order_day_of_week",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
        F.col("product_category_name").alias("product_category_portuguese"),
        F.col("product_category_name_english").alias("product_category_english"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "seller_city",
        "seller_state",
        "seller_zip_code_prefix",
        "payment_type",
        "payment_sequential",
        "payment_installments",
        "order_status",
        "keyed_review_score",
        F.col("price").alias("item_price"),
        F.col("freight_value").alias("freight_cost"),
        F.col("payment_value").alias("allocated_payment"),
    )


def revenue_measures(base: DataFrame) -> DataFrame:
    """Money measures, labels, classes and flags of each row by itself."""
    labelled = base.withColumns(
        {
            "is_weekend_order": F.col("order_day_of_week").isin(1, 7),
            "product_weight_category": R.product_weight_category("product_weight_g"),
            "review_score": F.coalesce("keyed_review_score", F.lit(0)).cast("long"),
            "satisfaction_level": R.item_satisfaction_level("keyed_review_score"),
        }
    )
    return flag_measures(classify_geography(item_economics(calendar_periods(labelled))))


def revenue_mart(layers) -> DataFrame:
    """Item-grain revenue mart: every sale with its buyer, product, seller,
    payment, status and review, money measures, calendar labels, order and
    seller context and 0/1 quality flags."""
    return revenue_measures(item_context(revenue_base(layers.sales))).withColumn(
        "last_updated_timestamp", ts_lit(layers.as_of)
    ).select(*REVENUE_COLUMNS)


# Customer mart ---------------------------------------------------------------


def customer_aggregates(revenue: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per person (customer_unique_id; NULL is one person)."""
    score = F.col("review_score")
    last, first = F.max("order_date"), F.min("order_date")
    agg = aggregate_with_distincts(
        revenue,
        ["customer_unique_id"],
        [
            F.min("customer_id").alias("customer_id"),
            F.min("customer_city").alias("customer_city"),
            F.min("customer_state").alias("customer_state"),
            F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
            money_sum("item_price").alias("total_spent"),
            money_sum("freight_cost").alias("total_freight_paid"),
            money_sum("allocated_payment").alias("total_payments_made"),
            first.alias("first_order_date"),
            last.alias("last_order_date"),
            F.avg("payment_installments").alias("avg_installments_used"),
            n_distinct_small("payment_type").alias("payment_methods_used"),
            F.avg(score).alias("avg_review_score"),
            F.sum(bool01(score >= 4)).alias("positive_reviews"),
            F.sum(bool01(score <= 2)).alias("negative_reviews"),
            F.sum(bool01(score > 0)).alias("total_reviews_given"),
            # Distinct values of a constant: 1 when any item shipped within the state.
            n_distinct_small(F.when(F.col("shipping_complexity") == "same_state", F.lit(1))).alias("same_state_orders"),
            n_distinct_small(F.when(F.col("is_weekend_order"), F.col("order_date"))).alias("weekend_orders"),
            n_distinct_small("order_quarter").alias("quarters_active"),
            n_distinct_small("year_month").alias("months_active"),
        ],
        {
            "total_orders": "order_id",
            "categories_purchased": "product_category_english",
            "sellers_used": "seller_id",
        },
    )
    return agg.withColumns(
        {
            "days_since_last_order": F.datediff(date_lit(as_of), F.col("last_order_date")).cast("long"),
            "days_as_customer": (F.datediff("last_order_date", "first_order_date") + 1).cast("long"),
        }
    )


def customer_lifetime_value(df: DataFrame) -> DataFrame:
    spent, orders, days = F.col("total_spent"), F.col("total_orders"), F.col("days_as_customer")
    return df.withColumns(
        {
            "avg_order_value": round2(ratio(spent, orders)),
            "annual_spending_rate": round2(ratio(spent, days) * 365),
            "annual_order_frequency": round2(ratio(orders, days) * 365),
            "predicted_annual_clv": round2(
                ratio(spent, orders) * (ratio(orders, days) * 365) * R.clv_multiplier("avg_review_score")
            ),
        }
    )


def customer_segments(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "satisfaction_tier": R.satisfaction_tier("avg_review_score"),
            "purchase_frequency_tier": R.purchase_frequency_tier("total_orders", "days_as_customer"),
            "customer_segment": R.customer_segment("total_orders", "total_spent", "days_since_last_order"),
            "churn_risk_level": R.churn_risk("days_since_last_order"),
            "geographic_region": R.region("customer_state"),
            "market_tier": R.market_tier("customer_state"),
        }
    )


def customer_behavior(df: DataFrame) -> DataFrame:
    orders = F.col("total_orders")
    return df.withColumns(
        {
            "category_diversity_ratio": round2(ratio("categories_purchased", orders)),
            "weekend_shopping_pct": pct("weekend_orders", orders),
            "local_shopping_pct": pct("same_state_orders", orders),
            "satisfaction_rate_pct": pct("positive_reviews", "total_reviews_given"),
            "review_completion_rate_pct": pct("total_reviews_given", orders),
            "engagement_consistency": round2(ratio("months_active", "days_as_customer") * 30),
        }
    )


CUSTOMER_COLUMNS = [
    "customer_sk", "customer_unique_id", "customer_id", "customer_city", "customer_state",
    "customer_zip_code_prefix", "total_orders", "total_spent", "total_freight_paid", "total_payments_made",
    "days_as_customer", "days_since_last_order", "first_order_date", "last_order_date", "avg_order_value",
    "annual_spending_rate", "annual_order_frequency", "predicted_annual_clv", "categories_purchased",
    "sellers_used", "avg_installments_used", "payment_methods_used", "category_diversity_ratio",
    "weekend_shopping_pct", "local_shopping_pct", "avg_review_score", "positive_reviews", "negative_reviews",
    "total_reviews_given", "satisfaction_rate_pct", "review_completion_rate_pct", "satisfaction_tier",
    "quarters_active", "months_active", "engagement_consistency", "purchase_frequency_tier", "customer_segment",
    "churn_risk_level", "geographic_region", "market_tier", "last_updated_timestamp",
]


def customer_mart(revenue: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per-person mart: lifetime value, segment, churn risk, tiers and
    behaviour ratios."""
    df = customer_behavior(customer_segments(customer_lifetime_value(customer_aggregates(revenue, as_of))))
    return df.withColumns(
        {"customer_sk": F.col("customer_unique_id"), "last_updated_timestamp": ts_lit(as_of)}
    ).select(*CUSTOMER_COLUMNS)


# Seller mart -----------------------------------------------------------------


def seller_aggregates(revenue: DataFrame, as_of: _dt.datetime) -> DataFrame:
    score = F.col("review_score")
    sc = F.col("shipping_complexity")
    agg = aggregate_with_distincts(
        revenue,
        ["seller_id", "seller_city", "seller_state", "seller_zip_code_prefix"],
        [
            F.count(F.lit(1)).alias("total_items_sold"),
            money_sum("item_price").alias("total_revenue"),
            money_sum("freight_cost").alias("total_freight_revenue"),
            money_sum("allocated_payment").alias("total_payment_received"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
            F.avg(score).alias("avg_review_score"),
            F.sum(bool01(score >= 4)).alias("positive_reviews"),
            F.sum(bool01(score <= 2)).alias("negative_reviews"),
            F.sum(bool01(score > 0)).alias("total_reviews_received"),
            F.avg("payment_installments").alias("avg_installments_offered"),
            n_distinct_small("payment_type").alias("payment_methods_accepted"),
            F.count(F.when(sc == "cross_region", 1)).alias("cross_state_sales"),
            F.count(F.when(sc == "same_state", 1)).alias("local_sales"),
            n_distinct_small(F.when(F.col("is_weekend_order"), F.col("order_date"))).alias("weekend_sales"),
            n_distinct_small("order_quarter").alias("quarters_active"),
            n_distinct_small("year_month").alias("months_active"),
        ],
        {
            "total_orders": "order_id",
            "unique_customers": "customer_id",
            "states_served": "customer_state",
            "cities_served": "customer_city",
            "unique_products_sold": "product_id",
            "categories_sold": "product_category_english",
        },
        by=["seller_id"],
    )
    return agg.withColumns(
        {
            "days_active": (F.datediff("last_sale_date", "first_sale_date") + 1).cast("long"),
            "days_since_last_sale": F.datediff(date_lit(as_of), F.col("last_sale_date")).cast("long"),
        }
    )


def seller_efficiency(df: DataFrame) -> DataFrame:
    orders, days = F.col("total_orders"), F.col("days_active")
    return df.withColumns(
        {
            "revenue_per_order": round2(ratio("total_revenue", orders)),
            "daily_revenue_rate": round2(ratio("total_revenue", days)),
            "daily_order_rate": round2(ratio(orders, days)),
            "avg_sales_per_product": round2(ratio("total_items_sold", "unique_products_sold")),
            "product_diversity_per_order": round2(ratio("unique_products_sold", orders)),
            "cross_state_sales_pct": pct("cross_state_sales", orders),
            "customer_repeat_rate": round2(ratio(orders, "unique_customers")),
            "customer_acquisition_efficiency": round2(ratio("unique_customers", orders)),
            "national_market_penetration_pct": round2(F.col("states_served") / 27.0 * 100),
            "positive_review_rate_pct": pct("positive_reviews", "total_reviews_received"),
            "review_coverage_rate_pct": pct("total_reviews_received", orders),
            "weekend_sales_pct": pct("weekend_sales", orders),
            "operational_consistency": round2(ratio("months_active", days) * 30),
        }
    )


def seller_tiers(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "seller_category_focus": R.seller_category_focus("categories_sold"),
            "quality_tier": R.quality_tier("avg_review_score"),
            "performance_tier": R.performance_tier("total_revenue", "avg_review_score", "total_orders"),
            "activity_level": R.activity_level("days_since_last_sale"),
            "business_maturity": R.business_maturity("days_active", "total_orders"),
            "seller_segment": R.seller_segment("total_revenue", "unique_customers"),
            "seller_region": R.region("seller_state"),
            "growth_trend": R.growth_trend("days_since_last_sale", "total_orders"),
        }
    )


SELLER_COLUMNS = [
    "seller_sk", "seller_id", "seller_city", "seller_state", "seller_zip_code_prefix", "total_orders",
    "total_items_sold", "total_revenue", "total_freight_revenue", "total_payment_received", "days_active",
    "days_since_last_sale", "first_sale_date", "last_sale_date", "revenue_per_order", "daily_revenue_rate",
    "daily_order_rate", "avg_sales_per_product", "product_diversity_per_order", "cross_state_sales_pct",
    "customer_repeat_rate", "unique_customers", "states_served", "cities_served", "cross_state_sales",
    "local_sales", "customer_acquisition_efficiency", "national_market_penetration_pct", "unique_products_sold",
    "categories_sold", "seller_category_focus", "avg_review_score", "positive_reviews", "negative_reviews",
    "total_reviews_received", "positive_review_rate_pct", "review_coverage_rate_pct", "quality_tier",
    "performance_tier", "activity_level", "business_maturity", "seller_segment", "avg_installments_offered",
    "payment_methods_accepted", "weekend_sales", "quarters_active", "months_active", "weekend_sales_pct",
    "operational_consistency", "seller_region", "growth_trend", "last_updated_timestamp",
]


def seller_mart(revenue: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per-seller mart: volume, activity span, efficiency ratios and tiers."""
    df = seller_tiers(seller_efficiency(seller_aggregates(revenue, as_of)))
    return df.withColumns({"seller_sk": F.col("seller_id"), "last_updated_timestamp": ts_lit(as_of)}).select(
        *SELLER_COLUMNS
    )


# Payment mart ----------------------------------------------------------------


def installment_value(df: DataFrame, rate: float = 0.02) -> DataFrame:
    pay, n, p = F.col("allocated_payment"), F.col("payment_installments"), F.col("item_price")
    return df.withColumns(
        {
            "payment_per_installment": round2(ratio(pay, n)),
            "payment_premium_pct": round2(ratio(pay - p, p) * 100),
            "payment_present_value": F.when(n == 1, pay).otherwise(round2(pay / F.pow(F.lit(1.0 + rate), n - 1))),
            "purchase_value_category": R.purchase_value_category(p),
        }
    )


def payment_risk(df: DataFrame) -> DataFrame:
    t, n = F.col("payment_type"), F.col("payment_installments")
    return df.withColumns(
        {
            "payment_risk_level": R.payment_risk_level(n),
            "credit_behavior_type": R.credit_behavior_type(t, n),
            "installment_category": R.installment_category(n),
            "is_credit_card": bool01(t == "credit_card"),
            "is_boleto": bool01(t == "boleto"),
            "is_debit_card": bool01(t == "debit_card"),
            "is_voucher": bool01(t == "voucher"),
            "affordability_index": R.affordability_index(n),
            "credit_utilization_level": R.credit_utilization_level(t, n),
            "flag_high_installments": bool01(n > 12),
            "flag_high_payment_premium": bool01(F.col("allocated_payment") > F.col("item_price") * 1.1),
            "flag_undefined_payment": bool01(t == "not_defined"),
            "flag_invalid_installments": bool01(n == 0),
            "payment_satisfaction_profile": R.payment_satisfaction_profile("review_score", n),
        }
    )


def customer_payment_profile(df: DataFrame) -> DataFrame:
    """Per customer record, attached to each of its items: usage shares of
    the four payment types, installment figures and profile classes."""
    prof = df.groupBy("customer_id").agg(
        F.round(F.avg("is_credit_card") * 100, 1).alias("credit_card_usage_pct"),
        F.round(F.avg("is_boleto") * 100, 1).alias("boleto_usage_pct"),
        F.round(F.avg("is_debit_card") * 100, 1).alias("debit_card_usage_pct"),
        F.round(F.avg("is_voucher") * 100, 1).alias("voucher_usage_pct"),
        F.avg("payment_installments").alias("customer_avg_installments"),
        F.max("payment_installments").alias("customer_max_installments"),
        F.round(F.avg("affordability_index"), 1).alias("customer_affordability_index"),
        F.count(F.lit(1)).alias("customer_total_transactions"),
    )
    prof = prof.withColumns(
        {
            "customer_payment_profile": R.customer_payment_profile(
                "credit_card_usage_pct", "boleto_usage_pct", "debit_card_usage_pct", "voucher_usage_pct"
            ),
            "customer_installment_behavior": R.customer_installment_behavior("customer_avg_installments"),
        }
    )
    return df.join(prof, on="customer_id", how="left")


PAYMENT_COLUMNS = [
    "payment_transaction_sk", "order_id", "order_item_id", "customer_id", "customer_unique_id", "product_id",
    "seller_id", "order_date", "order_year", "order_quarter", "order_month", "year_quarter", "year_month",
    "customer_city", "customer_state", "product_category_english", "product_weight_category", "payment_type",
    "payment_installments", "item_price", "allocated_payment", "freight_cost", "total_item_cost",
    "payment_per_installment", "payment_premium_pct", "payment_present_value", "purchase_value_category",
    "payment_risk_level", "credit_behavior_type", "installment_category", "is_credit_card", "is_boleto",
    "is_debit_card", "is_voucher", "affordability_index", "credit_utilization_level", "flag_high_installments",
    "flag_high_payment_premium", "flag_undefined_payment", "flag_invalid_installments", "review_score",
    "satisfaction_level", "payment_satisfaction_profile", "credit_card_usage_pct", "boleto_usage_pct",
    "debit_card_usage_pct", "voucher_usage_pct", "customer_avg_installments", "customer_max_installments",
    "customer_affordability_index", "customer_total_transactions", "customer_payment_profile",
    "customer_installment_behavior", "last_updated_timestamp",
]


def payment_mart(revenue: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Item-grain payment mart: present value, risk, credit and installment
    classes, and the buyer record's payment profile."""
    base = revenue.drop("flag_invalid_installments").withColumn("payment_transaction_sk", F.col("revenue_sk"))
    df = customer_payment_profile(payment_risk(installment_value(base)))
    return df.withColumn("last_updated_timestamp", ts_lit(as_of)).select(*PAYMENT_COLUMNS)


# Geographic mart -------------------------------------------------------------


def city_aggregates(revenue: DataFrame) -> DataFrame:
    score, sc, t = F.col("review_score"), F.col("shipping_complexity"), F.col("payment_type")
    return aggregate_with_distincts(
        revenue,
        [F.col("customer_state").alias("state_code"), "customer_city"],
        [
            F.count(F.lit(1)).alias("total_items_sold"),
            money_sum("item_price").alias("total_revenue"),
            money_sum("freight_cost").alias("total_freight_revenue"),
            money_sum("allocated_payment").alias("total_payment_received"),
            F.avg("item_price").alias("avg_item_price"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            (F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("days_active"),
            F.avg(score).alias("avg_review_score"),
            F.sum(bool01(score >= 4)).alias("positive_reviews"),
            F.sum(bool01(score > 0)).alias("total_reviews"),
            F.avg("payment_installments").alias("avg_installments_used"),
            F.count(F.when(t == "credit_card", 1)).alias("credit_card_transactions"),
            F.count(F.when(t == "boleto", 1)).alias("boleto_transactions"),
            F.count(F.when(sc == "same_state", 1)).alias("local_orders"),
            F.count(F.when(sc == "cross_region", 1)).alias("cross_region_orders"),
            F.count(F.when(F.col("is_weekend_order"), 1)).alias("weekend_orders"),
            n_distinct_small("order_quarter").alias("quarters_active"),
            n_distinct_small("year_month").alias("months_active"),
        ],
        {
            "total_orders": "order_id",
            "total_customers": "customer_unique_id",
            "total_sellers": "seller_id",
            "total_products_sold": "product_id",
            "total_categories_sold": "product_category_english",
        },
    )


def state_aggregates(cities: DataFrame) -> DataFrame:
    """Sum city figures to the state: counts and money add, means average,
    spans and category counts take the max (so a seller serving several
    cities counts once per city)."""
    s = F.sum
    return cities.groupBy("state_code").agg(
        s("total_orders").alias("total_orders"),
        s("total_items_sold").alias("total_items_sold"),
        s("total_customers").alias("total_customers"),
        s("total_sellers").alias("total_sellers"),
        s("total_products_sold").alias("total_products_sold"),
        F.max("total_categories_sold").alias("total_categories_available"),
        F.countDistinct("customer_city").alias("total_cities"),
        money_sum("total_revenue").alias("total_revenue"),
        money_sum("total_freight_revenue").alias("total_freight_revenue"),
        money_sum("total_payment_received").alias("total_payment_received"),
        F.avg("avg_item_price").alias("avg_item_price"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.max("days_active").cast("long").alias("days_active"),
        F.avg("avg_review_score").alias("avg_review_score"),
        s("positive_reviews").alias("positive_reviews"),
        s("total_reviews").alias("total_reviews"),
        F.avg("avg_installments_used").alias("avg_installments_used"),
        s("credit_card_transactions").alias("credit_card_transactions"),
        s("boleto_transactions").alias("boleto_transactions"),
        s("local_orders").alias("local_orders"),
        s("cross_region_orders").alias("cross_region_orders"),
        s("weekend_orders").alias("weekend_orders"),
        F.max("quarters_active").alias("quarters_active"),
        F.max("months_active").alias("months_active"),
    )


def market_indicators(df: DataFrame) -> DataFrame:
    o, c, days, cities = F.col("total_orders"), F.col("total_customers"), F.col("days_active"), F.col("total_cities")
    return df.withColumns(
        {
            "revenue_per_customer": round2(ratio("total_revenue", c)),
            "orders_per_customer": round2(ratio(o, c)),
            "average_order_value": round2(ratio("total_revenue", o)),
            "revenue_per_seller": round2(ratio("total_revenue", "total_sellers")),
            "customers_per_seller": round2(ratio(c, "total_sellers")),
            "daily_revenue_rate": round2(ratio("total_revenue", days)),
            "daily_order_rate": round2(ratio(o, days)),
            "customers_per_city": round2(ratio(c, cities)),
            "sellers_per_city": round2(ratio("total_sellers", cities)),
            "revenue_per_city": round2(ratio("total_revenue", cities)),
            "customer_satisfaction_rate_pct": pct("positive_reviews", "total_reviews"),
            "credit_card_usage_pct": pct("credit_card_transactions", o),
            "boleto_usage_pct": pct("boleto_transactions", o),
            "local_shipping_pct": pct("local_orders", o),
            "cross_region_shipping_pct": pct("cross_region_orders", o),
            "weekend_activity_pct": pct("weekend_orders", o),
            "market_activity_consistency": round2(ratio("months_active", days) * 30),
        }
    )


def market_scoring(df: DataFrame) -> DataFrame:
    o, c = F.col("total_orders"), F.col("total_customers")
    return df.withColumns(
        {
            "geographic_region": R.region("state_code"),
            "market_tier": R.geographic_market_tier("state_code"),
            "market_development_tier": R.market_development_tier("total_revenue", c),
            "market_maturity": R.market_maturity("days_active", c),
            "market_density": R.market_density(ratio(c, "total_cities")),
            "payment_preference_profile": R.payment_preference_profile(
                ratio("credit_card_transactions", o), ratio("boleto_transactions", o)
            ),
            "logistics_profile": R.logistics_profile(ratio("local_orders", o), ratio("cross_region_orders", o)),
            "seller_competition_level": R.seller_competition_level(ratio("total_sellers", c)),
            "market_opportunity_index": R.market_opportunity_index(c, "total_revenue", "avg_review_score", "days_active"),
        }
    )


GEOGRAPHIC_COLUMNS = [
    "state_code", "total_cities", "geographic_region", "market_tier", "total_orders", "total_items_sold",
    "total_customers", "total_sellers", "total_products_sold", "total_categories_available", "total_revenue",
    "total_freight_revenue", "total_payment_received", "revenue_per_customer", "orders_per_customer",
    "average_order_value", "revenue_per_seller", "customers_per_seller", "daily_revenue_rate", "daily_order_rate",
    "market_development_tier", "market_maturity", "customers_per_city", "sellers_per_city", "revenue_per_city",
    "market_density", "avg_review_score", "customer_satisfaction_rate_pct", "avg_installments_used",
    "credit_card_usage_pct", "boleto_usage_pct", "payment_preference_profile", "local_orders",
    "cross_region_orders", "local_shipping_pct", "cross_region_shipping_pct", "logistics_profile",
    "weekend_orders", "weekend_activity_pct", "quarters_active", "months_active", "days_active",
    "first_order_date", "last_order_date", "market_activity_consistency", "seller_competition_level",
    "market_opportunity_index", "last_updated_timestamp",
]


def geographic_mart(revenue: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per customer state, summed from per-city aggregates, with market
    indicators, class rules and an opportunity index."""
    df = market_scoring(market_indicators(state_aggregates(city_aggregates(revenue))))
    return df.withColumn("last_updated_timestamp", ts_lit(as_of)).select(*GEOGRAPHIC_COLUMNS)


# Orders mart -----------------------------------------------------------------


# Order-level attributes: equal on every item of an order, so they are
# grouping columns (functionally dependent on order_id) rather than
# ``first`` aggregates, which keeps the aggregate hash-based.
ORDER_ATTRIBUTES = {
    "customer_id": "customer_id",
    "customer_unique_id": "customer_unique_id",
    "customer_city": "customer_city",
    "customer_state": "customer_state",
    "customer_zip_code_prefix": "customer_zip_code_prefix",
    "order_date": "order_date",
    "order_status": "order_status",
    "purchase_ts": "order_purchase_timestamp",
    "approved_ts": "order_approved_at",
    "carrier_ts": "order_delivered_carrier_date",
    "delivered_ts": "order_delivered_customer_date",
    "estimated_ts": "estimated_delivery_date",
}


def order_aggregates(fact_rows: DataFrame) -> DataFrame:
    score = F.col("review_score")
    volume = F.col("product_length_cm") * F.col("product_width_cm") * F.col("product_height_cm")
    keys = [F.col("order_id")] + [F.col(src).alias(dst) for src, dst in ORDER_ATTRIBUTES.items()]
    return fact_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_items"),
        money_sum("price").alias("total_item_value"),
        money_sum("freight_value").alias("total_freight_value"),
        money_sum("payment_value").alias("total_payment_value"),
        F.avg("price").alias("avg_item_price"),
        F.max("price").alias("max_item_price"),
        F.min("price").alias("min_item_price"),
        F.avg("payment_installments").alias("avg_installments"),
        F.max("payment_installments").alias("max_installments"),
        n_distinct_small("payment_type").alias("payment_methods_used"),
        F.avg("product_weight_g").alias("avg_product_weight"),
        F.sum("product_weight_g").alias("total_order_weight"),
        F.avg(volume).alias("avg_product_volume"),
        n_distinct_small("seller_state").alias("seller_states_count"),
        F.avg(score).alias("avg_review_score"),
        F.count(F.when(score >= 4, 1)).alias("positive_reviews"),
        F.count(F.when(score <= 2, 1)).alias("negative_reviews"),
        F.count(F.when(score > 0, 1)).alias("total_reviews"),
        n_distinct_small("seller_id").alias("total_sellers"),
        n_distinct_small("product_id").alias("total_products"),
        n_distinct_small("product_category_name_english").alias("total_categories"),
        n_distinct_small("seller_city").alias("seller_cities_count"),
    )


def order_fulfillment(df: DataFrame, purchase="order_purchase_timestamp", approved="order_approved_at",
                      carrier="order_delivered_carrier_date", delivered="order_delivered_customer_date",
                      estimated="estimated_delivery_date", status="order_status") -> DataFrame:
    """Whole elapsed hours and days between lifecycle steps, delivery
    performance against the estimate and the fulfilment stage."""
    days_late = F.timestamp_diff("DAY", F.col(estimated), F.col(delivered))
    return df.withColumns(
        {
            "approval_time_hours": F.timestamp_diff("HOUR", F.col(purchase), F.col(approved)).cast("long"),
            "carrier_pickup_days": F.timestamp_diff("DAY", F.col(approved), F.col(carrier)).cast("long"),
            "delivery_days": F.timestamp_diff("DAY", F.col(carrier), F.col(delivered)).cast("long"),
            "total_fulfillment_days": F.timestamp_diff("DAY", F.col(purchase), F.col(delivered)).cast("long"),
            "delivery_performance": R.delivery_performance(status, days_late, delivered, estimated),
            "fulfillment_stage": R.fulfillment_stage(approved, carrier, delivered),
        }
    )


def order_complexity(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "order_complexity": R.order_complexity("total_items", "total_sellers"),
            "is_multi_seller_order": F.col("total_sellers") > 1,
            # Outside SP with any seller state: kept as defined by the source.
            "is_cross_state_order": F.coalesce(
                (F.col("customer_state") != "SP") & (F.col("seller_states_count") > 0), F.lit(False)
            ),
            "items_per_seller_ratio": round2(ratio("total_items", "total_sellers")),
            "shipping_weight_category": R.shipping_weight_category("total_order_weight"),
            "logistics_complexity_score": R.logistics_complexity_score(
                "total_sellers", "seller_states_count", "total_items", "total_order_weight", "total_categories"
            ),
        }
    )


def order_value(df: DataFrame) -> DataFrame:
    items, fr = F.col("total_item_value"), F.col("total_freight_value")
    total = round2(items + fr)
    return df.withColumns(
        {
            "total_order_value": total,
            "price_spread": round2(F.col("max_item_price") - F.col("min_item_price")),
            "freight_to_items_ratio_pct": pct(fr, items),
            "payment_coverage_pct": pct("total_payment_value", items + fr),
            "order_value_tier": R.order_value_tier(total),
            "payment_behavior_type": R.order_payment_behavior("max_installments"),
            "value_per_item": round2(ratio(items + fr, "total_items")),
            "satisfaction_level": R.satisfaction_tier("avg_review_score"),
            "customer_region": R.region("customer_state"),
            "market_tier": R.market_tier("customer_state"),
        }
    )


def repeat_purchase(df: DataFrame) -> DataFrame:
    """Orders per person, order sequence by date, and the global ratio of
    orders to people (a one-row aggregate, broadcast). Orders without a
    person are one group, however many they are."""
    overall = df.agg(
        F.round(ratio(F.count(F.lit(1)), F.count_distinct("customer_unique_id")), 2).alias("avg_orders_per_customer")
    )
    order = [F.asc_nulls_first(c) for c in ("order_purchase_timestamp", "order_id")]
    return (
        number_in_steps(
            df, "customer_unique_id", F.col("order_date"), order, "customer_order_sequence", size="customer_total_orders"
        )
        .crossJoin(F.broadcast(overall))
        .withColumn("customer_order_behavior", R.customer_order_behavior("customer_total_orders"))
    )


ORDERS_COLUMNS = [
    "order_sk", "order_id", "customer_id", "customer_unique_id", "order_date", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "estimated_delivery_date",
    "order_year", "order_quarter", "order_month", "order_day_of_week", "is_weekend_order", "approval_time_hours",
    "carrier_pickup_days", "delivery_days", "total_fulfillment_days", "customer_city", "customer_state",
    "customer_zip_code_prefix", "order_status", "delivery_performance", "fulfillment_stage", "total_items",
    "total_sellers", "total_products", "total_categories", "seller_states_count", "seller_cities_count",
    "order_complexity", "is_multi_seller_order", "is_cross_state_order", "customer_total_orders",
    "avg_orders_per_customer", "customer_order_sequence", "customer_order_behavior", "total_item_value",
    "total_freight_value", "total_payment_value", "total_order_value", "avg_item_price", "max_item_price",
    "min_item_price", "price_spread", "freight_to_items_ratio_pct", "payment_coverage_pct", "order_value_tier",
    "avg_installments", "max_installments", "payment_methods_used", "payment_behavior_type", "avg_product_weight",
    "total_order_weight", "avg_product_volume", "shipping_weight_category", "avg_review_score", "total_reviews",
    "positive_reviews", "negative_reviews", "satisfaction_level", "customer_region", "market_tier",
    "items_per_seller_ratio", "value_per_item", "logistics_complexity_score", "last_updated_timestamp",
]


def orders_mart(layers) -> DataFrame:
    """Per-order mart from the fact: fulfilment times, complexity, value,
    repeat purchase and logistics classes. The fact's review score (the
    order's highest) is used, with NULL kept for unreviewed orders."""
    fact_rows = layers.fact_detail.where(F.col("payment_sk").isNotNull())
    orders = calendar_filter(order_aggregates(fact_rows))
    df = with_calendar_parts(orders).withColumn("is_weekend_order", F.col("order_day_of_week").isin(1, 7))
    df = repeat_purchase(order_value(order_complexity(order_fulfillment(df))))
    return df.withColumns(
        {"order_sk": F.col("order_id"), "last_updated_timestamp": ts_lit(layers.as_of)}
    ).select(*ORDERS_COLUMNS)


# Delivery mart ---------------------------------------------------------------

DELIVERY_COLUMNS = [
    "order_id", "order_item_id", "delivery_transaction_sk", "customer_id", "customer_unique_id", "seller_id",
    "product_id", "customer_city", "customer_state", "seller_city", "seller_state", "shipping_complexity",
    "order_date", "order_year", "order_quarter", "order_month", "total_items_in_order", "total_order_value",
    "product_category_english", "product_weight_category", "item_price", "freight_cost", "allocated_payment",
    "review_score", "satisfaction_level", "order_status", "flag_delivered", "flag_in_transit", "flag_canceled",
    "last_updated_timestamp",
]


def delivery_mart(revenue: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Item-grain delivery view of the revenue mart with 0/1 status flags.
    Durations are in ``delivery_durations``, which works per order."""
    s = F.col("order_status")
    return revenue.withColumns(
        {
            "delivery_transaction_sk": F.col("revenue_sk"),
            "flag_delivered": bool01(s == "delivered"),
            "flag_in_transit": bool01(s == "shipped"),
            "flag_canceled": bool01(s == "canceled"),
            "last_updated_timestamp": ts_lit(as_of),
        }
    ).select(*DELIVERY_COLUMNS)


def delivery_durations(dim_orders_df: DataFrame) -> DataFrame:
    """Per order: calendar-day durations between UTC dates of the lifecycle
    steps, with speed and accuracy classes."""
    def d(c):
        return F.to_date(F.col(c))

    purchase, carrier = "order_purchase_timestamp", "order_delivered_carrier_date"
    delivered, estimated = "order_delivered_customer_date", "order_estimated_delivery_date"
    df = dim_orders_df.select(
        "order_id",
        F.datediff(d(delivered), d(purchase)).cast("long").alias("actual_delivery_days"),
        F.datediff(d(estimated), d(purchase)).cast("long").alias("estimated_delivery_days"),
        F.datediff(d(carrier), d(purchase)).cast("long").alias("processing_days"),
        F.datediff(d(delivered), d(carrier)).cast("long").alias("shipping_days"),
        F.datediff(d(delivered), d(estimated)).cast("long").alias("delivery_vs_estimate_days"),
    )
    return delivery_tiers(df)


def delivery_tiers(df: DataFrame) -> DataFrame:
    """Speed class from calendar days to delivery and accuracy class from
    days against the estimate."""
    return df.withColumns(
        {
            "delivery_speed_tier": R.delivery_speed_tier("actual_delivery_days"),
            "delivery_accuracy_tier": R.delivery_accuracy_tier("delivery_vs_estimate_days"),
        }
    )
