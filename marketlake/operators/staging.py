"""Staging layer: one row per natural key, quality flags, bad values kept.

Each ``stage_*`` function takes the raw DataFrame and returns the staged
DataFrame with the contract columns first; a few extra columns that later
layers read (raw time texts) follow them. ``STAGING_COLUMNS`` lists the
published columns of each staged table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import flag, pad_postal, parse_time_text, ts_lit, unparsable
from marketlake.functions.rules import ORDER_STATUSES, STAGING_VALID_STATES
from marketlake.operators.cleaning import dedupe_best, desc_num, desc_time, nulls_last
from marketlake.session import DEFAULT_AS_OF

# Manual translations added to the category lookup when their Portuguese name
# is absent: (Portuguese name, English name).
MANUAL_TRANSLATIONS = (
    ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_and_food_preparators"),
    ("pc_gamer", "pc_gamer"),
)

STAGING_COLUMNS: dict[str, list[str]] = {
    "stg_customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
        "zip_invalid_range", "city_is_empty", "state_invalid", "had_duplicates",
    ],
    "stg_orders": [
        "order_id", "customer_id", "order_status", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts",
        "estimated_ts", "invalid_purchase_timestamp", "invalid_order_status", "approval_before_purchase",
        "carrier_before_approval", "delivery_before_carrier", "delivered_after_estimated", "had_duplicates",
    ],
    "stg_order_items": [
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
        "product_id_is_empty", "shipping_limit_too_old", "shipping_limit_is_future", "price_is_negative",
        "price_is_zero", "price_suspiciously_high", "freight_is_negative", "freight_suspiciously_high",
        "had_duplicates",
    ],
    "stg_order_payments": [
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
        "negative_payment_value", "invalid_installments", "had_duplicates",
    ],
    "stg_order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message", "created_ts",
        "answered_ts", "invalid_creation_date", "score_out_of_range", "answer_before_creation", "title_too_long",
        "message_too_long", "had_duplicates",
    ],
    "stg_products": [
        "product_id", "product_category_name", "product_name_length", "product_description_length",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        "category_is_missing", "category_is_empty", "weight_is_zero", "weight_too_high", "name_too_long",
        "photos_too_many", "had_duplicates",
    ],
    "stg_sellers": [
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", "zip_invalid_range", "city_is_empty",
        "state_invalid", "had_duplicates",
    ],
    "stg_category_translation": [
        "product_category_name", "product_category_name_english", "is_manually_added", "had_duplicates",
        "name_too_long", "english_too_long", "english_is_missing",
    ],
}


def published(name: str, df: DataFrame) -> DataFrame:
    """The published columns of a staged table."""
    return df.select(*STAGING_COLUMNS[name])


def stage_customers(raw: DataFrame, valid_states=STAGING_VALID_STATES) -> DataFrame:
    """One buyer record per customer_id, preferring a known person id."""
    best = dedupe_best(
        raw,
        ["customer_id"],
        [nulls_last("customer_unique_id"), F.col("customer_unique_id")],
    )
    return best.select(
        "customer_id",
        "customer_unique_id",
        pad_postal("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city",
        "customer_state",
        flag((F.col("customer_zip_code_prefix") < 1) | (F.col("customer_zip_code_prefix") > 99999)).alias(
            "zip_invalid_range"
        ),
        flag(F.trim("customer_city") == "").alias("city_is_empty"),
        flag(~F.col("customer_state").isin(*valid_states)).alias("state_invalid"),
        "had_duplicates",
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """One order per order_id: the latest purchase text, then the latest
    approval text, wins (compared as text, as exported). Re-sent earlier
    versions of an order therefore lose to the later one."""
    best = dedupe_best(
        raw,
        ["order_id"],
        [
            F.col("order_purchase_timestamp").isNotNull(),
            F.col("order_purchase_timestamp"),
            F.col("order_approved_at").isNotNull(),
            F.col("order_approved_at"),
        ],
        largest=True,
    )
    parsed = best.withColumns(
        {
            "purchase_ts": parse_time_text("order_purchase_timestamp"),
            "approved_ts": parse_time_text("order_approved_at"),
            "carrier_ts": parse_time_text("order_delivered_carrier_date"),
            "delivered_ts": parse_time_text("order_delivered_customer_date"),
            "estimated_ts": parse_time_text("order_estimated_delivery_date"),
        }
    )
    return parsed.select(
        "order_id",
        "customer_id",
        "order_status",
        "purchase_ts",
        "approved_ts",
        "carrier_ts",
        "delivered_ts",
        "estimated_ts",
        unparsable("order_purchase_timestamp", "purchase_ts").alias("invalid_purchase_timestamp"),
        flag(~F.col("order_status").isin(*ORDER_STATUSES)).alias("invalid_order_status"),
        flag(F.col("approved_ts") < F.col("purchase_ts")).alias("approval_before_purchase"),
        flag(F.col("carrier_ts") < F.col("approved_ts")).alias("carrier_before_approval"),
        flag(F.col("delivered_ts") < F.col("carrier_ts")).alias("delivery_before_carrier"),
        flag(F.col("delivered_ts") > F.col("estimated_ts")).alias("delivered_after_estimated"),
        "had_duplicates",
        # Raw texts, read by later layers.
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def stage_order_items(raw: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One item per (order_id, order_item_id): latest deadline, then smallest product."""
    best = dedupe_best(
        raw,
        ["order_id", "order_item_id"],
        [nulls_last("shipping_limit_date"), desc_time("shipping_limit_date"), F.col("product_id")],
    )
    p, fr, lim = F.col("price"), F.col("freight_value"), F.col("shipping_limit_date")
    return best.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        flag(F.trim("product_id") == "").alias("product_id_is_empty"),
        flag(lim < ts_lit(_dt.datetime(2016, 1, 1))).alias("shipping_limit_too_old"),
        flag(lim > ts_lit(as_of)).alias("shipping_limit_is_future"),
        flag(p < 0).alias("price_is_negative"),
        flag(p == 0).alias("price_is_zero"),
        flag(p > 10000).alias("price_suspiciously_high"),
        flag(fr < 0).alias("freight_is_negative"),
        flag(fr > 1000).alias("freight_suspiciously_high"),
        "had_duplicates",
    )


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """One payment per (order_id, payment_sequential): the largest value wins."""
    best = dedupe_best(
        raw,
        ["order_id", "payment_sequential"],
        [nulls_last("payment_value"), desc_num("payment_value"), F.col("payment_type")],
    )
    return best.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        flag(F.col("payment_value") < 0).alias("negative_payment_value"),
        flag(F.col("payment_installments") < 1).alias("invalid_installments"),
        "had_duplicates",
    )


def stage_order_reviews(raw: DataFrame) -> DataFrame:
    """One review per review_id: latest creation text, then latest answer text."""
    best = dedupe_best(
        raw,
        ["review_id"],
        [
            F.col("review_creation_date").isNotNull(),
            F.col("review_creation_date"),
            F.col("review_answer_timestamp").isNotNull(),
            F.col("review_answer_timestamp"),
        ],
        largest=True,
    )
    parsed = best.withColumns(
        {
            "created_ts": parse_time_text("review_creation_date"),
            "answered_ts": parse_time_text("review_answer_timestamp"),
        }
    )
    s = F.col("review_score")
    return parsed.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "created_ts",
        "answered_ts",
        unparsable("review_creation_date", "created_ts").alias("invalid_creation_date"),
        flag((s < 1) | (s > 5)).alias("score_out_of_range"),
        flag(F.col("answered_ts") < F.col("created_ts")).alias("answer_before_creation"),
        flag(F.char_length("review_comment_title") > 200).alias("title_too_long"),
        flag(F.char_length("review_comment_message") > 1000).alias("message_too_long"),
        "had_duplicates",
        "review_creation_date",
        "review_answer_timestamp",
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """One product per product_id: categorised, then heaviest, then category
    order; defaults filled after the flags are taken."""
    best = dedupe_best(
        raw,
        ["product_id"],
        [
            nulls_last("product_category_name"),
            nulls_last("product_weight_g"),
            desc_num("product_weight_g"),
            F.col("product_category_name"),
        ],
    )
    w = F.col("product_weight_g")
    return best.select(
        "product_id",
        F.coalesce("product_category_name", F.lit("unknown")).alias("product_category_name"),
        F.coalesce("product_name_lenght", F.lit(-1)).cast("long").alias("product_name_length"),
        F.coalesce("product_description_lenght", F.lit(-1)).cast("long").alias("product_description_length"),
        F.coalesce("product_photos_qty", F.lit(0)).cast("long").alias("product_photos_qty"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        F.col("product_category_name").isNull().alias("category_is_missing"),
        flag(F.trim("product_category_name") == "").alias("category_is_empty"),
        flag(w == 0).alias("weight_is_zero"),
        flag(w > 50000).alias("weight_too_high"),
        flag(F.col("product_name_lenght") > 500).alias("name_too_long"),
        flag(F.col("product_photos_qty") > 50).alias("photos_too_many"),
        "had_duplicates",
    )


def stage_sellers(raw: DataFrame, valid_states=STAGING_VALID_STATES) -> DataFrame:
    """One seller per seller_id, preferring a known city and state."""
    best = dedupe_best(
        raw,
        ["seller_id"],
        [nulls_last("seller_city"), nulls_last("seller_state"), F.col("seller_city"), F.col("seller_state")],
    )
    return best.select(
        "seller_id",
        pad_postal("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        "seller_city",
        "seller_state",
        flag((F.col("seller_zip_code_prefix") < 1) | (F.col("seller_zip_code_prefix") > 99999)).alias(
            "zip_invalid_range"
        ),
        flag(F.trim("seller_city") == "").alias("city_is_empty"),
        flag(~F.col("seller_state").isin(*valid_states)).alias("state_invalid"),
        "had_duplicates",
    )


def stage_category_translation(raw: DataFrame, manual=MANUAL_TRANSLATIONS) -> DataFrame:
    """Category lookup with the manual translations added when absent, one
    English name per Portuguese name."""
    spark = raw.sparkSession
    extra = spark.createDataFrame(list(manual), "product_category_name string, product_category_name_english string")
    present = raw.select("product_category_name").distinct()
    missing = extra.join(present, on="product_category_name", how="left_anti")
    both = raw.withColumn("is_manually_added", F.lit(False)).unionByName(
        missing.withColumn("is_manually_added", F.lit(True))
    )
    en = F.col("product_category_name_english")
    best = dedupe_best(
        both,
        ["product_category_name"],
        [nulls_last(en), ~F.col("is_manually_added"), -F.char_length(en), en],
    )
    return best.select(
        "product_category_name",
        "product_category_name_english",
        "is_manually_added",
        "had_duplicates",
        flag(F.char_length("product_category_name") > 100).alias("name_too_long"),
        flag(F.char_length("product_category_name_english") > 100).alias("english_too_long"),
        F.col("product_category_name_english").isNull().alias("english_is_missing"),
    )


def with_audit(df: DataFrame, as_of: _dt.datetime, name: str = "ingestion_timestamp") -> DataFrame:
    """Stamp the audit column with the build's as_of time."""
    return df.withColumn(name, ts_lit(as_of))


__all__ = [
    "MANUAL_TRANSLATIONS",
    "STAGING_COLUMNS",
    "published",
    "stage_customers",
    "stage_orders",
    "stage_order_items",
    "stage_order_payments",
    "stage_order_reviews",
    "stage_products",
    "stage_sellers",
    "stage_category_translation",
    "with_audit",
]
