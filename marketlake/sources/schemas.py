"""Declared schemas of the nine raw marketplace exports.

Order and review times are exported as text and stay text at load; the
staging layer parses them. Postal prefixes are numbers (leading zeros lost).
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _L),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "order_headers": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _S),
        ("order_approved_at", _S),
        ("order_delivered_carrier_date", _S),
        ("order_delivered_customer_date", _S),
        ("order_estimated_delivery_date", _S),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _L),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _D),
        ("freight_value", _D),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _L),
        ("payment_type", _S),
        ("payment_installments", _L),
        ("payment_value", _D),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _L),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _S),
        ("review_answer_timestamp", _S),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_lenght", _L),
        ("product_description_lenght", _L),
        ("product_photos_qty", _L),
        ("product_weight_g", _L),
        ("product_length_cm", _L),
        ("product_height_cm", _L),
        ("product_width_cm", _L),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _L),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _L),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    "product_category_name_translation": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Natural key of each raw table; staging keeps one row per key value.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "product_category_name_translation": ("product_category_name",),
}
