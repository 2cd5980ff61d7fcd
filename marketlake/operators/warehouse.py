"""Star schema: hashed-key dimensions, the calendar and the order-item fact.

Dimensions copy staged rows (flagged rows included) and add an MD5 key of
the natural key. The fact keeps one row per staged item whose order, buyer,
product and seller exist and whose purchase time parses, and allocates each
order's payments to its items in proportion to price + freight.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import date_key, date_lit, md5_key, money_sum
from marketlake.operators.locations import one_point_per_prefix

CALENDAR_START = _dt.date(2016, 1, 1)
CALENDAR_END = _dt.date(2025, 12, 31)

FACT_COLUMNS = [
    "order_item_sk", "order_id", "order_item_id", "order_sk", "customer_sk", "product_sk", "seller_sk",
    "payment_sk", "review_sk", "order_date_sk", "shipping_limit_date_sk", "customer_geography_sk",
    "seller_geography_sk", "price", "freight_value", "payment_value", "payment_installments", "review_score",
]


DETAIL_EXTRA = [
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "product_id", "product_category_name", "product_category_name_english", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
    "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
    "order_status", "purchase_ts", "approved_ts", "carrier_ts", "delivered_ts", "estimated_ts",
    "payment_type", "payment_sequential", "keyed_review_score",
]


# Keys that follow from natural ones on the same row.
HASHED_KEYS = {
    "order_item_sk": ("order_id", "order_item_id"),
    "order_sk": ("order_id",),
    "customer_sk": ("customer_id",),
    "product_sk": ("product_id",),
    "seller_sk": ("seller_id",),
}


def with_hashed_keys(detail: DataFrame) -> DataFrame:
    """Add the fact's keys that need no lookup, so that stored rows can do without them."""
    return detail.withColumns({name: md5_key(*cols) for name, cols in HASHED_KEYS.items()})


def with_surrogate_key(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Prepend ``name``: MD5 hex of the columns as text joined by '-'."""
    return df.select(md5_key(*cols).alias(name), *df.columns)


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per day, both ends included; Sunday is day 1."""
    days = spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end))).alias("date_value"))
    d = F.col("date_value")
    return days.select(
        date_key(d).alias("date_sk"),
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_customer(stg_customers: DataFrame) -> DataFrame:
    return stg_customers.select(
        md5_key("customer_id").alias("customer_sk"),
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    )


def dim_seller(stg_sellers: DataFrame) -> DataFrame:
    return stg_sellers.select(
        md5_key("seller_id").alias("seller_sk"), "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )


def dim_product(stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    """Products with the English category, else the Portuguese name."""
    lookup = stg_translation.select("product_category_name", "product_category_name_english")
    joined = stg_products.join(lookup, on="product_category_name", how="left")
    return joined.select(
        md5_key("product_id").alias("product_sk"),
        "product_id",
        "product_category_name",
        F.coalesce("product_category_name_english", "product_category_name").alias("product_category_name_english"),
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_orders(stg_orders: DataFrame) -> DataFrame:
    return stg_orders.select(
        md5_key("order_id").alias("order_sk"),
        "order_id",
        "order_status",
        F.col("purchase_ts").alias("order_purchase_timestamp"),
        F.col("approved_ts").alias("order_approved_at"),
        F.col("carrier_ts").alias("order_delivered_carrier_date"),
        F.col("delivered_ts").alias("order_delivered_customer_date"),
        F.col("estimated_ts").alias("order_estimated_delivery_date"),
    )


def dim_payment(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.select(
        md5_key("order_id", "payment_sequential").alias("payment_sk"), "order_id", "payment_sequential", "payment_type"
    )


def dim_order_reviews(stg_reviews: DataFrame) -> DataFrame:
    return stg_reviews.select(
        md5_key("review_id").alias("review_sk"),
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    )


def dim_geolocation(stg_geolocation: DataFrame) -> DataFrame:
    """One row per non-NULL prefix (a prefix imputed under two city
    spellings keeps the smallest city)."""
    one = one_point_per_prefix(stg_geolocation)
    return one.select(
        md5_key("geolocation_zip_code_prefix").alias("geolocation_sk"),
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    )


def order_payment_rollup(stg_payments: DataFrame) -> DataFrame:
    """Per order: total paid, largest installment count and the key of the
    lowest-sequence payment."""
    first = F.min(
        F.struct(
            F.col("payment_sequential").alias("seq"),
            F.col("payment_type").alias("ptype"),
        )
    )
    return (
        stg_payments.groupBy("order_id")
        .agg(
            money_sum("payment_value").alias("total_payment_value"),
            F.max("payment_installments").alias("max_payment_installments"),
            first.alias("_first"),
        )
        .select(
            "order_id",
            "total_payment_value",
            "max_payment_installments",
            F.col("_first.seq").alias("payment_sequential"),
            F.col("_first.ptype").alias("payment_type"),
        )
        .withColumn("payment_sk", md5_key("order_id", "payment_sequential"))
    )


def order_review_rollup(stg_reviews: DataFrame) -> DataFrame:
    """Per order: highest score and, independently, the largest review key
    (with that review's own score, which the marts show)."""
    top = F.max(F.struct(md5_key("review_id").alias("sk"), F.col("review_score").alias("score")))
    return (
        stg_reviews.groupBy("order_id")
        .agg(F.max("review_score").alias("review_score"), top.alias("_top"))
        .select(
            "order_id",
            "review_score",
            F.col("_top.sk").alias("review_sk"),
            F.col("_top.score").alias("keyed_review_score"),
        )
    )


def order_item_totals(stg_items: DataFrame) -> DataFrame:
    """Per order: sum of price + freight over its staged items."""
    return stg_items.groupBy("order_id").agg(
        money_sum(F.col("price") + F.col("freight_value")).alias("total_order_value")
    )


def allocate_payments(items: DataFrame) -> DataFrame:
    """Item share of the order's payments, rounded to cents (halves away
    from zero). Without a positive item total or any payment, the item's
    own price + freight. Leftover cents are not redistributed."""
    own = F.col("price") + F.col("freight_value")
    share = F.round(own / F.col("total_order_value") * F.col("total_payment_value"), 2)
    ok = (F.col("total_order_value") > 0) & F.col("total_payment_value").isNotNull()
    return items.withColumn("payment_value", F.when(ok, share).otherwise(own))


def fact_order_items_detail(
    stg_items: DataFrame,
    stg_orders: DataFrame,
    dim_customer_df: DataFrame,
    dim_product_df: DataFrame,
    dim_seller_df: DataFrame,
    stg_payments: DataFrame,
    stg_reviews: DataFrame,
    dim_geo: DataFrame,
) -> DataFrame:
    """The fact with its natural keys kept beside the hashed ones.

    Items meet their product and seller while their rows are still narrow, and
    buyers join the orders, not the items. Joins on ``order_id`` come last: the
    order-level rollups are grouped by it, so they share one partitioning, which
    the marts go on using. The adaptive planner broadcasts a dimension once its
    measured size is under the threshold and otherwise keeps a sort-merge join,
    splitting skewed partitions.
    """
    orders = stg_orders.where(F.col("purchase_ts").isNotNull()).select(
        "order_id",
        "customer_id",
        "purchase_ts",
        "order_status",
        "approved_ts",
        "carrier_ts",
        "delivered_ts",
        "estimated_ts",
    )
    staged = stg_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"
    ).where(F.col("order_id").isNotNull())
    # The hashed keys follow from the natural ones, so they are made last and
    # no shuffle carries them. ``dim_geo`` needs only its prefix column.
    prefixes = dim_geo.select("geolocation_zip_code_prefix")

    def located(parties: DataFrame, prefix: str, found: str) -> DataFrame:
        known = prefixes.select(F.col("geolocation_zip_code_prefix").alias(prefix), F.lit(True).alias(found))
        return parties.join(known, on=prefix, how="left")

    cust = located(
        dim_customer_df.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
        "customer_zip_code_prefix", "_customer_located",
    )
    prod = dim_product_df.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )
    sell = located(
        dim_seller_df.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        "seller_zip_code_prefix", "_seller_located",
    )
    joined = (
        staged.join(prod, on="product_id", how="inner")
        .join(sell, on="seller_id", how="inner")
        .join(orders.join(cust, on="customer_id", how="inner"), on="order_id", how="inner")
        # The totals count every staged item, also those without a known product or seller.
        .join(order_item_totals(staged), on="order_id", how="left")
        .join(order_payment_rollup(stg_payments), on="order_id", how="left")
        .join(order_review_rollup(stg_reviews), on="order_id", how="left")
    )
    allocated = allocate_payments(joined)
    return allocated.select(
        md5_key("order_id", "order_item_id").alias("order_item_sk"),
        "order_id",
        "order_item_id",
        md5_key("order_id").alias("order_sk"),
        md5_key("customer_id").alias("customer_sk"),
        md5_key("product_id").alias("product_sk"),
        md5_key("seller_id").alias("seller_sk"),
        "payment_sk",
        "review_sk",
        date_key("purchase_ts").alias("order_date_sk"),
        F.when(F.col("shipping_limit_date").isNotNull(), date_key("shipping_limit_date")).alias("shipping_limit_date_sk"),
        F.when(F.col("_customer_located"), md5_key("customer_zip_code_prefix")).alias("customer_geography_sk"),
        F.when(F.col("_seller_located"), md5_key("seller_zip_code_prefix")).alias("seller_geography_sk"),
        "price",
        "freight_value",
        "payment_value",
        F.col("max_payment_installments").alias("payment_installments"),
        "review_score",
        # Attributes the marts read, carried from the joins above so the
        # marts need no second round of dimension joins.
        *DETAIL_EXTRA,
        F.to_date("purchase_ts").alias("order_date"),
    )


def fact_order_items(detail: DataFrame) -> DataFrame:
    """The published fact columns."""
    return detail.select(*FACT_COLUMNS)
