"""The layer graph as plain method calls.

``Layers`` holds the raw tables of one load and builds every staged table,
dimension, the fact and the marts on first use. Each is a lazy DataFrame;
asking for a mart composes one Catalyst plan from the raw scans, and
nothing runs until an action or a write.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import staging as stg
from marketlake.operators import warehouse as wh
from marketlake.operators.locations import stage_geolocation
from marketlake.session import DEFAULT_AS_OF, as_of_timestamp, configure_session
from marketlake.sources.raw import load_raw_tables


class Layers:
    """Staging, warehouse and mart tables over one set of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame],
        as_of: _dt.datetime = DEFAULT_AS_OF,
    ):
        self.spark = configure_session(spark)
        self.raw = raw
        self.as_of = as_of_timestamp(as_of)

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, as_of=None, fmt: str = "parquet") -> "Layers":
        configure_session(spark)
        return cls(spark, load_raw_tables(spark, root, fmt), as_of_timestamp(as_of))

    # Staging -------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return stg.stage_customers(self.raw["customers"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return stg.stage_orders(self.raw["order_headers"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return stg.stage_order_items(self.raw["order_items"], self.as_of)

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return stg.stage_order_payments(self.raw["order_payments"])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return stg.stage_order_reviews(self.raw["order_reviews"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return stg.stage_products(self.raw["products"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return stg.stage_sellers(self.raw["sellers"])

    @cached_property
    def stg_category_translation(self) -> DataFrame:
        return stg.stage_category_translation(self.raw["product_category_name_translation"])

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return stage_geolocation(self.raw["geolocation"], self.stg_customers, self.stg_sellers)

    def staging_tables(self) -> dict[str, DataFrame]:
        return {
            "stg_customers": self.stg_customers,
            "stg_orders": self.stg_orders,
            "stg_order_items": self.stg_order_items,
            "stg_order_payments": self.stg_order_payments,
            "stg_order_reviews": self.stg_order_reviews,
            "stg_products": self.stg_products,
            "stg_sellers": self.stg_sellers,
            "stg_category_translation": self.stg_category_translation,
            "stg_geolocation": self.stg_geolocation,
        }

    # Warehouse -----------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return wh.dim_date(self.spark)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return wh.dim_customer(self.stg_customers)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return wh.dim_seller(self.stg_sellers)

    @cached_property
    def dim_product(self) -> DataFrame:
        return wh.dim_product(self.stg_products, self.stg_category_translation)

    @cached_property
    def dim_orders(self) -> DataFrame:
        return wh.dim_orders(self.stg_orders)

    @cached_property
    def dim_payment(self) -> DataFrame:
        return wh.dim_payment(self.stg_order_payments)

    @cached_property
    def dim_order_reviews(self) -> DataFrame:
        return wh.dim_order_reviews(self.stg_order_reviews)

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return wh.dim_geolocation(self.stg_geolocation)

    @cached_property
    def fact_detail(self) -> DataFrame:
        return wh.fact_order_items_detail(
            self.stg_order_items,
            self.stg_orders,
            self.dim_customer,
            self.dim_product,
            self.dim_seller,
            self.stg_order_payments,
            self.stg_order_reviews,
            self.geo_prefixes,
        )

    @cached_property
    def geo_prefixes(self) -> DataFrame:
        """Prefixes of the geolocation dimension (all the fact needs of it)."""
        from marketlake.operators.locations import staged_prefixes

        return staged_prefixes(self.raw["geolocation"], self.stg_customers, self.stg_sellers)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return wh.fact_order_items(self.fact_detail)

    def warehouse_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_customer": self.dim_customer,
            "dim_seller": self.dim_seller,
            "dim_product": self.dim_product,
            "dim_orders": self.dim_orders,
            "dim_payment": self.dim_payment,
            "dim_order_reviews": self.dim_order_reviews,
            "dim_geolocation": self.dim_geolocation,
            "fact_order_items": self.fact_order_items,
        }

    @cached_property
    def sales(self) -> DataFrame:
        """Fact rows that reach the marts: with a payment and dated within
        the calendar, with the buyer's person id and state attached."""
        from marketlake.operators.marts import sales_rows

        return sales_rows(self)

    # Marts ---------------------------------------------------------------
    @cached_property
    def revenue_mart(self) -> DataFrame:
        from marketlake.operators.marts import revenue_mart

        return revenue_mart(self)

    @cached_property
    def customer_mart(self) -> DataFrame:
        from marketlake.operators.marts import customer_mart

        return customer_mart(self.revenue_mart, self.as_of)

    @cached_property
    def seller_mart(self) -> DataFrame:
        from marketlake.operators.marts import seller_mart

        return seller_mart(self.revenue_mart, self.as_of)

    @cached_property
    def payment_mart(self) -> DataFrame:
        from marketlake.operators.marts import payment_mart

        return payment_mart(self.revenue_mart, self.as_of)

    @cached_property
    def geographic_mart(self) -> DataFrame:
        from marketlake.operators.marts import geographic_mart

        return geographic_mart(self.revenue_mart, self.as_of)

    @cached_property
    def orders_mart(self) -> DataFrame:
        from marketlake.operators.marts import orders_mart

        return orders_mart(self)

    @cached_property
    def delivery_mart(self) -> DataFrame:
        from marketlake.operators.marts import delivery_mart

        return delivery_mart(self.revenue_mart, self.as_of)

    def mart_tables(self) -> dict[str, DataFrame]:
        return {
            "revenue_mart": self.revenue_mart,
            "customer_mart": self.customer_mart,
            "seller_mart": self.seller_mart,
            "payment_mart": self.payment_mart,
            "geographic_mart": self.geographic_mart,
            "orders_mart": self.orders_mart,
            "delivery_mart": self.delivery_mart,
        }

    def audit_literal(self):
        from marketlake.functions.columns import ts_lit

        return ts_lit(self.as_of)


__all__ = ["Layers"]
