"""Extracts of the sales for each seller, without buyers' personal data."""

from __future__ import annotations

import hashlib
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import money_sum
from marketlake.sources.store import TableStore


def keyed_token(key: bytes, *parts: str) -> Column:
    """A keyed hash of text columns, NULL when the last one is.

    Without the key the token can't be found from the text. The key is sent
    with the function, so it shows neither in query plans nor in event logs.
    """

    @F.pandas_udf("string")
    def token(joined: pd.Series) -> pd.Series:
        return joined.map(lambda text: hashlib.blake2b(text.encode(), key=key, digest_size=16).hexdigest(), na_action="ignore")

    lengths = [F.concat(F.length(F.coalesce(F.col(part), F.lit(""))).cast("string"), F.lit(":"), F.coalesce(F.col(part), F.lit(""))) for part in parts[:-1]]
    return token(F.concat(*lengths, F.col(parts[-1])))


def seller_extracts(fact_detail: DataFrame, key: bytes) -> DataFrame:
    """Each seller's sales with a token for the buyer.

    Two sellers get different tokens for the same person, so that they can't
    match their extracts.
    """
    return fact_detail.select(
        "order_id",
        "order_item_id",
        "product_id",
        F.col("order_date").alias("purchase_date"),
        "price",
        "freight_value",
        "review_score",
        F.col("customer_state").alias("buyer_state"),
        keyed_token(key, "seller_id", "customer_unique_id").alias("buyer_token"),
        "seller_id",
    )


def publish_seller_extracts(store: TableStore, fact_detail: DataFrame, key: bytes | None = None) -> DataFrame:
    """Write one folder per seller and return what each holds.

    All extracts are one version of a table: readers see those of the last
    complete run, and sellers without sales any more have none. A large
    seller's rows are spread over several tasks and files. Without a ``key``
    of 16 to 64 bytes a new one is drawn, and tokens differ from run to run.
    """
    rows = seller_extracts(fact_detail, key or secrets.token_bytes(32)).persist()
    try:
        store.write(rows, "analytics", "seller_extracts", partition_by="seller_id", cluster_by=("purchase_date", "order_id"))
        # Counted from the rows at hand: with a folder per seller, listing and opening them all takes long.
        totals = rows.groupBy("seller_id").agg(
            F.count("*").alias("row_count"), F.countDistinct("buyer_token").alias("buyers"), money_sum("price").alias("revenue")
        )
        store.write(totals, "analytics", "seller_extract_totals")
    finally:
        rows.unpersist()
    return store.read("analytics", "seller_extract_totals")
