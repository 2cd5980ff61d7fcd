"""Keep staged orders current from a stream of order headers.

The kept version of an order is the maximum of a struct ordered like the
staging dedupe (purchase text present, latest purchase text, approval
present, latest approval text, then the rest of the row). A maximum is
commutative and associative, so the state after every row has arrived does
not depend on arrival order: late, re-sent and repeated versions are all
applied and none is dropped. The streaming aggregation keeps one state row
per order in the checkpointed state store; each micro-batch appends the
orders it changed, and a reader takes the latest state of each order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import parse_time_text
from marketlake.streaming.sources import process_arrived, table_stream

ORDER_STATE_COLUMNS = ["order_id", "customer_id", "purchase_ts", "order_status", "delivered_ts", "had_duplicates"]


def best_version_aggregate(headers: DataFrame) -> DataFrame:
    """Per order_id: the preferred version and how many rows arrived."""
    best = F.max(
        F.struct(
            F.col("order_purchase_timestamp").isNotNull().alias("k0"),
            F.col("order_purchase_timestamp").alias("k1"),
            F.col("order_approved_at").isNotNull().alias("k2"),
            F.col("order_approved_at").alias("k3"),
            F.col("customer_id"),
            F.col("order_status"),
            F.col("order_delivered_customer_date"),
            F.col("order_delivered_carrier_date"),
            F.col("order_estimated_delivery_date"),
        )
    )
    return headers.groupBy("order_id").agg(best.alias("best"), F.count(F.lit(1)).alias("rows_seen"))


def order_state(agg: DataFrame) -> DataFrame:
    return agg.select(
        "order_id",
        F.col("best.customer_id").alias("customer_id"),
        # A purchase needs a time of day; a bare date is no purchase time.
        F.when(F.char_length("best.k1") == 19, parse_time_text("best.k1")).alias("purchase_ts"),
        F.col("best.order_status").alias("order_status"),
        parse_time_text(F.col("best.order_delivered_customer_date")).alias("delivered_ts"),
        (F.col("rows_seen") > 1).alias("had_duplicates"),
        "rows_seen",
    )


def run_order_updates(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every header file of ``source`` that has arrived and return
    the current staged orders.

    A call processes what is there and stops. ``folder`` belongs to one
    source and holds both its progress and its orders, so calling again after
    more files land, or after a failure, neither loses nor doubles rows: a
    batch that is written again repeats the same states. Appended states grow
    with the rows that arrive, never with the orders already stored.
    """
    states = f"{folder.rstrip('/')}/orders"

    def append(batch: DataFrame, batch_id: int) -> None:
        order_state(batch).write.mode("append").parquet(states)

    process_arrived(best_version_aggregate(table_stream(spark, source, "order_headers", files_per_batch)), append, folder)
    # An order's state has seen more rows each time it changes.
    latest = F.max_by(F.struct(*ORDER_STATE_COLUMNS), "rows_seen").alias("latest")
    return spark.read.parquet(states).groupBy("order_id").agg(latest).select("latest.*")
