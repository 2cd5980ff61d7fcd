"""Daily sales from two streams, order headers and order items.

Both streams feed one state per order: the different rows that arrived for
its header and for its items. Each batch works out anew the orders it touched,
by the rules of the staging layer, and appends their figures. A late order,
another version of it or a re-sent item so replaces what its order counted
before, and nothing counts twice. State and batches depend only on the rows
that arrived, not on their order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.staging import stage_order_items, stage_orders
from marketlake.session import DEFAULT_AS_OF
from marketlake.streaming.sources import process_arrived, table_stream

FIGURES = "order_id string, purchase_date date, items long, revenue decimal(38,6), freight decimal(38,6), rows_seen long"


def order_rows(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per order, the different header and item rows seen, and how many rows arrived."""

    def rows(table: DataFrame, name: str) -> DataFrame:
        return table.select("order_id", F.struct(*[c for c in table.columns if c != "order_id"]).alias(name))

    both = rows(headers, "header").unionByName(rows(items, "item"), allowMissingColumns=True)
    return both.groupBy("order_id").agg(F.collect_set("header").alias("headers"), F.collect_set("item").alias("items"), F.count("*").alias("rows_seen"))


def order_figures(orders: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Date, items and money of each order in the output of ``order_rows``.

    An order without a purchase time or without items has none of them yet.
    """
    placed = stage_orders(orders.select("order_id", F.explode("headers").alias("row")).select("order_id", "row.*"))
    items = stage_order_items(orders.select("order_id", F.explode("items").alias("row")).select("order_id", "row.*"), as_of)
    price, freight = (F.sum(F.col(name).cast("decimal(28,6)")).cast("decimal(38,6)") for name in ("price", "freight_value"))
    sold = items.groupBy("order_id").agg(F.count("*").alias("items"), price.alias("revenue"), freight.alias("freight"))
    dated = placed.select("order_id", F.to_date("purchase_ts").alias("purchase_date"))
    return orders.select("order_id", "rows_seen").join(dated, "order_id", "left").join(sold, "order_id", "left").select("order_id", "purchase_date", "items", "revenue", "freight", "rows_seen")


def daily_totals(figures: DataFrame) -> DataFrame:
    """Sales per purchase date from the latest figures of every order."""
    latest = F.max_by(F.struct("purchase_date", "items", "revenue", "freight"), "rows_seen").alias("latest")
    orders = figures.groupBy("order_id").agg(latest).select("latest.*").where("purchase_date IS NOT NULL AND items > 0")
    money = [F.sum(name).cast("double").alias(name) for name in ("revenue", "freight")]
    return orders.groupBy("purchase_date").agg(F.count("*").alias("orders"), F.sum("items").alias("items"), *money)


def run_daily_sales(spark: SparkSession, headers: str, items: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every file of both sources that has arrived; return the sales per day.

    A call processes what is there and stops. ``folder`` belongs to one pair of
    sources and holds the progress and the figures, so a call after more files
    land, or after a failure, neither loses nor doubles rows: a batch that runs
    again appends the same figures again, of which one counts.
    """
    figures = f"{folder.rstrip('/')}/figures"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read three times
        order_figures(batch).write.mode("append").parquet(figures)
        batch.unpersist()

    arriving = order_rows(table_stream(spark, headers, "order_headers", files_per_batch), table_stream(spark, items, "order_items", files_per_batch))
    process_arrived(arriving, append, folder)
    return daily_totals(spark.read.schema(FIGURES).parquet(figures))
