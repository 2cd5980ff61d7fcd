"""Mart invariants: window-style figures against a plain SQL computation of
the same rows, key uniqueness and revenue agreement across marts."""

import os

import duckdb
from pyspark.sql import functions as F

from compare import diff
from marketlake.plans import queries as q


def test_revenue_context_matches_window_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rev = q.layers(spark, root).revenue_mart
    cols = ["revenue_sk", "order_id", "order_item_id", "customer_id", "seller_id", "product_id", "order_date",
            "order_year", "order_month", "item_price"]
    base = rev.select(*cols).toPandas()
    got = rev.select("revenue_sk", "item_sequence_in_order", "total_items_in_order", "total_order_value",
                     "customer_order_sequence", "seller_monthly_orders", "product_monthly_sales")
    con = duckdb.connect()
    con.register("base", base)
    expected = con.execute("""
        SELECT revenue_sk,
          row_number() OVER (PARTITION BY order_id ORDER BY order_item_id, revenue_sk) AS item_sequence_in_order,
          count(*) OVER (PARTITION BY order_id) AS total_items_in_order,
          CAST(sum(CAST(item_price AS DECIMAL(38,6))) OVER (PARTITION BY order_id) AS DOUBLE) AS total_order_value,
          row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id, order_item_id, revenue_sk) AS customer_order_sequence,
          count(DISTINCT order_id) OVER (PARTITION BY seller_id, order_year, order_month) AS seller_monthly_orders,
          count(*) OVER (PARTITION BY product_id, order_year, order_month) AS product_monthly_sales
        FROM base""").fetchall()
    assert not diff([tuple(r) for r in got.collect()], expected)


def test_mart_keys_unique_and_revenue_agrees(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    L = q.layers(spark, root)
    for mart, key in (("revenue_mart", "revenue_sk"), ("orders_mart", "order_id"), ("seller_mart", "seller_id"),
                      ("payment_mart", "payment_transaction_sk"), ("delivery_mart", "delivery_transaction_sk")):
        df = getattr(L, mart)
        assert df.groupBy(key).count().where("count > 1").count() == 0, mart
    total = L.revenue_mart.agg(F.sum("item_price")).first()[0]
    for mart, col in (("customer_mart", "total_spent"), ("seller_mart", "total_revenue"), ("geographic_mart", "total_revenue")):
        assert abs(getattr(L, mart).agg(F.sum(col)).first()[0] - total) < 0.01, mart
    people = L.revenue_mart.select("customer_unique_id").distinct().count()
    assert L.customer_mart.count() == people


def test_allocations_reconcile_with_payments(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    L = q.layers(spark, root)
    fact = L.fact_detail
    paid = L.stg_order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    per_order = fact.groupBy("order_id").agg(F.sum("payment_value").alias("alloc"), F.count("*").alias("n"))
    items_all = L.stg_order_items.groupBy("order_id").agg(F.count("*").alias("n_all"))
    # Orders whose every staged item reached the fact: allocations add up to
    # the payments within half a cent per item.
    rows = per_order.join(paid, "order_id").join(items_all, "order_id").where("n = n_all").where(
        F.abs(F.col("alloc") - F.col("paid")) > F.col("n") * 0.005 + 1e-9)
    assert rows.count() == 0


def test_delivery_lanes_against_plain_sql(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    L = q.layers(spark, root)
    sales = L.sales.select("seller_state", "customer_state", "order_id").toPandas()
    orders = L.dim_orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                                 "order_estimated_delivery_date").toPandas()
    con = duckdb.connect()
    con.register("s", sales)
    con.register("o", orders)
    expected = con.execute("""
        SELECT seller_state, customer_state, count(*) AS orders, count(d) AS delivered_orders, round(avg(d), 2),
          round(count(*) FILTER (WHERE d IS NOT NULL AND late > 0) * 100.0 / nullif(count(d), 0), 2)
        FROM (SELECT DISTINCT s.seller_state, s.customer_state, s.order_id,
                date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS d,
                date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS late
              FROM s LEFT JOIN o USING (order_id))
        GROUP BY 1, 2""").fetchall()
    got = [tuple(r) for r in q.delivery_lane_performance(spark, root).collect()]
    assert not diff(got, expected)
