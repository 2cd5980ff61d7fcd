"""Market analysis, seller extracts, stored versions and the stream of daily
sales on small made-up rows with known answers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from marketlake.operators import market_analysis as A
from marketlake.operators.checks import declared_checks, quality_report
from marketlake.plans.pipeline import DataTestFailure, Pipeline
from marketlake.sources.raw import load_raw_tables
from marketlake.streaming.daily_sales import run_daily_sales

FACT = "order_id string, order_item_id long, product_id string, order_date date, price double, freight_value double, review_score long, customer_state string, customer_city string, customer_unique_id string, seller_id string"


@pytest.fixture(scope="module")
def fact(spark):
    day = dt.date
    rows = [
        ("o1", 1, "p", day(2017, 1, 5), 10.0, 1.0, 5, "SP", "x", "ann", "10"),
        ("o1", 2, "p", day(2017, 1, 5), 5.0, 1.0, 5, "SP", "x", "ann", "20"),
        ("o2", 1, "p", day(2017, 2, 5), 2.5, 1.0, None, "RJ", None, "ann", "10"),
        ("o3", 1, "p", day(2017, 2, 6), None, 1.0, 1, None, None, None, "10"),
        ("o4", 1, "p", day(2017, 2, 7), 7.5, 1.0, 1, "RJ", "y", "bob", "10"),
    ]
    return spark.createDataFrame(rows, FACT)


def test_drilldown_tells_totals_from_missing_values_and_counts_people_once(fact):
    rows = {(r.time_level, r.place_level, r.year, r.quarter, r.month, r.region, r.state, r.city): r for r in A.sales_drilldown(fact).collect()}
    total = rows["all", "country", None, None, None, None, None, None]
    assert (total.orders, total["customers"], total["items"], total.revenue) == (4, 2, 5, 25.0)
    rj = rows["all", "state", None, None, None, "southeast", "RJ", None]
    missing_city = rows["all", "city", None, None, None, "southeast", "RJ", None]
    assert (rj.orders, rj.customers, missing_city.orders) == (2, 2, 1)
    nowhere = rows["month", "state", 2017, "Q1", 2, "unknown", None, None]
    assert (nowhere.customers, nowhere["items"], nowhere.revenue) == (0, 1, None)
    assert A.sales_drilldown(fact.where("price < 0")).count() == 0


def test_products_bought_together(spark):
    baskets = {"o1": ["a", "b", "b"], "o2": ["a", "b", "c"], "o3": ["a"], "o4": [None, " ", "c"], "o5": ["B"]}
    items = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "order_id string, product_id string")
    found = {(r.product_a, r.product_b): (r.orders_together, r.orders_a, r.orders_b, r.lift) for r in A.products_bought_together(items).collect()}
    assert found == {("a", "b"): (2, 3, 2, 2 * 5 / 6), ("a", "c"): (1, 3, 2, 5 / 6), ("b", "c"): (1, 2, 2, 5 / 4)}


def test_small_files_of_both_streams_share_a_batch(spark, data_dir, scratch_dir):
    raw = load_raw_tables(spark, os.path.join(data_dir, "odd"))
    for table in ("order_headers", "order_items"):
        raw[table].repartition(4).write.parquet(f"{scratch_dir}/{table}")
    assert run_daily_sales(spark, f"{scratch_dir}/order_headers", f"{scratch_dir}/order_items", f"{scratch_dir}/kept").count()
    assert [name for name in os.listdir(f"{scratch_dir}/kept/progress/commits") if name.isdigit()] == ["0"]


def test_broken_fact_keys_fail_the_run(spark, data_dir, scratch_dir, monkeypatch):
    pipeline = Pipeline(spark, os.path.join(data_dir, "odd"), scratch_dir)
    assert len(pipeline.full_refresh().collect()) == 25
    tables = pipeline.stored_tables()
    fact = tables["fact_order_items"]
    one = fact.select("order_item_sk").limit(1).first()[0]
    tables["fact_order_items"] = fact.withColumn("seller_sk", F.when(F.col("order_item_sk") == one, "no such seller").otherwise(F.col("seller_sk")))
    checks = [c for c in declared_checks() if c.table == "fact_order_items"]
    failed = quality_report(tables, checks).where("status = 'fail'").collect()
    assert [(r.column_name, r.check_name, r.failures) for r in failed] == [("seller_sk", "relationship", 1)]
    for build in ("build_staging", "build_warehouse", "build_marts"):
        monkeypatch.setattr(pipeline, build, lambda: spark.createDataFrame([], "table_name string, row_count long"))
    monkeypatch.setattr(pipeline, "stored_tables", lambda: tables)
    with pytest.raises(DataTestFailure):
        pipeline.full_refresh()
