"""Build jobs, storage, streaming and incremental refresh against full
rebuilds and exact counts."""

import os

from pyspark.sql import functions as F

from compare import diff
from marketlake.operators.checks import Check, quality_report
from marketlake.operators.staging import published
from marketlake.plans import queries as q
from marketlake.plans.layers import Layers
from marketlake.plans.pipeline import Pipeline
from marketlake.sources.raw import load_raw_tables
from marketlake.sources.schemas import RAW_SCHEMAS
from marketlake.streaming.order_updates import ORDER_STATE_COLUMNS, run_order_updates


def test_full_refresh_writes_every_layer(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    summary = Pipeline(spark, root, scratch_dir).full_refresh(fail_on_error=False)
    counts = {(r.layer, r.table_name): r.row_count for r in summary.collect()}
    assert len(counts) == 25
    L = Layers.from_path(spark, root)
    assert counts[("dwh", "fact_order_items")] == L.fact_order_items.count()
    assert counts[("analytics", "revenue_mart")] == L.revenue_mart.count()
    assert counts[("stg", "stg_orders")] == L.stg_orders.count()


def test_data_test_statuses(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b")], "k long, v string")
    checks = [Check("t", ("k",), "unique"), Check("t", ("v",), "not_null", "warn"), Check("t", ("k",), "accepted_range", lo=0, hi=5)]
    got = {(r.column_name, r.check_name): (r.failures, r.status) for r in quality_report({"t": df}, checks).collect()}
    assert got == {("k", "unique"): (1, "fail"), ("v", "not_null"): (1, "warn"), ("k", "accepted_range"): (0, "pass")}


def test_report_is_settled_table_by_table(spark):
    t = spark.range(6).selectExpr("id % 5 AS k", "id AS v")
    checks = [Check(name, (c,), kind) for name in ("a", "b") for c in "kv" for kind in ("unique", "not_null")]
    report = quality_report({"a": t, "b": t}, checks)
    assert {(r.table_name, r.column_name) for r in report.where("status = 'fail'").collect()} == {("a", "k"), ("b", "k")}
    # Nothing of the tables is left to compute, whatever the number of checks.
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()


def test_places_made_equal_by_the_repair_are_one_row(spark):
    rows = [("20007", -22.5, -43.5, "rio de janeiro", "RJ"), ("200071", -22.9, -43.2, "rio de janeiro", "RJ"), ("20008", -22.1, -43.1, "rio de janeiro", "RJ")]
    kinds = RAW_SCHEMAS["geolocation"]
    names = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"]
    geo = spark.createDataFrame(rows, names).select(*[F.col(n).cast(kinds[n].dataType).alias(n) for n in names])
    none = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in ("customers", "sellers")}
    staged = Layers(spark, {"geolocation": geo, **none}).stg_geolocation
    assert sorted((r.geolocation_zip_code_prefix, r.geolocation_lat, r.had_duplicates) for r in staged.collect()) == [("20007", -22.9, True), ("20008", -22.1, False)]


def test_stream_matches_batch_staging_in_any_arrival_order(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    headers = load_raw_tables(spark, root)["order_headers"]
    landing = os.path.join(scratch_dir, "landing")
    # Three arrival files in reverse hash order, so later versions can land first.
    bucket = F.pmod(F.xxhash64("order_id", "order_purchase_timestamp", "order_status"), F.lit(3))
    for i, b in enumerate((2, 1, 0)):
        headers.where(bucket == b).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))
    kept = os.path.join(scratch_dir, "all")
    first = run_order_updates(spark, os.path.join(landing, "part0"), os.path.join(scratch_dir, "first"), files_per_batch=1)
    assert first.count() > 0
    streamed = run_order_updates(spark, landing + "/part*", kept, files_per_batch=1)
    batch = published("stg_orders", Layers.from_path(spark, root).stg_orders).select(
        "order_id", "customer_id", "purchase_ts", "order_status", "delivered_ts", "had_duplicates")
    assert streamed.columns == ORDER_STATE_COLUMNS
    assert not diff([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()])
    # A rerun over the same progress adds nothing.
    again = run_order_updates(spark, landing + "/part*", kept, files_per_batch=1)
    assert again.count() == streamed.count()


def test_small_order_files_share_a_batch(spark, data_dir, scratch_dir):
    headers = load_raw_tables(spark, os.path.join(data_dir, "odd"))["order_headers"]
    headers.repartition(4).write.parquet(f"{scratch_dir}/arrived")
    found = run_order_updates(spark, f"{scratch_dir}/arrived", f"{scratch_dir}/kept")
    assert found.count() == headers.select("order_id").distinct().count()
    assert [name for name in os.listdir(f"{scratch_dir}/kept/progress/commits") if name.isdigit()] == ["0"]


def test_bare_dates_are_no_purchase_times(spark, scratch_dir):
    rows = [("a", "2018-01-02"), ("b", "2018-01-02 03:04:05")]
    headers = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp string")
    headers = headers.select(*[(F.col(f.name) if f.name in headers.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                               for f in RAW_SCHEMAS["order_headers"]])
    headers.write.parquet(os.path.join(scratch_dir, "order_headers"))
    got = run_order_updates(spark, os.path.join(scratch_dir, "order_headers"), os.path.join(scratch_dir, "kept"))
    assert {r.order_id: r.purchase_ts is None for r in got.collect()} == {"a": True, "b": False}


def test_tables_are_found_as_plain_folders_behind_a_scheme(spark, scratch_dir):
    spark.createDataFrame([("a", "b")], RAW_SCHEMAS["product_category_name_translation"]).write.parquet(
        os.path.join(scratch_dir, "product_category_name_translation"))
    tables = load_raw_tables(spark, f"file://{scratch_dir}")
    assert tables["product_category_name_translation"].count() == 1


def test_approx_distinct_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in q.approx_cardinality_profile(spark, root).collect()}
    raw = load_raw_tables(spark, root)
    for (table, column), estimate in approx.items():
        exact = raw[table].select(F.countDistinct(column)).first()[0]
        assert abs(estimate - exact) <= max(0.05 * exact, 0 if exact < 100 else 1), (table, column, estimate, exact)


def test_delivery_model_beats_mean_baseline(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    report = q.delivery_days_model_report(spark, root).first()
    assert report.holdout_orders > 0 and report.mae_ratio <= 0.9
    preds = q.delivery_days_model(spark, root)
    bad = preds.where(F.col("predicted_days").isNull() | (F.col("predicted_days") < 0) | F.isnan("predicted_days"))
    assert bad.count() == 0
    again = q.delivery_days_model(spark, root)
    assert not diff([tuple(r) for r in preds.collect()], [tuple(r) for r in again.collect()])
