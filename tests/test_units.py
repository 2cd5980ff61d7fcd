"""Small hand-built cases with known answers, including odd rows (NULLs,
repeats, ties). Ids and texts below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions.columns import year_week_label
from marketlake.operators import marts as M
from marketlake.operators import staging as S
from marketlake.operators.cleaning import dedupe_best, nulls_last
from marketlake.operators.locations import impute_coordinates, repair_locations, validate_locations
from marketlake.operators.profiling import approx_cardinality, location_quality_score
from marketlake.operators.ranking import number_in_steps
from marketlake.operators.warehouse import allocate_payments
from marketlake.sources.schemas import RAW_SCHEMAS


def raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_dedupe_keeps_largest_payment_and_flags_repeats(spark):
    df = raw(spark, "order_payments", [("o1", 1, "boleto", 1, 10.0), ("o1", 1, "boleto", 1, 25.0), ("o2", 1, None, 1, None)])
    out = {r.order_id: r for r in S.stage_order_payments(df).collect()}
    assert out["o1"].payment_value == 25.0 and out["o1"].had_duplicates
    assert out["o2"].payment_value is None and not out["o2"].had_duplicates


def test_dedupe_groups_null_keys_together(spark):
    df = spark.createDataFrame([(None, "b"), (None, "a"), ("k", None)], "k string, v string")
    out = dedupe_best(df, ["k"], [nulls_last("v"), F.col("v")]).collect()
    got = {r.k: (r.v, r.had_duplicates) for r in out}
    assert got == {None: ("a", True), "k": (None, False)}


def test_price_flags(spark):
    rows = [("o", i, "p", "s", None, price, 1.0) for i, price in enumerate([None, -50.0, 0.0, 10000.0, 10000.01], 1)]
    out = sorted(S.stage_order_items(raw(spark, "order_items", rows)).collect(), key=lambda r: r.order_item_id)
    assert [(r.price_is_negative, r.price_is_zero, r.price_suspiciously_high) for r in out] == [
        (False, False, False), (True, False, False), (False, True, False), (False, False, False), (False, False, True)]


def test_time_text_parsing_and_invalid_flag(spark):
    rows = [("o1", "c", "delivered", "", None, None, None, None),
            ("o2", "c", "delivered", None, None, None, None, None),
            ("o3", "c", "delivered", "2018-02-30 00:00:00", None, None, None, None),
            ("o4", "c", "delivered", "31/12/2017 14:22", None, None, None, None),
            ("o5", "c", "delivered", "2018-02-28 10:15:00", None, None, None, None)]
    out = {r.order_id: r for r in S.stage_orders(raw(spark, "order_headers", rows)).collect()}
    assert [out[k].purchase_ts for k in ("o1", "o2", "o3", "o4")] == [None] * 4
    assert [out[k].invalid_purchase_timestamp for k in ("o1", "o2", "o3", "o4", "o5")] == [True, False, True, True, False]
    assert out["o5"].purchase_ts == dt.datetime(2018, 2, 28, 10, 15)


def test_later_order_version_wins(spark):
    rows = [("o1", "c", "shipped", "2018-01-01 10:00:00", "2018-01-01 11:00:00", "", "", ""),
            ("o1", "c", "delivered", "2018-01-01 10:00:00", "2018-01-01 12:00:00", "", "2018-01-05 09:00:00", "")]
    (r,) = S.stage_orders(raw(spark, "order_headers", rows)).collect()
    assert r.order_status == "delivered" and r.had_duplicates


def test_postal_padding_and_range_flag(spark):
    rows = [("c1", "u", 1037, "x", "SP"), ("c2", "u", 123456, "x", "SP"), ("c3", "u", None, " ", "MA")]
    out = {r.customer_id: r for r in S.stage_customers(raw(spark, "customers", rows)).collect()}
    assert out["c1"].customer_zip_code_prefix == "01037" and not out["c1"].zip_invalid_range
    assert out["c2"].customer_zip_code_prefix == "12345" and out["c2"].zip_invalid_range
    assert out["c3"].customer_zip_code_prefix is None and out["c3"].city_is_empty and out["c3"].state_invalid


def test_product_defaults_fill_after_flags(spark):
    rows = [("p1", None, None, None, None, None, None, None, None)]
    (r,) = S.stage_products(raw(spark, "products", rows)).collect()
    assert (r.product_category_name, r.product_name_length, r.product_description_length, r.product_photos_qty) == (
        "unknown", -1, -1, 0)
    assert r.product_weight_g is None and r.category_is_missing and not r.weight_is_zero


def test_manual_translation_added_only_when_absent(spark):
    rows = [("pc_gamer ", "pc_gamer"), ("a", None), ("a", "alpha")]
    out = {r.product_category_name: r for r in S.stage_category_translation(raw(spark, "product_category_name_translation", rows)).collect()}
    assert out["pc_gamer"].is_manually_added and not out["pc_gamer "].is_manually_added
    assert out["a"].product_category_name_english == "alpha" and out["a"].had_duplicates


def test_allocation(spark):
    df = spark.createDataFrame(
        [("o", 90.0, 10.0, 150.0, 120.0), ("o", 40.0, 10.0, 150.0, 120.0),
         ("t", 10.0, 0.0, 30.0, 100.0), ("t", 10.0, 0.0, 30.0, 100.0), ("t", 10.0, 0.0, 30.0, 100.0),
         ("n", 90.0, 10.0, 100.0, None)],
        "order_id string, price double, freight_value double, total_order_value double, total_payment_value double",
    )
    got = sorted((r.order_id, r.payment_value) for r in allocate_payments(df).collect())
    assert got == [("n", 100.0), ("o", 40.0), ("o", 80.0), ("t", 33.33), ("t", 33.33), ("t", 33.33)]


def test_sunday_first_week_labels(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 1),), (dt.date(2018, 1, 7),)], "d date")
    assert [r.w for r in df.select(year_week_label("d").alias("w")).collect()] == ["2018-W00", "2018-W01"]


def test_coordinate_fallbacks(spark):
    picked = spark.createDataFrame(
        [(1, -23.0, -46.0, "santos", "SP"), (2, -24.0, -47.0, " Santos", "sp"), (3, -10.0, -40.0, "solo", "BA")],
        RAW_SCHEMAS["geolocation"],
    )
    missing = spark.createDataFrame(
        [("09999", "santos", "SP", "CUSTOMER"), ("08888", "solo", "BA", "SELLER"), ("07777", "x", "MA", "SELLER")],
        "zip_code_prefix string, city string, state string, sources string",
    )
    out = {r.zip_code_prefix: r for r in impute_coordinates(missing, picked).collect()}
    assert (out["09999"].latitude, out["09999"].longitude, out["09999"].coordinate_source) == (-23.5, -46.5, "city_mean")
    assert (out["08888"].latitude, out["08888"].coordinate_source) == (-12.9714, "state_point")
    assert (out["07777"].latitude, out["07777"].longitude, out["07777"].coordinate_source) == (-15.7942, -47.8822, "national_point")


def test_location_repair_log_and_drop(spark):
    df = spark.createDataFrame(
        [("11000", -23.0, -46.0, "Santos2", "SP"), ("11001", 40.0, -46.0, "santos", "SP"), ("00999", -23.0, -46.0, "x y", "SP")],
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string",
    )
    out = {r.geolocation_zip_code_prefix: r for r in repair_locations(validate_locations(df)).collect()}
    assert "00999" not in out
    assert out["11000"].geolocation_city == "santos" and out["11000"].cleaning_log == "CITY_CONTAINS_NUMBERS"
    assert out["11001"].geolocation_lat is None and out["11001"].cleaning_log == "LAT_OUT_OF_BRAZIL_BOUNDS"


def test_ranks_in_steps_match_brute_force(spark):
    rows = [(f"p{i}", None if i % 7 else "small", float((i * 37) % 11) / 2 if i % 13 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, seg string, rev double").repartition(5)
    ranked = number_in_steps(df, "seg", F.floor("rev"), [F.desc_nulls_last("rev")], "rk", descending=True, ties=True, size="n")
    got = {r.id: (r.rk, r.n) for r in ranked.collect()}
    assert len(got) == len(rows)
    for pid, seg, rev in rows:
        same = [x for x in rows if x[1] == seg]
        ahead = sum(1 for x in same if x[2] is not None and (rev is None or x[2] > rev))
        assert got[pid] == (1 + ahead, len(same)), pid


def test_numbers_in_steps_spread_a_group_of_most_rows(spark):
    # Nearly all orders lack a buyer; they are numbered by day and time.
    rows = [(None if i % 50 else "buyer", (i * 7) % 20, (i * 13) % 1000, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "person string, day int, time int, id int").repartition(7)
    numbered = number_in_steps(df, "person", F.col("day"), [F.asc("time"), F.asc("id")], "n")
    expected = {}
    for person in (None, "buyer"):
        for n, row in enumerate(sorted((r for r in rows if r[0] == person), key=lambda r: r[1:]), 1):
            expected[row[3]] = n
    assert {r.id: r.n for r in numbered.collect()} == expected


def test_numbered_rows_are_shuffled_once(spark):
    df = spark.createDataFrame([("a", 1, "x"), (None, 1, "y")], "person string, day int, wide string")
    numbered = number_in_steps(df, "person", F.col("day"), [F.asc("wide")], "n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # One for the rows, three for the counts: by step, by group, and by step for the join.
    assert plan.count("Exchange hashpartitioning") == 4
    assert {r.wide: r.n for r in numbered.collect()} == {"x": 1, "y": 1}


def test_sketched_counts_include_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "v string")
    (row,) = approx_cardinality({"t": df}, {"t": ["v"]}).collect()
    assert row.approx_distinct == 3


def test_location_audit_counts_a_field_once(spark):
    df = spark.createDataFrame(
        [(1037, -23.5, -46.6, "", "SP"), (123456, -23.5, -46.6, "santos", "sp"), (1037, -23.5, -46.6, "santos", "SP")],
        "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string",
    )
    rows = location_quality_score(df).collect()
    issues = {r["item"]: r.record_count for r in rows if r.section == "issue" and r.record_count}
    assert issues == {"CITY_EMPTY": 1, "ZIP_WRONG_LENGTH": 1, "STATE_INVALID_FORMAT": 1}
    assert [r.record_count for r in rows if r.section == "overall"] == [1]
    assert [r.detail for r in rows if r.section == "worst_row"] == ["ZIP_WRONG_LENGTH|STATE_INVALID_FORMAT", "CITY_EMPTY"]


def test_delivery_tiers_differ_on_calendar_and_elapsed_days(spark):
    df = spark.createDataFrame(
        [("o", "delivered", dt.datetime(2018, 1, 1, 9), dt.datetime(2018, 1, 2), dt.datetime(2018, 1, 3),
          dt.datetime(2018, 1, 11, 18), dt.datetime(2018, 1, 10))],
        "order_id string, order_status string, order_purchase_timestamp timestamp, order_approved_at timestamp, "
        "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, estimated_delivery_date timestamp",
    )
    (f,) = M.order_fulfillment(df).collect()
    assert f.delivery_performance == "on_time_delivery"
    d = df.withColumnRenamed("estimated_delivery_date", "order_estimated_delivery_date")
    (c,) = M.delivery_durations(d).collect()
    assert c.delivery_vs_estimate_days == 1 and c.delivery_accuracy_tier == "slightly_late"


@pytest.mark.parametrize("installments,paid,price,pv,risk", [(2, 102.0, 90.0, 100.0, "minimal_risk"), (1, 50.0, 50.0, 50.0, "minimal_risk")])
def test_present_value(spark, installments, paid, price, pv, risk):
    df = spark.createDataFrame([(installments, paid, price, "credit_card", 5)],
                               "payment_installments long, allocated_payment double, item_price double, payment_type string, review_score long")
    (r,) = M.payment_risk(M.installment_value(df)).collect()
    assert r.payment_present_value == pv and r.payment_risk_level == risk


def test_generic_cleaning_operators(spark):
    from marketlake.operators.cleaning import (
        fill_defaults, flag_event_order, flag_quality, normalize_postal, parse_timestamps, patch_lookup,
    )

    df = spark.createDataFrame(
        [("a", 0.0, "2018-01-02 10:00:00", "2018-01-01 10:00:00", 1037), ("b", None, "", None, None),
         ("c", 12.5, "2018-02-30 00:00:00", "2018-03-01 00:00:00", 123456)],
        "k string, v double, t1 string, t2 string, z long",
    )
    flagged = flag_quality(df, {"v": [("is_null", None), ("below_min", 0), ("is_zero", None), ("above_max", 10)]})
    got = {r.k: (r.v_is_null, r.v_below_min, r.v_is_zero, r.v_above_max) for r in flagged.collect()}
    assert got == {"a": (False, False, True, False), "b": (True, False, False, False), "c": (False, False, False, True)}
    parsed = parse_timestamps(df, {"t1": "p1", "t2": "p2"}, {"t1": "t1_bad"})
    ordered = flag_event_order(parsed, {"second_before_first": ("p1", "p2")})
    got = {r.k: (r.p1 is None, r.t1_bad, r.second_before_first) for r in ordered.collect()}
    assert got == {"a": (False, False, True), "b": (True, True, False), "c": (True, True, False)}
    post = {r.k: (r.z, r.z_bad) for r in normalize_postal(df, "z", "z_bad").collect()}
    assert post == {"a": ("01037", False), "b": (None, False), "c": ("12345", True)}
    filled = fill_defaults(df, {"v": -1.0}, {"v": "value"})
    assert sorted(r.value for r in filled.collect()) == [-1.0, 0.0, 12.5]
    lookup = spark.createDataFrame([("x", "1")], "key string, val string")
    extra = spark.createDataFrame([("x", "9"), ("y", "2")], "key string, val string")
    patched = {(r.key, r.val, r.is_manually_added) for r in patch_lookup(lookup, extra, "key").collect()}
    assert patched == {("x", "1", False), ("y", "2", True)}


def test_repair_then_dedupe_keeps_complete_points(spark):
    from marketlake.operators.locations import repair_then_dedupe

    # Made-up points: the same place twice (one without coordinates), a
    # six-digit prefix, and a state that is not a Brazilian code.
    geo = spark.createDataFrame(
        [(1037, None, None, "Sao Paulo ", "sp"), (1037, -23.5, -46.6, "sao paulo", "SP"),
         (123456, -23.0, -46.0, "santos", "SP"), (2000, -23.0, -46.0, "x9y", "ZZ")],
        RAW_SCHEMAS["geolocation"],
    )
    out = {(r.geolocation_zip_code_prefix, r.geolocation_city, r.geolocation_state): r for r in repair_then_dedupe(geo).collect()}
    assert out[("01037", "sao paulo", "SP")].geolocation_lat == -23.5 and out[("01037", "sao paulo", "SP")].had_duplicates
    assert ("12345", "santos", "SP") in out
    assert out[("02000", "xy", None)].cleaning_log == "ZIP_PADDED|CITY_CHARS_REMOVED|STATE_UNKNOWN"
