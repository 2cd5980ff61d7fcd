"""Location, warehouse and mart jobs on a small made-up marketplace whose
figures can be worked out by hand."""

import datetime as dt

import pytest

from marketlake.functions.columns import ts_lit
from marketlake.operators import documented as D
from marketlake.operators import profiling as P
from marketlake.operators import reports as R
from marketlake.operators.cleaning import stage_with_rules
from marketlake.operators.marts import revenue_base
from marketlake.operators.warehouse import HASHED_KEYS
from marketlake.plans.layers import Layers
from marketlake.plans.pipeline import Pipeline
from marketlake.sources.schemas import RAW_SCHEMAS

LIMIT = dt.datetime(2018, 1, 20)
RAW = {
    # The first point is repeated; nobody uses the prefixes 1002 and 30110.
    "geolocation": [
        (1001, -23.55, -46.63, "sao paulo", "SP"),
        (1001, -23.55, -46.63, "sao paulo", "SP"),
        (1002, -23.57, -46.65, "sao paulo", "SP"),
        (20010, -22.90, -43.17, "rio de janeiro", "RJ"),
        (30110, -19.92, -43.94, "belo horizonte", "MG"),
    ],
    "customers": [
        ("c1", "ann", 1001, "sao paulo", "SP"),
        ("c2", "ann", 20010, "rio de janeiro", "RJ"),
        ("c3", "bob", 20010, "rio de janeiro", "RJ"),
        ("c4", "cy", 1999, "sao paulo", "SP"),  # its prefix is not in the feed
    ],
    "sellers": [
        ("s1", 1001, "sao paulo", "SP"),
        ("s2", 20010, "niteroi", "RJ"),
        ("s3", 20010, "rio de janeiro", "SP"),
        ("s4", 20010, "curitiba", "PR"),
        ("s5", 20010, "curitiba", "PR"),
        ("s6", None, "santos", "SP"),
    ],
    "order_headers": [
        (f"o{n}", f"c{n}", "delivered", f"2018-01-0{n} 10:00:00", f"2018-01-0{n} 11:00:00", "2018-01-10 10:00:00", "2018-01-12 10:00:00", "2018-01-20 00:00:00")
        for n in range(1, 5)
    ],
    "order_items": [
        ("o1", 1, "p1", "s1", LIMIT, 100.0, 10.0),
        ("o1", 2, "p1", "s2", LIMIT, 50.0, 10.0),
        ("o2", 1, "p1", "s1", LIMIT, 30.0, 10.0),
        ("o3", 1, "p1", "s1", LIMIT, 20.0, 10.0),
        ("o4", 1, "p1", "s1", LIMIT, 0.0, 10.0),
    ],
    "order_payments": [("o1", 1, "credit_card", 1, 170.0), ("o2", 1, "boleto", 1, 40.0), ("o3", 1, "boleto", 1, 30.0), ("o4", 1, "boleto", 1, 99.0)],
    "order_reviews": [(f"r{n}", f"o{n}", 5, None, None, "2018-01-13 00:00:00", "2018-01-14 00:00:00") for n in range(1, 5)],
    "products": [("p1", "brinquedos", 10, 10, 1, 100, 10, 10, 10)],
    "product_category_name_translation": [("brinquedos", "toys")],
}


@pytest.fixture(scope="module")
def tables(spark):
    return Layers(spark, {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in RAW.items()})


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_unknown_prefix_gets_the_mean_of_its_city(tables):
    staged = by(tables.stg_geolocation, "geolocation_zip_code_prefix")
    assert set(staged) == {"01001", "01002", "01999", "20010", "30110"}
    added = staged["01999"]
    assert (added.geolocation_lat, added.geolocation_lng) == pytest.approx((-23.56, -46.64))
    assert (added.is_imputed, added.sources, added.geolocation_state) == (True, "CUSTOMER", "SP")
    assert {prefix for prefix, r in staged.items() if r.had_duplicates} == {"01001", "01999"}


def test_geolocation_dimension_has_one_keyed_row_per_prefix(tables):
    rows = tables.dim_geolocation.collect()
    assert sorted(r.geolocation_zip_code_prefix for r in rows) == ["01001", "01002", "01999", "20010", "30110"]
    assert len({r.geolocation_sk for r in rows}) == 5 and all(len(r.geolocation_sk) == 32 for r in rows)


def test_postal_coverage_in_both_directions(tables):
    found = P.postal_coverage(tables.stg_customers, tables.stg_sellers, tables.stg_geolocation)
    details = {(r.party, r.direction, r.zip_code_prefix, r.records) for r in found.where("level = 'detail'").collect()}
    unused = {(party, "unused_by_party", prefix, 0) for party in ("CUSTOMER", "SELLER") for prefix in ("01002", "30110")}
    assert details == unused | {("CUSTOMER", "missing_in_geolocation", "01999", 1)}
    totals = {(r.party, r.direction): (r.prefixes, r.records) for r in found.where("level = 'summary'").collect()}
    assert totals == {("CUSTOMER", "missing_in_geolocation"): (1, 1), ("CUSTOMER", "unused_by_party"): (2, 0), ("SELLER", "unused_by_party"): (2, 0)}


def test_seller_locations_are_classed_against_the_points(tables):
    classes = by(P.location_agreement(tables.stg_sellers, tables.stg_geolocation), "match_status")
    groups = {name: (r.location_groups, r.sellers, r.seller_percentage) for name, r in classes.items()}
    assert groups == {
        "PERFECT_MATCH": (1, 1, 16.67), "CITY_MISMATCH": (1, 1, 16.67), "STATE_MISMATCH": (1, 1, 16.67),
        "BOTH_MISMATCH": (1, 2, 33.33), "ZIP_NOT_FOUND": (1, 1, 16.67), "TOTAL": (5, 6, 100.0),
    }
    largest = by(P.top_location_mismatches(tables.stg_sellers, tables.stg_geolocation, 1), "match_status")
    assert {name: (r.seller_city, r.geo_city, r.sellers) for name, r in largest.items()} == {
        "CITY_MISMATCH": ("niteroi", "rio de janeiro", 1), "STATE_MISMATCH": ("rio de janeiro", "rio de janeiro", 1),
        "BOTH_MISMATCH": ("curitiba", "rio de janeiro", 2), "ZIP_NOT_FOUND": ("santos", None, 1),
    }


def test_geographic_mart_sums_cities_and_ranks_states(tables):
    states = by(tables.geographic_mart, "state_code")
    sp, rj = states["SP"], states["RJ"]
    assert (sp.total_orders, sp.total_items_sold, sp.total_customers, sp.total_sellers, sp.total_revenue, sp.total_freight_revenue) == (2, 3, 2, 2, 150.0, 30.0)
    assert (rj.total_orders, rj.total_items_sold, rj.total_customers, rj.total_sellers, rj.total_revenue, rj.total_payment_received) == (2, 2, 2, 1, 50.0, 70.0)
    assert (sp.revenue_per_customer, sp.average_order_value, sp.avg_review_score, sp.geographic_region) == (75.0, 75.0, 5.0, "southeast")
    assert (sp.local_orders, rj.local_orders, sp.first_order_date, sp.last_order_date) == (2, 0, dt.date(2018, 1, 1), dt.date(2018, 1, 4))
    # Both have two customers: the name of the state decides.
    assert [(r.penetration_rank, r.state_code) for r in R.market_penetration(tables.geographic_mart).orderBy("penetration_rank").collect()] == [(1, "RJ"), (2, "SP")]


def test_people_are_counted_alike_but_for_those_in_two_states(tables):
    counts = by(R.customer_count_reconciliation(tables.revenue_mart, tables.customer_mart, tables.geographic_mart), "mart")
    assert {mart: (r.orders, r.customer_records, r.people, r.people_vs_revenue) for mart, r in counts.items()} == {
        "revenue_mart": (4, 4, 3, 0), "customer_mart": (4, 3, 3, 0), "geographic_mart": (4, None, 4, 1),
    }


def test_breakdown_of_a_mart(spark):
    mart = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 5.0), (None, None)], "label string, spent double")
    found = R.mart_breakdown(mart, "label", {"spent": "sum"})
    assert {r.label: (r["rows"], r.share_pct, r.sum_spent) for r in found.collect()} == {"a": (2, 50.0, 3.0), "b": (1, 25.0, 5.0), None: (1, 25.0, None)}
    assert R.mart_breakdown(mart, "label", {"spent": "max"}, "spent > 1").where("label = 'a'").first().max_spent == 2.0


def test_layers_reconcile_but_for_an_overpaid_order(tables):
    checks = by(D.reconcile_layers(tables), "check_name")
    assert {name for name, r in checks.items() if r.status == "fail"} == {"items_vs_payments"}
    assert {name: r.failures for name, r in checks.items()}["items_vs_payments"] == 1
    assert (checks["revenue_totals"].expected, checks["revenue_mart_vs_fact"].actual, len(checks)) == (200.0, 5.0, 7)


def test_rules_flag_values_and_keep_repeats(spark):
    items = spark.createDataFrame([(0.0,), (0.0,), (70.0,), (None,)], "price double")
    staged = stage_with_rules(items, {"price": [("is_null", None), ("is_zero", None), ("above_max", 60)]}, ts_lit(LIMIT))
    rows = sorted((r.price_raw is None, r.price_raw, r.price_is_null, bool(r.price_is_zero), bool(r.price_above_max)) for r in staged.collect())
    assert rows == [(False, 0.0, False, True, False)] * 2 + [(False, 70.0, False, False, True), (True, None, True, False, False)]


def test_cardinality_of_one_column_counts_missing_values(spark):
    rows = [(1, 0.0, 0.0, "a", "SP"), (1, 0.0, 0.0, None, "SP"), (1, 0.0, 0.0, "a", "SP"), (2, 0.0, 0.0, "b", None)]
    found = P.cardinality_detail(spark.createDataFrame(rows, RAW_SCHEMAS["geolocation"]))
    assert {tuple(r) for r in found.collect()} == {("zip_code_prefix", "1", 3, 2, 1), ("zip_code_prefix", "2", 1, 1, 1)}


def test_summary_of_people_in_several_states(spark):
    people = spark.createDataFrame([("ann", 2), ("bob", 4)], "customer_unique_id string, states_count long")
    assert tuple(R.multi_state_summary(people).first()) == (2, 6, 4)
    assert tuple(R.multi_state_summary(people.where("states_count > 9")).first()) == (0, 0, 0)


def test_stored_fact_is_built_from_rows_without_its_hashed_keys(spark, tables, scratch_dir):
    for name, df in tables.raw.items():
        df.write.parquet(f"{scratch_dir}/raw/{name}.parquet")
    built = Pipeline(spark, f"{scratch_dir}/raw", f"{scratch_dir}/built")
    built.build_staging()
    built.build_warehouse()
    assert not set(HASHED_KEYS) & set(built.store.read("dwh", "fact_detail").columns)
    expected = tables.fact_order_items
    stored = built.store.read("dwh", "fact_order_items").select(*expected.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))


def test_labels_of_single_sales_are_not_shuffled(tables):
    derived = {"year_week", "satisfaction_level", "shipping_complexity", "total_item_cost", "flag_invalid_price"}
    assert not derived & set(revenue_base(tables.sales).columns)
    assert derived <= set(tables.revenue_mart.columns)
