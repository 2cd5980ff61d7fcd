"""Profiling and reconciliation of raw and staged tables.

Figures are returned as typed columns. Each profile scans a table once:
per-column counts are fused into a single aggregate and then unpivoted.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import rules as R
from marketlake.functions.columns import first_match, flag, pad_postal, pct, round2, ts_lit
from marketlake.functions.rules import STAGING_VALID_STATES
from marketlake.operators.locations import (
    LAT_BOUNDS,
    LNG_BOUNDS,
    one_point_per_prefix,
)


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count, share and band per column of each table, with its type
    and 1-based position. One aggregate per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        meta = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                    F.lit(i + 1).cast("long").alias("ordinal_position"),
                    F.col(f"_n{i}").cast("long").alias("null_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
        parts.append(
            agg.select(F.lit(name).alias("table_name"), F.col("_total").alias("total_count"), F.explode(meta).alias("m"))
            .select("table_name", "m.*", "total_count")
        )
    out = _union_all(parts)
    share = round2(F.when(F.col("total_count") > 0, F.col("null_count") * 100.0 / F.col("total_count")).otherwise(0.0))
    return out.withColumn("null_percentage", share).withColumn("null_status", R.null_status("null_percentage"))


def duplicate_profile(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per staged table: kept rows whose key had repeats, share and band."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col("had_duplicates")).alias("records_with_duplicates"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in staged.items()
    ]
    out = _union_all(parts)
    share = round2(
        F.when(F.col("total_records") > 0, F.col("records_with_duplicates") * 100.0 / F.col("total_records")).otherwise(0.0)
    )
    return out.withColumn("duplicate_percentage", share).withColumn(
        "duplicate_status", R.duplicate_status("duplicate_percentage")
    )


# Fill-in defaults of staged products: column -> default (None: no default).
PRODUCT_DEFAULTS = {
    "product_category_name": "unknown",
    "product_name_length": -1,
    "product_description_length": -1,
    "product_photos_qty": 0,
    "product_weight_g": None,
    "product_length_cm": None,
    "product_height_cm": None,
    "product_width_cm": None,
}


def default_value_profile(df: DataFrame, sentinels: Mapping[str, object] = PRODUCT_DEFAULTS) -> DataFrame:
    """How many rows carry each column's fill-in default, and NULLs left."""
    cols = list(sentinels)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        default = sentinels[c]
        hit = F.count_if(F.col(c) == F.lit(default)) if default is not None else F.lit(0).cast("long")
        aggs += [hit.alias(f"_d{i}"), F.count_if(F.col(c).isNull()).alias(f"_z{i}")]
    one = df.agg(*aggs)
    items = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(None if sentinels[c] is None else str(sentinels[c])).cast("string").alias("default_value"),
                F.col(f"_d{i}").cast("long").alias("default_count"),
                F.col(f"_z{i}").cast("long").alias("null_count"),
            )
            for i, c in enumerate(cols)
        ]
    )
    out = one.select(F.col("_rows").alias("total_rows"), F.explode(items).alias("m")).select("m.*", "total_rows")
    share = round2(F.when(F.col("total_rows") > 0, F.col("default_count") * 100.0 / F.col("total_rows")).otherwise(0.0))
    return out.select("column_name", "default_value", "default_count", share.alias("default_percentage"), "null_count", "total_rows")


def lookup_coverage(stg_products: DataFrame, stg_translation: DataFrame) -> DataFrame:
    """Each category name as MATCHED, MISSING_TRANSLATION or
    TRANSLATION_ORPHAN, with the English name and product count."""
    used = stg_products.where(F.col("product_category_name").isNotNull()).groupBy(
        F.col("product_category_name").alias("category_name")
    ).agg(F.count(F.lit(1)).alias("product_count"))
    lookup = stg_translation.where(F.col("product_category_name").isNotNull()).select(
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("english_name"),
        F.lit(True).alias("_in_lookup"),
    )
    joined = used.join(lookup, on="category_name", how="full_outer")
    status = (
        F.when(F.col("_in_lookup") & F.col("product_count").isNotNull(), "MATCHED")
        .when(F.col("product_count").isNotNull(), "MISSING_TRANSLATION")
        .otherwise("TRANSLATION_ORPHAN")
    )
    return joined.select(
        "category_name",
        status.alias("mapping_status"),
        "english_name",
        F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
    )


def postal_coverage(stg_customers: DataFrame, stg_sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Well-formed postal prefixes found on one side only.

    For customers and for sellers, in both directions: prefixes the party
    uses that the staged geolocation lacks (``missing_in_geolocation``), and
    staged geolocation prefixes the party never uses
    (``unused_by_party``). Detail rows give each prefix and the party
    records carrying it; one summary row per (party, direction) gives the
    counts. Well-formed means five digits in 01000..99999.
    """
    def well(c):
        return F.col(c).rlike(r"^[0-9]{5}\z") & (F.col(c).cast("long") >= 1000)

    geo = (
        stg_geolocation.where(well("geolocation_zip_code_prefix"))
        .where(~F.col("is_imputed"))
        .select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .distinct()
    )
    parts = []
    for party, df, col in (
        ("CUSTOMER", stg_customers, "customer_zip_code_prefix"),
        ("SELLER", stg_sellers, "seller_zip_code_prefix"),
    ):
        used = df.where(well(col)).groupBy(F.col(col).alias("zip_code_prefix")).agg(F.count(F.lit(1)).alias("records"))
        missing = used.join(geo, on="zip_code_prefix", how="left_anti").select(
            F.lit(party).alias("party"), F.lit("missing_in_geolocation").alias("direction"), "zip_code_prefix", "records"
        )
        unused = geo.join(used, on="zip_code_prefix", how="left_anti").select(
            F.lit(party).alias("party"), F.lit("unused_by_party").alias("direction"), "zip_code_prefix",
            F.lit(0).cast("long").alias("records"),
        )
        parts += [missing, unused]
    detail = _union_all(parts).withColumn("level", F.lit("detail")).withColumn("prefixes", F.lit(1).cast("long"))
    summary = detail.groupBy("party", "direction").agg(
        F.count(F.lit(1)).alias("prefixes"), F.sum("records").cast("long").alias("records")
    ).select("party", "direction", F.lit(None).cast("string").alias("zip_code_prefix"), "records",
             F.lit("summary").alias("level"), "prefixes")
    return summary.unionByName(detail).select("level", "party", "direction", "zip_code_prefix", "prefixes", "records")


def _seller_location_classes(stg_sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    groups = stg_sellers.groupBy(
        F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.lower(F.trim("seller_city")).alias("seller_city"),
        F.upper(F.trim("seller_state")).alias("seller_state"),
    ).agg(F.count(F.lit(1)).alias("sellers"))
    geo = one_point_per_prefix(stg_geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_city").alias("geo_city"),
        F.col("geolocation_state").alias("geo_state"),
        F.lit(True).alias("_found"),
    )
    j = groups.join(geo, on="zip_code_prefix", how="left")
    city_ok = F.coalesce(F.col("seller_city") == F.col("geo_city"), F.lit(False))
    state_ok = F.coalesce(F.col("seller_state") == F.col("geo_state"), F.lit(False))
    cls = (
        F.when(F.col("_found").isNull(), "ZIP_NOT_FOUND")
        .when(city_ok & state_ok, "PERFECT_MATCH")
        .when(state_ok, "CITY_MISMATCH")
        .when(city_ok, "STATE_MISMATCH")
        .otherwise("BOTH_MISMATCH")
    )
    return j.withColumn("match_status", cls)


def location_agreement(stg_sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Seller (prefix, city, state) groups classed against the staged
    geolocation, with group and seller counts, shares and a TOTAL row."""
    classes = _seller_location_classes(stg_sellers, stg_geolocation)
    per = classes.groupBy("match_status").agg(
        F.count(F.lit(1)).alias("location_groups"), F.sum("sellers").cast("long").alias("sellers")
    )
    total = per.agg(
        F.lit("TOTAL").alias("match_status"),
        F.sum("location_groups").cast("long").alias("location_groups"),
        F.sum("sellers").cast("long").alias("sellers"),
    )
    all_groups = total.select(F.col("location_groups").alias("_g"), F.col("sellers").alias("_s"))
    return per.unionByName(total).crossJoin(F.broadcast(all_groups)).select(
        "match_status",
        "location_groups",
        "sellers",
        pct("location_groups", "_g").alias("group_percentage"),
        pct("sellers", "_s").alias("seller_percentage"),
    )


def top_location_mismatches(stg_sellers: DataFrame, stg_geolocation: DataFrame, k: int = 10) -> DataFrame:
    """The k largest seller groups of each mismatch class."""
    classes = _seller_location_classes(stg_sellers, stg_geolocation).where(F.col("match_status") != "PERFECT_MATCH")
    w = Window.partitionBy("match_status").orderBy(
        F.desc("sellers"), F.asc_nulls_last("zip_code_prefix"), F.asc_nulls_last("seller_city"),
        F.asc_nulls_last("seller_state"),
    )
    # Spark limits each window partition before the exchange (group limit),
    # so only k rows per class per task are shuffled.
    ranked = classes.withColumn("mismatch_rank", F.row_number().over(w).cast("long")).where(F.col("mismatch_rank") <= k)
    return ranked.select(
        "match_status", "mismatch_rank", "zip_code_prefix", "seller_city", "seller_state", "geo_city", "geo_state",
        F.col("sellers").cast("long"),
    )


def raw_location_profile(geo: DataFrame) -> DataFrame:
    """One-row profile of the raw geolocation feed."""
    z, lat, lng = F.col("geolocation_zip_code_prefix"), F.col("geolocation_lat"), F.col("geolocation_lng")
    triple = F.when(z.isNotNull(), F.struct(z, F.col("geolocation_city"), F.col("geolocation_state")))
    one = geo.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct(z).alias("distinct_prefixes"),
        F.countDistinct(triple).alias("distinct_triples"),
        F.count_if(z.isNull()).alias("null_prefix"),
        F.count_if(lat.isNull()).alias("null_lat"),
        F.count_if(lng.isNull()).alias("null_lng"),
        F.count_if(F.col("geolocation_city").isNull()).alias("null_city"),
        F.count_if(F.col("geolocation_state").isNull()).alias("null_state"),
        F.count_if(~lat.between(*LAT_BOUNDS)).alias("lat_out_of_bounds"),
        F.count_if(~lng.between(*LNG_BOUNDS)).alias("lng_out_of_bounds"),
        F.round(F.min(lat), 4).alias("min_lat"),
        F.round(F.max(lat), 4).alias("max_lat"),
        F.round(F.avg(lat), 4).alias("avg_lat"),
        F.round(F.min(lng), 4).alias("min_lng"),
        F.round(F.max(lng), 4).alias("max_lng"),
        F.round(F.avg(lng), 4).alias("avg_lng"),
    )
    return one


def invalid_code_diagnosis(geo: DataFrame, valid: Sequence[str] = STAGING_VALID_STATES, samples: int = 10) -> DataFrame:
    """Invalid state codes of the raw feed by reason, with counts, shares
    and up to ``samples`` of the smallest distinct values."""
    s = F.col("geolocation_state")
    bad = geo.where(~F.coalesce(s.isin(*valid), F.lit(False)))
    reason = (
        F.when(s.isNull(), "NULL_VALUE")
        .when(F.length(F.trim(s)) == 0, "EMPTY_STRING")
        .when(F.length(F.trim(s)) != 2, "WRONG_LENGTH")
        .when(~s.rlike(r"^[A-Z]{2}\z"), "INVALID_FORMAT")
        .otherwise("UNKNOWN_STATE_CODE")
    )
    per_value = bad.groupBy(reason.alias("invalid_reason"), s.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_value.groupBy("invalid_reason").agg(F.sum("n").cast("long").alias("record_count"))
    w = Window.partitionBy("invalid_reason").orderBy("value")
    sample = (
        per_value.where(F.col("value").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= samples)
        .groupBy(F.col("invalid_reason").alias("_reason"))
        .agg(F.array_join(F.array_sort(F.collect_list("value")), ", ").alias("sample_invalid_states"))
    )
    total = counts.agg(F.sum("record_count").alias("_all"))
    return (
        counts.join(sample, F.col("invalid_reason") == F.col("_reason"), "left")
        .crossJoin(F.broadcast(total))
        .select(
            "invalid_reason",
            "record_count",
            pct("record_count", "_all").alias("percentage"),
            "sample_invalid_states",
        )
    )


def invalid_code_values(geo: DataFrame, valid: Sequence[str] = STAGING_VALID_STATES) -> DataFrame:
    """Each invalid state value of the raw feed with its rows, a suggested
    correction (the upper-trimmed text when that is a valid code), the
    rows carrying it per origin (picked point of its prefix or a repeat),
    and the coordinate extent of its rows."""
    s = F.col("geolocation_state")
    bad = geo.where(~F.coalesce(s.isin(*valid), F.lit(False)))
    fixed = F.upper(F.trim(s))
    return bad.groupBy(s.alias("invalid_value")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.countDistinct("geolocation_zip_code_prefix").alias("prefixes"),
        F.countDistinct("geolocation_city").alias("cities"),
        F.round(F.min("geolocation_lat"), 4).alias("min_lat"),
        F.round(F.max("geolocation_lat"), 4).alias("max_lat"),
        F.round(F.min("geolocation_lng"), 4).alias("min_lng"),
        F.round(F.max("geolocation_lng"), 4).alias("max_lng"),
    ).withColumn(
        "suggested_fix",
        F.when(F.upper(F.trim("invalid_value")).isin(*valid), F.upper(F.trim("invalid_value"))),
    ).select("invalid_value", "suggested_fix", "record_count", "prefixes", "cities", "min_lat", "max_lat", "min_lng", "max_lng")


def cardinality_detail(geo: DataFrame, column: str = "geolocation_zip_code_prefix") -> DataFrame:
    """Per value of one of prefix, city or state: its rows and the distinct
    values of the other two columns (NULL is a value), most rows first."""
    cols = ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]
    others = [c for c in cols if c != column]
    # A struct keeps NULL as a countable value.
    return geo.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.countDistinct(F.struct(F.col(o))).alias(f"distinct_{o.replace('geolocation_', '')}") for o in others],
    ).withColumn("column_name", F.lit(column.replace("geolocation_", ""))).select(
        "column_name", "value", "rows", *[f"distinct_{o.replace('geolocation_', '')}" for o in others]
    )


_CARDINALITY_SETS = {
    (1, 0, 0): "prefix",
    (0, 1, 0): "city",
    (0, 0, 1): "state",
    (1, 1, 0): "prefix+city",
    (1, 0, 1): "prefix+state",
    (0, 1, 1): "city+state",
    (1, 1, 1): "prefix+city+state",
}


def cardinality_profile(geo: DataFrame) -> DataFrame:
    """Distinct value combinations of prefix, city and state, alone and
    combined, with NULL as a value; rows and the most frequent combination's
    rows. One ``cube`` computes all seven column sets in a single pass."""
    cols = ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]
    cubed = geo.cube(*cols).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.grouping(c).alias(f"_g{i}") for i, c in enumerate(cols)],
    )
    label = None
    for bits, name in _CARDINALITY_SETS.items():
        cond = (F.col("_g0") == 1 - bits[0]) & (F.col("_g1") == 1 - bits[1]) & (F.col("_g2") == 1 - bits[2])
        label = F.when(cond, name) if label is None else label.when(cond, name)
    per_set = cubed.withColumn("column_set", label).where(F.col("column_set").isNotNull())
    rows = geo.agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_set.groupBy("column_set")
        .agg(F.count(F.lit(1)).alias("distinct_count"), F.max("n").alias("max_rows_per_value"))
        .crossJoin(F.broadcast(rows))
        .select("column_set", "distinct_count", "rows", "max_rows_per_value")
    )


# Strict audit of the geolocation feed -------------------------------------

# Letters that the strict city check accepts; it rejects accented capitals.
_CITY_LETTERS = "a-zA-Zàáâãäçèéêëìíîïñòóôõöùúûüýÿ"


def strict_location_issues(valid: Sequence[str] = STAGING_VALID_STATES) -> dict[str, list[tuple[Column, str]]]:
    """Per field of a raw geolocation row, its checks in order: (predicate, issue)."""
    z = F.col("geolocation_zip_code_prefix").cast("string")
    c, s = F.col("geolocation_city"), F.col("geolocation_state")
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    city = F.lower(c)
    return {
        # Prefixes are numbers here, so leading zeros are not missing digits.
        "zip": [
            (z.isNull(), "ZIP_NULL"),
            (F.length(z) > 5, "ZIP_WRONG_LENGTH"),
            (~z.rlike(r"^[0-9]+\z"), "ZIP_NOT_NUMERIC"),
            (F.col("geolocation_zip_code_prefix") < 1000, "ZIP_TOO_LOW"),
        ],
        "city": [
            (c.isNull(), "CITY_NULL"),
            (F.length(F.trim(c)) == 0, "CITY_EMPTY"),
            (F.length(F.trim(c)) < 2, "CITY_TOO_SHORT"),
            (F.length(F.trim(c)) > 50, "CITY_TOO_LONG"),
            (c.rlike("[0-9]"), "CITY_CONTAINS_NUMBERS"),
            (c.rlike(rf"[^{_CITY_LETTERS}\s\-']"), "CITY_INVALID_CHARS"),
            (c.rlike(f"^[^{_CITY_LETTERS}]"), "CITY_BAD_FIRST_CHAR"),
        ],
        "state": [
            (s.isNull(), "STATE_NULL"),
            (F.length(F.trim(s)) != 2, "STATE_WRONG_LENGTH"),
            (~s.rlike(r"^[A-Z]{2}\z"), "STATE_INVALID_FORMAT"),
            (~s.isin(*valid), "STATE_NOT_BRAZILIAN"),
        ],
        "lat": [(lat.isNull(), "LAT_NULL"), (~lat.between(*LAT_BOUNDS), "LAT_OUT_OF_BRAZIL_BOUNDS")],
        "lng": [(lng.isNull(), "LNG_NULL"), (~lng.between(*LNG_BOUNDS), "LNG_OUT_OF_BRAZIL_BOUNDS")],
        "place": [
            ((s == "SP") & city.like("%rio%de%janeiro%"), "CITY_STATE_MISMATCH"),
            ((s == "RJ") & city.like("%sao%paulo%"), "CITY_STATE_MISMATCH"),
            ((s == "DF") & ~city.like("%brasilia%") & ~city.like("%brasília%"), "QUESTIONABLE_DF_CITY"),
        ],
    }


def location_quality_score(geo: DataFrame, worst: int = 20, valid: Sequence[str] = STAGING_VALID_STATES) -> DataFrame:
    """Strict audit of the raw geolocation feed in one long table.

    A field counts under the first check that it fails. ``section`` is
    'issue' (rows failing each check and their share), 'overall' (rows passing
    every check), 'state' (per raw state: share of rows whose prefix and city
    pass) or 'worst_row' (the ``worst`` rows with most failing fields, with
    the failed checks listed).
    """
    checks = strict_location_issues(valid)
    failed = {field: F.col(f"_{field}") for field in checks}
    flagged = geo.withColumns({f"_{field}": first_match(pairs, None) for field, pairs in checks.items()})
    flagged = flagged.withColumn("_issues", sum((f.isNotNull().cast("int") for f in failed.values()), F.lit(0)))
    issues_of = {name: field for field, pairs in checks.items() for _, name in pairs}
    one = flagged.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_issues") == 0).alias("_clean"),
        *[F.count_if(failed[field] == name).alias(name) for name, field in issues_of.items()],
    )
    items = F.array(*[F.struct(F.lit(name).alias("item"), F.col(name).alias("record_count")) for name in issues_of])
    issues = one.select(F.col("_rows"), F.explode(items).alias("m")).select(
        F.lit("issue").alias("section"), "m.item", "m.record_count", pct("m.record_count", "_rows").alias("percentage"),
        F.lit(None).cast("string").alias("detail"),
    )
    overall = one.select(
        F.lit("overall").alias("section"), F.lit("PASSES_ALL_CHECKS").alias("item"),
        F.col("_clean").cast("long").alias("record_count"), pct("_clean", "_rows").alias("percentage"),
        F.lit(None).cast("string").alias("detail"),
    )
    ok = failed["zip"].isNull() & failed["city"].isNull()
    per_state = flagged.groupBy(F.col("geolocation_state").alias("item")).agg(
        F.count(F.lit(1)).alias("record_count"), F.count_if(ok).alias("_ok")
    ).select(
        F.lit("state").alias("section"), "item", "record_count", pct("_ok", "record_count").alias("percentage"),
        F.lit(None).cast("string").alias("detail"),
    )
    names = F.concat_ws("|", *failed.values())
    order = [F.desc("_issues"), F.asc_nulls_last("geolocation_zip_code_prefix"), F.asc_nulls_last("geolocation_city"),
             F.asc_nulls_last("geolocation_state"), F.asc_nulls_last("geolocation_lat"), F.asc_nulls_last("geolocation_lng")]
    worst_rows = (
        flagged.where(F.col("_issues") > 0).orderBy(*order).limit(worst)
        .select(
            F.lit("worst_row").alias("section"),
            F.concat_ws(" / ", F.col("geolocation_zip_code_prefix").cast("string"), "geolocation_city", "geolocation_state").alias("item"),
            F.col("_issues").cast("long").alias("record_count"),
            F.lit(None).cast("double").alias("percentage"),
            names.alias("detail"),
        )
    )
    return _union_all([issues, overall, per_state, worst_rows])


def table_inventory(stored: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows, bytes and last write time of stored tables, from the Parquet
    files' own metadata columns. ``stored`` maps (layer, name) to the
    DataFrame read back from storage."""
    parts = []
    for (layer, name), df in stored.items():
        files = df.select(
            F.col("_metadata.file_path").alias("p"),
            F.col("_metadata.file_size").alias("s"),
            F.col("_metadata.file_modification_time").alias("t"),
        )
        per_file = files.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"), F.first("t").alias("t"))
        parts.append(
            per_file.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("size_bytes"),
                F.max("t").alias("last_modified"),
            ).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*")
        )
    return _union_all(parts)


def freshness_and_volume(
    raw: Mapping[str, DataFrame], previous: DataFrame | None, as_of: _dt.datetime
) -> DataFrame:
    """Rows now and at an earlier inventory, the change, and the newest
    event time with its age in whole hours at ``as_of``."""
    from marketlake.functions.columns import parse_time_text

    events = {
        "order_headers": parse_time_text("order_purchase_timestamp"),
        "order_items": F.when(F.col("shipping_limit_date") <= ts_lit(as_of), F.col("shipping_limit_date")),
        "order_reviews": parse_time_text("review_creation_date"),
    }
    parts = []
    for name, df in raw.items():
        newest = F.max(events[name]) if name in events else F.lit(None).cast("timestamp")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), newest.alias("newest_event_time")).select(
                F.lit(name).alias("table_name"), "row_count", "newest_event_time"
            )
        )
    now = _union_all(parts)
    if previous is None:
        previous = now.sparkSession.createDataFrame([], "table_name string, row_count bigint")
    prev = previous.select(F.col("table_name").alias("_t"), F.col("row_count").cast("long").alias("previous_row_count"))
    return now.join(prev, F.col("table_name") == F.col("_t"), "left").select(
        "table_name",
        "row_count",
        "previous_row_count",
        (F.col("row_count") - F.col("previous_row_count")).alias("row_change"),
        "newest_event_time",
        F.timestamp_diff("HOUR", F.col("newest_event_time"), ts_lit(as_of)).cast("long").alias("age_hours"),
    )


def approx_cardinality(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]], lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL values per column with mergeable HLL
    sketches (exact in their list mode for small counts); one pass per
    table. Sketches skip empty text, which is added as one more value."""

    def distinct(df: DataFrame, c: str) -> Column:
        found = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))
        if df.schema[c].dataType.typeName() != "string":
            return found
        return found + F.coalesce(F.max((F.col(c) == "").cast("long")), F.lit(0))

    parts = []
    for name, cols in columns.items():
        df = tables[name]
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[distinct(df, c).alias(f"_a{i}") for i, c in enumerate(cols)],
        )
        items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").cast("long").alias("approx_distinct")) for i, c in enumerate(cols)])
        parts.append(
            agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("exact_rows"), F.explode(items).alias("m"))
            .select("table_name", "m.column_name", "exact_rows", "m.approx_distinct")
        )
    return _union_all(parts)


__all__ = [
    "null_profile",
    "duplicate_profile",
    "default_value_profile",
    "lookup_coverage",
    "postal_coverage",
    "location_agreement",
    "top_location_mismatches",
    "raw_location_profile",
    "invalid_code_diagnosis",
    "cardinality_profile",
    "location_quality_score",
    "table_inventory",
    "freshness_and_volume",
    "approx_cardinality",
]
