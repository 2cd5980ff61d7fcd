"""Postal geolocation: picking, validating, repairing and imputing points.

Raw geolocation has many points per postal prefix. Staging keeps one picked
point per prefix, appends prefixes that customers or sellers use but the
feed lacks (with coordinates imputed from their city, their state or the
national centre), validates every field, repairs what it can with a log of
the issues found, and drops rows left without a prefix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import flag, pad_postal
from marketlake.functions.rules import STAGING_VALID_STATES
from marketlake.operators.cleaning import dedupe_best, nulls_last

# Fallback point per state (capital city), used when a missing prefix's city
# has too few known points: (state, latitude, longitude). MA has none.
STATE_POINTS = (
    ("SP", -23.5505, -46.6333),
    ("RJ", -22.9068, -43.1729),
    ("MG", -19.9167, -43.9345),
    ("RS", -30.0346, -51.2177),
    ("PR", -25.4284, -49.2733),
    ("SC", -27.2423, -50.2189),
    ("BA", -12.9714, -38.5014),
    ("GO", -16.6864, -49.2643),
    ("ES", -20.3155, -40.3128),
    ("PE", -8.0476, -34.8770),
    ("CE", -3.7172, -38.5433),
    ("PB", -7.1195, -34.8450),
    ("PA", -1.4558, -48.4902),
    ("RN", -5.7945, -35.2110),
    ("AL", -9.6658, -35.7350),
    ("MT", -15.6014, -56.0979),
    ("MS", -20.4697, -54.6201),
    ("DF", -15.7942, -47.8822),
    ("PI", -8.7744, -42.7019),
    ("SE", -10.9472, -37.0731),
    ("RO", -11.2451, -62.4693),
    ("TO", -10.1753, -48.2982),
    ("AC", -10.0336, -67.8099),
    ("AM", -3.4168, -65.8561),
    ("AP", 1.4093, -51.7929),
    ("RR", 1.8890, -61.2208),
)
# Centre of the country: the last fallback.
NATIONAL_POINT = (-15.7942, -47.8822)

# Bounds of Brazil used to accept a coordinate.
LAT_BOUNDS = (-35.0, 5.0)
LNG_BOUNDS = (-75.0, -30.0)

# Letters, accented letters, whitespace, hyphen and apostrophe: what a city
# name may contain.
CITY_ALLOWED = r"a-zA-Z\s\-'àáâãäçèéêëìíîïñòóôõöùúûüýÿÀÁÂÃÄÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝŸ"
CITY_BAD_CHAR = f"[^{CITY_ALLOWED}]"


def pick_points(geo: DataFrame) -> DataFrame:
    """One raw point per numeric prefix: complete points first, then the
    smallest city. ``had_duplicates`` marks prefixes with several points."""
    return dedupe_best(
        geo,
        ["geolocation_zip_code_prefix"],
        [
            nulls_last("geolocation_city"),
            nulls_last("geolocation_state"),
            nulls_last("geolocation_lat"),
            nulls_last("geolocation_lng"),
            F.col("geolocation_city"),
        ],
    )


def in_bounds(lat: Column, lng: Column) -> Column:
    return lat.between(*LAT_BOUNDS) & lng.between(*LNG_BOUNDS)


def missing_locations(
    geo: DataFrame, stg_customers: DataFrame, stg_sellers: DataFrame, picked: DataFrame | None = None
) -> DataFrame:
    """(prefix, lower-trimmed city, upper-trimmed state) used by customers or
    sellers, all non-NULL, whose prefix the feed lacks; ``sources`` lists
    CUSTOMER and/or SELLER. With the feed's ``picked`` points (one per
    prefix) the known prefixes come from them, saving a second pass over
    the feed."""

    def places(df, prefix, city, state, source):
        return df.select(
            F.col(prefix).alias("zip_code_prefix"),
            F.lower(F.trim(city)).alias("city"),
            F.upper(F.trim(state)).alias("state"),
            F.lit(source).alias("source_type"),
        ).where(F.col("zip_code_prefix").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull())

    used = places(stg_customers, "customer_zip_code_prefix", "customer_city", "customer_state", "CUSTOMER").unionByName(
        places(stg_sellers, "seller_zip_code_prefix", "seller_city", "seller_state", "SELLER")
    )
    grouped = used.groupBy("zip_code_prefix", "city", "state").agg(
        F.array_join(F.array_sort(F.collect_set("source_type")), ",").alias("sources")
    )
    source = picked if picked is not None else geo
    known = source.select(pad_postal("geolocation_zip_code_prefix").alias("zip_code_prefix")).where(
        F.col("zip_code_prefix").isNotNull()
    ).distinct()
    return grouped.join(known, on="zip_code_prefix", how="left_anti")


def city_means(picked: DataFrame, min_points: int = 2) -> DataFrame:
    """Mean in-bounds coordinates per (lower city, upper state) over picked
    points, kept where at least ``min_points`` exist."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return (
        picked.where(in_bounds(lat, lng))
        .groupBy(
            F.lower(F.trim("geolocation_city")).alias("city"),
            F.upper(F.trim("geolocation_state")).alias("state"),
        )
        .agg(F.avg(lat).alias("mean_lat"), F.avg(lng).alias("mean_lng"), F.count(F.lit(1)).alias("points"))
        .where(F.col("points") >= min_points)
        .drop("points")
    )


def state_points(spark: SparkSession, points=STATE_POINTS) -> DataFrame:
    return spark.createDataFrame(list(points), "state string, state_lat double, state_lng double")


def impute_coordinates(missing: DataFrame, picked: DataFrame, points=STATE_POINTS, national=NATIONAL_POINT) -> DataFrame:
    """Coordinates for missing prefixes: city mean, else state point, else
    the national point; ``coordinate_source`` says which."""
    means = city_means(picked)
    # The state table is a fixed list of 26 rows.
    states = F.broadcast(state_points(missing.sparkSession, points))
    joined = missing.join(means, on=["city", "state"], how="left").join(states, on="state", how="left")
    return joined.select(
        "zip_code_prefix",
        "city",
        "state",
        "sources",
        F.coalesce("mean_lat", "state_lat", F.lit(national[0])).alias("latitude"),
        F.coalesce("mean_lng", "state_lng", F.lit(national[1])).alias("longitude"),
        F.when(F.col("mean_lat").isNotNull(), "city_mean")
        .when(F.col("state_lat").isNotNull(), "state_point")
        .otherwise("national_point")
        .alias("coordinate_source"),
    )


def missing_postal_locations(geo: DataFrame, stg_customers: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    picked = pick_points(geo)
    return impute_coordinates(missing_locations(geo, stg_customers, stg_sellers, picked), picked)


def zip_status(prefix_text: Column) -> Column:
    return (
        F.when(prefix_text.isNull(), "ZIP_NULL")
        .when(~prefix_text.rlike(r"^[0-9]{5}\z"), "ZIP_INVALID_FORMAT")
        .when(prefix_text.cast("long") < 1000, "ZIP_TOO_LOW")
        .when(prefix_text.cast("long") > 99999, "ZIP_TOO_HIGH")
        .otherwise("ZIP_VALID")
    )


def city_status(city: Column) -> Column:
    return (
        F.when(city.isNull(), "CITY_NULL")
        .when(F.length(F.trim(city)) == 0, "CITY_EMPTY")
        .when(F.length(F.trim(city)) < 2, "CITY_TOO_SHORT")
        .when(city.rlike("[0-9]"), "CITY_CONTAINS_NUMBERS")
        .when(city.rlike(CITY_BAD_CHAR), "CITY_INVALID_CHARS")
        .otherwise("CITY_VALID")
    )


def state_status(state: Column, valid=STAGING_VALID_STATES) -> Column:
    return (
        F.when(state.isNull(), "STATE_NULL")
        .when(F.length(F.trim(state)) != 2, "STATE_WRONG_LENGTH")
        .when(~state.rlike(r"^[A-Za-z]{2}\z"), "STATE_INVALID_FORMAT")
        .when(~F.upper(F.trim(state)).isin(*valid), "STATE_NOT_BRAZILIAN")
        .otherwise("STATE_VALID")
    )


def coord_status(value: Column, prefix: str, bounds) -> Column:
    return (
        F.when(value.isNull(), f"{prefix}_NULL")
        .when((value < bounds[0]) | (value > bounds[1]), f"{prefix}_OUT_OF_BRAZIL_BOUNDS")
        .otherwise(f"{prefix}_VALID")
    )


def validate_locations(df: DataFrame, valid=STAGING_VALID_STATES) -> DataFrame:
    """First failing status per field: prefix (text), city, state, lat, lng."""
    return df.withColumns(
        {
            "zip_validation_status": zip_status(F.col("geolocation_zip_code_prefix")),
            "city_validation_status": city_status(F.col("geolocation_city")),
            "state_validation_status": state_status(F.col("geolocation_state"), valid),
            "lat_validation_status": coord_status(F.col("geolocation_lat"), "LAT", LAT_BOUNDS),
            "lng_validation_status": coord_status(F.col("geolocation_lng"), "LNG", LNG_BOUNDS),
        }
    )


_STATUS_COLS = (
    "zip_validation_status",
    "city_validation_status",
    "state_validation_status",
    "lat_validation_status",
    "lng_validation_status",
)


def issue_log(sep: str = "|") -> Column:
    """The non-valid statuses in field order, joined (empty when clean)."""
    items = [F.when(~F.col(c).endswith("_VALID"), F.col(c)) for c in _STATUS_COLS]
    return F.concat_ws(sep, *items)


def repair_locations(
    df: DataFrame, corrections: Mapping[str, str] | None = None, valid=STAGING_VALID_STATES
) -> DataFrame:
    """Apply the repairs to validated rows and log what was found.

    Prefix: a malformed one starting with digits is re-padded from them; a
    low, high or NULL one becomes NULL. City: missing or short becomes NULL;
    digits or bad characters are stripped; the rest is lower-cased and
    trimmed. State: looked up in ``corrections`` (keyed by lower-trimmed
    text) when invalid, else upper-cased and trimmed. Out-of-bounds
    coordinates become NULL. Rows left without a prefix are dropped.
    """
    z, c, s = F.col("geolocation_zip_code_prefix"), F.col("geolocation_city"), F.col("geolocation_state")
    zs, cs, ss = F.col("zip_validation_status"), F.col("city_validation_status"), F.col("state_validation_status")
    if corrections:
        pairs = [F.lit(x) for kv in corrections.items() for x in kv]
        corrected = F.element_at(F.create_map(*pairs), F.lower(F.trim(s)))
    else:
        corrected = F.lit(None).cast("string")
    repaired = df.select(
        F.when((zs == "ZIP_INVALID_FORMAT") & z.rlike("^[0-9]+"), F.lpad(F.regexp_extract(z, "^([0-9]+)", 1), 5, "0"))
        .when(zs.isin("ZIP_TOO_LOW", "ZIP_TOO_HIGH", "ZIP_NULL"), F.lit(None))
        .otherwise(z)
        .alias("geolocation_zip_code_prefix"),
        F.when(cs.isin("CITY_NULL", "CITY_EMPTY", "CITY_TOO_SHORT"), F.lit(None))
        .when(cs == "CITY_CONTAINS_NUMBERS", F.trim(F.regexp_replace(F.lower(c), "[0-9]", "")))
        .when(cs == "CITY_INVALID_CHARS", F.trim(F.regexp_replace(F.lower(c), CITY_BAD_CHAR, "")))
        .otherwise(F.lower(F.trim(c)))
        .alias("geolocation_city"),
        F.when(ss == "STATE_NULL", F.lit(None))
        .when(ss != "STATE_VALID", F.coalesce(corrected, F.upper(F.trim(s))))
        .otherwise(F.upper(F.trim(s)))
        .alias("geolocation_state"),
        F.when(F.col("lat_validation_status") == "LAT_VALID", F.col("geolocation_lat")).alias("geolocation_lat"),
        F.when(F.col("lng_validation_status") == "LNG_VALID", F.col("geolocation_lng")).alias("geolocation_lng"),
        issue_log().alias("cleaning_log"),
        *[F.col(x) for x in df.columns if x not in (
            "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state", "geolocation_lat", "geolocation_lng"
        ) and x not in _STATUS_COLS],
    )
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return repaired.where(F.col("geolocation_zip_code_prefix").isNotNull()).withColumns(
        {
            "data_was_cleaned": F.length("cleaning_log") > 0,
            "city_is_null": F.col("geolocation_city").isNull(),
            "state_is_null": F.col("geolocation_state").isNull(),
            "lat_is_null": lat.isNull(),
            "lng_is_null": lng.isNull(),
            "state_invalid": flag(~F.col("geolocation_state").isin(*valid)),
        }
    )


def stage_geolocation(
    geo: DataFrame,
    stg_customers: DataFrame,
    stg_sellers: DataFrame,
    corrections: Mapping[str, str] | None = None,
    valid=STAGING_VALID_STATES,
) -> DataFrame:
    """Staged geolocation: one picked point per prefix plus imputed prefixes,
    validated and repaired.

    Imputed rows carry ``is_imputed`` and, like prefixes with several raw
    points, ``had_duplicates``. So do places that only became equal by the
    repair, such as a prefix with a digit too many, of which one row stays. A
    missing prefix used under two city spellings gives two rows here; the
    dimension keeps one per prefix.
    """
    picked = pick_points(geo)
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    feed = picked.select(
        pad_postal("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        "geolocation_city",
        "geolocation_state",
        "geolocation_lat",
        "geolocation_lng",
        F.col("had_duplicates"),
        F.lit(False).alias("is_imputed"),
        F.lit(None).cast("string").alias("sources"),
        flag((lat < -90) | (lat > 90)).alias("lat_out_of_range"),
        flag((lng < -180) | (lng > 180)).alias("lng_out_of_range"),
    )
    imputed = impute_coordinates(missing_locations(geo, stg_customers, stg_sellers, picked), picked).select(
        F.col("zip_code_prefix").alias("geolocation_zip_code_prefix"),
        F.col("city").alias("geolocation_city"),
        F.col("state").alias("geolocation_state"),
        F.col("latitude").alias("geolocation_lat"),
        F.col("longitude").alias("geolocation_lng"),
        F.lit(True).alias("had_duplicates"),
        F.lit(True).alias("is_imputed"),
        "sources",
        F.lit(False).alias("lat_out_of_range"),
        F.lit(False).alias("lng_out_of_range"),
    )
    combined = feed.unionByName(imputed)
    repaired = repair_locations(validate_locations(combined, valid), corrections, valid)
    best = dedupe_best(
        repaired,
        ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"],
        [F.col("is_imputed"), nulls_last("geolocation_lat"), nulls_last("geolocation_lng"), F.col("geolocation_lat"), F.col("geolocation_lng")],
        dup_col="_repeated",
    )
    return best.withColumn("had_duplicates", F.col("had_duplicates") | F.col("_repeated")).select(*repaired.columns)


def repaired_prefix(prefix_text: Column) -> Column:
    """The prefix as staging leaves it: a malformed prefix starting with
    digits re-padded from them, a low, high or NULL one NULL."""
    status = zip_status(prefix_text)
    return (
        F.when((status == "ZIP_INVALID_FORMAT") & prefix_text.rlike("^[0-9]+"),
               F.lpad(F.regexp_extract(prefix_text, "^([0-9]+)", 1), 5, "0"))
        .when(status.isin("ZIP_TOO_LOW", "ZIP_TOO_HIGH", "ZIP_NULL"), F.lit(None))
        .otherwise(prefix_text)
    )


def staged_prefixes(geo: DataFrame, stg_customers: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """The distinct postal prefixes the staged geolocation will hold: the
    feed's own prefixes plus those buyers or sellers use with a known city
    and state (imputed when missing), after the prefix repair.

    Equal to the non-NULL prefixes of ``stage_geolocation`` without
    building points, means and logs, which only the prefix set needs.
    """
    feed = geo.select(pad_postal("geolocation_zip_code_prefix").alias("z"))
    parts = [feed]
    for df, prefix, city, state in (
        (stg_customers, "customer_zip_code_prefix", "customer_city", "customer_state"),
        (stg_sellers, "seller_zip_code_prefix", "seller_city", "seller_state"),
    ):
        parts.append(
            df.where(F.col(prefix).isNotNull() & F.col(city).isNotNull() & F.col(state).isNotNull()).select(
                F.col(prefix).alias("z")
            )
        )
    allz = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allz.select(repaired_prefix(F.col("z")).alias("geolocation_zip_code_prefix")).where(
        F.col("geolocation_zip_code_prefix").isNotNull()
    ).distinct()


def one_point_per_prefix(stg_geo: DataFrame) -> DataFrame:
    """One staged row per non-NULL prefix: smallest city, then state."""
    return dedupe_best(
        stg_geo.where(F.col("geolocation_zip_code_prefix").isNotNull()),
        ["geolocation_zip_code_prefix"],
        [F.col("geolocation_city"), F.col("geolocation_state")],
        dup_col="_had_several",
    ).drop("_had_several")


def repair_then_dedupe(geo: DataFrame, valid=STAGING_VALID_STATES) -> DataFrame:
    """Draft staging variant: repair first, then keep one row per repaired
    (prefix, city, state).

    Prefix: six or more digits are cut to the first five, shorter ones
    padded; non-numeric or NULL become NULL. City: digits and bad characters
    stripped, lower-cased, trimmed; shorter than 2 becomes NULL. State:
    upper-trimmed; anything but a valid code becomes NULL. Coordinates
    outside Brazil become NULL. Each repair appends to a ``|`` log in that
    order. Among rows sharing the repaired triple, one with both
    coordinates wins, then the shortest log, then the smallest coordinates.
    """
    z = F.col("geolocation_zip_code_prefix").cast("string")
    c, s = F.col("geolocation_city"), F.col("geolocation_state")
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    digits = F.regexp_extract(F.coalesce(z, F.lit("")), r"^([0-9]+)\z", 1)
    zip_fixed = F.when(digits == "", F.lit(None)).otherwise(F.lpad(F.substring(digits, 1, 5), 5, "0"))
    city_clean = F.trim(F.regexp_replace(F.regexp_replace(F.lower(c), "[0-9]", ""), CITY_BAD_CHAR, ""))
    city_fixed = F.when(F.length(city_clean) >= 2, city_clean)
    state_up = F.upper(F.trim(s))
    state_fixed = F.when(state_up.isin(*valid), state_up)
    lat_fixed = F.when(lat.between(*LAT_BOUNDS), lat)
    lng_fixed = F.when(lng.between(*LNG_BOUNDS), lng)
    steps = [
        F.when(z.isNull(), F.lit("ZIP_NULL"))
        .when(zip_fixed.isNull(), F.lit("ZIP_NOT_NUMERIC"))
        .when(F.length(z) > 5, F.lit("ZIP_TRUNCATED"))
        .when(F.length(z) < 5, F.lit("ZIP_PADDED")),
        F.when(c.isNull(), F.lit("CITY_NULL"))
        .when(city_fixed.isNull(), F.lit("CITY_TOO_SHORT"))
        .when(city_fixed != F.lower(F.trim(c)), F.lit("CITY_CHARS_REMOVED"))
        .when(city_fixed != c, F.lit("CITY_NORMALIZED")),
        F.when(s.isNull(), F.lit("STATE_NULL"))
        .when(state_fixed.isNull(), F.lit("STATE_UNKNOWN"))
        .when(state_fixed != s, F.lit("STATE_NORMALIZED")),
        F.when(lat.isNull(), F.lit("LAT_NULL")).when(lat_fixed.isNull(), F.lit("LAT_OUT_OF_BOUNDS")),
        F.when(lng.isNull(), F.lit("LNG_NULL")).when(lng_fixed.isNull(), F.lit("LNG_OUT_OF_BOUNDS")),
    ]
    repaired = geo.select(
        zip_fixed.alias("geolocation_zip_code_prefix"),
        city_fixed.alias("geolocation_city"),
        state_fixed.alias("geolocation_state"),
        lat_fixed.alias("geolocation_lat"),
        lng_fixed.alias("geolocation_lng"),
        F.concat_ws("|", *steps).alias("cleaning_log"),
    )
    kept = dedupe_best(
        repaired,
        ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"],
        [
            ~(F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()),
            F.length("cleaning_log"),
        ],
        dup_col="had_duplicates",
    )
    return kept.withColumn("data_was_cleaned", F.length("cleaning_log") > 0)
