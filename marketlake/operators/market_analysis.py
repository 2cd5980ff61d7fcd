"""Sales analysis for the marketplace's dashboards and for planning.

Figures over the order-item fact (one row per unit sold) or the staged
tables: drill-down totals, concentration, product pairs, freight by distance,
local supply, dispatch delays and what goes with customer satisfaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import first_match, money_avg, money_sum, pad_postal, parse_time_text, ratio
from marketlake.operators.locations import in_bounds

REGIONS = {
    "southeast": ("SP", "RJ", "MG", "ES"),
    "south": ("RS", "SC", "PR"),
    "center_west": ("GO", "MT", "MS", "DF"),
    "northeast": ("BA", "SE", "AL", "PE", "PB", "RN", "CE", "PI", "MA"),
    "north": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
}
TIME_LEVELS = {"all": (), "year": ("year",), "quarter": ("year", "quarter"), "month": ("year", "quarter", "month")}
PLACE_LEVELS = {"country": (), "region": ("region",), "state": ("region", "state"), "city": ("region", "state", "city")}
EARTH_RADIUS_KM = 6371.0


def exact(money: str) -> Column:
    """Money as a decimal, whose sums don't depend on the order of rows."""
    return F.col(money).cast("decimal(38,6)")


def quarter_name(date: str) -> Column:
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def region_of(state: Column) -> Column:
    return first_match([(state.isin(*states), region) for region, states in REGIONS.items()], "unknown")


def sales_drilldown(fact_detail: DataFrame) -> DataFrame:
    """Totals at each pair of a time level and a place level.

    Columns finer than a row's level are NULL; the level columns tell such a
    total from the group of a missing state or city. An order has one date and
    one buyer record, so orders, items and revenue of the finest cells add up.
    People don't: they are told apart anew at each level, by a first grouping
    that includes the person and so spreads the large totals over tasks.
    """
    finest = fact_detail.groupBy(
        F.year("order_date").cast("long").alias("year"),
        quarter_name("order_date").alias("quarter"),
        F.month("order_date").cast("long").alias("month"),
        region_of(F.col("customer_state")).alias("region"),
        F.col("customer_state").alias("state"),
        F.col("customer_city").alias("city"),
        F.col("customer_unique_id").alias("person"),
        "order_id",
    ).agg(F.count("*").alias("items"), F.sum(exact("price")).alias("revenue"))
    columns = ["year", "quarter", "month", "region", "state", "city"]
    levels = F.array(
        *[
            F.struct(F.lit(time).alias("time_level"), F.lit(place).alias("place_level"), *[(F.col(c) if c in kept else F.lit(None).cast(finest.schema[c].dataType)).alias(c) for c in columns])
            for time, times in TIME_LEVELS.items()
            for place, places in PLACE_LEVELS.items()
            for kept in [(*times, *places)]
        ]
    )
    cells = finest.groupBy(*columns, "person").agg(F.count("*").alias("orders"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    sums = [F.sum(name).alias(name) for name in ("orders", "items", "revenue")]
    keys = ["time_level", "place_level", *columns]
    people = cells.select(F.explode(levels).alias("level"), "person", "orders", "items", "revenue").select("level.*", "person", "orders", "items", "revenue").groupBy(*keys, "person").agg(*sums)
    totals = people.groupBy(*keys).agg(F.count("person").alias("customers"), *sums)
    return totals.select(*keys, "orders", "customers", "items", F.col("revenue").cast("double").alias("revenue"))


def seasonal_sales(fact_detail: DataFrame) -> DataFrame:
    """Sales per year, quarter and shopping season."""
    month = F.month("order_date")
    season = first_match(
        [(month.isin(11, 12), "peak_season"), (month.isin(1, 2), "post_holiday"), (month.isin(6, 7), "winter_season")], "regular_season"
    )
    sold = fact_detail.groupBy(F.year("order_date").cast("long").alias("year"), quarter_name("order_date").alias("quarter"), season.alias("season")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_unique_id").alias("customers"),
        F.count("*").alias("items"),
        money_sum("price").alias("revenue"),
        F.countDistinct("order_date").alias("active_days"),
    )
    return sold.withColumn("revenue_per_day", F.col("revenue") / F.col("active_days"))


def marketplace_concentration(fact_detail: DataFrame) -> DataFrame:
    """Per month, how much of the revenue the largest sellers have.

    Sellers without positive revenue in the month don't count.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("year_month")
    sellers = fact_detail.groupBy(month, "seller_id").agg(F.sum(F.col("price").cast("decimal(28,2)")).alias("own")).where("own > 0")
    # One row per seller and month: as many as there are sellers, not sales.
    whole = Window.partitionBy("year_month")
    larger = whole.orderBy(F.desc("own"), "seller_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sellers.withColumns({"total": F.sum("own").over(whole), "before": F.coalesce(F.sum("own").over(larger), F.lit(0))})
    share = F.col("own").cast("double") / F.col("total").cast("double")
    return placed.groupBy("year_month").agg(
        F.count("*").alias("sellers"),
        F.max("total").cast("double").alias("revenue"),
        (F.max(share) * 100).alias("top_seller_share_pct"),
        F.sum(share * share).alias("concentration_index"),
        # A seller is needed as long as those before make less than 80%.
        F.count_if(F.col("before") * 5 < F.col("total") * 4).alias("sellers_for_80_pct"),
    )


def products_bought_together(stg_items: DataFrame) -> DataFrame:
    """Pairs of products that orders share, with their lift over chance.

    Orders are joined with themselves, so the work grows with the pairs that
    orders hold; a popular product's pairs are counted where they arise, before
    they are shuffled.
    """
    baskets = stg_items.where(F.trim("product_id") != "").select("order_id", "product_id").distinct()
    first, second = (baskets.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = first.join(second, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    counts = [sold.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")) for side in "ab"]
    total = baskets.agg(F.countDistinct("order_id").alias("baskets"))
    return (
        pairs.join(counts[0], "product_a")
        .join(counts[1], "product_b")
        .join(F.broadcast(total))  # a single row
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def latest_times(headers: DataFrame, **texts: str) -> DataFrame:
    """Per order, the latest time that parses in any of its rows, of each named text column."""
    return headers.groupBy("order_id").agg(*[F.max(parse_time_text(text)).alias(name) for name, text in texts.items()])


def satisfaction_drivers(headers: DataFrame, stg_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """How strongly facts of an order go with its best review score.

    One pass over the orders gives the figures of all drivers.
    """
    times = latest_times(headers, purchased="order_purchase_timestamp", delivered="order_delivered_customer_date", estimated="order_estimated_delivery_date")
    bought = stg_items.groupBy("order_id").agg(F.count("*").alias("items"), money_sum("price").alias("order_value"), money_sum("freight_value").alias("freight"))
    scored = reviews.where(F.col("review_score").between(1, 5)).groupBy("order_id").agg(F.max("review_score").alias("score"))
    days = {
        "delivery_days": F.date_diff(F.to_date("delivered"), F.to_date("purchased")),
        "days_after_estimate": F.date_diff(F.to_date("delivered"), F.to_date("estimated")),
    }
    drivers = {name: days.get(name, F.col(name)).cast("double") for name in ("delivery_days", "days_after_estimate", "items", "order_value", "freight")}
    orders = times.join(bought, "order_id").join(scored, "order_id").select("score", *[value.alias(name) for name, value in drivers.items()])

    def figures(name: str) -> Column:
        score, known = F.col("score"), F.col(name).isNotNull()
        varies = (F.min(name) < F.max(name)) & (F.min(F.when(known, score)) < F.max(F.when(known, score)))
        return F.struct(
            F.lit(name).alias("driver"),
            F.count(name).alias("orders"),
            F.when(varies, F.corr(F.col(name), score.cast("double"))).alias("correlation"),
            F.avg(F.when(score >= 4, F.col(name))).alias("avg_when_satisfied"),
            F.avg(F.when(score <= 2, F.col(name))).alias("avg_when_dissatisfied"),
        )

    return orders.agg(F.array(*map(figures, drivers)).alias("rows")).select(F.explode("rows").alias("row")).select("row.*")


def prefix_points(geolocation: DataFrame) -> DataFrame:
    """Mean of the distinct plausible coordinates of each postal prefix."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = geolocation.where(in_bounds(lat, lng)).select(pad_postal("geolocation_zip_code_prefix").alias("prefix"), lat.alias("lat"), lng.alias("lng"))
    return points.where("prefix IS NOT NULL").distinct().groupBy("prefix").agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.pow(F.sin((b - a) / 2), F.lit(2)) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2), F.lit(2))
    return F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half))) * 2 * EARTH_RADIUS_KM


def freight_by_distance(stg_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame, stg_sellers: DataFrame, geolocation: DataFrame, band_km: int = 100) -> DataFrame:
    """Freight per band of distance between seller and buyer.

    Items of which either end has no known point form a band of their own.
    """
    points = prefix_points(geolocation)

    def placed(people: DataFrame, key: str, prefix: str, side: str) -> DataFrame:
        at = points.select(F.col("prefix").alias(prefix), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
        return people.select(key, prefix).join(at, prefix).drop(prefix)

    items = (
        stg_items.select("order_id", "seller_id", "price", "freight_value")
        .join(stg_orders.select("order_id", "customer_id"), "order_id", "left")
        .join(placed(stg_customers, "customer_id", "customer_zip_code_prefix", "buyer"), "customer_id", "left")
        .join(placed(stg_sellers, "seller_id", "seller_zip_code_prefix", "seller"), "seller_id", "left")
    )
    band = (F.floor(great_circle_km("seller_lat", "seller_lng", "buyer_lat", "buyer_lng") / band_km) * band_km).cast("long")
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    freight, price = (F.sum(F.when(both, exact(name))).cast("double") for name in ("freight_value", "price"))
    return items.groupBy(band.alias("distance_from_km")).agg(
        F.count("*").alias("items"),
        F.countDistinct("order_id").alias("orders"),
        money_avg("freight_value").alias("avg_freight"),
        ratio(freight * 100, price).alias("freight_to_price_pct"),
    )


def underserved_markets(fact_detail: DataFrame) -> DataFrame:
    """Per customer state and category, what is bought and how much of it from local sellers."""
    customer_state, seller_state = F.upper(F.trim("customer_state")), F.upper(F.trim("seller_state"))
    sold = fact_detail.select(
        customer_state.alias("customer_state"),
        seller_state.alias("seller_state"),
        F.col("product_category_name_english").alias("category"),
        "seller_id",
        "price",
        F.coalesce(customer_state == seller_state, F.lit(False)).alias("local"),
    )
    demand = sold.groupBy("customer_state", "category").agg(
        F.count("*").alias("items"),
        money_sum("price").alias("revenue"),
        F.count_if("local").alias("local_items"),
        F.coalesce(F.sum(F.when(~F.col("local"), exact("price"))).cast("double"), F.lit(0.0)).alias("outside_revenue"),
    )
    supply = sold.groupBy("seller_state", F.col("category").alias("supplied")).agg(F.countDistinct("seller_id").alias("local_sellers"))
    found = demand.join(supply, (F.col("customer_state") == F.col("seller_state")) & F.col("category").eqNullSafe(F.col("supplied")), "left")
    return found.select(
        "customer_state",
        "category",
        "items",
        "revenue",
        "local_items",
        (F.col("local_items") * 100 / F.col("items")).alias("local_share_pct"),
        "outside_revenue",
        F.coalesce("local_sellers", F.lit(0)).alias("local_sellers"),
    )


def seller_dispatch_delays(stg_items: DataFrame, headers: DataFrame) -> DataFrame:
    """Per seller, items handed to the carrier after their shipping deadline."""
    handed = stg_items.join(latest_times(headers, handover="order_delivered_carrier_date"), "order_id", "left")
    hours = (F.unix_micros("handover") - F.unix_micros("shipping_limit_date")) / 3_600_000_000
    figures = handed.groupBy("seller_id").agg(
        F.count("*").alias("items"), F.count(hours).alias("dispatched_items"), F.count_if(hours > 0).alias("late_items"), F.avg(F.when(hours > 0, hours)).alias("avg_hours_late")
    )
    late = ratio(F.col("late_items") * 100, "dispatched_items").alias("late_pct")
    return figures.select("seller_id", "items", "dispatched_items", "late_items", late, "avg_hours_late")


def daily_order_backlog(headers: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Orders waiting for each step on every day from ``first_day`` to ``last_day``.

    An order adds one to a column on the day it begins to count there and takes
    it off when it no longer does. Running sums of these changes over the days
    give the figures, so an order costs a few changes however long it is open.
    """
    times = headers.groupBy("order_id").agg(
        *[
            F.to_date(F.max(parse_time_text(text))).alias(name)
            for name, text in (
                ("purchased", "order_purchase_timestamp"),
                ("approved", "order_approved_at"),
                ("handed", "order_delivered_carrier_date"),
                ("delivered", "order_delivered_customer_date"),
                ("estimated", "order_estimated_delivery_date"),
            )
        ],
        F.coalesce(F.bool_or(F.col("order_status").isin("canceled", "unavailable")), F.lit(False)).alias("closed"),
    )
    never = F.lit("9999-12-31").cast("date")
    end = F.coalesce("delivered", never)
    handed = F.least(F.greatest("purchased", F.coalesce("handed", never)), end)
    approved = F.least(F.greatest("purchased", F.coalesce("approved", never)), handed)
    overdue = F.greatest("purchased", F.coalesce(F.date_add("estimated", 1), never))
    spans = {"awaiting_approval": (F.col("purchased"), approved), "awaiting_carrier": (approved, handed), "in_transit": (handed, end), "overdue": (overdue, end)}
    changes = [
        F.struct(day.alias("day"), *[F.when(begin < stop, F.lit(sign if other == name else 0)).otherwise(0).alias(other) for other in spans])
        for name, (begin, stop) in spans.items()
        for day, sign in ((begin, 1), (stop, -1))
    ]
    first, last = (F.lit(day).cast("date") for day in (first_day, last_day))
    changed = times.where("purchased IS NOT NULL AND NOT closed").select(F.explode(F.array(*changes)).alias("change")).select("change.*")
    daily = changed.where(F.col("day") <= last).groupBy(F.greatest("day", first).alias("day")).agg(*[F.sum(name).alias(name) for name in spans])
    days = headers.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    # One row per day of the calendar.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(daily, "day", "left").select("day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in spans])


def geolocation_state_shares(geolocation: DataFrame) -> DataFrame:
    """Rows and prefixes per state of the raw feed, as given, with their share of rows."""
    states = geolocation.where("geolocation_state IS NOT NULL").groupBy("geolocation_state")
    counts = states.agg(F.count("*").alias("row_count"), F.countDistinct("geolocation_zip_code_prefix").alias("prefix_count"))
    total = F.sum("row_count").over(Window.partitionBy(F.lit(1)))  # of one row per state
    return counts.withColumn("percentage", F.round((F.col("row_count") * 100).cast("decimal(28,0)") / total, 2).cast("double"))


def invalid_state_origins(geolocation: DataFrame, missing: DataFrame, valid: tuple[str, ...]) -> DataFrame:
    """Invalid states of measured points and of those estimated for prefixes
    that the feed lacks, per city."""
    measured = geolocation.select(
        F.lit("ORIGINAL_DATA").alias("data_source"),
        F.col("geolocation_state").alias("state"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_zip_code_prefix").cast("string").alias("prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    estimated = missing.select(F.lit("ESTIMATED_COORDINATES").alias("data_source"), "state", "city", F.col("zip_code_prefix").alias("prefix"))
    invalid = measured.unionByName(estimated, allowMissingColumns=True).where(~F.coalesce(F.col("state").isin(*valid), F.lit(False)))
    extent = [how(axis).alias(f"{name}_{axis}") for axis in ("lat", "lng") for name, how in (("min", F.min), ("max", F.max))]
    counts = invalid.groupBy("data_source", "state", "city").agg(F.count("*").alias("invalid_count"), F.countDistinct("prefix").alias("prefix_count"), *extent)
    total = counts.agg(F.sum("invalid_count").alias("total"))
    share = F.round((F.col("invalid_count") * 100).cast("decimal(28,0)") / F.col("total"), 2).cast("double").alias("percentage_of_invalid")
    return counts.join(F.broadcast(total)).select(
        "data_source", "state", "city", "invalid_count", share, "prefix_count", "min_lat", "max_lat", "min_lng", "max_lng"
    )
