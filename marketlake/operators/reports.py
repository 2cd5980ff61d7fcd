"""Business reports over the star schema and the marts.

Hard-coded states, years and keywords of the source become parameters.
Ratios in the summary reports are 0, not NULL, on a zero denominator.
Top-k reports sort and limit first (Spark plans a per-partition top-k),
then number the few surviving rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import date_lit, first_match, money_avg, money_sum, pct, ratio, ratio_or_zero, round2
from marketlake.operators.marts import calendar_filter
from marketlake.operators.ranking import number_in_steps


def number_top_k(df: DataFrame, order_cols, k: int, rank_name: str) -> DataFrame:
    """Keep the first k rows by ``order_cols`` and number them 1..k."""
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_cols)).cast("long"))


def top_products(fact_detail: DataFrame, k: int = 10) -> DataFrame:
    """Best-selling products by units (one fact row is one unit)."""
    agg = fact_detail.groupBy("product_id").agg(
        F.first("product_category_name").alias("category_portuguese"),
        F.first("product_category_name_english").alias("category_english"),
        F.count(F.lit(1)).alias("total_units_sold"),
        money_sum("price").alias("_revenue"),
        money_sum("payment_value").alias("_payment"),
        money_sum("freight_value").alias("_freight"),
        F.countDistinct("order_id").alias("distinct_orders"),
        money_avg("price").alias("_avg_price"),
        F.min("price").alias("_min_price"),
        F.max("price").alias("_max_price"),
    )
    ranked = number_top_k(agg, [F.desc("total_units_sold"), F.asc("product_id")], k, "sales_rank")
    return ranked.select(
        "sales_rank",
        "product_id",
        "category_portuguese",
        "category_english",
        "total_units_sold",
        round2("_revenue").alias("total_sales_revenue"),
        round2("_payment").alias("total_payment_received"),
        round2("_freight").alias("total_freight_charges"),
        "distinct_orders",
        round2("_avg_price").alias("average_unit_price"),
        round2("_min_price").alias("minimum_price"),
        round2("_max_price").alias("maximum_price"),
        round2(ratio_or_zero("_revenue", "total_units_sold")).alias("revenue_per_unit"),
        round2(ratio_or_zero("_payment", "total_units_sold")).alias("payment_per_unit"),
        round2(ratio_or_zero("_revenue", "distinct_orders")).alias("revenue_per_order"),
    )


def order_summary(fact_detail: DataFrame) -> DataFrame:
    """One-row business summary built from per-order totals."""
    per_order = fact_detail.groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.first("customer_state").alias("customer_state"),
        F.first("customer_city").alias("customer_city"),
        money_sum("price").alias("order_revenue"),
        money_sum("payment_value").alias("order_payment"),
        money_sum("freight_value").alias("order_freight"),
        F.count(F.lit(1)).alias("order_items"),
    )
    one = per_order.agg(
        F.count(F.lit(1)).alias("total_unique_orders"),
        F.countDistinct("customer_id").alias("total_unique_customers"),
        money_sum("order_revenue").alias("_revenue"),
        money_sum("order_payment").alias("_payment"),
        money_sum("order_freight").alias("_freight"),
        F.sum("order_items").alias("total_items_purchased"),
        money_avg("order_revenue").alias("_avg"),
        F.min("order_revenue").alias("_min"),
        F.max("order_revenue").alias("_max"),
        F.countDistinct("customer_state").alias("states_with_orders"),
        F.countDistinct("customer_city").alias("cities_with_orders"),
    )
    return one.select(
        "total_unique_orders",
        "total_unique_customers",
        round2("_revenue").alias("total_revenue_spent"),
        round2("_payment").alias("total_payments_allocated"),
        round2("_freight").alias("total_freight_spent"),
        F.coalesce("total_items_purchased", F.lit(0)).cast("long").alias("total_items_purchased"),
        round2("_avg").alias("average_order_value"),
        round2("_min").alias("minimum_order_value"),
        round2("_max").alias("maximum_order_value"),
        "states_with_orders",
        "cities_with_orders",
        round2(ratio_or_zero("_revenue", "total_unique_customers")).alias("revenue_per_customer"),
        round2(ratio_or_zero("_revenue", "total_unique_orders")).alias("revenue_per_order"),
        round2(ratio_or_zero("total_unique_orders", "total_unique_customers")).alias("orders_per_customer"),
    )


def state_rankings(fact_detail: DataFrame) -> DataFrame:
    """Per raw customer state: totals, date range, ratios and three rankings."""
    rows = calendar_filter(fact_detail)
    agg = rows.groupBy(F.col("customer_state").alias("state_code")).agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_order_items"),
        money_sum("price").alias("_revenue"),
        money_sum("payment_value").alias("_payments"),
        money_sum("freight_value").alias("_freight"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("customer_city").alias("cities_in_state"),
        money_avg("price").alias("_avg_price"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    # One row per distinct state value: a small result, ranked in one task.
    tie = F.col("state_code").asc_nulls_last()
    return agg.select(
        "state_code",
        "total_orders",
        "total_order_items",
        round2("_revenue").alias("total_revenue"),
        round2("_payments").alias("total_payments"),
        round2("_freight").alias("total_freight"),
        "unique_customers",
        "cities_in_state",
        round2("_avg_price").alias("avg_item_price"),
        "first_order_date",
        "last_order_date",
        F.row_number().over(Window.orderBy(F.desc("total_orders"), tie)).cast("long").alias("order_rank"),
        F.row_number().over(Window.orderBy(F.desc_nulls_last("_revenue"), tie)).cast("long").alias("revenue_rank"),
        F.row_number().over(Window.orderBy(F.desc("unique_customers"), tie)).cast("long").alias("customer_rank"),
        round2(ratio_or_zero("total_orders", "unique_customers")).alias("orders_per_customer"),
        round2(ratio_or_zero("_revenue", "total_orders")).alias("revenue_per_order"),
    )


def all_time_summary(fact_detail: DataFrame) -> DataFrame:
    """One row over all sales dated within the calendar."""
    rows = calendar_filter(fact_detail)
    one = rows.agg(
        F.count(F.lit(1)).alias("total_sales_transactions"),
        F.countDistinct("order_id").alias("total_unique_orders"),
        F.countDistinct("customer_id").alias("total_unique_customers"),
        F.countDistinct("product_id").alias("total_unique_products"),
        F.countDistinct("customer_state").alias("total_states_served"),
        F.countDistinct("customer_city").alias("total_cities_served"),
        money_sum("price").alias("_revenue"),
        money_sum("payment_value").alias("_payments"),
        money_sum("freight_value").alias("_freight"),
        money_avg("price").alias("_avg_price"),
        F.min("order_date").alias("business_start_date"),
        F.max("order_date").alias("business_end_date"),
    )
    days = F.datediff("business_end_date", "business_start_date").cast("long")
    years = (F.year("business_end_date") - F.year("business_start_date") + 1).cast("long")
    return one.select(
        "total_sales_transactions",
        "total_unique_orders",
        "total_unique_customers",
        "total_unique_products",
        "total_states_served",
        "total_cities_served",
        round2("_revenue").alias("total_revenue"),
        round2("_payments").alias("total_payments_received"),
        round2("_freight").alias("total_freight_charges"),
        round2("_avg_price").alias("avg_item_price"),
        "business_start_date",
        "business_end_date",
        days.alias("total_business_days"),
        years.alias("total_business_years"),
        round2(ratio_or_zero("total_sales_transactions", "total_unique_customers")).alias("avg_transactions_per_customer"),
        round2(ratio_or_zero("total_sales_transactions", "total_unique_orders")).alias("avg_items_per_order"),
        round2(ratio_or_zero("_revenue", "total_unique_customers")).alias("revenue_per_customer"),
        round2(ratio_or_zero("_revenue", "total_unique_orders")).alias("revenue_per_order"),
        round2(ratio_or_zero("total_sales_transactions", days)).alias("avg_sales_per_day"),
        round2(ratio_or_zero("_revenue", days)).alias("avg_revenue_per_day"),
    )


def _sales_figures():
    return [
        F.count(F.lit(1)).alias("units"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        round2(money_sum("price")).alias("revenue"),
        round2(money_sum("payment_value")).alias("payments"),
        round2(money_sum("freight_value")).alias("freight"),
    ]


def category_sales(fact_detail: DataFrame, keywords: Sequence[str] = ("brinquedo", "toy", "game")) -> DataFrame:
    """Categories whose Portuguese or English name contains a keyword (any
    case): one row each plus a TOTAL row computed from the matching rows."""
    pt, en = F.lower(F.col("product_category_name")), F.lower(F.col("product_category_name_english"))
    match = F.lit(False)
    for kw in keywords:
        kw = kw.lower()
        match = match | F.coalesce(pt.contains(kw), F.lit(False)) | F.coalesce(en.contains(kw), F.lit(False))
    rows = fact_detail.where(match)
    per_category = rows.groupBy(
        F.col("product_category_name").alias("category_portuguese"),
        F.col("product_category_name_english").alias("category_english"),
    ).agg(*_sales_figures())
    total = rows.agg(*_sales_figures()).select(
        F.lit("TOTAL").alias("category_portuguese"), F.lit("TOTAL").alias("category_english"), "*"
    )
    return per_category.unionByName(total)


def top_products_in_state(fact_detail: DataFrame, state: str = "SP", year: int = 2016, k: int = 5) -> DataFrame:
    """Top k products by units bought by customers of one state in one year."""
    rows = fact_detail.where(
        (F.upper(F.trim("customer_state")) == state.upper()) & (F.year("order_date") == year)
    )
    agg = rows.groupBy("product_id").agg(
        F.first("product_category_name_english").alias("category_english"),
        F.count(F.lit(1)).alias("units"),
        F.countDistinct("order_id").alias("orders"),
        round2(money_sum("price")).alias("revenue"),
        round2(money_sum("payment_value")).alias("payments"),
        round2(money_avg("price")).alias("avg_price"),
        F.countDistinct("customer_city").alias("cities_reached"),
    )
    ranked = number_top_k(agg, [F.desc("units"), F.asc("product_id")], k, "product_rank")
    return ranked.select(
        "product_rank", "product_id", "category_english", "units", "orders", "revenue", "payments", "avg_price",
        "cities_reached",
    )


def top_products_in_city(
    fact_detail: DataFrame,
    state: str = "SP",
    spellings: Sequence[str] = ("sao paulo", "são paulo"),
    abbreviation: str = "sp",
    year: int = 2016,
    k: int = 5,
) -> DataFrame:
    """Top k products by units bought in one city, matched on several
    spellings (accents count) or its abbreviation."""
    city = F.lower(F.col("customer_city"))
    match = F.trim(city) == abbreviation.lower()
    for s in spellings:
        match = match | city.contains(s.lower())
    rows = fact_detail.where(
        (F.upper(F.trim("customer_state")) == state.upper()) & F.coalesce(match, F.lit(False)) & (F.year("order_date") == year)
    )
    agg = rows.groupBy("product_id").agg(
        F.first("product_category_name_english").alias("category_english"),
        F.count(F.lit(1)).alias("units"),
        F.countDistinct("order_id").alias("orders"),
        round2(money_sum("price")).alias("revenue"),
        round2(money_sum("payment_value")).alias("payments"),
    )
    ranked = number_top_k(agg, [F.desc("units"), F.asc("product_id")], k, "product_rank")
    return ranked.select("product_rank", "product_id", "category_english", "units", "orders", "revenue", "payments")


def order_frequency(sales: DataFrame) -> DataFrame:
    """Histogram of orders per person with each bucket's share of people."""
    per_person = sales.groupBy("customer_unique_id").agg(F.countDistinct("order_id").alias("orders_per_customer"))
    hist = per_person.groupBy("orders_per_customer").agg(F.count(F.lit(1)).alias("customers"))
    total = per_person.agg(F.count(F.lit(1)).alias("_people"))
    # One-row total, broadcast beside the small histogram.
    return hist.crossJoin(F.broadcast(total)).select(
        F.col("orders_per_customer").cast("long"),
        "customers",
        round2(F.col("customers") * 100.0 / F.col("_people")).alias("percentage"),
    )


def multi_state_customers(sales: DataFrame) -> DataFrame:
    """People whose orders carry customer records in more than one state."""
    agg = sales.groupBy("customer_unique_id").agg(
        F.countDistinct("customer_state").alias("states_count"),
        F.array_join(F.array_sort(F.collect_set("customer_state")), ",").alias("states_list"),
        money_sum("price").alias("total_spent"),
        F.countDistinct("order_id").alias("orders"),
    )
    return agg.where(F.col("states_count") > 1).select(
        "customer_unique_id", "states_count", "states_list", "total_spent", "orders"
    )


def multi_state_summary(multi: DataFrame) -> DataFrame:
    """People, their state appearances and the excess over one per person."""
    return multi.agg(
        F.count(F.lit(1)).alias("people"),
        F.coalesce(F.sum("states_count"), F.lit(0)).cast("long").alias("appearances"),
        F.coalesce(F.sum(F.col("states_count") - 1), F.lit(0)).cast("long").alias("excess_appearances"),
    )


def customer_count_reconciliation(revenue: DataFrame, customer: DataFrame, geographic: DataFrame) -> DataFrame:
    """Orders, customer records and people as each mart counts them, and the
    difference from the revenue mart's distinct counts."""
    rev = revenue.agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customer_records"),
        F.countDistinct("customer_unique_id").alias("people"),
    ).select(F.lit("revenue_mart").alias("mart"), "*", F.lit("distinct over items").alias("method"))
    cus = customer.agg(
        F.sum("total_orders").cast("long").alias("orders"),
        F.countDistinct("customer_id").alias("customer_records"),
        F.count(F.lit(1)).alias("people"),
    ).select(F.lit("customer_mart").alias("mart"), "*", F.lit("one row per person").alias("method"))
    geo = geographic.agg(
        F.sum("total_orders").cast("long").alias("orders"),
        F.lit(None).cast("long").alias("customer_records"),
        F.sum("total_customers").cast("long").alias("people"),
    ).select(F.lit("geographic_mart").alias("mart"), "*", F.lit("sum of per-city distinct counts").alias("method"))
    both = rev.unionByName(cus).unionByName(geo)
    base = rev.select(
        F.col("orders").alias("_o"), F.col("customer_records").alias("_c"), F.col("people").alias("_p")
    )
    return both.crossJoin(F.broadcast(base)).select(
        "mart",
        "method",
        "orders",
        "customer_records",
        "people",
        (F.col("orders") - F.col("_o")).alias("orders_vs_revenue"),
        (F.col("customer_records") - F.col("_c")).alias("records_vs_revenue"),
        (F.col("people") - F.col("_p")).alias("people_vs_revenue"),
    )


CUSTOMER_VALUE_COLUMNS = [
    "customer_unique_id", "total_orders", "total_spent", "first_order_date", "last_order_date",
    "days_as_customer", "days_since_last_order", "avg_review_score", "predicted_annual_clv", "customer_segment",
    "churn_risk_level",
]


def churn_watchlist(
    segments: DataFrame,
    levels: Sequence[str] = ("high_churn_risk", "medium_churn_risk"),
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """People at the given churn-risk levels, or with the given ids."""
    cond = F.col("customer_unique_id").isin(*ids) if ids else F.col("churn_risk_level").isin(*levels)
    return segments.where(F.coalesce(cond, F.lit(False))).select(
        "customer_unique_id", "customer_segment", "total_spent", "total_orders", "days_since_last_order",
        "churn_risk_level",
    )


def market_penetration(geographic: DataFrame) -> DataFrame:
    """States ranked by active customers, with revenue per customer."""
    ordered = Window.orderBy(F.desc("total_customers"), F.asc("state_code"))
    return geographic.select(
        F.row_number().over(ordered).cast("long").alias("penetration_rank"),
        "state_code",
        "geographic_region",
        "total_customers",
        "total_orders",
        round2("total_revenue").alias("total_revenue"),
        "revenue_per_customer",
        "market_tier",
    )


SEGMENT_LABELS = ("product_category_english", "seller_state", "payment_type", "order_status")


def revenue_by_segment(sales: DataFrame, state: str = "SP", label: str = "product_category_english") -> DataFrame:
    """One customer state's revenue split by a label column."""
    source = {"product_category_english": "product_category_name_english"}.get(label, label)
    if label not in SEGMENT_LABELS:
        raise ValueError(f"label must be one of {SEGMENT_LABELS}")
    rows = sales.where(F.col("customer_state") == state)
    return rows.groupBy(F.col(source).alias("segment_value")).agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("price").alias("revenue"),
        money_sum("payment_value").alias("allocated_payment"),
    )


# Dashboard figures -----------------------------------------------------------


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Monthly revenue, orders and people per customer state, with the
    state's share of the month and growth over the previous calendar month."""
    month = F.date_format("order_date", "yyyy-MM")
    agg = sales.groupBy(month.alias("year_month"), "customer_state").agg(
        money_sum("price").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_unique_id").alias("customers"),
    )
    totals = agg.groupBy(F.col("year_month").alias("_m")).agg(money_sum("revenue").alias("_month_revenue"))
    prev = agg.select(
        F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 1), "yyyy-MM").alias("_next"),
        F.col("customer_state").alias("_state"),
        F.col("revenue").alias("_prev"),
    )
    joined = agg.join(totals, F.col("year_month") == F.col("_m"), "left").join(
        prev, (F.col("year_month") == F.col("_next")) & F.col("customer_state").eqNullSafe(F.col("_state")), "left"
    )
    return joined.select(
        "year_month",
        "customer_state",
        "revenue",
        "orders",
        "customers",
        pct("revenue", "_month_revenue").alias("revenue_share_pct"),
        round2(ratio(F.col("revenue") - F.col("_prev"), "_prev") * 100).alias("growth_pct"),
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Active people by month of first order and months since."""
    # Counting a struct keeps a NULL person as one person.
    person = F.struct("customer_unique_id")
    month_start = F.trunc("order_date", "month")
    activity = sales.select("customer_unique_id", month_start.alias("month")).distinct()
    firsts = activity.groupBy(F.col("customer_unique_id").alias("_p")).agg(F.min("month").alias("cohort"))
    tagged = activity.join(firsts, F.col("customer_unique_id").eqNullSafe(F.col("_p")), "inner")
    cells = tagged.groupBy("cohort", F.months_between("month", "cohort").cast("long").alias("months_since")).agg(
        F.countDistinct(person).alias("active_customers")
    )
    sizes = firsts.groupBy(F.col("cohort").alias("_c")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, F.col("cohort") == F.col("_c"), "inner").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_size",
        pct("active_customers", "cohort_size").alias("retention_pct"),
    )


_AGG = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count_distinct": F.countDistinct,
}


def mart_breakdown(
    mart: DataFrame,
    by: str | Sequence[str],
    measures: Mapping[str, str] | None = None,
    filters=None,
) -> DataFrame:
    """Rows, share of all rows and chosen measures per label of a mart.

    ``measures`` maps a column to one of sum, avg, min, max or
    count_distinct; the output column is ``<agg>_<column>``. ``filters`` is
    an optional Column or SQL predicate applied first.
    """
    by = [by] if isinstance(by, str) else list(by)
    df = mart
    if filters is not None:
        df = df.where(filters)
    figures = [F.count(F.lit(1)).alias("rows")]
    for column, how in (measures or {}).items():
        value = _AGG[how](column)
        if how in ("sum", "avg"):
            value = round2(value)
        figures.append(value.alias(f"{how}_{column}"))
    agg = df.groupBy(*by).agg(*figures)
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    return agg.crossJoin(F.broadcast(total)).select(
        *by, "rows", pct("rows", "_all").alias("share_pct"), *[c for c in agg.columns if c not in by and c != "rows"]
    )


PRODUCT_SEGMENTS = (
    "star_product",
    "strong_product",
    "steady_product",
    "developing_product",
    "niche_product",
)


def product_mart(sales: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """Per product: English category, revenue, a segment from the caller's
    five descending cut-offs, and rank within the segment (equal revenues
    share a rank)."""
    if len(cutoffs) != 5 or any(a <= b for a, b in zip(cutoffs, cutoffs[1:])):
        raise ValueError("cutoffs must be five strictly descending values")
    agg = sales.groupBy("product_id").agg(
        F.first("product_category_name_english").alias("category_en"), money_sum("price").alias("total_revenue")
    )
    rev = F.col("total_revenue")
    seg = first_match([(rev >= c, name) for c, name in zip(cutoffs, PRODUCT_SEGMENTS)], "underperforming_product")
    ranked = number_in_steps(
        agg.withColumn("product_segment", seg), "product_segment", F.floor("total_revenue"),
        [F.desc_nulls_last("total_revenue")], "category_rank_in_seg", descending=True, ties=True,
    )
    return ranked.select("product_id", "category_en", "total_revenue", "product_segment", "category_rank_in_seg")


def revenue_forecast(sales: DataFrame, horizon: int = 6, as_of: _dt.datetime | None = None) -> DataFrame:
    """Monthly revenue history with a fitted trend and a forecast.

    Fits revenue = a + b × t (t = month index) by least squares over the
    complete months of history; the sums behind the fit are one small
    aggregate. Returns history rows (actual and fitted) and ``horizon``
    future months (forecast only), with the fit's residual spread as a
    rough band.
    """
    month = F.trunc("order_date", "month")
    monthly = sales.groupBy(month.alias("month")).agg(money_sum("price").alias("revenue"))
    if as_of is not None:
        monthly = monthly.where(F.col("month") < F.trunc(date_lit(as_of), "month"))
    base = monthly.agg(F.min("month").alias("_m0"), F.max("month").alias("_m1"))
    indexed = monthly.crossJoin(F.broadcast(base)).withColumn(
        "t", F.months_between("month", "_m0").cast("double")
    )
    fit = indexed.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        money_sum("revenue").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("revenue")).alias("sty"),
        F.first("_m0").alias("_m0"),
        F.first("_m1").alias("_m1"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    coef = fit.select(
        slope.alias("slope"), "n", "st", "sy", "_m0", "_m1"
    ).select("slope", ((F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")).alias("intercept"), "_m0", "_m1")
    history = indexed.crossJoin(F.broadcast(coef)).select(
        "month", "t", "revenue", (F.col("intercept") + F.col("slope") * F.col("t")).alias("fitted")
    )
    spread = history.agg(F.stddev_pop(F.col("revenue") - F.col("fitted")).alias("resid_sd"))
    future = coef.select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "slope", "intercept", "_m0", "_m1"
    ).select(
        F.add_months("_m1", F.col("h")).alias("month"),
        (F.months_between(F.add_months("_m1", F.col("h")), "_m0")).cast("double").alias("t"),
        F.lit(None).cast("double").alias("revenue"),
        (F.col("intercept") + F.col("slope") * F.months_between(F.add_months("_m1", F.col("h")), "_m0")).alias("fitted"),
    )
    out = history.unionByName(future).crossJoin(F.broadcast(spread))
    return out.select(
        F.date_format("month", "yyyy-MM").alias("year_month"),
        F.when(F.col("revenue").isNull(), "forecast").otherwise("history").alias("kind"),
        round2("revenue").alias("revenue"),
        round2(F.greatest(F.col("fitted"), F.lit(0.0))).alias("predicted_revenue"),
        round2(F.greatest(F.col("fitted") - 1.96 * F.col("resid_sd"), F.lit(0.0))).alias("lower_bound"),
        round2(F.col("fitted") + 1.96 * F.col("resid_sd")).alias("upper_bound"),
    )


def delivery_lane_performance(sales: DataFrame, durations: DataFrame) -> DataFrame:
    """Per shipping lane (seller state, customer state): orders, delivered
    orders, mean calendar days to delivery and the share delivered after
    the estimated day. An order shipping from several seller states counts
    once in each of its lanes."""
    lanes = sales.select("seller_state", "customer_state", "order_id").distinct()
    timing = durations.select("order_id", "actual_delivery_days", "delivery_vs_estimate_days")
    joined = lanes.join(timing, "order_id", "left")
    delivered = F.col("actual_delivery_days").isNotNull()
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(delivered).alias("delivered_orders"),
        round2(F.avg("actual_delivery_days")).alias("avg_delivery_days"),
        pct(F.count_if(delivered & (F.col("delivery_vs_estimate_days") > 0)), F.count_if(delivered)).alias("late_share_pct"),
    )
