"""Business classification rules of the marts, as Column expressions.

Each rule is an ordered CASE: the first matching branch wins and a NULL
input falls through to the last label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.columns import col, first_match

# Two-letter codes of the 27 Brazilian federative units, alphabetical.
ALL_STATES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)
# The staging validity list: the same codes without MA.
STAGING_VALID_STATES = tuple(s for s in ALL_STATES if s != "MA")

# Macro-regions by state.
SOUTHEAST = ("SP", "RJ", "MG", "ES")
SOUTH = ("RS", "SC", "PR")
CENTER_WEST = ("GO", "MT", "MS", "DF")
NORTHEAST = ("BA", "SE", "AL", "PE", "PB", "RN", "CE", "PI", "MA")
NORTH = ("AC", "AM", "AP", "PA", "RO", "RR", "TO")

ORDER_STATUSES = ("delivered", "shipped", "processing", "canceled", "created", "approved", "invoiced", "unavailable")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def region(state) -> Column:
    s = col(state)
    return first_match(
        [
            (s.isin(*SOUTHEAST), "southeast"),
            (s.isin(*SOUTH), "south"),
            (s.isin(*CENTER_WEST), "center_west"),
            (s.isin(*NORTHEAST), "northeast"),
            (s.isin(*NORTH), "north"),
        ],
        "unknown",
    )


def shipping_complexity(buyer_state, seller_state) -> Column:
    b, s = col(buyer_state), col(seller_state)
    return first_match(
        [
            (b == s, "same_state"),
            (b.isin(*SOUTHEAST) & s.isin(*SOUTHEAST), "southeast_region"),
            (b.isin(*SOUTH) & s.isin(*SOUTH), "south_region"),
        ],
        "cross_region",
    )


def market_segment(state) -> Column:
    s = col(state)
    return first_match(
        [(s == "SP", "sao_paulo_market"), (s.isin("RJ", "MG"), "major_southeast"), (s.isin("RS", "PR", "SC"), "south_market")],
        "other_markets",
    )


def market_tier(state) -> Column:
    """Customer and order market tier."""
    s = col(state)
    return first_match(
        [
            (s == "SP", "tier_1_sao_paulo"),
            (s.isin("RJ", "MG"), "tier_1_major_southeast"),
            (s.isin("RS", "PR", "SC"), "tier_2_south"),
            (s.isin("BA", "GO", "PE"), "tier_2_major_regional"),
        ],
        "tier_3_emerging",
    )


def geographic_market_tier(state) -> Column:
    s = col(state)
    return first_match(
        [
            (s == "SP", "tier_1_sao_paulo"),
            (s.isin("RJ", "MG"), "tier_1_major_southeast"),
            (s.isin("RS", "PR", "SC"), "tier_2_south"),
            (s.isin("BA", "GO", "PE"), "tier_2_major_regional"),
            (s.isin("CE", "PA", "DF", "ES"), "tier_3_secondary"),
        ],
        "tier_4_emerging",
    )


def season(month) -> Column:
    m = col(month)
    return first_match(
        [(m.isin(11, 12), "peak_season"), (m.isin(1, 2), "post_holiday"), (m.isin(6, 7), "winter_season")],
        "regular_season",
    )


def quarter_label(month) -> Column:
    return F.concat(F.lit("Q"), F.ceil(col(month) / 3).cast("int").cast("string"))


def product_weight_category(grams) -> Column:
    g = col(grams)
    return first_match([(g <= 500, "light"), (g <= 2000, "medium"), (g <= 10000, "heavy")], "extra_heavy")


def item_satisfaction_level(score) -> Column:
    s = col(score)
    return first_match([(s >= 4, "satisfied"), (s >= 3, "neutral"), (s >= 1, "dissatisfied")], "no_review")


def payment_behavior_item(installments) -> Column:
    return first_match([(col(installments) > 1, "installment")], "single_payment")


def clv_multiplier(score) -> Column:
    s = col(score)
    return F.when(s >= 4, 2.5).when(s >= 3, 1.8).when(s >= 2, 1.2).otherwise(1.0)


def customer_segment(orders, spent, recency) -> Column:
    o, m, r = col(orders), col(spent), col(recency)
    return first_match(
        [
            ((o >= 5) & (m >= 500), "champion"),
            ((o >= 3) & (m >= 300), "loyal_customer"),
            ((o >= 2) & (m >= 150), "potential_loyalist"),
            ((o == 1) & (m >= 100), "new_customer_high_value"),
            (o == 1, "new_customer_low_value"),
            (r > 365, "hibernating"),
            (r > 180, "at_risk"),
        ],
        "needs_attention",
    )


def churn_risk(recency) -> Column:
    r = col(recency)
    return first_match(
        [(r > 365, "high_churn_risk"), (r > 180, "medium_churn_risk"), (r > 90, "low_churn_risk")], "active"
    )


def purchase_frequency_tier(orders, tenure_days) -> Column:
    o, t = col(orders), col(tenure_days)
    rate = o / (t / 30.0)
    return first_match(
        [
            (o == 1, "one_time_buyer"),
            (t <= 30, "new_repeat_buyer"),
            (rate >= 1, "frequent_buyer"),
            (rate >= 0.5, "regular_buyer"),
            (rate >= 0.2, "occasional_buyer"),
        ],
        "rare_buyer",
    )


def satisfaction_tier(score) -> Column:
    s = col(score)
    return first_match(
        [
            (s >= 4.5, "highly_satisfied"),
            (s >= 4, "satisfied"),
            (s >= 3, "neutral"),
            (s >= 2, "dissatisfied"),
            (s > 0, "highly_dissatisfied"),
        ],
        "no_feedback",
    )


def performance_tier(revenue, score, orders, strict_orders: bool = True) -> Column:
    """Seller performance; the alternative form tests revenue >= 500 in place of orders >= 10."""
    rev, s, o = col(revenue), col(score), col(orders)
    under = (s < 3) & ((o >= 10) if strict_orders else (rev >= 500))
    return first_match(
        [
            ((rev >= 10000) & (s >= 4.5), "top_performer"),
            ((rev >= 5000) & (s >= 4), "high_performer"),
            ((rev >= 2000) & (s >= 3.5), "good_performer"),
            ((rev >= 500) & (s >= 3), "average_performer"),
            (under, "underperformer"),
        ],
        "new_seller",
    )


def seller_category_focus(categories) -> Column:
    c = col(categories)
    return first_match(
        [(c >= 5, "diversified_seller"), (c >= 3, "multi_category_seller"), (c == 2, "dual_category_seller")],
        "single_category_seller",
    )


def quality_tier(score) -> Column:
    s = col(score)
    return first_match(
        [
            (s >= 4.5, "excellent_quality"),
            (s >= 4, "high_quality"),
            (s >= 3.5, "good_quality"),
            (s >= 3, "average_quality"),
            (s > 0, "poor_quality"),
        ],
        "no_reviews",
    )


def activity_level(recency) -> Column:
    r = col(recency)
    return first_match(
        [(r <= 7, "highly_active"), (r <= 30, "active"), (r <= 90, "moderately_active"), (r <= 180, "low_activity")],
        "inactive",
    )


def business_maturity(days, orders) -> Column:
    d, o = col(days), col(orders)
    return first_match(
        [
            ((d >= 365) & (o >= 100), "established_business"),
            ((d >= 180) & (o >= 50), "growing_business"),
            ((d >= 90) & (o >= 20), "developing_business"),
            ((d >= 30) & (o >= 5), "startup_business"),
        ],
        "new_business",
    )


def seller_segment(revenue, customers) -> Column:
    r, c = col(revenue), col(customers)
    return first_match(
        [
            ((r >= 20000) & (c >= 100), "enterprise_seller"),
            ((r >= 10000) & (c >= 50), "power_seller"),
            ((r >= 5000) & (c >= 25), "professional_seller"),
            ((r >= 1000) & (c >= 10), "regular_seller"),
            ((r >= 500) & (c >= 5), "small_seller"),
        ],
        "micro_seller",
    )


def growth_trend(recency, orders) -> Column:
    r, o = col(recency), col(orders)
    return first_match(
        [((r <= 30) & (o >= 10), "growing"), ((r <= 60) & (o >= 5), "stable"), (r <= 90, "declining")],
        "at_risk",
    )


def purchase_value_category(price) -> Column:
    p = col(price)
    return first_match(
        [(p <= 50, "low_value_purchase"), (p <= 200, "medium_value_purchase"), (p <= 500, "high_value_purchase")],
        "premium_purchase",
    )


def payment_risk_level(n) -> Column:
    n = col(n)
    return first_match([(n >= 12, "high_risk"), (n >= 6, "medium_risk"), (n >= 3, "low_risk")], "minimal_risk")


def credit_behavior_type(ptype, n) -> Column:
    t, n = col(ptype), col(n)
    card = t == "credit_card"
    return first_match(
        [
            (card & (n == 1), "credit_single_payment"),
            (card & (n <= 6), "credit_short_term"),
            (card & (n <= 12), "credit_medium_term"),
            (card & (n > 12), "credit_long_term"),
            (t == "debit_card", "debit_immediate"),
            (t == "boleto", "boleto_traditional"),
            (t == "voucher", "voucher_discount"),
        ],
        "other_payment",
    )


def installment_category(n) -> Column:
    n = col(n)
    return first_match(
        [
            (n == 1, "single_payment"),
            (n.between(2, 3), "short_installment"),
            (n.between(4, 6), "medium_installment"),
            (n.between(7, 12), "long_installment"),
            (n > 12, "extended_installment"),
        ],
        "unknown",
    )


def affordability_index(n) -> Column:
    n = col(n)
    return F.when(n == 1, 100).when(n <= 3, 80).when(n <= 6, 60).when(n <= 12, 40).otherwise(20).cast("long")


def credit_utilization_level(ptype, n) -> Column:
    t, n = col(ptype), col(n)
    card = t == "credit_card"
    return first_match(
        [
            (card & (n > 6), "high_credit_usage"),
            (card & (n > 1), "moderate_credit_usage"),
            (card & (n == 1), "low_credit_usage"),
            (t.isin("debit_card", "boleto"), "no_credit_usage"),
        ],
        "alternative_payment",
    )


def payment_satisfaction_profile(score, n) -> Column:
    s, n = col(score), col(n)
    return first_match(
        [
            ((s >= 4) & (n <= 3), "satisfied_quick_payer"),
            ((s >= 4) & (n > 6), "satisfied_installment_user"),
            ((s <= 2) & (n <= 3), "dissatisfied_quick_payer"),
            ((s <= 2) & (n > 6), "dissatisfied_installment_user"),
        ],
        "neutral_payment_satisfaction",
    )


def customer_payment_profile(credit_pct, boleto_pct, debit_pct, voucher_pct) -> Column:
    return first_match(
        [
            (col(credit_pct) >= 80, "credit_card_primary"),
            (col(boleto_pct) >= 50, "boleto_preferred"),
            (col(debit_pct) >= 50, "debit_card_preferred"),
            (col(voucher_pct) >= 30, "voucher_user"),
        ],
        "mixed_payment_user",
    )


def customer_installment_behavior(avg_n) -> Column:
    a = col(avg_n)
    return first_match(
        [(a >= 8, "high_installment_user"), (a >= 4, "medium_installment_user"), (a >= 2, "low_installment_user")],
        "single_payment_preferred",
    )


def market_development_tier(revenue, customers) -> Column:
    r, c = col(revenue), col(customers)
    return first_match(
        [
            ((r >= 100000) & (c >= 1000), "tier_1_developed"),
            ((r >= 50000) & (c >= 500), "tier_2_growing"),
            ((r >= 20000) & (c >= 200), "tier_3_emerging"),
            ((r >= 5000) & (c >= 50), "tier_4_developing"),
        ],
        "tier_5_nascent",
    )


def market_maturity(days, customers) -> Column:
    d, c = col(days), col(customers)
    return first_match(
        [
            ((d >= 700) & (c >= 500), "mature_market"),
            ((d >= 365) & (c >= 200), "developing_market"),
            ((d >= 180) & (c >= 50), "emerging_market"),
        ],
        "new_market",
    )


def market_density(customers_per_city) -> Column:
    c = col(customers_per_city)
    return first_match(
        [(c >= 50, "high_density"), (c >= 20, "medium_density"), (c >= 5, "low_density")], "sparse_density"
    )


def payment_preference_profile(card_rate, boleto_rate) -> Column:
    return first_match(
        [(col(card_rate) >= 0.7, "credit_card_dominant"), (col(boleto_rate) >= 0.4, "boleto_prevalent")],
        "mixed_payment_region",
    )


def logistics_profile(local_rate, cross_rate) -> Column:
    return first_match(
        [(col(local_rate) >= 0.8, "locally_focused"), (col(cross_rate) >= 0.3, "cross_region_active")],
        "balanced_shipping",
    )


def seller_competition_level(sellers_per_customer) -> Column:
    r = col(sellers_per_customer)
    return first_match(
        [(r >= 0.1, "high_competition"), (r >= 0.05, "medium_competition"), (r >= 0.02, "low_competition")],
        "limited_competition",
    )


def market_opportunity_index(customers, revenue, score, days) -> Column:
    return F.round(
        col(customers) / 1000.0 * 0.3
        + col(revenue) / 10000.0 * 0.4
        + col(score) / 5.0 * 0.2
        + col(days) / 365.0 * 0.1,
        2,
    )


def delivery_performance(status, days_late, delivered, estimated) -> Column:
    s, d = col(status), col(days_late)
    has_both = col(delivered).isNotNull() & col(estimated).isNotNull()
    delivered_ok = (s == "delivered") & has_both
    return first_match(
        [
            (delivered_ok & (d <= -2), "early_delivery"),
            (delivered_ok & (d <= 1), "on_time_delivery"),
            (delivered_ok & (d <= 7), "slightly_late"),
            (delivered_ok & (d <= 14), "late_delivery"),
            (delivered_ok, "very_late_delivery"),
            (s == "delivered", "delivered_no_estimate"),
            (s == "shipped", "in_transit"),
            (s == "canceled", "canceled"),
        ],
        "processing",
    )


def fulfillment_stage(approved, carrier, delivered) -> Column:
    return first_match(
        [
            (col(approved).isNull(), "pending_approval"),
            (col(carrier).isNull(), "approved_not_shipped"),
            (col(delivered).isNull(), "shipped_not_delivered"),
        ],
        "completed",
    )


def order_complexity(items, sellers) -> Column:
    i, s = col(items), col(sellers)
    return first_match(
        [
            ((i == 1) & (s == 1), "simple_order"),
            ((i <= 3) & (s == 1), "standard_order"),
            ((i <= 5) & (s <= 2), "moderate_order"),
            ((i <= 10) & (s <= 3), "complex_order"),
        ],
        "very_complex_order",
    )


def shipping_weight_category(grams) -> Column:
    g = col(grams)
    return first_match(
        [(g <= 1000, "light_shipment"), (g <= 5000, "medium_shipment"), (g <= 15000, "heavy_shipment")],
        "very_heavy_shipment",
    )


def logistics_complexity_score(sellers, seller_states, items, grams, categories) -> Column:
    score = (
        F.lit(1)
        + F.when(col(sellers) > 1, 2).otherwise(0)
        + F.when(col(seller_states) > 1, 2).otherwise(0)
        + F.when(col(items) > 5, 2).otherwise(0)
        + F.when(col(grams) > 10000, 2).otherwise(0)
        + F.when(col(categories) > 3, 1).otherwise(0)
    )
    return F.least(F.greatest(score, F.lit(1)), F.lit(10)).cast("long")


def order_value_tier(total) -> Column:
    t = col(total)
    return first_match(
        [
            (t >= 500, "premium_order"),
            (t >= 200, "high_value_order"),
            (t >= 100, "medium_value_order"),
            (t >= 50, "standard_order"),
        ],
        "low_value_order",
    )


def order_payment_behavior(max_n) -> Column:
    n = col(max_n)
    return first_match(
        [
            (n == 1, "single_payment"),
            (n <= 3, "short_installment"),
            (n <= 6, "medium_installment"),
            (n <= 12, "long_installment"),
        ],
        "extended_installment",
    )


def customer_order_behavior(orders) -> Column:
    o = col(orders)
    return first_match(
        [
            (o == 1, "single_order_customer"),
            (o == 2, "two_order_customer"),
            (o <= 5, "regular_customer"),
            (o <= 10, "frequent_customer"),
        ],
        "very_frequent_customer",
    )


def delivery_speed_tier(days) -> Column:
    d = col(days)
    return first_match(
        [
            (d.isNull(), "unknown"),
            (d <= 7, "excellent"),
            (d <= 14, "good"),
            (d <= 21, "average"),
            (d <= 30, "poor"),
        ],
        "very_poor",
    )


def delivery_accuracy_tier(days_vs_estimate) -> Column:
    d = col(days_vs_estimate)
    return first_match(
        [
            (d.isNull(), "no_estimate"),
            (d <= -3, "early_delivery"),
            (d <= 0, "on_time_delivery"),
            (d <= 3, "slightly_late"),
            (d <= 7, "late_delivery"),
        ],
        "very_late",
    )


def null_status(pct) -> Column:
    p = col(pct)
    return first_match(
        [
            (p == 0, "✅ No Nulls"),
            (p < 1, "⚠️ Low Nulls"),
            (p < 10, "🔶 Medium Nulls"),
            (p < 50, "🔴 High Nulls"),
        ],
        "❌ Mostly Null",
    )


def duplicate_status(pct) -> Column:
    p = col(pct)
    return first_match(
        [(p == 0, "✅ No Duplicates"), (p < 1, "⚠️ Low Duplicates"), (p < 5, "🔶 Medium Duplicates")],
        "🔴 High Duplicates",
    )
