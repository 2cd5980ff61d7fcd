"""Independent DuckDB SQL stating what the fully specified queries return.

Each statement reads the raw tables as views under their own names and
computes the result from scratch with window ranking and CASE, the way a
SQL analyst would, so tests can compare it with the Spark job. Staging
choices follow the same preference order as the jobs; where the order
leaves rows tied, the remaining columns decide, largest or smallest as the
job's aggregate does.
"""

from __future__ import annotations

STATES26 = "'AC','AL','AM','AP','BA','CE','DF','ES','GO','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO'"
STATES27 = "'AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN','RO','RR','RS','SC','SE','SP','TO'"
STATUSES = "'delivered','shipped','processing','canceled','created','approved','invoiced','unavailable'"
AS_OF = "TIMESTAMP '2018-11-01 00:00:00'"


def parse_ts(c: str) -> str:
    """Real YYYY-MM-DD date with an optional valid time, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S'), try_strptime({c}, '%Y-%m-%d')) END)"
    )


def flag(pred: str) -> str:
    return f"coalesce({pred}, false)"


STG_CUSTOMERS = f"""
stg_customers AS (
  SELECT customer_id, customer_unique_id,
    substr(lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0'), 1, 5) AS customer_zip_code_prefix,
    customer_city, customer_state,
    {flag("customer_zip_code_prefix < 1 OR customer_zip_code_prefix > 99999")} AS zip_invalid_range,
    {flag("trim(customer_city, ' ') = ''")} AS city_is_empty,
    {flag(f"customer_state NOT IN ({STATES26})")} AS state_invalid,
    n > 1 AS had_duplicates
  FROM (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS n,
      row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id IS NULL,
        customer_unique_id NULLS FIRST, customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST,
        customer_state NULLS FIRST) AS rn
    FROM customers) WHERE rn = 1)"""

STG_ORDERS = f"""
stg_orders AS (
  SELECT order_id, customer_id, order_status,
    {parse_ts("order_purchase_timestamp")} AS purchase_ts,
    {parse_ts("order_approved_at")} AS approved_ts,
    {parse_ts("order_delivered_carrier_date")} AS carrier_ts,
    {parse_ts("order_delivered_customer_date")} AS delivered_ts,
    {parse_ts("order_estimated_delivery_date")} AS estimated_ts,
    order_purchase_timestamp IS NOT NULL AND {parse_ts("order_purchase_timestamp")} IS NULL AS invalid_purchase_timestamp,
    {flag(f"order_status NOT IN ({STATUSES})")} AS invalid_order_status,
    {flag(parse_ts("order_approved_at") + " < " + parse_ts("order_purchase_timestamp"))} AS approval_before_purchase,
    {flag(parse_ts("order_delivered_carrier_date") + " < " + parse_ts("order_approved_at"))} AS carrier_before_approval,
    {flag(parse_ts("order_delivered_customer_date") + " < " + parse_ts("order_delivered_carrier_date"))} AS delivery_before_carrier,
    {flag(parse_ts("order_delivered_customer_date") + " > " + parse_ts("order_estimated_delivery_date"))} AS delivered_after_estimated,
    n > 1 AS had_duplicates,
    order_delivered_customer_date
  FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS n,
      row_number() OVER (PARTITION BY order_id ORDER BY order_purchase_timestamp IS NOT NULL DESC,
        order_purchase_timestamp DESC NULLS LAST, order_approved_at IS NOT NULL DESC, order_approved_at DESC NULLS LAST,
        customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
        order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM order_headers) WHERE rn = 1)"""

STG_ORDER_ITEMS = f"""
stg_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, slt AS shipping_limit_date, price, freight_value,
    {flag("trim(product_id, ' ') = ''")} AS product_id_is_empty,
    {flag("slt < TIMESTAMP '2016-01-01 00:00:00'")} AS shipping_limit_too_old,
    {flag("slt > TIMESTAMP '2018-11-01 00:00:00'")} AS shipping_limit_is_future,
    {flag("price < 0")} AS price_is_negative, {flag("price = 0")} AS price_is_zero,
    {flag("price > 10000")} AS price_suspiciously_high, {flag("freight_value < 0")} AS freight_is_negative,
    {flag("freight_value > 1000")} AS freight_suspiciously_high, n > 1 AS had_duplicates
  FROM (
    SELECT *, CAST(shipping_limit_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS slt,
      count(*) OVER (PARTITION BY order_id, order_item_id) AS n,
      row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY shipping_limit_date IS NULL,
        shipping_limit_date DESC NULLS LAST, product_id NULLS FIRST, seller_id NULLS FIRST, price NULLS FIRST,
        freight_value NULLS FIRST) AS rn
    FROM order_items) WHERE rn = 1)"""

STG_ORDER_PAYMENTS = f"""
stg_order_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
    {flag("payment_value < 0")} AS negative_payment_value, {flag("payment_installments < 1")} AS invalid_installments,
    n > 1 AS had_duplicates
  FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id, payment_sequential) AS n,
      row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY payment_value IS NULL,
        payment_value DESC NULLS LAST, payment_type NULLS FIRST, payment_installments NULLS FIRST) AS rn
    FROM order_payments) WHERE rn = 1)"""

STG_ORDER_REVIEWS = f"""
stg_order_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
    {parse_ts("review_creation_date")} AS created_ts, {parse_ts("review_answer_timestamp")} AS answered_ts,
    review_creation_date IS NOT NULL AND {parse_ts("review_creation_date")} IS NULL AS invalid_creation_date,
    {flag("review_score < 1 OR review_score > 5")} AS score_out_of_range,
    {flag(parse_ts("review_answer_timestamp") + " < " + parse_ts("review_creation_date"))} AS answer_before_creation,
    {flag("length(review_comment_title) > 200")} AS title_too_long,
    {flag("length(review_comment_message) > 1000")} AS message_too_long,
    n > 1 AS had_duplicates, review_creation_date, review_answer_timestamp
  FROM (
    SELECT *, count(*) OVER (PARTITION BY review_id) AS n,
      row_number() OVER (PARTITION BY review_id ORDER BY review_creation_date IS NOT NULL DESC,
        review_creation_date DESC NULLS LAST, review_answer_timestamp IS NOT NULL DESC,
        review_answer_timestamp DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST,
        review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST) AS rn
    FROM order_reviews) WHERE rn = 1)"""

STG_PRODUCTS = f"""
stg_products AS (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
    coalesce(product_name_lenght, -1) AS product_name_length,
    coalesce(product_description_lenght, -1) AS product_description_length,
    coalesce(product_photos_qty, 0) AS product_photos_qty,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    product_category_name IS NULL AS category_is_missing,
    {flag("trim(product_category_name, ' ') = ''")} AS category_is_empty,
    {flag("product_weight_g = 0")} AS weight_is_zero, {flag("product_weight_g > 50000")} AS weight_too_high,
    {flag("product_name_lenght > 500")} AS name_too_long, {flag("product_photos_qty > 50")} AS photos_too_many,
    n > 1 AS had_duplicates
  FROM (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n,
      row_number() OVER (PARTITION BY product_id ORDER BY product_category_name IS NULL, product_weight_g IS NULL,
        product_weight_g DESC NULLS LAST, product_category_name NULLS FIRST, product_name_lenght NULLS FIRST,
        product_description_lenght NULLS FIRST, product_photos_qty NULLS FIRST, product_length_cm NULLS FIRST,
        product_height_cm NULLS FIRST, product_width_cm NULLS FIRST) AS rn
    FROM products) WHERE rn = 1)"""

STG_SELLERS = f"""
stg_sellers AS (
  SELECT seller_id, substr(lpad(CAST(seller_zip_code_prefix AS VARCHAR), 5, '0'), 1, 5) AS seller_zip_code_prefix,
    seller_city, seller_state,
    {flag("seller_zip_code_prefix < 1 OR seller_zip_code_prefix > 99999")} AS zip_invalid_range,
    {flag("trim(seller_city, ' ') = ''")} AS city_is_empty,
    {flag(f"seller_state NOT IN ({STATES26})")} AS state_invalid, n > 1 AS had_duplicates
  FROM (
    SELECT *, count(*) OVER (PARTITION BY seller_id) AS n,
      row_number() OVER (PARTITION BY seller_id ORDER BY seller_city IS NULL, seller_state IS NULL,
        seller_city NULLS FIRST, seller_state NULLS FIRST, seller_zip_code_prefix NULLS FIRST) AS rn
    FROM sellers) WHERE rn = 1)"""

STG_CATEGORY_TRANSLATION = """
stg_category_translation AS (
  SELECT product_category_name, product_category_name_english, is_manually_added, n > 1 AS had_duplicates,
    coalesce(length(product_category_name) > 100, false) AS name_too_long,
    coalesce(length(product_category_name_english) > 100, false) AS english_too_long,
    product_category_name_english IS NULL AS english_is_missing
  FROM (
    SELECT *, count(*) OVER (PARTITION BY product_category_name) AS n,
      row_number() OVER (PARTITION BY product_category_name ORDER BY product_category_name_english IS NULL,
        is_manually_added DESC, length(product_category_name_english) DESC NULLS LAST,
        product_category_name_english NULLS FIRST) AS rn
    FROM (
      SELECT product_category_name, product_category_name_english, false AS is_manually_added
      FROM product_category_name_translation
      UNION ALL
      SELECT * FROM (VALUES
        ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_and_food_preparators', true),
        ('pc_gamer', 'pc_gamer', true)) m(product_category_name, product_category_name_english, is_manually_added)
      WHERE m.product_category_name NOT IN (
        SELECT product_category_name FROM product_category_name_translation WHERE product_category_name IS NOT NULL)
    )) WHERE rn = 1)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


STAGING = [STG_CUSTOMERS, STG_ORDERS, STG_ORDER_ITEMS, STG_ORDER_PAYMENTS, STG_ORDER_REVIEWS, STG_PRODUCTS, STG_SELLERS,
           STG_CATEGORY_TRANSLATION]

# The fact without geography keys (those need the staged geolocation).
FACT_CORE = """
fact_core AS (
  SELECT i.order_id, i.order_item_id, i.price, i.freight_value, i.shipping_limit_date,
    o.customer_id, i.product_id, i.seller_id, o.purchase_ts, CAST(o.purchase_ts AS DATE) AS order_date,
    o.order_status, c.customer_unique_id, c.customer_state, c.customer_city,
    p.product_category_name,
    coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name_english,
    s.seller_state,
    CASE WHEN tot.total > 0 AND pay.total_paid IS NOT NULL
         THEN round((i.price + i.freight_value) / tot.total * pay.total_paid, 2)
         ELSE i.price + i.freight_value END AS payment_value,
    pay.max_inst AS payment_installments, pay.first_sk AS payment_sk, pay.first_type AS payment_type,
    rv.max_score AS review_score, rv.top_sk AS review_sk, rv.top_score AS keyed_review_score
  FROM stg_order_items i
  JOIN stg_orders o ON o.order_id = i.order_id AND o.purchase_ts IS NOT NULL
  JOIN stg_customers c ON c.customer_id = o.customer_id
  JOIN stg_products p ON p.product_id = i.product_id
  JOIN stg_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN stg_category_translation t ON t.product_category_name = p.product_category_name
  LEFT JOIN (SELECT order_id, CAST(sum(CAST(price + freight_value AS DECIMAL(38,6))) AS DOUBLE) AS total FROM stg_order_items GROUP BY 1) tot
    ON tot.order_id = i.order_id
  LEFT JOIN (SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(38,6))) AS DOUBLE) AS total_paid, max(payment_installments) AS max_inst,
               arg_min(md5(order_id || '-' || coalesce(CAST(payment_sequential AS VARCHAR), '_dbt_utils_surrogate_key_null_')),
                       coalesce(payment_sequential, -9223372036854775808)) AS first_sk,
               arg_min_null(payment_type, coalesce(payment_sequential, -9223372036854775808)) AS first_type
             FROM stg_order_payments GROUP BY 1) pay ON pay.order_id = i.order_id
  LEFT JOIN (SELECT order_id, max(review_score) AS max_score, max(md5(review_id)) AS top_sk,
               arg_max_null(review_score, md5(review_id)) AS top_score
             FROM stg_order_reviews GROUP BY 1) rv ON rv.order_id = i.order_id)"""

SALES = """
sales AS (
  SELECT * FROM fact_core
  WHERE payment_sk IS NOT NULL AND order_date BETWEEN DATE '2016-01-01' AND DATE '2025-12-31')"""


def _stg(name: str, cols: str) -> str:
    return with_ctes(*STAGING, body=f"SELECT {cols} FROM {name}")


ORACLE_SQL: dict[str, str] = {
    "stg_customers": _stg("stg_customers", "*"),
    "stg_orders": _stg("stg_orders", "* EXCLUDE (order_delivered_customer_date)"),
    "stg_order_items": _stg("stg_order_items", "*"),
    "stg_order_payments": _stg("stg_order_payments", "*"),
    "stg_order_reviews": _stg("stg_order_reviews", "* EXCLUDE (review_creation_date, review_answer_timestamp)"),
    "stg_products": _stg("stg_products", "*"),
    "stg_sellers": _stg("stg_sellers", "*"),
    "stg_category_translation": _stg("stg_category_translation", "*"),
    "dim_customer": _stg(
        "stg_customers",
        "md5(coalesce(customer_id, '_dbt_utils_surrogate_key_null_')) AS customer_sk, customer_id, customer_unique_id, "
        "customer_zip_code_prefix, customer_city, customer_state",
    ),
    "dim_seller": _stg(
        "stg_sellers",
        "md5(coalesce(seller_id, '_dbt_utils_surrogate_key_null_')) AS seller_sk, seller_id, seller_zip_code_prefix, "
        "seller_city, seller_state",
    ),
    "dim_orders": _stg(
        "stg_orders",
        "md5(coalesce(order_id, '_dbt_utils_surrogate_key_null_')) AS order_sk, order_id, order_status, "
        "purchase_ts AS order_purchase_timestamp, approved_ts AS order_approved_at, carrier_ts AS order_delivered_carrier_date, "
        "delivered_ts AS order_delivered_customer_date, estimated_ts AS order_estimated_delivery_date",
    ),
    "dim_payment": _stg(
        "stg_order_payments",
        "md5(coalesce(order_id, '_dbt_utils_surrogate_key_null_') || '-' || coalesce(CAST(payment_sequential AS VARCHAR), "
        "'_dbt_utils_surrogate_key_null_')) AS payment_sk, order_id, payment_sequential, payment_type",
    ),
    "dim_order_reviews": _stg(
        "stg_order_reviews",
        "md5(coalesce(review_id, '_dbt_utils_surrogate_key_null_')) AS review_sk, review_id, order_id, review_score, "
        "review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp",
    ),
    "dim_product": with_ctes(*STAGING, body="""
SELECT md5(coalesce(p.product_id, '_dbt_utils_surrogate_key_null_')) AS product_sk, p.product_id, p.product_category_name,
  coalesce(t.product_category_name_english, p.product_category_name) AS product_category_name_english,
  product_name_length, product_description_length, product_photos_qty, product_weight_g, product_length_cm,
  product_height_cm, product_width_cm
FROM stg_products p LEFT JOIN stg_category_translation t ON t.product_category_name = p.product_category_name"""),
    "dim_date": """
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_sk, CAST(d AS DATE) AS date_value, year(d) AS year,
  quarter(d) AS quarter, month(d) AS month, day(d) AS day_of_month, dayofweek(d) + 1 AS day_of_week,
  dayofweek(d) IN (0, 6) AS is_weekend
FROM generate_series(DATE '2016-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)""",
    "order_fulfillment_stages": _stg("stg_orders", """order_id, order_status,
  CASE WHEN purchase_ts IS NOT NULL AND approved_ts IS NOT NULL THEN CAST(trunc(epoch(approved_ts - purchase_ts) / 3600) AS BIGINT) END AS approval_time_hours,
  CASE WHEN approved_ts IS NOT NULL AND carrier_ts IS NOT NULL THEN CAST(trunc(epoch(carrier_ts - approved_ts) / 86400) AS BIGINT) END AS carrier_pickup_days,
  CASE WHEN carrier_ts IS NOT NULL AND delivered_ts IS NOT NULL THEN CAST(trunc(epoch(delivered_ts - carrier_ts) / 86400) AS BIGINT) END AS delivery_days,
  CASE WHEN purchase_ts IS NOT NULL AND delivered_ts IS NOT NULL THEN CAST(trunc(epoch(delivered_ts - purchase_ts) / 86400) AS BIGINT) END AS total_fulfillment_days,
  CASE WHEN order_status = 'delivered' AND delivered_ts IS NOT NULL AND estimated_ts IS NOT NULL THEN
         CASE WHEN trunc(epoch(delivered_ts - estimated_ts) / 86400) <= -2 THEN 'early_delivery'
              WHEN trunc(epoch(delivered_ts - estimated_ts) / 86400) <= 1 THEN 'on_time_delivery'
              WHEN trunc(epoch(delivered_ts - estimated_ts) / 86400) <= 7 THEN 'slightly_late'
              WHEN trunc(epoch(delivered_ts - estimated_ts) / 86400) <= 14 THEN 'late_delivery'
              ELSE 'very_late_delivery' END
       WHEN order_status = 'delivered' THEN 'delivered_no_estimate'
       WHEN order_status = 'shipped' THEN 'in_transit'
       WHEN order_status = 'canceled' THEN 'canceled'
       ELSE 'processing' END AS delivery_performance,
  CASE WHEN approved_ts IS NULL THEN 'pending_approval' WHEN carrier_ts IS NULL THEN 'approved_not_shipped'
       WHEN delivered_ts IS NULL THEN 'shipped_not_delivered' ELSE 'completed' END AS fulfillment_stage"""),
    "delivery_speed_tiers": _stg("stg_orders", """order_id,
  date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) AS actual_delivery_days,
  date_diff('day', CAST(purchase_ts AS DATE), CAST(estimated_ts AS DATE)) AS estimated_delivery_days,
  date_diff('day', CAST(purchase_ts AS DATE), CAST(carrier_ts AS DATE)) AS processing_days,
  date_diff('day', CAST(carrier_ts AS DATE), CAST(delivered_ts AS DATE)) AS shipping_days,
  date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) AS delivery_vs_estimate_days,
  CASE WHEN delivered_ts IS NULL OR purchase_ts IS NULL THEN 'unknown'
       WHEN date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) <= 7 THEN 'excellent'
       WHEN date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) <= 14 THEN 'good'
       WHEN date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) <= 21 THEN 'average'
       WHEN date_diff('day', CAST(purchase_ts AS DATE), CAST(delivered_ts AS DATE)) <= 30 THEN 'poor'
       ELSE 'very_poor' END AS delivery_speed_tier,
  CASE WHEN delivered_ts IS NULL OR estimated_ts IS NULL THEN 'no_estimate'
       WHEN date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) <= -3 THEN 'early_delivery'
       WHEN date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) <= 0 THEN 'on_time_delivery'
       WHEN date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) <= 3 THEN 'slightly_late'
       WHEN date_diff('day', CAST(estimated_ts AS DATE), CAST(delivered_ts AS DATE)) <= 7 THEN 'late_delivery'
       ELSE 'very_late' END AS delivery_accuracy_tier"""),
    "clean_by_flags": with_ctes(*STAGING, body=f"""
SELECT i.order_id, i.order_item_id,
  CASE WHEN c.customer_state IS NULL OR coalesce(c.state_invalid, false) THEN 'Unknown' ELSE c.customer_state END AS customer_state_clean,
  CAST(CASE WHEN i.price < 0 THEN NULL WHEN i.price = 0 AND i.freight_value > 0 THEN i.freight_value * 0.1
       WHEN i.price > 10000 THEN NULL ELSE i.price END AS DOUBLE) AS price_clean,
  CASE WHEN o.purchase_ts > {AS_OF} THEN NULL ELSE o.purchase_ts END AS purchase_ts_final,
  CASE WHEN coalesce(o.delivered_after_estimated, false) THEN 'Late Delivery'
       WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL THEN 'On Time'
       WHEN coalesce(o.approval_before_purchase, false) THEN 'Data Error' ELSE 'Processing' END AS delivery_label
FROM stg_order_items i LEFT JOIN stg_orders o ON o.order_id = i.order_id
LEFT JOIN stg_customers c ON c.customer_id = o.customer_id"""),
    "customer_value_segments": with_ctes(*STAGING, FACT_CORE, SALES, body="""
SELECT *,
  round(total_spent / total_orders * (total_orders / days_as_customer * 365) *
    CASE WHEN avg_review_score >= 4 THEN 2.5 WHEN avg_review_score >= 3 THEN 1.8 WHEN avg_review_score >= 2 THEN 1.2 ELSE 1.0 END, 2)
    AS predicted_annual_clv,
  CASE WHEN total_orders >= 5 AND total_spent >= 500 THEN 'champion'
       WHEN total_orders >= 3 AND total_spent >= 300 THEN 'loyal_customer'
       WHEN total_orders >= 2 AND total_spent >= 150 THEN 'potential_loyalist'
       WHEN total_orders = 1 AND total_spent >= 100 THEN 'new_customer_high_value'
       WHEN total_orders = 1 THEN 'new_customer_low_value'
       WHEN days_since_last_order > 365 THEN 'hibernating' WHEN days_since_last_order > 180 THEN 'at_risk'
       ELSE 'needs_attention' END AS customer_segment,
  CASE WHEN days_since_last_order > 365 THEN 'high_churn_risk' WHEN days_since_last_order > 180 THEN 'medium_churn_risk'
       WHEN days_since_last_order > 90 THEN 'low_churn_risk' ELSE 'active' END AS churn_risk_level
FROM (
  SELECT customer_unique_id, count(DISTINCT order_id) AS total_orders, CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS total_spent,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    date_diff('day', min(order_date), max(order_date)) + 1 AS days_as_customer,
    date_diff('day', max(order_date), DATE '2018-11-01') AS days_since_last_order,
    avg(coalesce(keyed_review_score, 0)) AS avg_review_score
  FROM sales GROUP BY customer_unique_id)"""),
    "seller_performance_tiers": with_ctes(*STAGING, FACT_CORE, SALES, body="""
SELECT *,
  CASE WHEN total_revenue >= 10000 AND avg_review_score >= 4.5 THEN 'top_performer'
       WHEN total_revenue >= 5000 AND avg_review_score >= 4 THEN 'high_performer'
       WHEN total_revenue >= 2000 AND avg_review_score >= 3.5 THEN 'good_performer'
       WHEN total_revenue >= 500 AND avg_review_score >= 3 THEN 'average_performer'
       WHEN avg_review_score < 3 AND total_orders >= 10 THEN 'underperformer' ELSE 'new_seller' END AS performance_tier,
  CASE WHEN days_since_last_sale <= 7 THEN 'highly_active' WHEN days_since_last_sale <= 30 THEN 'active'
       WHEN days_since_last_sale <= 90 THEN 'moderately_active' WHEN days_since_last_sale <= 180 THEN 'low_activity'
       ELSE 'inactive' END AS activity_level,
  CASE WHEN days_since_last_sale <= 30 AND total_orders >= 10 THEN 'growing'
       WHEN days_since_last_sale <= 60 AND total_orders >= 5 THEN 'stable'
       WHEN days_since_last_sale <= 90 THEN 'declining' ELSE 'at_risk' END AS growth_trend
FROM (
  SELECT seller_id, count(DISTINCT order_id) AS total_orders, CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers, avg(coalesce(keyed_review_score, 0)) AS avg_review_score,
    min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
    date_diff('day', min(order_date), max(order_date)) + 1 AS days_active,
    date_diff('day', max(order_date), DATE '2018-11-01') AS days_since_last_sale
  FROM sales GROUP BY seller_id)"""),
    "order_frequency": with_ctes(*STAGING, FACT_CORE, SALES, body="""
SELECT orders_per_customer, count(*) AS customers,
  round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS percentage
FROM (SELECT customer_unique_id, count(DISTINCT order_id) AS orders_per_customer FROM sales GROUP BY 1)
GROUP BY 1"""),
    "multi_state_customers": with_ctes(*STAGING, FACT_CORE, SALES, body="""
SELECT customer_unique_id, count(DISTINCT customer_state) AS states_count,
  array_to_string(list_sort(list_distinct(list(customer_state))), ',') AS states_list,
  CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS total_spent, count(DISTINCT order_id) AS orders
FROM sales GROUP BY 1 HAVING count(DISTINCT customer_state) > 1"""),
    "revenue_by_segment": with_ctes(*STAGING, FACT_CORE, SALES, body="""
SELECT product_category_name_english AS segment_value, count(*) AS items, count(DISTINCT order_id) AS orders,
  CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS revenue, CAST(sum(CAST(payment_value AS DECIMAL(38,6))) AS DOUBLE) AS allocated_payment
FROM sales WHERE customer_state = 'SP' GROUP BY 1"""),
    "revenue_trend": with_ctes(*STAGING, FACT_CORE, SALES, body="""
SELECT a.year_month, a.customer_state, a.revenue, a.orders, a.customers,
  round(a.revenue / sum(a.revenue) OVER (PARTITION BY a.year_month) * 100, 2) AS revenue_share_pct,
  round((a.revenue - p.revenue) / nullif(p.revenue, 0) * 100, 2) AS growth_pct
FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, customer_state, CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS revenue,
        count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers
      FROM sales GROUP BY 1, 2) a
LEFT JOIN (SELECT strftime(order_date + INTERVAL 1 MONTH, '%Y-%m') AS next_month, customer_state, CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS revenue
           FROM (SELECT date_trunc('month', order_date) AS order_date, customer_state, price FROM sales) GROUP BY 1, 2) p
  ON p.next_month = a.year_month AND p.customer_state IS NOT DISTINCT FROM a.customer_state"""),
    "customer_cohorts": with_ctes(*STAGING, FACT_CORE, SALES, body="""
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, count(*) AS active_customers, cohort_size,
  round(count(*) * 100.0 / cohort_size, 2) AS retention_pct
FROM (
  SELECT DISTINCT a.person, a.m, f.cohort, date_diff('month', f.cohort, a.m) AS months_since, s.cohort_size
  FROM (SELECT DISTINCT coalesce(customer_unique_id, '<none>') AS person, date_trunc('month', order_date) AS m FROM sales) a
  JOIN (SELECT coalesce(customer_unique_id, '<none>') AS person, min(date_trunc('month', order_date)) AS cohort
        FROM sales GROUP BY 1) f USING (person)
  JOIN (SELECT cohort, count(*) AS cohort_size FROM (
          SELECT coalesce(customer_unique_id, '<none>') AS person, min(date_trunc('month', order_date)) AS cohort
          FROM sales GROUP BY 1) GROUP BY 1) s USING (cohort))
GROUP BY cohort, months_since, cohort_size"""),
    "all_time_summary": with_ctes(*STAGING, FACT_CORE, body="""
SELECT n AS total_sales_transactions, o AS total_unique_orders, c AS total_unique_customers, p AS total_unique_products,
  st AS total_states_served, ci AS total_cities_served, round(rev, 2) AS total_revenue, round(pay, 2) AS total_payments_received,
  round(fr, 2) AS total_freight_charges, round(avgp, 2) AS avg_item_price, d0 AS business_start_date, d1 AS business_end_date,
  date_diff('day', d0, d1) AS total_business_days, year(d1) - year(d0) + 1 AS total_business_years,
  round(CASE WHEN c > 0 THEN n / c ELSE 0 END, 2) AS avg_transactions_per_customer,
  round(CASE WHEN o > 0 THEN n / o ELSE 0 END, 2) AS avg_items_per_order,
  round(CASE WHEN c > 0 THEN rev / c ELSE 0 END, 2) AS revenue_per_customer,
  round(CASE WHEN o > 0 THEN rev / o ELSE 0 END, 2) AS revenue_per_order,
  round(CASE WHEN date_diff('day', d0, d1) > 0 THEN n / date_diff('day', d0, d1) ELSE 0 END, 2) AS avg_sales_per_day,
  round(CASE WHEN date_diff('day', d0, d1) > 0 THEN rev / date_diff('day', d0, d1) ELSE 0 END, 2) AS avg_revenue_per_day
FROM (SELECT count(*) AS n, count(DISTINCT order_id) AS o, count(DISTINCT customer_id) AS c,
        count(DISTINCT product_id) AS p, count(DISTINCT customer_state) AS st, count(DISTINCT customer_city) AS ci,
        CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS rev, CAST(sum(CAST(payment_value AS DECIMAL(38,6))) AS DOUBLE) AS pay, CAST(sum(CAST(freight_value AS DECIMAL(38,6))) AS DOUBLE) AS fr, CAST(avg(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS avgp,
        min(order_date) AS d0, max(order_date) AS d1
      FROM fact_core WHERE order_date BETWEEN DATE '2016-01-01' AND DATE '2025-12-31')"""),
    "order_summary": with_ctes(*STAGING, FACT_CORE, body="""
SELECT count(*) AS total_unique_orders, count(DISTINCT customer_id) AS total_unique_customers,
  round(sum(r), 2) AS total_revenue_spent, round(sum(p), 2) AS total_payments_allocated,
  round(sum(f), 2) AS total_freight_spent, CAST(sum(n) AS BIGINT) AS total_items_purchased,
  round(CAST(avg(CAST(r AS DECIMAL(38,6))) AS DOUBLE), 2) AS average_order_value, round(min(r), 2) AS minimum_order_value, round(max(r), 2) AS maximum_order_value,
  count(DISTINCT customer_state) AS states_with_orders, count(DISTINCT customer_city) AS cities_with_orders,
  round(CASE WHEN count(DISTINCT customer_id) > 0 THEN sum(r) / count(DISTINCT customer_id) ELSE 0 END, 2) AS revenue_per_customer,
  round(CASE WHEN count(*) > 0 THEN sum(r) / count(*) ELSE 0 END, 2) AS revenue_per_order,
  round(CASE WHEN count(DISTINCT customer_id) > 0 THEN count(*) / count(DISTINCT customer_id) ELSE 0 END, 2) AS orders_per_customer
FROM (SELECT order_id, any_value(customer_id) AS customer_id, any_value(customer_state) AS customer_state,
        any_value(customer_city) AS customer_city, CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS r, CAST(sum(CAST(payment_value AS DECIMAL(38,6))) AS DOUBLE) AS p, CAST(sum(CAST(freight_value AS DECIMAL(38,6))) AS DOUBLE) AS f,
        count(*) AS n FROM fact_core GROUP BY order_id)"""),
}


def register_views(con, root: str, names=None) -> None:
    """Expose the raw Parquet tables of ``root`` to a DuckDB connection."""
    import os

    from marketlake.sources.schemas import RAW_TABLES

    for name in names or RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


GEO_PREFIXES = f"""
geo_prefixes AS (
  SELECT DISTINCT CASE
      WHEN NOT regexp_full_match(z, '[0-9]{{5}}') AND regexp_matches(z, '^[0-9]+')
        THEN lpad(regexp_extract(z, '^([0-9]+)', 1), 5, '0')
      WHEN regexp_full_match(z, '[0-9]{{5}}') AND CAST(z AS BIGINT) < 1000 THEN NULL
      ELSE z END AS prefix
  FROM (
    SELECT substr(lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0'), 1, 5) AS z FROM geolocation
    UNION ALL
    SELECT customer_zip_code_prefix FROM stg_customers
    WHERE customer_zip_code_prefix IS NOT NULL AND customer_city IS NOT NULL AND customer_state IS NOT NULL
    UNION ALL
    SELECT seller_zip_code_prefix FROM stg_sellers
    WHERE seller_zip_code_prefix IS NOT NULL AND seller_city IS NOT NULL AND seller_state IS NOT NULL)
  WHERE z IS NOT NULL)"""

ORACLE_SQL["fact_order_items"] = with_ctes(*STAGING, FACT_CORE, GEO_PREFIXES, body="""
SELECT md5(f.order_id || '-' || coalesce(CAST(f.order_item_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_item_sk, f.order_id, f.order_item_id,
  md5(f.order_id) AS order_sk, md5(f.customer_id) AS customer_sk, md5(f.product_id) AS product_sk,
  md5(f.seller_id) AS seller_sk, f.payment_sk, f.review_sk,
  CAST(strftime(f.order_date, '%Y%m%d') AS BIGINT) AS order_date_sk,
  CAST(strftime(CAST(f.shipping_limit_date AS DATE), '%Y%m%d') AS BIGINT) AS shipping_limit_date_sk,
  CASE WHEN gc.prefix IS NOT NULL THEN md5(gc.prefix) END AS customer_geography_sk,
  CASE WHEN gs.prefix IS NOT NULL THEN md5(gs.prefix) END AS seller_geography_sk,
  f.price, f.freight_value, f.payment_value, f.payment_installments, f.review_score
FROM fact_core f
JOIN stg_customers c ON c.customer_id = f.customer_id
JOIN stg_sellers s ON s.seller_id = f.seller_id
LEFT JOIN geo_prefixes gc ON gc.prefix = c.customer_zip_code_prefix
LEFT JOIN geo_prefixes gs ON gs.prefix = s.seller_zip_code_prefix""")

ORACLE_SQL["product_mart"] = with_ctes(*STAGING, FACT_CORE, SALES, body="""
SELECT product_id, category_en, total_revenue, product_segment,
  rank() OVER (PARTITION BY product_segment ORDER BY total_revenue DESC NULLS LAST) AS category_rank_in_seg
FROM (
  SELECT product_id, any_value(product_category_name_english) AS category_en, CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue,
    CASE WHEN CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) >= 5000 THEN 'star_product' WHEN CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) >= 2000 THEN 'strong_product'
         WHEN CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) >= 1000 THEN 'steady_product' WHEN CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) >= 500 THEN 'developing_product'
         WHEN CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) >= 100 THEN 'niche_product' ELSE 'underperforming_product' END AS product_segment
  FROM sales GROUP BY product_id)""")

MISSING_CTES = """
picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_city IS NULL,
      geolocation_state IS NULL, geolocation_lat IS NULL, geolocation_lng IS NULL, geolocation_city NULLS FIRST,
      geolocation_lat NULLS FIRST, geolocation_lng NULLS FIRST, geolocation_state NULLS FIRST) AS rn
    FROM geolocation) WHERE rn = 1),
means AS (
  SELECT lower(trim(geolocation_city, ' ')) AS city, upper(trim(geolocation_state, ' ')) AS state,
    avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM picked WHERE geolocation_lat BETWEEN -35 AND 5 AND geolocation_lng BETWEEN -75 AND -30
  GROUP BY 1, 2 HAVING count(*) >= 2),
states(state, lat, lng) AS (VALUES
  ('SP', -23.5505, -46.6333), ('RJ', -22.9068, -43.1729), ('MG', -19.9167, -43.9345), ('RS', -30.0346, -51.2177),
  ('PR', -25.4284, -49.2733), ('SC', -27.2423, -50.2189), ('BA', -12.9714, -38.5014), ('GO', -16.6864, -49.2643),
  ('ES', -20.3155, -40.3128), ('PE', -8.0476, -34.8770), ('CE', -3.7172, -38.5433), ('PB', -7.1195, -34.8450),
  ('PA', -1.4558, -48.4902), ('RN', -5.7945, -35.2110), ('AL', -9.6658, -35.7350), ('MT', -15.6014, -56.0979),
  ('MS', -20.4697, -54.6201), ('DF', -15.7942, -47.8822), ('PI', -8.7744, -42.7019), ('SE', -10.9472, -37.0731),
  ('RO', -11.2451, -62.4693), ('TO', -10.1753, -48.2982), ('AC', -10.0336, -67.8099), ('AM', -3.4168, -65.8561),
  ('AP', 1.4093, -51.7929), ('RR', 1.8890, -61.2208)),
used AS (
  SELECT zip_code_prefix, city, state, string_agg(DISTINCT src, ',' ORDER BY src) AS sources FROM (
    SELECT customer_zip_code_prefix AS zip_code_prefix, lower(trim(customer_city, ' ')) AS city,
      upper(trim(customer_state, ' ')) AS state, 'CUSTOMER' AS src FROM stg_customers
    UNION ALL
    SELECT seller_zip_code_prefix, lower(trim(seller_city, ' ')), upper(trim(seller_state, ' ')), 'SELLER' FROM stg_sellers)
  WHERE zip_code_prefix IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
  GROUP BY 1, 2, 3)"""

ORACLE_SQL["missing_postal_locations"] = with_ctes(*STAGING, MISSING_CTES, body="""
SELECT u.zip_code_prefix, u.city, u.state, u.sources,
  coalesce(m.lat, s.lat, -15.7942) AS latitude, coalesce(m.lng, s.lng, -47.8822) AS longitude,
  CASE WHEN m.lat IS NOT NULL THEN 'city_mean' WHEN s.lat IS NOT NULL THEN 'state_point' ELSE 'national_point' END
    AS coordinate_source
FROM used u LEFT JOIN means m ON m.city = u.city AND m.state = u.state LEFT JOIN states s ON s.state = u.state
WHERE u.zip_code_prefix NOT IN (
  SELECT substr(lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0'), 1, 5) FROM geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL)""")


def _union(parts):
    return "\nUNION ALL\n".join(parts)


_RAW_COLUMNS = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "order_headers": ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                      "review_creation_date", "review_answer_timestamp"],
    "products": ["product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
                 "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
                    "geolocation_state"],
    "product_category_name_translation": ["product_category_name", "product_category_name_english"],
}

ORACLE_SQL["ingest_raw_sources"] = _union([
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
    f"CAST(coalesce(sum({' + '.join(f'CAST({c} IS NULL AS BIGINT)' for c in cols)}), 0) AS BIGINT) AS null_cells FROM {t}"
    for t, cols in _RAW_COLUMNS.items()
])

ORACLE_SQL["null_profile"] = "SELECT * EXCLUDE (k), CASE WHEN null_percentage = 0 THEN '✅ No Nulls' WHEN null_percentage < 1 THEN '⚠️ Low Nulls' WHEN null_percentage < 10 THEN '🔶 Medium Nulls' WHEN null_percentage < 50 THEN '🔴 High Nulls' ELSE '❌ Mostly Null' END AS null_status FROM (" + _union([
    f"SELECT 1 AS k, '{t}' AS table_name, '{c}' AS column_name, '{dt}' AS data_type, {i + 1} AS ordinal_position, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_count, "
    f"round(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {c} IS NULL) * 100.0 / count(*) ELSE 0 END, 2) AS null_percentage FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for i, (c, dt) in enumerate(
        (c, "bigint" if c.endswith(("_prefix", "_id", "lenght", "_qty", "_g", "_cm", "_sequential", "_installments", "_score")) and c not in (
            "customer_id", "customer_unique_id", "order_id", "product_id", "seller_id", "review_id") else
         "double" if c in ("price", "freight_value", "payment_value", "geolocation_lat", "geolocation_lng") else
         "timestamp" if c == "shipping_limit_date" else "string") for c in cols)
]) + ")"

_DUP_TABLES = ["stg_customers", "stg_orders", "stg_order_items", "stg_order_payments", "stg_order_reviews",
               "stg_products", "stg_sellers", "stg_category_translation"]
ORACLE_SQL["duplicate_profile"] = with_ctes(*STAGING, body="SELECT *, CASE WHEN duplicate_percentage = 0 THEN '✅ No Duplicates' WHEN duplicate_percentage < 1 THEN '⚠️ Low Duplicates' WHEN duplicate_percentage < 5 THEN '🔶 Medium Duplicates' ELSE '🔴 High Duplicates' END AS duplicate_status FROM (" + _union([
    f"SELECT '{t}' AS table_name, count(*) AS total_records, count(*) FILTER (WHERE had_duplicates) AS records_with_duplicates, "
    f"round(CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE had_duplicates) * 100.0 / count(*) ELSE 0 END, 2) AS duplicate_percentage FROM {t}"
    for t in _DUP_TABLES]) + ")")

_DEFAULTS = [("product_category_name", "'unknown'", "unknown"), ("product_name_length", "-1", "-1"),
             ("product_description_length", "-1", "-1"), ("product_photos_qty", "0", "0"),
             ("product_weight_g", None, None), ("product_length_cm", None, None), ("product_height_cm", None, None),
             ("product_width_cm", None, None)]
ORACLE_SQL["default_value_profile"] = with_ctes(*STAGING, body=_union([
    f"SELECT '{c}' AS column_name, {('$$' + txt + '$$') if txt is not None else 'CAST(NULL AS VARCHAR)'} AS default_value, "
    f"{f'count(*) FILTER (WHERE {c} = {lit})' if lit is not None else 'CAST(0 AS BIGINT)'} AS default_count, "
    f"round(CASE WHEN count(*) > 0 THEN {f'count(*) FILTER (WHERE {c} = {lit})' if lit is not None else '0'} * 100.0 / count(*) ELSE 0 END, 2) AS default_percentage, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_rows FROM stg_products"
    for c, lit, txt in _DEFAULTS]))

ORACLE_SQL["category_translation_coverage"] = with_ctes(*STAGING, body="""
SELECT coalesce(p.name, t.name) AS category_name,
  CASE WHEN p.name IS NOT NULL AND t.name IS NOT NULL THEN 'MATCHED' WHEN p.name IS NOT NULL THEN 'MISSING_TRANSLATION'
       ELSE 'TRANSLATION_ORPHAN' END AS mapping_status,
  t.en AS english_name, coalesce(p.n, 0) AS product_count
FROM (SELECT product_category_name AS name, count(*) AS n FROM stg_products WHERE product_category_name IS NOT NULL GROUP BY 1) p
FULL OUTER JOIN (SELECT product_category_name AS name, product_category_name_english AS en FROM stg_category_translation
                 WHERE product_category_name IS NOT NULL) t ON p.name = t.name""")

ORACLE_SQL["raw_location_profile"] = """
SELECT count(*) AS total_rows, count(DISTINCT geolocation_zip_code_prefix) AS distinct_prefixes,
  (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_city, geolocation_state FROM geolocation
                         WHERE geolocation_zip_code_prefix IS NOT NULL)) AS distinct_triples,
  count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS null_prefix,
  count(*) FILTER (WHERE geolocation_lat IS NULL) AS null_lat, count(*) FILTER (WHERE geolocation_lng IS NULL) AS null_lng,
  count(*) FILTER (WHERE geolocation_city IS NULL) AS null_city, count(*) FILTER (WHERE geolocation_state IS NULL) AS null_state,
  count(*) FILTER (WHERE geolocation_lat NOT BETWEEN -35 AND 5) AS lat_out_of_bounds,
  count(*) FILTER (WHERE geolocation_lng NOT BETWEEN -75 AND -30) AS lng_out_of_bounds,
  round(min(geolocation_lat), 4) AS min_lat, round(max(geolocation_lat), 4) AS max_lat, round(avg(geolocation_lat), 4) AS avg_lat,
  round(min(geolocation_lng), 4) AS min_lng, round(max(geolocation_lng), 4) AS max_lng, round(avg(geolocation_lng), 4) AS avg_lng
FROM geolocation"""

ORACLE_SQL["invalid_state_diagnosis"] = f"""
SELECT invalid_reason, count(*) AS record_count, round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS percentage,
  CASE WHEN count(s) > 0 THEN array_to_string(list_slice(list_sort(list_distinct(list(s))), 1, 10), ', ') END AS sample_invalid_states
FROM (
  SELECT geolocation_state AS s,
    CASE WHEN geolocation_state IS NULL THEN 'NULL_VALUE' WHEN length(trim(geolocation_state, ' ')) = 0 THEN 'EMPTY_STRING'
         WHEN length(trim(geolocation_state, ' ')) != 2 THEN 'WRONG_LENGTH'
         WHEN NOT regexp_full_match(geolocation_state, '[A-Z]{{2}}') THEN 'INVALID_FORMAT' ELSE 'UNKNOWN_STATE_CODE' END
      AS invalid_reason
  FROM geolocation WHERE geolocation_state IS NULL OR geolocation_state NOT IN ({STATES26}))
GROUP BY invalid_reason"""

_SETS = {"prefix": ["geolocation_zip_code_prefix"], "city": ["geolocation_city"], "state": ["geolocation_state"],
         "prefix+city": ["geolocation_zip_code_prefix", "geolocation_city"],
         "prefix+state": ["geolocation_zip_code_prefix", "geolocation_state"],
         "city+state": ["geolocation_city", "geolocation_state"],
         "prefix+city+state": ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]}
ORACLE_SQL["cardinality_profile"] = _union([
    f"SELECT '{name}' AS column_set, count(*) AS distinct_count, (SELECT count(*) FROM geolocation) AS rows, "
    f"max(n) AS max_rows_per_value FROM (SELECT {', '.join(cols)}, count(*) AS n FROM geolocation GROUP BY ALL)"
    for name, cols in _SETS.items()])

_KEYS = {"customers": ["customer_id"], "order_headers": ["order_id"], "order_items": ["order_id", "order_item_id"],
         "order_payments": ["order_id", "payment_sequential"], "order_reviews": ["review_id"], "products": ["product_id"],
         "sellers": ["seller_id"], "product_category_name_translation": ["product_category_name"]}
ORACLE_SQL["key_integrity_checks"] = _union([
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
  (SELECT count(*) FROM {t} WHERE {' OR '.join(f'{k} IS NULL' for k in ks)}) AS null_keys,
  (SELECT count(*) FROM (SELECT {', '.join(ks)} FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in ks)} GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
  (SELECT coalesce(sum(n), 0) FROM (SELECT {', '.join(ks)}, count(*) AS n FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in ks)} GROUP BY ALL HAVING count(*) > 1)) AS rows_in_repeats,
  (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) FROM {t}) AS exact_repeat_rows"""
    for t, ks in _KEYS.items()])

_RELS = [("items_to_orders", "stg_order_items", "order_id", "stg_orders", "order_id"),
         ("items_to_products", "stg_order_items", "product_id", "stg_products", "product_id"),
         ("items_to_sellers", "stg_order_items", "seller_id", "stg_sellers", "seller_id"),
         ("payments_to_orders", "stg_order_payments", "order_id", "stg_orders", "order_id"),
         ("reviews_to_orders", "stg_order_reviews", "order_id", "stg_orders", "order_id"),
         ("orders_to_customers", "stg_orders", "customer_id", "stg_customers", "customer_id")]
ORACLE_SQL["relationship_checks"] = with_ctes(*STAGING, body=_union([
    f"""SELECT '{n}' AS check_name, count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS failures,
  count(*) AS child_rows,
  CASE WHEN count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM {child} c""" for n, child, col, parent, key in _RELS]))

ORACLE_SQL["accepted_values_checks"] = with_ctes(*STAGING, body=_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS bad_value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({vals}) GROUP BY {c}"
    for t, c, vals in [("stg_orders", "order_status", STATUSES),
                       ("stg_order_payments", "payment_type", "'credit_card','boleto','voucher','debit_card','not_defined'"),
                       ("stg_customers", "customer_state", STATES27), ("stg_sellers", "seller_state", STATES27)]]))

_RANGES = [("stg_order_items", "order_item_id", 1, 50), ("stg_order_items", "price", 0, 10000),
           ("stg_order_items", "freight_value", 0, 1000), ("stg_order_payments", "payment_sequential", 1, 50),
           ("stg_order_payments", "payment_installments", 0, 24), ("stg_order_payments", "payment_value", 0, 20000),
           ("stg_order_reviews", "review_score", 1, 5), ("stg_products", "product_weight_g", 0, 50000)]
ORACLE_SQL["range_checks"] = with_ctes(*STAGING, body=_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({lo} AS DOUBLE) AS min_allowed, CAST({hi} AS DOUBLE) AS max_allowed, "
    f"count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS failures, "
    f"CASE WHEN count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) = 0 THEN 'pass' ELSE 'fail' END AS status FROM {t}"
    for t, c, lo, hi in _RANGES]))

ORACLE_SQL["freshness_and_volume"] = _union([
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS previous_row_count, "
    f"CAST(NULL AS BIGINT) AS row_change, {ev} AS newest_event_time, "
    f"CAST(trunc(epoch({AS_OF} - {ev}) / 3600) AS BIGINT) AS age_hours FROM {t}"
    for t, ev in [("customers", "CAST(NULL AS TIMESTAMP)"), ("order_headers", f"max({parse_ts('order_purchase_timestamp')})"),
                  ("order_items", f"max(CASE WHEN shipping_limit_date <= TIMESTAMPTZ '2018-11-01 00:00:00+00' THEN CAST(shipping_limit_date AT TIME ZONE 'UTC' AS TIMESTAMP) END)"),
                  ("order_payments", "CAST(NULL AS TIMESTAMP)"), ("order_reviews", f"max({parse_ts('review_creation_date')})"),
                  ("products", "CAST(NULL AS TIMESTAMP)"), ("sellers", "CAST(NULL AS TIMESTAMP)"),
                  ("geolocation", "CAST(NULL AS TIMESTAMP)"), ("product_category_name_translation", "CAST(NULL AS TIMESTAMP)")]])

ORACLE_SQL["top_products"] = with_ctes(*STAGING, FACT_CORE, body="""
SELECT row_number() OVER (ORDER BY units DESC, product_id) AS sales_rank, product_id, category_portuguese, category_english,
  units AS total_units_sold, round(rev, 2) AS total_sales_revenue, round(pay, 2) AS total_payment_received,
  round(fr, 2) AS total_freight_charges, orders AS distinct_orders, round(avgp, 2) AS average_unit_price,
  round(minp, 2) AS minimum_price, round(maxp, 2) AS maximum_price, round(rev / units, 2) AS revenue_per_unit,
  round(pay / units, 2) AS payment_per_unit, round(rev / orders, 2) AS revenue_per_order
FROM (SELECT product_id, any_value(product_category_name) AS category_portuguese,
        any_value(product_category_name_english) AS category_english, count(*) AS units,
        CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS rev, CAST(sum(CAST(payment_value AS DECIMAL(38,6))) AS DOUBLE) AS pay,
        CAST(sum(CAST(freight_value AS DECIMAL(38,6))) AS DOUBLE) AS fr, count(DISTINCT order_id) AS orders,
        CAST(avg(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS avgp, min(price) AS minp, max(price) AS maxp
      FROM fact_core GROUP BY product_id)
ORDER BY units DESC, product_id LIMIT 10""")

ORACLE_SQL["state_rankings"] = with_ctes(*STAGING, FACT_CORE, body="""
SELECT state_code, total_orders, total_order_items, round(rev, 2) AS total_revenue, round(pay, 2) AS total_payments,
  round(fr, 2) AS total_freight, unique_customers, cities_in_state, round(avgp, 2) AS avg_item_price, first_order_date,
  last_order_date,
  row_number() OVER (ORDER BY total_orders DESC, state_code NULLS LAST) AS order_rank,
  row_number() OVER (ORDER BY rev DESC NULLS LAST, state_code NULLS LAST) AS revenue_rank,
  row_number() OVER (ORDER BY unique_customers DESC, state_code NULLS LAST) AS customer_rank,
  round(CASE WHEN unique_customers > 0 THEN total_orders / unique_customers ELSE 0 END, 2) AS orders_per_customer,
  round(CASE WHEN total_orders > 0 THEN rev / total_orders ELSE 0 END, 2) AS revenue_per_order
FROM (SELECT customer_state AS state_code, count(DISTINCT order_id) AS total_orders, count(*) AS total_order_items,
        CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS rev, CAST(sum(CAST(payment_value AS DECIMAL(38,6))) AS DOUBLE) AS pay,
        CAST(sum(CAST(freight_value AS DECIMAL(38,6))) AS DOUBLE) AS fr, count(DISTINCT customer_id) AS unique_customers,
        count(DISTINCT customer_city) AS cities_in_state, CAST(avg(CAST(price AS DECIMAL(38,6))) AS DOUBLE) AS avgp, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
      FROM fact_core WHERE order_date BETWEEN DATE '2016-01-01' AND DATE '2025-12-31' GROUP BY customer_state)""")

_CAT_FILTER = ("(lower(product_category_name) LIKE '%brinquedo%' OR lower(product_category_name) LIKE '%toy%' OR "
               "lower(product_category_name) LIKE '%game%' OR lower(product_category_name_english) LIKE '%brinquedo%' OR "
               "lower(product_category_name_english) LIKE '%toy%' OR lower(product_category_name_english) LIKE '%game%')")
_CAT_FIGS = ("count(*) AS units, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, "
             "round(CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE), 2) AS revenue, "
             "round(CAST(sum(CAST(payment_value AS DECIMAL(38,6))) AS DOUBLE), 2) AS payments, "
             "round(CAST(sum(CAST(freight_value AS DECIMAL(38,6))) AS DOUBLE), 2) AS freight")
ORACLE_SQL["category_sales"] = with_ctes(*STAGING, FACT_CORE, body=f"""
SELECT product_category_name AS category_portuguese, product_category_name_english AS category_english, {_CAT_FIGS}
FROM fact_core WHERE {_CAT_FILTER} GROUP BY 1, 2
UNION ALL
SELECT 'TOTAL', 'TOTAL', {_CAT_FIGS} FROM fact_core WHERE {_CAT_FILTER}""")

ORACLE_SQL["top_products_in_state"] = with_ctes(*STAGING, FACT_CORE, body="""
SELECT row_number() OVER (ORDER BY units DESC, product_id) AS product_rank, * FROM (
  SELECT product_id, any_value(product_category_name_english) AS category_english, count(*) AS units,
    count(DISTINCT order_id) AS orders, round(CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE), 2) AS revenue,
    round(CAST(sum(CAST(payment_value AS DECIMAL(38,6))) AS DOUBLE), 2) AS payments, round(CAST(avg(CAST(price AS DECIMAL(38,6))) AS DOUBLE), 2) AS avg_price,
    count(DISTINCT customer_city) AS cities_reached
  FROM fact_core WHERE upper(trim(customer_state, ' ')) = 'SP' AND year(order_date) = 2016 GROUP BY product_id)
ORDER BY units DESC, product_id LIMIT 5""")

ORACLE_SQL["top_products_in_city"] = with_ctes(*STAGING, FACT_CORE, body="""
SELECT row_number() OVER (ORDER BY units DESC, product_id) AS product_rank, * FROM (
  SELECT product_id, any_value(product_category_name_english) AS category_english, count(*) AS units,
    count(DISTINCT order_id) AS orders, round(CAST(sum(CAST(price AS DECIMAL(38,6))) AS DOUBLE), 2) AS revenue,
    round(CAST(sum(CAST(payment_value AS DECIMAL(38,6))) AS DOUBLE), 2) AS payments
  FROM fact_core WHERE upper(trim(customer_state, ' ')) = 'SP' AND year(order_date) = 2016
    AND (contains(lower(customer_city), 'sao paulo') OR contains(lower(customer_city), 'são paulo')
         OR trim(lower(customer_city), ' ') = 'sp')
  GROUP BY product_id)
ORDER BY units DESC, product_id LIMIT 5""")

ORACLE_SQL["churn_watchlist"] = (
    "SELECT customer_unique_id, customer_segment, total_spent, total_orders, days_since_last_order, churn_risk_level FROM ("
    + ORACLE_SQL["customer_value_segments"]
    + ") WHERE churn_risk_level IN ('high_churn_risk', 'medium_churn_risk')"
)

# Market analysis ---------------------------------------------------------------

_MONEY = "CAST(sum(CAST({} AS DECIMAL(38,6))) AS DOUBLE)"
_TIMES = {"year": "y", "quarter": "y, q", "month": "y, q, m"}
_PLACES = {"region": "r", "state": "r, s", "city": "r, s, c"}


def _level(time: str, place: str) -> str:
    kept = [c for c in f"{_TIMES.get(time, '')}, {_PLACES.get(place, '')}".split(", ") if c]
    columns = ", ".join(c if c in kept else f"NULL AS {c}" for c in "yqmrsc")
    grouped = f" GROUP BY {', '.join(kept)}" if kept else " HAVING count(*) > 0"
    return (
        f"SELECT '{time}' AS time_level, '{place}' AS place_level, {columns}, count(DISTINCT order_id) AS orders, "
        f"count(DISTINCT customer_unique_id) AS customers, count(*) AS items, {_MONEY.format('price')} AS revenue FROM labelled{grouped}"
    )


ORACLE_SQL["sales_drilldown"] = with_ctes(*STAGING, FACT_CORE, """
labelled AS (
  SELECT *, year(order_date) AS y, 'Q' || quarter(order_date) AS q, month(order_date) AS m, customer_state AS s, customer_city AS c,
    CASE WHEN customer_state IN ('SP','RJ','MG','ES') THEN 'southeast' WHEN customer_state IN ('RS','SC','PR') THEN 'south'
         WHEN customer_state IN ('GO','MT','MS','DF') THEN 'center_west' WHEN customer_state IN ('AC','AM','AP','PA','RO','RR','TO') THEN 'north'
         WHEN customer_state IN ('BA','SE','AL','PE','PB','RN','CE','PI','MA') THEN 'northeast' ELSE 'unknown' END AS r
  FROM fact_core)""", body="SELECT time_level, place_level, y AS year, q AS quarter, m AS month, r AS region, s AS state, c AS city, orders, customers, items, revenue FROM ("
    + _union([_level(time, place) for time in ("all", *_TIMES) for place in ("country", *_PLACES)]) + ")")

ORACLE_SQL["seasonal_sales"] = with_ctes(*STAGING, FACT_CORE, body=f"""
SELECT *, revenue / active_days AS revenue_per_day FROM (
  SELECT year(order_date) AS year, 'Q' || quarter(order_date) AS quarter,
    CASE WHEN month(order_date) > 10 THEN 'peak_season' WHEN month(order_date) < 3 THEN 'post_holiday'
         WHEN month(order_date) IN (6, 7) THEN 'winter_season' ELSE 'regular_season' END AS season,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers, count(*) AS items,
    {_MONEY.format('price')} AS revenue, count(DISTINCT order_date) AS active_days
  FROM fact_core GROUP BY ALL)""")

ORACLE_SQL["marketplace_concentration"] = with_ctes(*STAGING, FACT_CORE, """
per_seller AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, seller_id, sum(CAST(price AS DECIMAL(28,2))) AS own FROM fact_core GROUP BY ALL HAVING own > 0),
summed AS (
  SELECT *, sum(own) OVER (PARTITION BY year_month) AS total,
    sum(own) OVER (PARTITION BY year_month ORDER BY own DESC, seller_id ROWS UNBOUNDED PRECEDING) AS so_far,
    row_number() OVER (PARTITION BY year_month ORDER BY own DESC, seller_id) AS place
  FROM per_seller)""", body="""
SELECT year_month, count(*) AS sellers, CAST(max(total) AS DOUBLE) AS revenue, CAST(max(own) AS DOUBLE) * 100 / CAST(max(total) AS DOUBLE) AS top_seller_share_pct,
  sum((CAST(own AS DOUBLE) / CAST(total AS DOUBLE)) ** 2) AS concentration_index, min(place) FILTER (so_far * 5 >= total * 4) AS sellers_for_80_pct
FROM summed GROUP BY year_month""")

ORACLE_SQL["products_bought_together"] = with_ctes(*STAGING, """
baskets AS (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE trim(product_id, ' ') <> ''),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)""", body="""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id GROUP BY 1, 2""")


def _latest(c: str) -> str:
    return f"max({parse_ts(c)})"


_DRIVERS = ("delivery_days", "days_after_estimate", "items", "order_value", "freight")

ORACLE_SQL["satisfaction_drivers"] = with_ctes(*STAGING, f"""
scored AS (
  SELECT t.*, b.items, b.order_value, b.freight, r.score, date_diff('day', CAST(purchased AS DATE), CAST(delivered AS DATE)) AS delivery_days,
    date_diff('day', CAST(estimated AS DATE), CAST(delivered AS DATE)) AS days_after_estimate
  FROM (SELECT order_id, {_latest('order_purchase_timestamp')} AS purchased, {_latest('order_delivered_customer_date')} AS delivered,
          {_latest('order_estimated_delivery_date')} AS estimated FROM order_headers GROUP BY 1) t
  JOIN (SELECT order_id, count(*) AS items, {_MONEY.format('price')} AS order_value, {_MONEY.format('freight_value')} AS freight FROM stg_order_items GROUP BY 1) b USING (order_id)
  JOIN (SELECT order_id, max(review_score) AS score FROM order_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY 1) r USING (order_id))""",
    body=_union([f"""
SELECT '{d}' AS driver, count({d}) AS orders,
  CASE WHEN count(DISTINCT {d}) > 1 AND count(DISTINCT score) FILTER ({d} IS NOT NULL) > 1 THEN corr({d}, score) END AS correlation,
  avg({d}) FILTER (score >= 4) AS avg_when_satisfied, avg({d}) FILTER (score <= 2) AS avg_when_dissatisfied FROM scored""" for d in _DRIVERS]))

ORACLE_SQL["freight_by_distance"] = with_ctes(*STAGING, """
points AS (
  SELECT prefix, avg(lat) AS lat, avg(lng) AS lng FROM (
    SELECT DISTINCT substr(lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0'), 1, 5) AS prefix, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat BETWEEN -35 AND 5 AND geolocation_lng BETWEEN -75 AND -30) GROUP BY 1),
far AS (
  SELECT i.*, CASE WHEN a.lat = b.lat AND a.lng = b.lng THEN 0
    ELSE 6371 * acos(sin(radians(a.lat)) * sin(radians(b.lat)) + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng - b.lng))) END AS km
  FROM stg_order_items i LEFT JOIN stg_orders o ON o.order_id = i.order_id LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
  LEFT JOIN stg_sellers s ON s.seller_id = i.seller_id LEFT JOIN points a ON a.prefix = c.customer_zip_code_prefix
  LEFT JOIN points b ON b.prefix = s.seller_zip_code_prefix)""", body="""
SELECT CAST(floor(km / 100) * 100 AS BIGINT) AS distance_from_km, count(*) AS items, count(DISTINCT order_id) AS orders, avg(freight_value) AS avg_freight,
  sum(freight_value) FILTER (price IS NOT NULL) * 100 / nullif(sum(price) FILTER (freight_value IS NOT NULL), 0) AS freight_to_price_pct
FROM far GROUP BY 1""")

ORACLE_SQL["underserved_markets"] = with_ctes(*STAGING, FACT_CORE, f"""
stated AS (
  SELECT upper(trim(customer_state, ' ')) AS customer_state, upper(trim(seller_state, ' ')) AS seller_state, product_category_name_english AS category, seller_id, price
  FROM fact_core)""", body=f"""
SELECT customer_state, category, count(*) AS items, {_MONEY.format('price')} AS revenue, count(*) FILTER (customer_state = seller_state) AS local_items,
  count(*) FILTER (customer_state = seller_state) * 100.0 / count(*) AS local_share_pct,
  coalesce(sum(price) FILTER ((customer_state = seller_state) IS NOT TRUE), 0) AS outside_revenue,
  (SELECT count(DISTINCT seller_id) FROM stated l WHERE l.seller_state = d.customer_state AND l.category IS NOT DISTINCT FROM d.category) AS local_sellers
FROM stated d GROUP BY customer_state, category""")

ORACLE_SQL["seller_dispatch_delays"] = with_ctes(*STAGING, f"""
handed AS (
  SELECT i.seller_id, date_diff('microsecond', CAST(i.shipping_limit_date AS TIMESTAMP), CAST(h.handover AS TIMESTAMP)) / 3600000000.0 AS hours
  FROM stg_order_items i LEFT JOIN (SELECT order_id, {_latest('order_delivered_carrier_date')} AS handover FROM order_headers GROUP BY 1) h ON h.order_id = i.order_id)""", body="""
SELECT seller_id, count(*) AS items, count(hours) AS dispatched_items, count(*) FILTER (hours > 0) AS late_items,
  count(*) FILTER (hours > 0) * 100.0 / nullif(count(hours), 0) AS late_pct, avg(hours) FILTER (hours > 0) AS avg_hours_late
FROM handed GROUP BY 1""")

ORACLE_SQL["daily_order_backlog"] = f"""
WITH open AS (
  SELECT CAST({_latest('order_purchase_timestamp')} AS DATE) AS p, CAST({_latest('order_approved_at')} AS DATE) AS a, CAST({_latest('order_delivered_carrier_date')} AS DATE) AS h,
    CAST({_latest('order_delivered_customer_date')} AS DATE) AS d, CAST({_latest('order_estimated_delivery_date')} AS DATE) AS e
  FROM order_headers GROUP BY order_id HAVING p IS NOT NULL AND count(*) FILTER (order_status IN ('canceled', 'unavailable')) = 0)
SELECT day, count(p) FILTER ((h <= day) IS NOT TRUE AND (a <= day) IS NOT TRUE) AS awaiting_approval,
  count(p) FILTER ((h <= day) IS NOT TRUE AND a <= day) AS awaiting_carrier, count(p) FILTER (h <= day) AS in_transit, count(p) FILTER (e < day) AS overdue
FROM (SELECT CAST(unnest(generate_series(DATE '2016-09-01', DATE '2018-10-31', INTERVAL 1 DAY)) AS DATE) AS day) LEFT JOIN open ON p <= day AND (d <= day) IS NOT TRUE
GROUP BY day"""

ORACLE_SQL["geolocation_state_shares"] = """
SELECT geolocation_state, count(*) AS row_count, count(DISTINCT geolocation_zip_code_prefix) AS prefix_count,
  round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS percentage
FROM geolocation WHERE geolocation_state IS NOT NULL GROUP BY 1"""

ORACLE_SQL["invalid_state_origins"] = f"""
SELECT data_source, state, city, count(*) AS invalid_count, round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS percentage_of_invalid,
  count(DISTINCT prefix) AS prefix_count, min(lat) AS min_lat, max(lat) AS max_lat, min(lng) AS min_lng, max(lng) AS max_lng
FROM (
  SELECT 'ORIGINAL_DATA' AS data_source, geolocation_state AS state, geolocation_city AS city, CAST(geolocation_zip_code_prefix AS VARCHAR) AS prefix,
    geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation
  UNION ALL
  SELECT 'ESTIMATED_COORDINATES', state, city, zip_code_prefix, NULL, NULL FROM ({ORACLE_SQL["missing_postal_locations"]}))
WHERE state IS NULL OR state NOT IN ({STATES26}) GROUP BY 1, 2, 3"""

# Planning ------------------------------------------------------------------------

ORACLE_SQL["seller_progression"] = with_ctes(*STAGING, FACT_CORE, SALES, """
dated AS (SELECT *, year(order_date) * 4 + quarter(order_date) - 1 AS sold_in FROM sales),
sized AS (
  SELECT q, seller_id, coalesce(sum(CAST(price AS DECIMAL(28,2))), 0) AS revenue, count(DISTINCT customer_id) AS customers
  FROM (SELECT unnest(generate_series(min(sold_in), max(sold_in))) AS q FROM dated) JOIN dated ON sold_in <= q GROUP BY ALL),
classed AS (
  SELECT *, CASE WHEN revenue >= 20000 AND customers >= 100 THEN 'enterprise_seller' WHEN revenue >= 10000 AND customers >= 50 THEN 'power_seller'
    WHEN revenue >= 5000 AND customers >= 25 THEN 'professional_seller' WHEN revenue >= 1000 AND customers >= 10 THEN 'regular_seller'
    WHEN revenue >= 500 AND customers >= 5 THEN 'small_seller' ELSE 'micro_seller' END AS segment FROM sized)""", body="""
SELECT (b.q // 4) || '-Q' || (b.q % 4 + 1) AS year_quarter, coalesce(a.segment, 'new') AS from_segment, b.segment AS to_segment, count(*) AS sellers
FROM classed b LEFT JOIN classed a ON a.seller_id = b.seller_id AND a.q = b.q - 1 GROUP BY ALL""")

ORACLE_SQL["regional_stock_demand"] = with_ctes(*STAGING, FACT_CORE, """
weekly AS (
  SELECT product_id, upper(trim(customer_state, ' ')) AS customer_state, order_date - CAST(dayofweek(order_date) AS INTEGER) AS week, count(*) AS sold FROM fact_core GROUP BY ALL),
demand AS (
  SELECT product_id, customer_state, CAST(sum(sold) AS BIGINT) AS units, count(*) AS weeks_sold, sum(sold) / (SELECT date_diff('day', min(week), max(week)) / 7 + 1 FROM weekly) AS mean,
    list(sold) AS solds, max(sold) AS peak_units FROM weekly GROUP BY ALL)""", body="""
SELECT product_id, customer_state, units, weeks_sold, mean AS avg_weekly_units,
  sqrt((list_sum(list_transform(solds, lambda x: (x - mean) ** 2)) + (units / mean - weeks_sold) * mean ** 2) / (units / mean)) AS weekly_deviation, peak_units,
  (SELECT min(week) FROM weekly w WHERE w.product_id = d.product_id AND w.customer_state IS NOT DISTINCT FROM d.customer_state AND sold = peak_units) AS peak_week
FROM demand d""")

_WORDS = "coalesce(regexp_extract_all(lower(nfc_normalize({})), '\\p{{L}}[\\p{{L}}\\p{{M}}]*'), [])"

ORACLE_SQL["review_terms"] = f"""
SELECT word, count(*) AS reviews, avg(review_score) AS avg_score, count(*) FILTER (review_score >= 4) AS satisfied_reviews, count(*) FILTER (review_score <= 2) AS dissatisfied_reviews
FROM (SELECT review_score, unnest(list_distinct(list_concat({_WORDS.format('review_comment_title')}, {_WORDS.format('review_comment_message')}))) AS word
      FROM (SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message FROM order_reviews WHERE review_score BETWEEN 1 AND 5))
GROUP BY word"""

ORACLE_SQL["product_recommendations"] = with_ctes(*STAGING, """
baskets AS (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE trim(product_id, ' ') <> ''),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
has AS (
  SELECT DISTINCT c.customer_unique_id, b.product_id FROM baskets b JOIN (SELECT order_id, min(customer_id) AS customer_id FROM order_headers GROUP BY 1) o USING (order_id)
  JOIN stg_customers c ON c.customer_id = o.customer_id AND c.customer_unique_id IS NOT NULL),
scored AS (
  SELECT h.customer_unique_id, p.b AS product_id, max(p.n / s.n) AS score FROM has h JOIN pairs p ON p.a = h.product_id JOIN sold s ON s.product_id = p.a GROUP BY ALL)""", body="""
SELECT customer_unique_id, row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, n DESC, product_id) AS rank, product_id, score
FROM scored JOIN sold USING (product_id) ANTI JOIN has USING (customer_unique_id, product_id) QUALIFY rank <= 5""")
