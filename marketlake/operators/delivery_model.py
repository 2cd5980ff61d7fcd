"""Delivery-time model: learn calendar days from purchase to delivery from
facts known at purchase, and predict it for every order.

Features per order: buyer and seller states, the great-circle distance
between their postal points and the buyer's position (basket and calendar
figures are also derived, for analysis). The
learner is Spark ML's gradient-boosted trees with absolute-error loss,
trained on the labelled orders outside the holdout (order ids ending in
'f'), with a fixed seed and a fixed order of rows, so reruns agree.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.locations import one_point_per_prefix

# Inputs of the learner: buyer and main seller state, the distance between
# their postal points and the buyer's position. Basket and calendar
# features are kept in the feature table for analysis; on this data they
# add noise rather than accuracy.
CATEGORICAL = ("customer_state", "seller_state")
MODEL_NUMERIC = ("distance_km", "customer_lat", "customer_lng")
NUMERIC = (
    "customer_region",
    "seller_region",
    "distance_km",
    "same_state",
    "items",
    "sellers",
    "total_weight",
    "max_volume",
    "total_price",
    "total_freight",
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "customer_lat",
    "customer_lng",
    "seller_lat",
    "seller_lng",
)


TRAINING_PARTITIONS = 64
# Training rows beyond this number add time, not accuracy.
MAX_TRAINING_ROWS = 1_000_000


def _haversine_km(lat1, lng1, lat2, lng2):
    r = F.lit(6371.0)
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * r * F.asin(F.sqrt(a))


def delivery_labels(stg_orders: DataFrame) -> DataFrame:
    """Calendar days from purchase to delivery for delivered orders."""
    days = F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts")).cast("double")
    return stg_orders.where((F.col("order_status") == "delivered")).select("order_id", days.alias("label")).where(
        F.col("label").isNotNull()
    )


def purchase_features(layers) -> DataFrame:
    """One feature row per staged order with a parsed purchase time."""
    orders = layers.stg_orders.where(F.col("purchase_ts").isNotNull() & F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "purchase_ts"
    )
    geo = one_point_per_prefix(layers.stg_geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("zip"), F.round("geolocation_lat", 4).alias("lat"),
        F.round("geolocation_lng", 4).alias("lng"),
    )
    cust = layers.stg_customers.select(
        "customer_id", F.upper(F.trim("customer_state")).alias("customer_state"),
        F.col("customer_zip_code_prefix").alias("czip"),
    )
    sellers = layers.stg_sellers.select(
        "seller_id", F.upper(F.trim("seller_state")).alias("seller_state"), F.col("seller_zip_code_prefix").alias("szip")
    )
    products = layers.stg_products.select(
        "product_id", "product_category_name", "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume"),
    )
    items = (
        layers.stg_order_items.select("order_id", "product_id", "seller_id", "price", "freight_value")
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
    )
    basket = items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("items"),
        F.countDistinct("seller_id").cast("double").alias("sellers"),
        F.sum("product_weight_g").cast("double").alias("total_weight"),
        F.max("volume").cast("double").alias("max_volume"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        # The main seller and category: those of the priciest item.
        F.max(F.struct(F.col("price"), F.col("seller_state"), F.col("szip"), F.col("product_category_name"))).alias("top"),
    )
    cgeo = geo.select(F.col("zip").alias("czip"), F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng"))
    sgeo = geo.select(F.col("zip").alias("szip"), F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))
    df = (
        orders.join(cust, "customer_id", "left")
        .join(basket, "order_id", "left")
        .select(
            "*",
            F.col("top.seller_state").alias("seller_state"),
            F.col("top.szip").alias("szip"),
            F.col("top.product_category_name").alias("main_category"),
        )
        .drop("top")
        .join(cgeo, "czip", "left")
        .join(sgeo, "szip", "left")
    )
    return df.select(
        "order_id",
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        F.coalesce("main_category", F.lit("?")).alias("main_category"),
        (F.col("czip").cast("double") / 1000).cast("int").cast("double").alias("customer_region"),
        (F.col("szip").cast("double") / 1000).cast("int").cast("double").alias("seller_region"),
        _haversine_km(F.col("customer_lat"), F.col("customer_lng"), F.col("seller_lat"), F.col("seller_lng")).cast("decimal(12,3)").cast("double").alias("distance_km"),
        (F.col("customer_state") == F.col("seller_state")).cast("double").alias("same_state"),
        "items",
        "sellers",
        "total_weight",
        "max_volume",
        "total_price",
        "total_freight",
        F.month("purchase_ts").cast("double").alias("purchase_month"),
        F.dayofweek("purchase_ts").cast("double").alias("purchase_dow"),
        F.hour("purchase_ts").cast("double").alias("purchase_hour"),
        "customer_lat",
        "customer_lng",
        "seller_lat",
        "seller_lng",
    ).fillna(-1.0, subset=list(NUMERIC))


def in_holdout(order_id="order_id"):
    return F.coalesce(F.col(order_id).endswith("f"), F.lit(False))


def fit_delivery_model(train: DataFrame, seed: int = 42, max_iter: int = 30, max_depth: int = 4):
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=[f"{c}_ix" for c in CATEGORICAL] + list(MODEL_NUMERIC), outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", lossType="absolute", maxIter=max_iter, maxDepth=max_depth,
        minInstancesPerNode=10, maxBins=64, stepSize=0.1, seed=seed,
    )
    # The learner samples rows by their place to choose split points. A fixed
    # number of hash partitions, each sorted, gives every row the same place.
    ordered = train.repartition(TRAINING_PARTITIONS, "order_id").sortWithinPartitions("order_id")
    return Pipeline(stages=[*indexers, assembler, gbt]).fit(ordered)


def delivery_days_model(layers) -> tuple[DataFrame, DataFrame]:
    """Predictions for every order with a purchase time, and an evaluation
    of holdout error against the train-mean baseline."""
    features = purchase_features(layers)
    labels = delivery_labels(layers.stg_orders)
    labelled = features.join(labels, "order_id", "inner")
    train = labelled.where(~in_holdout())
    share = MAX_TRAINING_ROWS / max(train.count(), 1)
    model = fit_delivery_model(train.where(F.pmod(F.xxhash64("order_id"), F.lit(1_000_000)) < share * 1_000_000))
    scored = model.transform(features)
    predictions = scored.select(
        "order_id",
        F.greatest(F.coalesce(F.col("prediction"), F.lit(0.0)), F.lit(0.0)).alias("predicted_days"),
        in_holdout().alias("in_holdout"),
    )
    mean_label = train.agg(F.avg("label").alias("_mean"))
    holdout = predictions.where("in_holdout").join(labels, "order_id", "inner").crossJoin(F.broadcast(mean_label))
    report = holdout.agg(
        F.count(F.lit(1)).alias("holdout_orders"),
        F.avg(F.abs(F.col("predicted_days") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("_mean") - F.col("label"))).alias("baseline_mae"),
    ).withColumn("mae_ratio", F.col("model_mae") / F.col("baseline_mae"))
    return predictions, report
