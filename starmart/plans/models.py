"""Learned models over the star: lateness, delivery time, category demand and delivery hubs.

Features are built with DataFrame joins and aggregates; training and scoring
are Spark ML estimators, distributed over the partitions.  Models and their
test metrics are written under the job's folder so later runs can score with
them.  Only facts known at purchase time are used as features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import fractional_days_between, month_start
from starmart.functions.geo import haversine_km
from starmart.functions.numbers import as_money
from starmart.plans.inputs import buyer_columns, delay_days, lines, once
from starmart.plans.star import DEFAULT_CATEGORY, zip_centroids
from starmart.sources.tables import checkpointed, read_raw, work_root

# Orders purchased before this day train the models; later ones test them.
TRAIN_UNTIL = dt.date(2023, 7, 1)
# Trailing months used to fit each category's demand trend.
TREND_MONTHS = 12
# Number of regional delivery hubs.
N_HUBS = 12

_CATEGORICAL = ["customer_state", "seller_state"]
_NUMERIC = ["lead_days", "purchase_dow", "purchase_month", "purchase_hour", "n_lines", "n_sellers",
            "price_total", "freight_total", "freight_share", "weight_total_g", "longest_side_cm", "distance_km",
            "customer_lat", "customer_lng", "seller_lat", "seller_lng", "same_state"]


def order_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct order: label inputs and features known at purchase time."""
    orders = once(spark, root, "purchases", ["order_id", "customer_id", "order_purchase_timestamp",
                                              "order_estimated_delivery_date", "order_delivered_customer_date"])
    buyers = buyer_columns(spark, root, ["customer_state", "customer_zip_code_prefix"])
    sellers = once(spark, root, "sellers", ["seller_id", "seller_state", "seller_zip_code_prefix"])
    # One row per prefix, used for both customers and sellers: materialised once.
    centres = checkpointed(zip_centroids(read_raw(spark, root, "geolocation")).where(F.col("zip_code").isNotNull()))
    sides = [F.col(f"product_{side}_cm").cast("double") for side in ("length", "height", "width")]
    products = once(spark, root, "products", ["product_id", "product_weight_g", "product_length_cm", "product_height_cm",
                                              "product_width_cm"]).select(
        "product_id", F.col("product_weight_g").cast("double").alias("weight_g"), F.greatest(*sides).alias("side_cm"))
    li = (lines(spark, root, ["product_id", "seller_id", "price", "freight_value"])
          .join(products, "product_id", "left")
          .join(sellers, "seller_id", "left")
          .join(centres.select(F.col("zip_code").alias("seller_zip_code_prefix"),
                               F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")),
                "seller_zip_code_prefix", "left"))
    per_order = li.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("seller_id").alias("n_sellers"),
        F.sum(as_money("price")).cast("double").alias("price_total"),
        F.sum(as_money("freight_value")).cast("double").alias("freight_total"),
        F.sum("weight_g").alias("weight_total_g"), F.max("side_cm").alias("longest_side_cm"),
        F.min("seller_state").alias("seller_state"),
        F.avg("s_lat").alias("seller_lat"), F.avg("s_lng").alias("seller_lng"))
    t = F.col("order_purchase_timestamp")
    base = (orders.join(buyers, "customer_id", "left")
            .join(centres.select(F.col("zip_code").alias("customer_zip_code_prefix"),
                                 F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng")),
                  "customer_zip_code_prefix", "left")
            .join(per_order, "order_id", "left"))
    return base.select(
        "order_id", "order_purchase_timestamp",
        delay_days().alias("delivery_delay_days"),
        fractional_days_between("order_delivered_customer_date", t).alias("delivery_days"),
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date(t)).cast("double").alias("lead_days"),
        F.dayofweek(t).cast("double").alias("purchase_dow"),
        F.month(t).cast("double").alias("purchase_month"),
        F.hour(t).cast("double").alias("purchase_hour"),
        F.coalesce("n_lines", F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce("n_sellers", F.lit(0)).cast("double").alias("n_sellers"),
        F.coalesce("price_total", F.lit(0.0)).alias("price_total"),
        F.coalesce("freight_total", F.lit(0.0)).alias("freight_total"),
        F.coalesce(F.col("freight_total") / F.when(F.col("price_total") > 0, F.col("price_total")),
                   F.lit(0.0)).alias("freight_share"),
        F.coalesce("weight_total_g", F.lit(0.0)).alias("weight_total_g"),
        F.coalesce("longest_side_cm", F.lit(0.0)).alias("longest_side_cm"),
        F.coalesce(haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
                   F.lit(-1.0)).alias("distance_km"),
        F.coalesce("customer_lat", F.lit(0.0)).alias("customer_lat"),
        F.coalesce("customer_lng", F.lit(0.0)).alias("customer_lng"),
        F.coalesce("seller_lat", F.lit(0.0)).alias("seller_lat"),
        F.coalesce("seller_lng", F.lit(0.0)).alias("seller_lng"),
        F.coalesce((F.col("customer_state") == F.col("seller_state")).cast("double"), F.lit(0.0))
        .alias("same_state"))


def _feature_stages() -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in _CATEGORICAL]
    vec = VectorAssembler(inputCols=[f"{c}_idx" for c in _CATEGORICAL] + _NUMERIC, outputCol="features")
    return [*idx, vec]


def _split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    before = F.col("order_purchase_timestamp") < F.lit(TRAIN_UNTIL).cast("timestamp_ntz")
    return features.where(before), features.where(~before)


def save_metrics(spark: SparkSession, path: str, metrics: dict[str, float]) -> None:
    spark.createDataFrame([(k, float(v)) for k, v in metrics.items()], "metric string, value double") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def train_late_delivery(train: DataFrame) -> PipelineModel:
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, stepSize=0.1,
                        maxBins=64, seed=7)
    return Pipeline(stages=[*_feature_stages(), gbt]).fit(train)


def late_delivery_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train on orders before the cut-off; score later delivered orders with p_late.

    The fitted pipeline and the test AUC are written under the job's folder.
    """
    out = work_root(spark, "late_delivery_model")
    feats = checkpointed(order_features(spark, root).where(F.col("delivery_delay_days").isNotNull())
                         .withColumn("label", (F.col("delivery_delay_days") > 0).cast("double")))
    train, test = _split(feats)
    model = train_late_delivery(train)
    model.write().overwrite().save(f"{out}/model")
    scored = checkpointed(model.transform(test).select(
        "order_id", "label", vector_to_array("probability")[1].alias("p_late")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_late",
                                        metricName="areaUnderROC").evaluate(scored)
    save_metrics(spark, f"{out}/metrics", {"test_auc": auc})
    return scored.select("order_id", "p_late")


def score_late_delivery(model_path: str, features: DataFrame) -> DataFrame:
    """Score new orders with a saved lateness model."""
    model = PipelineModel.load(model_path)
    return model.transform(features).select(
        "order_id", vector_to_array("probability")[1].alias("p_late"))


def delivery_time_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted days from purchase to delivery for every order, trained on earlier deliveries.

    Returns ``order_id, predicted_days, actual_days, in_test``; test RMSE and
    MAE are written with the model.
    """
    out = work_root(spark, "delivery_time_model")
    feats = checkpointed(order_features(spark, root))
    train, test = _split(feats.where(F.col("delivery_days").isNotNull()))
    # Absolute loss: the long tail of very late deliveries does not drag the fit.
    gbt = GBTRegressor(labelCol="delivery_days", featuresCol="features", lossType="absolute", maxIter=20,
                       maxDepth=4, maxBins=64, minInstancesPerNode=10, seed=7)
    model = Pipeline(stages=[*_feature_stages(), gbt]).fit(train)
    model.write().overwrite().save(f"{out}/model")
    pred = checkpointed(model.transform(feats).select(
        "order_id", F.col("prediction").alias("predicted_days"), F.col("delivery_days").alias("actual_days"),
        (F.col("order_purchase_timestamp") >= F.lit(TRAIN_UNTIL).cast("timestamp_ntz")).alias("in_test")))
    held = pred.where(F.col("in_test") & F.col("actual_days").isNotNull())
    ev = RegressionEvaluator(labelCol="actual_days", predictionCol="predicted_days")
    save_metrics(spark, f"{out}/metrics", {"test_rmse": ev.evaluate(held, {ev.metricName: "rmse"}),
                                            "test_mae": ev.evaluate(held, {ev.metricName: "mae"})})
    return pred


def monthly_category_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines per product category and calendar month of purchase."""
    orders = once(spark, root, "purchases", ["order_id", "order_purchase_timestamp"]).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"))
    cats = once(spark, root, "products", ["product_id", "product_category_name"])
    li = (lines(spark, root, ["product_id"]).join(orders, "order_id").join(cats, "product_id", "left")
          .select("month", F.coalesce("product_category_name", F.lit(DEFAULT_CATEGORY)).alias("category_name")))
    return li.groupBy("category_name", "month").agg(F.count(F.lit(1)).alias("n_lines"))


def category_demand_forecast_job(spark: SparkSession, root: str, months: int = TREND_MONTHS) -> DataFrame:
    """Next-month order lines per category from a least-squares trend over the trailing months.

    Months without lines count as zero, so a category that has not sold for long
    is forecast at zero.  The sums over the window need only the
    months that have lines (the sums of t and t^2 are fixed), so no
    category-by-month grid is built.  Returns the forecast month, the forecast,
    the trend per month, the last observed month's lines, and a one-month
    backtest: the forecast the same method makes for the last month from the
    months before it, with its error.
    """
    # One row per category and month, materialised once for the scalar and the fit.
    m = checkpointed(monthly_category_lines(spark, root))
    last = m.agg(F.max("month").alias("last")).first()["last"]
    if last is None:
        return spark.createDataFrame([], "category_name string, month date, forecast_lines double, "
                                         "trend_per_month double, last_month_lines bigint, "
                                         "backtest_forecast double, backtest_error double")
    k = months
    st, stt = k * (k + 1) / 2.0, k * (k + 1) * (2 * k + 1) / 6.0
    # t = 1 .. k over the trailing window ending at the last month (t1) or the month before (t0).
    t1 = F.lit(k) - F.months_between(F.lit(last), F.col("month")).cast("int")
    t0 = t1 + 1
    in1, in0 = (t1 >= 1) & (t1 <= k), (t0 >= 1) & (t0 <= k)
    sums = m.groupBy("category_name").agg(
        F.sum(F.when(in1, F.col("n_lines")).otherwise(0)).cast("double").alias("sy"),
        F.sum(F.when(in1, t1 * F.col("n_lines")).otherwise(0)).cast("double").alias("sty"),
        F.sum(F.when(in0, F.col("n_lines")).otherwise(0)).cast("double").alias("sy0"),
        F.sum(F.when(in0, t0 * F.col("n_lines")).otherwise(0)).cast("double").alias("sty0"),
        F.sum(F.when(t1 == k, F.col("n_lines")).otherwise(0)).cast("bigint").alias("last_month_lines"))

    def fit(sy: str, sty: str):
        slope = (F.lit(k) * F.col(sty) - F.lit(st) * F.col(sy)) / F.lit(k * stt - st * st)
        intercept = (F.col(sy) - slope * F.lit(st)) / F.lit(k)
        return slope, F.greatest(F.lit(0.0), intercept + slope * F.lit(k + 1))

    slope, forecast = fit("sy", "sty")
    _, backtest = fit("sy0", "sty0")
    return sums.select("category_name", F.add_months(F.lit(last), 1).alias("month"),
                       forecast.alias("forecast_lines"), slope.alias("trend_per_month"), "last_month_lines",
                       backtest.alias("backtest_forecast"),
                       (backtest - F.col("last_month_lines")).alias("backtest_error"))


def _unit_xyz(lat: str, lng: str) -> list:
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lng))
    return [(F.cos(la) * F.cos(lo)).alias("x"), (F.cos(la) * F.sin(lo)).alias("y"), F.sin(la).alias("z")]


def delivery_hub_clusters_job(spark: SparkSession, root: str, k: int = N_HUBS) -> DataFrame:
    """Weighted k-means of customer postal-prefix centres into ``k`` regional hubs.

    Centres are placed on the unit sphere so that clustering follows
    great-circle geometry; each prefix weighs as many as its orders.  Returns
    each prefix with its hub, the hub's centre and the distance to it.
    """
    orders = once(spark, root, "purchases", ["order_id", "customer_id"])
    buyers = buyer_columns(spark, root, ["customer_zip_code_prefix"])
    volume = (orders.join(buyers, "customer_id").groupBy(F.col("customer_zip_code_prefix").alias("zip_code"))
              .agg(F.count(F.lit(1)).cast("double").alias("n_orders")))
    centres = zip_centroids(read_raw(spark, root, "geolocation")).where(
        F.col("zip_code").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    pts = centres.join(volume, "zip_code").select("zip_code", "lat", "lng", "n_orders", *_unit_xyz("lat", "lng"))
    pts = checkpointed(VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts))
    model = KMeans(k=k, seed=11, weightCol="n_orders", maxIter=50).fit(pts)
    out = work_root(spark, "delivery_hub_clusters")
    model.write().overwrite().save(f"{out}/model")
    hubs = spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(model.clusterCenters())],
        "hub_id int, hx double, hy double, hz double")
    hubs = hubs.select("hub_id", F.degrees(F.asin(F.col("hz") / F.sqrt(F.col("hx") ** 2 + F.col("hy") ** 2
                                                                          + F.col("hz") ** 2))).alias("hub_lat"),
                       F.degrees(F.atan2("hy", "hx")).alias("hub_lng"))
    assigned = model.transform(pts).select("zip_code", "lat", "lng", F.col("n_orders").cast("bigint").alias("n_orders"),
                                           F.col("prediction").alias("hub_id"))
    return (assigned.join(F.broadcast(hubs), "hub_id")
            .select("zip_code", "hub_id", "hub_lat", "hub_lng", "n_orders",
                    haversine_km("lat", "lng", "hub_lat", "hub_lng").alias("distance_to_hub_km")))
