"""Review scores: how they follow delays, and which orders will get a poor one."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import fractional_days_between
from starmart.functions.numbers import as_money
from starmart.plans.inputs import lines, once, orders_with_delay
from starmart.plans.models import save_metrics
from starmart.sources.tables import checkpointed, work_root

# Reviews made before this day train the model; later ones test it.
TRAIN_UNTIL = dt.date(2023, 7, 1)
# Scores that count as low.
LOW_SCORES = (1, 2)


def _scored_reviews(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return once(spark, root, "order_reviews", ["review_score", *extra]).where(F.col("review_score").isNotNull())


def review_score_by_delay_job(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, mean score and share of low scores per band of delivery delay."""
    delay = F.col("delay")
    band = (F.when(delay.isNull(), "undelivered").when(delay < 0, "early").when(delay == 0, "on_day")
            .when(delay <= 7, "week_late").otherwise("later"))
    return (_scored_reviews(spark, root).join(orders_with_delay(spark, root), "order_id").groupBy(band.alias("delay_band"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("review_score").alias("avg_score"),
                 F.avg(F.col("review_score").isin(*LOW_SCORES).cast("int")).alias("low_share")))


REVIEW_SCORE_BY_DELAY_SQL = """
WITH o AS (SELECT DISTINCT order_id, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                               CAST(order_delivered_customer_date AS DATE)) AS delay FROM purchases),
r AS (SELECT review_score, CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_day' WHEN delay <= 7 THEN 'week_late'
                                WHEN delay > 7 THEN 'later' ELSE 'undelivered' END AS delay_band
      FROM (SELECT DISTINCT * FROM order_reviews) JOIN o USING (order_id) WHERE review_score IS NOT NULL)
SELECT delay_band, COUNT(*) AS n_reviews, AVG(review_score) AS avg_score,
       COUNT(*) FILTER (WHERE review_score <= 2) / COUNT(*) AS low_share
FROM r GROUP BY 1
"""


def review_features(reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per review and order with what was known when the review was made.

    An approval, hand-over or delivery on or after that moment counts as not yet
    happened, so later dates cannot change a feature.  The order's status is not used.
    """
    at = F.col("review_creation_date")

    def known(c: str) -> Column:
        return F.when(F.col(c) < at, F.col(c))

    def days(end: Column | str, start: Column | str) -> Column:
        return F.coalesce(fractional_days_between(end, start), F.lit(-1000.0))      # far from any real value

    delivered, handed_over = known("order_delivered_customer_date"), known("order_delivered_carrier_date")
    promised, bought = F.col("order_estimated_delivery_date"), F.col("order_purchase_timestamp")
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"), F.countDistinct("seller_id").cast("double").alias("n_sellers"),
        F.sum(as_money("price")).cast("double").alias("price"), F.sum(as_money("freight_value")).cast("double").alias("freight"),
        F.max("shipping_limit_date").alias("ship_by"))
    features = {
        "late_days": days(delivered, promised), "delivery_days": days(delivered, bought),
        "overdue_days": F.when(delivered.isNull(), days(at, promised)).otherwise(-1000.0),
        "waited_days": days(at, bought), "approval_days": days(known("order_approved_at"), bought),
        "handover_days": days(handed_over, bought), "handover_late_days": days(handed_over, "ship_by"),
        "promised_days": days(promised, bought), "since_delivery_days": days(at, delivered),
        **{c: F.coalesce(c, F.lit(0.0)) for c in ("n_lines", "n_sellers", "price", "freight")}}
    return reviews.join(orders, "order_id").join(per_order, "order_id", "left").select(
        *reviews.columns, F.array(*features.values()).alias("values")).select(
        *reviews.columns, *[F.col("values")[i].alias(name) for i, name in enumerate(features)])


def train_low_review(train: DataFrame, features: list[str]) -> PipelineModel:
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, stepSize=0.1, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), gbt]).fit(train)


def low_review_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train on reviews before the cut-off; later ones get ``p_low``, how likely their score is low.

    The fitted pipeline and the test AUC are written under the job's folder.
    """
    out = work_root(spark, "low_review_model")
    reviews = _scored_reviews(spark, root, ("review_creation_date",)).select(
        "review_id", "order_id", "review_creation_date", F.col("review_score").isin(*LOW_SCORES).cast("double").alias("label"))
    orders = once(spark, root, "purchases", [
        "order_id", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"])
    items = lines(spark, root, ["seller_id", "shipping_limit_date", "price", "freight_value"])
    rows = checkpointed(review_features(reviews, orders, items))
    early = F.col("review_creation_date") < F.lit(TRAIN_UNTIL).cast("timestamp_ntz")
    model = train_low_review(rows.where(early), [c for c in rows.columns if c not in reviews.columns])
    model.write().overwrite().save(f"{out}/model")
    scored = checkpointed(model.transform(rows.where(~early)).select(
        "review_id", "order_id", "label", vector_to_array("probability")[1].alias("p_low")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_low").evaluate(scored)
    save_metrics(spark, f"{out}/metrics", {"test_auc": auc})
    return scored.drop("label")
