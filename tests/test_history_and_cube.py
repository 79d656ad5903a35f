"""Customer history, the sales cube and review queries against SQL and small made-up rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.operators.runs import unbroken_runs
from starmart.plans import cube, customers, reviews
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (customers.dim_customers_history_job, customers.DIM_CUSTOMERS_HISTORY_SQL),
    (cube.dashboard_sales_cube_job, cube.DASHBOARD_SALES_CUBE_SQL),
    (reviews.review_score_by_delay_job, reviews.REVIEW_SCORE_BY_DELAY_SQL),
], ids=["history", "cube", "scores"])
def test_matches_reference_sql(spark, job, sql, sf):
    assert_matches(job(spark, data_root(sf)), sql, data_root(sf), rel=1e-8)


def test_runs_with_returns_and_ties(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice("ab"), t // 3, i, rnd.choice([1, 1, 2, None]), t // 40)
            for i, t in enumerate(sorted(rnd.randrange(200) for _ in range(300)))]
    want, last = [], {}
    for g, t, i, v, _ in rows:
        if g in last and last[g][2] == v:
            last[g][3] += 1
        else:
            last[g] = [g, i, v, 1]
            want.append(last[g])
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, t int, i int, v int, slice int")
    for slices in (None, "slice"):
        got = unbroken_runs(df, ["g"], ["t", "i"], "v", "n", slices).select("g", "i", "v", "n").collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_low_reviews_are_predicted_from_earlier_facts(spark):
    root = data_root("sf0.01")
    scored = reviews.low_review_model_job(spark, root)
    stars = spark.read.parquet(os.path.join(root, "order_reviews.parquet")).distinct()
    later = stars.where("review_score IS NOT NULL AND review_creation_date >= '2023-07-01'")
    joined = scored.join(later, ["review_id", "order_id"]).withColumn("label", (F.col("review_score") <= 2).cast("double"))
    assert joined.count() == scored.count() and scored.where("p_low NOT BETWEEN 0 AND 1").isEmpty()
    assert BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_low").evaluate(joined) >= 0.68


def test_later_dates_cannot_change_a_feature(spark):
    day = dt.datetime(2023, 5, 10)
    columns = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
               "order_estimated_delivery_date"]

    def features(delivered):
        orders = spark.createDataFrame(
            [("o", day - dt.timedelta(9), day - dt.timedelta(8), day + dt.timedelta(hours=1), delivered, day - dt.timedelta(2))],
            "order_id string, " + ", ".join(f"{c} timestamp_ntz" for c in columns))
        made = spark.createDataFrame([("r", "o", day)], "review_id string, order_id string, review_creation_date timestamp_ntz")
        items = spark.createDataFrame([("o", "s", day, "5.00", None)],
                                      "order_id string, seller_id string, shipping_limit_date timestamp_ntz, price string, "
                                      "freight_value string")
        return tuple(reviews.review_features(made, orders, items).first())

    assert features(None) == features(day) == features(day + dt.timedelta(30))
    assert features(None) != features(day - dt.timedelta(1))
