"""Learned models: held-out accuracy, score ranges, and the demand trend against numpy."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.plans import models
from tests.conftest import data_root
from tests.oracle import duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_late_delivery_auc_on_later_orders(spark, sf):
    root = data_root(sf)
    scored = models.late_delivery_model_job(spark, root)
    _, truth = duck("""WITH o AS (SELECT DISTINCT * FROM purchases)
                       SELECT order_id, CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                              CAST(order_delivered_customer_date AS DATE)) > 0 AS DOUBLE)
                       FROM o WHERE order_delivered_customer_date IS NOT NULL
                         AND order_purchase_timestamp >= TIMESTAMP '2023-07-01'""", root)
    got = {r.order_id: r.p_late for r in scored.collect()}
    assert set(got) == {o for o, _ in truth}
    assert all(0.0 <= p <= 1.0 for p in got.values())
    labels = spark.createDataFrame(truth, "order_id string, label double")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_late").evaluate(
        scored.join(labels, "order_id"))
    assert auc >= 0.75


def test_delivery_time_model_beats_constant_median_on_later_orders(spark):
    root = data_root("sf0.01")
    pred = models.delivery_time_model_job(spark, root)
    held = pred.where(F.col("in_test") & F.col("actual_days").isNotNull()).toPandas()
    train = pred.where(~F.col("in_test") & F.col("actual_days").isNotNull()).toPandas()
    mae = np.mean(np.abs(held.predicted_days - held.actual_days))
    base = np.mean(np.abs(np.median(train.actual_days) - held.actual_days))
    assert mae < base
    assert pred.select("order_id").distinct().count() == pred.count()


def test_demand_trend_matches_least_squares(spark):
    root = data_root("sf0.01")
    got = {r.category_name: r for r in models.category_demand_forecast_job(spark, root).collect()}
    monthly = models.monthly_category_lines(spark, root).toPandas()
    last = monthly.month.max()
    months = [(last.year * 12 + last.month - 1 - i) for i in range(models.TREND_MONTHS)][::-1]
    for cat, grp in monthly.groupby("category_name"):
        by = {m.year * 12 + m.month - 1: n for m, n in zip(grp.month, grp.n_lines)}
        y = np.array([by.get(m, 0) for m in months], dtype=float)
        slope, intercept = np.polyfit(np.arange(1, len(y) + 1), y, 1)
        assert got[cat].trend_per_month == pytest.approx(slope, abs=1e-9)
        assert got[cat].forecast_lines == pytest.approx(max(0.0, intercept + slope * (len(y) + 1)), abs=1e-9)
        y0 = np.array([by.get(m - 1, 0) for m in months], dtype=float)
        s0, i0 = np.polyfit(np.arange(1, len(y0) + 1), y0, 1)
        assert got[cat].backtest_forecast == pytest.approx(max(0.0, i0 + s0 * (len(y0) + 1)), abs=1e-9)
        assert got[cat].backtest_error == pytest.approx(got[cat].backtest_forecast - y[-1], abs=1e-9)


def test_hub_clusters_assign_every_located_prefix(spark):
    root = data_root("sf0.01")
    hubs = models.delivery_hub_clusters_job(spark, root)
    rows = hubs.collect()
    assert len({r.zip_code for r in rows}) == len(rows)
    assert len({r.hub_id for r in rows}) <= models.N_HUBS
    assert all(r.distance_to_hub_km >= 0 for r in rows)


def test_hub_assignment_is_nearest_centre(spark):
    import math

    root = data_root("sf0.01")
    rows = models.delivery_hub_clusters_job(spark, root).collect()
    hubs = {r.hub_id: (r.hub_lat, r.hub_lng) for r in rows}

    def xyz(lat, lng):
        la, lo = math.radians(lat), math.radians(lng)
        return (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))

    centres = {h: xyz(*p) for h, p in hubs.items()}
    _, pts = duck(
        """SELECT geolocation_zip_code_prefix, AVG(geolocation_lat), AVG(geolocation_lng) FROM geolocation
           WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1""", root)
    where = {z: (la, lo) for z, la, lo in pts}
    for r in rows:
        p = xyz(*where[r.zip_code])
        d = {h: sum((a - b) ** 2 for a, b in zip(p, c)) for h, c in centres.items()}
        assert d[r.hub_id] <= min(d.values()) + 1e-9
