"""Small helpers for models that are fitted on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[tuple[str, int]], float]:
    """``(text, label)`` of at most ``per_class`` labelled rows of each class, and the share of label 1 in all.

    Rows are chosen by a hash, repeated ones once.  Rows with a null id, text or label
    are not used for fitting.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1)).groupBy("id").agg(F.min("label").alias("label")))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
             .where(F.col("text").isNotNull()))
    texts = texts.withColumn("pick", F.xxhash64("id", "text"))
    # Only ids and hashes are joined and sorted; the few chosen texts are fetched by a second scan.
    rows = texts.select("id", "pick").join(known, "id")
    share = rows.agg(F.avg("label")).first()[0]
    ones, zeros = (rows.where(F.col("label") == label).distinct().orderBy("pick", "id").limit(per_class) for label in (1, 0))
    chosen = texts.join(F.broadcast(zeros.union(ones)), ["id", "pick"]).groupBy("label", "pick", "id").agg(
        F.min("text").alias("text"))
    return [(r.text, r.label) for r in sorted(chosen.collect(), key=lambda r: (r.label, r.pick, r.text))], share or 0.0


def log_odds(share: float) -> float:
    share = min(max(share, 1e-9), 1 - 1e-9)
    return float(np.log(share / (1 - share)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the intercept first (Newton's method)."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_lasso(table: np.ndarray, penalty: float, steps: int = 5000) -> np.ndarray:
    """Weights of a lasso-penalised logistic regression over yes/no columns, the intercept first.

    The last column is the label.  Equal rows are counted once with their number
    as weight; the steps are accelerated proximal gradient steps.
    """
    rows, counts = np.unique(table, axis=0, return_counts=True)
    x, y, share = np.column_stack([np.ones(len(rows)), rows[:, :-1]]), rows[:, -1], counts / counts.sum()
    rate = 4 / np.linalg.eigvalsh(x.T @ (x * share[:, None]))[-1]
    shrink = np.full(x.shape[1], rate * penalty)
    shrink[0] = 0
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y
        moved = ahead - rate * (x.T @ (error * share))
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        ahead = new + step / (step + 3) * (new - w)
        done, w = np.abs(new - w).max() < 1e-7, new
        if done:
            break
    return w
