"""Text quality from a sparse ensemble of rules.

Trees are grown over statistics of a text, every path from a root to a leaf
becomes a rule, and a lasso-penalised logistic regression keeps the few rules
that matter.  The result is a plain Spark expression over the statistics, so it
can be read, stored and applied without a model object (after Friedman and
Popescu, "Predictive Learning via Rule Ensembles").
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.fitting import fit_lasso, log_odds
from starmart.sources.tables import stored

# Statistics that are the share of a text's characters in a set of ASCII characters.
SHARES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#$%&*@=<>{}[]\\^~_+",
    "exclamations": b"!?",
    "bars": b"|",
    "stops": b".,;:",
    "line_breaks": b"\n",
}
STATISTICS = ["characters", *SHARES, "letters_per_word", "distinct_words", "repeated_words"]


def _measure(text: str) -> list[float]:
    """The values of ``STATISTICS``; every share of an empty text is 0."""
    size, words = max(len(text), 1), text.split()
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
    n_words = max(len(words), 1)
    return [len(text), *(counts[list(chars)].sum() / size for chars in SHARES.values()), len(text) / n_words,
            len(set(words)) / n_words, sum(map(eq, words, islice(words, 1, None))) / n_words]


def text_statistics(docs: DataFrame, text_col: str = "text", *others: str) -> DataFrame:
    """``others`` and one column per statistic; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.array([_measure(t.as_py() or "") for t in batch.column(0)], float)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, values.T)], [*others, *STATISTICS])

    texts = docs.select(F.col(text_col).cast("string").alias("text"), *others)
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[1:]]
    return texts.mapInArrow(run, ", ".join(kinds + [f"{name} double" for name in STATISTICS]))


def tree_paths(debug_string: str) -> list[str]:
    """The conditions of every path to a leaf, as SQL over the statistics, from a tree ensemble's description."""
    path, rules = [], set()
    for line in debug_string.splitlines():
        depth = len(line) - len(line.lstrip())
        test = re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", line)
        while path and path[-1][0] >= depth:
            path.pop()
        if test:
            path.append((depth, f"{STATISTICS[int(test[1])]} {test[2]} {test[3]}D"))
        elif "Predict:" in line and path:
            rules.add(" AND ".join(sorted({c for _, c in path})))
    return sorted(rules)


def fit_rules(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
              text_col: str = "text", max_rows: int = 20_000) -> dict[str, float]:
    """Rules and their weights, ``""`` being the intercept, from at most ``max_rows`` labelled rows.

    With labels of one class only, or none, the intercept alone gives their share.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where(
        F.col("label").isin(0.0, 1.0)).dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Only ids are sorted; the texts stay spread over the tasks that measure them.
    ids = texts.select("id").join(known, "id").orderBy(F.xxhash64("id"), "id").limit(max_rows).dropDuplicates(["id"])
    chosen = text_statistics(texts.join(F.broadcast(ids), "id"), "text", "id", "label")
    sample = chosen.groupBy("id").agg(F.min(F.struct("label", *STATISTICS)).alias("row")).select("row.*")
    # At most ``max_rows`` short rows: one task holds them.
    rows = stored(sample, "quality-statistics").coalesce(1)
    share = rows.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return {"": log_odds(share or 0.0)}
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features")
    forest = RandomForestClassifier(numTrees=24, maxDepth=3, maxBins=64, subsamplingRate=0.7, seed=11)
    rules = tree_paths(forest.fit(features.transform(rows)).toDebugString)
    held = rows.select(*(F.expr(rule).alias(f"r{i}") for i, rule in enumerate(rules)), F.col("label") == 1).toArrow()
    intercept, *weights = fit_lasso(np.column_stack([c.to_numpy() for c in held.columns]), penalty=0.0005).tolist()
    return {"": intercept} | {rule: w for rule, w in zip(rules, weights) if w}


def score_quality(docs: DataFrame, rules: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` per row: the likelihood of good quality between 0 and 1."""
    total = F.lit(rules[""])
    for rule, weight in rules.items():
        if rule:
            total += F.when(F.expr(rule), weight).otherwise(0.0)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return text_statistics(named, "text", "id").select(
        F.col("id").alias(id_col), (1 / (1 + F.exp(-total))).alias("score"))
