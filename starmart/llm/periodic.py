"""Find stretches of text that repeat themselves, such as a loop of one sentence, and collapse them.

A run is a stretch of words with a smallest period q that goes round at least
``min_rounds`` times and cannot be made longer.  Every word of a run occurs in it
at least that often.  So a word that is too rare within a segment cannot belong
to a run there and splits the segment; the parts are counted anew until nothing
is rare.  Ordinary prose falls apart at once.

What survives is scanned lag by lag.  A run with period q covers two equal blocks
in a row that start at a multiple of q, so only every q-th word is compared, and
a scan over all lags of n words takes about n log n steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents handled at a time, to bound the memory of the results.
DOCS_AT_ONCE = 256


def _reach(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """First and last-but-one word of the longest stretch around ``at`` in which words ``lag`` apart agree."""
    start, end, step = at, at + lag, 64
    while end < len(words):
        differ = np.flatnonzero(words[end:end + step] != words[end - lag:end - lag + len(words[end:end + step])])
        if len(differ):
            end += int(differ[0])
            break
        end, step = min(end + step, len(words)), step * 2
    step = 64
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag:start + lag])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, step * 2
    return start, end


def _scan(words: np.ndarray, min_rounds: int, min_words: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of one segment, by growing lag."""
    runs = []
    known = np.zeros(len(words), np.int64)          # where the farthest run over a word ends
    for lag in range(1, len(words) // min_rounds + 1):
        heads = words[::lag]
        equal = heads[1:] == heads[:-1]
        at = np.flatnonzero(equal[1:] & equal[:-1]) * lag
        at = at[at + 3 * lag <= len(words)]
        if not len(at):
            continue
        # Three equal blocks inside a known run have its shorter period.
        at = at[known[at] < at + 3 * lag]
        for offset in (lag - 1, lag // 2, lag // 3):
            at = at[(words[at + offset] == words[at + offset + lag]) & (words[at + offset] == words[at + offset + 2 * lag])]
        done = 0
        for i in at.tolist():
            if i < done:
                continue
            start, end = _reach(words, i, lag)
            done = max(i + 1, end - lag + 1)
            # Only a candidate whose blocks lie within the stretch was tested against the known runs.
            if end >= i + 3 * lag and end - start >= max(min_words, min_rounds * lag):
                runs.append((start, end - start, lag))
                known[start:end] = np.maximum(known[start:end], end)
    return runs


def find_runs(words: np.ndarray, min_rounds: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a row of word numbers, by start, then period.

    A run has at least ``min_words`` words and ``min_rounds`` (3 or more) periods.
    """
    if min_rounds < 3:
        raise ValueError("a run must go round at least three times")
    runs, open_segments = [], [(0, len(words))]
    while open_segments:
        start, end = open_segments.pop()
        if end - start < max(min_words, min_rounds):
            continue
        segment = words[start:end]
        _, number, count = np.unique(segment, return_inverse=True, return_counts=True)
        # A segment with no room for two different words in a run needs one word `min_words` times.
        needed = min_rounds if end - start >= 2 * min_rounds else max(min_words, min_rounds)
        rare = np.flatnonzero(count[number] < needed)
        if len(rare):
            edges = np.concatenate(([-1], rare, [end - start]))
            wide = np.flatnonzero(np.diff(edges) > max(min_words, min_rounds))
            open_segments += [(start + int(edges[i]) + 1, start + int(edges[i + 1])) for i in wide]
        else:
            runs += [(start + s, n, q) for s, n, q in _scan(number, min_rounds, min_words)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, min_rounds: int = 4, min_words: int = 6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id_col, runs, text)``: the runs of every text, and its words without their repetitions.

    ``runs`` is an array of ``(start, length, period)`` in words from 0, by start,
    then period.  Words are separated by ASCII white space.  Of every run only the
    first period is kept; the kept words are joined by single spaces.

    A null or empty text has no runs and the text ''.  Repeated rows and null ids are
    kept, other columns are ignored, and an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(at, DOCS_AT_ONCE)
                found, texts = [], []
                for text in batch.column(1):
                    words = (text.as_py() or b"").split()
                    numbers: dict[bytes, int] = {}
                    row = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
                    runs = find_runs(row, min_rounds, min_words)
                    if runs:
                        keep = np.ones(len(words), bool)
                        for start, length, period in runs:
                            keep[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                    texts.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found, runs_type), pa.array(texts, pa.binary())], ["id", "runs", "text"])

    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    found = texts.mapInArrow(run, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("text").cast("string").alias("text"))


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first is reported, then the one with the smaller
    period; ``exponent_milli`` is how many times it goes round, in thousandths.
    Without a run these four columns are null.
    """
    by_length = F.array_sort("runs", lambda a, b: F.coalesce(
        *[F.when(x != y, F.when(x < y, -1).otherwise(1)) for x, y in
          ((b["length"], a["length"]), (a["start"], b["start"]), (a["period"], b["period"]))], F.lit(0)))
    longest = F.get(by_length, F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"),
        F.lit("\n"))), "")
    return (collapse_runs(docs, id_col=id_col, text_col=text_col).withColumn("longest", longest)
            .select(id_col, F.size("runs").cast("bigint").alias("n_runs"),
                    "longest.start", "longest.length", "longest.period",
                    F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
