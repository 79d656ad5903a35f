"""Toxicity scores from compression distance.

Two zstandard dictionaries are built, one from the words of ordinary texts and
one from the words that set toxic texts apart, in whatever language.  Every word
of a text is a window that is compressed with both; a window that the toxic
dictionary shortens by several bytes more than the ordinary one counts as toxic.
How many such windows make a text toxic is calibrated on labelled texts with
dictionaries that have not seen them; the final ones are built from all.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starmart.llm.fitting import fit_logistic, labelled_sample, log_odds

# Both dictionaries end with this text and every window begins with it, so a
# window is always worth compressing and its length tells known words from new ones.
LEAD_IN = b"0123456789abcdefghijklmnopqrstuvwxyz#"
DICTIONARY_BYTES = 24_000
# Saved bytes from which a window counts; each gives the calibration two inputs.
THRESHOLDS = (7, 9, 11, 13)
# A word sets toxic texts apart when it is this many times as common in them.
MARKED_RATIO = 20
# Parts of the labelled texts; each is measured with dictionaries built from the others.
PARTS = 5
WINDOW_LETTERS = 60
CACHED_WINDOWS = 300_000


def _words(text: str | None) -> Counter:
    """The words of a text in small letters with their numbers; very long ones are cut into windows."""
    words = Counter((text or "").encode("utf-8", "surrogatepass").lower().split())
    for word in [w for w in words if len(w) > WINDOW_LETTERS]:
        n = words.pop(word)
        words.update({w: n * k for w, k in Counter(
            word[i:i + WINDOW_LETTERS] for i in range(0, len(word), WINDOW_LETTERS)).items()})
    return words


def _spelled(word: bytes) -> bytes:
    """A window: the word in small letters and capitals, so that an unknown one costs twice."""
    return b" " + word + b" " + word.upper() + b" "


def _dictionary(words: Counter) -> bytes:
    """The commonest words, the most common last: nearer matches are cheaper."""
    kept, size = [], 0
    for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0])):
        size += len(_spelled(word))
        if size > DICTIONARY_BYTES:
            break
        kept.append(_spelled(word))
    return b"".join(reversed(kept)) + LEAD_IN


def _compressor(dictionary: bytes):
    """Length of a window compressed with a dictionary."""
    d = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=64, dict_size=len(dictionary), write_content_size=False, write_checksum=False,
        write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    d.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=d, compression_params=params).compress


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibration weights; a few tens of kilobytes."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from text to a score between 0 and 1; it remembers the windows it has seen."""
        inputs = _window_counts(self.ordinary, self.toxic)
        weights = np.array(self.weights)

        def score(text: str | None) -> float:
            z = weights[0] + inputs(_words(text)) @ weights[1:]
            return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        return score


def _window_counts(ordinary: bytes, toxic: bytes):
    as_ordinary, as_toxic = _compressor(ordinary), _compressor(toxic)
    saved: dict[bytes, int] = {}

    def measure(word: bytes) -> int:
        window = LEAD_IN + _spelled(word)
        if len(saved) >= CACHED_WINDOWS:
            saved.clear()
        saved[word] = len(as_ordinary(window)) - len(as_toxic(window))
        return saved[word]

    def inputs(words: Counter) -> np.ndarray:
        hits = dict.fromkeys(THRESHOLDS, 0)
        total = len(words)
        for word in words:
            gain = saved.get(word)
            if gain is None:
                gain = measure(word)
            if gain >= THRESHOLDS[0]:
                for t in THRESHOLDS:
                    if gain >= t:
                        hits[t] += 1
        counts = np.array(list(hits.values()), float)
        return np.concatenate([np.log1p(counts), np.minimum(100 * counts / max(total, 1), 10)])
    return inputs


def _without_copies(sample: list[tuple[str, int]]) -> list[tuple[str, int]]:
    """The first of each group of near copies: chance words of a much copied text would look telling.

    Texts of one class that share the smallest hash of their five-word shingles, under
    any of three hash functions, count as copies.
    """
    seen, kept = set(), []
    for text, y in sample:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        hashes = np.array([zlib.crc32(b" ".join(words[i:i + 5])) for i in range(max(1, len(words) - 4))], np.uint64)
        keys = {(y, m, int((hashes * np.uint64(m) % np.uint64(2**32)).min())) for m in (1, 2654435761, 2246822519)}
        if seen.isdisjoint(keys):
            kept.append((text, y))
        seen |= keys
    return kept


def _dictionaries(sample: list[tuple[Counter, int]]) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary of labelled texts, given as their words."""
    words = (Counter(), Counter())          # texts with a word
    for distinct, y in sample:
        words[y].update(distinct.keys())
    size = Counter(y for _, y in sample)
    # In so few texts of one class even the rarest of all words hardly meets by chance.
    seen_often = int(np.ceil(np.log(len(words[0]) + len(words[1]) + 2) / np.log(len(sample) / size[1])))
    telling = Counter({w: n for w, n in words[1].items() if n >= seen_often
                       and n / size[1] >= MARKED_RATIO * (words[0][w] + 0.2) / size[0]})
    return _dictionary(words[0]), _dictionary(telling)


def train_toxicity(sample: list[tuple[str, int]], share: float) -> ToxicityModel:
    """Fit on ``(text, label)`` rows.

    ``share`` is the share of toxic texts where the model will be used; the
    sample may hold more of them.  Without several rows of both classes every score is
    ``share``.
    """
    rows = [(_words(text), y) for text, y in _without_copies(sample)]
    parts = [rows[i::PARTS] for i in range(PARTS)]
    if any(len({y for _, y in part}) < 2 for part in parts):
        return ToxicityModel(LEAD_IN, LEAD_IN, (log_odds(share), *[0.0] * 2 * len(THRESHOLDS)))
    x, y = [], []
    for i, part in enumerate(parts):
        inputs = _window_counts(*_dictionaries([r for j, p in enumerate(parts) if j != i for r in p]))
        x += [inputs(words) for words, _ in part]
        y += [label for _, label in part]
    weights = fit_logistic(np.array(x), np.array(y, float), ridge=0.1)
    weights[0] += log_odds(share) - log_odds(float(np.mean(y)))
    return ToxicityModel(*_dictionaries(rows), tuple(map(float, weights)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row; null and empty texts are scored as texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return texts.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class (``labels.toxic``)."""
    return train_toxicity(*labelled_sample(docs, labels, "toxic", per_class))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            yield batch.filter(pa.array([score(t.as_py()) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
