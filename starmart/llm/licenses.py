"""License notices in texts, by an exact set-similarity join.

A template matches a text when a window of successive words, across line breaks,
holds at least ``containment`` of the template's distinct words.  The window is
as long as the template and a little longer, to leave room for other words.  The
words of the templates are ordered by how often they occur in the corpus, rarest
first, and three filters leave few texts whose windows are compared:

* prefix: a matching text holds one of the template's rarest words;
* length: it has at least as many words as must be shared;
* position: behind the first shared word enough of the template is left.

Whole phrases are searched as well, over the words of the entire text.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence wherever their words stand together, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Common one-line notices, and their labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "Licensed under the Creative Commons Attribution License": "cc-by",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
}

# Small letters, digits and every byte of a longer character stay; A-Z become small, the rest separates.
_LETTERS = bytes(b if b >= 128 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def _split(data: bytes) -> list[bytes]:
    return data.translate(_LETTERS).split()


def word_counts(texts: DataFrame, wanted: set[bytes]) -> Counter:
    """How often each wanted word occurs in the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(1):
                total.update(wanted.intersection(_split((text.as_py() or "").encode("utf-8", "surrogatepass"))))
        yield pa.RecordBatch.from_pydict({"word": list(total.keys()), "n": list(total.values())},
                                         pa.schema([("word", pa.binary()), ("n", pa.int64())]))
    counts = texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({bytes(r.word): r.n for r in counts.collect()})       # at most one row per template word


def most_together(words: list[bytes], wanted: set[bytes], span: int) -> int:
    """The largest number of different wanted words within ``span`` successive words."""
    held, counts, best = deque(), Counter(), 0
    for i, word in enumerate(words):
        if word in wanted:
            held.append((i, word))
            counts[word] += 1
            while held[0][0] <= i - span:
                old = held.popleft()[1]
                counts[old] -= 1
                if not counts[old]:
                    del counts[old]
            best = max(best, len(counts))
    return best


class TemplateIndex:
    """Templates with their words in corpus order, and an index from prefix words to templates."""

    def __init__(self, templates: dict[str, str], counts: Counter, containment: float):
        self.templates, self.prefixes = [], {}
        for text, label in templates.items():
            words = _split(text.encode())
            own = sorted(set(words), key=lambda w: (counts[w], w))
            need = math.ceil(containment * len(own) - 1e-9)
            for place, word in enumerate(own[:len(own) - need + 1]):
                self.prefixes.setdefault(word, []).append((len(self.templates), place))
            self.templates.append((own, need, int(len(words) / containment + 1e-9), label))
        self.rare = set(self.prefixes)

    def matches(self, words: list[bytes], distinct: set[bytes]) -> dict[str, float]:
        """Labels of the templates that a window of the words contains far enough, with the share contained."""
        first: dict[int, int] = {}
        for word in self.rare & distinct:
            for template, place in self.prefixes[word]:
                first[template] = min(place, first.get(template, place))
        found: dict[str, float] = {}
        for template, place in first.items():
            own, need, span, label = self.templates[template]
            if len(distinct) >= need and len(own) - place >= need and sum(w in distinct for w in own) >= need:
                shared = most_together(words, set(own), span)
                if shared >= need:
                    found[label] = max(found.get(label, 0.0), shared / len(own))
        return found


def _places(words: list[bytes], phrase: bytes) -> list[int]:
    """Starts, in words, of a phrase."""
    line, out = b" " + b" ".join(words) + b" ", []
    at, word, seen = line.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        word += line.count(b" ", seen, at)
        seen = at
        out.append(word)
        at = line.find(b" " + phrase + b" ", at + 1)
    return out


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", containment: float = 0.8,
                  phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """``(id_col, n_words, n_base, first_word, last_word, base_labels, labels, score)`` per row.

    ``n_base`` counts the places of all phrases; ``first_word`` and ``last_word``
    are their smallest and largest start, null if there are none.  ``labels``
    adds the labels of matching templates; both lists are distinct, sorted and
    joined by commas.  ``score`` is the largest share of a template found in a
    window that matches it, 1 for a phrase, else 0.  A null text counts as empty.
    """
    phrases = {p.encode(): label for p, label in (PHRASES if phrases is None else phrases).items()}
    templates = TEMPLATES if templates is None else templates
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = {w for t in templates for w in _split(t.encode())}
    index = TemplateIndex(templates, word_counts(texts, wanted), containment)

    def scan(text: str | None) -> tuple:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = _split(data)
        distinct = set(words)
        places, base, found = [], set(), index.matches(words, distinct)
        for phrase, label in phrases.items():
            if distinct.issuperset(phrase.split()) and (at := _places(words, phrase)):
                places += at
                base.add(label)
        return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | set(found))), 1.0 if base else max(found.values(), default=0.0))

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(scan(t.as_py()) for t in batch.column(1)))) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                 "base_labels string, labels string, score double").withColumnRenamed("id", id_col)
