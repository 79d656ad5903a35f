"""Remove long passages that occur more than once, found by a hash-compared suffix sort.

A byte goes when it lies in a string of ``length`` bytes that also starts
anywhere else.  Sorting every suffix of a corpus is not needed for that:

1. Every window of ``length`` bytes has an anchor, the shorter string in it with
   the smallest hash.  Equal windows have equal anchors at the same place, so
   windows whose anchor occurs once in the corpus are done.
2. All windows of one anchor in one text form a context.  Contexts with equal
   128-bit digests repeat as a whole; one of each kind goes on.  Up to here only
   hashes are moved.
3. The suffixes of the contexts of one anchor are sorted.  Two suffixes are
   compared through the polynomial hashes of their prefixes: a binary search
   finds their common extension, and the next byte decides.  Moving the start
   one byte to the left keeps the order up to a stable merge by that byte.
   Neighbours that share ``length`` bytes are repeated windows, and their bytes
   are compared to rule out hash collisions.

An anchor with very many different contexts is split further, by the whole
window instead of the anchor, so that no task holds a popular passage.

The same search finds passages of a number of words: a text is then read as its
words' 32-bit hashes, so spacing and line breaks do not matter.  A hash is
one unit: no window starts inside it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache, cmp_to_key

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import stored, stored_meanwhile

BASE = 0x9E3779B97F4A7C15           # odd, so its powers never vanish
INVERSE = pow(BASE, -1, 1 << 64)     # its powers take the start out of a hash
POSITION_BITS = 30                  # texts up to a gigabyte
CONTEXTS_PER_ANCHOR = 4_000         # more different ones are split by window
CONTEXTS_AT_ONCE = 4_000            # sorted together, unless one anchor has more
TEXTS_AT_ONCE = 500                 # held as Python objects
BYTES_AT_ONCE = 1 << 16             # of texts whose anchors are found together, unless one text has more
CODE_BYTES = 4                      # of one word
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
IN_WORD = np.array([WORD.match(bytes([b])) is not None for b in range(256)])


def _new_powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)


@cache
def _first_powers(base: int) -> np.ndarray:
    return _new_powers(BYTES_AT_ONCE, base)


def _powers(n: int, base: int = BASE) -> np.ndarray:
    return _first_powers(base)[:n + 1] if n <= BYTES_AT_ONCE else _new_powers(n, base)


def _prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """h[i] = sum of (unit + 1) * BASE**position over the first i units, modulo 2**64."""
    return np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], dtype=np.uint64)])


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads a polynomial hash over all bits."""
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(29)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A well-mixed hash of every ``length`` consecutive units of ``data``, by start."""
    n = len(data)
    if n >> POSITION_BITS:
        raise ValueError(f"a text of {n} bytes is too long; cut texts of a gigabyte or more first")
    if n < length:
        return np.zeros(0, np.uint64)
    h = _prefix_hashes(data, _powers(n))
    return _mixed((h[length:] - h[:-length]) * _powers(n - length, INVERSE))


def anchors(texts: list[bytes], length: int, unit: int = 1) -> tuple[np.ndarray, ...]:
    """``(text, hash, place, context, first, last)`` per anchor: the windows of a text starting at first..last have it.

    ``text`` is an index into ``texts``, ``place`` counts from ``first`` and ``context``
    is a BLAKE2 digest of all bytes of these windows.  Texts consist of units of
    ``unit`` bytes, and so do windows; places and ``length`` are in bytes.
    """
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts], np.int64) // unit
    ends = np.cumsum(sizes)
    window = length // unit
    size = (window + 1) // 2
    hashes = window_hashes(np.frombuffer(data, f"<u{unit}"), size)
    span = window - size + 1                         # anchor positions inside one window
    if len(hashes) < span:
        return (np.zeros(0, np.int64),) * 3 + ([],) + (np.zeros(0, np.int64),) * 2
    low = np.uint64((1 << POSITION_BITS) - 1)
    order = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)     # ties go to the left
    pad = np.full(-len(order) % span, ~np.uint64(0))
    rows = np.concatenate([order, pad]).reshape(-1, span)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    inside = np.ones(len(hashes) - span + 1, bool)   # windows that do not reach into the next text
    for begin, end in zip((ends - sizes).tolist(), ends.tolist()):
        inside[max(begin, end - window + 1):end] = False
    least = np.minimum(behind[:len(inside)], ahead[span - 1:span - 1 + len(inside)])
    edge = np.ones(len(inside) + 1, bool)            # between windows of different anchors
    edge[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    first, last = np.flatnonzero(edge[:-1] & inside), np.flatnonzero(edge[1:] & inside)
    at = (least[first] & low).astype(np.int64)
    view = memoryview(data)
    context = [hashlib.blake2b(view[a:b], digest_size=16).digest()
               for a, b in zip((first * unit).tolist(), (last * unit + length).tolist())]
    text = np.searchsorted(ends, first, side="right")
    begin = (ends - sizes)[text]
    return text, hashes[at].view(np.int64), (at - first) * unit, context, (first - begin) * unit, (last - begin) * unit


class SuffixSort:
    """Contexts of anchors laid end to end; finds the windows that occur in another context.

    ``groups`` numbers the anchors, ``at`` is the anchor's place in each context.
    Places and ``length`` count units of ``unit`` bytes.
    """

    def __init__(self, contexts: list[bytes], groups: np.ndarray, at: np.ndarray, length: int, unit: int = 1):
        self.length, self.groups, self.unit = length, groups, unit
        self.data = np.frombuffer(b"".join(contexts), f"<u{unit}")
        self.powers = _powers(len(self.data))
        self.hashes = _prefix_hashes(self.data, self.powers)
        sizes = np.array([len(c) for c in contexts], np.int64) // unit
        self.end = np.cumsum(sizes)
        self.begin = self.end - sizes
        self.anchor = self.begin + at

    def _same(self, a, b, n):
        h, p = self.hashes, self.powers
        return (h[a + n] - h[a]) * p[b] == (h[b + n] - h[b]) * p[a]

    def compare(self, i: int, j: int) -> int:
        """Order of the suffixes that start at two contexts' anchors, in logarithmic time."""
        a, b = int(self.anchor[i]), int(self.anchor[j])
        rest = min(int(self.end[i]) - a, int(self.end[j]) - b)
        low, high = 0, rest
        while low < high:
            middle = (low + high + 1) // 2
            if self._same(a, b, middle):
                low = middle
            else:
                high = middle - 1
        if low < rest:
            return int(self.data[a + low]) - int(self.data[b + low])
        return int(self.end[i] - a) - int(self.end[j] - b)

    def repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """``(context, start in it)`` of every window found in another context of its anchor."""
        order: list[int] = []
        edges = np.flatnonzero(np.diff(self.groups, prepend=-1, append=-1))
        with np.errstate(over="ignore"):
            for a, b in zip(edges, edges[1:]):
                order += sorted(range(a, b), key=cmp_to_key(self.compare))
            return self._move_left(np.array(order, np.int64))

    def _move_left(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, shift = [], 0
        while len(order):
            start = self.anchor[order] - shift
            whole = np.flatnonzero(start + self.length <= self.end[order])
            rows, begin = order[whole], start[whole]
            a, b = begin[:-1], begin[1:]
            same = self.groups[rows[:-1]] == self.groups[rows[1:]]
            same[same] = self._same(a[same], b[same], self.length)
            for k in np.flatnonzero(same):           # rule out collisions
                same[k] = np.array_equal(self.data[a[k]:a[k] + self.length], self.data[b[k]:b[k] + self.length])
            hit = np.append(same, False) | np.insert(same, 0, False) if len(rows) else same
            found.append((rows[hit], begin[hit] - self.begin[rows[hit]]))
            shift += 1
            order = order[self.anchor[order] - shift >= self.begin[order]]
            key = self.groups[order].astype(np.int64) << 8 * self.unit | self.data[self.anchor[order] - shift]
            order = order[np.argsort(key, kind="stable")]
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _runs(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(id, first, last)`` of consecutive starts."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.ones(len(ids), bool)
    new[1:] = (np.diff(ids) != 0) | (np.diff(starts) > 1)
    at = np.flatnonzero(new)
    return ids[at], starts[at], starts[np.append(at[1:], len(ids)) - 1] if len(at) else starts[at]


def _sorted_contexts(length: int, unit: int):
    def flush(held: list[pa.Table]) -> pa.RecordBatch:
        t = pa.concat_tables(held)
        groups = np.cumsum(np.diff(t["anchor"].to_numpy(), prepend=0) != 0)
        contexts, starts = SuffixSort(t["context"].to_pylist(), groups, t["at"].to_numpy() // unit, length // unit, unit).repeated()
        rows, first, last = _runs(contexts, starts)
        origin = t["first"].to_numpy()[rows]
        return pa.RecordBatch.from_arrays(
            [t["_key"].combine_chunks().take(pa.array(rows)), pa.array((origin + first * unit).astype("i4")),
             pa.array((origin + last * unit).astype("i4"))], ["_key", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:                       # rows come sorted by anchor
            t = pa.Table.from_batches([batch])
            if not t.num_rows:
                continue
            keys = t["anchor"].to_numpy()
            if size >= CONTEXTS_AT_ONCE:
                other = np.flatnonzero(keys != held[-1]["anchor"][-1].as_py())
                cut = int(other[0]) if len(other) else len(keys)
                held.append(t.slice(0, cut))
                if cut == len(keys):
                    continue
                yield flush(held)
                held, size, t = [], 0, t.slice(cut)
            held.append(t)
            size += t.num_rows
        if held:
            yield flush(held)
    return run


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with ``_data``, the text's bytes, and ``_key``, which only equal texts share."""
    data = F.encode(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "UTF-8")
    return docs.withColumn("_data", data).withColumn("_key", F.substring(F.unhex(F.sha2("_data", 256)), 1, 16))


def word_codes(text: bytes) -> bytes:
    """The words of a text as ``CODE_BYTES`` bytes each."""
    data = np.frombuffer(text, np.uint8)
    edge = np.zeros(len(data) + 1, bool)
    edge[:-1] = IN_WORD[data]
    edge[1:] ^= edge[:-1].copy()
    edges = np.flatnonzero(edge)
    first, after = edges[::2], edges[1::2]
    h = _prefix_hashes(data, _powers(len(data)))
    return (_mixed((h[after] - h[first]) * _powers(len(data), INVERSE)[first]) >> np.uint64(32)).astype("<u4").tobytes()


def _as_is(text: bytes) -> bytes:
    return text


def repeated_windows(texts: DataFrame, length: int, read: Callable[[bytes], bytes] = _as_is) -> DataFrame:
    """``(_key, runs)``: for texts ``(_key, _data)``, runs of starts of repeated windows.

    ``read`` turns a text into the bytes that are searched.
    """
    with stored_meanwhile(texts.sparkSession, "repeats") as keep:
        return stored(_repeated_windows(texts, length, read, keep), "repeats-runs")


def _repeated_windows(texts: DataFrame, length: int, read: Callable[[bytes], bytes],
                      keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    unit = 1 if read is _as_is else CODE_BYTES
    kinds_found = [pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                text, *found = anchors([read(t) for t in part.column(1).to_pylist()], length, unit)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), *(pa.array(c, k) for c, k in zip(found, kinds_found))],
                    ["_key", "anchor", "at", "kind", "first", "last"])

    # A text of n words has at least 2 n - 1 bytes.
    least = length if unit == 1 else 2 * length // unit - 1
    with_text = texts.select("_key", "_data").where(F.octet_length("_data") >= least)
    places = keep(with_text.mapInArrow(find, "_key binary, anchor bigint, at int, kind binary, first int, last int"),
                  "anchors")
    often = keep(places.groupBy("anchor").count().where("count > 1").select("anchor"), "often")
    places = keep(places.join(often, "anchor").withColumn("width", F.col("last") - F.col("first")), "places")

    same = ["anchor", "at", "width", "kind"]
    kinds = keep(places.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_key", "first", "last")).alias("one")),
                 "kinds")
    whole = places.join(kinds.where("n > 1").select(*same), same).select("_key", "first", "last")
    mixed = keep(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
                 .where("kinds > 1 AND least = 1").select("anchor", "kinds"), "mixed")
    wanted = kinds.join(mixed, "anchor").select("one._key", F.struct("anchor", "kinds", "at", "one.first", "one.last").alias("place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = [(p["anchor"], p["kinds"], p["at"], key, p["first"], data[p["first"]:p["last"] + length])
                    for key, data, own in ((k, read(d), o) for k, d, o in zip(*(c.to_pylist() for c in batch.columns)))
                    for p in own]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 6, kinds_of)], names)

    names = ["anchor", "kinds", "at", "_key", "first", "context"]
    kinds_of = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.binary()]
    contexts = with_text.join(wanted.groupBy("_key").agg(F.collect_list("place").alias("places")), "_key").mapInArrow(
        cut, "anchor bigint, kinds bigint, at int, _key binary, first int, context binary")
    rest = keep(contexts.dropDuplicates(["anchor", "_key", "first"]), "contexts")

    few = rest.where(F.col("kinds") <= CONTEXTS_PER_ANCHOR).select("anchor", "at", "_key", "first", "context")
    sorted_few = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sorted_contexts(length, unit), "_key binary, first int, last int")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, first, context in zip(*(c.to_pylist() for c in batch.columns)):
                rows = range(0, len(context) - length + 1, unit)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashlib.blake2b(context[i:i + length], digest_size=16).digest() for i in rows], pa.binary()),
                     pa.array([key] * len(rows), pa.binary()), pa.array([first + i for i in rows], pa.int32())],
                    ["window", "_key", "first"])

    many = keep(rest.where(F.col("kinds") > CONTEXTS_PER_ANCHOR).select("_key", "first", "context").mapInArrow(
        windows, "window binary, _key binary, first int"), "windows")
    popular = keep(many.groupBy("window").count().where("count > 1").select("window"), "popular")
    single = many.join(popular, "window").select("_key", "first", F.col("first").alias("last"))
    found = whole.unionByName(sorted_few).unionByName(single).distinct()
    return found.groupBy("_key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BYTES_AT_ONCE`` of text, or one text."""
    start, held = 0, 0
    for i, size in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
        if i > start and held + size > BYTES_AT_ONCE:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if batch.num_rows:
        yield batch.slice(start)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS_AT_ONCE``."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def _covered(size: int, runs: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``size`` places lie in a window that starts in a run."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, [r["first"] for r in runs or ()], 1)
    np.add.at(change, [r["last"] + length for r in runs or ()], -1)
    return np.cumsum(change[:-1]) > 0


def _kept(text: bytes, runs: list[dict] | None, length: int) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs, and what is left of a text."""
    if not runs:
        return 0, 0, text
    gone = _covered(len(text), runs, length)
    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def _repeated_words(n_words: int, runs: list[dict] | None, words: int) -> np.ndarray:
    """Which words lie in a repeated passage, from runs of starts in their codes."""
    whole = [{"first": -(-r["first"] // CODE_BYTES), "last": r["last"] // CODE_BYTES} for r in runs or ()]
    return _covered(n_words, [r for r in whole if r["first"] <= r["last"]], words)


def _without_words(text: bytes, runs: list[dict], words: int) -> bytes:
    """``text`` without its repeated passages, each cut from its first word to its last."""
    places = [m.span() for m in WORD.finditer(text)]
    gone = np.flatnonzero(np.diff(_repeated_words(len(places), runs, words).astype(np.int8), prepend=0, append=0))
    kept, at = [], 0
    for first, after in zip(gone[::2].tolist(), gone[1::2].tolist()):
        kept.append(text[at:places[first][0]])
        at = places[after - 1][1]
    return b"".join(kept) + text[at:]


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   words: int = 51) -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept, n_repeated_words)`` for every row of ``docs``.

    Texts are UTF-8 bytes, a null text counts as empty, and a match never
    crosses documents.  Repeats are judged on the input: all copies go.
    ``kept`` holds the remaining bytes, ``n_spans`` the number of removed runs.
    ``n_repeated_words`` counts the words in passages of ``words`` words that also
    start anywhere else, whether or not they have ``length`` bytes.
    Rows with equal texts, repeated rows among them, have equal results.
    """
    texts = _texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = [(len(t), *_kept(t, r, length), int(_repeated_words(len(t.split()), w, words).sum()) if w else 0)
                    for t, r, w in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary(), pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept", "n_repeated_words"]
    passages = repeated_windows(texts, words * CODE_BYTES, word_codes).withColumnRenamed("runs", "word_runs")
    runs = repeated_windows(texts, length).join(passages, "_key", "full")
    kind = docs.schema[id_col].dataType.simpleString()
    return (texts.join(runs, "_key", "left").select("id", "_data", "runs", "word_runs")
            .mapInArrow(clean, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, n_repeated_words bigint")
            .withColumnRenamed("id", id_col))


def without_repeats(docs: DataFrame, words: int = 51, text_col: str = "text", length: int | None = None) -> DataFrame:
    """``docs`` with every passage of ``words`` or more words that also occurs elsewhere cut from its text.

    The other columns stay as they are, whatever their names.  Texts without a
    repeat are unchanged, nulls included.  The white space around a cut stays.
    With ``length``, passages of that many UTF-8 bytes are cut instead, whatever
    their words; a character that a cut leaves incomplete is dropped.
    """
    names = docs.columns
    place = names.index(text_col)
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    texts = _texts(plain, f"c{place}")

    def cut(text: bytes, runs: list[dict]) -> bytes:
        return _without_words(text, runs, words) if length is None else _kept(text, runs, length)[2]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            new = [t if not r else cut(t.encode(), r).decode("utf-8", "strict" if length is None else "ignore")
                   for t, r in zip(batch.column(place).to_pylist(), batch.column(len(names)).to_pylist())]
            columns = list(batch.columns[:-1])
            columns[place] = pa.array(new, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    runs = repeated_windows(texts, words * CODE_BYTES, word_codes) if length is None else repeated_windows(texts, length)
    return (texts.join(runs, "_key", "left").select(*plain.columns, "runs")
            .mapInArrow(clean, docs.schema))
