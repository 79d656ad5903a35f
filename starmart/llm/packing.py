"""Pack tokenised documents into fixed-length training sequences by sum of squares.

Documents are tokenised, closed with an end mark and, when longer than a
sequence, cut into full sequences with a shorter first piece.  Each piece is
then placed where the sum of the squared numbers of open sequences per free gap
becomes smallest (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing"): that keeps gaps of many sizes available, so later pieces find an
exact fit.  Pieces are dealt evenly to groups of bounded size which are packed
side by side, so no task's work grows with the corpus.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.sources.tables import stored

# Pieces that one task packs; larger groups waste less, smaller ones spread wider.
GROUP_PIECES = 50_000
# The same when pieces bring their tokens, which the task then holds.
GROUP_PIECES_WITH_IDS = 10_000
# How byte-level tokenizers cut a text into words.
BYTE_LEVEL_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Texts tokenised at a time, to bound the tokenizer's memory.
TEXTS_AT_ONCE = 64


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark's tasks already use every core
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """The tokenizer of a ``tokenizer.json`` file as a function from texts to ids, without special tokens.

    A plain byte-level BPE vocabulary whose merges are numbered in order is run by
    tiktoken, which gives the same ids in a fifth of the time.  Texts that spell
    out an added token, and all other tokenizers, go the general way.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)

    def general(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in _tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)]

    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
    if (model.get("type") != "BPE" or any(model.get(o) for o in options) or spec.get("normalizer")
            or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)):
        return general
    vocabulary, names = model["vocab"], _byte_names()
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged) or len(vocabulary) != len(merged) + 256:
        return general
    plain = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_WORDS, special_tokens={}, mergeable_ranks={
        bytes(names[c] for c in token): i for token, i in vocabulary.items()})
    added = [t["content"] for t in spec.get("added_tokens", ())]

    def fast(texts: list[str]) -> list[list[int]]:
        return [general([t])[0] if any(a in t for a in added) else plain.encode_ordinary(t) for t in texts]

    return fast


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, after a shorter first one if needed."""
    first = length % capacity
    starts = ([0] if first else []) + list(range(first, length, capacity))
    return [(a, b - a) for a, b in zip(starts, starts[1:] + [length])]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32[, ids])``: the pieces of every document.

    A null text counts as empty; such a document is a single piece that holds
    only the end mark.  ``ids_crc32`` covers the ids as little-endian 32-bit numbers.
    """
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t.as_py() or "" for t in part.column(1)]
                rows, out = [], []
                for row, e in enumerate(encode(texts)):
                    ids = np.array(e + [end_id], "<u4")
                    for k, (start, length) in enumerate(cut(len(ids), capacity)):
                        own = ids[start:start + length]
                        rows.append(row)
                        out.append((k, start, length, zlib.crc32(own.tobytes()), own.astype(np.int32)))
                columns = list(zip(*out))
                arrays = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                          *(pa.array(c, pa.int64()) for c in columns[1:4])]
                if keep_ids:
                    arrays.append(pa.array(columns[4], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` of every piece, the longest placed first.

    A new sequence is opened only when no open one has room.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at = np.zeros(capacity + 1, np.int64)              # open sequences per gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Half the change of the sum when a sequence with gap g takes the piece, for g = size, size + 1, ...
        change = open_at[:capacity + 1 - size] - open_at[size:] + 1.0
        change[0] = 0.5 - open_at[size]                     # an exact fit leaves no gap to count
        change[open_at[size:] == 0] = np.inf
        best = int(change.argmin())
        if change[best] < np.inf:
            gap = best + size
            open_at[gap] -= 1
            k = waiting[gap].pop()
        else:
            gap, k = capacity, used
            used += 1
        sequence[i], offset[i] = k, capacity - gap
        if gap > size:
            open_at[gap - size] += 1
            waiting[gap - size].append(k)
    return sequence, offset


def packed(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's sequence and its place there.

    Every sequence is filled from 0 without gaps and holds at most ``capacity``
    tokens.  Repeated rows are packed one by one.  ``pieces`` should be a stored
    table: it is counted first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            sequence, offset = sum_of_squares(table["length"].to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 32
            yield from (table.append_column("sequence_id", pa.array(sequence))
                        .append_column("offset", pa.array(offset)).to_batches())

    groups = max(1, round(pieces.count() / (GROUP_PIECES_WITH_IDS if "ids" in pieces.columns else GROUP_PIECES)))
    schema = pieces.schema.simpleString()[len("struct<"):-1] + ",sequence_id:bigint,offset:bigint"
    return pieces.repartition(groups).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack ``docs``; one row per piece.  An empty table gives no rows.

    ``ids`` holds the tokens of each piece.  Without ``keep_ids`` only their
    checksums and places are returned, which moves far less data.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, keep_ids)
    return packed(stored(pieces, "packing-pieces"), capacity)
