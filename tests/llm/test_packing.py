import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import packing
from starmart.llm.jobs import default_tokenizer


def test_cut():
    assert packing.cut(5, 4) == [(0, 1), (1, 4)]
    assert packing.cut(8, 4) == [(0, 4), (4, 4)]
    assert packing.cut(1, 4) == [(0, 1)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    """The quick way gives the same ids on odd texts and on random mixtures of difficult pieces."""
    path = os.path.join(os.path.dirname(default_tokenizer()), name)
    encode, tokenizer = packing.encoder(path), Tokenizer.from_file(path)
    pieces = ["", " ", "\n", "\r\n", "\t ", "it's", "I'LL", "'", "é", "e\u0301", "日本", "🙂", "12", "²", "\u00a0", "\u2003", "\x00",
              "<|endoftext|>", "word", "Words", "--", "\u200b", "x" * 50, "  "]
    rnd = random.Random(8)
    texts = ["x" * 100_000, " " * 100_000, *["".join(rnd.choices(pieces, k=rnd.randrange(40))) for _ in range(2000)]]
    assert encode(texts) == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_sum_of_squares_is_nearly_full():
    rng = np.random.default_rng(4)
    lengths = rng.integers(1, 1025, 20_000)
    sequence, _ = packing.sum_of_squares(lengths, 1024)
    assert np.bincount(sequence, lengths).max() <= 1024
    assert sequence.max() + 1 <= 1.005 * lengths.sum() / 1024


def test_round_trip(spark):
    texts = ["", None, "a", "Hello, wörld! " * 900, "same text", "same text", "x" * 40_000, "end <|endoftext|> mark"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (4, "same text", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    path, capacity = default_tokenizer(), 64
    tok = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, capacity).collect()
    for doc, text, _ in rows[:4] + rows[6:9]:
        ids = np.array(tok.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in got if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [(r.start, r.length) for r in own] == packing.cut(len(ids), capacity)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
        assert [i for r in own for i in r.ids] == ids.tolist()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    ids = packing.token_pieces(docs, path, keep_ids=True).where("doc_id = 2").first().ids
    assert tok.decode(ids[:-1]) == "a"


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).count() == 0
