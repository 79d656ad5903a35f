import random

import pytest

from starmart.llm import repeats


def brute_force(texts, length):
    """Kept bytes, removed bytes and removed runs of every text, by listing all windows."""
    starts = {}
    for i, t in enumerate(texts):
        for s in range(len(t) - length + 1):
            starts.setdefault(t[s:s + length], []).append((i, s))
    gone = [bytearray(len(t)) for t in texts]
    for places in starts.values():
        if len(places) > 1:
            for i, s in places:
                gone[i][s:s + length] = b"\1" * length
    return [(bytes(c for c, g in zip(t, m) if not g), sum(m), (b"\0" + m).count(b"\0\1")) for t, m in zip(texts, gone)]


def corpus(rnd):
    def prose(n):
        return "".join(rnd.choices("abcdé \n", k=n))
    passages = [prose(n) for n in (25, 60, 200)]
    texts = [None, "", "x", "ab" * 60, "z" * 500, prose(3000)]
    for _ in range(80):
        parts = [prose(rnd.randrange(40))]
        for _ in range(rnd.randrange(4)):
            p = rnd.choice(passages)
            a = rnd.randrange(len(p) // 2)
            parts += [p[a:a + rnd.randrange(len(p))], prose(rnd.randrange(30))]
        texts.append("".join(parts))
    return texts + texts[5:12]


@pytest.mark.parametrize("per_anchor", [4000, 3])     # 3: popular anchors are split by window
def test_matches_brute_force(spark, monkeypatch, per_anchor):
    monkeypatch.setattr(repeats, "CONTEXTS_PER_ANCHOR", per_anchor)
    texts = corpus(random.Random(6))
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, first int")
    expected = brute_force([(t or "").encode() for t in texts], 40)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(df, 40).collect()}
    assert got == dict(enumerate(expected))


def repeated_words(texts, words):
    """Which words of every text lie in a passage that starts anywhere else too."""
    split = [(t or "").encode().split() for t in texts]
    starts = {}
    for i, w in enumerate(split):
        for s in range(len(w) - words + 1):
            starts.setdefault(tuple(w[s:s + words]), []).append((i, s))
    gone = [[False] * len(w) for w in split]
    for places in starts.values():
        if len(places) > 1:
            for i, s in places:
                gone[i][s:s + words] = [True] * words
    return gone


def test_word_passages_match_brute_force(spark):
    rnd = random.Random(12)
    vocabulary = ["a", "é", "no", "yes,", "tree", "long-word", "B"]

    def prose(n):
        return [rnd.choice(vocabulary) for _ in range(n)]
    passages = [prose(n) for n in (12, 30, 90)]
    texts = [None, "", " \n", "no " * 40, "one word", "one word"]
    for _ in range(80):
        parts = [prose(rnd.randrange(20))]
        for _ in range(rnd.randrange(4)):
            p = rnd.choice(passages)
            a = rnd.randrange(len(p) // 2)
            parts += [p[a:a + rnd.randrange(len(p))], prose(rnd.randrange(15))]
        texts.append("".join(w + rnd.choice([" ", "\n", "  "]) for part in parts for w in part))
    gone = repeated_words(texts, 10)
    # Extra columns named like the operator's own ones.
    df = spark.createDataFrame([(i, t, 3, "k", None, "d") for i, t in enumerate(texts)],
                               "doc_id long, text string, runs int, _key string, _data string, c1 string")
    got = {r.doc_id: r.n_repeated_words for r in repeats.remove_repeats(df, 40, words=10).collect()}
    assert got == {i: sum(g) for i, g in enumerate(gone)}
    clean = repeats.without_repeats(df, 10)
    assert clean.schema == df.schema
    for r in clean.collect():
        text, g = texts[r.doc_id], gone[r.doc_id]
        assert r[2:] == (3, "k", None, "d")
        assert r.text == text if not any(g) else r.text.encode().split() == [
            w for w, x in zip(text.encode().split(), g) if not x]


def test_very_long_texts(spark):
    rnd = random.Random(1)
    long = " ".join(str(rnd.getrandbits(40)) for _ in range(200_000))
    docs = spark.createDataFrame([(1, long), (2, long[1_000_000:1_001_000])], "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert got[2].n_removed == 1000 == got[1].n_removed and got[1].n_bytes == len(long)
    assert got[1].n_repeated_words == got[2].n_repeated_words >= 70


def test_only_the_result_stays_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("starmart.sources.tables.checkpoint_base", lambda _: str(tmp_path))
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (2, "x " + text), (3, "y")], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs, 100).collect()} == {1: len(text), 2: len(text), 3: 0}
    assert {p.name.rpartition("-")[0] for p in tmp_path.iterdir()} == {"repeats-runs"}


def test_texts_searched_together_do_not_run_into_each_other():
    texts = [b"", b"abcdefgh" * 9, b"short", b"abcdefgh" * 9, b"ijklmnop" * 30]
    alone = [(i, *row) for i, t in enumerate(texts) for row in list(zip(*repeats.anchors([t], 40)[1:]))]
    assert list(zip(*repeats.anchors(texts, 40))) == alone


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_polynomial_hashes_of_different_texts_remove_nothing(spark):
    # Thue-Morse strings and their complements have the same polynomial hash modulo 2**64.
    bits = [i.bit_count() % 2 for i in range(2048)]
    rnd = random.Random(8)
    head, tail = ("".join(rnd.choices("cdefgh", k=n)) for n in (1500, 1500))
    texts = [head + "".join("ab"[b ^ flip] for b in bits) + tail for flip in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in repeats.remove_repeats(docs, len(texts[0])).collect()] == [0, 0]
