import zlib

import pytest

from starmart.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size int, shard string"


def made_up(n, hot=0.4):
    """Texts of very different lengths, many from one source; the last columns clash with the operator's own."""
    out = []
    for i in range(n):
        text = None if i % 50 == 7 else "é" * (i * i % 97) + "x" * (4000 if i % 61 == 5 else i % 13)
        out.append((i, text, "hot" if i % 10 < hot * 10 else f"s{i % 7}" if i % 9 else None,
                    None if i % 8 == 3 else "en", len(text or ""), -1, "no"))
    return out


def check(rows, docs, shards):
    texts = {d[0]: (d[1] or "").encode() for d in docs}
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in docs)
    assert all(r.size == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in rows)
    held, slots = [0] * shards, {}
    for r in rows:
        held[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    longest = max(r.size for r in rows)
    assert max(abs(h - sum(held) / shards) for h in held) <= longest
    return slots


@pytest.mark.parametrize("shards", [1, 2, 7, 40])
def test_shards_have_nearly_equal_bytes(spark, shards):
    docs = made_up(900)
    check(shard_documents(spark.createDataFrame(docs, SCHEMA), shards).collect(), docs, shards)


def test_cuts_follow_the_widest_dimension(spark):
    """Four equal sources in four shards: every shard holds one source."""
    docs = [(i, "text", f"s{i % 4}", "en", 4, 0, "") for i in range(400)]
    got = shard_documents(spark.createDataFrame(docs, SCHEMA), 4).collect()
    assert len({(r.doc_id % 4, r.shard) for r in got}) == 4


def test_target_bytes_decide_the_number_of_shards(spark):
    docs = made_up(300)
    total = sum(len((d[1] or "").encode()) + 16 for d in docs)
    got = shard_documents(spark.createDataFrame(docs, SCHEMA), target_bytes=total // 5 + 1).collect()
    assert len(check(got, docs, 5)) == 5


def test_copies_of_one_row_are_spread_and_an_empty_table_is_empty(spark):
    docs = [(1, "same", None, None, None, 0, "")] * 100
    got = shard_documents(spark.createDataFrame(docs, SCHEMA), 10).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(10) for i in range(10)]
    assert shard_documents(spark.createDataFrame([], SCHEMA), 10).count() == 0
    assert shard_documents(spark.createDataFrame([], SCHEMA), target_bytes=10).count() == 0
    with pytest.raises(ValueError):
        shard_documents(spark.createDataFrame(docs, SCHEMA))
