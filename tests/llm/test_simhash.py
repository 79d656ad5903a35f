import random

from starmart.llm import repeats, simhash


def brute_components(rows, radius=4):
    """Smallest reachable id per row, by comparing every pair of fingerprints."""
    fps = [simhash.fingerprint(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= radius:
                parent[root(i)] = root(j)
    best = {}
    for i, (doc, _) in enumerate(rows):
        best[root(i)] = min(best.get(root(i), doc), doc)
    return {(doc, f"{fps[i]:016x}", best[root(i)]) for i, (doc, _) in enumerate(rows)}


def test_fingerprint_bits():
    import xxhash
    words = "A b  c\td e".split()
    shingles = [" ".join(words[i:i + 4]).lower() for i in range(2)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 2)
    assert simhash.fingerprint("A b  c\td e") == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n ") == 0
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint("a b") == xxhash.xxh64_intdigest("a b", 42)


def test_groups_match_all_pairs_comparison(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, "é"), (3, "x " * 5000)]
    for _ in range(12):
        words = rnd.choices(vocab, k=rnd.choice([60, 300]))
        for _ in range(25):
            copy = list(words)
            for _ in range(rnd.randrange(3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocab)
            rows.append((len(rows), " ".join(copy)))
    rnd.shuffle(rows)
    # Extra columns named like the operator's own ones must not disturb it.
    docs = spark.createDataFrame([(i, t, 7, "k") for i, t in rows], "doc_id long, text string, fp int, component string")
    got = {tuple(r) for r in simhash.simhash_groups(docs).collect()}
    assert got == brute_components(rows)
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == {c for _, _, c in got}


def test_dense_and_boundary_fingerprints(spark):
    rnd = random.Random(5)
    centre = rnd.getrandbits(64)
    fps = {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(4))) for _ in range(300)}
    fps |= {0, 1 << 63, (1 << 64) - 1, (1 << 63) | 31}
    fps |= {rnd.getrandbits(64) for _ in range(50)}
    df = spark.createDataFrame([(simhash._signed(f),) for f in fps], "fp long")
    got = {r.fp: r.component for r in simhash.linked_groups(df).collect()}
    todo, expected = {simhash._signed(f) for f in fps}, {}
    while todo:
        group, edge = set(), [todo.pop()]
        while edge:
            x = edge.pop()
            group.add(x)
            near = {y for y in todo if ((x ^ y) & (1 << 64) - 1).bit_count() <= 4}
            todo -= near
            edge += near
        expected |= {x: min(group) for x in group}
    assert got == expected


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.simhash_groups(rows).collect()), key=str)
    assert got == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert sorted(map(tuple, simhash.keep_one_per_group(rows).collect()), key=str) == [(4, "a b"), (None, None)]


def test_one_copy_survives_the_removal_of_repeats(spark):
    rnd = random.Random(8)
    same_id, no_id, two_texts = (" ".join(rnd.choices([f"w{i}" for i in range(300)], k=120)) for _ in range(3))
    rows = [(1, same_id)] * 3 + [(None, no_id)] * 3 + [(1, two_texts), (None, two_texts), (2, two_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = repeats.without_repeats(simhash.keep_one_per_group(docs), length=400)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, same_id), (None, no_id), (1, two_texts)], key=str)


def test_the_expanded_index_is_never_broadcast(spark):
    """The few bytes of these fingerprints must not mislead the planner about the index made from them."""
    fps = spark.range(100).selectExpr("id * 7919 AS fp", "id * 7919 AS grp")
    crowded = spark.createDataFrame([(0, 0, 0)], "bit tinyint, rest bigint, pivot bigint")
    for links in (simhash._links_between(fps, 4), simhash._links_to_pivots(fps.select("fp"), crowded, 4)):
        plan = links._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_few_keys_find_every_link(spark):
    """The index is most of what is shuffled: few rows per fingerprint, and still every link, once."""
    assert simhash._variants(spark.range(1).selectExpr("id AS fp"), 4).count() <= 16
    rnd = random.Random(11)
    for radius in (0, 1, 4, 9, 20, 70):
        fps = {rnd.getrandbits(64) for _ in range(20)}
        fps |= {f ^ sum(1 << b for b in rnd.sample(range(64), min(64, radius + d))) for f in fps for d in (0, 1)}
        signed = sorted(map(simhash._signed, fps))
        df = spark.createDataFrame([(f, f) for f in signed], "fp long, grp long")
        got = sorted(map(tuple, simhash._links_between(df, radius).collect()))
        assert got == [(a, b) for a in signed for b in signed
                       if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= radius]
