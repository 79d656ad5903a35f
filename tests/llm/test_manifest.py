import hashlib

import pytest

from starmart.llm.manifest import check_against_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, digest string, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(digests):
    """Top of the tree over ``digests``, and the siblings of each leaf on its way up."""
    proofs, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, below = [], []
        for i in range(0, len(digests), 3):
            run = digests[i:i + 3]
            for k in range(len(run)):
                for m in members[i + k]:
                    proofs[m] += [(d, j < k) for j, d in enumerate(run) if j != k]
            above.append(h(*run))
            below.append(sum(members[i:i + 3], []))
        digests, members = above, below
    return digests[0], proofs


def expected(docs):
    """Plain Python: groups with null first, leaves by id, and the proofs through both trees."""
    groups = {}
    for d in docs:
        groups.setdefault(d[1], []).append((d[0], leaf(*d[:5]), d))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops, inner = [], {}
    for g in order:
        rows = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        top, proofs = climb([r[1] for r in rows])
        tops.append(top)
        inner[g] = (rows, top, proofs)
    root, outer = climb(tops)
    out = []
    for g, proof in zip(order, outer):
        rows, top, proofs = inner[g]
        for (i, digest, d), own in zip(rows, proofs):
            same = (d[4] is None) == (d[5] is None) and d[4] == d[5]
            out.append((i, digest, top, root, h(*[s for s, _ in own + proof]), same))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 4}, {None: 2, "": 1, "b": 95, "é": 3, "f": 5, "g": 9, "h": 28, "z": 10}],
                         ids=["one", "single group", "groups"])
def test_proofs_match_a_tree_built_in_python(spark, sizes):
    docs = []
    for g, n in sizes.items():
        for i in range(n):
            # Made up for the test: line breaks that the received copy lost, nulls, repeated rows, clashing columns.
            text = None if i % 7 == 3 else f"línea {i // 2}\nend" if i % 2 else f"one line {i // 4}"
            docs.append((None if i % 11 == 5 else 10 * len(docs) if i % 13 else 5, g, "en" if i % 3 else None, i // 4, text,
                         None if text is None else text.replace("\n", ""), "x", 9))
    docs += docs[:2] if len(docs) > 10 else []
    rows = check_against_manifest(spark.createDataFrame(docs, SCHEMA), {"text": "received"}).collect()
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in rows), key=str)
    assert got == expected(docs)
    assert all((r.folded_root == r.root) == r.verified for r in rows)


def test_empty_table(spark):
    assert check_against_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
