import random
import re

from starmart.llm import licenses


def brute_force(text, containment=0.8):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(pattern, small)
    places, base, more = [], set(), {}
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        places += at
        base |= {label} if at else set()
    for template, label in licenses.TEMPLATES.items():
        own = re.findall(pattern, template.lower())
        span = int(len(own) / containment)
        share = max(len(set(own).intersection(words[i:i + span])) for i in range(len(words) + 1)) / len(set(own))
        if share >= containment:
            more[label] = max(share, more.get(label, 0))
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(more))), 1.0 if base else max(more.values(), default=0.0))


def test_wrapped_notices_and_scattered_words(spark):
    wrapped = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    scattered = "They released it. " + "Some words " * 20 + "under the bridge " + "and more " * 20 + "of a license."
    df = spark.createDataFrame([(1, wrapped), (2, scattered)], "doc_id long, text string")
    assert {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(df).collect()} == {1: ("bsd", 1.0), 2: ("", 0.0)}


def test_matches_brute_force(spark):
    rnd = random.Random(4)
    notices = [*licenses.TEMPLATES, "CC BY-NC 4.0", "cc by cc by", "All rights\nreserved.", "ÀLL rights reserved", "acc by"]
    texts = [None, "", "...", "x" * 100_000, "all rights reserved " * 3000]
    for _ in range(150):
        words = rnd.choice(notices).split(" ")
        for _ in range(rnd.randrange(3)):
            words.insert(rnd.randrange(len(words) + 1), rnd.choice(["the", "É", "license", "\n"]))
            words.pop(rnd.randrange(len(words)))
        texts.append("some text\n" * rnd.randrange(3) + " ".join(words) + rnd.choice(["", "\nend"]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS labels", "2 AS id")
    got = {r[0]: tuple(r[1:]) for r in licenses.scan_licenses(df).collect()}
    assert got == {i: brute_force(t) for i, t in enumerate(texts)}
    assert licenses.scan_licenses(df.limit(0)).count() == 0
