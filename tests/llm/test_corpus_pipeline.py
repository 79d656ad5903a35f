import random

import corpus_pipeline


def test_cuts_repeated_passages_of_just_over_50_words(spark):
    rnd = random.Random(2)

    def prose(n):
        return " ".join("".join(rnd.choices("abcdefgh", k=rnd.choice([2, 3, 4, 5, 6]))) for _ in range(n))
    passage, shorter = prose(51), prose(50)
    own = [prose(80) for _ in range(4)]
    docs = spark.createDataFrame([(1, f"{own[0]} {passage}\n{own[1]} {shorter}"), (2, f"{own[2]} {passage} {shorter} {own[3]}")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    # Only what is shared over more than 50 words goes.
    assert got == {1: f"{own[0]} {own[1]} {shorter}".split(), 2: f"{own[2]} {shorter} {own[3]}".split()}
