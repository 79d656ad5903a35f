from starmart.llm.chat import rotate_speakers


def test_every_speaker_gets_a_view(spark):
    # A made-up dialogue of three speakers.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|> all"), (1, 2, "bob", "Hello"), (1, 3, "cy", None),
            (1, 3, "cy", None), (2, 0, "system", "Alone"), (None, None, None, "lost")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").selectExpr("*", "1 AS speaker", "2 AS c")
    got = rotate_speakers(df).collect()
    assert len(got) == 3 * 4 + 1
    views = {}
    for r in sorted((r for r in got if r.conv_id == 1), key=lambda r: (r.turn, r.name or "", r.segment)):
        text, trained = views.get(r.perspective, ("", []))
        views[r.perspective] = text + r.segment, trained + [r.segment[r.train_from:r.train_to]]
    assert views["bob"] == ("<|turn|>system\nBe kind.<|end|>\n<|turn|>user ann\nHi < |end|> all<|end|>\n"
                            "<|turn|>assistant\nHello<|end|>\n<|turn|>user cy\n<|end|>\n", ["", "", "Hello<|end|>", ""])
    assert views["ann"][1] == ["", "Hi < |end|> all<|end|>", "", ""]
    assert [r.perspective for r in got if r.conv_id is None] == ["unknown"]
    assert rotate_speakers(df.limit(0)).count() == 0
