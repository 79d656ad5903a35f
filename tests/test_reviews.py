"""Exports whose records span lines, builds over the caller's own files, and safe replacement."""

import csv
import os

import pytest

from starmart.__main__ import arguments, build
from starmart.plans.build import build_reviews
from starmart.sources.csv import read_text_csv
from starmart.sources.parquet import read_parquet, write_parquet
from starmart.sources.zones import check_disjoint
from tests.test_build import FILES, zones_in

# Made-up comments with everything that CSV tools like to change.
COMMENTS = [None, "", " ", "two\nlines", "two\r\nlines", "\n", "\r\n", 'said "no", twice; then \\ left', "\\", '"', "ends in \\",
            " padded ", "a\u0301 and á", "#1", "x" * 50_000]


def write_reviews(folder, line_end):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/forms.csv", "w", newline="", encoding="utf-8") as f:
        f.write("review_id,order_id,review_score,review_comment_message,review_creation_date" + line_end)
        for i, text in enumerate(COMMENTS):
            field = "" if text is None else '"' + text.replace('"', '""') + '"'
            f.write(f"r{i},o{i},{i % 5 + 1 if i else ''},{field},2023-01-{i + 1:02} 00:00:00{line_end}")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
def test_every_comment_survives(spark, scratch, line_end):
    write_reviews(f"{scratch}/src", line_end)
    got = build_reviews(spark, f"{scratch}/src", "forms.csv", zones_in(f"{scratch}/z"))
    assert [f.dataType.simpleString() for f in got.schema] == ["string", "string", "int", "string", "timestamp_ntz"]
    rows = {r.review_id: r for r in got.collect()}
    assert [rows[f"r{i}"].review_comment_message for i in range(len(COMMENTS))] == COMMENTS
    assert rows["r0"].review_score is None and str(rows["r2"].review_creation_date) == "2023-01-03 00:00:00"


def test_bad_scores_stop_the_build(spark, scratch):
    os.makedirs(f"{scratch}/src")
    with open(f"{scratch}/src/forms.csv", "w") as f:
        f.write("review_id,order_id,review_score,review_comment_message,review_creation_date\nr,o,good,,2023-01-01 00:00:00\n")
    with pytest.raises(Exception, match="not a value of type int"):
        build_reviews(spark, f"{scratch}/src", "forms.csv", zones_in(f"{scratch}/z"))


def test_one_command_builds_the_callers_files(spark, scratch):
    src, z = f"{scratch}/src", f"{scratch}/z"
    write_reviews(src, "\n")
    for name, text in FILES.items():
        with open(f"{src}/my {name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    with open(f"{src}/paid.csv", "w") as f:
        csv.writer(f).writerows([["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
                                 ["o1", 1, "voucher", 1, "33.10"], ["o1", 1, "voucher", 1, "33.10"]])
    places = ["build", "--source", src, "--raw", f"{z}/raw", "--silver", f"{z}/silver", "--gold", f"{z}/gold"]
    files = [a for n in FILES for a in ("--file", f"{n}=my {n}.csv")]
    command = [*places, *files, "--file", "payments=paid.csv", "--file", "order_reviews=forms.csv"]
    for _ in range(2):      # a rerun leaves the same tables
        counts = {(r.layer, r.table_name): r.n_rows for r in build(spark, arguments().parse_args(command)).collect()}
        assert len(counts) == 14
        assert counts["silver", "reviews"] == counts["gold", "fact_reviews"] == len(COMMENTS)
        assert counts["silver", "payments"] == counts["gold", "fact_payments"] == 2
        assert read_parquet(spark, f"{z}/gold/fact_payments").first().payment_value == 33.1

    missing = [*command, "--file", "sellers=gone.csv"]
    missing[missing.index(f"{z}/raw")] = f"{z}/raw2"
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        build(spark, arguments().parse_args(missing))
    assert not os.path.exists(f"{z}/raw2")
    with pytest.raises(ValueError, match="files must name"):
        build(spark, arguments().parse_args([*command, "--file", "stock=x.csv"]))


def test_overlaps_are_found_in_any_spelling(spark, scratch):
    os.makedirs(f"{scratch}/real")
    os.symlink(f"{scratch}/real", f"{scratch}/link")
    for a, b in [("/tmp/x/../y", "/tmp/y"), ("/tmp//y", "/tmp/y"), ("some/folder", os.path.abspath("some/folder")),
                 ("s3://bucket/x", "s3a://bucket/x"), ("file:/tmp/y", "/tmp/y/inner"),
                 (f"{scratch}/link/t", f"{scratch}/real/t")]:
        with pytest.raises(ValueError, match="overlap"):
            check_disjoint(spark, a=a, b=b)
    check_disjoint(spark, a="/tmp/y", b="/tmp/yy", c="s3a://bucket/tmp/y", d="s3a://other/tmp/y")


def test_a_stopped_write_leaves_the_earlier_table(spark, scratch):
    path = f"{scratch}/gold/t"
    for n in (3, 5, 4):
        write_parquet(spark.range(n), path)
        assert read_parquet(spark, path).count() == n
    with pytest.raises(Exception):
        write_parquet(spark.range(9).selectExpr("raise_error('stop') AS id"), path)
    assert read_parquet(spark, path).count() == 4
    # A run that ended between its two renames: the next one starts from the earlier table.
    os.rename(path, f"{scratch}/gold/_t.swap")
    write_parquet(spark.range(6), path)
    assert read_parquet(spark, path).count() == 6
    assert sorted(os.listdir(f"{scratch}/gold")) == ["_t.previous", "t"]


def test_quoted_empty_text_is_not_null(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write('id,a.b\n1,\n2,""\n')
    assert sorted(map(tuple, read_text_csv(spark, f"{scratch}/a.csv").collect())) == [("1", None), ("2", "")]


@pytest.mark.parametrize("size", [7, 40, 1000])
def test_records_that_span_lines_are_read_in_pieces(spark, scratch, monkeypatch, size):
    """Made-up comments; pieces of a few bytes cut them anywhere, some into several."""
    texts = ["plain", 'a "quoted", word', "two\nlines", "\n\n", 'ends in "', "crlf\r\n inside", ",\n\",\"\n,", "x\n" * 30, " ", "", None,
             'back\\slash "', "é\n漢"]
    rows = [(str(i), t, str(i)) for i, t in enumerate(texts * 3)]
    field = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    os.makedirs(f"{scratch}/in, put")
    for k in range(2):
        with open(f"{scratch}/in, put/{k}.csv", "w", newline="") as f:
            f.write("a,b,c\n" + "".join(f"{a},{field(t)},{c}\n" for a, t, c in rows[k::2]) + ('90,5" disk,90\n' if k else ""))
    monkeypatch.setattr("starmart.sources.csv.SPANNING_BYTES_PER_TASK", size)
    df = read_text_csv(spark, f"{scratch}/in, put")
    assert df.rdd.getNumPartitions() > 2 or size == 1000
    assert sorted(map(tuple, df.collect()), key=str) == sorted([*rows, ("90", '5" disk', "90")], key=str)
