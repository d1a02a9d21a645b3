"""Tokens, counts, dedup, addresses and the score jobs."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gristmill.operators import sketches as sk
from gristmill.operators import text as t
from tests.conftest import lines_df


def _counts(df):
    return {r.word: r["count"] for r in df.collect()}


def test_tokens_keep_case_punctuation_and_odd_spaces(spark):
    rows = ["Ske ske,  SKE\tske", "a\x0bb c d\x0ce", "", "   ", "x\r"]
    assert _counts(t.word_count(lines_df(spark, rows))) == {
        "Ske": 1, "ske,": 1, "SKE": 1, "ske": 1, "a\x0bb": 1, "c d": 1, "e": 1, "x": 1}


def test_empty_input(spark):
    empty = lines_df(spark, []).limit(0)
    assert t.word_count(empty).count() == 0
    assert [tuple(r) for r in t.line_count(empty).collect()] == [(0,)]


def test_line_count_counts_blank_lines(spark):
    assert t.line_count(lines_df(spark, ["a", "", " ", "a"])).first().lines == 4


def test_routing_bucket(spark):
    out = {r.word: r.bucket for r in t.word_count_routed(lines_df(spark, ["is this Sam SAM"])).collect()}
    assert out == {"is": 0, "this": 0, "Sam": 1, "SAM": 1}


def test_by_directory_and_document_frequency(spark):
    df = spark.createDataFrame([("text/a/1.txt", 1, "x y"), ("text/a/2.txt", 1, "x"), ("text/b/3.txt", 1, "x x")],
                               "file string, line_no bigint, line string")
    by_dir = {(r.directory, r.word): r["count"] for r in t.word_count_by_directory(df).collect()}
    assert by_dir == {("text/a", "x"): 2, ("text/a", "y"): 1, ("text/b", "x"): 2}
    df_ = {r.word: (r.files, r["count"]) for r in t.word_document_frequency(df).collect()}
    assert df_ == {"x": (3, 4), "y": (1, 1)}


def test_top_words_ties_by_word(spark):
    out = [tuple(r) for r in t.top_words(lines_df(spark, ["b a c b a d"]), 3).collect()]
    assert out == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_dedup_exact_and_idempotent(spark):
    rows = [" 10.0.0.1", "10.0.0.1 ", "10.0.0.1", "10.0.0.1\r", "", ""]
    once = t.dedup_lines(lines_df(spark, rows))
    assert sorted(r.line for r in once.collect()) == ["", " 10.0.0.1", "10.0.0.1", "10.0.0.1 "]
    twice = t.dedup_lines(once.selectExpr("'f' AS file", "0L AS line_no", "line"))
    assert sorted(r.line for r in twice.collect()) == sorted(r.line for r in once.collect())


def test_address_counts_normalise(spark):
    df = spark.createDataFrame([("a", 1, " 2001:DB8::1\r"), ("b", 1, "2001:db8::1"), ("b", 2, " 10.0.0.01 "),
                                ("b", 3, "  ")], "file string, line_no bigint, line string")
    out = {r.address: (r["count"], r.files) for r in t.address_counts(df).collect()}
    assert out == {"2001:db8::1": (2, 2), "10.0.0.01": (1, 1)}


def test_scores_accept_reject_and_ties(spark):
    # made-up score lines, including deliberately malformed ones
    rows = ["ann\t5", "bob\t5", "cid\t 9 ", "dan\t-3", "", "  \t ", "eve 7", "fay\t1\tx", "gus\tabc",
            "hal\t2147483648", "ivy\t2147483647", "\t4", "Jo\t9\r"]
    df = lines_df(spark, rows)
    reasons = {r.line_no: r.reason for r in t.score_rejects(df).collect()}
    assert reasons == {5: "blank", 6: "blank", 7: "no_tab", 8: "bad_score", 9: "bad_score", 10: "bad_score"}
    assert [tuple(r) for r in t.top_n_scores(df, 2).collect()] == [("cid", 9), ("ivy", 2147483647)]
    assert [tuple(r) for r in t.top_n_scores(df, 10).collect()][:3] == [("dan", -3), ("", 4), ("bob", 5)]
    best = {r.name: (r.best_score, r.lines) for r in t.best_score_per_name(df).collect()}
    assert best["cid"] == (9, 1) and best["Jo"] == (9, 1) and best[""] == (4, 1)


def test_fewer_scores_than_n(spark):
    assert [tuple(r) for r in t.top_n_scores(lines_df(spark, ["a\t1"]), 2).collect()] == [("a", 1)]


def test_sketches_close_to_exact(spark):
    rows = [" ".join(f"w{i}_{j}" for j in range(50)) for i in range(200)]
    df = lines_df(spark, rows)
    est = sk.approx_distinct_words(df).first().distinct_words
    assert abs(est - 10000) <= 0.03 * 10000
    # 1000 occurrences: hot 5%, warm 0.6% must be reported, cold 0.2% must not
    heavy = lines_df(spark, ["hot " * 50 + "warm " * 6 + "cold " * 2 + " ".join(f"c{i}" for i in range(942))])
    words = {r.word: r["count"] for r in sk.heavy_hitter_words(heavy).collect()}
    assert words == {"hot": 50, "warm": 6}


def test_approx_distinct_addresses_scopes(spark):
    df = spark.createDataFrame([("logs/a/1", 1, "10.0.0.1"), ("logs/a/2", 1, "10.0.0.2"), ("logs/b/1", 1, "10.0.0.1")],
                               "file string, line_no bigint, line string")
    out = {r.directory: r.addresses for r in sk.approx_distinct_addresses(df).collect()}
    assert out == {"logs/a": 2, "logs/b": 1, "*": 2}


@settings(max_examples=30, deadline=None)
@given(items=st.lists(st.tuples(st.text(alphabet="abAB \t", max_size=4),
                                st.one_of(st.integers(-2 ** 40, 2 ** 40).map(str),
                                          st.text(alphabet="0123456789+- x\t", max_size=12)),
                                st.sampled_from(["", " ", "  "])), min_size=1, max_size=8))
def test_score_rules_match_plain_python(spark, items):
    import re

    lines = [f"{name}\t{pad}{score}{pad}" for name, score, pad in items]
    expect = {}
    for i, line in enumerate(lines):
        if all(ord(ch) <= 32 for ch in line):
            reason = "blank"
        elif "\t" not in line:
            reason = "no_tab"
        else:
            rest = line.split("\t", 1)[1].strip(" ")
            ok = re.fullmatch(r"[+-]?[0-9]+", rest) and -2 ** 31 <= int(rest) < 2 ** 31
            reason = None if ok else "bad_score"
        if reason:
            expect[i + 1] = reason
    got = {r.line_no: r.reason for r in t.score_rejects(lines_df(spark, lines)).collect()}
    assert got == expect
