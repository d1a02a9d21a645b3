import random

from gristmill.llm import line_templates
from tests.llm.corpus import ODD_TEXTS, text


def clean(frame):
    return {r.doc_id: r for r in line_templates.drop_recurring_lines(frame).collect()}


def test_first_document_keeps_recurring_lines(spark):
    rng = random.Random(4)
    own = [text(rng, 60) for _ in range(8)]
    passage = text(rng, 60, line=60)
    logs = [f"Request {n} served to user u{n} in {n * 7} ms by host" for n in range(8)]
    docs = [(i, f"{own[i]}\n{passage}\n{logs[i]}\nThe end.") for i in range(8)]
    rows = clean(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows[0].text == docs[0][1] and rows[0].n_dropped == 0
    for i in range(1, 8):
        assert rows[i].text == f"{own[i]}\nThe end."
        assert (rows[i].n_lines, rows[i].n_dropped) == (8, 2)


def test_differing_words_are_fields_of_the_template(spark):
    line = "we thank our dear friend {} for the many long and happy years at this place in town"
    docs = [(i, line.format(n)) for i, n in enumerate(["ann", "ann", "bob", "carl"])]
    docs.append((9, "we thank our dear guests who came from far away and stayed until the end of it all"))
    rows = clean(spark.createDataFrame(docs, "doc_id long, text string"))
    assert [r.n_dropped for _, r in sorted(rows.items())] == [0, 1, 1, 1, 0]


def test_numeric_tables_stay(spark):
    rng = random.Random(7)

    def table(form, n):
        return "\n".join(form.format(*(rng.randint(0, 999) for _ in range(n))) for _ in range(6))

    forms = [("{} {} {} {} {} {}", 6), ("{}    {}    {}", 3), ("| {} | {} | {} | {} | {} |", 5), ("Spain {} {} {} {} {}", 5),
             ("gross domestic product at constant prices {} {} {} {}", 4)]
    docs = [(i, "\n".join(table(*f) for f in forms) + "\n0 0 0 0 0 0") for i in range(4)]
    rows = clean(spark.createDataFrame(docs, "doc_id long, text string"))
    assert [(rows[i].text, rows[i].n_dropped) for i in range(4)] == [(t, 0) for _, t in docs]


def test_short_sentences_differing_in_one_word_stay(spark):
    forms = ["What is the capital of {}?", "We went to {} by train", "The old town of {} lies on a river",
             "In spring the roads to {} are closed by snow"]
    docs = [(i, "\n".join(f.format(n) for f in forms)) for i, n in enumerate(["France", "France", "Spain", "Italy"])]
    rows = clean(spark.createDataFrame(docs, "doc_id long, text string"))
    assert [rows[i].n_dropped for i in range(4)] == [0, 4, 0, 0]


def test_templates_beside_a_more_frequent_line_are_found(spark):
    frequent = "we thank our dear guests who came from far away and stayed until the end of it all"
    forms = ["we thank our dear friend {} for the many long and happy years at this place in town",
             "we thank our dear readers for their letters and wish them all a good year says {} today",
             "{} has left a message for you that can be read on the board beside the front door"]
    docs = [(i, "\n".join([frequent, *(f.format(n) for f in forms)])) for i, n in enumerate(["ann", "bob", "carl", "dora"])]
    docs += [(i, frequent) for i in range(4, 9)]
    docs.append((9, "we thank our dear friend ann for the two short and rainy years at that house in town"))
    rows = clean(spark.createDataFrame(docs, "doc_id long, text string"))
    assert [rows[i].n_dropped for i in range(10)] == [0, 4, 4, 4, 1, 1, 1, 1, 1, 0]


def test_repeats_within_a_document_stay(spark):
    t = "one two three four five six\n" * 5
    assert clean(spark.createDataFrame([(1, t)], "doc_id long, text string"))[1].text == t


def test_odd_rows(spark):
    schema = "doc_id long, text string, pos int, row string, n_lines string, dropped_lines int"
    rows = [(i, t, i, "r", "old", 5) for i, t in enumerate(ODD_TEXTS)]
    rows += [(90, "a b c d e f\nx", 1, None, None, None)] * 2 + [(None, "a b c d e f\ny", 2, "r", "old", 5)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, schema))
    assert out.columns == ["doc_id", "text", "pos", "row", "dropped_lines", "n_lines", "n_dropped"]
    assert sorted((r.doc_id is None, r.doc_id, r.text, r.pos) for r in out.collect() if r.doc_id is not None) == \
        sorted((False, r[0], r[1], r[2]) for r in rows if r[0] is not None)
    assert all(r.n_dropped == 0 for r in out.collect())
    assert line_templates.drop_recurring_lines(spark.createDataFrame([], schema)).count() == 0


def test_main_path_runs_no_python(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    plan = line_templates.drop_recurring_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
