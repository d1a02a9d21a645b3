"""The corpus pipeline, stage by stage, on invented documents with odd rows among them."""

import random

import corpus_pipeline
from tests.llm.corpus import text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _run(spark, folder, docs, benchmark):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_dir):
    rng = random.Random(5)
    clean = [text(rng, 80) for _ in range(12)]
    notice = "all of these words recur at the end of several documents"
    question = text(rng, 30)
    texts = clean + [clean[0], clean[1].replace("\n", " ") + " more", None, "", "12 34 !", text(rng, 60) + "\n" + notice,
                     text(rng, 60) + "\n" + notice, notice, text(rng, 20) + "\n" + question]
    docs = [(i, t, ("aa", "bb", None)[i % 3], None, len(t or "")) for i, t in enumerate(texts)]
    kept = _run(spark, tmp_dir, docs, [("q", question), (None, None)])
    # gone: an exact copy and a near copy set as one line, three without letters, one that only repeats a line, one with a benchmark text
    assert set(kept) == {*range(12), 17, 18}
    assert all(n > 0 for n in kept.values())


def test_exact_copies_with_short_lines_go(spark, tmp_dir):
    rng = random.Random(9)
    notice = "all of these words recur at the end of several documents"
    original = text(rng, 60) + "\nHaanth."
    verses = text(rng, 24, line=3) + "\n" + notice
    texts = [original, text(rng, 60) + "\n" + notice, original, verses, original]
    docs = [(i, t, ("aa", "bb")[i % 2], None, len(t)) for i, t in enumerate(texts)]
    # a text of short lines stays, though its only long line recurs
    assert set(_run(spark, tmp_dir, docs, [])) == {0, 1, 3}


def test_near_copies_leave_no_scraps(spark, tmp_dir):
    rng = random.Random(12)
    notice = "all of these words recur at the end of several documents"
    originals = [text(rng, 240) + "\n" + notice for _ in range(4)]
    copies = []
    for original in originals:
        lines = original.split("\n")
        for k in (1, 9):
            changed = list(lines)
            changed[k] = " ".join(["quite", *changed[k].split(" ")[1:]])
            copies.append("\n".join(changed))
    texts = [text(rng, 50) + "\n" + notice, *originals, *copies]
    docs = [(i, t, ("aa", "bb")[i % 2], None, len(t), "x", 7) for i, t in enumerate(texts)]
    schema = SCHEMA + ", original string, document int"
    frame = spark.createDataFrame(docs, schema)
    cleaned = corpus_pipeline.drop_recurring_lines(spark, frame, tmp_dir)
    assert cleaned.schema == frame.schema
    rows = {r.doc_id: r for r in cleaned.collect()}
    assert [rows[i].text for i in range(len(texts))] == [texts[0], *(t.removesuffix("\n" + notice) for t in texts[1:])]
    assert all(r.n_chars == len(r.text) for r in rows.values())
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, cleaned, tmp_dir).collect()} == {*range(5)}


def test_recurring_lines_go_without_python_tasks(spark, tmp_dir, monkeypatch):
    rng = random.Random(15)
    notice = "all of these words recur at the end of several documents"
    original = text(rng, 240)
    texts = [text(rng, 50) + "\n" + notice, original + "\n" + notice, original.replace("\n", "\nquite ", 1)]
    frame = spark.createDataFrame([(i, t, "aa", None, len(t)) for i, t in enumerate(texts)], SCHEMA)
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.delattr(type(frame), name)
    rows = corpus_pipeline.drop_recurring_lines(spark, frame, tmp_dir).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: original, 2: texts[2]}


def test_unlabelled_documents_and_no_documents(spark, tmp_dir):
    rng = random.Random(6)
    docs = [(i, text(rng, 50), None, "s", 1) for i in range(4)]
    assert set(_run(spark, f"{tmp_dir}/unlabelled", docs, [])) == {0, 1, 2, 3}
    assert _run(spark, f"{tmp_dir}/none", [], []) == {}
