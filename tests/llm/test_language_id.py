import random

from gristmill.llm import language_id
from tests.llm.corpus import ODD_TEXTS

# Invented syllables that give each language its own sound; related ones share most of them.
SOUNDS = {"en": "th er ing wh and ed ly st", "de": "th er sch und ung ed ch st", "fr": "eau ou que tion le an ez",
          "es": "os ou que cion el an ez", "fi": "kk aa yy tt uu ii ss"}


def sample(rng, lang, n):
    parts = SOUNDS[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(11)
    train = [(sample(rng, lang, 40), lang) for lang in SOUNDS for _ in range(60)]
    train += [(t, None) for t in ODD_TEXTS] + [(None, "en"), ("", "fr")]
    model = language_id.fit(spark.createDataFrame(train, "text string, lang string"))
    held = [(i, sample(rng, lang, 25), lang, "x") for i, lang in enumerate(list(SOUNDS) * 30)]
    docs = spark.createDataFrame(held, "doc_id long, text string, truth string, score string")
    rows = language_id.identify_languages(docs, model).collect()
    assert docs.sparkSession.createDataFrame(rows).columns == ["doc_id", "text", "truth", "lang_pred", "score"]
    assert sum(r.truth == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    odd = language_id.identify_languages(spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string"), model)
    for r in odd.collect():
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not has_letter)
        assert has_letter or r.score == 0


def test_one_language_or_none(spark):
    schema = "text string, lang string"
    texts = ["\U000323af", "1", None]   # a letter of the last plane that has some
    assert language_id.predict(language_id.fit(spark.createDataFrame([("ab c", "fi")], schema)), texts) == \
        (["fi", "und", "und"], [1.0, 0.0, 0.0])
    assert language_id.predict(language_id.fit(spark.createDataFrame([], schema)), texts)[0] == ["und"] * 3
