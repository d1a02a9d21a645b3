"""Language identification in two steps: language family, then language.

Texts are described by the frequencies of their character trigrams. Linear
support vector machines, one for each pair, first choose among language
families and then among the languages of the chosen family, where closely
related languages are told apart by features of their own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gristmill.llm.bpe_chunks import blocks
from gristmill.llm.storage import stored

# ISO 639-1 codes of some language families; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "de en nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "indo-aryan": "hi ur bn pa gu mr ne si",
    "turkic": "tr az kk ky uz tk tt",
    "uralic": "fi et hu",
    "semitic": "ar he am mt",
}
FEATURES = 1024              # hashed trigram frequencies
MAX_TRAINING_ROWS = 2000     # labelled texts per language used for training
UNDETERMINED = "und"


# Whether each code point is a letter; planes beyond the table hold none.
LETTER = np.array([chr(c).isalpha() for c in range(0x40000)] + [False])


def family_of(language: str) -> str:
    return next((f for f, codes in FAMILIES.items() if language in codes.split()), language)


def trigram_frequencies(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Root of the relative frequency of each hashed trigram of letters, a row per text.

    Case is ignored, and everything but letters separates words. The second
    result tells which texts have a letter.
    """
    low = "\n".join(texts).lower() if texts else ""
    codes = np.frombuffer(low.encode("utf-32-le"), np.uint32)
    if len(low) != sum(map(len, texts)) + max(0, len(texts) - 1):  # lower case may be longer
        parts = [t.lower() for t in texts]
        codes = np.frombuffer("\n".join(parts).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    else:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes + 1)[:len(codes)]
    letter = LETTER[np.minimum(codes, len(LETTER) - 1)]
    code = np.where(letter, codes, np.uint32(32)).astype(np.uint32)
    has = np.bincount(owner[letter], minlength=len(texts)) > 0
    if len(code) < 3:
        return np.zeros((len(texts), FEATURES), np.float32), has
    grams = (code[:-2] * np.uint32(0x9E3779B1)) ^ (code[1:-1] * np.uint32(0x85EBCA6B)) ^ (code[2:] * np.uint32(0xC2B2AE35))
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(22)
    use = (letter[1:-1] & (owner[:-2] == owner[2:]))
    table = np.bincount(owner[1:-1][use] * FEATURES + grams[use], minlength=len(texts) * FEATURES)
    table = table[:len(texts) * FEATURES].reshape(len(texts), FEATURES).astype(np.float32)
    return np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1)), has


def _fit_pairs(rows: DataFrame, labels: dict[str, str]) -> dict[tuple[str, str], np.ndarray]:
    """A linear machine for each pair of classes; ``labels`` gives the class of each language."""
    machines = {}
    for a, b in combinations(sorted(set(labels.values())), 2):
        of = {lang: float(c == a) for lang, c in labels.items() if c in (a, b)}
        target = F.create_map(*(F.lit(x) for kv in of.items() for x in kv))[F.col("lang")]
        fitted = LinearSVC(regParam=1e-4, maxIter=30, standardization=False).fit(
            rows.where(F.col("lang").isin(list(of))).select(target.alias("label"), "features"))
        machines[a, b] = np.append(fitted.coefficients.toArray(), fitted.intercept)
    return machines


def fit(labelled: DataFrame, most_rows: int = MAX_TRAINING_ROWS) -> dict:
    """Train on ``text`` and ``lang`` of the rows that have both.

    Of each language about ``most_rows`` texts are used, chosen by a hash of the
    text. Returns plain arrays: the machines between families, those between the
    languages of each family, and the languages learned.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = {lang: family_of(lang) for lang in counts}
    if len(languages) < 2:
        return {"languages": languages, "families": {}, "within": {}}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, most_rows / n))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def features(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                x, _ = trigram_frequencies(block.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([block.column("lang"), pa.array(list(x), pa.list_(pa.float32()))],
                                                 names=["lang", "x"])

    sample = stored(sample.mapInArrow(features, "lang string, x array<float>"), "language-sample")
    sample = sample.select("lang", array_to_vector("x").alias("features")).coalesce(4)
    within = {}
    for family in set(languages.values()):
        members = {lang: lang for lang, f in languages.items() if f == family}
        within[family] = _fit_pairs(sample, members)
    return {"languages": languages, "families": _fit_pairs(sample, languages), "within": within}


def _choose(x: np.ndarray, classes: list[str], machines: dict) -> tuple[np.ndarray, np.ndarray]:
    """For each row the class that wins most clearly over all others, and how clearly (0 to 1)."""
    won = np.zeros((len(x), len(classes)))
    for (a, b), w in machines.items():
        p = 1 / (1 + np.exp(-np.clip(4 * (x @ w[:-1] + w[-1]), -30, 30)))
        won[:, classes.index(a)] += p
        won[:, classes.index(b)] += 1 - p
    score = won.max(axis=1) / (len(classes) - 1) if len(classes) > 1 else np.ones(len(x))
    return won.argmax(axis=1), score


def predict(model: dict, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and score of each text."""
    x, has_letter = trigram_frequencies([t or "" for t in texts])
    families = sorted(set(model["languages"].values()))
    if not families:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    family, family_score = _choose(x, families, model["families"])
    language = np.full(len(texts), UNDETERMINED, object)
    score = np.zeros(len(texts))
    for i, name in enumerate(families):
        members = sorted(lang for lang, f in model["languages"].items() if f == name)
        rows = np.flatnonzero(has_letter & (family == i))
        best, clear = _choose(x[rows], members, model["within"].get(name, {}))
        language[rows] = np.array(members, object)[best]
        score[rows] = np.minimum(family_score[rows], clear)
    return language.tolist(), score.tolist()


def identify_languages(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, by the whole ``text`` alone.

    A null text, or one without a letter, gets ``und`` and 0. If only one
    language was learned, every text with a letter gets it. Other columns pass
    through, except earlier ones named like the two added.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    own = [f for f in docs.schema if f.name not in ("lang_pred", "score")]

    def run(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                languages, scores = predict(held.value, block.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(f.name) for f in own), pa.array(languages, pa.string()),
                     pa.array(scores, pa.float64())], names=[*(f.name for f in own), "lang_pred", "score"])

    schema = StructType([*own, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(*(F.col(f"`{f.name}`") for f in own)).mapInArrow(run, schema)
