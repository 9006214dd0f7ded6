"""Language identification against a plain naive Bayes, and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from immolake.llm import language_id

#: Made-up texts draw on these words.
WORDS = {
    "de": "der hund läuft schnell über die straße und sucht einen knochen im garten".split(),
    "en": "the dog runs quickly across the street and looks for bones in the garden".split(),
    "fr": "le chien court vite dans la rue et cherche des os près du jardin".split(),
}


@pytest.fixture(scope="module")
def texts() -> list[tuple[str, str]]:
    rng = random.Random(2)
    return [(" ".join(rng.choices(WORDS[lang], k=rng.randrange(6, 40))), lang) for lang in WORDS for _ in range(60)]


@pytest.fixture(scope="module")
def model(spark, texts):
    rows = [*texts, (None, "en"), ("no language here", None), texts[0], texts[0]]
    return language_id.fit(spark.createDataFrame(rows, "text string, lang string"))


def grams(text: str) -> list[str]:
    text = f"   {text}   "
    return [text[i : i + n] for i in range(len(text) - 3) for n in language_id.LENGTHS]


def test_scores_equal_plain_counts(texts, model):
    counts = {lang: Counter(g for t, l in set(texts) if l == lang for g in grams(t)) for lang in WORDS}
    text = "die straße and the rue"
    sizes = Counter(lang for _, lang in [*texts, texts[0], texts[0]])
    want = []
    for lang, found in counts.items():
        total = sum(found.values()) + 0.5 * language_id.BUCKETS
        want.append(math.log(sizes[lang] / sum(sizes.values())) + sum(math.log((found[g] + 0.5) / total) for g in grams(text)))
    names, scores = model.predict(pa.array([text]))
    assert names == [list(counts)[int(np.argmax(want))]]
    assert scores[0] == pytest.approx(1 / sum(math.exp(w - max(want)) for w in want), rel=0.2)


def test_unseen_texts(spark, model):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=12)), lang) for i, lang in enumerate([*WORDS] * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts(spark, model):
    long = "der hund läuft über die straße " * 40_000
    rows = [(1, None), (2, ""), (3, " 12 ́ !?"), (4, "THE GARDEN"), (4, "THE GARDEN"), (None, long), (5, "语言")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as score", "'x' as id")
    found = language_id.identify(docs, model)
    assert found.columns == ["doc_id", "lang_pred", "score"]
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert by_id[1] == by_id[2] == by_id[3] == ("und", 0.0)
    assert by_id[4][0] == "en" and by_id[None][0] == "de" and by_id[5][0] in WORDS
    assert found.count() == len(rows)
    assert language_id.identify(docs.where("false"), model).count() == 0


def test_a_text_scores_alike_alone_and_among_others(model, texts):
    some = [t for t, _ in texts[::7]] + ["x" * (language_id._STEP + 5)]
    names, scores = model.predict(pa.array(some))
    for text, name, score in zip(some, names, scores):
        alone, [p] = model.predict(pa.array([text]))
        assert alone == [name] and p == pytest.approx(score, rel=1e-9)


def test_without_labelled_rows_nothing_is_determined(spark):
    model = language_id.fit(spark.createDataFrame([("text", None)], "text string, lang string"))
    assert model.predict(pa.array(["the dog"]))[0] == ["und"]
