"""Language identification: features against a plain version, and accuracy on texts not learned from."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from eventlens.llm.language import FEATURE_BITS, UNKNOWN, document_languages, features, language_of, learn_languages

#: A few common words of three languages; the texts made of them are made up.
WORDS = {
    "en": "the of and to in is that it was for with are this have from not but they which their".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als über schön".split(),
    "fr": "de la le et les des en un une du est pour que qui dans sur plus par ne pas être à".split(),
}


def plain_features(text: str) -> list[int]:
    letters = "".join(c if c.isalpha() else " " for c in text.lower())
    letters, found = f" {re.sub(' +', ' ', letters).strip(' ')} ", []
    for n in range(1, 5):
        for i in range(len(letters) - n + 1):
            value = 0
            for c in letters[i : i + n]:
                value = (value * 0x01000193 + ord(c) + 1) % 2**32
            found.append((value * 0x9E3779B1 % 2**32) >> (32 - FEATURE_BITS))
    return sorted(found)


def test_features_of_a_batch_equal_those_of_each_text():
    texts = ["One, two!", "", "ÄÖ  x1y", "日本語 ok", "a", "İx", "..", "last one\n"]
    found, owners, has_letters = features(texts)
    assert has_letters.tolist() == [True, False, True, True, True, True, False, True]
    for i, text in enumerate(texts):
        if has_letters[i]:
            assert sorted(found[owners == i].tolist()) == plain_features(text)


def sentences(seed: int, n: int) -> list[tuple[str, str]]:
    rnd = random.Random(seed)
    return [(lang, " ".join(rnd.choice(WORDS[lang]) for _ in range(12))) for lang in WORDS for _ in range(n)]


@pytest.fixture(scope="module")
def learned(spark):
    rows = [*sentences(1, 50), (None, "sans langue"), ("en", None)]
    return learn_languages(spark.createDataFrame(rows, "lang string, text string").repartition(3))


def test_unseen_texts(spark, learned):
    rows = [*sentences(2, 100), ("und", None), ("und", ""), ("und", " 12 – !"), ("en", "the " * 600_000)]
    table = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    found = table.select("lang", language_of(spark, "text", *learned).alias("found")).collect()
    assert len(found) == len(rows)
    assert np.mean([r.lang == r.found.lang for r in found]) > 0.98
    assert all(0 <= r.found.score <= 1 for r in found)
    assert all((r.found.lang == UNKNOWN) == (r.lang == UNKNOWN) for r in found)


def test_nothing_learned(spark):
    nothing = learn_languages(spark.createDataFrame([], "lang string, text string"))
    table = spark.createDataFrame([("some text",), (None,)], "text string")
    assert {tuple(r[0]) for r in table.select(language_of(spark, "text", *nothing)).collect()} == {(UNKNOWN, 0.0)}


def test_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = document_languages(spark, sf001).collect()
    assert {r.doc_id for r in found} == set(truth)
    held_out = [r for r in found if r.held_out and r.lang_pred != UNKNOWN]
    assert len(held_out) > 150
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held_out]) > 0.97
