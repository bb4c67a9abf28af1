"""Classifiers: accuracy on held-out rows made up here, and odd rows."""

from __future__ import annotations

import random
import zlib

import pytest

from aerolog.llm.language import identify_language
from aerolog.llm.quality import score_quality
from aerolog.llm.toxicity import score_toxicity

SYLLABLES = {"en": "th er on an re he in ed nd ha", "de": "en er ch ei un sch ge be ü ß",
             "fr": "es le re en ou é è eau ai qu", "es": "os as ar ción que la ñ ll do í"}


def prose(draw: random.Random, lang: str = "en", n: int = 60) -> list[str]:
    parts = SYLLABLES[lang].split()
    return ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """(doc_id, text, lang, quality, toxic, score); junk is symbols, and the rude word is made up."""
    draw, rows = random.Random(4), []
    for i in range(640):
        lang = draw.choice(list(SYLLABLES))
        text, junk, rude = prose(draw, lang), i % 4 == 0, i % 3 == 0
        if junk:
            text = [w + "$$$" for w in text]
        if rude:
            text[draw.randrange(60)] = "zukkowik"
        rows.append((i, " ".join(text), lang, int(not junk), int(rude), "clash"))
    return [*rows, (1000, None, None, None, None, None), (1001, "", "en", 1, 0, ""), (1002, "12 + 3", None, 1, 0, ""),
            (None, "th er on", "en", 1, 0, ""), rows[0]]


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id bigint, text string, lang string, quality int, toxic int, score string")


def accuracy(rows, truth) -> float:
    tested = [r for r in rows if r.held_out and r.doc_id < 640]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in tested)
    assert len(tested) > 100
    return sum(truth(r) for r in tested) / len(tested)


@pytest.mark.parametrize(("score", "label"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_scores_hold_on_unseen_documents(documents, corpus, score, label):
    rows = score(documents, documents.select("doc_id", label)).collect()
    assert len(rows) == len(corpus)
    assert all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, lambda r: r.predicted == r[label]) > 0.95


def test_languages_hold_on_unseen_documents(documents, corpus):
    rows = identify_language(documents).collect()
    assert len(rows) == len(corpus)
    assert accuracy(rows, lambda r: r.lang_pred == r.lang) > 0.97
    assert {r.lang_pred for r in rows if r.doc_id in (1000, 1001, 1002)} == {"und"}


def test_a_misspelling_scores_like_its_word(spark, documents):
    odd = spark.createDataFrame([(1, "th er on zukkowikk an re he"), (2, "th er on and an re he")], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in score_toxicity(odd.union(documents.select("doc_id", "text")),
                                                       documents.select("doc_id", "toxic")).where("doc_id < 3").collect()
             if r.text.startswith("th er on")}
    assert score[1] > 0.5 > score[2]


def test_without_labels_the_scores_are_even(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    some = documents.limit(3)
    assert {r.score for r in score_quality(some, none).collect()} == {0.5}
    assert {r.score for r in score_toxicity(some, none).collect()} == {0.5}
    assert {r.lang_pred for r in identify_language(some, documents.limit(0)).collect()} == {"und"}
    assert score_quality(documents.limit(0), none).count() == 0
