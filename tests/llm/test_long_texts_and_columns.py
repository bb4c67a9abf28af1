"""Long labelled texts, near copies of vectors, personal data in awkward places, and columns named like an operator's own.

All names, numbers and secrets are made up for the tests.
"""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerolog.llm.language import identify_language
from aerolog.llm.quality import score_quality
from aerolog.llm.surrogates import canonical, find_entities, surrogate, written_like
from aerolog.llm.toxicity import score_toxicity
from aerolog.llm.vantage import nearest_neighbours


@pytest.fixture(scope="module")
def long_texts(spark):
    draw, parts = random.Random(1), {"en": "th er on re he in nd ha", "de": "sch ei un ge be ü ß ch"}
    rows = []
    for i in range(60):
        lang, rude, junk = "en" if i % 2 else "de", i % 3 == 0, i % 5 < 2
        words = ["".join(draw.choices(parts[lang].split(), k=3)) + ("$$" if junk else "") for _ in range(3500)]
        if rude:
            words[100::10] = ["zukkowik"] * len(words[100::10])
        rows.append((i, " ".join(words), lang, int(not junk), int(rude)))
    assert min(len(r[1]) for r in rows) > 20_000
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int").repartition(4).cache()


def test_models_learn_from_long_texts_alone(long_texts):
    labels = long_texts.select("doc_id", "quality", "toxic")
    languages = identify_language(long_texts).collect()
    assert np.mean([r.lang_pred == r.lang for r in languages]) > 0.95
    quality = score_quality(long_texts, labels).collect()
    assert np.mean([r.score for r in quality if r.quality]) > 0.3 + np.mean([r.score for r in quality if not r.quality])
    toxic = score_toxicity(long_texts, labels).collect()
    assert np.mean([(r.score > 0.5) == r.toxic for r in toxic]) > 0.95


def test_near_copies_in_single_precision_match_comparing_all(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(3, 16))
    vectors = (base[np.arange(600) % 3] * (1 + 1e-7 * draw.normal(size=(600, 16)))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id < 40")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(np.float64)
    for query in range(40):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert found[query] == np.lexsort((np.arange(600), distance))[:10].tolist()


@pytest.mark.parametrize(("text", "mentions"), [
    ("Señor Juan Carlos García Lopez came", ["Señor Juan Carlos García Lopez"]),
    ("Dear Mr\nPetrov, Frau Berg", ["Mr\nPetrov", "Frau Berg"]),
    ("from 2001:db8:0:1::42 at 12:30:45", ["2001:db8:0:1::42"]),
    ("IBAN DE89 3704 0044 0532 0130 00.", ["DE89 3704 0044 0532 0130 00"]),
    ("12 Sunset Dr Suite 5, std::dead, a::b", [])])
def test_finds_personal_data(text, mentions):
    assert [f["mention"] for f in find_entities(text)] == mentions


def test_surrogate_accounts_are_valid_and_keep_their_form():
    new = written_like("iban", "DE89 3704 0044 0532 0130 00", surrogate(b"k", "iban", canonical("iban", "DE89 3704 0044 0532 0130 00"), 0))
    plain = new.replace(" ", "")
    assert [len(part) for part in new.split(" ")] == [4, 4, 4, 4, 4, 2] and plain[:2] == "DE"
    assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


@pytest.mark.parametrize("part", ["Mr ", "key=", "sk-", "password='", "ab:", "DE89 "])
def test_search_time_grows_with_the_text_alone(part):
    began = time.process_time()
    find_entities(part * (300_000 // len(part)) + "1")
    assert time.process_time() - began < 20


def test_stages_keep_columns_named_like_their_own(spark, long_texts, tmp_path):
    own = ("score", "predicted", "held_out", "_row", "_content", "component_id")
    documents = long_texts.select("doc_id", "text", "lang", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in own])
    documents = documents.withColumn("n_chars", F.length("text").cast("long"))
    benchmark = documents.where("doc_id = 7").select(F.lit("item").alias("item_id"), F.substring("text", 500, 300).alias("text"))
    long_texts.select("doc_id", "quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    copies = documents.union(documents.where("doc_id = 9"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, copies, str(tmp_path))
        assert kept.schema == copies.schema, name
        rows = kept.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in own), name
        ids = sorted(r.doc_id for r in rows)
        if name == "near_duplicates":
            assert ids == list(range(60))
        elif name == "decontamination":
            assert 7 not in ids and len(ids) == 60
        elif name == "personal_data":
            assert len(ids) == 61
