"""Learned models: held-out accuracy on stored documents, and defined results for odd rows."""

import os
import random

import numpy as np

from deskspark.llm import language, samples, toxicity
from tests.llm.rows import document_rows, documents


def table(spark, name, scale="sf0.01"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def test_lexicon_finds_every_term_within_one_edit():
    rng = random.Random(4)

    def word(low, high):
        return "".join(rng.choice("abc") for _ in range(rng.randrange(low, high)))

    lexicon = toxicity.Lexicon({word(3, 9): rng.random() + 1 for _ in range(40)})
    for text in [word(3, 10) for _ in range(500)]:
        near = {t for t in lexicon.weights if len(t) >= toxicity.FUZZY_CHARS and edits(t, text) <= 1}
        found = lexicon.find(text)
        if text in lexicon.weights:
            assert found == (text, True)
        else:
            assert found == ((max(near, key=lambda t: (lexicon.weights[t], t)), False) if near else None)


def test_inflected_terms_are_learned_as_stems():
    rng = random.Random(6)

    def text(stems):
        return " ".join("".join(rng.choice("aeiouklmn") for _ in range(7)) for _ in range(30)) + "".join(f" {s}{rng.choice('aeiou')}{rng.choice('klmn')}" for s in stems)

    texts = [text(["grumbel"] * 6 if i % 5 == 0 else ["grumbel"] if i % 5 == 1 else []) for i in range(200)]
    model = toxicity.learn_toxicity(texts, np.array([int(i % 5 == 0) for i in range(200)]))
    assert list(model.lexicon.stems) == ["grumbel"]
    assert model.lexicon.find("grumbelxyz,") == ("grumbel", True)
    assert model.score(text(["grumbel"] * 5)) > 0.5 > 0.3 > model.score(text(["grumbel"]))


def test_rare_terms_are_learned_from_many_texts():
    # Texts and the term are made up for the test.
    texts = [f"you grumbler number {i}" if i % 10 == 0 else f"a calm line number {i}" for i in range(12_000)]
    texts[:1100:100] = [f"you snorkwit number {i}" for i in range(11)]
    model = toxicity.learn_toxicity(texts, np.array([int(i % 10 == 0) for i in range(12_000)]))
    assert "snorkwit" in model.lexicon.weights and "number" not in model.lexicon.weights


def test_quoted_terms_are_told_from_abuse():
    lexicon = toxicity.Lexicon({"blockhead": 5.0})
    abuse, misspelled, quoted, reported = (
        lexicon.features(t)
        for t in ["go away you blockhead", "go away you bl0ckhead", 'the note read "you blockhead" in red', "somebody wrote blockhead here"]
    )
    assert abuse[0] > 0 and abuse[2] == 0
    assert misspelled[1] > 0 and misspelled[0] == 0
    assert quoted[2] > 0 and quoted[0] == 0
    assert reported[2] > 0 and reported[0] == 0


def test_toxicity_of_documents_held_out(spark):
    docs, labels = table(spark, "documents", "sf0.1"), table(spark, "labels", "sf0.1")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    truth = labels.filter("toxic is not null").select("doc_id", "toxic")
    rows = scored.filter("held_out").join(truth, "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(toxic) >= 0.9 and np.mean(clean) <= 0.01


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(i, int(i % 5 == 0), "x") for i in range(30)] + [(None, 1, "x"), (3, None, "x")], "doc_id bigint, toxic int, text string")
    model = toxicity.train_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == len(document_rows())
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows)
    assert len({r["score"] for r in rows if r["doc_id"] in (0, 1, 2)}) == 1  # null, empty, blank
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r["predicted"] == 0 for r in rows)
    nothing = toxicity.train_toxicity(documents(spark, []), labels.filter("false"))
    assert toxicity.score_toxicity(documents(spark, []), nothing).count() == 0
    assert toxicity.drop_toxic(docs, nothing).count() == docs.count()


def test_toxicity_is_learned_in_a_task(spark, monkeypatch):
    def here(*_):
        raise AssertionError("texts were brought to the driver")

    monkeypatch.setattr(toxicity, "learn_toxicity", here)
    model = toxicity.train_toxicity(table(spark, "documents"), table(spark, "labels"))
    assert model.lexicon.weights


def test_gradients_through_time():
    rng = np.random.default_rng(0)
    reader = language.ByteReader(rng)
    steps = rng.integers(0, 256, (7, 4)).astype(np.uint8)
    weight = rng.normal(size=(7, 4, language.HIDDEN)).astype(np.float32)
    kept: list = []
    reader.forward(steps, kept)
    for param, grad in zip(reader.params(), reader.backward(kept, weight)):
        for at in np.argsort(-np.abs(grad), axis=None)[:5]:
            value, ends = param.flat[at], []
            for shift in (0.01, -0.01):
                param.flat[at] = value + shift
                ends.append(float((reader.forward(steps) * weight).sum(dtype=np.float64)))
            param.flat[at] = value
            assert abs((ends[0] - ends[1]) / 0.02 - grad.flat[at]) < 0.02 * abs(grad.flat[at]) + 1e-3


def test_language_of_documents_held_out(spark):
    docs = table(spark, "documents")
    truth = docs.filter("lang is not null and length(text) > 20").select("doc_id", "lang").dropDuplicates(["doc_id"])
    rows = language.detect_languages(docs).filter("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([r["lang_pred"] == r["lang"] for r in rows]) >= 0.97


def test_rare_languages_are_learned(spark):
    rows = [(i, f"common words number {i}", 0, "en") for i in range(6000)] + [(i, f"harvinaisia sanoja {i}", 0, "fi") for i in range(6000, 6008)]
    rows += [(i, f"mots assez courants {i}", 0, "fr") for i in range(7000, 7900)]
    picked = samples.bounded_by_value(documents(spark, rows), 400, "lang").groupBy("lang").count().collect()
    count = {r["lang"]: r["count"] for r in picked}
    assert count["fi"] == 8 and 130 < count["fr"] < 270 and 130 < count["en"] < 270
    assert language.train_language_model(documents(spark, rows), 400).labels == ["en", "fi", "fr"]


def test_language_of_odd_rows(spark):
    rows = language.detect_languages(documents(spark)).collect()
    assert len(rows) == len(document_rows())
    by = {r["doc_id"]: r for r in rows}
    assert not language.has_letter("½ ² ① 12_") and language.has_letter("½a")
    assert [by[i]["lang_pred"] for i in range(4)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in rows)
    unlabelled = documents(spark, [(1, "some words", 0, None)])
    assert [tuple(r)[2:] for r in language.detect_languages(unlabelled).collect()] == [("und", 0.0)]
    assert language.detect_languages(documents(spark, [])).count() == 0
