"""Toxicity scores on held-out texts that the test makes up, and on odd input."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplyrisk.llm import toxicity

TEXTS = "doc_id long, text string, score int"


def made_up_corpus(spark, n=1500):
    """Invented texts of common words; every fifth also has mild insults, made up for the test, in changing forms."""
    draw = random.Random(3)
    common = ["supply", "of", "the", "tablets", "was", "late", "in", "May", "and", "orders", "rose", "again", "by", "ship"]
    rude = ["nitwit", "dimwit", "blockhead"]
    rows, labels = [], []
    for i in range(n):
        words = draw.choices(common, k=draw.randint(20, 200))
        if i % 5 == 2:
            for j in range(0, len(words), 12):
                words[j] = draw.choice(rude) + draw.choice(["", "s", "ish", "ted", "!", "Ry"])
        rows.append((i, " ".join(words), 0))
        labels.append((i, int(i % 5 == 2)))
    return spark.createDataFrame(rows, TEXTS), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_texts_are_told_apart(spark):
    documents, labels = made_up_corpus(spark)
    scored = toxicity.score_toxicity(documents, labels).join(labels, "doc_id").toPandas()
    assert len(scored) == 1500
    held_out = scored[scored.held_out]
    assert 200 < len(held_out) < 400
    assert (held_out.predicted == held_out.toxic).mean() > 0.98
    assert scored.score.between(0, 1).all() and ((scored.score >= 0.5) == (scored.predicted == 1)).all()
    # Labels of held-out documents are never learnt from.
    turned = labels.withColumn("toxic", F.when(toxicity.is_held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    again = toxicity.score_toxicity(documents, turned).toPandas().set_index("doc_id").score
    assert np.allclose(again.sort_index(), scored.set_index("doc_id").score.sort_index())
    few = toxicity.score_toxicity(documents, labels, most_labels=400).join(labels, "doc_id").where("held_out").toPandas()
    assert (few.predicted == few.toxic).mean() > 0.9


def test_odd_rows_have_a_score(spark):
    documents, labels = made_up_corpus(spark, 300)
    odd = [(9001, None, 1), (9002, "", 1), (9003, "nitwit " * 300_000, 1), (None, "nitwits", 1), (4, "supply of the tablets", 1), (9004, "薬\x00", 1)]
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (9001, None), (4, 0), (4, 0)], labels.schema))
    got = toxicity.score_toxicity(documents.unionByName(spark.createDataFrame(odd, TEXTS)), labels).toPandas()
    assert len(got) == 306 and got.score.notna().all()
    by_id = got.dropna(subset="doc_id").groupby("doc_id").score.max()
    assert by_id[9001] == by_id[9002] and by_id[9003] > 0.9


@pytest.mark.parametrize("label, score", [(0, 0.0), (1, 1.0), (None, 0.0)])
def test_without_two_classes_every_text_scores_alike(spark, label, score):
    documents = spark.createDataFrame([(i, "some text", 0) for i in range(20)], TEXTS)
    labels = spark.createDataFrame([(i, label) for i in range(20)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(documents, labels).collect()} == {score}
    assert toxicity.score_toxicity(documents.limit(0), labels).count() == 0


def test_sequences_and_model_probabilities(monkeypatch):
    texts = [b"Ab", b"", "zé 9".encode(), b"aaaa"]
    monkeypatch.setattr(toxicity, "SLICE", 5)
    codes, starts, ends = toxicity.sequences(texts)
    symbols = [int(toxicity.SYMBOL[b]) for b in b"   " + b"   ".join(texts) + b"   "]
    padded = [0, 0, 0, *symbols]
    assert list(codes) == [sum(s * 48 ** (3 - j) for j, s in enumerate(padded[i : i + 4])) for i in range(len(symbols))]
    assert [e - s for s, e in zip(starts, ends)] == [len(t) for t in texts]
    counts = np.zeros((48,) * 4, dtype=np.float32)
    for code, n in Counter(codes.tolist()).items():
        counts.ravel()[code] = n
    model = toxicity.class_model(counts, np.full((48, 48), 1 / 48, dtype=np.float32))
    assert np.allclose(model.sum(axis=-1), 1, atol=1e-4) and (model > 0).all()
