"""The stages from raw documents to training ids, one after another and as a whole, on texts made up for the tests."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row_key string, spans string"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice("river stone light garden winter letter morning bridge".split()) + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, too short ones, copies, a near copy, and one with an address."""
    texts = {i: prose(i) for i in range(60)}
    texts |= {100: "too short", 101: None, 102: "", 103: "again and again " * 80, 110: texts[1], 111: texts[2] + " end"}
    texts[3] += " write to someone@example.org today"
    return [(i, t, "en", f"s{i % 2}", len(t or ""), "key", "spans") for i, t in texts.items()] + [(None, prose(900), None, None, None, None, None)]


def test_stages_run_as_a_whole(spark, scratch_dir, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in got}
    assert not ids & {100, 101, 102, 103, 110, 111}
    assert ids <= {*range(60), None} and len(ids) > 30
    assert not any("someone@example.org" in r.text for r in got)
    assert all((r.row_key, r.spans) == ("key", "spans") for r in got if r.doc_id is not None)


def test_each_stage_keeps_what_it_should(spark, scratch_dir, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    judged = stages["quality rules"](spark, docs, scratch_dir)
    assert {r.doc_id for r in judged.collect()} == {*range(60), 110, 111, None}
    alone = stages["near-duplicates"](spark, judged, scratch_dir)
    assert sorted((r.doc_id for r in alone.collect()), key=str) == sorted([*range(60), None], key=str)
    hidden = stages["personal data"](spark, alone, scratch_dir)
    texts = {r.doc_id: r.text for r in hidden.collect()}
    assert len(texts) == 61 and "someone@" not in texts[3] and texts[3].startswith(prose(3))
    assert judged.columns == alone.columns == hidden.columns == docs.columns


def test_stages_of_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
