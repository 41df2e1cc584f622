"""Mined phrases against counting every phrase in memory."""

import random
import re
from collections import Counter

import pytest

from supplyrisk.llm import collocations
from supplyrisk.llm.corpus import read_table

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, support, kept):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {p: n for p, n in counts.items() if n >= support and len(p) > 2}
    covered = Counter()
    for (lang, *words), n in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, *words[i : i + size])
                covered[inner] = max(covered[inner], n)
    out = []
    for (lang, *words), a in frequent.items():
        if 100 * covered[(lang, *words)] >= 80 * a:
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, " ".join(words), a, l, r, totals[lang], score))
    ranked = []
    for lang in totals:
        best = sorted((p for p in out if p[0] == lang), key=lambda p: (-p[6], -p[2], p[1].encode()))[:kept]
        ranked += [(lang, i + 1, *p[1:]) for i, p in enumerate(best)]
    return sorted(ranked)


def check(spark, rows, support=30, kept=2000):
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, size int").repartition(3)
    got = sorted(map(tuple, collocations.mine_collocations(df, support, kept).collect()))
    assert got == expected(rows, support, kept)
    return got


def test_phrases_of_made_up_texts(spark):
    draw = random.Random(5)
    words = ["New", "york", "CITY", "of", "the", "é", "ß-x", "a", "to", "be"]
    # Invented texts: skewed words, odd spaces, marks that part pieces, copies, missing values.
    text = lambda: "".join(draw.choice(words[: draw.randint(1, 10)]) + draw.choice([" ", " ", " ", "  ", "\t", ". ", " ,", "\n", "\r\n"])
                           for _ in range(draw.randint(0, 60)))
    rows = [(draw.choice(["en", "en", "de", None, "und", ""]), text()) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("fr", " \t\n.,"), (None, None)] + [("es", "uno dos tres cuatro cinco")] * 31
    assert len(check(spark, rows)) > 50
    check(spark, rows, kept=3)
    check(spark, rows[:50], support=2)


def test_long_texts_are_counted_in_segments(spark, monkeypatch):
    text = b"one two  three\tfour five six seven eight nine. ten " * 9 + b"eleven twelve " * 40
    for size in (7, 20, 33, 100):
        counts = Counter()
        for part, weight in collocations.segments(text, size):
            phrases = collocations.Phrases(collocations.Hasher(), [part], 0)
            for n in range(1, 5):
                for h in phrases.hashes(n)[phrases.within(n)]:
                    counts[h] += weight
        whole = collocations.Phrases(collocations.Hasher(), [text], 0)
        assert {h: n for h, n in counts.items() if n} == Counter(h for n in range(1, 5) for h in whole.hashes(n)[whole.within(n)])


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_phrases_of_the_test_tables(spark, data_dir, tables):
    documents = read_table(spark, f"{data_dir}/{tables}", "documents")
    got = sorted(map(tuple, collocations.mine_collocations(documents).collect()))
    assert got == expected([tuple(r) for r in documents.select("lang", "text").collect()], 30, 2000)


def test_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
