"""The manifest against one tree built in memory, over sources of every size, missing values and repeated rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from supplyrisk.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    doc_id, _, lang, source, n_chars = row
    cells = [None if c is None else str(c) for c in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if c is None else f"{len(c.encode())}:{c}" for c in cells])


def climb(nodes):
    """The top node, and the siblings of every node level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            siblings[i].append((nodes[first:place], nodes[place + 1 : first + 16]))
        nodes, at = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [p // 16 for p in at]
    return (nodes or [None])[0], siblings


def expected(rows, tampered):
    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf(row, row[1]), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: climb([x[2] for x in sorted(groups[s], key=lambda x: x[:3])]) for s in order}
    root, outer = climb([inner[s][0] for s in order])
    out = []
    for i, source in enumerate(order):
        for (_, _, own, row), path in zip(sorted(groups[source], key=lambda x: x[:3]), inner[source][1], strict=True):
            path = path + outer[i]
            node = leaf(row, row[1].translate({c: c + 32 for c in range(65, 91)})) if tampered(row) and row[1] is not None else own
            for before, after in path:
                node = digest(*before, node, *after)
            proof = digest(*[n for before, after in path for n in before + after])
            out.append((row[0], own, inner[source][0], root, proof, node, node == root))
    return sorted(out, key=str)


def check(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit(1)).withColumn("tree", F.lit("x"))
    got = manifest.merkle_manifest(df, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, lambda r: r[0] is not None and r[0] % 5 == 0)


def made_up(n, source, first=0):
    return [(first + i, f"Text {i % 7} Ä", "en", source, i) for i in range(n)]


@pytest.mark.parametrize("sizes", [(1,), (1, 1), (16, 17, 1), (4096, 257, 3), (4097, 1, 16)])
def test_trees_of_many_sizes(spark, sizes):
    check(spark, [r for i, n in enumerate(sizes) for r in made_up(n, f"s{i}", i * 10_000)])


def test_many_sources_missing_values_and_repeated_rows(spark):
    rows = [r for i in range(40) for r in made_up(2, f"s{i}", i * 10)]
    rows += [(5, None, None, None, None), (5, None, None, None, None), (None, "NO ID", "", "", 3), (10, "", "en", None, 0),
             (15, "lower only", "en", "é", 1), (20, "Same", "en", "z", 1), (20, "Same", "en", "z", 1), (20, "Other", "en", "z", 1)]
    check(spark, rows)


def test_empty_table(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_blocks_above_blocks(spark, monkeypatch):
    # Small blocks, so that a short table has several levels of them.
    monkeypatch.setattr(manifest, "FAN", 2)
    nodes = [digest(str(i)) for i in range(7)]
    block = manifest.Block(nodes, 3)
    for i, node in enumerate(nodes):
        assert manifest.version_root(node, block.path(i)) == block.top
        assert manifest.version_root("changed", block.path(i)) != block.top
