"""Remove passages of ``LENGTH`` bytes that occur more than once in the corpus, by prefix-free parsing.

A rolling hash of 16 bytes sets triggers: the lowest hash in the next ``REACH``
bytes. The triggers cut every text into phrases, and equal text is cut alike
wherever it stands. A passage is known by the trigger after its start, so the
corpus order of all suffixes follows from the order of phrases and of what comes
after them. Only neighbours that agree over ``LENGTH`` bytes matter here, so
suffixes are grouped by hashes of that length instead of being sorted.

1. Phrases whose continuation occurs once cannot start a repeated passage.
2. Phrases that agree with another one over all passages that start in them are
   repeated as a whole; copies of any number cost one row each.
3. Where a repeated stretch begins or ends inside a phrase, one representative
   per distinct phrase is compared with the others. Its passages go in blocks of
   ``BLOCK`` neighbours: a block is known by the bytes that all its passages hold,
   and carries the few bytes that tell them apart. Only blocks that agree with
   another one are taken apart into passages, where they already are.

Passages never cross documents. Null texts count as empty; texts shorter than
``LENGTH`` are left alone; repeated rows are repeated passages; an empty table
gives an empty result; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import stored
from supplyrisk.llm.rolling import Hasher

LENGTH = 400
GRAM = 16
REACH = 256
#: Bytes after a trigger that every passage assigned to it holds.
CONTINUATION = LENGTH - REACH + 1
#: Neighbouring passages that are first compared as one, and the bytes that all of them hold.
BLOCK = 16
CORE = LENGTH - BLOCK + 1
POSITION = np.uint64((1 << 28) - 1)


class Parser:
    """Cuts one text at a time into phrases and hashes what follows their triggers."""

    def __init__(self) -> None:
        self.first, self.second = Hasher(0), Hasher(1)

    def phrases(self, text: bytes) -> tuple[np.ndarray, ...]:
        """First and last passage start of each phrase, its trigger, hash of its continuation, hash of all its passages."""
        data = np.frombuffer(text, dtype=np.uint8)
        starts = len(data) - LENGTH + 1
        sums = self.first.sums(data)
        at = np.arange(len(data) - GRAM + 1)
        low = (self.first.between(sums, at, at + GRAM) & ~POSITION) | at.astype(np.uint64)
        step = 1
        while step < REACH:
            low = np.minimum(low[:-step], low[step:])
            step *= 2
        trigger = (low[:starts] & POSITION).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        last = np.concatenate([first[1:] - 1, [starts - 1]])
        trigger = trigger[first]
        whole = self.second.between(self.second.sums(data), first, last + LENGTH)
        return first, last, trigger, self.first.between(sums, trigger, trigger + CONTINUATION), whole

    def blocks(self, text: bytes, first: np.ndarray, last: np.ndarray, trigger: np.ndarray) -> tuple[np.ndarray, ...]:
        """The passages of each phrase in blocks: number of the phrase, first and last start, start and hash of the core.

        Blocks are counted back from the trigger, so equal passages lie in blocks with equal cores.
        """
        nearest, furthest = (trigger - last) // BLOCK, (trigger - first) // BLOCK
        counts = furthest - nearest + 1
        phrase = np.repeat(np.arange(len(first)), counts)
        core = trigger[phrase] - BLOCK * (np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts - nearest, counts))
        sums = self.second.sums(np.frombuffer(text, dtype=np.uint8))
        return phrase, np.maximum(first[phrase], core - BLOCK + 1), np.minimum(last[phrase], core), core, self.second.between(sums, core, core + CORE)


def _bytes(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def parse(docs: DataFrame) -> DataFrame:
    """One row per phrase of every text: ``follow`` and ``whole`` hashes, ``first`` and ``last`` passage start.

    The trigger lies ``ahead`` bytes after the last start, mostly none.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser()
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), _bytes(batch.column(1)), strict=True):
                if len(text) >= LENGTH:
                    first, last, trigger, follow, whole = parser.phrases(text)
                    places = [pa.array(x.astype(np.int32)) for x in (first, last, trigger - last)]
                    yield pa.RecordBatch.from_arrays(
                        [_signed(follow), _signed(whole), pa.array(np.full(len(first), row)), *places],
                        ["follow", "whole", "doc_id", "first", "last", "ahead"],
                    )

    return docs.select("doc_id", "text").mapInArrow(parsed, "follow bigint, whole bigint, doc_id bigint, first int, last int, ahead int")


def _with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every text with its ``ranges``, if any; equal joins of the same texts, so that these are shuffled only once."""
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").select("doc_id", "text", "ranges")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first``, ``last``: ranges of positions at which a repeated passage starts."""

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser()
        for batch in batches:
            for row, text, ranges in zip(batch.column(0).to_pylist(), _bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                if ranges is None:
                    continue
                first, last, ahead, follow, n = (np.array([r[k] for r in ranges], dtype=np.int64) for k in ("first", "last", "ahead", "follow", "n"))
                phrase, low, high, core, key = parser.blocks(text, first, last, last + ahead)
                before = [text[a:b] for a, b in zip(low.tolist(), core.tolist(), strict=True)]
                after = [text[a + CORE : b + LENGTH] for a, b in zip(core.tolist(), high.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(follow[phrase]), _signed(key), pa.array(np.full(len(low), row)), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)),
                     pa.array(before, pa.binary()), pa.array(after, pa.binary()), pa.array(n[phrase] == 1)],
                    ["follow", "core", "doc_id", "low", "high", "before", "after", "single"],
                )

    phrases = stored(parse(docs), "phrases")
    common = phrases.groupBy("follow").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b")).where("n > 1")
    shared = stored(phrases.join(common.select("follow", F.expr("a <> b").alias("varied")), "follow"), "shared_phrases")
    classes = stored(
        shared.groupBy("follow", "whole").agg(
            F.count("*").alias("n"), F.max("varied").alias("varied"), F.min(F.struct("doc_id", "first", "last", "ahead")).alias("one")
        ),
        "phrase_classes",
    )
    alike = shared.join(classes.where("n > 1").select("follow", "whole"), ["follow", "whole"]).select("doc_id", "first", "last")

    open_ = classes.where("varied").select("one.*", "follow", "n")
    by_text = open_.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "ahead", "follow", "n")).alias("ranges"))
    blocks = _with_ranges(docs, by_text).mapInArrow(
        blocked, "follow bigint, core bigint, doc_id bigint, low int, high int, before binary, after binary, single boolean"
    )
    # Windows deal the blocks out once; their passages are compared in the same place.
    same_core = Window.partitionBy("follow", "core")
    passages = blocks.withColumn("blocks", F.count("*").over(same_core)).where("blocks > 1").select(
        "follow", "core", "doc_id", "low", "before", "after", "single", F.explode(F.sequence("low", "high")).alias("at")
    ).selectExpr(
        "follow", "core", "doc_id", "at", "single", "substring(before, at - low + 1) AS before",
        f"substring(after, 1, {BLOCK - 1} - (length(before) - (at - low))) AS after",
    )
    uses = F.count("*").over(Window.partitionBy("follow", "core", "before", "after"))
    partly = passages.withColumn("uses", uses).where("single AND uses > 1").select("doc_id", F.col("at").alias("first"), F.col("at").alias("last"))
    return alike.unionByName(partly)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: the text without repeated passages (bytes) and what was removed."""

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, text, ranges in zip(batch.column(0).to_pylist(), _bytes(batch.column(1)), batch.column(2), strict=True):
                kept, spans, at = [], 0, 0
                if ranges.is_valid:
                    table = np.array([(r["first"], r["last"]) for r in ranges.as_py()], dtype=np.int64)
                    table = table[np.argsort(table[:, 0])]
                    ends = np.maximum.accumulate(table[:, 1] + LENGTH)
                    new = np.concatenate([[True], table[1:, 0] > ends[:-1]])
                    firsts, lasts = table[new, 0], ends[np.concatenate([new[1:], [True]])]
                    for first, last in zip(firsts.tolist(), lasts.tolist(), strict=True):
                        kept.append(text[at:first])
                        at, spans = last, spans + 1
                kept.append(text[at:])
                rest = b"".join(kept)
                out.append((row, len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), TYPES, strict=True)] if out else [pa.array([], t) for t in TYPES], NAMES)

    ranges = repeated_starts(docs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return _with_ranges(docs, ranges).mapInArrow(cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text binary")


NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
