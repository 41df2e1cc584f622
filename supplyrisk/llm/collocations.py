"""Phrases whose words belong together, mined in shards and then counted exactly.

A phrase is two to four neighbouring words of one piece of text; punctuation and
line ends part pieces. A phrase with ``SUPPORT`` occurrences in the corpus has at
least its share of them in one of ``SHARDS`` shards. So each shard is mined for
all phrases that reach this lower support, first for pairs, then for longer
phrases made of such pairs only. The union of what the shards found holds every
frequent phrase. One more pass counts these candidates over the whole corpus, by
their text, so the mining may find too much but never decides a count.

Shards are mined by 64-bit hashes of phrases, counted where the texts are read
and added up by Spark; a shard is a label, not a task, and may be of any size.
Tasks know the candidates by a bitmap of fixed size. A fuller bitmap lets more
phrases through to the exact count, and loses none.

A candidate is scored at its weakest cut: the share of its occurrences in those
of its two parts. Phrases found inside a longer candidate that is nearly as
frequent are left out.

A missing text is empty, a missing language is ``und``. Repeated rows count each
time. Very long texts are counted in segments that overlap by three words. An
empty table gives no phrases. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import stored, text_chunks
from supplyrisk.llm.rolling import Hasher, mixed
from supplyrisk.operators.joins import skew_safe_join

SUPPORT = 30
LONGEST = 4
KEPT = 2000
#: A phrase that a longer one covers in this share of its occurrences, in percent, is left out.
COVERED = 80
SHARDS = 4
BITMAP_BITS = 27
SCALE = 2_000_000
SEGMENT = 2_000_000

SPACE, BREAK = 32, 255
#: Lower-cases A-Z and makes all separators of words, and all ends of pieces, alike.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[9] = SPACE
FOLD[np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8)] = BREAK


# ---------------------------------------------------------------- inside a task


def folded(text: bytes) -> np.ndarray:
    """The bytes of a text with one space between the words of a piece."""
    data = FOLD[np.frombuffer(text, dtype=np.uint8)]
    before = np.concatenate([[BREAK], data[:-1]])
    return data[(data != SPACE) | ((before != SPACE) & (before != BREAK))]


def segments(text: bytes, size: int = SEGMENT) -> Iterator[tuple[bytes, int]]:
    """Parts of a text to count, each with +1 or -1 as its weight.

    Where a part has to end inside a piece, the next one starts three words
    earlier, and what only lies in these words is taken off again. A word is
    never cut.
    """
    while len(text) > size:
        end = max(text.rfind(mark, 0, size) for mark in (b".", b",", b"\n", b";", b"!", b"?")) + 1
        if end:
            yield text[:end], 1
            text = text[end:]
            continue
        ends = [p for p in (text.find(b" ", size), text.find(b"\t", size)) if p >= 0]
        if not ends:
            break
        end = min(ends)
        start = end
        for _ in range(LONGEST - 1):
            start = len(text[:start].rstrip(b" \t"))
            start = max(text.rfind(b" ", 0, start), text.rfind(b"\t", 0, start)) + 1
        yield text[:end], 1
        if start == 0:  # fewer words than overlap: the whole part comes again
            yield text[:end], -1
            size += end
            continue
        yield text[start:end], -1
        text = text[start:]
    yield text, 1


class Phrases:
    """The words of many texts, and their phrases by hash."""

    def __init__(self, hasher: Hasher, texts: list[bytes], seed: int) -> None:
        self.data = folded(bytes([BREAK]).join([*texts, b""]))
        inside = np.concatenate([[False], (self.data != SPACE) & (self.data != BREAK), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.first, self.last = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(self.data == BREAK), self.first)
        self.words = hasher.between(hasher.sums(self.data), self.first, self.last) + np.uint64(seed)

    def hashes(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each word on."""
        found = self.words[: max(len(self.words) - size + 1, 0)]
        for i in range(1, size):
            found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + self.words[i : i + len(found)])
        return found

    def within(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on are of one piece."""
        return self.piece[: max(len(self.piece) - size + 1, 0)] == self.piece[size - 1 :]

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        """The texts of the phrases that start at the words ``at``."""
        first, last = self.first[at], self.last[at + size - 1]
        offsets = np.concatenate([[0], np.cumsum(last - first)])
        taken = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], last - first)
        return pa.Array.from_buffers(
            pa.large_string(), len(at), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[taken])]
        ).cast(pa.string())


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a bitmap holds."""
    place = hashes & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Phrases]]:
    """Languages and the phrases of their texts, with the weight to count them by."""
    hasher = Hasher()
    for langs, texts in text_chunks(batches):
        groups: dict[tuple[str, int], list[bytes]] = {}
        for lang, text in zip(langs, texts, strict=True):
            for part, weight in segments(text):
                groups.setdefault((lang, weight), []).append(part)
        for (lang, weight), parts in groups.items():
            seed = int.from_bytes(lang.encode()[:7], "little")
            yield lang, weight, Phrases(hasher, parts, seed)


# ---------------------------------------------------------------- Spark side


def mined(texts: DataFrame, sizes: tuple[int, ...], support: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """A bitmap of the phrases that reach their share of ``support`` in some shard.

    With ``pairs``, only phrases all of whose word pairs are in that bitmap are counted.
    """
    known = None if pairs is None else texts.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, weight, phrases in read_phrases(batches):
            good = None if known is None else marked(known.value, phrases.hashes(2))
            for size in sizes:
                wanted = phrases.within(size)
                for i in range(size - 1 if good is not None else 0):
                    wanted = wanted & good[i : i + len(wanted)]
                found, n = np.unique(phrases.hashes(size)[wanted], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array((n * weight).astype(np.int32))], names=["phrase", "n"])

    # A partition of the scan belongs to one shard; any split of the texts will do.
    counted = texts.mapInArrow(count, "phrase long, n int").withColumn("shard", F.spark_partition_id() % SHARDS)
    frequent = counted.groupBy("shard", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= -(-support // SHARDS))
    place = F.col("phrase").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1)) + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    ).toArrow()
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, dtype=np.uint8)
    for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"], strict=True):
        part = np.frombuffer(bits.as_buffer(), dtype=np.uint8)
        bitmap[(bucket - 1) * len(part) : bucket * len(part)] = part
    return bitmap


def phrase_counts(texts: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Exact occurrences of every word and of every phrase that the bitmap ``candidates`` holds, per language."""
    known = texts.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, weight, phrases in read_phrases(batches):
            for size in range(1, LONGEST + 1):
                hashes = phrases.hashes(size)
                at = np.flatnonzero(phrases.within(size) & (marked(known.value, hashes) if size > 1 else True))
                _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                found = phrases.texts(at[first], size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), found, pa.array(np.full(len(n), size, dtype=np.int32)), pa.array(n * weight)],
                    names=["lang", "phrase", "size", "n"],
                )

    counted = texts.mapInArrow(count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _parts(first: str, length: str) -> str:
    return f"array_join(slice(words, {first}, {length}), ' ')"


def weakest_cuts(frequent: DataFrame) -> DataFrame:
    """Each phrase of two words or more with its lowest score over all cuts in two, and the parts' counts there."""
    key = F.concat_ws("\t", "lang", "phrase")
    cuts = frequent.where("size > 1").withColumn("words", F.split("phrase", " ")).select(
        "lang", "phrase", F.col("n").alias("a"),
        F.explode(F.expr(
            f"flatten(transform(sequence(1, size - 1), k -> array("
            f"named_struct('k', k, 'head', true, 'part', {_parts('1', 'k')}),"
            f"named_struct('k', k, 'head', false, 'part', {_parts('k + 1', 'size - k')}))))"
        )).alias("cut"),
    ).select("lang", "phrase", "a", "cut.k", "cut.head", F.concat_ws("\t", "lang", "cut.part").alias("part"))
    counts = frequent.select(key.alias("part"), "n")
    joined = skew_safe_join(cuts, counts, "part", salt_columns=["phrase", "k"])
    pairs = joined.groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("head"), F.col("n"))).alias("l"), F.max(F.when(~F.col("head"), F.col("n"))).alias("r")
    )
    score = F.expr(f"(CAST(a AS DECIMAL(20,0)) * {SCALE}) div (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return pairs.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(frequent: DataFrame) -> DataFrame:
    """For each phrase inside a longer frequent one, the count of the most frequent such."""
    inner = f"flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> {_parts('i', 'm')})))"
    return frequent.where("size > 2").withColumn("words", F.split("phrase", " ")).select(
        "lang", F.explode(F.expr(inner)).alias("phrase"), "n"
    ).groupBy("lang", "phrase").agg(F.max("n").alias("covered"))


def mine_collocations(documents: DataFrame, support: int = SUPPORT, kept: int = KEPT) -> DataFrame:
    """The ``kept`` best phrases of every language, with their counts and those of their parts."""
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    pairs = mined(texts, (2,), support)
    longer = mined(texts, tuple(range(3, LONGEST + 1)), support, pairs)
    counts = stored(phrase_counts(texts, pairs | longer).where(f"size = 1 OR n >= {support}"), "collocations/counts")
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("words"))
    frequent = counts.where(F.col("n") >= support)
    scored = weakest_cuts(frequent).join(covered_phrases(frequent), ["lang", "phrase"], "left").where(
        F.expr(f"covered IS NULL OR CAST(covered AS DECIMAL(20,0)) * 100 < CAST(a AS DECIMAL(20,0)) * {COVERED}")
    )
    # The best of every slice of a language first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    slices = scored.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    ahead = slices.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= kept)
    best = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= kept)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
