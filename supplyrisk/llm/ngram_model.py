"""Language-model scores from all two- and three-word sequences of a corpus.

Every document outside the held-out tenth is counted. Single words get additive
smoothing over the whole corpus vocabulary. On top lie the two- and three-word
sequences over that vocabulary with discounted probabilities and back-off
weights. Sequences that occur once say nothing about other texts and are left to
the shorter ones; no other sequence is left out, however many there are.

A score in context is a sum with one term per token of a text. Each token travels
once, packed with its neighbours, to the group of its word. There all sequences
around that word meet, so a group counts them, derives their probabilities and
scores the tokens in one go; only sums per text leave it. A word with more tokens
than a task should hold is dealt to several groups by the word before it.

What a group cannot count itself is counted first and sent along: the pairs that
start with such a divided word, and those that end with a word so rare that tasks
do not hold its count.

Words and sequences are known by 64-bit hashes. Null texts count as empty and
hold the end token only; repeated rows count each; without training documents
every word has the count 0; an empty table gives an empty result; columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import stored, text_chunks
from supplyrisk.llm.rolling import WordHasher, mixed

FOLDS = 10
SMOOTHING = 0.1
DISCOUNT = 0.5
#: Frequent words whose counts every task holds.
HELD = 1 << 19
#: Tokens that a group has on average; words with more than twice as many are divided.
GROUP_TOKENS = 1 << 19
#: Tokens that a task collects before it deals them to the groups.
DEALT_TOKENS = 1_000_000
#: The hash that stands for the end of a text.
END = np.uint64(1)
#: No word, before the first and after the last token; and the bit that marks hashes of words that tasks do not hold.
NONE, RARE = np.uint64(0), np.uint64(1 << 63)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % FOLDS == 0


def _tokens(hasher: WordHasher, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the tokens per text."""
    words, counts = hasher.words(texts)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def _summed(keys: np.ndarray, counts: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys with the sum of their counts and one value of every other array."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts, *(m[order[new]] for m in more)


def _counted(parts: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Counts of the keys in ``parts``, summed over a few million at a time before they leave the task."""
    kept, size = [], 0
    for keys, *more in parts:
        kept.append(_summed(keys, np.ones(len(keys), dtype=np.int64), *more))
        size += len(kept[-1][0])
        if size > 3_000_000:
            kept = [_summed(*map(np.concatenate, zip(*kept, strict=True)))]
            size = len(kept[0][0])
            if size > 1_500_000:
                yield _rows(kept[0], names)
                kept, size = [], 0
    if kept:
        yield _rows(_summed(*map(np.concatenate, zip(*kept, strict=True))), names)


def _rows(columns: tuple[np.ndarray, ...], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)


def _training(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    for ids, texts in text_chunks(batches):
        learned = [t for i, t in zip(ids, texts, strict=True) if not is_held_out(i)]
        if learned:
            yield learned


STEP = "CAST(floor(log2(n) * 16) AS INT)"


def most_frequent(table: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Keys and ``n`` of the most frequent rows, at most ``most``, found through a histogram of ``n``; and all other rows."""
    steps = table.groupBy(F.expr(STEP).alias("step")).agg(F.count("*").alias("rows"))
    total, least = 0, 1 << 30
    for step, rows in sorted(((r.step, r.rows) for r in steps.collect()), reverse=True):
        total += rows
        if total > most:
            break
        least = step
    rows = table.where(f"{STEP} >= {least}").select("key", "n").toArrow()
    keys = rows.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows.column("n").to_numpy()[order], table.where(f"{STEP} < {least}")


class Vocabulary:
    """Codes of words (numbers from 1 for those that tasks hold, marked hashes for others) and the groups they go to."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, tokens: int, group_tokens: int) -> None:
        self.keys = keys
        self.counts = np.concatenate([[0], counts]).astype(np.int64)
        self.parts = self.counts // (2 * group_tokens) + 1
        order = np.argsort(counts, kind="stable")  # of words that share a slot, the most frequent keeps it
        self.last = np.uint64((1 << max(4 * len(keys), 1).bit_length()) - 1)
        self.slots = np.zeros(int(self.last) + 1, dtype=np.int32)
        self.slots[keys[order] & self.last] = order
        self.groups = np.uint64(tokens // group_tokens + 1)

    def codes(self, words: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return words | RARE
        at = self.slots[words & self.last]
        others = np.flatnonzero(self.keys[at] != words)
        at[others] = np.minimum(np.searchsorted(self.keys, words[others]), len(self.keys) - 1)
        codes = at.astype(np.uint64) + np.uint64(1)
        others = others[self.keys[at[others]] != words[others]]
        codes[others] = words[others] | RARE
        return codes

    def _of(self, values: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return values[np.where(codes < RARE, codes, NONE).astype(np.int64)]

    def count(self, codes: np.ndarray) -> np.ndarray:
        """Counts in the training texts; 0 for words that tasks do not hold."""
        return self._of(self.counts, codes)

    def parts_of(self, codes: np.ndarray) -> np.ndarray:
        return self._of(self.parts, codes)

    def places(self, codes: np.ndarray, part: np.ndarray) -> np.ndarray:
        """32-bit places of parts of words, in the order of their groups."""
        return mixed(mixed(codes) + part.astype(np.uint64)) >> np.uint64(32)

    def group(self, places: np.ndarray) -> np.ndarray:
        return places * self.groups >> np.uint64(32)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(mixed(first) + second)


PACKED = "group bigint, kind bigint, size bigint, data binary"
PACKED_ARROW = pa.schema([("group", pa.int64()), ("kind", pa.int64()), ("size", pa.int64()), ("data", pa.binary())])
#: Kinds of packed rows, and the number of columns in each.
TOKENS, PAIRS, TEXTS, SUMS = range(4)
WIDTHS = (4, 4, 6, 4)
#: Bits of a text's number that texts summed together may differ in.
TEXT_BITS = np.uint64(12)


def _packed(group: int, kind: int, columns: np.ndarray) -> pa.RecordBatch:
    """One row with columns of 64-bit values; bytes of equal weight stand side by side."""
    width, size = columns.shape
    planes = np.ascontiguousarray(columns).view(np.uint8).reshape(width, size, 8).transpose(0, 2, 1).tobytes()
    row = {"group": group, "kind": kind, "size": size, "data": pa.compress(planes, "zstd", asbytes=True)}
    return pa.RecordBatch.from_pylist([row], PACKED_ARROW)


def _unpacked(table: pa.Table, kind: int) -> np.ndarray:
    """The columns of all packed rows of a kind, one row after the other."""
    parts = [np.zeros((WIDTHS[kind], 0), dtype=np.uint64)]
    for of, size, data in zip(*(table.column(c).to_pylist() for c in ("kind", "size", "data")), strict=True):
        if of == kind:
            planes = np.frombuffer(pa.decompress(data, 8 * WIDTHS[kind] * size, "zstd", asbytes=True), dtype=np.uint8)
            parts.append(np.ascontiguousarray(planes.reshape(-1, 8, size).transpose(0, 2, 1)).view(np.uint64)[:, :, 0])
    return np.concatenate(parts, axis=1)


def _dealt(groups: np.ndarray, kind: int, columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A packed row per group; ``groups`` ascend."""
    edges = np.flatnonzero(groups[1:] != groups[:-1]) + 1
    for first, last in zip([0, *edges], [*edges, len(groups)], strict=True):
        if last > first:
            yield _packed(int(groups[first]), kind, columns[:, first:last])


def _neighbours(codes: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes before and after each token within its text."""
    before, after, ends = np.roll(codes, 1), np.roll(codes, -1), np.cumsum(per_text)
    before[ends - per_text] = after[ends - 1] = NONE
    return before, after


def _pairs_to_send(texts: DataFrame, others: DataFrame, shared) -> DataFrame:
    """Repeated pairs with a divided first or an unheld second word, packed for every group that needs them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, words = WordHasher(), shared.value

        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for learned in _training(batches):
                tokens, per_text = _tokens(hasher, learned)
                codes = words.codes(tokens)
                _, after = _neighbours(codes, per_text)
                at = np.flatnonzero((after != NONE) & ((after >= RARE) | (words.parts_of(codes) > 1)))
                yield _pair(codes[at], after[at]), codes[at], after[at]

        for batch in _counted(found(), ["key", "n", "first", "second"]):
            yield batch.select(["first", "second", "n"])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            columns = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for c in batch.columns])
            parts = words.parts_of(columns[0])
            row = np.repeat(np.arange(len(parts)), parts)
            part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            group = words.group(words.places(columns[0][row], part))
            group, row = np.unique(np.stack([group, row.astype(np.uint64)]), axis=1) if (parts > 1).any() else (group, row)
            order = np.argsort(group, kind="stable")
            yield from _dealt(group[order], PAIRS, columns[:, row[order].astype(np.int64)])

    pairs = texts.mapInArrow(counted, "first bigint, second bigint, n bigint").groupBy("first", "second").agg(F.sum("n").alias("n"))
    seconds = others.where("n > 1").selectExpr("key | shiftleft(1L, 63) AS second", "n AS n_second")
    whole = pairs.where("n > 1").join(seconds, "second", "left")
    return whole.selectExpr("first", "second", "n", "coalesce(n_second, 0L) AS n_second").mapInArrow(dealt, PACKED)


def _runs(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct key one position and the number of learned ones; and for every element the place of its key."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.concatenate([np.ones(min(len(keys), 1), dtype=bool), ranked[1:] != ranked[:-1]])
    of = np.empty(len(keys), dtype=np.int64)
    of[order] = np.cumsum(new) - 1
    return order[new], np.bincount(of, learned, int(new.sum())).astype(np.int64), of


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 without one."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=values.dtype)
    order = np.argsort(keys)
    at = order[np.minimum(np.searchsorted(keys, wanted, sorter=order), len(keys) - 1)]
    return np.where(keys[at] == wanted, values[at], 0)


def _weights(of: np.ndarray, chance: np.ndarray, shorter: np.ndarray, n: int) -> np.ndarray:
    """log10 of what each context leaves to unseen words, over what these have without it."""
    left = [np.maximum(1 - np.bincount(of, part, n), 1e-6) for part in (chance, shorter)]
    return np.log10(left[0] / left[1])


def _token_scores(tokens: np.ndarray, sent: np.ndarray, words: Vocabulary, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Per token of a group the count of its word, and by how much the sequences around it change the text's score."""
    row, before, word, after = tokens
    learned = row & np.uint64(1) == 0
    _, n, of = _runs(word, learned)
    n_word = np.where(word < RARE, words.count(word), n[of])
    gain = np.zeros(len(word))
    two = np.flatnonzero(after != NONE)
    before, word, after, learned = before[two], word[two], after[two], learned[two]

    keys = _pair(word, after)
    at, n, of = _runs(keys, learned)
    sent_keys, sent_parts = _pair(sent[0], sent[1]), words.parts_of(sent[0])
    own = at[(n > 1) & (words.parts_of(word[at]) == 1)]
    n_after = np.where(after[own] < RARE, words.count(after[own]), _looked_up(sent_keys, sent[3].astype(np.int64), keys[own]))
    more = sent[:, sent_parts > 1]
    n_more = np.where(more[1] < RARE, words.count(more[1]), more[3].astype(np.int64))
    first = np.concatenate([word[own], more[0]])
    chance = (np.concatenate([n[of[own]], more[2].astype(np.int64)]) - DISCOUNT) / np.concatenate([n_word[two][own], words.count(more[0])])
    shorter = (np.concatenate([n_after, n_more]) + SMOOTHING) / 10**scale
    one, _, context = _runs(first, np.ones(len(first)))
    weight = _looked_up(first[one], _weights(context, chance, shorter, len(one)), word[at])
    repeated = np.concatenate([keys[own], sent_keys[sent_parts > 1]])
    pair_chance = _looked_up(repeated, chance, keys[at])
    change = np.log10(np.maximum(pair_chance, 1e-300)) - np.log10(np.maximum(_looked_up(repeated, shorter, keys[at]), 1e-300))
    gain[two] = np.where(pair_chance > 0, change, weight)[of]

    three = np.flatnonzero(before != NONE)
    _, n_context, context = _runs(_pair(before[three], word[three]), learned[three])
    at, n, same = _runs(_pair(keys[three], before[three]), learned[three])
    often = n > 1
    chance = np.where(often, n - DISCOUNT, 0) / np.maximum(n_context[context[at]], 1)
    shorter = np.where(often, pair_chance[of[three[at]]], 0)
    weight = _weights(context[at], chance, shorter, len(n_context))
    change = np.log10(np.where(often, chance, 1)) - np.log10(np.where(often, shorter, 1))
    gain[two[three]] += np.where(often[same], change[same], weight[context])
    return n_word, gain


def score_documents(docs: DataFrame) -> DataFrame:
    """Per document: fold, token counts, the score of its words alone and the model's log10 probability."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        yield from _counted(((_tokens(hasher, learned)[0],) for learned in _training(batches)), ["key", "n"])

    counts = stored(texts.mapInArrow(count_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = float(np.log10(total + SMOOTHING * (distinct + 1)))
    frequent, frequent_n, others = most_frequent(counts, HELD)
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(frequent, frequent_n, total, GROUP_TOKENS))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every token with its neighbours and text, packed by group; and the texts themselves, in a group of the task."""
        hasher, words, task = WordHasher(), shared.value, TaskContext.get().partitionId()
        kept, size, texts_before = [], 0, 0

        def packed() -> Iterator[pa.RecordBatch]:
            columns = np.concatenate(kept, axis=1)
            _, before, word, _ = columns
            places = words.places(word, mixed(before) % words.parts_of(word).astype(np.uint64))
            order = np.argsort(places, kind="stable")
            yield from _dealt(words.group(places[order]), TOKENS, np.take(columns, order, axis=1))

        for ids, chunk in text_chunks(batches):
            tokens, per_text = _tokens(hasher, chunk)
            held_out = np.array([is_held_out(i) for i in ids], dtype=np.uint64)
            row = (np.uint64(task << 33) + np.arange(texts_before, texts_before + len(ids), dtype=np.uint64) << np.uint64(1)) + held_out
            texts_before += len(ids)
            numbers = np.array([i or 0 for i in ids], dtype=np.int64).view(np.uint64)
            missing = np.array([i is None for i in ids], dtype=np.uint64)
            codes = words.codes(tokens)
            n, text = words.count(codes), np.repeat(np.arange(len(ids)), per_text)
            single = np.bincount(text, np.where(n > 0, np.log10(n + SMOOTHING), 0), len(ids)).view(np.uint64)
            known = np.bincount(text[n > 0], minlength=len(ids)).astype(np.uint64)
            yield _packed(-1 - task, TEXTS, np.stack([row, numbers, missing, per_text.astype(np.uint64), known, single]))
            before, after = _neighbours(codes, per_text)
            kept.append(np.stack([row[text], before, codes, after]))
            size += len(tokens)
            if size > DEALT_TOKENS:
                yield from packed()
                kept, size = [], 0
        if kept:
            yield from packed()

    def scored(table: pa.Table) -> pa.Table:
        """Sums per text of a group's tokens, packed for nearby texts at once; a group of texts is passed on likewise."""
        texts = _unpacked(table, TEXTS)
        if texts.shape[1]:
            return pa.Table.from_batches(_dealt(texts[0] >> TEXT_BITS, TEXTS, texts), PACKED_ARROW)
        tokens = _unpacked(table, TOKENS)
        n_word, gain = _token_scores(tokens, _unpacked(table, PAIRS), shared.value, scale)
        rare = tokens[2] >= RARE
        at, known, of = _runs(tokens[0], rare & (n_word > 0))
        single = np.bincount(of[rare], np.log10(n_word[rare] + SMOOTHING), len(at))
        sums = np.stack([tokens[0][at], known.view(np.uint64), single.view(np.uint64), np.bincount(of, gain, len(at)).view(np.uint64)])
        return pa.Table.from_batches(_dealt(sums[0] >> TEXT_BITS, SUMS, sums), PACKED_ARROW)

    def summed(table: pa.Table) -> pa.Table:
        """The texts of a group with the sums from all groups of tokens."""
        texts, sums = _unpacked(table, TEXTS), _unpacked(table, SUMS)
        texts = texts[:, np.argsort(texts[0])]
        of, n = np.searchsorted(texts[0], sums[0]), texts.shape[1]
        _, ids, missing, n_tokens, known, single = np.ascontiguousarray(texts).view(np.int64)
        more = [np.bincount(of, v, n) for v in (sums[1].astype(np.int64), sums[2].view(np.float64), sums[3].view(np.float64))]
        return pa.table({
            "doc_id": pa.array(ids, mask=missing == 1), "n_tokens": n_tokens, "n_known": known + more[0].astype(np.int64),
            "single": single.view(np.float64) + more[1], "gain": more[2],
        })

    rows = texts.mapInArrow(dealt, PACKED).unionByName(_pairs_to_send(texts, others, shared))
    whole = rows.groupBy("group").applyInArrow(scored, PACKED).groupBy("group").applyInArrow(
        summed, "doc_id bigint, n_tokens bigint, n_known bigint, single double, gain double"
    )
    return whole.withColumn("base_score", F.expr(f"single - n_tokens * {scale!r}D")).select(
        "doc_id",
        F.expr(f"pmod(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)), {FOLDS}) = 0").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(total)).cast("long").alias("train_tokens"),
        "base_score",
        F.expr("base_score + gain").alias("score"),
    )
