"""Token-id storage: one long array of ids in document order, with Elias-Fano coded document boundaries.

Documents are ranged by id, encoded, and written as blocks: the ids of a run of
documents as little-endian integers of two bytes (four for large vocabularies)
and the boundaries between them in near-minimal space. Blocks are rows of a
Parquet dataset, so Spark's commit protocol protects them and any store that
Spark reads can hold them. ``document_spans`` finds every document again from
the blocks alone.

A word between white space always gives the same ids when the tokenizer drops
white space, so each worker encodes a word once and joins the stored ids; only
tokenizers of that kind are suited.

Null texts count as empty and hold the end id only; a null document id sorts
first; repeated rows are stored as often as they come; an empty table gives an
empty store; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from supplyrisk.llm import elias_fano
from supplyrisk.llm.corpus import split_words, stored

END_ID = 1
#: Ids after which a block is closed.
BLOCK_IDS = 4_000_000
#: Words whose ids a Python worker keeps, half of them from before the last clean-up.
KNOWN_WORDS = 500_000
BLOCKS = "part int, block int, doc_ids array<bigint>, boundaries binary, ids binary, id_bytes int, n_ids bigint"
SPANS = "part int, block int, doc_id bigint, start_in_block bigint, n_tokens bigint, ids_crc32 bigint"
MARKS = ".,;:!?|"


class WordEncoder:
    """Encodes texts with a tokenizer file, a word at a time, as packed ids."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([END_ID], self.dtype).tobytes()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.latin = {i: as_bytes(chr(i))[0][0] for i in range(128, 256) if chr(i).isalpha()}

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes() if sys.byteorder == "little" else np.array(ids, self.dtype).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of lower-case letters or of marks alone, which many words share."""
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = self._packed([t.id for t in self.tokenizer.model.tokenize(part)])
        return ids

    def _new_word(self, word: str) -> bytes:
        """Latin letters go straight to the model, in the form in which the full pipeline sends them there."""
        letters = word.rstrip(MARKS)
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0100"):
            marks, letters = word[len(letters) :], letters.lower()
            first = self._part(letters if letters.isascii() else letters.translate(self.latin))
            return first + self._part(marks) if marks else first
        return self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        words = split_words(text)
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > KNOWN_WORDS // 2:
                self.older, self.known = known, {}
                known = self.known
                self.parts.clear()
            for word in words:
                if word not in known:
                    known[word] = self.older.get(word) or self._new_word(word)
            return b"".join(map(known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which goes on with the words that earlier tasks met."""
    return WordEncoder(tokenizer_file)


def write_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode all texts and store them; the stored blocks, read back."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer_file), TaskContext.get().partitionId()
        width = encoder.dtype.itemsize
        doc_ids, texts, size, number = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            ends = np.cumsum([0, *[len(t) // width for t in texts]])
            row = [part, number, doc_ids, elias_fano.encode(ends), b"".join(texts), width, int(ends[-1])]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCK_TYPES, strict=True)], BLOCK_NAMES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + encoder.end
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // width
                if size >= BLOCK_IDS:
                    yield closed()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(blocks, BLOCKS), "token_blocks")


BLOCK_NAMES = ["part", "block", "doc_ids", "boundaries", "ids", "id_bytes", "n_ids"]
BLOCK_TYPES = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.int32(), pa.int64()]


def document_spans(blocks: DataFrame) -> DataFrame:
    """One row per stored document: where its ids start in the whole array, how many there are, their checksum."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
                ends = elias_fano.Sequence(row["boundaries"]).all()
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, row["part"], np.int32)),
                        pa.array(np.full(n, row["block"], np.int32)),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "block", "doc_id", "start_in_block", "n_tokens", "ids_crc32"],
                )

    sizes = blocks.select("part", "block", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per written partition: their number is set by the cluster, not by the data.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.withColumn("in_part", before(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
    starts = starts.select("part", "block", (F.col("in_part") + F.col("part_start")).alias("block_start"))
    payload = blocks.select("part", "block", "doc_ids", "boundaries", "ids", "id_bytes")
    return (
        payload.mapInArrow(spans, SPANS)
        .join(starts, ["part", "block"])
        .select("doc_id", (F.col("block_start") + F.col("start_in_block")).alias("start"), "n_tokens", "ids_crc32")
    )
