"""SentencePiece encoding and decoding with a Viterbi search that numpy runs over many words at once.

A text is cut into words (with the spaces before them); each distinct word is
segmented once per task. Words of equal length advance together: hashes of all
their substrings probe the sorted keys of the pieces, and one maximum per
position over all words keeps the best segmentation so far and where its last
piece began. The pieces come from a SentencePiece model file. Files that hold
merge ranks instead of log-probabilities get them from Zipf's law.

Characters without a piece become one piece per UTF-8 byte, so decoding returns
every text exactly. Null and empty texts have no pieces; null ids decode to null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Word characters whose substrings are looked up at once.
CELLS = 200_000
KNOWN_WORDS = 400_000
UNITS = re.compile(r"\n| *[^ \n]+| +")


class PieceCodec:
    """Pieces of a model file with the search over them."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.bytes_at = [0] * 256
        self.texts: list[bytes] = []
        pieces: dict[str, int] = {}
        scores = np.full(size, -np.inf)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes_at[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.texts.append(b"")
            else:
                pieces[piece.replace("▁", " ")] = i
                scores[i] = model.get_score(i)
                self.texts.append(piece.replace("▁", " ").encode())
        if any(re.search(r"[^ ] |\n", p) for p in pieces):
            raise ValueError("pieces of this model reach over the start of a word")
        ids = np.array([*pieces.values()])
        ranked = scores[ids] == np.round(scores[ids])
        if ranked.all():  # merge ranks
            scores[ids] = -np.log(2.0 - scores[ids])
        self.scores = scores
        self.longest = max(map(len, pieces))
        keys = np.array([self._key(p) for p in pieces], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order].astype(np.int32)
        if (np.diff(self.keys) == 0).any():
            raise ValueError("two pieces share a key")
        self.byte_score = float(scores[ids].min()) * 2 - 10
        self.known: dict[str, np.ndarray] = {}

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return key

    def _segment(self, words: list[str], length: int) -> None:
        """Find the best pieces of words that all have ``length`` characters."""
        n, most = len(words), min(self.longest, length)
        chars = np.array(words, dtype=f"<U{length}").view("<u4").reshape(n, length)
        prefix = np.zeros((n, length + 1), dtype=np.uint64)
        for e in range(length):
            prefix[:, e + 1] = prefix[:, e] * BASE + chars[:, e] + np.uint64(1)
        # found[w, e, k]: score and id of the piece of k + 1 characters that ends at e.
        found = np.full((n, length, most), -np.inf)
        which = np.full((n, length, most), -1, dtype=np.int32)
        for k in range(1, most + 1):
            power = np.uint64(pow(int(BASE), k, 1 << 64))
            key = prefix[:, k:] - prefix[:, :-k] * power
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[at] == key
            ids = self.ids[at]
            which[:, k - 1 :, k - 1] = np.where(hit, ids, -1)
            found[:, k - 1 :, k - 1] = np.where(hit, self.scores[ids], -np.inf)
        found[:, :, 0] = np.where(which[:, :, 0] < 0, self.byte_score, found[:, :, 0])
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((n, length), dtype=np.int8 if most < 127 else np.int32)
        rows = np.arange(n)
        for e in range(length):
            k = min(most, e + 1)
            candidates = best[:, e + 1 - k : e + 1][:, ::-1] + found[:, e, :k]
            back[:, e] = chosen = candidates.argmax(axis=1)
            best[:, e + 1] = candidates[rows, chosen]
        for w, word in enumerate(words):
            end, ids = length, []
            steps, pieces = back[w], which[w]
            while end:
                step = int(steps[end - 1])
                piece = int(pieces[end - 1, step])
                if piece >= 0:
                    ids.append(piece)
                else:
                    ids.extend(self.bytes_at[b] for b in reversed(word[end - 1].encode()))
                end -= step + 1
            self.known[word] = np.array(ids[::-1], dtype=np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        cut = [UNITS.findall(f" {t}") if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        by_length: dict[int, list[str]] = {}
        for word in set().union(*cut) - self.known.keys():
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            step = max(1, CELLS // length)
            for i in range(0, len(words), step):
                self._segment(words[i : i + step], length)
        empty = np.zeros(0, dtype=np.int32)
        return [np.concatenate([self.known[w] for w in words]) if words else empty for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text whose pieces these are."""
        return b"".join([self.texts[i] for i in ids]).decode(errors="replace")[1:]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids``, the pieces of ``text``, replacing a column of that name."""
    docs = docs.drop("piece_ids")
    at = docs.columns.index("text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                ids = codec.encode([t or "" for t in batch.column(at).to_pylist()])
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "piece_ids"])

    schema = T.StructType([*docs.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(encoded, schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for, replacing a column of that name."""
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("piece_ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [None if ids is None else codec.decode(ids) for ids in batch.column(at).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(decoded, schema)


def coded_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: its pieces, their number and the checksum of the text decoded from them."""
    coded = decode_documents(encode_documents(docs.select("doc_id", "text"), model_file).drop("text"), model_file)
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"),
    )
