"""Toxicity of texts from two Kneser-Ney models, one of toxic and one of ordinary writing.

The models predict each letter from the three before it. Letters rather than
words, because insults come in many forms and most words are too rare to tell
the classes apart. Each class has its own counts of four and three letters; both
fall back on the same counts of two letters and one, so an expression that one
class never showed is judged by what all texts have in common, not by which
class happened to be larger. A text's evidence is the mean of its letters'
log-likelihood ratios, so length does not matter, and a logistic curve turns it
into a probability.

Symbols are the letters a to z in either case, digits, everything else in ASCII
as a gap, and twenty groups of the other bytes. With ``SYMBOLS`` to the power of
four possible sequences, the model has a fixed size, whatever the corpus.

Counting, calibration and scoring run over whole texts in Spark tasks; only the
counts of letter sequences and a histogram of evidence reach the driver.

Missing and empty texts have no evidence and get the score of evidence 0.
Repeated rows are scored alike. Labels of a document that contradict each other
count as toxic. Where either class has no labelled text to learn from, every text
gets the toxic share of the labels, or 0 without any. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyrisk.llm.corpus import text_chunks

SYMBOLS = 48
ORDER = 4
DISCOUNT = 0.75
#: Labelled rows to learn from; of more than these, an even sample by document id is taken.
MOST_LABELS = 1_000_000
#: Letters without evidence added to each text, so that a few letters prove little.
ADDED_LETTERS = 30
#: Evidence is counted in steps of 1/STEPS for calibration.
STEPS = 1000

SYMBOL = np.zeros(256, dtype=np.uint8)
SYMBOL[ord("a") : ord("z") + 1] = SYMBOL[ord("A") : ord("Z") + 1] = np.arange(1, 27)
SYMBOL[ord("0") : ord("9") + 1] = 27
SYMBOL[128:] = 28 + np.arange(128) % (SYMBOLS - 28)
GAP = b" " * (ORDER - 1)
SLICE = 1 << 20


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of the symbol sequence that ends at each byte, and where each text starts and ends."""
    symbols = SYMBOL[np.frombuffer(GAP + GAP.join(texts) + GAP, dtype=np.uint8)]
    codes = np.zeros(len(symbols), dtype=np.int32)
    for first in range(0, len(symbols), SLICE):
        part = codes[first : first + SLICE]
        for back in range(ORDER - 1, -1, -1):
            start = first - back
            letters = symbols[max(start, 0) : start + len(part)]
            part *= SYMBOLS
            part[len(part) - len(letters) :] += letters
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(lengths + len(GAP))
    return codes, ends - lengths, ends


def class_model(counts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Probability of the last symbol after the three before it, for one class.

    ``counts`` has one axis per symbol of a sequence. The highest order uses
    plain counts, the next one the number of symbols seen before a sequence.
    ``shared`` is the distribution after one symbol that both classes fall back on.
    """
    return _discounted(counts, _discounted((counts > 0).sum(axis=0), shared))


def _discounted(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Counts less a discount per seen sequence, which ``lower`` shares out; ``lower`` alone after unseen contexts."""
    total = counts.sum(axis=-1, keepdims=True, dtype=np.float32)
    kinds = (counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32)
    known = (np.maximum(counts - np.float32(DISCOUNT), 0) + np.float32(DISCOUNT) * kinds * lower) / np.maximum(total, 1)
    return np.where(total > 0, known, lower).astype(np.float32)


def evidence_table(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of every symbol sequence, from the counts of both classes."""
    shape = (SYMBOLS,) * ORDER
    toxic, ordinary = toxic.reshape(shape), ordinary.reshape(shape)
    before_three = ((toxic + ordinary) > 0).any(axis=0)  # three symbols seen anywhere
    pairs = before_three.sum(axis=0)
    single = (pairs > 0).sum(axis=0) + 1.0
    shared = _discounted(pairs, (single / single.sum()).astype(np.float32))
    ratio = np.log(class_model(toxic, shared))
    ratio -= np.log(class_model(ordinary, shared))
    return ratio.ravel()


def evidence_of(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio per text."""
    codes, starts, ends = sequences(texts)
    sums = np.add.reduceat(table[codes], np.stack([starts, ends], axis=1).ravel(), dtype=np.float64)[::2]
    lengths = ends - starts
    return np.where(lengths > 0, sums, 0.0) / (lengths + ADDED_LETTERS)


def logistic_fit(evidence: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the curve through a histogram of evidence, by Newton's method.

    A weak pull of the slope towards 0 keeps it finite where the classes do not overlap.
    """
    x = np.stack([np.ones_like(evidence), evidence], axis=1)
    n, pull, weights = toxic + ordinary, np.diag([1e-6, 1e-4]), np.zeros(2)
    loss = lambda w: float(np.sum(n * np.logaddexp(0, x @ w) - toxic * (x @ w)) + w @ pull @ w / 2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (toxic - n * p) - pull @ weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + pull, slope)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


# ---------------------------------------------------------------- Spark side


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id, is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """Texts to learn from: ``kind`` numbers their label (0 or 1) and which half of the texts they belong to."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    share = most / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
    # At most ``most`` rows of two numbers.
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        (F.col("label") + 2 * half).alias("kind"), "text"
    )


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for kinds, texts in text_chunks(batches):
        for kind in set(kinds):
            codes, starts, ends = sequences([t for k, t in zip(kinds, texts, strict=True) if k == kind])
            inside = np.zeros(len(codes) + 1, dtype=np.int8)
            inside[starts] += 1
            np.subtract.at(inside, ends, 1)  # the start of an empty text is its end
            found, counts = np.unique(codes[np.cumsum(inside[:-1], dtype=np.int8) > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), kind, dtype=np.int32)), pa.array(found), pa.array(counts)],
                names=["kind", "code", "n"],
            )


def sequence_counts(training: DataFrame) -> np.ndarray:
    """Occurrences of every symbol sequence in each of the four kinds of training texts."""
    counted = training.mapInArrow(_count_sequences, "kind int, code int, n long")
    table = counted.groupBy("kind", "code").agg(F.sum("n").cast("float").alias("n")).toArrow()
    counts = np.zeros((4, SYMBOLS**ORDER), dtype=np.float32)
    counts[table["kind"].to_numpy(), table["code"].to_numpy()] = table["n"].to_numpy()
    return counts


def _calibration(training: DataFrame, tables: list[np.ndarray]) -> tuple[float, float]:
    """The logistic curve for evidence that each half of the texts gets from a model of the other half."""
    shared = training.sparkSession.sparkContext.broadcast(tables)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kinds, texts in text_chunks(batches):
            for half in (0, 1):
                own = [i for i, kind in enumerate(kinds) if kind // 2 == half]
                steps = np.rint(evidence_of([texts[i] for i in own], shared.value[1 - half]) * STEPS) if own else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kinds[i] % 2 for i in own], pa.int32()), pa.array(np.array(steps, dtype=np.int32))],
                    names=["label", "step"],
                )

    judged = training.mapInArrow(judge, "label int, step int").groupBy("step").agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary")
    ).toPandas()
    return logistic_fit(judged.step.to_numpy() / STEPS, judged.toxic.to_numpy(float), judged.ordinary.to_numpy(float))


def score_toxicity(documents: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> DataFrame:
    """For every document: ``held_out``, the probability ``score`` that it is toxic, and ``predicted`` (1 from 0.5)."""
    training = labelled_texts(documents, labels, most_labels)
    counts = sequence_counts(training)
    texts = training.groupBy().agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("kind") % 2).alias("toxic")).first()
    rows = documents.select("doc_id", "text")
    if not 0 < (texts["toxic"] or 0) < texts["n"]:
        same = (texts["toxic"] or 0) / max(texts["n"], 1)
        scored = rows.select("doc_id", F.lit(float(same)).alias("score"))
    else:
        tables = [evidence_table(counts[2 * half + 1], counts[2 * half]) for half in (0, 1)]
        intercept, slope = _calibration(training, tables)
        table = evidence_table(counts[1] + counts[3], counts[0] + counts[2])
        shared = documents.sparkSession.sparkContext.broadcast(table)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, chunk in text_chunks(batches):
                line = np.clip(intercept + slope * evidence_of(chunk, shared.value), -500, 500)
                yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(1 / (1 + np.exp(-line)))], names=["doc_id", "score"])

        id_type = pa.int64() if dict(rows.dtypes)["doc_id"] == "bigint" else None
        scored = rows.mapInArrow(score, f"doc_id {dict(rows.dtypes)['doc_id']}, score double")
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
