"""Quality rules for texts: plain counts, then a trained verdict.

Texts that fail the counts are dropped outright.  The others are judged by a
logistic regression on hashed word and character n-grams.  Its probabilities are
calibrated on labelled rows that it was not fitted on, so that fixed thresholds
keep their meaning when the model is trained anew.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import column_texts, slices

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
KEEP_FROM = 0.5  # least probability of good quality

TABLE_BITS = 18
CHAR_SIZES = (3, 5)
KINDS = len(CHAR_SIZES) + 2
SCALE = 30.0
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: np.ndarray, vocabulary: int) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    _, pairs = np.unique(words[:-1] * vocabulary + words[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * vocabulary + words[2:], return_inverse=True, return_counts=True)
    again = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(words) - 2 + i] |= again
    return int(covered.sum())


class TextSlice:
    """The words of some texts as numbers, for counts and features alike."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.raw = [t.encode() for t in texts]
        split = [t.split() for t in self.raw]  # bytes split at the six ASCII blanks only
        vocabulary = {w: i for i, w in enumerate({w for words in split for w in words})}
        self.words = [np.fromiter(map(vocabulary.__getitem__, w), np.int64, len(w)) for w in split]
        self.hashes = np.fromiter(map(zlib.crc32, vocabulary), np.uint64, len(vocabulary))

    def counts(self) -> list[tuple[int, ...]]:
        """COUNTS for each text."""
        out = []
        for text, words in zip(self.texts, self.words):
            lines = [line for line in text.split("\n") if line.strip(BLANKS)]
            out.append((len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                        len(lines) - len(set(lines)), _repeated_words(words, max(1, len(self.hashes)))))
        return out

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each kind of n-gram, the table places of all texts' n-grams in a
        row and how many each text has."""
        def places(hashes: np.ndarray, kind: int) -> np.ndarray:
            mixed = (hashes + np.uint64(kind + 1)) * np.uint64(0x9E3779B97F4A7C15)
            return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

        out = []
        sizes = np.array([len(r) for r in self.raw], np.int64)
        ends = b"\n" * max(CHAR_SIZES)
        flat = np.frombuffer(b"".join(r + ends for r in self.raw), np.uint8).astype(np.uint64)
        own = np.repeat(np.arange(len(sizes)) * len(ends), sizes) + np.arange(sizes.sum())
        for kind, n in enumerate(CHAR_SIZES):
            gram = flat[own]
            for i in range(1, n):
                gram |= flat[own + i] << np.uint64(8 * i)
            out.append((places(gram, kind), sizes))
        hashes = [self.hashes[w] for w in self.words]
        for kind, size in ((KINDS - 2, 1), (KINDS - 1, 2)):
            parts = hashes if size == 1 else [h[:-1] * np.uint64(31) + h[1:] for h in hashes]
            out.append((places(np.concatenate([*parts, np.zeros(0, np.uint64)]), kind),
                        np.array([len(p) for p in parts], np.int64)))
        return out


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of runs of ``counts`` values; 0 for empty runs."""
    out, full = np.zeros(len(counts)), np.flatnonzero(counts)
    if len(full):
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], dtype=np.float64)
    return out


@dataclass
class QualityModel:
    """Weights of the hashed n-grams, and the line that calibrates their sum."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, texts: TextSlice) -> np.ndarray:
        total = np.full(len(texts.raw), self.bias)
        for places, counts in texts.features():
            total += SCALE * _sums(self.weights[places], counts) / np.maximum(counts, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.shift, -30, 30)))


def _fit_logistic(places: np.ndarray, values: np.ndarray, counts: np.ndarray, good: np.ndarray,
                  steps: int = 120, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by Adam over all rows at once."""
    weights = np.zeros(2 ** TABLE_BITS + 1)  # the last is the bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    rows = np.repeat(np.arange(len(counts)), counts)
    for step in range(1, steps + 1):
        total = _sums(weights[places] * values, counts) + weights[-1]
        error = (1 / (1 + np.exp(-total)) - good) / len(good)
        slope = np.append(np.bincount(places, error[rows] * values, len(weights) - 1), error.sum())
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1].astype(np.float32), float(weights[-1])


def _calibrate(total: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Platt's line from sums to log odds.  Its targets stay short of 0 and 1 by
    what the number of rows allows to claim."""
    goods = good.sum()
    target = np.where(good > 0, (goods + 1) / (goods + 2), 1 / (len(good) - goods + 2))
    spread = total.std() or 1.0
    x = np.column_stack([total / spread, np.ones(len(total))])
    line = np.zeros(2)
    for _ in range(2_000):
        p = 1 / (1 + np.exp(-x @ line))
        line -= x.T @ (p - target) / len(total)
    return float(line[0] / spread), float(line[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 6_000) -> QualityModel:
    """Fit on documents (doc_id, text) with a label (doc_id, quality 0 or 1).

    About ``most_rows`` labelled documents are used, chosen by a hash of their
    id; a fifth of them only calibrates.  Rows with nulls are left out.  Without
    both kinds of label everything has the share of good labels, or 1."""
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = most_rows / max(1, labels.count())
    chosen = (labels.where(F.xxhash64("doc_id").cast("double") / 2.0 ** 64 + 0.5 < share)
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))

    def features(batches) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = TextSlice(column_texts(part, "text"))
            rows = [[] for _ in texts.raw]
            for places, counts in texts.features():
                stops = np.cumsum(counts)
                for row, a, b in zip(rows, stops - counts, stops):
                    found, n = np.unique(places[a:b], return_counts=True)
                    row.append((found, SCALE * n / max(1, b - a)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("quality"),
                 pa.array([np.concatenate([p for p, _ in r]).astype("<i4").tobytes() for r in rows]),
                 pa.array([np.concatenate([v for _, v in r]).astype("<f4").tobytes() for r in rows])],
                ["doc_id", "quality", "places", "values"])

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        good = (rows.column("quality").to_numpy() > 0).astype(float)
        if len(set(good.tolist())) < 2:
            return pa.table({"weights": [b""], "bias": [0.0], "slope": [0.0], "shift": [30.0 if good.all() else -30.0]})
        held = np.arange(len(good)) % 5 == 0

        def stacked(of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            places, values = (rows.column(c).filter(pa.array(of)).to_pylist() for c in ("places", "values"))
            return (np.frombuffer(b"".join(places), "<i4"), np.frombuffer(b"".join(values), "<f4"),
                    np.array([len(p) // 4 for p in places]))

        weights, bias = _fit_logistic(*stacked(~held), good[~held])
        places, values, counts = stacked(held)
        slope, shift = _calibrate(_sums(weights[places] * values, counts) + bias, good[held])
        return pa.table({"weights": [weights.tobytes()], "bias": [bias], "slope": [slope], "shift": [shift]})

    # The chosen labels are few at any size, so they go to the documents, and
    # the features of these few are fitted in one task.
    fitted = (docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
              .mapInArrow(features, "doc_id long, quality int, places binary, values binary")
              .groupBy().applyInArrow(fit, "weights binary, bias double, slope double, shift double").first())
    if fitted is None:
        return QualityModel(np.zeros(2 ** TABLE_BITS, np.float32), 0.0, 0.0, 30.0)
    weights = np.frombuffer(fitted.weights, np.float32) if fitted.weights else np.zeros(2 ** TABLE_BITS, np.float32)
    return QualityModel(weights, fitted.bias, fitted.slope, fitted.shift)


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Count and judge each row of docs (doc_id, text); null texts are empty.

    Returns doc_id, COUNTS, base_failed (fewer than LEAST_WORDS words, or more
    than half of them repeated), kept and probability of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            texts = TextSlice(column_texts(part, "text"))
            counts = np.array(texts.counts(), np.int64)
            words, repeated = counts[:, 0], counts[:, -1]
            failed = (words < LEAST_WORDS) | (repeated > MOST_REPEATED * words)
            good = shared.value.probability(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, counts.T), pa.array(failed),
                 pa.array(~failed & (good >= KEEP_FROM)), pa.array(good)],
                ["doc_id", *COUNTS, "base_failed", "kept", "probability"])

    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id long, {' long, '.join(COUNTS)} long, base_failed boolean, kept boolean, probability double")
