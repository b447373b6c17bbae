"""Draw the documents that look most like a target corpus.

Every text becomes counts of hashed word runs.  A run's gain tells how much more
often the target has it than the documents do; a document's weight is the mean
gain of its runs.  Noise that depends on the document's id is added before the
highest scores are drawn, so that a draw follows the weights without always
taking the same kind of text.

The cutoff is found without sorting all scores: a quantile sketch gives a narrow
bracket around it, exact counts outside the bracket confirm or widen it, and only
the scores inside are put in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.texts import column_bytes, slices
from blotter.session import new_work_dir

BUCKETS = 10_000
SKETCH_ACCURACY = 10_000
# Digits, letters and everything beyond ASCII belong to words; A-Z become a-z.
WORD_BYTES = bytes(
    c if c >= 128 or chr(c).isdigit() or "a" <= chr(c) <= "z" else c + 32 if "A" <= chr(c) <= "Z" else 32
    for c in range(256))


def text_features(text: bytes, longest: int = 1) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``longest`` of them."""
    words = text.translate(WORD_BYTES).split()
    runs = list(words)
    for n in range(2, longest + 1):
        runs += [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]
    return len(words), runs


def _buckets(part: pa.RecordBatch, longest: int, buckets: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Words and runs of each text, and the buckets of all runs one after another."""
    found = [text_features(text, longest) for text in column_bytes(part, "text")]
    runs = np.array([len(f) for _, f in found], np.int64)
    hashed = np.fromiter((crc32(f) for _, fs in found for f in fs), np.int64, runs.sum())
    return [n for n, _ in found], runs, hashed % buckets


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket.

    Every task sends at most one row for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, "text"):
            total += np.bincount(_buckets(part, longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier the target has each bucket, in
    whole numbers; every bucket counts as seen once more than it was."""
    buckets, s, t = len(docs), int(docs.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets))))
                     for a, b in zip(docs.tolist(), target.tolist())], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, runs, buckets = _buckets(part, longest, len(gains))
            ends = np.cumsum(runs)
            upto = np.append(0, np.cumsum(gains[buckets]))
            weight = (upto[ends] - upto[ends - runs]) // np.maximum(runs, 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words, pa.int64()), pa.array(runs), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_text), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0 ** 32)))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + noise))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Number rows from 1 by falling score, ties by rising doc_id.

    Each score is numbered by itself and starts after the higher ones.  Scores are
    whole numbers over a range of some ten thousands, whatever the number of
    rows, and noise spreads equal weights over thousands of them."""
    counts = rows.groupBy("score").agg(F.count("*").alias("_n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    return rows.withColumn(name, within).join(starts, "score").withColumn(
        name, F.col(name) + F.col("_start")).drop("_start")


def cutoff(rows: DataFrame, k: int, total: int) -> tuple[int, int | None]:
    """Score and doc_id of the k-th of ``total`` rows by falling score."""
    share, slack = 1 - k / total, 2 / SKETCH_ACCURACY
    around = [max(0.0, share - slack), min(1.0, share + slack)]
    low, high = rows.select(F.percentile_approx("score", around, SKETCH_ACCURACY)).first()[0]
    width = max(1, high - low)
    while True:
        above, upto = rows.select(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < k <= upto:
            break
        low, high, width = (low - width, high, 2 * width) if upto < k else (low, high + width, 2 * width)
    inside = numbered(rows.where(F.col("score").between(low, high)), "_place")
    return tuple(inside.where(F.col("_place") == k - above).select("score", "doc_id").first())


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                     buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Rank the ``percent`` of documents drawn towards the texts of ``target``.

    Returns doc_id, n_features, weight, score and rank for every row of docs
    (doc_id, text); other columns are ignored.  rank runs from 1 for the highest
    score and is NULL for rows not drawn; only texts of ``min_words`` words or more
    can be drawn.  A NULL text counts as empty and weighs 0.  Rows that share a
    doc_id are ranked one after another, rows without one come first among equal
    scores.  Texts of any length are read whole.

    Scores are kept in a new folder below ``spark.checkpoint.dir``, which the
    caller may remove once the result has been used."""
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    path = new_work_dir(spark, "importance-scores")
    score_documents(docs, gains, longest, seed).write.parquet(path)
    scored = spark.read.parquet(path)
    columns = ["doc_id", "n_features", "weight", "score"]
    able = F.col("n_words") >= min_words
    total = scored.where(able).count()
    k = percent * total // 100
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, last = cutoff(scored.where(able).select("score", "doc_id"), k, total)
    upto_last = F.col("doc_id").isNull() if last is None else F.coalesce(F.col("doc_id") <= last, F.lit(True))
    drawn = able & ((F.col("score") > score) | ((F.col("score") == score) & upto_last))
    place = F.when(F.col("_rank") <= k, F.col("_rank")).cast("long").alias("rank")
    ranked = numbered(scored.where(drawn).select(*columns), "_rank").select(*columns, place)
    return ranked.union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
