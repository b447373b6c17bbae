"""Tell the language of texts: known words first, then shorter and shorter pieces.

A word seen in training scores by its log frequency in each language.  An unseen
word is scored by its longest character n-grams that training knows, so that new
inflections and compounds still count.  The language with the greatest sum wins.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.texts import column_texts, slices

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
NGRAM_SIZES = (5, 4, 3, 2, 1)
MEMO_WORDS = 200_000


@dataclass
class LanguageModel:
    """Log frequency in each language of words and of character n-grams."""

    languages: list[str]
    words: dict[str, int]
    word_rows: np.ndarray
    ngrams: dict[str, int]
    ngram_rows: np.ndarray

    def _longest_known(self, word: str) -> list[int]:
        marked = f" {word} "
        for n in NGRAM_SIZES:
            found = [self.ngrams.get(marked[i:i + n], -1) for i in range(len(marked) - n + 1)]
            if known := [i for i in found if i >= 0]:
                return known
        return []

    def score_words(self, words: list[str]) -> np.ndarray:
        """One row a word: its own scores, or the mean of its n-grams'."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        own = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        out[own >= 0] = self.word_rows[own[own >= 0]]
        unseen = np.flatnonzero(own < 0)
        parts = [self._longest_known(words[i]) for i in unseen.tolist()]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        if full := counts[counts > 0].tolist():
            flat = np.fromiter((i for p in parts for i in p), np.int64, sum(full))
            sums = np.add.reduceat(self.ngram_rows[flat], np.cumsum([0, *full[:-1]]), axis=0)
            out[unseen[counts > 0]] = sums / np.array(full)[:, None]
        return out


def _log_frequencies(counts: dict[str, np.ndarray], languages: int) -> tuple[dict[str, int], np.ndarray]:
    """Place of each entry, and the rows with its smoothed log frequencies."""
    rows = np.array(list(counts.values()), np.float64).reshape(-1, languages)
    rows = np.log((rows + 0.5) / (rows.sum(axis=0) + 0.5 * len(rows)))
    return {k: i for i, k in enumerate(counts)}, rows.astype(np.float32)


def train_language_model(labelled: DataFrame, docs_per_language: int = 5_000,
                         words_per_language: int = 50_000) -> LanguageModel:
    """Fit the model on rows of text and lang; rows with a null in either are
    left out.

    About ``docs_per_language`` different texts of each language are used, chosen
    by a hash of the text, copies once; of these, the ``words_per_language`` most frequent words.
    Both bound the model, which goes to every worker."""
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    rows = rows.withColumn("_key", F.xxhash64("text").cast("double") / 2.0 ** 64 + 0.5)
    sizes = rows.select("lang", "_key").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()
    if not sizes:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, docs_per_language / r.n)])

    def count(batches) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            seen = defaultdict(Counter)
            for lang, text in zip(part.column("lang").to_pylist(), column_texts(part, "text")):
                seen[lang].update(WORD.findall(text.lower()))
            rows = [(lang, w, n) for lang, c in seen.items() for w, n in c.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["lang", "word", "n"])

    counted = (rows.where(F.col("_key") < share[F.col("lang")]).select("lang", "text").distinct()
               .mapInArrow(count, "lang string, word string, n long")
               .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = (counted.withColumn("_rank", F.row_number().over(by_count))
           .where(F.col("_rank") <= words_per_language).select("lang", "word", "n").toPandas())
    languages = sorted(r.lang for r in sizes)
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    ngrams = {n: defaultdict(lambda: np.zeros(len(languages))) for n in NGRAM_SIZES}
    for lang, word, n in zip(top.lang.map(languages.index), top.word, top.n):
        words[word][lang] += n
        marked = f" {word} "
        for size in NGRAM_SIZES:
            for i in range(len(marked) - size + 1):
                ngrams[size][marked[i:i + size]][lang] += n
    # A word seen once says less than the pieces it is made of.
    often = {w: c for w, c in words.items() if c.sum() >= 2} or words
    places, rows = {}, []
    for table in ngrams.values():
        own, scores = _log_frequencies({g: c for g, c in table.items() if c.sum() >= 3}, len(languages))
        before = len(places)
        places.update((g, before + i) for g, i in own.items())
        rows.append(scores)
    return LanguageModel(languages, *_log_frequencies(often, len(languages)), places, np.concatenate(rows))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to each row of ``docs`` by its ``text``; columns
    of these names are replaced.

    ``score`` is the best language's share of all, from 1 / number of languages
    for a guess to 1.  Texts that are null or have no letter are ``und`` with score 0,
    as is everything if the model knows no language.  Equal sums go to the
    language first in order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    names = [*docs.columns, "lang_pred", "score"]

    def identify(batches) -> Iterator[pa.RecordBatch]:
        model = shared.value
        index: dict[str, int] = {}
        table = np.zeros((0, len(model.languages)), np.float32)
        for part in slices(batches, "text"):
            texts = [WORD.findall(t.lower()) for t in column_texts(part, "text")]
            counts = np.array([len(t) if model.languages else 0 for t in texts])
            best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if counts.any():
                if len(index) > MEMO_WORDS:
                    index.clear()
                new = list({w for t in texts for w in t} - index.keys())
                table = np.concatenate([table[:len(index)], model.score_words(new)])
                index.update(zip(new, range(len(index), len(table))))
                at = np.fromiter((i for t in texts for i in map(index.__getitem__, t)), np.int64, counts.sum())
                full = np.flatnonzero(counts)
                sums = np.add.reduceat(table[at], (np.cumsum(counts) - counts)[full], axis=0, dtype=np.float64)
                odds = np.exp((sums - sums.max(axis=1, keepdims=True)) / np.sqrt(counts[full])[:, None])
                best[full] = np.array(model.languages, object)[odds.argmax(axis=1)]
                score[full] = 1 / odds.sum(axis=1)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(best, pa.string()), pa.array(score)], names)

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(identify, schema)


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Keep documents whose language is clear and set ``lang`` to it.

    The model is fitted on the rows that have a ``lang``.  Rows without letters
    or scoring below ``least_score`` go; all columns stay.  Where no row has a
    ``lang`` to learn from, all documents with letters stay as they are."""
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = ["text" if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)]  # may hold a score of their own
    found = identify_languages(docs.toDF(*own), model)
    return (found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
            .withColumn(own[docs.columns.index("lang")], F.col("lang_pred")).select(own).toDF(*docs.columns))
