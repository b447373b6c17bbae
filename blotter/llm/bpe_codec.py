"""Encode texts with a word-level BPE vocabulary, and decode them again.

This kind of vocabulary drops white space before merging, so a text's ids are
those of its words one after the other.  Spark counts the distinct words; each
frequent one is encoded once and the table of their ids goes to the workers,
which put the ids in the places of the words.  The table has a fixed size: words
too rare for it are encoded where they occur.  Decoding looks up each id's piece.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.byte_bpe import WHITE_SPACE
from blotter.llm.texts import column_texts, slices
from blotter.session import ensure_checkpoint_dir

TABLE_WORDS = 1 << 18
LOCAL_WORDS = 100_000
_SPLIT = re.compile(f"[{WHITE_SPACE}]+")


class _Table(dict):
    """The shared table of word ids, backed by the words met only here."""

    def __init__(self, shared: dict[str, bytes]):
        super().__init__(shared)
        self.rare: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        return self.rare[word]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _words(text: str) -> list[str]:
    # str.split() also splits at U+001C to U+001F, which the tokenizer keeps.
    if any(map(text.__contains__, "\x1c\x1d\x1e\x1f")):
        return list(filter(None, _SPLIT.split(text)))
    return text.split()


def _encode_words(words: list[str], path: str) -> list[bytes]:
    found = _tokenizer(path).encode_batch(words, add_special_tokens=False)
    return [np.array(x.ids, "<u4").tobytes() for x in found]


def word_table(docs: DataFrame, tokenizer_file: str, size: int = TABLE_WORDS) -> dict[str, bytes]:
    """Ids of the most frequent distinct words of all texts, at most ``size``.

    Words are taken from a count that is a power of two upwards, the lowest at
    which they fit."""
    ensure_checkpoint_dir(docs.sparkSession)

    def count(batches) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            seen = Counter()
            for text in column_texts(part, "text"):
                seen.update(_words(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counted = (docs.select("text").mapInArrow(count, "word string, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).where("n > 3 AND length(word) <= 64")
               .withColumn("level", F.floor(F.log2("n")).cast("int")).checkpoint())
    levels = counted.groupBy("level").count().orderBy(F.desc("level")).collect()
    total, least = 0, 64
    for r in levels:
        total += r["count"]
        if total > size:
            break
        least = r.level

    def encode(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _encode_words(batch.column("word").to_pylist(), tokenizer_file)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.binary())], ["word", "ids"])

    table = counted.where(F.col("level") >= least).select("word").mapInArrow(encode, "word string, ids binary")
    return {r.word: bytes(r.ids) for r in table.collect()}


def _pieces(path: str) -> pa.Array:
    """The piece of each id with the space that decoding puts after it."""
    tokenizer = _tokenizer(path)
    return pa.array([f"{tokenizer.id_to_token(i) or ''} ".encode() for i in range(tokenizer.get_vocab_size())],
                    pa.binary())


def decode(ids: np.ndarray, pieces: pa.Array) -> memoryview:
    """Join each id with its piece; UTF-8 text as the tokenizer decodes it."""
    found = pieces.take(pa.array(ids))
    return memoryview(found.buffers()[2] or b"")[:max(0, _end(found) - 1)]


def _end(found: pa.Array) -> int:
    return int(np.frombuffer(found.buffers()[1], np.int32)[len(found)]) if len(found) else 0


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id, ids (little-endian unsigned 32-bit integers) and decoded
    text in UTF-8 for each row of docs (doc_id, text); null texts are empty."""
    return _encoded(docs, tokenizer_file, "ids binary, decoded binary",
                    lambda ids, text: (ids, bytes(text)), (pa.binary(), pa.binary()))


def encoded_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Like ``encode_texts``, but with n_tokens and the SHA-256 of both."""
    return _encoded(docs, tokenizer_file, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                    lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()),
                    (pa.int64(), pa.string(), pa.string()))


def _encoded(docs: DataFrame, tokenizer_file: str, schema: str, result, types) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(word_table(docs, tokenizer_file))
    names = ["doc_id", *(c.split()[0] for c in schema.split(","))]

    def encode(batches) -> Iterator[pa.RecordBatch]:
        table, pieces = _Table(shared.value), _pieces(tokenizer_file)
        for part in slices(batches, "text"):
            texts = [_words(t) for t in column_texts(part, "text")]
            if len(table.rare) > LOCAL_WORDS:
                table.rare.clear()
            new = list({w for t in texts for w in t} - table.keys() - table.rare.keys())
            table.rare.update(zip(new, _encode_words(new, tokenizer_file)))
            rows = []
            for words in texts:
                ids = b"".join(map(table.__getitem__, words))
                rows.append(result(ids, decode(np.frombuffer(ids, "<u4"), pieces)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id long, {schema}")
