"""Remove passages of several lines that other documents already have.

Every two neighbouring lines of text make a pair.  A pair that occurs before
goes with both its lines, so a repeated passage of two lines or more goes as a
whole, wherever it stands and whatever surrounds it.  Pairs are judged on the texts
as given, not on what is left of them: every line taken away stands in an earlier
place too, though there it may have other neighbours.  Blank lines don't count and
go with the line before them.  Pairs meet by a cryptographic digest, which stands
for equal text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.texts import column_texts, slices
from blotter.session import ensure_checkpoint_dir

DIGEST_BYTES = 24
BATCH_PAIRS = 100_000
_KEY = ["_id", "_text"]


def line_chunks(text: str) -> list[tuple[int, int]]:
    """The text's lines as spans of code points, each with its line break and
    the blank lines after it; the first has those before it too."""
    begins, at = [], 0
    for line in text.split("\n"):
        if line.strip():
            begins.append(at)
        at += len(line) + 1
    begins[:1] = [0]
    return list(pairwise([*begins, len(text)]))


def _line_pairs(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Begin, end and digest of every two neighbouring lines."""
    lines = [line.encode() for line in text.split("\n") if line.strip()]
    for ((begin, _), (_, end)), pair in zip(pairwise(line_chunks(text)), pairwise(lines)):
        yield begin, end, hashlib.blake2b(b"\n".join(pair), digest_size=DIGEST_BYTES).digest()


def _key() -> list[Column]:
    """Rows are told apart by id and text, so ids may be null or repeated; rows
    without an id come after all others."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(2 ** 63 - 1)).alias("_id"), F.xxhash64("text").alias("_text")]


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Pairs of lines that occur before, in the order of doc_id and place:
    _id, _text, begin and end.  Pairs that overlap their first occurrence, as in
    three equal lines, don't count."""
    ensure_checkpoint_dir(docs.sparkSession)

    def cut(batches) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*_KEY, "begin", "end", "digest"])

        rows = []
        for part in slices(batches, "text"):
            for doc, key, text in zip(part.column("_id").to_pylist(), part.column("_text").to_pylist(),
                                      column_texts(part, "text")):
                for pair in _line_pairs(text):
                    rows.append((doc, key, *pair))
                    if len(rows) == BATCH_PAIRS:
                        yield batch()
                        rows.clear()
        if rows:
            yield batch()

    pairs = (docs.select(*_key(), "text")
             .mapInArrow(cut, "_id long, _text long, begin long, end long, digest binary").checkpoint())
    first = pairs.groupBy("digest").agg(F.count("*").alias("_n"), F.min(F.struct(*_KEY, "begin", "end")).alias("_first"))
    # The first occurrence itself begins before its own end.
    again = F.struct(*_KEY, "begin") >= F.struct(*(F.col(f"_first.{c}").alias(c) for c in _KEY),
                                                 F.col("_first.end").alias("begin"))
    return pairs.join(first.where("_n > 1"), "digest").where(again).select(*_KEY, "begin", "end")


def _joined(spans: list[dict]) -> list[list[int]]:
    """Sorted spans with those that touch or overlap made one."""
    out: list[list[int]] = []
    for s in spans:
        if out and s["begin"] <= out[-1][1]:
            out[-1][1] = max(out[-1][1], s["end"])
        else:
            out.append([s["begin"], s["end"]])
    return out


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove passages of two lines or more from ``text`` where an earlier place
    has them.

    Texts are handled whole, a very long one by itself.  All rows and columns stay.  A column n_chars is set to the new length where
    there is one; ``removed_chunks`` (runs of lines) is added.  Rows repeated with
    id and text keep the same text; null and empty texts stay as they are."""
    columns = [c for c in docs.columns if c != "removed_chunks"]
    spans = repeated_chunks(docs).groupBy(*_KEY).agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("_spans"))
    own = ["text" if c == "text" else f"own_{i}" for i, c in enumerate(columns)]  # no name can clash with the key's
    marked = (docs.select(*(F.col(f"`{c}`").alias(o) for c, o in zip(columns, own)), *_key())
              .join(spans, _KEY, "left").select(*own, "_spans"))
    names = [*own, "removed_chunks"]

    def remove(batches) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            new, counts = part.column("text").to_pylist(), []
            for i, spans in enumerate(part.column("_spans").to_pylist()):
                runs = _joined(spans or [])
                counts.append(len(runs))
                if runs:
                    edges = [0, *(e for run in runs for e in run), len(new[i])]
                    new[i] = "".join(new[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
            held = {c: part.column(c) for c in own} | {"text": pa.array(new, pa.string()),
                                                           "removed_chunks": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_arrays([held[c] for c in names], names)

    schema = docs.select(columns).schema.add("removed_chunks", "long")
    out = marked.mapInArrow(remove, schema)
    if "n_chars" in columns:
        changed = F.when(F.col("removed_chunks") > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return out
