"""Count the tokens of a document's sections without encoding them apart.

Encoding sections one by one gives other tokens at their edges than the document
has.  So the whole document is encoded once, each token keeps the characters it
stands for, and tokens are joined to the sections that these lie in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import byte_bpe
from blotter.llm.texts import column_texts, slices

SECTIONS = "array<struct<section:int,begin:int,end:int>>"


def count_section_tokens(docs: DataFrame, tokenizer_file: str, sections: str | None = None) -> DataFrame:
    """Tokens of each section of each row of docs (doc_id, text).

    ``sections`` names a column of SECTIONS: sorted spans of code points without
    overlaps.  Without it, sections are the text's lines, each with its
    line break.  A token that crosses an edge belongs to the section of its first
    character; ``n_crossing`` counts those that reach beyond their section.
    Tokens outside all sections are counted under section -1.  Returns doc_id,
    section, begin, end, n_tokens and n_crossing; null and empty texts have one
    empty line."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_file)
        for part in slices(batches, "text"):
            given = [s or [] for s in part.column("sections").to_pylist()] if sections else [None] * part.num_rows
            out = []
            for text, spans in zip(column_texts(part, "text"), given):
                raw = np.frombuffer(text.encode(), np.uint8)
                first = np.append((raw & 0xC0) != 0x80, True)
                char_at = np.cumsum(first) - 1  # the code point each byte belongs to
                ids = np.frombuffer(encoder.encode(text), "<u4")
                stop = np.cumsum(encoder.piece_bytes[ids])
                begin, last = char_at[stop - encoder.piece_bytes[ids]], char_at[stop - 1]
                if spans is None:
                    breaks = char_at[:-1][raw == 10] + 1 if len(raw) else np.zeros(0, np.int64)
                    edges = np.array([0, *breaks, char_at[-1]])
                    names, lows, highs = np.arange(len(edges) - 1), edges[:-1], edges[1:]
                else:
                    names, lows, highs = np.array([(s["section"], s["begin"], s["end"]) for s in spans],
                                                  np.int64).reshape(-1, 3).T
                at = np.searchsorted(lows, begin, "right") - 1
                if len(lows):
                    at[(at >= 0) & (begin >= highs[at])] = -1
                tokens = np.bincount(at + 1, minlength=len(lows) + 1)
                over = np.bincount(at[at >= 0] + 1, last[at >= 0] >= highs[at[at >= 0]], len(lows) + 1).astype(np.int64)
                keep = slice(0 if tokens[0] else 1, None)
                out.append((np.append(-1, names)[keep], np.append(0, lows)[keep],
                            np.append(char_at[-1], highs)[keep], tokens[keep], over[keep]))
            counts = [len(r[0]) for r in out]
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(np.repeat(np.arange(len(counts)), counts))), *map(pa.array, columns)],
                ["doc_id", "section", "begin", "end", "n_tokens", "n_crossing"])

    columns = [F.col("doc_id"), F.col("text"), *([F.col(sections).alias("sections")] if sections else [])]
    return docs.select(*columns).mapInArrow(
        count, "doc_id long, section long, begin long, end long, n_tokens long, n_crossing long")
