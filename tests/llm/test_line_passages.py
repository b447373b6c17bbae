"""Repeated passages of lines against a plain search, and columns that stay."""

import random
from collections import Counter

from blotter.llm import language_id, line_dedup

EXTRA = "_id string, _text int, _spans string, n_chars int"


def plainly_removed(rows):
    """Texts without pairs of lines that occur before, ids ascending and rows without one last."""
    first, left = {}, {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        lines, gone = text.split("\n"), set()
        for p in range(len(lines) - 1):
            doc, place = first.setdefault((lines[p], lines[p + 1]), (i, p))
            if doc != i or place + 1 < p:
                gone |= {p, p + 1}
        left[i, text] = [x for p, x in enumerate(lines) if p not in gone]
    return left


def test_passages_match_a_plain_search_and_columns_stay(spark):
    rng = random.Random(21)
    rows = [(i, "\n".join(rng.choices([f"line {k}" for k in range(40)], k=rng.randrange(1, 9)))) for i in range(80)]
    rows += [(None, rows[0][1]), rows[3], rows[3], (200, "\n".join(f"made-up row {k} of a very long text" for k in range(150_000)))]
    docs = spark.createDataFrame([(*r, "own", 3, "mine", 0) for r in rows], f"doc_id long, text string, {EXTRA}")
    found = line_dedup.remove_repeated_chunks(docs).collect()
    left = plainly_removed(rows)
    assert Counter((r.doc_id, tuple(x for x in r.text.split("\n") if x)) for r in found) == Counter(
        (r[0], tuple(left[r])) for r in rows)
    assert {(r["_id"], r["_text"], r["_spans"]) for r in found} == {("own", 3, "mine")}
    assert all(r.n_chars == (len(r.text) if r.removed_chunks else 0) for r in found)


def test_language_filter_keeps_every_column(spark):
    rows = [(i, text, lang, 7, "own") for i, (text, lang) in enumerate(
        [("the house and the water", "en"), ("das haus und das wasser", "de")] * 20 + [("the water", None), ("12", None), (None, "en")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, lang_pred string")
    found = language_id.keep_identified(docs)
    assert found.columns == docs.columns
    got = found.collect()
    assert len(got) == 41 and {(r.score, r.lang_pred) for r in got} == {(7, "own")}
    assert {r.doc_id: r.lang for r in got}[40] == "en"
