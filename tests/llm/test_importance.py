"""Importance resampling against plain Python on small rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from blotter.llm import importance

SCHEMA = "doc_id long, text string, score string, weight string, rank string"
TARGET = [("Red fox, red fox",), (None,), ("",), ("the 42nd été",)]


def some_documents() -> list[tuple]:
    rng = random.Random(5)
    words = ["red", "Fox", "the", "a", "été", "42nd", "x y", "blue", "Ünder", "sky", "long" * 50]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 5, 19, 20, 21, 80])))) for i in range(700)]
    rows += [(1000 + i, "the red fox " * 10) for i in range(300)]
    rows += [(2000, None), (2001, ""), (2002, "sky-" * 100_000), (2003, "!?")]
    return [(*r, "own", "columns", "stay out") for r in rows]


def plain(rows, percent, min_words, longest, buckets):
    def runs(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % buckets
                            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = {r[0]: runs(r[1]) for r in rows}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for (x,) in TARGET for b in runs(x)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    out = {}
    for i, (_, f) in found.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in f]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((i for i, (n, _) in found.items() if n >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("percent,min_words,longest,buckets", [(10, 20, 1, 10_000), (100, 1, 2, 50), (37, 0, 1, 1), (0, 20, 1, 7)])
def test_draw_matches_plain_python(spark, percent, min_words, longest, buckets):
    rows = some_documents()
    got = importance.resample_towards(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(TARGET, "text string"),
                                      percent, min_words, longest, buckets)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain(rows, percent, min_words, longest, buckets)


@pytest.mark.parametrize("low,high", [(0, 1), (500, 501), (998, 999), (-50, -40), (5000, 5001)])
def test_a_wrong_bracket_is_widened(spark, monkeypatch, low, high):
    """Scores are those of the rows' ids, each held by three rows."""
    rows = spark.range(3000).selectExpr("id AS doc_id", "id DIV 3 AS score")
    monkeypatch.setattr(importance.F, "percentile_approx",
                        lambda *_: importance.F.array(importance.F.max(importance.F.lit(low)), importance.F.lit(high)))
    for k in (1, 2, 3, 4, 1500, 2999, 3000):
        place = sorted(range(3000), key=lambda i: (-(i // 3), i))[k - 1]
        assert importance.cutoff(rows, k, 3000) == (place // 3, place)


def test_repeated_and_missing_ids_are_ranked_once_each(spark):
    rows = [(7, "a b c")] * 10 + [(None, "a b c")] * 10
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance.resample_towards(docs, docs.select("text"), 35, 1).collect()
    assert len(got) == 20 and sorted(r.rank for r in got if r.rank) == list(range(1, 8))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample_towards(docs, docs).collect() == []
