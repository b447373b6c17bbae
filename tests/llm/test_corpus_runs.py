"""The corpus pipeline and its operators on whole small corpora, odd rows included."""

import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from blotter.llm import html_text, packing, simhash, suffix_dedup
from blotter.llm.jobs import tokenizer_file

FIELDS = "doc_id long, text string, lang string, source string, n_chars int, score double, same string"


def sentence(rng, n):
    """Made-up prose of n words."""
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(12)
    texts = [sentence(rng, 200) for _ in range(12)]
    near = texts[0].replace(texts[0].split()[90], "changed", 1)
    rows = [(1, texts[0]), (2, near), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[3]), (None, texts[3]),
            (None, texts[4]), (4, texts[4]), (None, near), (5, texts[5]), (5, texts[6]), (6, texts[7])]
    kept = {(1, texts[0]), (2, texts[1]), (3, texts[2]), (None, texts[3]), (4, texts[4]), (5, texts[5]), (5, texts[6]), (6, texts[7])}
    return rows, kept


def test_one_row_of_each_group_stays(spark, corpus):
    rows, kept = corpus
    docs = spark.createDataFrame([(*r, None, "x", 5, 0.5, "own") for r in rows], FIELDS)
    found = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(kept)
    assert {r.same for r in found} == {"own"}
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").collect() == []


def test_whole_run_loses_no_document(spark, corpus, tmp_path):
    rows, kept = corpus
    spark.createDataFrame([(*r, None, "x", 5, 0.5, "own") for r in rows], FIELDS).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0").collect()
    assert Counter(r.doc_id for r in packed) == Counter(i for i, _ in kept)


@pytest.mark.parametrize("common", [2, 1_000])
def test_common_sentences_go_as_a_plain_search_finds_them(spark, monkeypatch, common):
    """Made-up texts over many groups: common and rare passages, copies, no ids."""
    for name, value in (("COMMON", common), ("GROUP_BYTES", 3_000), ("SHARD_BYTES", 2_000)):
        monkeypatch.setattr(suffix_dedup, name, value)
    rng = random.Random(9)
    shared = [sentence(rng, n) for n in (9, 12, 15, 40)]
    texts = [" ".join(rng.choice([sentence(rng, 12), rng.choice(shared)]) for _ in range(rng.randrange(6))) for _ in range(150)]
    rows = [(i if i % 20 else None, t) for i, t in enumerate(texts + texts[:10])]
    first = {}
    for i, text in rows:
        for p in range(len(text) - 49):
            first[text[p:p + 50]] = min(first.get(text[p:p + 50], 10 ** 9), 10 ** 9 if i is None else i)
    expected = Counter()
    for i, text in rows:
        own = 10 ** 9 if i is None else i
        gone = {q for p in range(len(text) - 49) if first[text[p:p + 50]] < own for q in range(p, p + 50)}
        expected[i, "".join(c for p, c in enumerate(text) if p not in gone), len(gone), "own"] += 1
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, _group string, copy int")
    found = suffix_dedup.remove_repeated_bytes(docs).collect()
    assert Counter((r.doc_id, r.text, r.n_removed, r["_group"]) for r in found) == expected


def test_fingerprint_groups_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 60) for _ in range(15)]
    texts += [t.replace(t.split()[rng.randrange(60)], "other", 1) for t in texts for _ in range(6)] + ["a b", "", None, " \n"]
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    found = simhash.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in found} == dict(enumerate(zip(prints, root)))


def test_packed_pieces_are_whole_and_few(spark):
    rng = random.Random(6)
    texts = [sentence(rng, rng.choice([1, 30, 200, 700])) for _ in range(60)] + [None, "", sentence(rng, 3000)]
    codec, expected = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), {}
    for i, text in enumerate(texts):
        expected[i] = [*codec.encode(text or "", add_special_tokens=False).ids, 0]
    found = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                   tokenizer_file("byte_bpe_50k.json")).collect()
    sequences = {}
    for r in found:
        ids = expected[r.doc_id][r.start:r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in expected.items():
        pieces = sorted((r.piece, r.start, r.length) for r in found if r.doc_id == i)
        assert [p for p, _, _ in pieces] == list(range(-(-len(ids) // 2048)))
        assert sum(n for _, _, n in pieces) == len(ids)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    least = -(-sum(map(len, expected.values())) // 2048)
    assert len(sequences) <= least + 1


@pytest.mark.parametrize("part", ["<svg ", "<p a='", "<a", '<b ">" \'', "</table>", "<div>", "<form><article>", "<", "&amp", "<!-- x --"])
def test_broken_pages_take_time_in_proportion(part):
    """A page four times as long may take little more than four times as long."""
    times = []
    for size in (200_000, 800_000):
        page = part * (size // len(part))
        began = time.process_time()
        html_text.main_text(page)
        times.append(time.process_time() - began)
    assert times[1] < 8 * times[0] + 0.5
