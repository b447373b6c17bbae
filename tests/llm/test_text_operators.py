"""Text operators against brute force on small rows, odd ones included."""

import os

import pytest
from tokenizers import Tokenizer

from blotter.llm import bpe_codec, packing, simhash, suffix_dedup

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"
ROWS = [(1, f"{PASSAGE} first"), (2, f"second {PASSAGE} é  end\n"), (3, None), (4, ""), (5, f"{PASSAGE} first"), (6, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string")


def test_repeated_bytes_match_brute_force(docs):
    first = {}
    for i, text in ROWS:
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first.setdefault(raw[p:p + 50], i)
    found = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(docs, raw=True).collect()}
    for i, text in ROWS:
        raw = (text or "").encode()
        gone = {q for p in range(len(raw) - 49) if first[raw[p:p + 50]] < i for q in range(p, p + 50)}
        assert found[i].text == bytes(b for p, b in enumerate(raw) if p not in gone)
        assert found[i].n_removed == len(gone)


@pytest.mark.parametrize("common", [1, 64])
def test_a_common_sentence_does_not_fill_one_task(spark, monkeypatch, common):
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 20_000)
    order = suffix_dedup.suffix_order

    def bounded(text, starts):
        assert len(text) < (8_000 if common == 1 else 200_000)
        return order(text, starts)

    monkeypatch.setattr(suffix_dedup, "suffix_order", bounded)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 500)
    rows = [(i // 2, f"{hash((i, 1)):x} {PASSAGE} {hash((i, 2)):x} {PASSAGE * (i % 3)}") for i in range(1200)]
    first = {}
    for i, text in rows:
        for p in range(len(text) - 49):
            first.setdefault(text[p:p + 50], i)
    expected = []
    for i, text in rows:
        gone = {q for p in range(len(text) - 49) if first[text[p:p + 50]] < i for q in range(p, p + 50)}
        expected.append((i, "".join(c for q, c in enumerate(text) if q not in gone)))
    found = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in found.collect()) == sorted(expected)


def test_packing_keeps_every_id_without_gaps(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 8).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 8
    assert sum(ends.values()) == sum(len(whole.encode(t or "").ids) + 1 for _, t in ROWS)


def test_codec_matches_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for r in bpe_codec.encode_texts(docs, path).collect():
        ids = whole.encode(dict(ROWS)[r.doc_id] or "", add_special_tokens=False).ids
        assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(r.decoded).decode() == whole.decode(ids, skip_special_tokens=False)


def test_copies_and_empty_texts_share_groups(docs):
    found = {r.doc_id: r.component_id for r in simhash.near_copies(docs).collect()}
    assert found[5] == 1 and found[3] == found[4] == 3 and found[6] == 6
