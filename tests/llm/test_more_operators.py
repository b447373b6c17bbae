"""More text operators on small made-up rows, odd ones included."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm import html_text, language_id, line_dedup, nearest_vectors, quality, token_counts

TEXT = "doc_id long, text string"


def test_repeated_line_chunks_go_from_later_documents(spark):
    passage = "\n".join(f"made-up line {i} of a passage that many pages share" for i in range(40))
    rows = [(1, f"one\n{passage}\nend of one"), (2, f"two\nis\nlonger\n{passage}\nend of two"), (3, None), (4, ""),
            (5, "alone\nand short"), (None, "no id\nat all"), (7, "alone")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], f"{TEXT}, removed_chunks string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_chunks(docs).collect()}
    assert len(found) == len(rows)
    for i in (1, 3, 4, 5, None, 7):
        assert found[i].text == dict(rows)[i] and not found[i].removed_chunks
    left = found[2].text.split("\n")
    assert left[:3] == ["two", "is", "longer"] and left[-1] == "end of two"
    assert found[2].removed_chunks > 0 and sum(x in passage for x in left) < 20
    assert line_dedup.remove_repeated_chunks(docs.limit(0)).count() == 0


def test_repeated_passages_go_whole(spark):
    own = {i: [f"document {i} has line {j} alone" for j in range(4)] for i in range(60)}
    shared = [[f"passage {k} holds line {j}" for j in range(2 + k % 4)] for k in range(10)]
    rows = [(i, "\n".join([*own[i][:i % 4], *shared[i % 10], *own[i][i % 4:]])) for i in own]
    rows += [(100, rows[0][1]), (101, "same\nsame\nsame"), (102, "a b\n\nc d\nelse\na b\nc d")]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, TEXT)).collect()}
    for i, text in rows[:60]:
        assert found[i].split() == (text if i < 10 else "\n".join(own[i])).split()
    assert (found[100], found[101], found[102]) == ("", "same\nsame\nsame", "a b\n\nc d\nelse\n")


def test_chunks_cover_a_text_and_ignore_what_stands_before():
    lines = [f"line {i * i % 97}" for i in range(200)]
    text = "\n".join(lines)
    spans = line_dedup.line_chunks(text)
    assert "".join(text[a:b] for a, b in spans) == text
    shifted = "\n".join(["new", *lines])
    ends = {b for _, b in spans}
    assert len({b - 4 for _, b in line_dedup.line_chunks(shifted)} & ends) > 0.9 * len(ends)


def test_languages_of_unseen_texts(spark):
    words = {"en": "the house and water under morning light with people".split(),
             "de": "das haus und wasser unter morgen licht mit leuten".split()}
    pick = random.Random(3)
    rows = [(lang, " ".join(pick.choices(w, k=12))) for lang, w in words.items() for _ in range(40)]
    model = language_id.train_language_model(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    asked = [(1, "Watering the housekeeper"), (2, "Wasserlicht und Hausleute"), (3, None), (4, "12 !?"), (5, "")]
    docs = spark.createDataFrame([(*r, 9) for r in asked], f"{TEXT}, score int")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.train_language_model(spark.createDataFrame([], "lang string, text string"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_languages_learn_from_texts_with_many_copies(spark):
    rows = [("en", f"house water light {w}") for w in ("one", "two", "three") for _ in range(2000)]
    rows += [("de", "haus wasser licht"), ("de", "haus und licht")]
    model = language_id.train_language_model(spark.createDataFrame(rows, "lang string, text string"), 4)
    assert {"house", "haus"} <= model.words.keys()


def test_documents_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !?", None), (3, None, None), (4, "é", None)], f"{TEXT}, lang string")
    assert sorted(r.doc_id for r in language_id.keep_identified(docs).collect()) == [1, 4]


def test_quality_counts_match_plain_rules_and_labels_decide(spark):
    pick = random.Random(5)
    good, bad = "calm river stone garden evening letter".split(), "buy cheap click prize winner now".split()
    texts = {i: " ".join(pick.choices(good if i % 2 else bad, k=80)) + f" {i}" for i in range(200)}
    # Texts made up to be odd.
    texts |= {900: None, 901: "", 902: "a\n\na\n b\x0bc # $x\na", 903: "x y z " * 60, 904: " é\x1cq " * 3}
    docs = spark.createDataFrame(list(texts.items()), TEXT)
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 160)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judge_quality(docs, quality.train_quality_model(docs, labels)).collect()}
    for i, text in texts.items():
        text, r = text or "", found[i]
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        repeated = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    held = [found[i] for i in range(160, 200) if not found[i].base_failed]
    assert held and all(r.kept == bool(r.doc_id % 2) for r in held)


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "CANDIDATE_GROUP", 150)
    monkeypatch.setattr(nearest_vectors, "TILE", 40)
    made = np.random.default_rng(2).normal(size=(400, 16))
    made[7] = made[300] = made[20]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(got) == set(range(0, 400, 20))
    for q, near in got.items():
        exact = sorted((float(np.sqrt(((made[q] - v) ** 2).sum())), i) for i, v in enumerate(made) if i != q)[:10]
        assert [i for _, i in near] == [i for _, i in exact]
        assert np.allclose([d for d, _ in near], [d for d, _ in exact], atol=1e-12)
    assert nearest_vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


STORY = "It was the first day of the year and the people in the town had come to see what the river had left behind."


@pytest.mark.parametrize("page,text", [
    (f"<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{STORY}</p><p>Fish &amp; <b>chips</b></p></article>"
     "<footer>All rights</footer>", f"Title\n\n{STORY}\n\nFish & chips"),
    (f"<div class=menu><a>One</a> <a>Two</a></div><h2>Short</h2><p>{STORY}\n  {STORY}</p><script>var a = '<p>no</p>'</script>",
     f"Short\n\n{STORY} {STORY}"),
    (None, ""), ("", ""), ("<p", "<p"), ("<!-- never closed <p>x</p>", "")])
def test_main_text(spark, page, text):
    pages = spark.createDataFrame([(1, None, page)], "page_id long, url string, html string")
    found = html_text.extract_pages(pages).first()
    assert (found.text, found.n_chars) == (text, len(text))


POLISH = "Rzeka wystąpiła z brzegów wczesnym rankiem, dlatego mieszkańcy miasteczka spędzili cały dzień przy wałach."
NAMES = "Present: Anna Berg, Carl Dorn, Emil Falk, Greta Holm, Ivar Jung, Karin Lund, Mats Nord, Olga Persson."


@pytest.mark.parametrize("page,text", [
    (f"<nav><a>Start</a></nav><div><a>Jeden</a></div><p>{POLISH}</p><p>{POLISH}</p><footer>x</footer>", f"{POLISH}\n\n{POLISH}"),
    (f"<p>{STORY}</p><p>{NAMES}</p><p>{NAMES}</p><footer>x</footer>", f"{STORY}\n\n{NAMES}\n\n{NAMES}"),
    (f"<article><a>Another story</a></article><div><h1>Title</h1><p>{STORY}</p></div>", f"Title\n\n{STORY}"),
    (f"<p>Menu</p><article><p>{NAMES}</p><p><a>Source</a></p></article><p>Top</p>", f"{NAMES}\n\nSource"),
    ("<article><a>Only a link</a></article>", "Only a link")])
def test_main_text_needs_neither_stop_words_nor_an_article(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("element", [
    "<svg-icon name=x></svg-icon>", "<video-player></video-player>", "<title-bar/>", "<svg class='a>b' />", "<math/>",
    "<svg viewBox='0 0 1 1'><path d=''/><text>hidden</text></svg>", "<script>hidden</script >"])
def test_text_goes_on_after_an_element_without_text(element):
    assert html_text.main_text(f"<article><p>{STORY}</p>{element}<p>{NAMES}</p></article>") == f"{STORY}\n\n{NAMES}"


LINKS = "<a>One more story</a> <a>Yet another story</a>"


@pytest.mark.parametrize("page,text", [
    (f"<article class='post comments-open'><p>{STORY}</p></article>", STORY),
    (f"<article><section id=related-work><h2 id=search>Search</h2><p>{STORY}</p></section></article>", f"Search\n\n{STORY}"),
    (f"<article><p>{STORY}</p><div class=related>{LINKS}</div><p>{NAMES}</p></article>", f"{STORY}\n\n{NAMES}"),
    (f"<main><article><p>{STORY}</p></article><div id=comments><article><p>{STORY}</p></article></div></main>", STORY),
    (f"<div class=cookie-notice>{STORY}</div><p>{STORY}</p><div class=share-text>{NAMES}</div><p>{STORY}</p>",
     f"{STORY}\n\n{NAMES}\n\n{STORY}"),
    (f"<div class=sidebar-right><article><p>{STORY}</p></article></div>", STORY),
    (f"<section id=search><p>{STORY}</p></section><div class=comments>{NAMES}</div>", STORY)])
def test_names_mark_side_parts_only_where_links_or_place_agree(page, text):
    assert html_text.main_text(page) == text


def test_section_tokens_add_up_to_the_whole(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: "First line\nsecond  one é\n\n日本語 last", 2: None, 3: "", 4: "\n", 5: "word " * 500}
    found = token_counts.count_section_tokens(spark.createDataFrame(list(texts.items()), TEXT), path).collect()
    whole = Tokenizer.from_file(path)
    for i, text in texts.items():
        text = text or ""
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.section)
        assert "".join(text[r.begin:r.end] for r in own) == text
        assert len(own) == text.count("\n") + 1
        encoded = whole.encode(text, add_special_tokens=False)
        for r in own:
            assert r.n_tokens == sum(r.begin <= a < r.end for a, _ in encoded.offsets)
        assert sum(r.n_tokens for r in own) == len(encoded.ids)
