"""Packing, chat windows, page texts and classifiers: round trips and held-out accuracy."""

from __future__ import annotations

import os
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.chat_windows import build_windows, format_turn, read_turns
from shopfloor.llm.html_text import extract_pages, main_text
from shopfloor.llm.packing import WordTokenizer, pack_documents, plan_sequences, tail_bounds
from shopfloor.llm.quality import build_dictionary, score_quality
from shopfloor.llm.toxicity import score_toxicity


def test_packed_pieces_give_back_every_token(spark):
    texts = ["Good day, don't STOP. É é ß", None, "", "word " * 5000, "<|endoftext|> a.. b.,", "x, y. z"] + [
        " ".join(f"t{i}" for i in range(n)) for n in range(1, 900, 37)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = [t for _, piece in sorted(by_doc[i]) for t in piece]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    padding = total = 0
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
        total += end
    assert padding <= 0.02 * total
    assert pack_documents(docs.limit(0)).count() == 0


def test_signs_after_a_word_are_encoded_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, words, seen = Tokenizer.from_file(path), WordTokenizer(path), []
    encode = words._encode_words
    monkeypatch.setattr(words, "_encode_words", lambda new: seen.extend(new) or encode(new))
    # Made-up texts with signs, special tokens and white space in odd places.
    texts = ["what&&& that&&& What### what", "", None, " \t\x0bwhat###\x1cthat \n", "don't' don't's. a''s é... Éa... \u0301a.",
             "WHAT<|endoftext|>&&& <|ENDOFTEXT|> That<| 5.. 5a.. _a_ a\u00a0b.. ..a.. ...", "x" * 300 + "~^|"]
    for some in (texts, texts[::-1], texts[1:3], []):
        assert [np.frombuffer(ids, "u2").tolist() for ids in words.encode(some)] == [
            plain.encode(t or "", add_special_tokens=False).ids + [1] for t in some]
    assert seen.count("what") == seen.count("&&&") == 1 and not {"what&&&", "that&&&", "what###"} & set(seen)


def test_patterns_use_few_sequences_and_no_item_twice():
    histogram = {n: 50 + 13 * n % 40 for n in range(3, 200, 5)}
    plan = plan_sequences(histogram, 256)
    loads, taken = defaultdict(int), defaultdict(int)
    for size, first, ranks, each, sequence in plan.places:
        assert first == taken[size]
        taken[size] += ranks
        for k in range(ranks // each):
            loads[sequence + k] += each * size
    assert all(taken[s] <= n for s, n in histogram.items()) and max(loads.values()) <= 256
    assert sum(loads.values()) >= 0.97 * 256 * len(loads)
    assert tail_bounds(2048 + 5, 2048) == [(0, 2048), (2048, 2052), (2052, 2053)]


def test_chat_windows_read_back(spark):
    # Made-up turns with template marks inside.
    turns = [(1, 0, "system", "rules"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "a\\[/INST]</s>"),
             *[(1, 3 + k, ("user", "assistant")[k % 2], f"turn {k} " * 30) for k in range(20)],
             (None, None, None, None), (2, 0, "assistant", "word " * 3000), (2, 0, "odd\nrole", "n\\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = build_windows(rows, budget=400, history=100).orderBy("conv_id", "window").collect()
    back, targets = defaultdict(list), defaultdict(list)
    for w in windows:
        assert w.n_tokens <= 400 or w.conv_id == 2
        assert w.window == 0 or w.conv_id != 1 or w.text.startswith(format_turn("system", "rules"))
        back[w.conv_id] += read_turns(w.text[w.context_chars:])
        targets[w.conv_id] += [next(read_turns(w.text[s.start:s.end] + "</s>"))[1] for s in w.loss]
    assert back[1] == [(r, t) for c, _, r, t in turns if c == 1]
    assert targets[1] == [t for c, _, r, t in turns if c == 1 and r == "assistant"]
    assert back[None] == [("", "")] and sorted(back[2]) == sorted([("assistant", "word " * 3000), ("odd\nrole", "n\\n")])


def test_page_text_is_the_article(spark):
    page = """<html><head><title>T</title><script>var a="</p>"</script></head><body><header>Top</header>
      <nav><a href="/">Home</a></nav><div id="cookie-notice">We use cookies, many, many</div>
      <div class="content"><h1>Title &amp; more</h1><p>One, two,<b>thr</b>ee and  a longer\ntext.<p>Next&nbsp;one</div>
      <aside>Side</aside><div class="comments"><p>First, I say, hello, all, of, you</p></div><footer>End</footer>"""
    assert main_text(page) == "Title & more One, two,three and a longer text. Next one"
    rows = spark.createDataFrame([(1, "u", page), (1, None, None), (None, "v", ""), (2, "w", "plain < text")],
                                 "page_id long, url string, html string")
    assert [r.n_chars for r in extract_pages(rows).orderBy(F.desc("n_chars")).collect()][1:] == [12, 0, 0]


@pytest.mark.parametrize("before, after", [
    ('<div class="no-sidebar">', "</div>"),
    ('<div id="page" class="with-header">', "</div>"),
    ('<body class="post comments-open">', "</body>"),
    ('<article class="post comments-open">', "</article>"),
    ('<div class="search"><article>', "</article></div>"),
    ('<div class="banner"><main class="sidebar">', "</main></div>"),
])
def test_layout_names_around_an_article_keep_it(before, after):
    boilerplate = """<div class="site-footer">Imprint, terms</div><div class="comments"><article class="comment">
        I, for one, agree</article></div><div class="sidebar">Other, things</div>"""
    assert main_text(f"{before}<p>The article, as written.</p>{boilerplate}{after}") == "The article, as written."


def test_dictionaries_learn_from_whole_texts():
    rng = np.random.default_rng(3)
    first, last = ([f"{part}{i}" for i in range(300)] for part in ("start", "end"))
    texts = [" ".join([*rng.choice(first, 3000), *rng.choice(last, 3000)]) for _ in range(30)]
    assert b" end" in build_dictionary(texts)


def test_classifiers_on_held_out_documents(spark):
    rng = np.random.default_rng(5)
    clean = [f"{a}{b}" for a in ("ta", "mo", "ri", "le", "su") for b in ("na", "ko", "re", "li", "da", "pe")]
    rows, labels = [], []
    for i in range(1200):
        words, toxic, good = list(rng.choice(clean, 60)), int(i % 7 == 0), int(i % 3 > 0)
        if toxic:
            words[rng.integers(60)] = ("vilest", "rottenly")[i % 2]  # made-up insults
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper()))
        labels.append((i, good, toxic))
    docs = spark.createDataFrame([*rows, (None, None), (5000, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scored, label in ((score_quality(docs, marks), "quality"), (score_toxicity(docs, marks), "toxic")):
        assert scored.count() == 1202 and scored.where("score is null or score < 0 or score > 1").count() == 0
        held = scored.where("held_out").join(marks, "doc_id")
        assert held.count() > 200
        assert held.where(F.col("predicted") == F.col(label)).count() >= 0.95 * held.count()
    assert score_toxicity(docs, marks.limit(0)).where("predicted = 1").count() == 0


STORY = "<p>A long story, with commas, and enough words to count as the text of this page.</p>"
STORY_TEXT = "A long story, with commas, and enough words to count as the text of this page."


@pytest.mark.parametrize("page,text", [
    (f"<html><head><title>T</title><meta charset=utf-8><body><article>{STORY}</article></body></html>", STORY_TEXT),
    (f"<head><title>T</title>{STORY}", STORY_TEXT),
    (f"<body><form action=/><nav>Menu</nav><div>{STORY}</div><footer>End</footer></form></body>", STORY_TEXT),
    (f"<body><form><nav>Menu</nav><main>{STORY}</main></form><form>Your mail <input></form></body>", STORY_TEXT),
    (f'<body><div id="search">{STORY}</div></body>', STORY_TEXT),
    (f'<body><div>{STORY}</div><div class="search">Search this site</div><div class="comments">{STORY * 30}</div></body>', STORY_TEXT),
    (f'<main><article>{STORY * 2}</article><article>{STORY}</article><article><a href="/">More to read</a></article></main>',
     f"{STORY_TEXT} {STORY_TEXT} {STORY_TEXT}"),
])
def test_no_article_is_lost_to_the_layout(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<font>x<br>", "<div>x", "<b><p>x", "<td><i>x<li>", "<a>x</b>", "<p><span>x</div>"])
def test_unclosed_tags_take_linear_time(part):
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text("<body>" + part * n)
        return time.process_time() - start

    seconds(2000)
    assert seconds(40_000) < 20 * max(seconds(8000), 0.02)


def test_windows_stay_within_the_budget(spark):
    # Made-up turns: system turns that nearly fill a window, and turns longer than one.
    rows = [(c, t, role, "word " * n) for c, sizes in enumerate([(180, 30, 30, 30), (20, 60, 60, 90, 5), (10, 400, 3, 3), (400, 5, 5)])
            for t, (role, n) in enumerate(zip(["system", "user", "assistant", "user", "assistant"], sizes))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = build_windows(turns, budget=200, history=80).collect()
    for window in windows:
        own = list(read_turns(window.text[window.context_chars:]))
        assert window.n_tokens <= 200 or (len(own) == 1 and window.context_chars == 0)
    found = [(w.conv_id, *turn) for w in sorted(windows) for turn in read_turns(w.text[w.context_chars:])]
    assert found == [(c, role, text) for c, _, role, text in rows]
