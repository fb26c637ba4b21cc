from __future__ import annotations

import random
import time
from datetime import datetime

import numpy as np
import pytest

from farebox.llm import decontamination, main_text, rare_features, revisits
from tests.llm.conftest import ODD, prose


def test_finds_copied_and_reworded_items_only(spark, frame):
    items = [(i, prose(500 + i, 30 + i)) for i in range(20)]
    benchmark = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    words = items[3][1].split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 6)
    docs = [(100 + i, prose(i, 200)) for i in range(60)] + ODD
    docs += [(1, prose(91, 100) + " " + items[0][1].upper() + ". " + prose(92, 300)), (2, prose(93, 90) + " " + reworded)]
    docs += [(3, " ".join(words[:12]) + " " + prose(94, 90))]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(docs), benchmark).collect()}
    assert found == {(1, 0), (2, 3)}
    kept = decontamination.drop_contaminated(frame(docs), benchmark)
    assert kept.count() == len(docs) - 2 and kept.columns == ["doc_id", "text", "score"]
    assert decontamination.find_leaks(frame(docs), benchmark.where("false")).count() == 0


def test_finds_items_that_keep_two_thirds_of_their_words(spark, frame):
    items = [(i, prose(700 + i, 40)) for i in range(20)]
    reworded = [" ".join(w for k, w in enumerate(text.split()) if k * 13 % 20 < 13) for _, text in items]  # 26 of 40 words
    docs = [(i, f"{prose(i, 60)} {text} {prose(50 + i, 60)}") for i, text in enumerate(reworded)]
    found = decontamination.find_leaks(frame(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}
    assert all(0.6 < r.in_order < 0.75 for r in found)


def test_finds_every_copy_of_thousands_of_items(spark, frame):
    r, shared = random.Random(3), prose(1, 300).split()

    def usual() -> str:
        return " ".join(r.choices(shared, k=30))

    # Most items share a few words, which also surround the ten that have words of their own.
    items = [(i, prose(100 + i, 10, "south") if i < 10 else usual()) for i in range(2000)]
    docs = [(i, f"{usual()} {text} {usual()}") for i, text in items[:100]] + [(i, "other") for i in range(100, 2000)]
    found = decontamination.find_leaks(frame(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(i, i) for i in range(100)} <= {(r.doc_id, r.item_id) for r in found}


def test_entropy_of_each_window_matches_its_byte_counts():
    raw = np.random.default_rng(1).integers(97, 110, 600).astype(np.uint8)
    classes = rare_features.entropy_classes(raw)
    for i, got in enumerate(classes):
        n = np.bincount(raw[i : i + rare_features.WINDOW])
        n = n[n > 0]
        share = 1 - (n * np.log2(n)).sum() / (rare_features.WINDOW * np.log2(rare_features.WINDOW))
        assert abs(got - int(share * (rare_features.CLASSES - 1))) <= 1
    assert len(classes) == 601 - rare_features.WINDOW


def test_fingerprints_follow_their_texts(frame):
    texts = {i: prose(i, 300) for i in range(20)} | {50: texts_equal, 51: texts_equal, 60: None, 61: "short"}
    rows = {r.doc_id: r for r in rare_features.compare_with_edits(frame(list(texts.items()))).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        own, other = texts[i] or "", texts[following] or ""
        cut = len(own) // 3
        assert rows[i].edited == own[: len(own) - cut] + other[:cut]
    assert rows[50].fingerprint == rows[51].fingerprint and rows[51].near_next == 1
    assert all(rows[i].near_edited > 0.4 > rows[i].near_next for i in range(1, 20))
    assert rare_features.compare_with_edits(frame(ODD)).count() == len(ODD)
    assert rare_features.compare_with_edits(frame([])).count() == 0


def test_rarity_does_not_depend_on_files(frame):
    docs = frame([(i, prose(i, 5 + i % 30)) for i in range(200)] + ODD)
    one, many = (rare_features.window_counts(docs.repartition(n, "text")) for n in (1, 40))
    assert (one == many).all()


def test_texts_cut_to_few_characters_stay_alike(frame):
    # Every text is followed by an empty one, so its edited form is a third shorter.
    texts = [(k, prose(k, 100)[: 256 + 3 * k] if k % 2 else "") for k in range(42)]
    got = {r.doc_id: r for r in rare_features.compare_with_edits(frame(texts)).collect()}
    assert all(len(got[k].edited) < 256 and got[k].near_edited > 0.5 for k in range(1, 42, 2))


def test_a_part_is_like_the_whole_at_every_length(frame):
    texts = [prose(k, 400) for k in range(30)]
    rank = rare_features.rarity_ranks(rare_features.window_counts(frame(list(enumerate(texts)))))

    def alike(a: str, b: str) -> float:
        return rare_features.likeness(rare_features.digest(a, rank), rare_features.digest(b, rank))

    for n in (100, 250, 260, 500, 520, 1000):
        assert min(alike(t[:n], t) for t in texts) > 0.9
        assert sorted(alike(t[:n], other) for t, other in zip(texts, texts[1:], strict=False))[14] < 0.3


texts_equal = prose(77, 200)

PAGE = """<html><head><title>t</title></head><body class="has-sidebar"><div class="cookie-notice">We use cookies</div>
<nav><a href="/">Home</a></nav><article><h1>Head</h1><p>One<b>two</b> &lt;x&gt;&nbsp;y</p><div class="ad">buy</div>
<script>var t="</p>";</script><p>end.<br>more</p><section class="comments"><p>so true</p></section></article><footer>f</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "<nav>menu only</nav>"), (5, "u", "plain words"), (5, "u", "<p>a < b</p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.text) for r in main_text.extract(pages, main_text.tag_costs(pages)).collect()]
    assert sorted(got)[:5] == [(1, "Head Onetwo <x> y end. more"), (2, ""), (3, ""), (4, ""), (5, "a < b</p")]
    assert main_text.best_run([-1, 3, -1, 2, -9, 3]) == (1, 4) and main_text.best_run([-1.0]) == (0, 0)


STORY = "<h1>Head</h1><p>a long enough story</p>"


@pytest.mark.parametrize(
    "page,text",
    [
        (f'<body><nav>menu</nav><div class="content no-sidebar">{STORY}</div></body>', "Head a long enough story"),
        (f'<body><div class="post social-science">{STORY}</div><div class="ad">buy</div></body>', "Head a long enough story"),
        (f'<div class="related-search-research login-free">{STORY}</div>', "Head a long enough story"),
        (f'<form id="page-form">{STORY}</form>', "Head a long enough story"),
        ("<article><p>one<p class=ad>buy this<p>two<ul><li>three<li class='share'>tweet</ul></article>", "one two three"),
        (f'<article>{STORY}</article><div class="comments"><p>{"so true " * 50}</p></div>', "Head a long enough story"),
        (f'<article>{STORY}<div class="ad">never closed</article>', "Head a long enough story never closed"),
    ],
)
def test_marks_of_an_element_are_weighed_by_its_words(page, text):
    costs = {t: main_text.LEAST_COST for t in ("aside", "article", "/article", "div", "/div", "form", "/form", "h1", "/h1", "p", "/p", "li", "ul", "/ul")}
    assert main_text.main_text(page, costs) == text


def test_pages_of_unclosed_tags_take_time_in_proportion():
    def seconds(n: int) -> float:
        begun = time.process_time()
        main_text.parts_of('<div class="ad"><b>word ' * n)
        return time.process_time() - begun

    seconds(1000)
    assert seconds(40_000) < 20 * seconds(5000)


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day, hour):
        return datetime(2024, 5, day, hour)

    tag = "ETag: "
    rows = [  # made-up archive records
        (1, "response", "http://www.A.org/x/", at(1, 1), 200, f"{tag}1\r\nDate: a\r\nContent-Type: t", "one"),
        (2, "response", "https://a.org/x", at(1, 5), 200, f"{tag}2\r\nDate: b\r\nContent-Type: t", "two"),
        (3, "response", "https://a.org/x", at(1, 6), 404, "", "gone"),
        (4, "revisit", "https://a.org/x#f", at(1, 3), 304, f"{tag}W/1\r\nDate: c\r\nContent-Type: no", None),
        (5, "revisit", "https://a.org/x", at(4, 3), 304, f"{tag}2\r\nDate: d", None),
        (6, "revisit", "https://a.org/x", at(4, 4), 304, f"{tag}9", None),
        (7, "revisit", "https://b.org/", at(4, 4), 304, None, None),
        (8, "revisit", None, None, None, None, None),
        (9, "revisit", "https://a.org/x", at(1, 5), 304, f"{tag}1", None),
    ]
    schema = "record_id long, record_type string, target_uri string, captured_at timestamp, status int, headers string, payload string"
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.outcome, r.payload) for i, r in got.items()} == {
        4: ("resolved", "one"), 5: ("resolved", "two"), 6: ("changed", None), 7: ("unknown", None), 8: ("unknown", None), 9: ("resolved", "one"),
    }
    assert got[4].headers.split("\r\n") == ["Content-Type: t", "ETag: W/1", "Date: c"]
