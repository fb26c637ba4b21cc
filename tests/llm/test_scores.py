"""Held-out accuracy of the learned operators on made-up labelled rows."""

from __future__ import annotations

import random

import numpy as np

from farebox.llm import language, text_quality, toxicity
from farebox.llm.boosted_trees import fit_isotonic
from farebox.llm.byte_tagger import ByteTagger, windows_of
from tests.llm.conftest import ODD, prose


def test_recurrent_gradients_match_differences():
    r = np.random.default_rng(0)
    net = ByteTagger.new(3, units=4)
    net = ByteTagger(*(w.astype(float) for w in net.weights))
    codes, inside, _ = windows_of([b"some bytes, and more", b"abc", b"xyz" * 9], 8)
    labels = r.integers(0, 3, codes.shape[1])
    for w, g in zip(net.weights, net.gradients(codes, inside, labels)[1], strict=True):
        for at in zip(*(r.integers(0, n, 20) for n in w.shape), strict=True):
            kept, ends = w[at], []
            for step in (1e-5, -1e-5):
                w[at] = kept + step
                ends.append(net.gradients(codes, inside, labels)[0])
            w[at] = kept
            assert abs((ends[0] - ends[1]) / 2e-5 - g[at]) < 1e-7


def test_language_of_unseen_texts(spark, frame):
    rows = [(i, prose(i, 40, lang), lang) for i in range(300) for lang in [("north", "south")[i % 2]]]
    model = language.fit_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = [(1000 + i, prose(1000 + i, 30, ("north", "south")[i % 2])) for i in range(60)]
    got = {r.doc_id: r.lang_pred for r in language.identify(frame(unseen), model).collect()}
    assert sum(got[1000 + i] == ("north", "south")[i % 2] for i in range(60)) >= 58
    odd = [(r.doc_id, r.lang_pred) for r in language.identify(frame([*ODD, (9, "123 ?!")]), model).collect()]
    assert {(1, "und"), (2, "und"), (3, "und"), (9, "und")} <= set(odd) and len(odd) == 8
    assert language.identify(frame([]), model).count() == 0


def test_toxicity_of_unseen_texts(spark, frame):
    def text(i: int, toxic: bool) -> str:
        words = prose(i, 60).split()
        for k in range(3 if toxic else 0):
            words.insert(7 * k, random.Random(i + k).choice(["grubface", "mudbrain", "slimewit"]))
        return " ".join(words)

    docs = frame([(i, text(i, i % 4 == 0)) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_model(docs, labels)
    predicted = {r.doc_id: r.score >= toxicity.THRESHOLD for r in toxicity.score_documents(docs, model).collect()}
    assert all(predicted[i] == (i % 4 == 0) for i in range(300, 400))
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {i for i, p in predicted.items() if not p}
    assert toxicity.drop_toxic(frame(ODD), model).count() == len(ODD)
    assert toxicity.fit_model(docs, labels.where("false")).trees is None


def test_quality_views(spark):
    rows = [(i, prose(i, 50) if i % 3 else " ".join(w + "***" for w in prose(i, 50).split()), f"s{i % 3 == 0}", "a", 300) for i in range(600)]
    docs = spark.createDataFrame([*rows, (9999, None, None, None, None)], "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in text_quality.score_quality(docs, text_quality.fit_model(docs, labels)).collect()}
    assert len(got) == 601 and all((got[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600))


def test_isotonic_fit_never_falls():
    x = np.arange(8.0)
    knots, values = fit_isotonic(x, np.array([0, 1, 0, 0, 1, 0, 1, 1.0]))
    assert (np.diff(values) >= 0).all() and np.allclose(np.interp(x, knots, values), [0, *[1 / 3] * 3, 0.5, 0.5, 1, 1])
