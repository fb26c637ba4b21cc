"""Fill-in-the-middle examples against a plain restatement, and restored texts against their originals."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.conftest import data_root
from tests.llm.conftest import ODD

from farebox.llm.infilling import Infilling, infill, infilled_documents, rearranged, restore, restored

PLAN = Infilling()


def expected(text: str, row_id: object) -> tuple:
    """The same rules with string slices."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{row_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aé\n\r<PSM>😀"), max_size=30), st.integers(-5, 500))
def test_every_text_is_cut_by_the_rules_and_restored(text, row_id):
    *rest, output = rearranged(text.encode(), row_id, PLAN)
    assert (*rest, output.decode()) == expected(text, row_id)
    assert restored(output, rest[1], PLAN) == text.encode()


def test_longer_sentinels_restore_too():
    plan = Infilling(seed=1, spm_percent=30, prefix="<|fim_prefix|>", suffix="<|fim_suffix|>", middle="<|fim_middle|>")
    text = "one\ntwo\n\nthree <P> <|fim".encode()
    forms = set()
    for row_id in range(60):
        _, form, _, _, output = rearranged(text, row_id, plan)
        forms.add(form)
        assert restored(output, form, plan) == text
    assert forms == {"psm", "spm"}


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("aba", "<S>", "<M>"), ("<P>", "x<P>x", "<M>"), ("<P", "P>", "<M>")])
def test_sentinels_that_could_be_confused_are_refused(marks):
    with pytest.raises(ValueError):
        Infilling(prefix=marks[0], suffix=marks[1], middle=marks[2])


def test_odd_rows_and_an_empty_table(frame):
    rows = [*ODD, (7, "holds <S> itself\nline"), (8, "line\n" * 60_000)]
    done = restore(infill(frame(rows))).collect()
    assert sorted((str(r.doc_id), r.restored) for r in done) == sorted((str(i), t or "") for i, t in rows)
    assert {r.doc_id: r.form for r in done}[7] == "plain"
    assert restore(infill(frame(rows).limit(0))).collect() == []


def test_digests_of_the_documents_table(spark):
    folder = f"{data_root()}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = infilled_documents(spark, folder)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        *rest, output = expected(texts[r.doc_id], r.doc_id)
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == rest
        assert r.output_sha256 == sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == sha256(texts[r.doc_id].encode()).hexdigest()
