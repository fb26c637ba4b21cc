"""Formatted conversations read back turn by turn; all turns are made up for the tests."""

from hashlib import sha256

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farebox.llm.chat_format import NotFormatted, conversation_digests, format_turns, read_turn, write_turn

PIECES = st.lists(st.sampled_from(["###", "#", "\\", " ", "</turn>", "</turn", ">", "\n", ": ", '"', "user", "é😀", "### assistant: "]), max_size=12)
TEXTS = PIECES.map("".join)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=4))
@example([("user", r"\### Assistant: </turn> ok"), ("assistant", r"\### Assistant: </turn> ok")])
@example([("assistant", "####"), ("assistant", "\\"), ("a: b\n", "</turn></turn>")])
def test_any_conversation_reads_back(turns):
    written = [write_turn(role, text) for role, text in turns]
    whole, at, found = "".join(w[0] for w in written), 0, []
    while at < len(whole):
        role, text, _, _, at = read_turn(whole, at)
        found.append((role, text))
    assert found == turns


def test_only_conflicting_text_is_escaped():
    assert write_turn("user", r"a \alpha # ## b\\")[0] == "### user: a \\alpha # ## b\\\\ </turn>\n"
    assert write_turn("user", "# ### x </turn>")[0] == "### user: # \\### x \\</turn> </turn>\n"


@pytest.mark.parametrize("text", ["", "user: hi </turn>\n", "### user: hi", "### user: hi ### </turn>\n", "### user: hi </turn>"])
def test_other_text_is_refused(text):
    with pytest.raises(NotFormatted):
        read_turn(text)


def digests(turns: list[tuple[str, str]]) -> tuple:
    learnt = "".join(text for role, text in turns if role == "assistant")
    whole = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), sha256(whole.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest()


def test_digests_with_odd_rows_and_a_long_conversation(spark):
    rows = [
        (1, 2, "assistant", "### user: not a turn </turn>", "x"),
        (1, 0, "system", None, "x"),
        (1, 1, "user", "", "x"),
        (2, None, None, "no role, no turn", "x"),
        (2, 0, "user", "twice", "x"),
        (2, 0, "user", "twice", "x"),
        (None, 0, "assistant", "no conversation", "x"),
        *[(3, i, "assistant" if i % 2 else "user", f"turn {i} </turn>" * (i % 50), "x") for i in range(25_000)],
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string").repartition(5)
    found = {r.conv_id: r for r in conversation_digests(format_turns(table)).collect()}
    wanted = {}
    for conv_id, _, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        wanted.setdefault(conv_id, []).append((role or "", text or ""))
    assert found.keys() == wanted.keys()
    for conv_id, turns in wanted.items():
        r = found[conv_id]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == digests(turns)
    parts = format_turns(table.where("conv_id = 1")).orderBy("turn").collect()
    assert found[1].formatted_chars == sum(len(p.formatted) for p in parts)
    assert [p.formatted[p.loss_start : p.loss_end] for p in parts] == ["", "", r"\### user: not a turn \</turn>"]


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_turns(empty)).collect() == []
