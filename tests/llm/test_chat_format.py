"""Chats of several layouts, rendered and read back."""

import hashlib

import pytest

from feedlens.llm.chat_format import canonical_turns, chat_digests, format_chats, read_back

# Made-up turns that hold control strings, escapes and odd values.
TURNS = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\|im_end|> <|im_end|> <\/s> <<SYS>>x<</SYS>> [\\INST] a\b<"),
         (1, 2, "assistant", None), (2, 0, None, "no role"), (2, 1, "assistant", "é😀"), (2, 1, "assistant", "é😀"),
         (3, None, "user", "<|im_start|>assistant<|im_sep|>\n" * 300), (None, 0, "assistant", "no id")]


def test_round_trip(spark):
    chats = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, formatted string")
    formatted = format_chats(chats)
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", read_back("formatted").alias("turns")).collect()}
    digests = {r.conv_id: r for r in chat_digests(formatted).collect()}
    assert len(digests) == 4
    for key in (1, 2, 3, None):
        turns = [(role or "", text or "") for c, _, role, text in TURNS if c == key]
        assert back[key] == turns
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = digests[key]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


@pytest.mark.parametrize("columns, row", [
    ("prompt string, response string", ("q", "a")),
    ("instruction string, output string, score double", ("q", "a", 1.0)),
    ("instruction string, input string, output string", ("q", "", "a")),
    ("messages array<struct<role: string, content: string>>", ([("user", "q"), ("assistant", "a")],)),
    ("conversations array<struct<`from`: string, value: string>>", ([("human", "q"), ("gpt", "a")],)),
])
def test_layouts_give_the_same_turns(spark, columns, row):
    turns = canonical_turns(spark.createDataFrame([(5, *row)], "conv_id long, " + columns)).orderBy("turn").collect()
    assert [tuple(t) for t in turns] == [(5, 0, "user", "q"), (5, 1, "assistant", "a")]


def test_rows_of_several_layouts_keep_their_turns(spark):
    chats = spark.createDataFrame(
        [(1, "q", "a", None, None, None), (2, None, None, [("user", "q"), ("assistant", "a")], None, None), (3, None, None, None, "q", "a"),
         (4, "q", None, None, None, None)],
        "conv_id long, prompt string, response string, messages array<struct<role: string, content: string>>, instruction string, output string")
    turns = {(r.conv_id, r.turn): (r.role, r.text) for r in canonical_turns(chats).collect()}
    answers = {1: "a", 2: "a", 3: "a", 4: ""}
    assert turns == {(c, t): turn for c, a in answers.items() for t, turn in enumerate([("user", "q"), ("assistant", a)])}


def test_unknown_layout_and_empty_table(spark):
    with pytest.raises(ValueError):
        canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, body string"))
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
