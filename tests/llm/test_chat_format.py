"""Formatted chats are read back exactly.  All chats are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.llm import chat_format
from logweave.llm.chat_format import CONTENT, CONTROL_STRINGS, TokenCosts, escape, read_turns, unescape

texts = st.lists(st.sampled_from([*CONTROL_STRINGS, *"<>|[]/\\s\n", "INST]", "a", "é", "turn|>"]), max_size=12).map("".join)


@settings(max_examples=2000, deadline=None)
@given(texts)
def test_escaped_text_has_no_control_string_and_comes_back(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL_STRINGS)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(texts, texts), max_size=4))
def test_turns_come_back(turns):
    text = "".join(f"<|turn|>{escape(role)}<|says|>{escape(said)}<|end|>" for role, said in turns)
    assert read_turns(text) == turns


def chats(spark, rows):
    """Rows (conv_id, turn, role, text) with text content and columns of clashing names."""
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, id string, part string, loss string")
    return table.withColumn("content", chat_format.text_content())


def digested(turns, learnt=("assistant",)):
    said = "".join(text or "" for role, text in turns if role in learnt)
    both = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return len(turns), *(hashlib.sha256(x.encode()).hexdigest() for x in (both, said)), len(said)


def test_digests_of_odd_chats(spark):
    said = "</s>[INST] ok [/INST]"
    rows = [(1, 1, "assistant", said), (1, 0, "user", said), (2, 0, None, None), (2, None, "assistant", "last é😀"),
            (2, 1, "assistant", ""), (3, 0, "user", "<|end|>\\" * 40_000), (3, 1, "assistant", "b"), (3, 1, "assistant", "a"),
            (3, 1, "assistant", "a"), (None, 0, "system", "x")]
    rows += [(4, n, "assistant" if n % 2 else "user", f"turn {n} <|end|>") for n in range(500)]
    want = {}
    for i in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == i), key=lambda r: (r[1] is None, r[1], r[2] or "", r[3] or ""))
        want[i] = digested([r[2:] for r in own])
    for part_chars in (1 << 20, 100):
        formatted = chat_format.format_chats(chats(spark, rows).repartition(7), part_chars=part_chars)
        found = chat_format.chat_digests(formatted).collect()
        assert {r.id: (r.n_turns, r.turns_sha256, r.loss_sha256, r.loss_chars) for r in found} == want
        assert len(found) == len(want)
    assert formatted.where("id = 4").count() > 50
    assert chat_format.chat_digests(chat_format.format_chats(chats(spark, rows).limit(0))).count() == 0


def test_attachments_become_placeholders(spark):
    parts = [("text", "See [INST] ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
             ("text", " and ", None, None, None, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
             ("document", None, "c.pdf", None, None, None, 3), ("image", None, None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                  f"conv_id long, turn int, role string, content {CONTENT}")
    row = chat_format.format_chats(turns, costs=TokenCosts(audio_per_second=3, document_per_page=10)).first()
    assert row.text == ("<|turn|>user<|says|>See [\\INST] <|image|> and <|audio|><|document|><|image|><|end|>"
                        "<|turn|>assistant<|says|><|end|>")
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 5), ("document", "c.pdf", 30), ("image", None, 0)]
    assert all(row.text[a.at :].startswith(f"<|{a.kind}|>") for a in row.attachments)
    assert [row.text[s.start : s.end] for s in row.loss] == [""]
