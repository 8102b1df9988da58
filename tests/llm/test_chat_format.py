from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dimstream.llm.chat_format import (
    conversation_digests,
    escape,
    format_conversations,
    marked_turns,
    read_marked_turn,
    render_turns,
    unescape,
)

SCHEMA = "conv_id long, turn long, role string, text string, piece string"
#: Made-up texts full of control strings.
TRICKY = st.text(alphabet="\\#</turn>: \nassistant é", max_size=30)


@given(TRICKY, TRICKY)
def test_marks_round_trip(role, text):
    assert unescape(escape(text)) == text
    assert "##" not in escape(text) and "</" not in escape(text)
    assert read_marked_turn(marked_turns([(role, text)])) == (role, text)


def expected(turns):
    out = {}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        own = [(r or "", t or "") for _, _, r, t, _ in own]
        loss = "".join(t for r, t in own if r == "assistant")
        digest = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in own), loss)]
        out[conv] = (len(own), digest[0], len(loss), digest[1], len(marked_turns(own)))
    return out


def test_digests_read_back_from_the_output(spark):
    # Made-up chat turns: control strings, nulls, ties, repeated rows and a long conversation.
    turns = [(-7, i, r, r"\### Assistant: </turn> ok", None) for i, r in enumerate(["user", "assistant"])]
    turns += [(1, 2, "assistant", "b", ""), (1, 1, None, None, ""), (1, None, "a:\nb", "x", ""), (1, 2, "assistant", "a", "")]
    turns += [(2, 1, "assistant", "\n</turn>\n" * 3, ""), (2, 1, "assistant", "\n</turn>\n" * 3, ""), (None, 0, "user", "n", "")]
    turns += [(3, i, ("user", "assistant")[i % 2], f"turn {i} é", "") for i in range(150)] + [(4, 0, "assistant", "a" * 300_000, "")]
    got = conversation_digests(format_conversations(spark.createDataFrame(turns, SCHEMA).repartition(4))).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected(turns)
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_any_template_and_rewritten_history(spark):
    def with_start(turns):
        return "<s>" + "".join(f"[{r}] {t} |" for r, t in turns)

    def last_answer_only(turns):
        return "".join(f"{r}: {t if i == len(turns) - 1 else '...'}\n" for i, (r, t) in enumerate(turns))

    turns = [(1, 0, "user", "hi", ""), (1, 1, "assistant", " | ", ""), (1, 2, "user", "bye", "")]
    table = spark.createDataFrame(turns, SCHEMA)
    rows = sorted(format_conversations(table, with_start).collect(), key=lambda r: r.turn_no)
    assert [r.piece for r in rows] == ["<s>[user] hi |", "[assistant]  |  |", "[user] bye |"]
    assert rows[1].piece[rows[1].loss_start : rows[1].loss_end] == " | "
    assert [r.loss_start for r in rows[::2]] == [None, None]
    rows = sorted(format_conversations(table, last_answer_only).collect(), key=lambda r: r.turn_no)
    assert [r.rewrites for r in rows] == [False, True, True]
    assert [r.piece for r in rows[1:]] == [None, None]


def test_long_conversations_are_rendered_from_their_first_turn(spark):
    def numbered(turns):
        """Needs a user's turn first and then alternating roles, and puts the
        system's text into the 41st turn."""
        system = turns[0][1] if turns[0][0] == "system" else ""
        talk = turns[1:] if system else turns
        assert all(role == ("user", "assistant")[i % 2] for i, (role, _) in enumerate(talk))
        return "".join(f"{i} {r}: {system if i == 41 else ''}{t}\n" for i, (r, t) in enumerate(talk, 1))

    def hides_the_first_turn_later(turns):
        return "".join(f"{'...' if i == 0 and len(turns) > 50 else t}\n" for i, (_, t) in enumerate(turns))

    # Made-up chat turns.
    turns = [("system", "be kind ")] + [(("user", "assistant")[i % 2], f"text {i}") for i in range(60)]
    table = spark.createDataFrame([(1, i, r, t, "") for i, (r, t) in enumerate(turns)], SCHEMA)
    rows = sorted(format_conversations(table, numbered).collect(), key=lambda r: r.turn_no)
    assert "".join(r.piece for r in rows) == numbered(turns)
    assert [r.piece[r.loss_start : r.loss_end] for r in rows[2::2]] == [t for _, t in turns[2::2]]
    rows = format_conversations(table, hides_the_first_turn_later).collect()
    assert [r.turn_no for r in rows if r.rewrites] == [51]


def test_a_false_claim_to_be_context_free_is_caught():
    def numbered(turns):
        return "".join(f"{i if i > 2 else ''}{t}\n" for i, (_, t) in enumerate(turns))

    numbered.context_free = True
    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]
    assert len(list(render_turns(turns[:3], numbered, ()))) == 3
    with pytest.raises(ValueError, match="first 4 turns"):
        list(render_turns(turns, numbered, ()))


def test_every_turn_is_rendered_after_all_turns_before_it():
    rendered = []

    def recorded(turns):
        rendered.append("".join(text for _, text in turns))
        return marked_turns(turns)

    recorded.context_free = True
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    pieces = [piece for piece, *_ in render_turns(turns, recorded, ())]
    assert {"a", "ab", "abc"} <= set(rendered)
    assert "".join(pieces) == marked_turns(turns)
