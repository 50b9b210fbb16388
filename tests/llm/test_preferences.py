"""Shared turns become the prompt; the rest round-trips through the masked parts."""

from __future__ import annotations

from nearfolk.llm.preferences import format_preferences

SCHEMA = "pair_id long, turn int, role string, text string, chosen int"


def table(spark, conversations: dict):
    rows = [(pair, i, role, text, 0) for pair, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


def rendered(turns: list) -> str:
    return "".join(f"<|{role or 'user'}|>\n{text or ''}<|end|>\n" for role, text in turns)


def test_longest_common_prefix(spark):
    # Chat turns made up for the test.
    opening = [("system", "Be brief."), ("user", "Name a colour.")]
    chosen = {
        1: [*opening, ("assistant", "Blue."), ("user", "Why?"), ("assistant", "It is calm.")],
        2: [*opening, ("assistant", "Red.")],
        3: opening,
        4: [("user", "a")],
        5: [("user", None), (None, "x"), ("assistant", "word " * 50_000)],
        6: [("user", "only chosen")],
    }
    rejected = {
        1: [*opening, ("assistant", "Green."), ("user", "Why?"), ("assistant", "It is calm.")],
        2: [*opening, ("assistant", "Red.")],
        3: [*opening, ("assistant", "No.")],
        4: [("user", "b")],
        5: [("user", ""), ("user", "x"), ("assistant", "")],
        7: [("user", "only rejected")],
    }
    extra = spark.createDataFrame([(None, 0, "user", "no pair", 0), (4, 0, "user", "a", 0)], SCHEMA)
    found = {r.pair_id: r for r in format_preferences(table(spark, chosen).union(extra), table(spark, rejected)).collect()}
    assert {pair: row.prompt_turns for pair, row in found.items()} == {1: 2, 2: 3, 3: 2, 4: 0, 5: 2}
    for pair, row in found.items():
        for side, turns in ((row.chosen, chosen[pair]), (row.rejected, rejected[pair])):
            assert row.prompt + "".join(part.text for part in side) == rendered(turns)
            answers = [f"{text}<|end|>\n" for role, text in turns[row.prompt_turns :] if role == "assistant"]
            assert [part.text for part in side if part.trained] == answers
    assert format_preferences(extra.limit(0), extra).count() == 0
