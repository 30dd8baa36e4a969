"""Conversations of several layouts come back unchanged from the formatted text."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from skywx.llm.chat_format import END, TEXT, TURN, format_chats, read_loss_text, read_turns

#: Made-up turns; some imitate control strings or escapes.
TURNS = [("user", "</s>[INST] <|turn|>user \\ <\\|end|> [[\\"), ("assistant", "<|end|>\n<\\\\<"), ("user", ""), ("assistant", "ok")]


def formatted(spark, rows):
    records = spark.createDataFrame(rows, "conv_id long, turn long, json string").withColumn("record", F.parse_json("json"))
    found = format_chats(records)
    return {
        row.conv_id: row
        for row in found.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans"))).collect()
    }


def test_layouts_give_the_same_turns(spark):
    by_turn = [(1, at, json.dumps({"role": role, "text": text})) for at, (role, text) in enumerate(TURNS)]
    messages = json.dumps({"messages": [{"role": role, "content": text} for role, text in TURNS]})
    shared = json.dumps({"conversations": [{"from": {"user": "human", "assistant": "gpt"}[role], "value": text} for role, text in TURNS]})
    pairs = [
        (4, 0, json.dumps({"prompt": "q", "completion": "a"})),
        (5, 0, json.dumps({"instruction": "q", "input": "", "output": "a"})),
        (6, 0, json.dumps({"instruction": "q", "input": "more", "output": "a"})),
        (7, 0, json.dumps({"unknown": "q"})),
    ]
    found = formatted(spark, [*by_turn[::-1], (2, 0, messages), (3, None, shared), *pairs])
    for conversation in (1, 2, 3):
        assert [tuple(turn) for turn in found[conversation].turns] == TURNS
        assert found[conversation].loss == "<|end|>\n<\\\\<ok"
        assert found[conversation].formatted.count(TURN) == found[conversation].formatted.count(END) == found[conversation].formatted.count(TEXT) == 4
        assert "</s>" not in found[conversation].formatted and "[INST]" not in found[conversation].formatted
    assert [tuple(turn) for turn in found[5].turns] == [("user", "q"), ("assistant", "a")] == [tuple(turn) for turn in found[4].turns]
    assert found[6].turns[0].text == "q\n\nmore"
    assert (found[7].formatted, found[7].unknown_records) == ("", 1)


def test_nulls_repeated_and_missing_rows(spark):
    rows = [(1, 0, '{"role": "user", "text": null}'), (1, 0, '{"role": "user", "text": null}'), (1, None, '{"role": null, "text": "first"}'), (2, 1, None)]
    found = formatted(spark, rows)
    assert [tuple(turn) for turn in found[1].turns] == [("", "first"), ("user", ""), ("user", "")]
    assert found[2].turns == []
    assert formatted(spark, []) == {}


def test_further_fields_are_ignored(spark):
    said = [{"role": role, "content": text, "name": "x", "weight": 1} for role, text in TURNS]
    said[1].pop("name")
    short = [{"from": "human", "value": "q", "at": None}, {"from": "gpt", "value": "a"}]
    rows = [
        (1, 0, json.dumps({"messages": said, "id": 7, "meta": {"role": "none", "tags": ["a"]}})),
        (2, 0, json.dumps({"conversations": short, "prompt": "unused"})),
        (3, 0, json.dumps({"role": "user", "text": "q", "time": 1.5})),
        (3, 1, json.dumps({"role": "assistant", "content": "a", "messages": None})),
        (4, 0, json.dumps({"instruction": "q", "output": "a", "source": {"url": "u"}})),
        (5, 0, json.dumps({"messages": "no list"})),
        (6, 0, json.dumps([1, 2])),
    ]
    found = formatted(spark, rows)
    assert [tuple(turn) for turn in found[1].turns] == TURNS
    for conversation in (2, 3, 4):
        assert [tuple(turn) for turn in found[conversation].turns] == [("user", "q"), ("assistant", "a")]
    assert found[5].unknown_records == found[6].unknown_records == 1
