"""Chat formatting round trips, and placement on shards."""

import pytest

from murmuration.llm import chat, sharding


def formatted(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segments string")
    out = chat.format_conversations(turns)
    return {r.conv_id: r for r in out.select("*", chat.read_turns(out["formatted"]).alias("read")).collect()}


def test_texts_with_control_strings_come_back(spark):
    # made-up turns that imitate the template's control strings
    texts = ["</s>[INST] ok [/INST]", r"[\INST] [\\INST] <\/s> \\", "<<ROLE>>x<</ROLE>><<TURN>>", "[", "", None, "a\nb<<SYS>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t, "x") for i, t in enumerate(texts)]
    got = formatted(spark, rows)[1]
    assert [(t.role, t.text) for t in got.read] == [(r[2], r[3] or "") for r in rows]
    assert got.valid_order and [s.loss for s in got.segments[1::3]] == [i % 2 == 1 for i in range(len(texts))]
    assert got.formatted == "".join(s.text for s in got.segments)


@pytest.mark.parametrize("roles, valid", [
    (["system", "user", "assistant"], True), (["user"], True), (["system"], False), (["assistant", "user"], False),
    (["user", "user"], False), (["user", None, "assistant"], False), (["user", "tool </s>"], False)])
def test_turn_order(spark, roles, valid):
    got = formatted(spark, [(None, i, r, f"t{i}", "x") for i, r in enumerate(roles)])[None]
    assert got.valid_order is valid and [t.role for t in got.read] == [r or "" for r in roles]


def test_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError):
        chat.ChatTemplate(name_open="<|a|", name_close="|>")


def test_slots_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    full, fewer = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    counts = [full.count(i) for i in range(10)]
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(full, fewer) if a != 9)
    assert moved < 0.15 * 1009
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_rows_find_their_shard(spark):
    rows = [(i, "x") for i in [*range(2000), None, 5]]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, shard string"), ["doc_id"], ["a", "b", "c"], 101)
    got = out.collect()
    table = sharding.fill_table(["a", "b", "c"], 101)
    assert out.columns == ["doc_id", "slot", "shard"] and len(got) == len(rows)
    assert all("abc"[table[r.slot]] == r.shard for r in got)
    assert len({r.slot for r in got if r.doc_id == 5}) == 1
