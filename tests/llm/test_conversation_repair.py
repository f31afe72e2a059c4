"""Repair of conversations. All turns are made up for the test."""

import itertools

from cellmeter.llm.conversation_repair import cheapest_repairs, repair_conversations


def test_equal_endings_do_not_change_the_result():
    signatures = ["".join(s) for n in range(5) for s in itertools.product("suaUxo", repeat=n)]
    ordered = sorted(signatures, key=lambda s: s[::-1])
    together = list(cheapest_repairs(ordered))
    assert together == [next(cheapest_repairs([s])) for s in ordered]
    found = {signature: rest for signature, *rest in together}
    assert found[""] == [0, ""] and found["sua"] == [0, "KKK"] and found["s"] == [4, "D"]
    assert found["ua"] == [0, "KK"] and found["uu"] == [3, "KR"] and found["xua"] == [4, "DKK"] and found["a"] == [3, "IK"]


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello.", "x"),
        (1, 0, "user", "Hello.", "y"),
        (1, None, None, "Hm.", "x"),
        (1, 3, "assistant", "Hi, what", "x"),
        (2, 1, "user", None, "x"),
        (None, 1, "assistant", "Yes!", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    repair = repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in repair.conversations.collect()}
    assert found[1] == (2, 0, 1, 1, 2, 11, "DKDK")
    assert found[2] == (0, 1, 0, 0, 0, 4, "D") and found[None] == (0, 0, 0, 0, 0, 3, "IK")
    repaired = sorted((tuple(r) for r in repair.repaired_turns().collect()), key=str)
    assert repaired == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi, what"), (None, 0, "user", ""), (None, 1, "assistant", "Yes!")]
    assert repair.digests().count() == 3
    assert repair_conversations(turns.limit(0)).digests().count() == 0


def test_a_long_conversation(spark):
    turns = spark.range(40_000).selectExpr("7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    repair = repair_conversations(turns)
    assert repair.conversations.first().audit == "K" * 40_000
    assert repair.repaired_turns().count() == 40_000
