"""Conversation repair against trying every sequence of edits. All turns are made up for the tests."""

import itertools
import random
import re

from aerolog.llm.conversations import Costs, cheapest_edits, edited, repair_conversations


def _every_repair(turns, inserts=2):
    """(cost, audit) of every sequence of edits with a few inserts that gives a whole conversation."""
    costs = Costs()
    for count in range(inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), count):
            options = []
            for i in range(len(turns) + 1):
                options += [[("I", r, costs.insert) for r in "ua"]] * places.count(i)
                if i < len(turns):
                    role, fault = turns[i]
                    left = costs.truncated if fault == "truncated" else 0
                    keep = [("K", role, left), *(("R", r, left + costs.rerole) for r in "ua")]
                    options.append([("D", "", costs.delete), *(keep if fault not in ("blank", "duplicate") else [])])
            for way in itertools.product(*options):
                if re.fullmatch("(s?(ua)+)?", "".join(role for _, role, _ in way)):
                    yield sum(c for _, _, c in way), "".join(e for e, _, _ in way)


def test_repairs_are_the_cheapest_of_all():
    draw = random.Random(5)
    for _ in range(150):
        turns = [(draw.choice("suuaax"), draw.choice(["", "", "", "truncated", "blank"])) for _ in range(draw.randrange(5))]
        assert cheapest_edits(turns) == min(_every_repair(turns)), turns


def test_long_conversations_take_linear_time():
    cost, audit = cheapest_edits([("u", ""), ("a", "")] * 100_000 + [("u", "")])
    assert (cost, len(audit)) == (1 + 1, 200_001)


def test_edits_give_the_repaired_turns():
    turns = [("system", "Hi."), ("tool", "x."), ("user", "cut"), ("assistant", "Yes.")]
    assert list(edited(turns, "KRDK")) == [("system", "Hi."), ("user", "x."), ("assistant", "Yes.")]
    assert list(edited(turns[2:3], "KI")) == [("user", "cut"), ("assistant", "")]


def test_faults_and_odd_rows(spark):
    rows = [(1, 3, "assistant", "Fine."), (1, 1, "user", "How are you?"), (1, 6, "user", " \t"),
            (2, None, None, None), (3, 1, "user", "Ask!"), (3, 1, "user", "Ask!"), (3, 2, "assistant", "No end"),
            (None, 1, "user", "Lost."), (None, 2, "assistant", "Too.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    first = found[1]
    assert (first["gaps"], first["blank"], first["illegal"], first["cost"], first["audit"]) == (3, 1, 0, 2, "KKD")
    assert [tuple(t) for t in first["turns"]] == [("user", "How are you?"), ("assistant", "Fine.")]
    assert (found[2]["gaps"], found[2]["blank"], found[2]["audit"], found[2]["turns"]) == (0, 1, "D", [])
    assert (found[3]["duplicate"], found[3]["truncated"], found[3]["illegal"]) == (1, 1, 1)
    assert found[None]["audit"] == "KK"
    assert repair_conversations(turns.limit(0)).count() == 0
