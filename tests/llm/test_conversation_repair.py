"""Repairs are compared with the least of all sequences of edits; the turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

import pytest

from daybook.llm.conversation_repair import conversation_digests, repair, repair_conversations

SOUND = re.compile("(s?(ua)+)?")
INSERTED = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]


def cheapest(turns):
    """(cost, audit, speakers) over every choice of edits, with up to two turns inserted at each place."""
    best = None
    choices = []
    for speaker, fault in turns:
        stays = 5 if fault == "t" else 0
        kept = [] if fault in "bd" else [(stays, "K", speaker), (stays + 1, "R", "u"), (stays + 1, "R", "a")]
        choices.append([(2, "D", ""), *kept])
    for edits in product(*choices):
        for places in product(INSERTED, repeat=len(turns) + 1):
            cost = sum(e[0] for e in edits) + 5 * sum(map(len, places))
            if best and cost > best[0]:
                continue
            audit, speakers = "I" * len(places[0]), "".join(places[0])
            for (_, letter, speaker), added in zip(edits, places[1:]):
                audit += letter + "I" * len(added)
                speakers += speaker + "".join(added)
            if SOUND.fullmatch(speakers) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, speakers)
    return best


def test_lightest_edits_equal_the_least_of_all():
    rng = random.Random(5)
    for _ in range(150):
        turns = [(rng.choice("suaa-u"), rng.choice("---bdt")) for _ in range(rng.randint(0, 4))]
        got = repair("".join(map("".join, turns)))
        assert (got.cost, got.audit, got.speakers.replace("-", "")) == cheapest(turns), turns


def test_folding_long_conversations_changes_nothing(monkeypatch):
    rng = random.Random(6)
    long = ["".join(rng.choice("suaa-u") + rng.choice("---bdt") for _ in range(n)) for n in (33, 100, 300)]
    folded = [repair(t) for t in long]
    monkeypatch.setattr("daybook.llm.conversation_repair.WIDTH", 1000)
    assert folded == [repair(t) for t in long]


def made_up_rows(seed, many):
    rng = random.Random(seed)
    rows = []
    for conv in [*range(30), None, *[99] * many]:
        for turn in rng.sample(range(9), rng.randint(1, 4)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why?\n", "It was", " \t", "", None, f"Turn {rng.random()}."])
            rows.append((conv, turn if conv != 99 else len(rows), role, text))
    return [*rows, (5, None, "user", "Without a number."), rows[3], rows[3]]


def expected(rows):
    """Reports and digests, from the rows in order."""
    out = {}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        seen, turns, numbers = set(), "", {r[1] for r in own} - {None}
        for _, _, role, text in own:
            role, text = " " if role is None else role, " " if text is None else text
            end = text.strip(" \t\n\x0b\x0c\r")[-1:]
            fault = "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
            seen.add((role, text))
            turns += (role[0] if role[0] in "sua" else "-") + fault
        edits = repair(turns)
        left, lines = iter(own), []
        for edit, speaker in zip(edits.audit, edits.speakers):
            role, text = (None, "") if edit == "I" else next(left)[2:]
            if edit != "D":
                role = role if edit == "K" else {"u": "user", "a": "assistant"}[speaker]
                lines.append(f"{role}:{text}")
        pairs = [turns[i] + turns[i + 2] for i in range(0, len(turns) - 2, 2)]
        out[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[turns[1::2].count(f) for f in "bdt"],
            sum(p not in ("su", "ua", "au") for p in pairs), edits.cost, edits.audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None,
        )
    return out


@pytest.mark.parametrize("many", [0, 400])
def test_repairs_every_conversation(spark, many):
    rows = made_up_rows(many, many)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    repaired = repair_conversations(table)
    digests = {r["conv"]: r["sha256"] for r in conversation_digests(repaired.turns).collect()}
    got = {r["conv"]: (*r[1:], digests.get(r["conv"])) for r in repaired.reports.collect()}
    assert got == expected(rows)


def test_empty_table_and_clashing_columns(spark):
    table = spark.createDataFrame([], "conv_id string, turn int, role string, text string, place int, share int")
    repaired = repair_conversations(table)
    assert repaired.reports.count() == 0 and repaired.turns.count() == 0
    long = "Hi. " * 500_000
    pair = spark.createDataFrame([("x", 1, "user", long, 1, 2), ("x", 2, "tool", "Hello.", 1, 2)], table.schema)
    turns = repair_conversations(pair).turns.orderBy("line").collect()
    assert [(r["role"], r["text"], r["edit"]) for r in turns] == [("user", long, "K"), ("assistant", "Hello.", "R")]
