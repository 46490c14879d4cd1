"""Conversation repair against plain versions. All turns are made up for the test."""

import hashlib
import random
import re
from collections import Counter
from itertools import product

import pytest

from postflow.llm import edits
from postflow.llm.conversations import conversation_digests, place_turns, plan_repairs, repaired_turns
from postflow.llm.edits import Costs, cheapest_edits, turn_code

RIGHT = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, part string, codes int"


def every_repair(codes):
    """Cost and edits of all ways to repair the turns with at most two insertions."""

    def go(i, roles, audit, cost, inserted):
        if i == len(codes):
            if RIGHT.fullmatch(roles):
                yield cost, audit
        else:
            initial, fault = divmod(ord(codes[i]) - ord("a"), 3)
            yield from go(i + 1, roles, audit + "D", cost + 2, inserted)
            if fault < 2:
                yield from go(i + 1, roles + "suax"[initial], audit + "K", cost + 5 * fault, inserted)
                for role in "ua":
                    yield from go(i + 1, roles + role, audit + "R", cost + 1 + 5 * fault, inserted)
        if inserted < 2:
            for role in "ua":
                yield from go(i, roles + role, audit + "I", cost + 5, inserted + 1)

    return go(0, "", "", 0, 0)


def plain_repair(codes, costs=Costs()):
    """The same search with whole strings."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def offer(to, state, cost, audit):
        if state not in to or (cost, audit) < to[state]:
            to[state] = cost, audit

    def inserted(states):
        for _ in range(3):
            for state, (cost, audit) in list(states.items()):
                offer(states, follow[state][-1], cost + costs.insert, audit + "I")
        return states

    best = inserted(best)
    for code in codes:
        initial, fault = divmod(ord(code) - ord("a"), 3)
        after = {}
        for state, (cost, audit) in best.items():
            offer(after, state, cost + costs.delete, audit + "D")
            if fault < 2:
                cost += costs.truncated * fault
                if "suax"[initial] in follow[state]:
                    offer(after, "suax"[initial], cost + costs.keep, audit + "K")
                offer(after, follow[state][-1], cost + costs.change_role, audit + "R")
        best = inserted(after)
    return min(best[state] for state in ("", "a") if state in best)


LETTERS = [turn_code(i, f) for i in range(4) for f in range(3)]


def test_edits_are_the_cheapest_and_first_of_all():
    for n in range(3):
        for codes in product(LETTERS, repeat=n):
            assert cheapest_edits("".join(codes)) == min(every_repair("".join(codes)))
    rng = random.Random(1)
    for _ in range(60):
        codes = "".join(rng.choices(LETTERS, k=4))
        assert cheapest_edits(codes) == min(every_repair(codes)) == plain_repair(codes)


@pytest.mark.parametrize("costs", [Costs(), Costs(insert=1), Costs(1, 1, 1, 1, 0), Costs(0, 3, 4, 1, 2)])
def test_long_conversations_are_repaired_alike(monkeypatch, costs):
    monkeypatch.setattr(edits, "_SETTLE", 7)
    rng = random.Random(2)
    for _ in range(150):
        letters = rng.sample(LETTERS, rng.randint(1, 5))
        codes = "".join(rng.choices(letters, k=rng.randint(5, 120)))
        assert cheapest_edits(codes, costs) == plain_repair(codes, costs)


def test_edit_lists_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(edits, "_PRIME", 3)
    rng = random.Random(3)
    for _ in range(100):
        codes = "".join(rng.choices(LETTERS, k=30))
        assert cheapest_edits(codes) == plain_repair(codes)


def test_very_long_conversations_end():
    cost, audit = cheapest_edits(turn_code(0, 0) + (turn_code(1, 0) + turn_code(2, 0)) * 50_000 + turn_code(1, 2) * 50_000)
    assert (cost, audit) == (100_000, "K" * 100_001 + "D" * 50_000)


def test_costs_are_checked():
    with pytest.raises(ValueError, match="cost"):
        Costs(insert=0)


def made_up_turns():
    rng = random.Random(4)
    texts = ["One.", "Two!", "Three? \n", "no end", " \t\r\n", "", None, " ", "Long. " * 300, "é", "One.", "a\nb."]
    rows = [(conv_id, None if rng.random() < 0.05 else rng.randint(-2, 12), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
             rng.choice(texts)) for conv_id in [*range(60), None] for _ in range(rng.randint(1, 9))]
    # A conversation with many of all turns.
    rows += [(99, i // 2, rng.choice(["user", "assistant"]), f"{i % 900}{rng.choice('.,')}") for i in range(9000)]
    return rows + rows[:20]


def plain_result(turns):
    turns = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x in turns),
                   key=lambda row: (*row[:2], row[2].encode(), row[3][:64].encode()))
    seen, codes, counts = set(), "", Counter()
    for _, _, role, text in turns:
        inner = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not inner else "duplicate" if (role, text) in seen else "" if inner[-1] in ".!?" else "truncated"
        seen.add((role, text))
        counts[fault] += 1
        codes += turn_code("sua".find(role[:1]) % 4 if role else 3, {"": 0, "truncated": 1}.get(fault, 2))
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    numbers = {t for known, t, _, _ in turns if known}
    cost, audit = plain_repair(codes)
    lines, rest = [], iter(turns)
    for edit in audit:
        _, _, role, text = ("", "", "", "") if edit == "I" else next(rest)
        if edit != "D":
            if edit != "K":
                role = "assistant" if lines and lines[-1][0] == "u" else "user"
            lines.append(f"{role}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, counts["blank"], counts["duplicate"], counts["truncated"], illegal,
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_conversations_equal_a_plain_repair(spark):
    rows = made_up_turns()
    placed = place_turns(spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(7))
    plans = plan_repairs(placed)
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired_turns(placed, plans)).collect()}
    found = {r["conv_id"]: (*(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")), digests.get(r["conv_id"]))
             for r in plans.collect()}
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    assert found == {conv_id: plain_result(turns) for conv_id, turns in by_id.items()}


def test_repaired_turns_name_their_edits(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hello."), (1, 3, "user", ""), (2, 5, "user", "Alone.")]
    placed = place_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = repaired_turns(placed, plan_repairs(placed)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in found] == [(1, 0, "system", "Be kind.", 0, "K"), (1, 1, "user", "Hi.", 1, "K"), (1, 2, "assistant", "Hello.", 2, "R")]


def test_no_conversations_need_no_repair(spark):
    placed = place_turns(spark.createDataFrame([], SCHEMA))
    plans = plan_repairs(placed)
    assert plans.count() == repaired_turns(placed, plans).count() == conversation_digests(repaired_turns(placed, plans)).count() == 0
