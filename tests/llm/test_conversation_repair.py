"""Conversation repair against a plain model, on made-up turns with faults, ties, nulls and one very long conversation."""

import random
import re
from collections import defaultdict

import pytest

from chatpulse.llm.conversation_repair import repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, audit string, at int"
FINISHED = re.compile(r"(s?(ua)+)?\Z")


def made_up_turns():
    rng = random.Random(11)
    turns = []
    for conv in [*range(60), None]:
        for i in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant"][i % 2:i % 2 + 1] * 5 + ["system", "user", "", None])
            text = rng.choice([f"Turn {i}.", f"Turn {i}!", "Yes.", "cut off", "", " \n", None, "Done? \t"])
            turns.append((conv, rng.choice([i, i, i, i + 1, None]), role, text))
    turns += [(1000, i, ("user", "assistant")[i % 2 if i % 97 else 0], f"{i} words." if i % 31 else "cut") for i in range(3000)]
    turns += turns[:5] * 3
    return [(*turn, "clash", 1) for turn in turns]


def model(rows):
    """(counts, cost, edits, repaired lines) of one conversation; edits from its end to its start."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    # By what the roles so far end in ("" for none): cost, edits and lines of the rest.
    inserts = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def with_inserts(rest):
        for _ in range(3):
            for last, role in inserts.items():
                if role in rest:
                    cost, edits, lines = rest[role]
                    path = (cost + 2, "I" + edits, (f"{names[role]}:", lines))
                    rest[last] = min(rest.get(last, path), path, key=lambda p: p[:2])
        return rest

    rest = with_inserts({"": (0, "", None), "a": (0, "", None)})
    for (_, role, text), fault in zip(reversed(rows), reversed(faults)):
        now, flaw = {}, fault == "truncated"
        for last, wanted in inserts.items():
            cost, edits, lines = rest[last]
            found = [(cost + 3, "D" + edits, lines)]
            if fault not in ("blank", "duplicate"):
                if role[:1] == wanted or (role[:1], last) == ("s", ""):
                    cost, edits, lines = rest[role[:1]]
                    found.append((cost + flaw, "K" + edits, (f"{role}:{text}", lines)))
                cost, edits, lines = rest[wanted]
                found.append((cost + flaw + 2, "R" + edits, (f"{names[wanted]}:{text}", lines)))
            now[last] = min(found, key=lambda p: p[:2])
        rest = with_inserts(now)
    cost, edits, link = rest[""]
    lines = []
    while link:
        lines.append(link[0])
        link = link[1]
    numbers = [t for t, _, _ in rows if t is not None]
    initials = [role[:1] for _, role, _ in rows]
    return ({"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
             **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
             "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": edits},
            "\n".join(lines))


def test_repair_equals_model(spark):
    turns = made_up_turns()
    by_conversation = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        by_conversation[conv].append((turn, role, text))
    reports, repaired = repair_conversations(spark.createDataFrame(turns, COLUMNS).repartition(3))
    got = {r["conv_id"]: r.asDict() for r in reports.collect()}
    parts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r["at"]):
        parts[r["conv_id"]].append(r["repaired"])
    assert len(got) == len(by_conversation) and len(parts[1000]) > 1
    for conv, rows in by_conversation.items():
        report, text = model(rows)
        assert got[conv] == {"conv_id": conv, **report}
        assert "\n".join(parts.get(conv, [])) == text
        assert FINISHED.match("".join(line[:1] for line in re.findall(r"^(?:user|assistant|system):", text, re.M)))


def test_no_turns_give_no_conversations(spark):
    reports, repaired = repair_conversations(spark.createDataFrame([], COLUMNS))
    assert reports.count() == 0 and repaired.count() == 0
