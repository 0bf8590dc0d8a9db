"""Repairs against a search over single edits, on conversations made up for the test."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from marketframe.llm import conversation_repair
from marketframe.llm.conversation_repair import repair_conversations, repair_report


def _cheapest(turns):
    """Lowest (cost, audit) and the repaired turns, by trying edits in order of their total."""
    open_, seen = [(0, "", 0, "", ())], set()
    while open_:
        cost, audit, at, last, out = heapq.heappop(open_)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, audit, out
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in fits.replace("s", ""):
            name = {"u": "user", "a": "assistant"}[role]
            heapq.heappush(open_, (cost + 3, audit + "I", at, role, (*out, f"{name}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(open_, (cost + 4, audit + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                if role[:1] and role[:1] in fits:
                    heapq.heappush(open_, (cost + more, audit + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
                for new in fits.replace("s", ""):
                    name = {"u": "user", "a": "assistant"}[new]
                    heapq.heappush(open_, (cost + more + 3, audit + "R", at + 1, new, (*out, f"{name}:{text}")))


def _expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv_id, turns in conversations.items():
        turns, seen, marked, faults = sorted(turns), set(), [], defaultdict(int)
        for _, _, role, text in turns:
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
            faults[fault] += 1
        cost, audit, left = _cheapest(marked)
        numbers = {t for known, t, _, _ in turns if known}
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        out[conv_id] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"], faults["truncated"],
                        illegal, cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    rng, rows = random.Random(6), []
    for conv_id in range(250):
        for turn in range(rng.randrange(1, 14)):
            role = rng.choice(["user", "assistant"] * 5 + ["system", " ", "", None, "tool"])
            text = rng.choice(["", " \n", None, "yes.", "no", "fine!", *[f"made-up text {rng.random()}{rng.choice(['.', '?  ', ''])}"] * 8])
            rows += [(conv_id, rng.choice([turn, turn, turn, turn + 3, None]), role, text)] * rng.choice([1, 1, 1, 1, 2, 3])
    rows += [(900, i, "user" if i % 2 else "assistant", f"a long conversation {i}.") for i in range(700)]
    return rows + [(None, 1, "user", "no id.")]


@pytest.mark.parametrize("piece_turns", [2000, 3])
def test_repairs_equal_a_search_over_edits(spark, monkeypatch, rows, piece_turns):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece_turns)
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, audit string").repartition(7)
    got = repair_report(turns, turns.select("conv_id")).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == _expected(rows)


def test_repaired_turns_are_in_order(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = defaultdict(list)
    for r in repair_conversations(turns).turns().orderBy("conv_id", "position").collect():
        found[r.conv_id].append(r)
    expected = _expected(rows)
    for conv_id, left in found.items():
        assert [r.position for r in left] == list(range(len(left)))
        assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in left).encode()).hexdigest() == expected[conv_id][-1]


def test_conversations_without_turns(spark):
    schema = "conv_id string, turn long, role string, text string"
    nothing = spark.createDataFrame([], schema)
    assert repair_report(nothing, nothing).count() == 0
    row = repair_report(nothing, spark.createDataFrame([("a",), ("a",), (None,)], "conv_id string")).collect()
    assert [tuple(r) for r in row] == [("a", 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
