"""Repaired conversations against a search over all edits, on messages made up for these tests."""

import hashlib
import heapq
import re

import numpy as np
import pytest

from tessera.llm import conversation_repair as repair

PATTERN = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, block int, audit string"


def faults_of(messages):
    """Plain reading of the rules, for messages in order."""
    seen, out = set(), []
    for role, text in messages:
        words = text.strip(" \t\n\v\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def search(messages):
    """The cheapest audit, ties to the least text, by uniform-cost search over edits and role initials."""
    faults = faults_of(messages)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(messages) and PATTERN.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        state = (at, "" if not roles else roles[-1])
        if state in done:
            continue
        done.add(state)

        def push(price, edit, step, role, text):
            new = roles + role[:1] if role else roles
            if role is None or any(PATTERN.fullmatch(new + end) for end in ("", "a", "ua")):
                line = lines if role is None else (*lines, f"{role}:{text}")
                heapq.heappush(heap, (cost + price, audit + edit, at + step, new, line))

        for role in ("user", "assistant"):
            push(2, "I", 0, role, "")
        if at < len(messages):
            (role, text), fault = messages[at], faults[at]
            push(3, "D", 1, None, "")
            if fault not in ("blank", "duplicate"):
                late = int(fault == "truncated")
                if role:
                    push(late, "K", 1, role, text)
                for new in ("user", "assistant"):
                    push(2 + late, "R", 1, new, text)


def random_messages(rng, n):
    roles = rng.choice(["system", "user", "assistant", " "], n, p=[0.15, 0.4, 0.4, 0.05])
    return [(str(r), str(rng.choice(["Yes.", "No!", "cut of", " \n", f"Text {i}."], p=[0.1, 0.05, 0.15, 0.1, 0.6])))
            for i, r in enumerate(roles)]


def expected(rows):
    """The report of one conversation, from rows of turn, role, text in order."""
    messages = [r[1:] for r in rows]
    faults, turns = faults_of(messages), [r[0] for r in rows if r[0] is not None]
    cost, audit, text = search(messages)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(messages, messages[1:])]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block_turns", [4096, 3])
def test_reports_equal_a_search_over_all_edits(spark, block_turns):
    rng = np.random.default_rng(17)
    rows = []
    for conv in range(60):
        turn = 0
        for role, text in random_messages(rng, rng.integers(1, 12)):
            turn += int(rng.choice([0, 1, 1, 1, 3]))
            rows += [(conv, turn if rng.random() > 0.05 else None, role, text)] * int(rng.choice([1, 1, 1, 2]))
    given = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*range(60), 999, 999]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.conversation_reports(
        repair.repair_conversations(given, block_turns=block_turns), ids).collect()}
    assert got.pop(999) == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    for conv in range(60):
        own = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        assert got[conv] == expected(own), own


def test_long_runs_equal_single_steps():
    rng = np.random.default_rng(2)
    for _ in range(50):
        symbols = "".join(str(s) * int(n) for s, n in zip(rng.choice(list("xsuaSUA?!"), 6), rng.integers(1, 40, 6)))
        costs = [repair.END]
        for s in reversed(symbols):
            costs.append(repair.before(s, costs[-1]))
        state, at, cost, audit = 0, 0, 0, repair.cheapest_edits(symbols)
        for edit in audit:
            symbol = symbols[at] if at < len(symbols) else "x"
            price, state = next((c, to) for e, c, to in repair.moves(symbol, state) if e == edit)
            at, cost = at + (edit != "I"), cost + price
        assert at == len(symbols) and state in (0, 3) and cost == costs[-1][0]


def test_nulls_empty_tables_and_very_long_conversations(spark):
    rows = [(1, None, None, None), (1, 0, "user", None), (2, None, "user", "Made up?"), (2, 5, "assistant", "Yes.")]
    rows += [(3, i, "user", f"Question {i}?") for i in range(20_000)]
    given = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    got = {r["conv_id"]: r for r in repair.conversation_reports(repair.repair_conversations(given, block_turns=1000), given).collect()}
    assert (got[1]["blank"], got[1]["audit"], got[1]["gaps"]) == (2, "DD", 0)
    assert (got[2]["audit"], got[2]["cost"], got[2]["illegal"]) == ("KK", 0, 0)
    assert got[3]["audit"] == "KR" * 10_000 and got[3]["cost"] == 20_000 and got[3]["illegal"] == 19_999
    assert repair.repair_conversations(given.limit(0)).count() == 0
