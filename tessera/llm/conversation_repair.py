"""Repair the order of roles in conversations with the cheapest edits, and keep an audit of them.

A repaired conversation holds an optional system message, then user and assistant in turn, ending
with the assistant; or nothing.  Keeping a message is free, giving it another role or inserting an
empty one costs 2, deleting one costs 3, and a truncated message that stays costs 1.  Blank and
repeated messages must go.

Every message is one symbol: its role and fault.  Equal neighbours form a run, and a run's cheapest
transitions between the four states of the order are a power of one min-plus matrix, put together
from cached binary powers.  Costs are carried from the last run to the first; then the choices are
unrolled from the first to the last, halving a run until single messages are left.

Messages are gathered in blocks of neighbouring turns, so a very long conversation is spread over many
tasks.  Only its symbols, one byte a message, meet in one place, as its audit does in the result.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import md5
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.llm.texts import stored

# States: nothing yet, after the system message, after a user, after an assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ADDED = ("user", "user", "assistant", "user")
END = (0, 4, 2, 0)  # what it costs to end well from each state, by insertions
FAR = 1 << 40
BLANKS = " \t\n\v\f\r"
PIECE = 1 << 20  # bytes of messages that are turned into Python values at once

EDITS = "array<struct<edit: string, times: long, role: string, text: string>>"
BLOCK = ("turns long, first_turn long, last_turn long, blank long, duplicate long, truncated long, illegal long, "
         f"first_role string, last_role string, cost long, edits {EDITS}")


def moves(symbol: str, state: int):
    """``edit, cost, next state`` for one message: ``x`` must go, capitals are truncated; inserting keeps it waiting."""
    role, extra = symbol.lower(), symbol.isupper() or symbol == "!"
    added = NEXT[state][ADDED[state][0]]
    yield "D", 3, state
    yield "I", 2, added
    if symbol != "x":
        if role in NEXT[state]:
            yield "K", int(extra), NEXT[state][role]
        yield "R", 2 + extra, added


def before(symbol: str, after: tuple) -> tuple:
    """The least cost from each state to the end, one message earlier."""
    cost = [min(c + after[to] for edit, c, to in moves(symbol, s) if edit != "I") for s in range(4)]
    for _ in range(3):  # more than three insertions in a row never pay
        cost = [min(cost[s], 2 + cost[NEXT[s][ADDED[s][0]]]) for s in range(4)]
    return tuple(cost)


def join_costs(matrix: tuple, after: tuple) -> tuple:
    """Min-plus product of a run's transition costs with the costs that follow it."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in matrix)


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> tuple:
    """Transition costs of ``2 ** k`` equal messages."""
    if k == 0:
        columns = [before(symbol, tuple(0 if s == to else FAR for s in range(4))) for to in range(4)]
        return tuple(zip(*columns))
    half = power(symbol, k - 1)
    return tuple(zip(*(join_costs(half, column) for column in zip(*half))))


def advance(symbol: str, length: int, after: tuple) -> tuple:
    """The costs before a run of equal messages."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            after = join_costs(power(symbol, k), after)
    return after


@lru_cache(maxsize=1 << 16)
def _one(symbol: str, state: int, after: tuple) -> tuple[str, int]:
    now, audit = before(symbol, after), ""
    while True:  # D < I < K < R, so the first of the cheapest gives the least text
        edit, _, to = min((e, c, to) for e, c, to in moves(symbol, state)
                          if c + (now if e == "I" else after)[to] == now[state])
        audit, state = audit + edit, to
        if edit != "I":
            return audit, state


def unroll(symbol: str, length: int, state: int, after: tuple) -> tuple[str, int]:
    """The edits of a run that starts in ``state``, and the state behind it."""
    if length == 1:
        least = min(after)
        return _one(symbol, state, tuple(c - least for c in after))
    half = 1 << (length - 1).bit_length() - 1
    first, state = unroll(symbol, half, state, advance(symbol, length - half, after))
    second, state = unroll(symbol, length - half, state, after)
    return first + second, state


def cheapest_edits(symbols: str) -> str:
    """The cheapest edits for a conversation, in order; of equal cost, the least text."""
    runs = [(symbol, sum(1 for _ in group)) for symbol, group in groupby(symbols)]
    costs = [END]
    for run in reversed(runs):
        costs.append(advance(*run, costs[-1]))
    state, audit = 0, []
    for run, after in zip(runs, reversed(costs[:-1])):
        part, state = unroll(*run, state, after)
        audit.append(part)
    return "".join(audit) + "I" * (END[state] // 2)


def _faults(messages: list[dict], seen: list[str] | None) -> list[str]:
    """``blank``, ``duplicate``, ``truncated`` or nothing for each message; ``seen`` are digests of earlier ones."""
    known, earlier, out = set(), set(seen or ()), []
    for m in messages:
        text, key = m["text"].rstrip(BLANKS), (m["role"], m["text"])
        if not text:
            out.append("blank")
        elif key in known or (earlier and md5("\0".join(key).encode()).hexdigest() in earlier):
            out.append("duplicate")
        else:
            out.append("" if text[-1] in ".!?" else "truncated")
        known.add(key)
    return out


def _symbols(messages: list[dict], faults: list[str]) -> list[str]:
    """One symbol for each message, and one for each further copy of it in the same turn."""
    out = []
    for m, fault in zip(messages, faults):
        role = m["role"][:1] if m["role"][:1] in ("s", "u", "a") else "?"
        if fault == "truncated":
            role = "!" if role == "?" else role.upper()
        out.append(("x" if fault in ("blank", "duplicate") else role) + "x" * (m["copies"] - 1))
    return out


def _apply(messages: list[dict], faults: list[str], audit: str, state: int) -> dict:
    """Carry out the edits of one block and count what was found in it."""
    edits, at, cost = [], 0, 0
    count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def insert_until(end: int) -> None:
        nonlocal at, state, cost
        while at < end and audit[at] == "I":
            edits.append(("I", 1, ADDED[state], ""))
            at, state, cost = at + 1, NEXT[state][ADDED[state][0]], cost + 2

    for m, fault in zip(messages, faults):
        copies = m["copies"]
        if fault:
            count[fault] += 1
        count["blank" if fault == "blank" else "duplicate"] += copies - 1
        insert_until(len(audit))
        edit, role = audit[at], m["role"]
        if edit == "D":
            edits.append(("D", copies, role, m["text"]))
            cost += 3 * copies
        else:
            role = ADDED[state] if edit == "R" else role
            edits.append((edit, 1, role, m["text"]))
            state, cost = NEXT[state][role[:1]], cost + (2 if edit == "R" else 0) + (fault == "truncated")
            if copies > 1:
                edits.append(("D", copies - 1, m["role"], m["text"]))
                cost += 3 * (copies - 1)
        at += copies
    insert_until(len(audit))
    roles = [m["role"][:1] for m in messages]
    pairs = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    turns = {m["turn"] for m in messages} - {None}
    return {**count, "turns": len(turns), "first_turn": min(turns, default=None), "last_turn": max(turns, default=None),
            "illegal": pairs + sum(m["copies"] - 1 for m in messages), "first_role": roles[0], "last_role": roles[-1],
            "cost": cost, "edits": [dict(zip(("edit", "times", "role", "text"), e)) for e in edits]}


def _map_rows(df: DataFrame, function, schema: str, keep: tuple[str, ...]) -> DataFrame:
    """Apply ``function`` (row to dict of ``schema``) to every row, beside the columns of ``keep``."""
    fields = [f"`{name}` {df.schema[name].dataType.simpleString()}" for name in keep]
    full = StructType.fromDDL(", ".join([*fields, schema]))
    arrow = to_arrow_schema(full)

    def run(batches):
        for batch in batches:
            step = max(1, batch.num_rows * PIECE // max(batch.nbytes, 1))  # a row may be a short chat or a large block
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step).to_pylist()
                yield pa.RecordBatch.from_pylist([{k: row[k] for k in keep} | function(row) for row in rows], schema=arrow)

    return df.mapInArrow(run, full)


def _whole(row: dict) -> dict:
    faults = _faults(row["messages"], None)
    return _apply(row["messages"], faults, cheapest_edits("".join(_symbols(row["messages"], faults))), 0)


def _block_symbols(row: dict) -> dict:
    return {"symbols": "".join(_symbols(row["messages"], _faults(row["messages"], row["seen"])))}


def _block_edits(row: dict) -> dict:
    """One conversation's edits, cut where its blocks end, each with the state in which it starts."""
    audit, at, state, out = cheapest_edits("".join(b["symbols"] for b in row["blocks"])), 0, 0, []
    symbols = iter("".join(b["symbols"] for b in row["blocks"]))
    for i, block in enumerate(row["blocks"]):
        start, first, left = at, state, len(block["symbols"])
        while at < len(audit) and (left or i == len(row["blocks"]) - 1):
            edit = audit[at]
            symbol = next(symbols) if edit != "I" else ""
            if edit in "IR":
                state = NEXT[state][ADDED[state][0]]
            elif edit == "K":
                state = NEXT[state][symbol.lower()]
            left -= edit != "I"
            at += 1
        out.append({"block": block["block"], "audit": audit[start:at], "state": first})
    return {"parts": out}


def _split_conversations(blocks: DataFrame) -> DataFrame:
    """Repair conversations of several blocks: symbols are joined, edits go back to the blocks."""
    digest = F.transform("messages", lambda m: F.md5(F.concat_ws("\0", m["role"], m["text"]).cast("binary")))
    said = blocks.select("conv", "block", F.explode(F.array_distinct(digest)).alias("digest"))
    first = said.groupBy("conv", "digest").agg(F.min("block").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = (said.join(first, ["conv", "digest"]).where("block > first")
             .groupBy("conv", "block").agg(F.collect_list("digest").alias("seen")))
    marked = stored(blocks.join(again, ["conv", "block"], "left"), "long-conversations")
    symbols = _map_rows(marked, _block_symbols, "symbols string", ("conv", "block"))
    whole = symbols.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("block", "symbols"))).alias("blocks"))
    parts = _map_rows(whole, _block_edits, "parts array<struct<block: long, audit: string, state: int>>", ("conv",))
    parts = parts.select("conv", F.inline("parts"))

    def apply(row: dict) -> dict:
        return _apply(row["messages"], _faults(row["messages"], row["seen"]), row["audit"], row["state"])

    return _map_rows(marked.join(parts, ["conv", "block"]), apply, BLOCK, ("conv", "block"))


def repair_conversations(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", block_turns: int = 4096) -> DataFrame:
    """Edits and counts for every block of ``block_turns`` turns: ``<id_col>, block, turns, ..., edits``.

    ``edits`` lists in order what happened: ``K`` keep, ``R`` new role, ``I`` inserted, ``D`` deleted
    (``times`` copies), each with its role and text.  Messages are taken by turn (null first), then role,
    then text; null roles and texts count as one space.  A role is judged by its first letter.  Blocks
    of a conversation follow one another by number; without messages there are none.  Other columns are ignored.
    """
    turn = F.col(turn_col).cast("long")
    rows = messages.select(F.col(id_col).alias("conv"), turn.alias("turn"),
                           F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
                           F.coalesce(F.col(text_col), F.lit(" ")).alias("text"))
    block = F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-(1 << 62))).alias("block")
    # Copies in one turn are counted before they could gather in one block.
    unique = rows.groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))
    blocks = stored(unique.groupBy("conv", block).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copies"))).alias("messages")), "conversations")
    several = blocks.groupBy("conv").agg(F.count("*").alias("n")).where("n > 1").select("conv")
    if several.isEmpty():
        found = _map_rows(blocks, _whole, BLOCK, ("conv", "block"))
    else:
        short, long = (blocks.join(several, "conv", how) for how in ("left_anti", "left_semi"))
        found = _map_rows(short, _whole, BLOCK, ("conv", "block")).unionByName(_split_conversations(long))
    return found.withColumnRenamed("conv", id_col)


def conversation_reports(repaired: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for every id in ``conversations``: faults, cost, the edits' initials and a digest of the repaired text.

    A conversation without messages has zeros, an empty audit and the digest of an empty text.
    """
    kept = F.filter("edits", lambda e: e["edit"] != "D")
    block = repaired.select(
        id_col, "turns", "first_turn", "last_turn", "blank", "duplicate", "truncated", "illegal", "cost",
        F.struct("block", "first_role", "last_role",
                 F.array_join(F.transform("edits", lambda e: F.repeat(e["edit"], e["times"].cast("int"))), "").alias("audit"),
                 F.transform(kept, lambda e: F.concat(e["role"], F.lit(":"), e["text"])).alias("lines")).alias("part"))
    listed = conversations.select(id_col).distinct()

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    each = block.unionByName(listed, allowMissingColumns=True).groupBy(id_col).agg(
        F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[total(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.sort_array(F.collect_list("part")).alias("parts"))
    # Roles must also follow one another where a block meets the next.
    pairs = F.zip_with(F.slice("parts", 1, F.greatest(F.size("parts") - 1, F.lit(0))),
                       F.slice("parts", 2, F.size("parts")), lambda a, b: F.concat(a["last_role"], b["first_role"]))
    across = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))
    return each.select(
        id_col, "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + across).alias("illegal"), "cost",
        F.array_join("parts.audit", "").alias("audit"),
        F.sha2(F.array_join(F.flatten("parts.lines"), "\n"), 256).alias("repaired_sha256"))
