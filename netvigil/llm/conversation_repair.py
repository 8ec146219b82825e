"""Repairing conversations whose messages are missing, repeated, cut off or out of turn.

A sound conversation is empty, or an optional system message followed by one or
more pairs of a user and an assistant message. Every message becomes one symbol
(its role and its fault), and the cheapest edits come from dynamic programming
over the symbols. Equal neighbours form runs; a run of any length is advanced
through cached binary powers of its min-plus transition, and its edits are
unrolled the same way, so long monotonous conversations cost little.

Conversations are worked on in blocks of turns. Only the symbols and the edits of
a conversation, one character per message, ever meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from netvigil.session import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK_TURNS = 256
_SPACE = " \t\n\x0b\f\r"
#: A symbol is a role initial ("?" for others) and a fault, written as one letter from "a".
ROLES, FAULTS = "sua?", ".bdt"

_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)  # what the repaired conversation ends with so far
_FILL = (_USER, _USER, _ASSISTANT, _USER)  # the only role that an insertion or a new role can add
_KEEP = {"s": {_EMPTY: _SYSTEM}, "u": {_EMPTY: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}, "?": {}}
_END = (0, 2 * INSERT, INSERT, 0)  # the cost of completing the conversation from each state
_NEVER = 10**9
_INITIAL = "-sua"


def _symbol(role: str, fault: str) -> str:
    return chr(ord("a") + ROLES.index(role) * len(FAULTS) + FAULTS.index(fault))


def _parts(symbol: str) -> tuple[str, str]:
    role, fault = divmod(ord(symbol) - ord("a"), len(FAULTS))
    return ROLES[role], FAULTS[fault]


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(initial, cost, next state) of the edits that deal with a message, in the order of their initials."""
    role, fault = _parts(symbol)
    edits = [("D", DELETE, state)]
    if fault in ".t":
        extra = TRUNCATED if fault == "t" else 0
        if state in _KEEP[role]:
            edits.append(("K", extra, _KEEP[role][state]))
        edits.append(("R", REROLE + extra, _FILL[state]))
    return edits


@lru_cache(None)
def _power(symbol: str, k: int) -> tuple[tuple[int, ...], ...]:
    """Cheapest costs from state to state over 2**k equal messages, insertions before each included."""
    states = range(4)
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in states) for b in states) for a in states)
    costs = [[_NEVER] * 4 for _ in states]
    for state in states:
        at, paid = state, 0
        for _ in range(3):
            for _, cost, after in _edits(symbol, at):
                costs[state][after] = min(costs[state][after], paid + cost)
            at, paid = _FILL[at], paid + INSERT
    return tuple(map(tuple, costs))


@lru_cache(100_000)
def _before(symbol: str, k: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost to the end from each state before 2**k messages, given that after them."""
    return tuple(min(cost + rest for cost, rest in zip(row, after, strict=True)) for row in _power(symbol, k))


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs relative to the cheapest state, which alone decide the edits; they take few values."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(100_000)
def _unroll(symbol: str, k: int, state: int, after: tuple[int, ...]) -> tuple[str, str, int]:
    """The edits of 2**k messages, the role initials that they leave, and the state reached.

    Among equally cheap edits the initial that sorts first is taken.
    """
    if k:
        edits, roles, state = _unroll(symbol, k - 1, state, _level(_before(symbol, k - 1, after)))
        more, left, state = _unroll(symbol, k - 1, state, after)
        return edits + more, roles + left, state
    before, edits, roles = _before(symbol, 0, after), "", ""
    while True:
        choices = _edits(symbol, state)
        choices.insert(1, ("I", INSERT, _FILL[state]))
        for initial, cost, reached in choices:
            if cost + (before if initial == "I" else after)[reached] == before[state]:
                break
        edits, state = edits + initial, reached
        roles += "-" if initial == "D" else _INITIAL[state]
        if initial != "I":
            return edits, roles, state


def plan_edits(blocks: list[str]) -> tuple[int, list[str], list[str]]:
    """The cost of the cheapest repair, and for each block of symbols its edits and the roles they leave."""
    steps = []
    for number, block in enumerate(blocks):
        for symbol, run in groupby(block):
            size = sum(1 for _ in run)
            steps += [(number, symbol, k) for k in range(size.bit_length()) if size >> k & 1]
    costs, total, afters = _END, 0, []
    for _, symbol, k in reversed(steps):
        afters.append(costs)
        costs = _before(symbol, k, costs)
        total, costs = total + min(costs), _level(costs)
    total += costs[_EMPTY]
    state, edits, roles = _EMPTY, [[] for _ in blocks], [[] for _ in blocks]
    for (number, symbol, k), after in zip(steps, reversed(afters), strict=True):
        made, left, state = _unroll(symbol, k, state, after)
        edits[number].append(made)
        roles[number].append(left)
    while state not in (_EMPTY, _ASSISTANT):
        state = _FILL[state]
        edits[-1].append("I")
        roles[-1].append(_INITIAL[state])
    return total, ["".join(x) for x in edits], ["".join(x) for x in roles]


def _judge(conversations: pd.Series) -> pd.DataFrame:
    out = []
    for blocks in conversations:
        symbols = [_parts(s) for block in blocks for s in block]
        faults = [fault for _, fault in symbols]
        illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(symbols, symbols[1:], strict=False))
        out.append((*(faults.count(x) for x in "bdt"), illegal, *plan_edits(list(blocks))))
    return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "edits", "roles"])


class ConversationRepair:
    """The faults of all conversations of a table, their cheapest repair, and the repaired messages.

    ``messages`` has conv_id, turn, role and text; other columns are ignored. Rows
    are taken by turn (nulls first), then role and text. A null role or text
    counts as empty. Rows without a conv_id belong to no conversation.
    """

    def __init__(self, messages: DataFrame):
        block = F.floor(F.col("turn") / BLOCK_TURNS)
        rows = messages.where("conv_id is not null").select(
            "conv_id", F.coalesce(block, F.lit(-(2**62))).alias("block"), F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )
        order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
        #: Every message with its place: the block of turns and the seat within it.
        self.seated = stored(rows.withColumn("seat", F.row_number().over(order)), "messages")
        self.report, self._plan = self._repair()

    def _repair(self) -> tuple[DataFrame, DataFrame]:
        words = F.trim("text", F.lit(_SPACE))
        rows = self.seated.select(
            "conv_id", "block", "seat", "turn", F.substring("role", 1, 1).alias("role"),
            F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))).alias("said"),
            (words == "").alias("blank"), (~F.substring(words, -1, 1).isin(".", "!", "?")).alias("truncated"),
        )
        said = rows.groupBy("conv_id", "said").agg(F.min(F.struct("block", "seat")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        fault = (
            F.when(F.col("blank"), F.lit(1)).when(F.struct("block", "seat") > F.col("first"), F.lit(2)).when(F.col("truncated"), F.lit(3)).otherwise(F.lit(0))
        )
        role = F.when(F.col("role").isin(*ROLES[:3]), F.instr(F.lit(ROLES), F.col("role")) - 1).otherwise(F.lit(3))
        symbols = rows.join(said, ["conv_id", "said"], "left").select("conv_id", "block", "seat", "turn", F.char(ord("a") + role * len(FAULTS) + fault).alias("symbol"))
        blocks = symbols.groupBy("conv_id", "block").agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("seat", "symbol"))), lambda x: x.symbol), "").alias("symbols"),
            F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
        )
        judged = F.pandas_udf(_judge, "blank long, duplicate long, truncated long, illegal long, cost long, edits array<string>, roles array<string>")
        whole = blocks.groupBy("conv_id").agg(
            F.sort_array(F.collect_list(F.struct("block", "symbols"))).alias("blocks"),
            F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        )
        plan = stored(whole.select("conv_id", "gaps", F.col("blocks.block").alias("block"), judged("blocks.symbols").alias("j")).select("conv_id", "gaps", "block", "j.*"), "repairs")
        report = plan.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("edits", "").alias("audit"))
        return report, plan

    def messages(self) -> DataFrame:
        """The repaired messages: conv_id, block, step, edit, role and text, in order of block and step.

        An inserted message has an empty text; one with a new role keeps its text.
        """
        steps = self._plan.select("conv_id", F.explode(F.arrays_zip("block", "edits", "roles")).alias("b")).select("conv_id", "b.*")
        steps = steps.select("conv_id", "block", "edits", "roles", F.explode(F.sequence(F.lit(1), F.length("edits"))).alias("step")).where("edits <> ''")
        edit, left = F.expr("substring(edits, step, 1)"), F.expr("substring(roles, step, 1)")
        seat = F.length(F.translate(F.expr("substring(edits, 1, step)"), "I", ""))
        steps = steps.select("conv_id", "block", "step", edit.alias("edit"), F.when(left == "a", "assistant").otherwise("user").alias("new_role"), F.when(edit != "I", seat).alias("seat"))
        kept = steps.where("edit <> 'D'").join(self.seated, ["conv_id", "block", "seat"], "left")
        return kept.select("conv_id", "block", "step", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per conversation from rows sorted by conversation, read once and not kept."""
    current, digest = None, None
    for batch in batches:
        ids, hashes = [], []
        for conv_id, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if digest is not None and conv_id == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    ids.append(current)
                    hashes.append(digest.hexdigest())
                current, digest = conv_id, hashlib.sha256()
            digest.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(hashes, pa.string())], ["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field(0).type), pa.array([digest.hexdigest()], pa.string())], ["conv_id", "sha256"])


def conversation_digests(messages: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation: its ``role:text`` messages joined by line feeds."""
    kind = messages.schema["conv_id"].dataType.simpleString()
    lines = messages.repartition("conv_id").sortWithinPartitions("conv_id", "block", "step").select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(_digests, f"conv_id {kind}, sha256 string")
