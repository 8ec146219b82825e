"""Repair of made-up conversations, compared with a search over all edits."""

import hashlib
import random
from functools import lru_cache

import pytest

from netvigil.llm import conversation_repair as repair

CHATS = "conv_id long, turn long, role string, text string, block string, seat int"
SPACE = " \t\n\x0b\f\r"


def faults_by_hand(rows):
    """Rows of one conversation in order, with each row's fault."""
    seen, out = set(), []
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or "")):
        role, text = role or "", text or ""
        words = text.strip(SPACE)
        fault = "b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "."
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest_by_hand(rows):
    """The cost, edits and messages of the cheapest repair, by trying every edit at every place."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def add(cost, initial, i, last, inserted, message):
            rest = best(i, last, inserted)
            if rest:
                options.append((cost + rest[0], initial + rest[1], message + rest[2]))

        new = {"u": "user", "a": "assistant"}
        if inserted < 3:
            for r in set(follows[last]) & set(new):
                add(3, "I", i, r, inserted + 1, (f"{new[r]}:",))
        if i < len(rows):
            role, text, fault = rows[i]
            add(4, "D", i + 1, last, 0, ())
            if fault in ".t":
                extra = 3 * (fault == "t")
                if role[:1] and role[:1] in follows[last]:
                    add(extra, "K", i + 1, role[:1], 0, (f"{role}:{text}",))
                for r in set(follows[last]) & set(new):
                    add(3 + extra, "R", i + 1, r, 0, (f"{new[r]}:{text}",))
        return min(options) if options else None

    return best(0, "", 0)


def check(spark, chats):
    found = repair.ConversationRepair(spark.createDataFrame([(*row, "x", 1) for row in chats], CHATS))
    reports = {r.conv_id: r for r in found.report.collect()}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(found.messages()).collect()}
    assert set(reports) == {c for c, *_ in chats if c is not None}
    for conv_id, got in reports.items():
        own = [row[1:] for row in chats if row[0] == conv_id]
        rows = faults_by_hand(own)
        cost, audit, messages = cheapest_by_hand(tuple(rows))
        turns = {t for t, *_ in own if t is not None}
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
        counts = [sum(fault == x for *_, fault in rows) for x in "bdt"]
        expected = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit)
        assert tuple(got)[1:] == expected
        assert digests.get(conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(messages).encode()).hexdigest()


def test_repairs_match_a_search_over_all_edits(spark):
    # Made-up chats with every kind of damage, nulls and repeated rows.
    draw = random.Random(5)
    chats = [
        (conv, draw.choice([*range(6), None, 700]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), draw.choice(["Yes.", "No!", "cut of", "", None, " \t", "So? ", "a\x0b.\x0c", "é。"]))
        for conv in range(150)
        for _ in range(draw.randint(1, 9))
    ]
    check(spark, [*chats, (None, 1, "user", "Lost.")])


def test_long_and_monotonous_conversations(spark):
    # Made-up chats over several blocks: one in which only the user speaks, one without any text, one that is sound.
    chats = [(1, 20 * i, "user", f"Hello {i}.") for i in range(80)] + [(2, 20 * i, "assistant", "") for i in range(80)]
    check(spark, chats + [(3, 20 * i, "user" if i % 2 else "assistant", f"Well, {i}!") for i in range(1, 81)])


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 4097])
def test_a_run_costs_the_same_as_its_messages_one_by_one(size):
    for role in repair.ROLES:
        for fault in repair.FAULTS:
            symbol = repair._symbol(role, fault)
            cost, edits, _ = repair.plan_edits([symbol * size])
            costs = repair._END
            for _ in range(size):
                costs = repair._before(symbol, 0, costs)
            assert cost == costs[0]
            assert len(edits[0].replace("I", "")) == size


def test_no_messages(spark):
    found = repair.ConversationRepair(spark.createDataFrame([], CHATS))
    assert found.report.count() == 0 and repair.conversation_digests(found.messages()).count() == 0
