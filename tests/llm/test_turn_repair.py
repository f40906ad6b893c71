"""Repair of conversations against a search through all edits. All chats are made up for the tests."""

import hashlib
from functools import lru_cache

import numpy as np
import pytest
from corpus import rows_of

from tillroll.llm.turn_repair import repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, segment string, edit int"
NEXT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
SPACES = " \t\n\x0b\x0c\r"


def chats(spark):
    """Made-up conversations with blank, repeated and cut-off turns, and roles out of order."""
    rng, rows = np.random.default_rng(5), []
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", "Sure.\n", "One. Two", "Well.", "Go on.", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    for conv in range(60):
        for turn in range(rng.integers(1, 13)):
            text = texts[rng.integers(0, len(texts))]
            text = f"{conv % 7}{turn}{text}" if text and rng.random() < 0.7 else text
            rows.append((conv, int(turn + turn // 5) if rng.random() < 0.95 else None, roles[rng.integers(0, len(roles))], text, "x", 1))
    rows += rows[:9] + [(None, 0, "user", "Hello.", None, None), (99, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def cheapest(rows):
    """Cost and letters of the cheapest edits, the least letters among equals; by trying all."""

    @lru_cache(None)
    def go(i, state, inserted):
        found = [(0, "", ())] if i == len(rows) and state in (0, 3) else []
        role = "assistant" if state == 2 else "user"
        to = NEXT[role[0], state]
        if inserted < 3:
            cost, letters, lines = go(i, to, inserted + 1)
            found.append((cost + 5, "I" + letters, (f"{role}:", *lines)))
        if i < len(rows):
            own, text, fault = rows[i]
            cost, letters, lines = go(i + 1, state, 0)
            found.append((cost + 2, "D" + letters, lines))
            extra = 5 * (fault == "truncated")
            if fault in (None, "truncated"):
                if (own[:1], state) in NEXT:
                    cost, letters, lines = go(i + 1, NEXT[own[:1], state], 0)
                    found.append((cost + extra, "K" + letters, (f"{own}:{text}", *lines)))
                cost, letters, lines = go(i + 1, to, 0)
                found.append((cost + extra + 1, "R" + letters, (f"{role}:{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    return go(0, 0, 0)


@pytest.mark.parametrize("segment", [4096, 4, 1])
def test_repairs_equal_a_search_through_all_edits(spark, segment):
    frame, want = chats(spark), {}
    for conv in {r["conv_id"] for r in rows_of(frame)}:
        rows = [(r["turn"], r["role"] or "", r["text"] or "") for r in rows_of(frame) if r["conv_id"] == conv]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
        seen, judged = set(), []
        for _, role, text in rows:
            bare = text.rstrip(SPACES)
            fault = "duplicate" if (role, text) in seen else "truncated" if bare[-1:] not in (".", "!", "?") else None
            judged.append((role, text, "blank" if not bare else fault))
            seen.add((role, text))
        cost, letters, lines = cheapest(tuple(judged))
        turns = {r[0] for r in rows if r[0] is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        counts = [sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        want[conv] = (gaps, *counts, illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    found = repair_report(repair_turns(frame, segment), frame)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == want


def test_edits_give_back_the_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "cut o")]
    found = repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("position", "step")
    got = [(r["edit"], r["role"], r["text"], r["cost"], r["fault"]) for r in rows_of(found)]
    assert got == [("K", "user", "Hi.", 0, None), ("R", "assistant", "Hello there.", 1, None), ("D", None, None, 2, "truncated")]


def test_conversations_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    named = spark.createDataFrame([(4,)], "conv_id long")
    assert repair_turns(empty).count() == 0
    assert [tuple(r) for r in repair_report(repair_turns(empty), named).collect()] == [(4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
