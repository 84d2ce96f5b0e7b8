"""Conversation repair against a search through all repairs."""

from __future__ import annotations

import hashlib
import random

import pytest

from recordflow.llm import conversations
from recordflow.llm.conversations import Audits, Repair, fault_of, repair_report, repaired_turns

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def all_repairs(rows: list[tuple], end: str = "", inserted: int = 0):
    """Every repair of ``rows`` (role, text, fault) as (cost, audit, lines), with up to two inserts in a row."""
    if not rows and end in ("", "a"):
        yield 0, "", ()
    role = NEXT[end]
    if inserted < 2:
        for cost, audit, lines in all_repairs(rows, role[0], inserted + 1):
            yield cost + 5, "I" + audit, (f"{role}:", *lines)
    if rows:
        (old, text, fault), rest = rows[0], rows[1:]
        edits = [("D", None, 2)]
        if fault not in ("blank", "duplicate"):
            stays = 5 if fault == "truncated" else 0
            edits.append(("R", role, 1 + stays))
            if old[:1] == role[0] or old[:1] == "s" and not end:
                edits.append(("K", old, stays))
        for edit, new, price in edits:
            for cost, audit, lines in all_repairs(rest, new[0] if new else end):
                yield cost + price, edit + audit, (f"{new}:{text}", *lines) if new else lines


def with_faults(rows: list[tuple[str, str]]) -> list[tuple]:
    return [(*row, fault_of(row[1], row in rows[:i])) for i, row in enumerate(rows)]


def repaired(rows: list[tuple]) -> tuple:
    edits: list[tuple] = []
    repair = Repair(lambda *edit: edits.append(edit))
    for row in rows:
        repair.add(*row)
    cost = repair.finish()
    return cost, "".join(e[0] for e in edits), tuple(f"{e[1]}:{e[2]}" for e in edits if e[1] is not None)


def test_no_repair_is_cheaper_and_no_equal_one_comes_before():
    chosen = random.Random(1)
    for _ in range(250):
        roles = chosen.choice([["user", "assistant"], ["user", "assistant", "system", "tool", " ", ""]])
        rows = with_faults([(chosen.choice(roles), chosen.choice(["a.", "b!", "c", "", " ", "d?", "e."]))
                            for _ in range(chosen.randrange(5))])
        assert repaired(rows) == min(all_repairs(rows)), rows


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 3])  # with 3, hashes of different audits are often equal
def test_settling_early_and_equal_hashes_change_nothing(monkeypatch, prime):
    chosen = random.Random(2)
    cases = [with_faults([(chosen.choice(roles), chosen.choice(["a", "b", ""]) + f"{i % 9}" * chosen.randrange(2) + end)
                          for i, end in enumerate(chosen.choices(["." , "", "?"], [8, 1, 1], k=150))])
             for roles in (["user", "assistant"], ["tool"], ["system", "user", "assistant", "tool"]) for _ in range(9)]
    whole = [repaired(rows) for rows in cases]
    monkeypatch.setattr(conversations, "OPEN_EDITS", 8)
    monkeypatch.setattr(conversations, "PRIME", prime)
    assert [repaired(rows) for rows in cases] == whole


def test_audits_compare_as_text():
    chosen, audits, texts = random.Random(4), Audits(), [""]
    for _ in range(400):
        node, edit = chosen.randrange(max(0, len(texts) - 30), len(texts)), chosen.choice("DIKR")
        assert audits.add(node, edit) == len(texts)
        texts.append(texts[node] + edit)
    for _ in range(3_000):
        a, b = chosen.randrange(len(texts)), chosen.randrange(len(texts))
        if texts[a] != texts[b]:
            assert audits.precedes(a, b) == (texts[a] < texts[b])


def test_report_and_turns_of_odd_conversations(spark):
    # Made-up turns: null ids, turns, roles and texts, repeated rows, missing and unordered turns.
    rows = [(1, 0, "user", "Hi."), (1, 4, "assistant", "Yes!"), (1, 4, "assistant", "Yes!"),
            (2, None, None, "x."), (2, None, "assistant", None), (None, 3, "user", "a."), (None, 1, "system", "b."),
            (4, 2, "assistant", "cut off")]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows],
                                  "conv_id bigint, turn bigint, role string, text string, repeated string, place int")
    ids = spark.createDataFrame([(1,), (7,), (7,)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (3, 0, 1, 0, 1, 2, "KKD", digest("user:Hi.", "assistant:Yes!")),
        2: (0, 1, 0, 0, 1, 4, "DD", digest()),
        None: (1, 0, 0, 0, 0, 2, "RR", digest("user:b.", "assistant:a.")),
        4: (0, 0, 0, 1, 0, 2, "D", digest()),
        7: (0, 0, 0, 0, 0, 0, "", digest())}
    assert [tuple(r) for r in repaired_turns(table.where("conv_id = 1")).collect()] == [
        (1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Yes!")]
    assert repair_report(table.limit(0)).collect() == repaired_turns(table.limit(0)).collect() == []
