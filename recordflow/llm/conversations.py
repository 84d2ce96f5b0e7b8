"""Repair of damaged conversations by the cheapest edits, with an audit of them.

A whole conversation has the roles ``user`` and ``assistant`` in turn, ending with
``assistant``, after at most one ``system`` row.  Rows can be kept, given another of the two
roles or deleted, and empty rows inserted.  The audit of a repair is the list of its edits'
initials; among the cheapest repairs the one with the least audit is taken.

The rows of a conversation arrive in order.  After each, one cheapest repair is known for
every role that the next row may follow.  These repairs share their beginnings: an audit is
a node that names its last edit and its parent.  Nodes have ancestors at distances of
powers of two and a rolling hash, by which the first difference of two audits is found in a
few steps; equal hashes are verified.  As soon as all repairs agree on an edit it is
settled, and its row is passed on.  So a task holds only the rows whose edits are still open,
which are few, except in long stretches of rows with other roles than the three.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.columns import batch_of

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, TRUNCATED_STAYS = 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"
# What the rows so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ((NOTHING, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT))
INITIALS = {"s": ((NOTHING, SYSTEM),), "u": FOLLOWS[:3], "a": FOLLOWS[3:]}
PRIME, BASE = (1 << 61) - 1, 1_000_003
OPEN_EDITS = 4_096


class Audits:
    """Lists of edits that share their beginnings; node 0 is the empty list."""

    def __init__(self):
        self.edit, self.depth, self.hash, self.above = [""], [0], [0], [()]

    def add(self, node: int, edit: str) -> int:
        """The list of ``node`` with one more edit."""
        above = [node]
        while len(above) <= len(self.above[above[-1]]):
            above.append(self.above[above[-1]][len(above) - 1])
        self.edit.append(edit)
        self.depth.append(self.depth[node] + 1)
        self.hash.append((self.hash[node] * BASE + ord(edit)) % PRIME)
        self.above.append(above)
        return len(self.edit) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.above[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def precedes(self, a: int, b: int) -> bool:
        """Whether the edits of ``a`` come before those of ``b`` in the order of text."""
        depth = min(self.depth[a], self.depth[b])
        x, y, shorter = self.ancestor(a, depth), self.ancestor(b, depth), self.depth[a] < self.depth[b]
        if self.hash[x] != self.hash[y]:
            # Climb to the nodes just below the longest common beginning.
            for step in reversed(range(len(self.above[x]))):
                if step < len(self.above[x]) and self.hash[self.above[x][step]] != self.hash[self.above[y][step]]:
                    x, y = self.above[x][step], self.above[y][step]
        first = None
        while x != y:  # the lists meet at once, unless two hashes were equal by chance
            if self.edit[x] != self.edit[y]:
                first = self.edit[x] < self.edit[y]
            x, y = self.above[x][0], self.above[y][0]
        return shorter if first is None else first

    def path(self, node: int, top: int) -> list[int]:
        """The nodes from below ``top`` down to ``node``."""
        found = []
        while node != top:
            found.append(node)
            node = self.above[node][0]
        return found[::-1]


@cache
def edits_of(initial: str, truncated: bool, must_go: bool) -> list[tuple[int, int, int, str]]:
    """The edits of a row as (end before, end after, cost, edit)."""
    edits = [(end, end, DELETE, "D") for end in range(4)]
    if not must_go:
        stays = TRUNCATED_STAYS if truncated else 0
        kept = INITIALS.get(initial, ())
        edits += [(*ends, stays, "K") for ends in kept]
        edits += [(*ends, stays + REROLE, "R") for ends in FOLLOWS if ends not in kept]
    return edits


class Repair:
    """The cheapest repair of one conversation, whose rows are added in order.

    ``settle(edit, role, text)`` is called for every edit, in order, once it is certain;
    a deleted row has null as role and text.
    """

    def __init__(self, settle: Callable[[str, str | None, str | None], None]):
        self.settle, self.audits = settle, Audits()
        self.waiting: deque[list] = deque()  # rows whose edit is open: role, text, rows it stands for
        self.deleted, self.last, self.most = 0, "", OPEN_EDITS
        self.found = self._with_inserts([(0, 0), None, None, None])

    def _better(self, new: tuple[int, int], old: tuple[int, int] | None) -> bool:
        return old is None or new[0] < old[0] or new[0] == old[0] and self.audits.precedes(new[1], old[1])

    def _step(self, sources: list, targets: list, edits: Iterable[tuple[int, int, int, str]]) -> list:
        for before, after, cost, edit in edits:
            if sources[before]:
                total, old = sources[before][0] + cost, targets[after]
                if old is None or total <= old[0]:
                    new = (total, self.audits.add(sources[before][1], edit))
                    if self._better(new, old):
                        targets[after] = new
        return targets

    def _with_inserts(self, found: list) -> list:
        found = self._step(found, found, ((*ends, INSERT, "I") for ends in FOLLOWS))
        # Whatever follows, these cost more than going on from an assistant's row.
        if found[SYSTEM] and found[SYSTEM][0] > found[ASSISTANT][0]:
            found[SYSTEM] = None
        if found[NOTHING] and found[NOTHING][0] > found[ASSISTANT][0] + DELETE:
            found[NOTHING] = None
        return found

    def add(self, role: str, text: str, fault: str | None) -> None:
        must_go = fault in (BLANK, DUPLICATE)
        if must_go and self.waiting and self.waiting[-1][0] is None:
            # Deleted with the row before: that changes all repairs alike.
            self.waiting[-1][2] += 1
            self.deleted += 1
            return
        self.waiting.append([None, None, 1] if must_go else [role, text, 1])
        self.found = self._with_inserts(self._step(
            self.found, [None] * 4, edits_of(role[:1], fault == TRUNCATED, must_go)))
        if len(self.audits.edit) > self.most:
            self._settle_common()

    def _settle_common(self) -> None:
        """Settle the edits that all repairs share, and forget all nodes that none of them has."""
        audits, ends = self.audits, [f[1] for f in self.found if f]
        depth = min(audits.depth[e] for e in ends)
        common = {audits.ancestor(e, depth) for e in ends}
        while len(common) > 1:
            common = {audits.above[node][0] for node in common}
        top = common.pop()
        self._settle(audits.path(top, 0))
        self.audits, moved = Audits(), {top: 0}
        for node in sorted({n for e in ends for n in audits.path(e, top)}):
            moved[node] = self.audits.add(moved[audits.above[node][0]], audits.edit[node])
        self.found = [f and (f[0], moved[f[1]]) for f in self.found]
        self.most = max(OPEN_EDITS, 2 * len(moved))

    def _settle(self, nodes: list[int]) -> None:
        for node in nodes:
            edit = self.audits.edit[node]
            role, text, times = (None, "", 1) if edit == "I" else self.waiting.popleft()
            if edit == "D":
                for _ in range(times):
                    self.settle(edit, None, None)
                continue
            if edit != "K":
                role = "assistant" if self.last == "u" else "user"
            self.last = role[:1]
            self.settle(edit, role, text)

    def finish(self) -> int:
        """Settle the rest, and return the cost of all edits."""
        best, other = self.found[ASSISTANT], self.found[NOTHING]
        if other and self._better(other, best):
            best = other
        self._settle(self.audits.path(best[1], 0))
        return best[0] + DELETE * self.deleted


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a row."""
    end = text.rstrip(WHITE_SPACE)[-1:]
    return BLANK if not end else DUPLICATE if repeated else None if end in ".!?" else TRUNCATED


class Report:
    """Counts the faults of one conversation, and sums up its repair."""

    COLUMNS = {"conv_id": "bigint", "gaps": "bigint", BLANK: "bigint", DUPLICATE: "bigint", TRUNCATED: "bigint",
               "illegal": "bigint", "cost": "bigint", "audit": "string", "repaired_sha256": "string"}

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair = conv_id, Repair(self._settled)
        self.faults, self.illegal, self.turns = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, None: 0}, 0, 0
        self.first = self.turn = self.role = None
        self.audit, self.digest, self.lines = [], hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        if self.role is not None and self.role + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role, fault = role[:1], fault_of(text, repeated)
        self.faults[fault] += 1
        self.repair.add(role, text, fault)

    def _settled(self, edit: str, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        if role is not None:
            line = f"{role}:{text}" if not self.lines else f"\n{role}:{text}"
            self.digest.update(line.encode("utf-8", "replace"))
            self.lines += 1

    def values(self) -> tuple:
        cost = self.repair.finish()
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal,
                cost, "".join(self.audit), self.digest.hexdigest())


class Turns:
    """Lists the rows of one repaired conversation."""

    COLUMNS = {"conv_id": "bigint", "place": "bigint", "edit": "string", "role": "string", "text": "string"}

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair, self.place, self.rows = conv_id, Repair(self._settled), 0, []

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        self.repair.add(role, text, fault_of(text, repeated))

    def _settled(self, edit: str, role: str | None, text: str | None) -> None:
        if role is not None:
            self.rows.append((self.conv_id, self.place, edit, role, text))
            self.place += 1


def _in_order(rows: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """All rows of a conversation in one partition, in order, with ``repeated``.

    Conversations are sorted and read as a stream, so that the longest needs no more
    memory than others.
    """
    filled = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    if conversations is not None:
        filled = filled.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    turn = F.col("turn").asc_nulls_first()
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(turn)
    return (filled.repartition("conv_id").withColumn("repeated", F.row_number().over(alike) > 1)
            .sortWithinPartitions("conv_id", turn, "role", "text", "repeated")
            .select("conv_id", "turn", "role", "text", "repeated"))


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are taken by turn, null first, and rows of one turn by role and text.  Returns per
    conversation ``gaps`` (turns missing between the first and the last), the rows whose
    first fault is ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end), ``illegal`` (neighbours whose roles can't follow each
    other), the ``cost`` and ``audit`` of the repair, and ``repaired_sha256``, the digest of
    the repaired lines ``role:text``.

    ``conversations`` (``conv_id``) names conversations to report even if they have no rows:
    with zeros, an empty audit and the digest of nothing.  A null role or text counts as one
    space.  Rows with a null ``conv_id`` are one conversation.  An empty table gives an empty
    one.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, done = None, []
        for batch in batches:
            for conv_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conv_id != report.conv_id:
                    if report is not None:
                        done.append(report.values())
                    report = Report(conv_id)
                if role is not None:
                    report.add(turn, role, text, repeated)
            if done:
                yield batch_of(Report.COLUMNS, list(zip(*done)))
                done = []
        if report is not None:
            yield batch_of(Report.COLUMNS, [[v] for v in report.values()])

    return _in_order(rows, conversations).mapInArrow(run, ", ".join(f"{n} {t}" for n, t in Report.COLUMNS.items()))


def repaired_turns(rows: DataFrame) -> DataFrame:
    """The rows of all repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    ``edit`` is ``K`` for a row as it was, ``R`` for one with another role and ``I`` for an
    inserted one.  Input and odd cases are those of :func:`repair_report`; a conversation
    of which nothing is left gives no row.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns, done = None, []
        for batch in batches:
            for conv_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                if turns is None or conv_id != turns.conv_id:
                    if turns is not None:
                        turns.repair.finish()
                        done += turns.rows
                    turns = Turns(conv_id)
                turns.add(turn, role, text, repeated)
            done, turns.rows = done + turns.rows, []
            if done:
                yield batch_of(Turns.COLUMNS, list(zip(*done)))
                done = []
        if turns is not None:
            turns.repair.finish()
            if turns.rows:
                yield batch_of(Turns.COLUMNS, list(zip(*turns.rows)))

    return _in_order(rows, None).mapInArrow(run, ", ".join(f"{n} {t}" for n, t in Turns.COLUMNS.items()))
