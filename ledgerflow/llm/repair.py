"""Repairing the structure of conversations with the cheapest edits.

A conversation should be an optional system turn followed by pairs of a user
and an assistant turn. Turn by turn, the cheapest edits that lead to each role
are kept as linked nodes that share their beginnings. Of equally cheap edits
the first in alphabetical order win; they are compared at the first edit in
which they differ, found by jumps over ancestors whose rolling hashes are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
# What may follow the last role (none at the start), and after which a conversation may end.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
MODULUS = (1 << 61) - 1
# Edits held for a conversation before those that are settled are put aside.
HELD_EDITS = 50_000


class EditPaths:
    """Strings of edits as linked nodes; a node is its parent's string and one edit more."""

    def __init__(self) -> None:
        self.edits, self.depths, self.hashes = [""], [0], [0]
        # The ancestors of each node 1, 2, 4, ... steps back.
        self.back: list[list[int]] = [[]]

    def add(self, parent: int, edit: str) -> int:
        back = [parent]
        while len(self.back[back[-1]]) >= len(back):
            back.append(self.back[back[-1]][len(back) - 1])
        self.edits.append(edit)
        self.depths.append(self.depths[parent] + 1)
        self.hashes.append((self.hashes[parent] * 1_000_003 + ord(edit)) % MODULUS)
        self.back.append(back)
        return len(self.edits) - 1

    def ancestor(self, node: int, steps: int) -> int:
        while steps:
            jump = steps.bit_length() - 1
            node, steps = self.back[node][jump], steps - (1 << jump)
        return node

    def parted(self, a: int, b: int, names) -> tuple[int, int]:
        """The first nodes on the way to ``a`` and ``b``, which are equally deep, whose ``names`` differ."""
        for jump in reversed(range(len(self.back[a]))):
            if jump < len(self.back[a]) and names[self.back[a][jump]] != names[self.back[b][jump]]:
                a, b = self.back[a][jump], self.back[b][jump]
        return a, b

    def before(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``."""
        shared = min(self.depths[a], self.depths[b])
        x, y = (self.ancestor(node, self.depths[node] - shared) for node in (a, b))
        if x == y:
            return self.depths[a] < self.depths[b]
        x, y = self.parted(x, y, self.hashes)
        # Equal beginnings are one node; two nodes here mean that different edits have the same hash.
        if self.back[x][0] != self.back[y][0]:
            x, y = self.parted(x, y, range(len(self.edits)))
        return self.edits[x] < self.edits[y]

    def string(self, node: int, above: int = 0) -> str:
        """The edits from below the ancestor ``above`` to ``node``."""
        edits = []
        while node != above:
            edits.append(self.edits[node])
            node = self.back[node][0]
        return "".join(reversed(edits))

    def settle(self, nodes: list[int]) -> tuple[str, EditPaths, list[int]]:
        """The edits that all ``nodes`` begin with, and the nodes in new paths that start behind them."""
        level = min(self.depths[node] for node in nodes)
        meeting = {self.ancestor(node, self.depths[node] - level) for node in nodes}
        while len(meeting) > 1:
            meeting = {self.back[node][0] for node in meeting}
        (top,) = meeting
        used = set()
        for node in nodes:
            while node != top and node not in used:
                used.add(node)
                node = self.back[node][0]
        rest, places = EditPaths(), {top: 0}
        for node in sorted(used):
            places[node] = rest.add(places[self.back[node][0]], self.edits[node])
        return self.string(top), rest, [places[node] for node in nodes]


class Repair:
    """The faults of a conversation and its cheapest edits, from its turns in order."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.least = self.greatest = self.last_turn = None
        self.turns = 0
        self.seen: set[bytes] = set()
        self.last_role: str | None = None
        self.settled, self.paths, self.limit = "", EditPaths(), HELD_EDITS
        self.best: dict[str, tuple[int, int]] = {"": (0, 0)}
        self.insert()

    def offer(self, best: dict, role: str, cost: int, parent: int, edit: str) -> bool:
        """Take an edit that leads to ``role`` if it is the cheapest so far."""
        if role in best and best[role][0] < cost:
            return False
        node = self.paths.add(parent, edit)
        if role in best and best[role][0] == cost and not self.paths.before(node, best[role][1]):
            return False
        best[role] = cost, node
        return True

    def insert(self) -> None:
        """Consider inserted turns, until none is cheaper."""
        again = True
        while again:
            again = False
            for last, (cost, node) in list(self.best.items()):
                role = FOLLOWING[last][-1]
                again |= self.offer(self.best, role, cost + COSTS[INSERT], node, INSERT)

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.turns += turn != self.last_turn
            self.least = turn if self.least is None else self.least
            self.greatest = self.last_turn = turn
        if self.last_role is not None:
            self.illegal += self.last_role + role[:1] not in ("su", "ua", "au")
        self.last_role = role[:1]
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(SPACE)[-1:]
        blank, duplicate = not end, bool(end) and digest in self.seen
        truncated = bool(end) and not duplicate and end not in ".!?"
        self.seen.add(digest)
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        best: dict[str, tuple[int, int]] = {}
        for last, (cost, node) in self.best.items():
            self.offer(best, last, cost + COSTS[DELETE], node, DELETE)
            if not (blank or duplicate):
                cost += TRUNCATED_COST * truncated
                if role and role[0] in FOLLOWING[last]:
                    self.offer(best, role[0], cost, node, KEEP)
                self.offer(best, FOLLOWING[last][-1], cost + COSTS[REROLE], node, REROLE)
        self.best = best
        self.insert()
        if len(self.paths.edits) > self.limit:
            done, self.paths, nodes = self.paths.settle([node for _, node in self.best.values()])
            self.settled += done
            self.best = {role: (cost, node) for (role, (cost, _)), node in zip(self.best.items(), nodes, strict=True)}
            self.limit = max(HELD_EDITS, 2 * len(self.paths.edits))

    def result(self) -> tuple:
        """gaps, blank, duplicate, truncated, illegal, cost, audit."""
        ends = [self.best[role] for role in COMPLETE if role in self.best]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and self.paths.before(other, node):
                cost, node = other_cost, other
        gaps = 0 if self.least is None else self.greatest - self.least + 1 - self.turns
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, self.settled + self.paths.string(node)


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """The rows of each conversation together and by turn, null turns first, for a task to stream through."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; rows that share a turn number
    are ordered by role and text, null roles and texts are empty, and other
    columns are ignored. One row per conversation: conv_id, ``gaps`` (missing
    turn numbers), ``blank``, ``duplicate`` and ``truncated`` turns by their
    first fault, ``illegal`` (neighbouring roles that may not follow each other),
    ``cost`` and ``audit``, an initial per edit: Keep, Rerole, Delete, Insert.
    A task streams through its conversations; of one it holds a short digest
    per turn and the edits that are not settled yet (at worst some hundred
    bytes per turn), never the texts.
    """
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, *state.result()))
                    current, state = conv_id, Repair()
                state.add(turn, role or "", text or "")
            yield as_batch(done, kind)
            done = []
        if state is not None:
            yield as_batch([(current, *state.result())], kind)

    def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 8
        types = [kind, *[pa.int64()] * 6, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", *names, "audit"])

    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{name} long' for name in names)}, audit string"
    return in_order(turns.select("conv_id", "turn", "role", "text")).mapInArrow(audit, schema)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Carry out the edits that :func:`audit_conversations` found.

    Returns the repaired turns: conv_id, ``turn`` (from 0, without gaps), role
    and text. Inserted turns have an empty text. A conversation of which
    nothing is left has no row.
    """
    edits = audits.select(
        "conv_id",
        F.lit(0).alias("part"),
        F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit("").alias("role"),
        F.col("audit").alias("text"),
    )
    rows = edits.unionByName(turns.select("conv_id", F.lit(1).alias("part"), "turn", "role", "text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, ""
        for batch in batches:
            out = []
            for conv_id, part, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "role", "text")), strict=True):
                if part:
                    edit, at, role = audit[at], at + 1, role or ""
                    if edit == REROLE:
                        role = ROLES[FOLLOWING[last][-1]]
                    if edit != DELETE:
                        out.append((conv_id, place, role, text or ""))
                        place, last = place + 1, role[0]
                else:
                    audit, at, place, last = text, 0, 0, ""
                while audit[at : at + 1] == INSERT:
                    last = FOLLOWING[last][-1]
                    out.append((conv_id, place, ROLES[last], ""))
                    at, place = at + 1, place + 1
            columns = list(zip(*out, strict=True)) or [()] * 4
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "turn", "role", "text"]
            )

    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string"
    return in_order(rows, "part").mapInArrow(repair, schema)


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256: the digest of each conversation's ``role:text`` lines, streamed turn by turn."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    state.update(f"\n{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield as_batch(done, kind)
        if state is not None:
            yield as_batch([(current, state.hexdigest())], kind)

    def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*rows, strict=True) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])

    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    return in_order(repaired).mapInArrow(digest, schema)
