"""Conversation repair compared with a search over all edits."""

import hashlib
import random
import re
from functools import cache

from ledgerflow.llm import repair
from ledgerflow.llm.repair import EditPaths, audit_conversations, repair_conversations, repaired_digests

GRAMMAR = re.compile("(s?(ua)+)?")
ENDING = re.compile("s(ua)+|a?(ua)*")


def plain_audit(rows):
    """The cheapest edits of rows (role, text), ties to the least string, by trying every sequence of edits."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @cache
    def rest(at, inserted):
        """All ways to go on that can win: (cost, edits, roles)."""
        found = [(0, "", "")] if at == len(rows) else []
        if inserted < 3:
            for role in "ua":
                found += [(cost + 3, "I" + edits, role + roles) for cost, edits, roles in rest(at, inserted + 1)]
        if at < len(rows):
            extra = 3 * (faults[at] == "truncated")
            ways = [(4, "D", "")]
            if faults[at] not in ("blank", "duplicate"):
                ways += [(extra, "K", rows[at][0][:1] or "-"), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
            for cost, edit, role in ways:
                found += [(cost + c, edit + e, role + r) for c, e, r in rest(at + 1, 0)]
        # Of ways with the same roles only the cheapest, first string matters, and none that no valid roles end with.
        best = {}
        for way in sorted(found):
            if ENDING.fullmatch(way[2]):
                best.setdefault(way[2], way)
        return tuple(best.values())

    cost, edits, _ = min(way for way in rest(0, 0) if GRAMMAR.fullmatch(way[2]))
    return cost, edits, [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]


def made_conversations():
    # Invented turns: few texts, so that they repeat, and every kind of role.
    draw = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Hi.", "Yes!", "cut off", " \n", "Why?", "Well. ", "also cut"]
    return {conv: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 5))] for conv in range(250)}


def test_edits_match_a_search_over_all(spark):
    made = made_conversations()
    frame = spark.createDataFrame([(c, 2 * i, *row, 1) for c, rows in made.items() for i, row in enumerate(rows)], "conv_id int, turn int, role string, text string, audit int")
    found = audit_conversations(frame)
    audits = {a.conv_id: a for a in found.collect()}
    assert audits.keys() == made.keys()
    repaired = repair_conversations(frame, found)
    turns = {}
    for row in sorted(repaired.collect()):
        turns.setdefault(row.conv_id, []).append(row)
    digests = dict(map(tuple, repaired_digests(repaired).collect()))
    for conv, rows in made.items():
        cost, edits, (blank, duplicate, truncated) = plain_audit(rows)
        got = audits[conv]
        assert (got.cost, got.audit, got.blank, got.duplicate, got.truncated) == (cost, edits, blank, duplicate, truncated), rows
        assert got.gaps == len(rows) - 1
        assert got.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:], strict=False))
        left = turns.get(conv, [])
        assert GRAMMAR.fullmatch("".join(row.role[0] for row in left)) and [row.turn for row in left] == list(range(len(left)))
        assert len(left) == sum(edit != "D" for edit in edits)
        want = "\n".join(f"{row.role}:{row.text}" for row in left)
        assert digests.get(conv, hashlib.sha256().hexdigest()) == hashlib.sha256(want.encode()).hexdigest()


def test_long_conversations_settle(monkeypatch):
    draw = random.Random(1)
    rows = [(i, draw.choice(["user", "assistant", "assistant", "system"]), draw.choice(["A.", "cut", ""]) + f" {i}.") for i in range(3000)]

    def audited():
        state = repair.Repair()
        for row in rows:
            state.add(*row)
        return state.result(), len(state.paths.edits)

    whole, held = audited()
    monkeypatch.setattr(repair, "HELD_EDITS", 100)
    settled, held_then = audited()
    assert settled == whole and held_then < held / 2


def test_equal_hashes_are_told_apart():
    paths = EditPaths()
    ends = []
    for text in ("KKDKKKR", "KKRKKKR", "KKDKKKK", "KKDK"):
        node = 0
        for edit in text:
            node = next((i for i in range(1, len(paths.edits)) if paths.back[i][0] == node and paths.edits[i] == edit), 0) or paths.add(node, edit)
        ends.append((text, node))
    for _ in range(2):
        assert all(paths.before(x, y) == (a < b) for a, x in ends for b, y in ends)
        paths.hashes = [7] * len(paths.hashes)


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 3, "assistant", "Ho."), (None, 1, "user", "x.")]
    frame = spark.createDataFrame(rows, schema)
    got = {a.conv_id: a for a in audit_conversations(frame).collect()}
    assert (got[1].gaps, got[1].blank, got[1].cost, got[1].audit) == (0, 1, 10, "DIKKI")
    assert got[None].audit == "KI"
    empty = frame.where("false")
    audits = audit_conversations(empty)
    assert audits.count() == 0 and repair_conversations(empty, audits).count() == 0
