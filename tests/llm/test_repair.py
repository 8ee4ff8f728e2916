"""Conversation repair against a search over all edits; all turns are made up for the tests."""

import heapq
import random
import re

import pytest

from stockflow.llm import jobs, repair

SCHEMA = "conv_id long, turn long, role string, text string"
LEGAL = re.compile("(s?(ua)+)?")


def cheapest(kinds):
    """Least cost and audit by trying all edits of all turns, cheapest first."""
    queue = [(0, "", 0, "")]
    best = None
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if best and cost > best[0]:
            return best
        if not any(LEGAL.fullmatch(roles + rest) for rest in ("", "a", "ua", "u")) and roles != "s":
            continue
        if at == len(kinds) and LEGAL.fullmatch(roles) and (best is None or (cost, audit) < best):
            best = cost, audit
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role))
        if at < len(kinds):
            kind = kinds[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if kind != "-":
                extra = kind.isupper()
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + kind.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, roles + role))
    return best


def test_repairs_are_the_cheapest_ones():
    rng = random.Random(3)
    for _ in range(150):
        kinds = "".join(rng.choice("suaxUA-ua") for _ in range(rng.randrange(6)))
        want = cheapest(kinds)
        assert repair.best_repair(repair.parsed(kinds)) == want, kinds
        for cut in range(len(kinds)):
            halves = [repair.parsed(kinds[:cut]), repair.parsed(kinds[cut:])]
            assert repair.best_repair(repair.combined(halves)) == want, kinds
        edits, state = repair.applied(kinds, want[1], repair.START)
        roles = "".join("".join(r[0] for r in inserted) + ("" if role is None else role[:1] or kind.lower())
                        for (inserted, role), kind in zip(edits, kinds + "-"))
        assert LEGAL.fullmatch(roles) and state in repair.ENDS


@pytest.mark.parametrize("bits", [10, 1])
def test_conversations_are_repaired_in_pieces_or_whole(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "PIECE_BITS", bits)
    turns = [(1, 0, "system", "Be good."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
             (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 4, "assistant", "Three"),
             (3, None, None, "a."), (3, 5, "assistant", None), (4, 0, "user", "x."), (4, 0, "user", "x."),
             (None, 1, "user", "a."), (None, 2, "assistant", "b."), (6, 0, "user", " \n")]
    frame = spark.createDataFrame(turns, SCHEMA)
    report, repaired = repair.repair(frame)
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
             for r in report.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 0, 1, 1, 3, "KIKK"), 3: (0, 1, 0, 0, 1, 6, "DD"),
                     4: (0, 0, 1, 0, 1, 5, "KDI"), None: (0, 0, 0, 0, 0, 0, "KK"), 6: (0, 1, 0, 0, 0, 3, "D")}
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.place, r.step)):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert lines == {1: [(r, t) for _, _, r, t in turns[:3]],
                     2: [("user", "One?"), ("assistant", ""), ("user", "Two?"), ("assistant", "Three")],
                     4: [("user", "x."), ("assistant", "")], None: [("user", "a."), ("assistant", "b.")]}


def test_conversations_without_turns_are_reported(spark):
    empty = spark.createDataFrame([], SCHEMA + ", place int, cost string")
    ids = spark.createDataFrame([(5,), (None,)], "conv_id long")
    rows = jobs.repaired_conversations(empty, ids).collect()
    assert {r.conv_id for r in rows} == {5, None} and {(r.cost, r.audit, r.gaps) for r in rows} == {(0, "", 0)}
    assert jobs.repaired_conversations(empty, ids.limit(0)).count() == 0


def test_one_long_conversation(spark):
    """Pieces of a long conversation are parsed apart and give the repair of the whole."""
    turns = [(1, i, "user" if i % 2 == 0 or i % 97 == 0 else "assistant", f"Turn {i}.") for i in range(5000)]
    report, repaired = repair.repair(spark.createDataFrame(turns, SCHEMA))
    kinds = "".join(role[0] for _, _, role, _ in turns)
    row = report.first()
    assert (row.cost, row.audit) == repair.best_repair(repair.parsed(kinds))
    roles = "".join(r.role[0] for r in sorted(repaired.collect(), key=lambda r: (r.place, r.step)))
    assert LEGAL.fullmatch(roles)
