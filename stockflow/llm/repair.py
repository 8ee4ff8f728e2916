"""Repair the turn order of damaged conversations at the least cost.

A legal conversation is an optional system turn and then pairs of user and assistant turns, or
nothing. Between turns it is in one of four states, and the grammar has one nonterminal per pair
of states: X(p, q) is a span of turns that, once edited, leads from p to q. Its rules are
X(p, q) -> X(p, r) X(r, q), and one per edit of a single turn. A span's cell holds the cheapest
(cost, audit) of every nonterminal, closed under inserted turns. Spans are combined bottom-up,
doubling in length. A rule holds wherever a span is cut, so every cut gives the same cell and
one cut per span is enough. Even a conversation with a large share of all turns is thus parsed
in pieces of bounded size, by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import land

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
ENDS = (START, AFTER_ASSISTANT)
#: The state after a turn whose role starts with the letter, by the state before it.
STEPS = {"s": {START: AFTER_SYSTEM},
         "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
         "a": {AFTER_USER: AFTER_ASSISTANT}}
LEGAL_PAIRS = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns parsed as one piece; 2 to this power.
PIECE_BITS = 10

#: The cheapest cost and audit by (state before, state after).
Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Equally cheap audits of one span are never each other's beginning, as they name an edit for
    each of its turns and inserted turns cost something. So the least audit of the whole is made
    of the least ones of its parts.
    """
    best: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in STATES:
            if (r, q) in right:
                other = right[r, q]
                found = cost + other[0], audit + other[1]
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _inserts() -> Cell:
    one = {(p, q): (INSERT, "I") for role in "ua" for p, q in STEPS[role].items()}
    none = {(p, p): (0, "") for p in STATES}
    return joined(none | one, none | one)


INSERTS = _inserts()


@lru_cache(maxsize=None)
def turn_cell(kind: str) -> Cell:
    """The cell of one turn: ``kind`` is its role's initial, upper-case if truncated, or - if it must go."""
    cell: Cell = {(p, p): (DELETE, "D") for p in STATES}
    if kind != "-":
        extra = TRUNCATED * kind.isupper()
        for edit, cost, roles in (("R", REROLE, "ua"), ("K", 0, kind.lower())):
            cell |= {step: (cost + extra, edit) for role in roles for step in STEPS.get(role, {}).items()}
    return joined(joined(INSERTS, cell), INSERTS)


def combined(cells: Iterable[Cell]) -> Cell:
    """The cell of neighbouring spans, bottom-up by length."""
    cells = list(cells) or [INSERTS]
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0]


@lru_cache(maxsize=1 << 14)
def parsed(kinds: str) -> Cell:
    """The cell of a piece of conversation, one letter per turn."""
    return combined(map(turn_cell, kinds))


def best_repair(cell: Cell) -> tuple[int, str]:
    return min(cell[START, end] for end in ENDS if (START, end) in cell)


def applied(kinds: str, audit: str, state: int) -> tuple[list[tuple[list[str], str | None]], int]:
    """For each turn, the roles inserted before it and its own new role; then those inserted at the end.

    A turn's role is null when it is deleted and empty when it keeps its own. Also returns the
    state that the conversation is left in.
    """
    edits, inserted, turns = [], [], iter(kinds)
    for edit in audit:
        kind = next(turns) if edit != "I" else ""
        if edit == "D":
            edits.append((inserted, None))
            inserted = []
            continue
        role = kind.lower() if edit == "K" else "a" if state == AFTER_USER else "u"
        name = {"u": "user", "a": "assistant"}.get(role, "")
        state = STEPS[role][state]
        if edit == "I":
            inserted.append(name)
        else:
            edits.append((inserted, "" if edit == "K" else name))
            inserted = []
    return [*edits, (inserted, None)], state


def _rows_with_faults(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns in order, numbered by ``place``, and the kind and fault of each."""
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "text")] + [F.col("_copy")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("_copy"))
    # Ranges, unlike hashes of conv_id, also spread one conversation over many tasks.
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_copy")
    rows = land(rows.withColumn("place", F.monotonically_increasing_id()), "turns")
    said = F.sha2(F.concat_ws("\n", F.length("role").cast("string"), "role", "text"), 256)
    kinds = rows.select(
        "conv_id", "turn", "place", said.alias("said"), F.substring("role", 1, 1).alias("initial"),
        F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("last"))
    repeated = kinds.where("last <> ''").groupBy("conv_id", "said").agg(
        F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    kinds = kinds.join(repeated.select(F.col("conv_id").alias("_conv"), F.col("said").alias("_said"), "first"),
                       F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")), "left")
    fault = (F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known))
            .otherwise(known))
    return rows, kinds.withColumn("fault", fault).select("conv_id", "turn", "place", "fault", kind.alias("kind"),
                                                         known.alias("initial"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and its cheapest repair, and carry the repair out.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows are taken by turn,
    nulls first, then by role and text. A turn is blank, a duplicate of an earlier one of equal
    role and text, truncated (it does not end in a full stop, exclamation or question mark) or
    sound. Null roles and texts count as one space, so such texts are blank. Blank and duplicate
    turns are deleted; keeping a truncated one costs a little.

    Returns two tables. The first has one row per conv_id: gaps, blank, duplicate, truncated,
    illegal (neighbouring roles that may not follow each other), cost and audit, the edits in
    order: K keep, R change role, D delete, I insert. The second has the repaired turns: conv_id,
    place and step (their order), role and text; inserted texts are empty. A null conv_id is a
    conversation of its own. Empty input gives empty tables.
    """
    rows, kinds = _rows_with_faults(turns)
    in_order = lambda column: F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", column))), lambda x: x[column]), "")
    pieces = kinds.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece")).agg(
        F.min("place").alias("start"), in_order("kind").alias("kinds"), in_order("initial").alias("initials"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [parsed(k) for k in batch["kinds"]]
            yield batch.assign(cell=[[(p, q, *best) for (p, q), best in c.items()] for c in cells])

    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    parsed_pieces = pieces.drop("piece").mapInPandas(
        parse, f"{conv}, start long, kinds string, initials string, "
               "cell array<struct<before: int, after: int, cost: long, audit: string>>")
    whole = parsed_pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(
        F.struct("start", "kinds", "initials", "cell"))).alias("pieces"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, parts in zip(batch["conv_id"], batch["pieces"]):
                cells = [{(c["before"], c["after"]): (c["cost"], c["audit"]) for c in part["cell"]} for part in parts]
                cost, audit = best_repair(combined(cells))
                initials = "".join(part["initials"] for part in parts)
                illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
                at, state = 0, START
                for i, part in enumerate(parts):
                    end, left = at, len(part["kinds"])
                    while left:
                        left -= audit[end] != "I"
                        end += 1
                    end = len(audit) if i == len(parts) - 1 else end
                    out.append((conv_id, part["start"], part["kinds"], audit[at:end], state, illegal, cost,
                                None if i else audit))
                    at, state = end, applied(part["kinds"], audit[at:end], state)[1]
            yield pd.DataFrame(out, columns=[
                "conv_id", "start", "kinds", "edits", "state", "illegal", "cost", "audit"])

    chosen = land(whole.mapInPandas(choose, f"{conv}, start long, kinds string, edits string, state int, illegal long, "
                                            "cost long, audit string"), "repairs")
    faults = kinds.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    found = chosen.where("audit IS NOT NULL").select(F.col("conv_id").alias("_conv"), "illegal", "cost", "audit")
    report = faults.join(found, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
    return report, _repaired_turns(rows, chosen)


def _repaired_turns(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Apply the edits to the turns; the two meet by place, so no task gets a whole conversation."""

    def spell_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for conv_id, start, kinds, edits, state in batch.itertuples(index=False):
                out = []
                for i, (inserted, role) in enumerate(applied(kinds, edits, state)[0]):
                    place = start + min(i, len(kinds) - 1)
                    step = len(kinds) * (i == len(kinds))
                    out += [(conv_id, place, step + j, name, False) for j, name in enumerate(inserted)]
                    if role is not None:
                        out.append((conv_id, place, step + len(inserted), role, True))
                yield pd.DataFrame(out, columns=["conv_id", "place", "step", "new_role", "own"])

    conv = f"conv_id {chosen.schema['conv_id'].dataType.simpleString()}"
    edits = chosen.select("conv_id", "start", "kinds", "edits", "state").mapInPandas(
        spell_out, f"{conv}, place long, step long, new_role string, own boolean")
    own = edits.where("own").drop("conv_id").join(rows, "place").select(
        "conv_id", "place", "step", F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text")
    return own.union(edits.where("NOT own").select("conv_id", "place", "step", "new_role", F.lit("")))
