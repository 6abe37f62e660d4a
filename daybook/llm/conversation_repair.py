"""Repairing conversations whose turns were lost, blanked, repeated, cut short or given to the wrong speaker.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. The cheapest edits that make a conversation sound are found as
a lightest derivation: an item says which turns have been dealt with and who
spoke last, a deduction extends it by one more edit, and an agenda finalises
items from the lightest on until it reaches the goal. Deductions only add cost
and letters, so an item is never reached more lightly later.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import executors
from daybook.llm.arrays import column_function, pieces
from daybook.llm.saved import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: Cost of each edit; a turn cut short costs more wherever it stays.
COSTS, CUT_SHORT = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}, 5
#: Who may speak after whom, by initial; nobody has spoken at the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
GOALS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"
#: Steps joined at once; longer conversations are first folded into steps of so many turns.
WIDTH = 32
#: Repairs that a worker remembers, of conversations of at most REMEMBERED_TURNS turns.
REMEMBERED, REMEMBERED_TURNS = 50_000, 64

TURNS = "conv {}, line long, turn long, role string, text string, edit string"


class Edits(NamedTuple):
    """Edits in order: their cost, their initials, and for each the initial of the speaker it leaves, or ``-``."""

    cost: int
    audit: str
    speakers: str


def turn_edits(turn: str) -> dict[str, list[tuple[Edits, str]]]:
    """What may be done with one turn, written as speaker and fault, and who has then spoken last."""
    speaker, fault = turn
    found = {last: [(Edits(COSTS[DELETE], DELETE, "-"), last)] for last in NEXT}
    if fault not in "bd":
        more = CUT_SHORT if fault == "t" else 0
        for last, after in NEXT.items():
            for to in after:
                if to == speaker:
                    found[last].append((Edits(more, KEEP, to), to))
                elif to in ROLES:
                    found[last].append((Edits(more + COSTS[REROLE], REROLE, to), to))
    return found


def lightest(steps: list[dict], start: str, goals: tuple[str, ...] = ()) -> dict[str, Edits]:
    """The lightest edits through all ``steps`` from the speaker ``start``, by last speaker.

    Weights are compared by cost, then by audit. Stops at the first of ``goals``, if any are given.
    """
    agenda, final, ends = [(Edits(0, "", ""), 0, start)], set(), {}
    while agenda:
        edits, done, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == len(steps):
            ends[last] = edits
            if last in goals:
                return {last: edits}
        ahead = [(Edits(COSTS[INSERT], INSERT, to), done, to) for to in NEXT[last] if to in ROLES]
        if done < len(steps):
            ahead += [(more, done + 1, to) for more, to in steps[done][last]]
        for more, at, to in ahead:
            if (at, to) not in final:
                heappush(agenda, (Edits(*(a + b for a, b in zip(edits, more))), at, to))
    return ends


def repair(turns: str) -> Edits:
    """The cheapest edits that make a conversation sound; each turn is written as two letters."""
    steps = [turn_edits(turns[i : i + 2]) for i in range(0, len(turns), 2)]
    while len(steps) > WIDTH:
        folded = [steps[i : i + WIDTH] for i in range(0, len(steps), WIDTH)]
        steps = [{last: [(e, to) for to, e in lightest(f, last).items()] for last in NEXT} for f in folded]
    return next(iter(lightest(steps, "", GOALS).values()))


_repair_known = lru_cache(REMEMBERED)(repair)


def _shares(edits: Edits, sizes: list[int]) -> Iterator[dict]:
    """The edits cut up for successive stretches of so many turns; inserted turns go with the one after them."""
    at = 0
    for k, size in enumerate(sizes, 1):
        end = at
        while size or (k == len(sizes) and end < len(edits.audit)):
            size -= edits.audit[end] != INSERT
            end += 1
        yield {"first": at, "edits": edits.audit[at:end], "speakers": edits.speakers[at:end]}
        at = end


def _report(stretches: pa.Array) -> pa.Array:
    rows = []
    for found in stretches.to_pylist():
        turns = "".join(s["turns"] for s in found)
        edits = (_repair_known if len(turns) <= 2 * REMEMBERED_TURNS else repair)(turns)
        speakers, faults = turns[::2], turns[1::2]
        shares = _shares(edits, [len(s["turns"]) // 2 for s in found])
        rows.append({
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:])),
            "cost": edits.cost, "audit": edits.audit,
            "shares": [{"part": s["part"], **share} for s, share in zip(found, shares)],
        })
    counts = [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    share = pa.struct([("part", pa.int64()), ("first", pa.int64()), ("edits", pa.string()), ("speakers", pa.string())])
    return pa.array(rows, pa.struct([*counts, ("audit", pa.string()), ("shares", pa.list_(share))]))


REPORT = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
    " shares array<struct<part: long, first: long, edits: string, speakers: string>>"
)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out edits on rows that arrive by stretch, each stretch led by the row that holds its edits."""
    share, at = None, 0
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv"), ("line", pa.int64()), *[batch.schema.field(c) for c in ("turn", "role", "text")], ("edit", pa.string())])
        for piece in pieces(batch, "text"):
            out = []
            for row in piece.to_pylist():
                if row["share"] is not None:
                    share, at = row["share"], 0
                    for i, edit in enumerate(share["edits"]):
                        if edit == INSERT:
                            out.append({"conv": row["conv"], "line": share["first"] + i, "role": ROLES[share["speakers"][i]], "text": "", "edit": edit})
                    continue
                while share["edits"][at] == INSERT:
                    at += 1
                edit = share["edits"][at]
                if edit != DELETE:
                    role = ROLES[share["speakers"][at]] if edit == REROLE else row["role"]
                    out.append({**{c: row[c] for c in ("conv", "turn", "text")}, "line": share["first"] + at, "role": role, "edit": edit})
                at += 1
            yield pa.RecordBatch.from_pylist(out, schema)


class Repaired(NamedTuple):
    turns: DataFrame  #: conv, line (rising within the conversation), turn (null if inserted), role, text, edit
    reports: DataFrame  #: conv, gaps, blank, duplicate, truncated, illegal, cost, audit


def repair_conversations(conversations: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> Repaired:
    """Make every conversation sound by the cheapest edits, and report what was wrong with it.

    Turns are taken by turn number, those without one first; turns with one
    number stay in the order in which the table is read. Of the faults blank
    (nothing but white space), duplicate (speaker and text seen earlier) and
    truncated (no ``.``, ``!`` or ``?`` at the end) a turn has the first that
    fits. Turns may be kept, given to user or assistant, deleted (which blank
    and duplicate ones must be) or inserted without text; ``audit`` has the
    initials of the edits in order, and the least of equally cheap ones.

    ``gaps`` counts the turn numbers missing between the first and the last.
    A null speaker or text counts as one space, and rows without a conversation
    id form one conversation. Other columns are left out. A long conversation
    is spread over tasks; only two letters for each of its turns come together.
    """
    spark = conversations.sparkSession
    executors.ship_package(spark)
    rows = conversations.select(
        F.col(f"`{conv_column}`").alias("conv"), F.col(f"`{turn_column}`").cast("long").alias("turn"),
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(a) for c, a in ((role_column, "role"), (text_column, "text"))],
        F.monotonically_increasing_id().alias("read"),
    )
    order = ["conv", "turn", "read"]
    # The sorted table gives each turn its place: the number of its part of the table, and its number there.
    placed = saved(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("read").withColumn("place", F.monotonically_increasing_id()),
        "turns-in-order",
    ).withColumn("part", F.shiftright("place", 33))

    ending = F.rtrim("text", F.lit(SPACE))
    said = placed.select("conv", "part", "place", "role", F.md5("text").alias("digest"), F.substring(ending, -1, 1).alias("end"))
    firsts = saved(
        said.where("end != ''").groupBy("conv", "role", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"),
        "repeated-turns",
    )
    same = said["conv"].eqNullSafe(firsts["conv"]) & (said["role"] == firsts["role"]) & (said["digest"] == firsts["digest"])
    fault = (
        F.when(F.col("end") == "", "b").when(F.col("place") > F.col("first"), "d")
        .when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    )
    speaker = F.substring(said["role"], 1, 1)
    turns = said.join(firsts, same, "left").select(
        said["conv"], "part", "place", F.concat(F.when(speaker.isin("s", "u", "a"), speaker).otherwise("-"), fault).alias("turn")
    )
    stretches = turns.groupBy("conv", "part").agg(F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("turns"))
    stretches = stretches.select("conv", F.struct("part", F.array_join("turns.turn", "").alias("turns")).alias("stretch"))
    whole = stretches.groupBy("conv").agg(F.sort_array(F.collect_list("stretch")).alias("stretches"))
    solved = saved(whole.select("conv", column_function(_report, REPORT)("stretches").alias("r")).select("conv", "r.*"), "repairs")

    shares = solved.select("conv", F.explode("shares").alias("share"))
    leads = shares.select(
        "conv", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
        F.lit(-1).cast("long").alias("place"), F.col("share.part").alias("part"), "share",
    )
    led = placed.withColumn("share", F.lit(None).cast(leads.schema["share"].dataType)).unionByName(leads)
    by_stretch = led.repartition("conv", "part").sortWithinPartitions("conv", "part", "place")
    repaired = by_stretch.mapInArrow(_apply, TURNS.format(placed.schema["conv"].dataType.simpleString()))

    numbers = placed.groupBy(F.col("conv").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    reports = solved.join(numbers, solved["conv"].eqNullSafe(numbers["of"])).select(
        "conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    return Repaired(repaired, reports)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, conv, begun = hashlib.sha256(), None, False
    schema = None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"conv": conv, "sha256": digest.hexdigest()}], schema)

    for batch in batches:
        schema = pa.schema([batch.schema.field("conv"), ("sha256", pa.string())])
        for row in batch.to_pylist():
            if begun and row["conv"] != conv:
                yield done()
                begun = False
            if not begun:
                digest, conv = hashlib.sha256(), row["conv"]
            digest.update((("\n" if begun else "") + f"{row['role']}:{row['text']}").encode())
            begun = True
    if begun:
        yield done()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv`` and ``sha256`` of its lines ``role:text``, joined by line feeds.

    A digest has to read its conversation in order, so each is one task's work, but no task holds more than a batch of it.
    """
    executors.ship_package(turns.sparkSession)
    in_order = turns.select("conv", "line", "role", "text").repartition("conv").sortWithinPartitions("conv", "line")
    return in_order.mapInArrow(_digest, f"conv {turns.schema['conv'].dataType.simpleString()}, sha256 string")
