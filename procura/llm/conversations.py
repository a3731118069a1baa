"""Conversations whose turns are repeated, cut off, empty or out of order, and the cheapest way to repair them.

A repaired conversation has the roles ``(system? (user assistant)+)?``.  Each turn may stay, get the other role or go,
and empty turns may be added; ``KEEP_CUT`` and the costs below say what is cheapest.

Conversations are cut into pieces of ``PIECE`` turn numbers, and a piece is reduced to a signature: one letter per turn for
its role and fault.  Of all different signatures an automaton is built from the end, so that those with the same ending
share its nodes.  Each node holds, for every state of the role grammar before and after it, the lowest cost to go and the
edits that lead there; it is worked out once for all conversations that a task sees.  A conversation then picks its way through its pieces.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.session import stored

PIECE = 256

REROLE, DELETE, INSERT, KEEP_CUT = 1, 2, 5, 5

#: Grammar states by the last role: none yet, system, user, assistant.  In each, the roles that may follow and their states.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}

Way = tuple[int, str]
NO_WAY: Way = (1 << 40, "")
WAYS = pa.list_(pa.list_(pa.struct({"cost": pa.int64(), "edits": pa.string()})))


def _added_turns(ways: list[list[Way]]) -> list[list[Way]]:
    """The ways from each state when empty turns may be added first."""
    for _ in NEXT:
        ways = [[min(way, (INSERT + ways[then][end][0], "I" + ways[then][end][1])) for end, way in enumerate(row)]
                for row, then in zip(ways, ({**follow, "s": 0}[added] for follow, added in zip(NEXT, "uuau")))]
    return ways


END = _added_turns([[(0, "") if start == end else NO_WAY for end in range(len(NEXT))] for start in range(len(NEXT))])


def node_before(letter: str, after: list[list[Way]]) -> list[list[Way]]:
    """The automaton's node for a turn that is followed by the node ``after``.

    Letters: x for a turn that must go, else its role's initial or o, in upper case where the text is cut off.
    Of equally cheap edits the first in ASCII order are taken.
    """
    cut = KEEP_CUT * letter.isupper()
    ways = []
    for follow, other in zip(NEXT, "uuau"):
        options = [(DELETE, "D", after[len(ways)])]
        if letter != "x":
            options.append((REROLE + cut, "R", after[follow[other]]))
            if letter.lower() in follow:
                options.append((cut, "K", after[follow[letter.lower()]]))
        ways.append([min((cost + row[end][0], edit + row[end][1]) for cost, edit, row in options) for end in range(len(NEXT))])
    return _added_turns(ways)


class Automaton:
    """The nodes of the signature that was read last; one that ends alike shares them."""

    def __init__(self) -> None:
        self.path, self.nodes = "", [END]

    def first_node(self, signature: str) -> list[list[Way]]:
        letters = signature[::-1]
        del self.nodes[len(os.path.commonprefix([self.path, letters])) + 1:]
        for letter in letters[len(self.nodes) - 1:]:
            self.nodes.append(node_before(letter, self.nodes[-1]))
        self.path = letters
        return self.nodes[-1]


def _lines(conversations: DataFrame) -> DataFrame:
    """Turns in a fixed order: by number, nulls first, then by role and text hashes."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).withColumns(
        {"x": F.xxhash64(F.lit(1), "text"), "y": F.xxhash64(F.lit(2), "text")})


ORDER = ["turn", "role", "x", "y"]


def _count(lines: Column, fault: str) -> Column:
    return F.size(F.filter(lines, lambda line: line.fault == fault)).cast("long")


def repair_plan(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations`` (conv_id, turn, role, text): its faults and cheapest repair.

    A turn's first fault counts: ``blank`` (nothing but ASCII white space), ``duplicate`` (role and text occurred earlier
    in the conversation) or ``truncated`` (the last visible character is none of ``.!?``).  ``gaps`` counts turn numbers missing between the
    first and the last, ``illegal`` neighbouring roles that may not follow each other.  ``audit`` has a letter per edit: Keep, Rerole, Delete,
    Insert.  Null roles and texts are a blank, null turn numbers come first, repeated rows are turns that repeat.
    Turns of equal number stand in an order that only depends on their role and text.
    """
    visible = "[^\\x20\\x09-\\x0D]"
    slim = _lines(conversations).select(
        "conv_id", *ORDER, (~F.col("text").rlike(visible)).alias("blank"), (~F.col("text").rlike("[.!?][\\x20\\x09-\\x0D]*\\z")).alias("cut"))
    initial = F.substring("role", 1, 1)
    # row_number of equal turns: as many rows as a text has in one conversation meet here.
    marked = slim.selectExpr("*", "row_number() over (partition by conv_id, role, x, y order by turn) as nth").withColumns({
        "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
        "fault": F.when(F.col("blank"), "blank").when(F.col("nth") > 1, "duplicate").when(F.col("cut"), "truncated").otherwise("")})
    line = F.struct(*ORDER, "nth", "initial", "fault")
    letter = lambda t: (F.when(t.fault.isin("blank", "duplicate"), "x").when(t.fault == "truncated", F.upper(t.initial)).otherwise(t.initial))
    pieces = (marked.groupBy("conv_id", F.floor(F.col("turn") / PIECE).alias("piece"))
              .agg(F.sort_array(F.collect_list(line)).alias("lines"), F.min("turn").alias("low"), F.max("turn").alias("high"))
              .select("conv_id", "piece", "low", "high", *[_count(F.col("lines"), f).alias(f) for f in ("blank", "duplicate", "truncated")],
                      F.size(F.array_compact(F.array_distinct(F.transform("lines", lambda t: t.turn)))).alias("numbers"),
                      F.transform("lines", lambda t: t.initial).alias("roles"),
                      F.array_join(F.transform("lines", letter), "").alias("signature")))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for batch in batches:
            ways = [[[{"cost": c, "edits": e} for c, e in row] for row in automaton.first_node(s)] for s in batch.column(0).to_pylist()]
            yield pa.record_batch({"signature": batch.column(0), "ways": pa.array(ways, WAYS)})

    different = pieces.select("signature").distinct()
    solved = (different.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
              .mapInArrow(solve, "signature string, ways array<array<struct<cost:bigint,edits:string>>>"))

    def way_on(after: Column, piece: Column) -> Column:
        step = lambda a, b: F.struct((a.cost + b.cost).alias("cost"), F.concat(a.edits, b.edits).alias("edits"))
        return F.transform(piece.ways, lambda row: F.array_min(F.zip_with(row, after, step)))

    at_end = F.array(*[F.struct(F.lit(0 if s in COMPLETE else NO_WAY[0]).cast("bigint").alias("cost"), F.lit("").alias("edits"))
                       for s in range(len(NEXT))])
    whole = pieces.join(solved, "signature").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("piece", "roles", "ways"))).alias("pieces"),
        (F.max("high") - F.min("low") + 1 - F.sum("numbers")).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    roles, rest = F.col("roles"), F.size("roles") - 1
    neighbours = F.zip_with(F.slice(roles, F.lit(1), rest), F.slice(roles, F.lit(2), rest), lambda a, b: F.concat(a, b))
    best = F.aggregate(F.reverse("pieces"), at_end, way_on)[0]
    return (whole.select("*", F.flatten(F.transform("pieces", lambda p: p.roles)).alias("roles"), best.alias("best"))
            .select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated",
                    F.size(F.filter(neighbours, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long").alias("illegal"),
                    F.col("best.cost").alias("cost"), F.col("best.edits").alias("audit")))


def repaired_turns(conversations: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text, edit) that are left or added when ``plan`` is carried out.

    The turns of a conversation follow each other in one partition.  They pass one by one, so that a long one takes no more memory.
    """
    edits = plan.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                        F.col("audit").alias("text"), F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    dealt = (edits.unionByName(_lines(conversations).withColumn("kind", F.lit(1)))
             .repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER).select("conv_id", "kind", "turn", "role", "text"))
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, last = None, "", 0, ""
        for batch in batches:
            out: list[tuple] = []

            def add_turns() -> None:
                nonlocal at, last
                while audit[at:at + 1] == "I":
                    last = "assistant" if last[:1] == "u" else "user"
                    out.append((conversation, None, last, "", "I"))
                    at += 1

            for following, is_turn, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_turn:
                    add_turns()
                    conversation, audit, at, last = following, text, 0, ""
                    continue
                add_turns()
                edit = audit[at]
                at += 1
                if edit != "D":
                    last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
                    out.append((conversation, turn, last, text, edit))
            yield _turns(out, batch.schema.field(0).type)
        out = []
        if conversation is not None or audit:
            add_turns()
            yield _turns(out, batch.schema.field(0).type)

    return dealt.mapInArrow(carry_out, f"conv_id {kind}, turn bigint, role string, text string, edit string")


def _turns(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "turn", "role", "text", "edit"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the hash of all ``role:text`` of a conversation, joined by line feeds.

    Takes the turns in the order in which ``repaired_turns`` returns them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, running = None, None
        for batch in batches:
            done = []
            for following, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if running is None or following != conversation:
                    if running:
                        done.append((conversation, running.hexdigest()))
                    conversation, running = following, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            kind = batch.schema.field(0).type
            yield _digests(done, kind)
        if running:
            yield _digests([(conversation, running.hexdigest())], kind)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, hashes = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``repair_plan`` with the hash of each repaired conversation.

    ``known`` (conv_id) names conversations that are reported even if no turn of them is left: without faults, edits or text.
    """
    plan = stored(repair_plan(conversations))
    digests = conversation_digests(repaired_turns(conversations, plan)).withColumnRenamed("conv_id", "id")
    report = plan.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    if known is not None:
        every = known.select(F.col("conv_id").alias("id")).distinct()
        report = every.join(report, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
