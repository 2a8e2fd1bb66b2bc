"""Repair conversations so that turns alternate: an optional system turn, then user and assistant in pairs.

Turns can be kept, given another role, deleted or inserted, each at a cost. The
cheapest repair of a conversation follows from a table of costs: for each place and
each role that may have spoken last, what the rest costs at least. The table is
filled from the end, but only every square root of n-th entry is stored; walking
forward, the entries in between are computed again, one block at a time.

A conversation can be longer than one task should read. All turns are therefore
sorted over all tasks, and the part of a conversation in one of them is a *stretch*.
A stretch is summed up by what it costs to get from each state to each other
state. From these small tables follow the costs after each stretch, then the
stretches are repaired side by side for every state they may begin in, and at last
the states are linked up from the first stretch on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwalk.llm.common import NO_ID, ordered_id, splittable, stored, text_tag

SPACE = " \t\n\x0b\x0c\r"
KEY = ("conv", "turn", "role", "tag")

DELETE, CHANGE, INSERT, CUT = 4, 3, 3, 3
# States: nothing said yet, or the role that spoke last.
OPEN, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Who must speak next, unless a system turn opens the conversation.
NEXT = (USER, USER, ASSISTANT, USER)
# The state after keeping a turn, by the first letter of its role and the state before.
INITIALS = "sua"
KEPT = ({OPEN: SYSTEM}, {OPEN: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
# What it costs to end in each state.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60
LETTER = {USER: "u", ASSISTANT: "a"}

# A turn as one number: its copies, the place of its role in INITIALS, whether it has to go, and whether it is cut off.
TURN = 16


def before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs before a turn by state, from those after it."""
    copies, kind, gone, cut = turn // TURN, turn // 4 % 4, turn & 2, CUT * (turn & 1)
    extra = DELETE * (copies - 1)
    if gone:
        costs = [cost + extra + DELETE for cost in after]
    else:
        costs = [min(after[s] + DELETE, after[NEXT[s]] + CHANGE + cut, after[KEPT[kind][s]] + cut if s in KEPT[kind] else NEVER) + extra for s in STATES]
    for _ in range(2):  # a third insert would only lead back
        costs = [min(cost, costs[NEXT[s]] + INSERT) for s, cost in enumerate(costs)]
    return tuple(costs)


def passage_costs(turns: list[int]) -> list[int]:
    """The least cost of getting through ``turns`` from each state to each state, row by row."""
    columns = []
    for end in STATES:
        costs = tuple(0 if s == end else NEVER for s in STATES)
        for turn in reversed(turns):
            costs = before(turn, costs)
        columns.append(costs)
    return [min(columns[end][s], NEVER) for s in STATES for end in STATES]


def _choice(turn: int, state: int, now: tuple[int, ...], after: tuple[int, ...]) -> tuple[str, int]:
    """The edits at one turn and the state after it: at each point the first letter in ASCII order that keeps to the least cost."""
    copies, kind, gone, cut = turn // TURN, turn // 4 % 4, turn & 2, CUT * (turn & 1)
    extra, edits = DELETE * (copies - 1), ""
    while now[state] != after[state] + DELETE + extra:
        then = NEXT[state]
        if now[state] == now[then] + INSERT:
            edits, state = edits + "I" + LETTER[then], then
        elif not gone and state in KEPT[kind] and now[state] == after[KEPT[kind][state]] + cut + extra:
            return edits + "K" + "D" * (copies - 1), KEPT[kind][state]
        else:
            return edits + "R" + LETTER[then] + "D" * (copies - 1), then
    return edits + "D" * copies, state


def cheapest_edits(turns: list[int], after: tuple[int, ...], last: bool) -> list[tuple[list[str], int]]:
    """For each state that ``turns`` may begin in, the edits at each turn and the state they lead to.

    ``after`` holds the costs after the turns. ``last`` turns also get the inserts that end the conversation.
    """
    step = isqrt(len(turns)) + 1
    saved, costs = [after], after
    for i in reversed(range(len(turns))):
        costs = before(turns[i], costs)
        if i % step == 0:
            saved.append(costs)
    walks: list[tuple[list[str], int]] = [([], s) for s in STATES]
    for first in range(0, len(turns), step):
        saved.pop()
        block = turns[first : first + step]
        table = [saved[-1]]
        for turn in reversed(block):
            table.append(before(turn, table[-1]))
        table.reverse()
        for i, turn in enumerate(block):
            for s, (edits, state) in enumerate(walks):
                edit, state = _choice(turn, state, table[i], table[i + 1])
                edits.append(edit)
                walks[s] = edits, state
    if last:
        for edits, state in walks:
            while END[state]:
                state = NEXT[state]
                edits[-1] += "I" + LETTER[state]
    return walks


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [[]] * len(schema), schema, strict=True)], schema=schema)


LONGS = pa.list_(pa.int64())
PASSAGES = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("costs", LONGS), ("illegal", pa.int64()), ("ends", LONGS)])
AFTER = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("after", LONGS), ("last", pa.bool_()), ("cost", pa.int64()), ("illegal", pa.int64())])
STARTS = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("start", pa.int32())])


def _legal(a: int, b: int) -> bool:
    return (a, b) in {(0, 1), (1, 2), (2, 1)}  # by place in INITIALS


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, part, turns in zip(*(batch.column(c).to_pylist() for c in ("conv", "part", "turns")), strict=True):
            kinds = [turn // 4 % 4 for turn in turns]
            illegal = sum(turn // TURN - 1 for turn in turns) + sum(not _legal(a, b) for a, b in zip(kinds, kinds[1:], strict=False))
            rows.append((conv, part, passage_costs(turns), illegal, [kinds[0], kinds[-1]]))
        yield _batch(rows, PASSAGES)


def _costs_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, parts in zip(batch.column("conv").to_pylist(), batch.column("parts").to_pylist(), strict=True):
            after = END
            for i in reversed(range(len(parts))):
                own, then = parts[i], after
                after = tuple(min(own["costs"][4 * s + end] + then[end] for end in STATES) for s in STATES)
                between = i > 0 and not _legal(parts[i - 1]["ends"][1], own["ends"][0])
                rows.append((conv, own["part"], then, i == len(parts) - 1, 0 if i else after[OPEN], own["illegal"] + between))
        yield _batch(rows, AFTER)


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, parts in zip(batch.column("conv").to_pylist(), batch.column("parts").to_pylist(), strict=True):
            state = OPEN
            for part in parts:
                rows.append((conv, part["part"], state))
                state = part["to"][state]
        yield _batch(rows, STARTS)


def _walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cheapest_edits(turns, tuple(after), last) for turns, after, last in zip(*(batch.column(c).to_pylist() for c in ("turns", "after", "last")), strict=True)]
        edits = pa.array([[own for own, _ in walks] for walks in found], pa.list_(pa.list_(pa.string())))
        to = pa.array([[state for _, state in walks] for walks in found], LONGS)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv", "part", "keys")), edits, to], names=["conv", "part", "keys", "edits", "to"])


def _keyed(conversations: DataFrame) -> DataFrame:
    """``KEY`` and ``text`` of every turn, without nulls: a missing conv_id is the largest number, a missing turn the smallest."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-NO_ID))
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.select(ordered_id("conv_id").alias("conv"), turn.alias("turn"), role.alias("role"), text_tag(F.col("text")).alias("tag"), text.alias("text"))


def _is_blank(text: Column) -> Column:
    return F.rtrim(text, F.lit(SPACE)) == ""


def _kind(role: Column) -> Column:
    """The place of the role's first letter in ``INITIALS``, or the number after the last."""
    kind = F.lit(len(INITIALS))
    for place, letter in enumerate(INITIALS):
        kind = F.when(F.startswith(role, F.lit(letter)), place).otherwise(kind)
    return kind


def judged_turns(conversations: DataFrame) -> DataFrame:
    """Each different turn with its ``copies`` and its fault: ``blank``, ``repeated`` or ``cut``.

    A turn is ``repeated`` if its role and text came up earlier in the
    conversation, and ``cut`` if its text does not end in a full stop,
    exclamation or question mark. Further copies of a turn are repeated too.
    """
    rows = _keyed(conversations)
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    turns = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"), F.max(_is_blank(F.col("text"))).alias("blank"), F.max(~end.isin(".", "!", "?")).alias("cut"))
    first = turns.groupBy("conv", "role", "tag").agg(F.min("turn").alias("first"))
    repeated = ~F.col("blank") & (F.col("turn") > F.col("first"))
    judged = turns.join(splittable(first), ["conv", "role", "tag"]).withColumn("repeated", repeated)
    return judged.select(*KEY, "copies", "blank", "repeated", (~F.col("blank") & ~F.col("repeated") & F.col("cut")).alias("cut"))


class Repair:
    """The cheapest repair of every conversation in ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow ``turn``, missing numbers first; ties go by role, then by a hash of
    the text. Blank and repeated turns must be deleted, and keeping a turn that is cut
    off costs extra. Of equally cheap repairs the one whose edits come first in
    ASCII order is taken: D(elete), I(nsert), K(eep), R(erole). Null texts and roles
    count as empty; rows without a ``conv_id`` form one conversation.
    """

    def __init__(self, conversations: DataFrame):
        self.conversations = conversations
        code = TURN * F.col("copies") + 4 * _kind(F.col("role")) + 2 * (F.col("blank") | F.col("repeated")).cast("int") + F.col("cut").cast("int")
        tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = judged_turns(conversations).repartitionByRange(tasks, *KEY).sortWithinPartitions(*KEY)
        self.turns = stored(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("code", code.cast("long")), "turns")
        self._link()

    def _link(self) -> None:
        part = F.shiftright("at", 33).alias("part")  # the task that sorted the turn
        own = F.array_sort(F.collect_list(F.struct("at", "turn", "role", "tag", "code")))
        stretches = stored(self.turns.groupBy("conv", part).agg(own.alias("keys")), "stretches")
        turns = F.col("keys.code").alias("turns")

        def in_order(rows: DataFrame, *columns: str) -> DataFrame:
            return rows.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("part", *columns))).alias("parts"))

        passages = stretches.select("conv", "part", turns).mapInArrow(_passages, "conv long, part long, costs array<long>, illegal long, ends array<long>")
        after = in_order(passages, "costs", "illegal", "ends").mapInArrow(_costs_after, "conv long, part long, after array<long>, last boolean, cost long, illegal long")
        self.costs = stored(after, "stretch_costs")
        given = stretches.join(self.costs, ["conv", "part"]).select("conv", "part", "keys", turns, "after", "last")
        keys = stretches.schema["keys"].dataType.simpleString()
        walks = stored(given.mapInArrow(_walks, f"conv long, part long, keys {keys}, edits array<array<string>>, to array<long>"), "stretch_edits")
        starts = in_order(walks.select("conv", "part", "to"), "to").mapInArrow(_starts, "conv long, part long, start int")
        chosen = walks.join(starts, ["conv", "part"]).select("conv", F.explode(F.arrays_zip("keys", F.get("edits", "start").alias("edit"))).alias("x"))
        self.edits = stored(chosen.select("conv", "x.keys.*", F.col("x.edit").alias("edit")), "turn_edits")

    def reports(self) -> DataFrame:
        """One row for each conversation: how many turn numbers are missing, its faults, the cost of the repair and its edits."""
        number = F.nullif("turn", F.lit(-NO_ID))
        gaps = F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0))
        more = F.when(F.col("blank"), 0).otherwise(F.col("copies") - (~F.col("repeated")).cast("int"))
        faults = self.turns.groupBy("conv").agg(gaps.alias("gaps"), F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"), F.sum(more).alias("duplicate"), F.count_if("cut").alias("truncated"))
        costs = self.costs.groupBy("conv").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
        letters = F.struct("at", F.translate("edit", "ua", "").alias("edit"))
        audits = self.edits.groupBy("conv").agg(F.array_join(F.transform(F.array_sort(F.collect_list(letters)), lambda x: x["edit"]), "").alias("audit"))
        return faults.join(costs, "conv").join(audits, "conv").withColumn("conv_id", F.nullif("conv", F.lit(NO_ID))).drop("conv")

    def repaired(self) -> DataFrame:
        """The turns after the repair: ``conv_id``, ``at`` and ``step`` (which give their order), ``role`` and ``text``. Inserted turns are empty."""
        texts = _keyed(self.conversations).groupBy(*KEY).agg(F.first("text").alias("text"))
        steps = self.edits.select(*KEY, "at", F.posexplode(F.regexp_extract_all("edit", F.lit("K|[IR][ua]"), F.lit(0))).alias("step", "edit"))
        role = F.when(F.col("edit") == "K", F.col("role")).when(F.endswith("edit", F.lit("u")), "user").otherwise("assistant")
        text = F.when(F.startswith("edit", F.lit("I")), "").otherwise(F.col("text"))
        return steps.join(texts, [*KEY]).select(F.nullif("conv", F.lit(NO_ID)).alias("conv_id"), "at", "step", role.alias("role"), text.alias("text"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of the ``role:text`` lines of each conversation in ``Repair.repaired``.

    The lines are hashed as they come out of the sort, so a long conversation is never held as a whole.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for own, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if own == conv:
                    digest.update(b"\n")
                else:
                    done += [(conv, digest.hexdigest())] if digest else []
                    conv, digest = own, hashlib.sha256()
                digest.update(line.encode())
            yield _batch(done, found)
        yield _batch([(conv, digest.hexdigest())] if digest else [], found)

    found = pa.schema([("conv", pa.int64()), ("sha256", pa.string())])
    lines = turns.select(ordered_id("conv_id").alias("conv"), "at", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = lines.repartition("conv").sortWithinPartitions("conv", "at", "step").select("conv", "line").mapInArrow(read, "conv long, sha256 string")
    return digests.select(F.nullif("conv", F.lit(NO_ID)).alias("conv_id"), "sha256")
