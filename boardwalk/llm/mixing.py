"""Mix sources to target weights with the cube method of balanced sampling.

A source whose target is r times its size gives each document floor(r) times,
and once more with probability r - floor(r). Drawing that extra copy for each
document alone would miss the target by chance. The cube method moves the
probabilities of documents together, along the null space of two constraints
(number of documents and number of words), until each is 0 or 1. The sums stay
as they are on the way, so only the last few documents of a source, for which no
such move is left, are rounded.

The moves run in groups of documents of one source. What a group leaves
open, two documents at most, goes into the next round's groups, so that a large
source is spread over many tasks.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwalk.llm.common import WORD, keyed_rows, ordered_id, stored, text_tag

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source_size`` and ``target`` of every ``source``, from one row per document or group with its ``size``.

    Sources in code-point order, null last, weigh ``weights`` in turn. They
    divide ``share`` times the total size by weight. No target exceeds
    ``most`` times its source's size; what is cut off is divided among the
    others by weight. A source without words has target 0.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("reach", F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    # The window functions see one row per source.
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("cap", F.lit(most) * F.col("source_size"))
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("place", F.row_number().over(by_cap))
    )
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.lit(share) * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", level)
    # Sources below the water level are cut to their cap; the level is that of the first source it does not reach.
    water = F.min(F.when(F.col("reach") > F.col("level"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least("cap", F.coalesce(water * F.col("weight"), F.col("cap")))
    return sources.select("source", "source_size", target.alias("target"))


def flight(chance: list[float], sizes: list[int], seed: str) -> list[float]:
    """The chances after moving them to 0 or 1; two at most stay between."""
    draw, chance = random.Random(seed), list(chance)
    held: list[int] = []
    for k in range(len(chance)):
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = (sizes[i] for i in held)
        move = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        up = min((1 - chance[i]) / m if m > 0 else chance[i] / -m for i, m in zip(held, move, strict=True) if m)
        down = min(chance[i] / m if m > 0 else (1 - chance[i]) / -m for i, m in zip(held, move, strict=True) if m)
        step = up if draw.random() * (up + down) < down else -down
        for i, m in zip(held, move, strict=True):
            chance[i] += step * m
        done = {min(held, key=lambda i: min(chance[i], 1 - chance[i])), *(i for i in held if not 1e-9 < chance[i] < 1 - 1e-9)}
        for i in done:
            chance[i] = float(round(chance[i]))
        held = [i for i in held if i not in done]
    return chance


def _fly(turn: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def fly(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["id", "tag"], ignore_index=True)
        found = flight(own["chance"].tolist(), own["size"].tolist(), f"{turn} {key}")
        return own.assign(chance=[float(round(x)) for x in found] if last else found)

    return fly


def drawn(units: DataFrame, largest: int, group: int) -> DataFrame:
    """Every unit with its ``chance`` moved to 0 or 1. ``largest``: units of the largest source."""
    schema, settled, turn = units.schema, [], 0
    while True:
        groups = max(1, -(-largest // group))

        part = F.pmod(F.xxhash64("id", "tag"), F.lit(groups)).alias("part")
        moved = stored(units.groupBy("source", part).applyInPandas(_fly(turn, last=groups == 1), schema), "mix_draw")
        if groups == 1:
            return reduce(DataFrame.unionByName, settled, moved)
        settled.append(moved.where("chance in (0, 1)"))
        units, largest, turn = moved.where("chance not in (0, 1)"), 2 * groups, turn + 1


def mixed(docs: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS, group: int = 5_000) -> DataFrame:
    """How often the mix takes each document.

    Returns ``source``, ``id``, ``tag`` (the hash of the text), ``rows``
    (how many rows are equal in these), ``size`` (words of one row),
    ``source_size``, ``target``, ``copies`` (of each row, ``most`` at
    most) and ``more`` (how many of the rows come once more than that).
    Null texts have size 0. The draw depends on the rows alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("source", ordered_id().alias("id"), text_tag(F.col("text")).alias("tag"), size.alias("size"))
    rows = stored(rows.groupBy("source", "id", "tag", "size").agg(F.count(F.lit(1)).alias("rows")), "mix_sizes")
    targets = source_targets(rows.select("source", (F.col("size") * F.col("rows")).alias("size")), share, most, weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = rows.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.*", "source_size", "target")
    units = units.withColumn("whole", F.floor(rate + 1e-9))
    # Of equal rows, as many come once more as their chances add up to; only what is left over is drawn.
    extra = F.col("rows") * F.greatest(rate - F.col("whole"), F.lit(0.0))
    units = units.withColumn("sure", F.floor(extra + 1e-9)).withColumn("chance", F.greatest(extra - F.col("sure"), F.lit(0.0)))
    largest = rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    more = (F.col("sure") + F.col("chance")).cast("long").alias("more")
    return drawn(units, largest, group).select("source", "id", "tag", "rows", "size", "source_size", "target", F.col("whole").cast("int").alias("copies"), more)


def mixed_documents(docs: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of the mix, all columns unchanged: each document as often as ``mixed`` takes it."""
    found = stored(mixed(docs, share, most, weights), "mix").where("copies > 0 or more > 0")
    copies = found.select(F.col("source").alias("from"), "id", "tag", "rows", "copies", "more")
    same = F.expr("k.id = c.id and k.tag = c.tag and k.doc.source <=> c.from")

    def taken(chosen: DataFrame) -> DataFrame:
        return keyed_rows(docs).alias("k").join(chosen.alias("c"), same).select("doc", "from", "k.id", "k.tag", "copies", "more")

    rows = taken(copies.where("rows = 1 or more in (0, rows)")).withColumn("copies", F.col("copies") + (F.col("more") > 0).cast("int"))
    split = copies.where("rows > 1 and more not in (0, rows)")
    if not split.isEmpty():  # some of the rows that are equal in id, text and source come more often than others
        place = F.row_number().over(Window.partitionBy("from", "id", "tag").orderBy(F.xxhash64("doc")))
        rows = rows.unionByName(taken(split).withColumn("copies", F.col("copies") + (place <= F.col("more")).cast("int")))
    return rows.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")
