"""SimHash near-duplicates, found with a Gray-order hierarchical index.

Two fingerprints that differ in at most d bits agree on at least one of d + 1
blocks of bits. Distinct fingerprints are therefore dealt to tasks by block
value, and each task indexes what it gets: fingerprints sorted by Gray rank,
so that neighbours differ in few bits, and grouped into nodes that hold the
bits all members share. Comparing two nodes counts the shared bits in which
they differ. Beyond d, the whole pair of groups is dropped. If d cannot be
exceeded whatever the open bits are, all members are linked at once.

Tasks return a spanning set of links, not all pairs. Links are then merged into
components by star contraction, each round of which is stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.llm.common import keyed_rows, keyed_text, small_batches, splittable, stored, text_bytes

FAN_OUT = 16
PAIRS = 4096  # of nodes opened at a time
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, ends[size - 1 :].tolist(), strict=True)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``id``, ``tag`` (see ``keyed_text``) and ``fingerprint`` as a long, for every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            raw, at = data.tobytes(), at.tolist()
            found = np.array([fingerprint(raw[i:j], shingle) for i, j in zip(at[:-1], at[1:], strict=True)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tag"), pa.array(found.view(np.int64))], names=["id", "tag", "fingerprint"])

    return keyed_text(docs).mapInArrow(read, "id long, tag long, fingerprint long")


def blocks(bits: int, distance: int, depth: int = 1) -> list[int]:
    """Masks such that two values that differ in ``distance`` bits or fewer agree on one of them.

    Each further level of ``depth`` splits the bits outside a block again.
    """
    own = [i for i in range(64) if bits >> i & 1]
    out = []
    for part in np.array_split(own, distance + 1):
        mask = sum(1 << int(i) for i in part)
        out += [mask] if depth == 1 else [mask | more for more in blocks(bits & ~mask, distance, depth - 1)]
    return out


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of ``a`` and ``b``; a label is the smallest member's position."""
    while True:
        x, y = label[a], label[b]
        open_ = x != y
        if not open_.any():
            return label
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, label[label]):
            label = label[label]


def linked_groups(values: np.ndarray, distance: int) -> np.ndarray:
    """For each of the distinct ``values``, a member of its group under links of ``distance`` bits or fewer."""
    order = np.argsort(gray_rank(values))
    values = values[order]
    levels = [(values, np.full(len(values), ~np.uint64(0)))]  # the shared bits of each node, and which bits are shared
    while len(levels[-1][0]) > FAN_OUT:
        bits, shared = levels[-1]
        first = np.arange(0, len(bits), FAN_OUT)
        every, some = np.bitwise_and.reduceat(bits & shared, first), np.bitwise_or.reduceat(bits | ~shared, first)
        levels.append((every, every | ~some))
    label = np.arange(len(values))
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    waiting = [(top, a, b)]
    while waiting:
        level, a, b = waiting.pop()
        if level and len(a) > PAIRS:
            waiting += [(level, a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
            continue
        bits, shared = levels[level]
        both = shared[a] & shared[b]
        differ = np.bitwise_count((bits[a] ^ bits[b]) & both).astype(int)
        near = differ <= distance
        a, b, differ, both = a[near], b[near], differ[near], both[near]
        sure = differ + np.bitwise_count(~both) <= distance
        size = FAN_OUT**level
        if sure.any():
            label = merged(label, a[sure] * size, b[sure] * size)
            for node in np.unique(np.concatenate([a[sure], b[sure]])) if level else ():
                inside = np.arange(node * size, min((node + 1) * size, len(values)))
                label = merged(label, inside, np.full(len(inside), node * size))
        a, b = a[~sure], b[~sure]
        if level and len(a):
            child = np.arange(FAN_OUT)
            x = np.repeat(a[:, None] * FAN_OUT + child, FAN_OUT, axis=1).ravel()
            y = np.tile(b[:, None] * FAN_OUT + child, FAN_OUT).ravel()
            inside = (x <= y) & (y < len(levels[level - 1][0]))
            waiting.append((level - 1, x[inside], y[inside]))
    out = np.empty_like(values)
    out[order] = values[label]
    return out


def links(distinct: DataFrame, distance: int, group_limit: int = 20_000) -> DataFrame:
    """Links ``a``, ``b`` that join all ``fingerprint`` values within ``distance`` bits of each other.

    A block value with more than ``group_limit`` fingerprints is dealt again,
    by blocks of the bits outside it.
    """

    def dealt(rows: DataFrame, depth: int) -> DataFrame:
        masks = [m - (1 << 64) if m >> 63 else m for m in blocks(2**64 - 1, distance, depth)]
        mask = F.explode(F.array(*(F.lit(m).cast("long") for m in masks))).alias("mask")
        return rows.select("fingerprint", mask).withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))

    once = dealt(distinct, 1)
    large = once.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > group_limit).drop("n")
    again = dealt(once.join(large, ["mask", "value"], "left_semi").select("fingerprint").distinct(), 2)
    every = once.join(large, ["mask", "value"], "left_anti").unionByName(again)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _and_end(batches):
            if batch is not None:
                rows = np.column_stack([batch.column(c).to_numpy() for c in ("mask", "value", "fingerprint")])
                held = rows if held is None else np.concatenate([held, rows])
                key = held[:, :2]
                cut = np.flatnonzero((key != key[-1]).any(axis=1))
                done, held = (held[: cut[-1] + 1], held[cut[-1] + 1 :]) if len(cut) else (held[:0], held)
            else:
                done = held if held is not None else np.zeros((0, 3), np.int64)
            new = np.flatnonzero(np.append(True, (done[1:, :2] != done[:-1, :2]).any(axis=1))) if len(done) else np.zeros(0, int)
            out = [np.zeros((0, 2), np.int64)]
            for i, j in zip(new.tolist(), [*new[1:].tolist(), len(done)], strict=False):
                if j - i > 1:
                    own = done[i:j, 2].copy().view(np.uint64)
                    group = linked_groups(own, distance)
                    hit = group != own
                    out.append(np.column_stack([own[hit].view(np.int64), group[hit].view(np.int64)]))
            a, b = np.concatenate(out).T
            yield pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], names=["a", "b"])

    return every.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(join, "a long, b long").distinct()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``edges`` that is not a root.

    Alternates two contractions until nothing changes: each node points its
    larger neighbours, then its smaller ones, to the smallest. A node's
    minimum is pre-aggregated, so its neighbours need not fit into one task.
    """

    def pointed(pairs: DataFrame, larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        near = pairs.join(splittable(least), "a")
        if larger:
            return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return near.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "components")
    before, now = None, state(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = pointed(both, larger=True).distinct()
        edges = stored(pointed(edges, larger=False).where("a != b").distinct(), "components")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _grouped(docs: DataFrame, shingle: int, distance: int, group_limit: int = 20_000) -> DataFrame:
    """The rows of ``near_duplicates`` with ``root``, a fingerprint that names the component even where ids repeat."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    root = components(links(distinct, distance, group_limit))
    of = distinct.join(root, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = of.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(of.join(smallest, "root").select("fingerprint", "component", "root"), "fingerprint").select("id", "tag", "fingerprint", "component", "root")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, group_limit: int = 20_000) -> DataFrame:
    """The component of every row under links of ``distance`` differing fingerprint bits or fewer.

    Returns ``id``, ``tag``, ``fingerprint`` (long) and ``component`` (the
    smallest id in the component). Texts without words have fingerprint 0 and
    are linked like any other; rows without doc_id come last.
    """
    return _grouped(docs, shingle, distance, group_limit).drop("root")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each component: the one with the smallest doc_id, all columns unchanged.

    Of rows that are equal in doc_id and text, any one stays.
    """
    rows = _grouped(docs, shingle, distance).groupBy("root", "id", "tag").agg(F.count(F.lit(1)).alias("rows"))
    stays = stored(rows.groupBy("root").agg(F.min(F.struct("id", "tag", "rows")).alias("own")).select("own.*"), "kept_rows")
    single = keyed_rows(docs).join(stays.where("rows = 1"), ["id", "tag"], "left_semi").select("doc")
    repeated = splittable(keyed_rows(docs).join(stays.where("rows > 1"), ["id", "tag"], "left_semi"))  # so that each task first reduces its own
    return single.unionByName(repeated.groupBy("id", "tag").agg(F.first("doc").alias("doc")).select("doc")).select("doc.*")
