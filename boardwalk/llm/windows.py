"""Find every window of a fixed length that occurs again in a corpus.

A unit is a byte or a word. Shuffling one row for each window would move many
times the corpus, so neighbouring windows travel together. Each window is
filed under its *anchor*: the run of ``gram`` units inside it with the
smallest hash. Equal windows have equal anchors, at the same place. A *span*
is the stretch of windows that share one anchor occurrence.

1. Spans are counted by anchor. An anchor that occurs once has no repeated
   window, and its span is finished.
2. Spans with equal contents repeat as a whole. One of them goes on, to be
   compared with spans that share the anchor but not all of the contents.
3. These meet in one task per anchor, which compares window by window. An
   anchor with more than ``group_limit`` spans is instead counted window by
   window in an aggregate, so no group has to fit into one task.

Equality is decided on the 64-bit anchor hash together with a 64-bit hash of
the span or window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwalk.llm.common import NO_ID, keyed_text, small_batches, splittable, stored, text_bytes

BLOCK = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

SPANS = "id long, tag long, lo int, n int, gram long, span long"
SLICES = "id long, tag long, lo int, gram long, wide boolean, piece binary"
COVERED = "id long, tag long, lo int, hi int"
WINDOWS = "id long, tag long, lo int, gram long, window long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


# One random-looking number for each byte value.
BYTE_CODES = _mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
WORD_CODES = np.where(SPACE, np.uint64(0), BYTE_CODES)


def words_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word in ``data``, and where each row's words begin.

    ``starts`` holds the first byte of each row and the length of ``data``.
    """
    word = ~SPACE[data]
    begin, end = word.copy(), word.copy()
    begin[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    inner = starts[(starts > 0) & (starts < len(data))]  # words do not go on in the next row
    begin[inner], end[inner - 1] = word[inner], word[inner - 1]
    first = np.flatnonzero(begin)
    return first, np.flatnonzero(end) + 1, np.searchsorted(first, starts)


def word_codes(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit code for each word that begins at ``first``."""
    out, step = [], 50_000
    for i in range(0, len(first), step):
        own = first[i : i + step]
        last = first[i + step] if i + step < len(first) else len(data)
        part = data[own[0] : last]
        lengths = np.diff(np.append(own, last))
        inside = np.arange(len(part)) - np.repeat(own - own[0], lengths)
        power = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
        out.append(_mixed(np.add.reduceat(WORD_CODES[part] * power[inside], own - own[0])))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` codes from each position on."""
    have = 1
    while have < length:
        step = min(have, length - have)
        later = codes[step:]
        codes = codes[:-step] * np.uint64(0xD6E8FEB86659FD93 + 2 * have) + (later ^ (later >> np.uint64(29)))
        have += step
    return _mixed(codes)


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def spans(codes: np.ndarray, starts: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, ...]:
    """Row, first window, last window (by position in ``codes``) and anchor hash of every span.

    ``codes`` holds the rows one after another; no window crosses rows.
    """
    anchors, lows, hashes = [], [], []
    block, place = BLOCK - window, np.uint64(BLOCK - 1)
    for at in range(0, len(codes) - window + 1, block):
        grams = rolling(codes[at : at + block + window - 1], gram)
        found = _smallest((grams & ~place) | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
        anchor = (found & place).astype(np.int64)
        new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        anchors.append(anchor[new] + at)
        lows.append(new + at)
        hashes.append(grams[anchor[new]])
    if not anchors:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    anchor, low, grams = map(np.concatenate, (anchors, lows, hashes))
    new = np.append(True, anchor[1:] != anchor[:-1])  # a span can go on in the next block
    anchor, low, grams = anchor[new], low[new], grams[new]
    high = np.append(low[1:] - 1, len(codes) - window)
    row = np.searchsorted(starts, anchor, "right") - 1
    low, high = np.maximum(low, starts[row]), np.minimum(high, starts[row + 1] - window)
    inside = low <= high
    return row[inside], low[inside], high[inside], grams[inside]


def _units(column: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes for hashing, the same as stored units, and where each row begins."""
    data, starts = text_bytes(column)
    if not words:
        return BYTE_CODES[data], data, starts
    first, _, begin = words_of(data, starts)
    codes = word_codes(data, first)
    return codes, codes, begin


def repeated_windows(docs: DataFrame, window: int, gram: int, words: bool, earlier: bool, group_limit: int = 10_000) -> DataFrame:
    """The parts of each text that repeated windows cover: ``id``, ``tag``, ``lo``, ``hi``, in units.

    ``earlier``: a window counts only if it also starts in a document with a
    smaller id; otherwise any second start counts. Parts can overlap.
    """
    texts = keyed_text(docs)

    def to_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            codes, units, starts = _units(batch.column("text"), words)
            row, low, high, grams = spans(codes, starts, gram, window)
            view, size = memoryview(units.tobytes()), units.itemsize
            digest = xxhash.xxh3_64_intdigest
            ends = zip((low * size).tolist(), ((high + window) * size).tolist(), strict=True)
            content = np.fromiter((digest(view[i:j]) for i, j in ends), np.uint64, len(low))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row)),
                    batch.column("tag").take(pa.array(row)),
                    pa.array((low - starts[row]).astype(np.int32)),
                    pa.array((high - low + 1).astype(np.int32)),
                    pa.array(grams.view(np.int64)),
                    pa.array(content.view(np.int64)),
                ],
                names=["id", "tag", "lo", "n", "gram", "span"],
            )

    found = texts.mapInArrow(to_spans, SPANS)
    again = F.col("first_id") < F.col("last_id") if earlier else F.col("spans") > 1
    counted = (
        found.groupBy("gram")
        .agg(
            F.count(F.lit(1)).alias("spans"),
            F.min("span").alias("least"),
            F.max("span").alias("most"),
            *([F.min("id").alias("first_id"), F.max("id").alias("last_id")] if earlier else []),
        )
        .where(again)
    )
    shared = stored(found.join(splittable(counted), "gram"), "shared_spans")  # read several times below
    same = F.col("least") == F.col("most")
    unlike = shared.where(~same)
    place = F.xxhash64("id", "tag", "lo")
    contents = unlike.groupBy("gram", "span").agg(F.count(F.lit(1)).alias("equal"), F.min("id").alias("first_of"), F.min(place).alias("pick"))
    unlike = unlike.join(splittable(contents), ["gram", "span"])
    whole = shared.where(same & (F.col("id") > F.col("first_id")) if earlier else same).select("id", "tag", "lo", "n")
    whole = whole.unionByName(unlike.where("id > first_of" if earlier else "equal > 1").select("id", "tag", "lo", "n"))
    whole = whole.select("id", "tag", "lo", (F.col("lo") + F.col("n") - 1 + window).cast("int").alias("hi"))
    parts = (
        unlike.where(F.col("id") == F.col("first_of") if earlier else place == F.col("pick"))
        .groupBy("id", "tag")
        .agg(F.collect_set(F.struct("lo", "n", "gram", (F.col("spans") > group_limit).alias("wide"))).alias("parts"))
    )

    def to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, starts = text_bytes(batch.column("text"))
            parts = batch.column("parts")
            row = np.repeat(np.arange(batch.num_rows), np.diff(parts.offsets.to_numpy()))
            part = parts.flatten()
            low = part.field("lo").to_numpy()
            last = low + part.field("n").to_numpy() + window - 2
            if words:
                first, end, begin = words_of(data, starts)
                begins, ends = first[begin[row] + low], end[begin[row] + last]
            else:
                begins, ends = starts[row] + low, starts[row] + last + 1
            view = memoryview(data)
            pieces = [bytes(view[i:j]) for i, j in zip(begins.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("tag").take(pa.array(row)), part.field("lo"), part.field("gram"), part.field("wide"), pa.array(pieces, pa.binary())],
                names=["id", "tag", "lo", "gram", "wide", "piece"],
            )

    slices = texts.join(parts, ["id", "tag"]).mapInArrow(to_slices, SLICES)

    def windows_in(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, offset and hash of every window of a batch of slices."""
        codes, _, starts = _units(batch.column("piece"), words)
        counts = np.diff(starts) - window + 1
        row = np.repeat(np.arange(batch.num_rows), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        return row, offset, rolling(codes, window)[starts[row] + offset]

    def within_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            row, offset, value = windows_in(batch)
            grams = batch.column("gram").to_numpy().view(np.uint64)
            ids = batch.column("id").to_numpy()[row]
            _, group = np.unique(_mixed(value + grams[row]), return_inverse=True)
            if earlier:
                least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
                np.minimum.at(least, group, ids)
                hit = least[group] < ids
            else:
                hit = np.bincount(group)[group] > 1
            row, offset = row[hit], offset[hit]
            new = np.append(True, (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(row)]
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(row))[: len(first)] - 1
            low = batch.column("lo").to_numpy()[row[first]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row[first])),
                    batch.column("tag").take(pa.array(row[first])),
                    pa.array((low + offset[first]).astype(np.int32)),
                    pa.array((low + offset[last] + window).astype(np.int32)),
                ],
                names=["id", "tag", "lo", "hi"],
            )

    def to_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "piece"):
            row, offset, value = windows_in(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("tag").take(pa.array(row)), pa.array((batch.column("lo").to_numpy()[row] + offset).astype(np.int32)), batch.column("gram").take(pa.array(row)), pa.array(value.view(np.int64))],
                names=["id", "tag", "lo", "gram", "window"],
            )

    near = slices.where(~F.col("wide")).repartition("gram").sortWithinPartitions("gram").mapInArrow(within_groups, COVERED)
    single = slices.where("wide").mapInArrow(to_windows, WINDOWS)
    twice = single.groupBy("gram", "window").agg(F.count(F.lit(1)).alias("starts"), F.min("id").alias("first_id")).where("starts > 1")
    far = (
        single.join(splittable(twice), ["gram", "window"])
        .where(F.col("id") > F.col("first_id") if earlier else F.col("starts") > 1)
        .select("id", "tag", "lo", (F.col("lo") + window).cast("int").alias("hi"))
    )
    return whole.unionByName(near).unionByName(far)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches regrouped so that rows of one ``gram``, which follow each other, stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        grams = batch.column("gram").to_numpy()
        if not len(grams):
            continue
        other = np.flatnonzero(grams != grams[-1])
        cut = int(other[-1]) + 1 if len(other) else 0
        if held and (cut or grams[0] != held[-1].column("gram")[-1].as_py()):
            yield joined([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield joined(held)


def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches([b for b in batches if b.num_rows] or batches[:1])


def without_covered(docs: DataFrame, covered: DataFrame, words: bool) -> DataFrame:
    """Every text without the covered units: ``doc_id``, ``units``, ``removed``, ``cuts``, ``kept``.

    ``cuts`` lists the removed runs as [begin, end); touching runs are one.
    ``kept`` holds the bytes left, or the words left joined by one space.
    """
    texts = keyed_text(docs)
    parts = covered.groupBy("id", "tag").agg(F.collect_set(F.struct("lo", "hi")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, starts = text_bytes(batch.column("text"))
            begin = words_of(data, starts)[2] if words else starts
            lists = batch.column("parts")
            size = np.diff(begin)
            change = np.zeros(begin[-1] + batch.num_rows + 1, np.int32)  # one place more for each row, so that runs end in their own row
            shift = begin[:-1] + np.arange(batch.num_rows)
            part = lists.flatten()
            row = np.repeat(np.arange(batch.num_rows), np.nan_to_num(np.asarray(lists.value_lengths().fill_null(0))).astype(np.int64))
            np.add.at(change, shift[row] + part.field("lo").to_numpy(), 1)
            np.add.at(change, shift[row] + part.field("hi").to_numpy(), -1)
            inside = np.cumsum(change) > 0
            removed, cuts, kept = [], [], []
            view = data.tobytes()
            for i, (at, n) in enumerate(zip(shift.tolist(), size.tolist(), strict=True)):
                edges = np.flatnonzero(np.diff(inside[at : at + n + 1], prepend=False)).tolist()
                runs = list(zip(edges[::2], edges[1::2], strict=True))
                removed.append(sum(b - a for a, b in runs))
                cuts.append([{"lo": a, "hi": b} for a, b in runs])
                own = view[starts[i] : starts[i + 1]]
                own = own.split() if words else own
                stops = [0, *(x for run in runs for x in run), n]
                left = [own[a:b] for a, b in zip(stops[::2], stops[1::2], strict=True)]
                kept.append(b" ".join(w for part in left for w in part) if words else b"".join(left))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(size, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(cuts, pa.list_(pa.struct([("lo", pa.int32()), ("hi", pa.int32())]))),
                    pa.array(kept, pa.binary()),
                ],
                names=["id", "units", "removed", "cuts", "kept"],
            )

    out = texts.join(parts, ["id", "tag"], "left").select("id", "text", "parts")
    out = out.mapInArrow(cut, "id long, units long, removed long, cuts array<struct<lo: int, hi: int>>, kept binary")
    return out.select(F.expr(f"nullif(id, {NO_ID})").alias("doc_id"), "units", "removed", "cuts", "kept")
