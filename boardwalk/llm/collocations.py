"""Phrases whose words occur together far more often than chance would have it.

Counting every phrase of two to five words would give five rows for each word of
the corpus. Instead each word gives one row: the window of the words from it on,
padded with '' where its piece of text ends. Only these longest windows are
counted. Each shorter phrase is a prefix of them, so one ROLLUP over the words of
the window sums the counts of all phrases.

A phrase is at most as frequent as every phrase inside it. Two passes therefore
count phrases in a table of fixed size, by hash: first words and pairs, then longer
phrases made of frequent pairs. What stays below the wanted frequency there is rare
for certain, and windows are padded from there on, so few different ones are left. With
more phrases than a table can tell apart, fewer windows are shortened; the
counts of frequent phrases are exact in any case.

Each task passes on a table of its own, and once each frequent window that it holds. The
texts are therefore read by a number of tasks that follows the cores, not the size of the
corpus; otherwise these rows would grow with the tasks as well as with the frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardwalk.llm.common import small_batches, stored, text_bytes
from boardwalk.llm.windows import SPACE, word_codes, words_of

LONGEST = 5
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
CHUNK = 1 << 16
TASKS_PER_CORE = 2
# Which table counts the phrases of each length.
TABLE = {1: 0, 2: 0, 3: 1, 4: 1, 5: 1}


def _folded() -> np.ndarray:
    """Each byte value as it is counted: A-Z in lower case, every character that ends a piece as a line feed."""
    folded = np.arange(256, dtype=np.uint8)
    folded[ord("A") : ord("Z") + 1] += 32
    folded[list(b".,;:!?\n\x0b\x0c\r")] = 10
    return folded


FOLDED = _folded()


@dataclass
class Words:
    """The words of a batch of texts, one after another."""

    text: pa.StringArray  # and '' as one more entry
    codes: np.ndarray
    row: np.ndarray
    joined: np.ndarray  # whether the next word lies in the same piece

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, starts = text_bytes(column)
        data = FOLDED[data]
        first, end, begin = words_of(data, starts)
        row = np.repeat(np.arange(len(column)), np.diff(begin))
        piece = np.cumsum(data == 10)[first]
        joined = np.append((row[1:] == row[:-1]) & (piece[1:] == piece[:-1]), False)[: len(row)]
        at = np.concatenate([[0], np.cumsum(end - first), [np.sum(end - first)]]).astype(np.int32)
        text = pa.StringArray.from_buffers(len(first) + 1, pa.py_buffer(at), pa.py_buffer(data[~SPACE[data]]))
        return cls(text, word_codes(data, first), row, joined)

    def phrases(self, tables: list[np.ndarray], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, two words and so on: the hash of the phrase at each word, and whether it may be frequent."""

        def later(values: np.ndarray, steps: int) -> np.ndarray:
            return np.append(values[steps:], np.zeros(min(steps, len(values)), values.dtype))

        hashes, alive = self.codes, np.ones(len(self.codes), bool)
        for size in range(1, LONGEST + 1):
            if size > 1:
                hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + later(self.codes, size - 1)
                hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                alive = alive & later(alive, 1) & self.joined
            if TABLE[size] < len(tables):
                value = hashes >> np.uint64(64 - bits)
                alive = alive & (tables[TABLE[size]][value >> np.uint64(3)] >> (7 - (value & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            yield hashes, alive


def frequent_hashes(texts: DataFrame, least: int, tables: list[np.ndarray], bits: int) -> np.ndarray:
    """The next of ``tables``: a bit for each of ``2**bits`` hash values, set if the phrases that have it occur ``least`` times in all.

    Each task counts up to ``least`` in a table of its own. These are summed by parts.
    """
    kind, size = np.min_scalar_type(least), min(CHUNK, 1 << bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, kind)
        for batch in small_batches(batches, "text"):
            phrases = enumerate(Words.of(batch.column("text")).phrases(tables, bits), 1)
            found = [hashes[alive] for length, (hashes, alive) in phrases if TABLE[length] == len(tables)]
            value, times = np.unique(np.concatenate(found) >> np.uint64(64 - bits), return_counts=True)
            table[value] = np.minimum(table[value] + times, least)
        for part, own in enumerate(table.reshape(-1, size)):
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([own.tobytes()])], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                own = np.frombuffer(counts.as_buffer(), kind)
                sums[part] = np.minimum(sums.get(part, 0) + own.astype(np.int64), least)
        found = [(part, np.packbits(own >= least).tobytes()) for part, own in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.int32()), pa.array([b for _, b in found], pa.binary())], names=["part", "flags"])

    flags = np.zeros((1 << bits) // 8, np.uint8).reshape(-1, size // 8)
    counted = texts.select("text").mapInArrow(count, "part int, counts binary").repartition("part")
    for part, own in counted.mapInArrow(add, "part int, flags binary").collect():  # 2**bits bits in all
        flags[part] = np.frombuffer(own, np.uint8)
    return flags.reshape(-1)


def summed(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """The same windows, each once."""
    names = batches[0].schema.names
    sums = pa.Table.from_batches(batches).group_by(names[:-1], use_threads=False).aggregate([("n", "sum")])
    return sums.rename_columns(["n" if c == "n_sum" else c for c in sums.column_names]).select(names).combine_chunks().to_batches()


def longest_windows(texts: DataFrame, tables: list[np.ndarray], bits: int, most: int = 1_000_000) -> DataFrame:
    """``lang``, ``WORDS`` and ``n``: how often each padded window begins at a word.

    Tasks sum up to ``most`` windows before they pass them on, so rows can repeat.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for found in windows(batches):
            held.append(found)
            if sum(b.num_rows for b in held) > most:
                held = summed(held)
                if sum(b.num_rows for b in held) > most // 2:
                    yield from held
                    held = []
        if held:
            yield from summed(held)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = Words.of(batch.column("text"))
            none = len(words.codes)
            if not none:
                continue
            key, places = np.zeros(none, np.uint64), []
            for k, (hashes, alive) in enumerate(words.phrases(tables, bits)):
                key = np.where(alive, hashes, key)
                places.append(np.where(alive, np.arange(none) + k, none))
            langs = batch.column("lang").dictionary_encode().indices.to_numpy()[words.row]
            _, one, times = np.unique(key + langs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_counts=True)
            lang = batch.column("lang").take(pa.array(words.row[one]))
            yield pa.RecordBatch.from_arrays([lang, *(words.text.take(pa.array(p[one])) for p in places), pa.array(times)], names=["lang", *WORDS, "n"])

    return texts.mapInArrow(read, ", ".join(["lang string", *(f"{w} string" for w in WORDS), "n long"]))


def phrase_counts(docs: DataFrame, least: int, bits: int = 24) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``f`` of every phrase of one to ``LONGEST`` words with ``least`` occurrences.

    The row of size 0 of each language counts all its words. Null texts count as
    empty, null languages as 'und'.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.coalesce(TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism)
    tables: list[np.ndarray] = []
    for _ in set(TABLE.values()):
        tables.append(frequent_hashes(texts, least, list(tables), bits))
    windows = longest_windows(texts, tables, bits).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"))
    last = F.coalesce(*reversed(WORDS))
    whole = sums.where(F.col("lang").isNotNull() & ((F.col("f") >= least) & (last != "") | last.isNull()))
    size = sum((F.col(w).isNotNull().cast("int") for w in WORDS), F.lit(0))
    return whole.select("lang", F.concat_ws(" ", *WORDS).alias("phrase"), size.alias("size"), "f")


def _inner_phrases(words: str) -> str:
    """SQL for the phrases of two words and more that lie in an array of words, without the whole."""
    inner = f"transform(sequence(1, size({words}) - n + 1), i -> array_join(slice({words}, i, n), ' '))"
    return f"flatten(transform(sequence(2, size({words}) - 1), n -> {inner}))"


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, covered: int = 100, bits: int = 24) -> DataFrame:
    """The ``most`` highest-scoring phrases of two to ``LONGEST`` words of each language.

    A phrase has to occur ``least`` times. It is cut in two at each place; with
    l and r as the counts of the parts, a as its own and n as the number of words, a cut
    scores floor(1000 a n / (l r)), and the lowest cut counts. A phrase is left out
    if a longer one holds it and has at least ``covered`` percent of its occurrences.

    Ranks follow the score, then a, then the phrase. Repeated rows count each time.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    counts = stored(phrase_counts(docs, least, bits), "phrase_counts")
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.where("size > 1").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))

    def part(name: str) -> DataFrame:
        return counts.where("size > 0").select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("l_part"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("r_part"))
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(totals, "lang")
    score = F.expr("(1000BD * cast(a as decimal(19, 0)) * n) div (cast(l as decimal(19, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("size(words) > 2").select("lang", "a", F.explode(F.expr(_inner_phrases("words"))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
