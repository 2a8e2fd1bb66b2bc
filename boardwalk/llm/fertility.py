"""Quality rules: word counts, repetition, and how well a public vocabulary fits the text.

A subword vocabulary spends few tokens on ordinary prose and many on noise. For
each text three figures are taken: characters per token, the share of tokens
that fall back to single bytes, and the entropy of the tokens. What is usual
differs between languages, so the accepted band of each figure comes from the
quartiles of all texts of the same language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwalk.llm.common import keyed_rows, ordered_id, small_batches, stored, text_bytes, text_tag
from boardwalk.llm.windows import SPACE, rolling, word_codes, words_of

SYMBOLS = b"#*$%&|<>"
FIGURES = ("chars_per_token", "byte_share", "token_entropy")
# The least distance of a band's edge from its quartile, for languages whose texts are all alike.
LEAST_MARGIN = {"chars_per_token": 0.1, "byte_share": 0.03, "token_entropy": 1.0}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after another."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class Pieces:
    """Token ids of words, each word encoded once and then remembered, up to ``limit`` words of ``longest`` bytes."""

    def __init__(self, model: bytes, limit: int = 300_000, longest: int = 100):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.processor.get_piece_size()
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(self.size)])
        self.known: dict[int, list[int]] = {}
        self.limit, self.longest = limit, longest

    def of(self, codes: list[int], words: list[bytes]) -> list[list[int]]:
        new = [i for i, code in enumerate(codes) if code not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, list(range(len(codes)))
        found = dict(zip(new, self.processor.encode([words[i].decode() for i in new], num_threads=1), strict=True))
        self.known.update((codes[i], ids) for i, ids in found.items() if len(words[i]) <= self.longest)
        return [found[i] if i in found else self.known[code] for i, code in enumerate(codes)]


def repeated_words(codes: np.ndarray, begin: np.ndarray, window: int = 3) -> np.ndarray:
    """Whether each word lies in a run of ``window`` words that its row holds twice or more."""
    marks = np.zeros(len(codes) + 1, np.int32)
    if len(codes) >= window:
        row = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        at = np.flatnonzero(row[: len(codes) - window + 1] == row[window - 1 :])
        keys = rolling(codes, window)[at] + row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, group, count = np.unique(keys, return_inverse=True, return_counts=True)
        at = at[count[group] > 1]
        np.add.at(marks, at, 1)
        np.add.at(marks, at + window, -1)
    return np.cumsum(marks[:-1]) > 0


def text_figures(docs: DataFrame, model: bytes) -> DataFrame:
    """``COUNTS`` and ``FIGURES`` of every row, with ``id``, ``tag`` (see ``keyed_text``) and ``lang``.

    ``model`` is a SentencePiece model with byte fallback. Words are tokenised
    one by one. A text without words has null figures.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS)] = True
        for batch in small_batches(batches, "text", 2_000_000):
            data, starts = text_bytes(batch.column("text"))
            first, end, begin = words_of(data, starts)
            codes = word_codes(data, first)
            rows, raw, at = batch.num_rows, data.tobytes(), starts.tolist()

            def per_row(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(flags))[edges])

            chars = per_row(((data & 0xC0) != 0x80) & ~SPACE[data], starts)
            dup_lines = []
            for i, j in zip(at[:-1], at[1:], strict=True):
                lines = [line for line in raw[i:j].split(b"\n") if line.strip()]
                dup_lines.append(len(lines) - len(set(lines)))

            distinct, where, word = np.unique(codes, return_index=True, return_inverse=True)
            tokens = pieces.of(distinct.tolist(), [raw[i:j] for i, j in zip(first[where].tolist(), end[where].tolist(), strict=True)])
            lengths = np.array([len(t) for t in tokens], np.int64)
            flat = np.array([i for t in tokens for i in t], np.int64)
            counts = lengths[word]
            ids = flat[ragged((np.cumsum(lengths) - lengths)[word], counts)]
            edges = np.append(0, np.cumsum(counts))[begin]
            n_tokens = np.diff(edges)
            row = np.repeat(np.arange(rows), n_tokens)
            pairs, times = np.unique(row * pieces.size + ids, return_counts=True)
            share = times / n_tokens[pairs // pieces.size]
            entropy = np.bincount(pairs // pieces.size, -share * np.log2(share), rows)
            none = n_tokens == 0
            n = np.maximum(n_tokens, 1)
            counted = (np.diff(begin), chars, per_row(symbol[data], starts), np.array(dup_lines), per_row(repeated_words(codes, begin), begin), n_tokens)
            figures = (chars / n, per_row(pieces.is_byte[ids], edges) / n, entropy)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "tag", "lang")), *(pa.array(x, pa.int64()) for x in counted), *(pa.array(x, pa.float64(), mask=none) for x in figures)],
                names=["id", "tag", "lang", *COUNTS, *FIGURES],
            )

    text = F.coalesce("text", F.lit(""))
    own = docs.select(ordered_id().alias("id"), text_tag(F.col("text")).alias("tag"), F.col("lang").cast("string").alias("lang"), text.alias("text"))
    return own.mapInArrow(read, "id long, tag long, lang string, " + ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in FIGURES]))


def base_failed(min_words: int = 50, most_repeated: int = 50) -> Column:
    """Too few words, or more than ``most_repeated`` percent of them in repeated runs."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def judged(figures: DataFrame, width: float = 3.0) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``text_figures``.

    A text is kept if it passes the base rules and each figure lies within
    ``width`` interquartile ranges of the quartiles of its language. The
    quartiles cover all texts that pass the base rules; texts without a
    language form a group of their own.
    """
    figures = figures.withColumn("base_failed", base_failed())
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 10_000).alias(f"{c}_q") for c in FIGURES]
    bands = figures.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(*quartiles)
    inside = ~F.col("base_failed")
    for c in FIGURES:
        low, high = F.col(f"{c}_q")[0], F.col(f"{c}_q")[1]
        margin = F.greatest(width * (high - low), F.lit(LEAST_MARGIN[c]))
        inside = inside & F.coalesce(F.col(c).between(low - margin, high + margin), F.lit(False))
    return figures.join(bands, F.expr("lang <=> of"), "left").select(*figures.columns, inside.alias("kept"))


def quality_rules(docs: DataFrame, model_path: str) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``, ``lang``); see ``text_figures`` and ``judged``."""
    with open(model_path, "rb") as file:
        model = file.read()
    return judged(stored(text_figures(docs, model), "text_figures"))


def kept_by_rules(docs: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns unchanged."""
    good = quality_rules(docs, model_path).where("kept").select("id", "tag")
    return keyed_rows(docs).join(good, ["id", "tag"], "left_semi").select("doc.*")
