"""A quality score for texts: kernel ridge regression on random Fourier features.

Each text is described by a few statistics of its characters, words and lines.
Random Fourier features turn these into inputs whose inner products approximate a
Gaussian kernel, so a linear fit on them draws curved borders. Each partition
sums its part of the normal equations; only their sum, whose size depends on
the number of features alone, reaches the driver. Isotonic regression then maps
raw scores to the share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwalk.llm.common import small_batches, stored, text_bytes

STATISTICS = (
    "words", "word_length", "longest_word", "distinct_words", "commonest_word", "line_length", "distinct_lines",
    "upper", "digits", "symbols", "marks", "sentence_ends", "not_ascii", "space",
)
BINS = 400


def _kinds() -> np.ndarray:
    """Which byte values count as upper case, digit, symbol, mark, sentence end, not ASCII and space."""
    kinds = np.zeros((256, 7))
    groups = (range(65, 91), range(48, 58), b"#$%&*+<=>@\\^_`{|}~", b"!\"'(),-/:;?[]", b".!?", range(128, 256), b" \t\n\x0b\x0c\r")
    for i, group in enumerate(groups):
        kinds[list(group), i] = 1
    return kinds


KINDS = _kinds()


def statistics_of(text: bytes) -> list[float]:
    """The ``STATISTICS`` of one UTF-8 text; all defined for an empty text."""
    words, lines = text.split(), text.split(b"\n")
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    n, size = max(1, len(words)), max(1, len(text))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KINDS / size
    letters = sum(map(len, words))
    return [
        np.log1p(len(words)),
        letters / n,
        np.log1p(max(map(len, words), default=0)),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        np.log1p(size / len(lines)),
        len(set(lines)) / len(lines),
        *np.sqrt(shares),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` (an array) of every row; null counts as an empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            raw, at = data.tobytes(), at.tolist()
            rows = [statistics_of(raw[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "statistics"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return own.mapInArrow(read, "doc_id long, statistics array<double>")


@dataclass
class QualityModel:
    """A fitted model; ``score`` gives values from 0 to 1, higher for better texts."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([np.ones(len(x)), waves])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.share)


def isotonic(x: np.ndarray, share: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centre and value of each block of the best rising fit (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for at, value, n in zip(x, share, weight, strict=True):
        blocks.append([at * n, value * n, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def fit(examples: DataFrame, features: int = 200, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit a model on rows of ``statistics`` and ``good`` (0 or 1).

    Without examples every text scores 0.5.
    """
    size = len(STATISTICS)
    at = [F.col("statistics")[i] for i in range(size)]
    found = examples.agg(*(F.avg(x) for x in at), *(F.stddev_pop(x) for x in at)).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean=np.array([x or 0.0 for x in found[:size]]),
        scale=np.array([x or 1.0 for x in found[size:]]),
        directions=rng.normal(size=(size, features)) / np.sqrt(size),
        shifts=rng.uniform(0, 2 * np.pi, features),
        weights=np.zeros(features + 1),
        raw=np.array([0.0]),
        share=np.array([0.5]),
    )

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if len(batch):
                z = model.features(np.stack(batch["statistics"]))
                total += z.T @ np.column_stack([z, batch["good"]])
        yield pd.DataFrame({"row": range(features + 1), "sums": list(total)})

    def add(own: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": own["row"][:1], "sums": [np.sum(np.stack(own["sums"]), axis=0)]})

    schema = "row int, sums array<double>"
    parts = examples.select("statistics", "good").mapInPandas(sums, schema).groupBy("row").applyInPandas(add, schema).toPandas()
    if parts.empty:
        return model
    total = np.stack(parts.sort_values("row")["sums"])
    count = total[0, 0]
    if not count:
        return model
    model.weights = np.linalg.solve(total[:, :-1] + ridge * count * np.eye(features + 1) / features, total[:, -1])

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                score = np.clip(model.features(np.stack(batch["statistics"])) @ model.weights, -0.5, 1.5)
                yield pd.DataFrame({"bin": ((score + 0.5) * BINS / 2).round().astype(int), "good": batch["good"]})

    bins = examples.select("statistics", "good").mapInPandas(raw, "bin int, good int").groupBy("bin").agg(F.avg("good").alias("share"), F.count("good").alias("n")).toPandas().sort_values("bin")
    model.raw, model.share = isotonic(bins["bin"].to_numpy() * 2 / BINS - 0.5, bins["share"].to_numpy(), bins["n"].to_numpy())
    return model


def scored(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``text_statistics``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": model.score(np.stack(batch["statistics"]))})

    return statistics.mapInPandas(read, "doc_id long, score double")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is never learned from; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning from the labelled ones that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good); null labels are left
    out, and a repeated id counts once, with its lowest label. Returns
    ``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row.
    """
    statistics = stored(text_statistics(docs), "text_statistics")
    known = labels.where(~held_out(F.col("doc_id"))).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("good"))
    model = fit(statistics.join(known.where("good is not null"), "doc_id").select("statistics", "good"))
    return scored(statistics, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
