"""Shared parts of the corpus operators: the word rule, row keys and stored intermediate tables."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.session import new_run_dir

# A word is a run of characters other than space, tab and the four line and page breaks.
WORD = r"[^\x20\x09-\x0D]+"

# Stands for a missing doc_id where ids are compared, so such rows come last.
NO_ID = 2**63 - 1


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder below the shared checkpoint folder and read it back.

    The rows are then fixed: later steps read the same ones whatever
    executors are lost, and the plan before them is not run again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def splittable(groups: DataFrame) -> DataFrame:
    """The same rows, for a join of aggregated ``groups`` back to the rows they came from.

    Spark splits a hot key only where both sides of a join are shuffled for
    it. An aggregate on the join key needs no further shuffle, so a hot key
    would stay in one task. ``coalesce`` to the usual number of partitions moves
    nothing, but makes Spark forget how the groups are partitioned.
    """
    return groups.coalesce(int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_id(doc_id: str = "doc_id") -> Column:
    """doc_id as a long, with null last."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))


def text_tag(text: Column) -> Column:
    """A 64-bit hash of the text; null counts as empty. It is never null, so no join adds a filter and scans can be shared."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keyed_text(docs: DataFrame) -> DataFrame:
    """``id``, ``tag`` and ``text`` of every row; (id, tag) names rows that are equal in both.

    Ids may repeat with other texts, hence the tag, a hash of the text.
    """
    return docs.select(ordered_id().alias("id"), text_tag(F.col("text")).alias("tag"), F.coalesce("text", F.lit("")).alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``id`` and ``tag`` as in ``keyed_text``, and ``doc``, a struct of all columns whatever their names."""
    return docs.select(ordered_id().alias("id"), text_tag(F.col("text")).alias("tag"), F.struct("*").alias("doc"))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row begins (one more entry than rows)."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def small_batches(batches, column: str, most: int = 4_000_000):
    """Cut record batches so that each holds about ``most`` bytes of ``column`` at most, or one row."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
