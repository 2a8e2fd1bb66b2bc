"""Exact duplicates: two-pass Bloom filtering, then grouping of the possible repeats only.

The first pass sets the filter bits that two or more rows hit. The second
pass tests every row against the filter. A row with an unset bit is alone with
its text and passes straight through, without a shuffle. The others, a
few of them false alarms, are grouped by the SHA-256 of the text, so
the result is exact whatever the filter's error rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwalk.llm.common import ordered_id, splittable, stored

# Bits in one of Spark's bitmaps; each is a block of the filter.
BLOCK_BITS = 32_768


def without_space(text: Column) -> Column:
    """The text without spaces, tabs and line or page breaks (U+0020, U+0009 to U+000D)."""
    text = F.coalesce(text, F.lit(""))
    for space in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def _bits(text_hash: Column) -> tuple[Column, Column]:
    """The two bits of a row within its block."""
    return tuple(F.shiftrightunsigned(text_hash, n).bitwiseAND(BLOCK_BITS - 1).cast("int") for n in (49, 34))


def _is_set(bits: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.get(F.array(*(byte.bitwiseAND(1 << n) for n in range(8))), bit.bitwiseAND(7)) > 0


def exact_duplicates(docs: DataFrame, carry: list[str] | None = None, bits_per_row: int = 16, max_filter_bits: int = 2**29) -> DataFrame:
    """Group rows whose texts are equal apart from white space.

    Returns ``doc`` (a struct of the columns named in ``carry``, all by
    default), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for
    every row. The row with the longest original text stays, then the one
    with the smallest doc_id (null last); of rows equal in both, one.
    Null counts as an empty text, and all empty texts are one group.

    The filter has ``bits_per_row`` bits for each row, up to
    ``max_filter_bits`` (64 MB), which bounds what is broadcast. A fuller
    filter lets more single rows into the shuffle and changes no result.
    """
    blocks = max(1, min(max_filter_bits, docs.count() * bits_per_row) // BLOCK_BITS)
    rows = docs.select(
        F.struct(*(carry or ["*"])).alias("doc"),
        "doc_id",
        ordered_id().alias("id"),
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        F.sha2(without_space(F.col("text")), 256).alias("text_sha256"),
    )
    text_hash = F.xxhash64("text_sha256")
    one, two = _bits(text_hash)
    block = F.pmod(text_hash, F.lit(blocks)).alias("block")
    repeated = (
        rows.select(block, F.explode(F.array_distinct(F.array(one, two))).alias("bit"))
        .groupBy("block", "bit")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where("hits > 1")
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    repeated = stored(repeated, "repeated_bits")  # the rows are tested twice below
    tested = rows.withColumn("block", block).join(F.broadcast(repeated), "block", "left")
    maybe = F.coalesce(_is_set(F.col("bits"), one) & _is_set(F.col("bits"), two), F.lit(False))

    # Stored, so that the row number means the same row in both uses.
    possible = stored(tested.where(maybe).drop("block", "bits").withColumn("row", F.monotonically_increasing_id()), "exact_dedup")
    first = F.min(F.struct((-F.col("chars")).alias("order"), "id", "row", "doc_id"))
    groups = possible.groupBy("text_sha256").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    grouped = possible.join(splittable(groups), "text_sha256").select(
        "doc",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
    single = tested.where(~maybe).select("doc", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return single.unionByName(grouped)
