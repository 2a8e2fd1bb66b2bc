"""Key assignment for rows appended to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Where ids start counting down in an empty table.
EMPTY_TABLE_BASE = 1 << 62
# Groups that number their own rows.
GROUPS = 4096


def assign_new_ids(new_rows: DataFrame, existing: DataFrame, order_cols, id_col: str = "id") -> DataFrame:
    """Give each new row an id below every existing id, unique within the batch.

    Stored keys may be spread over the whole positive range, so new keys
    count down from the smallest existing one: ``min(id) − 1 − seq``. ``seq``
    depends on the rows alone: they fall into groups by a hash of
    ``order_cols``, which must be unique, and each row's number is its place in
    the group plus the sizes of the groups before. However often and in
    whatever partitions the rows are computed, they get the same ids, without
    a global sort.
    """
    rows = new_rows.withColumn("_group", F.pmod(F.xxhash64(*order_cols), F.lit(GROUPS)))
    before = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_size"))  # GROUPS rows at most
    starts = sizes.select("_group", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    base = existing.agg(F.coalesce(F.min(id_col), F.lit(EMPTY_TABLE_BASE)).alias("_base"))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(*order_cols))
    return (
        rows.withColumn("_place", place)
        .join(F.broadcast(starts), "_group")
        .crossJoin(F.broadcast(base))
        .withColumn(id_col, (F.col("_base") - F.col("_start") - F.col("_place")).cast("bigint"))
        .drop("_base", "_start", "_place", "_group")
    )
