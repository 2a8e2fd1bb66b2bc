"""Stored tables as immutable Parquet snapshots with append folders.

Layout under ``root``::

    <table>/v=<n>/full.<id>/             a complete snapshot (absent for v=0)
    <table>/v=<n>/append/<run>.<id>/     rows appended after that snapshot
    <table>/v=<n>/patch/<column>/<place>.<run>.<id>/    new values of one column, by key

Every write goes to a new folder with a fresh ``<id>`` and is never written
over; a folder counts once Spark has committed it (``_SUCCESS``), so a
write cut short by a failure is simply ignored. A table reads as its latest
committed snapshot -- or the base DataFrame it started from -- plus the
committed appends since, with the last patch of each key applied. A run whose append is already committed is not
written again, so a rerun after a stop (or a replayed stream batch) never
adds its rows twice.

Patches let a run change a few rows of a large table without writing the table
anew. Now and then they are merged into one, or into a new snapshot once they
hold a fair share of the table's keys, so a read never meets many of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How many patches of a column are kept apart before they are merged.
MERGE_AFTER = 32
# Merged patches become a new snapshot from this share of the table's rows on.
SNAPSHOT_SHARE = 0.25


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- layout ------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory())

    def _committed(self, path: str) -> bool:
        return self._fs.exists(self._Path(path + "/_SUCCESS"))

    def _full(self, table: str, v: int) -> str | None:
        folder = self.path(table, f"v={v}")
        done = [c for c in self._children(folder) if c.startswith("full.") and self._committed(f"{folder}/{c}")]
        return f"{folder}/{done[0]}" if done else None

    def _version(self, table: str) -> int:
        versions = [int(c[2:]) for c in self._children(self.path(table)) if c.startswith("v=")]
        full = [v for v in versions if self._full(table, v)]
        return max(full) if full else 0

    def _appends(self, table: str, v: int) -> list[tuple[str, str]]:
        """(run, path) of committed appends of version ``v``."""
        folder = self.path(table, f"v={v}", "append")
        out = []
        for child in self._children(folder):
            if self._committed(f"{folder}/{child}"):
                out.append((child.rsplit(".", 1)[0], f"{folder}/{child}"))
        return out

    def _patches(self, table: str, v: int, column: str) -> list[tuple[int, str, str]]:
        """(place, run, path) of the patches of ``column`` in force; a merged one replaces those before it."""
        folder = self.path(table, f"v={v}", "patch", column)
        out = []
        for child in self._children(folder):
            if self._committed(f"{folder}/{child}"):
                place, run = child.rsplit(".", 1)[0].split(".", 1)
                out.append((int(place), run, f"{folder}/{child}"))
        out.sort(key=lambda patch: (patch[0], patch[1] == ""))
        merged = [i for i, (_place, run, _path) in enumerate(out) if run == ""]
        return out[merged[-1] :] if merged else out

    def _last_values(self, column: str, patches: list[tuple[int, str, str]]) -> DataFrame:
        """One row per patched key, with the place and value of its last patch in ``_last``."""
        rows = self.spark.read.parquet(*[path for _place, _run, path in patches])
        key = [c for c in rows.columns if c not in (column, "_place")]
        return rows.groupBy(*key).agg(F.max_by(F.struct("_place", column), "_place").alias("_last"))

    def exists(self, table: str) -> bool:
        return table in self.base or bool(self._children(self.path(table)))

    # -- reads -------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        v = self._version(table)
        if v > 0:
            df = self.spark.read.parquet(self._full(table, v))
        elif table in self.base:
            df = self.base[table]
        else:
            df = None
        if paths := [path for _run, path in self._appends(table, v)]:
            parts = self.spark.read.parquet(*paths)  # one scan, however many appends there are
            df = parts if df is None else df.unionByName(parts.select(*df.columns))
        if df is None:
            raise FileNotFoundError(f"table {table!r} has no rows stored under {self.root}")
        columns = df.columns
        for column in self._children(self.path(table, f"v={v}", "patch")):
            if patches := self._patches(table, v, column):
                last = self._last_values(column, patches)
                df = df.join(last, [c for c in last.columns if c != "_last"], "left")
                value = F.when(F.col("_last").isNotNull(), F.col("_last")[column]).otherwise(F.col(column))
                df = df.withColumn(column, value).select(*columns)
        return df

    # -- writes ------------------------------------------------------------
    def held(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` aside and read them back: they are fixed, but belong to no table yet."""
        target = self.path("held", uuid.uuid4().hex)
        rows.write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(rows.schema).parquet(target)

    def append(self, table: str, rows: DataFrame, run_id: str) -> str | None:
        """Append ``rows`` under ``run_id``, unless that run's append is already committed."""
        v = self._version(table)
        for run, path in self._appends(table, v):
            if run == run_id:
                return path
        target = self.path(table, f"v={v}", "append", f"{run_id}.{uuid.uuid4().hex}")
        rows.write.mode("errorifexists").parquet(target)
        return target

    def patch(self, table: str, column: str, rows: DataFrame, run_id: str) -> None:
        """Set ``column`` of the stored rows that ``rows`` names; its other columns are the key.

        Writes only ``rows``. Keys that no stored row has change nothing, null keys
        match no row, and of several patches of a key the last counts. Each key
        should come once in ``rows``, and all patches of a column share their key columns.
        """
        v = self._version(table)
        patches = self._patches(table, v, column)
        if any(run == run_id for _place, run, _path in patches):
            return
        place = patches[-1][0] + 1 if patches else 0
        target = self.path(table, f"v={v}", "patch", column, f"{place:010d}.{run_id}.{uuid.uuid4().hex}")
        rows.withColumn("_place", F.lit(place)).write.mode("errorifexists").parquet(target)
        if len(patches) + 1 >= MERGE_AFTER:
            self._merge_patches(table, v, column)

    def _merge_patches(self, table: str, v: int, column: str) -> None:
        patches = self._patches(table, v, column)
        last = self._last_values(column, patches)
        target = self.path(table, f"v={v}", "patch", column, f"{patches[-1][0]:010d}..{uuid.uuid4().hex}")
        last.select("*", "_last.*").drop("_last").write.mode("errorifexists").parquet(target)
        if self.spark.read.parquet(target).count() >= SNAPSHOT_SHARE * self.read(table).count():
            self.snapshot(table, self.read(table))

    def snapshot(self, table: str, rows: DataFrame) -> str:
        """Write a complete new version of ``table`` to a new folder."""
        target = self.path(table, f"v={self._version(table) + 1}", f"full.{uuid.uuid4().hex}")
        rows.write.mode("errorifexists").parquet(target)
        return target
