"""Landed API responses: one row per company fetch, exploded into postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..boards import BOARDS, Board
from ..functions import json as J


def posting_array(platform, body_variant, boards: tuple[Board, ...] = BOARDS):
    """The array of postings in a response body, where its platform keeps it."""
    found = None
    for path in dict.fromkeys(b.postings for b in boards):
        ours = platform.isin(*[b.name for b in boards if b.postings == path])
        own = F.try_variant_get(body_variant, path, "array<variant>")
        found = F.when(ours, own) if found is None else found.when(ours, own)
    return found


def with_posting_array(payloads: DataFrame, boards: tuple[Board, ...] = BOARDS) -> DataFrame:
    """Add ``postings`` (array<variant>) to readable status-200 payloads; NULL otherwise.

    A key that a body repeats takes its last value, as JSON readers commonly
    do. Spark rejects such bodies unless the session allows them, so this
    sets that option.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.try_parse_json(F.col("body"))
    return payloads.withColumn(
        "postings", F.when(F.col("status") == 200, posting_array(F.col("platform"), body, boards))
    )


def explode_postings(payloads: DataFrame, keep=("payload_id", "platform", "company_code", "fetched_at"), boards: tuple[Board, ...] = BOARDS) -> DataFrame:
    """One row per JSON-object posting: the ``keep`` columns, ``position`` and ``p`` (VARIANT)."""
    arr = with_posting_array(payloads, boards)
    return (
        arr.select(*keep, F.posexplode("postings").alias("position", "p"))
        .where(J.is_object(F.col("p")))
        .withColumn("position", F.col("position").cast("int"))
    )


def parsed_postings(payloads: DataFrame, boards: tuple[Board, ...] = BOARDS) -> DataFrame:
    """Postings of landed payloads as VARIANT ``p``, keyed by (payload_id, position).

    A payload that landed twice appears twice here. Its copies are
    identical, so callers de-duplicate their (narrow) results with
    ``once_per_posting`` instead of shuffling raw response bodies; results
    that are insensitive to repeats (distinct counts, first/last values)
    need no de-duplication at all.
    """
    return explode_postings(payloads, boards=boards)


def once_per_posting(rows: DataFrame) -> DataFrame:
    """Keep one row per (payload_id, position): drops the copies of a payload landed twice."""
    return rows.dropDuplicates(["payload_id", "position"])


def scan_board_payloads(payloads: DataFrame) -> DataFrame:
    """Explode each successful response into one row per raw posting (JSON text)."""
    rows = parsed_postings(payloads).select(
        "payload_id", "platform", "company_code", "fetched_at", "position", F.to_json("p").alias("posting")
    )
    return once_per_posting(rows)


def fetch_health(payloads: DataFrame, late_after_hours: int = config.LATE_AFTER_HOURS) -> DataFrame:
    """Per (platform, status): fetches, unreadable bodies, postings yielded and late landings.

    Each landed row is reduced to a few numbers where it is read; copies of
    a payload are then dropped on those narrow rows, so bodies never move.
    """
    arr = with_posting_array(payloads)
    n_objects = F.size(F.filter(F.col("postings"), lambda p: J.is_object(p)))
    late = F.col("landed_at") > F.col("fetched_at") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    per_fetch = arr.select(
        "payload_id",
        "platform",
        "status",
        ((F.col("status") == 200) & F.col("postings").isNull()).alias("_unreadable"),
        F.coalesce(F.when(F.col("postings").isNotNull(), n_objects), F.lit(0)).alias("_n"),
        late.alias("_late"),
    ).dropDuplicates(["payload_id"])
    return per_fetch.groupBy("platform", "status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("_unreadable").alias("unreadable"),
        F.sum("_n").cast("bigint").alias("postings"),
        F.count_if("_late").alias("late"),
    )
