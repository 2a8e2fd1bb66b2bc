"""Streaming monitor: postings landed per platform per hour of fetch time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import config
from ..functions import json as J
from ..sources.payloads import with_posting_array


def on_time(payloads: DataFrame, late_after_hours: int = config.LATE_AFTER_HOURS) -> DataFrame:
    """Payloads that landed within ``late_after_hours`` of their fetch."""
    return payloads.where(F.col("landed_at") <= F.col("fetched_at") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS"))


def fetch_facts(payloads: DataFrame) -> DataFrame:
    """Each landed row reduced where it is read to its keys, times, status and posting count."""
    arr = with_posting_array(payloads)
    n = F.coalesce(F.size(F.filter(F.col("postings"), lambda p: J.is_object(p))), F.lit(0))
    return arr.select(
        "payload_id", "platform", "status", "fetched_at", "landed_at",
        F.when(F.col("postings").isNotNull(), n).otherwise(0).alias("_n"),
    )


def hourly_counts(facts: DataFrame) -> DataFrame:
    """Fetches, failures and postings per platform and UTC hour of fetch (batch or stream)."""
    return (
        facts.groupBy("platform", F.window("fetched_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(F.col("status") != 200).alias("failed"),
            F.sum("_n").cast("bigint").alias("postings"),
        )
        .select("platform", F.col("w.start").alias("window_start"), "fetches", "failed", "postings")
    )


def start_hourly_stream(
    payload_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Emit each (platform, hour) once the watermark shows it can no longer change.

    Late payloads are dropped by rule before aggregation, and each payload
    is reduced to a few numbers before copies are dropped, so the state and
    the shuffle hold no response bodies. The watermark on
    fetch time trails by the lateness bound: a payload arriving in landing
    order is never behind it, and a window is final once it passes.
    """
    delay = f"{config.LATE_AFTER_HOURS} hours"
    facts = fetch_facts(on_time(payload_stream))
    stream = facts.withWatermark("fetched_at", delay).dropDuplicatesWithinWatermark(["payload_id"])
    writer = (
        hourly_counts(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def final_hourly_counts(spark: SparkSession, emitted_path: str, all_payloads: DataFrame) -> DataFrame:
    """Windows emitted by the stream plus, once the input has ended, those still open.

    At the end of input no further payload can arrive, so the windows that the
    watermark has not passed are final too. Only payloads fetched since then
    are counted for them.
    """
    schema = "platform string, window_start timestamp, fetches bigint, failed bigint, postings bigint"
    emitted = spark.read.schema(schema).parquet(emitted_path)
    payloads = on_time(all_payloads)
    watermark = F.max("fetched_at") - F.expr(f"INTERVAL {int(config.LATE_AFTER_HOURS)} HOURS")
    open_since = payloads.agg(F.date_trunc("hour", watermark).alias("open_since"))
    recent = payloads.crossJoin(F.broadcast(open_since)).where(F.col("fetched_at") >= F.col("open_since")).drop("open_since")
    last = hourly_counts(fetch_facts(recent).dropDuplicates(["payload_id"]))
    return emitted.unionByName(last.join(emitted.select("platform", "window_start"), ["platform", "window_start"], "left_anti"))
