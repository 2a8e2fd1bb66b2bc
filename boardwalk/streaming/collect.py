"""Streaming collection: each micro-batch of landed payloads is loaded once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from .. import config
from ..operators.locations import LocationRules
from ..plans.collection import run_collection
from ..plans.store import TableStore

def start_collect_stream(
    spark: SparkSession,
    payload_stream: DataFrame,
    store: TableStore,
    rules: LocationRules,
    posting_pages: DataFrame | None,
    checkpoint: str,
    as_of=config.DEFAULT_AS_OF,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each unseen accepted posting to the store's jobs table, once.

    Each micro-batch runs the collection job against the jobs stored so
    far, with "first" meaning first landed, and appends under the batch id:
    a batch replayed after a restart finds its append already committed and
    writes nothing twice. A payload landing again, in the same or a later
    batch, holds only postings that are already stored or identical to
    ones in its batch, so the load ignores it without any streaming state
    or shuffle of response bodies. Progress lives in ``checkpoint``.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run_collection(
            spark, store, batch, rules, posting_pages, f"stream-{batch_id:010d}", as_of, first_by_landing=True
        )

    writer = payload_stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
