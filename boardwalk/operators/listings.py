"""Which postings the boards still list, from the responses landed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..sources.payloads import with_posting_array
from . import fields


def listed_postings(payloads: DataFrame) -> DataFrame:
    """One row for each readable fetch and posting id that it lists; a fetch that lists nothing has one row with a null id.

    A response counts as readable when its postings can be read, an empty
    array included. Only keys and times are kept of it.
    """
    readable = with_posting_array(payloads).where(F.col("postings").isNotNull())
    rows = readable.select("payload_id", "platform", "company_code", "fetched_at", F.explode_outer("postings").alias("p"))
    posting_id = F.when(J.is_object(F.col("p")), fields.posting_id())
    return rows.select("payload_id", "platform", "company_code", "fetched_at", posting_id.alias("platform_job_id")).distinct()


def job_states(listed: DataFrame, companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Whether each stored job is 'open', 'closed' or 'unknown', when it was last listed and when it was found closed.

    ``listed`` is what ``listed_postings`` gives. Every fetch is first told which
    readable fetch of its company came next. A posting's last listing then also says
    when the posting was first missing, so jobs meet one row for their posting and
    one for their company, however many fetches there were.
    """
    ids = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_code"), "platform").distinct()
    fetches = listed.select("payload_id", "platform", "company_code", "fetched_at").distinct().join(ids, ["company_code", "platform"])
    in_order = Window.partitionBy("company_id").orderBy("fetched_at", "payload_id")
    fetches = fetches.select("company_id", "payload_id", "fetched_at", F.lead("fetched_at").over(in_order).alias("missing_at"))

    shown = listed.where(F.col("platform_job_id").isNotNull()).select("payload_id", "platform_job_id")
    latest = F.max(F.struct("fetched_at", "payload_id", "missing_at")).alias("last")
    postings = shown.join(fetches, "payload_id").groupBy("company_id", "platform_job_id").agg(latest)
    boards = fetches.groupBy("company_id").agg(F.min("fetched_at").alias("first_fetch"))

    known = jobs.select("id", "company_id", "platform_job_id").join(boards, "company_id", "left").join(postings, ["company_id", "platform_job_id"], "left")
    closed_at = F.when(F.col("last").isNull(), F.col("first_fetch")).otherwise(F.col("last.missing_at"))
    state = F.when(F.col("first_fetch").isNull(), "unknown").when(closed_at.isNull(), "open").otherwise("closed")
    return known.select("id", state.alias("state"), F.col("last.fetched_at").alias("last_listed"), closed_at.alias("closed_at"))
