"""Mapping raw platform postings to the canonical posting schema, and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..boards import BOARDS, Board
from ..functions import json as J
from ..functions.dates import parse_posting_date
from ..functions.text import page_text
from . import fields

P = fields.P
PLATFORM = fields.PLATFORM

CANONICAL = [
    "platform_job_id",
    "title",
    "location",
    "employment_type",
    "description",
    "published_date",
    "compensation",
    "compensation_text",
    "url",
]


def employment_type(boards: fields.Boards = BOARDS) -> Column:
    """'FT' for full-time or unstated employment, else the value as sent; null when the platform sends null."""

    def own(b: Board) -> Column | None:
        if b.employment is None or b.employment_is_free_text:
            return None
        value = J.get(P(), b.employment)
        return F.when(~J.present(P(), b.employment), F.lit("FT")).when(value == b.full_time, F.lit("FT")).otherwise(value)

    return fields.of_board(boards, own, F.lit("FT"))


def compensation_text(boards: fields.Boards = BOARDS) -> Column:
    """The pay summary, where the posting shows one."""

    def own(b: Board) -> Column | None:
        if b.pay is None:
            return None
        shown = (J.kind(J.node(P(), b.pay_shown)) == "BOOLEAN") & J.get(P(), b.pay_shown, "boolean")
        return F.when(F.coalesce(shown, F.lit(False)), J.get(P(), b.pay))

    return fields.of_board(boards, own).cast("string")


def canonical_columns(boards: fields.Boards = BOARDS) -> dict[str, Column]:
    """Canonical fields for every platform.

    A description that is not part of the posting comes from its rendered page and
    is attached by ``attach_page_text``; here it is the column ``page_text``.
    """
    pay = compensation_text(boards)
    return {
        "platform_job_id": fields.posting_id(boards),
        "title": fields.title(boards),
        "location": fields.location(boards),
        "employment_type": employment_type(boards),
        "description": fields.of_board(boards, lambda b: J.text_or_default(P(), b.description, "") if b.description else F.coalesce(F.col("page_text"), F.lit(""))),
        "published_date": fields.of_board(boards, lambda b: parse_posting_date(J.node(P(), b.date)) if b.date else None).cast("timestamp"),
        "compensation": F.coalesce(pay.try_cast("int"), F.lit(-1)).cast("int"),
        "compensation_text": pay,
        "url": fields.url(boards),
    }


def latest_page_text(posting_pages: DataFrame) -> DataFrame:
    """url → visible text of its most recently fetched page ('' for a null page)."""
    return (
        posting_pages.where(F.col("url").isNotNull())
        .select("url", "fetched_at", page_text(F.col("html")).alias("page_text"))
        .groupBy("url")
        .agg(F.max_by("page_text", "fetched_at").alias("page_text"))
    )


def attach_page_text(postings: DataFrame, posting_pages: DataFrame, boards: fields.Boards = BOARDS) -> DataFrame:
    """Add ``url`` and the ``page_text`` of their rendered page to postings ('' without a page)."""
    df = postings.withColumn("url", fields.url(boards))
    return df.join(latest_page_text(posting_pages), "url", "left").withColumn(
        "page_text", F.coalesce(F.col("page_text"), F.lit(""))
    )


def validation_reason(boards: fields.Boards = BOARDS) -> Column:
    """First failed rule, or NULL when the posting is valid."""
    id_missing = fields.of_board(boards, lambda b: J.get(P(), b.id).isNull() if b.id_required else None, F.lit(False))
    date_node = fields.of_board(boards, lambda b: J.node(P(), b.date) if b.date else None).cast("variant")
    bad_date = date_node.isNotNull() & parse_posting_date(date_node).isNull()
    return (
        F.when(id_missing, "missing platform_job_id")
        .when(fields.title(boards).isNull(), "missing title")
        .when(fields.url(boards).isNull(), "missing url")
        .when(bad_date, "bad date")
    )


def known(postings: DataFrame, boards: fields.Boards = BOARDS) -> DataFrame:
    """The postings of these boards."""
    return postings.where(PLATFORM().isin(*[b.name for b in boards]))


def validate_postings(postings: DataFrame) -> DataFrame:
    """payload_id, position, platform, accepted, reason for every posting."""
    df = known(postings).withColumn("reason", validation_reason())
    return df.select("payload_id", "position", "platform", F.col("reason").isNull().alias("accepted"), "reason")


def with_canonical(postings: DataFrame, posting_pages: DataFrame | None, boards: fields.Boards = BOARDS) -> DataFrame:
    """Canonical columns for postings of all these boards.

    Postings without a description of their own are joined to their pages; the
    others are projected without any join. The two branches are split on the
    payload's platform, a filter Spark applies before the JSON is parsed, so
    every response is parsed once.
    """
    rendered = tuple(b for b in boards if b.description is None)
    out = known(postings, tuple(b for b in boards if b not in rendered)).withColumn("page_text", F.lit(None).cast("string"))
    if rendered:
        own = known(postings, rendered)
        own = own.withColumn("page_text", F.lit(None).cast("string")) if posting_pages is None else attach_page_text(own, posting_pages, rendered).drop("url")
        out = out.unionByName(own.select(*postings.columns, "page_text"))
    cols = canonical_columns(boards)
    return out.select(*postings.columns, *[cols[c].alias(c) for c in CANONICAL])


def normalize_platform(postings: DataFrame, platform: str, posting_pages: DataFrame | None = None) -> DataFrame:
    """Every posting of one platform mapped to the canonical schema, valid or not."""
    boards = tuple(b for b in BOARDS if b.name == platform)
    return with_canonical(postings, posting_pages, boards).select("payload_id", "position", *CANONICAL)


def accepted_postings(postings: DataFrame, boards: fields.Boards = BOARDS) -> DataFrame:
    return postings.where(validation_reason(boards).isNull())


def rejected_postings(postings: DataFrame) -> DataFrame:
    """Postings failing validation with their reason: the quarantine."""
    return (
        known(postings)
        .withColumn("reason", validation_reason())
        .where(F.col("reason").isNotNull())
        .select("payload_id", "position", "platform", "company_code", "fetched_at", "reason", F.to_json("p").alias("posting"))
    )


def to_job_rows(canonical: DataFrame, as_of, carry: tuple[str, ...] = ()) -> DataFrame:
    """Canonical postings shaped as job rows with the stored table's defaults; ``carry`` names further columns to keep."""
    return canonical.select(
        "payload_id",
        "position",
        "platform",
        "company_code",
        "platform_job_id",
        "title",
        F.coalesce(F.col("employment_type"), F.lit("IDK")).alias("employment_type"),
        "location",
        F.coalesce(F.col("published_date"), F.lit(as_of).cast("timestamp")).alias("published_date"),
        F.coalesce(F.col("compensation"), F.lit(-1)).cast("int").alias("compensation"),
        "compensation_text",
        "url",
        F.lit(-1.0).cast("double").alias("score"),
        *carry,
    )


def stamp_search_criteria(canonical: DataFrame, country: str, job_type: str) -> DataFrame:
    """Alternative mapping: the requested country and job type, no platform id."""
    return canonical.where(PLATFORM() != "Rippling").select(
        "payload_id",
        "position",
        "platform",
        "company_code",
        F.lit(None).cast("string").alias("platform_job_id"),
        "title",
        F.lit(country).alias("location"),
        F.lit(job_type).alias("employment_type"),
        "description",
        "published_date",
        "compensation",
        "compensation_text",
        "url",
    )
