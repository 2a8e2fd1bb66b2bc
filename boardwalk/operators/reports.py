"""Aggregate reports over stored tables and landed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..boards import BOARDS
from ..functions import json as J
from ..functions.text import clean_html
from . import fields


def collection_summary(staged: DataFrame) -> DataFrame:
    """Accepted postings per fetched company, and the folder that holds them.

    ``staged`` has ``platform``, ``company_code`` and ``file``, the file each posting was read from.
    """
    folder = F.min(F.regexp_replace("file", "/[^/]*$", ""))
    return staged.groupBy("platform", "company_code").agg(F.count(F.lit(1)).alias("job_count"), folder.alias("file_path"))


def company_posting_stats(jobs: DataFrame) -> DataFrame:
    scored = F.col("score") >= 0
    return (
        jobs.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            F.count_if(scored).alias("scored_count"),
            F.avg(F.when(scored, F.col("score"))).alias("mean_score"),
            F.max("published_date").alias("latest_published"),
        )
    )


def scoring_backlog(pending: DataFrame, with_text: DataFrame, companies: DataFrame) -> DataFrame:
    """Per platform: jobs awaiting a score, and how many have a readable description."""
    plat = companies.select(F.col("id").alias("company_id"), "platform")
    has = with_text.select("id").distinct().withColumn("_has", F.lit(1))
    df = pending.join(plat, "company_id", "left").join(has, "id", "left")
    return df.groupBy("platform").agg(
        F.count(F.lit(1)).alias("pending"), F.count("_has").alias("with_text")
    ).withColumn("missing_text", F.col("pending") - F.col("with_text"))


def posting_ids(postings: DataFrame) -> DataFrame:
    """Postings with ``posting_id`` and ``title``; rows without an id are dropped."""
    return postings.withColumn("posting_id", fields.posting_id()).withColumn("title", fields.title()).where(
        F.col("posting_id").isNotNull()
    )


def posting_sightings(postings: DataFrame) -> DataFrame:
    """First and last sighting, fetch count and latest title of each raw posting."""
    p = posting_ids(postings)
    order = F.struct("fetched_at", "payload_id", "position")
    return p.groupBy("platform", "company_code", "posting_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("payload_id").alias("fetches"),
        F.max_by("title", order).alias("last_title"),
    )


def approx_distinct_postings(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (company, posting id) per platform."""
    key = F.concat_ws("\u0001", F.col("company_code"), F.col("posting_id"))
    return posting_ids(postings).groupBy("platform").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("distinct_estimate")
    )


def approx_description_length_quantiles(descriptions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of cleaned description lengths per platform."""
    length = F.char_length(clean_html(F.col("description")))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return descriptions.groupBy("platform").agg(q.alias("_q")).select(
        "platform",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def application_status_counts(applications: DataFrame, jobs: DataFrame, companies: DataFrame) -> DataFrame:
    j = jobs.select(F.col("id").alias("job_id"), "company_id")
    c = companies.select(F.col("id").alias("company_id"), "platform")
    df = applications.join(j, "job_id", "left").join(c, "company_id", "left")
    return (
        df.withColumn("status_norm", F.lower(F.trim("status")))
        .groupBy("platform", "status_norm")
        .agg(F.count(F.lit(1)).alias("applications"), F.count_distinct("job_id").alias("jobs"))
    )


def location_text_rows(postings: DataFrame) -> DataFrame:
    """(row_key, location) for every location text the filters read."""
    p = fields.P()
    texts = fields.of_board(BOARDS, lambda b: F.array(*[J.get(p, path) for path in b.places]) if b.places else None)
    key = F.struct("payload_id", "position")
    return postings.select(key.alias("row_key"), F.explode(texts).alias("location")).where(
        F.col("location").isNotNull() & (F.col("location") != "")
    )


def stale_job_titles(landed: DataFrame, jobs: DataFrame) -> DataFrame:
    """Stored jobs whose latest landed posting shows another title.

    ``landed`` holds company_id, platform_job_id, title, fetched_at,
    payload_id and position of accepted postings.
    """
    order = F.struct("fetched_at", "payload_id", "position")
    latest = landed.groupBy("company_id", "platform_job_id").agg(
        F.max_by(F.struct("title", "fetched_at"), order).alias("_l")
    )
    j = jobs.select("id", "company_id", "platform_job_id", F.col("title").alias("stored_title"))
    return (
        j.join(latest, ["company_id", "platform_job_id"])
        .select("id", "stored_title", F.col("_l.title").alias("landed_title"), F.col("_l.fetched_at").alias("last_seen"))
        .where(~F.col("stored_title").eqNullSafe(F.col("landed_title")))
    )


def keyword_trends(keywords: DataFrame, jobs: DataFrame, companies: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` keywords per platform and ISO week of publication, by how many jobs carry them.

    ``keywords`` holds (job_id, keywords) as ``extract_keywords`` returns it;
    keywords are compared lower-cased and counted once per job. Counting is
    a partial-then-final aggregation on (platform, week, keyword), so a hot
    keyword or week is combined map-side before the shuffle.
    """
    per_job = keywords.select(
        "job_id", F.explode(F.array_distinct(F.transform("keywords.keyword", lambda k: F.lower(k)))).alias("keyword")
    )
    j = jobs.select(F.col("id").alias("job_id"), "company_id", "published_date")
    c = companies.select(F.col("id").alias("company_id"), "platform")
    dated = per_job.join(j, "job_id").join(c, "company_id", "left").withColumn(
        "week_start", F.date_trunc("week", F.col("published_date")).cast("date")
    )
    counts = dated.groupBy("platform", "week_start", "keyword").agg(F.count(F.lit(1)).alias("jobs"))
    w = Window.partitionBy("platform", "week_start").orderBy(F.col("jobs").desc(), F.col("keyword"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n).select(
        "platform", "week_start", "rank", "keyword", "jobs"
    )
