"""Loading postings into the stored tables: companies, new jobs, scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import assign_new_ids
from ..sources.tables import COMPANIES_SCHEMA, JOBS_SCHEMA, conform

NEW_JOB_COLUMNS = [
    "company_id",
    "platform_job_id",
    "title",
    "employment_type",
    "location",
    "published_date",
    "compensation",
    "compensation_text",
    "url",
    "score",
]


def fetched_companies(payloads: DataFrame) -> DataFrame:
    """Distinct (company_code, platform) of all landed fetches, any status."""
    return payloads.select(F.col("company_code").alias("name"), "platform").distinct()


def created_companies(pairs: DataFrame, companies: DataFrame, as_of) -> DataFrame:
    """Rows to add for (name, platform) pairs no stored company has, with new ids."""
    missing = pairs.join(companies.select("name", "platform"), ["name", "platform"], "left_anti")
    rows = missing.select(
        "name",
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("description"),
        "platform",
        F.lit(as_of).cast("timestamp").alias("updated_at"),
    )
    return conform(assign_new_ids(rows, companies, ["platform", "name"]), COMPANIES_SCHEMA)


def get_or_create_companies(payloads: DataFrame, companies: DataFrame, as_of) -> DataFrame:
    """The companies table after resolving every fetched (company_code, platform)."""
    new = created_companies(fetched_companies(payloads), companies, as_of)
    return conform(companies, COMPANIES_SCHEMA).unionByName(new)


def touch_companies(payloads: DataFrame, companies: DataFrame, as_of) -> DataFrame:
    """Set updated_at = as_of on every stored company some payload fetched."""
    touched = fetched_companies(payloads).withColumn("_touched", F.lit(True))
    df = companies.join(touched, ["name", "platform"], "left")
    out = df.withColumn(
        "updated_at",
        F.when(F.col("_touched"), F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at")),
    )
    return conform(out, COMPANIES_SCHEMA)


def attach_company_ids(job_rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_id`` by exact (company_code = name, platform)."""
    ids = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_code"), "platform")
    return job_rows.join(ids, ["company_code", "platform"], "inner")


def new_job_candidates(job_rows_with_ids: DataFrame, jobs: DataFrame, order_cols) -> DataFrame:
    """Candidates whose (company_id, platform_job_id) is not stored; first per pair wins.

    ``order_cols`` defines "first" (for a batch: fetched_at, payload_id, position).
    """
    stored = jobs.select("company_id", "platform_job_id")
    unseen = job_rows_with_ids.join(stored, ["company_id", "platform_job_id"], "left_anti")
    w = Window.partitionBy("company_id", "platform_job_id").orderBy(*order_cols)
    return unseen.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def insert_new_jobs(job_rows: DataFrame, companies_resolved: DataFrame, jobs: DataFrame, order_cols=None) -> DataFrame:
    """New job rows (without id or path) for postings not yet stored."""
    order_cols = order_cols or ["fetched_at", "payload_id", "position"]
    with_ids = attach_company_ids(job_rows, companies_resolved)
    return new_job_candidates(with_ids, jobs, order_cols)


def new_job_table_rows(new_jobs: DataFrame, jobs: DataFrame, description_path: str) -> DataFrame:
    """Full jobs rows for new jobs: new ids, description path, score −1."""
    rows = new_jobs.select(*NEW_JOB_COLUMNS).withColumn("description_path", F.lit(description_path))
    return conform(assign_new_ids(rows, jobs, ["company_id", "platform_job_id"]), JOBS_SCHEMA)


def apply_scores(jobs: DataFrame, scores: DataFrame) -> DataFrame:
    """Write ``scores(job_id, score)`` into jobs by id; unknown ids are ignored."""
    s = scores.select(F.col("job_id").alias("id"), F.col("score").alias("_new_score"))
    out = jobs.join(s, "id", "left").withColumn("score", F.coalesce(F.col("_new_score"), F.col("score")))
    return conform(out, JOBS_SCHEMA)
