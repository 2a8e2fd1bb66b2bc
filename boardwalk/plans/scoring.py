"""Scoring job: unscored jobs → keywords → a 0–1 score per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filters, keywords
from ..sources import sinks
from .store import TableStore


def run_scoring(spark: SparkSession, store: TableStore, run_id: str) -> dict[str, DataFrame]:
    """Extract keywords for every unscored job with a readable description and store its score.

    Keywords are staged as JSON under the run id and read back, so they are
    extracted once. Only the scores are written, as a patch of the jobs table.
    Jobs without readable text keep score −1.
    """
    jobs = store.read("jobs")
    pending = filters.select_unscored(jobs)
    paired = keywords.attach_descriptions(pending, store.read("descriptions"))
    docs = paired.select(F.col("id").alias("job_id"), F.col("description").alias("text"))
    staged_path = store.path("staging", "keywords")
    sinks.stage_keywords(keywords.extract_keywords(docs), staged_path, run_id)
    staged = sinks.read_staged_keywords(spark, staged_path).where(F.col("run_id") == run_id)
    scores = keywords.keyword_score(staged)
    store.patch("jobs", "score", scores.select(F.col("job_id").alias("id"), "score"), run_id)
    return {"jobs": store.read("jobs"), "keywords": staged, "scores": scores, "documents": paired}
