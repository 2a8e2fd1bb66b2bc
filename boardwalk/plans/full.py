"""The full cycle: discovery, collection and scoring in data order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config
from ..operators.locations import LocationRules
from .collection import run_collection
from .discovery import run_discovery
from .scoring import run_scoring
from .store import TableStore


def run_full(
    spark: SparkSession,
    store: TableStore,
    search_pages: DataFrame,
    payloads: DataFrame,
    rules: LocationRules,
    posting_pages: DataFrame | None,
    run_id: str,
    as_of=config.DEFAULT_AS_OF,
) -> dict[str, DataFrame]:
    """Run the three jobs over one set of landed inputs; each reads what the previous one stored."""
    found = run_discovery(spark, store, search_pages, f"{run_id}-discovery", as_of)
    loaded = run_collection(spark, store, payloads, rules, posting_pages, f"{run_id}-collection", as_of)
    scored = run_scoring(spark, store, f"{run_id}-scoring")
    return {"companies": store.read("companies"), "jobs": scored["jobs"], "report": found["report"], "new_jobs": loaded["new_jobs"]}
