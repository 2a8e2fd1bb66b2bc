"""Discovery job: captured search result pages → upserted companies and a run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import discovery
from .store import TableStore

REPORT_COLUMNS = ["kind", "platform", "role", "added", "updated", "companies_stored"]


def stored_hits(store: TableStore, search_pages: DataFrame, companies: DataFrame, max_companies: int = config.DEFAULT_MAX_COMPANIES) -> DataFrame:
    """The hits that every search keeps, written aside, from one pass over the page texts."""
    hits = store.held(discovery.scan_search_results(search_pages))
    return store.held(discovery.kept_hits(search_pages, companies, max_companies, hits))


def run_discovery(
    spark: SparkSession,
    store: TableStore,
    search_pages: DataFrame,
    run_id: str,
    as_of=config.DEFAULT_AS_OF,
    max_companies: int = config.DEFAULT_MAX_COMPANIES,
) -> dict[str, DataFrame]:
    """Upsert the companies found by every search, judged against the table as it stood.

    Hits are taken from the pages once and stored; every later step reads those.
    The new companies snapshot goes to a new folder; the report rows of the
    run are appended to the ``discovery_reports`` table.
    """
    if not store.exists("companies"):
        raise FileNotFoundError("discovery needs a companies table")
    companies = store.read("companies")
    kept = stored_hits(store, search_pages, companies, max_companies)
    counts = discovery.discovery_counts(search_pages, companies, max_companies, kept)
    store.snapshot("companies", discovery.upsert_companies(kept, companies, as_of))
    after = store.read("companies")
    report = discovery.discovery_report(spark, counts, after)
    store.append("discovery_reports", report.withColumn("run_id", F.lit(run_id)), run_id)
    return {"companies": after, "report": report, "counts": counts}
