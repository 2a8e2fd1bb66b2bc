"""Collection job: landed payloads → new jobs, their descriptions, touched companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..boards import BOARDS, Board
from ..operators import filters, loading, maintenance, normalize
from ..operators.locations import LocationRules
from ..sources import payloads as payload_src
from ..sources import sinks
from .store import TableStore

STAGED_COLUMNS = ["payload_id", "position", "platform", "company_code", "fetched_at", *normalize.CANONICAL]


def canonical_postings(payloads: DataFrame, rules: LocationRules, posting_pages: DataFrame | None, boards: tuple[Board, ...] = BOARDS) -> DataFrame:
    """Filtered and validated postings of a batch of payloads, in canonical form."""
    postings = payload_src.parsed_postings(payloads, boards)
    kept = filters.filter_postings_full(postings, rules, boards)
    canon = normalize.with_canonical(normalize.accepted_postings(kept, boards), posting_pages, boards)
    return payload_src.once_per_posting(canon.drop("p"))


def run_collection(
    spark: SparkSession,
    store: TableStore,
    payloads: DataFrame,
    rules: LocationRules,
    posting_pages: DataFrame | None,
    run_id: str,
    as_of=config.DEFAULT_AS_OF,
    first_by_landing: bool = False,
) -> dict[str, DataFrame]:
    """Load one batch of landed payloads.

    Steps: quarantine rejected postings; stage the accepted canonical
    postings (the JSON files are read back, so the payloads are parsed once);
    find the companies met for the first time and the new jobs, and check them
    against the rules of their tables. If a row breaks one, the run stops
    before it changes a table. Otherwise it stores the companies, each new job's
    description and the job rows, and touches every fetched company. A rerun over
    the same payloads, also after a stop between two writes, finds what is stored
    already and adds nothing twice.

    Among new postings sharing a key the first wins, by (fetched_at,
    payload_id, position), or by landing time when ``first_by_landing``.
    """
    jobs = store.read("jobs")

    postings = payload_src.parsed_postings(payloads)
    store.append("quarantine", payload_src.once_per_posting(normalize.rejected_postings(postings)), run_id)

    staged_path = store.path("staging", "postings")
    canon = canonical_postings(payloads, rules, posting_pages).select(*STAGED_COLUMNS)
    sinks.stage_postings(canon, staged_path, run_id)
    staged = sinks.read_staged_postings(spark, staged_path).where(F.col("run_id") == run_id)

    stored = store.read("companies")
    created = store.held(loading.created_companies(loading.fetched_companies(payloads), stored, as_of))
    companies = stored.unionByName(created.select(*stored.columns))

    job_rows = normalize.to_job_rows(staged, as_of, carry=("fetched_at", "description"))
    order = ["fetched_at", "payload_id", "position"]
    if first_by_landing:
        landed = payloads.select("payload_id", "landed_at").distinct()
        job_rows = job_rows.join(landed, "payload_id")
        order = ["landed_at", "payload_id", "position"]
    new = store.held(loading.insert_new_jobs(job_rows, companies, jobs, order))
    descriptions_path = store.path("descriptions")
    table_rows = loading.new_job_table_rows(new, jobs, descriptions_path)
    tables = {"companies": companies, "jobs": jobs}
    found = maintenance.added_row_violations("companies", created, {"companies": stored})
    maintenance.refuse(found.unionByName(maintenance.added_row_violations("jobs", table_rows, tables)))

    store.append("companies", created, run_id)
    new_descriptions = new.select("platform", "company_id", "platform_job_id", "description")
    store.append("descriptions", new_descriptions, run_id)
    store.append("jobs", table_rows, run_id)
    touched = loading.fetched_companies(payloads).withColumn("updated_at", F.lit(as_of).cast("timestamp"))
    store.patch("companies", "updated_at", touched, run_id)
    return {
        "jobs": store.read("jobs"),
        "companies": store.read("companies"),
        "staged": staged,
        "new_jobs": new,
    }


def first_job_rows(payloads: DataFrame, rules: LocationRules, boards: tuple[Board, ...], posting_pages: DataFrame | None = None, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Job rows of platforms of which nothing is stored yet.

    Of postings with the same company and id the first counts, by (fetched_at, payload_id, position).
    """
    rows = normalize.to_job_rows(canonical_postings(payloads, rules, posting_pages, boards), as_of, carry=("fetched_at",))
    order = Window.partitionBy("platform", "company_code", "platform_job_id").orderBy("fetched_at", "payload_id", "position")
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") == 1).drop("_place")
