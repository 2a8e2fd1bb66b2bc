"""Named queries over a folder of stored and landed tables.

Each function takes a session and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame. They are thin: loading, then the
operators of ``boardwalk.operators`` / ``boardwalk.sources`` / ``boardwalk.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from . import config
from .boards import BOARDS
from .operators import fields, filters, loading, normalize
from .operators.locations import LocationRules, classify_location as _classify_location
from .sources import payloads as payload_src
from .sources.tables import read_table
from .functions.text import clean_html as _clean_html
from .operators import keywords as kw
from .operators import discovery as disc
from .operators import maintenance as maint
from .operators import reports as rep
from .operators import locations as loc
from .operators import staged
from .plans.closing import run_closing as _run_closing
from .plans.collection import run_collection as _run_collection
from .plans.discovery import REPORT_COLUMNS, run_discovery as _run_discovery, stored_hits
from .plans.full import run_full as _run_full
from .plans.matching import run_matching as _run_matching, store_keyword_lists as _store_keyword_lists
from .plans.scoring import run_scoring as _run_scoring
from .plans.store import TableStore
from .session import new_run_dir
from .sources import sinks
from .sources import tables as tbl
from .streaming.collect import start_collect_stream
from .streaming.monitor import final_hourly_counts, start_hourly_stream

AS_OF = config.DEFAULT_AS_OF
COUNTRY = config.DEFAULT_COUNTRY
JOB_TYPE = config.DEFAULT_JOB_TYPE


def _t(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, sf_dir, name)


def _rules(spark: SparkSession, sf_dir: str, code: str = COUNTRY) -> LocationRules:
    return LocationRules(_t(spark, sf_dir, "location_verdicts"), _t(spark, sf_dir, "gazetteer"), code)


def _postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return payload_src.parsed_postings(_t(spark, sf_dir, "payloads"))


_once = payload_src.once_per_posting


# ---------------------------------------------------------------- scans
def scan_board_payloads(spark, sf_dir):
    return payload_src.scan_board_payloads(_t(spark, sf_dir, "payloads"))


def payload_fetch_health(spark, sf_dir):
    return payload_src.fetch_health(_t(spark, sf_dir, "payloads"))


# ---------------------------------------------------------------- filters
def filter_titles(spark, sf_dir):
    return _once(filters.filter_titles(_postings(spark, sf_dir)))


def filter_employment_exact(spark, sf_dir):
    return _once(filters.filter_employment_exact(_postings(spark, sf_dir)))


def filter_employment_commitment(spark, sf_dir):
    return _once(filters.filter_employment_commitment(_postings(spark, sf_dir)))


def filter_employment_title(spark, sf_dir):
    return _once(filters.filter_employment_title(_postings(spark, sf_dir)))


def classify_location(spark, sf_dir):
    jobs = _t(spark, sf_dir, "jobs").select("location")
    return _classify_location(jobs, _rules(spark, sf_dir))


def filter_location_ashby(spark, sf_dir):
    return _once(filters.filter_location(_postings(spark, sf_dir), _rules(spark, sf_dir), "Ashby"))


def filter_location_greenhouse(spark, sf_dir):
    return _once(filters.filter_location(_postings(spark, sf_dir), _rules(spark, sf_dir), "Greenhouse"))


def filter_location_lever(spark, sf_dir):
    return _once(filters.filter_location(_postings(spark, sf_dir), _rules(spark, sf_dir), "Lever"))


def filter_location_workable(spark, sf_dir):
    return _once(filters.filter_location(_postings(spark, sf_dir), _rules(spark, sf_dir), "Workable"))


def filter_location_rippling(spark, sf_dir):
    return _once(filters.filter_location(_postings(spark, sf_dir), _rules(spark, sf_dir), "Rippling"))


def filter_postings(spark, sf_dir):
    return _once(filters.filter_postings(_postings(spark, sf_dir), _rules(spark, sf_dir)))


def us_engineering_postings_per_company(spark, sf_dir):
    """Distinct US full-time engineering postings per Ashby company.

    Repeated fetches and repeated landings collapse in the distinct count,
    so the payloads need no separate de-duplication.
    """
    rules = _rules(spark, sf_dir)
    ashby = _postings(spark, sf_dir).where(F.col("platform") == "Ashby").withColumn("job", fields.posting_id())
    kept = filters.filter_postings_full(ashby, rules, tuple(b for b in BOARDS if b.name == "Ashby"), ["company_code", "job", "payload_id", "position"])
    return kept.groupBy("company_code").agg(F.count_distinct("job").alias("job_count"))


def select_companies(spark, sf_dir):
    return filters.select_companies(_t(spark, sf_dir, "companies"))


def select_unscored(spark, sf_dir):
    return filters.select_unscored(_t(spark, sf_dir, "jobs"))


# ---------------------------------------------------------------- normalisation
def normalize_ashby(spark, sf_dir):
    return _once(normalize.normalize_platform(_postings(spark, sf_dir), "Ashby"))


def normalize_greenhouse(spark, sf_dir):
    return _once(normalize.normalize_platform(_postings(spark, sf_dir), "Greenhouse"))


def normalize_lever(spark, sf_dir):
    return _once(normalize.normalize_platform(_postings(spark, sf_dir), "Lever"))


def normalize_workable(spark, sf_dir):
    return _once(normalize.normalize_platform(_postings(spark, sf_dir), "Workable"))


def normalize_rippling(spark, sf_dir):
    return _once(normalize.normalize_platform(_postings(spark, sf_dir), "Rippling", _t(spark, sf_dir, "posting_pages")))


def attach_page_text(spark, sf_dir):
    rippling = _postings(spark, sf_dir).where(F.col("platform") == "Rippling")
    return _once(
        normalize.attach_page_text(rippling, _t(spark, sf_dir, "posting_pages")).select(
            "payload_id", "position", "url", "page_text"
        )
    )


def validate_postings(spark, sf_dir):
    """Whether each landed posting is accepted, and why not; the rejected ones are kept in a quarantine table."""
    store = _store(spark, "validate_postings", sf_dir, [])
    store.append("quarantine", _once(normalize.rejected_postings(_postings(spark, sf_dir))), "validate")
    return _once(normalize.validate_postings(_postings(spark, sf_dir)))


def canonical_postings(spark, sf_dir, code=COUNTRY) -> DataFrame:
    """Filtered, valid postings of all platforms in canonical form (raw ``p`` kept)."""
    kept = filters.filter_postings_full(_postings(spark, sf_dir), _rules(spark, sf_dir, code))
    canon = normalize.with_canonical(normalize.accepted_postings(kept), _t(spark, sf_dir, "posting_pages"))
    return _once(canon.drop("p"))


CANONICAL_OUT = ["payload_id", "position", "platform", "company_code", *normalize.CANONICAL]


def normalize_postings(spark, sf_dir):
    return canonical_postings(spark, sf_dir).select(*CANONICAL_OUT)


def to_job_rows(spark, sf_dir):
    return normalize.to_job_rows(canonical_postings(spark, sf_dir), AS_OF)


def stamp_search_criteria(spark, sf_dir):
    return normalize.stamp_search_criteria(canonical_postings(spark, sf_dir), COUNTRY, JOB_TYPE)


# ---------------------------------------------------------------- loading
def get_or_create_companies(spark, sf_dir):
    """The stored companies after appending those that payloads were fetched for and none stood for."""
    store = _store(spark, "create_companies", sf_dir, ["companies"])
    fetched = loading.fetched_companies(_t(spark, sf_dir, "payloads"))
    store.append("companies", loading.created_companies(fetched, store.read("companies"), AS_OF), "create")
    return store.read("companies")


def touch_companies(spark, sf_dir):
    """The companies table as stored after touching every fetched company."""
    store = _store(spark, "touch_companies", sf_dir, ["companies"])
    store.snapshot("companies", loading.touch_companies(_t(spark, sf_dir, "payloads"), store.read("companies"), AS_OF))
    return store.read("companies")


def _new_jobs(spark, sf_dir) -> DataFrame:
    job_rows = normalize.to_job_rows(canonical_postings(spark, sf_dir), AS_OF, carry=("fetched_at", "description"))
    companies = loading.get_or_create_companies(_t(spark, sf_dir, "payloads"), _t(spark, sf_dir, "companies"), AS_OF)
    return loading.insert_new_jobs(job_rows, companies, _t(spark, sf_dir, "jobs"))


def insert_new_jobs(spark, sf_dir):
    return _new_jobs(spark, sf_dir).select(*loading.NEW_JOB_COLUMNS)


# ---------------------------------------------------------------- text and keywords


def attach_descriptions(spark, sf_dir):
    pending = filters.select_unscored(_t(spark, sf_dir, "jobs"))
    return kw.attach_descriptions(pending, _t(spark, sf_dir, "descriptions"))


def job_documents(spark, sf_dir, unscored_only: bool = False) -> DataFrame:
    """(job_id, text): each job with a readable stored description."""
    jobs = _t(spark, sf_dir, "jobs")
    rows = filters.select_unscored(jobs) if unscored_only else kw.documents_with_paths(jobs)
    paired = kw.attach_descriptions(rows, _t(spark, sf_dir, "descriptions"))
    return paired.select(F.col("id").alias("job_id"), F.col("description").alias("text"))


def clean_html(spark, sf_dir):
    d = _t(spark, sf_dir, "descriptions")
    return d.select("platform", "company_id", "platform_job_id", _clean_html(F.col("description")).alias("clean_text"))


def split_sentences(spark, sf_dir):
    return kw.split_sentences(job_documents(spark, sf_dir))


def tokenize(spark, sf_dir):
    return kw.tokenize(kw.split_sentences(job_documents(spark, sf_dir)))


def yake_term_scores(spark, sf_dir):
    return kw.yake_term_scores(job_documents(spark, sf_dir))


def yake_candidates(spark, sf_dir):
    return kw.yake_candidates(job_documents(spark, sf_dir))


def yake_top_keywords(spark, sf_dir):
    return kw.yake_top_keywords(job_documents(spark, sf_dir))


def extract_keywords(spark, sf_dir):
    return kw.extract_keywords(job_documents(spark, sf_dir))


def keyword_score(spark, sf_dir):
    return kw.keyword_score(kw.extract_keywords(job_documents(spark, sf_dir)))


def resume_documents(spark, sf_dir) -> DataFrame:
    return _t(spark, sf_dir, "resumes").select("resume_id", "text")


def resume_match(spark, sf_dir):
    store = _store(spark, "resume_match", sf_dir, [])
    jobs_kw = store.held(kw.extract_keywords(job_documents(spark, sf_dir)))
    res_kw = store.held(kw.extract_keywords(resume_documents(spark, sf_dir), id_col="resume_id"))
    return kw.resume_match(jobs_kw, res_kw)


def _best_matches(spark, sf_dir, job: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The best matches of each résumé, and the keyword lists of jobs and résumés."""
    store = _store(spark, job, sf_dir, [])
    resumes = kw.extract_keywords(resume_documents(spark, sf_dir), id_col="resume_id")
    job_lists, resume_lists = _store_keyword_lists(store, kw.extract_keywords(job_documents(spark, sf_dir)), resumes)
    return _run_matching(store, job_lists, resume_lists), job_lists, resume_lists


def resume_top_matches(spark, sf_dir):
    """The ten stored jobs that match each résumé best; jobs that share nothing fill up short lists."""
    best, _, _ = _best_matches(spark, sf_dir, "resume_top_matches")
    return kw.resume_top_matches(best, resume_documents(spark, sf_dir), _t(spark, sf_dir, "jobs"))


# ---------------------------------------------------------------- discovery


def scan_search_results(spark, sf_dir):
    return disc.scan_search_results(_t(spark, sf_dir, "search_pages"))


def extract_company_slug(spark, sf_dir):
    return disc.extract_company_slug(disc.scan_search_results(_t(spark, sf_dir, "search_pages")))


def search_budget(spark, sf_dir):
    pages = _t(spark, sf_dir, "search_pages")
    hits = TableStore(spark, new_run_dir(spark, "search_budget")).held(disc.scan_search_results(pages))
    return disc.search_budget(pages, _t(spark, sf_dir, "companies"), hits=hits)


def _kept_hits(spark, sf_dir) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The search pages, the stored companies and the hits that count."""
    pages, companies = _t(spark, sf_dir, "search_pages"), _t(spark, sf_dir, "companies")
    return pages, companies, stored_hits(TableStore(spark, new_run_dir(spark, "search_hits")), pages, companies)


def discovery_counts(spark, sf_dir):
    pages, companies, kept = _kept_hits(spark, sf_dir)
    return disc.discovery_counts(pages, companies, kept=kept)


def _discovery_report(spark, sf_dir) -> DataFrame:
    pages, companies, kept = _kept_hits(spark, sf_dir)
    counts = disc.discovery_counts(pages, companies, kept=kept)
    return disc.discovery_report(spark, counts, disc.upsert_companies(kept, companies, AS_OF))


def discovery_report(spark, sf_dir):
    return _discovery_report(spark, sf_dir).select(*REPORT_COLUMNS)


def discovery_digest(spark, sf_dir):
    return disc.discovery_digest(_discovery_report(spark, sf_dir), AS_OF.date())


def _store(spark, job: str, sf_dir: str, names) -> TableStore:
    return TableStore(spark, new_run_dir(spark, job), {n: _t(spark, sf_dir, n) for n in names})


def discovery_run(spark, sf_dir):
    store = _store(spark, "discovery_run", sf_dir, ["companies"])
    return _run_discovery(spark, store, _t(spark, sf_dir, "search_pages"), "discovery")["companies"]


def board_requests(spark, sf_dir):
    return disc.board_requests(_t(spark, sf_dir, "companies"))


def scan_company_catalog(spark, sf_dir):
    """The first ten Ashby company slugs of a catalogue exported from the stored companies."""
    path = new_run_dir(spark, "company_catalog") + "/catalog"
    sinks.write_company_catalog(_t(spark, sf_dir, "companies"), path)
    return sinks.scan_company_catalog(spark, path, "Ashby", limit=10)


def companies_csv_roundtrip(spark, sf_dir):
    path = new_run_dir(spark, "companies_csv") + "/catalog"
    sinks.write_company_catalog(_t(spark, sf_dir, "companies"), path)
    return sinks.read_company_catalog(spark, path, "Ashby")


# ---------------------------------------------------------------- maintenance
def company_jobs(spark, sf_dir):
    return maint.company_jobs(_t(spark, sf_dir, "companies"), _t(spark, sf_dir, "jobs"))


def application_jobs(spark, sf_dir):
    return maint.application_jobs(_t(spark, sf_dir, "applications"), _t(spark, sf_dir, "jobs"))


def lookup_by_ids(spark, sf_dir):
    return maint.lookup_by_ids(_t(spark, sf_dir, "jobs"), _t(spark, sf_dir, "applications").select("job_id"))


def lookup_by_filter(spark, sf_dir):
    return maint.lookup_by_filter(_t(spark, sf_dir, "companies"), {"platform": "Lever", "type": None})


def append_rows(spark, sf_dir):
    """Applications for every job scored ≥ 0.9 that has none yet, appended to the table."""
    jobs, apps = _t(spark, sf_dir, "jobs"), _t(spark, sf_dir, "applications")
    wanted = jobs.where(F.col("score") >= 0.9).select(F.col("id").alias("job_id"))
    wanted = wanted.join(apps.select("job_id"), "job_id", "left_anti").select(
        "job_id", F.lit("applied").alias("status"), F.lit(None).cast("string").alias("notes")
    )
    new = maint.append_rows(apps, wanted, {"applied_date": F.lit(AS_OF).cast("timestamp")}, ["job_id"])
    store = _store(spark, "append_rows", sf_dir, ["applications"])
    return spark.read.parquet(store.append("applications", new, "append"))


def _application_patches(apps: DataFrame, spark) -> DataFrame:
    norm = F.lower(F.trim("status"))
    status_fix = apps.where(F.col("status").isNotNull() & (F.col("status") != norm)).select(
        "id", F.array(F.lit("status")).alias("set_columns"), norm.alias("status"), F.lit(None).cast("string").alias("notes")
    )
    notes_fix = apps.where(F.char_length("notes") > 1000).select(
        "id", F.array(F.lit("notes")).alias("set_columns"), F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("notes")
    )
    void = spark.range(1).select(
        F.lit(0).cast("bigint").alias("id"), F.array(F.lit("status")).alias("set_columns"), F.lit("void").alias("status"), F.lit(None).cast("string").alias("notes")
    )
    return status_fix.unionByName(notes_fix).unionByName(void)


def update_rows(spark, sf_dir):
    apps = _t(spark, sf_dir, "applications")
    patched, matched = maint.update_rows(apps, _application_patches(apps, spark), ["status", "notes"])
    store = _store(spark, "update_rows", sf_dir, ["applications"])
    store.snapshot("applications", patched)
    store.append("update_counts", spark.createDataFrame([matched.get]), "update")
    return store.read("applications")


def delete_rows(spark, sf_dir):
    jobs = _t(spark, sf_dir, "jobs")
    remaining, deleted = maint.delete_rows(jobs, maint.later_duplicate_jobs(jobs))
    store = _store(spark, "delete_rows", sf_dir, ["jobs"])
    store.snapshot("jobs", remaining)
    store.append("delete_counts", spark.createDataFrame([deleted.get]), "delete")
    return store.read("jobs")


def constraint_violations(spark, sf_dir):
    return maint.constraint_violations(_t(spark, sf_dir, "companies"), _t(spark, sf_dir, "jobs"), _t(spark, sf_dir, "applications"))


def table_status(spark, sf_dir):
    """Row count and status of each required table; a table that cannot be read is 'Missing'."""
    present = {}
    for name in tbl.REQUIRED_TABLES:
        try:
            present[name] = _t(spark, sf_dir, name)
        except AnalysisException:
            present[name] = None
    return tbl.table_status(spark, present)


def table_roundtrip(spark, sf_dir):
    root = new_run_dir(spark, "table_roundtrip")
    prefix = "bw_" + root.rsplit("/", 1)[-1][:12]
    given = {n: _t(spark, sf_dir, n) for n in tbl.REQUIRED_TABLES}
    tbl.table_roundtrip(spark, given, root, prefix).collect()
    return tbl.table_roundtrip(spark, given, root, prefix)


# ---------------------------------------------------------------- locations
def refresh_location_verdicts(spark, sf_dir):
    texts = rep.location_text_rows(_postings(spark, sf_dir)).select("location")
    out = loc.refresh_location_verdicts(texts, _rules(spark, sf_dir), AS_OF)
    store = _store(spark, "location_verdicts", sf_dir, [])
    store.snapshot("location_verdicts", out)
    return store.read("location_verdicts")


def location_lookup(spark, sf_dir):
    """Stored verdict (true, false or unknown) for every location text the landed postings carry."""
    texts = rep.location_text_rows(_postings(spark, sf_dir)).select("location")
    return loc.location_lookup(texts, _t(spark, sf_dir, "location_verdicts"), COUNTRY)


def unresolved_locations(spark, sf_dir):
    return loc.unresolved_locations(rep.location_text_rows(_postings(spark, sf_dir)), _rules(spark, sf_dir))


# ---------------------------------------------------------------- reports
def collection_summary(spark, sf_dir):
    """Stage the accepted postings by platform and company, and count them where they lie."""
    path = new_run_dir(spark, "collection_staging") + "/postings"
    accepted = canonical_postings(spark, sf_dir).select("payload_id", "position", "platform", "company_code", F.to_json(F.struct(*normalize.CANONICAL)).alias("posting"))
    sinks.write_raw_postings(accepted, path)
    return rep.collection_summary(sinks.read_raw_postings(spark, path).select("platform", "company_code", F.col("_metadata.file_path").alias("file")))


def company_posting_stats(spark, sf_dir):
    return rep.company_posting_stats(_t(spark, sf_dir, "jobs"))


def scoring_backlog(spark, sf_dir):
    pending = filters.select_unscored(_t(spark, sf_dir, "jobs"))
    with_text = kw.attach_descriptions(pending, _t(spark, sf_dir, "descriptions"))
    return rep.scoring_backlog(pending, with_text, _t(spark, sf_dir, "companies"))


def posting_sightings(spark, sf_dir):
    return rep.posting_sightings(_postings(spark, sf_dir))


def approx_distinct_postings(spark, sf_dir):
    return rep.approx_distinct_postings(_postings(spark, sf_dir))


def approx_description_length_quantiles(spark, sf_dir):
    return rep.approx_description_length_quantiles(_t(spark, sf_dir, "descriptions"))


def keyword_trends(spark, sf_dir):
    """Most frequent extracted keywords per platform and week of publication."""
    keywords = kw.extract_keywords(job_documents(spark, sf_dir))
    return rep.keyword_trends(keywords, _t(spark, sf_dir, "jobs"), _t(spark, sf_dir, "companies"))


def application_status_counts(spark, sf_dir):
    return rep.application_status_counts(_t(spark, sf_dir, "applications"), _t(spark, sf_dir, "jobs"), _t(spark, sf_dir, "companies"))


def stale_job_titles(spark, sf_dir):
    postings = normalize.accepted_postings(_postings(spark, sf_dir).where(F.col("platform").isin(*config.PLATFORMS)))
    landed = postings.select(
        "payload_id", "position", "platform", "company_code", "fetched_at",
        fields.posting_id().alias("platform_job_id"), fields.title().alias("title"),
    )
    ids = _t(spark, sf_dir, "companies").select(F.col("id").alias("company_id"), F.col("name").alias("company_code"), "platform")
    return rep.stale_job_titles(landed.join(ids, ["company_code", "platform"]), _t(spark, sf_dir, "jobs"))


def run_counts(spark, sf_dir):
    added = _new_jobs(spark, sf_dir).agg(F.count(F.lit(1)).alias("jobs_added"))
    jobs = _t(spark, sf_dir, "jobs")
    sent = kw.attach_descriptions(filters.select_unscored(jobs), _t(spark, sf_dir, "descriptions"))
    # Each of them is a stored job, so all that have an id are scored.
    return added.crossJoin(sent.agg(F.count(F.lit(1)).alias("keyword_jobs"), F.count("id").alias("jobs_updated")))


def duplicate_postings_across_boards(spark, sf_dir):
    """Postings that other companies or platforms carry too, a sign of agencies and re-posts."""
    return staged.duplicate_postings_across_boards(_t(spark, sf_dir, "staged_postings"))


def extract_pay_ranges(spark, sf_dir):
    """The yearly pay range that each staged posting's description states."""
    return staged.extract_pay_ranges(_t(spark, sf_dir, "staged_postings"))


# ---------------------------------------------------------------- staged outputs
def raw_json_sink(spark, sf_dir):
    rules = _rules(spark, sf_dir)
    kept = _once(
        filters.filter_postings_full(_postings(spark, sf_dir), rules).select(
            "payload_id", "position", "platform", "company_code", F.to_json("p").alias("posting")
        )
    )
    path = new_run_dir(spark, "raw_postings") + "/raw"
    sinks.write_raw_postings(kept, path)
    return sinks.read_raw_postings(spark, path).select("payload_id", "position", "platform", "company_code", "posting")


def postings_json_roundtrip(spark, sf_dir):
    path = new_run_dir(spark, "staged_postings") + "/postings"
    canon = canonical_postings(spark, sf_dir).select(*CANONICAL_OUT, "fetched_at")
    sinks.stage_postings(canon, path, "r1")
    back = sinks.read_staged_postings(spark, path).where(F.col("run_id") == "r1")
    return back.select(*CANONICAL_OUT, "run_id")


def descriptions_roundtrip(spark, sf_dir):
    """The description store, filled with the stored descriptions and then with those of new jobs."""
    path = new_run_dir(spark, "description_store") + "/descriptions"
    sinks.append_descriptions(_t(spark, sf_dir, "descriptions"), path)
    sinks.append_descriptions(_new_jobs(spark, sf_dir), path)
    return sinks.read_description_store(spark, path)


def keywords_json_roundtrip(spark, sf_dir):
    path = new_run_dir(spark, "staged_keywords") + "/keywords"
    sinks.stage_keywords(kw.extract_keywords(job_documents(spark, sf_dir, unscored_only=True)), path, "r1")
    return sinks.read_staged_keywords(spark, path)


# ---------------------------------------------------------------- jobs
def _inputs_store(spark, sf_dir, job: str) -> TableStore:
    return _store(spark, job, sf_dir, ["companies", "jobs", "descriptions"])


def apply_scores(spark, sf_dir):
    """Jobs after writing the keyword score of every job with a readable description."""
    scores = kw.keyword_score(kw.extract_keywords(job_documents(spark, sf_dir, unscored_only=True)))
    return loading.apply_scores(_t(spark, sf_dir, "jobs"), scores)


def collection_run(spark, sf_dir):
    store = _inputs_store(spark, sf_dir, "collection_run")
    out = _run_collection(
        spark, store, _t(spark, sf_dir, "payloads"), _rules(spark, sf_dir), _t(spark, sf_dir, "posting_pages"), "collection"
    )
    return out["jobs"]


def scoring_run(spark, sf_dir):
    store = _inputs_store(spark, sf_dir, "scoring_run")
    return _run_scoring(spark, store, "scoring")["jobs"]


def closing_run(spark, sf_dir):
    """Each stored job as open or closed, by whether its company's board still lists it."""
    return _run_closing(_store(spark, "closing_run", sf_dir, ["companies", "jobs"]), _t(spark, sf_dir, "payloads"), "closing")


def full_run(spark, sf_dir):
    store = _inputs_store(spark, sf_dir, "full_run")
    out = _run_full(
        spark,
        store,
        _t(spark, sf_dir, "search_pages"),
        _t(spark, sf_dir, "payloads"),
        _rules(spark, sf_dir),
        _t(spark, sf_dir, "posting_pages"),
        "full",
    )
    return out["jobs"]


# ---------------------------------------------------------------- streams


def _payload_stream(spark, sf_dir) -> DataFrame:
    """The landed payloads as a stream, whether the table is one file or a folder of part files.

    All files present at the start form the first micro-batch, so their rows are
    loaded in the order they landed, not in the order of the files.
    """
    schema = _t(spark, sf_dir, "payloads").schema
    # Given as a pattern, since Spark takes a plain path for a folder.
    return spark.readStream.schema(schema).parquet(tbl.table_path(sf_dir, "payload[s]"))


def stream_collect_postings(spark, sf_dir):
    store = _inputs_store(spark, sf_dir, "stream_collect")
    ckpt = store.path("_checkpoint")
    q = start_collect_stream(
        spark, _payload_stream(spark, sf_dir), store, _rules(spark, sf_dir), _t(spark, sf_dir, "posting_pages"), ckpt
    )
    q.awaitTermination()
    given = _t(spark, sf_dir, "jobs").select("id")
    return store.read("jobs").join(given, "id", "left_anti").select(*loading.NEW_JOB_COLUMNS)


def stream_postings_hourly(spark, sf_dir):
    root = new_run_dir(spark, "stream_hourly")
    q = start_hourly_stream(_payload_stream(spark, sf_dir), root + "/out", root + "/_checkpoint")
    q.awaitTermination()
    return final_hourly_counts(spark, root + "/out", _t(spark, sf_dir, "payloads"))
