"""Jobs that write: reruns add nothing, streams resume without duplicates, round trips are exact."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from boardwalk import config
from boardwalk import queries as Q
from boardwalk.operators.locations import LocationRules
from boardwalk.operators.maintenance import ConstraintViolation
from boardwalk.plans.collection import run_collection
from boardwalk.plans.scoring import run_scoring
from boardwalk.plans.store import TableStore
from boardwalk.sources import sinks
from boardwalk.sources.tables import COMPANIES_SCHEMA, JOBS_SCHEMA, read_table
from boardwalk.streaming.collect import start_collect_stream
from boardwalk.streaming.monitor import fetch_facts, final_hourly_counts, hourly_counts, on_time, start_hourly_stream

from .fixtures import payload, payloads_df
from .helpers import rows_key


def _store(spark, folder, names=("companies", "jobs", "descriptions")):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    return TableStore(spark, root, {n: read_table(spark, folder, n) for n in names})


def _rules(spark, folder):
    return LocationRules(read_table(spark, folder, "location_verdicts"), read_table(spark, folder, "gazetteer"))


def test_collection_rerun_adds_nothing(spark, data_dir):
    folder = f"{data_dir}/odd"
    store = _store(spark, folder)
    payloads = read_table(spark, folder, "payloads")
    pages = read_table(spark, folder, "posting_pages")
    before = store.read("jobs").count()
    first = run_collection(spark, store, payloads, _rules(spark, folder), pages, "r1")["jobs"]
    added = first.count() - before
    assert added == Q.insert_new_jobs(spark, folder).count()
    keys = first.groupBy("company_id", "platform_job_id").count().where("count > 1")
    given_dupes = read_table(spark, folder, "jobs").groupBy("company_id", "platform_job_id").count().where("count > 1")
    assert keys.count() == given_dupes.count()
    second = run_collection(spark, store, payloads, _rules(spark, folder), pages, "r2")["jobs"]
    assert second.count() == before + added
    assert store.read("jobs").select("id").distinct().count() == before + added
    # every new job has its description stored
    new = store.read("jobs").join(read_table(spark, folder, "jobs").select("id"), "id", "left_anti")
    stored = store.read("descriptions")
    assert new.join(stored, ["company_id", "platform_job_id"], "left_anti").count() == 0
    # companies met for the first time exist, and fetched ones are touched
    comps = store.read("companies")
    assert comps.groupBy("name", "platform").count().where("count > 1").count() == 0
    fetched = payloads.select(F.col("company_code").alias("name"), "platform").distinct()
    touched = comps.join(fetched, ["name", "platform"])
    assert touched.where(F.col("updated_at") != F.lit(dt.datetime(2026, 3, 30))).count() == 0


def test_a_run_with_a_bad_row_changes_no_table(spark, data_dir):
    """A made-up posting whose title is too long for the jobs table, among good ones."""
    folder = f"{data_dir}/odd"
    store = _store(spark, folder)
    jobs = [{"id": f"new-{i}", "title": "Software Engineer" + " and more" * length, "location": "Remote - US", "jobUrl": "u"} for i, length in enumerate((0, 40, 0))]
    payloads = payloads_df(spark, [payload(1, "Ashby", "brand-new", {"jobs": jobs})])
    before = {name: store.read(name).count() for name in ("companies", "jobs", "descriptions")}
    with pytest.raises(ConstraintViolation, match="title"):
        run_collection(spark, store, payloads, _rules(spark, folder), None, "bad")
    assert {name: store.read(name).count() for name in before} == before
    good = payloads_df(spark, [payload(1, "Ashby", "brand-new", {"jobs": jobs[::2]})])
    run_collection(spark, store, good, _rules(spark, folder), None, "good")
    assert {name: store.read(name).count() - count for name, count in before.items()} == {"companies": 1, "jobs": 2, "descriptions": 2}


def test_scoring_sets_scores_in_range(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = _store(spark, folder)
    jobs = run_scoring(spark, store, "s1")["jobs"]
    given = read_table(spark, folder, "jobs")
    assert jobs.count() == given.count()
    pending_with_text = Q.attach_descriptions(spark, folder).select("id")
    scored = jobs.join(pending_with_text, "id")
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    untouched = jobs.join(pending_with_text, "id", "left_anti").join(given.select("id", F.col("score").alias("s0")), "id")
    assert untouched.where(F.col("score") != F.col("s0")).count() == 0


def test_stream_collect_resumes_without_duplicates(spark, data_dir):
    folder = f"{data_dir}/odd"
    store = _store(spark, folder)
    ckpt = store.path("_checkpoint")
    rules = _rules(spark, folder)
    pages = read_table(spark, folder, "posting_pages")
    for _ in range(2):  # a second start resumes from the checkpoint
        start_collect_stream(spark, Q._payload_stream(spark, folder), store, rules, pages, ckpt).awaitTermination()
    given = read_table(spark, folder, "jobs").select("id")
    new = store.read("jobs").join(given, "id", "left_anti")
    assert new.groupBy("company_id", "platform_job_id").count().where("count > 1").count() == 0
    batch = Q.insert_new_jobs(spark, folder)
    assert rows_key(new.select("company_id", "platform_job_id").collect()) == rows_key(
        batch.select("company_id", "platform_job_id").collect()
    )


def _as_folder(spark, folder, parts):
    """The stream's tables in a new folder, with payloads as ``parts`` part files, the latest landed first."""
    new = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    payloads = read_table(spark, folder, "payloads")
    payloads.repartitionByRange(parts, F.col("landed_at").desc()).write.parquet(f"{new}/payloads.parquet")
    return new


@pytest.mark.parametrize("parts", [None, 5])
def test_hourly_stream_emits_the_closed_windows(spark, data_dir, parts):
    folder = f"{data_dir}/odd"
    source = folder if parts is None else _as_folder(spark, folder, parts)
    root = tempfile.mkdtemp(prefix="hourly-", dir="/tmp")
    start_hourly_stream(Q._payload_stream(spark, source), root + "/out", root + "/ckpt").awaitTermination()
    payloads = read_table(spark, folder, "payloads")
    want = hourly_counts(fetch_facts(on_time(payloads.dropDuplicates(["payload_id"]))))
    watermark = on_time(payloads).agg(F.max("fetched_at") - F.expr(f"INTERVAL {config.LATE_AFTER_HOURS} HOURS")).first()[0]
    closed = want.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(watermark))
    emitted = spark.read.parquet(root + "/out").select(*want.columns)
    assert rows_key(emitted.collect()) == rows_key(closed.collect()) and closed.count() > 0
    assert rows_key(final_hourly_counts(spark, root + "/out", payloads).collect()) == rows_key(want.collect())


def test_stream_collects_the_same_from_part_files(spark, data_dir):
    folder = f"{data_dir}/odd"
    store = _store(spark, folder)
    stream = Q._payload_stream(spark, _as_folder(spark, folder, 5))
    start_collect_stream(spark, stream, store, _rules(spark, folder), read_table(spark, folder, "posting_pages"), store.path("_checkpoint")).awaitTermination()
    new = store.read("jobs").join(read_table(spark, folder, "jobs").select("id"), "id", "left_anti")
    key = ["company_id", "platform_job_id"]
    assert rows_key(new.select(*key).collect()) == rows_key(Q.insert_new_jobs(spark, folder).select(*key).collect())


def test_new_jobs_belong_to_their_own_company(spark):
    """Enough made-up companies for several partitions; each posting names its company in its id."""
    n = 30_000
    payloads = spark.range(n, numPartitions=7).select(
        F.col("id").alias("payload_id"), F.lit("Ashby").alias("platform"), F.concat(F.lit("co-"), "id").alias("company_code"), F.lit(200).alias("status"),
        F.lit(dt.datetime(2026, 3, 2)).alias("fetched_at"), F.lit(dt.datetime(2026, 3, 2)).alias("landed_at"),
        F.concat(F.lit('{"jobs":[{"id":"co-'), "id", F.lit('","title":"Software Engineer","title":"Backend Engineer","location":"Remote - US","jobUrl":"u"}]}')).alias("body"),
    )
    companies = spark.createDataFrame([], COMPANIES_SCHEMA)
    jobs = spark.createDataFrame([], JOBS_SCHEMA)
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"), {"companies": companies, "jobs": jobs})
    places = spark.createDataFrame([("us", "US")], "place string, country_code string")
    verdicts = spark.createDataFrame([], "location string, country_code string, decided_at timestamp")
    run_collection(spark, store, payloads, LocationRules(verdicts, places, "US"), None, "r1")
    found = store.read("jobs").join(store.read("companies").select(F.col("id").alias("company_id"), "name"), "company_id")
    assert found.where("platform_job_id = name and title = 'Backend Engineer'").count() == n == store.read("jobs").count()
    assert store.read("jobs").select("id").distinct().count() == n


def test_company_catalog_roundtrip_is_exact(spark):
    # Made-up company names with commas, quotes, padding, accents and line breaks.
    rows = [
        (1, 'a,b "quoted"', None, None, "Ashby", dt.datetime(2026, 1, 1)),
        (2, "  padded  ", None, None, "Ashby", dt.datetime(2026, 1, 1)),
        (3, "zürich-ünïcode", None, None, "Ashby", dt.datetime(2026, 1, 1)),
        (4, None, None, None, "Ashby", dt.datetime(2026, 1, 1)),
        (5, "", None, None, "Ashby", dt.datetime(2026, 1, 1)),
        (6, "line\nbreak", None, None, "Ashby", dt.datetime(2026, 1, 1)),
        (7, "other", None, None, "ashby", dt.datetime(2026, 1, 1)),
    ]
    comps = spark.createDataFrame(rows, "id long, name string, type string, description string, platform string, updated_at timestamp")
    path = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/catalog"
    sinks.write_company_catalog(comps, path)
    back = sinks.read_company_catalog(spark, path, "Ashby").collect()
    want = [(n, None if n is None else f"https://ashby.jobs.example/{n}", "Ashby") for _, n, *_r, p, _u in rows if p == "Ashby"]
    assert rows_key(back) == rows_key(want)


def test_staged_postings_roundtrip_is_exact(spark, data_dir):
    folder = f"{data_dir}/odd"
    canon = Q.canonical_postings(spark, folder).select(*Q.CANONICAL_OUT, "fetched_at")
    path = tempfile.mkdtemp(prefix="stage-", dir="/tmp") + "/p"
    sinks.stage_postings(canon, path, "r1")
    sinks.stage_postings(canon.limit(1), path, "r0")
    sinks.stage_postings(canon, path, "r1")  # replaces only run r1
    back = sinks.read_staged_postings(spark, path)
    assert back.where("run_id = 'r0'").count() == 1
    r1 = back.where("run_id = 'r1'").select(*Q.CANONICAL_OUT, "fetched_at")
    assert rows_key(r1.collect()) == rows_key(canon.collect())


def test_raw_sink_roundtrip(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = Q.raw_json_sink(spark, folder).select("payload_id", "position").collect()
    want = Q.filter_postings(spark, folder).select("payload_id", "position").collect()
    assert rows_key(got) == rows_key(want)


def test_a_large_company_is_written_by_several_tasks(spark):
    """Made-up postings: one company holds most of them."""
    company = F.when(F.col("id") < 18_000, "large").otherwise(F.concat(F.lit("small-"), F.col("id") % 10))
    posting = F.concat(F.lit('{"text":"'), F.sha2(F.col("id").cast("string"), 512), F.lit('"}'))
    postings = spark.range(20_000, numPartitions=4).select(
        F.col("id").alias("payload_id"), F.lit(0).alias("position"), posting.alias("posting"), F.lit("Ashby").alias("platform"), company.alias("company_code")
    )
    path = tempfile.mkdtemp(prefix="raw-", dir="/tmp") + "/raw"
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "400k")
    try:
        sinks.write_raw_postings(postings, path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    files = sinks.read_raw_postings(spark, path).groupBy("company_code").agg(F.count_distinct("_metadata.file_path").alias("files"), F.count("*").alias("rows"))
    found = {r.company_code: (r.files, r.rows) for r in files.collect()}
    assert found["large"][0] > 1 and found["large"][1] == 18_000
    assert all(found[f"small-{i}"] == (1, 200) for i in range(10))


def test_scan_company_catalog_keeps_one_platform(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = [r.Company for r in Q.scan_company_catalog(spark, folder).collect()]
    names = sorted(r.name for r in read_table(spark, folder, "companies").where("platform = 'Ashby'").collect())
    assert got == names[:10]
