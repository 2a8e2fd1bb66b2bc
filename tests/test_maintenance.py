"""Constraint checks, patches, deletes and appends on hand-built tables (all rows made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boardwalk import queries as Q
from boardwalk.operators import maintenance as M
from boardwalk.sources.tables import read_table

T0 = dt.datetime(2026, 1, 1)
C_SCHEMA = "id long, name string, type string, description string, platform string, updated_at timestamp"
J_SCHEMA = (
    "id long, title string, employment_type string, company_id long, platform_job_id string, location string, "
    "published_date timestamp, compensation int, compensation_text string, description_path string, url string, score double"
)
A_SCHEMA = "id long, job_id long, status string, applied_date timestamp, notes string"


def job(i, company=1, pjid="p", title="t", url="u", published=T0, score=-1.0, **kw):
    row = dict(id=i, title=title, employment_type="FT", company_id=company, platform_job_id=pjid, location="",
               published_date=published, compensation=-1, compensation_text=None, description_path="d", url=url, score=score)
    row.update(kw)
    return tuple(row.values())


def test_constraint_violations(spark):
    companies = spark.createDataFrame(
        [(1, "acme", None, None, "Ashby", T0), (1, "beta", None, None, "Lever", T0), (2, None, None, None, "Ashby", T0),
         (3, "acme", None, None, "Ashby", T0), (4, "x" * 256, "t" * 101, None, "p" * 51, T0), (None, "nullid", None, None, "Ashby", T0)],
        C_SCHEMA,
    )
    jobs = spark.createDataFrame([job(10, company=1), job(11, company=99, url=None, title=None), job(12, company=None)], J_SCHEMA)
    apps = spark.createDataFrame([(100, 10, "a", T0, None), (101, 55, "s" * 51, T0, None), (102, None, None, T0, None)], A_SCHEMA)
    got = {tuple(r) for r in M.constraint_violations(companies, jobs, apps).collect()}
    want = {
        ("companies", "primary_key", "id", 1),
        ("companies", "primary_key", "id", None),
        ("companies", "not_null", "name", 2),
        ("companies", "unique", "name,platform", 1),
        ("companies", "unique", "name,platform", 3),
        ("companies", "length", "name", 4),
        ("companies", "length", "type", 4),
        ("companies", "length", "platform", 4),
        ("jobs", "foreign_key", "company_id", 11),
        ("jobs", "not_null", "url", 11),
        ("jobs", "not_null", "title", 11),
        ("applications", "foreign_key", "job_id", 101),
        ("applications", "length", "status", 101),
    }
    assert got == want
    with pytest.raises(M.ConstraintViolation):
        M.refuse(M.constraint_violations(companies, jobs, apps))


def test_update_rows_patches_named_columns_only(spark):
    apps = spark.createDataFrame([(1, 10, "Applied ", T0, "n" * 1001), (2, 11, "offer", T0, "keep"), (3, 12, None, T0, "x")], A_SCHEMA)
    patches = spark.createDataFrame(
        [(1, ["status"], "applied", None), (1, ["notes"], None, None), (0, ["status"], "void", None), (3, ["notes"], None, None)],
        "id long, set_columns array<string>, status string, notes string",
    )
    out, matched = M.update_rows(apps, patches, ["status", "notes"])
    rows = {r.id: (r.status, r.notes) for r in out.collect()}
    assert rows == {1: ("applied", None), 2: ("offer", "keep"), 3: (None, None)}
    assert matched.get == {"rows_matched": 2}


def test_delete_later_duplicates(spark):
    jobs = spark.createDataFrame(
        [job(1, pjid="a", published=T0), job(2, pjid="a", published=T0 - dt.timedelta(days=1)), job(3, pjid="a", published=T0 - dt.timedelta(days=1)),
         job(4, pjid="b"), job(5, pjid=None), job(6, pjid=None)],
        J_SCHEMA,
    )
    remaining, deleted = M.delete_rows(jobs, M.later_duplicate_jobs(jobs))
    assert sorted(r.id for r in remaining.collect()) == [2, 4, 5, 6]
    assert deleted.get == {"rows_deleted": 2}


def test_append_rows_fills_ids_and_defaults(spark):
    apps = spark.createDataFrame([(7, 10, "applied", T0, None), (9, 11, "offer", T0, None)], A_SCHEMA)
    new = spark.createDataFrame([(12, "applied", None), (13, "applied", None)], "job_id long, status string, notes string")
    out = M.append_rows(apps, new, {"applied_date": F.lit(dt.datetime(2026, 3, 30))}, ["job_id"]).collect()
    ids = [r.id for r in out]
    assert len(set(ids)) == 2 and not set(ids) & {7, 9}
    assert {r.applied_date for r in out} == {dt.datetime(2026, 3, 30)}


def test_lookup_by_filter_is_null_safe(spark):
    companies = spark.createDataFrame(
        [(1, "a", None, None, "Lever", T0), (2, "b", "x", None, "Lever", T0), (3, "c", None, None, "lever", T0), (0, "z", None, None, "Lever", T0)],
        C_SCHEMA,
    )
    assert sorted(r.id for r in M.lookup_by_filter(companies, {"platform": "Lever", "type": None}).collect()) == [0, 1]
    assert [r.id for r in M.lookup_by_filter(companies, {"platform": "Lever", "type": None}, first=True).collect()] == [0]
    assert M.lookup_by_filter(companies, {}).count() == 4


def test_added_rows_are_checked_against_stored_keys(spark):
    """Made-up rows, each of which breaks one rule or none."""
    company = C_SCHEMA
    stored = spark.createDataFrame([(1, "acme", None, None, "Ashby", None), (2, None, "x" * 101, None, "Ashby", None)], company)
    added = spark.createDataFrame(
        [(1, "new", None, None, "Lever", None), (3, "acme", None, None, "Ashby", None), (4, "a", "x" * 101, None, "Ashby", None), (5, None, None, None, "Ashby", None),
         (6, "twice", None, None, "Ashby", None), (7, "twice", None, None, "Ashby", None), (8, "fine", None, None, "Ashby", None), (9, "id", None, None, "Ashby", None), (9, "id", None, None, "Lever", None)],
        company,
    )
    found = {(r.rule, r.column_name, r.row_id) for r in M.added_row_violations("companies", added, {"companies": stored}).collect()}
    pair = "name,platform"
    assert found == {("primary_key", "id", 1), ("unique", pair, 3), ("length", "type", 4), ("not_null", "name", 5), ("unique", pair, 6), ("unique", pair, 7), ("primary_key", "id", 9)}
    everything = {(r.rule, r.column_name, r.row_id) for r in M.constraint_violations(stored.unionByName(added), spark.createDataFrame([], J_SCHEMA), spark.createDataFrame([], A_SCHEMA)).collect()}
    assert found <= everything


def test_counts_of_empty_tables_are_zero(spark):
    none = spark.createDataFrame([], A_SCHEMA)
    patches = spark.createDataFrame([(1, ["status"], "applied", None)], "id long, set_columns array<string>, status string, notes string")
    out, matched = M.update_rows(none, patches, ["status", "notes"])
    assert out.collect() == [] and matched.get == {"rows_matched": 0}
    remaining, deleted = M.delete_rows(none, none.select("id"))
    assert remaining.collect() == [] and deleted.get == {"rows_deleted": 0}


def test_written_counts(spark, data_dir):
    """The counts that come with a write are those of the rows it changed."""
    folder = f"{data_dir}/odd"
    for job, name, table in (("update_rows", "rows_matched", "applications"), ("delete_rows", "rows_deleted", "jobs")):
        given, left = read_table(spark, folder, table), getattr(Q, job)(spark, folder)
        root = left.inputFiles()[0].split(f"/{table}/")[0]
        count = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/{job.split('_')[0]}_counts").first()[name]
        if table == "jobs":
            assert count == given.count() - left.count() > 0
        else:
            assert count >= given.exceptAll(left).count() > 0
