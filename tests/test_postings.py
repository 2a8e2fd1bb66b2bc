"""Posting scan, filters, location rules, normalisation and validation on hand-built payloads."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boardwalk.operators import filters, normalize
from boardwalk.operators.locations import LocationRules
from boardwalk.sources import payloads as P

from .fixtures import gazetteer_df, payload, payloads_df, verdicts_df


def ashby(**fields):
    base = {"id": "a1", "title": "Software Engineer", "jobUrl": "https://x.example/a1"}
    base.update(fields)
    return base


@pytest.fixture(scope="module")
def rules(spark):
    return LocationRules(verdicts_df(spark), gazetteer_df(spark), "US")


def test_scan_reads_only_good_bodies(spark):
    rows = [
        payload(1, "Ashby", "acme", {"jobs": [ashby(), 5, ashby(id="a2")]}),
        payload(1, "Ashby", "acme", {"jobs": [ashby(), 5, ashby(id="a2")]}),  # landed twice
        payload(2, "Ashby", "acme", '{"jobs": [{"id": "cut'),  # cut off mid-JSON
        payload(3, "Ashby", "acme", {"error": "boom"}, status=500),
        payload(4, "Lever", "lev", [{"id": "l1", "text": "AI Engineer"}]),
        payload(5, "Lever", "lev", {"jobs": [{"id": "wrong shape"}]}),
        payload(6, "Greenhouse", "gh", None, status=429),
    ]
    out = P.scan_board_payloads(payloads_df(spark, rows)).orderBy("payload_id", "position").collect()
    assert [(r.payload_id, r.position) for r in out] == [(1, 0), (1, 2), (4, 0)]


def test_titles(spark):
    titles = ["BACKEND ENGINEER", "Bonsai Engineer", "Back-end Engineer", None, "Data Scientist II"]
    body = {"jobs": [ashby(id=str(i), title=t) for i, t in enumerate(titles)]}
    df = P.parsed_postings(payloads_df(spark, [payload(1, "Ashby", "c", body)]))
    kept = {r.title for r in filters.filter_titles(df).collect()}
    assert kept == {"BACKEND ENGINEER", "Bonsai Engineer", "Data Scientist II"}


def test_employment_exact(spark):
    jobs = [ashby(id="1", employmentType="FullTime"), ashby(id="2", employmentType=None), ashby(id="3", employmentType=""),
            ashby(id="4", employmentType="Contract"), ashby(id="5", employmentType="Full-Time"), ashby(id="6")]
    df = P.parsed_postings(payloads_df(spark, [payload(1, "Ashby", "c", {"jobs": jobs})]))
    kept = sorted(r.position for r in filters.filter_employment_exact(df).collect())
    assert kept == [0, 1, 2, 5]


def test_lever_commitment(spark):
    jobs = [
        {"id": "1", "categories": {"commitment": "Full-time, Remote"}},
        {"id": "2"},
        {"id": "3", "categories": None},
        {"id": "4", "categories": {"commitment": "Full-Time"}},
        {"id": "5", "categories": {"commitment": ""}},
    ]
    df = P.parsed_postings(payloads_df(spark, [payload(1, "Lever", "c", jobs)]))
    assert sorted(r.position for r in filters.filter_employment_commitment(df).collect()) == [0, 1, 2]


def test_title_exclusion(spark):
    jobs = [{"id": 1, "title": "Software Engineer Intern"}, {"id": 2, "title": "Software Engineer, Internal Tools"},
            {"id": 3, "title": "Backend Engineer"}]
    df = P.parsed_postings(payloads_df(spark, [payload(1, "Greenhouse", "c", {"jobs": jobs})]))
    assert [r.title for r in filters.filter_employment_title(df).collect()] == ["Backend Engineer"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Remote - US", True),
        ("Remote - AUS", True),
        ("New York, NY", True),
        ("remote - us", False),
        ("Remote", False),
        ("Berlin", False),
        ("Atlantis", False),
        ("", False),
        ("Austin, TX, United States", True),
    ],
)
def test_location_rule(spark, rules, text, expected):
    df = spark.createDataFrame([(text,)], "location string")
    assert rules.classify(df).collect()[0].is_match == expected


def test_stored_verdict_wins(spark):
    rules = LocationRules(verdicts_df(spark, [("Remote - US", "CA", dt.datetime(2026, 1, 1))]), gazetteer_df(spark), "US")
    row = rules.classify(spark.createDataFrame([("Remote - US",)], "location string")).collect()[0]
    assert (row.is_match, row.source) == (False, "verdict")


def test_greenhouse_and_workable_location(spark, rules):
    gh = [{"id": 1, "title": "x"}, {"id": 2, "title": "x", "location": "Remote - US"},
          {"id": 3, "title": "x", "location": {"name": "Berlin"}}, {"id": 4, "title": "x", "location": {"name": "New York, NY"}}]
    wk = [{"shortcode": "A", "locations": [{"countryCode": "GB"}, {"countryCode": "US"}], "country": "United Kingdom"},
          {"shortcode": "B", "locations": [], "country": "United States"},
          {"shortcode": "C", "locations": [{"countryCode": "US"}]}]
    df = P.parsed_postings(payloads_df(spark, [payload(1, "Greenhouse", "g", {"jobs": gh}), payload(2, "Workable", "w", {"jobs": wk})]))
    g = sorted(r.position for r in filters.filter_location(df, rules, "Greenhouse").collect())
    w = sorted(r.position for r in filters.filter_location(df, rules, "Workable").collect())
    assert g == [0, 1, 3]
    assert w == [1, 2]


def _canon(spark, rows, platform, pages=None):
    df = P.parsed_postings(payloads_df(spark, rows))
    return {r.position: r for r in normalize.normalize_platform(df, platform, pages).collect()}


def test_normalize_ashby(spark):
    jobs = [ashby(), ashby(employmentType=None), ashby(employmentType="Intern"),
            ashby(shouldDisplayCompensationOnJobPostings=False, compensation={"compensationTierSummary": "$100K"}),
            ashby(shouldDisplayCompensationOnJobPostings=True, compensation={"compensationTierSummary": "$100K"}),
            ashby(shouldDisplayCompensationOnJobPostings=True, compensation={"compensationTierSummary": "150000"}),
            ashby(location=None)]
    out = _canon(spark, [payload(1, "Ashby", "c", {"jobs": jobs})], "Ashby")
    assert [out[i].employment_type for i in range(3)] == ["FT", None, "Intern"]
    assert (out[3].compensation, out[3].compensation_text) == (-1, None)
    assert (out[4].compensation, out[4].compensation_text) == (-1, "$100K")
    assert (out[5].compensation, out[5].compensation_text) == (150000, "150000")
    assert out[0].location == "" and out[6].location is None


def test_normalize_greenhouse_lever_workable(spark):
    rows = [
        payload(1, "Greenhouse", "g", {"jobs": [{"id": 123, "title": "t", "location": "Remote", "absolute_url": "u",
                                                 "updated_at": "2025-01-02T03:04:05-05:00"}]}),
        payload(2, "Lever", "l", [{"id": "x", "text": "t", "createdAt": 1735787045000, "hostedUrl": "u", "categories": None}]),
        payload(3, "Workable", "w", {"jobs": [{"title": "t", "url": "u", "published_on": "2026-01-25", "locations": []}]}),
    ]
    g = _canon(spark, rows, "Greenhouse")[0]
    assert (g.platform_job_id, g.location, g.published_date) == ("123", "", dt.datetime(2025, 1, 2, 8, 4, 5))
    lv = _canon(spark, rows, "Lever")[0]
    assert (lv.published_date, lv.location) == (dt.datetime(2025, 1, 2, 3, 4, 5), "")
    wk = _canon(spark, rows, "Workable")[0]
    assert (wk.platform_job_id, wk.location, wk.published_date) == ("", "", dt.datetime(2026, 1, 25))


@pytest.mark.parametrize(
    "date, reason",
    [("soon", "bad date"), (None, "bad date"), ("", "bad date"), ("2025-01-02 03:04", None),
     ("2025-01-02T03:04:05.1234567Z", None), ("1735787045000", None), ("2025", None), ("2025-1-2", "bad date")],
)
def test_validation_dates(spark, date, reason):
    body = {"jobs": [ashby(publishedAt=date)]}
    out = normalize.validate_postings(P.parsed_postings(payloads_df(spark, [payload(1, "Ashby", "c", body)]))).collect()[0]
    assert out.reason == reason and out.accepted == (reason is None)


def test_validation_required_fields(spark):
    jobs = [{"title": "t", "jobUrl": "u"}, ashby(title=None), ashby(jobUrl=None), ashby()]
    rows = normalize.validate_postings(P.parsed_postings(payloads_df(spark, [payload(1, "Ashby", "c", {"jobs": jobs})])))
    reasons = [r.reason for r in rows.orderBy("position").collect()]
    assert reasons == ["missing platform_job_id", "missing title", "missing url", None]


def test_accepted_plus_rejected_is_input(spark):
    jobs = [ashby(id=str(i), publishedAt=("soon" if i % 3 == 0 else None) if i % 2 else "2025-01-01") for i in range(12)]
    df = P.parsed_postings(payloads_df(spark, [payload(1, "Ashby", "c", {"jobs": jobs})]))
    total = df.count()
    assert normalize.accepted_postings(df).count() + normalize.rejected_postings(df).count() == total


def test_filters_need_no_python_evaluation(spark, rules):
    body = {"jobs": [ashby(location="Remote - US")]}
    df = filters.filter_postings(P.parsed_postings(payloads_df(spark, [payload(1, "Ashby", "c", body)])), rules)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "CartesianProduct" not in plan
    assert df.select(F.count("*")).collect()[0][0] == 1


def test_location_filter_decides_each_text(spark):
    gh = [{"id": 1, "title": "x"}, {"id": 3, "title": "x", "location": {"name": "Berlin"}},
          {"id": 4, "title": "x", "location": {"name": "New York, NY"}}]
    ab = [ashby(id="1", location="Remote - US"), ashby(id="2", location="Berlin", address={"postalAddress": {"addressCountry": "US"}}),
          ashby(id="3", location="Atlantis")]
    df = P.parsed_postings(payloads_df(spark, [payload(1, "Greenhouse", "g", {"jobs": gh}), payload(2, "Ashby", "a", {"jobs": ab})]))
    rules = LocationRules(verdicts_df(spark), gazetteer_df(spark), "US")
    positions = {p: sorted(r.position for r in filters.filter_location(df, rules, p).collect()) for p in ("Greenhouse", "Ashby")}
    assert positions == {"Greenhouse": [0, 2], "Ashby": [0]}


def test_a_very_common_location_is_dealt_over_many_tasks(spark):
    """Made-up postings, nearly all in one place; broadcasts are off, as for tables that outgrow them."""
    jobs = [{"id": str(i), "title": "Software Engineer", "location": {"name": "Austin, TX" if i % 50 else f"Town {i}, UK"}} for i in range(400)]
    df = P.parsed_postings(payloads_df(spark, [payload(i, "Greenhouse", f"c{i}", {"jobs": jobs}) for i in range(20)]).repartition(6))
    rules = LocationRules(verdicts_df(spark), gazetteer_df(spark))
    small = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        kept = filters.filter_location(df, rules, "Greenhouse")
        rows = Counter(r.task for r in kept.withColumn("task", F.spark_partition_id()).collect())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert rows.total() == 20 * 392
    assert max(rows.values()) < 20 * 392 / 2
