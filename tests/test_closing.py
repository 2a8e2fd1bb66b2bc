"""Open and closed jobs against a plain walk through all fetches, and on made-up responses."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from boardwalk import queries as Q
from boardwalk.operators.listings import job_states, listed_postings

from .brute_force import posting_ids_by_fetch
from .fixtures import payload, payloads_df

COMPANIES = "id long, name string, platform string"
JOBS = "id long, company_id long, platform_job_id string"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_a_walk_through_all_fetches(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    tables = {name: pq.read_table(f"{path}/{name}.parquet").to_pylist() for name in ("companies", "jobs")}
    fetches = sorted(posting_ids_by_fetch(path), key=lambda f: (f[2], f[3]))
    want = []
    for job in tables["jobs"]:
        boards = {(c["platform"], c["name"]) for c in tables["companies"] if c["id"] == job["company_id"]} if job["company_id"] is not None else set()
        own = [(at, ids) for platform, company, at, _, ids in fetches if (platform, company) in boards]
        listed = [i for i, (_, ids) in enumerate(own) if job["platform_job_id"] is not None and job["platform_job_id"] in ids]
        missing = own[(listed[-1] + 1 if listed else 0) :]
        state = "unknown" if not own else "closed" if missing else "open"
        want.append((job["id"], state, own[listed[-1]][0] if listed else None, missing[0][0] if missing else None))
    found = [tuple(r) for r in Q.closing_run(spark, path).collect()]
    assert sorted(found, key=repr) == sorted([tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in want], key=repr)
    assert {state for _, state, *_ in found} == {"open", "closed", "unknown"}


def _day(day):
    return dt.datetime(2026, 3, day)


def test_failed_and_unreadable_fetches_change_nothing(spark):
    jobs = {"jobs": [{"id": "a"}, {"id": "b"}]}
    rows = [
        payload(1, "Ashby", "co", jobs, fetched=_day(1)),
        payload(2, "Ashby", "co", {"jobs": [{"id": "a"}]}, fetched=_day(2)),
        payload(2, "Ashby", "co", {"jobs": [{"id": "a"}]}, fetched=_day(2)),
        payload(3, "Ashby", "co", None, status=500, fetched=_day(3)),
        payload(4, "Ashby", "co", '{"jobs": [', fetched=_day(4)),
        payload(5, "Ashby", "other", {"jobs": []}, fetched=_day(5)),
        payload(6, "Workable", "co", {"jobs": ["no object", {"title": "without id"}]}, fetched=_day(6)),
    ]
    companies = spark.createDataFrame([(1, "co", "Ashby"), (2, "other", "Ashby"), (3, "never", "Ashby"), (4, "co", "Workable")], COMPANIES)
    stored = [(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (4, 2, "a"), (5, 3, "a"), (6, None, "a"), (7, 1, None), (8, 4, ""), (9, 1, "a")]
    found = {r.id: tuple(r)[1:] for r in job_states(listed_postings(payloads_df(spark, rows)), companies, spark.createDataFrame(stored, JOBS)).collect()}
    assert found == {
        1: ("open", _day(2), None),
        2: ("closed", _day(1), _day(2)),
        3: ("closed", None, _day(1)),
        4: ("closed", None, _day(5)),
        5: ("unknown", None, None),
        6: ("unknown", None, None),
        7: ("closed", None, _day(1)),
        8: ("open", _day(6), None),
        9: ("open", _day(2), None),
    }
