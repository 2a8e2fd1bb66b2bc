"""Spark's validation and mapping of landed postings agree with a plain-Python statement of the rules."""

import pytest

from boardwalk import queries as Q

from . import brute_force as B
from .helpers import rows_key

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_postings(spark, data_dir, folder):
    table_dir = f"{data_dir}/{folder}"
    want = [(pid, pos, plat, B.reason(plat, p) is None, B.reason(plat, p)) for pid, plat, _c, _f, pos, p in B.postings(table_dir)]
    got = Q.validate_postings(spark, table_dir).collect()
    assert rows_key(got) == rows_key(want)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("platform", ["Ashby", "Greenhouse", "Lever", "Workable"])
def test_normalize_platform(spark, data_dir, folder, platform):
    table_dir = f"{data_dir}/{folder}"
    want = [(pid, pos, *B.canonical(plat, p)) for pid, plat, _c, _f, pos, p in B.postings(table_dir) if plat == platform]
    got = getattr(Q, f"normalize_{platform.lower()}")(spark, table_dir).collect()
    assert rows_key(got) == rows_key(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_posting_sightings(spark, data_dir, folder):
    table_dir = f"{data_dir}/{folder}"
    groups = {}
    for pid, plat, code, fetched, pos, p in B.postings(table_dir):
        key_field = {"Workable": "shortcode", "Rippling": "uuid"}.get(plat, "id")
        v = B.get(p, key_field)
        posting_id = "" if (plat == "Workable" and v is B.MISSING) else B.text(v)
        if posting_id is None:
            continue
        title = B.text(B.get(p, B.TITLE[plat]))
        groups.setdefault((plat, code, posting_id), []).append((fetched, pid, pos, title))
    want = []
    for (plat, code, posting_id), seen in groups.items():
        seen.sort(key=lambda s: (s[0], s[1], s[2]))
        want.append((plat, code, posting_id, seen[0][0], max(s[0] for s in seen), len({s[1] for s in seen}), seen[-1][3]))
    assert rows_key(Q.posting_sightings(spark, table_dir).collect()) == rows_key(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize_postings(spark, data_dir, folder):
    table_dir = f"{data_dir}/{folder}"
    want = [(pid, pos, plat, code, *rest) for pid, pos, plat, code, _f, *rest in B.normalized(table_dir)]
    got = Q.normalize_postings(spark, table_dir).collect()
    assert rows_key(got) == rows_key(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_insert_new_jobs(spark, data_dir, folder):
    table_dir = f"{data_dir}/{folder}"
    want = B.new_jobs(table_dir)
    got = Q.insert_new_jobs(spark, table_dir).collect()
    # New companies get ids of their own; compare them by (name, platform).
    resolved = {r.id: (r.name, r.platform) for r in Q.get_or_create_companies(spark, table_dir).collect()}
    stored = {r["id"] for r in B.load(table_dir, "companies")}

    def company(cid):
        return cid if cid in stored else ("new", *resolved[cid])

    got = [(company(r[0]), *r[1:]) for r in got]
    assert rows_key(got) == rows_key(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_refresh_and_unresolved(spark, data_dir, folder):
    table_dir = f"{data_dir}/{folder}"
    rule = B.decide(table_dir)
    carriers = {}
    for pid, plat, _c, _f, pos, p in B.postings(table_dir):
        for t in set(B.location_texts(plat, p)):
            carriers.setdefault(t, set()).add((pid, pos))
    unresolved = [(t, len(rows)) for t, rows in carriers.items() if rule(t)[0] == "none"]
    assert rows_key(Q.unresolved_locations(spark, table_dir).collect()) == rows_key(unresolved)
    stored = [(r["location"], r["country_code"], r["decided_at"]) for r in B.load(table_dir, "location_verdicts")]
    added = [(t, rule(t)[1], B.dt.datetime(2026, 3, 30)) for t in carriers if rule(t)[0] in ("remote", "gazetteer")]
    assert rows_key(Q.refresh_location_verdicts(spark, table_dir).collect()) == rows_key(stored + added)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stale_job_titles(spark, data_dir, folder):
    table_dir = f"{data_dir}/{folder}"
    companies = {(r["name"], r["platform"]): r["id"] for r in B.load(table_dir, "companies")}
    latest = {}
    for pid, plat, code, fetched, pos, p in B.postings(table_dir):
        if plat not in B.TITLE or B.reason(plat, p) is not None or (code, plat) not in companies:
            continue
        pjid = B.canonical(plat, p)[0]
        key = (companies[(code, plat)], pjid)
        order = (fetched, pid, pos)
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, B.text(B.get(p, B.TITLE[plat])))
    want = []
    for j in B.load(table_dir, "jobs"):
        hit = latest.get((j["company_id"], j["platform_job_id"]))
        if hit and hit[1] != j["title"]:
            want.append((j["id"], j["title"], hit[1], hit[0][0]))
    assert rows_key(Q.stale_job_titles(spark, table_dir).collect()) == rows_key(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_lookup(spark, data_dir, folder):
    table_dir = f"{data_dir}/{folder}"
    verdicts = {r["location"]: r["country_code"] for r in B.load(table_dir, "location_verdicts")}
    texts = {t for _pid, plat, _c, _f, _pos, p in B.postings(table_dir) for t in B.location_texts(plat, p)}
    want = [(t, (verdicts[t] == "US") if t in verdicts else None) for t in texts]
    assert rows_key(Q.location_lookup(spark, table_dir).collect()) == rows_key(want)
