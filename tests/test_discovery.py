"""Search hits, slugs, the page budget and added/updated counts on hand-built pages."""

import datetime as dt

from boardwalk.operators import discovery as D

T0 = dt.datetime(2026, 3, 3)


def page(page_id, search_id, platform, role, page_no, hrefs, ads=()):
    # Made-up result pages: one <article> per result, ads with another test id.
    arts = "".join(f'<li><article data-testid="result"><div><a href="{h}" data-testid="t">x</a></div></article></li>' for h in hrefs)
    arts += "".join(f'<li><article data-testid="ad"><a href="{h}">ad</a></article></li>' for h in ads)
    arts += '<li><article data-testid="result"><p>no link here</p></article></li>'
    return (page_id, search_id, platform, role, page_no, T0, f"<html><body><ol>{arts}</ol></body></html>")


SCHEMA = "page_id long, search_id long, platform string, role string, page int, captured_at timestamp, html string"
PREFIX = "https://ashby.jobs.example"


def companies(spark, names):
    rows = [(i + 1, n, None, None, "Ashby", T0) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "id long, name string, type string, description string, platform string, updated_at timestamp")


def test_slugs(spark):
    hrefs = [PREFIX + "/acme/j/1", PREFIX + "/acme?x=1", PREFIX, PREFIX + "/", PREFIX + ".evil.example/x",
             "https://other.example/acme", PREFIX + "/Beta"]
    pages = spark.createDataFrame([page(1, 9, "Ashby", "AI Engineer", 1, hrefs, ads=[PREFIX + "/adco"])], SCHEMA)
    hits = D.scan_search_results(pages)
    assert hits.count() == len(hrefs)
    slugs = [r.slug for r in D.extract_company_slug(hits).orderBy("rank").collect()]
    assert slugs == ["acme", "acme?x=1", "Beta"]


def test_repeated_href_and_copied_page(spark):
    p1 = page(1, 9, "Ashby", "AI Engineer", 1, [PREFIX + "/a", PREFIX + "/b"])
    p2 = page(2, 9, "Ashby", "AI Engineer", 2, [PREFIX + "/a", PREFIX + "/c"])
    pages = spark.createDataFrame([p1, p2, p2], SCHEMA)
    hits = D.scan_search_results(pages).orderBy("rank").collect()
    assert [(h.page, h.rank, h.href[-1]) for h in hits] == [(1, 1, "a"), (1, 2, "b"), (2, 3, "c")]


def test_budget_new_companies(spark):
    pages = spark.createDataFrame(
        [page(k, 9, "Ashby", "AI Engineer", k, [f"{PREFIX}/n{k}a", f"{PREFIX}/n{k}b"]) for k in (1, 2, 3)], SCHEMA
    )
    taken = D.search_budget(pages, companies(spark, []), max_companies=3).orderBy("page").collect()
    assert [(r.page, r.added) for r in taken] == [(1, 2), (2, 2)]


def test_budget_known_companies(spark):
    names = [f"k{k}{x}" for k in (1, 2, 3) for x in "abcd"]
    pages = spark.createDataFrame(
        [page(k, 9, "Ashby", "AI Engineer", k, [f"{PREFIX}/k{k}{x}" for x in "abcd"]) for k in (1, 2, 3)], SCHEMA
    )
    taken = D.search_budget(pages, companies(spark, names), max_companies=3).orderBy("page").collect()
    assert [(r.page, r.results, r.added) for r in taken] == [(1, 4, 0), (2, 4, 0)]


def test_counts_hits_not_companies(spark):
    pages = spark.createDataFrame([page(1, 9, "Ashby", "AI Engineer", 1, [PREFIX + "/a", PREFIX + "/a/j/2", PREFIX + "/b"])], SCHEMA)
    row = D.discovery_counts(pages, companies(spark, ["b"])).collect()[0]
    assert (row.added, row.updated) == (1, 2)


def test_upsert_and_report(spark):
    pages = spark.createDataFrame([page(1, 9, "Ashby", "AI Engineer", 1, [PREFIX + "/a", PREFIX + "/b"])], SCHEMA)
    stored = companies(spark, ["b", "c"])
    hits = D.kept_hits(pages, stored)
    after = D.upsert_companies(hits, stored, dt.datetime(2026, 3, 30))
    rows = {r.name: r for r in after.collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["b"].updated_at == dt.datetime(2026, 3, 30) and rows["c"].updated_at == T0
    assert rows["a"].id not in (1, 2)
    report = D.discovery_report(spark, D.discovery_counts(pages, stored), after)
    searches = report.where("kind = 'search'").collect()
    assert len(searches) == 20
    total = report.where("kind = 'total'").collect()[0]
    assert (total.added, total.updated, total.companies_stored) == (1, 1, 3)
    digest = D.discovery_digest(report, dt.date(2026, 3, 30)).collect()[0]
    lines = digest.report.split("\n")
    assert len(lines) == 20 and lines[1] == "Platform: Ashby, Role: AI Engineer, Companies Added: 1, Companies Updated: 1"


def test_no_digest_without_additions(spark):
    pages = spark.createDataFrame([page(1, 9, "Ashby", "AI Engineer", 1, [PREFIX + "/b"])], SCHEMA)
    stored = companies(spark, ["b"])
    report = D.discovery_report(spark, D.discovery_counts(pages, stored), stored)
    assert D.discovery_digest(report, dt.date(2026, 3, 30)).count() == 0
