"""Discovery: search result pages → company slugs → upserted companies and a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..boards import BOARDS
from ..functions.ids import assign_new_ids
from ..sources.tables import COMPANIES_SCHEMA, conform

# An <article …>…</article> element, across lines.
ARTICLE_PATTERN = r"(?is)<article\b[^>]*>.*?</article>"
ARTICLE_OPEN_PATTERN = r"(?is)^<article\b[^>]*>"
# data-testid="result" (or single-quoted), exactly.
RESULT_ATTR_PATTERN = r"""(?s)\s(?i:data-testid)\s*=\s*(?:"result"|'result')"""
# The first <a …> tag and its href attribute.
FIRST_LINK_PATTERN = r"(?is)<a(?:\s[^>]*)?>"
HREF_PATTERN = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)')"""


def search_plan(spark: SparkSession) -> DataFrame:
    """Every platform × role with its search query and id, in report order.

    Built from the fixed platform and role lists (20 rows).
    """
    rows = [
        (pi, ri, p, r, f"{r} site:{config.BOARD_HOST_TEMPLATE.format(platform=p.lower())}", f"search_save_{p}_{r.replace(' ', '_')}")
        for pi, p in enumerate(config.PLATFORMS)
        for ri, r in enumerate(config.SEARCH_ROLES)
    ]
    return spark.createDataFrame(rows, "platform_order int, role_order int, platform string, role string, query string, search_key string")


def scan_search_results(search_pages: DataFrame) -> DataFrame:
    """One hit per result element with a link; hrefs already seen in the search are skipped.

    So are the hits of a page that was captured twice, and no page text is shuffled.
    """
    arts = search_pages.select(
        "search_id", "platform", "role", "page", F.posexplode(F.regexp_extract_all("html", F.lit(ARTICLE_PATTERN), 0)).alias("order", "article")
    )
    opening = F.regexp_extract("article", ARTICLE_OPEN_PATTERN, 0)
    first_link = F.regexp_extract("article", FIRST_LINK_PATTERN, 0)
    href = F.when(
        F.regexp_extract(first_link, HREF_PATTERN, 1) != "", F.regexp_extract(first_link, HREF_PATTERN, 1)
    ).otherwise(F.regexp_extract(first_link, HREF_PATTERN, 2))
    hits = arts.where(opening.rlike(RESULT_ATTR_PATTERN) & first_link.rlike(HREF_PATTERN)).select(
        "search_id", "platform", "role", "page", "order", href.alias("href")
    )
    first = Window.partitionBy("search_id", "href").orderBy("page", "order")
    ranked = Window.partitionBy("search_id").orderBy("page", "order")
    return (
        hits.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .withColumn("rank", F.row_number().over(ranked).cast("int"))
        .select("search_id", "platform", "role", "page", "rank", "href")
    )


def board_prefix(platform) -> "F.Column":
    return F.concat(F.lit("https://"), F.lower(platform), F.lit(".jobs.example"))


def extract_company_slug(hits: DataFrame) -> DataFrame:
    """Hits linking into the searched platform's board host, with the company slug."""
    prefix = F.concat(board_prefix(F.col("platform")), F.lit("/"))
    rest = F.substring(F.col("href"), F.length(prefix) + 1, 1 << 30)
    slug = F.substring_index(rest, "/", 1)
    return (
        hits.where(F.col("href").startswith(prefix))
        .withColumn("slug", slug)
        .where(F.col("slug") != "")
        .select("search_id", "platform", "role", "page", "rank", "slug")
    )


def _known(slugs: DataFrame, companies: DataFrame) -> DataFrame:
    stored = companies.select(F.col("name").alias("slug"), "platform").distinct().withColumn("_stored", F.lit(True))
    return slugs.join(stored, ["slug", "platform"], "left").withColumn("_stored", F.coalesce("_stored", F.lit(False)))


def search_budget(search_pages: DataFrame, companies: DataFrame, max_companies: int = config.DEFAULT_MAX_COMPANIES, hits: DataFrame | None = None) -> DataFrame:
    """The pages each search reads before its company budget runs out.

    A page is taken while the earlier pages added fewer than ``m`` new
    companies and held fewer than ``2m`` results; page one always is. ``hits`` are
    those of ``scan_search_results``, if they have been stored already.
    """
    pages = search_pages.select("search_id", "page").distinct()
    hits = scan_search_results(search_pages) if hits is None else hits
    results = hits.groupBy("search_id", "page").agg(F.count(F.lit(1)).alias("results"))
    slugs = _known(extract_company_slug(hits), companies)
    first_new = (
        slugs.where(~F.col("_stored")).groupBy("search_id", "slug").agg(F.min("page").alias("page"))
    )
    added = first_new.groupBy("search_id", "page").agg(F.count(F.lit(1)).alias("added"))
    per_page = (
        pages.join(results, ["search_id", "page"], "left")
        .join(added, ["search_id", "page"], "left")
        .fillna(0, ["results", "added"])
    )
    w = Window.partitionBy("search_id").orderBy("page")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    m = int(max_companies)
    df = per_page.withColumns(
        {
            "_added_before": F.coalesce(F.sum("added").over(before), F.lit(0)),
            "_results_before": F.coalesce(F.sum("results").over(before), F.lit(0)),
            "_first": F.row_number().over(w) == 1,
        }
    )
    taken = F.col("_first") | ((F.col("_added_before") < m) & (F.col("_results_before") < 2 * m))
    return df.where(taken).select(
        "search_id", F.col("page").cast("int"), F.col("results").cast("bigint"), F.col("added").cast("bigint")
    )


def kept_hits(search_pages: DataFrame, companies: DataFrame, max_companies: int = config.DEFAULT_MAX_COMPANIES, hits: DataFrame | None = None) -> DataFrame:
    """Slug hits on the pages each search takes; ``hits`` as in ``search_budget``."""
    hits = scan_search_results(search_pages) if hits is None else hits
    taken = search_budget(search_pages, companies, max_companies, hits).select("search_id", "page")
    return extract_company_slug(hits).join(taken, ["search_id", "page"], "left_semi")


def discovery_counts(search_pages: DataFrame, companies: DataFrame, max_companies: int = config.DEFAULT_MAX_COMPANIES, kept: DataFrame | None = None) -> DataFrame:
    """Per search: hits that added a new company and hits that refreshed a known one.

    ``kept`` are the hits of ``kept_hits``, if they have been stored already.
    """
    kept = kept_hits(search_pages, companies, max_companies) if kept is None else kept
    hits = _known(kept, companies)
    first = Window.partitionBy("search_id", "slug").orderBy("rank")
    hits = hits.withColumn("_added", ~F.col("_stored") & (F.row_number().over(first) == 1))
    counts = hits.groupBy("search_id").agg(
        F.count_if("_added").alias("added"), F.count_if(~F.col("_added")).alias("updated")
    )
    searches = search_pages.select("search_id", "platform", "role").where(F.col("search_id").isNotNull()).distinct()
    return searches.join(counts, "search_id", "left").select(
        "search_id",
        "platform",
        "role",
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
    )


def upsert_companies(hits: DataFrame, companies: DataFrame, as_of) -> DataFrame:
    """Companies after the upsert: found ones touched, new slugs added with new ids."""
    found = hits.select(F.col("slug").alias("name"), "platform").distinct()
    stamp = F.lit(as_of).cast("timestamp")
    touched = (
        companies.join(found.withColumn("_hit", F.lit(True)), ["name", "platform"], "left")
        .withColumn("updated_at", F.when(F.col("_hit"), stamp).otherwise(F.col("updated_at")))
    )
    new = found.join(companies.select("name", "platform"), ["name", "platform"], "left_anti").select(
        "name",
        F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("string").alias("description"),
        "platform",
        stamp.alias("updated_at"),
    )
    new = assign_new_ids(new, companies, ["platform", "name"])
    return conform(touched, COMPANIES_SCHEMA).unionByName(conform(new, COMPANIES_SCHEMA))


def discovery_report(spark: SparkSession, counts: DataFrame, companies_after: DataFrame) -> DataFrame:
    """Added and updated per platform and role (all 20 pairs), a total row, companies stored."""
    plan = search_plan(spark)
    sums = counts.groupBy("platform", "role").agg(F.sum("added").alias("added"), F.sum("updated").alias("updated"))
    detail = F.broadcast(plan).join(sums, ["platform", "role"], "left").select(
        F.lit("search").alias("kind"),
        "platform",
        "role",
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
        "platform_order",
        "role_order",
    )
    total = counts.agg(
        F.coalesce(F.sum("added"), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.sum("updated"), F.lit(0)).cast("bigint").alias("updated"),
    ).select(
        F.lit("total").alias("kind"),
        F.lit(None).cast("string").alias("platform"),
        F.lit(None).cast("string").alias("role"),
        "added",
        "updated",
        F.lit(99).alias("platform_order"),
        F.lit(99).alias("role_order"),
    )
    stored = companies_after.agg(F.count(F.lit(1)).cast("bigint").alias("companies_stored"))
    return detail.unionByName(total).crossJoin(stored)


def discovery_digest(report: DataFrame, as_of_date) -> DataFrame:
    """The notification text; no row when nothing was added."""
    line = F.format_string(
        "Platform: %s, Role: %s, Companies Added: %d, Companies Updated: %d",
        F.col("platform"),
        F.col("role"),
        F.col("added"),
        F.col("updated"),
    )
    searches = report.where(F.col("kind") == "search")
    text = searches.agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("platform_order", "role_order", line.alias("line")))),
                lambda s: s["line"],
            ),
            "\n",
        ).alias("report")
    )
    total = report.where(F.col("kind") == "total").select(
        F.col("added").alias("total_added"), F.col("updated").alias("total_updated"), "companies_stored"
    )
    return (
        total.crossJoin(text)
        .where(F.col("total_added") > 0)
        .select(
            F.lit(as_of_date).cast("date").alias("run_date"), "total_added", "total_updated", "companies_stored", "report"
        )
    )


def board_requests(companies: DataFrame) -> DataFrame:
    """The fetch manifest: each stored company's API request URL."""
    template = None
    for board in BOARDS:
        cond = F.col("platform") == board.name
        template = F.when(cond, F.lit(board.request)) if template is None else template.when(cond, F.lit(board.request))
    return companies.where(F.col("platform").isin(*config.PLATFORMS)).select(
        F.col("id").alias("company_id"),
        "platform",
        F.col("name").alias("company_code"),
        F.replace(template, F.lit("{c}"), F.col("name")).alias("url"),
    )
