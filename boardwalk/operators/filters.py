"""Posting and table filters: title, employment type, location, selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..boards import BOARDS, Board
from ..functions import json as J
from ..functions.text import contains_any
from . import fields
from .locations import LocationRules

P = fields.P
PLATFORM = fields.PLATFORM
KEYS = ["payload_id", "position", "platform", "company_code"]


def title_wanted(roles=config.WANTED_ROLES, boards: fields.Boards = BOARDS) -> Column:
    """The lower-cased title contains a wanted role; null titles fail."""
    t = fields.title(boards)
    return F.coalesce(contains_any(F.lower(t), roles), F.lit(False))


def says_exactly(board: Board) -> bool:
    """The platform has an employment-type field with fixed values."""
    return board.employment is not None and not board.employment_is_free_text


def employment_value(boards: fields.Boards = BOARDS) -> Column:
    """The employment type as the platform states it."""
    return fields.of_board(boards, lambda b: J.get(P(), b.employment) if b.employment else None)


def full_time_by_title(title: Column, words=config.NON_FULL_TIME_TITLE_WORDS) -> Column:
    """The title is present and free of intern/contract/temporary."""
    return title.isNotNull() & ~F.coalesce(contains_any(F.lower(title), words), F.lit(False))


def employment_ok(boards: fields.Boards = BOARDS) -> Column:
    """Full-time or unstated: by the employment field where the platform has one, else by the title."""

    def own(b: Board) -> Column:
        if b.employment is None:
            return full_time_by_title(J.get(P(), b.title))
        value = J.get(P(), b.employment)
        if b.employment_is_free_text:
            return value.isNull() | value.contains(b.full_time)
        return value.isNull() | (value == "") | (value == b.full_time)

    return fields.of_board(boards, own, F.lit(False))


def in_country(postings: DataFrame, rules: LocationRules, boards: fields.Boards, columns: list[str]) -> DataFrame:
    """The ``columns`` of the postings that lie in the wanted country.

    What a posting itself settles is settled first: a country code, or no place at
    all where that is allowed. The texts of the others are looked up, with no more
    columns than asked for.
    """

    def by_itself(b: Board) -> Column:
        found = F.coalesce(J.get(P(), b.country) == F.lit(rules.code), F.lit(False)) if b.country else F.lit(False)
        return found | ~fields.is_text(b.places[0]) if b.place_optional else found

    settled = fields.of_board(boards, by_itself, F.lit(False)).alias("_settled")
    places = [fields.place(number, boards).alias(f"_place_{number}") for number in range(max(len(b.places) for b in boards))]
    rows = postings.select(*columns, settled, *places)
    if not places:
        return rows.where("_settled").select(*columns)
    matches = rules.with_matches(rows, {f"_place_{number}": f"_match_{number}" for number in range(len(places))})
    found = F.col("_settled")
    for number in range(len(places)):
        found = found | F.col(f"_match_{number}")
    return matches.where(found).select(*columns)


def filter_titles(postings: DataFrame, roles=config.WANTED_ROLES) -> DataFrame:
    return postings.where(title_wanted(roles)).select(*KEYS, fields.title().alias("title"))


def _with_employment(postings: DataFrame, boards: fields.Boards) -> DataFrame:
    return postings.where(PLATFORM().isin(*[b.name for b in boards])).where(employment_ok(boards))


def filter_employment_exact(postings: DataFrame) -> DataFrame:
    """Postings of platforms with an employment-type field: absent, null, '' or exactly the full-time value."""
    boards = tuple(b for b in BOARDS if says_exactly(b))
    return _with_employment(postings, boards).select(*KEYS, employment_value(boards).alias("employment"))


def filter_employment_commitment(postings: DataFrame) -> DataFrame:
    """Postings of platforms that describe employment freely: absent, null or mentioning full-time (case-sensitive)."""
    boards = tuple(b for b in BOARDS if b.employment_is_free_text)
    return _with_employment(postings, boards).select(*KEYS, employment_value(boards).alias("commitment"))


def filter_employment_title(postings: DataFrame) -> DataFrame:
    """Postings of platforms whose title alone tells what is not full-time."""
    boards = tuple(b for b in BOARDS if b.employment is None)
    return _with_employment(postings, boards).select(*KEYS, fields.title(boards).alias("title"))


def filter_location(postings: DataFrame, rules: LocationRules, platform: str) -> DataFrame:
    """Postings of ``platform`` whose location passes that platform's rule."""
    return in_country(postings.where(PLATFORM() == platform), rules, tuple(b for b in BOARDS if b.name == platform), KEYS)


def filter_postings_full(postings: DataFrame, rules: LocationRules, boards: fields.Boards = BOARDS, columns: list[str] | None = None) -> DataFrame:
    """Postings passing title, employment and location tests; all input columns kept, or the given ones.

    The cheap title and employment tests run first so that only their
    survivors are matched against locations.
    """
    df = postings.where(PLATFORM().isin(*[b.name for b in boards])).where(title_wanted(boards=boards) & employment_ok(boards))
    return in_country(df, rules, boards, columns or postings.columns)


def filter_postings(postings: DataFrame, rules: LocationRules) -> DataFrame:
    return filter_postings_full(postings, rules, columns=KEYS)


def select_companies(companies: DataFrame, platform: str = "Ashby", n: int = 5) -> DataFrame:
    """The ``n`` companies of ``platform`` with the smallest ids."""
    return companies.where(F.col("platform") == platform).orderBy("id").limit(n).select("id", "name", "platform")


def select_unscored(jobs: DataFrame) -> DataFrame:
    """Jobs with score −1 and a description path that is neither null nor ''."""
    return jobs.where(
        (F.col("score") == -1) & F.col("description_path").isNotNull() & (F.col("description_path") != "")
    ).select("id", "company_id", "platform_job_id", "description_path")
