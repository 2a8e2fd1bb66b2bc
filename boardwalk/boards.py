"""The job-board platforms: everything the library knows of one is its ``Board``.

A board says where to fetch postings, where a response keeps them, and which JSON
path holds each field. Scans, filters, validation and mapping build their column
expressions from it. To collect from another platform, write one more ``Board`` and
hand it to ``plans.collection`` or add it to ``BOARDS``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Board:
    """One platform. All fields from ``postings`` on are JSON paths, within a posting unless said otherwise."""

    name: str
    request: str  # API request URL; {c} is the company slug, verbatim
    postings: str  # the array of postings in a response body
    id: str
    title: str
    url: str
    location: str
    date: str | None = None
    description: str | None = None  # None: it comes from the rendered posting page
    location_in: str | None = None  # must be an object, or the location counts as ''
    location_required: bool = True  # an absent location is '' if True, null otherwise
    id_required: bool = True  # an absent id makes a posting invalid if True, and is '' otherwise
    places: tuple[str, ...] = ()  # one or two texts that may name the wanted country
    place_optional: bool = False  # postings without such a text pass the location filter
    country: str | None = None  # a country code that may equal the wanted one
    employment: str | None = None  # None: the title tells what is not full-time
    full_time: str | None = None  # the value of ``employment`` for full-time jobs
    employment_is_free_text: bool = False  # ``full_time`` need only occur in it
    pay: str | None = None
    pay_shown: str | None = None  # a flag that must be true for ``pay`` to count


BOARDS = (
    Board(
        name="Ashby",
        request="https://api.ashby.example/posting-api/job-board/{c}?includeCompensation=true",
        postings="$.jobs",
        id="$.id",
        title="$.title",
        url="$.jobUrl",
        location="$.location",
        date="$.publishedAt",
        description="$.descriptionHtml",
        places=("$.location", "$.address.postalAddress.addressCountry"),
        employment="$.employmentType",
        full_time="FullTime",
        pay="$.compensation.compensationTierSummary",
        pay_shown="$.shouldDisplayCompensationOnJobPostings",
    ),
    Board(
        name="Greenhouse",
        request="https://api.greenhouse.example/v1/boards/{c}/jobs?content=true",
        postings="$.jobs",
        id="$.id",
        title="$.title",
        url="$.absolute_url",
        location="$.location.name",
        location_in="$.location",
        date="$.updated_at",
        description="$.content",
        places=("$.location.name",),
        place_optional=True,
    ),
    Board(
        name="Lever",
        request="https://api.lever.example/v0/postings/{c}",
        postings="$",
        id="$.id",
        title="$.text",
        url="$.hostedUrl",
        location="$.categories.location",
        location_in="$.categories",
        date="$.createdAt",
        description="$.descriptionPlain",
        country="$.country",
        employment="$.categories.commitment",
        full_time="Full-time",
        employment_is_free_text=True,
    ),
    Board(
        name="Workable",
        request="https://api.workable.example/api/accounts/{c}?details=true",
        postings="$.jobs",
        id="$.shortcode",
        id_required=False,
        title="$.title",
        url="$.url",
        location="$.locations[0].location",
        location_in="$.locations[0]",
        date="$.published_on",
        description="$.description",
        places=("$.country",),
        country="$.locations[0].countryCode",
        employment="$.employment_type",
        full_time="Full-time",
    ),
    Board(
        name="Rippling",
        request="https://api.rippling.example/platform/api/ats/v1/board/{c}/jobs",
        postings="$",
        id="$.uuid",
        title="$.name",
        url="$.url",
        location="$.workLocation.label",
        location_required=False,
        places=("$.workLocation.label",),
    ),
)
