"""Fixed settings shared by all jobs: platforms, roles, defaults."""

from __future__ import annotations

import datetime as _dt

from .boards import BOARDS

# The supported applicant-tracking platforms, in report order.
PLATFORMS = tuple(board.name for board in BOARDS)

# Roles searched for during discovery, in report order.
SEARCH_ROLES = ("Software Engineer", "AI Engineer", "Machine Learning Engineer", "Backend Engineer")

# Lower-case role names a posting title must contain to be collected.
WANTED_ROLES = (
    "software engineer",
    "ai engineer",
    "machine learning engineer",
    "backend engineer",
    "data scientist",
    "data engineer",
)

# Title fragments that mark a posting as not full-time on platforms whose
# postings carry no employment-type field (Greenhouse, Rippling).
NON_FULL_TIME_TITLE_WORDS = ("intern", "contract", "temporary")

DEFAULT_COUNTRY = "US"
DEFAULT_JOB_TYPE = "FT"
DEFAULT_MAX_COMPANIES = 100
DEFAULT_AS_OF = _dt.datetime(2026, 3, 30, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Public board hosts: results on https://<platform lower-case>.jobs.example/<slug>.
BOARD_HOST_TEMPLATE = "https://{platform}.jobs.example"

# Keyword extraction settings (YAKE).
KEYWORD_MAX_NGRAM = 3
KEYWORD_TOP_N = 20
KEYWORD_THRESHOLD = 0.6
KEYWORD_WINDOW = 3

# Late landings: a fetch whose response lands more than this after it was
# fetched is counted as late.
LATE_AFTER_HOURS = 6
