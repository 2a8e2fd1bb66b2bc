"""Recurring postings and pay ranges, on made-up postings."""

import datetime as dt

import pytest

from boardwalk.operators.staged import duplicate_postings_across_boards, extract_pay_ranges

SCHEMA = "staged_id long, platform string, company_code string, platform_job_id string, title string, description string, staged_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame([(i, p, c, "x", t, d, dt.datetime(2026, 3, 1 + day)) for i, p, c, t, d, day in rows], SCHEMA)


def test_recurring_postings(spark):
    rows = [
        (1, "Ashby", "a", "Backend  Engineer", "<p>Build things</p>", 3),
        (2, "Greenhouse", "b", " backend engineer", "&lt;p&gt;build THINGS&lt;/p&gt;", 1),
        (3, "Ashby", "a", "Backend Engineer", "Build things", 5),
        (4, "Lever", "c", "Other", "same text", 1),
        (5, "Lever", "c", "Other", "same text", 2),
        (6, "Lever", "d", "Other", None, 2),
        (7, "Ashby", "e", "Other", "<br>", 2),
        (8, "Lever", "f", "Other", "", 2),
    ]
    found = {tuple(r) for r in duplicate_postings_across_boards(_rows(spark, rows)).collect()}
    assert found == {(1, 2, 2, 2), (2, 2, 2, 2), (3, 2, 2, 2)}


@pytest.mark.parametrize(
    ("text", "pay"),
    [
        ("Pay: $120–150k a year", (120000, 150000)),
        ("$120,000.50 to $150,000", (120000, 150000)),
        ("$50.50 – $60 per hour, or $90K - $110K", (90000, 110000)),
        ("$50.50 – $60 per hour", (None, None)),
        ("$500 - $90,000 - $120,000", (90000, 120000)),
        ("up to $90,000", (None, None)),
        ("£80,000 – £90,000", (None, None)),
        ("$90,000 - $80,000", (None, None)),
        ("$90,000-100,000USD", (None, None)),
        (None, (None, None)),
    ],
)
def test_pay_range(spark, text, pay):
    row = extract_pay_ranges(_rows(spark, [(1, "Lever", "c", "t", text, 1)])).first()
    assert (row.pay_low, row.pay_high) == pay
