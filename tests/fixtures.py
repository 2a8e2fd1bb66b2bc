"""Small hand-built inputs. All company names, postings and places are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

FETCHED = dt.datetime(2026, 3, 5, 12, 0, 0)

GAZETTEER = [
    ("united states", "US"),
    ("new york", "US"),
    ("ny", "US"),
    ("san francisco", "US"),
    ("tx", "US"),
    ("london", "GB"),
    ("uk", "GB"),
    ("berlin", "DE"),
]

PAYLOAD_SCHEMA = (
    "payload_id bigint, platform string, company_code string, status int, "
    "fetched_at timestamp, landed_at timestamp, body string"
)


def payload(pid, platform, code, body, status=200, fetched=FETCHED, landed=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (pid, platform, code, status, fetched, landed or fetched, text)


def payloads_df(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def gazetteer_df(spark):
    return spark.createDataFrame(GAZETTEER, "place string, country_code string")


def verdicts_df(spark, rows=()):
    return spark.createDataFrame(list(rows), "location string, country_code string, decided_at timestamp")
