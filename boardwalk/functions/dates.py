"""Parsing of posting dates as the platforms send them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import json as J

# yyyy-MM-dd, optionally 'T' or space and HH:mm, optional :ss and fraction,
# optional 'Z' or ±HH:mm.
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\z"
DIGITS_PATTERN = r"^[0-9]+\z"
# The largest epoch milliseconds that a timestamp, which counts microseconds in 64 bits, can hold.
MAX_EPOCH_MS = (2**63 - 1) // 1000


def _from_epoch_ms(ms: Column) -> Column:
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def _from_iso(text: Column) -> Column:
    date = F.regexp_extract(text, ISO_PATTERN, 1)
    hm = F.regexp_extract(text, ISO_PATTERN, 2)
    sec = F.regexp_extract(text, ISO_PATTERN, 3)
    zone = F.regexp_extract(text, ISO_PATTERN, 4)
    norm = F.concat(
        date,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(text.rlike(ISO_PATTERN), norm.try_cast("timestamp"))


def parse_posting_date(v: Column) -> Column:
    """Timestamp (UTC) of a raw date value, NULL when absent, null or unparsable.

    A JSON number or all-digit text is epoch milliseconds; other text must be
    ISO-8601 as in ``ISO_PATTERN``, with no zone meaning UTC.
    """
    kind = J.kind(v)
    text = F.try_variant_get(v, "$", "string")
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL") | kind.isin(
        "DOUBLE", "FLOAT"
    )
    is_text = kind == "STRING"
    number_ms = F.try_variant_get(v, "$", "bigint")
    digits_ms = F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))
    return (
        F.when(is_number, _from_epoch_ms(number_ms))
        .when(is_text & text.rlike(DIGITS_PATTERN), _from_epoch_ms(digits_ms))
        .when(is_text, _from_iso(text))
    )
