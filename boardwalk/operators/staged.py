"""What staged postings say: texts that recur across companies, and the pay they state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE_PATTERN, clean_html

AMOUNT = r"(\d{1,3}(?:,\d{3})+|\d+)(\.\d+)?([Kk])?(?![\p{L}\p{N}])"
PAY_RANGE = rf"\${AMOUNT}(?: *[-–] *| to )\$?{AMOUNT}"


def description_text(platform: Column, description: Column) -> Column:
    """The cleaned description; Greenhouse sends its HTML escaped once more."""
    plain = description
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(entity), F.lit(character))
    return clean_html(F.when(platform == "Greenhouse", plain).otherwise(description))


def duplicate_postings_across_boards(staged: DataFrame) -> DataFrame:
    """Staged postings whose title and text also appear under another company or platform.

    Case and white space do not matter. Groups are formed on a hash of title
    and text, so the texts themselves are not shuffled.
    """
    text = F.lower(description_text(F.col("platform"), F.col("description")))
    title = F.lower(F.trim(F.regexp_replace(F.coalesce("title", F.lit("")), WHITESPACE_PATTERN, " ")))
    rows = staged.where(text != "").select("staged_id", "staged_at", "platform", "company_code", F.sha2(F.concat_ws("\0", title, text), 256).alias("content"))
    groups = rows.groupBy("content").agg(
        F.min(F.struct("staged_at", "staged_id")).alias("first"),
        F.count_distinct(F.struct("platform", "company_code")).alias("companies"),
        F.count_distinct("platform").alias("platforms"),
    )
    # With as many partitions as before, but no longer known to be dealt by content, Spark shuffles both
    # sides of the join and can split a posting that is repeated very often.
    tasks = int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.join(groups.where("companies > 1").coalesce(tasks), "content")
    return found.select("staged_id", F.col("first.staged_id").alias("first_staged_id"), "companies", "platforms")


def _dollars(text: Column, group: int, thousands: Column) -> Column:
    number = F.concat(F.replace(F.regexp_extract(text, PAY_RANGE, group), F.lit(","), F.lit("")), F.regexp_extract(text, PAY_RANGE, group + 1))
    return number.try_cast("decimal(24,4)") * F.when(thousands, 1000).otherwise(1)


def extract_pay_ranges(staged: DataFrame, least: int = 10_000) -> DataFrame:
    """The first yearly pay range of each staged posting in whole dollars, null if it states none.

    A range counts as yearly from ``least`` dollars up. In "$120–150k" the k holds for both ends.
    """

    def ends(text: Column) -> Column:
        low_k, high_k = (F.regexp_extract(text, PAY_RANGE, g) != "" for g in (3, 6))
        shared = high_k & (_dollars(text, 1, F.lit(False)) < 1000)
        return F.struct(_dollars(text, 1, low_k | shared).alias("low"), _dollars(text, 4, high_k).alias("high"))

    text = description_text(F.col("platform"), F.col("description"))
    # Looking ahead finds the ranges that begin inside another one too, as in "$500 - $90,000 - $120,000".
    ranges = F.transform(F.regexp_extract_all(text, F.lit(f"(?=({PAY_RANGE}))"), F.lit(1)), ends)
    yearly = F.get(F.filter(ranges, lambda r: (r["low"] >= least) & (r["low"] <= r["high"])), F.lit(0))
    rows = staged.select("staged_id", yearly.alias("pay"))
    return rows.select("staged_id", F.floor("pay.low").cast("long").alias("pay_low"), F.floor("pay.high").cast("long").alias("pay_high"))
