"""Deciding whether a free-text location lies in the wanted country.

Rules, in order: a stored verdict for the exact text; the remote rule
('remote' in any case plus the country name or code as a case-sensitive
substring); the gazetteer, matching the whole trimmed lower-case text and
then its comma-separated parts from the right; otherwise no match.

Each distinct text is decided once, by joins with the verdict table and the
gazetteer, and the texts that match are joined back to the rows that carry them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config


def country_names(code: str) -> tuple[str, ...]:
    """Country names the remote rule accepts besides the code itself."""
    return ("United States",) if code == "US" else ()


def remote_rule(text: Column, code: str) -> Column:
    mention = text.contains(code)
    for name in country_names(code):
        mention = mention | text.contains(name)
    return F.lower(text).contains("remote") & mention


def gazetteer_candidates(text: Column) -> Column:
    """Lookup keys in priority order: the whole trimmed lower-case text, then parts from the right."""
    low = F.lower(text)
    parts = F.transform(F.split(low, ","), lambda s: F.trim(s))
    return F.concat(F.array(F.trim(low)), F.reverse(parts))


@dataclass
class LocationRules:
    """The stored verdicts, the gazetteer and the wanted country code."""

    verdicts: DataFrame  # location, country_code
    gazetteer: DataFrame  # place, country_code
    code: str = config.DEFAULT_COUNTRY

    def classify(self, texts: DataFrame) -> DataFrame:
        """location, is_match, source, country_code for the distinct non-null texts of ``texts.location``."""
        t = texts.select("location").where(F.col("location").isNotNull()).distinct()
        v = self.verdicts.select("location", F.col("country_code").alias("_v"))
        cands = t.select("location", F.posexplode(gazetteer_candidates(F.col("location"))).alias("_prio", "_cand"))
        g = self.gazetteer.select(F.col("place").alias("_cand"), F.col("country_code").alias("_g"))
        best = cands.join(g, "_cand").groupBy("location").agg(F.min_by("_g", "_prio").alias("_g"))
        x = F.col("location")
        remote = remote_rule(x, self.code)
        joined = t.join(v, "location", "left").join(best, "location", "left")
        country = F.when(F.col("_v").isNotNull(), F.col("_v")).when(remote, F.lit(self.code)).otherwise(F.col("_g"))
        return joined.select(
            "location",
            F.coalesce(country == F.lit(self.code), F.lit(False)).alias("is_match"),
            F.when(F.col("_v").isNotNull(), "verdict")
            .when(remote, "remote")
            .when(F.col("_g").isNotNull(), "gazetteer")
            .otherwise("none")
            .alias("source"),
            country.alias("country_code"),
        )

    def with_matches(self, df: DataFrame, columns: dict[str, str]) -> DataFrame:
        """Add a boolean column for each text column: does it resolve to the wanted country (NULL: false).

        ``columns`` maps text columns to the columns to add. Rows without a
        text get a key that matches nothing, made from ``payload_id`` and
        ``position``, so that they spread over the partitions instead of meeting in
        one, and go to the same one when a lost task runs again.
        """
        texts = df.select(F.explode(F.array_distinct(F.array(*columns))).alias("location"))
        # With as many partitions as before, but no longer known to be dealt by text, Spark shuffles
        # both sides of the join and can split a text that very many rows carry.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        matching = self.classify(texts).where("is_match").select("location").coalesce(tasks)
        for text, out in columns.items():
            key = F.coalesce(F.col(text), F.concat(F.lit("\0"), F.xxhash64("payload_id", "position").cast("string")))
            known = matching.select(F.col("location").alias("_key"), F.lit(True).alias(out))
            df = df.withColumn("_key", key).join(known, "_key", "left").drop("_key").withColumn(out, F.coalesce(out, F.lit(False)))
        return df


def classify_location(locations: DataFrame, rules: LocationRules) -> DataFrame:
    """One row per distinct non-null ``location``: is_match and the deciding rule."""
    return rules.classify(locations).select("location", "is_match", "source")


def refresh_location_verdicts(texts: DataFrame, rules: LocationRules, as_of) -> DataFrame:
    """The verdict table grown by every text the remote rule or gazetteer resolved.

    ``texts.location`` holds the candidate texts. Texts with a stored verdict
    keep it; unresolved texts are left out.
    """
    t = texts.select("location").where(F.col("location").isNotNull() & (F.col("location") != ""))
    decided = rules.classify(t).where(F.col("source").isin("remote", "gazetteer"))
    added = decided.select(
        "location", "country_code", F.lit(as_of).cast("timestamp").alias("decided_at")
    )
    stored = rules.verdicts.select("location", "country_code", F.col("decided_at").cast("timestamp"))
    return stored.unionByName(added)


def unresolved_locations(text_rows: DataFrame, rules: LocationRules) -> DataFrame:
    """Texts no rule resolves, with the number of rows carrying each.

    ``text_rows`` holds (row_key, location) pairs, one per row and field; a
    row carrying a text in two fields counts once.
    """
    t = text_rows.where(F.col("location").isNotNull() & (F.col("location") != ""))
    none = rules.classify(t).where(F.col("source") == "none").select("location")
    per_row = t.select("row_key", "location").distinct()
    return per_row.join(none, "location").groupBy("location").agg(F.count(F.lit(1)).alias("postings"))


def location_lookup(texts: DataFrame, verdicts: DataFrame, code: str) -> DataFrame:
    """What the stored verdicts say of each distinct text: true, false, or NULL when unknown."""
    t = texts.select("location").where(F.col("location").isNotNull()).distinct()
    v = verdicts.select("location", "country_code")
    return t.join(v, "location", "left").select(
        "location", F.when(F.col("country_code").isNotNull(), F.col("country_code") == F.lit(code)).alias("is_match")
    )
