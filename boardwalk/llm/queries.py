"""Each corpus operator as a query of (spark, folder), over the whole table it is for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwalk.llm.bpe import decoded, encoded
from boardwalk.llm.collocations import collocations
from boardwalk.llm.common import NO_ID, documents, tokenizer
from boardwalk.llm.exact_dedup import exact_duplicates
from boardwalk.llm.fertility import quality_rules
from boardwalk.llm.hosts import judged_urls, page_outcomes
from boardwalk.llm.language import identified_languages
from boardwalk.llm.licenses import license_notices
from boardwalk.llm.mixing import mixed
from boardwalk.llm.quality_model import quality_scores
from boardwalk.llm.seed_extend import remove_repeated_passages
from boardwalk.llm.simhash import near_duplicates
from boardwalk.llm.suffix_repeats import remove_repeated_strings

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _doc_id(column: str = "id"):
    """The doc_id that ``ordered_id`` stands for."""
    return F.nullif(F.col(column), F.lit(NO_ID))


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the row that stays of its group of equal texts."""
    groups = exact_duplicates(documents(spark, sf_dir), ["doc_id"])
    return groups.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint, and the smallest doc_id it is linked to."""
    found = near_duplicates(documents(spark, sf_dir), shingle=4, distance=4)
    print_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(_doc_id().alias("doc_id"), print_hex.alias("fingerprint"), _doc_id("component").alias("component_id"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    units = mixed(documents(spark, sf_dir))
    copies = F.array(F.struct("copies", (F.col("rows") - F.col("more")).alias("times")), F.struct((F.col("copies") + 1).alias("copies"), F.col("more").alias("times")))
    parts = units.withColumn("part", F.explode(copies)).withColumn("_", F.explode(F.array_repeat(F.lit(1), F.col("part.times").cast("int"))))
    taken = (F.col("size") * F.col("part.copies")).alias("taken")
    return parts.select(_doc_id().alias("doc_id"), "size", "source_size", "target", taken, "source", "part.copies")


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each text without strings of 200 bytes that occur again."""
    left = remove_repeated_strings(documents(spark, sf_dir), length=200)
    return left.select("doc_id", F.col("units").alias("n_bytes"), F.col("removed").alias("n_removed"), F.size("cuts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score from 0 to 1 for each document."""
    return quality_scores(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each text without passages of 50 words that an earlier document holds."""
    left = remove_repeated_passages(documents(spark, sf_dir), length=50)
    return left.select("doc_id", F.col("units").alias("n_words"), F.col("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def token_fertility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    figures = quality_rules(documents(spark, sf_dir), tokenizer("piece_bpe_32k.model"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return figures.select(_doc_id().alias("doc_id"), *counts, "chars_per_token", "byte_share", "token_entropy")


def bpe_codec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    path = tokenizer("word_bpe_49k.json")
    both = decoded(encoded(documents(spark, sf_dir), path), path)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its host's reputation.

    The outcomes behind the reputation are taken from the pages themselves.
    """
    pages = spark.read.parquet(f"{sf_dir.rstrip('/')}/pages.parquet")
    return judged_urls(pages, page_outcomes(pages), URL_RULES)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of all documents, with their family."""
    return license_notices(documents(spark, sf_dir))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most notably."""
    return collocations(documents(spark, sf_dir), least=100, most=2000)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document by its text alone."""
    return identified_languages(documents(spark, sf_dir))
