"""Turn the documents table into a training mix: rules, exact and near duplicates, source weights, tokens.

Each stage takes the session, the documents that the stage before it kept and the
folder of the input tables. ``run`` writes each result as Parquet below the shared
checkpoint folder and reads it again, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardwalk.llm.bpe import encoded
from boardwalk.llm.common import documents, stored, tokenizer
from boardwalk.llm.exact_dedup import exact_duplicates
from boardwalk.llm.fertility import kept_by_rules
from boardwalk.llm.mixing import mixed_documents
from boardwalk.llm.simhash import without_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word, repetition or tokeniser rules."""
    return kept_by_rules(docs, tokenizer("piece_bpe_32k.model"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of texts that are equal apart from white space."""
    return exact_duplicates(docs).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of documents with similar fingerprints."""
    return without_near_duplicates(docs, shingle=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; a document can come up to twice."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encoded(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
