"""Keyword extraction (YAKE) and scoring as Spark jobs.

Documents are dealt to tasks once, by their id. A document's keywords depend on no
other document, so each task cleans its texts, cuts them into sentences and tokens and
scores these where they are (``boardwalk.operators.yake``). Tokens are never shuffled or
sorted by Spark.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.text import clean_html, sentences, tokens
from .matching import all_matches, keyword_lists
from .yake import CANDIDATE_COLUMNS, TERM_COLUMNS, Make, best_rows, candidate_rows, per_document, term_rows

KEYWORD_TYPE = "array<struct<keyword:string,score:double,sentence:int>>"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """Spark ML's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


# ---------------------------------------------------------------- documents
def description_texts(descriptions: DataFrame) -> DataFrame:
    """One text per (company_id, platform_job_id): the greatest non-null one in byte order."""
    return (
        descriptions.where(F.col("description").isNotNull())
        .groupBy("company_id", "platform_job_id")
        .agg(F.max("description").alias("description"))
    )


def attach_descriptions(job_rows: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Jobs (id, company_id, platform_job_id, …) paired with their stored text; others dropped."""
    return job_rows.join(description_texts(descriptions), ["company_id", "platform_job_id"], "inner").select(
        "id", "company_id", "platform_job_id", "description"
    )


def documents_with_paths(jobs: DataFrame) -> DataFrame:
    """Jobs with a description path, whatever their score."""
    return jobs.where(F.col("description_path").isNotNull() & (F.col("description_path") != "")).select(
        "id", "company_id", "platform_job_id"
    )


def split_sentences(docs: DataFrame, id_col: str = "job_id", text_col: str = "text") -> DataFrame:
    """(id, sentence_no, sentence) of cleaned texts; an empty text gives no rows."""
    return docs.select(
        F.col(id_col).alias(id_col),
        F.posexplode(sentences(clean_html(F.col(text_col)))).alias("sentence_no", "sentence"),
    ).withColumn("sentence_no", F.col("sentence_no").cast("int"))


def tokenize(sentence_rows: DataFrame, id_col: str = "job_id") -> DataFrame:
    """(id, sentence_no, token_no, token) for every sentence."""
    return sentence_rows.select(
        id_col, "sentence_no", F.posexplode(tokens(F.col("sentence"))).alias("token_no", "token")
    ).withColumn("token_no", F.col("token_no").cast("int"))


# ---------------------------------------------------------------- YAKE
def _in_documents(docs: DataFrame, id_col: str, text_col: str, partitions: int | None, make: Make, columns: str) -> DataFrame:
    """The rows that ``make`` gives for the tokens of each document, with the id in front.

    Documents are dealt to an explicit number of tasks, so that adaptive execution
    does not merge the (small) texts into a few: the work on the tokens is far larger.
    """
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(id_col, text_col).repartition(n, id_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return dealt.mapInArrow(per_document(make, english_stop_words()), f"`{id_col}` {kind}, {columns}")


def yake_term_scores(
    docs: DataFrame,
    id_col: str = "job_id",
    text_col: str = "text",
    window: int = config.KEYWORD_WINDOW,
    partitions: int | None = None,
) -> DataFrame:
    """One row per (document, term): casing, position, frequency, relatedness, spread and weight."""
    return _in_documents(docs, id_col, text_col, partitions, term_rows(window), TERM_COLUMNS)


def yake_candidates(
    docs: DataFrame,
    id_col: str = "job_id",
    text_col: str = "text",
    max_ngram: int = config.KEYWORD_MAX_NGRAM,
    window: int = config.KEYWORD_WINDOW,
    partitions: int | None = None,
) -> DataFrame:
    """(id, keyword, score, occurrences, sentence) for phrases of 1..max_ngram words.

    A phrase is a run of adjacent word tokens in one sentence that neither
    starts nor ends with a stop word.
    """
    return _in_documents(docs, id_col, text_col, partitions, candidate_rows(window, max_ngram), CANDIDATE_COLUMNS)


def extract_keywords(
    docs: DataFrame,
    id_col: str = "job_id",
    text_col: str = "text",
    partitions: int | None = None,
    top_n: int = config.KEYWORD_TOP_N,
    threshold: float = config.KEYWORD_THRESHOLD,
) -> DataFrame:
    """One row per document: ``keywords`` [(keyword, score, sentence)] by ascending score.

    These are the ``top_n`` best candidates with score at most ``threshold``, ties by
    keyword. A document whose text yields no keyword (for instance an empty text)
    gets an empty list and is kept.
    """
    make = best_rows(config.KEYWORD_WINDOW, config.KEYWORD_MAX_NGRAM, top_n, threshold)
    return _in_documents(docs, id_col, text_col, partitions, make, f"keywords {KEYWORD_TYPE}")


def yake_top_keywords(docs: DataFrame, id_col: str = "job_id", text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """The keywords of ``extract_keywords``, one a row, with their rank."""
    lists = extract_keywords(docs, id_col, text_col, partitions)
    rows = lists.select(id_col, F.posexplode("keywords").alias("place", "k"))
    return rows.select(id_col, "k.keyword", "k.score", "k.sentence", (F.col("place") + 1).alias("rank"))


def keyword_score(keywords: DataFrame, id_col: str = "job_id", top_n: int = config.KEYWORD_TOP_N) -> DataFrame:
    """min(1, distinct keywords / top_n), case-sensitive; no keywords gives 0."""
    n = F.coalesce(F.size(F.array_distinct(F.col("keywords.keyword"))), F.lit(0))
    return keywords.select(id_col, F.least(F.lit(1.0), n.cast("double") / float(top_n)).alias("score"))


# ---------------------------------------------------------------- matching
def resume_match(job_keywords: DataFrame, resume_keywords: DataFrame) -> DataFrame:
    """(resume_id, job_id, match) for every pair sharing at least one keyword.

    match = shared distinct lower-cased keywords / the job's distinct
    keywords. Pairs sharing none have match 0 and are not listed. Jobs and résumés are
    compared in groups of fixed size, so only the matches themselves become rows.
    Both inputs are read more than once and should be stored.
    """
    return all_matches(keyword_lists(job_keywords, "job_id"), keyword_lists(resume_keywords, "resume_id"))


def resume_top_matches(matches: DataFrame, resumes: DataFrame, jobs: DataFrame, k: int = 10) -> DataFrame:
    """For each résumé, the ``k`` jobs with the highest match, ties by job id.

    When a résumé overlaps fewer than ``k`` jobs, the list is completed with
    match-0 jobs of the smallest ids. Those come from the ``2k`` smallest job
    ids overall (a set of fixed size, broadcast to every résumé), which
    always holds enough jobs not already listed.
    """
    smallest = jobs.select(F.col("id").alias("job_id")).orderBy("job_id").limit(2 * k)
    fill = resumes.select("resume_id").crossJoin(F.broadcast(smallest)).withColumn("match", F.lit(0.0))
    both = matches.select("resume_id", "job_id", "match").unionByName(fill)
    best = both.groupBy("resume_id", "job_id").agg(F.max("match").alias("match"))
    w = Window.partitionBy("resume_id").orderBy(F.col("match").desc(), F.col("job_id"))
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("resume_id", F.col("rank").cast("int"), "job_id", "match")
    )
