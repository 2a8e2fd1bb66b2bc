"""HTML cleaning, sentences, tokens, keyword score and résumé matching.

Descriptions, keywords and résumés below are made up for the tests.
"""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boardwalk.functions.text import clean_html, page_text
from boardwalk.operators import keywords as kw


@pytest.mark.parametrize(
    "html, text",
    [
        ("a<b>c</b>", "a c"),
        ("1 < 2 and 3 > 2", "1 2"),
        ("&lt;p&gt;x", "&lt;p&gt;x"),
        ("a<b\nx>c", "a<b x>c"),
        (None, ""),
        ("", ""),
        ("   \r\n ", ""),
        ("<p>x</p>  y\u0085z", "x y z"),
    ],
)
def test_clean_html(spark, html, text):
    df = spark.createDataFrame([(html,)], "h string")
    assert df.select(clean_html(F.col("h"))).collect()[0][0] == text


def test_page_text_drops_script_and_style(spark):
    html = "<html><SCRIPT type='x'>var a = '<p>';\n</SCRIPT><style>\np{}</style><p>Hi &amp; bye</p></html>"
    df = spark.createDataFrame([(html,)], "h string")
    assert df.select(page_text(F.col("h"))).collect()[0][0] == "Hi &amp; bye"


def test_sentences_and_tokens(spark):
    docs = spark.createDataFrame([(1, "<p>We use (C++, Node.js) now! Really? Yes.</p>"), (2, "")], "job_id long, text string")
    sent = kw.split_sentences(docs)
    assert [r.sentence for r in sent.orderBy("sentence_no").collect()] == ["We use (C++, Node.js) now!", "Really?", "Yes."]
    toks = kw.tokenize(sent).where(F.col("sentence_no") == 0).orderBy("token_no")
    assert [r.token for r in toks.collect()] == ["We", "use", "(", "C++", ",", "Node.js", ")", "now", "!"]


def _kw_rows(spark, rows):
    return spark.createDataFrame(rows, "job_id long, keywords array<struct<keyword:string,score:double,sentence:int>>")


def test_keyword_score(spark):
    def kws(n, dup=0):
        return [(f"k{i}", 0.1, 0) for i in range(n)] + [("k0", 0.2, 1)] * dup

    df = _kw_rows(spark, [(1, []), (2, kws(7, dup=2)), (3, kws(20)), (4, kws(25)), (5, None), (6, [("A", 0.1, 0), ("a", 0.1, 0)])])
    got = {r.job_id: r.score for r in kw.keyword_score(df).collect()}
    assert got == {1: 0.0, 2: 0.35, 3: 1.0, 4: 1.0, 5: 0.0, 6: 0.1}


def test_resume_match_is_share_of_job_keywords(spark):
    job = _kw_rows(spark, [(1, [(k, 0.1, 0) for k in ["Python", "python", "SQL", "Spark", "AWS"]]), (2, [])])
    res = spark.createDataFrame(
        [(7, [(k, 0.1, 0) for k in ["PYTHON", "sql", "Go"]]), (8, [])],
        "resume_id long, keywords array<struct<keyword:string,score:double,sentence:int>>",
    )
    got = {(r.resume_id, r.job_id): r.match for r in kw.resume_match(job, res).collect()}
    assert got == {(7, 1): 0.5}
    swapped = kw.resume_match(res.withColumnRenamed("resume_id", "job_id"), job.withColumnRenamed("job_id", "resume_id"))
    assert {(r.resume_id, r.job_id): round(r.match, 6) for r in swapped.collect()} == {(1, 7): round(2 / 3, 6)}


def test_resume_top_matches_fills_with_smallest_ids(spark):
    matches = spark.createDataFrame([(7, 50, 0.5), (7, 40, 0.5), (7, 60, 0.9)], "resume_id long, job_id long, match double")
    resumes = spark.createDataFrame([(7,), (8,)], "resume_id long")
    jobs = spark.createDataFrame([(i,) for i in range(10, 80, 10)], "id long")
    top = kw.resume_top_matches(matches, resumes, jobs, k=4)
    got = {(r.resume_id, r.rank): (r.job_id, r.match) for r in top.collect()}
    assert [got[(7, i)] for i in range(1, 5)] == [(60, 0.9), (40, 0.5), (50, 0.5), (10, 0.0)]
    assert [got[(8, i)][0] for i in range(1, 5)] == [10, 20, 30, 40]


def test_extract_keywords_keeps_empty_documents(spark):
    docs = spark.createDataFrame(
        [(1, "<p>Spark pipelines process data. Spark clusters scale data pipelines quickly.</p>"), (2, ""), (3, None), (4, "the of and.")],
        "job_id long, text string",
    )
    out = {r.job_id: r.keywords for r in kw.extract_keywords(docs, partitions=4).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[2] == [] and out[3] == [] and out[4] == []
    scores = [k.score for k in out[1]]
    assert scores == sorted(scores) and 0 < len(scores) <= 20
    assert all(s <= 0.6 for s in scores)
    assert len({k.keyword for k in out[1]}) == len(out[1])


def test_keywords_ignore_partitioning(spark):
    docs = spark.createDataFrame(
        [(i, f"<p>Team {i} builds Kafka streams. Kafka and Spark jobs run daily. Rust services grow.</p>") for i in range(6)],
        "job_id long, text string",
    )
    a = sorted((r.job_id, [(k.keyword, round(k.score, 9)) for k in r.keywords]) for r in kw.extract_keywords(docs, partitions=1).collect())
    b = sorted((r.job_id, [(k.keyword, round(k.score, 9)) for k in r.keywords]) for r in kw.extract_keywords(docs, partitions=7).collect())
    assert a == b


@pytest.mark.parametrize("make", [kw.extract_keywords, kw.yake_term_scores, kw.yake_candidates, kw.yake_top_keywords])
def test_only_texts_are_shuffled(spark, make):
    docs = spark.createDataFrame([(1, "Kafka streams grow.")], "job_id long, text string")
    plan = make(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan and "Window" not in plan


def test_spark_passes_texts_on_uncut(spark):
    docs = spark.createDataFrame([(1, "Kafka streams grow.")], "job_id long, text string")
    assert "regexp" not in kw.extract_keywords(docs)._jdf.queryExecution().executedPlan().toString()


def test_scores_of_a_small_text(spark):
    """Two sentences worked out by hand: kafka comes twice, grow and runs once, "the" is a stop word."""
    docs = spark.createDataFrame([(1, "Kafka runs. The Kafka, grow."), (2, "")], "job_id long, text string")
    terms = {r.term: r for r in kw.yake_term_scores(docs).collect()}
    assert {t: (r.tf, r.is_stop, r.f_spread) for t, r in terms.items()} == {"kafka": (2, False, 1.0), "runs": (1, False, 0.5), "the": (1, True, 0.5), "grow": (1, False, 0.5)}
    usual = 4 / 3 + math.sqrt(2 - 16 / 9)
    # kafka: one capital inside a sentence, sentences 0 and 1, one left neighbour and two right ones, each once.
    case, position, frequency, related = 1 / (1 + math.log(2)), math.log(math.log(3.5)), 2 / usual, 3.0
    kafka = related * position / (case + frequency / related + 1 / related)
    assert terms["kafka"].weight == pytest.approx(kafka)
    found = {r.keyword: r for r in kw.yake_candidates(docs).collect()}
    assert set(found) == {"kafka", "runs", "grow", "kafka runs"}
    assert (found["kafka"].occurrences, found["kafka"].sentence, found["grow"].sentence) == (2, 0, 1)
    assert found["kafka"].score == pytest.approx(kafka / (2 * (1 + kafka)))
    runs = terms["runs"].weight
    assert found["kafka runs"].score == pytest.approx(kafka * runs / (1 + kafka + runs))


def test_keyword_trends_counts_jobs_per_week(spark):
    import datetime as dt

    from boardwalk.operators.reports import keyword_trends

    kws = _kw_rows(spark, [(1, [("Spark", 0.1, 0), ("spark", 0.2, 0), ("Kafka", 0.3, 0)]), (2, [("SPARK", 0.1, 0)]), (3, [("Rust", 0.1, 0)])])
    jobs = spark.createDataFrame(
        [(1, 5, dt.datetime(2026, 3, 2, 9)), (2, 5, dt.datetime(2026, 3, 8, 23)), (3, 5, dt.datetime(2026, 3, 9, 1))],
        "id long, company_id long, published_date timestamp",
    )
    companies = spark.createDataFrame([(5, "Lever")], "id long, platform string")
    got = [(str(r.week_start), r.rank, r.keyword, r.jobs) for r in keyword_trends(kws, jobs, companies).orderBy("week_start", "rank").collect()]
    assert got == [("2026-03-02", 1, "spark", 2), ("2026-03-02", 2, "kafka", 1), ("2026-03-09", 1, "rust", 1)]
