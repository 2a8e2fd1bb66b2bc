"""Languages told by compression: accuracy on held-out texts in made-up languages, and odd rows."""

import random

import pytest

from boardwalk.llm.language import identified_languages, language_samples, languages

SCHEMA = "doc_id long, text string, lang string, score string, sure string"
SYLLABLES = {"xa": "ba ke lo mu ti", "xb": "sch ung ver ein hei", "xc": "été çon eau oui que", "xd": "пре ово ств ани кол"}


def _text(draw, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(6)
    langs = [draw.choice(["xa", "xa", "xb", "xc", "xd"]) for _ in range(600)]
    rows = [(i, _text(draw, lang, draw.randint(8, 120)), lang, "clash", None) for i, lang in enumerate(langs)]
    odd = [(None, rows[langs.index("xa")][1], "xa", None, None), (700, None, "xb", None, None), (701, "", "xb", None, None), (702, "12 % 3.", "xc", None, None)]
    odd += [(703, _text(draw, "xc", 60_000), None, None, None), (704, _text(draw, "xd", 30).upper(), None, None, None), rows[5], rows[5]]
    return spark.createDataFrame(rows + odd, SCHEMA).repartition(3).cache()


def test_held_out_accuracy(docs):
    found = identified_languages(docs).where("doc_id < 600").join(docs.select("doc_id", "lang").distinct(), "doc_id")
    tested = found.where("held_out").collect()
    assert len(tested) > 100
    assert sum(r.lang == r.lang_pred for r in tested) / len(tested) > 0.98
    assert all(0 <= r.score <= 1 for r in tested)


def test_odd_rows(docs):
    found = {r.doc_id: r for r in identified_languages(docs).where("doc_id is null or doc_id >= 700").collect()}
    assert {i: found[i].lang_pred for i in found} == {None: "xa", 700: "und", 701: "und", 702: "und", 703: "xc", 704: "xd"}
    assert found[703].sure and found[700].score == 0 and not found[700].sure and found[None].held_out is False
    assert identified_languages(docs).count() == docs.count()


def test_close_languages_are_not_sure(docs):
    same = "ba ke lo mu ti bake lomu tiba"
    found = languages(docs.limit(20), {"xa": same, "xz": same}).collect()
    assert {(r.lang_pred, r.score, r.sure) for r in found if r.lang_pred != "und"} == {("xa", 0.0, False)}


def test_nothing_to_learn_from(spark, docs):
    unlabelled = spark.createDataFrame([(1, "text", None, None, None)], SCHEMA)
    assert language_samples(unlabelled) == {}
    assert [(r.lang_pred, r.score) for r in identified_languages(unlabelled).collect()] == [("und", 0.0)]
    assert identified_languages(docs.limit(0)).count() == 0


def test_samples_do_not_depend_on_partitions(docs):
    assert language_samples(docs, texts=10) == language_samples(docs.repartition(7), texts=10)
