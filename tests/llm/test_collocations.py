"""Phrase counts and scores against a plain count of every phrase, on made-up texts with odd ones among them."""

import random
import re
from collections import Counter

import pytest

from boardwalk.llm import collocations as module
from boardwalk.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, rank string"
WORDS = ["New", "york", "city", "hall", "of", "the", "mill", "ÜBER", "über", "a b"]


def _texts():
    draw = random.Random(4)
    marks = [" ", " ", " ", "\t", ", ", ".", "\n", "; ", " \x0b", "  "]
    texts = ["".join(draw.choice(WORDS) + draw.choice(marks) for _ in range(draw.randint(1, 90))) for _ in range(80)]
    return [*texts, *texts[:5], "new york city hall " * 40, "la la la la la la la " * 20, "x" * 100_000, "", None, ". ,", " \t"]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    return [(i, text, draw.choice(["en", "en", "fr", None, "und"]), "clash", -1, None) for i, text in enumerate(_texts())]


def _expected(rows, least, most, covered):
    """Each phrase counted one by one; scores in exact integers."""
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                longer[lang, words[i : i + k]] = max(a, longer[lang, words[i : i + k]])
    ranked = []
    for (lang, words), a in found.items():
        if (lang, words) in longer and 100 * longer[lang, words] >= covered * a:
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, k = min((1000 * a * totals[lang] // (x * y), k) for k, (x, y) in enumerate(parts))
        ranked.append((lang, -score, -a, " ".join(words).encode(), *parts[k], totals[lang]))
    place, out = Counter(), []
    for lang, score, a, phrase, x, y, n in sorted(ranked):
        place[lang] += 1
        if place[lang] <= most:
            out.append((lang, place[lang], phrase.decode(), -a, x, y, n, -score))
    return out


@pytest.mark.parametrize(("least", "most", "covered", "bits"), [(5, 2000, 100, 24), (5, 7, 80, 16), (20, 2000, 100, 3), (1, 50, 100, 10), (300, 5, 100, 12)])
def test_equals_a_plain_count(spark, rows, least, most, covered, bits):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = collocations(docs, least, most, covered, bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _expected(rows, least, most, covered)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_do_not_grow_with_the_partitions(spark, monkeypatch):
    found, longest_windows = [], module.longest_windows
    monkeypatch.setattr(module, "longest_windows", lambda *args: found.append(longest_windows(*args)) or found[0])
    docs = spark.range(640).selectExpr("id AS doc_id", "'en' AS lang", "'one two three' AS text").repartition(64)
    counts = module.phrase_counts(docs, 100, 10)
    assert {(r.phrase, r.f) for r in counts.where("size = 3").collect()} == {("one two three", 640)}
    # Three windows begin in each text: a task passes on each of them once.
    assert found[0].count() <= 3 * module.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
