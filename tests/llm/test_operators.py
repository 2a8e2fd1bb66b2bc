"""Each corpus operator against a plain statement of its rule, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from boardwalk.llm.bpe import TreeEncoder, decoded, encoded, packed
from boardwalk.llm.common import NO_ID
from boardwalk.llm.exact_dedup import exact_duplicates
from boardwalk.llm.fertility import Pieces, judged, kept_by_rules, quality_rules, text_figures
from boardwalk.llm.hosts import host_reputation, judged_urls
from boardwalk.llm.licenses import license_notices
from boardwalk.llm.mixing import flight, mixed, mixed_documents, source_targets
from boardwalk.llm.quality_model import isotonic, quality_scores
from boardwalk.llm.seed_extend import remove_repeated_passages
from boardwalk.llm.simhash import blocks, linked_groups, near_duplicates, without_near_duplicates
from boardwalk.llm.suffix_repeats import remove_repeated_strings

SCHEMA = "doc_id long, text string, lang string, source string, id long, doc string, component string"
SPACE = " \t\n\x0b\x0c\r"
WORDS = "the of and mill river stone über déjà 東京 a1 x, end. light never again".split()


def _rows():
    """Made-up texts: copies, near copies, shared passages, periodic, empty, null and very long ones."""
    draw = random.Random(3)
    prose = [" ".join(draw.choice(WORDS) + str(draw.randint(0, 40)) for _ in range(draw.randint(1, 220))) for _ in range(30)]
    passage = " ".join(f"shared{i}" for i in range(70))
    texts = prose + prose[:6] + [prose[1].replace(" ", "\n"), prose[2] + " more", f"{prose[3]} {passage} one", f"two {passage}", f"{passage} {passage}"]
    texts += ["", None, " \n\t", "a" * 5000, "ab " * 900, "\u00a0", "end", "END", prose[4].upper()]
    rows = [(i, t, draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "s3", None]), -1, "x", None) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, texts[1], "en", "s1", 1, "x", None), (5, "another text under a used id", "en", "s1", 1, "x", None)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _last(doc_id):
    return NO_ID if doc_id is None else doc_id


def test_exact_duplicates(docs, none, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[hashlib.sha256(re.sub(f"[{SPACE}]", "", row[1] or "").encode()).hexdigest()].append((-len(row[1] or ""), _last(row[0])))
    want = Counter((i, min(own)[1], len(own), digest) for digest, own in groups.items() for _, i in own)
    for bits in (16, 0):  # without room, the filter lets every row through
        found = exact_duplicates(docs, bits_per_row=bits).collect()
        assert Counter((_last(r.doc.doc_id), _last(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
        assert sum(r.kept for r in found) == len(groups)
        assert all(r.doc.doc_id == r.keep_id for r in found if r.kept)
    assert exact_duplicates(none).count() == 0


def _covered(units, window, repeated):
    marks = [False] * len(units)
    for i in range(len(units) - window + 1):
        if repeated(tuple(units[i : i + window])):
            marks[i : i + window] = [True] * window
    return marks


@pytest.mark.parametrize("group_limit", [10_000, 1])
def test_repeated_strings(docs, none, rows, group_limit):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    seen = Counter(tuple(t[i : i + 60]) for _, t in texts for i in range(len(t) - 59))
    want = Counter()
    for doc_id, text in texts:
        marks = _covered(text, 60, lambda w: seen[w] > 1)
        want[doc_id, len(text), sum(marks), bytes(b for b, m in zip(text, marks, strict=True) if not m)] += 1
    found = remove_repeated_strings(docs, length=60, digit=20, group_limit=group_limit).collect()
    assert Counter((r.doc_id, r.units, r.removed, bytes(r.kept)) for r in found) == want
    assert all(sum(c.hi - c.lo for c in r.cuts) == r.removed for r in found)
    assert remove_repeated_strings(none).count() == 0


@pytest.mark.parametrize("group_limit", [10_000, 1])
def test_repeated_passages(docs, none, rows, group_limit):
    texts = [(_last(row[0]), (row[1] or "").encode().split()) for row in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - 19):
            key = tuple(words[i : i + 20])
            first[key] = min(first.get(key, NO_ID), doc_id)
    want = Counter()
    for doc_id, words in texts:
        marks = _covered(words, 20, lambda w, own=doc_id: first[w] < own)
        want[doc_id, len(words), sum(marks), b" ".join(w for w, m in zip(words, marks, strict=True) if not m)] += 1
    found = remove_repeated_passages(docs, length=20, seed=5, group_limit=group_limit).collect()
    assert Counter((_last(r.doc_id), r.units, r.removed, bytes(r.kept)) for r in found) == want
    assert remove_repeated_passages(none).count() == 0


def test_rows_without_id_keep_their_own_cuts(spark):
    passage, clean = (" ".join(f"{word}{i}" for i in range(n)) for word, n in (("shared", 70), ("clean", 90)))
    texts = [(1, passage), (None, f"{passage} 83770"), (None, f"{clean} 19929")]  # the numbers make the last 31 bits of both hashes equal
    assert len({xxhash.xxh64_intdigest(t.encode(), 42) % 2**31 for _, t in texts[1:]}) == 1
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for found in (remove_repeated_strings(docs), remove_repeated_passages(docs)):
        kept = [bytes(r.kept).decode() for r in found.where("doc_id is null").collect()]
        assert texts[2][1] in kept and texts[1][1] not in kept


def _simhash(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(f"[^{SPACE}]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("group_limit", [20_000, 2])
def test_near_duplicates(docs, none, rows, group_limit):
    prints = [(_last(row[0]), _simhash(row[1])) for row in rows]
    label = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            label[i] = min(label[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= 4)
    least = [min(prints[j][0] for j in range(len(prints)) if label[j] == own) for own in label]
    want = Counter((i, p - (1 << 64) if p >> 63 else p, c) for (i, p), c in zip(prints, least, strict=True))
    found = near_duplicates(docs, 4, 4, group_limit).collect()
    assert Counter((r.id, r.fingerprint, r.component) for r in found) == want
    assert near_duplicates(none).count() == 0


def test_near_duplicates_keep_whole_rows(docs):
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.exceptAll(docs).count() == 0


def test_near_duplicates_keep_one_row_of_each_component(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("river", "mill", "stone")]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2])]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, texts[0]), (None, texts[1]), (None, texts[2])])


def test_gray_index_finds_every_link():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**64, 60, np.uint64)
    flips = [centres ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 60), np.uint64)) for _ in range(12)]
    values = np.unique(np.concatenate([centres, *flips]))
    label = np.arange(len(values))
    for _ in range(20):
        label = np.array([label[np.bitwise_count(values ^ v) <= 4].min() for v in values])
    found = linked_groups(values, 4)
    assert len(set(zip(label.tolist(), found.tolist(), strict=True))) == len(set(label.tolist())) == len(set(found.tolist()))


def test_blocks_agree_on_one():
    draw = random.Random(1)
    for depth in (1, 2):
        masks = blocks(2**64 - 1, 4, depth)
        for _ in range(300):
            change = sum(1 << b for b in draw.sample(range(64), 4))
            assert any(not change & mask for mask in masks)


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), ("d", 0), (None, 90)], "source string, size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found["a"] == 20 and found["d"] == 0 and found[None] == 180
    assert sum(found.values()) == pytest.approx(1.5 * 1600)
    assert found["b"] / found["c"] == pytest.approx(2 / 1) or found["c"] == 1000


def test_a_tie_with_the_missing_source(spark):
    sizes = spark.createDataFrame([("a", 50), (None, 20)], "source string, size long")
    assert {r.source: r.target for r in source_targets(sizes).collect()} == {"a": pytest.approx(75), None: pytest.approx(30)}


def test_repeated_rows_reach_the_target(spark):
    same = [(1, " ".join(["word"] * 10), "a")] * 5000
    docs = spark.createDataFrame([*same, *((i, "two words", "b") for i in range(5000))], "doc_id long, text string, source string")
    for unit in mixed(docs).where("source = 'a'").collect():
        assert abs(unit.size * (unit.copies * unit.rows + unit.more) - unit.target) <= 10
    taken = mixed(docs).where("source = 'a'").selectExpr("sum(copies * rows + more)").first()[0]
    assert mixed_documents(docs).where("source = 'a'").count() == taken


def test_flight_keeps_both_totals():
    draw = random.Random(2)
    sizes = [draw.randint(0, 3000) for _ in range(2000)]
    found = flight([0.3] * 2000, sizes, "seed")
    assert sum(0 < x < 1 for x in found) <= 2
    assert sum(found) == pytest.approx(600)
    assert sum(x * s for x, s in zip(found, sizes, strict=True)) == pytest.approx(0.3 * sum(sizes))


def test_mix(docs, none, rows):
    found = mixed(docs, group=7).collect()
    assert sum(r.rows for r in found) == len(rows)
    assert all(0 <= r.copies <= 2 for r in found)
    assert Counter(found) == Counter(mixed(docs.repartition(5), group=7).collect())
    taken = mixed_documents(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies * r.rows + r.more for r in mixed(docs).collect())
    assert mixed(none).count() == 0 and mixed_documents(none).count() == 0


def test_quality_scores(spark, none):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(WORDS) + ("$$$ ###" if i % 3 == 0 else "") for _ in range(draw.randint(20, 90))) for i in range(600)]
    docs = spark.createDataFrame([*((i, t) for i, t in enumerate(texts)), (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i % 3 > 0)) for i in range(600)), (3, 0), (7, None)], "doc_id long, quality int")
    found = quality_scores(docs, labels).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    tested = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(tested) > 60 and sum(r.predicted == (r.doc_id % 3 > 0) for r in tested) / len(tested) > 0.95
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(none, labels).count() == 0


def test_isotonic():
    x, share = isotonic(np.arange(5.0), np.array([0.1, 0.4, 0.2, 0.9, 0.8]), np.ones(5))
    assert share.tolist() == pytest.approx([0.1, 0.3, 0.85]) and x.tolist() == [0, 1.5, 3.5]


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_base_counts(docs, none, rows, pieces):
    want = Counter()
    for row in rows:
        text = row[1] or ""
        words = re.findall(f"[^{SPACE}]+", text)
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        want[_last(row[0]), len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)] += 1
    found = quality_rules(docs, pieces).collect()
    assert Counter((r.id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == want
    assert not any(r.kept for r in found if r.base_failed)
    assert quality_rules(none, pieces).count() == 0
    assert kept_by_rules(docs, pieces).columns == docs.columns


def test_long_words_are_not_remembered(pieces):
    with open(pieces, "rb") as file:
        known = Pieces(file.read())
    words = [b"river", b"x" * 5000]
    first = known.of([1, 2], words)
    assert list(known.known) == [1] and known.of([2, 1], words[::-1]) == first[::-1]


def test_noise_lies_outside_the_band(spark, pieces):
    sentence = "The river runs past the old mill and turns to the north below the bridge number {} where people meet in summer . "
    texts = ["".join(sentence.format(i * 7 + j + 100) for j in range(8)) for i in range(60)] + ["".join(chr(0x1F300 + (i * 37) % 600) + " " for i in range(300))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    with open(pieces, "rb") as file:
        figures = text_figures(docs, file.read())
    rejected = [r.id for r in judged(figures.withColumn("n_repeat_words", F.lit(0))).collect() if not r.kept]
    assert rejected == [60]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_bpe_round_trip(docs, none, rows, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    want = Counter()
    for row in rows:
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids
        want[row[0], tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)] += 1
    found = decoded(encoded(docs, vocabulary, leaf=50), vocabulary).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found) == want
    assert decoded(encoded(none, vocabulary), vocabulary).count() == 0


def test_tree_equals_whole_encoding(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = TreeEncoder(file.read(), leaf=6)
    draw = random.Random(8)
    for _ in range(600):
        letters = draw.choice(["abcdefgh", "theinratoing", "é日本語a1'", "a", "ß#$%'sT", "<|endoftext|>x"])
        text = "".join(draw.choice(letters) for _ in range(draw.randint(7, 150))) + draw.choice(["", "<|endoftext|>z"])
        assert encoder.rows([[text.encode()]])[0] == packed(encoder.whole.encode(text, add_special_tokens=False).ids)


def test_url_rules_and_reputation(spark):
    urls = ["http://A.Example.ORG/es/1", "https://example.org/en/12?x", "http://x.org/en/2", "http://badorg/", "http://y.com?/de/", None, "none", "http://a.com/de/", "x://h/p#://q/"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    bad = [(f"http://spam.net/{i}", int(i % 10 > 0)) for i in range(400)] + [(f"http://h{i % 40}.net/{i}", int(i % 50 == 0)) for i in range(800)] + [("http://new.net/", 1), (None, None)]
    outcomes = spark.createDataFrame(bad, "url string, bad int")
    rules = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/"))
    more = spark.createDataFrame([(100, "http://spam.net/z"), (101, "http://new.net/z"), (102, "http://h3.net/")], pages.schema)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged_urls(pages.unionByName(more), outcomes, rules).collect()}
    assert found[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2] == ("x.org", "/en/2", "org/", "allow")
    assert found[3] == ("badorg", "/", None, "allow")
    assert found[4] == ("y.com", "", None, "allow")
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7][2:] == ("com/de/", "block") and found[8][:2] == ("h", "/p")
    assert [found[i][3] for i in (100, 101, 102)] == ["block", "allow", "allow"]
    assert host_reputation(outcomes.limit(0)).count() == 0


def test_license_notices(spark, none):
    texts = ["Some prose.\nLicensed under the Apache License, Version 2.0.\nEnd", "He lost his fishing license in the river.", "Released under the MIT License.", None, "", "prose"]
    found = license_notices(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == {(0, 1, "apache"), (1, 0, "unknown"), (2, 0, "mit")}
    assert license_notices(none).count() == 0


WRAPPED = {
    "mit": """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""",
    "bsd": """
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:""",
    "gpl": """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or""",
    "cc-by-nc": """
This work is licensed under a Creative Commons Attribution-
NonCommercial 4.0 International License.""",
}


def test_wrapped_license_notices(spark):
    texts = [(family, f"He lost his fishing license in the river.{notice}\n\nThe end") for family, notice in WRAPPED.items()]
    found = license_notices(spark.createDataFrame(texts, "doc_id string, text string")).collect()
    assert {(r.doc_id, r.family) for r in found if r.line == 0} == {(family, "unknown") for family in WRAPPED}
    assert {(r.doc_id, r.family) for r in found if r.family != "unknown"} == {(family, family) for family in WRAPPED}


def test_words_with_unusual_spaces_equal_whole_encoding(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = TreeEncoder(file.read(), limit=3)
    texts = ["a b c　   d", " ", "", "x\u0085y\u001cz 's", "Été ́a Iİ ΣΣ", "a<|endoftext|>b <|startoftext|>", "a b c d a b"]
    for _ in range(2):  # the second time some words are remembered
        assert encoder.rows([t.encode().split() for t in texts]) == [packed(encoder.whole.encode(t, add_special_tokens=False).ids) for t in texts]
