"""Find licence notices in texts and name their family.

Each line is judged alone and together with the lines around it, as notices are
often wrapped. A logistic regression on single words and word pairs names the
family. It is trained on known notices, on the names of licences in several
wordings, and on ordinary sentences about licences and rights. Its probabilities
are calibrated on wordings and sentences that it was not trained on; below an even
chance the family is "unknown". The prediction then has to be confirmed by a
comparison with the family's notices and names.

A line is passed over only if it has none of the words without which no notice
can be confirmed (``telling_words``).
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short notices by which each licence family is usually declared.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "Licensed under the Apache License, Version 2.0.",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
        "Released under the 3-clause BSD License.",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GPL v2 or later.",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the LGPL.",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "cc-by-nc": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0 for noncommercial use.",
    ),
    "public-domain": (
        "This work has been dedicated to the public domain under CC0 1.0 Universal.",
        "This document is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright 2020 by the author. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}
ORDINARY = (
    "He lost his driving licence after the accident and had to take the bus.",
    "The company sold a licence to produce the engine in Japan.",
    "She asked for permission to leave the room.",
    "The law protects the rights of workers and their families.",
    "Copyright law has changed several times since the war.",
    "The fishing license costs ten dollars a year.",
    "The warranty covers repairs for two years.",
    "We compared open source licenses and wrote about the differences.",
    "The board may revoke the license of any doctor who breaks the rules.",
    "All visitors need written permission from the city.",
    "The museum is open to the public and free of charge.",
    "The restaurant applied for a liquor license last spring.",
)
# The names and identifiers of licences, without versions. "MIT" alone is also a German word.
NAMES = {
    "apache": ("Apache License", "Apache Software License", "Apache 2"),
    "mit": ("MIT License", "MIT/X11 License", "Expat License"),
    "bsd": ("BSD", "BSD License", "BSD 2-Clause", "BSD 3-Clause", "Simplified BSD License"),
    "gpl": ("GPL", "GNU GPL", "GNU General Public License"),
    "lgpl": ("LGPL", "GNU LGPL", "GNU Lesser General Public License"),
    "agpl": ("AGPL", "GNU AGPL", "GNU Affero General Public License"),
    "boost": ("Boost Software License", "BSL-1"),
    "mpl": ("MPL", "Mozilla Public License"),
    "cc-by": ("CC BY", "CC BY-SA", "Creative Commons Attribution", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nc": ("CC BY-NC", "CC BY-NC-SA", "CC BY-NC-ND", "Creative Commons Attribution-NonCommercial"),
    "public-domain": ("CC0", "Unlicense", "Creative Commons Zero"),
}
# What confirms a prediction: the names, and the notices that hold none.
TEMPLATES = {
    family: NAMES.get(family, ()) + tuple(notice for notice in notices if not any(name.lower() in notice.lower() for name in NAMES.get(family, ())))
    for family, notices in NOTICES.items()
}
# How a text declares its licence, and how it merely mentions one: wordings for training, and others for calibration.
DECLARED = ("Released under the {}.", "This project is licensed under the terms of the {}.", "License: {}", "SPDX-License-Identifier: {}", "{}", "Distributed under {} 3.0.", "Available under the {}, version 2 or later.")
MENTIONED = ("We compared the {} with other licenses and wrote about the differences.", "Many people have heard of the {}, but few have read it.")
DECLARED_ELSEWHERE = ("This work is made available under the {}.", "Use of this source code is governed by the {}.", "Published under {} v2.0, see the file COPYING.", "The code is covered by the {}.")
MENTIONED_ELSEWHERE = ("Her talk explains what the {} allows and why companies worry.",)
ORDINARY_ELSEWHERE = (
    "The agency may suspend the licence of a driver who fails the test.",
    "The band sold the rights to their songs to a large publisher.",
    "You need permission from the owner before you enter the field.",
    "The general public was not allowed to see the software.",
    "The free guide includes conditions for use of the pool.",
    "A copy of the notice was sent to every person in the building.",
    "The court ruled that the copyright had expired.",
    "The work was published in two versions and sold in many countries.",
    "The state will distribute the money under the terms of the new law.",
    "Creative people often share a common space in the city.",
)

# Lines that speak of licences or rights; those that are no notice are reported as "unknown".
LICENCE_WORD = r"(?i)licen[cs]e|copyright|rights reserved|permission|redistribut|public domain|creative commons|\bcc[ -]by\b|\bl?gpl\b"

EMPTY_LINE = r"\n[^\p{L}\p{N}\n]*\n"
# How far the lines around a line are looked at: twice the longest notice, in characters, and as many lines as that has when wrapped very narrowly.
REACH = 2 * max(len(notice) for notices in NOTICES.values() for notice in notices)
NEAR = 20
# A line belongs to a notice around it if the overlap is larger by this much with the line than without.
LEAST_PART = 0.05
# "GPLv3" and "GPL 3" are the same words, as are "CC-BY" and "CC BY".
BEFORE_NUMBER = r"(?<=[a-z])v?(?=[0-9])"
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def words(text: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(F.lower(text), BEFORE_NUMBER, " "), BETWEEN_WORDS), lambda w: w != "")


def terms(text: Column) -> Column:
    """The distinct words and word pairs of a text, in lower case."""

    def with_pairs(found: Column) -> Column:
        ahead = F.slice(found, 2, F.greatest(F.size(found), F.lit(1)))
        pairs = F.filter(F.zip_with(found, ahead, lambda a, b: F.concat_ws(" ", a, b)), lambda p: F.contains(p, F.lit(" ")))
        return F.array_distinct(F.concat(found, pairs))

    return F.element_at(F.transform(F.array(words(text)), with_pairs), 1)  # the text is split once


# Words that many texts hold; as telling words they are taken last.
EVERYDAY = (
    "and", "author", "available", "been", "by", "can", "code", "conditions", "copyright", "document", "except", "file", "following", "for", "free",
    "general", "has", "in", "included", "international", "is", "later", "library", "mit", "or", "program", "project", "provided", "public",
    "published", "source", "style", "subject", "terms", "that", "the", "this", "under", "use", "version", "with", "without", "work", "written",
    "a", "any", "are", "be", "may", "of", "to",
)


def telling_words(least_overlap: float) -> list[str]:
    """Words of which every text has one that holds ``least_overlap`` of the word pairs of any notice or name.

    Of each notice, the longest rare words are taken until a text without them lacks too many of its pairs.
    """
    found = set()
    for text in (text for known in TEMPLATES.values() for text in known):
        row = re.findall(r"[a-z]+|[0-9]+", re.sub(BEFORE_NUMBER, " ", text.lower()))
        known, taken = set(zip(row, row[1:])) or {tuple(row)}, set()
        for word in sorted(set(row), key=lambda w: (w in EVERYDAY, -len(w), w)):
            if sum(taken.isdisjoint(term) for term in known) < least_overlap * len(known):
                break
            taken.add(word)
        found |= taken
    return sorted(found)


def pairs(notice: Column) -> Column:
    """By what a notice is recognised: its word pairs, or its only word. Words far apart prove nothing."""
    found = F.filter(terms(notice), lambda term: F.contains(term, F.lit(" ")))
    return F.when(F.size(found) > 0, found).otherwise(terms(notice))


def _rows(spark: SparkSession, known: dict[str, tuple[str, ...]]) -> DataFrame:
    """``family`` and ``notice`` of texts listed by family."""
    one = F.array(*(F.struct(F.lit(family).alias("family"), F.lit(text).alias("notice")) for family, texts in known.items() for text in texts))
    return spark.range(1, numPartitions=1).select(F.inline(one))


def _worded(spark: SparkSession, declared: tuple[str, ...], mentioned: tuple[str, ...], ordinary: tuple[str, ...]) -> DataFrame:
    """Every licence name in every wording, and ordinary sentences; mentions count as ordinary."""
    names = _rows(spark, NAMES)
    notice = F.replace("wording", F.lit("{}"), "notice").alias("notice")
    notices = names.select("family", "notice", F.explode(F.array(*map(F.lit, declared))).alias("wording")).select("family", notice)
    mentions = names.select("notice", F.explode(F.array(*map(F.lit, mentioned))).alias("wording")).select(F.lit("unknown").alias("family"), notice)
    return notices.unionByName(mentions).unionByName(_rows(spark, {"unknown": ordinary}))


def _vectors(rows: DataFrame, size: int) -> DataFrame:
    return HashingTF(numFeatures=size, binary=True, inputCol="terms", outputCol="features").transform(rows)


def train(spark: SparkSession, size: int = 4096) -> LogisticRegressionModel:
    """A sparse multinomial model of the known notices; class numbers follow ``families``."""
    known = _rows(spark, NOTICES).unionByName(_worded(spark, DECLARED, MENTIONED, ORDINARY))
    rows = known.select(_number(F.col("family")).alias("label"), terms(F.col("notice")).alias("terms"))
    return LogisticRegression(maxIter=60, regParam=0.001, elasticNetParam=0.5, family="multinomial").fit(_vectors(rows, size).coalesce(1))


def calibrate(spark: SparkSession, model: LogisticRegressionModel) -> IsotonicRegressionModel:
    """How often a family named with some probability is right, from wordings outside the training."""
    held_out = _worded(spark, DECLARED_ELSEWHERE, MENTIONED_ELSEWHERE, ORDINARY_ELSEWHERE)
    judged = _predicted(held_out.select(F.col("family").alias("true"), terms(F.col("notice")).alias("terms")), model)
    right = (F.col("true") == F.col("family")).cast("double").alias("label")
    return IsotonicRegression(featuresCol="probability").fit(judged.select(right, "probability").coalesce(1))


def families() -> list[str]:
    return ["unknown", *NOTICES]


def _number(family: Column) -> Column:
    return (F.array_position(F.array(*map(F.lit, families())), family) - 1).cast("double")


def _predicted(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``family``, the likeliest other than "unknown", and its ``probability``."""
    likely = vector_to_array("probability")
    found = model.transform(_vectors(rows, model.numFeatures)).withColumn("likely", F.slice(likely, 2, len(NOTICES)))
    best = F.array_max("likely")
    family = F.element_at(F.array(*map(F.lit, NOTICES)), F.array_position("likely", best).cast("int"))
    return found.select(*rows.columns, family.alias("family"), best.alias("probability"))


def _telling_lines(docs: DataFrame, telling: list[str]) -> DataFrame:
    """``doc_id``, ``line`` and ``notice`` of every line with a telling word, and the text ``before`` and ``after`` it.

    These reach to the next line without letters and digits, but no further than ``REACH`` characters or ``NEAR`` lines.
    """

    def around(i: Column) -> Column:
        first = F.greatest(i - NEAR, F.lit(0))
        before = F.array_join(F.slice("lines", first + 1, i - first), "\n")
        after = F.array_join(F.slice("lines", i + 2, F.lit(NEAR)), "\n")
        return F.struct(
            i.alias("line"),
            F.get("lines", i).alias("notice"),
            F.regexp_replace(F.concat(F.lit("\n"), F.right(before, F.lit(REACH)), F.lit("\n")), rf"(?s)^.*{EMPTY_LINE}", "").alias("before"),
            F.regexp_replace(F.concat(F.lit("\n"), F.left(after, F.lit(REACH)), F.lit("\n")), rf"(?s){EMPTY_LINE}.*$", "").alias("after"),
        )

    known = F.array(*map(F.lit, telling))
    lines = docs.where(F.col("text").isNotNull()).select("doc_id", F.split("text", "\n").alias("lines"))
    places = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.arrays_overlap(words(F.get("lines", i)), known))
    return lines.select("doc_id", F.inline(F.transform(places, around)))


def license_notices(docs: DataFrame, least_overlap: float = 0.6) -> DataFrame:
    """The licence notices in ``docs``, one row for each line that is one or part of one.

    Returns ``doc_id``, ``line`` (from 0), ``family``, ``probability``,
    ``overlap`` and ``notice`` (the line). ``overlap`` is the largest share of
    a known notice's word pairs that the line holds, alone or with the lines
    around it. The latter count if they fit a notice better and the line
    adds to that. ``probability`` is the calibrated one. Other lines with a
    licence word, those with a family that is as likely wrong as right or an overlap
    below ``least_overlap``, have family "unknown". Null and empty texts give no rows.
    """
    spark = docs.sparkSession
    model = train(spark)
    calibration = calibrate(spark, model)
    notices = _rows(spark, TEMPLATES).groupBy("family").agg(F.collect_list(pairs(F.col("notice"))).alias("known"))

    def fit(held: str) -> Column:
        """The notice of which the largest share is held, and of equal ones the longest."""
        share = lambda k: F.size(F.array_intersect(k, F.col(held))) / F.size(k)
        return F.array_max(F.transform("known", lambda k: F.struct(share(k).alias("share"), F.size(k).alias("size"))))

    def judged(rows: DataFrame, name: str) -> DataFrame:
        """Replace ``terms`` by a struct ``name``; ``others`` is the overlap that the lines around have without the line."""
        found = calibration.transform(_predicted(rows, model)).withColumn("probability", F.col("prediction"))
        found = found.join(F.broadcast(notices), "family").withColumn("fit", fit("terms")).withColumn("overlap", F.col("fit.share"))
        sure = (F.col("probability") > 0.5) & (F.col("overlap") >= least_overlap)
        family = F.when(sure, F.col("family")).otherwise("unknown").alias("family")
        own = F.struct(family, "probability", "overlap", "fit", fit("around")["share"].alias("others")).alias(name)
        return found.select(*(c for c in rows.columns if c != "terms"), own)

    lines = _telling_lines(docs, telling_words(least_overlap)).withColumn("around", F.array_union(terms(F.col("before")), terms(F.col("after"))))
    found = judged(lines.withColumn("terms", terms(F.col("notice"))), "alone")
    found = judged(found.withColumn("terms", terms(F.concat("before", "notice", "after"))), "joint")
    part = (F.col("joint.family") != "unknown") & (F.col("joint.fit") > F.col("alone.fit")) & (F.col("joint.overlap") >= F.col("joint.others") + LEAST_PART)
    best = F.when(part, F.col("joint")).otherwise(F.col("alone")).alias("best")
    found = found.select("doc_id", "line", "notice", best).where((F.col("best.family") != "unknown") | F.col("notice").rlike(LICENCE_WORD))
    return found.select("doc_id", "line", "best.family", "best.probability", "best.overlap", "notice")
