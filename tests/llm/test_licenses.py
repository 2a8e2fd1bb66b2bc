"""Licence notices in wordings that the classifier was not trained on, and sentences that are no notices."""

from boardwalk.llm import licenses as L

# Written for the test; none of them is among the notices, names or wordings of the module.
NOTICES = [
    ("gpl", "Distributed under GPLv3."),
    ("gpl", "This file is part of the tool and may be copied under the terms of the GNU General Public License v2."),
    ("gpl", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("lgpl", "The library can be used under the GNU Lesser General Public License (LGPL) version 3."),
    ("agpl", "AGPL-3.0"),
    ("agpl", "Server code: GNU Affero General Public License v3.0"),
    ("mit", "SPDX-License-Identifier: MIT License"),
    ("mit", "Code in this repository is MIT licensed, see the MIT License."),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies of the Software."),
    ("bsd", "Licence: BSD 2-Clause"),
    ("bsd", "You may use this package under the terms of the BSD 3-Clause License."),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("apache", "(c) 2021 The Authors. Apache License 2.0 applies to all files."),
    ("mpl", "Mozilla Public License Version 2.0"),
    ("mpl", "Subject to the MPL 2.0, a copy of which is in the root folder."),
    ("boost", "Use, modification and distribution are subject to the Boost Software License, Version 1.0."),
    ("cc-by", "CC-BY-4.0"),
    ("cc-by", "Photos: Creative Commons Attribution 3.0 Unported"),
    ("cc-by", "Content is shared under CC BY-SA 3.0 unless noted."),
    ("cc-by-nc", "Slides are provided under CC-BY-NC-ND-4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 2.0 Generic"),
    ("public-domain", "To the extent possible under law, the author has waived all rights: CC0 1.0."),
    ("proprietary", "Copyright 2019 Example Press. All rights reserved."),
    ("proprietary", "No part of this book may be reproduced without written permission of the publisher."),
]
SENTENCES = [
    "He renewed his driving license at the town hall.",
    "Wir fahren mit dem Zug und mit dem Rad.",
    "The software runs on every machine in the building.",
    "General elections are public events.",
    "Her creative work is common in the schools of the city.",
    "The Apache helicopter landed near the river.",
    "The lawyer explained the rights of tenants and reserved a room.",
    "Permission to build was refused by the council.",
    "The economy got a boost from new software companies.",
    "Both teams agreed on the following conditions.",
]


def test_notices_in_other_words(spark):
    rows = [(i, text) for i, (_family, text) in enumerate(NOTICES)] + [(100 + i, text) for i, text in enumerate(SENTENCES)]
    found = {r.doc_id: r for r in L.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    named = {i: r.family for i, r in found.items() if r.family != "unknown"}
    missed = [(family, text, found.get(i)) for i, (family, text) in enumerate(NOTICES) if named.get(i) != family]
    assert len(missed) <= 0.1 * len(NOTICES), missed
    assert not [SENTENCES[i - 100] for i in named if i >= 100]


def test_every_confirmed_text_has_a_telling_word():
    telling = set(L.telling_words(0.6))
    for text in (text for known in L.TEMPLATES.values() for text in known):
        row = L.re.findall(r"[a-z]+|[0-9]+", L.re.sub(L.BEFORE_NUMBER, " ", text.lower()))
        pairs = set(zip(row, row[1:])) or {tuple(row)}
        assert sum(telling.isdisjoint(pair) for pair in pairs) < 0.6 * len(pairs), text


def test_words_far_apart_are_no_notice(spark):
    """The German word "mit" a few lines above another licence."""
    text = "Wir fahren mit dem Zug.\nEs regnet.\nThis work is licensed under the GNU General Public License, version 3."
    found = L.license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.line, r.family) for r in found] == [(2, "gpl")]


def test_extra_columns_and_long_texts(spark):
    rows = [(1, "prose with a license. " * 20_000 + "\nReleased under the MIT License.", "x", "y"), (None, "Released under the GPL v2 or later.", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string, terms string")
    found = {(r.doc_id, r.line, r.family) for r in L.license_notices(docs).collect()}
    assert found == {(1, 0, "unknown"), (1, 1, "mit"), (None, 0, "gpl")}
