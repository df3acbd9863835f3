"""Licence notices against a comparison of every passage with every template."""

import re

from carelake.llm.licenses import NOTICES, THRESHOLD, license_notices


def pairs(words):
    return set(zip(words, words[1:]))


def every_passage(text):
    w = re.sub(r"[^a-z0-9\x80-\U0010ffff]+", " ", (text or "").lower()).split()
    found = []
    for k, (name, notice) in enumerate(NOTICES.items()):
        t = pairs(re.sub(r"[^a-z0-9]+", " ", notice.lower()).split())
        for a in range(len(w)):
            for b in range(a + 2, min(len(w), a + 2 * len(t) + 3) + 1):
                p = w[a:b]
                dice = 2 * len(pairs(p) & t) / (b - a - 1 + len(t))
                if dice >= THRESHOLD and {tuple(p[:2]), tuple(p[-2:])} <= t:
                    found.append((-dice, k, a, b, name))
    out, taken = set(), []
    for d, _, a, b, name in sorted(found):
        if all(b <= x or y <= a for x, y in taken):
            taken.append((a, b))
            out.add((name, round(-d, 9), a, b))
    return out


def test_notices(spark):
    texts = [None, "", "MIT", "x licensed under the\napache license version 2.0. y", "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0",
             "This work is licensed under the GNU General Public License; version 3", "Licensed under the law of the land", NOTICES["BSD"].replace("source and ", ""),
             "é Released under the MIT License " * 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = {(r.doc_id, r.license, round(r.dice, 9), r.first_word, r.end_word) for r in license_notices(docs).collect()}
    assert found == {(i, *row) for i, t in enumerate(texts) for row in every_passage(t)}
    assert {r[0] for r in found} == {3, 4, 5, 7, 8}


def test_standard_headers_and_texts(spark):
    notices = {
        "GPL-3.0-header": """# This program is free software: you can redistribute it and/or modify
            # it under the terms of the GNU General Public License as published by
            # the Free Software Foundation, either version 3 of the License, or
            # (at your option) any later version.
            #
            # This program is distributed in the hope that it will be useful,
            # but WITHOUT ANY WARRANTY; without even the implied warranty of
            # MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
        "LGPL-2.1-header": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
            Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
        "CC-BY-4.0-sentence": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-NC-SA-3.0-sentence": "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
        "ISC": """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,
            provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS".""",
        "GPL-3.0-text": """GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
            Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.""",
    }
    docs = spark.createDataFrame([(i, f"Some words before. {t} And some after.") for i, t in enumerate(notices.values())], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_notices(docs).collect()} == set(enumerate(notices))


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    naming = {r.doc_id for r in docs.where(r"text rlike '(?i)licensed under|mit license'").collect()}
    assert {r.doc_id for r in license_notices(docs).collect()} == naming and naming


def test_no_rows(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
