"""Find licence notices in texts by their similarity to templates.

Texts and templates are lower-cased and stripped of punctuation. A passage is as similar to a
template as the Dice coefficient of their sets of word pairs says. A template is only compared
with texts that hold enough of its pairs, and with passages whose length can reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.common import LOWER, bounded_batches, chunks, mixed, span_hashes, words

GNU = "is free software: you can redistribute it and/or modify it under the terms of the GNU"
PUBLISHED, LATER = "as published by the Free Software Foundation, either", "of the License, or (at your option) any later version"
#: Notices by which works name their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    # The part of the standard file headers that names the licence.
    "GPL-1.0-header": f"This program {GNU} General Public License {PUBLISHED} version 1, or (at your option) any later version",
    "GPL-2.0-header": f"This program {GNU} General Public License {PUBLISHED} version 2 {LATER}",
    "GPL-2.0-only-header": f"This program {GNU} General Public License version 2 as published by the Free Software Foundation",
    "GPL-3.0-header": f"This program {GNU} General Public License {PUBLISHED} version 3 {LATER}",
    "LGPL-2.0-header": f"This library {GNU} Library General Public License {PUBLISHED} version 2 {LATER}",
    "LGPL-2.1-header": f"This library {GNU} Lesser General Public License {PUBLISHED} version 2.1 {LATER}",
    "LGPL-3.0-header": f"This library {GNU} Lesser General Public License {PUBLISHED} version 3 {LATER}",
    "AGPL-3.0-header": f"This program {GNU} Affero General Public License {PUBLISHED} version 3 {LATER}",
    "EPL-2.0-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    # Short licences; the first of those that begin alike is the longest.
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "CC0-1.0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    # Long licences begin with their title.
    "Apache-2.0-text": "Apache License Version 2.0, January 2004",
    "GPL-2.0-text": "GNU General Public License Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation",
    "LGPL-2.0-text": "GNU Library General Public License Version 2, June 1991 Copyright (C) 1991 Free Software Foundation",
    "GPL-3.0-text": "GNU General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation",
    "LGPL-2.1-text": "GNU Lesser General Public License Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation",
    "LGPL-3.0-text": "GNU Lesser General Public License Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation",
    "AGPL-3.0-text": "GNU Affero General Public License Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation",
    "MPL-2.0-text": "Mozilla Public License Version 2.0 1. Definitions",
} | {
    f"CC-{code}-{version}-sentence": f"This work is licensed under a Creative Commons {name} {version} {kind} License"
    for version, kind in (("4.0", "International"), ("3.0", "Unported"))
    for code, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}
THRESHOLD = 0.85
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def word_pairs(column: pa.Array):
    """Yield the first row, and for each pair of neighbouring words its hash, text and place in the text."""
    for row, data, at in chunks(column, rows=4096):
        start, end, text = words(PLAIN[data], at)
        word = span_hashes(PLAIN[data], start, end)
        same = text[:-1] == text[1:]
        place = np.arange(len(text)) - np.searchsorted(text, text)
        yield row, mixed(mixed(word[:-1]) + word[1:])[same], text[:-1][same], place[:-1][same]


def passages(places: np.ndarray, pairs: np.ndarray, size: int, threshold: float) -> list[tuple[float, int, int]]:
    """Dice coefficient, start and end of each passage that reaches the threshold, best first.

    ``places`` and ``pairs`` are where a text holds pairs of a template of ``size`` pairs.
    """
    longest, found = size * (2 - threshold) / threshold, []
    for i in range(len(places)):
        seen = set()
        for j in range(i, len(places)):
            length = places[j] - places[i] + 1
            if length > longest:
                break
            seen.add(pairs[j])
            dice = 2 * len(seen) / (length + size)
            if dice >= threshold:
                found.append((dice, int(places[i]), int(places[j]) + 2))
    return sorted(found, key=lambda f: (-f[0], f[1:]))


def license_notices(documents: DataFrame, templates: dict[str, str] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """Every licence notice in every text: ``doc_id``, ``license``, ``dice``, ``first_word``, ``end_word``.

    Words count from 0 and ``end_word`` is exclusive. Of overlapping passages the most similar
    is returned, and of equal ones that of the template listed first. Null and empty texts have
    no notices; repeated rows are reported as often as they occur. A template needs two words.
    """
    bounded_batches(documents.sparkSession)
    names = list(templates)
    own = [(hashes, text) for _, hashes, text, _ in word_pairs(pa.array(list(templates.values()), pa.string()))]
    key = np.unique(np.concatenate([(h & ~np.uint64(0xFFFF)) | t.astype(np.uint64) for h, t in own]))
    pair, of = key >> np.uint64(16), (key & np.uint64(0xFFFF)).astype(np.int64)
    size = np.bincount(of, minlength=len(names))
    least = np.ceil(size * threshold / (2 - threshold))
    known = np.unique(pair)

    def scan(batches):
        for batch in batches:
            out = []
            for row, hashes, text, place in word_pairs(batch.column(1)):
                hashes >>= np.uint64(16)
                hit = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
                first, last = np.searchsorted(pair, hashes[hit]), np.searchsorted(pair, hashes[hit], "right")
                many = last - first
                hit = np.repeat(hit, many)
                template = of[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
                group = text[hit] * len(names) + template
                different = np.unique(np.stack([group.astype(np.uint64), hashes[hit]]), axis=1)[0].astype(np.int64)
                groups, n = np.unique(different, return_counts=True)
                found: dict[int, list] = {}
                for g in groups[n >= least[groups % len(names)]].tolist():
                    at = hit[group == g]
                    found.setdefault(g // len(names), []).extend((-d, g % len(names), a, b) for d, a, b in passages(place[at], hashes[at], int(size[g % len(names)]), threshold))
                for t, all_ in found.items():
                    taken: list = []
                    for d, name, a, b in sorted(all_):
                        if all(b <= x or y <= a for x, y in taken):
                            taken.append((a, b))
                            out.append((row + t, names[name], -d, a, b))
            rows, *rest = zip(*out) if out else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(rest, (pa.string(), pa.float64(), pa.int64(), pa.int64())))],
                ["doc_id", "license", "dice", "first_word", "end_word"])

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, dice double, first_word long, end_word long")
