"""License notices in documents, found by how well a known wording helps to compress them.

The words around each mention of licensing, across lines, are compressed twice: alone, and with each known
wording as a zstandard raw dictionary. A wording that occurs there saves
most of its own length. The wordings are ranked by that saving, and the first
one whose words the text really has is reported with its exact differences.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUE = r"(?i)licen[cs]e|all\W+rights\W+reserved|permission\W+is\W+hereby|hereby\W+granted|redistribution\W+and\W+use|free\W+software|unencumbered"

_GNU = (("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"), ("LGPL-2.0", "GNU Library General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3"))
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Identifiers that stand alone after "License:" and the like.
_IDENTIFIERS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "EPL-2.0", "ISC", "MIT", "MPL-2.0", "Unlicense")

#: Names of licenses (SPDX where there is one) and wordings that declare them.
WORDINGS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Released under the BSD License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "This program is made available under the terms of the Eclipse Public License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "Released under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all rights reserved", "All rights reserved."),
    *((f"{name}-only", f"Licensed under the {title}, version {version}.") for name, title, version in _GNU),
    *((f"{name}-or-later", f"Licensed under the {title}, version {version} or later.") for name, title, version in _GNU),
    *((f"{name}-or-later", f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for name, title, version in _GNU),
    *((f"CC-{code}-{version}", f"Licensed under a Creative Commons {title} {version} {kind} License.") for code, title in _CREATIVE_COMMONS.items() for version, kind in (("3.0", "Unported"), ("4.0", "International"))),
    *((f"CC-{code}-{version}", f"Licensed under CC {code} {version}.") for code in _CREATIVE_COMMONS for version in ("3.0", "4.0")),
    *((f"BSD-{n}-Clause", text) for n in (2, 3) for text in (f"{n}-clause BSD license", f"BSD {n}-clause license")),
    *((name, f"{label}: {name}") for name in _IDENTIFIERS for label in ("SPDX-License-Identifier", "License")),
    *((f"{name}-{kind}", f"{label}: {name}{end}") for name, _, _ in _GNU for kind, end in (("only", "-only"), ("only", ""), ("or-later", "-or-later"), ("or-later", "+")) for label in ("SPDX-License-Identifier", "License")),
    *((f"{name}-{kind}", f"Licensed under {article}{name.split('-')[0]}v{version}{end}") for name, _, version in _GNU for kind, end in (("only", ""), ("or-later", "+")) for article in ("", "the ")),
)
MOST_DIFFERENT = 0.2
#: Words that tell licenses apart. A notice has exactly those of its wording.
TELLING = re.compile(r"v?\d[\d.]*\+?|\d-clause|apache|mit|bsd|isc|gnu|[al]?gpl\S*|lesser|library|affero|general|documentation|mozilla|eclipse|boost|creative|commons|cc0?|by-\S+|attribution\S*|non-?commercial\S*|share-?alike|no-?deriv\S*|later|not")
_CUE, _EDGES = re.compile(CUE), re.compile(r"^\W+|(?<=[\w+])[^\w+]\W*+$")
#: Words after a version that also allow later ones, and words before a notice that deny it.
_LATER = re.compile(r"(?:of the licen[cs]e )?(?:or|and) (?:at your option )?(?:any )?(?:later|newer|higher|above)(?: versions?)?(?= |$)")
_DENIED = re.compile(r"(?:^| )(?:not|never|no longer|cannot|\w+n['\u2019]t)(?: (?:be|been|being|currently|yet|available|distributed|licensed|offered|released))*$")
_RESULT = "doc_id long, line int, license string, saved_bytes int, missing_words array<string>, added_words array<string>"


def differences(wording: list[str], words: list[str]) -> tuple[list[str], list[str]]:
    """Words of the wording that the text lacks, and words of the text that stand between those it has."""
    blocks = [b for b in SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return wording, []
    has = {k for b in blocks for k in range(b.a, b.a + b.size)}
    used = {k for b in blocks for k in range(b.b, b.b + b.size)}
    return [w for k, w in enumerate(wording) if k not in has], [words[k] for k in range(blocks[0].b, blocks[-1].b + blocks[-1].size) if k not in used]


def plain_words(text: str) -> list[str]:
    """The words in lower case, without the punctuation around them but for a plus at the end; comment signs and the like are no words."""
    return [w for x in text.lower().split() if (w := _EDGES.sub("", x))]


def _notices(text: str, alone, known) -> Iterator[tuple]:
    """Every notice of a text, with the line it begins in. Notices may run over any number of lines."""
    words, lines = [], []
    for number, line in enumerate(text.split("\n")):
        found = plain_words(line)
        words += found
        lines += [number] * len(found)
    longest = max(len(wording) for _, wording, _ in known) * 5 // 4
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    taken = 0
    for m in _CUE.finditer(" ".join(words)):
        cue = bisect_right(starts, m.start()) - 1
        if cue < taken:
            continue
        first = max(taken, cue - longest)
        if found := _best(words[first : cue + longest], cue - first, alone, known):
            start, end, name, saved, missing, added = found
            taken = first + end
            if _DENIED.search(" ".join(words[max(0, first + start - 5) : first + start])):
                continue
            if name.endswith("-only") and (m := _LATER.match(" ".join(words[taken : taken + 12]))):
                more = m[0].split()
                name, added, taken = f"{name.removesuffix('-only')}-or-later", added + more, taken + len(more)
            yield lines[first + start], name, saved, missing, added


def _scan(wordings: tuple[tuple[str, str], ...]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone, known = zstandard.ZstdCompressor(level=3), []
        for name, text in wordings:
            words = plain_words(text)
            dictionary = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.append((name, words, zstandard.ZstdCompressor(level=3, dict_data=dictionary)))
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")) for found in _notices(text.as_py(), alone, known)]
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "line", "license", "saved_bytes", "missing_words", "added_words"])

    return scan


def _best(words: list[str], cue: int, alone, known) -> tuple | None:
    """The notice around the word at ``cue``: its first word, its end, its license and how its wording differs."""
    data, there = " ".join(words).encode(), set(words)
    size = len(alone.compress(data))
    likely = [k for k, (_, wording, _) in enumerate(known) if sum(w not in there for w in wording) <= MOST_DIFFERENT * len(wording)]
    for saved, k in sorted(((size - len(known[k][2].compress(data)), k) for k in likely), reverse=True):
        name, wording, _ = known[k]
        if saved <= 0:
            return None
        reach = len(wording) * 5 // 4
        first = max(0, cue - reach)
        near = words[first : cue + reach]
        m = SequenceMatcher(None, wording, near, autojunk=False).find_longest_match()
        slack = len(wording) // 5
        first += max(0, m.b - m.a - slack)
        near = words[first : first + len(wording) + 2 * slack]
        blocks = [b for b in SequenceMatcher(None, wording, near, autojunk=False).get_matching_blocks() if b.size]
        if not blocks or not first + blocks[0].b <= cue < first + blocks[-1].b + blocks[-1].size:
            continue
        missing, added = differences(wording, near)
        if len(missing) + len(added) <= MOST_DIFFERENT * len(wording) and not any(TELLING.fullmatch(w) for w in missing + added) and not ("later" in wording and "or" in missing):
            return first + blocks[0].b, first + blocks[-1].b + blocks[-1].size, name, saved, missing, added
    return None


def license_notices(docs: DataFrame, wordings: tuple[tuple[str, str], ...] = WORDINGS) -> DataFrame:
    """License notices of all documents: where they stand, what they declare and how their wording differs.

    Lines are counted from 0. Letter case and punctuation around words don't count. Documents without a
    notice, null and empty texts give no row; a repeated notice is found each time. A notice that the words before
    it deny ("not released under") is left out. Of several identifiers after one label, the first is reported.
    """
    return docs.select("doc_id", "text").where(F.col("text").rlike(CUE)).mapInArrow(_scan(wordings), _RESULT)
