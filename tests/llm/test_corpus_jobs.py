"""Each corpus job against a plain version of itself, and on odd rows."""

from __future__ import annotations

import collections
import hashlib
import re
import textwrap

import pytest
from llm_texts import prose

from tallyspark.llm import decontamination, language, license_notices, line_quality, near_duplicates, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "word", "Zwei Wörter", "\U0001f600 12 %"]


def shingles(text, k):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def plain_groups(texts, k, similar):
    sets = [shingles(t, k) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similar * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(k, len(s), g, g == k) for k, (s, g) in enumerate(zip(sets, group))]


def edited(words, seed, changes):
    out = list(words)
    for k, word in enumerate(prose(seed, changes)):
        out[(seed * 31 + k * 57) % len(out)] = word
    return " ".join(out)


def test_near_duplicates_equal_all_pairs(documents):
    base = prose(1, 200)
    texts = [*ODD, *ODD, *(edited(base, s, s % 12) for s in range(80)), *(" ".join(prose(s, 30)) for s in range(30)), " ".join(base).upper()]
    for k, similar in ((3, 85), (5, 80)):
        got = near_duplicates.near_duplicate_groups(documents(texts), k, similar).orderBy("doc_id").collect()
        assert [tuple(r) for r in got] == plain_groups(texts, k, similar)


def test_pairs_are_found_among_many_documents_with_the_same_template(documents):
    template, texts, pairs = prose(1, 185), [], {}
    for s in range(2000):
        own = prose(s + 10, 14)
        texts.append(" ".join([*template, *own]))
        if s % 20 == 0:
            pairs[len(texts) - 1] = len(texts)
            texts.append(" ".join([*template, *own[:2], *prose(s + 9000, 12)]))
    got = near_duplicates.near_duplicate_groups(documents(texts), 3, 88).where("NOT kept").collect()
    assert {r.component_id: r.doc_id for r in got} == pairs


def test_only_the_first_of_a_group_stays(documents):
    docs = documents([" ".join(prose(1, 50))] * 3 + ["other words here", None])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4] and kept.columns == docs.columns


def plain_removal(texts, window=50):
    words = [WORD.findall(t or "") for t in texts]
    first, out = {}, []
    for k, w in enumerate(words):
        covered = [False] * len(w)
        for i in range(len(w) - window + 1):
            if first.setdefault(tuple(w[i : i + window]), k) < k:
                covered[i : i + window] = [True] * window
        out.append([x for x, c in zip(w, covered) if not c])
    return words, out


def test_repeated_passages_equal_a_window_by_window_search(documents):
    passage, other = prose(2, 90), prose(3, 49)
    texts = [*ODD, " ".join(["same"] * 300), " ".join(["same"] * 120)]
    texts += [" ".join([*prose(s, s), *passage[s % 30 :], *prose(s + 50, 20), *other, *passage[: 50 + s % 3]]) for s in range(10, 40)]
    words, kept = plain_removal(texts)
    got = repeated_passages.removal_report(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(k, len(w), len(w) - len(r), hashlib.sha256(" ".join(r).encode()).hexdigest()) for k, (w, r) in enumerate(zip(words, kept))]
    cut = repeated_passages.remove_repeated_passages(documents(texts)).orderBy("doc_id").collect()
    assert [WORD.findall(r.text or "") for r in cut] == kept
    assert all(r.n_chars == len(r.text or "") for r in cut) and cut[0].text is None


def test_benchmark_items_are_found_by_exact_containment(spark, documents):
    items = [" ".join(prose(100 + s, n)) for s, n in enumerate((6, 16, 40, 200, 3))] + [None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    whole = [" ".join([*prose(s, 400), *items[s % 5].upper().split(), *prose(s + 9, 400)]) for s in range(10)]
    parts = [" ".join([*prose(s, 30), *items[3].split()[:n]]) for s, n in enumerate((100, 150, 160, 161, 162, 170))]
    texts = [*ODD, *whole, *parts, " ".join(prose(7, 900))]
    want = set()
    for k, text in enumerate(texts):
        has = shingles((text or "").lower(), 5)
        for item, words in enumerate(items):
            needed = shingles(words, 5) if len((words or "").split()) >= 5 else set()
            if needed and 100 * len(needed & has) >= 80 * len(needed):
                want.add((k, item, len(needed), len(needed & has)))
    got = decontamination.contaminated_documents(documents(texts), benchmark)
    assert len(want) > 8 and {tuple(r) for r in got.collect()} == want
    clean = decontamination.drop_contaminated(documents(texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {w[0] for w in want}


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts, covered = collections.Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered.update(range(i, i + 5))
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_quality_measures_and_verdicts(documents):
    sentence = " ".join(prose(1, 12)) + "."
    menu = " | ".join(prose(2, 20))
    texts = [*ODD, f"{sentence}\n{menu}", f"{menu}\n{sentence[:20]}.", f"{sentence}\n{sentence}", "a b c d e " * 9, " ".join(f"{w}%%%" for w in prose(3, 40)), f"{sentence}\nAll rights reserved."]
    rows = line_quality.clean_lines(documents(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:7] for r in rows] == [plain_measures(t) for t in texts]
    assert [r.kept for r in rows[-6:]] == [False, False, False, False, False, True]
    assert rows[-1].clean_text == sentence


def test_only_lines_that_are_mostly_menu_fail(documents):
    long = " ".join(prose(1, 40))
    good = ["Il faut répondre « oui » ou « non » selon la question posée dans le texte.", f"{long} | a | b | {long}.", "Il a dit « oui » et puis « non » ou « peut-être »."]
    menus = ["Home | About us | Contact | Help.", "Start » Shop » Garden tools » Spades.", "| One | Two | Three |."]
    rows = line_quality.clean_lines(documents(["\n".join([*good, *menus])])).collect()
    assert rows[0].clean_text.split("\n") == good


def test_languages_of_held_out_texts(documents):
    words = {"en": "the of and that with this from have", "de": "der und nicht mit auch einer über schön", "fr": "les des une dans pour être déjà où"}
    texts, langs = [], []
    for k in range(240):
        lang = sorted(words)[k % 3]
        pool = words[lang].split()
        texts.append(" ".join(pool[(k * 7 + j * j) % 8] for j in range(5 + k % 9)))
        langs.append(lang)
    docs = documents([*texts, *ODD], [*langs, *[None] * len(ODD)])
    rows = language.language_of_documents(docs).orderBy("doc_id").collect()
    held = [(r.lang_pred, langs[r.doc_id]) for r in rows[:240] if r.held_out]
    assert len(held) > 40 and sum(a == b for a, b in held) >= 0.95 * len(held)
    assert [r.lang_pred == "und" for r in rows[240:]] == [True, True, True, False, False, True]
    assert all(0 <= r.score <= 1 for r in rows)
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and kept.first().lang_pred == "x"


def test_license_notices_and_their_differences(documents):
    texts = [*ODD, "Some text.\nReleased under the MIT License.", "licensed under the apache license, version 2.0.", " ".join([*prose(1, 500), "Licensed under CC BY-NC 4.0.", *prose(2, 500)]), "A driving licence is needed.",
             "This work is licensed under the GNU General Public License, version 2."]
    rows = license_notices.license_notices(documents(texts)).orderBy("doc_id").collect()
    assert [(r.doc_id - len(ODD), r.line, r.license) for r in rows] == [(0, 1, "MIT"), (1, 0, "Apache-2.0"), (2, 0, "CC-BY-NC-4.0"), (4, 0, "GPL-2.0-only")]
    assert all(r.missing_words == r.added_words == [] for r in rows)


def test_notices_that_run_over_lines(documents):
    mit = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy'
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    texts = ["Title\n" + "\n".join(f"{sign}{x}" for x in textwrap.wrap(t, 70)) for t, sign in ((mit, ""), (bsd, " * "), (gpl, "# "))]
    rows = license_notices.license_notices(documents(texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.line, r.license) for r in rows] == [(0, 1, "MIT"), (1, 1, "BSD"), (2, 1, "GPL-2.0-or-later")]


def test_every_notice_of_a_line_is_found(documents):
    line = "Released under the MIT License. Licensed under the Apache License, Version 2.0. All rights reserved. Released under the MIT License."
    found = [r.license for r in license_notices.license_notices(documents([line])).collect()]
    assert sorted(found) == ["Apache-2.0", "MIT", "MIT", "all rights reserved"]


def test_the_deciding_words_decide(documents):
    notices = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Licensed under the GNU General Public License, version 3 or later.": "GPL-3.0-or-later",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1-only",
        "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
        "Licensed under the Apache License, Version 1.1.": None,
    }
    found = {r.doc_id: r.license for r in license_notices.license_notices(documents(list(notices))).collect()}
    assert [found.get(k) for k in range(len(notices))] == list(notices.values())


@pytest.mark.parametrize("job", [near_duplicates.near_duplicate_groups, repeated_passages.removal_report, repeated_passages.remove_repeated_passages, line_quality.clean_lines, language.language_of_documents, language.keep_identified, license_notices.license_notices])
def test_empty_table(documents, job):
    assert job(documents(["x"]).where("false")).collect() == []


def test_long_menus_fail_and_sentences_of_other_scripts_or_over_many_lines_pass(documents):
    menu = " | ".join(f"Item {k}" for k in range(100_000))
    hindi = "यह एक साफ़ वाक्य है जो पढ़ा जा सकता है।\nदूसरी पंक्ति में भी एक पूरा वाक्य लिखा हुआ है।"
    wrapped = textwrap.fill(" ".join(prose(5, 60)) + " end.", 50)
    titles = "\n".join(w.capitalize() for w in prose(6, 60))
    texts = [menu, hindi, wrapped, titles, f"{wrapped}\n| Home | About us | Contact |"]
    got = line_quality.clean_lines(documents(texts)).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [False, True, True, False, True]
    assert got[4].clean_text == wrapped


def test_short_forms_later_versions_and_denied_licenses(documents):
    gnu = "GNU General Public License, version 2"
    cases = {
        f"Licensed under the {gnu}, or (at your option) any later version.": ["GPL-2.0-or-later"],
        f"Licensed under the {gnu} or newer.": ["GPL-2.0-or-later"],
        f"Licensed under the {gnu}. Later we met.": ["GPL-2.0-only"],
        "Not released under the MIT License.": [],
        "It is no longer available under the MIT License.": [],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "# SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: GPL-2.0": ["GPL-2.0-only"],
        "License: MIT": ["MIT"],
        "Licensed under GPLv3.": ["GPL-3.0-only"],
        "Licensed under the LGPLv2.1+, see COPYING": ["LGPL-2.1-or-later"],
        "Released under the 3-clause BSD license.": ["BSD-3-Clause"],
    }
    texts = [f"{' '.join(prose(k, 60))}\n{notice}\n{' '.join(prose(k + 50, 60))}" for k, notice in enumerate(cases)]
    got = [[] for _ in texts]
    for r in license_notices.license_notices(documents(texts)).collect():
        got[r.doc_id].append(r.license)
        assert r.line == 1
    assert dict(zip(cases, got)) == cases
