"""Source distances, spelling variants and learned quality. All texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import duckdb
import pandas as pd
import numpy as np
import pyarrow as pa
from llm_texts import prose

from tallyspark.llm import preference_quality, source_divergence, spelling_variants, vocabulary

ODD = [None, "", " \n\t ", "word", "Zwei Wörter", "\U0001f600 12 %"]


def test_runs_are_counted_across_slices(monkeypatch):
    monkeypatch.setattr(vocabulary, "SLICE_BYTES", 7)
    text = " Über-all 12abc  a_very_longwordindeed Abc x" * 3
    table = vocabulary.run_table(range(0x80, 0x100))
    plain = collections.Counter("".join(c if c.isalpha() else " " for c in text.lower().replace("über", "Über")).replace("Über", "über").split())
    assert {k.decode().lower(): n for k, n in vocabulary.count_runs(text.encode(), table).items()} == plain


def rows_of(frame) -> set[tuple]:
    return {tuple(r) for r in frame.itertuples(index=False)}


def test_source_divergence_equals_sql(spark):
    rng = random.Random(3)
    words = [*prose(1, 40), "Ärger", "ÄRGER", "naïve", "日本語"]
    rows = [(k, t, None, None) for k, t in enumerate(ODD)] + [(k, t, "en", "bare") for k, t in enumerate(ODD)]
    for k in range(400):
        lang, source = rng.choice(["en", "de", None]), f"s{int(rng.random() ** 3 * 4)}"
        rows.append((k, " ".join(rng.choice(words[int(source[1]) * 4 :]) for _ in range(rng.randrange(60))), lang, source))
    docs = pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source"])
    given = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 AS value", "2 AS term", "3 AS n")
    con = duckdb.connect()
    con.register("documents", docs)
    got = rows_of(source_divergence.source_divergence(given.repartition(5)).toPandas())
    assert got == rows_of(con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).df())
    assert {r[2] for r in got} == {"pair", "term"}
    assert source_divergence.source_divergence(given.limit(0)).collect() == []


def test_prices_stay_exact_for_counts_beyond_32_bits():
    counts = np.array([0, 1, 7, 123_456_789_012, 999_999_999_999], dtype=np.int64)
    total = 1_000_000_000_004
    assert source_divergence._price(counts, total).tolist() == [1 + 10**9 * (int(c) + 5) // total for c in counts]


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def crowded_words(n: int) -> list[str]:
    rng = random.Random(5)
    return sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(6, 10))) for _ in range(n)})


def test_one_edit_pairs_are_all_found_once():
    words = sorted({*crowded_words(300), "a", "", "ab"})
    found = [tuple(sorted(p)) for p in spelling_variants.one_edit_pairs(words)]
    assert sorted(found) == sorted((a, b) for i, a in enumerate(words) for b in words[i + 1 :] if near(a, b))


def test_spelling_variants_equal_all_pairs_however_partitions_are_split(spark):
    words = crowded_words(400)
    rng = random.Random(6)
    counts = {w: int(5 * 2 ** (rng.random() * 12)) for w in words}
    expected = set()
    forms = {}
    neighbours = {w: [x for x in words if near(w, x)] for w in words}
    for w in words:
        best = min(neighbours[w], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * counts[w]:
            forms[w] = best
    for w in words:
        root = w
        while root in forms:
            root = forms[root]
        expected.add((w, forms.get(w), root, counts[w], len(neighbours[w]), counts[forms[w]] if w in forms else None))
    given = spark.createDataFrame(list(counts.items()), "word string, n long")
    for most in (4, 20_000):
        assert {tuple(r) for r in spelling_variants.spelling_variants(given, most).collect()} == expected
    assert spelling_variants.spelling_variants(given.limit(0)).collect() == []


def test_word_counts_take_latin_letters_of_whole_texts(documents):
    texts = [*ODD, "Größere größere GRößere größere 日größere-größere größerex1", "abcdef " * 4, "kurz " * 9]
    assert {tuple(r) for r in spelling_variants.word_counts(documents(texts)).collect()} == {("größere", 6)}


def test_learned_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = preference_quality.judge_documents(docs, labels).join(labels, "doc_id").where("held_out").select("score", "predicted", "quality").toPandas()
    assert (found.predicted == found.quality).mean() > 0.98
    assert ((found.score >= 0.3) == (found.predicted == 1)).all()


def test_quality_of_odd_texts_and_of_labels_of_one_kind(spark, documents):
    docs = documents([*ODD, "x" * 3_000_000, *(" ".join(prose(k, 50)) for k in range(20))])
    for labels in ([], [(k, 1) for k in range(30)], [(1, None), (9, 0), (10, 1), (99, 1)]):
        given = spark.createDataFrame(labels, "doc_id long, quality int")
        rows = preference_quality.judge_documents(docs, given).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert preference_quality.judge_documents(docs.limit(0), given).collect() == []


def test_quality_features_do_not_depend_on_the_batch():
    texts = ["One two. Two TWO!", "", "a | b | c", "é é é é"]
    together = preference_quality.features(pa.array(texts))
    for text, row in zip(texts, together):
        assert (preference_quality.features(pa.array([text]))[0] == row).all()
