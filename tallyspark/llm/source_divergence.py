"""How far the sources of a language differ in the words they use.

Each language keeps the terms that enough of its documents have, and each source
prices every kept term by its smoothed share of the source's words. The distance
of two sources is the sum of the price differences over all kept terms.

Most terms are missing from most sources, so a source is a sorted array of the
(term id, count) pairs that it has, cut into blocks of term ids. Every unordered
pair of sources is a task of its own for each block: the two arrays are
co-grouped, the shorter one is searched in the longer one, and terms that both or
only one have are priced there. Terms that neither has all cost the same, so
they are only counted. A distance holds in both directions and is computed once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.vocabulary import count_runs, run_table
from tallyspark.operators.ordering import global_positions

LEAST_DOCUMENTS = 30
MOST_TERMS = 50
UNIT = 1_000_000_000
SMOOTHING = 5
#: Term ids in a block are equal but for so many low bits.
BLOCK_BITS = 16
#: Counted terms that a task holds before it passes them on.
HELD = 1_000_000

_TERMS = run_table(range(0x80, 0x100))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group, added up within the task as far as memory allows."""

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in held.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(counts), pa.string()),
                "source": pa.array([source] * len(counts), pa.string()),
                "term": pa.array(list(counts), pa.binary()).cast(pa.string()),
                "count": pa.array(list(counts.values()), pa.int64()),
                "docs": pa.array([docs[t] for t in counts], pa.int64()),
            })

    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            counts, docs = held[lang.as_py(), source.as_py()]
            found = count_runs(text.as_py().encode(), _TERMS)
            size -= len(counts)
            counts.update(found)
            docs.update(found.keys())
            size += len(counts)
            if size > HELD:
                yield from passed_on()
                held.clear()
                size = 0
    yield from passed_on()


def _price(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(UNIT * (count + SMOOTHING) / total), three digits at a time, so that no step overflows."""
    out, rest = np.divmod(count + SMOOTHING, total)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + step
    return out + 1


def _price_column(count: Column, n: Column, v: Column) -> Column:
    wide = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT)
    return F.call_function("div", wide, (n + SMOOTHING * v).cast("decimal(20,0)")) + 1


def _numbers(table: pa.Table, column: str) -> np.ndarray:
    """The array in the only row of a table; a table without rows has an empty one."""
    return table[column][0].values.to_numpy() if table.num_rows else np.zeros(0, dtype=np.int64)


def _merge(left: pa.Table, right: pa.Table) -> pa.Table:
    """Price differences of one pair of sources over one block of terms."""
    about = (left if left.num_rows else right).select(["lang", "a", "b", "n_a", "n_b", "v"]).to_pylist()[0]
    ids, counts = zip(*((_numbers(t, "ids"), _numbers(t, "counts")) for t in (left, right)))
    totals = [about["n_a"] + SMOOTHING * about["v"], about["n_b"] + SMOOTHING * about["v"]]
    short, long = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
    # Sorted keys let each search begin where the one before ended.
    place = np.searchsorted(ids[long], ids[short])
    both = np.zeros(len(place), dtype=bool)
    inside = place < len(ids[long])
    both[inside] = ids[long][place[inside]] == ids[short][inside]
    other = np.zeros(len(place), dtype=np.int64)
    other[both] = counts[long][place[both]]
    alone = np.ones(len(ids[long]), dtype=bool)
    alone[place[both]] = False
    nothing = np.zeros(1, dtype=np.int64)
    value = np.abs(_price(counts[short], totals[short]) - _price(other, totals[long])).sum()
    value += np.abs(_price(counts[long][alone], totals[long]) - _price(nothing, totals[short])).sum()
    row = {"lang": about["lang"], "a": about["a"], "b": about["b"], "value": int(value), "terms": len(place) + int(alone.sum())}
    return pa.Table.from_pylist([row], pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64()), ("terms", pa.int64())]))


def _distances(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """lang, a, b and the distance of every two sources a < b of a language."""
    profiles = counts.groupBy("lang", "source", F.shiftright("term_id", BLOCK_BITS).alias("block")).agg(F.sort_array(F.collect_list(F.struct("term_id", "count"))).alias("terms"))
    profiles = profiles.select("lang", "source", "block", F.col("terms.term_id").alias("ids"), F.col("terms.count").alias("counts")).checkpoint()
    a = sizes.select("lang", F.col("source").alias("a"), F.col("n").alias("n_a"), "v")
    b = sizes.select("lang", F.col("source").alias("b"), F.col("n").alias("n_b"))
    pairs = a.join(b, "lang").where("a < b").checkpoint()
    keys = ["lang", "a", "b", "block"]
    # Aliases make the two sides' columns distinct, although both come from the same tables.
    columns = [F.col(c).alias(c) for c in (*keys, "n_a", "n_b", "v", "ids", "counts")]
    sides = [pairs.join(profiles.withColumnRenamed("source", side), ["lang", side]).select(*columns) for side in ("a", "b")]
    merged = sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys)).applyInArrow(_merge, "lang string, a string, b string, value long, terms long")
    found = merged.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
    absent = F.abs(_price_column(F.lit(0), F.col("n_a"), F.col("v")) - _price_column(F.lit(0), F.col("n_b"), F.col("v")))
    neither = F.col("v") - F.coalesce("terms", F.lit(0))
    value = F.when(F.col("v") == 0, F.lit(0)).otherwise(F.coalesce("value", F.lit(0)) + neither * absent)
    return pairs.join(found, ["lang", "a", "b"], "left").select("lang", "a", "b", value.cast("long").alias("value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    docs has text, lang and source; null is read as ''. A term is a run of letters
    and of characters outside ASCII, with A-Z in lower case. A language keeps the
    terms of at least 30 of its documents. With V kept terms, of which a group has N
    occurrences, a term that it has count times costs
    1 + floor(1000000000 * (count + 5) / (N + 5 * V)). Returns one row per
    lang, source, part and item. Part ``pair`` has every other source of the
    language, with the sum of all price differences (0 if no term is kept). Part
    ``term`` has the 50 terms whose price in the source is farthest above that
    in the language. rank counts from 1, largest value first, ties by item. No
    documents, no rows.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = named.mapInArrow(_count_terms, "lang string, source string, term string, count long, docs long")
    # Tasks have added up most counts already, so one shuffle by term serves the groups and the language alike.
    grouped = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    all_sources = Window.partitionBy("lang", "term")
    grouped = grouped.select("lang", "source", "term", "count", F.sum("count").over(all_sources).alias("lang_count"), F.sum("docs").over(all_sources).alias("docs"))
    common = grouped.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs").checkpoint()
    kept = global_positions(common.select("lang", "term", "lang_count").distinct(), [F.col("lang"), F.col("term")], position_col="term_id").checkpoint()
    counts = common.drop("lang_count").join(kept, ["lang", "term"]).checkpoint()

    of_lang = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_count").alias("lang_n"))
    of_group = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    sizes = named.select("lang", "source").distinct().join(of_lang, "lang", "left").join(of_group, ["lang", "source"], "left").na.fill(0, ["v", "lang_n", "n"]).checkpoint()

    distances = _distances(counts, sizes).checkpoint()
    pairs = distances.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").unionByName(distances.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value"))
    above = _price_column(F.col("count"), F.col("n"), F.col("v")) - _price_column(F.col("lang_count"), F.col("lang_n"), F.col("v"))
    terms = counts.join(sizes, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank")),
        terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank")).where(F.col("rank") <= MOST_TERMS),
    ]
    return parts[0].unionByName(parts[1])


#: The same result in plain SQL over ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
w AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
l AS (
  SELECT lang, term, CAST(count(*) AS HUGEINT) AS lang_count FROM w
  GROUP BY lang, term HAVING count(DISTINCT doc) >= 30),
g AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT w.lang, w.source, w.term, CAST(count(*) AS HUGEINT) AS n FROM w JOIN l USING (lang, term) GROUP BY ALL),
f AS (
  SELECT g.lang, g.source, l.term, coalesce(c.n, 0) AS n, l.lang_count,
         sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) + 5 * count(*) OVER (PARTITION BY g.lang, g.source) AS total,
         sum(l.lang_count) OVER (PARTITION BY g.lang, g.source) + 5 * count(*) OVER (PARTITION BY g.lang, g.source) AS lang_total
  FROM g JOIN l USING (lang) LEFT JOIN c USING (lang, source, term)),
p AS (
  SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)) // CAST(total AS HUGEINT) AS p,
         1 + (1000000000 * (lang_count + 5)) // CAST(lang_total AS HUGEINT) AS q
  FROM f),
sums AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(s.value, 0) AS value
  FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source),
parts AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q),
r AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM parts)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM r WHERE part = 'pair' OR rank <= 50
"""
