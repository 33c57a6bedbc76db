"""Benchmark decontamination: which documents contain which test items.

An item is found in a document when the document has at least 80 % of the item's
five-word shingles, however long the document is. Items are partitioned by size.
An item's MinHash sketch holds its shingles of least hash value, as many as its
size class needs: a document that has 80 % of the item can miss only so many
shingles, so it always has a known number of the sketch. Documents are searched
for the sketches alone; the few pairs found are then checked on the exact
shingles. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.expressions import let, unused, words_of

SHINGLE = 5
SHARE = 80
BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    return words_of(F.lower(F.coalesce(text, F.lit(""))))


def _shingles(text: Column, of) -> Column:
    """of(words) for each run of five consecutive words; none for shorter texts."""
    starts = lambda words: F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(1), F.size(words) - SHINGLE + 1)).otherwise(F.array().cast("array<int>"))
    return let(_words(text), lambda words: F.transform(starts(words), lambda i: of(F.slice(words, i, SHINGLE))))


def _small(df: DataFrame) -> DataFrame:
    """df, marked for broadcast only if it is counted to be small enough (16 MB or so); else Spark shuffles it."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def _sketches(items: DataFrame) -> DataFrame:
    """Rows (item_id, shingle hash) of all sketches, with the number of them a containing document must have.

    Within a size class of at most ``bound`` shingles, ``spare`` is the most that
    a containing document can miss; the sketch has 2 * spare + 1 shingles.
    """
    sized = items.select("item_id", F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s))).alias("hashes"), F.size("shingles").alias("n"))
    bound = F.pow(F.lit(2), F.ceil(F.log2("n")))
    spare = F.floor(bound * (100 - SHARE) / 100).cast("int")
    missed = F.floor(F.col("n") * (100 - SHARE) / 100).cast("int")
    sketch = F.slice("hashes", F.lit(1), F.least(F.col("n"), 2 * spare + 1))
    return sized.select("item_id", sketch.alias("sketch"), missed.alias("missed")).select("item_id", F.explode("sketch").alias("hash"), (F.size("sketch") - F.col("missed")).alias("needed"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs doc_id, item_id with the item's distinct shingles and how many of them the document has.

    Letter case and white space don't count. Items of fewer than five words are
    too short to tell a leak and match nothing, as do null and empty texts.
    Repeated rows of either table give one pair.
    """
    items = benchmark.select("item_id", F.array_distinct(_shingles(F.col("text"), lambda s: F.array_join(s, " "))).alias("shingles")).where(F.size("shingles") > 0).distinct()
    texts = docs.select("doc_id", "text")
    hashes = texts.select("doc_id", F.explode(_shingles(F.col("text"), lambda s: F.xxhash64(F.array_join(s, " ")))).alias("hash"))
    found = hashes.join(_small(_sketches(items).checkpoint()), "hash").groupBy("doc_id", "item_id").agg(F.countDistinct("hash").alias("hits"), F.max("needed").alias("needed"))
    pairs = found.where("hits >= needed").select("doc_id", "item_id").checkpoint()

    listed = _small(pairs.select("doc_id").distinct())
    exact = texts.join(listed, "doc_id", "left_semi").select("doc_id", F.array_distinct(_shingles(F.col("text"), lambda s: F.array_join(s, " "))).alias("present"))
    both = exact.join(_small(pairs), "doc_id").join(items, "item_id")
    counted = both.select("doc_id", "item_id", F.size("shingles").alias("n_shingles"), F.size(F.array_intersect("shingles", "present")).alias("n_shared"))
    return counted.where(F.col("n_shared") * 100 >= F.col("n_shingles") * SHARE).groupBy("doc_id", "item_id").agg(F.max("n_shingles").cast("long").alias("n_shingles"), F.max("n_shared").cast("long").alias("n_shared"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without those that contain a benchmark item."""
    name = unused(docs, "found")
    found = _small(contaminated_documents(docs, benchmark).select(F.col("doc_id").alias(name)).distinct().checkpoint())
    return docs.join(found, docs["doc_id"] == F.col(name), "left_anti")
