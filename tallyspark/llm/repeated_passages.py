"""Removal of long passages that an earlier document already has.

The corpus is read as a De Bruijn graph: runs of KMER words are its edges, and
every window of WINDOW words is named by its edge of least hash value.
Neighbouring windows with the same name form a path. Equal windows have equal
names wherever they stand, so only paths of the same name need comparing.

1. Names that occur in a single document are set aside: nothing there repeats.
2. Compaction: equal paths are merged into one with the coordinates of the first
   document that has it. In all later documents the whole path is a repetition.
3. Branching: where one name is left with several merged paths, passages agree in
   part only. The coordinates lead back to the text of each path's first
   document, and those windows are compared one by one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.llm.expressions import unused
from tallyspark.llm.words import Words, compress_texts, decompress_texts, groups, mix, read_words

WINDOW = 50
KMER = 8
_OTHER = np.uint64(0x5851F42D4C957F2D)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def _paths(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and name of each path."""
    n = len(words.prints) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    at = np.arange(len(words.prints) - KMER + 1)
    names = _least(words.spans(at, at + KMER), WINDOW - KMER + 1)
    owners = words.owners()
    whole = owners[:n] == owners[WINDOW - 1 :]
    opens = whole & np.concatenate([[True], ~whole[:-1] | (names[1:] != names[:-1])])
    closes = whole & np.concatenate([opens[1:] | ~whole[1:], [True]])
    first = np.flatnonzero(opens)
    return first, np.flatnonzero(closes) - first + 1, names[first]


def _double(words: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Two independent fingerprints of each word run; together they are taken for the words."""
    other = Words(mix(words.prints ^ _OTHER), words.bounds)
    return tuple(pa.array(w.spans(starts, ends).view(np.int64)) for w in (words, other))


def _find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in groups(batch.column("text")):
            words = read_words(texts)
            first, count, names = _paths(words)
            owners = words.owners()[first]
            path, check = _double(words, first, first + count + WINDOW - 1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(at, len(texts)).take(pa.array(owners)),
                "start": pa.array(first - words.bounds[owners], pa.int32()),
                "windows": pa.array(count, pa.int32()),
                "name": pa.array(names.view(np.int64)), "path": path, "check": check,
            })


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the listed paths of each text, once per document."""
    for batch in batches:
        for at, texts in groups(decompress_texts(batch.column("text"))):
            words = read_words(texts)
            paths = batch.column("paths").slice(at, len(texts))
            owners = np.repeat(np.arange(len(texts)), paths.value_lengths().to_numpy())
            spans = paths.flatten()
            count = spans.field("windows").to_numpy()
            first = np.repeat(words.bounds[owners] + spans.field("start").to_numpy(), count)
            starts = first + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
            window, check = _double(words, starts, starts + WINDOW)
            owners = np.repeat(owners, count)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").slice(at, len(texts)).take(pa.array(owners)),
                "start": pa.array(starts - words.bounds[owners], pa.int32()), "window": window, "check": check,
            })


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Word runs (doc_id, start, windows) whose every window of 50 words also starts in a document of a smaller doc_id.

    Runs may overlap. Words are counted from 0; a run covers windows + 49 words.
    """
    texts = docs.select("doc_id", "text")
    paths = texts.mapInArrow(_find_paths, "doc_id long, start int, windows int, name long, path long, check long")
    shared = paths.groupBy("name").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("name")
    paths = paths.join(shared, "name").checkpoint()
    merged = paths.groupBy("path", "check").agg(F.min("doc_id").alias("first_id"), F.first("name").alias("name")).checkpoint()
    branching = merged.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name", F.lit(True).alias("branches"))
    placed = paths.drop("name").join(merged.join(branching, "name", "left"), ["path", "check"])
    placed = placed.where("doc_id > first_id OR branches").select("doc_id", "start", "windows", (F.col("doc_id") > F.col("first_id")).alias("copied")).checkpoint()

    whole = placed.where("copied").select("doc_id", "start", "windows")
    listed = placed.where("NOT copied").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("paths"))
    windows = compress_texts(texts).join(listed, "doc_id").mapInArrow(_find_windows, "doc_id long, start int, window long, check long")
    earliest = windows.groupBy("window", "check").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last")).where("first_id < last").drop("last")
    single = windows.join(earliest, ["window", "check"]).where("doc_id > first_id").select("doc_id", "start", F.lit(1).alias("windows"))
    return whole.unionByName(single)


def _covered(spans: list[dict] | None) -> list[tuple[int, int]]:
    """The spans as disjoint word runs [start, end) in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["start"] + s["windows"] + WINDOW - 1) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _with_spans(docs: DataFrame) -> DataFrame:
    """docs with compressed texts and, as last column, the repeated spans of each."""
    key, name = unused(docs, "span_id"), unused(docs, "spans")
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias(key)).agg(F.collect_list(F.struct("start", "windows")).alias(name))
    return compress_texts(docs).join(spans, F.col("doc_id") == F.col(key), "left").drop(key)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(decompress_texts(batch.column("text")), batch.column(batch.num_columns - 1)):
            words = (text.as_py() or "").encode().split()
            runs = _covered(spans.as_py())
            total = len(words)
            for start, end in reversed(runs):
                del words[start:end]
            rows.append((total, total - len(words), hashlib.sha256(b" ".join(words)).hexdigest()))
        total, removed, digests = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())})


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many repeated passages cover, and the SHA-256 of the rest joined by single spaces.

    Null, empty and short texts lose nothing. Rows of one doc_id are taken for
    copies of one document and never repeat each other.
    """
    return _with_spans(docs.select("doc_id", "text")).mapInArrow(_digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, runs in zip(texts, spans):
        runs = _covered(runs.as_py())
        if not runs:
            out.append(text.as_py())
            continue
        data = text.as_py().encode()
        places = [(m.start(), m.end()) for m in _WORD.finditer(data)]
        kept, at = [], 0
        for start, end in runs:
            kept.append(data[at : places[start][0]])
            at = places[end][0] if end < len(places) else len(data)
        out.append(b"".join([*kept, data[at:]]).decode())
    return pa.array(out, texts.type)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """docs without the passages an earlier document has; white space between kept words stays, and so do emptied documents.

    ``n_chars``, where docs has it, is counted anew for the texts that changed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _cut(decompress_texts(batch.column("text")), batch.column(batch.num_columns - 1))
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    marked = _with_spans(docs)
    schema = StructType([StructField("text", StringType()) if f.name == "text" else f for f in marked.schema])
    out = marked.mapInArrow(cut, schema)
    if "n_chars" in docs.columns:
        recounted = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col(marked.columns[-1]).isNull(), F.col("n_chars")).otherwise(recounted))
    return out.select(docs.columns)
