"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every training text adds its 1- to 3-character n-grams to a table of counts per
language and hash bucket. The table has a fixed number of buckets, so its size
follows the number of languages, never the number of documents. Scoring looks up
the log-probabilities of all n-grams of a batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.expressions import unused
from tallyspark.llm.words import groups

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
SLICE_CHARS = 1 << 18
REJECT_BELOW = 0.5


@dataclass
class LanguageModel:
    """Log-probability of each bucket (rows) in each language (columns), and of each language."""

    languages: list[str]
    log_grams: np.ndarray
    log_priors: np.ndarray


def _characters(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of the lower-cased texts and the text each belongs to, in slices.

    Slices of one text overlap by two characters so that no n-gram is lost.
    """
    joined, owners, size = [], [], 0
    for i, text in enumerate(texts.to_pylist()):
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        for at in range(0, len(codes), SLICE_CHARS):
            part = codes[max(0, at - 2) : at + SLICE_CHARS]
            joined.append(part)
            owners.append(np.full(len(part), i, dtype=np.int32))
            size += len(part)
            if size >= SLICE_CHARS:
                yield np.concatenate(joined), np.concatenate(owners)
                joined, owners, size = [], [], 0
    if joined:
        yield np.concatenate(joined), np.concatenate(owners)


def _buckets(codes: np.ndarray, owners: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash bucket and text of every n-gram, one order after the other."""
    gram = np.zeros(len(codes), dtype=np.uint32)
    for n in ORDERS:
        gram = gram[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :] * np.uint32(0x9E3779B1) + np.uint32(n)
        mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        same = owners[: len(gram)] == owners[n - 1 :]
        yield (mixed >> np.uint32(16))[same].astype(np.int64), owners[: len(gram)][same]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task: (language, bucket, n); bucket -1 counts the documents."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for at, texts in groups(batch.column("text")):
            langs = batch.column("lang").slice(at, len(texts)).to_pylist()
            names = sorted(set(langs))
            number = np.array([names.index(x) for x in langs])
            for name in names:
                counts.setdefault(name, np.zeros(BUCKETS + 1, dtype=np.int64))[-1] += langs.count(name)
            for codes, owners in _characters(texts):
                for bucket, owner in _buckets(codes, owners):
                    found = np.bincount(number[owner] * BUCKETS + bucket, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                    for name, row in zip(names, found):
                        counts[name][:-1] += row
    for name, row in counts.items():
        at = np.flatnonzero(row)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "bucket": pa.array(np.where(at == BUCKETS, -1, at), pa.int32()), "n": pa.array(row[at], pa.int64())})


def train(docs: DataFrame) -> LanguageModel:
    """Fit the model to every row of docs (text, lang) that has both.

    Only sums per language and bucket reach the driver: at most 65,537 numbers a language.
    """
    labelled = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sums = labelled.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[sums["bucket"].to_numpy(), [languages.index(x) for x in sums["lang"]]] = sums["n"].to_numpy()
    grams = table[:-1] + 0.5
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), np.log(np.maximum(table[-1], 1) / max(table[-1].sum(), 1)))


def predict(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred and score, the probability the model gives that language.

    Null texts, texts without a letter and all texts of an untrained model get
    ``und`` and 0. Ties go to the language that sorts first. Columns of docs
    that bear the names of the results are replaced.
    """
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [], []
            for _, texts in groups(batch.column("text")):
                letters = np.array([any(map(str.isalpha, x)) for x in texts.to_pylist()])
                if not known.languages:
                    letters[:] = False
                totals = np.tile(known.log_priors, (len(texts), 1))
                for codes, owners in _characters(texts) if known.languages else ():
                    for bucket, owner in _buckets(codes, owners):
                        if len(owner):
                            first = np.flatnonzero(np.diff(owner, prepend=-1))
                            totals[owner[first]] += np.add.reduceat(known.log_grams[bucket], first, axis=0, dtype=np.float64)
                best = totals.argmax(axis=1) if known.languages else np.zeros(len(texts), dtype=int)
                sure = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1) if known.languages else np.zeros(len(texts))
                names += [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
                scores += list(np.where(letters, sure, 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(score, f"{_columns(docs)}lang_pred string, score double")


def _columns(docs: DataFrame) -> str:
    return "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in docs.schema)


def held_out() -> F.Column:
    """True for the quarter of documents, chosen by id, that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_of_documents(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    model = train(docs.where(~held_out()))
    rows = docs.select("doc_id", "text", held_out().alias("held_out"))
    return predict(docs.sparkSession, rows, model).select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language the model recognises with at least even odds, columns unchanged."""
    model = train(docs.where(~held_out()))
    names = {c: unused(docs, c) if c.lower() in ("lang_pred", "score") else c for c in docs.columns}
    tagged = predict(docs.sparkSession, docs.withColumnsRenamed(names), model)
    kept = tagged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= REJECT_BELOW))
    return kept.select(*[F.col(name).alias(c) for c, name in names.items()])
