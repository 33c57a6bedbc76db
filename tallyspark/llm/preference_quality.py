"""Document quality learned from preferences: which of two texts is the better one.

Each text is described by shares that don't depend on its language or length,
such as capitals, symbols and repeated word runs. In the Bradley-Terry model a
text of score a is preferred to one of score b with probability
1 / (1 + exp(b - a)). The score is a weighted sum of the features, so the model is
a logistic regression on feature differences, without a constant.

Such scores only rank texts. The line between good and bad is the quantile of the
labelled texts' scores that separates them best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import SLICE_BYTES, groups, read_words

#: Labelled texts to learn from, and pairs of a good and a bad one.
MOST_LABELLED = 20_000
PAIRS = 200_000
#: Scores from here on mean a good text.
GOOD_FROM = 0.3
RIDGE = 1e-3
QUANTILES = 1000

#: Kinds of bytes that are counted, by their characters. All others outside ASCII are letters.
KINDS = {
    "capital": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small": "abcdefghijklmnopqrstuvwxyz",
    "digit": "0123456789",
    "stop": ".,;:",
    "call": "!?",
    "bar": "|",
    "symbol": "#*$%&<>@^~_=+{}[]\\/",
    "line": "\n",
}
_KIND_OF = np.full(256, len(KINDS), dtype=np.int64)
for _k, _characters in enumerate(KINDS.values()):
    _KIND_OF[list(_characters.encode())] = _k
_KIND_OF[128:] = list(KINDS).index("small")
RUN_LENGTHS = (1, 3, 8)
#: A text with fewer words or runs is measured as if it had so many, as a few signs or one repeated line say little there.
LEAST_WORDS = 20
LEAST_RUNS = 50
FEATURES = [*(k for k in KINDS if k != "small"), "letters a word", *(f"repeated runs of {k}" for k in RUN_LENGTHS), "doubled words"]


def _kinds(texts: pa.Array) -> np.ndarray:
    """How many bytes of each kind each text has, read in slices."""
    size = len(KINDS) + 1
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    counts = np.zeros(len(texts) * size, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    for at in range(int(offsets[0]), int(offsets[-1]), SLICE_BYTES):
        to = min(at + SLICE_BYTES, int(offsets[-1]))
        owners = np.repeat(np.arange(len(texts)), np.diff(np.clip(offsets, at, to)))
        counts += np.bincount(owners * size + _KIND_OF[data[at:to]], minlength=len(counts))
    return counts.reshape(-1, size)


def _repeated(prints: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """The share of each text's word runs that it had before."""
    order = np.lexsort((prints, owners))
    prints, owners = prints[order], owners[order]
    again = (prints[1:] == prints[:-1]) & (owners[1:] == owners[:-1])
    return np.bincount(owners[1:][again], minlength=texts) / np.maximum(np.bincount(owners, minlength=texts), LEAST_RUNS)


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text of a column without nulls; all are 0 for a text without words."""
    words = read_words(texts)
    n = np.maximum(words.counts, LEAST_WORDS)
    counts = dict(zip(KINDS, _kinds(texts).T))
    letters = counts["capital"] + counts["small"]
    shares = [counts["capital"] / np.maximum(letters, LEAST_RUNS), *(np.minimum(counts[k] / n, 4) for k in KINDS if k not in ("capital", "small")), np.minimum(letters / np.maximum(words.counts, 1), 20)]
    runs = [_repeated(*words.grams(k), len(texts)) for k in RUN_LENGTHS]
    owners = words.owners()
    doubled = owners[1:][(words.prints[1:] == words.prints[:-1]) & (owners[1:] == owners[:-1])]
    return np.where(words.counts[:, None] > 0, np.stack([*shares, *runs, np.bincount(doubled, minlength=len(texts)) / n], axis=1), 0.0)


@dataclass
class Preferences:
    """weights and shift give score = 1 / (1 + exp(-(features * weights + shift)))."""

    weights: np.ndarray
    shift: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.shift, -30, 30)))


def learn(rows: np.ndarray, good: np.ndarray, pairs: int = PAIRS) -> Preferences:
    """Fits the model to pairs of a good and a bad text, by Newton's method, and finds the separating quantile.

    With texts of one kind only there is nothing to compare: every text then
    scores the share of good ones (one half without any text).
    """
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
        return Preferences(np.zeros(len(FEATURES)), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(11)
    spread = rows.std(axis=0)
    scale = np.where(spread > 0, 1 / np.maximum(spread, 1e-9), 0.0)
    apart = (rows[rng.choice(better, pairs)] - rows[rng.choice(worse, pairs)]) * scale
    weights = np.zeros(len(FEATURES))
    for _ in range(25):
        wrong = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
        slope = apart.T @ wrong / pairs - RIDGE * weights
        bend = (apart * (wrong * (1 - wrong))[:, None]).T @ apart / pairs + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    weights *= scale
    scores = rows @ weights
    lines = np.unique(np.quantile(scores, np.linspace(0, 1, QUANTILES + 1)))
    lines = (lines[1:] + lines[:-1]) / 2 if len(lines) > 1 else lines
    above = scores[None, :] >= lines[:, None]
    right = above[:, good].mean(axis=1) + (~above[:, ~good]).mean(axis=1)
    line = lines[int(np.argmax(right))]
    return Preferences(weights, float(np.log(GOOD_FROM / (1 - GOOD_FROM)) - line))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in groups(batch.column("text")):
            rows = features(texts)
            yield pa.RecordBatch.from_arrays([batch.column("good").slice(at, len(texts)), pa.array(rows.tolist(), pa.list_(pa.float64()))], names=["good", "features"])


def learn_from_labels(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Preferences:
    """The model for labels (doc_id, quality), from at most ``most`` labelled documents, chosen by a hash of their id."""
    known = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") > 0).alias("good")).dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = docs.select("doc_id", "text").join(chosen, "doc_id").select("good", "text").mapInArrow(_describe, "good boolean, features array<double>").toArrow()
    rows = np.array(found["features"].to_pylist(), dtype=np.float64).reshape(-1, len(FEATURES))
    order = np.lexsort(rows.T)
    return learn(rows[order], found["good"].to_numpy(zero_copy_only=False).astype(bool)[order])


def quality_scores(docs: DataFrame, model: Preferences) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.3 on) of every document; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in groups(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), pa.array(model.score(features(texts)))], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def judge_documents(docs: DataFrame, labels: DataFrame, held_out: int = 5) -> DataFrame:
    """Quality of every document, by a model that has not seen the labels of one document in ``held_out``.

    A document is held out if that number divides the crc32 of its doc_id as text.
    Returns doc_id, held_out, score and predicted. Labels of unknown documents
    and without a quality are left out.
    """
    out = F.crc32(F.col("doc_id").cast("string")) % held_out == 0
    model = learn_from_labels(docs, labels.where(~out))
    return quality_scores(docs, model).select("doc_id", F.coalesce(out, F.lit(False)).alias("held_out"), "score", "predicted")
