"""Groups of word forms that differ by one letter, such as typing errors and their words.

The vocabulary is an acceptor: a graph whose paths spell its words, minimised so
that equal endings are stored once. Composing it with a transducer that edits
one letter, and with itself again, accepts exactly the pairs of words one edit apart.

The pairs are enumerated per initial state. Two words one edit apart agree before
the edit and after it, so they share their first half or their last half. All
words with the same half begin the composition in the same state and make one
partition. A partition with very many words is split again: its words
must also share half of what is left. So no partition grows with the vocabulary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.vocabulary import count_runs, run_table

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form is the usual one if it is so many times as frequent.
DOMINANT = 5
#: Words in a partition. One that can't be split has one free letter, or two in longer words: at most 90 + 90 * 90 words.
MOST_WORDS = 20_000
#: Counted words that a task holds before it passes them on.
HELD = 1_000_000

_WORDS = run_table(range(0xC0, 0x100))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def passed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    held: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            # Every character outside Latin-1 becomes a question mark, which ends a word like the character itself.
            for word, n in count_runs(text.as_py().encode("latin-1", "replace"), _WORDS).items():
                if len(word) >= LEAST_LETTERS:
                    held[word] += n
            if len(held) > HELD:
                yield passed_on()
                held.clear()
    yield passed_on()


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences in all texts, for words of at least 6 letters that occur 5 times or more.

    A word is a run of letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case. Null texts have no words.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _acceptor(words: list[str]) -> list[tuple[bool, dict[str, int]]]:
    """States (final, arcs) of the minimal acceptor of sorted, distinct words; the last one is the initial state."""
    states: list[tuple[bool, dict[str, int]]] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, {}]]
    before = ""

    def close(depth: int) -> None:
        """States beyond depth get no more arcs: replace each by an equal one, if there is one."""
        while len(path) > depth + 1:
            final, arcs = path.pop()
            at = known.setdefault((final, tuple(arcs.items())), len(states))
            if at == len(states):
                states.append((final, arcs))
            path[-1][1][before[len(path) - 1]] = at

    for word in words:
        shared = len(commonprefix((before, word)))
        close(shared)
        path += [[False, {}] for _ in word[shared:]]
        path[-1][0] = True
        before = word
    close(0)
    return [*states, tuple(path[0])]


def _common(states: list, p: int, q: int, not_first: str = "") -> Iterator[str]:
    """Strings that lead from both p and q to a final state and don't begin with ``not_first``."""
    stack = [(p, q, "")]
    while stack:
        p, q, text = stack.pop()
        (final_p, arcs_p), (final_q, arcs_q) = states[p], states[q]
        if final_p and final_q:
            yield text
        if len(arcs_p) > len(arcs_q):
            arcs_p, arcs_q = arcs_q, arcs_p
        stack += [(to, arcs_q[x], text + x) for x, to in arcs_p.items() if x in arcs_q and (text or x != not_first)]


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """Every pair of the sorted, distinct words that differs by one inserted, deleted or replaced letter, once."""
    states = _acceptor(words)
    stack = [(len(states) - 1, "")]
    while stack:
        at, before = stack.pop()
        arcs = list(states[at][1].items())
        for k, (x, to) in enumerate(arcs):
            # Of equal letters in a row, only the last one is deleted.
            for rest in _common(states, to, at, not_first=x):
                yield before + x + rest, before + rest
            for y, other in arcs[:k]:
                for rest in _common(states, to, other):
                    yield before + x + rest, before + y + rest
        stack += [(to, before + x) for x, to in arcs]


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words in rows sorted by partition and word."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("length", "head", "tail", "start", "end", "word"))))
    found: list[tuple[str, str]] = []
    for (length, head, tail, start, end), members in groupby(rows, key=lambda row: row[:5]):
        middles = [row[5][head : len(row[5]) - tail] for row in members]
        if len(middles) > 1:
            # Pairs of two longer words belong to the partitions of their own length.
            shorter = length - head - tail
            found += [(start + a + end, start + b + end) for a, b in one_edit_pairs(middles) if min(len(a), len(b)) == shorter]
        if len(found) > 100_000:
            yield _pairs_batch(found)
            found = []
    yield _pairs_batch(found)


def _pairs_batch(found: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], names=["a", "b"])


_PARTITION = ["length", "head", "tail", "start", "end"]


def _halves(words: DataFrame) -> DataFrame:
    """Each word in the partitions in which it shares half of its free middle too.

    length is that of the shorter word of a pair; head and tail are the numbers of
    letters shared at both ends, start and end these letters.
    """
    free = F.col("length") - F.col("head") - F.col("tail")
    half = F.floor(free / 2).cast("int")
    ends = F.explode(F.array(
        F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail")),
        F.struct(F.col("head").alias("head"), (F.col("tail") + free - half).alias("tail")),
    ))
    split = words.select("word", "length", ends.alias("x")).select("word", "length", "x.head", "x.tail")
    end = F.substring("word", F.length("word") - F.col("tail") + 1, F.col("tail"))
    return split.select("word", "length", "head", "tail", F.substring("word", F.lit(1), F.col("head")).alias("start"), end.alias("end"))


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """Every pair (a, b) of the distinct words that differs by one letter, once."""
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    left = _halves(words.select("word", lengths, F.lit(0).alias("head"), F.lit(0).alias("tail"))).checkpoint()
    ready = []
    while True:
        large = left.groupBy(*_PARTITION).count().where((F.col("count") > most_words) & (F.col("length") - F.col("head") - F.col("tail") > 1)).drop("count").checkpoint()
        if large.isEmpty():
            ready.append(left)
            break
        ready.append(left.join(large, _PARTITION, "left_anti"))
        left = _halves(left.join(large, _PARTITION, "left_semi")).checkpoint()
    found = [part.repartition(*_PARTITION).sortWithinPartitions(*_PARTITION, "word").mapInArrow(_compose, "a string, b string") for part in ready]
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last form reached from it. Each join doubles the steps taken; forms get ever more frequent, so there are no circles."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """The usual form of every word of counts (word, n).

    Near words differ by exactly one inserted, deleted or replaced letter. A
    word's form is its most frequent near word (of equal ones, the first in
    code-point order) if that one is at least five times as frequent, else null.
    Returns word, form, root (the last word reached by following forms; the word
    itself without one), n, n_near (near words, 0 if none) and form_n. No words,
    no rows.
    """
    counts = counts.checkpoint()
    pairs = near_words(counts.select("word"), most_words).checkpoint()
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))
    known = both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = known.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = F.col("n") * DOMINANT <= -F.col("best.less")
    formed = counts.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
