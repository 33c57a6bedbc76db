"""Line-first cleaning: bad lines go first, then the documents that lose too much with them.

A line fails when no sentence ends in it or goes on in the next line, when most
of it is a navigation bar, when it is full of symbols, or when it is a short stock phrase of web pages. Everything is
built from Spark's own functions, one row per document and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.expressions import SPACE, let, words_of

SYMBOL = "[#*$%&|<>]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20
MOST_LOST = 50
MOST_SYMBOLS = 5

SENTENCE_END = r"""[.!?:;…。！？।॥؟۔]["'”’»)\]]*(?:\s|$)"""
#: The next line goes on with the sentence: it begins with a small letter, or one of a script without capitals.
GOES_ON = r"^\s*[\p{Ll}\p{Lo}]"
SEPARATOR = r"(?:^|\s)[|›»•·](?=\s|$)"
QUOTED = "«([^«»]*)»"
#: What stands between two separators of a navigation bar: up to three words.
ENTRY = r"^\s*+\S++(?:\s++\S++){0,2}\s*+$"
MOST_NAVIGATION = 50
STOCK_LENGTH = 300
STOCK_PHRASE = r"(?i)\b(?:all rights reserved|privacy policy|terms of (?:use|service)|accept (?:all )?cookies|enable javascript|skip to (?:main )?content|sign up for our newsletter)\b"


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window that the text has twice or more."""
    def covered(prints: Column) -> Column:
        placed = F.sort_array(F.transform(prints, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = lambda all_: F.filter(all_, lambda x, i: F.coalesce((x["h"] == F.get(all_, i + 1)["h"]), F.lit(False)) | F.coalesce((i > 0) & (x["h"] == F.get(all_, i - 1)["h"]), F.lit(False)))
        places = F.sort_array(F.transform(let(placed, twice), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        step = lambda seen, at: F.struct((seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last"))
        return F.aggregate(places, start, step, lambda seen: seen["n"])

    prints = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    prints = F.slice(prints, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))
    return let(prints, lambda p: F.when(F.size(F.array_distinct(p)) == F.size(p), F.lit(0)).otherwise(covered(p)))


def _navigation(line: Column) -> Column:
    """Whether most of the line is short entries between separators. Splitting copes with any number of entries, which one pattern for a whole bar does not."""
    def mostly_entries(parts: Column) -> Column:
        entries = F.length(F.array_join(F.filter(parts, lambda x: x.rlike(ENTRY)), ""))
        return (F.size(parts) > 2) & (entries * 100 > F.length(F.array_join(parts, "")) * MOST_NAVIGATION)

    return line.rlike(SEPARATOR) & let(F.split(F.regexp_replace(line, QUOTED, "$1"), SEPARATOR), mostly_entries)


def _passes(line: Column, following: Column) -> Column:
    """Cheap tests come first; each later one only sees the lines that need it."""
    sentence = line.rlike(SENTENCE_END) | F.coalesce(following.rlike(GOES_ON), F.lit(False))
    stock = (F.length(line) <= STOCK_LENGTH) & line.rlike(STOCK_PHRASE)
    symbols = F.regexp_count(line, F.lit(SYMBOL)) * 100 > F.length(line) * MOST_SYMBOLS
    return sentence & ~_navigation(line) & ~stock & ~symbols


def clean_lines(docs: DataFrame) -> DataFrame:
    """Per document: its measures, the verdict and the text of the lines that pass.

    A document fails the base rules with fewer than 10 words or with over 20 % of
    its words in repeated five-word windows. Of the others, those are kept that
    lose at most half of their characters with the failed lines. Null and empty
    texts have no words and fail. Windows are compared by 64-bit hashes within
    one text. Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and clean_text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    by_word = let(words_of(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(SPACE.replace("[", "[^", 1)))
    by_line = let(lines, lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.length(F.array_join(x, "")).alias("chars"),
        F.filter(x, lambda line, i: _passes(line, F.get(x, i + 1))).alias("good"),
    ))
    found = texts.select("doc_id", by_word.alias("w"), by_line.alias("l"), F.regexp_count("text", F.lit(SYMBOL)).alias("n_symbols"))
    failed = (F.col("w.n_words") < LEAST_WORDS) | (F.col("w.n_repeat_words") * 100 > F.col("w.n_words") * MOST_REPEATED)
    lost = F.col("l.chars") - F.length(F.array_join("l.good", ""))
    number = lambda name, alias: F.col(name).cast("long").alias(alias)
    return found.select(
        "doc_id", number("w.n_words", "n_words"), number("w.word_chars", "word_chars"), number("n_symbols", "n_symbols"),
        number("l.n_dup_lines", "n_dup_lines"), number("w.n_repeat_words", "n_repeat_words"), failed.alias("base_failed"),
        (~failed & (lost * 100 <= F.col("l.chars") * MOST_LOST)).alias("kept"), F.array_join("l.good", "\n").alias("clean_text"),
    )
