"""Small column expressions shared by the corpus jobs that run on Spark's own functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def unused(docs: DataFrame, name: str) -> str:
    """name, with as many underscores before it as it takes to differ from all columns of docs."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def let(value: Column, body) -> Column:
    """body(value), with value computed once a row however often body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters outside ASCII white space."""
    return F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """text with A-Z in lower case and all other characters unchanged."""
    return F.translate(text, _UPPER, _UPPER.lower())


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of text are among these."""
    return F.length(text) - F.length(F.translate(text, characters, ""))
