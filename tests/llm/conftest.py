"""Small document tables, made up for the tests."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Turns texts into a documents table; ids are their places, and extra columns bear names the jobs use themselves."""

    def build(texts, langs=None):
        rows = [(k, t, langs[k] if langs else None, "a", len(t or ""), 1, "x", "y") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component long, lang_pred string, hash string").repartition(3)

    return build
