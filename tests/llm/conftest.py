"""Small tables for the corpus operators. All texts here are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words string, starts array<int>, row string, key string, id string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts or (id, text) pairs.

    The other columns are mostly null and have names that operators might use for their own.
    """
    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, "x", None, None, "k", None) for i, t in rows], SCHEMA).repartition(3)

    return build
