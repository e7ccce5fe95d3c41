"""Rows for the tests of training-text operators."""

from __future__ import annotations

import pytest

from clicktally.llm.frames import saved

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table, as files, of (doc_id, text) or whole rows."""

    def make(*rows, schema=DOCUMENT):
        width = schema.count(",") + 1
        return saved(spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema), "test-documents")

    return make
