"""A Spark session and the tables for the text operators' tests. All texts in these tests are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from tillflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="text-tests", conf={"spark.sql.shuffle.partitions": "4"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="text-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in any column, empty and long texts, repeated rows, and extra columns whose names operators use inside."""
    rows = [(1, "The quick brown fox jumps over the lazy dog near the old river bank.", "en", "a"), (2, None, None, None), (3, "", "en", "b"),
            (4, "one two three " * 30_000, "en", "a"), (5, " \n\t\n", None, "b"), (6, "déjà vu à la façade 日本語", "fr", None),
            (6, "déjà vu à la façade 日本語", "fr", None), (None, "a text without an id", "en", "a")]
    return spark.createDataFrame([(*r, "x", 1, "y", 2.0) for r in rows],
                                 "doc_id long, text string, lang string, source string, line string, size int, id string, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
