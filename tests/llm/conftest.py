"""Fixtures of the text operators' tests."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="text-tests-")
    session = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC").config("spark.checkpoint.dir", scratch).getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders():
    """Data folders: an ordinary one and, where there is one, one with nulls and repeated rows."""
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(f)]


# Made up for the tests: null, empty, repeated and tied rows, marks and personal data.
DOCS = [
    (1, None, None, None), (2, "", "en", "b"), (3, "   \n\t ", "en", None), (4, "one two three four five", "en", "a"),
    (5, "one two three four five", "en", "a"), (5, "one two three four five", "en", "a"), (6, "42 !!! ###", "de", "b"),
    (7, "ONE two three\nthree one two\nthree one two\n" * 40, "en", "c"), (8, "▁x é 日本語 \x00 ok", "fr", "c"),
    (9, "x" * 70_000, "en", "a"), (10, " leading and trailing ", None, "b")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows, with columns whose names the operators use themselves."""
    rows = [(*r, 0, "x", 1, 2, 3) for r in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size int, key int, n int")
