import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def workers_find_the_library(spark):
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


@pytest.fixture()
def documents(spark):
    """Makes a table of documents, with an extra column whose name operators also use."""

    def make(texts, langs=None, sources=None):
        rows = [(i, t, (langs or [None] * len(texts))[i], (sources or [None] * len(texts))[i], None if t is None else len(t), "kept") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string").repartition(3)

    return make
