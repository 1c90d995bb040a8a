import os
import random

import pytest


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text) with columns that clash with names used inside the operators."""

    def make(rows):
        schema = "doc_id long, text string, id string, node long, length string"
        return spark.createDataFrame([(i, text, "x", None, "y") for i, text in rows], schema)

    return make
