"""Tables for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """A stored test table by folder and name."""
    return lambda folder, name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))
