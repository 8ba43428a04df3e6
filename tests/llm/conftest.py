"""Reduce shuffle partitions to speed up the corpus tests, which run many small jobs."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(setting):
    setting("spark.sql.shuffle.partitions", 3)
