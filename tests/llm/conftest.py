"""Reduce parallelism: the operators run many small Python stages, and a few partitions suffice."""

import pytest

from tests.builders import session_settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
        yield
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
