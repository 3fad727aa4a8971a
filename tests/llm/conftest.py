"""Spark session fixture tuned for small test corpora."""

import pytest


@pytest.fixture(scope="package")
def spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
