"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that query plans match those for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
