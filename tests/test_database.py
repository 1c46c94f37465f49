"""Tests for JDBC jobs, using Derby, which ships with Spark and runs in memory in the test JVM."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from rentledger.errors import ConfigurationError, PublishError
from rentledger.plans.analytics import build_analytics_models, dre_mensal
from rentledger.plans.warehouse import deploy_warehouse
from rentledger.reports.statements import dre_trends
from rentledger.sources.database import Database
from tests.support import format_rows


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=4)


def test_settings_are_read_from_environment_and_omitted_from_repr():
    # The host and credentials are dummy values.
    settings = {
        "HOST": "db.example",
        "NAME": "books",
        "USER": "someone",
        "PASSWORD": "not-a-secret",
    }
    database = Database.from_environment(
        {f"RENTLEDGER_DB_{k}": v for k, v in settings.items()}
    )
    assert database.url == "jdbc:postgresql://db.example:5432/books?sslmode=require"
    assert database.credentials == {"user": "someone", "password": "not-a-secret"}
    assert not any(value in repr(database) for value in settings.values())
    with pytest.raises(ConfigurationError):
        Database.from_environment({})


def test_duplicate_write_raises_and_preserves_existing_table(
    spark, database, monkeypatch
):
    database.replace(spark.range(2), "analytics", "numbers")
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, *args, **kwargs):
        original_jdbc(writer, *args, **kwargs)
        original_jdbc(writer, *args, mode="append", **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    with pytest.raises(PublishError):
        database.replace(spark.range(5), "analytics", "numbers")
    assert format_rows(database.read_small(spark, "analytics.numbers")) == ["0", "1"]
