"""Working tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

They cut lineage and outlive any executor. Being Parquet, they also give the planner true sizes
and let later steps read only the columns they need.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rentledger.errors import ConfigurationError
from rentledger.sources.files import TemporaryFolder


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_application_folder(spark, Path(tempfile.gettempdir()).as_uri())


def new_target_path(spark: SparkSession) -> str:
    """Return a unique output path for a job with no explicit target. It is not cleaned up."""
    return f"{get_scratch_folder(spark)}/rentledger-target-{uuid.uuid4().hex}"


@functools.cache
def _create_application_folder(spark: SparkSession, parent: str) -> str:
    folder = TemporaryFolder(spark, parent)
    folder.remove_at_exit()
    return folder.uri


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch folder that is deleted when the application exits."""
    return f"{_create_application_folder(spark, get_scratch_folder(spark))}/{uuid.uuid4().hex}"


def _write_and_read(
    spark: SparkSession, rows: DataFrame, path: str, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is deleted when the application exits."""
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_scratch_path(spark))


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, **options: str
) -> Iterator[DataFrame]:
    """Yield a scratch table bound to ``spark`` and deleted on context exit, for long-running jobs."""
    folder = TemporaryFolder(spark, get_scratch_folder(spark))
    try:
        yield _write_and_read(spark, rows, f"{folder.uri}/rows", **options)
    finally:
        folder.remove()
