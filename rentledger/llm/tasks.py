"""Helpers for running Python on executors: size-bounded Arrow batches and model broadcasts."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from rentledger.functions import ColumnOrName, as_column
from rentledger.sources.files import Location
from rentledger.sources.scratch import new_scratch_path

MAX_BATCH_BYTES = 2**21
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def whole_text(text: ColumnOrName) -> Column:
    """Sanitize text for Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the bytes per Arrow batch, unless the session already sets a limit.

    This trades some speed for memory, as an executor holds several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a model and ship the code it needs. The caller must bound the model's size.

    Each worker deserializes it once, so lazily built state is reused across that worker's tasks.
    """
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors. No-op if it was submitted as an archive."""
    package = files("rentledger")
    if not isinstance(package, Path):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    zip_location = Location(spark, f"{new_scratch_path(spark)}.zip")
    zip_location.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.uri)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. A larger row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            int(ends.searchsorted(ends[start] - sizes[start] + limit, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(
    values: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(values).to_numpy(), max_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], max_bytes):
            yield batch[row_slice]


def make_batched_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Build a UDF calling ``batch_fn`` on non-null strings or bytes, ``max_bytes`` at a time."""
    broadcast_fn = share(spark, batch_fn)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_bytes(values, max_bytes):
                yield broadcast_fn.value(values[row_slice])

    return arrow_udf(apply_in_slices, from_arrow_type(return_type))


def sum_vectors(
    df: DataFrame,
    vector_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``vector_fn`` yields for the batches of ``df``.

    Each task computes a partial sum, and a shuffle by index merges them, so the driver collects
    only one vector.
    """
    broadcast_fn = share(df.sparkSession, vector_fn)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for vector in broadcast_fn.value(batches):
            total += vector
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "amount": total[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, amount double")
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return total
