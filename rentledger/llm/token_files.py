"""Read and write a corpus as Huffman-encoded token ids, using one code fitted to the whole corpus.

A folder contains two Parquet tables, so Spark's commit protocol protects it from executor loss:

- ``documents``: ``doc_id``, ``start``, ``n_tokens``, ``bits`` and ``checkpoints``. Reading the
  files in filename order yields the documents in ascending id order.
- ``code``: one row with each id's code length and the number of ids per block, which is all that
  ``huffman.CanonicalCode`` needs. It is written last, so its presence marks the folder as complete.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, xxhash64

from rentledger.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_binary,
    to_list_array,
)
from rentledger.llm.huffman import CanonicalCode, EncodedRuns, compute_code_lengths
from rentledger.llm.tasks import (
    make_batched_udf,
    share,
    split_batches,
    sum_vectors,
    whole_text,
)
from rentledger.llm.tokenizer import ID_TYPE, DocumentEncoder
from rentledger.operators.ordered import running_total, sort_with_window_columns
from rentledger.sources.scratch import materialized

MAX_CODE_BITS = 20
IDS_PER_BLOCK = 256

_STORAGE_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, bits binary, checkpoints array<bigint>"
_ENCODED_TYPE = pa.struct({"bits": pa.binary(), "checkpoints": pa.list_(pa.int64())})


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_code_bits: int = MAX_CODE_BITS,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new folder.

    A null or empty text produces only ``end_id``. Null ids sort first, and documents with duplicate
    ids are all written, ordered by text hash. Texts are tokenized once, in their input partitions;
    only the encoded bits are shuffled. Texts are never truncated, other columns are ignored, and
    empty input produces a folder that reads back empty.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder(tokenizer_file, end_id, compact=True)
    text = whole_text(text_column)
    tokenized = docs.select(
        col(id_column).cast("bigint").alias("doc_id"),
        xxhash64(text).alias("content"),
        monotonically_increasing_id().alias("stored"),
        make_batched_udf(spark, encoder.encode, pa.binary())(text).alias("ids"),
    ).withColumn("n_tokens", expr(f"length(ids) DIV {encoder.dtype.itemsize}"))

    with materialized(spark, tokenized, compression="zstd") as tokens:
        count_fn = functools.partial(_count_ids, encoder.dtype, encoder.size)
        code_lengths = compute_code_lengths(
            sum_vectors(tokens.select("ids"), count_fn, encoder.size), max_code_bits
        )
        encode_fn = functools.partial(
            _encode, CanonicalCode(code_lengths, ids_per_block), encoder.dtype
        )
        encoded = tokens.withColumn(
            "coded", make_batched_udf(spark, encode_fn, _ENCODED_TYPE, 2**19)("ids")
        ).drop("ids")
        sort_columns = ["doc_id", "content", "stored"]
        sorted_df = sort_with_window_columns(
            encoded, {"through": running_total("n_tokens")}, sort_columns
        )
        output_df = sorted_df.selectExpr(
            "doc_id", "through - n_tokens AS start", "n_tokens", "coded.*"
        )
        output_df.write.parquet(f"{folder}/documents")
    code_columns = lit(code_lengths.tobytes()).alias("lengths"), lit(
        ids_per_block
    ).alias("block_ids")
    spark.range(1, numPartitions=1).select(*code_columns).write.parquet(
        f"{folder}/code"
    )


def read_token_files(
    spark: SparkSession, folder: str, where: str = "true"
) -> DataFrame:
    """Read and decode the documents into ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all earlier documents, and ``ids`` holds little-endian
    uint32 values. ``where`` is a predicate on the first three columns, applied before decoding.
    """
    code_lengths, ids_per_block = spark.read.parquet(f"{folder}/code").first()
    broadcast_code = share(
        spark, CanonicalCode(np.frombuffer(code_lengths, np.uint8), ids_per_block)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bits", 2**20):
            token_counts = batch["n_tokens"].to_numpy()
            encoded = EncodedRuns(
                *from_binary(batch["bits"]), *from_lists(batch["checkpoints"])
            )
            ids = broadcast_code.value.decode(encoded, token_counts).astype(
                ID_TYPE, copy=False
            )
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", to_binary(ids, lengths_to_offsets(token_counts))
            )

    encoded_df = (
        spark.read.schema(_STORAGE_SCHEMA).parquet(f"{folder}/documents").filter(where)
    )
    return encoded_df.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _count_ids(
    dtype: np.dtype, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in split_batches(batches, "ids"):
        yield np.bincount(from_binary(batch["ids"], dtype)[0], minlength=size)


def _encode(code: CanonicalCode, dtype: np.dtype, ids: pa.Array) -> pa.Array:
    encoded = code.encode(*from_binary(ids, dtype))
    bits = to_binary(encoded.content, encoded.offsets)
    checkpoints = to_list_array(encoded.checkpoints, encoded.checkpoint_offsets)
    return pa.StructArray.from_arrays([bits, checkpoints], fields=list(_ENCODED_TYPE))
