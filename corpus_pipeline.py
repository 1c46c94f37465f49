"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, mask, pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory that also holds
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
and empty input produces empty output.

The first stage fills the executor heaps, so later stages that run Python limit the Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rentledger.llm.decontamination import drop_contaminated
from rentledger.llm.pii import redact_personal_data
from rentledger.llm.quality import drop_low_quality
from rentledger.llm.queries import (
    fit_weights_from_labels,
    read_table,
    pack_training_documents,
)
from rentledger.llm.simhash import drop_near_duplicates
from rentledger.llm.tasks import limit_arrow_batch_size
from rentledger.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or classified as low quality."""
    return drop_low_quality(
        docs, fit_weights_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id from each group of exact and near duplicates."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``. All rows are kept."""
    limit_arrow_batch_size(spark)
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning each chunk with its ids and position in a sequence."""
    limit_arrow_batch_size(spark)
    return pack_training_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
