"""Queries that run each operator on a full corpus table and report one row per document.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Reports use counts and checksums instead of texts and ids, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rentledger.llm.decontamination import find_benchmark_overlap
from rentledger.llm.deobfuscation import fit_deobfuscator
from rentledger.llm.extraction import (
    extract_main_text,
    fit_block_classifier,
    build_training_sample,
)
from rentledger.llm.language import fit_language_models, identify_language
from rentledger.llm.packing import pack_documents
from rentledger.llm.pii import find_personal_data
from rentledger.llm.quality import fit_quality_weights, score_quality
from rentledger.llm.rows import filter_by_keys
from rentledger.llm.segmentation import PieceVocabulary
from rentledger.llm.sharding import write_shuffled_shards
from rentledger.llm.simhash import find_near_duplicate_groups
from rentledger.llm.token_files import read_token_files, write_token_files
from rentledger.llm.tokenizer import get_vocabulary_path
from rentledger.llm.toxicity import fit_toxicity_model, score_toxicity
from rentledger.sources.scratch import new_scratch_path

NUM_SHARDS = 16
TOXICITY_THRESHOLD = 0.3
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def fit_weights_from_labels(docs: DataFrame, labels: DataFrame) -> list[int]:
    """Fit quality weights by comparing the documents labelled high quality with all of ``docs``."""
    high_quality_ids = labels.filter("quality = 1 AND doc_id IS NOT NULL").select(
        "doc_id"
    )
    return fit_quality_weights(
        filter_by_keys(docs, docs["doc_id"], high_quality_ids), docs
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's length and repetition metrics, quality score and filter result."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(docs, fit_weights_from_labels(docs, labels))
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "log_ratio")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(docs, labels.filter(~held_out), fit_deobfuscator(docs))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as encoded token files, then decode them and return a summary."""
    docs = read_table(spark, folder, "documents")
    path = new_scratch_path(spark)
    write_token_files(docs, path, get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    return (
        read_token_files(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write shuffled shards with equal row counts and return each document's shard and slot."""
    docs = read_table(spark, folder, "documents")
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    return write_shuffled_shards(docs, new_scratch_path(spark), NUM_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with its checksum."""
    chunks = pack_documents(docs, get_vocabulary_path("word_bpe_49k.json"), end_id=2)
    checksum = crc32("ids").alias("ids_crc32")
    layout_columns = "doc_tokens", "sequence_id", "offset"
    return chunks.select("doc_id", "start", "length", checksum, *layout_columns, "ids")


def packing_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_training_documents(read_table(spark, folder, "documents")).drop("ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    classifier = fit_block_classifier(build_training_sample(spark))
    extracted = extract_main_text(read_table(spark, folder, "pages"), classifier)
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    vocabulary = PieceVocabulary.from_rank_file(
        get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    predictions = identify_language(
        docs, fit_language_models(docs.filter(~held_out), vocabulary)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id string's CRC32 modulo ``of`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
