"""Apply accepted CDC changes to receivables in event-time order rather than arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rentledger.operators.joins import union_all
from rentledger.operators.ordered import lead_struct, row_number, with_window_columns
from rentledger.sources.scratch import materialize
from rentledger.sources.tables import CHANGES, RECEIVABLES

VERSION_COLUMNS = ("ocorrido_em", "id_movimento")
_TRACKED_COLUMNS = (
    "data_emissao",
    "data_vencimento",
    "data_pagamento",
    "valor",
    "status",
)


def is_deletion() -> Column:
    """Return a condition that is true for delete operations."""
    return col("operacao").eqNullSafe("exclusao")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each title. Duplicate changes do not affect the result.

    Uses an aggregate instead of a window so that each task shuffles only one change per title.
    """
    change = struct(*VERSION_COLUMNS, "operacao", *RECEIVABLES.columns[1:])
    return (
        changes.groupBy("id_titulo")
        .agg(F.max(change).alias("c"))
        .select("id_titulo", "c.*")
    )


def as_baseline_changes(receivables: DataFrame) -> DataFrame:
    """Convert stored titles to inserts with a null version, so any real change supersedes them."""
    null_version = (
        lit(None).cast(CHANGES.schema[name].dataType).alias(name)
        for name in VERSION_COLUMNS
    )
    operation = lit("inclusao").alias("operacao")
    return receivables.select(
        "id_titulo", *null_version, operation, *RECEIVABLES.columns[1:]
    )


def filter_newer_changes(
    latest_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Keep the ``latest_changes`` that are newer than every change already applied to their title.

    Applied changes are first filtered to those titles, which needs no shuffle if there are few.
    """
    matched_df = applied_changes.join(
        latest_changes.select("id_titulo"), "id_titulo", "left_semi"
    )
    versions_df = matched_df.select(
        col("id_titulo").alias("title"), struct(*VERSION_COLUMNS).alias("version")
    )
    is_stale = (col("id_titulo") == col("title")) & (
        struct(*VERSION_COLUMNS) <= col("version")
    )
    return latest_changes.join(versions_df, is_stale, "left_anti")


def get_upserted_titles(latest_changes: DataFrame) -> DataFrame:
    """Return the receivables that ``latest_changes`` insert or update."""
    return latest_changes.filter(~is_deletion()).select(RECEIVABLES.columns)


def in_changed_id_range(changes: DataFrame) -> Column:
    """Return a filter for titles whose id is between the minimum and maximum changed id.

    Ids are sequential and changes mostly affect recent titles, so this filter excludes older titles
    from a join and enables file skipping in the scan.
    """
    min_id, max_id = changes.agg(F.min("id_titulo"), F.max("id_titulo")).first()
    return lit(False) if min_id is None else col("id_titulo").between(min_id, max_id)


def merge_changes(receivables: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the receivables. Any change supersedes the stored row."""
    in_range = in_changed_id_range(changes)
    changed_ids = changes.select("id_titulo").distinct()
    return union_all(
        [
            receivables.filter(~in_range | col("id_titulo").isNull()),
            receivables.filter(in_range).join(changed_ids, "id_titulo", "left_anti"),
            get_upserted_titles(get_latest_changes(changes)),
        ]
    )


def build_version_history(receivables: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each changed title, starting from its stored row."""
    changed_ids = changes.select("id_titulo").distinct()
    stored_df = receivables.filter(in_changed_id_range(changes)).join(
        changed_ids, "id_titulo", "left_semi"
    )
    versions_df = changes.unionByName(stored_df, allowMissingColumns=True).select(
        "id_titulo",
        *VERSION_COLUMNS,
        is_deletion().alias("excluido"),
        *(when(~is_deletion(), col(name)).alias(name) for name in _TRACKED_COLUMNS),
    )
    window_functions = {"versao": row_number(), "next": lead_struct("ocorrido_em")}
    return with_window_columns(
        materialize(versions_df), window_functions, VERSION_COLUMNS, ["id_titulo"]
    ).select(
        "id_titulo",
        col("versao").cast("int"),
        "id_movimento",
        col("ocorrido_em").alias("valido_de"),
        col("next.ocorrido_em").alias("valido_ate"),
        "excluido",
        *_TRACKED_COLUMNS,
    )
