"""A self-contained warehouse, independent of its source and of the application that deployed it.

The target stores the raw tables and the view definitions in a single release. Opening the
warehouse registers both in the calling session's catalog, so no metastore is needed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rentledger.errors import SourceError
from rentledger.functions.money import MONEY, or_zero, total
from rentledger.operators.joins import union_all
from rentledger.plans.journal import write_snapshot
from rentledger.plans.steps import get_accounting_view_sql, define_views
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp, Source
from rentledger.sources.literals import create_literal_df
from rentledger.sources.store import Store
from rentledger.sources.tables import ERP_TABLES, LEASES, PAYABLES, RECEIVABLES

RAW, MODELS = "erp", "analytics"
DEFINITIONS = "definicoes"

_MODEL_VIEWS = {
    **{
        f"stg_{t.name}": f"SELECT * FROM {{{t.name}}}"
        for t in (RECEIVABLES, PAYABLES, LEASES)
    },
    "mart_dre_mensal": "SELECT * FROM {dre_mensal}",
}


def deploy_warehouse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    database: str = RAW,
    models_database: str = MODELS,
) -> DataFrame:
    """Copy the ERP into a warehouse without validation and define ledger, staging and mart views.

    Each table is extracted once, and all relations are replaced atomically. Returns the column
    count, row count and monetary total of each relation, as read from the deployed warehouse.
    """
    erp = Erp(spark, source, every_file=True)
    store = Store(spark, target)
    snapshots = zip(ERP_TABLES, erp.read(*ERP_TABLES), strict=True)
    run_in_parallel(
        spark,
        *(partial(write_snapshot, erp, store, *snapshot) for snapshot in snapshots),
    )
    views_by_layer = {RAW: get_accounting_view_sql(store), MODELS: _MODEL_VIEWS}
    views = [
        (layer, *view)
        for layer, layer_views in views_by_layer.items()
        for view in layer_views.items()
    ]
    schema = "ordem int, esquema string, relacao string, consulta string"
    store.replace(
        DEFINITIONS,
        create_literal_df(spark, [(i, *v) for i, v in enumerate(views)], schema),
    )
    store.publish()

    relations = open_warehouse(spark, store.folder, database, models_database)
    return union_all(
        _summarize_relation(spark.table(view), *key) for key, view in relations.items()
    )


def open_warehouse(
    spark: SparkSession, target: str, database: str = RAW, models_database: str = MODELS
) -> dict[tuple[str, str], str]:
    """Register a deployed warehouse in this session; return its views by (layer, relation)."""
    store = Store(spark, target)
    if DEFINITIONS not in store:
        raise SourceError(f"no warehouse was deployed to {store.folder}")
    database_by_layer = {RAW: database, MODELS: models_database}
    definitions = sorted(store.read(DEFINITIONS).collect())
    derived_views = [
        (database_by_layer[view.esquema], view.relacao, view.consulta)
        for view in definitions
    ]
    layer_by_relation = {view.relacao: view.esquema for view in definitions}
    views = define_views(store, database, ERP_TABLES, derived_views)
    return {
        (layer_by_relation.get(name, RAW), name): view for name, view in views.items()
    }


def _summarize_relation(df: DataFrame, layer: str, name: str) -> DataFrame:
    amount_cols = [
        f.name
        for f in df.schema
        if f.dataType == MONEY or f.name == "resultado_liquido"
    ]
    return df.agg(
        lit(layer).alias("esquema"),
        lit(name).alias("relacao"),
        lit(len(df.columns)).alias("colunas"),
        count("*").alias("linhas"),
        total(sum(map(or_zero, amount_cols), lit(0))).alias("soma"),
    )
