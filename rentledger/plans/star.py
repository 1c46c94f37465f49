"""Star schema of the ledger for self-service BI tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    month,
    quarter,
    sequence,
    unix_date,
    weekday,
    when,
    year,
)

from rentledger.operators.joins import broadcast_or_salted_lookup, lookup_all
from rentledger.operators.ledger import union_titles, is_receivable
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp, Source
from rentledger.sources.literals import create_literal_df
from rentledger.sources.scratch import materialize
from rentledger.sources.store import Store
from rentledger.sources.tables import (
    ACCOUNTS,
    LEASES,
    PAYABLES,
    PEOPLE,
    PROPERTIES,
    RECEIVABLES,
    SALES,
)

FACT_TABLE = "fato_lancamento"
DAY_DIMENSION = "dim_dia"
ACCOUNT_DIMENSION = "dim_conta"
PERSON_DIMENSION = "dim_pessoa"
PROPERTY_DIMENSION = "dim_imovel"

# Dimension keys equal the source ids. The unknown member has no id, so it uses this sentinel key.
UNKNOWN_KEY = -(2**63)


def build_ledger_star(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish a ledger fact table with date, account, person and property dimensions.

    Each entry is attributed to the agent of its lease or sale. Null or unmatched person, property
    and agent references map to the unknown member, so dimension joins never drop facts. All five
    tables are replaced atomically. Returns the facts joined to their dimension attributes.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    erp.read(RECEIVABLES, PAYABLES, ACCOUNTS, PEOPLE, PROPERTIES, LEASES, SALES)
    builders = {
        FACT_TABLE: lambda: _build_fact_table(erp),
        DAY_DIMENSION: lambda: _build_date_dimension(
            union_titles(erp[RECEIVABLES], erp[PAYABLES])
        ),
        ACCOUNT_DIMENSION: lambda: erp[ACCOUNTS],
        PERSON_DIMENSION: lambda: _build_dimension(erp[PEOPLE], "chave_pessoa"),
        PROPERTY_DIMENSION: lambda: _build_dimension(erp[PROPERTIES], "chave_imovel"),
    }
    run_in_parallel(
        spark,
        *(partial(lambda t: store.replace(t, builders[t]()), t) for t in builders),
    )
    store.publish()
    return read_denormalized_ledger(store)


def read_denormalized_ledger(store: Store) -> DataFrame:
    """Read the fact table and join it to its dimensions."""
    facts = store.read(FACT_TABLE)
    people = store.read(PERSON_DIMENSION)
    dimensions = (
        store.read(DAY_DIMENSION).selectExpr(
            "dia AS data_lancamento", "ano", "trimestre"
        ),
        store.read(ACCOUNT_DIMENSION).select("id_conta", "codigo"),
        people.selectExpr("chave_pessoa", "id_pessoa", "tipo AS tipo_pessoa"),
        store.read(PROPERTY_DIMENSION).selectExpr(
            "chave_imovel", "id_imovel", "tipo AS tipo_imovel"
        ),
        people.selectExpr(
            "chave_pessoa AS chave_consultor", "id_pessoa AS id_consultor"
        ),
    )
    date_dim, account_dim, *entity_dims = dimensions
    receivables = lookup_all(
        facts.filter(is_receivable()), entity_dims, salt="id_titulo"
    )
    # Payables have no person, property or agent, so they only join to the unknown members.
    payables = facts.filter(~is_receivable())
    for dim in entity_dims:
        join_key = dim.columns[0]
        payables = payables.join(
            broadcast(dim.filter(col(join_key) == UNKNOWN_KEY)), join_key
        )
    # A broadcast table takes much less memory with an integer key than with a date.
    date_key = unix_date("data_lancamento").alias("day")
    denormalized = receivables.unionByName(payables).select("*", date_key)
    fact_keys = facts.select(date_key, "id_conta")
    for dim in (date_dim.select(date_key, "ano", "trimestre"), account_dim):
        denormalized = broadcast_or_salted_lookup(
            denormalized, dim, dim.columns[0], salt="id_titulo", like=fact_keys
        )
    attribute_cols = [name for dim in dimensions[1:] for name in dim.columns[1:]]
    return denormalized.select(
        "origem_sistema", "id_titulo", *date_dim.columns, "valor", *attribute_cols
    )


def _build_fact_table(erp: Erp) -> DataFrame:
    def resolve_dimension_key(
        df: DataFrame, role: str, key_overrides: DataFrame, salt: str, like: DataFrame
    ) -> DataFrame:
        id_col, key_col = f"id_{role}", f"chave_{role}"
        df = broadcast_or_salted_lookup(
            df,
            key_overrides.toDF(id_col, key_col),
            id_col,
            "left",
            salt=salt,
            like=like,
        )
        return df.withColumn(key_col, coalesce(key_col, id_col)).drop(id_col)

    deals = (
        erp[LEASES]
        .select(lit("aluguel"), "id_contrato", "id_consultor")
        .union(erp[SALES].select(lit("comissao_venda"), "id_venda", "id_consultor"))
        .toDF("origem", "id_referencia", "id_consultor")
    )
    referenced_person_ids = (
        erp[RECEIVABLES].select("id_pessoa").union(deals.select("id_consultor"))
    )
    person_overrides = _find_missing_or_duplicate_ids(
        referenced_person_ids, erp[PEOPLE]
    )
    property_overrides = _find_missing_or_duplicate_ids(
        erp[RECEIVABLES].select("id_imovel"), erp[PROPERTIES]
    )
    deal_agents = resolve_dimension_key(
        deals, "consultor", person_overrides, salt="id_referencia", like=deals
    )

    receivables = erp[RECEIVABLES].withColumn("origem_sistema", lit("AR"))
    for role, key_overrides in (
        ("pessoa", person_overrides),
        ("imovel", property_overrides),
    ):
        receivables = resolve_dimension_key(
            receivables, role, key_overrides, salt="id_titulo", like=erp[RECEIVABLES]
        )
    join_keys = ["origem", "id_referencia"]
    receivables = broadcast_or_salted_lookup(
        receivables,
        deal_agents,
        join_keys,
        "left",
        salt="id_titulo",
        like=erp[RECEIVABLES],
    )
    payables = erp[PAYABLES].withColumns(
        {"origem_sistema": lit("AP"), "valor": -col("valor")}
    )
    titles = receivables.unionByName(payables, allowMissingColumns=True)
    matched_titles = broadcast_or_salted_lookup(
        titles, erp[ACCOUNTS], "id_conta", "left_semi", salt="id_titulo"
    )
    foreign_keys = "chave_pessoa", "chave_imovel", "chave_consultor"
    return matched_titles.select(
        "origem_sistema",
        "id_titulo",
        col("data_emissao").alias("data_lancamento"),
        "id_conta",
        *(coalesce(key, lit(UNKNOWN_KEY)).alias(key) for key in foreign_keys),
        "origem",
        "status",
        "valor",
    )


def _find_missing_or_duplicate_ids(
    referenced_ids: DataFrame, dim: DataFrame
) -> DataFrame:
    """Return key overrides for ids that are missing from the dimension or duplicated in it.

    A missing id maps to the unknown key, and a duplicate id appears once per dimension row. Any
    other id is its own key and needs no lookup, so the result is empty for data that satisfies the
    ERP constraints, regardless of its size.
    """
    dim_ids = dim.select(col(dim.columns[0]).alias("id"), lit(True).alias("member"))
    key = when(col("members") == 0, UNKNOWN_KEY).otherwise(col("id"))
    repeat_count = greatest(col("members").cast("int"), lit(1))
    return materialize(
        dim_ids.unionByName(referenced_ids.toDF("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(count("member").alias("members"))
        .filter("id IS NOT NULL AND members != 1")
        .select("id", explode(array_repeat(key, repeat_count)).alias("key"))
    )


def _build_dimension(df: DataFrame, key_col: str) -> DataFrame:
    schema = f"{key_col} bigint, tipo string"
    unknown_member = create_literal_df(
        df.sparkSession, [(UNKNOWN_KEY, "desconhecido")], schema
    )
    keyed_df = df.select(col(df.columns[0]).alias(key_col), "*")
    return keyed_df.unionByName(unknown_member, allowMissingColumns=True)


def _build_date_dimension(titles: DataFrame) -> DataFrame:
    date_range = titles.agg(
        sequence(F.min("data_emissao"), F.max("data_emissao")).alias("days")
    )
    return date_range.select(explode("days").alias("dia")).withColumns(
        {
            "ano": year("dia"),
            "trimestre": quarter("dia"),
            "mes": month("dia"),
            "dia_da_semana": weekday("dia") + 1,
        }
    )
