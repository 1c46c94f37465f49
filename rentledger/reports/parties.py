"""Party reports: person labels, supplier and client entity resolution, and related parties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from rentledger.functions.money import total
from rentledger.functions.text import normalize_name
from rentledger.operators.graph import build_group_edges, with_component
from rentledger.operators.joins import find_hot_keys, salted_lookup
from rentledger.operators.ordered import row_number, with_window_columns
from rentledger.operators.similarity import find_typo_edges
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.tables import LEASES, PAYABLES, PEOPLE, SALES

# Display label for each role.
ROLE_LABELS = {
    "cliente": "Cliente",
    "consultor": "Consultor",
    "gerente": "Gerente",
    "socio": "Sócio",
}


def label_people(spark: SparkSession, source: Source) -> DataFrame:
    """Build a pseudonymised person dimension, labelled by role and number (e.g. ``Cliente 12``)."""
    people = Erp(spark, source)[PEOPLE].select("id_pessoa", "tipo")
    label_map = map_from_arrays(lit(list(ROLE_LABELS)), lit(list(ROLE_LABELS.values())))
    label = concat(
        try_element_at(label_map, "tipo"), lit(" "), col("numero").cast("string")
    )
    numbered = with_window_columns(
        people, {"numero": row_number()}, ["id_pessoa"], ["tipo"]
    )
    return numbered.withColumn("rotulo", label)


def supplier_name_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each normalised supplier name with its total spend and supplier group.

    Names connected transitively by single typos are treated as one supplier, whose ``grupo`` is
    its lowest payable ID.
    """
    spend_aggs = [F.min("node").alias("node"), total("valor").alias("valor")]
    names = materialize(
        Erp(spark, source)[PAYABLES]
        .withColumnRenamed("id_titulo", "node")
        .groupBy("fornecedor")
        .agg(count("*").alias("titulos"), *spend_aggs)
        .withColumn("nome_normal", normalize_name("fornecedor"))
        .filter(col("nome_normal") != "")
        .groupBy("nome_normal")
        .agg(F.sum("titulos").alias("titulos"), *spend_aggs)
    )
    names = with_component(names, "node", find_typo_edges(names, "node", "nome_normal"))
    suppliers = (
        names.groupBy("component")
        .agg(*spend_aggs)
        .toDF("component", "grupo", "valor_grupo")
    )
    return salted_lookup(names, suppliers, "component", salt="node").select(
        "nome_normal", "titulos", "valor", "grupo", "valor_grupo"
    )


def related_party_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group clients into connected components, linked by the properties they rented or bought.

    Each property is represented by its lowest client ID, so the graph has only client nodes.
    """
    client_properties = materialize(
        _union_deal_parties(Erp(spark, source))
        .select("id_cliente", "id_imovel")
        .distinct()
    )
    by_representative = (
        client_properties.groupBy("id_imovel")
        .agg(F.min("id_cliente").alias("id_cliente"))
        .groupBy("id_cliente")
    )
    clients = (
        client_properties.select("id_cliente")
        .distinct()
        .join(by_representative.count(), "id_cliente", "left")
    )
    edges = build_group_edges(client_properties, "id_cliente", ["id_imovel"])
    clients = with_component(clients, "id_cliente", edges)
    groups = clients.groupBy("component").agg(
        F.min("id_cliente").alias("grupo"),
        count("*").alias("clientes"),
        F.sum("count").alias("imoveis"),
    )
    return salted_lookup(clients, groups, "component", salt="id_cliente").select(
        "id_cliente", "grupo", "clientes", "imoveis"
    )


def resolve_duplicate_people(spark: SparkSession, source: Source) -> DataFrame:
    """Map each client record to its surviving record after deduplication.

    A name match alone is not enough, since different people often share a name. Two records are
    merged only if their names differ by at most one typo and they have deals on the same property.
    The oldest record survives, and ``registros`` counts the records merged into it. Two columns
    support manual review: ``homonimos`` counts the other clients with an identical normalised name
    after merging, and ``a_rever`` flags clients who share only an agent with a similarly named one.
    """
    erp = Erp(spark, source)
    clients = materialize(
        erp[PEOPLE]
        .filter(col("tipo") == "cliente")
        .select("id_pessoa", "criado_em", normalize_name("nome").alias("nome_normal"))
    )
    has_name = col("nome_normal") != ""
    property_edges = _link_similar_names(
        clients.filter(has_name), _union_deal_parties(erp), "id_pessoa", "id_imovel"
    )
    clients = with_component(clients, "id_pessoa", property_edges)
    agent_edges = _link_similar_names(
        clients.filter(has_name), _union_deal_parties(erp), "component", "id_consultor"
    )
    endpoints = agent_edges.filter("a <> b").select(
        explode(array("a", "b")).alias("component")
    )
    review_flags = endpoints.distinct().withColumn("a_rever", lit(True))

    survivors = clients.groupBy("component").agg(
        F.min(struct("criado_em", "id_pessoa"))["id_pessoa"].alias("id_sobrevivente"),
        count("*").alias("registros"),
    )
    survivors = survivors.join(review_flags, "component", "left")
    name_counts = clients.groupBy("nome_normal").agg(
        count_distinct("component").alias("bearers")
    )
    hot_keys = find_hot_keys(clients, "nome_normal", "component")
    clients = salted_lookup(
        clients, name_counts, "nome_normal", salt="id_pessoa", hot=hot_keys
    )
    return salted_lookup(
        clients, survivors, "component", salt="id_pessoa", hot=hot_keys
    ).select(
        "id_pessoa",
        "nome_normal",
        "id_sobrevivente",
        (col("id_pessoa") != col("id_sobrevivente")).alias("duplicado"),
        "registros",
        when(has_name, col("bearers") - 1).otherwise(0).alias("homonimos"),
        isnotnull("a_rever").alias("a_rever"),
    )


def _link_similar_names(
    clients: DataFrame, deals: DataFrame, node_col: str, blocking_key: str
) -> DataFrame:
    """Build edges between clients within one typo by name whose deals share ``blocking_key``."""
    client_keys = (
        deals.select(col("id_cliente").alias("id_pessoa"), blocking_key)
        .dropna()
        .distinct()
    )
    joined = salted_lookup(
        materialize(client_keys), clients, "id_pessoa", salt=blocking_key
    )
    candidates = materialize(joined.select(node_col, blocking_key, "nome_normal"))
    distinct_names = candidates.groupBy(blocking_key, "nome_normal").agg(
        F.min(node_col).alias(node_col)
    )
    return build_group_edges(candidates, node_col, [blocking_key, "nome_normal"]).union(
        find_typo_edges(distinct_names, node_col, "nome_normal", within=[blocking_key])
    )


def _union_deal_parties(erp: Erp) -> DataFrame:
    """Return the client, property and agent IDs of all leases and sales."""
    leases, sales = (
        df.select("id_cliente", "id_imovel", "id_consultor")
        for df in erp.read(LEASES, SALES)
    )
    return leases.union(sales)
