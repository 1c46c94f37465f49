"""Seeded sampling and scenario reports. Output is deterministic for a given seed and input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from rentledger.functions.draws import DEFAULT_SEED, seeded_hash
from rentledger.operators.joins import find_hot_keys, salted_lookup
from rentledger.operators.months import explode_period_months
from rentledger.operators.portfolio import select_agent_ids, is_active
from rentledger.operators.postings import ON_TIME_SHARE, planned_payment_date
from rentledger.operators.sampling import sample_from_pool, sample_n
from rentledger.operators.screening import ELIGIBLE_PROPERTY_STATUSES, deduplicate_feed
from rentledger.period import OPEN_YEAR, Period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.tables import LEASES, PEOPLE, PROPERTIES, PROPOSALS, RECEIVABLES


def sample_active_leases(
    spark: SparkSession, source: Source, *, n: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` distinct active leases (all if there are fewer), numbered in sample order."""
    active_leases = Erp(spark, source)[LEASES].filter(is_active())
    return sample_n(
        active_leases,
        n,
        seeded_hash(seed, "lease sample", "id_contrato"),
        ["id_contrato"],
    ).select(
        col("ordem").cast("int"),
        "id_contrato",
        "id_imovel",
        "data_inicio",
        "data_fim",
        "valor_aluguel",
    )


def assign_agents(
    spark: SparkSession, source: Source, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each proposal's agent, assigning a random one if its agent ID is null or invalid."""
    proposals, people = Erp(spark, source).read(PROPOSALS, PEOPLE)
    agents = select_agent_ids(people)
    deduplicated = deduplicate_feed(proposals.select("id_proposta", "id_consultor"))
    valid_agents = agents.withColumn("real", col("id_consultor"))
    hot_keys = find_hot_keys(proposals, "id_consultor")
    joined = salted_lookup(
        deduplicated,
        valid_agents,
        "id_consultor",
        "left",
        salt="id_proposta",
        hot=hot_keys,
    )
    sample_hash = seeded_hash(seed, "agent", "id_proposta")
    return sample_from_pool(
        joined.drop("id_consultor"), agents, "id_consultor", sample_hash
    ).select(
        "id_proposta",
        coalesce("real", "id_consultor").alias("id_consultor"),
        col("real").isNull().alias("sorteado"),
    )


def offer_properties_to_agents(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = OPEN_YEAR,
    per_month: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``per_month`` distinct sellable properties independently for each agent and month."""
    people, properties = Erp(spark, source).read(PEOPLE, PROPERTIES)
    sellable = properties.filter(
        col("status").isin(*ELIGIBLE_PROPERTY_STATUSES["venda"])
    )
    offers = sample_from_pool(
        explode_period_months(select_agent_ids(people), period),
        sellable.select("id_imovel", "valor_venda"),
        "id_imovel",
        seeded_hash(seed, "offer", "id_consultor", "mes"),
        picks=per_month,
    )
    return offers.filter(col("id_imovel").isNotNull()).select(
        "mes", "id_consultor", "ordem", "id_imovel", "valor_venda"
    )


def project_payment_dates(
    spark: SparkSession,
    source: Source,
    *,
    on_time: float = ON_TIME_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate collections: each rent receivable is paid in its issue month or one month late."""
    projected_date = planned_payment_date(
        "data_emissao", seeded_hash(seed, "collection", "id_titulo"), on_time
    )
    rent_receivables = Erp(spark, source)[RECEIVABLES].filter(
        col("origem") == "aluguel"
    )
    return rent_receivables.select(
        "id_titulo", "data_emissao", "valor", projected_date.alias("data_prevista")
    )
