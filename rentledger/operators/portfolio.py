"""Snapshot-to-snapshot lifecycle transformations for leases, sales and properties."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from rentledger.functions.dates import month_index, month_start, within
from rentledger.functions.draws import uniform_int, seeded_hash
from rentledger.operators.joins import salted_lookup
from rentledger.operators.months import explode_month_range
from rentledger.operators.sampling import sample_n_per_group
from rentledger.period import Period

LEASE_TERM_MONTHS = 12
RENEWAL_HORIZON_DAYS = 60
RENEWALS_PER_MONTH = 4
RENEWAL_SIGNING_DAYS = 8


def is_active() -> Column:
    """Return whether a lease's status is ``ativo``."""
    return col("status") == "ativo"


def is_billable() -> Column:
    """Return whether a lease is billable: active or cancelled, but never expired."""
    return col("status").isin("ativo", "cancelado")


def select_agent_ids(people: DataFrame) -> DataFrame:
    """Return the id of every agent as ``id_consultor``."""
    return people.filter(col("tipo") == "consultor").selectExpr(
        "id_pessoa AS id_consultor"
    )


def build_leases(
    proposals: DataFrame, term_months: int = LEASE_TERM_MONTHS
) -> DataFrame:
    """Build leases from accepted proposals, at list rent and without lease ids.

    If no end date was requested, the term runs in whole months from the 1st of the start month.
    """
    default_end_date = date_sub(add_months(month_start("data_negocio"), term_months), 1)
    return proposals.filter(col("negocio") == "locacao").select(
        "id_proposta",
        "id_cliente",
        "id_imovel",
        "id_consultor",
        col("data_negocio").alias("data_inicio"),
        coalesce("data_fim", default_end_date).alias("data_fim"),
        "valor_aluguel",
        col("taxa").alias("taxa_administracao"),
    )


def build_sales(proposals: DataFrame) -> DataFrame:
    """Build sales from accepted proposals, at list price and without sale ids."""
    return proposals.filter(col("negocio") == "venda").select(
        "id_proposta",
        "id_imovel",
        "id_cliente",
        "id_consultor",
        col("data_negocio").alias("data_venda"),
        "valor_venda",
        col("taxa").alias("percentual_comissao"),
    )


def explode_lease_months(leases: DataFrame, period: Period) -> DataFrame:
    """Return one row per lease and month (``mes``) of the period it overlaps by at least a day."""
    overlaps_period = (col("data_inicio") <= period.end) & (
        col("data_fim") >= period.start
    )
    return explode_month_range(
        leases.filter(overlaps_period),
        greatest(month_index("data_inicio"), month_index(period.start)),
        least(month_index("data_fim"), month_index(period.end)),
    )


def find_expiring_leases(
    leases: DataFrame, period: Period, horizon_days: int
) -> DataFrame:
    """Return, per month (``mes``), the active leases ending within ``horizon_days`` of its 1st."""
    max_end_date = period.months[-1] + timedelta(days=horizon_days)
    month_before_horizon = month_index(date_sub("data_fim", horizon_days + 1))
    return explode_month_range(
        leases.filter(
            is_active() & col("data_fim").between(period.start, max_end_date)
        ),
        greatest(month_before_horizon + 1, month_index(period.start)),
        least(month_index("data_fim"), month_index(period.end)),
    )


def sample_renewals(
    leases: DataFrame, period: Period, per_month: int, seed: int
) -> DataFrame:
    """Generate one-term renewals for up to ``per_month`` of each month's expiring leases."""
    candidates = find_expiring_leases(leases, period, RENEWAL_HORIZON_DAYS)
    key_cols = ("mes", "id_contrato")
    sampled = sample_n_per_group(
        candidates,
        ["mes"],
        per_month,
        seeded_hash(seed, "renewal", *key_cols),
        ["id_contrato"],
    )
    day_offset = uniform_int(
        seeded_hash(seed, "renewal day", *key_cols), RENEWAL_SIGNING_DAYS
    ).cast("int")
    return sampled.select(
        "mes",
        "ordem",
        "id_contrato",
        date_add("mes", day_offset).alias("data_renovacao"),
        add_months("data_fim", LEASE_TERM_MONTHS).alias("nova_data_fim"),
    )


def renew(leases: DataFrame, renewals: DataFrame) -> DataFrame:
    """Set each renewed lease's end date to the latest end date among its renewals.

    Adds the previous end date as ``data_fim_anterior`` and the earliest renewal date as
    ``renovado_em``.
    """
    renewals_by_lease = renewals.groupBy("id_contrato").agg(
        F.max("nova_data_fim").alias("nova_data_fim"),
        F.min("data_renovacao").alias("renovado_em"),
    )
    return (
        leases.join(renewals_by_lease, "id_contrato", "left")
        .withColumn("data_fim_anterior", col("data_fim"))
        .withColumn("data_fim", coalesce("nova_data_fim", "data_fim"))
        .drop("nova_data_fim")
    )


def apply_cancellations(leases: DataFrame, notices: DataFrame) -> DataFrame:
    """Cancel the active leases that have an accepted notice, and flag them as ``alterado``.

    The end date becomes the earliest notice date, unless the lease already ends sooner.
    """
    earliest_notices = notices.groupBy("id_contrato").agg(
        F.min("data_cancelamento").alias("aviso")
    )
    should_cancel = col("status").eqNullSafe("ativo") & col("aviso").isNotNull()
    updates = {
        "data_fim": when(should_cancel, least("data_fim", "aviso")).otherwise(
            col("data_fim")
        ),
        "status": when(should_cancel, "cancelado").otherwise(col("status")),
        "alterado": should_cancel,
    }
    return (
        leases.join(earliest_notices, "id_contrato", "left")
        .withColumns(updates)
        .drop("aviso")
    )


def update_rental_status(
    properties: DataFrame, leases: DataFrame, period: Period
) -> DataFrame:
    """Mark a property ``alugado`` if any of its leases is active or started in the period.

    A cancelled lease makes it ``disponivel`` instead, even if another lease is active.
    """
    is_cancelled = col("status") == "cancelado"
    relevant_leases = leases.filter(
        is_cancelled | is_active() | within("data_inicio", period)
    )
    new_status = when(bool_or(is_cancelled), "disponivel").otherwise("alugado")
    return _apply_status_updates(
        properties,
        relevant_leases.groupBy("id_imovel").agg(new_status.alias("verdict")),
    )


def mark_sold(properties: DataFrame, sales: DataFrame) -> DataFrame:
    """Mark every property that has a sale as ``vendido``."""
    sold = sales.select("id_imovel").distinct().withColumn("verdict", lit("vendido"))
    return _apply_status_updates(properties, sold)


def purge_ended_leases(
    leases: DataFrame, renewals: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Drop expired or cancelled leases that ended before ``cutoff_date``, and their renewals."""
    should_purge = col("status").isin("encerrado", "cancelado") & (
        col("data_fim") < cutoff_date
    )
    purged_ids = leases.filter(should_purge).select("id_contrato")
    retained_renewals = salted_lookup(
        renewals, purged_ids, "id_contrato", "left_anti", salt="id_renovacao"
    )
    return leases.filter(~should_purge.eqNullSafe(True)), retained_renewals.select(
        renewals.columns
    )


def find_resales(sales: DataFrame) -> DataFrame:
    """Return each pair of consecutive sales of a property that fall in different months.

    ``compra`` and ``revenda`` are structs of date, id and price. Sales without a positive price
    are ignored. Only a month's first and last sale can be in such a pair, so each window partition
    has at most one row per month, however often the property was sold.
    """
    sale = struct("data_venda", "id_venda", "valor_venda")
    property_window = Window.partitionBy("id_imovel").orderBy("month")
    return (
        sales.filter(col("valor_venda") > 0)
        .groupBy("id_imovel", month_index("data_venda").alias("month"))
        .agg(F.min(sale).alias("revenda"), F.max(sale).alias("last"))
        .select(
            "id_imovel", lag("last").over(property_window).alias("compra"), "revenda"
        )
        .filter(col("compra").isNotNull())
    )


def _apply_status_updates(
    properties: DataFrame, status_updates: DataFrame
) -> DataFrame:
    joined = properties.join(status_updates, "id_imovel", "left")
    return joined.withColumn("status", coalesce("verdict", "status")).drop("verdict")
