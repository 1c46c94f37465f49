"""Jobs that keep leases, sales and property statuses up to date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rentledger.functions.dates import within
from rentledger.functions.draws import DEFAULT_SEED
from rentledger.operators import portfolio
from rentledger.operators.screening import validate_notices, validate_proposals
from rentledger.period import OPEN_YEAR, RETAINED_YEARS, Period
from rentledger.plans.journal import Journal, read_source_journal, write_snapshot
from rentledger.plans.steps import write_accepted_and_quarantined
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.store import Store
from rentledger.sources.tables import (
    LEASES,
    NOTICES,
    PEOPLE,
    PROPERTIES,
    PROPOSALS,
    RENEWALS,
    SALES,
)


def run_lease_lifecycle(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
) -> DataFrame:
    """Create requested leases, apply renewals and then cancellations, and update property statuses.

    Both snapshots and the quarantine tables are published atomically. Returns all leases; new ones
    include the id of their originating proposal.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    proposals, notices = run_in_parallel(
        spark,
        lambda: ingest_proposals(erp, store, "locacao"),
        lambda: ingest_notices(erp, store),
    )
    leases = write_lease_snapshot(erp, store, proposals, notices)
    write_property_snapshot(erp, store, leases, erp[SALES], period)
    store.publish()
    return leases.drop("criado_em")


def originate_leases(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append an active lease at list rent for each valid proposal on an available property.

    Returns the new leases, with ids assigned in proposal order.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    requested_leases = portfolio.build_leases(ingest_proposals(erp, store, "locacao"))
    new_leases = Journal(erp, store, LEASES, ["id_proposta"]).enter(requested_leases)
    store.publish()
    return new_leases.select("id_proposta", *LEASES.columns).drop("criado_em")


def record_sales(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append a sale at list price for each valid proposal on an unsold property, and mark it sold.

    Returns the new sales, with ids assigned in proposal order.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    sales = append_sales(erp, store, ingest_proposals(erp, store, "venda"))
    write_snapshot(erp, store, PROPERTIES, portfolio.mark_sold(erp[PROPERTIES], sales))
    store.publish()
    return sales.select("id_proposta", *SALES.columns).drop("criado_em")


def propose_renewals(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
    per_month: int = portfolio.RENEWALS_PER_MONTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each month's expiring leases and append a twelve-month renewal for each one sampled.

    Months are sampled independently, so a lease can be selected twice. It is still extended only
    once, because both renewals have the same end date. A rerun keeps a month's existing sample.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    leases, _ = erp.read(LEASES, RENEWALS)
    sampled = materialize(portfolio.sample_renewals(leases, period, per_month, seed))
    journal = Journal(erp, store, RENEWALS, ["mes", "ordem"])
    proposed = journal.enter(sampled, within("mes", period))
    store.publish()
    return proposed.select(sampled.columns)


def apply_renewals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a lease snapshot with the new end date of each renewed lease.

    Returns all leases, with the previous end date in ``data_fim_anterior``.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    renewed = portfolio.renew(*erp.read(LEASES, RENEWALS)).drop("renovado_em")
    leases = write_snapshot(erp, store, LEASES, renewed)
    store.publish()
    return leases


def cancel_leases(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write a lease snapshot in which active leases with a valid notice are cancelled.

    Returns all leases; ``alterado`` flags those cancelled by this run.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    notices = ingest_notices(erp, store)
    leases = write_snapshot(
        erp, store, LEASES, portfolio.apply_cancellations(erp[LEASES], notices)
    )
    store.publish()
    return leases


def property_status(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    period: Period = OPEN_YEAR,
) -> DataFrame:
    """Write a property snapshot with statuses derived from the recorded sales and leases.

    Returns all properties, with the previous status in ``status_anterior``.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    leases, sales, _ = erp.read(LEASES, SALES, PROPERTIES)
    properties = write_property_snapshot(erp, store, leases, sales, period)
    store.publish()
    return properties.drop("criado_em")


def cascade_delete_leases(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    before: date = RETAINED_YEARS.start,
) -> DataFrame:
    """Delete leases that ended before the ``before`` date, and publish leases and renewals.

    Deletes cascade to a lease's renewals. Returns the key and end date of each remaining row.
    """
    erp = Erp(spark, source)
    store = Store(spark, target)
    retained_leases, retained_renewals = portfolio.purge_ended_leases(
        *erp.read(LEASES, RENEWALS), before
    )
    leases, renewals = run_in_parallel(
        spark,
        lambda: write_snapshot(erp, store, LEASES, retained_leases),
        lambda: write_snapshot(erp, store, RENEWALS, retained_renewals),
    )
    store.publish()
    return (
        leases.select(lit(LEASES.name), "id_contrato", "id_contrato", "data_fim")
        .toDF("tabela", "id", "id_contrato", "data_fim")
        .union(
            renewals.select(
                lit(RENEWALS.name), RENEWALS.key, "id_contrato", "nova_data_fim"
            )
        )
    )


def ingest_proposals(erp: Erp, store: Store, deal_type: str | None = None) -> DataFrame:
    """Return the valid proposals and quarantine the rest, optionally for one ``deal_type`` only.

    Proposals already in the source's journals are skipped rather than accepted or quarantined,
    because their own lease or sale has since made the property unavailable.
    """
    proposals, people, properties = erp.read(PROPOSALS, PEOPLE, PROPERTIES)
    if deal_type:
        proposals = proposals.filter(col("negocio") == deal_type)
    validated = validate_proposals(proposals, people, properties)
    for source_journal in (
        read_source_journal(erp, table) for table in (LEASES, SALES)
    ):
        if source_journal is not None:
            validated = validated.join(source_journal, "id_proposta", "left_anti")
    return write_accepted_and_quarantined(
        store,
        f"{PROPOSALS.name}_{deal_type}" if deal_type else PROPOSALS.name,
        validated,
    )


def ingest_notices(erp: Erp, store: Store) -> DataFrame:
    """Return the valid cancellation notices and quarantine the rest."""
    notices, leases = erp.read(NOTICES, LEASES)
    return write_accepted_and_quarantined(
        store, NOTICES.name, validate_notices(notices, leases)
    )


def append_sales(erp: Erp, store: Store, proposals: DataFrame) -> DataFrame:
    """Append a sale for each accepted sale proposal not yet recorded; return the full journal."""
    return Journal(erp, store, SALES, ["id_proposta"]).enter(
        portfolio.build_sales(proposals)
    )


def write_lease_snapshot(
    erp: Erp, store: Store, proposals: DataFrame, notices: DataFrame
) -> DataFrame:
    """Write the existing leases with renewals and then cancellations applied, and append new ones.

    Renewals and notices refer to existing leases. They are applied first so that an orphaned one
    cannot affect a new lease that happens to be assigned the id it references.
    """
    updated_leases = portfolio.apply_cancellations(
        portfolio.renew(*erp.read(LEASES, RENEWALS)), notices
    )
    null_proposal_id = lit(None).cast("long").alias("id_proposta")
    write_snapshot(
        erp, store, LEASES, updated_leases.select(*LEASES.columns, null_proposal_id)
    )
    Journal(erp, store, LEASES, ["id_proposta"]).enter(
        portfolio.build_leases(proposals)
    )
    return store.read(LEASES.name)


def write_property_snapshot(
    erp: Erp, store: Store, leases: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Write a property snapshot with statuses updated from the leases and then from the sales."""
    properties = erp[PROPERTIES].withColumn("status_anterior", col("status"))
    properties = portfolio.update_rental_status(properties, leases, period)
    return write_snapshot(
        erp, store, PROPERTIES, portfolio.mark_sold(properties, sales)
    )
