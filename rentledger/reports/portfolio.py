"""Lease portfolio and agent performance reports.

Leases are aggregated to one row per property and day, or per pair of months, before any window or
explode. Group sizes are therefore bounded by the date range, regardless of the number of leases.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    struct,
    when,
    year,
)

from rentledger.functions.dates import month_index, month_start, within
from rentledger.functions.money import MONEY, TOTAL, or_zero, safe_divide, total
from rentledger.operators.joins import (
    salted_lookup,
    salted_many_to_many_join,
    union_all,
)
from rentledger.operators.months import (
    explode_period_months,
    explode_month_range,
    explode_range,
    build_month_spine,
)
from rentledger.operators.ordered import running_total, with_window_columns
from rentledger.operators.portfolio import (
    RENEWAL_HORIZON_DAYS,
    select_agent_ids,
    find_expiring_leases,
    is_billable,
    explode_lease_months,
    renew,
)
from rentledger.operators.postings import (
    COMMISSION_INSTALLMENTS,
    commission_installment,
    monthly_fee,
)
from rentledger.period import ALL_YEARS, OPEN_YEAR, Period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.tables import LEASES, PEOPLE, PROPERTIES, RENEWALS, SALES


def expiring_leases(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = OPEN_YEAR,
    horizon_days: int = RENEWAL_HORIZON_DAYS,
) -> DataFrame:
    """Return the active leases that end within ``horizon_days`` of the start of each month."""
    return find_expiring_leases(
        Erp(spark, source)[LEASES], period, horizon_days
    ).select(
        "mes",
        "id_contrato",
        "id_cliente",
        "id_consultor",
        "data_fim",
        datediff("data_fim", "mes").alias("dias_restantes"),
    )


def overlapping_leases(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of overlapping leases on the same property, with the overlap dates and length.

    Two leases overlap if and only if one is in effect on the other's start date. Each lease is
    therefore exploded to the start dates it covers for its property and equi-joined on that date,
    so non-overlapping pairs are never generated. Start dates are looked up by year, which limits
    each array to 366 elements.
    """
    leases = _filter_valid_date_ranges(Erp(spark, source))
    start_year = year("data_inicio")
    start_dates = leases.groupBy("id_imovel", start_year.alias("year")).agg(
        collect_set("data_inicio").alias("days")
    )
    last_start_year = lit(leases.agg(F.max(start_year)).first()[0])
    lease_years = explode_range(
        leases, "year", start_year, least(year("data_fim"), last_start_year)
    )

    covered_dates = F.filter(
        "days", lambda day: day.between(col("data_inicio"), col("data_fim"))
    )
    lease_struct = struct("data_inicio", "id_contrato", "data_fim", "id_cliente")
    ongoing_leases = salted_lookup(
        lease_years, start_dates, ["id_imovel", "year"], salt="id_contrato"
    ).select(
        "id_imovel", explode(covered_dates).alias("inicio"), lease_struct.alias("old")
    )
    starting_leases = leases.select(
        "id_imovel", col("data_inicio").alias("inicio"), lease_struct.alias("new")
    )
    overlap_end = least("old.data_fim", "new.data_fim")
    return (
        salted_many_to_many_join(
            ongoing_leases,
            starting_leases,
            ["id_imovel", "inicio"],
            left_salt="old",
            right_salt="new",
        )
        .filter(col("old") < col("new"))
        .select(
            least("old.id_contrato", "new.id_contrato").alias("id_contrato_a"),
            greatest("old.id_contrato", "new.id_contrato").alias("id_contrato_b"),
            "id_imovel",
            "inicio",
            overlap_end.alias("fim"),
            (datediff(overlap_end, "inicio") + 1).alias("dias"),
            (col("old.id_cliente") == col("new.id_cliente")).alias("mesmo_cliente"),
        )
    )


def vacancy_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vacancy period between two leases of a property, with the change in rent."""
    # Bitwise NOT reverses the ID order, so ties on the end date resolve to the lowest ID.
    end_sort_key = struct(
        "data_fim", bitwise_not("id_contrato"), "id_contrato", "valor_aluguel"
    )
    vacant_days = datediff("data_inicio", "before.data_fim") - 1
    return (
        _filter_valid_date_ranges(Erp(spark, source))
        .groupBy("id_imovel", "data_inicio")
        .agg(
            F.max(end_sort_key).alias("longest"),
            F.min(struct("id_contrato", "valor_aluguel")).alias("after"),
        )
        .withColumn("before", _max_over_earlier_starts("longest"))
        .filter(vacant_days > 0)
        .select(
            "id_imovel",
            date_add("before.data_fim", 1).alias("inicio"),
            date_sub("data_inicio", 1).alias("fim"),
            vacant_days.alias("dias"),
            col("before.id_contrato").alias("id_contrato_anterior"),
            col("after.id_contrato").alias("id_contrato_seguinte"),
            expr("after.valor_aluguel - before.valor_aluguel")
            .cast(MONEY)
            .alias("variacao_aluguel"),
        )
    )


def occupancy_by_month(
    spark: SparkSession, source: Source, *, period: Period = ALL_YEARS
) -> DataFrame:
    """Compute the occupancy rate (share of property-days leased) by month and property type.

    A property counts as inventory from its registration date, and a day covered by several leases
    counts once. Inventory and occupancy changes become +1/-1 deltas, which are aggregated by day
    and type before being exploded into months.
    """
    erp = Erp(spark, source)
    properties, _ = erp.read(PROPERTIES, LEASES)
    inventory = properties.select(
        "id_imovel", "tipo", col("criado_em").cast("date").alias("since")
    )
    first_uncovered_date = date_add(_max_over_earlier_starts("data_fim"), 1)
    occupied_intervals = (
        _filter_valid_date_ranges(erp)
        .groupBy("id_imovel", "data_inicio")
        .agg(F.max("data_fim").alias("data_fim"))
        .withColumn("first", greatest("data_inicio", first_uncovered_date))
        .join(inventory, "id_imovel")
        .withColumn("first", greatest("first", "since"))
        .filter("first <= data_fim")
    )
    daily_deltas = (
        occupied_intervals.selectExpr(
            "tipo", "stack(2, first, 1, data_fim + 1, -1) AS (day, let)"
        )
        .withColumn("stock", lit(0))
        .unionByName(
            inventory.selectExpr("tipo", "1 AS stock", "since AS day", "0 AS let")
        )
        .groupBy("tipo", greatest("day", lit(period.start)).alias("day"))
        .agg(F.sum("stock").alias("stock"), F.sum("let").alias("let"))
    )
    effective_days = datediff(last_day("mes"), greatest("day", "mes")) + 1
    return (
        explode_month_range(daily_deltas, month_index("day"), month_index(period.end))
        .groupBy("mes", "tipo")
        .agg(
            F.sum("stock").alias("imoveis"),
            F.sum(col("stock") * effective_days).alias("dias_estoque"),
            F.sum(col("let") * effective_days).alias("dias_alugados"),
        )
        .withColumn("ocupacao", safe_divide("dias_alugados", "dias_estoque"))
    )


def rent_roll_bridge(
    spark: SparkSession, source: Source, *, period: Period = ALL_YEARS
) -> DataFrame:
    """Return leases in effect, managed rent and fee income by month, with fees gained and lost.

    A lease is in effect until its end date after renewals, regardless of its status.
    """
    lease_spans = (
        renew(*Erp(spark, source).read(LEASES, RENEWALS))
        .groupBy(
            month_index("data_inicio").alias("first"),
            month_index("data_fim").alias("last"),
        )
        .agg(
            count("*").alias("leases"),
            F.sum("valor_aluguel").alias("rent"),
            F.sum(monthly_fee()).alias("fees"),
        )
        .filter("first <= last")
    )
    # Include the month after each span ends, where its fees are reported as lost.
    span_months = explode_month_range(
        lease_spans,
        greatest("first", month_index(period.start)),
        least(col("last") + 1, month_index(period.end)),
    )
    is_in_effect = month_index("mes") <= col("last")
    return (
        span_months.unionByName(
            build_month_spine(spark, period), allowMissingColumns=True
        )
        .groupBy("mes")
        .agg(
            _count_leases_where(is_in_effect).alias("contratos"),
            total("rent", where=is_in_effect).alias("aluguel"),
            total("fees", where=is_in_effect).alias("taxas"),
            total("fees", where=month_index("mes") == col("first")).alias(
                "taxas_novas"
            ),
            total("fees", where=~is_in_effect).alias("taxas_perdidas"),
        )
    )


def owner_payouts(
    spark: SparkSession, source: Source, *, period: Period = OPEN_YEAR
) -> DataFrame:
    """Compute the monthly owner payout for each property: rent minus billed fees."""
    return (
        explode_lease_months(Erp(spark, source)[LEASES].filter(is_billable()), period)
        .groupBy("mes", "id_imovel")
        .agg(
            count("*").alias("contratos"),
            total("valor_aluguel").alias("aluguel"),
            total(monthly_fee(), where=monthly_fee() > 0).alias("taxas"),
        )
        .withColumn("repasse", (col("aluguel") - col("taxas")).cast(TOTAL))
    )


def lease_cohort_retention(
    spark: SparkSession, source: Source, *, observed: Period = ALL_YEARS
) -> DataFrame:
    """Count retained, renewed and cancelled leases per start-month cohort at each month end."""
    cohort_index = month_index("data_inicio")
    outcomes = (
        renew(*Erp(spark, source).read(LEASES, RENEWALS))
        .groupBy(
            month_start("data_inicio").alias("coorte"),
            (month_index(date_add("data_fim", 1)) - cohort_index).alias("gone_at_age"),
            (month_index("renovado_em") - cohort_index).alias("renewed_at_age"),
            (col("status") == "cancelado").alias("cancelled"),
        )
        .agg(count("*").alias("leases"))
    )
    has_ended = col("meses") >= col("gone_at_age")
    return (
        explode_range(
            outcomes, "meses", lit(0), month_index(observed.end) - month_index("coorte")
        )
        .groupBy("coorte", "meses")
        .agg(
            F.sum("leases").alias("contratos"),
            _count_leases_where(~has_ended).alias("vigentes"),
            _count_leases_where(col("meses") >= col("renewed_at_age")).alias(
                "renovados"
            ),
            _count_leases_where(has_ended & col("cancelled")).alias("cancelados"),
        )
        .withColumn("retencao", safe_divide("vigentes", "contratos"))
    )


def agent_month_scorecard(
    spark: SparkSession, source: Source, *, period: Period = OPEN_YEAR
) -> DataFrame:
    """Return new leases, sales and commission per agent and month, ranked by commission.

    Ranks are computed per distinct amount, since most agents have no sales and tie at zero.
    """
    people, leases, sales = Erp(spark, source).read(PEOPLE, LEASES, SALES)
    agents = select_agent_ids(people)
    new_leases = leases.filter(within("data_inicio", period)).select(
        month_start("data_inicio").alias("mes"), "id_consultor", "id_contrato"
    )
    period_sales = sales.filter(within("data_venda", period)).select(
        month_start("data_venda").alias("mes"),
        "id_consultor",
        "id_venda",
        "valor_venda",
        (commission_installment() * COMMISSION_INSTALLMENTS).alias("comissao"),
    )
    scorecards = materialize(
        union_all(
            [explode_period_months(agents, period), new_leases, period_sales],
            fill_missing=True,
        )
        .groupBy("mes", "id_consultor")
        .agg(
            count("id_contrato").alias("contratos"),
            count("id_venda").alias("vendas"),
            total("valor_venda").alias("valor_vendido"),
            total("comissao").alias("comissao"),
        )
        .join(agents, "id_consultor", "left_semi")
    )
    tie_counts = scorecards.groupBy("mes", "comissao").count()
    ranks = with_window_columns(
        tie_counts, {"so_far": running_total("count")}, [-col("comissao")], ["mes"]
    )
    return salted_lookup(
        scorecards, ranks, ["mes", "comissao"], salt="id_consultor"
    ).select(
        "mes",
        "id_consultor",
        "contratos",
        "vendas",
        "valor_vendido",
        "comissao",
        (col("so_far") - col("count") + 1).cast("int").alias("posicao"),
    )


def _filter_valid_date_ranges(erp: Erp) -> DataFrame:
    return erp[LEASES].filter(col("data_inicio") <= col("data_fim"))


def _max_over_earlier_starts(column: str) -> Column:
    property_window = Window.partitionBy("id_imovel").orderBy("data_inicio")
    return F.max(column).over(
        property_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _count_leases_where(condition: Column) -> Column:
    return or_zero(F.sum(when(condition, col("leases"))))
