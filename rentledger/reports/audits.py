"""Audits that reconcile the ledger with leases and sales and check its internal consistency."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    last,
    lit,
    size,
    when,
)

from rentledger.functions.dates import month_start, within
from rentledger.functions.money import MONEY, TOTAL, or_zero, rounded_product, total
from rentledger.functions.text import normalize_name
from rentledger.operators import postings
from rentledger.operators.accounts import (
    RENT_FEE_CODE,
    REVENUE_TAX_CODE,
    filter_by_account_code,
)
from rentledger.operators.joins import is_hot, salted_lookup
from rentledger.operators.ledger import union_titles, is_not_cancelled, is_unpaid_on
from rentledger.operators.ordered import lag_struct, with_window_columns
from rentledger.period import CLOSED_YEARS, Period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.tables import (
    ACCOUNTS,
    ACCOUNTING_TABLES,
    LEASES,
    PAYABLES,
    RECEIVABLES,
    SALES,
)

# Maximum number of distinct sale dates to search for each fee.
_MAX_SALE_DAYS = 32


def check_title_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find receivables whose lease or sale is missing or has a different property or person.

    ``id_referencia`` is the only foreign key that the ERP does not enforce, because it is
    polymorphic: ``origem`` determines which table it references.
    """
    receivables, leases, sales = Erp(spark, source).read(RECEIVABLES, LEASES, SALES)
    deals = (
        leases.select(lit("aluguel"), "id_contrato", "id_imovel", "id_cliente")
        .union(
            sales.select(lit("comissao_venda"), "id_venda", "id_imovel", "id_consultor")
        )
        .toDF("origem", "id_referencia", "deal_property", "deal_person")
    )
    issue_type = (
        when(col("id_referencia").isNull(), "sem_referencia")
        .when(col("deal_property").isNull(), "inexistente")
        .when(col("id_imovel") != col("deal_property"), "imovel_divergente")
        .when(col("id_pessoa") != col("deal_person"), "pessoa_divergente")
    )
    deal_receivables = receivables.filter(
        col("origem").isin("aluguel", "comissao_venda")
    )
    return (
        salted_lookup(
            deal_receivables,
            deals,
            ["origem", "id_referencia"],
            "left",
            salt="id_titulo",
        )
        .select(
            "id_titulo",
            "origem",
            "id_referencia",
            "valor",
            issue_type.alias("problema"),
        )
        .filter(col("problema").isNotNull())
    )


def check_title_status(
    spark: SparkSession, source: Source, *, as_of: date = CLOSED_YEARS.end
) -> DataFrame:
    """Find titles paid before issue, or whose status contradicts their dates on ``as_of``.

    Collection lists use the status, while aging and cash flow use the dates, so those reports
    disagree on these titles. Titles issued after ``as_of`` are excluded.
    """
    status = col("status")
    is_paid = ~is_unpaid_on(lit(as_of))
    is_past_due = col("data_vencimento") < as_of
    issue_type = (
        when(col("data_pagamento") < col("data_emissao"), "pago_antes_da_emissao")
        .when(is_paid & (status != "pago"), "pagamento_sem_baixa")
        .when(~is_paid & (status == "pago"), "baixa_sem_pagamento")
        .when(is_past_due & (status == "aberto"), "aberto_apos_vencimento")
        .when(~is_past_due & (status == "vencido"), "vencido_antes_do_prazo")
    )
    return (
        union_titles(*Erp(spark, source).read(RECEIVABLES, PAYABLES))
        .filter(col("data_emissao") <= as_of)
        .withColumns({"valor": col("valor_face"), "problema": issue_type})
        .filter(col("problema").isNotNull())
        .select("origem_sistema", "id_titulo", "status", "valor", "problema")
    )


def duplicate_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Find leases and sales that duplicate the client, property, date and amount of a lower id.

    The posting rules bill every record, so duplicates should be removed before closing a period.
    """
    leases, sales = Erp(spark, source).read(LEASES, SALES)
    entity_cols = "id_cliente", "id_imovel"
    deals = (
        leases.select(
            lit("locacao"), "id_contrato", *entity_cols, "data_inicio", "valor_aluguel"
        )
        .union(
            sales.select(
                lit("venda"), "id_venda", *entity_cols, "data_venda", "valor_venda"
            )
        )
        .toDF("negocio", "id", *entity_cols, "data_negocio", "valor")
    )
    dedup_keys = [column for column in deals.columns if column != "id"]
    originals = deals.groupBy(dedup_keys).agg(
        F.min("id").alias("id_original"), count("*").alias("n")
    )
    return (
        salted_lookup(deals, originals.filter("n > 1"), dedup_keys, salt="id")
        .filter("id > id_original")
        .select(*deals.columns, "id_original")
    )


def duplicate_payables(
    spark: SparkSession, source: Source, *, max_days: int = 7
) -> DataFrame:
    """Find payables that repeat a normalized supplier, account and amount within ``max_days``."""
    payables = materialize(
        Erp(spark, source)[PAYABLES]
        .filter(is_not_cancelled())
        .select("id_titulo", "fornecedor", "data_emissao", "valor", "id_conta")
        .withColumn("supplier", normalize_name("fornecedor"))
        .filter(col("supplier") != "")
    )
    return (
        with_window_columns(
            payables,
            {"earlier": lag_struct("id_titulo", "data_emissao")},
            order_by=["data_emissao", "id_titulo"],
            partition_by=["valor", "id_conta", "supplier"],
        )
        .select(
            "id_titulo",
            "fornecedor",
            "data_emissao",
            "valor",
            col("earlier.id_titulo").alias("id_anterior"),
            datediff("data_emissao", "earlier.data_emissao").alias("dias"),
        )
        .filter(col("dias") <= max_days)
    )


def reconcile_rent_fees(
    spark: SparkSession, source: Source, *, period: Period = CLOSED_YEARS
) -> DataFrame:
    """Find months in which a lease's fee is missing, duplicated, incorrect or not owed."""
    leases, receivables, accounts = Erp(spark, source).read(
        LEASES, RECEIVABLES, ACCOUNTS
    )
    posted = (
        filter_by_account_code(receivables, accounts, RENT_FEE_CODE)
        .filter(col("id_referencia").isNotNull() & within("data_emissao", period))
        .withColumns(
            {"id_contrato": col("id_referencia"), "mes": month_start("data_emissao")}
        )
    )
    is_hot_key = is_hot(posted, "id_contrato")
    # Each task holds both the partial and final aggregates, so give it half as many leases.
    num_partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def repartition_non_skewed(df: DataFrame) -> DataFrame:
        return df.filter(~is_hot_key).repartition(num_partitions, "id_contrato")

    def reconcile(leases_df: DataFrame, fees_df: DataFrame) -> DataFrame:
        return _find_discrepancies(
            postings.compute_fees_due(leases_df, period),
            fees_df,
            ["id_contrato", "mes"],
        )

    # Both sides are co-partitioned, so leases are exploded into months after the only shuffle.
    non_skewed_result = reconcile(
        repartition_non_skewed(leases), repartition_non_skewed(posted)
    )
    # Hot keys would overload a task, so their postings are aggregated by month before the shuffle.
    return non_skewed_result.union(
        reconcile(leases.filter(is_hot_key), posted.filter(is_hot_key))
    )


def reconcile_commissions(
    spark: SparkSession, source: Source, *, period: Period = CLOSED_YEARS
) -> DataFrame:
    """Find commission installments that are missing, duplicated, incorrect or not owed."""
    sales, receivables = Erp(spark, source).read(SALES, RECEIVABLES)
    posted = receivables.filter(
        (col("origem") == "comissao_venda") & col("id_referencia").isNotNull()
    ).withColumnRenamed("id_referencia", "id_venda")
    expected = postings.compute_installments_due(sales, period)
    return _find_discrepancies(expected, posted, ["id_venda", "data_emissao"])


def reconcile_tax(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = CLOSED_YEARS,
    tax_rate: Decimal = postings.TAX_RATE,
) -> DataFrame:
    """Compare tax due with tax posted by month; a positive difference is a posting shortfall."""
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    posted = (
        filter_by_account_code(payables, accounts, REVENUE_TAX_CODE)
        .filter(within("data_emissao", period))
        .groupBy(month_start("data_emissao").alias("mes"))
        .agg(total("valor").alias("lancado"))
    )
    cumulative_diff = F.sum("diferenca").over(Window.orderBy("mes"))
    return (
        postings.compute_tax_base(receivables, accounts, period)
        .join(posted, "mes", "left")
        .select(
            "mes",
            col("receita_mes").alias("base"),
            rounded_product("receita_mes", tax_rate).cast(TOTAL).alias("devido"),
            or_zero("lancado").alias("lancado"),
        )
        .withColumn("diferenca", (col("devido") - col("lancado")).cast(TOTAL))
        .withColumn("diferenca_acumulada", cumulative_diff.cast(TOTAL))
    )


def fees_billed_after_sale(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the rent fees billed on a property from each sale until the next one.

    Sales and fees are aggregated to one row per property and day, and the latest sale id is
    forward-filled. This avoids joining each fee to every sale of the property.
    """
    sales, receivables, accounts = Erp(spark, source).read(SALES, RECEIVABLES, ACCOUNTS)
    fees = filter_by_account_code(receivables, accounts, RENT_FEE_CODE).filter(
        col("id_imovel").isNotNull()
    )
    property_window = Window.partitionBy("id_imovel").orderBy("day")
    fees_by_sale = (
        _align_fees_to_sale_dates(fees, sales)
        .unionByName(
            sales.selectExpr("id_imovel", "data_venda AS day", "id_venda"),
            allowMissingColumns=True,
        )
        .groupBy("id_imovel", "day")
        .agg(
            F.max("id_venda").alias("id_venda"),
            count_if(col("id_venda").isNull()).alias("titulos"),
            F.sum("valor").alias("valor"),
            coalesce(F.max("data_emissao"), "day").alias("ultima_emissao"),
        )
        .withColumn(
            "id_venda", last("id_venda", ignorenulls=True).over(property_window)
        )
        .filter(col("id_venda").isNotNull() & (col("titulos") > 0))
        .groupBy("id_venda")
        .agg(
            F.sum("titulos").alias("titulos"),
            total("valor").alias("valor"),
            F.max("ultima_emissao").alias("ultima_emissao"),
        )
    )
    return sales.join(fees_by_sale, "id_venda", "left").select(
        "id_venda",
        "id_imovel",
        "id_cliente",
        "data_venda",
        or_zero("titulos").alias("titulos"),
        or_zero("valor").alias("valor"),
        "ultima_emissao",
    )


def _align_fees_to_sale_dates(fees: DataFrame, sales: DataFrame) -> DataFrame:
    """Return fees on sold properties, with ``day`` set to the latest sale date as of issue, if any.

    This lets each sale's fees aggregate to one row before the next shuffle. If a property has too
    many sale dates to search, its fees keep their issue date and aggregate to one row per day.
    """
    sale_dates = sales.groupBy("id_imovel").agg(
        collect_set("data_venda").alias("sale_days")
    )
    issue_date = col("data_emissao")
    latest_sale_date = array_max(
        F.filter("sale_days", lambda sale_date: sale_date <= issue_date)
    )
    aligned_date = when(
        size("sale_days") <= _MAX_SALE_DAYS, latest_sale_date
    ).otherwise(issue_date)
    # A shuffle hash join avoids sorting the fees. AQE splits a skewed property's partition only
    # if both join sides come directly from a shuffle, hence the rebalance hint.
    joined = fees.join(sale_dates.hint("rebalance").hint("shuffle_hash"), "id_imovel")
    return joined.select(
        "id_imovel", aligned_date.alias("day"), "data_emissao", "valor"
    )


def _find_discrepancies(
    expected: DataFrame, posted: DataFrame, key: list[str]
) -> DataFrame:
    """Return the keys whose postings differ from a single posting of the expected ``valor``.

    Uses a union and one aggregation instead of a full outer join, which saves a shuffle.
    """
    expected_amount = col("esperado")
    title_count = col("titulos")
    issue_type = (
        when(expected_amount == 0, "indevido")
        .when(title_count == 0, "faltante")
        .when(title_count > 1, "duplicado")
        .when(col("lancado") != expected_amount, "divergente")
    )
    return (
        expected.select(*key, col("valor").alias("esperado"))
        .unionByName(posted.select(*key, "valor"), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            or_zero(F.max(expected_amount)).cast(MONEY).alias("esperado"),
            count_if(expected_amount.isNull()).alias("titulos"),
            total("valor").alias("lancado"),
        )
        .withColumn("problema", issue_type)
        .filter(col("problema").isNotNull())
    )
