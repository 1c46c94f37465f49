"""Financial statements. Titles are aggregated first, so windows run over monthly or daily rows."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    expr,
    greatest,
    grouping_id,
    lead,
    lit,
    when,
)

from rentledger.functions.dates import month_index, month_start, within
from rentledger.functions.money import TOTAL, or_zero, safe_divide, total
from rentledger.operators.accounts import classify_titles, filter_by_account_type
from rentledger.operators.ledger import (
    aggregate_by_account_month,
    union_titles,
    is_receivable,
    build_ledger_entries,
    build_income_statement,
)
from rentledger.operators.months import explode_period_months, explode_range
from rentledger.operators.ordered import row_number, running_total, with_window_columns
from rentledger.operators.postings import compute_tax_base
from rentledger.period import ALL_YEARS, CLOSED_YEARS, LAST_CLOSED_YEAR, Period
from rentledger.sources.erp import Erp, Source
from rentledger.sources.scratch import materialize
from rentledger.sources.tables import ACCOUNTS, ACCOUNTING_TABLES, PAYABLES, RECEIVABLES

# ABC thresholds: a tenant qualifies if higher-ranked tenants total less than this revenue share.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def ledger_preview(
    spark: SparkSession, source: Source, *, entries: int = 50
) -> DataFrame:
    """Return the most recent signed ledger entries, numbered newest first."""
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    newest_first = [desc("data_lancamento"), asc("origem_sistema"), desc("id_titulo")]
    return (
        build_ledger_entries(
            classify_titles(union_titles(receivables, payables), accounts)
        )
        .orderBy(newest_first)
        .limit(entries)
        .select(
            F.row_number().over(Window.orderBy(newest_first)).alias("posicao"),
            "origem_sistema",
            "id_titulo",
            "data_lancamento",
            "data_baixa",
            "valor",
            "codigo",
            "descricao",
            "origem_negocio",
        )
    )


def revenue_metric(
    spark: SparkSession, source: Source, *, period: Period = LAST_CLOSED_YEAR
) -> DataFrame:
    """Return a single row with the period's revenue, as reported in the income statement."""
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    titles = union_titles(receivables, payables).filter(within("data_emissao", period))
    return filter_by_account_type(titles, accounts, "receita").agg(
        total("valor").alias("revenue")
    )


def revenue_by_month(
    spark: SparkSession, source: Source, *, period: Period = ALL_YEARS
) -> DataFrame:
    """Return the revenue issued in each month of the period, which is the tax base."""
    erp = Erp(spark, source)
    return compute_tax_base(erp.issued_in(RECEIVABLES, period), erp[ACCOUNTS], period)


def dre_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the monthly income statement by account type, category and account, with subtotals.

    ``nivel`` is the number of hierarchy columns a row is grouped by; rolled-up columns hold ``*``.
    Each row also includes its share of the month's revenue.
    """
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    level_cols = ["tipo", "categoria", "codigo"]
    level = len(level_cols) - bit_count(grouping_id())
    grouping_sets = [
        ["mes", *level_cols[:depth]] for depth in range(len(level_cols) + 1)
    ]
    line_items = (
        aggregate_by_account_month(union_titles(receivables, payables), accounts)
        .groupingSets(grouping_sets, "mes", *level_cols)
        .agg(
            level.alias("nivel"),
            F.sum("titulos").alias("titulos"),
            total("valor").alias("valor"),
        )
    )
    revenue_subtotal = when(
        (col("nivel") == 1) & (col("tipo") == "receita"), col("valor")
    )
    monthly_revenue = F.max(revenue_subtotal).over(Window.partitionBy("mes"))
    return line_items.select(
        "mes",
        "nivel",
        *(coalesce(name, lit("*")).alias(name) for name in level_cols),
        "titulos",
        "valor",
        safe_divide("valor", monthly_revenue).alias("parcela_receita"),
    )


def dre_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return year-to-date and trailing 12-month net income, margin and revenue growth by month.

    ``indice_receita`` is the ratio of revenue to that of the same month in the prior year.
    """
    month_window = Window.orderBy("number")
    ytd_window = month_window.partitionBy(F.year("mes"))
    net_income = F.sum("resultado_liquido")
    prior_year_revenue = F.max("receita").over(month_window.rangeBetween(-12, -12))
    return (
        build_income_statement(*Erp(spark, source).read(*ACCOUNTING_TABLES))
        .withColumn("number", month_index("mes"))
        .select(
            "mes",
            "receita",
            "resultado_liquido",
            net_income.over(ytd_window).cast(TOTAL).alias("resultado_ano"),
            net_income.over(month_window.rangeBetween(-11, 0))
            .cast(TOTAL)
            .alias("resultado_12m"),
            safe_divide("resultado_liquido", "receita").alias("margem"),
            safe_divide("receita", prior_year_revenue).alias("indice_receita"),
        )
    )


def trial_balance(
    spark: SparkSession, source: Source, *, period: Period = CLOSED_YEARS
) -> DataFrame:
    """Return the opening balance, credits, debits and closing balance per account and month.

    Receivables are credits and payables are debits. Balances carry forward from before the period
    and across year ends.
    """
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    titles = union_titles(receivables, payables).filter(
        col("data_emissao") <= period.end
    )
    net_change = col("creditos") - col("debitos")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("codigo").orderBy("mes")
    )
    return (
        aggregate_by_account_month(titles, accounts)
        .unionByName(explode_period_months(accounts, period), allowMissingColumns=True)
        .groupBy("mes", "codigo")
        .agg(
            total("valor", where=is_receivable()).alias("creditos"),
            total(-col("valor"), where=~is_receivable()).alias("debitos"),
        )
        .withColumn("saldo_final", closing_balance.cast(TOTAL))
        .filter(within("mes", period))
        .withColumn("saldo_inicial", (col("saldo_final") - net_change).cast(TOTAL))
        .select("mes", "codigo", "saldo_inicial", "creditos", "debitos", "saldo_final")
    )


def daily_cash_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily inflows, outflows and closing balance on a cash basis."""
    date_window = Window.orderBy("data_pagamento")
    daily_totals = (
        union_titles(*Erp(spark, source).read(RECEIVABLES, PAYABLES))
        .filter(col("data_pagamento").isNotNull())
        .groupBy("data_pagamento")
        .agg(
            total("valor_face", where=is_receivable()).alias("entradas"),
            total("valor_face", where=~is_receivable()).alias("saidas"),
        )
        .withColumn(
            "saldo",
            F.sum(col("entradas") - col("saidas")).over(date_window).cast(TOTAL),
        )
        .withColumn(
            "gap", datediff(lead("data_pagamento").over(date_window), "data_pagamento")
        )
    )
    # Forward-fill the balance across days with no payments.
    return explode_range(daily_totals, "later", lit(0), or_zero(col("gap") - 1)).select(
        date_add("data_pagamento", "later").alias("dia"),
        *(
            when(col("later") == 0, col(flow_col))
            .otherwise(0)
            .cast(TOTAL)
            .alias(flow_col)
            for flow_col in ("entradas", "saidas")
        ),
        "saldo",
    )


def accrual_to_cash_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly net income to cash flow through outstanding receivables and payables.

    ``caixa_gerado`` is net income, minus the month's increase in ``a_receber``, plus the increase
    in ``a_pagar``. It covers the same titles as the income statement, so net income matches.
    """
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    issue_month = month_start("data_emissao")
    payment_month = month_start("data_pagamento")
    unpivot_expr = (
        "stack(2, issued, valor, NULL, paid, NULL, valor) AS (mes, accrued, settled)"
    )
    unsettled_amount = or_zero("accrued") - or_zero("settled")
    cumulative_window = Window.orderBy("mes")
    return (
        union_titles(receivables, payables)
        .groupBy(
            "origem_sistema",
            "id_conta",
            issue_month.alias("issued"),
            payment_month.alias("paid"),
        )
        .agg(F.sum("valor").alias("valor"))
        .join(accounts, "id_conta", "left_semi")
        .selectExpr("origem_sistema", unpivot_expr)
        .filter(col("mes").isNotNull())
        .groupBy("mes")
        .agg(
            total("accrued").alias("resultado_liquido"),
            total(unsettled_amount, where=is_receivable()).alias("a_receber"),
            total(-unsettled_amount, where=~is_receivable()).alias("a_pagar"),
            total("settled").alias("caixa_gerado"),
        )
        .withColumns(
            {
                c: F.sum(c).over(cumulative_window).cast(TOTAL)
                for c in ("a_receber", "a_pagar")
            }
        )
    )


def property_profitability(spark: SparkSession, source: Source) -> DataFrame:
    """Return each property's annual revenue and its net income after allocated expenses.

    Expenses are prorated by the number of months in which a property had revenue. Allocations are
    rounded down and leftover cents assigned by the largest remainder method, so they sum exactly.
    """
    receivables, payables, accounts = Erp(spark, source).read(*ACCOUNTING_TABLES)
    year = F.year("data_emissao").alias("ano")
    month_bit = expr("1 << month(data_emissao)")
    property_revenue = materialize(
        filter_by_account_type(receivables, accounts, "receita")
        .filter(col("id_imovel").isNotNull())
        .groupBy(year, "id_imovel")
        .agg(
            bit_count(bit_or(month_bit)).alias("meses"), total("valor").alias("receita")
        )
    )
    expenses = (
        filter_by_account_type(union_titles(receivables, payables), accounts, "despesa")
        .groupBy(year)
        .agg((-total("valor") * 100).cast("decimal(26,0)").alias("cents"))
    )

    # An allocation depends only on the year and month count, so there are at most 12 rows per year.
    year_window = Window.partitionBy("ano")
    property_count = col("count")
    allocations = materialize(
        property_revenue.groupBy("ano", "meses")
        .count()
        .join(expenses, "ano", "left")
        .withColumn("cents", greatest("cents", lit(0)))
        .withColumn("weight", F.sum(col("meses") * property_count).over(year_window))
        .withColumn("share", expr("cents * meses DIV weight"))
        .withColumn("remainder", expr("cents * meses % weight"))
        .withColumn(
            "spare",
            col("cents") - F.sum(col("share") * property_count).over(year_window),
        )
    )
    ranked = with_window_columns(
        property_revenue.join(broadcast(allocations), ["ano", "meses"]),
        {"claim": row_number()},
        order_by=[-col("remainder"), "id_imovel"],
        partition_by=["ano"],
    )
    allocated_cents = col("share") + (col("claim") <= col("spare")).cast("int")
    allocated_expense = (allocated_cents * lit(Decimal("0.01"))).cast(TOTAL)
    return ranked.select(
        *property_revenue.columns,
        allocated_expense.alias("despesa_rateada"),
        (col("receita") - allocated_expense).cast(TOTAL).alias("resultado"),
    )


def revenue_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank tenants by revenue and assign ABC classes by cumulative revenue share."""
    receivables, accounts = Erp(spark, source).read(RECEIVABLES, ACCOUNTS)
    tenant_revenue = materialize(
        filter_by_account_type(receivables, accounts, "receita")
        .filter((col("origem") == "aluguel") & col("id_pessoa").isNotNull())
        .groupBy("id_pessoa")
        .agg(total("valor").alias("receita"))
        .filter("receita > 0")
    )
    total_revenue = lit(tenant_revenue.agg(total("receita")).first()[0])
    window_columns = {"posicao": row_number(), "so_far": running_total("receita")}
    preceding_revenue = col("so_far") - col("receita")
    return with_window_columns(
        tenant_revenue, window_columns, [-col("receita"), "id_pessoa"]
    ).select(
        "id_pessoa",
        "receita",
        "posicao",
        safe_divide("so_far", total_revenue).alias("parcela_acumulada"),
        when(preceding_revenue < total_revenue * CLASS_A_SHARE, "A")
        .when(preceding_revenue < total_revenue * CLASS_B_SHARE, "B")
        .otherwise("C")
        .alias("classe"),
    )
