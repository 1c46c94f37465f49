from datetime import date
from decimal import Decimal

import pytest

from rentledger.errors import AccountError, ClosedPeriodError, QualityError
from rentledger.period import Period
from rentledger.plans import closing, payables
from rentledger.plans.billing import (
    bill_rent_fees,
    commission_installments,
    resume_monthly_billing,
)
from rentledger.plans.changes import merge_receivable_changes
from rentledger.plans.closing import close_books, run_business_year
from rentledger.plans.load import load_erp_tables
from rentledger.plans.standard_costs import standard_payables
from rentledger.sources.store import Store
from rentledger.streaming.books import stream_post_receivables
from tests.support import list_files, format_rows

QUARTER = Period.parse("2025-01:2025-03")


def make_lease(start_date, end_date, rent, fee_rate, status):
    columns = "data_inicio", "data_fim", "valor_aluguel", "taxa_administracao", "status"
    return dict(
        zip(columns, (start_date, end_date, rent, fee_rate, status), strict=True)
    )


def make_sale(sale_date, price, commission_rate):
    return {
        "data_venda": sale_date,
        "valor_venda": price,
        "percentual_comissao": commission_rate,
    }


def make_fixed_cost(account_code, amount, due_days):
    return {
        "origem": "despesa_fixa",
        "codigo": account_code,
        "valor": amount,
        "dias_vencimento": due_days,
    }


# Source data for one quarter with hand-calculated results. Fixed costs total 40,200.00 a month.
AGENCY_TABLES = {
    "contrato_locacao": [
        make_lease("2024-11-15", "2025-03-01", "1000.05", "0.1", "ativo"),
        make_lease("2024-12-01", "2025-01-03", "2000.00", "0.08", "cancelado"),
        make_lease("2024-06-01", "2025-02-15", "3000.00", "0.12", "encerrado"),
        make_lease("2025-04-01", "2026-03-31", "1500.00", "0.1", "ativo"),
    ],
    "venda_imovel": [
        make_sale("2025-01-31", "200000.20", "0.05"),
        make_sale("2025-03-10", "300000.00", "0.04"),
        make_sale("2024-12-20", "400000.00", "0.05"),
    ],
    "despesa_informada": [
        make_fixed_cost("4.1.01", "10500.00", 5),
        make_fixed_cost("4.1.02", "6500.00", 5),
        make_fixed_cost("4.1.03", "16000.00", 5),
        make_fixed_cost("4.2.01", "4500.00", 3),
        make_fixed_cost("4.2.02", "1200.00", 10),
        make_fixed_cost("4.2.03", "1500.00", 12),
        *(
            {"data_despesa": f"2025-0{month}-20", "valor": "2000.00"}
            for month in (1, 2, 3)
        ),
    ],
}
EXPECTED_INCOME_STATEMENT = [
    "2025-01-01 5260.02 42620.80 -37360.78",
    "2025-02-01 5100.02 42608.00 -37507.98",
    "2025-03-01 6100.01 42688.00 -36587.99",
    "2025-04-01 6000.00 0.00 6000.00",
]


def read_title_ids(spark, target, table):
    return sorted(row.id_titulo for row in Store(spark, target).read(table).collect())


@pytest.mark.parametrize("job", [close_books, run_business_year])
def test_quarter_close_is_exact_and_idempotent(spark, erp, target, job):
    source = erp(**AGENCY_TABLES)
    for _ in range(2):
        assert (
            format_rows(job(spark, source, target, period=QUARTER))
            == EXPECTED_INCOME_STATEMENT
        )
        assert read_title_ids(spark, target, "conta_receber") == list(range(1, 9))
        assert read_title_ids(spark, target, "conta_pagar") == list(range(1, 25))


def test_business_year_publishes_tables_and_views(spark, erp):
    run_business_year(spark, erp(**AGENCY_TABLES), period=QUARTER, database="quarter")
    assert format_rows(spark.table("quarter.dre_mensal")) == EXPECTED_INCOME_STATEMENT
    assert spark.table("quarter.fato_financeiro").count() == 32
    assert format_rows(spark.table("quarter.imovel"), "status") == ["vendido"]


def test_close_books_adds_missing_postings_and_recomputes_tax(spark, erp, target):
    source = erp(**AGENCY_TABLES)
    bill_rent_fees(spark, source, target, period=Period.parse("2025-02:2025-03"))
    payables.variable_payables(spark, source, target, period=QUARTER)
    close_books(
        spark, source, target, period=Period.parse("2025-01"), tax_rate=Decimal("0.5")
    )
    assert (
        format_rows(close_books(spark, source, target, period=QUARTER))
        == EXPECTED_INCOME_STATEMENT
    )
    assert read_title_ids(spark, target, "conta_pagar") == list(range(1, 25))


def test_close_books_commits_nothing_when_tax_posting_fails(
    spark, erp, target, monkeypatch
):
    source = erp(**AGENCY_TABLES)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(closing, "post_taxes", lambda *_: 1 / 0)
        close_books(spark, source, target, period=QUARTER)
    assert Store(spark, target).release == 0
    assert (
        format_rows(close_books(spark, source, target, period=QUARTER))
        == EXPECTED_INCOME_STATEMENT
    )


@pytest.mark.parametrize("job", [close_books, run_business_year])
def test_invalid_title_blocks_publishing_but_still_returns_statement(
    spark, erp, target, job
):
    source = erp(contrato_locacao=[{"id_cliente": 404, "data_fim": "2025-01-05"}])
    assert format_rows(job(spark, source, target)) == ["2025-01-01 200.00 16.00 184.00"]
    store = Store(spark, target)
    assert "conta_receber" not in store
    assert "conta_pagar" not in store
    violations = format_rows(store.read("violacoes"), "tabela", "motivo_recusa")
    assert "conta_receber id_pessoa is unknown" in violations
    with pytest.raises(QualityError):
        job(spark, source, target, strict=True)


@pytest.mark.parametrize(
    "job",
    [
        bill_rent_fees,
        commission_installments,
        resume_monthly_billing,
        payables.revenue_tax,
        close_books,
        run_business_year,
        stream_post_receivables,
    ],
)
def test_missing_posting_account_fails_job(spark, erp, target, job):
    with pytest.raises(AccountError):
        job(spark, erp(plano_contas=[{"codigo": "4.3.01"}]), target)
    assert Store(spark, target).release == 0


def test_commission_installments_are_rounded_and_dated_independently(spark, erp):
    installments_df = commission_installments(
        spark, erp(**AGENCY_TABLES), period=QUARTER
    )
    assert format_rows(
        installments_df, "data_emissao", "data_vencimento", "data_pagamento", "valor"
    ) == [
        "2025-01-31 2025-02-07 2025-02-12 5000.01",
        "2025-02-28 2025-03-07 2025-03-12 5000.01",
        "2025-03-10 2025-03-17 2025-03-22 6000.00",
        "2025-04-10 2025-04-17 2025-04-22 6000.00",
    ]


@pytest.mark.parametrize(
    ("job", "table", "added"),
    [
        (bill_rent_fees, "conta_receber", 13),
        (commission_installments, "conta_receber", 4),
        (payables.recurring_payables, "conta_pagar", 72),
        (payables.variable_payables, "conta_pagar", 3),
        (payables.append_payables_with_defaults, "conta_pagar", 3),
    ],
)
def test_titles_are_appended_idempotently_with_sequential_ids(
    spark, erp, target, job, table, added
):
    source = erp(**AGENCY_TABLES, **{table: [{"id_titulo": 500}]})
    assert format_rows(job(spark, source, target)) == format_rows(
        job(spark, source, target)
    )
    assert read_title_ids(spark, target, table) == list(range(500, 501 + added))


def test_standard_costs_match_reported_costs_for_six_person_agency(spark, erp):
    staff = [{"tipo": role} for role in ["consultor"] * 3 + ["gerente"] + ["socio"] * 2]
    standard_df = standard_payables(spark, erp(pessoa=staff), period=QUARTER)
    reported_df = payables.recurring_payables(
        spark, erp(**AGENCY_TABLES), period=QUARTER
    )
    assert format_rows(standard_df.drop("fornecedor")) == format_rows(
        reported_df.drop("id_despesa", "fornecedor")
    )


@pytest.mark.parametrize("builds_on_target", [True, False])
def test_fees_are_not_lost_or_duplicated_across_snapshot(
    spark, erp, target, builds_on_target
):
    source = erp(**AGENCY_TABLES)
    bill_rent_fees(spark, source, target)
    merge_receivable_changes(
        spark, [target, source] if builds_on_target else source, target
    )
    bill_rent_fees(spark, source, target)
    assert read_title_ids(spark, target, "conta_receber") == list(range(1, 14))


def test_deleted_titles_are_not_reposted_and_ids_are_not_reused(spark, erp, target):
    deletions = [
        {"operacao": "exclusao", "id_titulo": title_id} for title_id in (1, 2, 3, 4)
    ]
    source = erp(**AGENCY_TABLES, movimento_receber=deletions)
    commission_installments(spark, source, target)
    merge_receivable_changes(spark, [target, source], target)
    bill_rent_fees(spark, source, target, period=QUARTER)
    commission_installments(spark, source, target)
    assert read_title_ids(spark, target, "conta_receber") == [5, 6, 7, 8]


def test_invalid_costs_are_quarantined_with_rejection_reasons(spark, erp, target):
    costs = [
        make_fixed_cost("4.1.01 ", "1", 0),
        make_fixed_cost("3.1.01", "0", -1),
        make_fixed_cost("4.1.01", "1", 0),
    ]
    assert (
        payables.recurring_payables(spark, erp(despesa_informada=costs), target).count()
        == 12
    )
    assert format_rows(
        Store(spark, target).read("quarentena_despesa_fixa"), "motivo_recusa"
    ) == [
        "codigo is unknown",
        "valor is not positive; codigo is not an expense account; dias_vencimento is negative",
    ]


def test_tax_rerun_overwrites_only_requested_months(spark, erp, target):
    source = erp(
        conta_receber=[{"data_emissao": "2024-01-05"}, {"data_emissao": "2024-02-05"}]
    )
    payables.revenue_tax(spark, source, target)
    february = Period.parse("2024-02")
    payables.revenue_tax(
        spark, source, target, period=february, tax_rate=Decimal("0.1")
    )
    taxes_df = Store(spark, target).read(payables.TAXES_DUE)
    assert format_rows(taxes_df, "data_vencimento", "valor") == [
        "2024-01-21 8.00",
        "2024-02-21 10.00",
    ]


def test_billing_resumes_from_interrupted_month(spark, tiny, target, tmp_path):
    def fail_in_february(month, titles_df):
        assert not titles_df.isEmpty()
        if month.month == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        resume_monthly_billing(
            spark, tiny, target, period=QUARTER, approve=fail_in_february
        )
    journal_df = Store(spark, target).read("diario_conta_receber")
    assert format_rows(journal_df.select("competencia").distinct()) == ["2025-01-01"]

    billed_by_month = {}
    resume_monthly_billing(
        spark, tiny, target, period=QUARTER, approve=billed_by_month.setdefault
    )
    assert list(billed_by_month) == [date(2025, 2, 1), date(2025, 3, 1)]

    files_before = list_files(target)
    resume_monthly_billing(spark, tiny, target, period=QUARTER)
    assert list_files(target) == files_before

    baseline_target = str(tmp_path / "undisturbed")
    resume_monthly_billing(spark, tiny, baseline_target, period=QUARTER)
    receivables_dfs = [
        Store(spark, path).read("conta_receber") for path in (target, baseline_target)
    ]
    assert format_rows(receivables_dfs[0]) == format_rows(receivables_dfs[1])


POSTING_JOBS = [
    bill_rent_fees,
    commission_installments,
    payables.recurring_payables,
    payables.variable_payables,
    close_books,
]


def test_load_between_closings_does_not_duplicate_tax(spark, erp, target):
    source = erp(**AGENCY_TABLES)
    close_books(spark, source, target, period=QUARTER, tax_rate=Decimal("0.5"))
    load_erp_tables(spark, [target, source], target, database="closed")
    assert (
        format_rows(close_books(spark, [target, source], target, period=QUARTER))
        == EXPECTED_INCOME_STATEMENT
    )
    assert format_rows(spark.table("closed.dre_mensal")) == EXPECTED_INCOME_STATEMENT
    assert read_title_ids(spark, target, "conta_pagar") == list(range(1, 25))


@pytest.mark.parametrize("job", POSTING_JOBS)
def test_postings_propagate_to_downstream_target(spark, erp, tmp_path, job):
    source = erp(**AGENCY_TABLES)
    upstream = str(tmp_path / "first")
    downstream = str(tmp_path / "second")
    posted_rows = format_rows(job(spark, source, upstream, period=QUARTER))
    assert (
        format_rows(job(spark, [upstream, source], downstream, period=QUARTER))
        == posted_rows
    )
    for table in {"conta_receber", "conta_pagar"} & set(Store(spark, upstream)):
        assert read_title_ids(spark, downstream, table) == read_title_ids(
            spark, upstream, table
        )


@pytest.mark.parametrize(
    "job", [*POSTING_JOBS, resume_monthly_billing, standard_payables]
)
def test_posting_to_closed_month_is_rejected(spark, erp, job):
    with pytest.raises(ClosedPeriodError):
        job(spark, erp(), period=Period.parse("2024-12:2025-01"))


def test_reopen_allows_billing_closed_month(spark, erp):
    fees_df = bill_rent_fees(
        spark, erp(**AGENCY_TABLES), period=Period.parse("2024-12"), reopen=True
    )
    assert format_rows(fees_df, "valor") == ["100.01", "160.00"]


def test_standard_costs_scale_with_headcount_and_preserve_reported_costs(
    spark, erp, target
):
    source = erp(
        pessoa=[{"tipo": "consultor", "criado_em": "2025-03-31 23:00:00"}],
        despesa_informada=[
            make_fixed_cost("4.1.01", "1", 0),
            make_fixed_cost("4.1.01", "0", 0),
        ],
    )
    payables.recurring_payables(spark, source, target, period=QUARTER)
    standard_df = standard_payables(spark, source, target, period=QUARTER)
    assert format_rows(standard_df.groupBy("data_emissao").sum("valor")) == [
        "2025-01-01 7200.00",
        "2025-02-01 7200.00",
        "2025-03-01 10700.00",
    ]
    assert Store(spark, target).read("quarentena_despesa_fixa").count() == 1
    assert (
        payables.recurring_payables(spark, source, target, period=QUARTER).count() == 3
    )


def test_expense_already_entered_as_payable_is_not_reposted_or_returned(
    spark, erp, target
):
    payables.append_payables_with_defaults(spark, erp(despesa_informada=[{}]), target)
    posted_df = payables.variable_payables(
        spark, erp(despesa_informada=[{}, {}]), target
    )
    assert format_rows(posted_df, "id_despesa", "status") == ["2 pago"]
    assert read_title_ids(spark, target, "conta_pagar") == [1, 2]
