"""Test reports on small edge-case inputs against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from rentledger.jobs import JOBS
from rentledger.period import Period
from tests.support import format_rows, write_erp


class ReportCase(NamedTuple):
    tables: dict
    columns: str
    expected: list[str]
    period: str | None = None
    where: str = "true"


def days_before_year_end(days):
    return date(2024, 12, 31) - timedelta(days)


def make_title(issue_date, amount="100", paid=None, **overrides):
    return {
        "data_emissao": issue_date,
        "valor": amount,
        "data_pagamento": paid,
        **overrides,
    }


def make_lease(start_date, end_date, **overrides):
    return {"data_inicio": start_date, "data_fim": end_date, **overrides}


def make_fee(lease_id, month, paid=None, amount="200", **overrides):
    return make_title(
        f"2024-{month:02}-01", amount, paid, id_referencia=lease_id, **overrides
    )


def make_commission(sale_id, issue_date, amount):
    return make_title(
        issue_date, amount, origem="comissao_venda", id_referencia=sale_id, id_conta=2
    )


REPORT_CASES = {
    "check_title_status": ReportCase(
        {
            "conta_receber": [
                make_title("2024-05-02", paid="2024-05-01"),
                make_title("2024-05-01", paid="2024-12-31", status="aberto"),
                make_title("2024-05-01", paid="2025-01-01"),
                make_title("2024-12-30", status="aberto"),
                make_title("2024-12-31", status="aberto"),
                make_title("2024-12-31", status="vencido"),
                make_title("2024-12-31", paid="2024-12-31"),
                make_title("2025-01-01", paid="2025-01-11"),
            ]
        },
        "id_titulo problema",
        [
            "1 pago_antes_da_emissao",
            "2 pagamento_sem_baixa",
            "3 baixa_sem_pagamento",
            "4 aberto_apos_vencimento",
            "6 vencido_antes_do_prazo",
        ],
    ),
    "duplicate_deals": ReportCase(
        {
            "contrato_locacao": [
                {},
                {"id_consultor": 9},
                {},
                {"valor_aluguel": "2000.01"},
            ],
            "venda_imovel": [{}, {"data_venda": "2025-03-11"}, {"id_cliente": 5}, {}],
        },
        "negocio id id_original",
        ["locacao 2 1", "locacao 3 1", "venda 4 1"],
    ),
    "accrual_to_cash_bridge": ReportCase(
        {
            "conta_receber": [
                make_title("2024-01-31", paid="2024-02-01"),
                make_title("2024-02-01", "7"),
            ],
            "conta_pagar": [
                make_title("2024-01-05", "30", "2024-01-31"),
                make_title("2024-02-05", "2"),
            ],
        },
        "mes resultado_liquido a_receber a_pagar caixa_gerado",
        ["2024-01-01 70.00 100.00 0.00 -30.00", "2024-02-01 5.00 7.00 2.00 100.00"],
    ),
    "doubtful_debt_allowance": ReportCase(
        {
            "conta_receber": [
                make_title("2023-12-20", "75", "2024-12-31"),
                make_title("2023-12-20", "25", "2025-01-01"),
                make_title("2024-12-20", "10.02"),
            ]
        },
        "faixa valor taxa_perda provisao",
        ["1_30 10.02 0.2500 2.51", "91_mais 25.00 None None"],
        "2023-12:2024-12",
    ),
    "owner_payouts": ReportCase(
        {
            "contrato_locacao": [
                make_lease("2025-01-31", "2025-02-01", valor_aluguel="1000.05"),
                make_lease("2024-01-01", "2025-01-01", status="cancelado"),
                {"status": "encerrado"},
            ]
        },
        "mes contratos aluguel taxas repasse",
        ["2025-01-01 2 3000.05 300.01 2700.04", "2025-02-01 1 1000.05 100.01 900.04"],
    ),
    "reconcile_rent_fees": ReportCase(
        {
            "contrato_locacao": [
                make_lease("2024-01-31", "2024-04-01", status="encerrado")
            ],
            "conta_receber": [
                make_fee(1, 1),
                make_fee(1, 2),
                make_fee(1, 2),
                make_fee(1, 3, amount="200.01"),
                make_fee(1, 5),
            ],
        },
        "mes esperado titulos lancado problema",
        [
            "2024-02-01 200.00 2 400.00 duplicado",
            "2024-03-01 200.00 1 200.01 divergente",
            "2024-04-01 200.00 0 0.00 faltante",
            "2024-05-01 0.00 1 200.00 indevido",
        ],
    ),
    "reconcile_commissions": ReportCase(
        {
            "venda_imovel": [{"data_venda": "2024-01-31", "valor_venda": "200000.20"}]
            * 2,
            "conta_receber": [
                make_commission(1, "2024-01-31", "5000.01"),
                make_commission(1, "2024-02-29", "5000.01"),
                make_commission(2, "2024-01-31", "5000.00"),
                make_commission(2, "2024-03-01", "5000.01"),
            ],
        },
        "id_venda data_emissao problema",
        ["2 2024-01-31 divergente", "2 2024-02-29 faltante", "2 2024-03-01 indevido"],
    ),
    "reconcile_tax": ReportCase(
        {
            "conta_receber": [
                make_title("2024-01-01", "50.04"),
                make_title("2024-01-31", "50.04"),
            ],
            "conta_pagar": [
                make_title("2024-01-01", "8", id_conta=10),
                make_title("2024-01-01", "40", id_conta=1),
                make_title("2024-02-01", "3", id_conta=10),
            ],
        },
        "mes base devido lancado diferenca diferenca_acumulada",
        [
            "2024-01-01 100.08 8.01 8.00 0.01 0.01",
            "2024-02-01 0.00 0.00 3.00 -3.00 -2.99",
        ],
        "2024-01:2024-02",
    ),
    "duplicate_payables": ReportCase(
        {
            "conta_pagar": [
                make_title("2024-01-01", fornecedor="Água  Clara"),
                make_title("2024-01-08", fornecedor=" agua\tclara"),
                make_title("2024-01-16", fornecedor="Agua Clara"),
                make_title("2024-01-16", fornecedor="Agua Clara", status="cancelado"),
                make_title("2024-01-16", fornecedor="Agua Clara"),
                make_title("2024-01-16", "100.01", fornecedor="Agua Clara"),
                *[{"fornecedor": " "}] * 2,
            ]
        },
        "id_titulo id_anterior dias",
        ["2 1 7", "5 3 0"],
    ),
    "fees_billed_after_sale": ReportCase(
        {
            "venda_imovel": [
                {"data_venda": f"2024-0{month}-01"} for month in (2, 2, 4)
            ],
            "conta_receber": [make_fee(1, month) for month in (1, 2, 3, 4)]
            + [make_fee(1, 4, id_conta=2)],
        },
        "id_venda titulos valor ultima_emissao",
        ["1 0 0.00 None", "2 2 400.00 2024-03-01", "3 1 200.00 2024-04-01"],
    ),
    "titles_aging": ReportCase(
        {
            "conta_receber": [
                *(
                    make_title(days_before_year_end(days), str(2**n))
                    for n, days in enumerate((0, 1, 30, 31, 60, 61, 90, 91))
                ),
                make_title("2024-12-01", paid="2024-12-31"),
                make_title("2024-12-01", status="cancelado"),
            ],
            "conta_pagar": [make_title("2024-12-31", paid="2025-01-01")],
        },
        "origem_sistema faixa titulos valor",
        [
            "AP a_vencer 1 100.00",
            "AR 1_30 2 6.00",
            "AR 31_60 2 24.00",
            "AR 61_90 2 96.00",
            "AR 91_mais 1 128.00",
            "AR a_vencer 1 1.00",
        ],
        "2024-12",
    ),
    "person_statement": ReportCase(
        {
            "conta_receber": [
                make_title("2024-01-05", "10", "2024-01-05"),
                make_title("2024-01-05", "7", "2024-01-04"),
                make_title("2024-01-06", "1"),
                make_title("2024-01-01", status="cancelado"),
            ]
        },
        "ordem id_titulo evento saldo",
        [
            "1 2 pagamento -7.00",
            "2 1 cobranca 3.00",
            "3 2 cobranca 10.00",
            "4 1 pagamento 0.00",
            "5 3 cobranca 1.00",
        ],
    ),
    "collection_curves": ReportCase(
        {
            "conta_receber": [
                make_title("2024-10-15", "25", payment_date)
                for payment_date in ("2024-09-01", "2024-11-30", "2024-12-01", None)
            ]
        },
        "meses emitido recebido parcela",
        ["0 100.00 25.00 0.25", "1 100.00 50.00 0.5", "2 100.00 75.00 0.75"],
    ),
    "arrears_roll_rates": ReportCase(
        {
            "conta_receber": [
                *(
                    make_title(days_before_year_end(days), id_pessoa=days)
                    for days in (0, 30, 31, 61, 62, 91)
                ),
                make_title("2024-11-29", paid="2024-12-31", id_pessoa=500),
                make_title("2024-12-30", "5", id_pessoa=91),
            ]
        },
        "nivel_anterior nivel pessoas valor",
        [
            "0 1 1 100.00",
            "0 2 1 100.00",
            "1 0 1 0.00",
            "1 3 1 100.00",
            "2 3 1 100.00",
            "2 4 1 105.00",
        ],
        where="mes = '2024-12-01'",
    ),
    "late_payment_streaks": ReportCase(
        {
            "conta_receber": [
                *(
                    make_fee(1, 1, "2024-02-01"),
                    make_fee(1, 2),
                    make_fee(1, 2),
                    make_fee(1, 3),
                    make_fee(1, 4, "2024-04-30"),
                ),
                *(make_fee(2, month) for month in (1, 2, 4, 5)),
            ]
        },
        "id_contrato inicio fim meses valor valor_em_aberto",
        ["1 2024-01-01 2024-03-01 3 800.00 600.00"],
    ),
    "approx_payment_delay_quantiles": ReportCase(
        {
            "conta_receber": [
                make_title("2024-12-31", paid=days_before_year_end(10 - n))
                for n in range(101)
            ]
        },
        "ano titulos p50 p90 p99",
        ["2024 101 40 80 89"],
    ),
    "rent_roll_bridge": ReportCase(
        {
            "contrato_locacao": [
                make_lease("2023-06-01", "2024-01-01"),
                make_lease("2024-01-31", "2024-01-31", valor_aluguel="1000.05"),
            ],
            "renovacao_contrato": [{"id_contrato": 2, "nova_data_fim": "2024-02-01"}],
        },
        "mes contratos taxas taxas_novas taxas_perdidas",
        [
            "2024-01-01 2 300.01 100.01 0.00",
            "2024-02-01 1 100.01 0.00 200.00",
            "2024-03-01 0 0.00 0.00 100.01",
        ],
        "2024-01:2024-03",
    ),
    "occupancy_by_month": ReportCase(
        {
            "imovel": [{"criado_em": "2024-02-10 23:59:00"}],
            "contrato_locacao": [
                make_lease("2024-01-01", "2024-02-12"),
                make_lease("2024-02-12", "2024-02-13"),
                make_lease("2024-02-29", "2024-06-01"),
            ],
        },
        "mes imoveis dias_estoque dias_alugados ocupacao",
        ["2024-02-01 1 20 5 0.25"],
        "2024-01:2024-02",
    ),
    "vacancy_spells": ReportCase(
        {
            "contrato_locacao": [
                make_lease("2024-01-01", "2024-03-31"),
                make_lease("2024-01-10", "2024-01-20"),
                make_lease("2024-04-01", "2024-04-29"),
                make_lease("2024-04-02", "2024-04-29"),
                make_lease("2024-05-01", "2024-09-01", valor_aluguel="1900"),
            ]
        },
        "inicio fim dias id_contrato_anterior id_contrato_seguinte variacao_aluguel",
        ["2024-04-30 2024-04-30 1 3 5 -100.00"],
    ),
    "lease_cohort_retention": ReportCase(
        {
            "contrato_locacao": [
                make_lease("2025-10-01", "2025-10-15"),
                make_lease("2025-10-31", "2025-11-30", status="cancelado"),
            ],
            "renovacao_contrato": [{"data_renovacao": "2025-11-30"}] * 2,
        },
        "meses vigentes renovados cancelados retencao",
        ["0 2 0 0 1.0", "1 2 1 0 1.0", "2 1 1 1 0.5"],
    ),
    "agent_month_scorecard": ReportCase(
        {
            "pessoa": [{}] + [{"tipo": "consultor"}] * 3,
            "venda_imovel": [
                {"id_consultor": n, "valor_venda": "200000.20"} for n in (1, 2, 3)
            ],
            "contrato_locacao": [
                make_lease("2025-03-31", "2026-01-01", id_consultor=4)
            ],
        },
        "id_consultor contratos vendas comissao posicao",
        ["2 0 1 10000.02 1", "3 0 1 10000.02 1", "4 1 0 0.00 3"],
        "2025-03",
    ),
    "dre_rollup": ReportCase(
        {
            "conta_receber": [{}],
            "conta_pagar": [{"valor": "20"}, {"valor": "5", "id_conta": 10}],
        },
        "nivel tipo categoria codigo valor parcela_receita",
        [
            "0 * * * 75.00 0.75",
            "1 despesa * * -25.00 -0.25",
            "1 receita * * 100.00 1.0",
            "2 despesa operacional * -20.00 -0.2",
            "2 despesa tributaria * -5.00 -0.05",
            "2 receita operacional * 100.00 1.0",
            "3 despesa operacional 4.3.01 -20.00 -0.2",
            "3 despesa tributaria 4.9.01 -5.00 -0.05",
            "3 receita operacional 3.1.01 100.00 1.0",
        ],
    ),
    "daily_cash_flow": ReportCase(
        {
            "conta_receber": [
                {"data_pagamento": "2024-02-28", "status": "cancelado"},
                {},
            ],
            "conta_pagar": [
                {"data_pagamento": "2024-03-01", "valor": "130", "id_conta": 404}
            ],
        },
        "dia entradas saidas saldo",
        [
            "2024-02-28 100.00 0.00 100.00",
            "2024-02-29 0.00 0.00 100.00",
            "2024-03-01 0.00 130.00 -30.00",
        ],
    ),
    "property_profitability": ReportCase(
        {
            "conta_receber": [
                make_fee(1, m, id_imovel=p)
                for p, m in ((1, 1), (1, 1), (2, 1), (3, 1), (3, 2))
            ],
            "conta_pagar": [{"valor": "100.02"}],
        },
        "id_imovel meses despesa_rateada resultado",
        ["1 1 25.01 374.99", "2 1 25.00 175.00", "3 2 50.01 349.99"],
    ),
    "revenue_concentration": ReportCase(
        {
            "conta_receber": [
                {"id_pessoa": person_id, "valor": amount}
                for person_id, amount in enumerate(("15", "40", "40", "5"), start=1)
            ]
        },
        "posicao id_pessoa parcela_acumulada classe",
        ["1 2 0.4 A", "2 3 0.8 A", "3 1 0.95 B", "4 4 1.0 C"],
    ),
    "receivable_history": ReportCase(
        {
            "conta_receber": [{}, {}],
            "movimento_receber": [
                {"ocorrido_em": "2025-02-01", "valor": "7"},
                {"ocorrido_em": "2025-02-01", "operacao": "exclusao"},
                {"ocorrido_em": "2025-01-01", "valor": "8"},
                {"valor": "-1"},
            ],
        },
        "versao id_movimento valido_ate excluido valor",
        [
            "1 None 2025-01-01 00:00:00 False 100.00",
            "2 3 2025-02-01 00:00:00 False 8.00",
            "3 1 2025-02-01 00:00:00 False 7.00",
            "4 2 None True None",
        ],
    ),
    "label_people": ReportCase(
        {
            "pessoa": [
                {"id_pessoa": 90},
                {"id_pessoa": 7},
                {"tipo": "socio"},
                {"tipo": "Socio"},
            ]
        },
        "id_pessoa rotulo",
        ["3 Sócio 1", "4 None", "7 Cliente 1", "90 Cliente 2"],
    ),
    "related_party_groups": ReportCase(
        {
            "contrato_locacao": [
                {"id_cliente": c, "id_imovel": p}
                for c, p in ((5, 1), (6, 1), (6, 2), (1, 5))
            ],
            "venda_imovel": [{"id_cliente": 4, "id_imovel": 2}],
        },
        "id_cliente grupo clientes imoveis",
        ["1 1 1 1", "4 4 3 2", "5 4 3 2", "6 4 3 2"],
    ),
    "stg_conta_pagar": ReportCase(
        {
            "conta_pagar": [
                {"id_titulo": 1, "fornecedor": " x", "valor": "-1", "status": "PAGO"}
            ]
            * 2
        },
        "*",
        ["1 9 despesa_variavel  x 2024-01-01 2024-01-01 None -1.00 PAGO False"] * 2,
    ),
    "stg_contrato_locacao": ReportCase(
        {
            "contrato_locacao": [
                make_lease("2024-02-01", "2024-01-01", taxa_administracao="1.5")
            ]
        },
        "*",
        ["1 1 1 2 2024-02-01 2024-01-01 2000.00 1.5000 ativo 2020-01-01 00:00:00"],
    ),
    "profile_erp_tables": ReportCase(
        {
            "pessoa": [
                {"nome": n, "criado_em": "2018-11-04 00:30:00.5"}
                for n in ("é", "z", "", "z", "é")
            ],
            "conta_pagar": [{"valor": "9"}, {"valor": "10", "recorrente": True}],
        },
        "tabela coluna linhas nulos distintos minimo maximo moda frequencia",
        [
            "conta_pagar data_pagamento 2 2 0 None None None 0",
            "conta_pagar recorrente 2 0 2 false true false 1",
            "conta_pagar valor 2 0 2 9.00 10.00 9.00 1",
            "conta_receber data_pagamento 0 0 0 None None None 0",
            "conta_receber valor 0 0 0 None None None 0",
            "pessoa criado_em 5 0 1" + " 2018-11-04 00:30:00.500000" * 3 + " 5",
            "pessoa nome 5 0 3  é z 2",
        ],
        where="coluna IN ('nome', 'valor', 'recorrente', 'data_pagamento')"
        " OR coluna = 'criado_em' AND tabela = 'pessoa'",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run all selected reports concurrently, since one small job leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("by-hand")

    def run_report(name):
        case = REPORT_CASES[name]
        options = {"period": Period.parse(case.period)} if case.period else {}
        result_df = JOBS[name](
            spark, write_erp(base_dir / name, **case.tables), **options
        )
        return format_rows(result_df.filter(case.where), *case.columns.split())

    report_names = [
        i.callspec.params["name"]
        for i in request.session.items
        if i.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_report, name) for name in report_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORT_CASES)
def test_report_matches_hand_calculated_result(results, name):
    assert results[name].result() == REPORT_CASES[name].expected
