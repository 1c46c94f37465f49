import itertools

import pytest

from rentledger.errors import QualityError
from rentledger.plans import checks
from rentledger.plans.analytics import (
    check_analytics_models,
    dre_mensal,
    fato_financeiro,
)
from rentledger.plans.billing import bill_rent_fees
from rentledger.plans.closing import run_business_year
from rentledger.plans.lifecycle import apply_renewals
from rentledger.plans.load import load_erp_tables, load_standard_accounts
from rentledger.sources import catalog
from rentledger.sources.store import Store
from rentledger.sources.tables import ERP_TABLES
from tests.support import assert_matches_sql, format_rows, read_source_rows

INVALID_TABLES = {
    "conta_receber": [
        {"id_titulo": 1},
        {"id_titulo": 1},
        {"valor": None},
        {"status": "PAGO", "valor": "0.00", "id_conta": 99},
        {"data_vencimento": "2023-12-31"},
        {"id_titulo": None},
        {"valor": "0.01", "status": "vencido", "id_pessoa": None, "id_referencia": 404},
    ],
    "conta_pagar": [{"id_titulo": 1, "fornecedor": ""}],
    "contrato_locacao": [
        {"data_fim": "2024-07-01"},
        {"taxa_administracao": "1.0001"},
        {"taxa_administracao": "0"},
        {"taxa_administracao": "1"},
    ],
    "imovel": [{"id_imovel": 1}, {"id_imovel": 1, "valor_venda": None}],
    "plano_contas": [{"codigo": "1"}, {"codigo": "1"}, {"id_conta": 9, "codigo": "1 "}],
}


def test_bad_rows_are_reported_and_leave_the_earlier_load(spark, erp, target):
    load_erp_tables(spark, erp(conta_receber=[{}]), target, database="kept")
    faulty = erp(**INVALID_TABLES)
    totals = load_erp_tables(spark, faulty, target, database="kept")
    assert_matches_sql(totals, load_erp_tables, faulty)

    store = Store(spark, target)
    assert (
        store.read("conta_receber").count()
        == spark.table("kept.conta_receber").count()
        == 1
    )
    assert store.read("conta_pagar").isEmpty()
    assert format_rows(store.read("violacoes"), "tabela", "id", "motivo_recusa") == [
        "conta_receber 1 id_titulo is repeated",
        "conta_receber 1 id_titulo is repeated",
        "conta_receber 3 valor is missing",
        "conta_receber 4 status is not an accepted value; valor is not positive;"
        " id_conta is unknown",
        "conta_receber 5 data_vencimento is before data_emissao",
        "conta_receber None id_titulo is missing",
        "contrato_locacao 1 data_fim is not after data_inicio",
        "contrato_locacao 2 taxa_administracao is outside 0 to 1",
        "imovel 1 id_imovel is repeated",
        "imovel 1 valor_venda is missing; id_imovel is repeated",
        "plano_contas 1 codigo is repeated",
        "plano_contas 2 codigo is repeated",
    ]


def test_faults_are_found_when_they_are_too_many_to_broadcast(spark, erp, monkeypatch):
    for module in ("joins", "constraints"):
        monkeypatch.setattr(f"rentledger.operators.{module}.MAX_BROADCAST_ROWS", 0)
    faulty = erp(
        **INVALID_TABLES | {"conta_receber": INVALID_TABLES["conta_receber"] * 5}
    )
    assert_matches_sql(load_erp_tables(spark, faulty), load_erp_tables, faulty)


def test_loaded_views_show_what_later_jobs_publish(spark, erp, target):
    source = erp(contrato_locacao=[{}], renovacao_contrato=[{}])
    load_erp_tables(spark, source, target, database="living")
    apply_renewals(spark, target, target)
    bill_rent_fees(spark, target, target)
    assert format_rows(spark.table("living.contrato_locacao"), "data_fim") == [
        "2026-06-30"
    ]
    assert format_rows(spark.table("living.dre_mensal"), "receita") == ["200.00"] * 12


def test_a_strict_load_raises(spark, erp, target):
    with pytest.raises(QualityError, match="1 rows break"):
        load_erp_tables(
            spark, erp(conta_receber=[{"id_imovel": 404}]), target, strict=True
        )
    assert "conta_receber" not in Store(spark, target)


@pytest.mark.parametrize(
    "check",
    [
        checks.check_unique,
        checks.check_not_null,
        checks.check_accepted_values,
        checks.check_ranges,
        checks.check_date_order,
        checks.check_foreign_keys,
    ],
)
def test_checks_hold_up_when_keys_repeat_and_required_columns_are_null(
    spark, erp, check
):
    source = erp(**INVALID_TABLES)
    findings = check(spark, source)
    assert not findings.isEmpty()
    assert_matches_sql(findings, check, source)


def test_standard_accounts_are_matched_by_code(spark, erp, target):
    chart = [{"id_conta": 7, "codigo": "4.3.01"}, {"id_conta": 1, "codigo": "3.1.01"}]
    source = erp(plano_contas=chart, conta_receber=[{}])
    for _ in range(2):
        matched = load_standard_accounts(spark, source, target)
    found = format_rows(matched, "codigo", "id_conta", "confere", "titulos")
    assert {"3.1.01 1 False 1", "4.3.01 7 True 0", "4.9.01 None False 0"} < set(found)
    assert Store(spark, target).read("plano_contas_padrao").dropna().count() == 10


@pytest.mark.parametrize("job", [load_erp_tables, run_business_year])
def test_views_show_one_whole_load_after_every_step_of_the_next(
    spark, erp, monkeypatch, job
):
    database = f"whole_{job.__name__}"
    publish_view = catalog.publish_view
    seen = []

    def source(count):
        one_month = [{"data_fim": "2025-01-05"}] * count
        titles = dict.fromkeys(
            ("conta_receber", "conta_pagar", "despesa_informada"), [{}] * count
        )
        return erp(contrato_locacao=one_month, **titles)

    def publish_and_look(*arguments):
        view = publish_view(*arguments)
        tables = (
            "contrato_locacao",
            "conta_receber",
            "conta_pagar WHERE origem <> 'imposto'",
        )
        counts = " UNION ALL ".join(
            f"SELECT count(*) FROM {database}.{table}" for table in tables
        )
        seen.append({count for (count,) in spark.sql(counts).collect()})
        return view

    job(spark, source(1), database=database)
    for module in ("sources.catalog", "plans.steps"):
        monkeypatch.setattr(f"rentledger.{module}.publish_view", publish_and_look)
    job(spark, source(2), database=database)
    assert [counts for counts, _ in itertools.groupby(seen)] == [{1}, {2}]


def test_a_database_that_moved_on_does_not_follow_its_earlier_target(
    spark, erp, target
):
    load_erp_tables(spark, erp(contrato_locacao=[{}]), target, database="moved")
    load_erp_tables(spark, erp(conta_receber=[{}]), database="moved")
    bill_rent_fees(spark, target, target)
    assert spark.table("moved.conta_receber").count() == 1


@pytest.mark.parametrize(
    "fault", [{"id_titulo": 1}, {"id_pessoa": 3}, {"id_imovel": 2**40}, {"valor": "0"}]
)
def test_a_single_fault_is_enough_to_stop_a_load(spark, erp, fault):
    with pytest.raises(QualityError):
        load_erp_tables(spark, erp(conta_receber=[{}, fault]), strict=True)


def test_a_clean_load_reads_its_rows_three_times(spark, sample, rows_moved):
    stored = sum(len(read_source_rows(sample, table.name)) for table in ERP_TABLES)
    read = rows_moved(lambda: load_erp_tables(spark, sample).collect()).read
    assert 3 * stored <= read < 3.1 * stored


def test_model_tests_shuffle_far_fewer_rows_than_there_are_keys(
    spark, sample, rows_moved
):
    shuffled = rows_moved(lambda: check_analytics_models(spark, sample)).shuffled
    assert 0 < shuffled < len(read_source_rows(sample, "conta_receber")) / 5
