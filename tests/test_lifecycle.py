import pytest

from rentledger.plans import lifecycle
from rentledger.plans.changes import commit_receivable_batches, merge_receivable_changes
from rentledger.reports.portfolio import expiring_leases
from rentledger.sources.store import Store
from tests.support import TABLES, format_rows


def test_expiration_window_includes_day_60(spark, erp):
    source = erp(
        contrato_locacao=[{"data_fim": "2025-03-02"}, {"data_fim": "2025-03-03"}]
    )
    assert format_rows(
        expiring_leases(spark, source), "id_contrato", "mes", "dias_restantes"
    ) == [
        "1 2025-01-01 60",
        "1 2025-02-01 29",
        "1 2025-03-01 1",
        "2 2025-02-01 30",
        "2 2025-03-01 2",
    ]


def test_lifecycle_publishes_both_snapshots_and_quarantines_invalid_rows(
    spark, erp, target
):
    source = erp(
        imovel=[{"status": "alugado"}, {}, {"status": "vendido"}],
        contrato_locacao=[
            {},
            {"data_fim": "2025-01-31"},
            {"data_fim": "2025-01-31"},
            {},
        ],
        renovacao_contrato=[{"id_contrato": 3}, {"id_contrato": 5}],
        aviso_cancelamento=[
            *({"id_contrato": lease_id} for lease_id in (1, 2, 3, 5, None)),
            {"id_contrato": 4, "data_cancelamento": "2024-07-01"},
        ],
        proposta=[
            {"id_imovel": 2},
            {"id_imovel": 1},
            {"id_imovel": 2, "id_consultor": None, "taxa": "1.5"},
            {"id_imovel": 404, "data_fim": "2025-03-09"},
            {"negocio": "venda"},
        ],
    )
    for _ in range(2):
        leases_df = lifecycle.run_lease_lifecycle(spark, source, target)
    assert format_rows(
        leases_df, "id_contrato", "data_fim", "status", "id_proposta"
    ) == [
        "1 2025-02-10 cancelado None",
        "2 2025-01-31 cancelado None",
        "3 2025-02-10 cancelado None",
        "4 2025-06-30 ativo None",
        "5 2026-02-28 ativo 1",
    ]
    store = Store(spark, target)
    statuses = format_rows(store.read("imovel"), "id_imovel", "status")
    assert statuses == ["1 disponivel", "2 alugado", "3 vendido"]
    assert format_rows(
        store.read("quarentena_proposta_locacao"), "id_proposta", "motivo_recusa"
    ) == [
        "2 the property is not open to locacao",
        "3 id_consultor is missing; taxa is outside 0 to 1",
        "4 data_fim is not after data_negocio; id_imovel is unknown",
    ]
    assert format_rows(
        store.read("quarentena_aviso_cancelamento"), "id_aviso", "motivo_recusa"
    ) == [
        "4 id_contrato is unknown",
        "5 id_contrato is missing",
        "6 data_cancelamento is not after data_inicio",
    ]


def test_lifecycle_rerun_on_own_output_does_not_duplicate_leases(spark, erp, target):
    source = erp(contrato_locacao=[{"status": "cancelado"}], proposta=[{}])
    for _ in range(2):
        leases_df = lifecycle.run_lease_lifecycle(spark, [target, source], target)
    assert format_rows(leases_df, "id_contrato") == ["1", "2"]


def test_incremental_run_originates_leases_only_for_new_proposals(spark, erp, target):
    existing_leases = [{"id_contrato": 2**33}]
    first = {"id_proposta": 9}
    second = {"id_proposta": 4}
    for proposals in ([first], [first, second, second]):
        source = erp(contrato_locacao=existing_leases, proposta=proposals)
        originated_df = lifecycle.originate_leases(spark, source, target)
    assert format_rows(originated_df, "id_proposta", "id_contrato") == [
        f"4 {2**33 + 2}",
        f"9 {2**33 + 1}",
    ]
    assert Store(spark, target).read("contrato_locacao").dropna().count() == 3


def test_record_sales_marks_property_sold(spark, erp, target):
    source = erp(
        imovel=[{"status": "alugado"}, {"status": "vendido"}, {}],
        proposta=[
            {"negocio": "venda", "id_imovel": n, "data_fim": "2020-01-01"}
            for n in (1, 2)
        ],
    )
    assert format_rows(lifecycle.record_sales(spark, source, target), "id_venda") == [
        "1"
    ]
    store = Store(spark, target)
    assert format_rows(
        store.read("imovel").filter("status = 'vendido'"), "id_imovel"
    ) == ["1", "2"]
    assert format_rows(store.read("quarentena_proposta_venda"), "id_proposta") == ["2"]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (lifecycle.apply_renewals, "contrato_locacao"),
        (lifecycle.cancel_leases, "contrato_locacao"),
        (lifecycle.property_status, "imovel"),
        (lifecycle.cascade_delete_leases, "renovacao_contrato"),
        (merge_receivable_changes, "conta_receber"),
    ],
)
def test_job_is_idempotent_on_own_output(spark, unruly, target, job, table):
    job(spark, unruly, target)
    first_run = format_rows(Store(spark, target).read(table), *TABLES[table].columns)
    job(spark, [target, unruly], target)
    assert (
        format_rows(Store(spark, target).read(table), *TABLES[table].columns)
        == first_run
    )


def test_interrupted_cascade_delete_publishes_neither_table(
    spark, erp, target, monkeypatch
):
    original_replace = Store.replace

    def fail_on_renewals(store, table, df):
        if table == "renovacao_contrato":
            raise InterruptedError
        return original_replace(store, table, df)

    monkeypatch.setattr(Store, "replace", fail_on_renewals)
    with pytest.raises(InterruptedError):
        lifecycle.cascade_delete_leases(spark, erp(contrato_locacao=[{}]), target)
    assert "contrato_locacao" not in Store(spark, target)


def test_invalid_change_quarantines_entire_batch(spark, erp, target):
    changes = [
        {"id_lote": 1},
        {"id_lote": 1, "id_pessoa": 404},
        {"id_lote": 2},
        {"id_lote": 2, "operacao": "exclusao", "valor": "-1", "id_conta": None},
    ]
    source = erp(movimento_receber=changes)
    for _ in range(2):
        batch_results_df = commit_receivable_batches(spark, source, target)
    assert format_rows(batch_results_df) == ["1 2 1 2 0", "2 2 0 None 2"]
    quarantined_df = Store(spark, target).read("quarentena_lotes")
    assert format_rows(quarantined_df, "id_movimento", "motivo_recusa") == [
        "1 None",
        "2 id_pessoa is unknown",
    ]


def test_rerun_does_not_quarantine_recorded_sale(spark, erp, target):
    source = erp(proposta=[{"negocio": "venda"}])
    for _ in range(2):
        assert format_rows(
            lifecycle.record_sales(spark, [target, source], target), "id_venda"
        ) == ["1"]
    assert Store(spark, target).read("quarentena_proposta_venda").isEmpty()


def test_lifecycle_preserves_sold_status(spark, erp, target):
    lifecycle.run_lease_lifecycle(
        spark, erp(contrato_locacao=[{}], venda_imovel=[{}]), target
    )
    assert format_rows(Store(spark, target).read("imovel"), "status") == ["vendido"]
