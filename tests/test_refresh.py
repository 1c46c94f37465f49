import pytest

from rentledger.plans.refresh import LEDGER, STATEMENT, refresh_dre_incrementally
from rentledger.sources.store import Store
from tests.support import list_files, format_rows

LEDGER_TABLES = {
    "conta_receber": [{"data_emissao": f"2024-0{month}-10"} for month in (1, 2, 3)],
    "conta_pagar": [{"id_titulo": 2, "data_emissao": "2024-03-10", "valor": "30.00"}],
}
REDATED_TITLE = {
    "id_titulo": 2,
    "data_emissao": "2024-05-10",
    "ocorrido_em": "2025-03-01",
}


def test_only_affected_months_are_rewritten(spark, erp, target):
    source = erp(**LEDGER_TABLES, movimento_receber=[REDATED_TITLE])
    refresh_dre_incrementally(spark, source, target, cutoffs=[])
    store_before = Store(spark, target)

    assert format_rows(refresh_dre_incrementally(spark, source, target)) == [
        "2024-01-01 100.00 0.00 100.00 0.00",
        "2024-03-01 100.00 30.00 70.00 0.00",
        "2024-05-01 100.00 0.00 100.00 100.00",
    ]
    for table in (LEDGER, STATEMENT):
        old_segments, new_segments = store_before.segments(table), Store(
            spark, target
        ).segments(table)
        assert {month for month, _ in old_segments.items() ^ new_segments.items()} == {
            "2024-02-01",
            "2024-05-01",
        }

    files_before = list_files(target)
    refresh_dre_incrementally(spark, source, target)
    assert list_files(target) == files_before


def test_out_of_order_update_does_not_restore_deleted_title(spark, erp, target):
    delete_event = {"id_titulo": 2, "operacao": "exclusao", "ocorrido_em": "2025-04-01"}
    source = erp(
        **LEDGER_TABLES,
        movimento_receber=[delete_event, REDATED_TITLE | {"recebido_em": "2025-08-01"}],
    )
    statement_df = refresh_dre_incrementally(spark, source, target)
    assert format_rows(statement_df, "mes") == ["2024-01-01", "2024-03-01"]


def test_late_event_behind_watermark_is_applied(spark, erp, target):
    refresh_dre_incrementally(
        spark, erp(**LEDGER_TABLES, movimento_receber=[REDATED_TITLE]), target
    )
    late_event = {"valor": "7.00", "recebido_em": "2024-12-31"}
    source = erp(**LEDGER_TABLES, movimento_receber=[REDATED_TITLE, late_event])
    assert format_rows(
        refresh_dre_incrementally(spark, source, target), "mes", "ajuste"
    ) == [
        "2024-01-01 -93.00",
        "2024-03-01 0.00",
        "2024-05-01 100.00",
    ]


@pytest.mark.parametrize("received", ["2025-01-01 09:00:00", "2024-12-31"])
def test_refresh_matches_full_rebuild_when_old_feed_files_are_removed(
    spark, erp, target, received
):
    amount_update = {"id_movimento": 2, "valor": "7.00", "recebido_em": received}
    for feed in ([REDATED_TITLE], [amount_update], [REDATED_TITLE, amount_update]):
        statement_df = refresh_dre_incrementally(
            spark, erp(**LEDGER_TABLES, movimento_receber=feed), target
        )
        if amount_update in feed:
            assert format_rows(statement_df, "mes", "receita", "ajuste") == [
                "2024-01-01 7.00 -93.00",
                "2024-03-01 100.00 0.00",
                "2024-05-01 100.00 100.00",
            ]
    assert Store(spark, target).release == 3
