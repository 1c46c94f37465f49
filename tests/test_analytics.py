import pytest

from rentledger.errors import QualityError
from rentledger.period import Period
from rentledger.plans import analytics
from rentledger.plans.load import load_erp_tables
from rentledger.plans.payables import revenue_tax
from rentledger.reports.statements import revenue_by_month
from tests.support import format_rows

MIXED_LEDGER_TABLES = {
    "conta_receber": [
        {"data_emissao": "2025-01-10"},
        {"data_emissao": "2025-01-10"},
        {"data_emissao": "2025-01-20", "valor": "50.00", "status": "cancelado"},
        {"data_emissao": "2025-03-01", "valor": "10.00", "id_conta": 9},
        {"data_emissao": "2025-02-01", "id_conta": 404},
    ],
    "conta_pagar": [
        {"data_emissao": "2025-01-31", "valor": "30.00", "id_conta": 1},
        {"data_emissao": "2025-03-05", "valor": "70.00", "status": "aberto"},
    ],
}


def test_source_table_sets_sign_and_account_sets_statement_line(spark, erp):
    statement_df = analytics.dre_mensal(spark, erp(**MIXED_LEDGER_TABLES))
    assert format_rows(statement_df) == [
        "2025-01-01 220.00 0.00 220.00",
        "2025-03-01 0.00 60.00 -60.00",
    ]


def test_payables_do_not_reduce_tax_base(spark, erp):
    source = erp(**MIXED_LEDGER_TABLES)
    quarter = Period.parse("2025-01:2025-03")
    tax_base_df = revenue_by_month(spark, source, period=quarter)
    assert format_rows(tax_base_df) == [
        "2025-01-01 250.00",
        "2025-02-01 0.00",
        "2025-03-01 0.00",
    ]
    assert format_rows(revenue_tax(spark, source, period=quarter), "valor") == ["20.00"]


def test_mart_is_sorted_by_month(spark, sample):
    months = [row.mes for row in analytics.dre_mensal(spark, sample).collect()]
    assert months == sorted(months)


def test_models_are_persistent_views_replaced_on_rerun(spark, erp):
    analytics.build_analytics_models(spark, erp(conta_receber=[{}]), database="built")
    analytics.build_analytics_models(
        spark, erp(**MIXED_LEDGER_TABLES), database="built"
    )
    new_session = spark.newSession()
    table_types = {
        table.name: table.tableType for table in new_session.catalog.listTables("built")
    }
    assert {table_types[model] for model in analytics.CONTROL_COLUMNS} == {"VIEW"}
    assert new_session.table("built.mart_dre_mensal").count() == 2


def test_models_reflect_subsequent_loads_into_target(spark, erp, target):
    load_erp_tables(spark, erp(conta_receber=[{}]), target)
    analytics.dre_mensal(spark, target, database="following")
    load_erp_tables(spark, erp(conta_receber=[{}, {}, {}]), target)
    assert format_rows(spark.table("following.mart_dre_mensal"), "receita") == [
        "300.00"
    ]


def test_each_dashboard_dataset_matches_its_measure(spark, erp):
    series_df = analytics.dashboard_series(spark, erp(**MIXED_LEDGER_TABLES))
    for measure, name in analytics.SERIES.items():
        expected = format_rows(
            series_df.filter(series_df.medida == measure), "mes", "valor"
        )
        assert format_rows(spark.table(f"analytics.{name}")) == expected


def test_failed_model_check_does_not_skip_other_checks(spark, erp):
    changes = [
        {"operacao": "inclusao", "id_titulo": key} for key in (1, 1, 1, 2, None, None)
    ]
    source = erp(movimento_receber=changes)
    results_df = analytics.check_analytics_models(spark, source)
    assert results_df.count() == 10
    assert format_rows(results_df.filter("NOT aprovado")) == [
        "stg_titulos_novos id_titulo not_null 6 2 False",
        "stg_titulos_novos id_titulo unique 6 1 False",
    ]
    with pytest.raises(QualityError, match="unique on stg_titulos_novos.id_titulo"):
        analytics.check_analytics_models(spark, source, strict=True)


def test_collection_list_reads_only_refreshed_table(spark, erp, target):
    for count in (3, 2):
        source = erp(conta_receber=[{"status": "aberto"}] * count + [{}])
        collectable_df = analytics.open_titles_model_chain(spark, source, target)
    assert collectable_df.count() == 2
    assert [target in path for path in collectable_df.inputFiles()] == [True]
