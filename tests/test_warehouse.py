"""Tests for warehouse deployment, the star schema, monthly partitioning and release expiration."""

import shutil
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rentledger.errors import ConfigurationError, SourceError
from rentledger.operators import joins
from rentledger.period import Period
from rentledger.plans import star
from rentledger.plans.archive import read_titles, store_titles_by_month
from rentledger.plans.billing import bill_rent_fees
from rentledger.plans.load import load_erp_tables
from rentledger.plans.releases import (
    read_release_statements,
    expire_releases,
    stage_accounting_tables,
)
from rentledger.plans.warehouse import deploy_warehouse, open_warehouse
from rentledger.reports.statements import revenue_by_month
from rentledger.sources.catalog import ReleasePointer
from rentledger.sources.erp import Erp
from rentledger.sources.files import OwnedFolder
from rentledger.sources.store import Store
from rentledger.sources.tables import ERP_TABLES
from tests.support import assert_matches_sql, list_files, format_rows

TITLES = [
    {"data_emissao": "2024-01-31", "data_vencimento": "2024-06-30"},
    {"data_emissao": "2024-02-01", "data_vencimento": "2024-02-06"},
    {"data_emissao": "2024-03-15", "data_vencimento": "2023-12-01"},
]


def get_scanned_months(df):
    return sorted(
        Path(f).parent.name[-10:-3] for f in df.inputFiles() if "conta_receber" in f
    )


def test_open_warehouse_requires_only_target_path(spark, erp, target, tmp_path):
    source = erp(conta_receber=TITLES)
    source_dfs = {table.name: Erp(spark, source)[table] for table in ERP_TABLES}
    inventory_df = deploy_warehouse(
        spark, source_dfs, target, database="raw", models_database="marts"
    )
    assert_matches_sql(inventory_df, deploy_warehouse, source)

    new_session = spark.newSession()
    copied_target = str(shutil.copytree(target, tmp_path / "elsewhere"))
    views = open_warehouse(new_session, copied_target, "raw_later", "marts_later")
    mart_df = new_session.table(views["analytics", "mart_dre_mensal"])
    assert (len(views), format_rows(mart_df, "receita")) == (14, ["100.00"] * 3)
    assert all(copied_target in path for path in mart_df.inputFiles())
    with pytest.raises(SourceError, match="no warehouse"):
        open_warehouse(spark, source)


@pytest.mark.parametrize(
    "job", [deploy_warehouse, store_titles_by_month, star.build_ledger_star]
)
def test_failed_rerun_preserves_previous_tables(spark, erp, target, monkeypatch, job):
    def get_segments_by_table():
        store = Store(spark, target)
        return {table: store.segments(table) for table in store}

    job(spark, erp(conta_receber=[{}]), target)
    segments_before = get_segments_by_table()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "publish", lambda _: 1 / 0)
        job(spark, erp(conta_receber=TITLES), target)
    assert get_segments_by_table() == segments_before


def test_period_filter_prunes_monthly_partitions(spark, erp, target):
    source = erp(conta_receber=TITLES, contrato_locacao=[{"data_fim": "2025-02-01"}])
    store_titles_by_month(spark, source, target)

    def read_range(date_column, start, end):
        bounds = map(date.fromisoformat, (start, end))
        df = read_titles(Store(spark, target), "conta_receber", *bounds, date_column)
        return format_rows(df, "id_titulo"), get_scanned_months(df)

    assert read_range("data_emissao", "2024-01-31", "2024-02-01") == (
        ["1", "2"],
        ["2024-01", "2024-02"],
    )
    assert read_range("data_vencimento", "2024-06-30", "2024-06-30") == (
        ["1"],
        ["2024-01"],
    )
    assert read_range("data_vencimento", "2023-01-01", "2024-02-05") == (
        ["3"],
        ["2024-03"],
    )
    assert read_range("data_vencimento", "2024-07-01", "2030-01-01") == ([], [])

    bill_rent_fees(spark, source, target)
    assert len(read_range("data_vencimento", "2024-07-01", "2030-01-01")[0]) == 2
    revenue_df = revenue_by_month(
        spark, [target, source], period=Period.parse("2025-02")
    )
    assert (format_rows(revenue_df), get_scanned_months(revenue_df)) == (
        ["2025-02-01 200.00"],
        ["2025-02"],
    )


def test_each_fact_joins_to_one_row_per_dimension(spark, erp, target):
    source = erp(
        contrato_locacao=[{}, {"id_consultor": 404}],
        venda_imovel=[{"id_consultor": 1}],
        conta_receber=[
            {"id_referencia": 1},
            {
                "id_referencia": 1,
                "origem": "comissao_venda",
                "id_pessoa": 404,
                "id_imovel": None,
            },
            {"id_referencia": 2, "data_emissao": "2024-04-01"},
            {"id_conta": 404},
        ],
        conta_pagar=[{}],
    )
    assert format_rows(
        star.build_ledger_star(spark, source, target).drop("data_lancamento", "ano")
    ) == [
        "AP 1 1 -100.00 4.3.01 None desconhecido None desconhecido None",
        "AR 1 1 100.00 3.1.01 1 cliente 1 casa 2",
        "AR 2 1 100.00 3.1.01 None desconhecido None desconhecido 1",
        "AR 3 2 100.00 3.1.01 1 cliente 1 casa None",
    ]
    store = Store(spark, target)
    row_counts = {
        table: store.read(table).count() for table in store if table != star.FACT_TABLE
    }
    assert row_counts == {
        "dim_dia": 92,
        "dim_conta": 10,
        "dim_pessoa": 3,
        "dim_imovel": 2,
    }


@pytest.mark.parametrize("broadcast_rows", [0, 4, joins.MAX_BROADCAST_ROWS])
def test_star_schema_follows_join_semantics_for_null_unmatched_and_duplicate_keys(
    spark, erp, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    source = erp(
        pessoa=[{}, {}, {}, {"id_pessoa": 3, "tipo": "socio"}, {"id_pessoa": None}],
        imovel=[{}, {}, {"id_imovel": 2}],
        contrato_locacao=[{"id_consultor": agent_id} for agent_id in (2, 3, 404, None)],
        venda_imovel=[{}, {"id_venda": 1, "id_consultor": 1}],
        conta_receber=[
            {"id_referencia": 1},
            {"id_referencia": 1, "id_titulo": 1},
            {"id_referencia": 2},
            {"id_referencia": 3, "id_pessoa": 404, "id_imovel": 404},
            {"id_referencia": 4, "id_pessoa": None, "id_imovel": None},
            {"id_pessoa": 3},
            {"id_imovel": 2},
            {"id_referencia": 1, "origem": "comissao_venda"},
        ],
        conta_pagar=[{"id_titulo": 9}, {"id_titulo": 10, "data_emissao": None}],
    )
    columns = "id_titulo", "id_pessoa", "tipo_pessoa", "id_imovel", "id_consultor"
    # A duplicate dimension key doubles the fact row on write, and again when it is read back.
    assert format_rows(star.build_ledger_star(spark, source), *columns) == [
        *["1 1 cliente 1 2"] * 2,
        *["3 1 cliente 1 3"] * 4,
        "4 None desconhecido None None",
        "5 None desconhecido None None",
        *["6 3 cliente 1 None"] * 2,
        *["6 3 socio 1 None"] * 2,
        *["7 1 cliente 2 None"] * 4,
        "8 1 cliente 1 1",
        "8 1 cliente 1 2",
        "9 None desconhecido None None",
    ]


def test_expire_releases_retains_latest_and_deletes_older(
    spark, erp, target, monkeypatch
):
    sources = [
        erp(conta_receber=[{}] * count, contrato_locacao=[{}]) for count in (1, 2)
    ]
    for source in sources:
        load_erp_tables(spark, source, target, database="tidied")
    for month in ("2025-01", "2025-02"):
        bill_rent_fees(spark, target, target, period=Period.parse(month))
    stage_accounting_tables(spark, sources[0], target)
    Path(target, "notes.txt").write_text("someone else's")
    source_files = list_files(sources[0]) + list_files(sources[1])
    expected_rows = format_rows(
        read_release_statements(spark, target).filter("versao > 2")
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(OwnedFolder, "remove", lambda _: 1 / 0)
        expire_releases(spark, target, keep=2)
    assert format_rows(read_release_statements(spark, target)) == expected_rows

    removed, skipped = expire_releases(spark, target, keep=2)
    assert len(removed) >= 8 + 3
    assert not skipped
    assert not any(Path(urlparse(folder).path).exists() for folder in removed)
    assert format_rows(read_release_statements(spark, target)) == expected_rows
    assert spark.table("tidied.conta_receber").count() == 4
    catalog_names = {
        table: name
        for name, table in ReleasePointer.of(spark, "tidied")._tables().items()
    }
    assert spark.sql(f"SHOW PARTITIONS {catalog_names['pessoa']}").count() == 1
    assert all(path.exists() for path in [*source_files, Path(target, "notes.txt")])
    assert expire_releases(spark, target, keep=2) == ([], [])
    with pytest.raises(SourceError, match="does not offer"):
        Store(spark, target, release=2)
    with pytest.raises(ConfigurationError):
        expire_releases(spark, target, keep=0)


def test_expire_releases_reports_and_skips_folders_from_another_run(
    spark, erp, target, tmp_path
):
    for _ in range(2):
        stage_accounting_tables(
            spark, erp(conta_receber=[{}], conta_pagar=[{}]), target
        ).publish()
    copied_target = shutil.copytree(target, tmp_path / "inherited")
    files_before = list_files(copied_target)
    removed, skipped = expire_releases(spark, str(copied_target), keep=1)
    assert (removed, len(skipped)) == ([], 3)
    assert all(path.exists() for path in files_before)
    assert Store(spark, copied_target).offered_releases() == range(2, 3)
