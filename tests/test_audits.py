"""Tests for audit reports on data that violates ERP constraints with nulls and duplicate IDs."""

import pytest
from pyspark.sql.functions import expr

from rentledger.reports import audits
from rentledger.reports.audits import fees_billed_after_sale, reconcile_rent_fees
from tests.support import assert_matches_sql, format_rows


def make_rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def test_fees_billed_after_sale_handles_nulls_and_duplicate_ids(spark, erp):
    sales = make_rows(
        "id_venda id_imovel data_venda",
        (1, 1, None),
        (2, 1, "2024-03-01"),
        (3, 2, "2024-01-01"),
        (3, 3, "2024-01-01"),
        (4, None, "2024-01-01"),
        (5, 4, "2024-01-01"),
        (None, 4, "2024-06-01"),
        (6, 5, None),
    )
    fees = make_rows(
        "id_imovel data_emissao valor",
        (1, None, "1"),
        (1, "2024-02-29", "2"),
        (1, "2024-03-01", "4"),
        (1, "2024-04-01", None),
        (2, "2023-12-31", "8"),
        (2, "2024-02-01", "16"),
        (3, "2024-05-01", "32"),
        (4, None, "64"),
        (4, "2024-02-01", "128"),
        (5, "2024-02-01", "256"),
        (None, "2024-02-01", "512"),
        (404, "2024-02-01", "1024"),
    )
    billed_df = fees_billed_after_sale(
        spark, erp(venda_imovel=sales, conta_receber=fees)
    )
    # Null dates sort first, sales with the same ID share their fees, and a sale with a null ID
    # is counted as a fee.
    assert format_rows(
        billed_df, "id_venda", "id_imovel", "titulos", "valor", "ultima_emissao"
    ) == [
        "1 1 2 3.00 2024-02-29",
        "2 1 2 4.00 2024-04-01",
        "3 2 2 48.00 2024-05-01",
        "3 3 2 48.00 2024-05-01",
        "4 None 0 0.00 None",
        "5 4 2 128.00 2024-06-01",
        "6 5 1 256.00 2024-02-01",
        "None 4 0 0.00 None",
    ]


@pytest.mark.parametrize("crowded", ["false", "true", "id_contrato <=> 1"])
def test_reconcile_rent_fees_handles_nulls_and_duplicate_ids(
    spark, erp, monkeypatch, crowded
):
    monkeypatch.setattr(audits, "is_hot", lambda *_: expr(crowded))
    leases = make_rows(
        "id_contrato data_inicio data_fim valor_aluguel",
        (1, "2024-01-01", "2024-02-29", "2000"),
        (1, "2024-02-01", "2024-03-31", "3000"),
        (2, None, "2024-01-31", "2000"),
        (3, "2024-01-01", "2024-01-31", None),
        (4, "2024-01-01", "2024-02-29", "2000"),
        (None, "2024-01-01", "2024-01-31", "2000"),
    )
    fees = make_rows(
        "id_titulo id_referencia data_emissao valor",
        (1, 1, "2024-01-31", "200"),
        (2, 1, "2024-02-01", "200"),
        (3, 2, "2024-01-01", "200"),
        (4, 4, "2024-01-01", None),
        (5, 4, "2024-02-01", "200"),
        (5, 4, "2024-02-01", "200"),
        (6, 4, None, "200"),
        (7, None, "2024-01-01", "200"),
        (8, 404, "2024-01-01", "200"),
    )
    assert format_rows(
        reconcile_rent_fees(spark, erp(contrato_locacao=leases, conta_receber=fees))
    ) == [
        "1 2024-02-01 300.00 1 200.00 divergente",
        "1 2024-03-01 300.00 0 0.00 faltante",
        "2 2024-01-01 0.00 1 200.00 indevido",
        "4 2024-01-01 200.00 1 0.00 divergente",
        "4 2024-02-01 200.00 2 400.00 duplicado",
        "404 2024-01-01 0.00 1 200.00 indevido",
        "None 2024-01-01 200.00 0 0.00 faltante",
    ]


@pytest.mark.parametrize("job", [fees_billed_after_sale, reconcile_rent_fees])
@pytest.mark.parametrize(
    "tables",
    [
        {"conta_receber": [{"id_referencia": 1}]},
        {"contrato_locacao": [{}], "venda_imovel": [{}]},
    ],
)
def test_audits_match_sql_when_fees_or_deals_are_empty(spark, erp, job, tables):
    source = erp(**tables)
    assert_matches_sql(job(spark, source), job, source)
