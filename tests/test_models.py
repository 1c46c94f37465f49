import itertools
import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from rentledger.models.anomalies import ledger_anomaly_scores
from rentledger.models.forecast import dre_forecast
from rentledger.models.risk import (
    late_payment_model,
    lease_cancellation_model,
    payer_segments,
)
from rentledger.models.valuation import (
    property_holding_returns,
    rent_estimate_model,
    repeat_sales_index,
)
from rentledger.period import Period
from rentledger.plans.payers import SKETCHES, approx_distinct_payers, merge_sketches
from rentledger.reports.statements import trial_balance
from rentledger.sources.store import Store
from tests.support import (
    assert_rows_equal,
    find_connected_components,
    solve_rate_by_bisection,
    run_sql,
    format_rows,
    read_source_rows,
)

PREDICTION_COLUMNS = {
    late_payment_model: "probabilidade",
    lease_cancellation_model: "probabilidade",
    rent_estimate_model: "aluguel_estimado",
    dre_forecast: "previsto",
    payer_segments: "segmento",
    ledger_anomaly_scores: "escore",
}


def area_under_curve(predictions):
    labels, scores = (np.array(column) for column in zip(*predictions, strict=True))
    negative_scores = np.sort(scores[~labels])
    rank_sums = sum(
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negative_scores)


def make_modified_source(spark, source_dir, table, **columns):
    df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    overrides = {
        name: expr(sql).cast(df.schema[name].dataType) for name, sql in columns.items()
    }
    return [{table: df.withColumns(overrides)}, source_dir]


def iter_consecutive_sales(source_dir):
    by_property = defaultdict(list)
    for sale in read_source_rows(source_dir, "venda_imovel"):
        if sale["valor_venda"] > 0:
            by_property[sale["id_imovel"]].append(sale)
    for sales in by_property.values():
        yield from itertools.pairwise(
            sorted(sales, key=lambda s: (s["data_venda"], s["id_venda"]))
        )


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
@pytest.mark.parametrize("tables", ["unruly", "empty"])
def test_predictions_are_finite_on_dirty_or_empty_data(spark, request, tables, job):
    predictions = (
        job(spark, request.getfixturevalue(tables))
        .select(PREDICTION_COLUMNS[job])
        .collect()
    )
    assert predictions or tables == "empty"
    assert all(math.isfinite(value) for (value,) in predictions)


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_model_predicts_without_historical_data(spark, erp, job):
    source = erp(
        conta_receber=[{"data_emissao": "2024-08-01"}],
        contrato_locacao=[{}],
        imovel=[{"criado_em": "2024-01-01"}],
    )
    predictions = job(spark, source).select(PREDICTION_COLUMNS[job]).collect()
    assert predictions
    assert all(math.isfinite(value) for (value,) in predictions)


def test_late_payment_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample
):
    predictions = late_payment_model(spark, sample).collect()
    _, expected_labels = run_sql(
        sample,
        """SELECT id_titulo, coalesce(data_pagamento > last_day(data_emissao), true)
           FROM conta_receber JOIN plano_contas USING (id_conta)
           WHERE codigo = '3.1.01' AND status <> 'cancelado'
             AND data_emissao BETWEEN '2024-07-01' AND '2024-12-31'""",
    )
    assert_rows_equal([row[:2] for row in predictions], expected_labels)
    assert area_under_curve([row[1:] for row in predictions]) >= 0.62
    assert (
        abs(np.mean([row.probabilidade - row.atrasado for row in predictions])) <= 0.05
    )


def test_cancellation_model_meets_auc_threshold_on_holdout(spark, sample):
    predictions = lease_cancellation_model(spark, sample).collect()
    leases = read_source_rows(sample, "contrato_locacao")
    assert len(predictions) == sum(row["data_inicio"].year >= 2024 for row in leases)
    assert area_under_curve([row[1:] for row in predictions]) >= 0.67


def test_rent_model_outperforms_median_baseline(spark, sample):
    train_rows = [
        row
        for row in read_source_rows(sample, "imovel")
        if row["criado_em"].year < 2024
    ]
    baseline = np.median([float(row["valor_aluguel"]) for row in train_rows])
    _, rents, predictions = np.array(
        rent_estimate_model(spark, sample).collect(), float
    ).T
    assert np.median(abs(predictions - rents) / rents) <= 0.6 * np.median(
        abs(baseline - rents) / rents
    )


def test_forecast_outperforms_account_mean_baseline(spark, large):
    means = defaultdict(float)
    for row in trial_balance(spark, large, period=Period.years(2021, 2023)).collect():
        means[row.codigo] += float(row.creditos - row.debitos) / 36
    forecast = dre_forecast(spark, large).collect()
    assert len(forecast) == 12 * len(means)
    error = sum(abs(row.previsto - float(row.realizado)) for row in forecast)
    assert error <= 0.8 * sum(
        abs(means[row.codigo] - float(row.realizado)) for row in forecast
    )


def test_forecast_extrapolates_noiseless_trend_and_seasonality(spark, erp):
    receivables = [
        {
            "data_emissao": month,
            "valor": Decimal(1000 + 10 * n + 300 * (month.month == 12)),
        }
        for n, month in enumerate(Period.years(2021, 2024).months)
    ]
    source = erp(
        conta_receber=receivables, conta_pagar=[{"data_emissao": "2024-05-01"}]
    )
    for row in dre_forecast(spark, source).collect():
        expected = float(row.realizado) if row.codigo == "3.1.01" else 0
        assert row.previsto == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (
            late_payment_model,
            "conta_receber",
            {
                "data_pagamento": "IF(data_pagamento > '2024-06-30', NULL, data_pagamento)",
                "status": "IF(status = 'cancelado', status, 'pago')",
            },
        ),
        (
            lease_cancellation_model,
            "contrato_locacao",
            {
                "data_fim": "data_inicio",
                "status": "IF(year(data_inicio) < 2024, status, 'ativo')",
            },
        ),
        (
            rent_estimate_model,
            "imovel",
            {"valor_aluguel": "IF(year(criado_em) < 2024, valor_aluguel, 1)"},
        ),
        (
            dre_forecast,
            "conta_receber",
            {"valor": "IF(year(data_emissao) < 2024, valor, 1)"},
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(spark, tiny, job, table, columns):
    original_predictions, masked_predictions = (
        sorted(
            row[0]
            for row in job(spark, source).select(PREDICTION_COLUMNS[job]).collect()
        )
        for source in (tiny, make_modified_source(spark, tiny, table, **columns))
    )
    assert masked_predictions == pytest.approx(original_predictions)


def test_five_payer_segments_explain_at_least_half_of_variance(spark, sample):
    payers = payer_segments(spark, sample).collect()
    _, expected_features = run_sql(
        sample,
        """SELECT id_pessoa, count(*), sum(valor),
                  avg(coalesce(data_pagamento > data_vencimento, true)::INT),
                  avg((data_pagamento IS NULL)::INT)
           FROM conta_receber WHERE id_pessoa IS NOT NULL AND valor > 0 AND status <> 'cancelado'
           GROUP BY id_pessoa""",
    )
    assert_rows_equal([row[:5] for row in payers], expected_features)

    matrix = np.array(payers, float)
    features, segments = np.c_[np.log(matrix[:, 1:3]), matrix[:, 3:5]], matrix[:, 5]
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == {0, 1, 2, 3, 4}
    inertia = sum(
        features[segments == s].var(0).sum() * (segments == s).sum() for s in range(5)
    )
    assert inertia <= 0.5 * (features**2).sum()


@pytest.mark.parametrize("tables", ["sample", "unruly", "empty"])
def test_holding_returns_match_bisection(spark, request, tables):
    def to_month_index(day):
        return day.year * 12 + day.month

    source_dir = request.getfixturevalue(tables)
    expected = []
    leases = read_source_rows(source_dir, "contrato_locacao")
    for purchase, resale in iter_consecutive_sales(source_dir):
        start = to_month_index(purchase["data_venda"])
        if (months := to_month_index(resale["data_venda"]) - start) < 12:
            continue
        receipts = [(months, float(resale["valor_venda"]))] + [
            (
                m,
                max(
                    float(lease["valor_aluguel"] * (1 - lease["taxa_administracao"])), 0
                ),
            )
            for lease in leases
            if lease["id_imovel"] == purchase["id_imovel"]
            for m in range(1, months + 1)
            if to_month_index(lease["data_inicio"])
            <= start + m
            <= to_month_index(lease["data_fim"])
        ]
        annual_factor = math.exp(
            12 * solve_rate_by_bisection(float(purchase["valor_venda"]), receipts)
        )
        expected.append(
            (
                purchase["id_venda"],
                resale["id_venda"],
                resale["id_imovel"],
                months,
                annual_factor,
            )
        )
    assert_rows_equal(property_holding_returns(spark, source_dir).collect(), expected)


@pytest.mark.parametrize("tables", ["sample", "tiny", "unruly"])
def test_repeat_sales_index_matches_least_squares_on_all_pairs(spark, request, tables):
    def get_quarter(sale):
        return date(
            sale["data_venda"].year, (sale["data_venda"].month - 1) // 3 * 3 + 1, 1
        )

    source_dir = request.getfixturevalue(tables)
    pairs = [
        (
            get_quarter(purchase),
            get_quarter(resale),
            math.log(resale["valor_venda"] / purchase["valor_venda"]),
        )
        for purchase, resale in iter_consecutive_sales(source_dir)
        if get_quarter(purchase) != get_quarter(resale)
    ]
    counts = Counter(q for pair in pairs for q in pair[:2])
    components = find_connected_components(counts, [pair[:2] for pair in pairs])
    quarters = sorted(q for q in counts if components[q] == min(counts))
    design_matrix = [
        [(q == resale) - (q == purchase) for q in quarters[1:]]
        for purchase, resale, _ in pairs
    ]
    log_levels = [
        0,
        *np.linalg.lstsq(design_matrix, [pair[2] for pair in pairs], rcond=None)[0],
    ]
    expected = [
        (q, 100 * math.exp(x), counts[q])
        for q, x in zip(quarters, log_levels, strict=True)
    ]
    assert_rows_equal(repeat_sales_index(spark, source_dir).collect(), expected)


def test_repeat_sales_index_excludes_disconnected_quarters(spark, erp, empty):
    sale_dates = ("2020-01-05", "2020-04-05", "2021-01-05", "2021-04-05")
    sales = [
        {"id_imovel": n // 2, "data_venda": day} for n, day in enumerate(sale_dates)
    ]
    index_df = repeat_sales_index(spark, erp(venda_imovel=sales))
    assert format_rows(index_df) == ["2020-01-01 100.0 1", "2020-04-01 100.0 1"]
    assert repeat_sales_index(spark, empty).isEmpty()


@pytest.mark.parametrize("tables", ["large", "unruly", "empty"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, target, tables):
    source_dir = request.getfixturevalue(tables)
    _, exact_counts = run_sql(
        source_dir,
        """SELECT coalesce(m, y, 'total'), count(*), count(DISTINCT id_pessoa),
                  count(DISTINCT id_imovel)
           FROM (SELECT *, strftime(data_emissao, '%Y-%m') AS m, m[:4] AS y FROM conta_receber)
           GROUP BY ROLLUP (y, m)""",
    )
    approx_df = approx_distinct_payers(spark, source_dir, target)
    for actual, expected in zip(
        sorted(approx_df.collect()), sorted(exact_counts), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)
    assert format_rows(
        merge_sketches(Store(spark, target).read(SKETCHES))
    ) == format_rows(approx_df)


def test_distinct_payer_count_is_zero_when_all_payers_are_null(spark, erp):
    source = erp(conta_receber=[{"id_pessoa": None}])
    counts = format_rows(approx_distinct_payers(spark, source))
    assert counts == ["2024 1 0 1", "2024-01 1 0 1", "total 1 0 1"]


def test_injected_anomalies_rank_among_highest_scores(spark, erp, sample):
    receivables, accounts = read_source_rows(sample, "conta_receber"), read_source_rows(
        sample, "plano_contas"
    )
    payables = read_source_rows(sample, "conta_pagar")
    fee = next(
        row
        for row in receivables
        if row["data_emissao"].day == 1 and row["status"] == "pago"
    )
    anomalies = {
        -1: {"valor": fee["valor"] * 1000},
        -2: {"origem": "imposto"},
        -3: {"data_vencimento": date(2099, 1, 1)},
    }
    receivables += [
        fee | {"id_titulo": entry_id} | overrides
        for entry_id, overrides in anomalies.items()
    ]
    source = erp(conta_receber=receivables, conta_pagar=payables, plano_contas=accounts)
    scores_df = ledger_anomaly_scores(spark, source)
    assert scores_df.count() == len(receivables) + len(payables)
    detected_df = (
        scores_df.orderBy(desc("escore"))
        .limit(len(receivables) // 100)
        .filter("id_titulo < 0")
    )
    assert format_rows(detected_df, "id_titulo", "motivo") == [
        "-1 valor",
        "-2 conta",
        "-3 prazo",
    ]
