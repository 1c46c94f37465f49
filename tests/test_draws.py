import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from rentledger.functions.draws import seeded_hash
from rentledger.operators.sampling import sample_n, sample_n_per_group
from rentledger.plans.billing import bill_rent_fees
from rentledger.plans.lifecycle import propose_renewals
from rentledger.reports.draws import (
    assign_agents,
    offer_properties_to_agents,
    project_payment_dates,
    sample_active_leases,
)
from rentledger.reports.portfolio import expiring_leases
from rentledger.sources.store import Store
from tests.support import TABLES, format_rows, read_source_rows

SAMPLING_JOBS = [
    sample_active_leases,
    assign_agents,
    offer_properties_to_agents,
    project_payment_dates,
    propose_renewals,
    bill_rent_fees,
]


@pytest.mark.parametrize("job", SAMPLING_JOBS)
def test_sampling_depends_on_seed_not_row_order(spark, tiny, job):
    repartitioned = {
        name: spark.read.schema(table.schema)
        .parquet(f"{tiny}/{name}.parquet")
        .repartition(5)
        for name, table in TABLES.items()
    }
    baseline = format_rows(job(spark, tiny))
    assert format_rows(job(spark, repartitioned)) == baseline
    assert format_rows(job(spark, tiny, seed=7)) != baseline


@pytest.mark.parametrize("job", SAMPLING_JOBS)
def test_empty_input_returns_empty_result(spark, empty, job):
    assert job(spark, empty).isEmpty()


@pytest.mark.parametrize("n", [0, 1, 100, 15_000, 30_000])
def test_sample_n_selects_lowest_hashes(spark, n):
    df = spark.range(20_000)
    hash_col = seeded_hash(1, "test", "id")
    expected_ids = [row.id for row in df.orderBy(hash_col).take(n)]
    sampled = sample_n(df, n, hash_col, ["id"]).collect()
    assert sorted((row.ordem, row.id) for row in sampled) == list(
        enumerate(expected_ids, start=1)
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_sample_n_per_group_selects_lowest_hashes_in_each_group(spark, n):
    df = spark.range(4000).withColumn("g", when(col("id") > 1, col("id") % 2))
    hash_col = seeded_hash(1, "test", "id")
    groups = defaultdict(list)
    for row in df.orderBy(hash_col).collect():
        groups[row.g].append(row.id)
    expected = {
        (i, rank) for ids in groups.values() for rank, i in enumerate(ids[:n], start=1)
    }
    sampled = sample_n_per_group(df, ["g"], n, hash_col, ["id"]).collect()
    assert {(row.id, row.ordem) for row in sampled} == expected


def test_sampled_leases_are_active_and_unchanged(spark, sample):
    leases = {
        row["id_contrato"]: row for row in read_source_rows(sample, "contrato_locacao")
    }
    sampled = [row.asDict() for row in sample_active_leases(spark, sample).collect()]
    assert sorted(row.pop("ordem") for row in sampled) == list(range(1, 101))
    assert len({row["id_contrato"] for row in sampled}) == 100
    for row in sampled:
        assert (row | {"status": "ativo"}).items() <= leases[row["id_contrato"]].items()


def test_assigns_agents_only_to_proposals_without_valid_agent(spark, unruly):
    agent_ids = {
        p["id_pessoa"]
        for p in read_source_rows(unruly, "pessoa")
        if p["tipo"] == "consultor"
    }
    original_agents = {
        p["id_proposta"]: p["id_consultor"]
        for p in read_source_rows(unruly, "proposta")
    }
    assigned = assign_agents(spark, unruly).collect()
    assert sorted(row.id_proposta for row in assigned) == sorted(original_agents)
    for row in assigned:
        assert row.id_consultor in agent_ids
        assert row.sorteado == (original_agents[row.id_proposta] not in agent_ids)
        assert row.sorteado or row.id_consultor == original_agents[row.id_proposta]


def test_agent_assignment_is_uniform_and_independent_of_other_proposals(spark, erp):
    agents = [{"tipo": "consultor"}] * 20
    large_df = assign_agents(
        spark, erp(pessoa=agents, proposta=[{"id_consultor": None}] * 8000)
    )
    small_df = assign_agents(
        spark, erp(pessoa=agents, proposta=[{"id_consultor": None}] * 50)
    )
    counts_by_agent = Counter(row.id_consultor for row in large_df.collect())
    assert len(counts_by_agent) == 20
    assert all(
        abs(count - 400) < 5 * math.sqrt(400) for count in counts_by_agent.values()
    )
    assert set(format_rows(small_df)) < set(format_rows(large_df))


def test_proposal_stays_unassigned_when_no_agents_exist(spark, erp):
    assert format_rows(assign_agents(spark, erp(pessoa=[{}], proposta=[{}]))) == [
        "1 None True"
    ]


def test_each_agent_is_offered_two_sellable_properties_per_month(spark, sample):
    prices = {
        row["id_imovel"]: row["valor_venda"]
        for row in read_source_rows(sample, "imovel")
        if row["status"] in ("disponivel", "alugado")
    }
    agent_count = sum(
        row["tipo"] == "consultor" for row in read_source_rows(sample, "pessoa")
    )
    offers = defaultdict(dict)
    for row in offer_properties_to_agents(spark, sample).collect():
        assert prices[row.id_imovel] == row.valor_venda
        offers[row.mes, row.id_consultor][row.ordem] = row.id_imovel
    assert len(offers) == 12 * agent_count
    assert all(
        sorted(pair) == [1, 2] and pair[1] != pair[2] for pair in offers.values()
    )
    assert len({(pair[1], pair[2]) for pair in offers.values()}) > 0.98 * len(offers)


@pytest.mark.parametrize(("status", "offers"), [("alugado", 12), ("vendido", 0)])
def test_offers_are_limited_by_sellable_property_count(spark, erp, status, offers):
    assert (
        offer_properties_to_agents(spark, erp(imovel=[{"status": status}])).count()
        == offers
    )


def test_80_percent_of_rent_receivables_are_projected_on_time(spark, sample):
    flags_by_month = defaultdict(list)
    for _, issue_date, _, payment_date in project_payment_dates(
        spark, sample
    ).collect():
        months_late = (
            (payment_date.year - issue_date.year) * 12
            + payment_date.month
            - issue_date.month
        )
        assert (payment_date.day, months_late) in ((11, 0), (11, 1))
        flags_by_month[issue_date.replace(day=1)].append(months_late == 0)
    all_flags = [
        on_time for month_flags in flags_by_month.values() for on_time in month_flags
    ]
    receivables = read_source_rows(sample, "conta_receber")
    assert len(all_flags) == sum(row["origem"] == "aluguel" for row in receivables)
    for flags in (all_flags, *flags_by_month.values()):
        assert abs(sum(flags) / len(flags) - 0.8) <= 2 / math.sqrt(len(flags))


def test_renewals_are_sampled_from_expiring_leases_per_month(spark, unruly):
    candidates = defaultdict(set)
    sampled = defaultdict(dict)
    for row in expiring_leases(spark, unruly).collect():
        candidates[row.mes].add(row.id_contrato)
    for row in propose_renewals(spark, unruly).collect():
        assert 0 <= (row.data_renovacao - row.mes).days <= 7
        sampled[row.mes][row.id_contrato] = row.ordem
    assert sampled.keys() == candidates.keys()
    for month, lease_ids in candidates.items():
        assert sampled[month].keys() <= lease_ids
        assert sorted(sampled[month].values()) == [1, 2, 3, 4][: len(lease_ids)]


def test_propose_renewals_appends_idempotently(spark, erp, target):
    source = erp(
        contrato_locacao=[{"data_fim": "2025-03-02"}],
        renovacao_contrato=[{"id_renovacao": 40}],
    )
    for _ in range(2):
        proposed = propose_renewals(spark, source, target).collect()
    assert {row.nova_data_fim for row in proposed} == {date(2026, 3, 2)}
    renewals_df = Store(spark, target).read("renovacao_contrato")
    assert format_rows(renewals_df.dropna(), "id_renovacao") == ["40", "41", "42", "43"]
