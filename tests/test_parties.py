"""Entity resolution tests. All names are fictional and their typos are intentional."""

import itertools
import random
from collections import defaultdict

import pytest

from rentledger.operators.graph import connected_components
from rentledger.operators.similarity import generate_wildcard_patterns
from rentledger.reports.parties import resolve_duplicate_people, supplier_name_groups
from tests.support import (
    assert_rows_equal,
    find_connected_components,
    is_one_edit_apart,
    plain_name,
    format_rows,
    read_source_rows,
)


def group_by_label(labels):
    groups = defaultdict(set)
    for node, label in labels:
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize(("size", "remainder"), [(3000, 500), (12, 0)])
def test_connected_components_on_chain_star_and_random_edges(spark, size, remainder):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(size)]
    edges += [(-(2**63), -n) for n in range(1, size)]
    edges += [
        tuple(rng.sample(range(10_000, 10_000 + size), 2)) for _ in range(size // 2)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(
        [*edges, *edges[:50], (77_777, 77_777)], "a long, b long"
    )
    labels = connected_components(edges_df, remainder).collect()
    assert group_by_label(labels) == group_by_label(expected.items())


def test_strings_share_wildcard_pattern_iff_one_edit_apart(spark):
    texts = {
        "".join(t) for size in range(5) for t in itertools.product("a:🏠", repeat=size)
    }
    rng = random.Random(4)
    for size in (63, 64, 65, 128, 4224, 4225):
        text = "".join(rng.choices("ab", k=size))
        for pos in (0, 62, 63, 64, 65, size - 1):
            prefix, suffix = text[:pos], text[pos + 1 :]
            texts |= {
                text,
                prefix + suffix,
                prefix + "c" + suffix,
                prefix + "c" + text[pos:],
            }
    texts = sorted(texts)

    texts_df = spark.createDataFrame(enumerate(texts), "id long, text string")
    ids_by_pattern = defaultdict(list)
    for text_id, pattern in generate_wildcard_patterns(
        texts_df, "id", "text"
    ).collect():
        ids_by_pattern[pattern].append(text_id)
    matches = {
        pair
        for ids in ids_by_pattern.values()
        for pair in itertools.combinations(sorted(ids), 2)
    }
    all_pairs = itertools.combinations(range(len(texts)), 2)
    assert matches == {
        (a, b) for a, b in all_pairs if is_one_edit_apart(texts[a], texts[b])
    }


@pytest.mark.parametrize("tables", ["sample", "unruly", "empty"])
def test_supplier_groups_match_brute_force_comparison(spark, request, tables):
    source = request.getfixturevalue(tables)
    payables_by_name = defaultdict(list)
    for row in read_source_rows(source, "conta_pagar"):
        payables_by_name[plain_name(row["fornecedor"])].append(row)
    payables_by_name.pop("", None)
    edges = [
        pair
        for pair in itertools.combinations(payables_by_name, 2)
        if is_one_edit_apart(*pair)
    ]

    expected = []
    for names in group_by_label(
        find_connected_components(payables_by_name, edges).items()
    ):
        group_rows = [row for name in names for row in payables_by_name[name]]
        group_summary = min(row["id_titulo"] for row in group_rows), sum(
            row["valor"] for row in group_rows
        )
        for name in names:
            total_amount = sum(row["valor"] for row in payables_by_name[name])
            expected.append(
                (name, len(payables_by_name[name]), total_amount, *group_summary)
            )
    assert_rows_equal(supplier_name_groups(spark, source).collect(), expected)


def test_merging_people_requires_similar_name_and_shared_property(spark, erp):
    people = [
        {"nome": "Zélia Quorim", "criado_em": "2022-01-01"},
        {"nome": "ZELIA  QUORIM", "criado_em": "2021-01-01"},
        {"nome": "Zelia Qorim", "criado_em": "2023-01-01"},
        {"nome": "Zélia Quorim"},
        {"nome": "Brando Vexel"},
        {"nome": " "},
        {"nome": ""},
        {"nome": "Zélia Quorim", "tipo": "gerente"},
        {"nome": "Zelia Qorin"},
    ]

    def make_deal(client_id, property_id, agent_id):
        return {
            "id_cliente": client_id,
            "id_imovel": property_id,
            "id_consultor": agent_id,
        }

    source = erp(
        pessoa=people,
        contrato_locacao=[
            make_deal(1, 10, 91),
            make_deal(2, 10, 92),
            make_deal(4, 91, 10),
        ]
        + [make_deal(client_id, 10, 91) for client_id in (5, 6, 7, 8, 9)],
        venda_imovel=[make_deal(3, 30, 92)],
    )
    assert format_rows(resolve_duplicate_people(spark, source).drop("nome_normal")) == [
        "1 2 True 2 1 True",
        "2 2 False 2 1 True",
        "3 3 False 1 0 True",
        "4 4 False 1 1 False",
        "5 5 False 1 0 False",
        "6 6 False 1 0 False",
        "7 7 False 1 0 False",
        "9 9 False 1 0 False",
    ]


def test_detects_duplicates_injected_into_sample_clients(spark, erp, sample):
    people = read_source_rows(sample, "pessoa")
    leases = read_source_rows(sample, "contrato_locacao")
    clients = {row["id_pessoa"]: row for row in people if row["tipo"] == "cliente"}
    injected = {}
    for new_id, lease in enumerate(random.Random(6).sample(leases, 200), start=10**6):
        if original := clients.get(lease["id_cliente"]):
            misspelled_name = (original["nome"][:3] + original["nome"][4:]).upper()
            people.append(
                {
                    "id_pessoa": new_id,
                    "nome": misspelled_name,
                    "criado_em": "2026-01-01",
                }
            )
            leases.append(lease | {"id_contrato": new_id, "id_cliente": new_id})
            injected[new_id] = original["id_pessoa"]
    resolved_df = resolve_duplicate_people(
        spark, erp(pessoa=people, contrato_locacao=leases)
    )
    merged = dict(
        resolved_df.filter("duplicado").select("id_pessoa", "id_sobrevivente").collect()
    )
    assert len(injected.items() & merged.items()) >= 0.98 * len(injected)
    assert len(merged) <= 1.05 * len(injected)
