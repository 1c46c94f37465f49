"""Synthetic dirty data that satisfies key and NOT NULL constraints but violates all other rules.

Values are drawn from small pools so that ties, boundary values and duplicates are common. Each
foreign key has one hot value covering a third of the rows. The malformed names are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from rentledger.operators.accounts import STANDARD_ACCOUNTS
from rentledger.sources import tables as declared

SUPPLIERS = [
    "Gráfica São João",
    "GRAFICA  SAO\tJOAO ",
    "Gráfica São\nJoão",
    "Gráfica São Joãos",
    "Gráfica São Joãoss",
    "Grafica Sao Jose",
    "",
    "  \t",
    "a",
    "b",
    "ab",
    "🏠 Imóveis",
    "🏡 Imóveis",
    'Longa "Ltda" \\ ' + "xy" * 900,
    'Longa "Ltda" \\ ' + "xy" * 450 + "z" + "xy" * 450,
]
AMOUNTS = [
    "0.01",
    "0.04",
    "100.00",
    "100.00",
    "1000.05",
    "2500.55",
    "200000.20",
    "99999999.99",
]
RATES = ["0", "0.0001", "0.05", "0.1", "0.1", "0.1234", "1"]


class _DirtyDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability):
        return self.random.random() < probability

    def ids(self, count):
        base_ids = self.random.sample(range(-3, 3 * count), count)
        return [n + 2**40 if self.chance(0.1) else n for n in base_ids]

    def ref(self, ids):
        if self.chance(0.04):
            return 777_777
        return ids[0] if self.chance(1 / 3) else self.pick(ids)

    def word(self, choices):
        value = self.pick(choices)
        return (
            self.pick([value.upper(), value + " ", ""]) if self.chance(0.05) else value
        )

    def money(self):
        return Decimal(self.pick(["0.00", "-100.00"] if self.chance(0.05) else AMOUNTS))

    def rate(self):
        return Decimal(self.pick(["-0.05", "1.0001"] if self.chance(0.05) else RATES))

    def day(self, min_year=2020, max_year=2026):
        month_start = date(
            self.random.randint(min_year, max_year), self.random.randint(1, 12), 1
        )
        return month_start + timedelta(self.pick([-2, -1, -1, 0, 0, 1, 2, 14]))

    def later(
        self,
        day,
        offsets=(-40, -1, 0, 1, 5, 7, 29, 30, 31, 60, 61, 90, 91, 364, 365, 800),
    ):
        return day + timedelta(self.pick(offsets))

    def time(self, min_year=2025, max_year=2025):
        midnight = datetime.combine(self.day(min_year, max_year), datetime.min.time())
        return midnight + timedelta(microseconds=self.pick([0, 0, 1, -1]))

    def or_null(self, value, probability=0.1):
        return None if self.chance(probability) else value

    def feed(self, rows, *required_columns):
        """Inject nulls and duplicate messages, with one message duplicated many times."""
        for row in rows:
            row.setdefault("recebido_em", self.time())
            for column in list(row)[1:]:
                if column not in ("recebido_em", *required_columns):
                    row[column] = self.or_null(row[column], 0.02)
        rows += self.random.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        self.random.shuffle(rows)
        return rows


def generate_dirty_tables(seed):
    """Generate rows for all twelve tables, keyed by table name."""
    gen = _DirtyDataGenerator(seed)
    person_ids, property_ids, lease_ids, sale_ids, title_ids = (
        gen.ids(n) for n in (40, 30, 200, 120, 1500)
    )
    accounts = [account._asdict() for account in STANDARD_ACCOUNTS]
    accounts += [
        {"codigo": "3.9", "tipo": "receita"},
        {"codigo": "9.9", "tipo": "Receita"},
    ]
    account_ids = gen.ids(len(accounts))

    def make_foreign_keys():
        ids = gen.ref(person_ids), gen.ref(property_ids), gen.ref(person_ids[::-1])
        return dict(zip(("id_cliente", "id_imovel", "id_consultor"), ids, strict=True))

    def make_title():
        issue_date = gen.day(2020, 2025)
        return {
            "id_conta": gen.ref(account_ids),
            "origem": gen.word(declared.TITLE_ORIGINS[:2] * 3 + declared.TITLE_ORIGINS),
            "data_emissao": issue_date,
            "data_vencimento": gen.later(
                issue_date, (-1, 0, 0, 1, 5, 5, 5, 7, 29, 30, 31, 60, 400)
            ),
            "data_pagamento": gen.or_null(gen.later(issue_date), 0.3),
            "valor": gen.money(),
            "status": gen.word(declared.TITLE_STATUSES),
        }

    def make_receivable():
        return make_title() | {
            "id_referencia": gen.or_null(gen.ref(lease_ids + sale_ids)),
            "id_pessoa": gen.or_null(gen.ref(person_ids)),
            "id_imovel": gen.or_null(gen.ref(property_ids)),
        }

    def make_lease():
        start_date = gen.day()
        return make_foreign_keys() | {
            "data_inicio": start_date,
            "data_fim": (
                date(2099, 12, 31) if gen.chance(0.02) else gen.later(start_date)
            ),
            "valor_aluguel": gen.money(),
            "taxa_administracao": gen.rate(),
            "status": gen.word(("ativo", *declared.LEASE_STATUSES)),
        }

    def make_proposal():
        start_date = gen.day(2024, 2026)
        arrival_offset = timedelta(
            hours=168 * gen.pick(range(6)), microseconds=gen.pick([0, 0, 1, -1])
        )
        return make_foreign_keys() | {
            "negocio": gen.word(declared.DEAL_KINDS),
            "data_negocio": start_date,
            "data_fim": gen.or_null(gen.later(start_date), 0.5),
            "taxa": gen.rate(),
            "recebido_em": datetime(2025, 3, 3) + arrival_offset,
        }

    def make_change():
        event_time = gen.time()
        delay = timedelta(
            hours=gen.pick([0, 24, 24, 2000]), microseconds=gen.pick([0, 1])
        )
        return make_receivable() | {
            "id_lote": gen.ref(range(150)),
            "operacao": gen.word(("alteracao", *declared.OPERATIONS)),
            "ocorrido_em": event_time,
            "recebido_em": event_time + delay,
            "id_titulo": gen.ref(title_ids[:100] + list(range(9000, 9040))),
        }

    return {
        "pessoa": [
            {
                "id_pessoa": n,
                "nome": gen.pick(SUPPLIERS),
                "tipo": (
                    "consultor" if n == person_ids[-1] else gen.word(declared.ROLES)
                ),
                "criado_em": gen.time(2020, 2025),
            }
            for n in person_ids
        ],
        "imovel": [
            {
                "id_imovel": n,
                "tipo": gen.word(declared.PROPERTY_TYPES),
                "valor_venda": gen.money(),
                "valor_aluguel": gen.money(),
                "status": gen.word(
                    ("disponivel", "disponivel", *declared.PROPERTY_STATUSES)
                ),
                "criado_em": gen.time(2019, 2026),
            }
            for n in property_ids
        ],
        "contrato_locacao": [{"id_contrato": n} | make_lease() for n in lease_ids],
        "renovacao_contrato": [
            {
                "id_renovacao": n,
                "id_contrato": (
                    max(lease_ids) + 1 if gen.chance(0.05) else gen.ref(lease_ids)
                ),
                "data_renovacao": gen.day(),
                "nova_data_fim": gen.day(2022, 2027),
            }
            for n in gen.ids(100)
        ],
        "venda_imovel": [
            {"id_venda": n, "data_venda": gen.day(), "valor_venda": gen.money()}
            | {"percentual_comissao": gen.rate()}
            | make_foreign_keys()
            for n in sale_ids
        ],
        "plano_contas": [
            row | {"id_conta": n} for row, n in zip(accounts, account_ids, strict=True)
        ],
        "conta_receber": [{"id_titulo": n} | make_receivable() for n in title_ids],
        "conta_pagar": [
            {"id_titulo": n, "fornecedor": gen.pick(SUPPLIERS)} | make_title()
            for n in gen.ids(1200)
        ],
        "proposta": gen.feed(
            [{"id_proposta": n} | make_proposal() for n in gen.ids(150)]
        ),
        "aviso_cancelamento": gen.feed(
            [
                {
                    "id_aviso": n,
                    "id_contrato": gen.ref(lease_ids),
                    "data_cancelamento": gen.day(2022),
                }
                for n in gen.ids(120)
            ]
        ),
        "despesa_informada": gen.feed(
            [
                {
                    "id_despesa": n,
                    "origem": gen.word(declared.COST_KINDS),
                    "codigo": gen.word([row["codigo"] for row in accounts]),
                    "fornecedor": gen.pick(SUPPLIERS),
                    "data_despesa": gen.or_null(gen.day(2024, 2026)),
                    "dias_vencimento": gen.or_null(gen.pick([-1, 0, 5, 45])),
                    "valor": gen.money(),
                }
                for n in gen.ids(100)
            ]
        ),
        "movimento_receber": gen.feed(
            [{"id_movimento": n} | make_change() for n in gen.ids(500)],
            "id_lote",
            "ocorrido_em",
        ),
    }
