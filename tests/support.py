"""Test helpers for building small source datasets and comparing results."""

import math
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from rentledger.operators.accounts import STANDARD_ACCOUNTS
from rentledger.sources.tables import ALL_TABLES

TABLES = {table.name: table for table in ALL_TABLES}

_PARTY_DEFAULTS = {"id_cliente": 1, "id_consultor": 2, "id_imovel": 1}
_TITLE_DEFAULTS = {"data_emissao": "2024-01-01", "valor": "100.00", "status": "pago"}
_RECEIVABLE_DEFAULTS = {
    **_TITLE_DEFAULTS,
    "id_conta": 1,
    "origem": "aluguel",
    "id_pessoa": 1,
    "id_imovel": 1,
}

# A valid synthetic row for each table. Tests specify only the columns they override.
_TABLE_DEFAULTS = {
    "pessoa": {"nome": "Pessoa Inventada", "tipo": "cliente"},
    "imovel": {
        "tipo": "casa",
        "valor_venda": "300000.00",
        "valor_aluguel": "2000.00",
        "status": "disponivel",
    },
    "contrato_locacao": {
        **_PARTY_DEFAULTS,
        "data_inicio": "2024-07-01",
        "data_fim": "2025-06-30",
        "valor_aluguel": "2000.00",
        "taxa_administracao": "0.1",
        "status": "ativo",
    },
    "renovacao_contrato": {
        "id_contrato": 1,
        "data_renovacao": "2025-01-01",
        "nova_data_fim": "2026-06-30",
    },
    "venda_imovel": {
        **_PARTY_DEFAULTS,
        "data_venda": "2025-03-10",
        "valor_venda": "300000.00",
        "percentual_comissao": "0.05",
    },
    "plano_contas": {
        "descricao": "Conta",
        "tipo": "despesa",
        "categoria": "operacional",
    },
    "conta_receber": _RECEIVABLE_DEFAULTS,
    "conta_pagar": {
        **_TITLE_DEFAULTS,
        "id_conta": 9,
        "origem": "despesa_variavel",
        "fornecedor": "Fornecedor Inventado",
        "recorrente": False,
    },
    "proposta": {
        **_PARTY_DEFAULTS,
        "negocio": "locacao",
        "data_negocio": "2025-03-09",
        "taxa": "0.1",
    },
    "aviso_cancelamento": {"id_contrato": 1, "data_cancelamento": "2025-02-10"},
    "despesa_informada": {
        "origem": "despesa_variavel",
        "codigo": "4.3.01",
        "fornecedor": "Fornecedor Inventado",
        "data_despesa": "2025-01-20",
        "valor": "100.00",
    },
    "movimento_receber": {
        **_RECEIVABLE_DEFAULTS,
        "id_lote": 1,
        "id_titulo": 1,
        "operacao": "alteracao",
        "ocorrido_em": "2025-01-01 08:00:00",
    },
}
_STRING_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the source table's schema, filling in column defaults.

    Primary keys default to a sequence starting at 1. Dates and amounts may be given as strings.
    """
    table, records = TABLES[table_name], []
    for row_number, overrides in enumerate(rows, start=1):
        row = {
            table.key: row_number,
            "criado_em": "2020-01-01",
            "recebido_em": "2025-01-01 09:00:00",
        }
        row |= _TABLE_DEFAULTS[table_name] | overrides
        row.setdefault("data_vencimento", row.get("data_emissao"))
        for field in table.fields:
            if isinstance(row.get(field.name), str):
                row[field.name] = _STRING_PARSERS.get(type(field.type), str)(
                    row[field.name]
                )
        records.append(row)
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def write_erp(source_dir, **tables):
    """Write all twelve ERP tables as Parquet and return the directory path.

    Defaults to the standard chart of accounts, one client, one agent and one property.
    """
    tables = {
        "pessoa": [{}, {"tipo": "consultor"}],
        "imovel": [{}],
        "plano_contas": [account._asdict() for account in STANDARD_ACCOUNTS],
    } | tables
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{source_dir}/{name}.parquet"
        )
    return str(source_dir)


def read_source_rows(source_dir, table_name):
    """Read a source table into a list of dictionaries without using Spark."""
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def get_sql_file(job):
    """Return the job's reference SQL file from the ``sql`` directory next to its module."""
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"


def run_sql(source_dir, sql):
    """Run ``sql`` on the source tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, job, source_dir):
    columns, expected = run_sql(
        source_dir, get_sql_file(job).read_text(encoding="utf-8")
    )
    assert result_df.columns == columns
    assert_rows_equal(result_df.collect(), expected)


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal ignoring order, with a relative tolerance for floats."""

    def sort_key(row):
        return [(v is None, 0 if v is None or isinstance(v, float) else v) for v in row]

    def values_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9)
        return type(left) is type(right) and left == right

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert all(map(values_equal, left, right)), f"{left} is not {right}"


def format_rows(df, *columns):
    """Format rows as sorted, space-separated strings to keep expected values short."""
    selected_df = df.select(*columns) if columns else df
    return sorted(" ".join(map(str, row)) for row in selected_df.collect())


def list_files(directory):
    return sorted(path for path in Path(directory).rglob("*") if path.is_file())


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, propagating labels to convergence."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def is_one_edit_apart(left, right):
    """Return whether the Levenshtein distance between two strings is exactly 1."""
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def plain_name(name):
    """Normalize a name's accents, case and whitespace using Python's own Unicode tables."""
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return " ".join(unaccented.lower().split())


def solve_rate_by_bisection(price, cash_flows):
    """Find the monthly log return that discounts ``(month, amount)`` cash flows to ``price``."""
    low, high = -50.0, 50.0
    for _ in range(100):
        rate = (low + high) / 2
        present_value = sum(
            amount * math.exp(min(-month * rate, 600)) for month, amount in cash_flows
        )
        low, high = (rate, high) if present_value > price else (low, rate)
    return low
