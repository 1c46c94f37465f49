"""Schema definitions for the eight ERP tables and the four input feeds that are loaded into them.

Readers, data quality checks, feed validation and appends all use these definitions. In addition to
the constraints declared here, monetary amounts must be positive and rates must be between 0 and 1.
"""

from dataclasses import replace

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from rentledger.functions.money import MONEY, RATE
from rentledger.sources.schema import DateOrder, Field, Table

# Allowed values for the enum columns of the ERP tables and feeds.
ROLES = ("cliente", "consultor", "gerente", "socio")
PROPERTY_TYPES = ("apartamento", "casa", "comercial")
PROPERTY_STATUSES = ("disponivel", "alugado", "vendido")
LEASE_STATUSES = ("ativo", "cancelado", "encerrado")
ACCOUNT_TYPES = ("receita", "despesa")
ACCOUNT_CATEGORIES = ("operacional", "administrativa", "financeira", "tributaria")
TITLE_ORIGINS = (
    "aluguel",
    "comissao_venda",
    "despesa_fixa",
    "despesa_variavel",
    "imposto",
)
TITLE_STATUSES = ("aberto", "pago", "cancelado", "vencido")
DEAL_KINDS = ("locacao", "venda")
COST_KINDS = ("despesa_fixa", "despesa_variavel")
OPERATIONS = ("inclusao", "alteracao", "exclusao")

_ID = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()

_CLIENT = Field("id_cliente", _ID, parent=("pessoa", "id_pessoa"))
_AGENT = Field("id_consultor", _ID, parent=("pessoa", "id_pessoa"))
_PROPERTY = Field("id_imovel", _ID, parent=("imovel", "id_imovel"))
_LEASE = Field("id_contrato", _ID, parent=("contrato_locacao", "id_contrato"))
_ACCOUNT = Field("id_conta", _ID, parent=("plano_contas", "id_conta"))
_CREATED_AT = Field("criado_em", _TIME, default="localtimestamp()")
_RECEIVED_AT = Field("recebido_em", _TIME)
_DUE_AFTER_ISSUE = DateOrder("data_emissao", "data_vencimento", strict=False)

PEOPLE = Table(
    "pessoa",
    (
        Field("id_pessoa", _ID, unique=True),
        Field("nome", _TEXT),
        Field("tipo", _TEXT, values=ROLES),
        _CREATED_AT,
    ),
)

PROPERTIES = Table(
    "imovel",
    (
        Field("id_imovel", _ID, unique=True),
        Field("tipo", _TEXT, values=PROPERTY_TYPES),
        Field("valor_venda", MONEY),
        Field("valor_aluguel", MONEY),
        Field("status", _TEXT, values=PROPERTY_STATUSES, default="'disponivel'"),
        _CREATED_AT,
    ),
)

LEASES = Table(
    "contrato_locacao",
    (
        Field("id_contrato", _ID, unique=True),
        _CLIENT,
        _PROPERTY,
        _AGENT,
        Field("data_inicio", _DATE),
        Field("data_fim", _DATE),
        Field("valor_aluguel", MONEY),
        Field("taxa_administracao", RATE),
        Field("status", _TEXT, values=LEASE_STATUSES, default="'ativo'"),
        _CREATED_AT,
    ),
    DateOrder("data_inicio", "data_fim", strict=True),
)

RENEWALS = Table(
    "renovacao_contrato",
    (
        Field("id_renovacao", _ID, unique=True),
        _LEASE,
        Field("data_renovacao", _DATE),
        Field("nova_data_fim", _DATE),
        _CREATED_AT,
    ),
    DateOrder("data_renovacao", "nova_data_fim", strict=True),
)

SALES = Table(
    "venda_imovel",
    (
        Field("id_venda", _ID, unique=True),
        _PROPERTY,
        _CLIENT,
        _AGENT,
        Field("data_venda", _DATE),
        Field("valor_venda", MONEY),
        Field("percentual_comissao", RATE),
        _CREATED_AT,
    ),
)

ACCOUNTS = Table(
    "plano_contas",
    (
        Field("id_conta", _ID, unique=True),
        Field("codigo", _TEXT, unique=True),
        Field("descricao", _TEXT),
        Field("tipo", _TEXT, values=ACCOUNT_TYPES),
        Field("categoria", _TEXT, values=ACCOUNT_CATEGORIES),
    ),
)

RECEIVABLES = Table(
    "conta_receber",
    (
        Field("id_titulo", _ID, unique=True),
        _ACCOUNT,
        Field("origem", _TEXT, values=TITLE_ORIGINS),
        Field("id_referencia", _ID, required=False),
        Field("data_emissao", _DATE),
        Field("data_vencimento", _DATE),
        Field("data_pagamento", _DATE, required=False),
        Field("valor", MONEY),
        Field("status", _TEXT, values=TITLE_STATUSES, default="'aberto'"),
        replace(_CLIENT, name="id_pessoa", required=False),
        replace(_PROPERTY, required=False),
    ),
    _DUE_AFTER_ISSUE,
    filed_by="data_emissao",
)

PAYABLES = Table(
    "conta_pagar",
    (
        Field("id_titulo", _ID, unique=True),
        _ACCOUNT,
        Field("origem", _TEXT, values=TITLE_ORIGINS),
        Field("fornecedor", _TEXT),
        Field("data_emissao", _DATE),
        Field("data_vencimento", _DATE),
        Field("data_pagamento", _DATE, required=False),
        Field("valor", MONEY),
        Field("status", _TEXT, values=TITLE_STATUSES, default="'aberto'"),
        Field("recorrente", BooleanType(), default="false"),
    ),
    _DUE_AFTER_ISSUE,
    filed_by="data_emissao",
)

PROPOSALS = Table(
    "proposta",
    (
        Field("id_proposta", _ID, unique=True),
        Field("negocio", _TEXT, values=DEAL_KINDS),
        _CLIENT,
        _PROPERTY,
        _AGENT,
        Field("data_negocio", _DATE),
        Field("data_fim", _DATE, required=False),
        Field("taxa", RATE),
        Field("observacao", _TEXT, required=False),
        _RECEIVED_AT,
    ),
    DateOrder("data_negocio", "data_fim", strict=True),
)

NOTICES = Table(
    "aviso_cancelamento",
    (
        Field("id_aviso", _ID, unique=True),
        _LEASE,
        Field("data_cancelamento", _DATE),
        Field("motivo", _TEXT, required=False),
        _RECEIVED_AT,
    ),
)

COSTS = Table(
    "despesa_informada",
    (
        Field("id_despesa", _ID, unique=True),
        Field("origem", _TEXT, values=COST_KINDS),
        Field("codigo", _TEXT, parent=("plano_contas", "codigo")),
        Field("fornecedor", _TEXT),
        Field("data_despesa", _DATE, required="origem = 'despesa_variavel'"),
        Field("dias_vencimento", IntegerType(), required="origem = 'despesa_fixa'"),
        Field("valor", MONEY),
        _RECEIVED_AT,
    ),
)

# A CDC event carries the receivable's full after-image; a delete only needs the title ID.
UNLESS_DELETED = "operacao IS DISTINCT FROM 'exclusao'"
CHANGES = Table(
    "movimento_receber",
    (
        Field("id_movimento", _ID, unique=True),
        Field("id_lote", _ID),
        Field("operacao", _TEXT, values=OPERATIONS),
        Field("ocorrido_em", _TIME),
        _RECEIVED_AT,
        Field("id_titulo", _ID),
        *(
            replace(field, required=UNLESS_DELETED) if field.required else field
            for field in RECEIVABLES.fields[1:]
        ),
    ),
    _DUE_AFTER_ISSUE,
)

ERP_TABLES = (
    PEOPLE,
    PROPERTIES,
    LEASES,
    RENEWALS,
    SALES,
    ACCOUNTS,
    RECEIVABLES,
    PAYABLES,
)
FEEDS = (PROPOSALS, NOTICES, COSTS, CHANGES)
ALL_TABLES = ERP_TABLES + FEEDS
ACCOUNTING_TABLES = (RECEIVABLES, PAYABLES, ACCOUNTS)
