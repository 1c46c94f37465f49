"""Validation of feed messages before they are loaded into the ERP.

Each validator deduplicates its feed and adds ``motivo_recusa``, which is null for an accepted
message and otherwise lists every rejection reason.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rentledger.operators.constraints import (
    REASON_COLUMN,
    Rule,
    date_order_rule,
    row_rules,
    value_rules,
    with_rejection_reason,
)
from rentledger.operators.joins import find_hot_keys, salted_lookup
from rentledger.sources.schema import DateOrder
from rentledger.sources.tables import (
    CHANGES,
    COSTS,
    NOTICES,
    PROPOSALS,
    RECEIVABLES,
    UNLESS_DELETED,
)

# The property statuses allowed for each deal type.
ELIGIBLE_PROPERTY_STATUSES = {
    "locacao": ("disponivel",),
    "venda": ("disponivel", "alugado"),
}

NOTICE_AFTER_START = DateOrder("data_inicio", "data_cancelamento", strict=True)


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop exact duplicate messages. Partial aggregation collapses them before the shuffle."""
    return feed.distinct()


def validate_proposals(
    proposals: DataFrame, people: DataFrame, properties: DataFrame
) -> DataFrame:
    """Validate lease and sale proposals, and add the property's list rent and price."""
    price_cols = "valor_aluguel", "valor_venda"
    joined, fk_rules = _join_parent_tables(
        proposals,
        id_cliente=people.select("id_pessoa"),
        id_consultor=people.select("id_pessoa"),
        id_imovel=properties.select("id_imovel", "status", *price_cols),
    )
    lease_date_rule = date_order_rule(PROPOSALS.date_order).only_if(
        "negocio = 'locacao'"
    )
    rules = [*value_rules(PROPOSALS), lease_date_rule, *fk_rules]
    for deal_type, statuses in ELIGIBLE_PROPERTY_STATUSES.items():
        is_ineligible = f"negocio = '{deal_type}' AND status NOT IN ({', '.join(map(repr, statuses))})"
        rules.append(
            Rule("id_imovel", is_ineligible, f"the property is not open to {deal_type}")
        )
    return with_rejection_reason(joined, rules).select(
        *proposals.columns, *price_cols, REASON_COLUMN
    )


def validate_notices(notices: DataFrame, leases: DataFrame) -> DataFrame:
    """Validate cancellation notices: the lease must exist and start before the notice date."""
    joined, fk_rules = _join_parent_tables(
        notices, id_contrato=leases.select("id_contrato", "data_inicio")
    )
    rules = [*value_rules(NOTICES), *fk_rules, date_order_rule(NOTICE_AFTER_START)]
    return with_rejection_reason(joined, rules).select(*notices.columns, REASON_COLUMN)


def validate_costs(costs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Validate reported costs, and look up ``id_conta`` from their account code."""
    joined, fk_rules = _join_parent_tables(
        costs, codigo=accounts.select("codigo", "id_conta", "tipo")
    )
    due_days_rule = Rule(
        "dias_vencimento", "dias_vencimento < 0", "dias_vencimento is negative"
    )
    rules = [
        *value_rules(COSTS),
        *fk_rules,
        Rule("codigo", "tipo <> 'despesa'", "codigo is not an expense account"),
        due_days_rule.only_if("origem = 'despesa_fixa'"),
    ]
    return with_rejection_reason(joined, rules).select(
        *costs.columns, "id_conta", REASON_COLUMN
    )


def validate_changes(
    changes: DataFrame, accounts: DataFrame, people: DataFrame, properties: DataFrame
) -> DataFrame:
    """Validate changes to receivables: all but deletes must satisfy the ERP's title constraints."""
    joined, fk_rules = _join_parent_tables(
        changes,
        id_conta=accounts.select("id_conta"),
        id_pessoa=people.select("id_pessoa"),
        id_imovel=properties.select("id_imovel"),
    )
    rules = [
        rule.only_if(UNLESS_DELETED) if rule.column in RECEIVABLES.columns[1:] else rule
        for rule in row_rules(CHANGES) + fk_rules
    ]
    return with_rejection_reason(joined, rules).select(*changes.columns, REASON_COLUMN)


def _join_parent_tables(
    feed: DataFrame, **parents: DataFrame
) -> tuple[DataFrame, list[Rule]]:
    """Deduplicate the feed and left join each named column to the first column of its parent.

    Also returns the foreign key rules that reject values missing from the parent.
    """
    joined = deduplicate_feed(feed)
    hot_keys = find_hot_keys(feed, *parents)
    fk_rules = []
    for fk_col, parent in parents.items():
        match_col = f"_found_{fk_col}"
        parent = parent.withColumnRenamed(parent.columns[0], fk_col).withColumn(
            match_col, lit(True)
        )
        joined = salted_lookup(
            joined, parent, fk_col, "left", salt=feed.columns[0], hot=hot_keys
        )
        is_orphan = f"{fk_col} IS NOT NULL AND {match_col} IS NULL"
        fk_rules.append(Rule(fk_col, is_orphan, f"{fk_col} is unknown"))
    return joined, fk_rules
