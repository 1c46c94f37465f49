"""Evaluate the declared integrity constraints as queries that return their violations."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_set,
    expr,
    lit,
)
from pyspark.sql.types import LongType, StructType

from rentledger.functions.money import MONEY, RATE
from rentledger.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_or_salted_lookup,
    union_all,
)
from rentledger.sources.literals import create_literal_df
from rentledger.sources.schema import DateOrder, Field, Table
from rentledger.sources.scratch import materialize

_log = logging.getLogger(__name__)

REASON_COLUMN = "motivo_recusa"
VIOLATIONS_SCHEMA = (
    StructType()
    .add("tabela", "string")
    .add("id", "long")
    .add(REASON_COLUMN, "string")
    .add("linha", "string")
)


class Rule(NamedTuple):
    """A row-level constraint. A row passes if the SQL condition ``broken`` is false or null."""

    column: str
    broken: str
    reason: str

    def only_if(self, condition: str) -> "Rule":
        return self._replace(broken=f"({condition}) AND ({self.broken})")


class KeyRule(NamedTuple):
    """A uniqueness constraint on a field if ``unique`` is set, else a foreign key constraint."""

    table: Table
    field: Field
    unique: bool

    @property
    def reason(self) -> str:
        return f"{self.field.name} is {'repeated' if self.unique else 'unknown'}"

    @property
    def domain(self) -> tuple[str, str]:
        """The table and column of the unique key, or of the referenced parent key."""
        return (self.table.name, self.field.name) if self.unique else self.field.parent


class KeyViolations(NamedTuple):
    """The distinct values that violate a key rule, and an upper bound on their count.

    The first column of ``values`` is named after the rule's field.
    """

    values: DataFrame
    at_most: int

    def joined_to(self, df: DataFrame, how: str, flag: str = "_bad") -> DataFrame:
        """Join rows of the rule's table to the violating values; ``flag`` is true on a match."""
        column = self.values.columns[0]
        flags_df = self.values.select(column, lit(True).alias(flag))
        return broadcast_or_salted_lookup(
            df, flags_df, column, how, salt=df.columns, at_most=self.at_most
        )


def not_null_rules(table: Table) -> list[Rule]:
    """Return rules checking that required columns are not null."""
    rules = []
    for field in table.fields:
        if field.required:
            rule = Rule(field.name, f"{field.name} IS NULL", f"{field.name} is missing")
            rules.append(
                rule if field.required is True else rule.only_if(field.required)
            )
    return rules


def vocabulary_rules(table: Table) -> list[Rule]:
    """Return rules checking that each value exactly matches one of its field's accepted values."""
    return [
        Rule(
            field.name,
            f"{field.name} NOT IN ({', '.join(map(repr, field.values))})",
            f"{field.name} is not an accepted value",
        )
        for field in table.fields
        if field.values
    ]


def range_rules(table: Table) -> list[Rule]:
    """Return rules checking that amounts are positive and rates are between 0 and 1 inclusive."""
    amount_columns = [field.name for field in table.fields if field.type == MONEY]
    rate_columns = [field.name for field in table.fields if field.type == RATE]
    return [
        *(
            Rule(name, f"{name} <= 0", f"{name} is not positive")
            for name in amount_columns
        ),
        *(
            Rule(name, f"{name} < 0 OR {name} > 1", f"{name} is outside 0 to 1")
            for name in rate_columns
        ),
    ]


def date_order_rule(order: DateOrder) -> Rule:
    """Return a rule checking that two date columns are in chronological order."""
    earlier, later = order.earlier, order.later
    if order.strict:
        return Rule(later, f"{later} <= {earlier}", f"{later} is not after {earlier}")
    return Rule(later, f"{later} < {earlier}", f"{later} is before {earlier}")


def value_rules(table: Table) -> list[Rule]:
    """Return the column-level rules: not-null, accepted-value and range checks."""
    return not_null_rules(table) + vocabulary_rules(table) + range_rules(table)


def row_rules(table: Table) -> list[Rule]:
    """Return all rules that can be evaluated on a single row."""
    return value_rules(table) + (
        [date_order_rule(table.date_order)] if table.date_order else []
    )


def unique_key_rules(table: Table) -> list[KeyRule]:
    """Return rules checking that unique keys have no duplicates."""
    return [
        KeyRule(table, field, unique=True) for field in table.fields if field.unique
    ]


def foreign_key_rules(table: Table) -> list[KeyRule]:
    """Return rules checking that non-null foreign keys reference an existing parent row."""
    return [
        KeyRule(table, field, unique=False) for field in table.fields if field.parent
    ]


def with_rejection_reason(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add ``motivo_recusa``, listing every rule the row violates, or null for a valid row."""
    reasons_sql = ", ".join(
        f"IF({rule.broken}, '{rule.reason}', NULL)" for rule in rules
    )
    return df.withColumn(
        REASON_COLUMN, expr(f"nullif(concat_ws('; ', {reasons_sql}), '')")
    )


def row_identifier_sql(table: Table) -> tuple[str, str]:
    """Return SQL for the ``tabela`` and ``id`` columns that identify a row in a report."""
    return f"'{table.name}' AS tabela", f"{table.key} AS id"


def find_invalid_values(
    df: DataFrame, table: Table, rules: list[Rule], value_type: str
) -> DataFrame:
    """Return ``tabela``, ``id``, ``coluna`` and ``valor`` for each violation, in a single scan."""
    checks_sql = ", ".join(
        f"struct('{rule.column}' AS coluna, CAST({rule.column} AS {value_type}) AS valor,"
        f" {rule.broken} AS broken)"
        for rule in rules
    )
    return (
        df.filter(_any_violation_sql(rules))
        .selectExpr(*row_identifier_sql(table), f"inline(array({checks_sql}))")
        .filter("broken")
        .drop("broken")
    )


def find_key_violations(
    dfs: Mapping[str, DataFrame], rules: list[KeyRule]
) -> dict[KeyRule, KeyViolations]:
    """Map each violated key rule to the values that violate it.

    Duplicate values include their row count as ``linhas``. A first pass over all tables shuffles
    only summaries of their keys, and only tables with violations are scanned again.
    """
    candidate_dfs = []
    references_by_parent = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        df = dfs[rule.table.name]
        rule_column = lit(rule_index).alias("rule")
        if rule.unique:
            candidate_dfs.append(
                _find_blocks_with_duplicates(df, rule.field).select(rule_column, "sign")
            )
        else:
            references_by_parent[rule.field.parent].append(
                df.select(rule_column, col(rule.field.name).alias("sign"))
            )
    for (parent, column), reference_dfs in references_by_parent.items():
        # Deduplicate before the join so that a frequently referenced key does not cause skew.
        parent_keys = dfs[parent].selectExpr(f"{column} AS sign")
        candidate_dfs.append(
            union_all(reference_dfs)
            .dropna()
            .distinct()
            .join(parent_keys, "sign", "left_anti")
        )
    findings_df = materialize(
        union_all(
            part.selectExpr("rule", "string(sign) AS sign") for part in candidate_dfs
        )
    )

    violations = {}
    for rule_index, count in sorted(findings_df.groupBy("rule").count().collect()):
        table, field, unique = rule = rules[rule_index]
        rule_findings_df = findings_df.filter(col("rule") == rule_index).select(
            col("sign").try_cast(field.type)
        )
        if unique:
            violations[rule] = _count_duplicates(
                dfs[table.name], field, rule_findings_df, count
            )
        else:
            violations[rule] = KeyViolations(rule_findings_df.toDF(field.name), count)
    return violations


def count_key_violations(df: DataFrame, key: str) -> tuple[int, int, int]:
    """Return the number of rows, of duplicated ``key`` values and of rows with a null ``key``.

    Only bitmaps of the key are shuffled, unless they reveal duplicates.
    """
    field = Field(key, df.schema[key].dataType)
    block, bit = _bitmap_position(field)
    has_duplicates = F.count(key) > bit_count(bit_or(bit))
    blocks_df = df.groupBy(block).agg(
        F.count("*").alias("n"),
        F.count(key).alias("set"),
        has_duplicates.alias("crowded"),
    )
    total, non_null, duplicate_blocks = blocks_df.selectExpr(
        "sum(n)", "sum(set)", "count_if(crowded)"
    ).first()
    duplicates = (
        _count_duplicates(
            df, field, _find_blocks_with_duplicates(df, field), duplicate_blocks
        )
        if duplicate_blocks
        else None
    )
    return (
        total or 0,
        duplicates.values.count() if duplicates else 0,
        (total or 0) - (non_null or 0),
    )


def find_duplicate_keys(
    dfs: Mapping[str, DataFrame], tables: Iterable[Table]
) -> DataFrame:
    """Return ``tabela``, ``coluna``, ``valor`` and ``linhas`` for each duplicated key."""
    violations = find_key_violations(
        dfs, [rule for table in tables for rule in unique_key_rules(table)]
    )
    reports = [
        keys_df.selectExpr(
            f"'{table.name}'", f"'{field.name}'", f"string({field.name})", "linhas"
        )
        for (table, field, _), (keys_df, _) in violations.items()
    ]
    return _union_reports(
        dfs, "tabela string, coluna string, valor string, linhas bigint", reports
    )


def find_orphans(dfs: Mapping[str, DataFrame], tables: Iterable[Table]) -> DataFrame:
    """Return ``tabela``, ``id``, ``coluna`` and ``valor`` for each orphaned foreign key."""
    violations = find_key_violations(
        dfs, [rule for table in tables for rule in foreign_key_rules(table)]
    )
    reports = []
    for (table, field, _), orphan_keys in violations.items():
        orphans_df = orphan_keys.joined_to(dfs[table.name], "left_semi")
        column = field.name
        reports.append(
            orphans_df.selectExpr(
                *row_identifier_sql(table), f"'{column}'", f"string({column})"
            )
        )
    return _union_reports(
        dfs, "tabela string, id bigint, coluna string, valor string", reports
    )


def find_invalid_rows(
    dfs: Mapping[str, DataFrame], tables: Iterable[Table]
) -> DataFrame | None:
    """Return each invalid row of ``tables`` once, as ``tabela``, ``id``, reasons and ``linha``.

    ``dfs`` holds those tables and their parents by name. Foreign keys to a parent missing from
    ``dfs`` cannot be checked and pass. If all tables are valid, each is scanned only once and the
    result is ``None``.
    """
    tables = list(tables)
    key_rules = [
        rule
        for table in tables
        for rule in unique_key_rules(table) + foreign_key_rules(table)
    ]
    for rule in [r for r in key_rules if not r.unique and r.field.parent[0] not in dfs]:
        _log.warning(
            "%s.%s goes unchecked: its parent is absent",
            rule.table.name,
            rule.field.name,
        )
        key_rules.remove(rule)
    suspect_domains = _suspects(dfs, tables, key_rules)
    if not suspect_domains:
        return None
    key_rules = [rule for rule in key_rules if rule.domain in suspect_domains]
    violations = find_key_violations(dfs, key_rules) if key_rules else {}

    reports = []
    for table in tables:
        df, rules = dfs[table.name], row_rules(table)
        for rule_index, (rule, invalid_keys) in enumerate(violations.items()):
            if rule.table == table:
                rules.append(Rule(rule.field.name, f"_bad{rule_index}", rule.reason))
                df = invalid_keys.joined_to(df, "left", flag=rules[-1].broken)
        invalid_df = with_rejection_reason(df.filter(_any_violation_sql(rules)), rules)
        row_json_sql = f"to_json(struct({', '.join(table.columns)})) AS linha"
        reports.append(
            invalid_df.selectExpr(
                *row_identifier_sql(table), REASON_COLUMN, row_json_sql
            )
        )
    return union_all(reports)


def _suspects(
    dfs: Mapping[str, DataFrame], tables: list[Table], rules: list[KeyRule]
) -> list[tuple[str, str] | None]:
    """Return the key domains that may have duplicates or orphans, plus ``None`` if a row rule fails.

    One scan per table sets a bit for every key that a row defines or references, and one shuffle
    merges the bitmaps of each domain. A row rule violation is encoded as a reference to a
    nonexistent key in the ``None`` domain.
    """
    domains = [None, *dict.fromkeys(rule.domain for rule in rules)]

    def build_entry_sql(
        domain: tuple[str, str] | None, value: str, defines_key: bool
    ) -> str:
        return f"struct({domains.index(domain)} AS domain, {value} AS value, {defines_key} AS is_held)"

    entries_by_table = defaultdict(set)
    for table in tables:
        entries_by_table[table.name].add(
            build_entry_sql(
                None, f"IF({_any_violation_sql(row_rules(table))}, 0L, NULL)", False
            )
        )
    for rule in rules:
        key_template = (
            "{0}" if rule.field.type == LongType() else "nvl2({0}, xxhash64({0}), NULL)"
        )
        entries_by_table[rule.domain[0]].add(
            build_entry_sql(rule.domain, key_template.format(rule.domain[1]), True)
        )
        if not rule.unique:
            entries_by_table[rule.table.name].add(
                build_entry_sql(
                    rule.domain, key_template.format(rule.field.name), False
                )
            )

    entry_dfs = (
        dfs[name].selectExpr(f"inline(array({', '.join(sorted(entries))}))")
        for name, entries in entries_by_table.items()
    )
    blocks_df = (
        union_all(entry_dfs)
        .filter("value IS NOT NULL")
        .selectExpr(
            "domain", "is_held", "value >> 6 AS block", "1L << int(value & 63) AS bit"
        )
        .groupBy("domain", "block")
        .agg(
            expr("count_if(is_held) AS holders"),
            expr("bit_or(IF(is_held, bit, 0)) AS held"),
            expr("bit_or(bit) AS named"),
        )
    )
    invalid_blocks_df = blocks_df.filter("holders > bit_count(held) OR named <> held")
    return [
        domains[index]
        for index in invalid_blocks_df.agg(collect_set("domain")).first()[0]
    ]


def _bitmap_position(field: Field) -> tuple[Column, Column]:
    """Return a value's bitmap block and bit mask.

    64 consecutive bigint ids share a block; a value of any other type gets its own block.
    """
    if field.type == LongType():
        return expr(f"{field.name} >> 6"), expr(f"1L << int({field.name} & 63)")
    return col(field.name), lit(1)


def _find_blocks_with_duplicates(df: DataFrame, field: Field) -> DataFrame:
    """Return, as ``sign``, the blocks with more rows than set bits. Sequential ids need few blocks."""
    block, bit = _bitmap_position(field)
    has_duplicates = F.count(field.name) > bit_count(bit_or(bit))
    return (
        df.groupBy(block.alias("sign"))
        .agg(has_duplicates.alias("crowded"))
        .filter("crowded")
    )


def _count_duplicates(
    df: DataFrame, field: Field, blocks_df: DataFrame, block_count: int
) -> KeyViolations:
    """Count rows per duplicated value, prefiltering to ``blocks_df`` if it can be broadcast."""
    if block_count <= MAX_BROADCAST_ROWS:
        df = df.join(
            broadcast(blocks_df),
            _bitmap_position(field)[0] == blocks_df.sign,
            "left_semi",
        )
    counts_df = df.groupBy(field.name).agg(F.count(field.name).alias("linhas"))
    return KeyViolations(counts_df.filter("linhas > 1"), at_most=64 * block_count)


def _union_reports(
    dfs: Mapping[str, DataFrame], schema: str, reports: list[DataFrame]
) -> DataFrame:
    """Union the reports under the schema's column names; with no reports, the result is empty."""
    empty_df = create_literal_df(next(iter(dfs.values())).sparkSession, [], schema)
    return union_all(
        [empty_df, *(report.toDF(*empty_df.columns) for report in reports)]
    )


def _any_violation_sql(rules: list[Rule]) -> str:
    return " OR ".join(f"({rule.broken})" for rule in rules)
