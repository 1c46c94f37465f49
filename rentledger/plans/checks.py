"""Data quality checks on the ERP tables and feeds. A check passes if its result is empty."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentledger.operators import constraints
from rentledger.operators.joins import salted_lookup, union_all
from rentledger.operators.screening import NOTICE_AFTER_START, deduplicate_feed
from rentledger.sources.erp import Erp, Source
from rentledger.sources.schema import DateOrder, Table
from rentledger.sources.tables import ALL_TABLES, CHANGES, LEASES, NOTICES, RECEIVABLES


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys, including those of redelivered feed messages.

    ``conta_receber_ampliada`` is the union of the receivables and the pending inserts in the
    change feed, so its duplicates show which ids would collide.
    """
    dfs = _read_all_tables(Erp(spark, source))
    inserts = dfs[CHANGES.name].filter(col("operacao") == "inclusao")
    incoming_ids = deduplicate_feed(inserts.select("id_movimento", "id_titulo")).select(
        "id_titulo"
    )
    extended_table = Table("conta_receber_ampliada", RECEIVABLES.fields[:1])
    dfs[extended_table.name] = (
        dfs[RECEIVABLES.name].select("id_titulo").union(incoming_ids)
    )
    return constraints.find_duplicate_keys(dfs, [*ALL_TABLES, extended_table])


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns. Which columns are required can depend on the message type."""
    return _find_invalid_values(
        Erp(spark, source), constraints.not_null_rules, "string"
    ).drop("valor")


def check_accepted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find values outside a column's accepted set. Case, accents and whitespace are significant."""
    return _find_invalid_values(
        Erp(spark, source), constraints.vocabulary_rules, "string"
    )


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Find amounts that are not positive and rates outside 0 to 1."""
    return _find_invalid_values(
        Erp(spark, source), constraints.range_rules, "decimal(16,4)"
    )


def check_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of dates in the wrong order, and notices that end a lease before it starts."""
    erp = Erp(spark, source)
    dated_tables = [table for table in ALL_TABLES if table.date_order]
    notices, *_ = erp.read(NOTICES, *dated_tables)
    lease_starts = erp[LEASES].select("id_contrato", "data_inicio")
    notices = deduplicate_feed(
        notices.select("id_aviso", "id_contrato", "data_cancelamento")
    )
    notices = salted_lookup(notices, lease_starts, "id_contrato", salt="id_aviso")
    violations = [
        _find_date_order_violations(erp[table], table, table.date_order)
        for table in dated_tables
    ]
    violations.append(_find_date_order_violations(notices, NOTICES, NOTICE_AFTER_START))
    return deduplicate_feed(union_all(violations))


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find references to people, properties, leases and accounts that do not exist."""
    return deduplicate_feed(
        constraints.find_orphans(_read_all_tables(Erp(spark, source)), ALL_TABLES)
    )


def _read_all_tables(erp: Erp) -> dict[str, DataFrame]:
    return {
        table.name: df
        for table, df in zip(ALL_TABLES, erp.read(*ALL_TABLES), strict=True)
    }


def _find_invalid_values(
    erp: Erp, get_rules: Callable[[Table], list[constraints.Rule]], value_type: str
) -> DataFrame:
    """Find rule violations in all tables, deduplicating the small result rather than the feeds."""
    tables = [table for table in ALL_TABLES if get_rules(table)]
    return deduplicate_feed(
        union_all(
            constraints.find_invalid_values(df, table, get_rules(table), value_type)
            for table, df in zip(tables, erp.read(*tables), strict=True)
        )
    )


def _find_date_order_violations(
    df: DataFrame, table: Table, order: DateOrder
) -> DataFrame:
    return df.filter(constraints.date_order_rule(order).broken).selectExpr(
        *constraints.row_identifier_sql(table),
        f"{order.earlier} AS inicio",
        f"{order.later} AS fim",
    )
