"""Query plan, shuffle and skew tests for issues that results on small data do not reveal."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    lit,
    spark_partition_id,
    udf,
    when,
)

from rentledger.jobs import JOBS
from rentledger.operators import joins
from rentledger.operators.screening import validate_changes
from rentledger.plans.analytics import dre_mensal
from rentledger.plans.billing import bill_rent_fees
from rentledger.plans.load import load_erp_tables
from rentledger.plans.star import build_ledger_star
from rentledger.reports.audits import (
    check_title_references,
    fees_billed_after_sale,
    reconcile_rent_fees,
)
from rentledger.reports.portfolio import overlapping_leases
from rentledger.reports.profile import profile_erp_tables
from rentledger.reports.statements import ledger_preview, revenue_metric
from rentledger.session import run_in_parallel
from rentledger.sources.erp import Erp
from rentledger.sources.scratch import materialize
from rentledger.sources.store import Store
from rentledger.sources.tables import (
    ACCOUNTS,
    CHANGES,
    LEASES,
    PEOPLE,
    PROPERTIES,
    PROPOSALS,
    RECEIVABLES,
)
from rentledger.streaming.proposals import find_competing_proposals
from tests.support import assert_matches_sql, format_rows

# With broadcast joins and AQE disabled, a hot key causes visible skew in a few thousand rows.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_hot_key(df, column, value):
    """Set ``column`` to ``value`` in a third of the rows to simulate skew."""
    skewed_col = when(col(df.columns[0]) % 3 == 0, value).otherwise(col(column))
    return df.withColumn(column, skewed_col)


def get_max_task_share(df):
    row_counts = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(row_counts.values()) / row_counts.total()


def test_reports_avoid_cross_joins_and_python_udfs(spark, tiny):
    reports = [
        job for job in JOBS.values() if job.__module__.startswith("rentledger.reports")
    ]
    plans = run_in_parallel(
        spark, *(lambda job=job: get_physical_plan(job(spark, tiny)) for job in reports)
    )
    for job, plan in zip(reports, plans, strict=True):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|InPandas", plan
        ), job.__name__


def test_income_statement_prunes_columns_and_avoids_sort_merge_join(
    spark, tiny, settings
):
    settings(NO_BROADCAST_NO_AQE_CONF)
    plan = get_physical_plan(dre_mensal(spark, tiny))
    assert (
        plan.count("struct<id_conta:bigint,data_emissao:date,valor:decimal(14,2)>") == 2
    )
    assert "SortMergeJoin" not in plan


def test_period_and_account_filters_are_pushed_down_to_both_scans(
    spark, tiny, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    pushed_filters = re.findall(
        r"PushedFilters: (.*?), ReadSchema",
        get_physical_plan(revenue_metric(spark, tiny)),
    )
    assert len(pushed_filters) == 2
    for filters in pushed_filters:
        assert "GreaterThanOrEqual(data_emissao,2024-01-01)" in filters
        assert "In(id_conta" in filters


def test_loaded_table_view_scans_only_current_release_files(spark, erp, target):
    for count in (1, 2):
        load_erp_tables(
            spark, erp(conta_receber=[{}] * count), target, database="pruned"
        )
    assert len(spark.table("pruned.conta_receber").inputFiles()) == 1


@pytest.mark.parametrize("value", [777_777, None])
def test_hot_key_joins_avoid_skew(spark, sample, settings, value):
    settings(NO_BROADCAST_NO_AQE_CONF)
    erp = Erp(spark, sample)
    titles_df = with_hot_key(erp[RECEIVABLES], "id_referencia", value)
    changes_df = with_hot_key(erp[CHANGES], "id_imovel", value)
    for joined_df in (
        check_title_references(spark, [{RECEIVABLES.name: titles_df}, sample]),
        validate_changes(changes_df, *erp.read(ACCOUNTS, PEOPLE, PROPERTIES)),
    ):
        assert get_max_task_share(joined_df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN -7 WHEN 2 THEN NULL ELSE id % 300 END AS key"
    df = spark.range(2000).selectExpr("id", key_expr)
    lookup_df = spark.range(200).selectExpr("int(id) AS key", "id * 2 AS value")
    assert len(joins.find_hot_keys(df, "key")) == 3
    salted_df = joins.salted_lookup(df, lookup_df, "key", how, salt="id")
    assert format_rows(salted_df) == format_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("broadcast_rows", [0, 50, 150, 1000])
def test_lookup_all_matches_plain_joins_and_avoids_skew(
    spark, settings, monkeypatch, broadcast_rows
):
    settings(NO_BROADCAST_NO_AQE_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    key_exprs = "nullif(id % 12, 5) AS a", "id % 110 AS b", "id % 210 AS c"
    df = spark.range(6000, numPartitions=16).selectExpr("id", *key_exprs)
    for key in "abc":
        df = with_hot_key(df, key, 7)
    sizes = {"a": 10, "b": 100, "c": 200}
    a, b, c = (
        spark.range(n).selectExpr(f"id AS {k}", f"-id AS of_{k}")
        for k, n in sizes.items()
    )
    actual_df = joins.lookup_all(df, [a, b, c], salt="id")
    expected_df = df.join(a, "a").join(b, "b").join(c, "c")
    assert format_rows(actual_df, *expected_df.columns) == format_rows(expected_df)
    assert get_max_task_share(actual_df) < 0.15


def test_star_schema_does_not_reshuffle_titles_per_dimension(
    spark, erp, settings, monkeypatch, rows_moved
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 50)
    ids = range(1, 101)
    titles = [{"id_referencia": n, "id_pessoa": n, "id_imovel": n} for n in ids] * 24
    source = erp(
        pessoa=[{} for _ in ids],
        imovel=[{} for _ in ids],
        contrato_locacao=[{"id_consultor": n} for n in ids],
        conta_receber=titles,
        conta_pagar=[{} for _ in titles],
    )
    metrics = rows_moved(
        lambda: assert_matches_sql(
            build_ledger_star(spark, source), build_ledger_star, source
        )
    )
    assert metrics.shuffled < 3 * len(titles)


def test_fees_after_sale_reads_and_shuffles_titles_once(
    spark, sample, settings, rows_moved
):
    settings(NO_BROADCAST_NO_AQE_CONF)
    title_count = Erp(spark, sample)[RECEIVABLES].count()
    metrics = rows_moved(lambda: fees_billed_after_sale(spark, sample).collect())
    assert metrics.shuffled < 1.2 * title_count
    assert metrics.read < 1.2 * title_count


def test_fees_after_sale_avoids_skew_on_many_to_many_hot_key(
    spark, erp, settings, rows_moved
):
    settings(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    days = [date(2024, 1, 1) + timedelta(n) for n in range(100)]
    source = erp(
        venda_imovel=[{"data_venda": day} for day in days[5::2]],
        conta_receber=[{"data_emissao": day} for day in days] * 200,
    )
    titles_df = materialize(Erp(spark, source)[RECEIVABLES].repartition(8))
    billed_df = fees_billed_after_sale(spark, [{RECEIVABLES.name: titles_df}, source])
    metrics = rows_moved(
        lambda: assert_matches_sql(billed_df, fees_billed_after_sale, source)
    )
    assert metrics.most_received < titles_df.count() / 3


def test_reconciliation_does_not_shuffle_exploded_lease_months(
    spark, sample, rows_moved
):
    leases_df, titles_df = Erp(spark, sample).read(LEASES, RECEIVABLES)
    metrics = rows_moved(lambda: reconcile_rent_fees(spark, sample).collect())
    assert metrics.shuffled <= leases_df.count() + titles_df.count()


def test_reconciliation_avoids_skew_on_hot_lease_key(spark, erp, settings, rows_moved):
    settings(NO_BROADCAST_NO_AQE_CONF)
    lease_ids = [*range(1, 101), *[7, 404] * 2000]
    source = erp(
        contrato_locacao=[{}] * 100,
        conta_receber=[
            {"id_referencia": n, "data_emissao": "2024-08-01"} for n in lease_ids
        ],
    )
    mismatches_df = reconcile_rent_fees(spark, source)
    metrics = rows_moved(
        lambda: assert_matches_sql(mismatches_df, reconcile_rent_fees, source)
    )
    assert metrics.most_received < 200


def test_overlapping_leases_avoids_quadratic_self_join(spark, erp):
    (lease_df,) = Erp(spark, erp(contrato_locacao=[{}])).read(LEASES)
    start_date = date_add("data_inicio", col("id_contrato").cast("int"))
    exploded_df = lease_df.withColumn(
        "id_contrato", explode(expr("sequence(1L, 60000L)"))
    )
    leases_df = exploded_df.withColumns(
        {"data_inicio": start_date, "data_fim": start_date + 1}
    )
    overlaps_df = overlapping_leases(spark, {LEASES.name: leases_df})
    assert overlaps_df.count() == 59_999
    assert re.search(r"Join \[id_imovel#\d+L, inicio#", get_physical_plan(overlaps_df))


def get_task_skew_stats(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return sum(counts), max(counts) / sum(counts)


@pytest.mark.parametrize(
    "aids", [NO_BROADCAST_NO_AQE_CONF, {"spark.sql.shuffle.partitions": "32"}]
)
def test_self_joins_avoid_skew_on_hot_day_or_week(spark, erp, settings, aids):
    settings(aids)
    property_ids = [1] * 600 + list(range(2, 1202))
    source = erp(
        contrato_locacao=[{"id_imovel": property_id} for property_id in property_ids]
    )
    pair_count, max_task_share = get_task_skew_stats(overlapping_leases(spark, source))
    assert pair_count == 600 * 599 // 2
    assert max_task_share < 0.15

    proposals = [
        {"id_imovel": p, "negocio": ("locacao", "venda")[n % 2]}
        for n, p in enumerate(property_ids)
    ]
    proposals_df = Erp(spark, erp(proposta=proposals))[PROPOSALS].withColumn(
        "semana", col("id_imovel")
    )
    pair_count, max_task_share = get_task_skew_stats(
        find_competing_proposals(proposals_df, proposals_df)
    )
    assert pair_count == 300 * 300
    assert max_task_share < 0.15


@pytest.mark.parametrize(("lefts", "rights"), [(3, 6000), (6000, 3), (200, 200)])
def test_salted_many_to_many_join_returns_each_pair_once(spark, lefts, rights):
    left_df = spark.range(lefts).selectExpr("id AS a", "int(nullif(id % 3, 2)) AS key")
    right_df = spark.range(rights).selectExpr("id AS b", "id % 2 AS key")
    joined_df = joins.salted_many_to_many_join(
        left_df, right_df, "key", left_salt="a", right_salt="b"
    )
    assert "_rows" in get_physical_plan(joined_df)
    assert format_rows(joined_df, "a", "b") == format_rows(
        left_df.join(right_df, "key"), "a", "b"
    )


def test_range_filter_excludes_largest_gaps(spark):
    values = [-(2**63), *range(0, 4000, 40), 10**9, 10**9 + 1, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "id bigint")
    range_filter = joins.build_range_filter(
        df.where("id BETWEEN 0 AND 2000000000"), "id"
    )
    assert spark.range(0, 2 * 10**9, 10**6).where(range_filter).count() == 2
    assert df.where(joins.build_range_filter(df, "id")).count() == len(values)
    assert df.where(joins.build_range_filter(df.limit(0), "id")).isEmpty()


def profile_with_title_keys(spark, source, row_count, key_expr):
    """Profile ``id_titulo`` over copies of the source's single title, keyed by ``key_expr``."""
    title = Erp(spark, source)[RECEIVABLES].first()
    other_cols = [
        lit(title[f.name]).cast(f.type).alias(f.name) for f in RECEIVABLES.fields[1:]
    ]
    titles_df = spark.range(row_count, numPartitions=2).select(
        expr(key_expr).alias("id_titulo"), *other_cols
    )
    profile_df = profile_erp_tables(spark, [{RECEIVABLES.name: titles_df}, source])
    return format_rows(
        profile_df.where("tabela = 'conta_receber' AND coluna = 'id_titulo'")
    )


def test_profile_task_memory_does_not_scale_with_key_cardinality(
    spark, erp, settings, rows_moved
):
    settings({"spark.sql.shuffle.partitions": "2"})
    source = erp(conta_receber=[{}])

    def check_profile(count):
        expected = f"conta_receber id_titulo {count} 0 {count} 0 {count - 1} 0 1"
        assert profile_with_title_keys(spark, source, count, "id") == [expected]

    small_run = rows_moved(lambda: check_profile(200_000))
    large_run = rows_moved(lambda: check_profile(4_000_000))
    assert large_run.most_memory < 2 * small_run.most_memory


@pytest.mark.parametrize(
    ("filler", "expected"),
    [("7", "90000 0 45000 1 89999 7 45001"), ("NULL", "90000 45000 45000 1 89999 1 1")],
)
def test_profile_avoids_skew_on_hot_key(
    spark, erp, settings, rows_moved, filler, expected
):
    settings(NO_BROADCAST_NO_AQE_CONF)
    source = erp(conta_receber=[{}])
    key_expr = f"if(id % 2 = 0, {filler}, id)"

    def check_profile():
        actual = profile_with_title_keys(spark, source, 90_000, key_expr)
        assert actual == [f"conta_receber id_titulo {expected}"]

    assert rows_moved(check_profile).most_received < 9_000


def test_profile_counts_rare_duplicate_and_null_keys(spark, erp):
    keys = [
        *range(1, 200),
        150,
        150,
        20,
        20,
        None,
        None,
        None,
        None,
        -(2**63),
        2**63 - 1,
    ]
    source = erp(conta_receber=[{"id_titulo": key} for key in keys])
    assert_matches_sql(profile_erp_tables(spark, source), profile_erp_tables, source)


def test_task_retries_do_not_change_output(spark, tiny, tmp_path):
    @udf("boolean")
    def fail_first_attempt(key):
        if key % 50 == 0 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")
        return True

    erp = Erp(spark, tiny)
    flaky_dfs = {
        t.name: erp[t].where(fail_first_attempt(t.key)) for t in (LEASES, RECEIVABLES)
    }
    outputs = []
    for source, target in (
        (tiny, tmp_path / "calm"),
        ([flaky_dfs, tiny], tmp_path / "troubled"),
    ):
        bill_rent_fees(spark, source, target)
        outputs.append(format_rows(Store(spark, target).read(RECEIVABLES.name)))
    assert outputs[0] == outputs[1]
