import random
import time
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from rentledger.errors import SourceError
from rentledger.operators.inserts import apply_defaults, assign_ids
from rentledger.operators.ordered import (
    lead_struct,
    row_number,
    lag_struct,
    running_total,
    sort_with_window_columns,
    with_window_columns,
)
from rentledger.sources.tables import LEASES, PAYABLES
from tests.support import assert_rows_equal, format_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data with two large groups, one of them with a null key.

    Within these groups, most rows tie on every sort column except id.
    """
    rng = random.Random(5)
    start = datetime(2025, 1, 1, 8, 0, 0, 123456)
    rows = [
        (
            rng.choice(["large", None, f"small {rng.randrange(300)}"]),
            rng.choice([start, start, None, start + timedelta(microseconds=1)]),
            i * 2**33 - 2**44,
            rng.choice(
                [None, Decimal("0.01"), Decimal("-7.50"), Decimal("999999999999.99")]
            ),
        )
        for i in rng.sample(range(6000), 6000)
    ]
    return spark.createDataFrame(
        rows, "g string, at timestamp_ntz, id long, value decimal(14,2)"
    )


@pytest.mark.parametrize("groups", [["g"], []])
def test_window_columns_match_native_window_functions(skewed, groups):
    window_columns = {
        "n": row_number(),
        "sum": running_total("value"),
        "before": lag_struct("id", "value"),
        "after": lead_struct("id", "value"),
    }
    window = Window.partitionBy(*groups).orderBy("at", "id")
    row_struct = struct("id", "value")
    expected_df = skewed.select(
        "*",
        F.row_number().over(window),
        coalesce(F.sum("value").over(window), lit(0)),
        lag(row_struct).over(window),
        lead(row_struct).over(window),
    )
    actual_df = with_window_columns(skewed, window_columns, ["at", "id"], groups)
    assert_rows_equal(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("groups", [["g"], []])
def test_skewed_groups_are_split_across_partitions(skewed, settings, groups):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    numbered_df = with_window_columns(skewed, {"n": row_number()}, ["at", "id"], groups)
    by_partition = numbered_df.select("n", spark_partition_id().alias("task")).groupBy(
        "task"
    )
    assert (
        max(row[1] for row in by_partition.agg(count_if(col("n") > 0)).collect())
        < 6000 / 8
    )


def test_query_planning_stays_fast_with_many_shuffle_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "8000"})
    start_time = time.monotonic()
    numbered_df = with_window_columns(
        spark.range(300_000), {"n": row_number()}, [-col("id")]
    )
    assert numbered_df.filter("n + id <> 300000").isEmpty()
    assert time.monotonic() - start_time < 90


@pytest.mark.parametrize("in_key_order", [True, False])
def test_ids_are_consecutive_and_do_not_depend_on_partitioning(
    spark, settings, in_key_order
):
    df = spark.range(0, 15_000, 3)
    ids = dict(assign_ids(df, PAYABLES, 2**40, ["id"], in_key_order).collect())
    assert sorted(ids.values()) == list(range(2**40 + 1, 2**40 + 5001))
    assert (sorted(ids, key=ids.get) == sorted(ids)) == in_key_order

    settings({"spark.sql.shuffle.partitions": "3"})
    repartitioned_df = assign_ids(
        df.repartition(5), PAYABLES, 2**40, ["id"], in_key_order
    )
    assert dict(repartitioned_df.collect()) == ids


def test_defaults_fill_missing_columns_but_preserve_explicit_nulls(spark):
    payable_df = spark.sql("SELECT '12.5' AS valor, NULL AS recorrente, 7 AS id_conta")
    conformed_df = apply_defaults(payable_df, PAYABLES)
    assert conformed_df.dtypes == [
        (f.name, f.type.simpleString()) for f in PAYABLES.fields
    ]
    assert format_rows(conformed_df) == [
        "None 7 None None None None None 12.50 aberto None"
    ]

    lease = apply_defaults(spark.sql("SELECT 1 AS id_contrato"), LEASES).first()
    assert lease.status == "ativo"
    assert abs(lease.criado_em - datetime.now()) < timedelta(days=1)


def test_apply_defaults_rejects_unknown_column(spark):
    with pytest.raises(SourceError, match="no column statos"):
        apply_defaults(spark.sql("SELECT 'pago' AS statos"), PAYABLES)


def test_sort_with_window_columns_returns_rows_in_row_number_order(skewed):
    rows = sort_with_window_columns(skewed, {"n": row_number()}, ["id"]).collect()
    assert [row.n for row in rows] == list(range(1, 6001))
    assert [row.id for row in rows] == sorted(row.id for row in rows)
