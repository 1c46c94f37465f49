from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from rentledger.errors import ConfigurationError, PublishError, SourceError
from rentledger.plans.analytics import stg_conta_receber
from rentledger.plans.load import load_erp_tables
from rentledger.sources import catalog, scratch
from rentledger.sources.erp import Erp
from rentledger.sources.store import Store
from rentledger.sources.tables import LEASES, PEOPLE, RECEIVABLES, SALES
from tests.support import make_arrow_table, list_files, format_rows, write_erp


def rewrite_receivables(source, transform):
    pq.write_table(
        transform(make_arrow_table("conta_receber", [{}])),
        f"{source}/conta_receber.parquet",
    )


@pytest.mark.parametrize("job", [stg_conta_receber, load_erp_tables])
def test_missing_column_or_type_mismatch_fails_job(spark, erp, job):
    source = erp()
    rewrite_receivables(
        source, lambda t: t.set_column(7, "valor", [[1.0]]).drop(["status"])
    )
    with pytest.raises(
        SourceError, match="valor is double, not decimal.*; status is missing"
    ):
        job(spark, source)


def make_multipart_source(erp, tmp_path, table_name, *parts):
    (folder := tmp_path / "parts" / f"{table_name}.parquet").mkdir(parents=True)
    for index, part in enumerate(parts):
        pq.write_table(part, folder / f"part-{index}.parquet")
    return [str(folder.parent), erp()]


@pytest.mark.parametrize(
    ("job", "name", "column"),
    [
        (stg_conta_receber, "conta_receber", "data_pagamento"),
        (stg_conta_receber, "conta_receber", "id_pessoa"),
        (load_erp_tables, "conta_receber", "data_pagamento"),
        (load_erp_tables, "conta_pagar", "recorrente"),
        (load_erp_tables, "conta_pagar", "fornecedor"),
        (load_erp_tables, "contrato_locacao", "taxa_administracao"),
        (load_erp_tables, "contrato_locacao", "criado_em"),
    ],
)
def test_column_missing_from_one_part_file_fails_job(
    spark, erp, tmp_path, job, name, column
):
    valid_part = make_arrow_table(name, [{}])
    with pytest.raises(SourceError, match=f"^{column} is missing from some files"):
        job(
            spark,
            make_multipart_source(
                erp, tmp_path, name, valid_part, valid_part.drop([column]), valid_part
            ),
        )


def test_type_mismatch_in_one_part_file_fails_job(spark, erp, tmp_path):
    valid_part = make_arrow_table("conta_receber", [{}])
    parts = valid_part, valid_part.set_column(7, "valor", [[1.0]])
    with pytest.raises(SourceError, match="differ in their types"):
        stg_conta_receber(
            spark, make_multipart_source(erp, tmp_path, "conta_receber", *parts)
        )


def test_outlier_values_are_not_reported_as_missing_columns(spark, erp, tmp_path):
    outliers = make_arrow_table(
        "conta_receber", [{"valor": "-99.99", "data_pagamento": "1600-01-01"}]
    )
    source = make_multipart_source(erp, tmp_path, "conta_receber", outliers, outliers)
    assert stg_conta_receber(spark, source).count() == 2


def test_schema_check_reads_only_footers_of_valid_part_files(
    spark, erp, tmp_path, rows_moved
):
    source = make_multipart_source(
        erp,
        tmp_path,
        "conta_receber",
        *[make_arrow_table("conta_receber", [{}] * 99)] * 3,
    )
    assert rows_moved(lambda: stg_conta_receber(spark, source)).read == 0


def test_extra_columns_are_dropped(spark, erp):
    source = erp()
    rewrite_receivables(source, lambda t: t.add_column(0, "note", pa.array(["x"])))
    assert stg_conta_receber(spark, source).columns == RECEIVABLES.columns


@pytest.mark.parametrize("infers_clock_times", ["true", "false"])
def test_ntz_timestamps_are_preserved_in_any_time_zone(
    spark, erp, settings, infers_clock_times
):
    settings({"spark.sql.parquet.inferTimestampNTZ.enabled": infers_clock_times})
    dst_gap_timestamp = "2018-11-04 00:30:00"
    source = erp(pessoa=[{"criado_em": dst_gap_timestamp}])
    assert format_rows(Erp(spark, source)[PEOPLE], "criado_em") == [dst_gap_timestamp]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SourceError, match="no table pessoa"):
        Erp(spark, str(tmp_path)).read(PEOPLE)


def test_tables_resolve_to_first_matching_source(spark, erp, target):
    export_path = erp(contrato_locacao=[{}] * 3, venda_imovel=[{}] * 3)
    export_erp = Erp(spark, export_path)
    store = Store(spark, target)
    store.replace(LEASES.name, export_erp[LEASES].limit(2))
    store.publish()
    layered_erp = Erp(
        spark, [{SALES.name: export_erp[SALES].limit(1)}, target, export_path]
    )
    assert [df.count() for df in layered_erp.read(SALES, LEASES, PEOPLE)] == [1, 2, 2]


def test_writes_are_not_visible_until_published(spark, target):
    store = Store(spark, target)
    store.replace("a", spark.range(2))
    store.publish()
    store.replace("a", spark.range(5))
    store.replace("b", spark.range(1))

    reader = Store(spark, target)
    assert (reader.read("a").count(), "b" in reader) == (2, False)
    store.publish()
    assert [Store(spark, target).read(name).count() for name in "ab"] == [5, 1]
    assert reader.read("a").count() == 2


def test_store_reads_latest_published_release(spark, target):
    store = Store(spark, target)
    store.create("a", RECEIVABLES.schema)
    for release in range(1, 13):
        store.notes("a")["number"] = release
        store.publish()
    Path(target, "_releases", "0000000013.json.unfinished.draft").write_text("{")
    assert Store(spark, target).notes("a") == {"number": 12}


def test_failed_write_preserves_previous_table(spark, target):
    store = Store(spark, target)
    store.replace("a", spark.range(2))
    store.publish()
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 90).isNull()
    )
    with pytest.raises(PySparkException):
        store.replace("a", failing_df)
    assert Store(spark, target).read("a").count() == 2


def test_concurrent_publish_rejects_second_writer(spark, target):
    first_writer = Store(spark, target)
    second_writer = Store(spark, target)
    first_writer.replace("a", spark.range(1))
    second_writer.replace("a", spark.range(2))
    first_writer.publish()
    with pytest.raises(PublishError):
        second_writer.publish()
    assert Store(spark, target).read("a").count() == 1


def test_partitioned_write_replaces_or_drops_only_listed_segments(spark, target):
    store = Store(spark, target)
    partition_col = (col("id") % 3).cast("string")
    store.write_partitioned("a", spark.range(6), partition_col)
    unchanged_segment = store.segments("a")["0"]
    store.write_partitioned("a", spark.range(7, 8), partition_col, replacing=["1", "2"])
    assert format_rows(store.read("a")) == ["0", "3", "7"]
    assert store.segments("a")["0"] == unchanged_segment


def test_catalog_views_switch_releases_atomically(spark, target, monkeypatch):
    store = Store(spark, target)

    def publish_tables(row_count):
        for name in "ab":
            store.replace(name, spark.range(row_count))
        store.publish()

    publish_tables(1)
    queries = store.declare("a", "b")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog, "publish_view", lambda *_: 1 / 0)
        publish_tables(2)
    assert [spark.sql(query).count() for query in queries] == [1, 1]
    Store(spark, target).publish()
    assert [spark.sql(query).count() for query in queries] == [2, 2]


def test_paths_may_contain_special_characters(spark, tmp_path):
    source = write_erp(tmp_path / "agência d'água (1)", conta_receber=[{}])
    load_erp_tables(spark, source, str(tmp_path / "saída d'água"), database="awkward")
    assert stg_conta_receber(spark, source).count() == 1
    assert spark.table("awkward.dre_mensal").count() == 1


def test_scratch_tables_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )

    files_before = list_files(checkpoint_dir)
    with scratch.materialized(spark, spark.range(3)) as df:
        assert df.count() == 3
    assert list_files(checkpoint_dir) == files_before
    assert Path(checkpoint_dir).is_dir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
