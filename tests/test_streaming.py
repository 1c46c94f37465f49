import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from rentledger.errors import CheckpointError
from rentledger.sources.store import Store
from rentledger.streaming.books import stream_dre_mensal, stream_post_receivables
from rentledger.streaming.deliveries import Pace
from rentledger.streaming.proposals import stream_competing_proposals
from rentledger.streaming.receivables import (
    stream_open_balances,
    stream_validate_changes,
)
from tests.support import TABLES, make_arrow_table, assert_matches_sql, format_rows

STREAMED_TABLES_BY_JOB = {
    stream_dre_mensal: ["conta_receber", "conta_pagar"],
    stream_post_receivables: ["contrato_locacao", "venda_imovel"],
    stream_validate_changes: ["movimento_receber"],
    stream_open_balances: ["movimento_receber"],
    stream_competing_proposals: ["proposta"],
}
NUM_PARTS = 4


class IncrementalFileSource:
    """Test source whose streamed tables are folders populated one part file at a time."""

    def __init__(self, full_source, folder, streamed_tables):
        self.whole = full_source
        self.folder = str(folder)
        self.streamed = streamed_tables
        for name in streamed_tables:
            Path(folder, f"{name}.parquet").mkdir(parents=True)
        for name in TABLES.keys() - streamed_tables:
            shutil.copy(f"{full_source}/{name}.parquet", folder)

    def deliver(self, part_index):
        for name in self.streamed:
            table = pq.read_table(f"{self.whole}/{name}.parquet")
            part = table.take(list(range(part_index, len(table), NUM_PARTS)))
            temp_path = Path(self.folder, f"{name}.parquet", "_arriving")
            pq.write_table(part, temp_path)
            temp_path.rename(temp_path.with_name(f"part-{part_index}.parquet"))


def test_running_stream_publishes_new_files_incrementally(
    spark, unruly, tmp_path, target
):
    source = IncrementalFileSource(unruly, tmp_path / "inbox", ["proposta"])
    with ThreadPoolExecutor() as pool:
        trigger = Pace(every="100 milliseconds")
        future = pool.submit(
            stream_competing_proposals, spark, source.folder, target, pace=trigger
        )
        try:
            for part_index in range(NUM_PARTS):
                source.deliver(part_index)
                deadline = time.monotonic() + 120
                while Store(spark, target).release <= part_index and not future.done():
                    assert time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql(future.result(), stream_competing_proposals, unruly)


def test_each_change_is_accepted_or_quarantined_exactly_once(spark, erp, target):
    valid = {"id_movimento": 1}
    invalid = {"id_movimento": 2, "operacao": "estorno"}
    stream_validate_changes(
        spark, erp(movimento_receber=[valid, invalid] * 600), target
    )
    store = Store(spark, target)
    assert format_rows(
        store.read("aceitos_fluxo_movimento_receber"), "id_movimento"
    ) == ["1"]
    quarantined_df = store.read("quarentena_fluxo_movimento_receber")
    assert format_rows(quarantined_df, "motivo_recusa") == [
        "operacao is not an accepted value"
    ]


@pytest.mark.parametrize("job", STREAMED_TABLES_BY_JOB)
def test_missing_or_mismatched_checkpoint_is_rejected(
    spark, erp, tmp_path, target, job
):
    source = erp(**{table: [{}] for table in STREAMED_TABLES_BY_JOB[job]})
    job(spark, source, target)
    missing = shutil.copytree(
        target, tmp_path / "lost", ignore=shutil.ignore_patterns("_streams")
    )
    mismatched = shutil.copytree(
        target, tmp_path / "foreign", ignore=shutil.ignore_patterns("*.crc")
    )
    next(mismatched.glob("_streams/*/metadata")).write_text(
        '{"id": "that of another stream"}'
    )
    for folder in (missing, mismatched):
        with pytest.raises(CheckpointError):
            job(spark, source, str(folder))


STORED_ROW_COUNT = 120_000
_SEQUENTIAL_ID_EXPR = "CAST(id + 1 AS bigint)"
_TEN_MINUTE_STEP_EXPR = "recebido_em - make_dt_interval(0, 0, 10 * int(id))"


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (
            stream_open_balances,
            "conta_receber",
            {"id_titulo": _SEQUENTIAL_ID_EXPR, "status": "'aberto'"},
        ),
        (
            stream_validate_changes,
            "movimento_receber",
            {"id_movimento": _SEQUENTIAL_ID_EXPR},
        ),
        (
            stream_competing_proposals,
            "proposta",
            {"id_proposta": _SEQUENTIAL_ID_EXPR, "recebido_em": _TEN_MINUTE_STEP_EXPR},
        ),
    ],
)
def test_small_micro_batch_reads_only_a_fraction_of_state(
    spark, erp, tmp_path, target, settings, monkeypatch, rows_moved, job, table, columns
):
    settings({"spark.sql.files.maxRecordsPerFile": "4000"})
    (streamed_table,), source = STREAMED_TABLES_BY_JOB[job], erp(**{table: [{}]})
    template_df = spark.read.parquet(f"{source}/{table}.parquet")
    df = template_df.withColumn(
        "id", explode(sequence(lit(0), lit(STORED_ROW_COUNT - 1)))
    )
    df = df.withColumns({name: expr(value) for name, value in columns.items()}).drop(
        "id"
    )
    df.write.parquet(str(tmp_path / "inbox" / f"{table}.parquet"))
    (input_dir := tmp_path / "inbox" / f"{streamed_table}.parquet").mkdir(exist_ok=True)
    sources = [str(input_dir.parent), source]
    with monkeypatch.context() as patch:
        patch.setattr("rentledger.streaming.deliveries.DELIVERIES_PER_SEGMENT", 1)
        job(spark, sources, target)

    key = TABLES[streamed_table].key
    boundary_rows = [
        {key: STORED_ROW_COUNT + 1, "id_titulo": STORED_ROW_COUNT},
        {key: 1, "recebido_em": "2022-10-01"},
    ]
    pq.write_table(
        make_arrow_table(streamed_table, boundary_rows), input_dir / "late.parquet"
    )
    assert (
        0 < rows_moved(lambda: job(spark, sources, target)).read < STORED_ROW_COUNT / 3
    )
