import pytest

from rentledger.cli import main
from rentledger.jobs import JOBS
from tests.support import format_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_prints_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, erp, target, tmp_path):
    source = erp(conta_receber=[{}, {"data_emissao": "2023-01-01"}])
    output = str(tmp_path / "out")
    options = ["--period", "2024", "--tax-rate", "0.125", "--output", output]
    options += ["--conf", "spark.rentledger.note=a=b"]
    assert main(["revenue_tax", "--source", source, "--target", target, *options]) == 0
    assert format_rows(spark.read.parquet(output), "valor") == ["12.50"]
    assert spark.conf.get("spark.rentledger.note") == "a=b"


def test_invalid_source_logs_error_and_exits_nonzero(erp, caplog):
    assert main(["summarize_ledger_in_database", "--source", erp()]) == 1
    assert "not a folder" in caplog.text


def test_job_reads_previous_job_target_as_source(erp, target, capsys):
    source = erp(
        contrato_locacao=[{}], renovacao_contrato=[{"nova_data_fim": "2025-09-30"}]
    )
    assert main(["apply_renewals", "--source", source, "--target", target]) == 0
    capsys.readouterr()
    assert main(["expiring_leases", "--source", target, "--source", source]) == 0
    assert "2025-09-30" in capsys.readouterr().out


def test_streaming_job_accepts_files_per_delivery_option(erp, target, capsys):
    path_args = ["--source", erp(conta_receber=[{}]), "--target", target]
    assert main(["stream_dre_mensal", *path_args, "--files-per-delivery", "1"]) == 0
    assert "100.00" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["load_erp_tables", "check_unique", "check_analytics_models"]
)
def test_invalid_data_exits_nonzero(erp, target, job):
    command = [job, "--target", target] if job == "load_erp_tables" else [job]
    assert main([*command, "--source", erp(conta_receber=[{}, {}])]) == 0
    assert main([*command, "--source", erp(conta_receber=[{"id_titulo": 1}] * 2)]) == 1


def test_warns_when_views_are_not_persisted(erp, caplog):
    assert main(["stg_conta_pagar", "--source", erp()]) == 0
    assert "views end with it" in caplog.text


def test_closed_period_requires_reopen_flag(erp, target):
    command = [
        "bill_rent_fees",
        "--source",
        erp(),
        "--target",
        target,
        "--period",
        "2024-12",
    ]
    assert (main(command), main([*command, "--reopen"])) == (1, 0)
