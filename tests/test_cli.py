"""The command line: exit codes and written reports."""

from orderlake.__main__ import main


def test_quality_command_fails_on_dirty_tables(spark, tables_root, capsys):
    assert main(["quality", "--tables", f"{tables_root}/odd"]) == 1
    out = capsys.readouterr().out
    assert "20 total" in out and "FAILED bronze.bronze_valid_json" in out


def test_report_command_writes_parquet(spark, tables_root, workdir):
    assert main(["report", "headline_kpis", "--tables", f"{tables_root}/sf0.001", "--out", f"{workdir}/kpis"]) == 0
    rows = spark.read.parquet(f"{workdir}/kpis").collect()
    assert len(rows) == 1 and rows[0]["total_orders"] > 0


def test_daily_run_command_stops_on_failed_checks(spark, tables_root, workdir):
    assert main(["daily-run", "--tables", f"{tables_root}/sf0.001", "--lake", workdir, "--run-date", "2026-01-06"]) == 1
    assert spark.read.parquet(f"{workdir}/_runs").count() == 7
