"""End-to-end CLI tests, from synthetic data generation to reporting."""

from datetime import date

import pytest

from starmart import cli
from starmart.catalog import jobs


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = cli.build_parser().parse_args([str(arg) for arg in argv])
        return args.handler(spark, args).collect()

    return run_command


def test_generate_build_and_report_end_to_end(run, tmp_path):
    warehouse_dir = tmp_path / "out" / "warehouse"
    raw_counts = dict(run("generate", tmp_path / "raw", "--scale", "0.2"))
    table_stats = {
        row[0]: row for row in run("build", tmp_path / "raw", tmp_path / "out")
    }
    fact_stats = table_stats["fact_transactions"]
    quarantine_stats = table_stats["quarantine_transactions"]
    assert quarantine_stats.row_count > 0
    assert (
        fact_stats.row_count + quarantine_stats.row_count
        == raw_counts["raw_transactions"]
        == 12_000
    )
    assert table_stats["dim_customer"].row_count < raw_counts["raw_customers"]

    report = {row.kpi: row for row in run("report", warehouse_dir, tmp_path / "kpis")}
    (total,) = run("sql", warehouse_dir, "SELECT sum(amount) FROM fact_transactions")
    assert (
        report["kpi_monthly_revenue"].control_total
        == total[0]
        == fact_stats.total_amount
    )
    assert (
        sum(
            row.visual == "fraud_by_month"
            for row in run("dashboard", warehouse_dir, 2024)
        )
        == 12
    )
    assert all(row.identical for row in run("verify", warehouse_dir, warehouse_dir))
    assert all(row.passed for row in run("check", warehouse_dir))


def test_run_parses_typed_options_and_rejects_unknown_ones(run, awkward_dir):
    options = "--set=segment=retail", "--set=before=2024-03-01"
    rows = run("run", "segment_records", awkward_dir, *options)
    assert {(row.segment, row.record_date < date(2024, 3, 1)) for row in rows} == {
        ("retail", True)
    }
    with pytest.raises(SystemExit, match="no option colour"):
        run("run", "dim_date", awkward_dir, "--set=colour=red")


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(jobs())
    assert all(line.endswith(".") for line in lines)
