"""The CLI passes options to the jobs and prints their results."""

import json
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests import awkward
from tillframe.cli import build_parser, main
from tillframe.plans.catalog import named_queries


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags])
        return capsys.readouterr().out

    return run_command


def test_batch_job_prints_output_folder_and_row_counts(run, awkward_dir, tmp_path):
    source = f"{awkward_dir}/shop_transactions.parquet"
    result = json.loads(
        run("transaction-report", source=source, output=tmp_path, run_id="may")
    )
    assert result["folder"] == str(tmp_path / "may")
    assert result["rows"]["high_value"] == 10


def test_grouped_settings_are_exposed_as_options(run, awkward_dir, tmp_path):
    source = f"{awkward_dir}/plots.parquet"
    stdout = run("yield-prescription", source=source, output=tmp_path, budget=420)
    assert json.loads(stdout)["rows"]["feasible_scenarios"] == 1


def test_upsert_reports_transaction_outcomes(run, awkward_dir, tmp_path):
    stdout = run(
        "upsert-transactions",
        landed=f"{awkward_dir}/shop_transactions.parquet",
        records=f"{awkward_dir}/txn_records.parquet",
        output=tmp_path,
    )
    assert set(json.loads(stdout)) == {"kept", "updated", "inserted", "quarantined"}


def test_timed_stream_commits_batch_and_exports_report(run, awkward_dir, tmp_path):
    stdout = run(
        "stream",
        "transaction-report",
        source=f"{awkward_dir}/shop_transactions.parquet",
        output=tmp_path / "out",
        checkpoint=tmp_path / "progress",
        minutes=0.001,
    )
    result = json.loads(stdout)
    assert re.fullmatch(r"\d{8}_\d{6}", Path(result["folder"]).name)
    assert (result["rows"]["high_value"], result["rows"]["top_products"]) == (10, 5)
    assert (tmp_path / "progress" / "commits" / "0").exists()


def test_stream_accepts_second_input_table(run, awkward_dir, tmp_path):
    stdout = run(
        "stream",
        "plan-scores",
        "--catch-up",
        source=f"{awkward_dir}/planned_plots.parquet",
        plots=f"{awkward_dir}/plots.parquet",
        output=tmp_path,
    )
    assert json.loads(stdout) == {
        "rows": len({plan[0] for plan in awkward.planned_plots()})
    }


def test_message_stream_snapshot_is_valid_report_input(run, awkward_dir, tmp_path):
    stdout = run(
        *("stream", "amount-outliers", "--catch-up", "--from-messages"),
        source=f"{awkward_dir}/txn_messages.parquet",
        output=tmp_path / "alerts",
        snapshot=tmp_path / "plain",
    )
    assert json.loads(stdout)["rows"] > 20
    report = run(
        "transaction-report", source=tmp_path / "plain" / "result", output=tmp_path
    )
    assert json.loads(report)["rows"]["high_value"] == 10


def test_stream_duration_defaults_to_five_minutes():
    argv = "stream tumbling-sales --source in --output out --sizes 5 15".split()
    options = build_parser().parse_args(argv)
    assert (options.minutes, options.sizes, options.delay_seconds) == (5, [5, 15], None)


def test_named_query_prints_or_writes_result(run, awkward_dir, tmp_path):
    assert "|bin_no|" in run("query", "histogram", data_dir=awkward_dir)
    stdout = run("query", "histogram", data_dir=awkward_dir, output=tmp_path, fmt="csv")
    assert json.loads(stdout)["rows"] == {"histogram": 18}
    assert next(tmp_path.glob("histogram/*.csv")).read_text().startswith("bin_no,")


def test_sql_command_queries_tables_in_data_dir(run, awkward_dir):
    stdout = run("sql", "SELECT count(*) AS plots FROM plots", data_dir=awkward_dir)
    assert f"{len(awkward.make_plots())}|" in stdout


def test_missing_input_path_raises(run, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("sales-dashboard", source=tmp_path / "absent", output=tmp_path)


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name in named_queries():
        assert name in help_text and f"`{name}`" in readme
