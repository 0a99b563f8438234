"""Test the command-line interface."""

import pytest

from tallyhouse import cli
from tallyhouse.plans.index import QUERIES
from tests.support import assert_matches_spec


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_query_writes_result_to_parquet(spark, messy_dir, tmp_path):
    cli.main(
        [
            "query",
            "delivery/success_rate",
            "--input",
            messy_dir,
            "--output",
            str(tmp_path),
        ]
    )
    result = spark.read.parquet(str(tmp_path / "delivery_success_rate.parquet"))
    assert_matches_spec(result, "delivery/success_rate", messy_dir)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (
            ["load-restaurant", "--namespace", "from_the_command_line"],
            "purchases.parquet",
        ),
        (["stage-runs", "--missing-as-zero"], "staged_runs.parquet"),
        (["merge-plan-periods", "--batch", "20210101"], "plan_periods/batch=20210101"),
        (["stream-current-plans", "--files-per-batch", "5"], "current_plans/batch=0"),
    ],
)
def test_jobs_accept_options_and_write_output(messy_dir, tmp_path, command, written):
    cli.main([*command, "--input", messy_dir, "--output", str(tmp_path)])
    assert (tmp_path / written / "_SUCCESS").exists()
