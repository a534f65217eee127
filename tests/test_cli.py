from types import SimpleNamespace

import pytest

from tests.support.compare import tuples
from tripweave import cli, session
from tripweave.errors import SetupError
from tripweave.plans.catalog import all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "od_matrix",
                awkward_dir,
                "--departments",
                "92",
                "--save",
                f"{tmp_path}/flows",
            ]
        )
        == 0
    )
    assert "origin_percentage" in capsys.readouterr().out
    assert set(
        tuples(spark.read.parquet(f"{tmp_path}/flows"), "destination_departement_id")
    ) == {("92",)}


def test_failed_check_prints_error_and_returns_exit_code_1(awkward_dir, capsys):
    assert cli.main(["check_region", awkward_dir, "--strict", "--regions", "94"]) == 1
    assert (
        "check_region stopped: Zones outside the surveyed region: 2A"
        in capsys.readouterr().err
    )


def test_missing_table_error_includes_table_name(tmp_path, capsys):
    assert cli.main(["zone_domains", str(tmp_path)]) == 1
    assert "raw_zones.parquet" in capsys.readouterr().err


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        session.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
