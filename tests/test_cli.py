import re
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from panelmend import cli
from panelmend.session import get_shared_folder


def test_catalogue_lists_every_job():
    catalogue = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^### (\w+)$", catalogue, re.MULTILINE) == list(cli.JOBS)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job", "in", "out"], "there is no job"),
        (["split_grid", "in", "out", "teir=40"], "settings: tier"),
        (["split_grid", "in", "out", "tier=forty"], "'forty' is not a number"),
        (["score_panel", "in", "out"], "needs a value for model_dir"),
        (
            ["split_grid", "in", "out", "--table", "train=x.csv"],
            "there is no table train",
        ),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err


def test_writes_result_for_job_without_own_outputs(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    table_override = f"estimates_final={odd_dir}/estimates_draft.parquet"
    cli.main(
        [
            "region_profile",
            odd_dir,
            str(tmp_path),
            "--table",
            table_override,
            "regions=[2,10]",
        ]
    )
    assert set(pq.read_table(tmp_path / "result")["region_id"].to_pylist()) == {2, 10}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
