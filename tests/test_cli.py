"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from fitloom.catalog import JOBS
from fitloom.cli import main
from tests.support import load_arrow_table


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
    assert all(description.endswith(".") for _, description in lines)


def test_readme_mentions_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_run_writes_output_tables_and_result(spark, small_dir, tmp_path, capsys):
    path_args = [
        "--data",
        small_dir,
        "--output",
        f"{tmp_path}/run",
        "--result",
        f"{tmp_path}/result",
    ]
    main(["run", "standard_scaling", *path_args])
    assert "petal_ratio" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/run/scaler").count() == 6
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        load_arrow_table(small_dir, "flowers")
    )


@pytest.mark.parametrize(
    "flag, value", [("--every", "1 minute"), ("--output", "unused")]
)
def test_run_rejects_options_unsupported_by_job(small_dir, capsys, flag, value):
    with pytest.raises(SystemExit):
        main(["run", "species_means", "--data", small_dir, flag, value])
    assert f"{flag} does not apply to species_means" in capsys.readouterr().err
