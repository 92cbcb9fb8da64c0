"""CLI tests, including an end-to-end daily run on a new store."""

import inspect
from pathlib import Path

import pytest

from jobpanel.cli import COMMANDS, main
from jobpanel.queries.catalog import all_queries
from jobpanel.sources.outputs import VersionedOutput


@pytest.mark.parametrize("command", COMMANDS)
def test_every_required_parameter_has_cli_option(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    usage = capsys.readouterr().out
    _, *parameters = inspect.signature(COMMANDS[command]).parameters.values()
    assert all(
        f"--{param.name.replace('_', '-')}" in usage
        for param in parameters
        if param.default is param.empty
    )


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    assert all(
        f"`{command}`" in (root / "README.md").read_text() for command in COMMANDS
    )
    assert all(
        f"`{name}`" in (root / "docs/queries.md").read_text() for name in all_queries()
    )


def test_setup_ingest_and_query_end_to_end(spark, sample_dir, tmp_path, capsys):
    store_args = ["--store-dir", f"{tmp_path}/store"]
    captures_args = ["--captures-dir", f"{sample_dir}/captures.parquet"]
    output_args = ["--output-dir", f"{tmp_path}/out"]
    main(["setup", *store_args], spark)
    main(
        [
            "classifieds-run",
            "--run-date",
            "2018-01-01",
            *store_args,
            *captures_args,
            *output_args,
        ],
        spark,
    )
    main(["stream-board", "--files-per-batch", "5", *store_args, *captures_args], spark)
    main(["query", "--name", "skill_scores", *store_args, *output_args], spark)
    assert "classified_snapshots" in capsys.readouterr().out
    assert (
        not VersionedOutput(spark, f"{tmp_path}/out/skill_scores")
        .read_table()
        .filter("soft_skills > 0")
        .isEmpty()
    )
