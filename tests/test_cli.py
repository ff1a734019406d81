"""Tests for the command-line interface."""

import pytest

from rinkcast import cli
from rinkcast.queries.shots import GAME_OUTCOMES_SQL
from rinkcast.sources.tables import read_table, table_path
from tests.support import assert_same_rows, read_json, run_sql


def test_passes_options_to_job(spark, dirty_data, tmp_path):
    features_path = table_path(dirty_data, "feature_rows")
    options = ["--n-trees", "2", "--max-leaves", "4", "--learning-rate", "0.5"]
    assert (
        cli.main(["train-boosted-trees", features_path, str(tmp_path), *options]) == 0
    )
    settings = read_json(tmp_path / "summary.json")["settings"]
    assert (settings["n_trees"], settings["max_leaves"], settings["learning_rate"]) == (
        2,
        4,
        0.5,
    )
    assert settings["max_depth"] == 6


def test_saves_named_query_result(spark, dirty_data, tmp_path):
    assert (
        cli.main(
            ["run-query", "game_outcomes", dirty_data, "--save-result", str(tmp_path)]
        )
        == 0
    )
    assert_same_rows(
        read_table(spark, str(tmp_path)), run_sql(GAME_OUTCOMES_SQL, dirty_data)
    )


def test_missing_input_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert cli.main(["engineer-features", str(tmp_path / "absent"), str(tmp_path)]) == 1
    assert "no table at" in caplog.text


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert job.__doc__.split()[0] in capsys.readouterr().out
