"""Tests for parameter file loading and the CLI."""

import pytest

from moodmill import cli
from moodmill.settings import Settings, load_settings


def test_packaged_config_matches_defaults():
    assert load_settings() == Settings()


def test_yaml_with_unsupported_booster_settings_loads_with_warning(tmp_path, caplog):
    pytest.importorskip("yaml")
    path = tmp_path / "params.yaml"
    path.write_text("model_building:\n  ngram_range: [1, 2]\n  num_leaves: 31\n")
    assert load_settings(path).vocabulary.ngram_range == (1, 2)
    assert "num_leaves has no effect" in caplog.text


@pytest.mark.parametrize(
    "line", ["n_estimator = 5", "subsample = 0", "ngram_range = [2, 1]"]
)
def test_rejects_unknown_keys_and_invalid_values(tmp_path, line):
    path = tmp_path / "params.toml"
    path.write_text(f"[model_building]\n{line}\n")
    with pytest.raises(ValueError, match=line.split()[0]):
        load_settings(path)


def test_cli_runs_job(spark, data_dir, tmp_path):
    cli.main(
        [
            "sample_comments",
            data_dir,
            "--size",
            "7",
            "--result",
            str(tmp_path / "sample"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "sample")).count() == 7
