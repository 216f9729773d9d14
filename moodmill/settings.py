"""Training pipeline settings and parameter file loading."""

from __future__ import annotations

import json
import logging
import tomllib
from dataclasses import dataclass, fields
from importlib import resources
from pathlib import Path
from typing import Any

log = logging.getLogger(__name__)

# Leaf-wise boosting parameters that are accepted in a parameter file but unsupported by Spark ML trees.
UNSUPPORTED_SETTINGS = ("num_leaves", "reg_alpha", "reg_lambda")

# Cap the vocabulary size, since every task holds the vocabulary in memory as part of the model.
MAX_TERMS = 1_000_000

# Spark ML trees store rows densely (40 KB each at 10,000 terms), so models are fitted on a seeded sample
# of at most this many rows. Vocabulary fitting, class weights, evaluation and scoring use all rows.
MAX_TRAIN_ROWS = 300_000


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class SplitSettings:
    """Test and validation fractions of the full dataset; the remainder is used for training."""

    test_size: float = 0.2
    val_size: float = 0.1
    random_state: int = 42
    stratify_column: str | None = "sentiment"

    def __post_init__(self):
        _require(
            min(self.test_size, self.val_size) > 0
            and self.test_size + self.val_size < 1,
            f"test_size {self.test_size} and val_size {self.val_size} must each lie in (0, 1)"
            " and leave rows for train",
        )


@dataclass(frozen=True)
class VocabularySettings:
    """N-gram range and maximum vocabulary size."""

    ngram_range: tuple[int, int] = (1, 3)
    max_features: int = 10_000

    def __post_init__(self):
        object.__setattr__(self, "ngram_range", tuple(self.ngram_range))
        min_n, max_n = self.ngram_range
        _require(1 <= min_n <= max_n, f"ngram_range {self.ngram_range} is empty")
        _require(
            1 <= self.max_features <= MAX_TERMS,
            f"max_features must be 1 to {MAX_TERMS}",
        )


UNIGRAM_SETTINGS = VocabularySettings(ngram_range=(1, 1))

# Candidate vocabulary sizes to compare.
VOCABULARY_SIZES = tuple(range(1_000, 10_001, 1_000))


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree hyperparameters. The per-round ``subsample`` applies only if ``sample_rows`` is set."""

    n_estimators: int = 939
    max_depth: int = 13
    min_child_samples: int = 78
    learning_rate: float = 0.066816
    colsample_bytree: float = 0.543358
    subsample: float = 0.706715
    sample_rows: bool = False
    max_bins: int = 32
    random_state: int = 42
    max_train_rows: int = MAX_TRAIN_ROWS

    def __post_init__(self):
        for name in ("n_estimators", "max_depth", "min_child_samples"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        for name in ("learning_rate", "colsample_bytree", "subsample"):
            _require(0 < getattr(self, name) <= 1, f"{name} must lie in (0, 1]")
        _require(
            self.max_train_rows >= 3, "max_train_rows must allow a row of each class"
        )


# Fallback for jobs that are not given a model. Trains in seconds.
SMALL_BOOSTER = BoostingSettings(
    n_estimators=12, max_depth=6, min_child_samples=25, learning_rate=0.4
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    n_estimators: int = 200
    max_depth: int = 15
    max_bins: int = 32
    random_state: int = 42
    max_train_rows: int = MAX_TRAIN_ROWS

    def __post_init__(self):
        _require(
            self.max_train_rows >= 3, "max_train_rows must allow a row of each class"
        )


# Class rebalancing methods produce different row counts, so compare them without a row limit.
FOREST_ON_ALL_ROWS = ForestSettings(max_train_rows=2**63 - 1)


@dataclass(frozen=True)
class Settings:
    """All settings loaded from a parameter file."""

    split: SplitSettings = SplitSettings()
    vocabulary: VocabularySettings = VocabularySettings()
    boosting: BoostingSettings = BoostingSettings()


def load_settings(path: str | Path | None = None) -> Settings:
    """Load settings from a TOML, JSON or YAML file, defaulting to the bundled ``params.toml``."""
    source = (
        resources.files(__package__) / "params.toml" if path is None else Path(path)
    )
    sections = _parse_params(
        source.read_text(encoding="utf-8"), Path(source.name).suffix.lower()
    )
    split_params = dict(sections.pop("data_ingestion", {}))
    model_params = dict(sections.pop("model_building", {}))
    for name in UNSUPPORTED_SETTINGS:
        if model_params.pop(name, None) is not None:
            log.warning("%s has no effect: Spark's trees have no such setting", name)
    settings = Settings(
        _pop_dataclass(SplitSettings, split_params),
        _pop_dataclass(VocabularySettings, model_params),
        _pop_dataclass(BoostingSettings, model_params),
    )
    unknown_keys = [*sections, *split_params, *model_params]
    _require(
        not unknown_keys, f"unknown settings in {source}: {', '.join(unknown_keys)}"
    )
    return settings


def _pop_dataclass(settings_cls: type, params: dict[str, Any]):
    return settings_cls(
        **{f.name: params.pop(f.name) for f in fields(settings_cls) if f.name in params}
    )


def _parse_params(content: str, suffix: str) -> dict[str, Any]:
    if suffix == ".json":
        return json.loads(content)
    if suffix not in (".yaml", ".yml"):
        return tomllib.loads(content)
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            "a YAML parameter file needs PyYAML; TOML and JSON do not"
        ) from error
    return yaml.safe_load(content) or {}
