"""Shared helpers for the supervised models: hyperparameter features and pipeline persistence."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.text_forms import normalize_text
from runledger.plans.settings import with_hyperparameters
from runledger.sources.location import Location
from runledger.sources.publish import publish_once
from runledger.sources.registry import Registry

# Default split date: runs that started before it are used for training, and the rest are scored.
TRAINING_CUTOFF = "2025-07-01"

# Maps each numeric hyperparameter to its type tag and a typical value, which is scaled to 0.
_NUMERIC_SETTINGS = {
    "learning_rate": ("float", 0.003),
    "batch_size": ("int", 64),
    "epochs": ("int", 20),
}
SETTING_FEATURES = [
    *_NUMERIC_SETTINGS,
    *(f"no_{name}" for name in _NUMERIC_SETTINGS),
    "optimizer",
]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clamped_log10_ratio(column: str, typical: float) -> Column:
    """Return log10(column / typical) clamped to [-3, 3], or null if the value is not positive."""
    return clamp(F.log10(F.col(column) / typical), -3.0, 3.0)


def with_setting_features(runs: DataFrame, registry: Registry) -> DataFrame:
    """Add `SETTING_FEATURES`. A missing or malformed number is null and sets its `no_*` flag."""
    type_tags = {name: tag for name, (tag, _) in _NUMERIC_SETTINGS.items()}
    scaled = {
        name: clamped_log10_ratio(name, typical)
        for name, (_, typical) in _NUMERIC_SETTINGS.items()
    }
    return (
        with_hyperparameters(runs, registry, {**type_tags, "optimizer": "string"})
        .withColumns({**scaled, "optimizer": normalize_text("optimizer")})
        .withColumns(
            {f"no_{name}": F.col(name).isNull().cast("double") for name in scaled}
        )
    )


def load_or_fit_pipeline(
    target: Location, source_fingerprint: str, fit: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the saved pipeline, first fitting and saving it unless a previous job already did."""
    publish_once(
        target,
        source_fingerprint,
        lambda folder: fit().write().save((folder / "pipeline").path),
    )
    return PipelineModel.load((target / "pipeline").path)
