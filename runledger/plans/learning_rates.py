"""Validation and bucketing of learning rates stored as hyperparameter strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.text_forms import compare_magnitude
from runledger.sources.registry import Registry

# Maps each bucket to its exclusive upper bound. Higher rates fall into the top bucket.
BUCKETS = {"very_low": "0.001", "low": "0.01", "medium": "0.05", "high": "0.1"}
TOP_BUCKET = "very_high"

MAX_LEARNING_RATE = "1e12"


def get_learning_rates(registry: Registry) -> DataFrame:
    """Return the `run_id` and string `value` of every learning rate tagged as a float."""
    hyperparameters = registry.hyperparameter
    rates = hyperparameters.where(
        "parameter_name = 'learning_rate' AND data_type = 'float'"
    )
    return rates.select("run_id", "value")


def _is_valid_rate() -> Column:
    return F.coalesce(compare_magnitude("value", MAX_LEARNING_RATE) < 0, F.lit(False))


def get_invalid_rates(registry: Registry) -> DataFrame:
    """Return the rates that are non-numeric or at least `MAX_LEARNING_RATE` in magnitude."""
    return get_learning_rates(registry).where(~_is_valid_rate())


def get_bucketed_rates(registry: Registry) -> DataFrame:
    """Return the valid rates with an `lr_bucket` based on the exact, unrounded value."""
    is_negative = F.ltrim("value").startswith("-")
    bucket_cases = [
        F.when(is_negative | (compare_magnitude("value", bound) < 0), bucket)
        for bucket, bound in BUCKETS.items()
    ]
    valid_rates = get_learning_rates(registry).where(_is_valid_rate())
    return valid_rates.withColumn(
        "lr_bucket", F.coalesce(*bucket_cases, F.lit(TOP_BUCKET))
    )
