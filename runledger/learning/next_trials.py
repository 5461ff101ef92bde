"""Suggest the most promising untried hyperparameter settings for each model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.text_forms import is_numeric
from runledger.learning.fitting import clamp
from runledger.learning.setting_effects import (
    LEVEL_KEY,
    PARAMETER_KEY,
    lift_aggregates,
    compute_parameter_effects,
    bucket_run_settings,
    compute_run_outcomes,
)
from runledger.operators.joins import lookup, selective_lookup
from runledger.operators.scan import position, with_window_calculations
from runledger.operators.top import first_per_group, top_n_per_group
from runledger.sources.location import AnyPath
from runledger.sources.registry import Registry, load_registry
from runledger.sources.scratch import ScratchScope, materialize

# Number of runs at a level beyond which a model's own results outweigh the algorithm-wide prior.
PRIOR_RUN_COUNT = 10
# Number of standard errors added to the expected gain, to favour levels with high uncertainty.
EXPLORATION_WEIGHT = 0.5
# Score penalty, in units of F1, for a trial with a 100% failure rate.
FAILURE_PENALTY = 0.02
# Matches random seed parameters. Runs that differ only by seed count as the same trial.
SEED_PARAMETER_PATTERN = "(?i)(^|[^a-z])(seed|random.?state)$"

_MODEL_KEY = ["model_id", "algorithm"]
_MODEL_PARAMETER_KEY = ["model_id", *PARAMETER_KEY]


def next_trial_suggestions(registry: Registry, count: int = 3) -> DataFrame:
    """Return each model's top `count` trials that change or add one setting of its best run.

    A level's effect is estimated from all runs of the algorithm, regardless of how few used it, and
    then updated with the model's own results. A trial's score is an upper confidence bound on its
    F1 gain, minus a penalty for the new level's failure rate. Any combination of levels that the
    model has not run is a candidate, so a well-tuned model may get trials whose `expected_f1` is
    below its best. Trials that add a setting rank last, since the model's code may not read it or
    may use a different name for it. `settings` is a JSON object of all the settings to use.
    """
    with ScratchScope() as scope:
        outcomes = compute_run_outcomes(registry)
        all_settings = bucket_run_settings(registry, outcomes)
        settings = all_settings.where(
            ~F.col("parameter_name").rlike(SEED_PARAMETER_PATTERN)
        )
        levels = materialize(_estimate_level_effects(outcomes, settings))

        combination_hash = F.bit_xor(_level_hash("level")).alias("combination")
        run_hashes = materialize(
            settings.groupBy("run_id", *_MODEL_KEY).agg(combination_hash)
        )
        scored_runs = outcomes.where("final_f1 IS NOT NULL").select(
            "run_id", *_MODEL_KEY, "final_f1"
        )
        base_runs = first_per_group(
            scored_runs, ["model_id"], [F.desc("final_f1"), "run_id"]
        )
        base_runs = materialize(
            base_runs.join(run_hashes.select("run_id", "combination"), "run_id", "left")
        )
        base_run_ids = base_runs.select("run_id").distinct()
        base_settings = materialize(
            selective_lookup(all_settings, base_run_ids, ["run_id"])
        )

        untried = _filter_untried_candidates(
            _generate_candidate_trials(
                base_runs, base_settings, settings, levels, count
            ),
            base_runs,
            run_hashes,
        )
        order_by = [
            F.isnull("current_value"),
            F.desc("score"),
            "parameter_name",
            "level",
        ]
        top_trials = top_n_per_group(untried, ["model_id"], order_by, count)
        top_trials = _with_full_settings(
            top_trials.join(base_runs.drop("algorithm"), "model_id"), base_settings
        )
        return scope.keep(
            top_trials.select(
                "model_id",
                "position",
                F.col("run_id").alias("base_run_id"),
                F.col("final_f1").alias("base_f1"),
                "parameter_name",
                "current_value",
                F.col("usual_value").alias("suggested_value"),
                "settings",
                clamp(F.col("final_f1") + F.col("gain"), 0.0, 1.0).alias("expected_f1"),
                "failure_rate",
                "score",
            )
        )


def _generate_candidate_trials(
    base_runs: DataFrame,
    base_settings: DataFrame,
    settings: DataFrame,
    levels: DataFrame,
    count: int,
) -> DataFrame:
    """Apply each candidate level to the base run and compute its `gain`, `score` and `change`.

    `change` is the XOR difference from the base run's combination hash. Candidates far outnumber
    the selected trials, so they stay partitioned by model and parameter, and carry only the base
    run setting that they replace.
    """
    model_level_stats = materialize(
        lookup(settings, base_runs.select(*_MODEL_KEY), _MODEL_KEY, "left_semi")
        .groupBy("model_id", *LEVEL_KEY)
        .agg(
            F.count("lift").alias("own_runs"),
            F.sum("lift").cast("double").alias("own_lift"),
        )
    )

    def with_effect(df: DataFrame) -> DataFrame:
        pooled_lift = f"{PRIOR_RUN_COUNT} * effect + zeroifnull(own_lift)"
        return lookup(df, levels, LEVEL_KEY).withColumn(
            "effect",
            F.expr(f"({pooled_lift}) / ({PRIOR_RUN_COUNT} + zeroifnull(own_runs))"),
        )

    current_levels = with_effect(
        base_settings.join(model_level_stats, ["model_id", *LEVEL_KEY], "left")
    ).selectExpr(
        *_MODEL_PARAMETER_KEY,
        "level old_level",
        "value current_value",
        "effect old_effect",
    )
    candidates = _select_candidate_levels(
        base_runs, model_level_stats, levels, count
    ).join(current_levels, _MODEL_PARAMETER_KEY, "left")
    gain = F.col("effect") - F.zeroifnull("old_effect")
    old_level_hash = F.when(
        F.col("old_level").isNotNull(), _level_hash("old_level")
    ).otherwise(0)
    hash_delta = old_level_hash.bitwiseXOR(_level_hash("level"))
    return with_effect(candidates).withColumns(
        {"gain": gain, "score": F.round(gain + F.col("bonus"), 9), "change": hash_delta}
    )


def _filter_untried_candidates(
    candidates: DataFrame, base_runs: DataFrame, run_hashes: DataFrame
) -> DataFrame:
    """Drop candidates the model has already run. Levels it never used skip the anti join."""
    base_hashes = base_runs.selectExpr(*_MODEL_KEY, "zeroifnull(combination) AS origin")
    tried_changes = lookup(run_hashes, base_hashes, _MODEL_KEY).selectExpr(
        "model_id", "combination ^ origin AS change"
    )
    untried_at_used_levels = candidates.where("own_runs IS NOT NULL").join(
        tried_changes.distinct(), tried_changes.columns, "left_anti"
    )
    return candidates.where("own_runs IS NULL").unionByName(untried_at_used_levels)


def _select_candidate_levels(
    base_runs: DataFrame, model_level_stats: DataFrame, levels: DataFrame, count: int
) -> DataFrame:
    """Return a superset of the levels in each model's top `count` trials, with its own statistics.

    An algorithm may have any number of parameters and levels. Those that a model has not used rank
    the same for all models, so only the top `count` of them are needed in addition to its own.
    """
    max_rows = levels.count()
    ranked_levels = levels.selectExpr(*LEVEL_KEY, "-(effect + bonus) AS drawback")
    ranked_levels = materialize(
        with_window_calculations(
            ranked_levels,
            PARAMETER_KEY,
            ["drawback", "level"],
            {"rank": position()},
            max_rows,
        )
    )
    ranked_parameters = ranked_levels.where("rank = 1").select(
        *PARAMETER_KEY, "drawback"
    )
    ranked_parameters = with_window_calculations(
        ranked_parameters,
        ["algorithm"],
        ["drawback", "parameter_name"],
        {"rank": position()},
        max_rows,
    )

    def join_top_ranked(
        df: DataFrame, ranking: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        ranks = F.explode(F.sequence(F.lit(1), F.zeroifnull("count") + count)).alias(
            "rank"
        )
        return lookup(
            df.select("model_id", *join_keys, ranks), ranking, [*join_keys, "rank"]
        )

    used_level_counts = model_level_stats.groupBy(*_MODEL_PARAMETER_KEY).count()
    models = base_runs.join(
        used_level_counts.groupBy(*_MODEL_KEY).count(), _MODEL_KEY, "left"
    )
    parameters = used_level_counts.join(
        join_top_ranked(models, ranked_parameters, ["algorithm"]),
        _MODEL_PARAMETER_KEY,
        "full",
    )
    top_levels = join_top_ranked(parameters, ranked_levels, PARAMETER_KEY).select(
        "model_id", *LEVEL_KEY
    )
    return (
        model_level_stats.unionByName(top_levels, allowMissingColumns=True)
        .repartition(*_MODEL_PARAMETER_KEY)
        .groupBy("model_id", *LEVEL_KEY)
        .agg(F.max("own_runs").alias("own_runs"), F.max("own_lift").alias("own_lift"))
    )


def _with_full_settings(trials: DataFrame, base_settings: DataFrame) -> DataFrame:
    """Add all the settings of the base run as JSON, with the trial's change applied."""
    settings_agg = F.collect_list(F.struct("parameter_name", "value")).alias("chosen")
    settings_by_run = base_settings.groupBy("run_id").agg(settings_agg)
    unchanged_entries = (
        "filter(ifnull(chosen, array()), old -> old.parameter_name != parameter_name)"
    )
    entries = F.expr(
        f"array_append({unchanged_entries}, struct(parameter_name, usual_value AS value))"
    )
    settings_json = F.to_json(F.map_from_entries(F.sort_array(entries)))
    return trials.join(settings_by_run, "run_id", "left").withColumn(
        "settings", settings_json
    )


def _level_hash(level_column: str) -> Column:
    return F.xxhash64("parameter_name", level_column)


def _estimate_level_effects(outcomes: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each level with its empirical Bayes `effect` and its score adjustment, `bonus`."""
    failure_rate = (F.count_if("failed") + 1) / (F.count("failed") + 2)
    level_stats = settings.groupBy(*LEVEL_KEY).agg(
        *lift_aggregates(), failure_rate.alias("failure_rate")
    )
    priors = compute_parameter_effects(settings, outcomes, level_stats).selectExpr(
        *PARAMETER_KEY, "noise", "contrast", "explained / runs AS spread"
    )
    value_counts = settings.groupBy(*LEVEL_KEY, "value").count()
    modal_values = first_per_group(value_counts, LEVEL_KEY, [F.desc("count"), "value"])
    # A non-numeric value of a mostly numeric parameter is probably a typo, so it ranks last.
    numeric_share = F.sum(F.when(is_numeric("value"), F.col("count"))) / F.sum("count")
    parameter_types = value_counts.groupBy(*PARAMETER_KEY).agg(
        (numeric_share > 0.9).alias("is_numeric")
    )
    is_likely_typo = F.col("is_numeric") & ~is_numeric("value")
    modal_values = lookup(modal_values, parameter_types, PARAMETER_KEY).withColumn(
        "is_slip", is_likely_typo
    )
    reliability = (
        "zeroifnull(try_divide(runs * spread, runs * spread + noise / contrast))"
    )
    uncertainty = f"zeroifnull(sqrt((1 - {reliability}) * spread))"
    return lookup(
        level_stats.join(modal_values, LEVEL_KEY), priors, PARAMETER_KEY, "left"
    ).selectExpr(
        *LEVEL_KEY,
        "value AS usual_value",
        f"zeroifnull({reliability} * mean_lift / contrast) AS effect",
        "failure_rate",
        f"{EXPLORATION_WEIGHT} * {uncertainty} - {FAILURE_PENALTY} * failure_rate - if(is_slip, 1, 0) AS bonus",
    )


def next_trial_suggestions_job(spark: SparkSession, registry_dir: AnyPath) -> DataFrame:
    """Propose the three most promising untried hyperparameter settings for each model."""
    return next_trial_suggestions(load_registry(spark, registry_dir))
