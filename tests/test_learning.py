"""Test ML jobs for holdout accuracy, data leakage and recovery of synthetic effects."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger import load_registry
from runledger.analytics.tuning.learning_rates import learning_rate_response_fit
from runledger.learning import f1_forecast, failure_risk
from runledger.learning.adjusted_scores import dataset_adjusted_scores
from runledger.learning.curve_anomalies import anomalous_learning_curves
from runledger.learning.importance import hyperparameter_importance
from runledger.learning.next_trials import next_trial_suggestions
from runledger.learning.outcome_clusters import run_outcome_clusters
from runledger.learning.recommendations import (
    recommend_datasets,
    dataset_recommendations_job,
)
from tests.building import START_TIME, make_experiment_tables, make_df, setting
from tests.comparing import assert_same_rows, create_duckdb_connection, rows_of


def test_failure_risk_beats_base_rate_on_holdout_runs(spark, data_dir, tmp_path):
    predictions = failure_risk.run_failure_risk_job(
        spark, data_dir / "sf0.1", tmp_path
    ).toPandas()

    base_rate, holdout_count = (
        create_duckdb_connection(data_dir / "sf0.1")
        .sql("""SELECT avg((status = 'Failed')::INT) FILTER (start_time < '2025-07-01'),
                  count_if(start_time >= '2025-07-01')
           FROM training_run WHERE status IN ('Completed', 'Failed')""")
        .fetchall()[0]
    )
    failed = predictions.failed
    risk = predictions.failure_risk
    roc_auc = (risk.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert len(predictions) == holdout_count and risk.between(0, 1).all()
    assert roc_auc > 0.75
    assert ((risk - failed) ** 2).mean() < 0.85 * ((base_rate - failed) ** 2).mean()


def test_f1_forecast_beats_third_snapshot_baseline_on_holdout_runs(
    spark, data_dir, tmp_path
):
    predictions = f1_forecast.final_f1_forecast_job(
        spark, data_dir / "sf0.1", tmp_path
    ).toPandas()

    final_f1 = predictions.final_f1.astype(float)
    third_f1 = predictions.third_f1.astype(float)
    assert predictions.predicted_f1.between(0, 1).all()
    assert (predictions.predicted_f1 - final_f1).abs().mean() < 0.8 * (
        third_f1 - final_f1
    ).abs().mean()


@pytest.mark.parametrize(
    "job", [failure_risk.run_failure_risk_job, f1_forecast.final_f1_forecast_job]
)
def test_predictions_are_in_range_for_edge_case_runs(spark, awkward_dir, tmp_path, job):
    predictions = [row[-1] for row in job(spark, awkward_dir, tmp_path).collect()]
    assert predictions and all(0 <= prediction <= 1 for prediction in predictions)


def test_features_have_no_target_leakage(spark, awkward_dir):
    registry = load_registry(spark, awkward_dir)
    flipped_status = F.expr(
        "decode(status, 'Failed', 'Completed', 'Completed', 'Failed')"
    )
    runs_df = registry.training_run.withColumns(
        {"status": flipped_status, "end_time": F.col("start_time")}
    )
    row_number = F.expr("row_number() OVER (PARTITION BY run_id ORDER BY snapshot_id)")
    truncated_df = registry.evaluation_metric.withColumn("number", row_number).where(
        "number <= 4"
    )
    snapshots_df = truncated_df.withColumn(
        "f1_score", F.expr("if(number = 4, accuracy, f1_score)")
    )

    for model, build_features, overrides in [
        (failure_risk, failure_risk.start_features, {"training_run": runs_df}),
        (f1_forecast, f1_forecast.early_features, {"evaluation_metric": snapshots_df}),
    ]:
        actual = rows_of(
            build_features(registry.replacing(overrides)), "run_id", *model.FEATURES
        )
        assert_same_rows(
            actual, rows_of(build_features(registry), "run_id", *model.FEATURES)
        )


def test_clusters_are_compact_and_assign_runs_to_nearest_centroid(spark, data_dir):
    runs = run_outcome_clusters(load_registry(spark, data_dir / "sf0.01")).toPandas()

    points = runs[["first_f1", "best_f1", "final_f1"]].astype(float)
    centroids = points.groupby(runs.cluster_id).mean()
    sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(runs)), runs.cluster_id]
    assert list(centroids.index) == list(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() > 0.95
    assert (
        assigned_sq_distances.sum() < 0.2 * ((points - points.mean()) ** 2).values.sum()
    )


def test_clustering_handles_fewer_distinct_curves_than_clusters(registry_of):
    runs = [
        ("1", "A", "v", [0.2, 0.9]),
        ("2", "A", "v", [0.2, 0.9]),
        ("3", "A", "v", [0.1]),
    ]
    clustered_df = run_outcome_clusters(
        registry_of(**make_experiment_tables(*runs, ("odd", "A", "v", [1.5])))
    )
    assert sorted(rows_of(clustered_df, "run_id", "cluster_id")) == [
        ("1", 1),
        ("2", 1),
        ("3", 0),
    ]


def group_suggestions_by_user(df):
    rows_by_user = defaultdict(list)
    for row in sorted(df.collect()):
        assert row.position == len(rows_by_user[row.user_id]) + 1
        assert all(
            row.score <= previous.score for previous in rows_by_user[row.user_id]
        )
        rows_by_user[row.user_id].append(row)
    return {
        user: {row.dataset_id for row in rows} for user, rows in rows_by_user.items()
    }


def test_recommendations_beat_popularity_baseline_on_holdout_usage(spark, data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, dataset, is_train in (
        create_duckdb_connection(data_dir / "sf0.1")
        .sql(
            """SELECT user_id, dataset_id, start_time < '2025-07-01'
           FROM training_run JOIN dataset_used USING (run_id) WHERE user_id IS NOT NULL"""
        )
        .fetchall()
    ):
        (train if is_train else holdout)[user].add(dataset)
    user_counts = Counter(
        dataset for datasets in train.values() for dataset in datasets
    )
    popular = sorted(user_counts, key=lambda dataset: (-user_counts[dataset], dataset))

    suggestions = group_suggestions_by_user(
        dataset_recommendations_job(spark, data_dir / "sf0.1")
    )

    assert suggestions.keys() == train.keys()
    assert all(
        len((suggestions[user] - train[user]) & user_counts.keys()) == 5
        for user in train
    )
    hits = sum(bool(suggestions[user] & holdout[user]) for user in train)
    baseline_hits = sum(
        bool(holdout[u].intersection([d for d in popular if d not in train[u]][:5]))
        for u in train
    )
    assert hits > 1.5 * baseline_hits


def test_recommends_all_unused_datasets_when_few_remain(spark):
    datasets_by_user = {"all": "abcdefgh", "most": "abcdef", "loner": "h"}
    history = [
        (user, dataset)
        for user in datasets_by_user
        for dataset in datasets_by_user[user]
    ]

    result_df = recommend_datasets(
        make_df(spark, history, "user_id string, dataset_id string")
    )

    suggestions = group_suggestions_by_user(result_df)
    assert "all" not in suggestions and suggestions["most"] == {"g", "h"}
    assert len(suggestions["loner"]) == 5


def test_learning_rate_response_matches_quadratic_least_squares_fit(registry_of):
    rates = ["1e-12", "1e-4", "0.001", "1e-3", "0.02", "0.5"]
    scores = {
        "peak": [0.1, 0.7, 0.9, 0.8, 0.6, 0.1],
        "valley": [0.9, 0.2, 0.1, 0.2, 0.5, 0.9],
    }
    trials = [(name, *trial) for name in scores for trial in zip(rates, scores[name])]
    trials += [("peak", rate, 1) for rate in ("0", "-0.01", "NaN", "0.9e-12", "2e12")]
    trials += [("flat", rate, 0.3) for rate in rates]
    trials += [("two", "0.001", 0.1), ("two", "1e-3", 0.2), ("two", "0.01", 0.4)]
    trials += [("edge", "0.001", 0.5), ("edge", "0.01", 0.8), ("edge", "0.1", 0.9)]
    tables = make_experiment_tables(
        *((str(n), "A", name, [f1]) for n, (name, _, f1) in enumerate(trials))
    )
    tables["model_version"] = [
        {**v, "algorithm": v["version_no"]} for v in tables["model_version"]
    ]
    settings = [
        setting(str(n), "learning_rate", trial[1]) for n, trial in enumerate(trials)
    ]

    result_df = learning_rate_response_fit(
        registry_of(**tables, hyperparameter=settings)
    )

    expected = [("flat", 6, None, None, None, None), ("two", 3, None, None, None, None)]
    expected += [("edge", 3, 0.8, -0.2, -0.1, 0.1)]
    for name in scores:
        c, b, a = map(
            float, np.polyfit(np.log10(np.array(rates, float)), scores[name], 2)
        )
        expected.append(
            (name, 6, a, b, c, 10 ** (-b / 2 / c) if name == "peak" else None)
        )
    assert_same_rows(rows_of(result_df), expected)


@pytest.fixture
def tuned(registry_of):
    """Build a registry of synthetic hyperparameter tuning runs.

    Learning rate has the largest effect and is optimal at 0.01. Depth and width have an
    interaction effect but no main effects.
    """
    rng, runs, settings = Random(4), [], []
    for i in range(900):
        model, run_id = "novice" if i < 4 else f"m{i % 6}", str(i)
        rate = rng.choice([0.0001] if model == "novice" else [0.0001, 0.001, 0.01, 0.1])
        choices = {
            name: rng.choice(["low", "high"]) for name in ("depth", "width", "colour")
        }
        interaction = 0.06 * (choices["depth"] == choices["width"])
        f1 = 0.5 + 0.05 * (i % 6) - 0.04 * (math.log10(rate) + 2) ** 2 + interaction
        runs.append((run_id, model, "v", [round(f1 + rng.gauss(0, 0.01), 4)]))
        formatted_rate = rng.choice([str(rate), str(rate), f"{rate:e}"])
        params = {
            **choices,
            "learning_rate": formatted_rate,
            "seed": str(rng.randrange(10**6)),
        }
        settings += [setting(run_id, name, value) for name, value in params.items()]
    runs += [("odd", "m0", "v", [9.5]), ("crashed", "novice", "v", [], "Failed")]
    settings += [setting("odd", "learning_rate", "n/a"), setting("crashed", "rare", "")]
    return registry_of(**make_experiment_tables(*runs, hyperparameter=settings))


def test_importance_finds_main_effects_and_pure_interactions(tuned):
    by_param = {
        row.parameter_name: row for row in hyperparameter_importance(tuned).collect()
    }

    assert (
        by_param["learning_rate"].importance_rank == 1
        and by_param["learning_rate"].levels == 4
    )
    # Ground-truth variances: 0.0073 between models, 0.0036 from the learning rate and 0.0009 from
    # the depth-width interaction.
    assert by_param["learning_rate"].main_effect == pytest.approx(0.30, abs=0.025)
    for name, partner in [("depth", "width"), ("width", "depth")]:
        assert (
            by_param[name].strongest_partner == partner
            and by_param[name].main_effect < 0.01
        )
        assert by_param[name].interaction_effect == pytest.approx(0.038, abs=0.011)
    assert by_param["seed"].importance < 0.02 and by_param["colour"].importance < 0.02


def test_importance_is_preserved_with_low_within_model_variation(registry_of):
    runs, settings = [], []
    for i in range(400):
        model, is_exception = i % 40, i < 40
        uses_new_optimizer = (model % 2 == 0) != is_exception
        runs.append((str(i), f"m{model}", "v", [0.8 if uses_new_optimizer else 0.6]))
        settings.append(
            setting(
                str(i), "optimizer", "new" if uses_new_optimizer else "old", "string"
            )
        )

    result_df = hyperparameter_importance(
        registry_of(**make_experiment_tables(*runs, hyperparameter=settings))
    )

    assert result_df.first().importance == pytest.approx(1, abs=0.02)


def test_suggested_trials_use_results_from_other_models_and_are_untried(tuned):
    suggestions = sorted(next_trial_suggestions(tuned).collect())

    best = next(row for row in suggestions if row.model_id == "novice")
    assert (best.position, best.parameter_name, best.suggested_value) == (
        1,
        "learning_rate",
        "0.01",
    )
    assert json.loads(best.settings)["learning_rate"] == "0.01"
    assert best.expected_f1 - float(best.base_f1) == pytest.approx(0.16, abs=0.05)

    params_by_run = defaultdict(dict)
    for row in tuned.hyperparameter.join(tuned.training_run, "run_id").collect():
        params_by_run[row.model_id, row.run_id][row.parameter_name] = row.value
    for row in suggestions:
        model_trials = (
            params
            for (model, _), params in params_by_run.items()
            if model == row.model_id
        )
        assert not any(
            json.loads(row.settings).items() <= params.items()
            for params in model_trials
        )


def test_interaction_between_sparse_parameters_ranks_first(registry_of):
    rng, runs, settings = Random(7), [], []
    for i in range(1000):
        names = ["noise", "depth", "width"] if i < 90 else ["noise"]
        params = {name: rng.choice(["1", "8"]) for name in names}
        effect = (0.3 if params["depth"] == params["width"] else -0.3) if i < 90 else 0
        runs.append(
            (str(i), f"m{i % 5}", "v", [round(rng.gauss(0.5 + effect, 0.005), 4)])
        )
        settings += [setting(str(i), name, value) for name, value in params.items()]

    result_df = hyperparameter_importance(
        registry_of(**make_experiment_tables(*runs, hyperparameter=settings))
    )

    importance = dict(rows_of(result_df, "parameter_name", "importance"))
    assert importance == pytest.approx(
        {"depth": 0.5, "width": 0.5, "noise": 0}, abs=0.06
    )


def test_rare_best_level_is_suggested_to_every_scored_model_with_full_settings(
    registry_of,
):
    rng = Random(8)
    runs = [("bare", "unset", "v", [0.3])]
    settings = []
    for i in range(1000):
        optimizer = "rare" if i < 5 else rng.choice(["usual", "plain"])
        f1 = round(rng.gauss(0.8 if optimizer == "rare" else 0.5, 0.005), 4)
        runs.append((str(i), "pioneer" if i < 100 else f"m{i % 9}", "v", [f1]))
        params = {"optimizer": optimizer, "fixed": "same", "random_state": str(i)}
        settings += [
            setting(str(i), name, value, "string") for name, value in params.items()
        ]

    suggestions_df = next_trial_suggestions(
        registry_of(**make_experiment_tables(*runs, hyperparameter=settings))
    )

    top_suggestions = {
        row.model_id: row for row in suggestions_df.where("position = 1").collect()
    }
    assert json.loads(top_suggestions.pop("unset").settings) == {"optimizer": "rare"}
    # The "pioneer" model gets no suggestion: it has tried every configuration, ignoring seeds.
    assert sorted(top_suggestions) == [f"m{i}" for i in range(9)]
    for model, row in top_suggestions.items():
        assert float(row.base_f1) == max(
            f1 for _, name, _, (f1,) in runs if name == model
        )
        expected_params = {
            "optimizer": "rare",
            "fixed": "same",
            "random_state": row.base_run_id,
        }
        assert json.loads(row.settings) == expected_params and row.expected_f1 > 0.75


def test_candidate_trials_are_not_shuffled_for_every_join(
    registry_of, configure, with_shuffled_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    models = [str(i) for i in range(60)]
    names = "abcdefgh"
    num_levels = 30
    runs = [(model, model, "v", [0.5]) for model in models]
    settings = [
        setting(m, name, f"l{int(m) % num_levels}", "string")
        for m in models
        for name in names
    ]
    registry = registry_of(**make_experiment_tables(*runs, hyperparameter=settings))

    suggestions_df, shuffled_rows = with_shuffled_rows(
        next_trial_suggestions, registry, num_levels - 1
    )

    # All candidates tie, so each model's suggestions are the other levels of the first parameter.
    assert_same_rows(
        rows_of(suggestions_df, "model_id", "parameter_name", "suggested_value"),
        [
            (m, "a", f"l{n}")
            for m in models
            for n in range(num_levels)
            if n != int(m) % num_levels
        ],
    )
    assert 0 < shuffled_rows < 5 * len(settings) * num_levels


def test_anomaly_scores_change_smoothly_with_peer_group_size(registry_of):
    group_sizes = {"usual": 900, **{str(size): size for size in (18, 19, 20, 21)}}
    runs = []
    for name, size in group_sizes.items():
        runs += [
            (f"{name}-{n}", "A", name, [0.2 if name == "usual" else 0.8])
            for n in range(size)
        ]
    tables = make_experiment_tables(*runs)
    tables["model_version"] = [
        {**v, "algorithm": v["version_no"]} for v in tables["model_version"]
    ]

    result_df = anomalous_learning_curves(registry_of(**tables))

    scores = dict(rows_of(result_df, "algorithm", "anomaly_score"))
    assert all(
        0.9 < scores[str(size + 1)] / scores[str(size)] < 1 for size in (18, 19, 20)
    )


def test_curves_with_injected_faults_are_flagged_as_anomalous(registry_of):
    rng = Random(6)
    faults = {
        "leak": lambda step: {"f1_score": 0.9995} if step > 4 else {},
        "divergence": lambda step: {"validation_loss": 4**step} if step > 4 else {},
        "logging_fault": lambda step: {"accuracy": 1.7} if step % 2 else {},
    }
    runs = [*faults, *map(str, range(80))]
    snapshots = [{"run_id": "orphan", "f1_score": 0.4}]
    for run_id in runs:
        plateau_f1 = rng.uniform(0.7, 0.85)
        for step in range(8):
            row = {
                "f1_score": round(
                    plateau_f1 * (1 - 0.4 * 0.6**step) + rng.gauss(0, 0.004), 4
                ),
                "validation_loss": round(0.3 + 0.7**step + rng.gauss(0, 0.01), 4),
                "recorded_at": START_TIME + timedelta(minutes=step),
            }
            row.update(faults[run_id](step) if run_id in faults else {})
            scores = dict.fromkeys(("precision_score", "recall"), row["f1_score"])
            snapshots.append({**row, **scores, "run_id": run_id, "snapshot_id": step})
    registry = registry_of(
        model_version=[{}],
        training_run=[{"run_id": r} for r in runs],
        evaluation_metric=snapshots,
    )

    actual = anomalous_learning_curves(registry).collect()

    assert sorted(row.run_id for row in actual) == sorted([*runs, "orphan"])
    flagged = {row.run_id: row.suspected_cause for row in actual if row.is_anomalous}
    # The orphan run's F1 is inconsistent with its precision and recall.
    assert flagged == {**{cause: cause for cause in faults}, "orphan": "logging_fault"}


def test_adjusted_scores_match_closed_form_ridge_regression(spark, awkward_dir):
    observations = (
        create_duckdb_connection(awkward_dir)
        .sql(
            """SELECT model_id, dataset_id, arg_max(f1_score, snapshot_id)::DOUBLE AS f1
           FROM training_run JOIN evaluation_metric USING (run_id) JOIN dataset_used USING (run_id)
           WHERE status = 'Completed' AND split_type IN ('Validation', 'Test')
           GROUP BY run_id, model_id, dataset_id HAVING f1 BETWEEN 0 AND 1"""
        )
        .fetchall()
    )
    pairs = [
        {("model", model), ("dataset", dataset)} for model, dataset, _ in observations
    ]
    objects = sorted(set.union(*pairs))
    f1 = np.array([row[2] for row in observations])
    design = np.array([[obj in pair for obj in objects] for pair in pairs], float)
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(objects)), design.T @ (f1 - f1.mean())
    )

    actual = sorted(
        dataset_adjusted_scores(load_registry(spark, awkward_dir)).collect()
    )

    assert [row[:3] for row in actual] == [
        (*obj, n) for obj, n in zip(objects, design.sum(axis=0))
    ]
    assert [row.raw_f1 for row in actual] == pytest.approx(
        f1 @ design / design.sum(axis=0)
    )
    assert [row.adjusted_f1 for row in actual] == pytest.approx(
        f1.mean() + effects, rel=1e-3
    )
