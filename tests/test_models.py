"""Tests for learners, cross-validation, model persistence and tree structure on synthetic data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Observation
from pyspark.sql.functions import count

from riskloom.distributed.actions import create_local_dataframe
from riskloom.models import learners
from riskloom.models.fitted import (
    FittedModel,
    load_models,
    decode_features,
    save_models,
    read_tree_nodes,
)
from riskloom.models.inputs import ModelInput
from riskloom.models.learners import (
    BoostedTrees,
    Classifier,
    NeuralNet,
    EarlyStoppingBooster,
    RandomForest,
)
from riskloom.models.validation import FoldedInput, fit_on_all, predict_ensemble
from riskloom.operators.folds import RoundRobinWeekFolds
from riskloom.sources.workspace import Workspace
from tests.support import collect_by_key, executed_plans, pairwise_auc

SCHEMA = "case_id bigint, week_num bigint, target bigint, risk double, noise double, kind string"
FOLDS = RoundRobinWeekFolds(2)
BOOSTER = BoostedTrees(seed=1, max_rounds=4, max_depth=2)
EARLY_STOPPING_BOOSTER = EarlyStoppingBooster(
    seed=1, max_rounds=4, feature_share=1, keep_all_rounds=True
)


@pytest.fixture(scope="module")
def features(spark):
    """Build 900 cases (100 unlabelled) where high or null ``risk`` and one ``kind`` predict default."""
    rng = np.random.default_rng(7)
    rows = []
    for case_id in range(900):
        risk = rng.normal()
        kind = ["safe", "risky", None][rng.integers(3)]
        target = int(risk + 1.5 * (kind == "risky") + rng.normal(scale=0.5) > 1.5)
        target_and_kind = (target, kind) if case_id >= 100 else (None, "never seen")
        observed_risk = None if risk > 1.8 else risk
        rows.append(
            (
                case_id,
                case_id % 10,
                target_and_kind[0],
                observed_risk,
                rng.normal(),
                target_and_kind[1],
            )
        )
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def folded(spark, features):
    return FoldedInput.store(
        Workspace(spark), "input", ModelInput.from_features(features), FOLDS
    )


@pytest.fixture(scope="module")
def boosters(spark, folded, tmp_path_factory):
    models = folded.cross_validate(BOOSTER)
    model_dir = str(tmp_path_factory.mktemp("models"))
    save_models(spark, models, model_dir)
    return models, model_dir


def out_of_fold_auc(cases_df, models) -> float:
    scores_pdf = predict_ensemble(cases_df, models).dropna(subset="target").toPandas()
    return pairwise_auc(scores_pdf.target, scores_pdf.score)


@pytest.mark.parametrize(
    "learner",
    [
        BOOSTER,
        replace(BOOSTER, rate_smoothing=10.0),
        RandomForest(seed=1, n_trees=5, max_depth=4),
    ],
)
def test_tree_models_learn_from_numeric_null_and_categorical_values(folded, learner):
    assert out_of_fold_auc(folded.data.cases, folded.cross_validate(learner)) > 0.85


def test_random_forest_fits_101_trees_on_all_cases(spark, features, tmp_path):
    data = ModelInput.from_features(features)
    forest = fit_on_all(data, RandomForest(seed=1, max_depth=4))
    assert forest.model.getNumTrees == 101
    save_models(spark, [forest], str(tmp_path))
    roots_df = read_tree_nodes(spark, f"{tmp_path}/member_000").where("id = 0")
    assert roots_df.selectExpr("min(rawCount)").first()[0] > 700
    loaded_models = load_models(spark, str(tmp_path))
    assert collect_by_key(
        predict_ensemble(data.cases, loaded_models)
    ) == collect_by_key(predict_ensemble(data.cases, [forest]))
    scores_pdf = predict_ensemble(data.cases, loaded_models).dropna().toPandas()
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.target.mean(), abs=0.03)


@pytest.mark.parametrize(
    "learner", [BOOSTER, replace(BOOSTER, rate_smoothing=10.0), EARLY_STOPPING_BOOSTER]
)
def test_learns_fiftieth_most_frequent_category(table, learner):
    levels = [level for level in range(70) for _ in range(100 - level)]
    rows = [
        (key, 0, int(level == 49), 0.0, 0.0, f"k{level}")
        for key, level in enumerate(levels)
    ]
    data = ModelInput.from_features(table(SCHEMA, rows).coalesce(2))
    model = fit_on_all(data, learner)
    assert out_of_fold_auc(data.cases, [model]) == 1


@pytest.mark.parametrize(
    "learner", [BoostedTrees(seed=1, max_rounds=3), EARLY_STOPPING_BOOSTER]
)
def test_learns_rare_high_risk_segment(table, learner):
    rows = [
        (key, 0, int(key % 200 == 199), key % 20, key // 20 % 10, "k")
        for key in range(8000)
    ]
    data = ModelInput.from_features(table(SCHEMA, rows).coalesce(2))
    assert out_of_fold_auc(data.cases, [fit_on_all(data, learner)]) == 1


def test_leaf_values_are_newton_steps_from_cumulative_margins(folded):
    learner = replace(EARLY_STOPPING_BOOSTER, max_rounds=30, l1=0)
    train_df = folded.tables.training(0).repartition(3)
    model = learner.fit(replace(folded.data, cases=train_df), train_df)
    rows = train_df.select(decode_features(model.code_values), "target").collect()
    matrix, labels = map(np.array, zip(*rows, strict=True))
    margins = np.full(len(rows), model.model.prior)
    for tree in model.model.trees:
        leaves = tree.leaves(matrix)
        probs = 1 / (1 + np.exp(-margins))
        steps = np.bincount(leaves, labels - probs) / (
            np.bincount(leaves, probs * (1 - probs)) + 10
        )
        np.testing.assert_allclose(tree.values[leaves], 0.05 * steps[leaves], atol=1e-6)
        margins += tree.values[leaves]


def test_early_stopping_keeps_first_round_for_single_class_validation_set(folded):
    learner = EarlyStoppingBooster(seed=1, patience=2)
    train_data = replace(folded.data, cases=folded.tables.training(0))
    model = learner.fit(train_data, folded.tables.held_out(0).where("target = 0"))
    assert model.watched_aucs == (None,) * 3 and len(model.model.trees) == 1


def test_fit_preserves_input_partition_count(features, monkeypatch):
    original_fit, captured_dfs = learners._fit, []
    monkeypatch.setattr(
        learners,
        "_fit",
        lambda estimator, df: captured_dfs.append(df) or original_fit(estimator, df),
    )
    fit_on_all(ModelInput.from_features(features.repartition(5)), BOOSTER)
    assert [df.rdd.getNumPartitions() for df in captured_dfs] == [5]


def test_wide_input_is_stored_by_fold_without_shuffle(spark, workspace):
    cases_df = spark.range(100).selectExpr(
        "id AS case_id",
        "id AS week_num",
        "id % 2 AS target",
        "array_repeat(1D, 300) AS features",
    )
    data = ModelInput.from_matrix(cases_df)
    with executed_plans(spark) as plans:
        folded_input = FoldedInput.store(workspace, "input", data, FOLDS)
    assert plans and "Exchange" not in "".join(plans)
    assert [folded_input.tables.held_out(fold).count() for fold in (0, 1)] == [50, 50]


def test_each_labelled_case_is_scored_by_one_model(folded, boosters, monkeypatch):
    original_predict = FittedModel.predict
    captured_dfs = []
    monkeypatch.setattr(
        FittedModel,
        "predict",
        lambda model, df, output_col: captured_dfs.append(df)
        or original_predict(model, df, output_col),
    )
    predict_ensemble(folded.data.cases, boosters[0])
    assert sum(df.count() for df in captured_dfs) == 800 + 2 * 100


def test_neural_net_learns_nonlinear_boundary_and_respects_class_weights(
    spark, table, tmp_path
):
    points = np.random.default_rng(1).normal(size=(2000, 2))
    rows = [
        (key, 0, int(x * x + y * y > 4.5), [x, y]) for key, (x, y) in enumerate(points)
    ]
    cases_df = table(
        "case_id bigint, week_num bigint, target bigint, features array<double>", rows
    )
    data = ModelInput.from_matrix(cases_df.coalesce(2))
    learner = NeuralNet(1, max_epochs=15, penalty=3)
    models = [
        fit_on_all(train_data, learner)
        for train_data in (data, data.with_class_weights())
    ]
    save_models(spark, models, str(tmp_path))
    scores_pdf = predict_ensemble(
        data.cases, load_models(spark, str(tmp_path))
    ).toPandas()
    unweighted, weighted = np.stack(scores_pdf.member_scores).T
    assert (
        min(
            pairwise_auc(scores_pdf.target, unweighted),
            pairwise_auc(scores_pdf.target, weighted),
        )
        > 0.97
    )
    assert unweighted.mean() == pytest.approx(scores_pdf.target.mean(), rel=0.2)
    assert weighted.mean() > 1.2 * unweighted.mean()


def test_neural_net_folds_share_one_scan_and_match_separate_fits(
    spark, features, workspace
):
    data = ModelInput.from_features(features.fillna(2.0, ["risk"])).with_class_weights()
    folded_input = FoldedInput.store(workspace, "input", data, FOLDS)
    learner = NeuralNet(1, max_epochs=6)
    with executed_plans(spark) as plans:
        cv_models = folded_input.cross_validate(learner)
    assert sum("MapInArrow" in plan for plan in plans) <= 1
    for fold, cv_model in enumerate(cv_models):
        expected = learner.fit(
            replace(folded_input.data, cases=folded_input.tables.training(fold))
        )
        np.testing.assert_allclose(
            cv_model.model.weights, expected.model.weights, atol=1e-9
        )


def test_logistic_model_scores_after_session_uses_observation(features):
    observation = Observation()
    features.observe(observation, count("*").alias("n")).collect()
    assert observation.get == {"n": 900}
    data = ModelInput.from_features(features.drop("kind").fillna(2.0, ["risk"]))
    assert out_of_fold_auc(data.cases, [fit_on_all(data, learners.Logistic())]) > 0.8


def test_load_models_rejects_unknown_model_kind(spark, boosters, tmp_path):
    save_models(spark, [replace(boosters[0][0], kind="crystal_ball")], str(tmp_path))
    with pytest.raises(ValueError, match="crystal_ball"):
        load_models(spark, str(tmp_path))


def test_model_overfit_to_noise_has_chance_out_of_fold_auc(features, workspace):
    noise_data = ModelInput.from_features(features.drop("risk", "kind"))
    folded_input = FoldedInput.store(workspace, "noise", noise_data, FOLDS)
    models = folded_input.cross_validate(
        Classifier(DecisionTreeClassifier(maxDepth=20, maxBins=400))
    )
    in_sample_models = [
        replace(model, held_out_fold=1 - model.held_out_fold) for model in models
    ]
    assert out_of_fold_auc(folded_input.data.cases, in_sample_models) > 0.9
    assert out_of_fold_auc(folded_input.data.cases, models) == pytest.approx(
        0.5, abs=0.06
    )


def test_unlabelled_cases_get_ensemble_mean_and_labelled_get_out_of_fold_score(
    folded, boosters
):
    models, _ = boosters
    member_preds = [
        collect_by_key(model.predict(folded.data.cases, "p")) for model in models
    ]
    ensemble_preds = collect_by_key(predict_ensemble(folded.data.cases, models))
    assert len(ensemble_preds) == 900
    for case_id, row in ensemble_preds.items():
        expected = [
            member_preds[fold][case_id].p for fold in (0, 1) if row.fold in (fold, None)
        ]
        assert row.member_scores == expected and row.score == pytest.approx(
            np.mean(expected)
        )


def test_loaded_models_match_originals_regardless_of_column_order(
    spark, features, boosters
):
    models, model_dir = boosters
    loaded_models = load_models(spark, model_dir)
    reversed_df = features.select(features.columns[::-1])
    reordered = ModelInput.from_features(reversed_df, loaded_models[0].predictors)
    original = ModelInput.from_features(features)
    assert collect_by_key(
        predict_ensemble(reordered.cases, loaded_models)
    ) == collect_by_key(predict_ensemble(original.cases, models))
    with pytest.raises(ValueError, match="noise"):
        ModelInput.from_features(features.drop("noise"), loaded_models[0].predictors)


@pytest.mark.parametrize(
    "learner",
    [BOOSTER, RandomForest(seed=1, n_trees=2), NeuralNet(seed=1, max_epochs=5)],
)
def test_training_on_single_labelled_case_gives_valid_probabilities(table, learner):
    rows = [(1, 0, 0, 0.0, 1.0, "a"), (2, 1, None, 1.0, 0.0, "b")]
    data = ModelInput.from_features(table(SCHEMA, rows))
    scores = predict_ensemble(data.cases, [fit_on_all(data, learner)]).collect()
    assert len(scores) == 2 and all(0 <= row.score < 0.5 for row in scores)


def test_training_without_labels_raises(features):
    with pytest.raises(ValueError, match="no labelled cases"):
        fit_on_all(ModelInput.from_features(features.where("target IS NULL")), BOOSTER)
