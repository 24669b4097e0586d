import numpy as np
import pandas as pd
import pytest

from clicklens.models.tree import ClickTree
from clicklens.plans import model_reports, scoring, validation
from clicklens.plans.features import (
    BASELINE_FEATURES,
    EXTENDED_FOREST_FEATURES,
    EXTENDED_LOGISTIC_FEATURES,
    TREE_FEATURES,
)
from clicklens.plans.features_sql import (
    BASELINE_ROWS_SQL,
    SCORING_ACTIVITY_FEATURES_SQL,
    SCORING_FEATURES_SQL,
    TRAINING_ACTIVITY_FEATURES_SQL,
    TRAINING_FEATURES_SQL,
)
from clicklens.session import run_concurrently
from tests import brute_force
from tests.support import (
    Dataset,
    assert_same_rows,
    read_csv_lines,
    collect_sorted_rows,
    read_output_table,
    to_pandas,
)


def check_and_join_input(result, dataset, sql, key):
    """Assert that each input row has exactly one result row, then return the result joined to its input."""
    inputs = dataset.frame(sql)
    result = to_pandas(result)
    assert sorted(result[key]) == sorted(inputs[key])
    return inputs.merge(result)


def check_and_split_train_validation(scored, features, train_tenths):
    """Check per-label split sizes and that scores depend only on features, then return the train and validation rows."""
    train = scored[scored["split"] == "train"]
    holdout = scored[scored["split"] == "validation"]
    assert (
        train["is_click"]
        .value_counts()
        .equals(-(-scored["is_click"].value_counts() * train_tenths // 10))
    )
    assert (
        len(train) + len(holdout) == len(scored) and scored["score"].between(0, 1).all()
    )
    assert scored.groupby(list(features.names))["score"].nunique().max() == 1
    return train, holdout


def report(spark, output_dir, name):
    return to_pandas(read_output_table(spark, output_dir, name))


@pytest.mark.parametrize(
    ("job", "sql", "features", "train_tenths"),
    [
        (
            validation.validate_baseline_logistic,
            BASELINE_ROWS_SQL,
            BASELINE_FEATURES,
            8,
        ),
        (
            validation.validate_extended_logistic,
            TRAINING_FEATURES_SQL,
            EXTENDED_LOGISTIC_FEATURES,
            7,
        ),
    ],
    ids=["baseline", "extended"],
)
def test_logistic_validation(
    spark, labelled_site, tmp_path, job, sql, features, train_tenths
):
    scored = check_and_join_input(
        job(spark, labelled_site.folder, str(tmp_path)),
        labelled_site,
        sql,
        "impression_id",
    )
    train, holdout = check_and_split_train_validation(scored, features, train_tenths)

    matrix = brute_force.build_design_matrix(train, features.numeric, features.factors)
    coefficients, _ = brute_force.logistic(matrix, train["is_click"])
    np.testing.assert_allclose(
        train["score"], brute_force.probability(matrix, coefficients), atol=1e-6
    )
    quality = report(spark, tmp_path, "quality").iloc[0]
    assert quality["log_loss"] == pytest.approx(
        brute_force.log_loss(holdout["is_click"], holdout["score"])
    )
    assert quality["auc"] == pytest.approx(
        brute_force.auc(holdout["is_click"], holdout["score"])
    )
    assert len(report(spark, tmp_path, "roc_curve")) == holdout["score"].nunique() + 1
    assert set(report(spark, tmp_path, "coefficients")["term"]) == set(matrix.columns)


@pytest.mark.parametrize(
    ("job", "sql", "features", "train_tenths"),
    [
        (validation.validate_baseline_forest, BASELINE_ROWS_SQL, BASELINE_FEATURES, 8),
        (
            validation.validate_extended_forest,
            TRAINING_FEATURES_SQL,
            EXTENDED_FOREST_FEATURES,
            7,
        ),
    ],
    ids=["baseline", "extended"],
)
def test_forest_validation(
    spark, labelled_site, tmp_path, job, sql, features, train_tenths
):
    scored = check_and_join_input(
        job(spark, labelled_site.folder, str(tmp_path)),
        labelled_site,
        sql,
        "impression_id",
    )
    train, holdout = check_and_split_train_validation(scored, features, train_tenths)

    labels = holdout["is_click"]
    assert train["score"].mean() == pytest.approx(train["is_click"].mean(), rel=0.05)
    assert (
        brute_force.auc(labels, holdout["score"])
        > brute_force.auc(labels, holdout["hist_ctr"]) - 0.03
    )
    errors = report(spark, tmp_path, "regression_metrics").iloc[0]
    assert errors["rmse"] == pytest.approx(
        np.sqrt(((holdout["score"] - labels) ** 2).mean())
    )
    assert errors["r_squared"] == pytest.approx(holdout["score"].corr(labels) ** 2)
    assert report(spark, tmp_path, "confusion_matrix")["row_count"].sum() == len(
        holdout
    )
    assert set(report(spark, tmp_path, "importance")["feature"]) == set(features.names)


def test_sampled_validation_reports_sample_and_full_click_ratios(
    spark, typical, tmp_path
):
    scored = validation.validate_baseline_logistic(
        spark, typical.folder, str(tmp_path), sample_size=5_000
    )
    balance = report(spark, tmp_path, "sample_balance").set_index("scope")
    assert scored.count() == balance.at["sample", "row_count"] in (5_000, 5_001)
    assert balance.at["sample", "click_ratio"] == pytest.approx(
        balance.at["full", "click_ratio"], abs=1 / 5_000
    )


def test_all_models_outperform_constant_baseline(spark, labelled_site):
    label_counts = labelled_site.frame(TRAINING_FEATURES_SQL)["is_click"].value_counts()
    train_counts = -(-label_counts * 7 // 10)
    holdout_labels = np.repeat(label_counts.index, label_counts - train_counts)

    models = to_pandas(
        validation.compare_click_models(spark, labelled_site.folder)
    ).set_index("model_name")

    baseline = models.loc["constant"]
    candidates = models.drop("constant")
    counts = models[["train_rows", "validation_rows", "validation_clicks"]]
    assert (
        counts.to_numpy().tolist()
        == [[train_counts.sum(), len(holdout_labels), sum(holdout_labels)]] * 5
    )
    assert baseline["log_loss"] == pytest.approx(
        brute_force.log_loss(holdout_labels, train_counts[1] / train_counts.sum())
    )
    assert baseline["auc"] == 0.5
    assert (candidates["log_loss"] < baseline["log_loss"]).all() and (
        candidates["auc"] > 0.65
    ).all()


def test_depth_tuning_selects_lowest_validation_rmse(spark, awkward, tmp_path):
    result = validation.tune_forest_depth(
        spark, awkward.folder, str(tmp_path), depth_limits=[None, 4, 1]
    )
    trials = collect_sorted_rows(read_output_table(spark, tmp_path, "depths"))
    for depth_limit, actual_depth, *errors in trials:
        trial_df = result.where(result["depth_limit"].eqNullSafe(depth_limit))
        scored = check_and_join_input(
            trial_df, awkward, TRAINING_FEATURES_SQL, "impression_id"
        )
        splits = check_and_split_train_validation(scored, EXTENDED_FOREST_FEATURES, 7)
        assert errors == pytest.approx(
            [
                np.sqrt(((split["score"] - split["is_click"]) ** 2).mean())
                for split in splits
            ]
        )
        assert set(scored["is_chosen"]) == {
            errors[1] == min(trial[-1] for trial in trials)
        }
        assert actual_depth == depth_limit or (depth_limit is None and actual_depth > 6)
    assert trials[0][2] > trials[1][2] > trials[2][2]


def test_personalized_scores_match_exact_ridge_fit(spark, awkward, tmp_path):
    columns = """if(isfinite(hist_ctr), hist_ctr, 0) AS rate, concat(position) AS slot, concat(ad_id) AS ad,
                 concat(user_id) AS person, concat(s.category_id) AS category, concat(s.location_id) AS place"""
    joins_sql = "JOIN (FROM ads WHERE is_context = 1) USING (ad_id) JOIN searches s USING (search_id)"
    train = awkward.frame(
        f"SELECT is_click, {columns} FROM impressions {joins_sql} JOIN users USING (user_id) WHERE is_click IN (0, 1)"
    )
    labels = train.pop("is_click").to_numpy()
    terms = pd.get_dummies(train, dtype=float).assign(intercept=1.0)
    matrix = terms.to_numpy()
    ridge = np.diag(10.0 * (terms.columns != "intercept"))
    coefficients = 0.0 * terms.iloc[0]
    for _ in range(20):
        fitted = brute_force.probability(matrix, coefficients)
        hessian = matrix.T @ (matrix * (fitted * (1 - fitted))[:, None]) + ridge
        coefficients += np.linalg.solve(
            hessian, matrix.T @ (labels - fitted) - ridge @ coefficients
        )

    result = scoring.score_with_personal_model(spark, awkward.folder, str(tmp_path))

    scored = check_and_join_input(
        result,
        awkward,
        f"SELECT test_id, {columns} FROM scoring_impressions {joins_sql}",
        "test_id",
    )
    scoring_matrix = (
        pd.get_dummies(scored, dtype=float)
        .assign(intercept=1.0)
        .reindex(columns=terms.columns, fill_value=0)
    )
    np.testing.assert_allclose(
        scored["score"],
        brute_force.probability(scoring_matrix, coefficients),
        rtol=1e-3,
    )
    assert_prediction_file(tmp_path, scored)


def assert_prediction_file(output_dir, scored):
    headers, lines = read_csv_lines(output_dir / "predictions")
    saved_scores = {
        int(key): float(score) for key, score in (line.split(",") for line in lines)
    }
    assert headers == {"ID,IsClick"} and len(lines) == len(scored)
    assert saved_scores == dict(zip(scored["test_id"], scored["score"], strict=True))


def test_saved_logistic_model_scores_every_row(spark, awkward, tmp_path):
    train = awkward.frame(BASELINE_ROWS_SQL)
    coefficients, _ = brute_force.logistic(
        brute_force.build_design_matrix(train, BASELINE_FEATURES.names),
        train["is_click"],
    )

    result = scoring.score_with_saved_logistic(spark, awkward.folder, str(tmp_path))

    scored = check_and_join_input(
        result, awkward, "FROM scoring_impressions", "test_id"
    )
    matrix = brute_force.build_design_matrix(scored, BASELINE_FEATURES.names)
    is_complete = np.isfinite(matrix).all(axis=1)
    np.testing.assert_allclose(
        scored["score"][is_complete],
        brute_force.probability(matrix[is_complete], coefficients),
    )
    assert set(scored["score"][~is_complete]) == {0}
    assert_prediction_file(tmp_path, scored)

    unlabelled_dataset = Dataset.of(
        tmp_path / "later", scoring_impressions=[(1, None, None, 0, 0.0)]
    )
    rescored = scoring.apply_logistic(
        spark, unlabelled_dataset.folder, str(tmp_path / "model"), str(tmp_path)
    )
    assert collect_sorted_rows(rescored) == [
        (1, pytest.approx(1 / (1 + np.exp(-coefficients[0]))))
    ]


@pytest.mark.parametrize("sample_size", [None, 8_000])
def test_forest_scores_are_calibrated(spark, typical, tmp_path, sample_size):
    result = scoring.score_with_forest(
        spark, typical.folder, str(tmp_path), sample_size=sample_size
    )
    scored = check_and_join_input(result, typical, SCORING_FEATURES_SQL, "test_id")
    assert (
        scored["score"].between(0, 1).all()
        and scored["score"].corr(scored["hist_ctr"]) > 0.3
    )
    assert scored["score"].mean() == pytest.approx(
        typical.frame(TRAINING_FEATURES_SQL)["is_click"].mean(), rel=0.2
    )
    assert_prediction_file(tmp_path, scored)
    assert_same_rows(
        scoring.apply_forest(spark, typical.folder, str(tmp_path / "model")),
        result,
        tolerance=0,
    )


def test_cost_tree_scores_are_unweighted_leaf_click_rates(spark, typical, tmp_path):
    result = scoring.score_with_cost_tree(spark, typical.folder, str(tmp_path))

    scored = check_and_join_input(
        result, typical, SCORING_ACTIVITY_FEATURES_SQL, "test_id"
    )
    complete_rows = scored[scored["is_complete"]]
    assert scored["is_complete"].equals(scored[list(TREE_FEATURES)].notna().all(axis=1))
    assert set(scored["score"].drop(complete_rows.index)) == {0}
    assert_prediction_file(tmp_path, scored)

    tree = ClickTree.load(spark, str(tmp_path / "model"))
    train_df = read_output_table(spark, tmp_path, "training_activity_features").where(
        "is_complete"
    )
    assert set(complete_rows["score"]) <= {
        rate for _, rate in train_df.groupBy(tree.leaf_id()).avg("is_click").collect()
    }
    click_rate = typical.frame(
        f"FROM ({TRAINING_ACTIVITY_FEATURES_SQL}) WHERE is_complete"
    )["is_click"].mean()
    assert complete_rows["score"].mean() == pytest.approx(click_rate, rel=0.2)
    assert complete_rows["score"].corr(complete_rows["hist_ctr"]) > 0.3


@pytest.mark.parametrize(
    ("job", "sql", "features"),
    [
        (
            scoring.score_with_forest,
            SCORING_FEATURES_SQL,
            EXTENDED_FOREST_FEATURES.names,
        ),
        (scoring.score_with_cost_tree, SCORING_ACTIVITY_FEATURES_SQL, TREE_FEATURES),
    ],
    ids=["forest", "tree"],
)
def test_edge_case_rows_get_one_score_determined_by_features(
    spark, awkward, tmp_path, job, sql, features
):
    scored = check_and_join_input(
        job(spark, awkward.folder, str(tmp_path)), awkward, sql, "test_id"
    )
    assert scored["score"].between(0, 1).all() and scored["score"].nunique() > 2
    assert scored.groupby(list(features), dropna=False)["score"].nunique().max() == 1
    assert_prediction_file(tmp_path, scored)


def test_model_jobs_handle_no_labelled_rows(spark, tmp_path):
    dataset = Dataset.of(
        tmp_path,
        scoring_impressions=[(1, 2, 3, 1, 0.5)],
        searches=[(2,)],
        ads=[(3, 4, 5, "6", 1)],
    )
    expected_row_counts = {
        model_reports.logistic_summary: 3,
        model_reports.factor_logistic_summary: 3,
        model_reports.classify_with_tree: 0,
        model_reports.tune_cost_tree: 9,
        model_reports.tree_leaf_summary: 0,
        model_reports.forest_importance: 5,
        model_reports.forest_leaf_summary: 0,
        validation.validate_baseline_logistic: 0,
        validation.validate_extended_forest: 0,
        validation.compare_click_models: 5,
        scoring.score_with_saved_logistic: 1,
        scoring.score_with_forest: 1,
        scoring.score_with_cost_tree: 1,
        scoring.score_with_personal_model: 1,
        validation.tune_forest_depth: 0,
    }
    results = run_concurrently(
        spark, lambda job: job(spark, dataset.folder).collect(), expected_row_counts
    )
    assert list(map(len, results)) == list(expected_row_counts.values())
