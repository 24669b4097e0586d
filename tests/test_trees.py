import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicklens.models.binning import fit_bins
from clicklens.models.cuts import QUANTILES
from clicklens.models.forest import Forest, fit_forest
from clicklens.models.splits import ROOT, Split, leaf_rule, iter_leaves
from clicklens.models.tree import MAX_DEPTH, ClickTree, fit_tree, gini
from clicklens.models.tuning import tune_cost_sensitive_tree
from clicklens.operators.encoding import Features
from clicklens.operators.sampling import assign_fold
from clicklens.plans import model_reports
from clicklens.plans.features_sql import (
    BASELINE_ROWS_SQL,
    TRAINING_ACTIVITY_FEATURES_SQL,
    TRAINING_FEATURES_SQL,
)
from clicklens.storage import create_small_dataframe
from tests import brute_force
from tests.support import (
    assert_same_rows,
    from_pandas,
    collect_sorted_rows,
    read_output_table,
    to_pandas,
)


def simulate_clicks(num_rows=4_000):
    """Generate rows whose click probability increases with x and is 0.9 when y is missing."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "key": range(num_rows),
            "x": rng.integers(0, 40, num_rows),
            "y": rng.normal(size=num_rows),
        }
    )
    pdf.loc[rng.random(num_rows) < 0.1, "y"] = np.nan
    click_prob = np.where(pdf["y"].isna(), 0.9, pdf["x"] / 70)
    return pdf.assign(label=(rng.random(num_rows) < click_prob).astype(int))


def evaluate_rules(pdf: pd.DataFrame, rules) -> np.ndarray:
    """Evaluate the rules in DuckDB and return a boolean match matrix of shape (rows, rules)."""
    # DuckDB would plan a join for each IN list, which is much slower than evaluating it directly.
    conn = duckdb.connect(config={"disabled_optimizers": "in_clause"})
    conn.register("ruled", pdf)
    predicates = ", ".join(f"coalesce({rule}, false)" for rule in rules)
    return np.array(conn.sql(f"SELECT {predicates} FROM ruled").fetchall())


def check_and_assign_leaves(pdf: pd.DataFrame, leaves: pd.DataFrame) -> np.ndarray:
    """Assert that the leaf rules partition the rows with the reported counts, and return each row's leaf index."""
    matches = evaluate_rules(pdf, leaves["leaf_rule"])
    assert (matches.sum(axis=1) == 1).all() and (leaves["row_count"] > 0).all()
    assert matches.sum(axis=0).tolist() == leaves["row_count"].tolist()
    assert (
        matches[pdf["is_click"] == 1].sum(axis=0).tolist() == leaves["clicks"].tolist()
    )
    return matches.argmax(axis=1)


def test_leaf_rules_merge_ranges_and_handle_nulls():
    splits = {
        1: Split("x", 5, nulls_left=True),
        2: Split("x", 0.25),
        3: Split("y", math.inf),
    }
    assert [
        leaf_rule(splits, leaf, with_nulls=True) for leaf in iter_leaves(splits)
    ] == [
        "x <= 0.25e0",
        "(x > 0.25e0 AND x <= 5 OR x IS NULL)",
        "x > 5 AND y IS NOT NULL",
        "x > 5 AND y IS NULL",
    ]
    assert leaf_rule({}, ROOT) == "TRUE"


def test_bins_are_right_inclusive_with_one_bin_per_category(spark):
    df = spark.range(3_000).selectExpr(
        "id % 3 * 10 AS x", "if(id < 2000, 5000 + id % 2, id) AS code", "0 AS label"
    )
    bins = fit_bins(df, "label", Features(("x",), ("code",)))
    assert (
        bins.thresholds == {"x": [0, 10, 20, math.inf]}
        and len(bins.levels["code"]) == 1_002
    )
    test_rows = [
        (None, None),
        (math.nan, 2_999),
        (-1e300, 2_000),
        (10.0, 5_000),
        (10.5, 5_001),
        (1e300, -7),
    ]
    binned_df = bins.add_to(
        create_small_dataframe(spark, test_rows, "x double, code int")
    ).select(*bins.columns)
    assert collect_sorted_rows(binned_df) == [
        (0, 0),
        (0, 1_000),
        (1, 1),
        (2, 1_001),
        (3, 1_002),
        (4, 0),
    ]


@pytest.mark.parametrize(
    "value",
    ["id", "id - 3000", "1e15 + id", "-1e15 - id", "exp(id / 100)", "id * 1e-300"],
)
def test_bins_have_roughly_equal_frequency_at_any_scale(spark, value):
    df = spark.range(6_400).selectExpr(f"{value} AS x", "0 AS label")
    bins = fit_bins(df, "label", Features(("x",)))
    sizes = [
        size for _, size in bins.add_to(df).groupBy(*bins.columns).count().collect()
    ]
    assert sizes == pytest.approx([6_400 / QUANTILES] * QUANTILES, rel=0.1)


def test_root_split_maximizes_information_gain(spark):
    pdf = simulate_clicks()
    scores_df = from_pandas(spark, pdf).select(
        fit_tree(from_pandas(spark, pdf), "label", ["x"], depth=1).click_share()
    )
    loss = brute_force.log_loss(pdf["label"], to_pandas(scores_df).iloc[:, 0])
    assert loss == pytest.approx(
        brute_force.best_single_split_log_loss(pdf["label"], pdf["x"])
    )


@pytest.mark.parametrize(("spread", "cut"), [(1, 0.925), (1e-6, 0.925), (1, 0.0004)])
def test_finds_best_threshold_among_closely_spaced_values(spark, spread, cut):
    rng = np.random.default_rng(2)
    unscaled_x = rng.random(30_000)
    click_prob = (
        np.where(unscaled_x > cut, 0.9, 0.005) if cut > 0.5 else unscaled_x > cut
    )
    pdf = pd.DataFrame(
        {
            "x": 0.5 + unscaled_x * spread,
            "label": (rng.random(len(unscaled_x)) < click_prob).astype(int),
        }
    )
    pdf.loc[0] = (0.0, 0)
    scores_df = from_pandas(spark, pdf).select(
        fit_tree(from_pandas(spark, pdf), "label", ["x"], depth=1).click_share()
    )
    loss = brute_force.log_loss(pdf["label"], to_pandas(scores_df).iloc[:, 0])
    assert loss == pytest.approx(
        brute_force.best_single_split_log_loss(pdf["label"], pdf["x"])
    )


def test_deep_tree_uses_missing_values_ignores_partitioning_and_round_trips(
    spark, tmp_path
):
    df = from_pandas(spark, simulate_clicks())
    tree = fit_tree(df, "label", ["x", "y"], depth=MAX_DEPTH)
    tree.save(spark, str(tmp_path))
    assert df.where("y IS NULL").agg(F.avg(tree.click_share())).first()[
        0
    ] == pytest.approx(0.9, abs=0.05)
    assert tree == fit_tree(df.repartition(7), "label", ["x", "y"], depth=MAX_DEPTH)
    assert tree == ClickTree.load(spark, str(tmp_path))


def test_shared_pass_tuning_matches_individually_fitted_trees(spark):
    # At this low cardinality every value is a bin boundary, so each fold has the same bins as the full dataset.
    df = from_pandas(spark, simulate_clicks()).withColumn("y", F.signum("y"))
    tuning = tune_cost_sensitive_tree(
        df, "key", "label", ["x", "y"], click_costs=(1, 3), depths=(2, 3), folds=2
    )

    fold_metrics = []
    for fold in range(2):
        is_held_out = assign_fold("key", 2) == fold
        tree = fit_tree(
            df.where(~is_held_out),
            "label",
            ["x", "y"],
            depth=2,
            impurity=gini,
            click_cost=3,
        )
        labels, scores = (
            to_pandas(df.where(is_held_out).select("label", tree.click_share()))
            .to_numpy()
            .T
        )
        fold_metrics.append(
            [((scores > 1 / 4) == labels).mean(), brute_force.auc(labels, scores)]
        )

    assert pytest.approx((3, 2, *np.mean(fold_metrics, axis=0))) in tuning.trials
    assert tuning.chosen.accuracy == max(trial.accuracy for trial in tuning.trials)
    assert sum(tuning.tree.tallies[ROOT]) == df.count()
    click_cost, depth, *_ = tuning.chosen
    assert tuning.tree == fit_tree(
        df, "label", ["x", "y"], depth=depth, impurity=gini, click_cost=click_cost
    )


def test_baseline_tree_leaf_rules(spark, labelled_site):
    pdf = labelled_site.frame(BASELINE_ROWS_SQL)
    leaves = to_pandas(model_reports.tree_leaf_summary(spark, labelled_site.folder))
    scores = leaves["click_rate"].to_numpy()[check_and_assign_leaves(pdf, leaves)]
    single_split_loss = brute_force.best_single_split_log_loss(
        pdf["is_click"], pdf["hist_ctr"]
    )
    assert brute_force.log_loss(pdf["is_click"], scores) < single_split_loss


def test_classification_matches_leaf_rules(spark, labelled_site, tmp_path):
    pdf = labelled_site.frame(
        f"FROM ({TRAINING_ACTIVITY_FEATURES_SQL}) ORDER BY impression_id"
    )
    result_df = model_reports.classify_with_tree(
        spark, labelled_site.folder, str(tmp_path)
    )
    predictions = to_pandas(result_df).sort_values("impression_id")
    leaves = to_pandas(model_reports.activity_tree_rules(spark, labelled_site.folder))

    assert predictions["impression_id"].tolist() == pdf["impression_id"].tolist()
    assert (
        predictions["leaf_id"].tolist()
        == leaves["leaf_id"][check_and_assign_leaves(pdf, leaves)].tolist()
    )
    np.testing.assert_allclose(
        predictions["click_share"],
        predictions.groupby("leaf_id")["is_click"].transform("mean"),
    )
    assert (predictions["predicted"] == (predictions["click_share"] > 0.5)).all()
    single_split_loss = brute_force.best_single_split_log_loss(
        pdf["is_click"], pdf["hist_ctr"]
    )
    assert (
        brute_force.log_loss(pdf["is_click"], predictions["click_share"])
        < single_split_loss
    )
    report_df = read_output_table(spark, tmp_path, "predicted_classes")
    assert (
        dict(report_df.collect()) == predictions["predicted"].value_counts().to_dict()
    )


def test_tuning_selects_and_refits_most_accurate_hyperparameters(
    spark, labelled_site, tmp_path
):
    labels = labelled_site.frame(
        f"FROM ({TRAINING_ACTIVITY_FEATURES_SQL}) WHERE is_complete"
    )["is_click"]
    trials = model_reports.tune_cost_tree(
        spark, labelled_site.folder, str(tmp_path)
    ).collect()
    ranked = sorted(
        trials,
        key=lambda trial: (-trial.accuracy, trial.complexity_rank, trial.click_cost),
    )
    assert [trial.is_chosen for trial in ranked] == [True] + [False] * 8
    assert {(trial.row_count, trial.clicks) for trial in trials} == {
        (len(labels), labels.sum())
    }
    assert ranked[0].accuracy >= 1 - labels.mean() - 0.01
    assert (
        ClickTree.load(spark, str(tmp_path / "model")).tallies[ROOT].clicks
        == labels.sum()
    )


def test_forest_treats_categories_as_unordered_and_round_trips(spark, tmp_path):
    df = spark.range(3_000).selectExpr(
        "id AS key", "id % 6 AS code", "1.0D AS x", "int(id % 2 = 0) AS label"
    )
    forest = fit_forest(df, "key", "label", Features(("x",), ("code",)), depth=1)
    forest.save(str(tmp_path))
    test_df = create_small_dataframe(
        spark,
        [(code, 1.0) for code in (0, 1, 2, 3, 500001, None)],
        "code bigint, x double",
    )

    scores = [row.score for row in forest.score(test_df).collect()]

    assert scores[0] == scores[2] > 0.6 > 0.4 > scores[1] == scores[3]
    assert 0 <= scores[4] == scores[5] <= 1
    assert collect_sorted_rows(forest.importance()) == [
        ("code", 3_000, 1.0, 1),
        ("x", 3_000, 0.0, 2),
    ]
    assert_same_rows(
        Forest.load(spark, str(tmp_path)).score(test_df),
        forest.score(test_df),
        tolerance=0,
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_forest_is_calibrated_with_near_constant_feature(spark, seed):
    rng = np.random.default_rng(0)
    rate = np.where(rng.random(20_000) < 0.97, 0.00001, rng.uniform(0.3, 0.7, 20_000))
    labels = (rng.random(20_000) < np.maximum(rate, 0.002)).astype(int)
    pdf = pd.DataFrame(
        {
            "key": range(20_000),
            "rate": rate,
            "slot": rng.choice([1, 7], 20_000),
            "label": labels,
        }
    )
    df = from_pandas(spark, pdf)
    scored_df = fit_forest(
        df, "key", "label", Features(("rate",), ("slot",)), seed=seed
    ).score(df)
    assert scored_df.agg(F.avg("score")).first()[0] == pytest.approx(
        labels.mean(), rel=0.03
    )


def test_forest_distinguishes_rare_categories_regardless_of_partitioning(spark):
    code_expr = "if(id < 12000, id % 600, id % 300)"
    label_expr = f"int(pmod(hash(id), 100) < if({code_expr} >= 450, 36, 6))"
    df = spark.range(18_000).selectExpr(
        "id AS key", f"{code_expr} AS code", f"{label_expr} AS label"
    )
    forest, repartitioned_forest = (
        fit_forest(train_df, "key", "label", Features((), ("code",)))
        for train_df in (df, df.repartition(3))
    )
    scores = dict(
        forest.score(df)
        .where("code >= 300")
        .groupBy(F.col("code") >= 450)
        .avg("score")
        .collect()
    )
    assert scores == pytest.approx({True: 0.36, False: 0.06}, abs=0.03)
    assert_same_rows(forest.score(df), repartitioned_forest.score(df))


def test_forest_without_depth_limit_grows_until_leaves_are_small(spark):
    df = from_pandas(spark, simulate_clicks(600))
    assert (
        8
        < fit_forest(df, "key", "label", Features(("x", "y")), depth=None).depth()
        < 30
    )


def test_forest_fits_categorical_only_data_with_unique_category_per_row(spark):
    df = create_small_dataframe(
        spark, [(1, 10, 0), (2, 20, 1), (3, 30, 0)], "key int, code int, label int"
    )
    scored_df = fit_forest(df, "key", "label", Features((), ("code",))).score(df)
    assert all(0 <= row.score <= 1 for row in scored_df.collect())


@pytest.mark.parametrize("extended", [False, True])
def test_forest_leaf_rules(spark, awkward, extended):
    pdf = awkward.frame(TRAINING_FEATURES_SQL if extended else BASELINE_ROWS_SQL)
    leaves = to_pandas(
        model_reports.forest_leaf_summary(spark, awkward.folder, extended=extended)
    )
    assert (
        set(leaves["tree_id"]) == set(range(1, 51))
        and leaves["prediction"].between(0, 1).all()
    )
    trees = [tree for _, tree in leaves.groupby("tree_id")]
    scores = np.mean(
        [
            tree["prediction"].to_numpy()[check_and_assign_leaves(pdf, tree)]
            for tree in trees
        ],
        axis=0,
    )
    assert (
        brute_force.auc(pdf["is_click"], scores)
        > brute_force.auc(pdf["is_click"], pdf["hist_ctr"]) - 0.01
    )


def test_historical_ctr_has_highest_forest_feature_importance(spark, labelled_site):
    ranked = to_pandas(
        model_reports.forest_importance(spark, labelled_site.folder)
    ).sort_values("importance_rank")
    assert ranked["feature"].iloc[0] == "hist_ctr"
    assert ranked["importance"].is_monotonic_decreasing and ranked[
        "importance"
    ].sum() == pytest.approx(1)
    assert set(ranked["row_count"]) == {len(labelled_site.query(TRAINING_FEATURES_SQL))}
