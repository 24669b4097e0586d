"""Predict click probabilities for unlabelled impressions.

The ``score_with_*`` jobs train a model, save it to ``model`` under ``output_dir`` and write the CSV directory
``predictions``. The ``apply_*`` jobs write the same predictions from a saved model without reading labelled data.
"""

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.models.forest import DEFAULT_DEPTH, Forest, fit_forest
from clicklens.models.logistic import LogisticModel, fit_logistic
from clicklens.models.personal import PersonalModel, fit_personalized_model
from clicklens.models.tree import ClickTree
from clicklens.models.tuning import tune_cost_sensitive_tree
from clicklens.operators.sampling import DEFAULT_SEED, stratified_sample
from clicklens.plans.features import (
    BASELINE_FEATURES,
    EXTENDED_FOREST_FEATURES,
    KEY,
    LABEL,
    PERSONAL_FEATURES,
    TREE_FEATURES,
    baseline_rows,
    extended_rows,
    has_all_tree_features,
    scoring_activity_features,
    scoring_features,
    scoring_rows,
    training_activity_features,
    training_rows,
)
from clicklens.session import run_concurrently
from clicklens.sources.csv_files import write_predictions
from clicklens.sources.tables import Tables
from clicklens.storage import freeing_scratch, materialize, resolve_output_dir


def train_logistic(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Fit the baseline logistic model to all labelled contextual impressions, save it, and return its summary."""
    fit = fit_logistic(baseline_rows(Tables(spark, data_dir)), LABEL, BASELINE_FEATURES)
    fit.model.save(spark, model_dir)
    return fit.summary(spark)


def apply_logistic(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every unlabelled impression with a saved logistic model. Rows with a missing feature score 0."""
    scored = LogisticModel.load(spark, model_dir).score(
        Tables(spark, data_dir)["scoring_impressions"]
    )
    return write_predictions(
        scored, f"{resolve_output_dir(spark, output_dir)}/predictions"
    )


def score_with_saved_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`train_logistic` and then :func:`apply_logistic`. The saved model is their only shared state."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    train_logistic(spark, data_dir, f"{resolved_dir}/model")
    return apply_logistic(spark, data_dir, f"{resolved_dir}/model", resolved_dir)


@freeing_scratch()
def score_with_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sample_size: int | None = None,
    depth: int | None = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the extended random forest, optionally on a stratified sample, and score the contextual scoring rows."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    train_df = extended_rows(Tables(spark, data_dir))
    if sample_size is not None:
        train_df = stratified_sample(train_df, KEY, LABEL, size=sample_size, seed=seed)
    forest = fit_forest(
        train_df, KEY, LABEL, EXTENDED_FOREST_FEATURES, depth=depth, seed=seed
    )

    def score_and_write() -> DataFrame:
        return write_predictions(
            forest.score(scoring_features(spark, data_dir)),
            f"{resolved_dir}/predictions",
        )

    predictions, _ = run_concurrently(
        spark, call, [score_and_write, partial(forest.save, f"{resolved_dir}/model")]
    )
    return predictions


def apply_forest(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the contextual scoring rows with a random forest saved by :func:`score_with_forest`."""
    scored = Forest.load(spark, model_dir).score(scoring_features(spark, data_dir))
    return write_predictions(
        scored, f"{resolve_output_dir(spark, output_dir)}/predictions"
    )


def score_with_cost_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    choose_by: str = "accuracy",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune a cost-sensitive tree on the rows that have all activity features, and score the contextual scoring rows.

    Hyperparameters are selected by holdout "accuracy" or "auc". Rows with a missing feature have ``is_complete`` set
    to false and score 0. The training and scoring feature tables are also saved.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    feature_builders = [training_activity_features, scoring_activity_features]
    labelled, unlabelled = run_concurrently(
        spark, lambda build: build(spark, data_dir, resolved_dir), feature_builders
    )
    train_df = labelled.where("is_complete")
    tuning_result = tune_cost_sensitive_tree(
        train_df, KEY, LABEL, TREE_FEATURES, choose_by=choose_by, seed=seed
    )
    tuning_result.tree.save(spark, f"{resolved_dir}/model")
    return _predict_with_tree(tuning_result.tree, unlabelled, resolved_dir)


def apply_cost_tree(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the contextual scoring rows with a saved tree. Each complete row's score is the click rate of its leaf."""
    tree = ClickTree.load(spark, model_dir)
    resolved_dir = resolve_output_dir(spark, output_dir)
    return _predict_with_tree(
        tree, scoring_activity_features(spark, data_dir, resolved_dir), resolved_dir
    )


def _predict_with_tree(tree: ClickTree, df: DataFrame, output_dir: str) -> DataFrame:
    is_complete = has_all_tree_features()
    scored = df.select(
        "test_id",
        is_complete.alias("is_complete"),
        F.when(is_complete, tree.click_share()).otherwise(0.0).alias("score"),
    )
    write_predictions(scored, f"{output_dir}/predictions")
    return scored


@freeing_scratch()
def score_with_personal_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = 5,
) -> DataFrame:
    """Fit a model of per-user and per-ad click propensity, and score the contextual scoring rows.

    The model is a logistic regression with an effect per user, ad, position, search category and search location.
    ``penalty`` is the regularization strength: effects estimated from fewer rows are shrunk further towards 0.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    train_df = materialize(
        training_rows(Tables(spark, data_dir), PERSONAL_FEATURES.names).drop(KEY)
    )
    fit_personalized_model(train_df, LABEL, PERSONAL_FEATURES, penalty).save(
        f"{resolved_dir}/model"
    )
    return apply_personal_model(spark, data_dir, f"{resolved_dir}/model", resolved_dir)


def apply_personal_model(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the contextual scoring rows with a model saved by :func:`score_with_personal_model`."""
    scored = PersonalModel.load(spark, model_dir).score(
        scoring_rows(Tables(spark, data_dir), PERSONAL_FEATURES.names)
    )
    return write_predictions(
        scored, f"{resolve_output_dir(spark, output_dir)}/predictions"
    )
