"""Summary reports for click models fitted on all labelled rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.models.forest import DEFAULT_DEPTH, fit_forest
from clicklens.models.logistic import fit_logistic, fit_logistic_per_group
from clicklens.models.splits import ROOT
from clicklens.models.tree import fit_tree
from clicklens.models.tuning import tune_cost_sensitive_tree
from clicklens.operators.encoding import Features
from clicklens.operators.profiling import count_values
from clicklens.operators.sampling import DEFAULT_SEED
from clicklens.plans.features import (
    ACTIVITY_COLUMNS,
    BASELINE_FEATURES,
    EXTENDED_FOREST_FEATURES,
    EXTENDED_LOGISTIC_FEATURES,
    FACTOR_COLUMNS,
    KEY,
    LABEL,
    TREE_FEATURES,
    baseline_rows,
    extended_rows,
    fill_missing_features,
    has_all_tree_features,
    training_rows,
    with_activity,
)
from clicklens.plans.inputs import categorised_searches
from clicklens.sources.tables import Tables
from clicklens.storage import (
    freeing_scratch,
    materialize,
    resolve_output_dir,
    create_small_dataframe,
    store,
)

ACTIVITY_TREE_DEPTH = 5


def logistic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the baseline logistic model: coefficients, Wald tests, importance, deviances and AIC."""
    fit = fit_logistic(baseline_rows(Tables(spark, data_dir)), LABEL, BASELINE_FEATURES)
    return fit.summary(spark).drop("nonzero_rows")


def factor_logistic_summary(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = EXTENDED_LOGISTIC_FEATURES.names,
) -> DataFrame:
    """Report coefficients and rounded importances for a logistic model on the given context and activity features."""
    tables = Tables(spark, data_dir)
    training_df = training_rows(tables)
    if set(features) & set(ACTIVITY_COLUMNS):
        training_df = with_activity(tables, training_df)
    summary = fit_logistic(
        fill_missing_features(training_df, features),
        LABEL,
        Features.of(features, FACTOR_COLUMNS),
    ).summary(spark)
    importance = F.bround("importance").alias("importance")
    return summary.select(
        "term", "nonzero_rows", "estimate", "std_error", importance, "residual_deviance"
    )


def fit_logistic_per_category(
    spark: SparkSession, data_dir: str, min_rows_per_label: int = 20
) -> DataFrame:
    """Fit the baseline logistic model per search parent category, to compare feature effects across categories.

    A category with too few rows of either label, or without a unique finite fit, has null coefficients.
    """
    tables = Tables(spark, data_dir)
    training_df = baseline_rows(tables).join(categorised_searches(tables), "search_id")
    results = []
    for parent_id, fit in fit_logistic_per_group(
        training_df, LABEL, BASELINE_FEATURES, F.col("parent_category_id")
    ).items():
        is_valid_fit = (
            fit.is_unique
            and min(fit.clicks, fit.row_count - fit.clicks) >= min_rows_per_label
        )
        coefficients = [
            estimate if is_valid_fit else None
            for estimate in fit.model.estimates().values()
        ]
        results.append((parent_id, fit.row_count, fit.clicks, *coefficients))
    return create_small_dataframe(
        spark,
        results,
        "parent_category_id bigint, row_count bigint, clicks bigint,"
        " intercept double, hist_ctr_coef double, position_coef double",
    )


def _tree_rows(tables: Tables) -> DataFrame:
    return with_activity(tables, training_rows(tables)).select(
        KEY, LABEL, *TREE_FEATURES
    )


def classify_with_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth: int = ACTIVITY_TREE_DEPTH,
) -> DataFrame:
    """Fit an information-gain tree to the activity features, missing values included, and classify its training rows.

    Row counts per predicted class are written to the table ``predicted_classes``.
    """
    training_df = materialize(_tree_rows(Tables(spark, data_dir)))
    tree = fit_tree(training_df, LABEL, TREE_FEATURES, depth=depth)
    predictions = training_df.select(
        KEY,
        LABEL,
        tree.leaf_id().alias("leaf_id"),
        tree.click_share().alias("click_share"),
    )
    predictions = predictions.withColumn(
        "predicted", (F.col("click_share") > 0.5).cast("int")
    )
    store(
        count_values(predictions, "predicted"),
        Tables.for_output(spark, output_dir).path("predicted_classes"),
    )
    return predictions


@freeing_scratch()
def tune_cost_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune click cost and tree depth by held-out accuracy; refit the best tree and save it as ``model``."""
    training_df = materialize(
        _tree_rows(Tables(spark, data_dir)).where(has_all_tree_features())
    )
    trials, best_trial, tree = tune_cost_sensitive_tree(
        training_df, KEY, LABEL, TREE_FEATURES, seed=seed
    )
    tree.save(spark, f"{resolve_output_dir(spark, output_dir)}/model")

    depth_ranks = {
        depth: rank
        for rank, depth in enumerate(sorted({trial.depth for trial in trials}), start=1)
    }
    root_counts = tree.tallies[ROOT]
    results = [
        (
            trial.click_cost,
            depth_ranks[trial.depth],
            root_counts.row_count,
            root_counts.clicks,
            trial.accuracy,
            trial == best_trial,
        )
        for trial in trials
    ]
    schema = "click_cost int, complexity_rank int, row_count bigint, clicks bigint, accuracy double, is_chosen boolean"
    return create_small_dataframe(spark, results, schema)


def tree_leaf_summary(spark: SparkSession, data_dir: str, depth: int = 4) -> DataFrame:
    """Summarize an information-gain tree on the baseline features: SQL rule, row count and click rate per leaf."""
    tree = fit_tree(
        baseline_rows(Tables(spark, data_dir)),
        LABEL,
        BASELINE_FEATURES.names,
        depth=depth,
    )
    return tree.leaf_summary(spark)


@freeing_scratch()
def activity_tree_rules(
    spark: SparkSession, data_dir: str, depth: int = ACTIVITY_TREE_DEPTH
) -> DataFrame:
    """Summarize the tree from :func:`classify_with_tree` as SQL rules, including null handling."""
    training_df = materialize(_tree_rows(Tables(spark, data_dir)))
    return fit_tree(training_df, LABEL, TREE_FEATURES, depth=depth).leaf_summary(
        spark, with_nulls=True
    )


@freeing_scratch()
def forest_importance(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    *,
    depth: int | None = DEFAULT_DEPTH,
) -> DataFrame:
    """Rank the extended forest's features by their share of the total squared error reduction."""
    training_df = extended_rows(Tables(spark, data_dir))
    return fit_forest(
        training_df, KEY, LABEL, EXTENDED_FOREST_FEATURES, depth=depth, seed=seed
    ).importance()


def forest_leaf_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    extended: bool = False,
    depth: int | None = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Summarize each tree in the baseline or extended forest: rule, prediction, row count and click rate per leaf."""
    tables = Tables(spark, data_dir)
    training_df = extended_rows(tables) if extended else baseline_rows(tables)
    features = EXTENDED_FOREST_FEATURES if extended else BASELINE_FEATURES
    return fit_forest(
        training_df, KEY, LABEL, features, depth=depth, seed=seed
    ).leaf_summary(training_df, LABEL)
