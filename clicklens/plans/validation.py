"""Train and evaluate click models on train/validation splits of the labelled impressions.

The ``validate_*`` jobs return every impression's ``split`` and ``score``. They write these to the ``scores`` table in
``output_dir``, along with one table per report.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.clicks import click_count_aggs, click_rate, cross_entropy
from clicklens.functions.numbers import array_literal
from clicklens.functions.times import week_start
from clicklens.models.forest import DEFAULT_DEPTH, fit_forest
from clicklens.models.logistic import (
    fit_logistic,
    fit_logistic_per_group,
    probability_by_model,
)
from clicklens.operators import metrics
from clicklens.operators.encoding import Features, encode_level
from clicklens.operators.joins import union_all
from clicklens.operators.profiling import union_with_source
from clicklens.operators.sampling import (
    DEFAULT_SEED,
    TRAIN,
    VALIDATION,
    stratified_sample,
    stratified_split,
)
from clicklens.plans.features import (
    BASELINE_FEATURES,
    EXTENDED_FOREST_FEATURES,
    EXTENDED_LOGISTIC_FEATURES,
    KEY,
    LABEL,
    baseline_rows,
    extended_rows,
)
from clicklens.session import run_concurrently
from clicklens.sources.tables import Tables
from clicklens.storage import (
    freeing_scratch,
    materialize,
    create_small_dataframe,
    store,
)

BASELINE_TRAIN_SHARE = 0.8
EXTENDED_TRAIN_SHARE = 0.7


@freeing_scratch()
def validate_baseline_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sample_size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Validate the baseline logistic model (historical CTR and position) on an 80/20 split.

    Reports: ``coefficients``, ``quality`` (log loss and AUC), ``roc_curve`` and, when sampling, ``sample_balance``.
    """
    target = Tables.for_output(spark, output_dir)
    split_df = _baseline_split(Tables(spark, data_dir), target, sample_size, seed)
    return _validate_logistic(split_df, BASELINE_FEATURES, target)


@freeing_scratch()
def validate_baseline_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sample_size: int | None = None,
    depth: int | None = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Validate the baseline random forest (historical CTR and position) on an 80/20 split.

    Reports: ``importance``, ``regression_metrics``, ``confusion_matrix`` and, when sampling, ``sample_balance``.
    """
    target = Tables.for_output(spark, output_dir)
    split_df = _baseline_split(Tables(spark, data_dir), target, sample_size, seed)
    return _validate_forest(split_df, BASELINE_FEATURES, target, depth, seed)


@freeing_scratch()
def validate_extended_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Validate the extended logistic model on a 70/30 split.

    The model adds price and treats position and search category as categorical features.

    Reports: ``coefficients``, ``quality`` (log loss and AUC) and ``roc_curve``.
    """
    target = Tables.for_output(spark, output_dir)
    return _validate_logistic(
        _extended_split(spark, data_dir, seed), EXTENDED_LOGISTIC_FEATURES, target
    )


@freeing_scratch()
def validate_extended_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth: int | None = DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Validate the extended random forest, which adds price and both category features, on a 70/30 split.

    Reports: ``importance``, ``regression_metrics`` and ``confusion_matrix``.
    """
    target = Tables.for_output(spark, output_dir)
    return _validate_forest(
        _extended_split(spark, data_dir, seed),
        EXTENDED_FOREST_FEATURES,
        target,
        depth,
        seed,
    )


@freeing_scratch()
def tune_forest_depth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth_limits: Sequence[int | None] = (4, 8, 12),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the same 70/30 split with the extended forest at each depth limit, and flag the best limit.

    None means unlimited depth. The limit with the lowest validation RMSE is selected; ties go to the smallest limit.

    Report: ``depths``, with the training RMSE, validation RMSE and actual tree depth for each limit.
    """
    if not depth_limits:
        raise ValueError("There is no depth limit to try")
    limits = sorted(
        set(depth_limits), key=lambda limit: math.inf if limit is None else limit
    )
    split_df = _extended_split(spark, data_dir, seed)
    target = Tables.for_output(spark, output_dir)

    def evaluate_depth(limit: int | None) -> tuple[DataFrame, tuple]:
        forest = fit_forest(
            _part(split_df, TRAIN),
            KEY,
            LABEL,
            EXTENDED_FOREST_FEATURES,
            depth=limit,
            seed=seed,
        )
        limit_column = F.lit(limit).cast("int").alias("depth_limit")
        scores = materialize(
            forest.score(split_df).select(limit_column, KEY, LABEL, "split", "score")
        )
        rmse = dict(
            metrics.regression_metrics(scores, LABEL, "score", ["split"])
            .select("split", "rmse")
            .collect()
        )
        return scores, (limit, forest.depth(), rmse.get(TRAIN), rmse.get(VALIDATION))

    scores, trials = zip(*run_concurrently(spark, evaluate_depth, limits), strict=True)
    schema = (
        "depth_limit int, depth_reached int, train_rmse double, validation_rmse double"
    )
    store(create_small_dataframe(spark, trials, schema), target.path("depths"))
    best_limit, *_ = min(trials, key=lambda trial: trial[-1] or 0.0)
    is_chosen = F.col("depth_limit").eqNullSafe(best_limit)
    return store(
        union_all(scores).withColumn("is_chosen", is_chosen), target.path("scores")
    )


def compare_click_models(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    *,
    depth: int | None = DEFAULT_DEPTH,
) -> DataFrame:
    """Evaluate both logistic models, both random forests and a constant predictor on the same holdout set."""
    split_df = _extended_split(spark, data_dir, seed)
    train_df = _part(split_df, TRAIN)
    trainers = {
        "baseline_logistic": lambda: fit_logistic(
            train_df, LABEL, BASELINE_FEATURES
        ).model,
        "baseline_forest": lambda: fit_forest(
            train_df, KEY, LABEL, BASELINE_FEATURES, depth=depth, seed=seed
        ),
        "extended_logistic": lambda: fit_logistic(
            train_df, LABEL, EXTENDED_LOGISTIC_FEATURES
        ).model,
        "extended_forest": lambda: fit_forest(
            train_df, KEY, LABEL, EXTENDED_FOREST_FEATURES, depth=depth, seed=seed
        ),
    }
    train_count, train_ctr = train_df.agg(F.count("*"), F.avg(LABEL)).first()
    scored = _part(split_df, VALIDATION).withColumn("constant", F.lit(train_ctr or 0.0))
    for name, model in zip(
        trainers, run_concurrently(spark, call, trainers.values()), strict=True
    ):
        scored = model.score(scored, name)

    model_names = ["constant", *trainers]
    # Identify models by index when ranking scores: integers are cheaper to hash, shuffle and sort than strings.
    scores = scored.select(
        LABEL, F.posexplode(F.array(*model_names)).alias("model_no", "score")
    )
    model_metadata = [
        (index, name, train_count) for index, name in enumerate(model_names)
    ]
    return (
        create_small_dataframe(
            spark, model_metadata, "model_no int, model_name string, train_rows bigint"
        )
        .join(
            metrics.score_metrics(scores, LABEL, "score", ["model_no"]),
            "model_no",
            "left",
        )
        .withColumnsRenamed(
            {"row_count": "validation_rows", "clicks": "validation_clicks"}
        )
        .fillna(0, ["validation_rows", "validation_clicks"])
        .drop("model_no", "non_clicks")
    )


def backtest_logistic_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline logistic model, scoring each week with a model trained on all earlier weeks.

    Reports its log loss alongside that of a constant predictor using the earlier weeks' CTR. All weekly models are
    fitted in the same passes over the data.
    """
    tables = Tables(spark, data_dir)
    week = F.unix_date(week_start(F.col("search_ts"))).alias("week")
    impressions = baseline_rows(tables).join(
        tables["searches"].select("search_id", week).dropna(), "search_id"
    )
    counts = materialize(
        impressions.groupBy("week", LABEL, *BASELINE_FEATURES.names).agg(
            F.count("*").alias("copies")
        )
    )
    test_weeks = sorted(week for (week,) in counts.select("week").distinct().collect())[
        1:
    ]
    indexed_df = counts.withColumn("week_no", encode_level(F.col("week"), test_weeks))
    label = F.col(LABEL)
    weight = F.col("copies")
    week_no = F.col("week_no")

    def get_later_weeks(week_index: Column) -> Column:
        return F.sequence(week_index + 1, F.lit(len(test_weeks)))

    train_df = indexed_df.where(week_no < len(test_weeks))
    fit_by_week = fit_logistic_per_group(
        train_df, LABEL, BASELINE_FEATURES, week_no, weight, get_later_weeks
    )
    fits = [fit_by_week[week_index] for week_index in sorted(fit_by_week)]

    def weighted_log_loss(score: Column) -> Column:
        return F.sum(cross_entropy(label, score) * weight) / F.sum(weight)

    train_count = F.get(
        array_literal([fit.row_count for fit in fits], "bigint"), week_no - 1
    )
    train_ctr = F.get(
        array_literal([fit.clicks / fit.row_count for fit in fits]), week_no - 1
    )
    return (
        indexed_df.where(week_no > 0)
        .groupBy(
            F.date_from_unix_date("week").alias("week_start"),
            train_count.alias("train_rows"),
        )
        .agg(
            F.sum(weight).alias("test_rows"),
            F.sum(label * weight).alias("test_clicks"),
            weighted_log_loss(
                probability_by_model([fit.model for fit in fits], week_no - 1)
            ).alias("log_loss"),
            weighted_log_loss(train_ctr).alias("constant_log_loss"),
        )
    )


def _part(df: DataFrame, split: str) -> DataFrame:
    return df.where(F.col("split") == split)


def _baseline_split(
    tables: Tables, target: Tables, sample_size: int | None, seed: int
) -> DataFrame:
    df = baseline_rows(tables)
    if sample_size is not None:
        sample = materialize(
            stratified_sample(df, KEY, LABEL, size=sample_size, seed=seed)
        )
        counts = {
            scope: data.agg(*click_count_aggs("row_count"))
            for scope, data in (("full", df), ("sample", sample))
        }
        balance = union_with_source(counts, "scope").withColumn(
            "click_ratio", click_rate("row_count")
        )
        store(balance, target.path("sample_balance"))
        df = sample
    return stratified_split(df, KEY, LABEL, BASELINE_TRAIN_SHARE, seed)


def _extended_split(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    return stratified_split(
        extended_rows(Tables(spark, data_dir)), KEY, LABEL, EXTENDED_TRAIN_SHARE, seed
    )


def _store_scores(scored: DataFrame, target: Tables) -> DataFrame:
    return store(scored.select(KEY, LABEL, "split", "score"), target.path("scores"))


def _store_reports(
    report_builders: Mapping[str, Callable[[], DataFrame]], target: Tables
) -> None:
    run_concurrently(
        target.spark,
        lambda name: store(report_builders[name](), target.path(name)),
        report_builders,
    )


def _validate_logistic(
    split_df: DataFrame, features: Features, target: Tables
) -> DataFrame:
    fit = fit_logistic(_part(split_df, TRAIN), LABEL, features)
    scores = _store_scores(fit.model.score(split_df), target)
    roc_points = metrics.roc_points(_part(scores, VALIDATION), LABEL, "score")
    report_builders = {
        "coefficients": lambda: fit.summary(target.spark).withColumn(
            "rounded_importance", F.bround("importance")
        ),
        "quality": lambda: metrics.score_metrics_from_points(roc_points),
        "roc_curve": lambda: metrics.roc_curve_from_points(roc_points),
    }
    _store_reports(report_builders, target)
    return scores


def _validate_forest(
    split_df: DataFrame,
    features: Features,
    target: Tables,
    depth: int | None,
    seed: int,
) -> DataFrame:
    forest = fit_forest(
        _part(split_df, TRAIN), KEY, LABEL, features, depth=depth, seed=seed
    )
    scores = _store_scores(forest.score(split_df), target)
    holdout = _part(scores, VALIDATION)
    report_builders = {
        "importance": forest.importance,
        "regression_metrics": lambda: metrics.regression_metrics(
            holdout, LABEL, "score"
        ),
        "confusion_matrix": lambda: metrics.confusion_matrix(holdout, LABEL, "score"),
    }
    _store_reports(report_builders, target)
    return scores
