import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.operators import metrics, sketches
from clicklens.plans import ad_performance, audiences, evaluation
from clicklens.plans.audiences_sql import EXACT_AUDIENCE_REACH_SQL
from clicklens.plans.evaluation_sql import ROC_AUC_BY_POSITION_SQL
from clicklens.plans.inputs_sql import LABELLED, parse_number_sql
from clicklens.storage import create_small_dataframe
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, to_pandas


@pytest.fixture
def scored(spark):
    return create_small_dataframe(
        spark, [(1, 0.8), (0, 0.4), (1, 0.4), (0, 0.1)], "label int, score double"
    )


def test_metrics_match_known_values(scored):
    assert metrics.log_loss(scored, "label", "score").first() == pytest.approx(
        (4, 2, 0.438905), abs=1e-6
    )
    errors = metrics.regression_metrics(scored, "label", "score").first()
    assert errors == pytest.approx((4, 0.377492, 0.494949), abs=1e-6)
    quality = metrics.score_metrics(scored, "label", "score").first()
    assert quality == pytest.approx((4, 2, 2, 0.438905, 0.875, 0.377492), abs=1e-6)


def test_tied_scores_share_one_roc_point(scored):
    assert collect_sorted_rows(metrics.roc_curve(scored, "label", "score")) == [
        (0, None, 0, 0, 0.0, 0.0),
        (1, 0.8, 1, 0, 0.5, 0.0),
        (2, 0.4, 2, 1, 1.0, 0.5),
        (3, 0.1, 2, 2, 1.0, 1.0),
    ]


def test_auc_is_invariant_to_increasing_transform(scored):
    transformed_df = scored.withColumn("score", F.exp(F.col("score") * 40) - 100)
    assert metrics.score_metrics(transformed_df, "label", "score").first().auc == 0.875


def test_undefined_metrics_are_null_for_single_class_or_constant_score(scored):
    clicks_df = scored.where("label = 1")
    constant_score_df = scored.withColumn("score", F.lit(0.1))
    assert metrics.score_metrics(clicks_df, "label", "score").first().auc is None
    assert (
        metrics.regression_metrics(clicks_df, "label", "score").first().r_squared
        is None
    )
    assert (
        metrics.regression_metrics(constant_score_df, "label", "score")
        .first()
        .r_squared
        is None
    )


def test_score_equal_to_threshold_predicts_no_click(scored):
    matrix = metrics.confusion_matrix(
        scored.where("label = 1"), "label", "score", threshold=0.4
    )
    assert collect_sorted_rows(matrix) == [
        (0, 0, 0, None),
        (0, 1, 0, None),
        (1, 0, 1, 0.5),
        (1, 1, 1, 0.5),
    ]


def test_approx_auc_is_within_tolerance_for_clustered_and_negative_scores(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 2_000)
    signal = rng.normal(labels, 1)
    groups = {
        "crowded": 0.5 + signal * 1e-9,
        "around zero": signal - 0.5,
        None: np.round(signal),
    }
    rows = [
        (name, *row)
        for name in groups
        for row in zip(labels.tolist(), groups[name].tolist(), strict=True)
    ]
    df = create_small_dataframe(spark, rows, "name string, label int, score double")

    estimates = sketches.approx_auc(df, "label", "score", ["name"])

    exact = {name: brute_force.auc(labels, scores) for name, scores in groups.items()}
    assert {row.name: row.auc for row in estimates.collect()} == pytest.approx(
        exact, abs=0.005
    )


def sort_by_scope(table, column):
    return table.sort_by([("scope", "ascending"), (column, "ascending")])


def test_approx_auc_per_position_is_within_tolerance(spark, site):
    estimated = sort_by_scope(
        evaluation.approx_roc_auc(spark, site.folder).toArrow(), "position"
    )
    exact = sort_by_scope(site.query(ROC_AUC_BY_POSITION_SQL), "position")
    assert_same_rows(estimated.drop("auc"), exact.drop("auc"))
    assert estimated["auc"].to_pylist() == pytest.approx(
        exact["auc"].to_pylist(), abs=0.005
    )


def test_approx_audience_reach_is_within_tolerance(spark, site):
    estimated = sort_by_scope(
        audiences.approx_audience_reach(spark, site.folder).toArrow(), "category_id"
    )
    exact = sort_by_scope(site.query(EXACT_AUDIENCE_REACH_SQL), "category_id")
    user_count_columns = ["reached_users", "clicking_users"]
    assert_same_rows(estimated.drop(user_count_columns), exact.drop(user_count_columns))
    for column in user_count_columns:
        assert estimated[column].to_pylist() == pytest.approx(
            exact[column].to_pylist(), rel=0.05
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, site):
    price_sql = parse_number_sql("price")
    values = site.frame(
        f"SELECT is_click, hist_ctr, {price_sql} AS price FROM {LABELLED} JOIN ads USING (ad_id)"
    )
    quantiles = ad_performance.approx_feature_quantiles(spark, site.folder).collect()
    assert len(quantiles) == (20 if len(values) else 0)
    for row in quantiles:
        group = values.loc[
            (values["is_click"] == row.is_click) & np.isfinite(values[row.feature]),
            row.feature,
        ]
        assert row.value_count == len(group) and (group == row.quantile_value).any()
        assert (group < row.quantile_value).sum() <= (
            row.percentile / 100 + 0.002
        ) * len(group) + 1
        assert (group <= row.quantile_value).sum() >= (
            row.percentile / 100 - 0.002
        ) * len(group) - 1


def assert_heavy_hitters(actual, exact_counts):
    estimates = actual.set_index("ad_id")["estimated_rows"]
    total_rows = exact_counts.sum()
    assert set(exact_counts.index[exact_counts >= 0.002 * total_rows]) <= set(
        estimates.index
    )
    assert (exact_counts[estimates.index] >= 0.001 * total_rows).all()
    assert (abs(estimates - exact_counts[estimates.index]) <= 0.0005 * total_rows).all()
    assert (actual["total_rows"] == total_rows).all()


def test_approx_heavy_ads_are_within_error_bounds(spark, site):
    exact_counts = site.frame("SELECT ad_id FROM impressions WHERE ad_id IS NOT NULL")[
        "ad_id"
    ].value_counts()
    assert_heavy_hitters(
        to_pandas(ad_performance.approx_heavy_ads(spark, site.folder)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(600_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 500 < 30 THEN -(id % 500) WHEN id % 1100 = 99 THEN -99 ELSE id END AS ad_id"
    )
    assert_heavy_hitters(
        to_pandas(sketches.heavy_hitters(df, "ad_id", 0.002)),
        to_pandas(df)["ad_id"].value_counts(),
    )
