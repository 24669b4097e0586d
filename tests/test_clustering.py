import numpy as np
import pytest

from clicklens.operators import clustering
from clicklens.operators.charts import with_reference_lines
from clicklens.operators.clustering import fit_kmeans, fit_kmeans_auto_k
from clicklens.plans import ad_performance, audiences, dashboards, deliveries
from clicklens.plans.ad_performance_sql import CLICKS_PER_AD_SQL
from clicklens.plans.audiences_sql import USER_PROFILES_SQL
from clicklens.plans.dashboards_sql import HOURLY_REFERENCE_LINES_SQL
from clicklens.plans.deliveries_sql import DELIVERED_HOURLY_CLICKS_SQL
from clicklens.storage import create_small_dataframe
from tests.brute_force import assert_stable_clusters
from tests.support import assert_same_rows, to_pandas

# Hourly click totals for one day, sorted ascending. They are known to form three clusters of eight.
HOURLY_TOTALS = [
    *(39548, 52000, 62535, 109609, 117422, 218628, 220634, 324248),
    *(456233, 539204, 562488, 592003, 613835, 627429, 628181, 658086),
    *(719976, 729026, 775986, 790849, 847952, 923411, 924394, 1009315),
]


def totals(spark, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], "clicks bigint"
    )


def test_auto_k_finds_three_clusters_in_hourly_totals(spark):
    clusters = fit_kmeans_auto_k(totals(spark, HOURLY_TOTALS), ["clicks"])
    assert clusters.centres[:, 0].tolist() == [143_078, 584_682.375, 840_113.625]


def test_reference_lines_for_hourly_totals(spark):
    lines = (
        with_reference_lines(totals(spark, HOURLY_TOTALS), "clicks")
        .drop("clicks")
        .first()
    )
    assert lines == pytest.approx(
        (522_624.667, 39_548, 1_009_315, 313_574.8, 418_099.733)
    )


@pytest.mark.parametrize("values", [[4, 4, 4], [1, 9], [0, *[50] * 22, 100]])
def test_auto_k_handles_few_distinct_values(spark, values):
    assert fit_kmeans_auto_k(totals(spark, values), ["clicks"]).centres[
        :, 0
    ].tolist() == sorted(set(values))


def test_kmeans_has_no_empty_clusters_with_extreme_outlier(spark):
    values = [0] * 500 + [1, 1, 2, 30, 31, 90, 10**12]
    clusters = fit_kmeans(totals(spark, values), ["clicks"], 5)
    assert len(clusters.centres) == 5
    assert_stable_clusters(to_pandas(clusters.label(totals(spark, values))), "clicks")


def test_cluster_ads_by_clicks(spark, site):
    tiers = ad_performance.cluster_ads_by_clicks(spark, site.folder).toArrow()
    assert_same_rows(tiers.select(["ad_id", "clicks"]), site.query(CLICKS_PER_AD_SQL))
    assert len(tiers["cluster_id"].unique()) == min(5, len(tiers["clicks"].unique()))
    assert_stable_clusters(tiers.to_pandas(), "clicks")


def test_cluster_hours(spark, site):
    result = deliveries.cluster_hours(spark, site.folder).toArrow()
    assert_same_rows(
        result.select(["view_hour", "clicks"]), site.query(DELIVERED_HOURLY_CLICKS_SQL)
    )
    hours = result.to_pandas()
    null_hours = hours[hours["view_hour"].isna()]
    valid_hours = hours[hours["view_hour"].notna()]
    assert (null_hours["cluster_id"] == 0).all() and null_hours["centre"].isna().all()
    assert_stable_clusters(valid_hours, "clicks")
    clicks = valid_hours["clicks"]
    assert ((clicks - valid_hours["centre"]) ** 2).sum() <= (
        (clicks - clicks.mean()) ** 2
    ).sum() / 2


def test_hourly_click_clusters_from_logs(spark, site):
    hours = dashboards.hourly_click_clusters(spark, site.folder).toArrow()
    compared_columns = ["view_hour", "clicks"]
    assert_same_rows(
        hours.select(compared_columns),
        site.query(HOURLY_REFERENCE_LINES_SQL).select(compared_columns),
    )
    assert_stable_clusters(hours.to_pandas(), "clicks")


def test_user_segments_fit_at_least_as_well_as_quintiles(spark, site):
    result = audiences.segment_users(spark, site.folder).toArrow()
    columns = ["user_id", *audiences.BEHAVIOUR_COUNTS]
    assert_same_rows(
        result.select(columns), site.query(USER_PROFILES_SQL).select(columns)
    )
    if not len(result):
        return
    users = result.to_pandas().sort_values("user_id")
    points = np.log1p(users[columns[1:]])

    def sum_squared_errors(groups):
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(users["segment_id"]).mean()
    nearest = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (nearest == users["segment_id"]).mean() >= 0.99
    quintiles = (points.sum(axis=1).rank(method="first") - 1) * 5 // len(points)
    assert sum_squared_errors(users["segment_id"]) <= sum_squared_errors(quintiles)


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        clustering.fit_kmeans(spark.range(50), ["id * id"], 3)
