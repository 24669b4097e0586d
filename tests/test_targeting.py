from datetime import datetime
from fractions import Fraction

from pyspark.sql import functions as F

from clicklens.functions.numbers import fraction_sort_key
from clicklens.plans import targeting
from clicklens.storage import create_small_dataframe
from tests.support import Dataset, collect_sorted_rows


def test_session_ends_only_when_inactivity_exceeds_gap(spark, tmp_path):
    timestamps = ["1969-12-31 23:59:50", "1970-01-01 00:00:00", "1970-01-01 00:00:21"]
    searches = [(1, 5, datetime(1970, 1, 1, 0, 0, 10, 999_999))]
    dataset = Dataset.of(
        tmp_path, searches=searches, visits=[(5, 1, ts) for ts in timestamps]
    )
    assert collect_sorted_rows(
        targeting.user_sessions(spark, dataset.folder, gap_seconds=10)
    ) == [
        (
            5,
            1,
            datetime(1969, 12, 31, 23, 59, 50),
            datetime(1970, 1, 1, 0, 0, 10),
            1,
            2,
            0,
            0,
            0,
        ),
        (
            5,
            2,
            datetime(1970, 1, 1, 0, 0, 21),
            datetime(1970, 1, 1, 0, 0, 21),
            0,
            1,
            0,
            0,
            0,
        ),
    ]


def test_targets_next_ranked_ads_when_top_ads_already_clicked(spark, tmp_path):
    impressions = [
        (ad_id, 1, ad_id, 1, 3, None, int(ad_id < 30)) for ad_id in range(40)
    ]
    ads = [(ad_id, 9, None, None, 1) for ad_id in range(40)]
    searches = [(1, 5, None, None, 9), (2, 5)]
    dataset = Dataset.of(
        tmp_path, impressions=impressions, ads=ads, searches=searches, users=[(5,)]
    )
    targeted_df = targeting.target_ads_to_users(spark, dataset.folder, ads_per_user=2)
    assert collect_sorted_rows(targeted_df) == [
        (5, 1, 30, 9, 1 / 42),
        (5, 2, 31, 9, 1 / 42),
    ]


def test_fractions_that_tie_as_doubles_are_ordered_exactly(spark):
    large = 10**17
    fractions = [
        (large + 1, large + 2),
        (large, large + 1),
        (1, 3),
        (large, 3 * large),
        (2**63 - 1, 7),
        (0, 1),
    ]
    df = create_small_dataframe(spark, fractions, "top bigint, bottom bigint")
    sorted_rows = df.orderBy(
        fraction_sort_key(F.col("top"), F.col("bottom")), F.desc("top")
    ).collect()
    assert sorted_rows == sorted(
        fractions, key=lambda pair: (Fraction(*pair), -pair[0])
    )
