import pytest
from pyspark.sql import functions as F

from clicklens.operators import joins
from clicklens.operators.timelines import count_earlier_events
from clicklens.storage import create_small_dataframe
from tests.support import physical_plan, collect_sorted_rows

IMPRESSIONS = [
    (key, None if key % 13 == 0 else key % 2 * (key % 9), key * 7 % 10, key % 3 == 0)
    for key in range(90)
]


@pytest.mark.parametrize("has_busy_ad", [False, True])
def test_counts_only_strictly_earlier_events_within_same_dataframe(
    spark, monkeypatch, has_busy_ad
):
    if has_busy_ad:
        monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    df = create_small_dataframe(
        spark, IMPRESSIONS, "key int, ad int, second int, is_clicked boolean"
    )
    df = df.withColumn("event_ts", F.timestamp_seconds("second").cast("timestamp_ntz"))

    counts_df = count_earlier_events(
        df, "key", "event_ts", ["ad"], {"clicks": F.col("is_clicked")}
    )

    def count_earlier_clicks(ad, ts):
        return (
            None
            if ad is None
            else sum(
                clicked
                for _, other_ad, other_ts, clicked in IMPRESSIONS
                if other_ad == ad and other_ts < ts
            )
        )

    if has_busy_ad:
        assert "_slice" in physical_plan(counts_df)
    else:
        assert (
            physical_plan(counts_df).count("Exchange") == 1
            and not counts_df.inputFiles()
        )
    assert collect_sorted_rows(counts_df) == [
        (key, ad, count_earlier_clicks(ad, ts)) for key, ad, ts, _ in IMPRESSIONS
    ]
