from pyspark.sql import functions as F

from clicklens.operators import joins
from clicklens.plans import quality
from clicklens.plans.quality_sql import REJECTED_IMPRESSIONS_SQL
from clicklens.session import session_settings
from tests.support import Dataset, assert_same_rows


def test_impression_validation_distributes_skewed_join_keys_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    hot_key_rows = [
        (key, 1, 1, 1, 3, key % 1_000 / 500, key % 3) for key in range(3_000)
    ]
    mixed_key_rows = [
        (
            3_000 + key,
            [1, 2, 9, None][key % 4],
            [1, 2, 3, 9, None][key % 5],
            1,
            3,
            0.5,
            0,
        )
        for key in range(200)
    ]
    dataset = Dataset.of(
        tmp_path,
        impressions=[*hot_key_rows, *mixed_key_rows, (4_000, 3, 4, 1, 3, 0.5, 0)],
        searches=[(1, 1), (2, None), (3, 1), *((key, 1) for key in range(10, 60))],
        users=[(1,)],
        ads=[(ad_id, None, None, None, int(ad_id != 2)) for ad_id in (1, 2, 3, 4)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rejected_df = quality.validate_impressions(spark, dataset.folder)

    assert_same_rows(rejected_df, dataset.query(REJECTED_IMPRESSIONS_SQL))
    rows_per_file = [
        row_count
        for _, row_count in rejected_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_file) < 0.4 * sum(rows_per_file)
