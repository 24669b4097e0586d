"""Test that streaming jobs match batch results given chunked, out-of-order input and failures around commits."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clicklens.models.logistic import LogisticModel
from clicklens.sources import merged_table
from clicklens.sources.merged_table import COUNT, MergedTable
from clicklens.sources.tables import Tables
from clicklens.storage import SharedPath
from clicklens.streaming import enrichment, totals
from tests import logs_by_hand
from tests.support import (
    Dataset,
    to_arrow_table,
    assert_same_rows,
    read_csv_lines,
    sort_rows,
    collect_sorted_rows,
    read_output_table,
)

NUM_CHUNKS = 3


@contextmanager
def dying_before_commit():
    """Simulate a failure after a batch writes its rows but before it commits."""

    def fail_commit(path, text):
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="power cut"
    ):
        patch.setattr(SharedPath, "commit_text", fail_commit)
        yield


def remove_last_checkpoint_commit(output_dir):
    """Simulate a failure after the sink writes a batch but before the checkpoint commits it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in [
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ]:
            file.unlink(missing_ok=True)


def write_landing_chunk(dataset, landing_dir, table_names, chunk):
    for offset, table in enumerate(table_names):
        rows = dataset.query(
            f"FROM {table} QUALIFY (row_number() OVER () + {offset}) % {NUM_CHUNKS} = {chunk}"
        )
        table_dir = landing_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, table_dir / ".arriving")
        (table_dir / ".arriving").rename(table_dir / f"{chunk}.parquet")


def run_with_restarts(dataset, tmp_path, table_names, job, commits_itself=True):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"

    def run():
        return job(
            landing_dir=str(landing_dir), output_dir=str(output_dir), files_per_batch=1
        )

    write_landing_chunk(dataset, landing_dir, table_names, 0)
    run()
    write_landing_chunk(dataset, landing_dir, table_names, 1)
    write_landing_chunk(dataset, landing_dir, table_names, 2)
    if commits_itself:
        with dying_before_commit():
            run()
    run()
    remove_last_checkpoint_commit(output_dir)
    return run()


def test_click_totals(spark, awkward, tmp_path):
    def run_job(**options):
        return totals.maintain_click_totals(spark, awkward.folder, **options)

    result_df = run_with_restarts(awkward, tmp_path, ["impressions"], run_job)
    assert collect_sorted_rows(result_df) == logs_by_hand.click_totals(awkward)


def test_stream_with_trigger_interval_runs_until_stopped(spark, awkward, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    table = totals.click_totals_table(spark, output_dir)
    (landing_dir / "impressions.parquet").mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.maintain_click_totals,
            spark,
            awkward.folder,
            landing_dir,
            output_dir,
            interval="0.1 seconds",
        )
        try:
            for chunk in range(NUM_CHUNKS):
                write_landing_chunk(awkward, landing_dir, ["impressions"], chunk)
                deadline = time.monotonic() + 120
                while table.last_batch != chunk:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result()) == logs_by_hand.click_totals(awkward)


def test_reads_new_file_with_old_modification_time(spark, awkward, tmp_path):
    landing_dir = tmp_path / "landing"
    seconds_per_day = 24 * 3600
    for chunk in range(NUM_CHUNKS):
        write_landing_chunk(awkward, landing_dir, ["impressions"], chunk)
        mtime = time.time() - 30 * seconds_per_day * chunk
        os.utime(
            landing_dir / "impressions.parquet" / f"{chunk}.parquet", (mtime, mtime)
        )
        result_df = totals.maintain_click_totals(
            spark, awkward.folder, str(landing_dir), str(tmp_path / "output")
        )
    assert collect_sorted_rows(result_df) == logs_by_hand.click_totals(awkward)


def test_user_activity(spark, awkward, tmp_path):
    def run_job(**options):
        return totals.maintain_user_activity(spark, **options)

    result_df = run_with_restarts(
        awkward, tmp_path, ["visits", "phone_requests"], run_job
    )
    assert collect_sorted_rows(result_df) == logs_by_hand.user_activity(awkward)


def test_hourly_visits(spark, awkward, tmp_path):
    def run_job(**options):
        return totals.maintain_hourly_visits(spark, **options)

    assert collect_sorted_rows(
        run_with_restarts(awkward, tmp_path, ["visits"], run_job)
    ) == logs_by_hand.hourly_visits(awkward)
    quarantined_df = read_output_table(spark, tmp_path / "output", "quarantined_visits")
    invalid_visits = [
        visit
        for visit in awkward.rows("visits")
        if logs_by_hand.parse_timestamp(visit.view_date) is None
    ]
    assert collect_sorted_rows(quarantined_df) == sort_rows(invalid_visits)


def test_late_visits_are_counted_regardless_of_delay(spark, tmp_path):
    old_ts = "2024-03-10 02:30:00"
    new_ts = "2024-03-20 08:00:00"
    batches = [
        [(1, 1, old_ts)],
        [(1, 1, new_ts)],
        [(1, 1, old_ts), (2, 1, old_ts), (1, 1, new_ts), (1, 2, new_ts)],
    ]
    (tmp_path / "visits.parquet").mkdir()
    for batch_id, visits in enumerate(batches):
        pq.write_table(
            to_arrow_table("visits", visits),
            tmp_path / "visits.parquet" / f"{batch_id}.parquet",
        )
        hourly_df = totals.maintain_hourly_visits(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert collect_sorted_rows(hourly_df) == [
        (datetime(2024, 3, 10, 2), 2, 2),
        (datetime(2024, 3, 20, 8), 2, 1),
    ]


def test_clicks_with_searches(spark, awkward, tmp_path):
    def run_job(**options):
        return enrichment.join_clicks_with_searches(spark, **options)

    result_df = run_with_restarts(
        awkward, tmp_path, ["impressions", "searches"], run_job
    )
    assert collect_sorted_rows(result_df) == logs_by_hand.clicks_with_searches(awkward)

    state_df = spark.read.format("statestore").load(
        str(tmp_path / "output/checkpoints/clicks_with_searches")
    )
    search_ids_sql = "SELECT search_id FROM searches UNION SELECT search_id FROM impressions WHERE is_click = 1"
    assert_same_rows(
        state_df.select("key.*"), awkward.query(search_ids_sql).drop_null()
    )
    pending_df = spark.read.parquet(
        str(tmp_path / "output/clicks_with_searches/rows")
    ).where("status = 'waiting'")
    assert (
        0 < pending_df.count() == pending_df.select("impression_id").distinct().count()
    )


def test_scoring(spark, awkward, tmp_path):
    model = LogisticModel(-2.0, {"hist_ctr": 3.0, "position": -0.1}, {}, {})
    model.save(spark, str(tmp_path / "model"))

    def run_job(**options):
        return enrichment.score_impression_stream(
            spark, awkward.folder, model_dir=str(tmp_path / "model"), **options
        )

    result_df = run_with_restarts(
        awkward, tmp_path, ["scoring_impressions"], run_job, commits_itself=False
    )
    expected = awkward.query("""SELECT test_id,
                  coalesce(if(isfinite(hist_ctr), 1 / (1 + exp(2 - 3 * hist_ctr + position / 10)), 0), 0) AS score
           FROM scoring_impressions JOIN ads USING (ad_id) WHERE is_context = 1""")
    assert_same_rows(result_df, expected)
    headers, lines = read_csv_lines(tmp_path / "output" / "predictions")
    assert headers == {"ID,IsClick"} and len(lines) == len(expected)


def test_daily_clicks_from_overlapping_repeated_and_failed_loads(spark, site, tmp_path):
    def load(condition):
        impressions_df = Tables(spark, site.folder)["impressions"].where(condition)
        return totals.load_daily_clicks(
            spark, site.folder, str(tmp_path), impressions_df
        )

    impression_id = F.col("impression_id")
    load(impression_id <= 20_000)
    if site.rows("impressions"):
        with dying_before_commit():
            load(impression_id > 20_000)
    load(impression_id.between(10_000, 2**61))
    totals.load_daily_clicks(spark, site.folder, str(tmp_path))
    assert collect_sorted_rows(
        load(impression_id > 20_000)
    ) == logs_by_hand.daily_clicks(site)


def test_daily_clicks_from_out_of_order_loads(spark, awkward, tmp_path):
    impressions_df = Tables(spark, awkward.folder)["impressions"]
    for condition in (
        f"impression_id > {2**61}",
        "impression_id % 2 = 0",
        f"impression_id <= {2**61}",
    ):
        daily_df = totals.load_daily_clicks(
            spark, awkward.folder, str(tmp_path), impressions_df.where(condition)
        )
    assert collect_sorted_rows(daily_df) == logs_by_hand.daily_clicks(awkward)


def test_late_row_rewrites_only_its_date_partition(spark, tmp_path):
    searches = [(day, 1, datetime(2024, 1, day, 23, 30), 1, 9) for day in (1, 2)]
    impressions = [
        (key, search_id, 1, 7, 3, None, 1) for key, search_id in enumerate([1, 2, 1])
    ]
    dataset = Dataset.of(
        tmp_path / "tables", impressions=impressions, searches=searches
    )
    output_dir = str(tmp_path / "output")

    initial_load_df = Tables(spark, dataset.folder)["impressions"].where(
        "impression_id < 2"
    )
    before_df = totals.load_daily_clicks(
        spark, dataset.folder, output_dir, initial_load_df
    )
    after_df = totals.load_daily_clicks(spark, dataset.folder, output_dir)

    assert collect_sorted_rows(after_df) == [
        (date(2024, 1, 1), 9, 7, 2, 2),
        (date(2024, 1, 2), 9, 7, 1, 1),
    ]
    assert collect_sorted_rows(before_df) == [
        (date(2024, 1, 1), 9, 7, 1, 1),
        (date(2024, 1, 2), 9, 7, 1, 1),
    ]
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert spark.read.parquet(unchanged_file).first().search_date == date(2024, 1, 2)


def test_shard_compaction_is_deferred_for_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "MAX_WAITING_BATCHES", 3)
    table = MergedTable(
        spark, str(tmp_path), {"id": "bigint"}, {"seen": COUNT}, shard=F.lit(0)
    )

    def merge_batch(num_keys, batch_id):
        table.merge(spark.range(num_keys).withColumn("seen", F.lit(1)), batch_id)
        return [file for file in table.read().inputFiles() if "shard=0" in file]

    shard_files, rewrites = merge_batch(100, 1), []
    for batch_id in range(2, 9):
        snapshot_df = table.read()
        files = merge_batch(1, batch_id)
        rewrites.append(files != shard_files)
        shard_files = files
        assert collect_sorted_rows(snapshot_df)[0] == (0, batch_id - 1)
    merge_batch(50, 8)

    assert rewrites == [False, False, True, False, False, True, False]
    assert collect_sorted_rows(table.read()) == [
        (0, 8),
        *((key, 1) for key in range(1, 100)),
    ]
