"""Check that results stay correct when completed tasks must be recomputed, as happens after executor loss."""

import random
import threading
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError

from clicklens.plans import deliveries, evaluation, extracts, features, model_reports
from tests.support import assert_same_rows


@contextmanager
def losing_work(spark, every_seconds=0.03):
    """Simulate executor loss by unregistering one map output per new shuffle and evicting all cached blocks.

    Each shuffle is invalidated only once so that jobs still finish. Yields the IDs of the invalidated shuffles.
    """
    sc = spark.sparkContext._jsc.sc()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager = spark_env.blockManager()
    stop_event = threading.Event()
    invalidated_ids = set()
    rng = random.Random(1)

    def get_shuffle_ids():
        return {
            int(shuffle_id)
            for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    def inject_faults(preexisting_ids):
        completed_output_counts = {}
        while not stop_event.wait(every_seconds):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - invalidated_ids:
                # Spark may clean up a shuffle between any two of these calls.
                with suppress(Py4JJavaError):
                    if shuffle_id in completed_output_counts:
                        map_index = rng.randrange(
                            max(completed_output_counts[shuffle_id], 1)
                        )
                        tracker.unregisterMapOutput(
                            shuffle_id, map_index, block_manager.shuffleServerId()
                        )
                        invalidated_ids.add(shuffle_id)
                        for rdd_id in (
                            sc.getPersistentRDDs().keys().mkString(" ").split()
                        ):
                            block_manager.removeRdd(int(rdd_id))
                    elif tracker.findMissingPartitions(shuffle_id).get().isEmpty():
                        # Wait one polling interval so the scheduler can finish marking the shuffle as complete.
                        completed_output_counts[shuffle_id] = (
                            tracker.getNumAvailableOutputs(shuffle_id)
                        )

    injector_thread = threading.Thread(target=inject_faults, args=[get_shuffle_ids()])
    injector_thread.start()
    try:
        yield invalidated_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "job",
    [
        deliveries.join_files_by_row,
        evaluation.roc_curve,
        extracts.extract_ctr_position,
        features.prior_activity_features,
        model_reports.logistic_summary,
        model_reports.forest_leaf_summary,
    ],
    ids=lambda job: job.__name__,
)
def test_result_is_unchanged_after_simulated_executor_loss(spark, typical, job):
    expected = job(spark, typical.folder).toArrow()
    with losing_work(spark) as invalidated_ids:
        actual = job(spark, typical.folder).toArrow()
    assert invalidated_ids
    assert_same_rows(actual, expected)
