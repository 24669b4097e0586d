"""Point-in-time event counts, lookahead flags and sessionization, computed without range joins."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.clicks import sum_columns
from clicklens.functions.members import all_not_null
from clicklens.functions.times import MICROS_PER_SECOND, epoch_micros
from clicklens.operators.joins import find_hot_keys, join_summary, union_all
from clicklens.operators.ordering import running_totals

# Null event timestamps are replaced by a far-future value outside every lookback and lookahead window. Filtering them
# out instead would make Spark evaluate each timestamp twice, which is expensive when it is parsed from a string.
NO_EVENT_SENTINEL = 1 << 62


def _union_events(logs: Mapping[str, DataFrame], on: Sequence[str]) -> DataFrame:
    """Union the logs into rows of non-null join keys, ``_log`` (the log's index) and ``_at`` (epoch microseconds)."""
    event_ts = F.coalesce(
        epoch_micros(F.col("event_ts")), F.lit(NO_EVENT_SENTINEL)
    ).alias("_at")
    events = union_all(
        log.select(*on, F.lit(index).alias("_log"), event_ts)
        for index, log in enumerate(logs.values())
    )
    return events.where(all_not_null(on))


def count_earlier_events(
    df: DataFrame,
    key: str,
    time_col: str,
    on: Sequence[str],
    logs: Mapping[str, DataFrame | Column],
) -> DataFrame:
    """For each row's unique ``key``, count each log's events with the same ``on`` and a strictly earlier ``event_ts``.

    A log may also be a condition that marks rows of ``df`` as events, so that they are shuffled only once. Count
    columns are named after the logs and are null where ``time_col`` or any join key is null. Rows and events are
    unioned into one timeline and counted with a running sum; hot keys are spread over multiple tasks.

    ``df`` is read several times, so materialize it first if it is expensive to compute.
    """
    external_logs = {
        name: log for name, log in logs.items() if isinstance(log, DataFrame)
    }
    inline_flags = [
        log.cast("int").alias(name)
        for name, log in logs.items()
        if name not in external_logs
    ]
    probes = df.select(
        key, *on, epoch_micros(F.col(time_col)).alias("_at"), *inline_flags
    )
    has_keys_and_time = all_not_null([*on, "_at"])
    is_probe = F.col(key).isNotNull()
    timeline = probes.where(has_keys_and_time)
    if external_logs:
        event_flags = [
            (F.col("_log") == index).cast("int").alias(name)
            for index, name in enumerate(external_logs)
        ]
        timeline = union_all(
            [
                timeline,
                _union_events(external_logs, on).select(*on, "_at", *event_flags),
            ]
        )

    hot_keys = F.broadcast(find_hot_keys(timeline, on))
    lookback_window = (
        Window.partitionBy(*on)
        .orderBy("_at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    count_exprs = [
        F.zeroifnull(F.sum(name).over(lookback_window)).alias(name) for name in logs
    ]
    event_counts = timeline.join(hot_keys, list(on), "left_anti").select(
        key, *on, *count_exprs
    )
    if not hot_keys.isEmpty():
        hot_rows = timeline.join(hot_keys, list(on), "left_semi")
        hot_timeline = union_all(
            [
                hot_rows.where(is_probe).drop(*logs),
                hot_rows.groupBy(*on, "_at").agg(*sum_columns(*logs)),
            ]
        )
        probes_first_order = ["_at", F.asc_nulls_last(key)]
        hot_counts = running_totals(
            hot_timeline,
            probes_first_order,
            {name: F.zeroifnull(name) for name in logs},
            by=on,
        )
        event_counts = union_all([event_counts, hot_counts])
    return union_all(
        [event_counts.where(is_probe), probes.where(~has_keys_and_time).drop(*logs)]
    ).drop("_at")


def flag_following_events(
    df: DataFrame,
    time_col: str,
    on: Sequence[str],
    logs: Mapping[str, DataFrame],
    within: timedelta,
) -> DataFrame:
    """Add a flag per log indicating whether an event with the same ``on`` falls in ``[time_col, time_col + within)``.

    Time is split into buckets of length ``within``, so the interval spans the end of one bucket and the start of the
    next. It contains an event if and only if it contains the last event of the former or the first event of the latter.
    Each log is therefore aggregated to two timestamps per key and bucket, and each row matches at most once.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    bucket_micros = within // timedelta(microseconds=1)
    if bucket_micros <= 0:
        raise ValueError(f"The time to wait must be positive, got {within}")

    def bucket_start(ts: Column) -> Column:
        return ts - F.pmod(ts, bucket_micros)

    event_ts = F.col("_at")
    start_ts = epoch_micros(F.col(time_col))
    in_next_bucket = event_ts >= F.col("_period") + bucket_micros
    boundary_aggs, flags = [], []
    for index, name in enumerate(logs):
        in_log = F.col("_log") == index
        boundary_aggs.append(
            F.max(F.when(in_log & ~in_next_bucket, event_ts)).alias(f"_last_{name}")
        )
        boundary_aggs.append(
            F.min(F.when(in_log & in_next_bucket, event_ts)).alias(f"_next_{name}")
        )
        has_event = (F.col(f"_last_{name}") >= start_ts) | (
            F.col(f"_next_{name}") < start_ts + bucket_micros
        )
        flags.append(F.coalesce(has_event, F.lit(False)).alias(name))

    # Spark runs the semi join first, so it computes timestamps only for the few events with matching join keys.
    buckets = (
        join_summary(
            _union_events(logs, on), df.select(*on).distinct(), on, "left_semi"
        )
        .withColumn(
            "_period",
            F.explode(
                F.array(bucket_start(event_ts), bucket_start(event_ts) - bucket_micros)
            ),
        )
        .groupBy(*on, "_period")
        .agg(*boundary_aggs)
    )
    joined = join_summary(
        df.withColumn("_period", bucket_start(start_ts)),
        buckets,
        [*on, "_period"],
        "left",
    )
    return joined.select(*df.columns, *flags)


def sessionize(
    events: DataFrame,
    by: str,
    time_col: str,
    count_cols: Sequence[str],
    gap_seconds: int,
) -> DataFrame:
    """Return ``start_ts``, ``end_ts`` and the sums of ``count_cols`` per ``by`` and ``session_no``.

    Timestamps must be whole seconds. An inactivity gap of more than ``gap_seconds`` starts a new session. Events are
    pre-aggregated into time buckets too short to contain such a gap, so each window partition has at most one row per
    bucket, even for hot keys.
    """
    max_gap = F.lit(timedelta(seconds=gap_seconds))
    event_ts = epoch_micros(F.col(time_col))
    session_aggs = [
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *sum_columns(*count_cols),
    ]
    buckets = (
        events.withColumns({"start_ts": F.col(time_col), "end_ts": F.col(time_col)})
        .groupBy(by, event_ts - F.pmod(event_ts, (gap_seconds + 1) * MICROS_PER_SECOND))
        .agg(*session_aggs)
        .where(all_not_null([by, "start_ts"]))
    )
    window = Window.partitionBy(by).orderBy("start_ts")
    is_new_session = F.col("start_ts") - F.lag("end_ts").over(window) > max_gap
    sessionized = buckets.withColumn(
        "session_no", F.count_if(is_new_session).over(window) + 1
    )
    return sessionized.groupBy(by, "session_no").agg(*session_aggs)
