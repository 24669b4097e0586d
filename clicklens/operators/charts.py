"""Chart data preparation: reference lines, stack bounds, filter options and unpivoted measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.members import (
    AllowedValues,
    matches_filters,
    position_in_order,
)
from clicklens.operators.ordering import running_totals


def with_mean(totals_df: DataFrame, measure: str) -> DataFrame:
    """Add ``avg_<measure>``, the unweighted mean over all rows. Downstream filters do not change it."""
    return totals_df.withColumn(
        f"avg_{measure}", totals_df.agg(F.avg(measure)).scalar()
    )


def with_reference_lines(
    totals_df: DataFrame, measure: str, percents: Sequence[int] = (60, 80)
) -> DataFrame:
    """Add the measure's mean, min and max over all rows, and ``band_<p>`` at each given percentage of the mean."""
    stats = F.struct(
        *(
            agg_fn(measure).alias(f"{agg_fn.__name__}_{measure}")
            for agg_fn in (F.avg, F.min, F.max)
        )
    )
    return (
        totals_df.withColumn("_lines", totals_df.agg(stats).scalar())
        .select(*totals_df.columns, "_lines.*")
        .withColumns(
            {
                f"band_{percent}": F.col(f"avg_{measure}") * (percent / 100)
                for percent in percents
            }
        )
    )


def with_stack_bounds(
    totals_df: DataFrame, measure: str, axis: str, layer: str
) -> DataFrame:
    """Add each layer's ``lower_edge`` and ``upper_edge`` per axis value, stacked in ascending order with nulls last."""
    window = (
        Window.partitionBy(axis)
        .orderBy(F.asc_nulls_last(layer))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    upper_edge = F.sum(measure).over(window)
    return totals_df.withColumns(
        {"lower_edge": upper_edge - F.col(measure), "upper_edge": upper_edge}
    )


def unpivot_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    order: Sequence[str],
) -> DataFrame:
    """Aggregate the measures in ``order`` into rows of ``measure_name``, ``measure_value`` and ``sort_rank``."""
    return (
        df.groupBy(*group_cols)
        .agg(*(measures[name].alias(name) for name in order))
        .unpivot(list(group_cols), None, "measure_name", "measure_value")
        .withColumn("sort_rank", position_in_order(F.col("measure_name"), order))
    )


def get_filter_options(
    df: DataFrame, filters: Mapping[str, AllowedValues]
) -> DataFrame:
    """For each ``dimension``, return every ``member`` passing the other dimensions' filters, with its ``sort_rank``."""
    options = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(name).cast("bigint").alias("member"),
            matches_filters(
                {other: allowed for other, allowed in filters.items() if other != name}
            ).alias("is_offered"),
        )
        for name in filters
    ]
    members_df = (
        df.select(F.inline(F.array(*options)))
        .where("is_offered")
        .drop("is_offered")
        .distinct()
    )
    ranked_df = running_totals(
        members_df,
        [F.asc_nulls_last("member")],
        {"sort_rank": F.lit(1)},
        by=["dimension"],
    )
    return ranked_df.withColumn("sort_rank", F.col("sort_rank").cast("int"))
