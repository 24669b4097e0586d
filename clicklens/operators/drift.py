"""Feature drift metrics: exact distances between the feature distributions of two datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numbers import finite_or_null
from clicklens.operators.encoding import Features
from clicklens.operators.ordering import running_totals
from clicklens.operators.profiling import union_with_source
from clicklens.storage import create_small_dataframe

DATASET_NAMES = ("training", "scoring")


def compute_distribution_distances(
    training_df: DataFrame, scoring_df: DataFrame, features: Features
) -> DataFrame:
    """Return each dataset's row and missing counts per ``feature``, and the ``distance`` between their distributions.

    Numeric features use the Kolmogorov-Smirnov distance and factors use the total variation distance. Both range from
    0 to 1, ignore missing values, and are null if either dataset has no values. Rows are pre-aggregated to counts per
    value before the shuffle.
    """

    def feature_struct(name: str) -> Column:
        is_numeric = F.lit(name in features.numeric)
        numeric_value = F.when(
            is_numeric, finite_or_null(F.col(name).cast("double"))
        ).alias("number")
        level = F.when(~is_numeric, F.col(name).cast("bigint")).alias("level")
        return F.struct(F.lit(name).alias("feature"), numeric_value, level)

    def abs_proportion_diff(suffix: str) -> Column:
        training_share, scoring_share = (
            F.try_divide(f"{name}{suffix}", f"all.{name}_so_far")
            for name in DATASET_NAMES
        )
        return F.when(has_value, F.abs(training_share - scoring_share))

    combined_df = union_with_source(
        dict(zip(DATASET_NAMES, (training_df, scoring_df), strict=True)), "set"
    )
    counts_df = (
        combined_df.select(
            "set", F.inline(F.array(*map(feature_struct, features.names)))
        )
        .groupBy("feature", "number", "level")
        .agg(*(F.count_if(F.col("set") == name).alias(name) for name in DATASET_NAMES))
    )
    has_value = F.col("number").isNotNull() | F.col("level").isNotNull()
    non_missing_counts = {
        f"{name}_so_far": F.col(name) * has_value.cast("int") for name in DATASET_NAMES
    }
    is_numeric_feature = F.col("feature").isin(*features.numeric)
    distance = F.when(
        is_numeric_feature, F.max(abs_proportion_diff("_so_far"))
    ).otherwise(F.sum(abs_proportion_diff("")) / 2)
    distances_df = (
        running_totals(
            counts_df,
            ["number", "level"],
            non_missing_counts,
            by=["feature"],
            grand_totals="all",
        )
        .groupBy("feature")
        .agg(
            *(F.sum(name).alias(f"{name}_rows") for name in DATASET_NAMES),
            *(
                F.sum(F.when(~has_value, F.col(name))).alias(f"{name}_missing")
                for name in DATASET_NAMES
            ),
            distance.alias("distance"),
        )
    )
    feature_names_df = create_small_dataframe(
        training_df.sparkSession, zip(features.names), "feature string"
    )
    return feature_names_df.join(distances_df, "feature", "left").fillna(
        0, distances_df.columns[1:-1]
    )
