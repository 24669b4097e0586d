"""Feature encoding: numeric and categorical (factor) columns, factor levels, and the design matrix."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numbers import array_literal
from clicklens.operators.joins import union_all
from clicklens.operators.ordering import number_rows, running_totals
from clicklens.storage import materialize


@dataclass(frozen=True)
class Features:
    """A model's input columns. ``numeric`` columns are used as is; ``factors`` hold unordered integer levels."""

    numeric: tuple[str, ...]
    factors: tuple[str, ...] = ()

    @classmethod
    def of(cls, names: Sequence[str], factors: Sequence[str] = ()) -> "Features":
        """Build features from column names, treating those in ``factors`` as categorical and the rest as numeric."""
        numeric = tuple(name for name in names if name not in factors)
        return cls(numeric, tuple(name for name in names if name in factors))

    @classmethod
    def all_but(
        cls, df: DataFrame, excluded: Sequence[str], factors: Sequence[str] = ()
    ) -> "Features":
        """Build features from all columns except ``excluded``, typically the label and the row key."""
        return cls.of([name for name in df.columns if name not in excluded], factors)

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.numeric, *self.factors)


def encode_level(value: Column, levels: Sequence[int]) -> Column:
    """Encode a factor value as its 1-based index in ``levels``, or 0 if it is unseen or null."""
    return F.coalesce(
        F.array_position(array_literal(levels, "bigint"), value.cast("bigint")).cast(
            "int"
        ),
        F.lit(0),
    )


def unpivot_factors(
    df: DataFrame, factors: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and factor, with the ``keep`` columns, ``feature`` and ``level_value``."""
    cast_df = df.select(*keep, *(F.col(name).cast("bigint") for name in factors))
    return cast_df.unpivot(list(keep), list(factors), "feature", "level_value")


def compare_levels(
    training_df: DataFrame, scoring_df: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Return ``level_index``, ``training_rows`` and ``scoring_rows`` for each ``feature`` and ``level_value``.

    Training levels are indexed from 1 in ascending order. All levels unseen in training share the next index.
    """
    combined_df = union_all(
        unpivot_factors(df, factors).withColumn("is_training", F.lit(is_training))
        for df, is_training in ((training_df, True), (scoring_df, False))
    )
    levels_df = combined_df.groupBy("feature", "level_value").agg(
        F.count_if("is_training").alias("training_rows"),
        F.count_if(~F.col("is_training")).alias("scoring_rows"),
    )
    is_unseen = (F.col("training_rows") == 0).cast("int")
    indexed_df = running_totals(
        levels_df, [is_unseen, "level_value"], {"seen": 1 - is_unseen}, by=["feature"]
    )
    level_index = (F.col("seen") + is_unseen).cast("int").alias("level_index")
    return indexed_df.select(
        "feature", "level_value", level_index, "training_rows", "scoring_rows"
    )


def build_sparse_design_matrix(
    df: DataFrame, key: str, features: Features
) -> DataFrame:
    """Return the non-zero entries of the design matrix as ``key``, ``column_no``, ``term`` and ``cell_value``.

    Numeric features come first. Each factor is then one-hot encoded as ``<factor>=<level>`` indicators, dropping its
    smallest level as the baseline. Levels stay in a DataFrame, so there is no limit on a factor's cardinality. ``df``
    is read more than once.
    """
    entry_dfs = []
    if features.numeric:
        numeric_values = F.array(
            *(F.col(name).cast("double") for name in features.numeric)
        )
        nonzero_df = df.select(
            key, F.posexplode(numeric_values).alias("place", "cell_value")
        ).where("cell_value <> 0")
        term = F.get(F.lit(list(features.numeric)), "place").alias("term")
        entry_dfs.append(
            nonzero_df.select(
                key, (F.col("place") + 1).alias("column_no"), term, "cell_value"
            )
        )
    if features.factors:
        levels = F.array(*(F.col(name).cast("bigint") for name in features.factors))
        values_df = df.select(key, F.posexplode(levels).alias("factor_no", "level"))
        indicators_df = values_df.join(
            _build_indicator_columns(values_df.drop(key), features),
            ["factor_no", "level"],
        )
        entry_dfs.append(
            indicators_df.select(
                key, "column_no", "term", F.lit(1.0).alias("cell_value")
            )
        )
    return union_all(entry_dfs)


def _build_indicator_columns(values_df: DataFrame, features: Features) -> DataFrame:
    levels_df = materialize(values_df.distinct())
    baselines_df = levels_df.groupBy("factor_no").agg(F.min("level").alias("baseline"))
    non_baseline_df = levels_df.join(baselines_df, "factor_no").where(
        "level > baseline"
    )
    numbered_df = number_rows(non_baseline_df.orderBy("factor_no", "level"), "rank")
    factor_name = F.get(F.lit(list(features.factors)), "factor_no")
    return materialize(
        numbered_df.select(
            "factor_no",
            "level",
            (F.col("rank") + len(features.numeric)).cast("int").alias("column_no"),
            F.concat_ws("=", factor_name, "level").alias("term"),
        )
    )
