"""Ridge logistic regression with an effect for every level of high-cardinality factors, such as users and ads.

The effects are fitted in shards on the executors and looked up by joins, so they are never collected on one machine.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.numbers import fill_missing
from clicklens.models.saving import load_parameters, save_parameters
from clicklens.models.sharded import fit_sharded
from clicklens.operators.encoding import Features, unpivot_factors
from clicklens.operators.joins import find_hot_keys, with_salt
from clicklens.operators.metrics import label_counts
from clicklens.storage import materialize, store

# Use one block of rows per core, as long as the block size stays within these bounds.
MIN_ROWS_PER_BLOCK = 250_000
MAX_ROWS_PER_BLOCK = 2_000_000


@dataclass(frozen=True)
class PersonalModel:
    """An intercept, slopes, and a table of ``effect`` by ``feature`` and ``level`` (a struct with a nullable value)."""

    intercept: float
    slopes: dict[str, float]
    factors: list[str]
    effects: DataFrame

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted click probability. Missing numeric values and unseen levels contribute nothing."""
        terms = [
            _numeric_feature(feature) * slope for feature, slope in self.slopes.items()
        ]
        terms += [F.zeroifnull(f"_{factor}") for factor in self.factors]
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return _look_up(df, self.factors, self.effects).select(
            *df.columns, probability.alias(output_col)
        )

    def save(self, model_dir: str) -> None:
        store(self.effects, f"{model_dir}/effects")
        parameters = {
            "intercept": self.intercept,
            "slopes": self.slopes,
            "factors": self.factors,
        }
        save_parameters(self.effects.sparkSession, model_dir, parameters)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PersonalModel":
        return cls(
            **load_parameters(spark, model_dir),
            effects=spark.read.parquet(f"{model_dir}/effects"),
        )


def fit_personalized_model(
    df: DataFrame, label_col: str, features: Features, penalty: float
) -> PersonalModel:
    """Minimise the summed cross-entropy plus ``penalty`` times the squares of all coefficients except the intercept.

    Null is treated as its own level, and levels are never pooled. Single-class input yields a constant model. ``df``
    is scanned three times.
    """
    if penalty < 0:
        raise ValueError(f"A penalty cannot be negative, got {penalty}")
    factors = list(features.factors)
    clicks, non_clicks, cardinalities, scales = df.agg(
        *label_counts(label_col),
        F.array(*(F.approx_count_distinct(name, rsd=0.2) for name in factors)),
        F.array(
            *(
                F.greatest(F.max(F.abs(_numeric_feature(name))), F.lit(1.0))
                for name in features.numeric
            )
        ),
    ).first()
    log_odds = math.log((clicks + 0.5) / (non_clicks + 0.5))
    level = _factor_join_key("level_value").alias("level")
    if not (clicks and non_clicks):
        zero_effects = (
            unpivot_factors(df, factors)
            .distinct()
            .select("feature", level, F.lit(0.0).alias("effect"))
        )
        return PersonalModel(log_odds, {}, factors, materialize(zero_effects))

    # Scale numeric features to [-1, 1] so that their squares cannot overflow. Their penalty is rescaled to match.
    scaled_df = df.select(
        F.col(label_col).cast("tinyint"),
        *(
            (_numeric_feature(name) / scale).alias(name)
            for name, scale in zip(features.numeric, scales, strict=True)
        ),
        *(F.col(name).cast("bigint") for name in factors),
    )
    row_count = clicks + non_clicks
    cores = df.sparkSession.sparkContext.defaultParallelism
    block_count = math.ceil(
        max(min(cores, row_count / MIN_ROWS_PER_BLOCK), row_count / MAX_ROWS_PER_BLOCK)
    )
    # Partition by the highest-cardinality factor so each of its levels is sent only once per pass. Hot keys are salted.
    partition_key = (
        factors[cardinalities.index(max(cardinalities))]
        if factors
        else features.numeric[0]
    )
    salted_df = with_salt(
        scaled_df,
        partition_key,
        find_hot_keys(scaled_df, [partition_key]),
        scaled_df.columns,
    )
    blocks_df = salted_df.repartition(block_count, partition_key, "_piece").drop(
        "_piece"
    )

    slope_ridges = [2 * penalty / scale / scale for scale in scales]
    (intercept, *slopes), effects_df = fit_sharded(
        blocks_df, block_count, log_odds, slope_ridges, 2.0 * penalty
    )
    feature = F.get(F.lit(factors).cast("array<string>"), "factor_no").alias("feature")
    return PersonalModel(
        intercept,
        {
            name: slope / scale
            for name, slope, scale in zip(features.numeric, slopes, scales, strict=True)
        },
        factors,
        effects_df.select(feature, level, "effect"),
    )


def _numeric_feature(name: str) -> Column:
    return fill_missing(F.col(name).cast("double"), 0)


def _factor_join_key(name: str) -> Column:
    """Wrap a factor's value in a struct to make a null-safe join key."""
    return F.struct(F.col(name).cast("bigint").alias("value"))


def _look_up(df: DataFrame, factors: list[str], effects_df: DataFrame) -> DataFrame:
    """Left-join the effect of each factor's value as column ``_<factor>``."""
    for factor in factors:
        lookup_df = (
            effects_df.where(F.col("feature") == factor)
            .select("level", "effect")
            .toDF("_level", f"_{factor}")
        )
        df = df.join(
            lookup_df, _factor_join_key(factor) == F.col("_level"), "left"
        ).drop("_level")
    return df
