"""Spark aggregations for one Newton step of logistic regression.

Rows are first aggregated by model and factor levels. Indicator columns are constant within each combination, so only
the intercept and numeric features need sums, and no one-hot encoding is materialized. These partial sums are then
combined into the gradient and information matrix entries, and only those are collected to the driver.

The input, ``cells``, holds ``clicks`` and ``non_clicks`` aggregated by ``_group`` (the model key) and feature values.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.numbers import array_literal
from clicklens.operators.encoding import Features, unpivot_factors
from clicklens.storage import create_small_dataframe

# Sentinel term index: marks a gradient entry when used as the row, and the loss when used as both row and column.
NO_TERM = -1


class GroupSummary(NamedTuple):
    """Statistics for one model: label counts, numeric ranges and non-zero counts, and row counts per factor level."""

    name: int | None
    row_count: int
    clicks: int
    lows: list[float]
    highs: list[float]
    nonzero_rows: list[int]
    level_rows: dict[str, dict[int, int]]


class TrialCoefficients(NamedTuple):
    """Candidate coefficients, where log-odds = intercept + sum(slope * (feature - shift) / scale) + factor effects.

    For each factor, ``effects`` lists (level, term index, effect) for all but the reference (smallest) level.
    """

    group: int | None
    intercept: float
    slopes: list[float]
    shifts: list[float]
    scales: list[float]
    effects: list[list[tuple[int, int, float]]]


class LikelihoodSums(NamedTuple):
    """One model's negative log-likelihood, log-likelihood gradient and information matrix, in coordinate format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def describe_groups(cells: DataFrame, features: Features) -> list[GroupSummary]:
    """Return summary statistics for each group in ``cells``, with factor levels in ascending order."""
    row_count = F.col("clicks") + F.col("non_clicks")

    def count_nonzero(name: str) -> Column:
        return F.sum(F.when(F.col(name) != 0, row_count).otherwise(0))

    stats_df = cells.groupBy("_group").agg(
        F.sum(row_count),
        F.sum("clicks"),
        *(
            F.array(*map(agg_func, features.numeric))
            for agg_func in (F.min, F.max, count_nonzero)
        ),
    )
    groups = {
        row[0]: GroupSummary(*row, {name: {} for name in features.factors})
        for row in stats_df.collect()
    }
    if features.factors:
        unpivoted_df = unpivot_factors(
            cells, features.factors, keep=["_group", "clicks", "non_clicks"]
        )
        level_counts = (
            unpivoted_df.groupBy("level_value", "feature", "_group")
            .agg(F.sum(row_count))
            .collect()
        )
        for level, factor, name, count in sorted(
            level_counts, key=lambda row: row.level_value
        ):
            groups[name].level_rows[factor][level] = count
    return list(groups.values())


def compute_likelihood_sums(
    cells: DataFrame, features: Features, trials: Sequence[TrialCoefficients]
) -> list[LikelihoodSums]:
    """Compute the loss, gradient and information matrix for every trial in a single pass over ``cells``."""
    spark = cells.sparkSession
    df = _with_trial_coefficients(cells, trials)
    factor_terms = [f"_term{i}" for i in range(len(features.factors))]
    for i, name in enumerate(features.factors):
        effects = [
            (model_idx, *effect)
            for model_idx, trial in enumerate(trials)
            for effect in trial.effects[i]
        ]
        schema = f"_model int, `{name}` bigint, _term{i} int, _effect{i} double"
        table = create_small_dataframe(spark, effects, schema)
        if len(trials) == 1:
            # A single integer join key is much cheaper to look up than a composite key.
            df = df.join(table.drop("_model"), name, "left")
        else:
            df = df.join(table, ["_model", name], "left")
    scaled_exprs = [
        f"(`{name}` - _shifts[{i}]) / _scales[{i}] AS _x{i}"
        for i, name in enumerate(features.numeric)
    ]
    logit_terms = [f"_slopes[{i}] * _x{i}" for i in range(len(scaled_exprs))]
    logit_terms += [f"coalesce(_effect{i}, 0)" for i in range(len(factor_terms))]

    # Use the odds of the less likely label throughout. They lie in [0, 1], which avoids overflow and cancellation.
    loss = "(clicks + non_clicks) * log1p(_odds) + abs(_log_odds) * if(_log_odds > 0, non_clicks, clicks)"
    residual = "if(_log_odds > 0, clicks * _odds - non_clicks, clicks - non_clicks * _odds) / (1 + _odds)"
    weight = "(clicks + non_clicks) * _odds / ((1 + _odds) * (1 + _odds))"
    terms = [
        (0, "1"),
        *((i + 1, f"_x{i}") for i in range(len(scaled_exprs))),
        *((term, "1") for term in factor_terms),
    ]
    entries = [
        f"{NO_TERM}, {NO_TERM}, sum({loss})",
        *(f"{NO_TERM}, {term}, sum(_residual * {x})" for term, x in terms),
        *(
            f"{row}, {column}, sum(_weight * {min(x, y)} * {max(x, y)})"
            for (row, x), (column, y) in combinations_with_replacement(terms, 2)
        ),
    ]
    totals_df = (
        df.selectExpr("*", *scaled_exprs)
        .selectExpr(
            "*",
            f"{' + '.join(['_intercept[0]', *logit_terms])} AS _log_odds",
            "exp(-abs(_log_odds)) AS _odds",
        )
        .selectExpr("*", f"{residual} AS _residual", f"{weight} AS _weight")
        .groupBy("_model", *factor_terms)
        .agg(
            F.expr(
                f"stack({len(entries)}, {', '.join(entries)}) AS (rows, columns, values)"
            )
        )
    )
    if factor_terms:
        totals_df = totals_df.groupBy("_model", "rows", "columns").agg(
            F.sum("values").alias("values")
        )
    table = totals_df.toArrow().drop_null().sort_by("_model")
    offsets = np.searchsorted(table["_model"].to_numpy(), np.arange(1, len(trials)))
    return list(
        map(
            LikelihoodSums,
            *(
                np.split(table[name].to_numpy(), offsets)
                for name in LikelihoodSums._fields
            ),
        )
    )


def _with_trial_coefficients(
    cells: DataFrame, trials: Sequence[TrialCoefficients]
) -> DataFrame:
    """Filter ``cells`` to the trials' groups and add each trial's index and dense coefficients."""
    names = ("_intercept", "_slopes", "_shifts", "_scales")
    arrays = [
        ([trial.intercept], trial.slopes, trial.shifts, trial.scales)
        for trial in trials
    ]
    if len(trials) == 1:
        # Wrapping the literals in a generator prevents constant folding, so all passes reuse the same generated code.
        literals = [
            array_literal(values).alias(name)
            for name, values in zip(names, arrays[0], strict=True)
        ]
        group_df = cells.where(F.col("_group").eqNullSafe(trials[0].group))
        return group_df.select(
            "*", F.inline(F.array(F.struct(F.lit(0).alias("_model"), *literals)))
        )
    schema = f"_model int, _model_group bigint, {', '.join(f'{name} array<double>' for name in names)}"
    model_rows = [
        (model_idx, trial.group, *arrays[model_idx])
        for model_idx, trial in enumerate(trials)
    ]
    return cells.join(
        create_small_dataframe(cells.sparkSession, model_rows, schema),
        F.expr("_group <=> _model_group"),
    )
