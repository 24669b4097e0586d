"""Unregularized logistic regression that fits a single model, or one per group, in a few shared passes over the data.

Rows with identical features are aggregated first. Each Newton step is then a single Spark aggregation for all models,
so groups of any size are distributed across all tasks, and only coefficients and their sums reach the driver.

MLlib fits one model at a time and does not report when no finite solution exists, e.g. for a rare level with no clicks.
"""

import logging
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.numbers import array_literal, finite_or_null, is_finite
from clicklens.models.likelihood import (
    NO_TERM,
    GroupSummary,
    LikelihoodSums,
    TrialCoefficients,
    describe_groups,
    compute_likelihood_sums,
)
from clicklens.models.newton import Evaluation, NewtonSearch
from clicklens.models.saving import load_parameters, save_parameters
from clicklens.operators.encoding import Features, encode_level
from clicklens.storage import cached, create_small_dataframe

logger = logging.getLogger(__name__)

INTERCEPT = "(Intercept)"
MAX_PASSES = 100


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients on the original feature scale. Reference (smallest) and unseen factor levels have effect 0."""

    intercept: float
    slopes: Mapping[str, float]
    levels: Mapping[str, Sequence[int]]
    effects: Mapping[str, Sequence[float]]

    def probability(self) -> Column:
        """Return the click probability, or null if any feature is null or non-finite."""
        log_odds = F.lit(self.intercept)
        for name, slope in self.slopes.items():
            log_odds += finite_or_null(F.col(name)) * slope
        for name, levels in self.levels.items():
            log_odds += F.get(
                array_literal([0.0, *self.effects[name]]),
                encode_level(F.col(name), levels),
            )
        return 1 / (1 + F.exp(-log_odds))

    def score(self, df: DataFrame, name: str = "score") -> DataFrame:
        """Add a click probability column, defaulting to 0 for rows that cannot be scored."""
        return df.withColumn(name, self.probability()).fillna(0.0, name)

    def estimates(self) -> dict[str, float]:
        """Return coefficients by term: the intercept, the numeric features, then ``<factor>=<level>``."""
        indicators = {
            f"{name}={level}": effect
            for name, levels in self.levels.items()
            for level, effect in zip(levels[1:], self.effects[name][1:], strict=True)
        }
        return {INTERCEPT: self.intercept, **self.slopes, **indicators}

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_parameters(spark, model_dir, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LogisticModel":
        return cls(**load_parameters(spark, model_dir))


def probability_by_model(models: Sequence[LogisticModel], model_idx: Column) -> Column:
    """Return each row's click probability from the model at zero-based ``model_idx``. Factors are not supported."""
    if any(model.levels for model in models):
        raise ValueError(
            "Only models with numeric features alone can be chosen row by row"
        )

    def select_coefficient(coefficients: Iterable[float]) -> Column:
        return F.get(array_literal(coefficients), model_idx)

    log_odds = select_coefficient(model.intercept for model in models)
    for name in models[0].slopes if models else ():
        log_odds += finite_or_null(F.col(name)) * select_coefficient(
            model.slopes[name] for model in models
        )
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model and its statistics. ``std_errors`` and ``nonzero_rows`` are in term order.

    ``is_unique`` is false if no unique finite solution exists. In that case the likelihood is within tolerance of its
    optimum, and unidentifiable terms have no standard error.
    """

    model: LogisticModel
    std_errors: Sequence[float | None]
    nonzero_rows: Sequence[int]
    row_count: int
    clicks: int
    deviance: float
    is_unique: bool

    @property
    def null_deviance(self) -> float:
        """The deviance of the intercept-only model."""
        label_counts = (self.clicks, self.row_count - self.clicks)
        return -2.0 * sum(
            count * math.log(count / self.row_count) for count in label_counts if count
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its Wald test, importance (absolute z value) and the model's deviances."""
        estimates = self.model.estimates()
        model_stats = (
            self.row_count,
            self.null_deviance,
            self.deviance,
            self.deviance + 2 * len(estimates),
        )
        rows = []
        for (term, estimate), std_error, nonzero in zip(
            estimates.items(), self.std_errors, self.nonzero_rows, strict=True
        ):
            z_value = p_value = importance = None
            if std_error:
                z_value = estimate / std_error
                p_value = math.erfc(abs(z_value) / math.sqrt(2))
                importance = None if term == INTERCEPT else abs(z_value)
            rows.append(
                (
                    term,
                    nonzero,
                    estimate,
                    std_error,
                    z_value,
                    p_value,
                    importance,
                    *model_stats,
                )
            )
        return create_small_dataframe(
            spark,
            rows,
            "term string, nonzero_rows bigint, estimate double, std_error double, z_value double, p_value double,"
            " importance double, row_count bigint, null_deviance double, residual_deviance double, aic double",
        )


def fit_logistic(df: DataFrame, label: str, features: Features) -> LogisticFit:
    """Fit one model on rows with a 0/1 label and no missing features. Return an all-zero model if there are none."""
    fits = fit_logistic_per_group(df, label, features, group=F.lit(0))
    if fits:
        return fits[0]
    term_count = 1 + len(features.numeric)
    model = LogisticModel(0.0, dict.fromkeys(features.numeric, 0.0), {}, {})
    return LogisticFit(
        model,
        [None] * term_count,
        [0] * term_count,
        row_count=0,
        clicks=0,
        deviance=0.0,
        is_unique=False,
    )


def fit_logistic_per_group(
    df: DataFrame,
    label: str,
    features: Features,
    group: Column,
    weight: Column | int = 1,
    group_to_models: Callable[[Column], Column] | None = None,
) -> dict[int | None, LogisticFit]:
    """Fit one model per value of the integer ``group`` column, including null. ``weight`` is a frequency weight.

    Training sets can overlap: ``group_to_models`` maps a group to an array of the models trained on it. Its rows are
    still cached only once. Raises ``RuntimeError`` if a fit does not converge.
    """
    valid_df = df.where(F.col(label).isin(0, 1))
    for name in features.names:
        valid_df = valid_df.where(is_finite(F.col(name)))
    aggregated_df = valid_df.groupBy(
        group.cast("bigint").alias("_group"), *features.names
    ).agg(
        F.sum(F.col(label) * weight).alias("clicks"),
        F.sum((1 - F.col(label)) * weight).alias("non_clicks"),
    )
    with cached(aggregated_df) as cells:
        if group_to_models:
            cells = cells.withColumn(
                "_group",
                F.explode(group_to_models(F.col("_group")).cast("array<bigint>")),
            )
        problems = [
            _Problem(features, summary) for summary in describe_groups(cells, features)
        ]
        _solve_problems(cells, features, problems)
    return {problem.group.name: problem.fit() for problem in problems}


def _solve_problems(
    cells: DataFrame, features: Features, problems: Sequence["_Problem"]
) -> None:
    passes = 0
    while problems := [problem for problem in problems if not problem.search.is_done]:
        if (passes := passes + 1) > MAX_PASSES:
            raise RuntimeError(
                f"Logistic regression did not converge in {MAX_PASSES} passes"
            )
        logger.info("Logistic pass %d for %d models", passes, len(problems))
        all_sums = compute_likelihood_sums(
            cells, features, [problem.trial() for problem in problems]
        )
        for problem, sums in zip(problems, all_sums, strict=True):
            problem.search.advance(problem.evaluation(sums))


class _Problem:
    """The optimization problem for one group, mapping between its features and the solver's terms.

    Terms are ordered as intercept, numeric features, then indicators, with the highest-cardinality factor last. Numeric
    features are shifted towards 0 and scaled to [-1, 1], which preserves precision in the sums and lets a single step
    tolerance apply to all terms.
    """

    def __init__(self, features: Features, group: GroupSummary):
        self.features, self.group = features, group
        low = np.array(group.lows, float)
        high = np.array(group.highs, float)
        self.shift = np.clip(0.0, low, high)
        self.scale = np.where(
            high > low, np.maximum(high - self.shift, self.shift - low), 1.0
        )

        self.numeric = slice(1, 1 + len(features.numeric))
        self.indicators = {}
        self.term_count = self.dense_count = self.numeric.stop
        for name in sorted(
            features.factors, key=lambda name: len(group.level_rows[name])
        ):
            self.dense_count, self.term_count = (
                self.term_count,
                self.term_count + len(group.level_rows[name]) - 1,
            )
            self.indicators[name] = range(self.dense_count, self.term_count)

        initial_coefficients = np.zeros(self.term_count)
        is_indicator = np.ones(self.term_count, bool)
        initial_coefficients[0] = math.log(
            (group.clicks + 0.5) / (group.row_count - group.clicks + 0.5)
        )
        is_indicator[self.numeric] = False
        self.search = NewtonSearch(initial_coefficients, is_indicator)

    def trial(self) -> TrialCoefficients:
        """Return the next candidate coefficients to evaluate."""
        trial = self.search.trial.tolist()
        effects = [
            [
                (level, term, trial[term])
                for level, term in zip(
                    list(levels)[1:], self.indicators[name], strict=True
                )
            ]
            for name, levels in self.group.level_rows.items()
        ]
        return TrialCoefficients(
            self.group.name,
            trial[0],
            trial[self.numeric],
            self.shift.tolist(),
            self.scale.tolist(),
            effects,
        )

    def evaluation(self, sums: LikelihoodSums) -> Evaluation:
        """Assemble the sums into the loss, gradient and information matrix for the solver."""
        (rows, columns), values = (
            np.sort([sums.rows, sums.columns], axis=0),
            sums.values,
        )
        # NO_TERM indexes an extra trailing row and column.
        matrix = np.zeros((self.dense_count + 1, self.term_count + 1))
        diagonal = np.zeros(self.term_count)
        is_dense = rows < self.dense_count
        matrix[rows[is_dense], columns[is_dense]], diagonal[rows[~is_dense]] = (
            values[is_dense],
            values[~is_dense],
        )
        information = matrix[:NO_TERM, :NO_TERM]
        information[:, : self.dense_count] += np.triu(
            information[:, : self.dense_count], 1
        ).T
        loss = float(matrix[NO_TERM, NO_TERM])
        gradient = matrix[NO_TERM, :NO_TERM]
        return Evaluation(loss, gradient, information, diagonal[self.dense_count :])

    def fit(self) -> LogisticFit:
        """Return the solver's result on the original feature scale."""
        group = self.group
        covariance = self.search.covariance
        estimates = self._unscaled(self.search.coefficients[:, None])[:, 0].tolist()
        variances = covariance.diagonal + np.square(
            self._unscaled(covariance.root)
        ).sum(axis=1)
        model = LogisticModel(
            intercept=estimates[0],
            slopes=dict(
                zip(self.features.numeric, estimates[self.numeric], strict=True)
            ),
            levels={name: list(levels) for name, levels in group.level_rows.items()},
            effects={
                name: [0.0, *(estimates[term] for term in self.indicators[name])]
                for name in group.level_rows
            },
        )
        terms, nonzero_rows = list(range(self.numeric.stop)), [
            group.row_count,
            *group.nonzero_rows,
        ]
        for name, level_counts in group.level_rows.items():
            terms += self.indicators[name]
            nonzero_rows += list(level_counts.values())[1:]
        return LogisticFit(
            model,
            std_errors=[
                math.sqrt(variance) if variance > 0 else None
                for variance in variances[terms]
            ],
            nonzero_rows=nonzero_rows,
            row_count=group.row_count,
            clicks=group.clicks,
            deviance=2 * self.search.evaluation.loss,
            is_unique=self.search.is_unique,
        )

    def _unscaled(self, vectors: np.ndarray) -> np.ndarray:
        """Convert column vectors of coefficients back to the original feature scale."""
        vectors = vectors.copy()
        vectors[self.numeric] /= self.scale[:, None]
        vectors[0] -= self.shift @ vectors[self.numeric]
        return vectors
