"""Brute-force reference implementations used to verify the distributed statistics."""

import numpy as np
import pandas as pd


def auc(labels, scores) -> float:
    """Return the fraction of (click, non-click) pairs in which the click scores higher, counting ties as half."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    return float(
        np.mean(
            [
                ((score > negatives) + (score == negatives) / 2).mean()
                for score in scores[labels == 1]
            ]
        )
    )


def log_loss(labels, scores) -> float:
    clipped = np.clip(scores, 1e-15, 1 - 1e-15)
    return float(
        -np.mean(np.log(np.where(np.asarray(labels) == 1, clipped, 1 - clipped)))
    )


def best_single_split_log_loss(labels, values) -> float:
    """Return the log loss of the best decision stump on one feature, with each leaf predicting its own click rate."""
    groups = (
        pd.Series(np.asarray(labels))
        .groupby(np.nan_to_num(np.asarray(values), nan=-1))
        .agg(["sum", "size"])
    )
    clicks = groups["sum"].cumsum().to_numpy()
    counts = groups["size"].cumsum().to_numpy()

    def loss(clicks, counts):
        rate = np.clip(clicks / np.maximum(counts, 1), 1e-15, 1 - 1e-15)
        return -clicks * np.log(rate) - (counts - clicks) * np.log(1 - rate)

    return float(
        (loss(clicks, counts) + loss(clicks[-1] - clicks, counts[-1] - counts)).min()
        / counts[-1]
    )


def build_design_matrix(df: pd.DataFrame, numeric_columns, factors=()) -> pd.DataFrame:
    """Build a dense design matrix with an intercept, dropping each factor's smallest level as the reference."""
    columns = {"(Intercept)": 1.0, **{name: df[name] for name in numeric_columns}}
    for name in factors:
        columns |= {
            f"{name}={level}": df[name] == level for level in sorted(set(df[name]))[1:]
        }
    return pd.DataFrame(columns).astype(float)


def probability(matrix, coefficients) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(matrix) @ np.asarray(coefficients)))


def deviance(matrix, labels, coefficients) -> float:
    log_odds = np.asarray(matrix) @ np.asarray(coefficients)
    return float(
        2
        * np.logaddexp(0, np.where(np.asarray(labels) == 1, -log_odds, log_odds)).sum()
    )


def logistic(matrix, labels, iterations: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Return coefficients and standard errors after a fixed, generous number of Newton iterations with step halving."""
    matrix = np.asarray(matrix)
    labels = np.asarray(labels)
    coefficients = np.zeros(matrix.shape[1])
    for _ in range(iterations):
        fitted = probability(matrix, coefficients)
        information = matrix.T @ (matrix * (fitted * (1 - fitted))[:, None])
        scale = np.outer(*[np.sqrt(np.diag(information)) + 1e-150] * 2)
        covariance = (
            np.linalg.pinv(information / scale, rcond=1e-13, hermitian=True) / scale
        )
        step = covariance @ matrix.T @ (labels - fitted)
        previous_deviance = deviance(matrix, labels, coefficients)
        while deviance(matrix, labels, coefficients + step) > previous_deviance + 1e-9:
            step /= 2
        coefficients += step
    return coefficients, np.sqrt(np.diag(covariance))


def assert_stable_clusters(df: pd.DataFrame, value_column: str) -> None:
    """Assert that cluster ids ascend from 1 by centre, centres are cluster means, and no value has a nearer centre."""
    means = df.groupby("cluster_id")[value_column].mean()
    assert list(means.index) == list(range(1, len(means) + 1))
    assert means.is_monotonic_increasing
    np.testing.assert_allclose(df["centre"], means[df["cluster_id"]])
    for centre in means:
        assert (
            abs(df[value_column] - df["centre"])
            <= abs(df[value_column] - centre) + 1e-9
        ).all()
