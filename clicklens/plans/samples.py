"""Stratified samples and splits that preserve the click ratio of the labelled contextual impressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import sampling
from clicklens.operators.sampling import DEFAULT_SEED
from clicklens.plans.features import KEY, LABEL
from clicklens.plans.inputs import labelled_impressions
from clicklens.sources.tables import Tables

DEFAULT_SHARE = 0.1


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_impressions(Tables(spark, data_dir)).select(
        KEY, "position", "hist_ctr", LABEL
    )


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw an exact label-stratified sample of fraction ``share`` or about ``size`` rows (10% by default)."""
    if share is None and size is None:
        share = DEFAULT_SHARE
    return sampling.stratified_sample(
        _rows(spark, data_dir), KEY, LABEL, share=share, size=size, seed=seed
    )


def holdout_complement(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = DEFAULT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the impressions not selected by :func:`stratified_sample`, for use as a holdout set."""
    return sampling.sample_complement(_rows(spark, data_dir), KEY, LABEL, share, seed)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each impression to 'train' or 'validation', with the same click ratio in both splits."""
    return sampling.stratified_split(
        _rows(spark, data_dir).select(KEY, LABEL), KEY, LABEL, train_share, seed
    )


def sample_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (10_000, 500_000, 1_000_000),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a stratified sample of each size and compare its click ratio with that of the full dataset."""
    return sampling.sample_balance(_rows(spark, data_dir), KEY, LABEL, sizes, seed)


def approx_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    click_chance: float = DEFAULT_SHARE,
    non_click_chance: float = DEFAULT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a single-pass Bernoulli sample with per-label probabilities. The sample stays stable as the log grows."""
    return sampling.bernoulli_sample(
        _rows(spark, data_dir), KEY, LABEL, {1: click_chance, 0: non_click_chance}, seed
    )
