"""Deterministic stratified sampling and splitting.

Each row is hashed on the seed and its unique key, and the rows with the lowest hashes in each stratum are selected.
Once the hash thresholds are known, sampling is a plain filter, so it needs no shuffle, is reproducible after executor
loss and does not depend on the input's storage layout or partitioning.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.operators.ordering import find_values_at_ranks

DEFAULT_SEED = 1
TRAIN, VALIDATION = "train", "validation"

# Maps the input row count to the fraction to sample from each stratum.
FractionRule = Callable[[int], Fraction]


def sampling_hash(key: str, seed: int, salt: str) -> Column:
    """Return a uniform 64-bit hash of the key. Different salts give independent hashes; 64-bit keys never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def assign_fold(key: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row to a cross-validation fold, numbered from 0."""
    return F.pmod(sampling_hash(key, seed, "fold"), num_folds).cast("int")


def stratified_sample(
    df: DataFrame,
    key: str,
    stratum_col: str,
    *,
    share: float | Fraction | None = None,
    size: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the same fraction of each stratum, rounded up. Pass either ``share`` or a target ``size`` in rows."""
    if (share is None) == (size is None):
        raise ValueError("Give either a share or a size")
    rule = _fixed_fraction(share) if size is None else _fraction_for_size(size)
    (is_sampled,) = _build_sample_conditions(
        df, sampling_hash(key, seed, "sample"), stratum_col, [rule]
    )
    return df.where(is_sampled)


def stratified_split(
    df: DataFrame,
    key: str,
    stratum_col: str,
    train_share: float | Fraction,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: 'train' for ``train_share`` of each stratum, rounded up, and 'validation' otherwise."""
    (is_train,) = _build_sample_conditions(
        df,
        sampling_hash(key, seed, "split"),
        stratum_col,
        [_fixed_fraction(train_share)],
    )
    return df.withColumn("split", F.when(is_train, TRAIN).otherwise(VALIDATION))


def sample_balance(
    df: DataFrame, key: str, label: str, sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare the click-through rate of a :func:`stratified_sample` of each target size with that of the full input."""
    is_clicked = F.col(label) == 1
    conditions = _build_sample_conditions(
        df,
        sampling_hash(key, seed, "sample"),
        label,
        [_fraction_for_size(size) for size in sizes],
    )
    sample_stats = [
        F.struct(
            F.lit(size).cast("bigint").alias("target_rows"),
            F.count("*").alias("full_rows"),
            F.try_divide(F.count_if(is_clicked), F.count("*")).alias("full_ratio"),
            F.count_if(is_sampled).alias("sample_rows"),
            F.count_if(is_sampled & is_clicked).alias("sample_clicks"),
            F.try_divide(
                F.count_if(is_sampled & is_clicked), F.count_if(is_sampled)
            ).alias("sample_ratio"),
        )
        for size, is_sampled in zip(sizes, conditions, strict=True)
    ]
    return df.agg(F.array(*sample_stats).alias("samples")).select(F.inline("samples"))


def bernoulli_sample(
    df: DataFrame,
    key: str,
    stratum_col: str,
    probabilities: Mapping[Hashable, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each row with its stratum's probability, in one pass. Adding rows never affects existing selections."""
    uniform = F.shiftrightunsigned(sampling_hash(key, seed, "sample"), 11) / float(
        1 << 53
    )
    conditions = (
        F.col(stratum_col).eqNullSafe(stratum) & (uniform < prob)
        for stratum, prob in probabilities.items()
    )
    return df.where(reduce(or_, conditions, F.lit(False)))


def complement(df: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """Return the rows not in ``sample``. Rows are matched by key, so otherwise identical rows are retained."""
    return df.join(sample.select(key), key, "left_anti")


def sample_complement(
    df: DataFrame,
    key: str,
    stratum_col: str,
    share: float | Fraction,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the :func:`complement` of a :func:`stratified_sample` using a filter instead of an anti join."""
    (is_sampled,) = _build_sample_conditions(
        df, sampling_hash(key, seed, "sample"), stratum_col, [_fixed_fraction(share)]
    )
    return df.where(~is_sampled)


def _fixed_fraction(share: float | Fraction) -> FractionRule:
    # Parse from a string so that 0.1 is exactly 1/10 and floating-point error never rounds a sample size up.
    fraction = Fraction(str(share))
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, got {share}")
    return lambda row_count: fraction


def _fraction_for_size(size: int) -> FractionRule:
    if size < 0:
        raise ValueError(f"A sample size cannot be negative, got {size}")
    return lambda row_count: min(Fraction(size, row_count), Fraction(1))


def _build_sample_conditions(
    df: DataFrame, row_hash: Column, stratum_col: str, rules: Sequence[FractionRule]
) -> list[Column]:
    """Build one filter condition per rule that selects exactly its sample. All rules share the same input scans."""
    allocations: list[dict[Hashable, int]] = []

    def compute_cutoff_ranks(sizes: dict[Hashable, int]) -> set[tuple[Hashable, int]]:
        row_count = sum(sizes.values())
        allocations.extend(
            {
                stratum: math.ceil(rule(row_count) * size)
                for stratum, size in sizes.items()
            }
            for rule in rules
        )
        return {
            (stratum, count)
            for allocation in allocations
            for stratum, count in allocation.items()
            if count
        }

    hash_thresholds = find_values_at_ranks(
        df, row_hash, F.col(stratum_col), compute_cutoff_ranks
    )

    def build_condition(allocation: dict[Hashable, int]) -> Column:
        stratum_conditions = (
            F.col(stratum_col).eqNullSafe(stratum)
            & (row_hash <= hash_thresholds[stratum, count])
            for stratum, count in allocation.items()
            if count
        )
        return reduce(or_, stratum_conditions, F.lit(False))

    return [build_condition(allocation) for allocation in allocations]
