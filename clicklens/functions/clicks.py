"""Predicates, aggregations and loss functions for the impression log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The object_type of an impression in a contextual slot (1 = regular ad, 2 = highlighted ad).
CONTEXTUAL_OBJECT_TYPE = 3

# Scores are clipped to [epsilon, 1 - epsilon] to avoid log(0).
PROBABILITY_EPSILON = 1e-15


def is_contextual_impression() -> Column:
    """Check whether the impression is flagged as contextual. This can disagree with the ad's own flag."""
    return F.col("object_type") == CONTEXTUAL_OBJECT_TYPE


def is_contextual_ad() -> Column:
    """Check whether the ad is flagged as contextual."""
    return F.col("is_context") == 1


def is_clicked() -> Column:
    """Check whether the impression was clicked."""
    return F.col("is_click") == 1


def is_labelled() -> Column:
    """Check whether the impression has a 0/1 click label."""
    return F.col("is_click").isin(0, 1)


def click_count_aggs(count_alias: str = "shown") -> list[Column]:
    """Return aggregations for the impression count (aliased to ``count_alias``) and the click count (``clicks``)."""
    return [F.count("*").alias(count_alias), F.count_if(is_clicked()).alias("clicks")]


def sum_columns(*col_names: str) -> list[Column]:
    """Return sum aggregations that keep their column names, for rolling up pre-aggregated counts."""
    return [F.sum(name).alias(name) for name in col_names]


def click_rate(count_col: str = "shown") -> Column:
    """Divide ``clicks`` by ``count_col``, returning null if the count is 0."""
    return F.try_divide("clicks", count_col)


def clip_probability(score: Column) -> Column:
    """Clip a score to lie strictly between 0 and 1, preserving nulls."""
    lower_bound = F.lit(PROBABILITY_EPSILON)
    upper_bound = F.lit(1 - PROBABILITY_EPSILON)
    return F.when(
        score.isNotNull(), F.greatest(lower_bound, F.least(score, upper_bound))
    )


def cross_entropy(label: Column, score: Column) -> Column:
    """Compute the per-row log loss of a clipped score against its 0/1 label, in nats."""
    clipped = clip_probability(score)
    return -F.log(F.when(label == 1, clipped).when(label == 0, 1 - clipped))
