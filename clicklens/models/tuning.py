"""Cross-validated hyperparameter tuning for a cost-sensitive tree, in as many passes as it takes to grow one tree."""

from collections import Counter
from collections.abc import Iterable, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from clicklens.models.splits import get_node_depth, iter_leaves
from clicklens.models.tree import (
    ClickTree,
    GrownTree,
    TreeSpec,
    LabelCounts,
    gini,
    grow_trees,
)
from clicklens.operators.sampling import DEFAULT_SEED, assign_fold

# The (training, held-out) label counts for each leaf that has held-out rows.
HoldoutResult = list[tuple[LabelCounts, LabelCounts]]


class Trial(NamedTuple):
    """A hyperparameter combination and its mean held-out metrics. A metric is None if undefined on every fold."""

    click_cost: float
    depth: int
    accuracy: float | None
    auc: float | None


class TuningResult(NamedTuple):
    """All trials, the best trial, and the tree refitted on all rows with its hyperparameters."""

    trials: list[Trial]
    chosen: Trial
    tree: ClickTree


def tune_cost_sensitive_tree(
    df: DataFrame,
    key_col: str,
    label_col: str,
    features: Sequence[str],
    *,
    click_costs: Sequence[float] = (1, 2, 3),
    depths: Sequence[int] = (2, 4, 6),
    folds: int = 3,
    choose_by: str = "accuracy",
    seed: int = DEFAULT_SEED,
) -> TuningResult:
    """Select the false-negative cost and the depth by a cross-validated metric, then refit on all rows.

    When clicks are rare, AUC separates candidates better than accuracy. Ties go to the shallower tree, then to the
    lower cost. A shallow tree is a truncation of a deeper one, so only the deepest is grown for each cost and fold, and
    each cost's refit is grown in the same passes. All folds share the bin edges computed on the full input.
    """
    if choose_by not in ("accuracy", "auc"):
        raise ValueError(f"Settings are chosen by accuracy or auc, not by {choose_by}")
    specs = [
        TreeSpec(cost, fold) for cost in click_costs for fold in (*range(folds), None)
    ]
    trees = grow_trees(
        df,
        label_col,
        features,
        specs,
        max(depths),
        gini,
        assign_fold(key_col, folds, seed),
        folds,
    )
    by_spec = dict(zip(specs, trees, strict=True))

    def evaluate_trial(click_cost: float, depth: int) -> Trial:
        results = [
            result
            for fold in range(folds)
            if (result := _evaluate_holdout(by_spec[click_cost, fold], depth))
        ]
        accuracy = _mean(_compute_accuracy(result, click_cost) for result in results)
        return Trial(click_cost, depth, accuracy, _mean(map(_compute_auc, results)))

    trials = [evaluate_trial(cost, depth) for cost in click_costs for depth in depths]
    best = min(
        trials,
        key=lambda trial: (
            -(getattr(trial, choose_by) or 0),
            trial.depth,
            trial.click_cost,
        ),
    )
    return TuningResult(
        trials,
        best,
        _truncate_tree(by_spec[TreeSpec(best.click_cost)].tree, best.depth),
    )


def _truncate_tree(tree: ClickTree, depth: int) -> ClickTree:
    return ClickTree(
        {
            node: split
            for node, split in tree.splits.items()
            if get_node_depth(node) < depth
        },
        {
            node: counts
            for node, counts in tree.tallies.items()
            if get_node_depth(node) <= depth
        },
    )


def _evaluate_holdout(grown: GrownTree, depth: int) -> HoldoutResult:
    """Truncate a tree to ``depth`` and return the training and held-out counts of each leaf with held-out rows."""
    leaves = iter_leaves(_truncate_tree(grown.tree, depth).splits)
    return [
        (grown.tree.tallies[leaf], grown.held_out[leaf])
        for leaf in leaves
        if grown.held_out[leaf].row_count
    ]


def _compute_accuracy(outcome: HoldoutResult, click_cost: float) -> float:
    correct_count = sum(
        (
            holdout.clicks
            if click_cost * train.clicks > train.non_clicks
            else holdout.non_clicks
        )
        for train, holdout in outcome
    )
    return correct_count / sum(holdout.row_count for _, holdout in outcome)


def _compute_auc(outcome: HoldoutResult) -> float | None:
    clicks, non_clicks = Counter(), Counter()
    for train, holdout in outcome:
        clicks[train.click_share] += holdout.clicks
        non_clicks[train.click_share] += holdout.non_clicks
    concordant_pairs = non_clicks_below = 0
    for score in sorted(clicks):
        concordant_pairs += clicks[score] * (non_clicks_below + non_clicks[score] / 2)
        non_clicks_below += non_clicks[score]
    total_pairs = clicks.total() * non_clicks.total()
    return concordant_pairs / total_pairs if total_pairs else None


def _mean(values: Iterable[float | None]) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None
