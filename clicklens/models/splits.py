"""Binary decision tree splits and their conversion to Spark expressions and readable SQL rules.

Nodes use binary heap numbering: the root is 1, and node n has left child 2n and right child 2n + 1.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT = 1


class Split(NamedTuple):
    """A numeric split. Values at or below the threshold go left, as do nulls if ``nulls_left`` is set."""

    feature: str
    threshold: float
    nulls_left: bool = False


class LevelSplit(NamedTuple):
    """A categorical split. The listed levels go to one child and all other levels to the other."""

    feature: str
    levels: Sequence[int]
    listed_left: bool


def get_node_depth(node: int) -> int:
    """Return the number of splits between the root and a node."""
    return node.bit_length() - 1


def iter_leaves(
    splits: Mapping[int, Split | LevelSplit], node: int = ROOT
) -> Iterator[int]:
    """Yield the leaf ids from left to right."""
    if node in splits:
        yield from iter_leaves(splits, 2 * node)
        yield from iter_leaves(splits, 2 * node + 1)
    else:
        yield node


def build_leaf_value_expr(
    splits: Mapping[int, Split], get_leaf_value: Callable[[int], float]
) -> Column:
    """Build an expression that traverses the tree and returns the value of each row's leaf."""

    def node_to_sql(node: int) -> str:
        if node not in splits:
            return _to_sql_literal(get_leaf_value(node))
        feature, threshold, nulls_left = splits[node]
        left_condition = f"coalesce(`{feature}` <= double('{threshold}'), {nulls_left})"
        return f"if({left_condition}, {node_to_sql(2 * node)}, {node_to_sql(2 * node + 1)})"

    return F.expr(node_to_sql(ROOT))


def leaf_rule(
    splits: Mapping[int, Split | LevelSplit], leaf: int, with_nulls: bool = False
) -> str:
    """Build a SQL predicate matching exactly the rows that reach a leaf, with one range per numeric feature.

    Without ``with_nulls`` the rule is shorter, but is valid only for rows whose features are not null.
    """
    ranges: dict[str, tuple[float, float, bool]] = {}
    level_rules = []
    for node in (leaf >> height for height in reversed(range(get_node_depth(leaf)))):
        split, is_left = splits[node // 2], node % 2 == 0
        if isinstance(split, LevelSplit):
            op = "IN" if is_left == split.listed_left else "NOT IN"
            level_rules.append(
                f"{split.feature} {op} ({', '.join(map(str, split.levels))})"
            )
            continue
        lower, upper, include_nulls = ranges.get(
            split.feature, (-math.inf, math.inf, with_nulls)
        )
        bounds = (
            (lower, min(upper, split.threshold))
            if is_left
            else (max(lower, split.threshold), upper)
        )
        ranges[split.feature] = (*bounds, include_nulls and is_left == split.nulls_left)
    return (
        " AND ".join(
            [
                *(_build_range_rule(feature, *ranges[feature]) for feature in ranges),
                *level_rules,
            ]
        )
        or "TRUE"
    )


def _build_range_rule(
    feature: str, lower: float, upper: float, include_nulls: bool
) -> str:
    if lower == math.inf:
        return f"{feature} IS NULL"
    bounds = {">": lower, "<=": upper}
    conditions = [
        f"{feature} {op} {_to_sql_literal(bound)}"
        for op, bound in bounds.items()
        if math.isfinite(bound)
    ]
    rule = " AND ".join(conditions) or f"{feature} IS NOT NULL"
    return f"({rule} OR {feature} IS NULL)" if include_nulls else rule


def _to_sql_literal(value: float) -> str:
    """Format a number for SQL. Non-integers get an exponent so they parse as the exact double, not as a decimal."""
    if value == int(value) and abs(value) < 2**53:
        return str(int(value))
    return repr(value) if "e" in repr(value) else f"{value!r}e0"
