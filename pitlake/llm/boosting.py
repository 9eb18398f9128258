"""Gradient-boosted trees for binary classification, trained with DataFrame aggregates and scored as one SQL expression.

Examples are pre-aggregated once into counts per combination of binned features. Each tree level then takes one
aggregation over those counts, and only the gradient histograms (nodes x features x bins) are collected to the driver.
Splits and leaf values use the second-order logistic objective (Friedman, 2001; Chen and Guestrin, 2016).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake.scratch import materialize

_L2_PENALTY = 1.0
_MIN_GAIN = 1e-6

# Maps each feature to its sorted bins: (upper edge, gradient sum, Hessian sum).
Histograms = dict[str, list[tuple[float, float, float]]]


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node n routes a row to 2n if its feature is <= the threshold, else to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def leaf_sql(self) -> str:
        return self._sql(1, str)

    def value_sql(self) -> str:
        return self._sql(1, lambda node: f"{self.values[node]!r}D")

    def _sql(self, node: int, render_leaf: Callable[[int], str]) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold!r}D, {self._sql(2 * node, render_leaf)}, {self._sql(2 * node + 1, render_leaf)})"


@dataclass
class BoostedTrees:
    bias: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability. Feature columns must have the same names as in training."""
        margin_sql = " + ".join(
            [f"{self.bias!r}D", *(tree.value_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin_sql})))")


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    trees: int = 12,
    depth: int = 3,
    rate: float = 0.5,
    bins: int = 32,
) -> BoostedTrees:
    """Fit a model that predicts the boolean ``label`` from non-null numeric ``features``, without subsampling.

    With no examples, the model predicts 0.5.
    """
    train_df = materialize(
        examples.select("label", *(F.col(name).cast("double") for name in features))
    )
    quantile_levels = F.expr(
        f"array({', '.join(f'{step / bins}D' for step in range(1, bins))})"
    )
    quantiles = (F.percentile_approx(name, quantile_levels) for name in features)
    total, positives, *edges = train_df.agg(
        F.count("*"), F.count_if("label"), *quantiles
    ).first()
    model = BoostedTrees(math.log((positives + 0.5) / (total - positives + 0.5)))
    if positives in (0, total):
        return model

    grouped_by_bins = train_df.groupBy(*map(_bucketize_feature, features, edges))
    bin_counts_df = materialize(
        grouped_by_bins.agg(
            F.count("*").alias("_rows"), F.count_if("label").alias("_positives")
        )
    )
    for _ in range(trees):
        tree = _grow_tree(
            bin_counts_df.withColumn("_chance", model.probability()),
            features,
            depth,
            rate,
        )
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _bucketize_feature(feature: str, edges: Sequence[float]) -> Column:
    cases = " ".join(
        f"WHEN `{feature}` <= {edge!r}D THEN {edge!r}D" for edge in sorted(set(edges))
    )
    return F.expr(f"CASE {cases} ELSE double('inf') END").alias(feature)


def _grow_tree(
    bin_counts_df: DataFrame, features: Sequence[str], depth: int, rate: float
) -> Tree:
    tree = Tree()
    for _ in range(depth):
        splits = {
            node: _find_best_split(histograms)
            for node, histograms in _build_histograms(
                bin_counts_df, features, tree
            ).items()
        }
        if not any(splits.values()):
            break
        for node, split in splits.items():
            if split:
                feature, threshold, left_value, right_value = split
                tree.splits[node] = feature, threshold
                tree.values |= {
                    2 * node: rate * left_value,
                    2 * node + 1: rate * right_value,
                }
    return tree


def _build_histograms(
    bin_counts_df: DataFrame, features: Sequence[str], tree: Tree
) -> dict[int, Histograms]:
    gradients_df = bin_counts_df.selectExpr(
        f"{tree.leaf_sql()} AS node",
        "_positives - _rows * _chance AS gradient",
        "_rows * _chance * (1 - _chance) AS curvature",
        f"array({', '.join(f'`{name}`' for name in features)}) AS edges",
    ).selectExpr(
        "node", "gradient", "curvature", "posexplode(edges) AS (feature, edge)"
    )
    sums_df = gradients_df.groupBy("node", "feature", "edge").sum(
        "gradient", "curvature"
    )
    histograms: dict[int, Histograms] = defaultdict(lambda: defaultdict(list))
    for node, feature_index, *bin_stats in sorted(sums_df.coalesce(1).collect()):
        histograms[node][features[feature_index]].append(tuple(bin_stats))
    return histograms


def _find_best_split(histograms: Histograms) -> tuple[str, float, float, float] | None:
    """Return the feature and threshold with the highest gain, along with the optimal left and right leaf values."""
    best_split, best_gain = None, _MIN_GAIN
    for feature, bins in histograms.items():
        gradient = sum(row[1] for row in bins)
        hessian = sum(row[2] for row in bins)
        left_gradient = left_hessian = 0.0
        for edge, bin_gradient, bin_hessian in bins[:-1]:
            left_gradient = left_gradient + bin_gradient
            left_hessian = left_hessian + bin_hessian
            left_value = left_gradient / (left_hessian + _L2_PENALTY)
            right_value = (gradient - left_gradient) / (
                hessian - left_hessian + _L2_PENALTY
            )
            gain = (
                left_value * left_gradient
                + right_value * (gradient - left_gradient)
                - gradient**2 / (hessian + _L2_PENALTY)
            )
            # The tolerance stops floating-point error, which varies with partitioning, from breaking ties between splits.
            if gain > best_gain * (1 + 1e-9):
                best_split = (feature, edge, left_value, right_value)
                best_gain = gain
    return best_split
