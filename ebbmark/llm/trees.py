"""Decision trees and random forests, trained with Spark ML and evaluated with Spark SQL functions.

As a column expression, a model can score array elements in place, so the blocks of a page or the candidates of a
document don't have to be exploded, shuffled and regrouped.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    from_json,
    lit,
    transform,
    when,
)

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_TREES_SCHEMA = "array<array<struct<feature: int, value: double, low: int, high: int>>>"


class Node(NamedTuple):
    """A tree node that branches to index ``low`` if the feature is at most ``value``, otherwise to ``high``.

    A leaf points to itself, and its ``value`` is the fraction of its training examples that are positive.
    """

    feature: int
    value: float
    low: int
    high: int


@dataclass(frozen=True)
class Forest:
    features: list[str]
    trees: list[list[Node]]
    depth: int

    def probability(self, features: Column) -> Column:
        """Average the tree predictions for a feature struct. The trees are one literal to keep the query plan small."""
        trees = from_json(
            lit(json.dumps([[node._asdict() for node in tree] for tree in self.trees])),
            _TREES_SCHEMA,
        )

        def predict_tree(tree: Column, vector: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return tree[
                    when(
                        vector[node["feature"]] <= node["value"], node["low"]
                    ).otherwise(node["high"])
                ]

            return aggregate(array_repeat(lit(0), self.depth), tree[0], descend)[
                "value"
            ]

        def predict_forest(vector: Column) -> Column:
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, vector)
            ) / len(self.trees)

        # Bind the feature vector to a lambda argument so it is evaluated once for all trees.
        return transform(
            array(_to_feature_array(features, self.features)), predict_forest
        )[0]


def fit_forest(
    examples: DataFrame, trees: int, depth: int, min_leaf: int = 2
) -> Forest:
    """Train a forest to predict the boolean ``label`` from the numeric fields of the ``features`` struct.

    A single tree uses all rows and features. With several, each uses a bootstrap sample and a random third of the
    features per split. On 0/1 labels, variance is equivalent to Gini impurity and leaf values are probabilities.
    """
    names = examples.schema["features"].dataType.names
    training_df = examples.where("label IS NOT NULL").select(
        array_to_vector(_to_feature_array(col("features"), names)).alias("features"),
        col("label").cast("double"),
    )
    if training_df.isEmpty():
        raise ValueError("there are no labelled examples to learn from")
    estimator = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=min_leaf,
        bootstrap=trees > 1,
        seed=1,
    )
    node_matches = _NODE_PATTERN.finditer(estimator.fit(training_df).toDebugString)
    return Forest(names, [_parse_tree(node_matches, 0) for _ in range(trees)], depth)


def _to_feature_array(features: Column, names: list[str]) -> Column:
    return array(*(features[name].cast("double") for name in names))


def _parse_tree(node_matches: Iterator[re.Match], root_index: int) -> list[Node]:
    """Parse the next subtree into a preorder node list. ``root_index`` is its root's position in the full tree."""
    feature, threshold, prediction = next(node_matches).groups()
    if prediction is not None:
        return [Node(0, float(prediction), root_index, root_index)]
    left = _parse_tree(node_matches, root_index + 1)
    right = _parse_tree(node_matches, root_index + 1 + len(left))
    return [
        Node(
            int(feature), float(threshold), root_index + 1, root_index + 1 + len(left)
        ),
        *left,
        *right,
    ]
