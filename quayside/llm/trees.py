"""MLlib tree ensembles flattened into arrays for scoring without a shuffle.

Scoring nested values, such as a page's nodes or a text's candidates, with ``model.transform`` would require
exploding them and then shuffling to regroup them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.constants import constant_array

_DEBUG_LINE_PATTERN = re.compile(
    r"^ *(?:(Tree) \d+|If \(feature (\d+) <= (\S+)\)|(Else) |Predict: (\S+))",
    re.MULTILINE,
)


@dataclass(frozen=True)
class TreeEnsemble:
    """Tree nodes as parallel arrays. Leaves point to themselves, so ``depth`` steps from a root always end at a leaf."""

    depth: int
    roots: list[int]
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    value: list[float]

    @classmethod
    def of(
        cls, model: GBTClassificationModel | RandomForestClassificationModel
    ) -> TreeEnsemble:
        """Parse a model with continuous features. Each leaf's value is its prediction times its tree's weight."""
        ensemble = cls(model.getMaxDepth(), [], [], [], [], [], [])
        weights, parent_stack = model.treeWeights, []
        for (
            tree_header,
            feature,
            threshold,
            else_branch,
            prediction,
        ) in _DEBUG_LINE_PATTERN.findall(model.toDebugString):
            node = len(ensemble.value)
            if tree_header:
                ensemble.roots.append(node)
            elif else_branch:
                ensemble.right[parent_stack.pop()] = node
            else:
                ensemble.feature.append(int(feature or 0))
                ensemble.threshold.append(float(threshold or 0))
                ensemble.left.append(node + 1 if feature else node)
                ensemble.right.append(node)
                ensemble.value.append(
                    float(prediction or 0) * weights[len(ensemble.roots) - 1]
                )
                if feature:
                    parent_stack.append(node)
        return ensemble

    def total(self, features: np.ndarray) -> np.ndarray:
        """Score each row of a feature matrix by summing its leaf values across all trees."""
        feature = np.array(self.feature)
        threshold = np.array(self.threshold)
        value = np.array(self.value)
        children = np.column_stack([self.left, self.right]).ravel()
        flat = features.ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        scores = np.zeros(len(features))
        for root in self.roots:
            nodes = np.full(len(features), root)
            for _ in range(self.depth):
                nodes = children.take(
                    2 * nodes
                    + (
                        flat.take(row_starts + feature.take(nodes))
                        > threshold.take(nodes)
                    )
                )
            scores += value.take(nodes)
        return scores

    def total_column(self, features: Column) -> Column:
        """Compute ``total`` for an array column, using an expression whose size does not grow with the ensemble."""
        roots, feature, left, right = (
            constant_array(values, "int")
            for values in (self.roots, self.feature, self.left, self.right)
        )
        threshold = constant_array(self.threshold, "double")
        value = constant_array(self.value, "double")
        levels = constant_array(range(self.depth), "int")

        def score_row(row: Column) -> Column:
            def get_child(node: Column, _: Column) -> Column:
                return F.when(
                    row[feature[node]] <= threshold[node], left[node]
                ).otherwise(right[node])

            return F.aggregate(
                roots,
                F.lit(0.0),
                lambda acc, root: acc + value[F.aggregate(levels, root, get_child)],
            )

        # Bind the features to a lambda argument so they are evaluated once instead of at every tree level.
        return F.transform(F.array(features), score_row)[0]
