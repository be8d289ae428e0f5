"""Random forests trained with Spark ML and compiled to a single SQL expression for inference."""

import re
from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train_forest_as_sql(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
) -> str:
    """Train a random forest and return SQL for the fraction of trees that predict true.

    The expression reads an array of doubles named `features`. `examples` must have that column and
    a boolean `label`.
    """
    training_df = examples.select(
        array_to_vector("features"), F.col("label").cast("double")
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    forest = classifier.fit(training_df.toDF("features", "label"))
    votes = (
        _branch_to_sql(iter(tree.toDebugString.splitlines()[1:]))
        for tree in forest.trees
    )
    return f"({' + '.join(votes)}) / {num_trees}"


def _branch_to_sql(lines: Iterator[str]) -> str:
    """Recursively convert a subtree from `toDebugString` output to SQL.

    A subtree is either `Predict: v`, or `If (test)`, a subtree, `Else (...)` and another subtree.
    """
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: ([01])\.0", line):
        return leaf[1]
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _branch_to_sql(lines)
    _ = next(lines)
    right_sql = _branch_to_sql(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
