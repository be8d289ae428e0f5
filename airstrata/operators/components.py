"""Compute the connected components of a graph from its edge list.

Randomised contraction is applied until no edges remain (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020), which takes a logarithmic number of
iterations even on long chains. Each seed is used for two iterations, enough to contract any star.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.operators.joins import adaptive_skew_join
from airstrata.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` linked to another by an edge (`a`, `b`) with its `component`'s lowest id."""
    labels_df = component_labels(edges_df)
    return relabel(
        labels_df,
        "component",
        materialize(labels_df.groupBy("component").agg(F.min("node"))),
    )


def component_labels(edges_df: DataFrame) -> DataFrame:
    """Like `connected_components`, but label each component with an arbitrary member node."""
    edges_df = materialize(_normalize_edges(edges_df))
    contractions = []
    while not edges_df.isEmpty():
        parents_df = materialize(_choose_parents(edges_df, seed=len(contractions) // 2))
        contractions.append(parents_df)
        edges_df = materialize(
            _normalize_edges(
                relabel(relabel(edges_df, "a", parents_df), "b", parents_df)
            )
        )

    labels_df = contractions.pop() if contractions else edges_df
    for parents_df in reversed(contractions):
        labels_df = materialize(relabel(parents_df, "parent", labels_df))
    return labels_df.toDF("node", "component")


def relabel(df: DataFrame, id_col: str, mapping_df: DataFrame) -> DataFrame:
    """Remap `id_col` using a materialised (old id, new id) mapping. Unmapped ids are unchanged."""
    joined_df = adaptive_skew_join(
        df, mapping_df.toDF(id_col, "new_id"), [id_col], "left"
    )
    return joined_df.withColumn(id_col, F.coalesce("new_id", id_col)).select(df.columns)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_parents(edges_df: DataFrame, seed: int) -> DataFrame:
    """Set each node's parent to the node with the lowest hash among itself and its neighbours."""
    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
    )
    parent = F.min_by("choice", F.xxhash64(F.lit(seed), "choice"))
    return candidates_df.groupBy("node").agg(parent.alias("parent"))
