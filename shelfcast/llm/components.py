"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import Materializer
from shelfcast.operators.skew import lookup_join


def with_component(
    df: DataFrame, labels: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``, or to the node itself if unlabelled."""
    labelled = lookup_join(
        df, labels.select("node", "component").toDF(node_col, "_label"), [node_col]
    )
    return labelled.withColumn(output_col, F.coalesce("_label", node_col)).drop(
        "_label"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        edges = with_component(edges, labels, endpoint, endpoint)
    return edges.filter("one != other")


def _compress_paths(parents: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Point every node at its root by pointer jumping, which halves the depth per iteration."""
    while True:
        with_grandparents = checkpoint(
            with_component(parents, parents, "component", "next")
        )
        if with_grandparents.filter("next != component").isEmpty():
            return parents
        parents = with_grandparents.select("node", F.col("next").alias("component"))


def connected_components(
    edges: DataFrame, checkpoint: Materializer, labels: DataFrame | None = None
) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, the smallest node connected to it.

    ``edges`` has two node columns. Pass a previous result as ``labels`` to update it incrementally.

    Each iteration hooks every node onto its smallest neighbour, if smaller, and contracts each
    resulting tree to one node. Two iterations at least halve the number of nodes with an edge.
    """
    edges = edges.toDF("one", "other")
    if labels is not None:
        edges = _contract_edges(edges, labels)
    edges = checkpoint(edges.filter("one != other"))
    while not edges.isEmpty():
        parents = edges.groupBy(F.greatest("one", "other").alias("node")).agg(
            F.min(F.least("one", "other")).alias("component")
        )
        roots = _compress_paths(checkpoint(parents), checkpoint)
        if labels is None:
            labels = roots
        else:
            relabelled = with_component(labels, roots, "component", "component")
            labels = checkpoint(relabelled.unionByName(roots))
        edges = checkpoint(_contract_edges(edges, roots).distinct())
    return (
        edges.toDF("node", "component")
        if labels is None
        else labels.select("node", "component")
    )
