"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from formcurve.functions.expressions import aliased_columns
from formcurve.llm.tasks import checkpoint_rows, scratch
from formcurve.operators.skew import with_group_aggregates


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. The number of iterations is logarithmic in the node count. Each step's
    edges are materialized to shared storage, and a node's edges are never collected in one task.
    """
    pairs = links.toDF("a", "b").filter("a <> b")
    with scratch() as materialize:
        edges = materialize(
            pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
        )
        while not _is_star_forest(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        return checkpoint_rows(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        *aliased_columns(unsettled="bool_or(points) AND count(*) > 1")
    )
    return node_status.filter("unsettled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_group_aggregates(
            symmetric_edges, ["centre"], "neighbour", smallest="min(neighbour)"
        )
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(smallest, centre) AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_aggregates(edges, ["node"], "root", smallest="min(root)")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )
