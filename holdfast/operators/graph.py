"""Connected components by random contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.skew import JoinKeyDistribution
from holdfast.sources.storage import materialize


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``degree`` and representative: the lowest-hash node among itself and its neighbours."""
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS node",
        f"""least(
            named_struct('draw', xxhash64({seed}, source), 'node', source),
            named_struct('draw', xxhash64({seed}, target), 'node', target)
        ) AS best""",
    )
    return endpoints.groupBy("node").agg(
        F.min("best")["node"].alias("component"), F.count("*").alias("degree")
    )


def _relabel(
    pairs: DataFrame, column: str, labels: DataFrame, degrees: JoinKeyDistribution
) -> DataFrame:
    """Replace the nodes in ``column`` of a two-column DataFrame with their labels, keeping unlabelled nodes."""
    (other_column,) = set(pairs.columns) - {column}
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled = degrees.join(
        pairs, label_lookup, column, spread_by=other_column, how="left"
    )
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_endpoints = [
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    ]
    return materialize(
        edges.filter("source != target").selectExpr(*ordered_endpoints).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected (``source``, ``target``) edges with a ``component``.

    The label is an arbitrary node in the component. Nodes with only self-loops are omitted.

    Each iteration merges every node into a randomly chosen neighbour, removing a constant fraction
    of the nodes, so even a long chain needs only O(log n) iterations over a shrinking graph. Skew
    from high-degree nodes is handled by partial aggregation and by salting every join by degree.
    """
    remaining_edges = _normalize_edges(edges)
    contractions = []
    while not contractions or not remaining_edges.isEmpty():
        mapping = materialize(
            _select_representatives(remaining_edges, seed=len(contractions))
        )
        degrees = JoinKeyDistribution.of(mapping, "node", "degree")
        contractions.append((mapping.drop("degree"), degrees))
        remaining_edges = _normalize_edges(
            _relabel(
                _relabel(remaining_edges, "source", mapping, degrees),
                "target",
                mapping,
                degrees,
            )
        )
    labels, _ = contractions.pop()
    for mapping, degrees in reversed(contractions):
        labels = _relabel(mapping, "component", labels, degrees)
    return labels
