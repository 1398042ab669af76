"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each iteration merges every node into the lowest-priority node within two hops and drops the edges inside the
new groups. Priorities are hashes, so even a chain of ascending ids shrinks to about a third per iteration. The
edge count never grows, finished components cost nothing in later iterations, and adjacency lists are never
collected: the edges of a high-degree node are salted by their other endpoint.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.operators.joins import salted_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``edges`` between nodes ``a`` and ``b``, return each ``node`` and its ``component`` (a member's id)."""
    edges, label_history = materialize(edges), []
    for iteration in count():
        labels = materialize(_two_hop_leaders(edges, iteration))
        label_history.append(labels)
        edges = materialize(_contract_edges(edges, labels))
        if edges.isEmpty():
            break

    # The last iterations are the smallest, so propagate the labels from the last back to the first.
    components = label_history.pop()
    for labels in reversed(label_history):
        final_labels = materialize(
            components.selectExpr("node AS component", "component AS final")
        )
        labelled = salted_lookup(labels, final_labels, ["component"], by="node")
        components = labelled.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _two_hop_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-priority node within two hops."""
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")

    def select_leaders(candidates: DataFrame, column: str) -> DataFrame:
        return candidates.groupBy("node").agg(
            F.expr(f"min_by({column}, xxhash64({seed}, {column})) AS component")
        )

    leader_or_self = f"if(xxhash64({seed}, node) < xxhash64({seed}, component), node, component) AS component"
    one_hop_leaders = materialize(
        select_leaders(neighbours, "neighbour").selectExpr(
            "node AS neighbour", leader_or_self
        )
    )
    return select_leaders(
        salted_lookup(neighbours, one_hop_leaders, ["neighbour"], by="node"),
        "component",
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label and return the distinct edges, excluding self-loops."""
    for end, other_end in (("a", "b"), ("b", "a")):
        edges = salted_lookup(
            edges,
            labels.selectExpr(f"node AS {end}", f"component AS new_{end}"),
            [end],
            by=other_end,
        )
    cross_group_edges = edges.filter("new_a <> new_b")
    return cross_group_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
