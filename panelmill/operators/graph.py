"""Connected components for graphs with long paths and high-degree nodes.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
The number of iterations is logarithmic in the number of nodes, regardless of the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelmill.operators.skew import skew_join
from panelmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by a member node.

    ``edges`` has two bigint columns; direction and duplicates are ignored. Each iteration merges every node into
    its leader and materializes the contracted graph, until no edges remain. Component labels are then propagated
    back through the leader mappings, from the last iteration to the first.
    """
    edges = _materialize_simple_graph(edges.toDF("node", "other"))
    leader_dfs = []
    while not edges.isEmpty():
        leaders_df = materialize(_elect_leaders(edges, seed=len(leader_dfs)), "leaders")
        leader_dfs.append(leaders_df)
        src_mapped_df = skew_join(edges, leaders_df, "node").selectExpr(
            "leader AS merged", "other"
        )
        contracted_df = skew_join(
            src_mapped_df,
            leaders_df.toDF("other", "leader"),
            "other",
            skewed_like=edges,
        )
        edges = _materialize_simple_graph(
            contracted_df.selectExpr("merged AS node", "leader AS other")
        )

    labels_df = (leader_dfs.pop() if leader_dfs else edges).toDF("node", "component")
    for leaders_df in reversed(leader_dfs):
        joined_df = skew_join(
            leaders_df, labels_df.toDF("leader", "component"), "leader", "left"
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component"),
            "components",
        )
    return labels_df


def _materialize_simple_graph(edges: DataFrame) -> DataFrame:
    undirected_df = edges.filter("node != other").selectExpr(
        "least(node, other)", "greatest(node, other)"
    )
    return materialize(undirected_df.toDF("node", "other").distinct(), "edges")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest seeded hash among itself and its neighbours."""
    candidate_expr = f"if(xxhash64({seed}, node) < xxhash64({seed}, other), node, other) AS candidate"
    candidates_df = edges.selectExpr(
        candidate_expr, "explode(array(node, other)) AS endpoint"
    )
    leader_agg = expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader")
    return candidates_df.groupBy(expr("endpoint AS node")).agg(leader_agg)
