"""Resolve the root and depth of each node in a child-to-parent edge list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staycast.operators.keys import union_all
from staycast.sources.storage import materialize_and_count


def find_roots(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return ``node_col``, ``root`` and ``depth`` for each node that reaches a root, omitting those that reach a cycle.

    A root has a null or unknown parent. Uses pointer jumping: each iteration points every unresolved node at its
    ancestor's ancestor, so depth d takes about log2(d) iterations, and only unresolved nodes are rewritten. If an
    iteration resolves nothing, all remaining nodes lead into cycles.
    """
    edges = df.select(col(node_col).alias("node"), col(parent_col).alias("parent"))
    known_nodes = edges.selectExpr("node AS parent", "true AS has_parent")
    initial_df = edges.join(known_nodes, "parent", "left").selectExpr(
        "node",
        "IF(has_parent, parent, node) AS ancestor",
        "IF(has_parent, 1L, 0L) AS depth",
        "has_parent IS NULL AS resolved",
    )
    current_df, unresolved_count = materialize_and_count(initial_df, "NOT resolved")
    resolved_dfs, previous_count = [], None
    while unresolved_count and unresolved_count != previous_count:
        ancestors = union_all([current_df, *resolved_dfs]).toDF(
            "ancestor", "next_ancestor", "further", "reaches_root"
        )
        next_df = (
            current_df.filter("NOT resolved")
            .join(ancestors, "ancestor")
            .selectExpr(
                "node",
                "next_ancestor AS ancestor",
                "depth + further AS depth",
                "reaches_root AS resolved",
            )
        )
        resolved_dfs.append(current_df.filter("resolved"))
        previous_count = unresolved_count
        current_df, unresolved_count = materialize_and_count(next_df, "NOT resolved")
    return (
        union_all([current_df.filter("resolved"), *resolved_dfs])
        .drop("resolved")
        .toDF(node_col, "root", "depth")
    )
