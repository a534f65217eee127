"""Distributed connected components, computed without collecting the graph to the driver."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from tripweave.operators.skew import with_shuffle_hint, skew_join
from tripweave.session import checkpointed

ROWS_PER_TASK = 50_000


def checkpoint_and_count(
    df: DataFrame, predicate: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count the rows that match a SQL predicate.

    The graph shrinks with each iteration, so the result is coalesced based on its row count to avoid tiny tasks.
    """
    checkpointed_df = checkpointed(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    total_count, match_count = (
        checkpointed_df.coalesce(parallelism)
        .selectExpr("count(*)", f"count_if({predicate})")
        .first()
    )
    return (
        checkpointed_df.coalesce(
            max(math.ceil(total_count / ROWS_PER_TASK), parallelism)
        ),
        match_count,
    )


def _join_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    return skew_join(
        df, with_shuffle_hint(roots.toDF(node_col, "found_root")), [node_col], "left"
    )


def relabel_nodes(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node with its root from the (node, root) table `roots`, leaving unmatched nodes unchanged."""
    return (
        _join_roots(df, node_col, roots)
        .withColumn(node_col, coalesce("found_root", node_col))
        .select(df.columns)
    )


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Resolve (node, parent) rows to (`node`, `root`) by pointer jumping, which halves path lengths each iteration."""
    parents, updated_count = checkpoint_and_count(parents.toDF("node", "root"))
    while updated_count:
        joined, updated_count = checkpoint_and_count(
            _join_roots(parents, "root", parents), "found_root IS NOT NULL"
        )
        parents = joined.selectExpr("node", "coalesce(found_root, root) AS root")
    return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the minimum node in its component.

    Each iteration links every node to its minimum neighbour, if smaller than itself, and contracts the resulting
    trees. This at least halves the node count every two iterations and never materializes an adjacency list.
    """
    edges, edge_count = checkpoint_and_count(
        edges.toDF("left", "right").filter("left != right")
    )
    roots = None
    while edge_count:
        new_roots = find_forest_roots(
            edges.groupBy(greatest("left", "right")).agg(F.min(least("left", "right")))
        )
        roots = (
            new_roots
            if roots is None
            else checkpoint_and_count(
                relabel_nodes(roots, "root", new_roots).union(new_roots)
            )[0]
        )
        edges, edge_count = checkpoint_and_count(
            relabel_nodes(
                relabel_nodes(edges, "left", new_roots), "right", new_roots
            ).filter("left != right")
        )
    return edges.toDF("node", "root") if roots is None else roots
