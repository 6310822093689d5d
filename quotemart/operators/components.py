"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from quotemart.operators.joins import star_join
from quotemart.scratch import frees_scratch, materialize


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    neighbours_df = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    sort_key = "named_struct('hash', xxhash64({seed}, {node}), 'node', {node})".format
    min_key_sql = f"least(min({sort_key(seed=seed, node='other')}), {sort_key(seed=seed, node='node')})"
    return neighbours_df.groupBy("node").agg(expr(f"{min_key_sql}.node AS component"))


def _relabel(df: DataFrame, labels_df: DataFrame, *columns: str) -> DataFrame:
    joined_df = star_join(
        df, {(column,): labels_df.toDF(column, f"new_{column}") for column in columns}
    )
    return joined_df.withColumns({c: coalesce(f"new_{c}", c) for c in columns}).select(
        *df.columns
    )


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (`a`, `b`) with a representative member of its `component`.

    Nodes with only self-loops are excluded. Each round contracts every node into its representative,
    which shrinks the graph by a constant factor on average regardless of topology, so a chain of
    n nodes takes about log n rounds. The labels are then propagated back through the rounds.
    """
    mappings = []
    edges = _normalise_edges(edges)
    while not edges.isEmpty():
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        edges = _normalise_edges(_relabel(edges, mappings[-1], "a", "b"))

    labels_df = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping_df in reversed(mappings):
        labels_df = materialize(_relabel(mapping_df, labels_df, "component"))
    return labels_df
