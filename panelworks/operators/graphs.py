"""Graph traversal by iterative joins. Each step doubles the search depth or shrinks the graph, and is materialized."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.operators.skew import lookup_join
from panelworks.storage.scratch import materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `least`, its component's minimum node, omitting self-mappings.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count or collects adjacency lists.
    """
    oriented_df = input_edges_df.select(
        F.greatest(*input_edges_df.columns).alias("node"),
        F.least(*input_edges_df.columns).alias("least"),
    )
    edges_df = materialize(
        oriented_df.filter(F.col("node") != F.col("least")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("least")).toDF("least", "onward")
    )
    joined_df = lookup_join(edges_df, min_neighbours_df, ["least"], "left")
    return joined_df.select("node", F.coalesce("onward", "least").alias("least"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("least").alias("lowest"))
    source_node = F.when(F.col("least") == F.col("lowest"), F.col("node")).otherwise(
        F.col("least")
    )
    return (
        lookup_join(edges_df, min_neighbours_df, ["node"])
        .select(source_node, "lowest")
        .toDF("node", "least")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("least", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()


def find_ancestors(start_nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Pair each start `node` with itself and every `ancestor`, without duplicates even if the graph has cycles.

    `edges_df` has one `node, parent` row for each node that has a parent.
    """
    ancestors_df = materialize(
        start_nodes_df.select("node", F.col("node").alias("ancestor")).distinct()
    )
    jumps_df = edges_df.select(
        F.col("node").alias("ancestor"), F.col("parent").alias("target")
    )
    pair_count = ancestors_df.count()
    while True:
        # Pointer jumping: given all ancestors fewer than n edges away, an n-edge jump finds those fewer than 2n away.
        next_ancestors_df = lookup_join(ancestors_df, jumps_df, ["ancestor"]).select(
            "node", F.col("target").alias("ancestor")
        )
        ancestors_df = materialize(
            ancestors_df.unionByName(next_ancestors_df).distinct()
        )
        pair_count, prev_pair_count = ancestors_df.count(), pair_count
        if pair_count == prev_pair_count:
            return ancestors_df
        doubled_jumps_df = lookup_join(
            jumps_df, jumps_df.toDF("target", "beyond"), ["target"]
        )
        jumps_df = materialize(
            doubled_jumps_df.select("ancestor", F.col("beyond").alias("target"))
        )


def resolve_roots(nodes_df: DataFrame, scope: str) -> DataFrame:
    """Resolve each node's root by following its parents, within each value of the `scope` column.

    `nodes_df` has `node`, `parent` (null for a root) and `weight`. Nodes that reach a root are returned with
    that `root`, their `depth`, and `weight` set to the product of the weights along the path. Nodes whose
    path leads to a missing parent or a cycle are dropped. Other columns are preserved.
    """
    is_resolved = F.isnull("parent")
    state_df = materialize(
        nodes_df.withColumns(
            {
                "root": F.when(is_resolved, F.col("node")),
                "depth": F.when(is_resolved, 0).otherwise(1),
            }
        )
    )
    resolved_count = state_df.filter(is_resolved).count()
    prev_resolved_count = 0
    # If any unresolved node can reach a root, the next iteration resolves at least one more.
    while resolved_count > prev_resolved_count:
        parents_df = state_df.select(
            scope,
            F.col("node").alias("parent"),
            F.struct("parent", "root", "depth", "weight").alias("above"),
        )
        updated_df = lookup_join(
            state_df.filter(~is_resolved), parents_df, [scope, "parent"]
        ).withColumns(
            {
                "parent": F.col("above.parent"),
                "root": F.col("above.root"),
                "depth": F.col("above.depth") + F.col("depth"),
                "weight": F.col("above.weight") * F.col("weight"),
            }
        )
        state_df = materialize(
            state_df.filter(is_resolved).unionByName(updated_df.drop("above"))
        )
        resolved_count, prev_resolved_count = (
            state_df.filter(is_resolved).count(),
            resolved_count,
        )
    return state_df.filter(is_resolved).drop("parent")
