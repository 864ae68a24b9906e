"""Distributed connected components, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step uses map-side
partial aggregation and a join that adaptive query execution can split when skewed, so nodes may
have any degree. The number of steps grows with the logarithm of a component's size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from panelmend.llm.frames import aggregate_by_key, checkpoint_and_cleanup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest reachable node.

    Roots themselves are omitted. Duplicate edges, self-loops and edges with a null are ignored.
    """
    valid_edges = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    oriented_cols = greatest("one", "other").alias("node"), least("one", "other").alias(
        "root"
    )
    edges = checkpoint_and_cleanup(valid_edges.select(*oriented_cols).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_cleanup(_small_star(_large_star(edges)))
    return edges


def with_roots(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the component ``root`` for ``node_col``, defaulting to the node itself."""
    joined = df.join(components.toDF(node_col, "root"), node_col, "left")
    return joined.withColumn("root", coalesce("root", node_col))


def with_representatives(df: DataFrame) -> DataFrame:
    """Add ``leader``, the document key with the lowest id among rows with the same ``root``."""
    sort_key = struct(col("key.doc_id").isNull(), "key")
    representatives = aggregate_by_key(
        df, ["root"], F.min(sort_key)["key"].alias("leader")
    )
    return df.join(representatives.drop("count"), "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = aggregate_by_key(edges, ["node"], F.min("root")).toDF(
        "root", "count", "least"
    )
    new_root = coalesce("least", "root").alias("root")
    return edges.join(min_neighbours, "root", "left").select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_by_key(edges, ["node"], F.min("root").alias("least"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(src, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    nodes = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
