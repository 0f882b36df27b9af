"""Connected components of an edge list, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from postlens.functions.shapes import explode_rows, alias_columns
from postlens.plans.staging import materialize, materialize_measured


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each connected node, excluding the minimum node of each component.

    ``edge_list`` has two id columns, in either order; duplicate edges and self-loops are ignored. The number of
    iterations is logarithmic in the length of the longest chain. Each step is an aggregation with map-side combine
    followed by a join with its checkpoint, where adaptive query execution handles skew from high-degree nodes.
    """
    edge_list = edge_list.toDF("one", "other").filter("one != other")
    edges = edge_list.select(
        *alias_columns(node=greatest("one", "other"), parent=least("one", "other"))
    )
    while True:
        edges = materialize(edges.distinct())
        neighbourhoods, metrics = materialize_measured(
            _summarize_neighbourhoods(edges), n_unsettled=count_if("unsettled")
        )
        if not metrics["n_unsettled"]:
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(materialize(_large_star(edges, neighbourhoods).distinct()))


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum id in each node's neighbourhood, and flag nodes that are neither a star's centre nor a leaf."""
    node, parent = col("node"), col("parent")
    symmetric_edges = edges.select(
        explode_rows(
            [{"centre": node, "near": parent}, {"centre": parent, "near": node}]
        )
    )
    return symmetric_edges.groupBy("centre").agg(
        least("centre", F.min("near")).alias("least"),
        ((F.min("near") < col("centre")) & (count("*") > 1)).alias("unsettled"),
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node to the minimum id in its parent's neighbourhood."""
    return edges.join(neighbourhoods, col("parent") == col("centre")).select(
        "node", col("least").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = materialize(
        edges.groupBy(col("node").alias("child")).agg(F.min("parent").alias("least"))
    )
    reparented_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    return edges.join(min_parents, col("node") == col("child")).select(
        *alias_columns(node=reparented_node, parent=col("least"))
    )
