"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
exceeds that of the input, and path lengths shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_records, alias_columns
from tillhouse.operators.joins import skew_join
from tillhouse.runtime.scratch import materialize


def connected_components(
    edges_df: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each `node` of an undirected graph to the smallest node in its component (`leader`).

    Rows for the leaders themselves are omitted.
    """
    current_edges_df = materialize(
        edges_df.filter(F.col(src_column) != F.col(dst_column))
        .select(
            *alias_columns(
                node=F.greatest(src_column, dst_column),
                leader=F.least(src_column, dst_column),
            )
        )
        .distinct()
    )
    while not _has_converged(current_edges_df):
        current_edges_df = materialize(
            _small_star(materialize(_large_star(current_edges_df)))
        )
    return current_edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("leader").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "leader")
    return skew_join(edges_df, min_neighbours_df, "leader").select(
        "node", F.coalesce("smallest", "leader").alias("leader")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its other smaller neighbours to the node's minimum neighbour."""
    new_node = F.when(F.col("leader") == F.col("smallest"), F.col("node")).otherwise(
        F.col("leader")
    )
    return (
        skew_join(edges_df, _min_neighbours(edges_df), "node")
        .select(*alias_columns(node=new_node, leader=F.col("smallest")))
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a leader appears in exactly one edge."""
    endpoints_df = edges_df.select(
        explode_records(
            [
                alias_columns(end=F.col("node"), follows=F.lit(True)),
                alias_columns(end=F.col("leader"), follows=F.lit(False)),
            ]
        )
    )
    not_converged = (F.bool_or("follows") & (F.count("*") > 1)).alias("unsettled")
    return endpoints_df.groupBy("end").agg(not_converged).filter("unsettled").isEmpty()
