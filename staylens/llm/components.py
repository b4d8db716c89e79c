"""Connected components by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from staylens.llm.runtime import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for the graph with edges ``(left_id, right_id)``.

    ``component`` is the smallest id reachable from ``id``; that root node has no row of its own.
    In each iteration a node redirects the edge to its minimum neighbour to that neighbour's own
    minimum, and reattaches its other edges to its minimum neighbour. Path lengths halve, so the
    number of iterations is logarithmic. Edges point from the larger id to the smaller, which
    avoids skew by keeping the hub of a large star out of every aggregation.
    """
    ends = col("left_id"), col("right_id")
    edges = pairs.select(greatest(*ends).alias("id"), least(*ends).alias("parent"))
    edges = edges.filter(col("id") != col("parent"))
    while True:
        min_parents = stored(edges.groupBy("id").agg(F.min("parent").alias("lowest")))
        grandparents = min_parents.select(
            col("id").alias("parent"), col("lowest").alias("above")
        )
        is_min = col("parent") == col("lowest")
        ends = when(is_min, col("id")).otherwise(col("lowest")), coalesce(
            "above", "parent"
        )
        edges = stored(
            edges.join(min_parents, "id")
            .join(grandparents, "parent", "left")
            .filter(ends[0] != ends[1])
            .groupBy(greatest(*ends).alias("id"), least(*ends).alias("parent"))
            .agg(bool_or(~is_min | col("above").isNotNull()).alias("moved"))
        )
        if edges.filter("moved").count() == 0:
            return edges.select("id", col("parent").alias("component"))
