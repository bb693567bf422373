"""Connected components of lines linked through shared values.

Every line that carries a value is linked to the smallest line carrying it, so a value shared by
many lines costs one link for each of them.  The links are then contracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.operators.components import components


def connected_components(edges: DataFrame, node: str = "node", value_cols: list[str] | None = None,
                         nodes: DataFrame | None = None) -> DataFrame:
    """``node, component`` where component is the smallest node id connected to it.

    ``edges`` links a node to a value (``value_cols`` identify the value);
    nodes sharing a value are connected.  ``nodes`` (optional) adds nodes
    without any edge, which form components of their own.
    """
    value_cols = list(value_cols or ["value"])
    least = edges.groupBy(*value_cols).agg(F.min(node).alias("_least"))
    linked = components(edges.join(least, value_cols), node, "_least").withColumnRenamed("node", "_node")
    ids = edges.select(node) if nodes is None else edges.select(node).unionByName(nodes.select(node))
    ids = ids.distinct()
    return ids.join(linked, ids[node] == linked["_node"], "left").select(
        node, F.coalesce("component", node).alias("component"))
