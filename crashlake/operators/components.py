"""Connected components by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from crashlake.operators.lookup import skew_aware_join
from crashlake.scratch import pin, pin_with_count, unpin


def connected_components(links: DataFrame) -> DataFrame:
    """Compute the connected components of the edge list ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component`` for every node that is linked to another. The label is one of
    the component's nodes. There is no limit on path length.

    Each iteration contracts every node into the one with the lowest hash among itself and its neighbours.
    On average this removes a constant fraction of the nodes regardless of topology, so the iteration count
    is logarithmic in the size of the largest component, and converged components drop out immediately
    (Bögeholz, Brand and Todor: In-database connected component analysis, 2020).
    """
    edges, n_edges = pin_with_count(_simple_edges(links))
    mappings: list[DataFrame] = []
    while n_edges:
        mapping = pin(_contraction_labels(edges, seed=len(mappings)))
        contracted, n_edges = pin_with_count(
            _simple_edges(_relabel(edges, ["a", "b"], mapping))
        )
        unpin(edges)
        edges = contracted
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        mapping, later_labels = mappings.pop(), labels
        labels = pin(_relabel(mapping, ["component"], later_labels))
        unpin(mapping)
        unpin(later_labels)
    return labels


def with_component(df: DataFrame, node_column: str, links: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_column``. An isolated node forms its own component."""
    return _relabel(
        df.withColumn("component", col(node_column)),
        ["component"],
        connected_components(links),
    )


def _simple_edges(links: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return links.filter(col("a") != col("b")).select(endpoints).distinct()


def _contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel(df: DataFrame, node_columns: list[str], labels: DataFrame) -> DataFrame:
    """Replace values in ``node_columns`` with their labels, if any. The rows of ``df`` must be distinct."""
    tables = [(labels.toDF(name, f"_{name}_label"), [name]) for name in node_columns]
    labelled = skew_aware_join(df, *tables, spread_by=struct(*df.columns), how="left")
    return labelled.withColumns(
        {name: coalesce(f"_{name}_label", name) for name in node_columns}
    ).select(df.columns)
