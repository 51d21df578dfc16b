"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.operators.joins import skew_join
from shortfall.storage import checkpoint, write_out


def with_component(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the connected component label of the node in ``node_column``.

    ``edges`` has the columns ``a`` and ``b``. Each iteration merges every node into the member of
    its neighbourhood with the lowest hash. This removes a constant fraction of the nodes, so even
    a long chain takes a logarithmic number of iterations, each on fewer rows than the last.
    """
    mappings = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mappings.append(checkpoint(_find_merge_targets(edges, seed=len(mappings))))
        edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )

    labelled = df.withColumn("component", F.col(node_column))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, smallest first, so that each is joined only once.
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = _relabel_nodes(mappings.pop(), "target", composed_mapping)
    return _relabel_nodes(labelled, "component", composed_mapping)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return write_out(canonical_edges.distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS source", f"{min_hash_endpoint} AS target"
        )
        .groupBy("source")
        .agg(F.expr(f"min_by(target, xxhash64({seed}, target)) AS target"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("source").alias(column), F.col("target").alias("moved_to")
    )
    return (
        skew_join(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("moved_to", column))
        .drop("moved_to")
    )
