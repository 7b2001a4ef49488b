"""Connected components of a graph of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillframe.kernels import labelling
from tillframe.workspace import checkpoint

# About 16 MB of edges, which one task labels in under a second.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of every ``node`` in an edge list with columns ``a`` and ``b``.

    Each component is identified by one of its nodes. The graph is reduced by randomised contraction
    (Bögeholz, Brand and Todor, 2020) until the remaining edges fit in one task. This takes a
    logarithmic number of iterations, even for long chains.
    """
    contractions = []
    while True:
        edges = checkpoint(_simplify_edges(edges))
        edge_count = edges.count()
        if edge_count <= max_edges_per_task:
            break
        leaders = checkpoint(_find_min_hash_neighbours(edges, salt=len(contractions)))
        contractions.append(leaders)
        for endpoint, other in (("a", "b"), ("b", "a")):
            with_leader = edges.join(
                leaders.withColumnRenamed("node", endpoint), endpoint
            )
            edges = with_leader.select(F.col("leader").alias(endpoint), other)

    if edge_count:
        labels = edges.groupBy().applyInArrow(
            labelling.label_graph, "node long, component long"
        )
    else:
        labels = edges.toDF("node", "component").limit(0)
    for leaders in reversed(contractions):
        resolved = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = resolved.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") < F.col("b")).distinct()


def _find_min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to the node with the smallest salted hash among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(salt), endpoint).alias("draw"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("winner"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("winner.id", "winner.draw").alias("leader")
    )
