"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a one-permutation MinHash signature per document in a single pass and split it into LSH
   bands. Documents with identical sets collapse into one node, so exact duplicates add no work.
2. Nodes that match in a band share a bucket. Each is paired only with the bucket's hub, so a bucket
   of n nodes yields a star of n - 1 candidate pairs. Candidates are verified on their full sets.
3. A star misses an edge between two members that are both dissimilar to the hub, so members of
   buckets that still span several components get an exact search on their rarest shingles.

Bucket size is not capped. An edge is missed only if its two documents match in no band.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillframe.functions.numbers import has_variation
from tillframe.llm.corpus import (
    DOC_KEY_FIELD,
    select_keyed_texts,
    only,
    apply_kernel,
    join_on_doc_key,
    without,
)
from tillframe.llm.groups import (
    explode_salts,
    compute_salt,
    collect_salts,
    with_group_aggregates,
)
from tillframe.llm.kernels.minhash import list_shingles, sign
from tillframe.operators.components import connected_components
from tillframe.workspace import checkpoint

# Initial number of hubs per shingle in the exact search, and the multiplier applied after each pass.
HUB_GROWTH_FACTOR = 16
# To limit skew, a hub's nodes are salted into lanes of about this size, with the hub copied to each.
NODES_PER_LANE = 64
MAX_LANES = 4096

_SIGNATURE_FIELDS = f"{DOC_KEY_FIELD}, n_shingles long, set_key struct<high: long, low: long>, buckets array<long>"


@dataclass(frozen=True)
class Similarity:
    """Shingle size, Jaccard threshold and LSH banding parameters.

    With the defaults, the probability that a pair shares no band is 5e-6 at exactly 75 % similarity
    and 5e-8 at 80 %. A lower ``min_percent`` needs more or shorter bands.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("shingle_words, bands and band_rows must be at least 1")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with ``overlap`` shingles in common meet the Jaccard threshold."""
        overlap = overlap.cast("long")
        return 100 * overlap >= self.min_percent * (size - overlap + other_size)


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    counts as a single shingle. ``component_id`` is the smallest id in the document's connected
    component, and ``kept`` is true if that is the document's own id.

    A null or blank text has no shingles and matches nothing. A row with a null id also matches
    nothing and is kept with a null component. Duplicate rows get the same result, and rows that
    share an id are each evaluated on their own text.
    """
    return _assign_representatives(docs, similarity).select(
        "doc_key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.col("keeper.doc_id").eqNullSafe(F.col("doc_key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    doc_counts = (
        _assign_representatives(docs, similarity).groupBy("doc_key", "keeper").count()
    )
    is_representative = F.col("doc_key") == F.col("keeper")
    duplicates = checkpoint(
        doc_counts.filter(~is_representative | (F.col("count") > 1))
    )
    unique_docs = without(docs, duplicates)
    repeated_keys = duplicates.filter(is_representative)
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        only(docs, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _assign_representatives(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles`` and ``keeper`` (its component's smallest key)."""
    kernel = partial(
        sign,
        shingle_words=similarity.shingle_words,
        bands=similarity.bands,
        band_rows=similarity.band_rows,
    )
    signatures = checkpoint(
        apply_kernel(select_keyed_texts(docs), kernel, _SIGNATURE_FIELDS)
    )
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_key.doc_id").isNotNull()
    salted = signatures.filter(is_eligible).withColumn("salt", compute_salt("doc_key"))
    nodes = checkpoint(
        salted.groupBy("set_key")
        .agg(
            F.min("doc_key").alias("doc_key"),
            F.first("buckets").alias("buckets"),
            collect_salts(F.col("salt")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    labelled = _with_components(
        nodes.drop("buckets"), _cluster_nodes(docs, nodes, similarity)
    )
    representatives = with_group_aggregates(
        labelled, ["component"], ["node"], keeper=F.min("doc_key")
    )
    assigned = salted.join(
        representatives.select("set_key", "keeper", explode_salts()),
        ["set_key", "salt"],
    )
    singletons = signatures.filter(~is_eligible).withColumn("keeper", F.col("doc_key"))
    return (
        assigned.drop("salt")
        .unionByName(singletons)
        .select("doc_key", "n_shingles", "keeper")
    )


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has at least one edge."""
    hub_pairs = checkpoint(_assign_bucket_hubs(nodes))
    paired_nodes = hub_pairs.select(
        F.explode(F.array("node", "hub")).alias("node")
    ).distinct()
    paired_keys = nodes.select("doc_key", "node").join(paired_nodes, "node", "semi")
    texts = join_on_doc_key(
        docs.select("doc_id", "text"), paired_keys, "inner"
    ).dropDuplicates(["node"])
    kernel = partial(list_shingles, shingle_words=similarity.shingle_words)
    sets = checkpoint(
        apply_kernel(
            texts.select("text", "node"), kernel, "node long, shingles array<long>"
        )
    )

    edges = checkpoint(_confirmed(hub_pairs, sets, similarity))
    labels = checkpoint(connected_components(edges))

    entries = _build_prefix_index(hub_pairs, sets, labels, similarity)
    n_hubs = HUB_GROWTH_FACTOR
    while not (
        entries := checkpoint(_filter_candidate_entries(entries, n_hubs, similarity))
    ).isEmpty():
        sets = checkpoint(sets.join(entries, "node", "semi"))
        new_edges = checkpoint(
            _confirmed(_generate_hub_pairs(entries, similarity), sets, similarity)
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            labels = checkpoint(connected_components(edges))
        remaining = entries.filter(~F.col("is_hub")).select(
            "shingle", "node", "size", "most_shared"
        )
        entries = _with_components(remaining, labels)
        n_hubs = n_hubs * HUB_GROWTH_FACTOR
    return labels


def _assign_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Pair each non-hub ``node`` in a ``bucket`` with the bucket's ``hub`` and size (``crowd``).

    The hub is the member with the most collisions across all its buckets. Among variants of one
    text this tends to be the original, which is similar to more of them than any variant is.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    collisions = with_group_aggregates(
        members, ["bucket"], ["node"], F.count("*") > 1, met=F.count("*")
    )
    scored = checkpoint(
        collisions.withColumn("met", F.sum("met").over(Window.partitionBy("node")))
    )
    hub = F.max(F.struct("met", "node"))["node"]
    with_hubs = with_group_aggregates(
        scored, ["bucket"], ["node"], hub=hub, crowd=F.count("*")
    )
    return with_hubs.filter(F.col("node") != F.col("hub")).select(
        "bucket", "node", "hub", "crowd"
    )


def _confirmed(
    candidates: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return an edge for each (``node``, ``hub``) pair whose full sets meet the Jaccard threshold."""
    lane = F.pmod(F.xxhash64("node"), _lane_count(F.max("crowd")))
    pairs = candidates.groupBy("node", "hub").agg(lane.alias("lane"))
    hub_sets = (
        candidates.groupBy("hub")
        .agg(F.sequence(F.lit(0), _lane_count(F.max("crowd")) - 1).alias("lanes"))
        .join(
            sets.withColumnsRenamed({"node": "hub", "shingles": "hub_shingles"}), "hub"
        )
        .select("hub", "hub_shingles", F.explode("lanes").alias("lane"))
    )
    set_cols = "shingles", "hub_shingles"
    is_similar = similarity.reached(
        F.size(F.array_intersect(*set_cols)), *map(F.size, set_cols)
    )
    joined = pairs.join(sets, "node").join(hub_sets, ["hub", "lane"])
    return joined.filter(is_similar).select(
        F.col("node").alias("a"), F.col("hub").alias("b")
    )


def _lane_count(crowd: Column) -> Column:
    return F.least(F.ceil(crowd / NODES_PER_LANE), F.lit(MAX_LANES))


def _with_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = rows.join(labels, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _build_prefix_index(
    hub_pairs: DataFrame, sets: DataFrame, labels: DataFrame, similarity: Similarity
) -> DataFrame:
    """Index the prefix shingles of nodes in buckets that still span several components.

    Shingles are ordered from rare to common. If a shingle is the first that two sets share, their
    overlap is at most ``most_shared``: that shingle plus those after it. This prunes all but a set's
    rarest shingles (prefix and position filtering; Xiao et al., 2008) without losing an edge, and
    eliminates documents that only share boilerplate.
    """
    members = _with_components(hub_pairs.select("bucket", "node"), labels)
    unresolved = with_group_aggregates(
        members, ["bucket"], ["node"], has_variation("component")
    )
    unresolved_sets = checkpoint(
        sets.join(unresolved.select("node", "component").distinct(), "node")
    )
    shingles = unresolved_sets.withColumn("size", F.size("shingles")).select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = with_group_aggregates(
        shingles,
        ["shingle"],
        ["node"],
        has_variation("component"),
        frequency=F.count("*"),
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    ranked = shared_shingles.withColumn(
        "most_shared", F.row_number().over(frequency_window)
    )
    in_prefix = similarity.reached(
        F.col("most_shared"), F.col("size"), F.col("most_shared")
    )
    return checkpoint(ranked.filter(in_prefix).drop("frequency"))


def _filter_candidate_entries(
    entries: DataFrame, n_hubs: int, similarity: Similarity
) -> DataFrame:
    """Keep entries that could still merge components, marking about ``n_hubs`` per shingle as hubs."""
    # If one component holds nearly all entries, it is almost certainly the median of a small sample.
    samples = [
        F.min_by("component", F.xxhash64("node", F.lit(seed))) for seed in range(5)
    ]
    with_stats = with_group_aggregates(
        entries,
        ["shingle"],
        ["node"],
        has_variation("component"),
        crowd=F.count("*"),
        least_size=F.min("size"),
        majority=F.sort_array(F.array(*samples))[len(samples) // 2],
    )
    can_match = similarity.reached(
        F.col("most_shared"), F.col("size"), F.col("least_size")
    )
    return with_stats.filter(can_match).select(
        *entries.columns,
        "crowd",
        (F.col("component") == F.col("majority")).alias("in_majority"),
        (F.pmod(F.xxhash64("node", F.lit(n_hubs)), F.col("crowd")) < n_hubs).alias(
            "is_hub"
        ),
    )


def _generate_hub_pairs(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each hub with the entries from other components that share its shingle.

    The majority component is salted across lanes 1 and up, and all other entries go to lane 0.
    Majority hubs join only lane 0, which avoids a self-join of the majority component.
    """
    in_majority = F.col("in_majority")
    n_lanes = _lane_count(F.col("crowd"))
    hubs = entries.filter("is_hub").select(
        "shingle",
        F.struct("node", "component", "size", "most_shared").alias("hub"),
        F.explode(
            F.sequence(F.lit(0), F.when(in_majority, 0).otherwise(n_lanes))
        ).alias("lane"),
    )
    lane = F.when(in_majority, 1 + F.pmod(F.xxhash64("node"), n_lanes)).otherwise(0)
    max_overlap = F.least("most_shared", "hub.most_shared")
    return (
        entries.withColumn("lane", lane)
        .join(hubs, ["shingle", "lane"])
        .filter(F.col("component") != F.col("hub.component"))
        .filter(~F.col("is_hub") | (F.col("node") < F.col("hub.node")))
        .filter(similarity.reached(max_overlap, F.col("size"), F.col("hub.size")))
        .select("node", F.col("hub.node").alias("hub"), "crowd")
    )
