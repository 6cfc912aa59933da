"""Near-duplicate detection: MinHash LSH finds candidates, and their full shingle sets verify the matches.

A bucket may hold a third of the corpus, so its candidate pairs are never enumerated. The following
steps produce the same groups as checking every pair:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with one pivot per bucket, which connects almost all near duplicates.
3. A bucket is resolved once its non-pivot nodes belong to one connected component. The nodes of the
   remaining buckets go through an exact, tiled search for edges between their components.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadweave.llm import set_links
from loadweave.llm.batches import apply_in_batches, broadcast_factory
from loadweave.llm.corpus import (
    document_key,
    join_by_document,
    sanitized_text,
    exclude_documents,
)
from loadweave.llm.minhash import (
    SKETCH_SCHEMA,
    CirculantMinHash,
    NearDedupConfig,
    to_signed_lists,
    shingle_sets,
)
from loadweave.operators.components import components
from loadweave.operators.graph import Graph, distinct_edges
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged


def _materialize_lookup(df: DataFrame, join_key: str) -> Lookup:
    return Lookup(staged(df), join_key, stored=True)


def _compute_sketches(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return each row's ``doc_key``, MinHash sketch and ``node``.

    ``node`` is the smallest id with the same shingle set, or null if the row has no id or no shingles.
    """
    get_hasher = broadcast_factory(docs.sparkSession, partial(CirculantMinHash, config))
    sketch = apply_in_batches(
        sanitized_text(), lambda texts: get_hasher().sketch(texts), SKETCH_SCHEMA
    )
    sketches = staged(
        docs.select(document_key(), sketch.alias("sketch")).select(
            "doc_key", "sketch.*"
        )
    )
    eligible_id = F.when(F.col("n_shingles") > 0, F.col("doc_key.doc_id"))
    digest_counts = sketches.groupBy("digest").agg(
        F.min(eligible_id).alias("first_id"), F.count(eligible_id).alias("n_copies")
    )
    joined = _materialize_lookup(
        digest_counts.filter("n_copies > 1").drop("n_copies"), "digest"
    ).attach(sketches, how="left")
    node = F.when(eligible_id.isNotNull(), F.coalesce("first_id", eligible_id))
    return joined.select(
        "doc_key", "doc_key.doc_id", "n_shingles", "buckets", node.alias("node")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` for the LSH buckets with more than one node.

    The pivot is the node whose buckets have the largest total size. Among near duplicates, that is
    the node closest to the original document, so it matches the most other nodes.
    """
    node_buckets = sketches.filter("doc_id = node").select(
        "node", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    total_size = F.sum("size").over(Window.partitionBy("node"))
    members = staged(
        _materialize_lookup(bucket_sizes, "bucket")
        .attach(node_buckets)
        .select("bucket", "node", total_size.alias("company"))
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("pivot")
    )
    return staged(_materialize_lookup(pivots, "bucket").attach(members))


def _build_shingle_lookup(docs: DataFrame, nodes: Lookup, shingle_words: int) -> Lookup:
    texts = nodes.attach(docs.select(F.col("doc_id").alias("node"), "text"))
    shingles = apply_in_batches(
        sanitized_text(),
        lambda batch: to_signed_lists(shingle_sets(batch, shingle_words)),
        "array<bigint>",
    )
    return _materialize_lookup(texts.select("node", shingles.alias("shingles")), "node")


def _find_unresolved_nodes(members: DataFrame, node_components: Lookup) -> DataFrame:
    """Return each non-pivot ``node`` that shares a bucket with a non-pivot of another component, and its ``group``."""
    non_pivots = node_components.attach(members.filter("node != pivot"))
    mixed_buckets = (
        non_pivots.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    group = F.struct(
        F.col("component_size").alias("size"), F.col("component").alias("id")
    )
    return (
        _materialize_lookup(mixed_buckets, "bucket")
        .attach(non_pivots)
        .select("node", group.alias("group"))
        .distinct()
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, config: NearDedupConfig
) -> Lookup:
    """Return the connected ``component`` of every ``node`` that shares a bucket with another node."""
    members = _find_shared_buckets(sketches)
    nodes = _materialize_lookup(members.select("node").distinct(), "node")
    shingle_lookup = _build_shingle_lookup(docs, nodes, config.shingle_words)
    pivot_pairs = staged(
        distinct_edges(members.select("node", "pivot").toDF("src", "dst"))
    )
    edges = staged(
        set_links.verify_pairs(pivot_pairs, shingle_lookup, config.min_percent)
    )
    node_components = _materialize_lookup(components(Graph(nodes.table, edges)), "node")
    unresolved = _materialize_lookup(
        _find_unresolved_nodes(members, node_components), "node"
    )
    if not unresolved.n_rows:
        return node_components
    tiles = set_links.build_cross_group_tiles(
        unresolved.attach(shingle_lookup.table), config.min_percent
    )
    extra_edges = staged(
        distinct_edges(
            set_links.find_links_in_tiles(tiles, shingle_lookup, config.min_percent)
        )
    )
    return (
        node_components
        if extra_edges.isEmpty()
        else _materialize_lookup(
            components(Graph(nodes.table, edges.union(extra_edges))), "node"
        )
    )


def near_duplicate_groups(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer
    words than the shingle size forms a single shingle. ``component_id`` is the smallest id in the
    connected component, and that document is kept. Rows with no words or a null id match nothing
    and are kept. Rows with the same id but different text share their edges.
    """
    sketches = _compute_sketches(docs, config)
    with_components = _find_components(docs, sketches, config).attach(
        sketches.drop("buckets"), how="left"
    )
    component_id = F.coalesce("component", "node", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return with_components.select(
        "doc_key",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one document per near-duplicate group, with all its columns. Repeated rows are also deduplicated."""
    groups = near_duplicate_groups(docs, config)
    key_status = groups.groupBy("doc_key").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_keys = staged(key_status.filter("not kept or n_rows > 1"))
    repeated_keys = duplicate_keys.filter("kept").select("doc_key")
    unique_docs = exclude_documents(docs, duplicate_keys)
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_by_document(docs, repeated_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
