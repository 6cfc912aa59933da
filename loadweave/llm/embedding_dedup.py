"""Embedding deduplication: generate candidate pairs by sorted projections and verify them by exact cosine similarity.

1. Identical vectors with the same label are collapsed into one node with a copy count.
2. Each pass sorts the nodes by concatenated random hashes and compares each node with a window of neighbours.
   Candidate pairs from all passes are unioned, and each pair is verified once.
3. The window size caps the comparisons, so nodes that overflow it are also compared exhaustively with each other.
   Very large near-duplicate clusters are therefore counted in full without materializing their pairs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.llm import cosine_links
from loadweave.llm.sorted_projections import Passes
from loadweave.llm.vectors import is_valid_embedding
from loadweave.operators.components import components
from loadweave.operators.graph import Graph, join_node_attributes, distinct_edges
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Settings for embedding deduplication.

    Vectors are linked when their cosine similarity is at least ``min_cosine``. A pair exactly at that
    threshold is missed with probability at most ``miss_rate``.
    """

    min_cosine: float = 0.98
    window: int = 32
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.min_cosine <= 1 and self.window >= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "min_cosine and miss_rate must lie between 0 and 1, and the window must hold a row"
            )


def _materialize_lookup(df: DataFrame, join_key: str) -> Lookup:
    return Lookup(staged(df), join_key, stored=True)


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Select the id, label and embedding, plus a 128-bit ``digest`` of the last two (null for unlinkable rows)."""
    is_linkable = is_valid_embedding() & F.exists("embedding", lambda x: x != 0)
    digest = F.concat_ws(
        ":",
        *(F.hex(F.xxhash64(F.lit(salt), "label", "embedding")) for salt in range(2))
    )
    return embeddings.select(
        "vec_id", "label", "embedding", F.when(is_linkable, digest).alias("digest")
    )


def _build_nodes(df: DataFrame, passes: Passes) -> DataFrame:
    """Build one ``node`` per ``digest``, with ``first_id``, ``n_copies``, ``scope``, ``vector`` and its hashes."""
    linkable_df = df.filter(F.col("digest").isNotNull())
    digest_stats = linkable_df.groupBy("digest").agg(
        F.min("vec_id"), F.count_distinct("vec_id")
    )
    deduped_df = linkable_df.drop("vec_id").dropDuplicates(["digest"])
    nodes = deduped_df.join(
        digest_stats.toDF("digest", "first_id", "n_copies").hint("merge"), "digest"
    ).select(
        "digest",
        "first_id",
        "n_copies",
        F.concat_ws(":", F.size("embedding"), F.col("label").cast("string")).alias(
            "scope"
        ),
        F.col("embedding").alias("vector"),
        passes.hashes(F.col("embedding")).alias("hashes"),
    )
    return staged(
        nodes.select(
            "*", "hashes.*", F.monotonically_increasing_id().alias("node")
        ).drop("hashes")
    )


def _count_links(nodes: DataFrame, passes: Passes, min_cosine: float) -> DataFrame:
    """Count all links between nodes, in the format defined by ``cosine_links``."""
    candidates = staged(passes.candidates(nodes))
    endpoints = candidates.select(
        F.explode(F.array("src", "dst")).alias("node"),
        (F.col("src") == F.col("dst")).alias("crowded"),
    )
    candidate_nodes = _materialize_lookup(
        endpoints.groupBy("node").agg(F.bool_or("crowded").alias("crowded")), "node"
    )
    vectors = staged(
        candidate_nodes.attach(nodes.select("node", "scope", "vector", "n_copies"))
    )
    pairs = (
        join_node_attributes(candidates, candidate_nodes)
        .filter("NOT (src_crowded AND dst_crowded)")
        .select("src", "dst")
    )
    overflow_link_counts = cosine_links.count_all_links(
        vectors.filter("crowded").drop("crowded"), min_cosine
    )
    return staged(
        cosine_links.verify_pairs(pairs, vectors, min_cosine).union(
            overflow_link_counts
        )
    )


def _build_component_lookup(nodes: DataFrame, link_counts: DataFrame) -> Lookup:
    """Map each ``digest`` that has an exact or near duplicate to its ``n_links`` and ``component_id``."""
    exact_duplicate_counts = nodes.filter("n_copies > 1").select(
        "node", F.col("n_copies") - 1, "node"
    )
    total_counts = (
        link_counts.union(exact_duplicate_counts)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    graph = Graph(
        total_counts.select("node"),
        distinct_edges(link_counts.select("node", "leader").toDF("src", "dst")),
    )
    node_components = components(graph).join(total_counts.hint("merge"), "node")
    members = staged(
        nodes.select("node", "digest", "first_id").join(
            node_components.hint("merge"), "node"
        )
    )
    component_ids = _materialize_lookup(
        members.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
    return _materialize_lookup(
        component_ids.attach(members).select("digest", "n_links", "component_id"),
        "digest",
    )


def group_embeddings(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at
    least ``config.min_cosine``. ``n_links`` is the number of other vectors linked directly. ``component_id``
    is the smallest id in the connected component, and the row with that id is kept.

    A row is kept and left unlinked if its id or label is null, or if its vector is null, empty, all zeros
    or has a null or non-finite element. Duplicate rows count once and all get the same result; different
    vectors that share an id are treated separately. Other columns are ignored. Empty input gives empty output.
    """
    passes = Passes.plan(
        embeddings.count(),
        config.min_cosine,
        config.window,
        config.miss_rate,
        config.seed,
    )
    hashed_df = _with_digests(embeddings)
    nodes = _build_nodes(hashed_df, passes)
    component_lookup = _build_component_lookup(
        nodes, _count_links(nodes, passes, config.min_cosine)
    )
    component_id = F.coalesce("component_id", "vec_id")
    return component_lookup.attach(
        hashed_df.select("vec_id", "digest"), how="left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
