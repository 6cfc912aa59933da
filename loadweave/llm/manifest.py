"""Merkle manifest for a dataset: a root hash that commits to every row, with a short inclusion proof per row.

Each shard (by default a language) has its own tree, whose leaves are the shard's rows ordered by id. The
root of that tree is the shard's subroot. The subroots, ordered by shard, are the leaves of the top tree.

Edge cases: a null field is hashed as ``-`` to distinguish it from an empty string. Text is hashed in full,
as raw bytes. Null ids and the null shard sort first. Every row is a leaf, including duplicates, and rows
with the same id are ordered by digest. Columns not listed in the layout are ignored. An empty table has
no root and no proofs.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadweave.llm import merkle_tree
from loadweave.llm.merkle_tree import NODES_SCHEMA, LEVELS_PER_PASS, PROOF_TYPE
from loadweave.operators.joins import Lookup
from loadweave.operators.ordering import number_rows
from loadweave.operators.parallel import estimate_task_count
from loadweave.operators.staging import to_arrow_table, staged
from loadweave.sources.store import Store
from loadweave.sources.tables import require_columns

# Shard trees use ids from 0 upwards, matching their leaf index in the top tree.
TOP_TREE_ID = -1

_REQUESTS_SCHEMA = (
    "for_tree bigint, for_part bigint, tree bigint, level int, index bigint"
)


@dataclass(frozen=True)
class ManifestLayout:
    """The ordered ``fields`` hashed into each leaf, and the names of the id and shard columns."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id: str = "doc_id"
    shard: str = "lang"

    def leaf(self) -> Column:
        """Return the row digest. Fields are length-prefixed as ``<byte count>:<value>`` to keep the encoding unambiguous."""
        values = (F.col(name).cast("string") for name in self.fields)
        encoded = (
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
        return F.sha2(F.concat(*encoded), 256)


def _leaves_to_nodes(leaves_df: DataFrame) -> DataFrame:
    return leaves_df.select(
        "tree",
        F.lit(0).alias("level"),
        "index",
        "n_leaves",
        F.col("leaf").alias("digest"),
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest. ``leaves`` holds each row's ``id``, ``shard``, ``leaf`` and coordinates; ``nodes`` holds all other nodes."""

    layout: ManifestLayout
    root: str | None
    n_shards: int
    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        layout: ManifestLayout = ManifestLayout(),
        part_levels: int = LEVELS_PER_PASS,
    ) -> "Manifest":
        """Build a manifest, hashing rows map-side. Only digests are range-partitioned and sorted, so shards can be any size."""
        require_columns(
            df, [*layout.fields, layout.id, layout.shard], "the table to record"
        )
        hashed_df = staged(
            df.select(layout.id, layout.shard, layout.leaf()).toDF(
                "id", "shard", "leaf"
            )
        )
        # The shard may be null, so derive a non-null join key from it.
        shard_key = F.coalesce(
            F.concat(F.lit(":"), F.col("shard").cast("string")), F.lit("")
        )
        numbered_df = number_rows(
            hashed_df, ["shard", "id", "leaf"], "place"
        ).rows.withColumn("name", shard_key)
        shard_ranges_df = numbered_df.groupBy("name").agg(
            F.min("place").alias("start"), F.count("*").alias("n_leaves")
        )
        shards_df, n_shards = number_rows(shard_ranges_df, ["start"], "tree")
        indexed_df = (
            Lookup(shards_df, "name", stored=True)
            .attach(numbered_df)
            .withColumn("index", F.expr("place - start"))
        )
        leaves_df = staged(
            indexed_df.select("id", "shard", "leaf", "tree", "index", "n_leaves")
        )

        inner_df = merkle_tree.build_inner_nodes(
            _leaves_to_nodes(leaves_df), part_levels
        )
        top_leaf_cols = (
            F.lit(TOP_TREE_ID).cast("long"),
            F.lit(0),
            "tree",
            F.lit(n_shards).cast("long"),
            "digest",
        )
        subroots_df = staged(
            _leaves_to_nodes(leaves_df)
            .union(inner_df)
            .filter(merkle_tree.is_root())
            .select(*top_leaf_cols)
            .toDF(*inner_df.columns)
        )
        top_tree_df = subroots_df.union(
            merkle_tree.build_inner_nodes(subroots_df, part_levels)
        )
        root = top_tree_df.filter(merkle_tree.is_root()).agg(F.max("digest")).first()[0]
        return cls(layout, root, n_shards, leaves_df, inner_df.union(top_tree_df))

    def requests(
        self, leaves_df: DataFrame, part_levels: int = LEVELS_PER_PASS
    ) -> DataFrame:
        """Return, per subtree (``part``), the coordinates of the minimal node set needed to prove the given leaves."""
        n_shards = self.n_shards

        def find_missing_nodes(subtree: pa.Table) -> pa.Table:
            first_row = subtree[:1].to_pylist()[0]
            missing_by_tree = {
                first_row["tree"]: merkle_tree.multiproof_indices(
                    subtree["index"].to_numpy(), first_row["n_leaves"]
                ),
                TOP_TREE_ID: merkle_tree.multiproof_indices(
                    np.array([first_row["tree"]]), n_shards
                ),
            }
            request_rows = [
                {
                    "for_tree": first_row["tree"],
                    "for_part": first_row["part"],
                    "tree": tree,
                    "level": level,
                    "index": index,
                }
                for tree, levels in missing_by_tree.items()
                for level, indices in levels
                for index in indices.tolist()
            ]
            return pa.Table.from_pylist(request_rows, schema)

        schema = to_arrow_table([], _REQUESTS_SCHEMA).schema
        subtrees_df = leaves_df.select(
            "tree",
            "index",
            "n_leaves",
            F.shiftright("index", part_levels).alias("part"),
        )
        return subtrees_df.groupBy("tree", "part").applyInArrow(
            find_missing_nodes, _REQUESTS_SCHEMA
        )

    def prove(
        self, leaves_df: DataFrame, part_levels: int = LEVELS_PER_PASS
    ) -> DataFrame:
        """Add ``subroot`` and ``proof`` columns to any subset of ``leaves``, preserving extra columns.

        Leaves are grouped into subtrees of consecutive indices. Each group fetches the nodes listed by ``requests``
        in one join, computes the rest locally and emits its proofs. A proof has one step per level from leaf to
        root, with the sibling digest in ``before`` (left) or ``after`` (right); the other field is empty.
        """
        n_shards = self.n_shards

        def prove_subtree(subtree: pa.Table, proof_nodes: pa.Table) -> pa.Table:
            first_row = subtree[:1].to_pylist()[0]
            digests_by_tree = {first_row["tree"]: {}, TOP_TREE_ID: {}}
            for node in proof_nodes.to_pylist():
                digests_by_tree[node["tree"]][node["level"], node["index"]] = node[
                    "digest"
                ]
            indices = subtree["index"].to_numpy()
            digests = subtree["leaf"].to_pylist()
            steps, subroot = merkle_tree.expand_proofs(
                indices,
                digests,
                first_row["n_leaves"],
                digests_by_tree[first_row["tree"]],
            )
            top_steps, _ = merkle_tree.expand_proofs(
                np.array([first_row["tree"]]),
                [subroot],
                n_shards,
                digests_by_tree[TOP_TREE_ID],
            )
            steps += (step.take(np.zeros(len(subtree), int)) for step in top_steps)
            result = subtree.drop_columns("part").append_column(
                "subroot", pa.repeat(subroot, len(subtree))
            )
            return result.append_column(
                "proof", merkle_tree.steps_to_proofs(steps, len(subtree))
            )

        # Every subtree requests nodes near the root, so use a skew-tolerant join to handle those hot keys.
        node_key = F.concat_ws(":", "tree", "level", "index")
        requests_df = staged(
            self.requests(leaves_df, part_levels).withColumn("node", node_key)
        )
        requested_lookup = Lookup(requests_df.select("node").distinct(), "node")
        digests_df = requested_lookup.attach(
            _leaves_to_nodes(self.leaves)
            .union(self.nodes)
            .select(node_key.alias("node"), "digest")
        )
        proof_nodes_df = Lookup(staged(digests_df), "node", stored=True).attach(
            requests_df
        )

        n_tasks = estimate_task_count(self.leaves)
        subtrees_df = leaves_df.withColumn(
            "part", F.shiftright("index", part_levels)
        ).repartition(n_tasks, "tree", "part")
        nodes_by_subtree = proof_nodes_df.repartition(
            n_tasks, "for_tree", "for_part"
        ).groupBy("for_tree", "for_part")
        schema = StructType(
            [
                *leaves_df.schema.toNullable(),
                *StructType.fromDDL(f"subroot string, proof {PROOF_TYPE}"),
            ]
        )
        return (
            subtrees_df.groupBy("tree", "part")
            .cogroup(nodes_by_subtree)
            .applyInArrow(prove_subtree, schema)
        )

    def audit(self, df: DataFrame, part_levels: int = LEVELS_PER_PASS) -> DataFrame:
        """Verify a copy of the data, returning each recorded leaf with its proof, ``folded_root`` and ``verified`` flag.

        ``folded_root`` is recomputed from the recorded siblings and the matching row in ``df``. Rows are matched by
        digest, falling back to id (the smallest digest if the id is duplicated). It is null if no row matches.
        """
        require_columns(df, self.layout.fields, "the table to audit")
        actual_df = staged(
            df.select(self.layout.id, self.layout.leaf()).toDF("id", "leaf")
        )
        by_digest_df = actual_df.select(
            "leaf", F.col("leaf").alias("equal_leaf")
        ).distinct()
        by_id_df = actual_df.groupBy("id").agg(F.min("leaf").alias("other_leaf"))
        matched_df = self.leaves.join(by_digest_df.hint("merge"), "leaf", "left").join(
            by_id_df.hint("merge"), "id", "left"
        )
        actual_leaf = F.coalesce("equal_leaf", "other_leaf").alias("shown_leaf")
        leaves_df = staged(matched_df.select(*self.leaves.columns, actual_leaf))
        computed_root = merkle_tree.fold(F.col("shown_leaf"), F.col("proof"))
        proofs_df = self.prove(leaves_df, part_levels).withColumn(
            "folded_root", computed_root
        )
        return proofs_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.lit(self.root))
        )

    def unrecorded(self, df: DataFrame) -> DataFrame:
        """Return the ``id`` and ``leaf`` of rows in ``df`` that are not in the manifest, i.e. added or modified rows."""
        actual_df = df.select(self.layout.id, self.layout.leaf()).toDF("id", "leaf")
        return actual_df.join(
            self.leaves.select("leaf").hint("merge"), "leaf", "left_anti"
        ).select("id", "leaf")

    def save(self, store: Store) -> None:
        """Write the leaves, nodes and a summary containing the root as a single version of ``manifest``."""
        with store.bundle("manifest") as bundle:
            bundle.write("leaves", self.leaves)
            bundle.write("nodes", self.nodes)
            bundle.write_json(
                "summary",
                {
                    "root": self.root,
                    "n_shards": self.n_shards,
                    "layout": asdict(self.layout),
                },
            )

    @classmethod
    def load(cls, store: Store) -> "Manifest":
        """Load a manifest written by ``save``."""
        bundle = Store(store.spark, store.path("manifest"))
        summary = bundle.read_json("summary")
        leaves_df = store.spark.read.parquet(bundle.path("leaves"))
        nodes_df = bundle.read("nodes", NODES_SCHEMA)
        return cls(
            ManifestLayout(**summary["layout"]),
            summary["root"],
            summary["n_shards"],
            leaves_df,
            nodes_df,
        )
