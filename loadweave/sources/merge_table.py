"""A partitioned Parquet table with atomic, idempotent merges.

The table is partitioned by an integer, such as the day. A change writes only its own rows, as a new
layer in each affected partition, and then commits a small manifest that lists every layer. Until the
commit, readers see the previous snapshot. Layers are merged on read. Only a single writer is supported.
"""

import copy
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadweave.limits import limit
from loadweave.operators.staging import create_small_df
from loadweave.sources import files
from loadweave.sources.store import Store

MAX_LAYERS = 8

_PARTITION_COL = "part"
# A layer is dominant if it is at least this many times the combined size of its partition's other layers.
_DOMINANT_LAYER_RATIO = 4
# Memory footprint of a 64-bit hash in a broadcast table.
_BYTES_PER_HASH = 48


def _find_compaction_start(layers: Sequence[dict]) -> int:
    """Return the index of the first layer to include when compacting a partition.

    An old layer is included only once the newer layers together are at least as large. A row is therefore
    rewritten a logarithmic number of times, and a few late rows never trigger a rewrite of a large layer.
    """
    sizes = [layer["bytes"] for layer in layers]
    return next(
        (start for start, size in enumerate(sizes) if size <= sum(sizes[start + 1 :])),
        len(sizes) - 2,
    )


def _has_dominant_layer(layers_by_size: Sequence[dict]) -> bool:
    """Return whether the largest layer holds most of the partition. Layers must be sorted by ascending size."""
    return (
        _DOMINANT_LAYER_RATIO * sum(layer["bytes"] for layer in layers_by_size[:-1])
        <= layers_by_size[-1]["bytes"]
    )


class MergeTable:
    """A merge-on-read table with one row per key.

    ``combine`` reduces rows to one per key and must give the same result however the rows are batched.
    ``partition_expr`` computes a key's partition.

    The caller assigns change ids. Set ``in_order`` if they increase monotonically, as streaming batch ids
    do, so that only the last id is tracked. Set ``arranged`` if changes and the output of ``combine`` are
    already clustered by partition, to skip the shuffle on write. Pass the ``key`` columns so that reads
    avoid shuffling a large layer to merge a few late rows.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        partition_expr: Column,
        combine: Callable[[DataFrame], DataFrame],
        *,
        in_order: bool = False,
        arranged: bool = False,
        key: Sequence[str] = (),
    ):
        self.store = store.child(name)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.partition = partition_expr.alias(_PARTITION_COL)
        self.combine = combine
        self.in_order = in_order
        self.arranged = arranged
        self.key = key
        empty_manifest = {"changes": {}, "layers": {}, "last_added": [], "basis": None}
        self.manifest = (
            self.store.read_json("manifest")
            if self.store.has("manifest")
            else empty_manifest
        )

    @property
    def basis(self) -> str | None:
        """The identifier of the inputs that the rows were derived from, as recorded by the last change."""
        return self.manifest["basis"]

    def as_of(self, manifest: dict) -> "MergeTable":
        """Return a snapshot of the table at the given ``manifest``, for reading only."""
        snapshot = copy.copy(self)
        snapshot.manifest = manifest
        return snapshot

    def has_applied(self, change_id: int) -> bool:
        """Return whether the change has already been committed."""
        applied_ids = [int(applied_id) for applied_id in self.manifest["changes"]]
        return (
            change_id <= max(applied_ids)
            if self.in_order and applied_ids
            else change_id in applied_ids
        )

    def _scan(self, layers: Iterable[dict]) -> DataFrame:
        spark = self.store.spark
        paths = [files.join(self.store.root, layer["folder"]) for layer in layers]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], self.schema)
        )

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all). Single-layer partitions need no shuffle."""
        layers_by_partition = self.manifest["layers"]
        selected = [
            layers
            for key, layers in layers_by_partition.items()
            if partitions is None or int(key) in partitions
        ]
        single_layer_df = self._scan(
            layers[0] for layers in selected if len(layers) == 1
        )
        multi_layer = [layers for layers in selected if len(layers) > 1]
        return (
            single_layer_df.unionByName(self._combined(multi_layer))
            if multi_layer
            else single_layer_df
        )

    def _combined(self, partitions: Sequence[list[dict]]) -> DataFrame:
        """Merge the partitions' layers into one row per key.

        Where possible, a dominant layer's rows are shuffled only if their key also appears in a smaller layer.
        """
        sorted_layers = (
            sorted(layers, key=lambda layer: layer["bytes"]) for layers in partitions
        )
        dominated_partitions = [
            layers
            for layers in sorted_layers
            if self.key and _has_dominant_layer(layers)
        ]
        layers = [layer for layers in partitions for layer in layers]
        delta_df = self._scan(
            layer for layers in dominated_partitions for layer in layers[:-1]
        )
        if not dominated_partitions or delta_df.count() * _BYTES_PER_HASH > limit(
            self.store.spark, "broadcastBytes"
        ):
            return self.combine(self._scan(layers)).select(self.columns)
        base_layers = {
            layers[-1]["folder"]: layers[-1] for layers in dominated_partitions
        }
        base_df = self._scan(base_layers.values())
        other_layers = [layer for layer in layers if layer["folder"] not in base_layers]
        # Hash collisions are harmless: they only send extra rows through ``combine``.
        delta_hashes = F.broadcast(
            delta_df.select(F.xxhash64(*self.key).alias("amended_hash"))
        )
        join_condition = F.xxhash64(*self.key) == F.col("amended_hash")
        merged_df = self.combine(
            base_df.join(delta_hashes, join_condition, "semi").unionByName(
                self._scan(other_layers)
            )
        )
        return base_df.join(delta_hashes, join_condition, "anti").unionByName(
            merged_df.select(self.columns)
        )

    def read_outermost(self) -> DataFrame:
        """Read the unmerged layers of the lowest and highest partitions, enough to find the table's bounds."""
        keys = sorted(self.manifest["layers"], key=int)
        return self._scan(
            layer
            for key in {*keys[:1], *keys[-1:]}
            for layer in self.manifest["layers"][key]
        )

    def read_last_change(self) -> DataFrame:
        """Read the rows written by the latest change."""
        return self._scan(self.manifest["last_added"])

    def _partition_folders(self, version: str) -> dict[str, str]:
        names = files.list_names(
            self.store.spark, files.join(self.store.root, "data", version)
        )
        return {
            name.partition("=")[2]: files.join("data", version, name)
            for name in names
            if name.startswith(_PARTITION_COL)
        }

    def _write(self, df: DataFrame) -> dict[str, dict]:
        output_df = df.select(*self.columns, self.partition)
        output_df = (
            output_df if self.arranged else output_df.hint("rebalance", _PARTITION_COL)
        )
        path = self.store.export(
            "data",
            output_df,
            "parquet",
            partition_by=[_PARTITION_COL],
            compression="zstd",
        )
        return {
            key: {
                "folder": folder,
                "bytes": files.size(
                    self.store.spark, files.join(self.store.root, folder)
                ),
            }
            for key, folder in self._partition_folders(path.rsplit("/", 1)[1]).items()
        }

    def merge(
        self, change_id: int, df: DataFrame, basis: str | None = None
    ) -> set[int]:
        """Merge rows with unique keys, unless the change was already applied. Return the affected partitions."""
        if not self.has_applied(change_id):
            new_layers, layers = self._write(df), dict(self.manifest["layers"])
            layers |= {
                key: [*layers.get(key, []), layer] for key, layer in new_layers.items()
            }
            if compaction_starts := {
                key: _find_compaction_start(layers[key])
                for key in new_layers
                if len(layers[key]) > MAX_LAYERS
            }:
                compaction_df = self._scan(
                    layer
                    for key, start in compaction_starts.items()
                    for layer in layers[key][start:]
                )
                compacted_layers = self._write(self.combine(compaction_df))
                layers |= {
                    key: [*layers[key][:start], compacted_layers[key]]
                    for key, start in compaction_starts.items()
                }
            changes = ({} if self.in_order else self.manifest["changes"]) | {
                str(change_id): sorted(new_layers)
            }
            manifest = {
                "changes": changes,
                "layers": layers,
                "last_added": list(new_layers.values()),
                "basis": basis,
            }
            self.store.write_json("manifest", manifest)
            self.manifest = manifest
        return {int(key) for key in self.manifest["changes"].get(str(change_id), ())}

    def superseded_folders(self) -> list[str]:
        """List the folders that the manifest no longer references, for the caller to expire between changes."""
        layer_groups = [*self.manifest["layers"].values(), self.manifest["last_added"]]
        active_folders = {
            layer["folder"] for layers in layer_groups for layer in layers
        }
        versions = files.list_names(
            self.store.spark, files.join(self.store.root, "data")
        )
        all_folders = (
            folder
            for version in versions
            for folder in self._partition_folders(version).values()
        )
        return [
            files.join(self.store.root, folder)
            for folder in all_folders
            if folder not in active_folders
        ]


class UpsertTable(MergeTable):
    """A merge table that keeps the row with the highest ``change`` id for each key."""

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        partition_expr: Column,
        key: Sequence[str],
    ):
        value_cols = [
            column for column in StructType.fromDDL(schema).names if column not in key
        ]

        def get_latest_records(df: DataFrame) -> DataFrame:
            latest_record = F.max_by(F.struct(*value_cols, "change"), "change").alias(
                "newest"
            )
            return df.groupBy(*key).agg(latest_record).select(*key, "newest.*")

        super().__init__(
            store,
            name,
            f"{schema}, change bigint",
            partition_expr,
            get_latest_records,
            in_order=True,
        )

    def upsert(self, change_id: int, df: DataFrame, basis: str | None = None) -> None:
        """Insert or replace the rows by key, unless the change was already applied."""
        self.merge(
            change_id, df.withColumn("change", F.lit(change_id).cast("bigint")), basis
        )
