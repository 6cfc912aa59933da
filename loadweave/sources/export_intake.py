"""Incrementally maintain hourly sums as wide load files are added, appended to, rewritten or deleted.

The ledger is a manifest with one row per file. Its ``stamp`` (path, size and modification time) detects
possible changes without reading the file. The ``checksum`` of the previously ingested lines then classifies
the change: if they are still a prefix of the file, it was appended to and is parsed from that offset. Any
other change starts a new ``generation``.

Sums are stored per file, and only the latest generation is used. Retracting a file therefore needs no
subtraction, introduces no rounding error, and does not require any other file's readings.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.functions.numbers import checksum, checksum_row_count
from loadweave.functions.times import epoch_hour_to_day
from loadweave.limits import parallelism
from loadweave.operators import hourly
from loadweave.operators.joins import Lookup
from loadweave.operators.parallel import run_concurrently
from loadweave.operators.staging import checkpoint_df, create_small_df
from loadweave.session import overriding
from loadweave.sources import exports, files, text_files
from loadweave.sources.merge_table import MergeTable
from loadweave.sources.store import Store
from loadweave.sources.tables import SCHEMAS

LEDGER_SCHEMA = "file_id bigint, path string, stamp string, checksum string, generation int, days array<bigint>"
CHANGES_SCHEMA = "file_id bigint, path string, status string"
FILE_SUMS_SCHEMA = f"file_id bigint, generation int, {hourly.SUMS_SCHEMA}"
QUARANTINE_SCHEMA = f"{exports.REJECTS_SCHEMA}, generation int"
STATUSES = ("new", "grown", "rewritten", "gone")

_FILE_VERSION_KEY = ["file_id", "generation"]
# By default Spark launches one listing task per input path, up to 10,000.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _get_latest_generations(sums: DataFrame) -> DataFrame:
    key_cols = ["file_id", "meter_id", "hour"]
    merged_df = hourly.merge_sums(
        sums.repartition("meter_id", "hour"), by=_FILE_VERSION_KEY
    )
    latest_record = F.max_by(F.struct(*merged_df.drop(*key_cols).columns), "generation")
    return (
        merged_df.groupBy(key_cols)
        .agg(latest_record.alias("newest"))
        .select(*key_cols, "newest.*")
    )


def collect_distinct_days(sums: DataFrame) -> set[int]:
    """Collect the distinct days in ``sums`` to the driver; the result size is bounded by the date range."""
    return {
        day
        for (day,) in sums.select(epoch_hour_to_day(F.col("hour"))).distinct().collect()
    }


class ExportIngestor(ABC):
    """Ingests changed files in numbered batches (deliveries), which subclasses apply to their own tables.

    Each batch's files are parsed once. Its sums and the updated ledger are persisted before it is committed to
    the journal. Each table applies a batch at most once, so a restart recovers by replaying the journal.
    """

    def __init__(self, store: Store):
        self.store, self.spark = store, store.spark
        self.journal = store.read_json("journal") if store.has("journal") else []
        self.sums = MergeTable(
            store,
            "file_sums",
            FILE_SUMS_SCHEMA,
            epoch_hour_to_day(F.col("hour")),
            _get_latest_generations,
            in_order=True,
        )
        self.rejected = MergeTable(
            store,
            "quarantine",
            QUARANTINE_SCHEMA,
            F.lit(0),
            lambda df: df,
            in_order=True,
        )

    @abstractmethod
    def _apply(self, batch_id: int, sums: DataFrame) -> None:
        """Apply a batch's changed sums to the subclass's tables. Must be idempotent."""

    def _describe(self, sums: DataFrame) -> dict:
        """Build the journal entry for a batch."""
        return {"hours": list(sums.agg(F.min("hour"), F.max("hour")).first())}

    def ledger(self, n_batches: int | None = None) -> DataFrame:
        """Return the ledger of ingested files after the first ``n_batches`` batches (default: all)."""
        batch_id = (len(self.journal) if n_batches is None else n_batches) - 1
        if batch_id < 0:
            return create_small_df(self.spark, [], LEDGER_SCHEMA)
        return self.store.read(f"deliveries/{batch_id}/files", LEDGER_SCHEMA)

    def loads(self, days: Collection[int]) -> DataFrame:
        """Return hourly mean loads for ``days`` across all files. Fully retracted hours have a load and count of 0."""
        merged_df = hourly.merge_sums(self.sums.read(days))
        means_df = hourly.with_mean_load(
            merged_df.withColumn("n_readings", F.nullif(merged_df.n_readings, F.lit(0)))
        )
        return means_df.fillna({"load_kw": 0.0, "n_readings": 0})

    def add(self, lines_df: DataFrame) -> None:
        """Ingest new or changed content from numbered lines. Files absent from ``lines_df`` are retained."""
        self._catch_up()
        self._take(lines_df, self.ledger().select("file_id", "path", "stamp"))

    def add_folder(self, folder: str, *, mirror: bool = False) -> None:
        """Ingest the files in ``folder`` whose stamp is new or changed. With ``mirror``, retract missing files."""
        self._catch_up()
        known_files_df = self.ledger().select("file_id", "path", "stamp")
        listing_df = files.list_files(self.spark, [str(folder)])
        listed_files_df = checkpoint_df(
            listing_df.select(
                text_files.derive_file_id(F.col("uri")).alias("file_id"),
                "path",
                "stamp",
            )
        )
        changed_paths = [
            files.escape_glob(row.path)
            for row in listed_files_df.join(
                known_files_df, ["file_id", "stamp"], "anti"
            ).collect()
        ]
        empty_df = create_small_df(self.spark, [], SCHEMAS["load_export_lines"])
        current_files_df = (
            listed_files_df
            if mirror
            else listed_files_df.unionByName(
                known_files_df.join(listed_files_df, "file_id", "anti")
            )
        )
        with overriding(
            self.spark, {_LISTING_PARALLELISM_KEY: str(parallelism(self.spark))}
        ):
            lines_df = (
                text_files.read_lines(self.spark, *changed_paths)
                if changed_paths
                else empty_df
            )
        self._take(lines_df, current_files_df, restamped=bool(changed_paths))

    def _compare(self, lines_df: DataFrame, current_files_df: DataFrame) -> DataFrame:
        """Return each known or incoming file with its change ``status``, ``generation`` and ``first_unread`` line."""
        ledger_df = self.ledger().select(
            "file_id", F.struct("path", "checksum", "generation", "days").alias("known")
        )
        n_ingested_lines = checksum_row_count(F.col("known.checksum"))
        offset_lookup = Lookup(
            ledger_df.select("file_id", n_ingested_lines.alias("n_known")),
            "file_id",
            stored=True,
        )
        content_cols = ["line_no", "line"]
        checksum_exprs = checksum(content_cols).alias("whole"), checksum(
            content_cols, F.col("line_no") < F.col("n_known")
        ).alias("start")
        incoming_df = (
            offset_lookup.attach(lines_df, how="left")
            .groupBy("file_id")
            .agg(*checksum_exprs)
        )
        presence_df = current_files_df.withColumn("is_there", F.lit(True))
        joined_df = ledger_df.join(incoming_df, "file_id", "full").join(
            presence_df, "file_id", "full"
        )
        status = (
            F.when(F.col("known").isNull(), "new")
            .when(F.col("is_there").isNull(), "gone")
            .when(
                F.col("whole").isNull() | (F.col("whole") == F.col("known.checksum")),
                "same",
            )
            .when(F.col("start") == F.col("known.checksum"), "grown")
            .otherwise("rewritten")
        )
        is_same_generation = F.col("status").isin("same", "grown")
        return checkpoint_df(
            joined_df.withColumn("status", status).select(
                *("file_id", "stamp", "status", "known"),
                F.coalesce("path", "known.path").alias("path"),
                F.coalesce("whole", "known.checksum").alias("checksum"),
                F.when(is_same_generation, F.col("known.generation"))
                .otherwise(len(self.journal))
                .alias("generation"),
                F.when(is_same_generation, F.col("known.days"))
                .otherwise(F.array())
                .alias("days"),
                F.when(is_same_generation, n_ingested_lines).alias("first_unread"),
            )
        )

    def _retractions(self, retracted_files_df: DataFrame) -> DataFrame:
        """Build tombstones: zero sums in a new generation for every meter and hour these files had readings for."""
        days = {
            day
            for (day,) in retracted_files_df.select(F.explode("known.days"))
            .distinct()
            .collect()
        }
        existing_keys_df = (
            self.sums.read(days)
            .filter("n_readings > 0")
            .select("file_id", "meter_id", "hour")
        )
        tombstone_keys_df = Lookup(
            retracted_files_df.select(_FILE_VERSION_KEY), "file_id", stored=True
        ).attach(existing_keys_df)
        return tombstone_keys_df.withColumns(
            {"kw_sum": F.lit(0.0), "n_readings": F.lit(0).cast("long")}
        )

    def _take(
        self, lines_df: DataFrame, current_files_df: DataFrame, restamped: bool = False
    ) -> None:
        file_status_df = self._compare(lines_df, current_files_df)
        changes_df = file_status_df.filter("status != 'same'").select(
            "file_id", "path", "status"
        )
        status_counts = dict.fromkeys(STATUSES, 0) | dict(
            changes_df.groupBy("status").count().collect()
        )
        if self.journal and not any(status_counts.values()):
            if restamped:
                # No new batch is needed, but persist the updated stamps so these files are not read again.
                self.store.write(
                    f"deliveries/{len(self.journal) - 1}/files",
                    file_status_df.select(self.ledger().columns),
                )
            return
        files_to_read_df = file_status_df.filter(
            F.col("status").isin("new", "grown", "rewritten")
        ).select(*_FILE_VERSION_KEY, "first_unread")
        classified_df = exports.classify_lines(
            Lookup(files_to_read_df, "file_id", stored=True).attach(lines_df)
        )
        new_lines_df = classified_df.filter(
            F.col("first_unread").isNull() | (F.col("line_no") >= F.col("first_unread"))
        )
        sums = hourly.hourly_sums(
            exports.readings(new_lines_df, "generation"), by=_FILE_VERSION_KEY
        )
        if status_counts["rewritten"] or status_counts["gone"]:
            retracted_files_df = file_status_df.filter(
                F.col("status").isin("rewritten", "gone")
            )
            sums = sums.unionByName(
                self._retractions(retracted_files_df), allowMissingColumns=True
            )
            sums = hourly.merge_sums(sums, by=_FILE_VERSION_KEY)
        active_files_df = file_status_df.filter("status != 'gone'")
        self._enter(
            active_files_df,
            status_counts,
            sums=sums,
            quarantine=exports.get_rejected_lines(new_lines_df, "generation"),
            changes=changes_df,
        )
        self._catch_up()

    def _enter(
        self, ledger_df: DataFrame, status_counts: dict[str, int], **tables: DataFrame
    ) -> None:
        """Write a batch's tables and the ledger, extended with the days in its ``sums``, then commit to the journal."""
        batch_store = self.store.child(f"deliveries/{len(self.journal)}")
        written_dfs = run_concurrently(
            self.spark, [partial(batch_store.write, *entry) for entry in tables.items()]
        )
        sums = dict(zip(tables, written_dfs))["sums"]
        added_days_df = (
            sums.filter("n_readings > 0")
            .groupBy("file_id")
            .agg(F.collect_set(epoch_hour_to_day(sums.hour)).alias("added"))
        )
        all_days = F.array_union("days", F.coalesce("added", F.array()))
        updated_ledger_df = ledger_df.join(added_days_df, "file_id", "left").withColumn(
            "days", all_days
        )
        batch_store.write("files", updated_ledger_df.select(self.ledger().columns))
        self.store.report("files", status_counts)
        self.journal.append(self._describe(sums) | {"files": status_counts})
        self.store.write_json("journal", self.journal)

    def _catch_up(self) -> None:
        """Replay unapplied batches from the journal. The quarantine table is merged last and marks completion."""
        for batch_id in range(len(self.journal)):
            if not self.rejected.has_applied(batch_id):
                batch_store = self.store.child(f"deliveries/{batch_id}")
                sums = batch_store.read("sums", FILE_SUMS_SCHEMA)
                self.sums.merge(batch_id, sums)
                self._apply(batch_id, sums)
                self.rejected.merge(
                    batch_id, batch_store.read("quarantine", QUARANTINE_SCHEMA)
                )
