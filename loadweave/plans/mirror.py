"""Incrementally sync hourly loads and totals with a directory of wide-format load files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.operators.labels import total_load
from loadweave.operators.parallel import run_concurrently
from loadweave.operators.series import MeterSeries
from loadweave.operators.staging import staged
from loadweave.sources.export_intake import (
    CHANGES_SCHEMA,
    ExportIngestor,
    collect_distinct_days,
)
from loadweave.sources.hour_tables import open_hour_table, open_meter_hour_table
from loadweave.sources.store import Store


class MirroredLoads(ExportIngestor):
    """Hourly loads derived from a directory's current files. Updates become visible to readers atomically."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.hourly = open_meter_hour_table(
            store, "hourly_loads", "load_kw double, n_readings bigint"
        )
        self.totals = open_hour_table(store, "totals", "load_total_kw double")

    def _apply(self, number: int, sums: DataFrame) -> None:
        affected_hours = sums.select("hour").distinct()
        loads = staged(
            self.loads(collect_distinct_days(sums)).join(affected_hours, "hour", "semi")
        )
        upserts = [
            partial(
                self.hourly.upsert,
                number,
                loads.join(sums.hint("merge"), ["meter_id", "hour"], "semi"),
            ),
            partial(
                self.totals.upsert, number, loads.groupBy("hour").agg(total_load())
            ),
        ]
        run_concurrently(self.spark, upserts)

    def _catch_up(self) -> None:
        super()._catch_up()
        tables = {
            "hourly": self.hourly,
            "totals": self.totals,
            "rejected": self.rejected,
        }
        snapshot = {"n_deliveries": len(self.journal)} | {
            name: table.manifest for name, table in tables.items()
        }
        if not (
            self.store.has("published")
            and self.store.read_json("published") == snapshot
        ):
            self.store.write_json("published", snapshot)

    def read(self) -> DataFrame:
        """Return one row per meter and hour in the files' time range, with the hour's ``load_total_kw``."""
        snapshot = self.store.read_json("published")
        fill_values = {"load_kw": 0.0, "n_readings": 0}
        observed = self.hourly.as_of(snapshot["hourly"]).read().filter("n_readings > 0")
        series = MeterSeries.from_hours(observed, **fill_values)
        hour_index = (F.col("hour") - series.calendar.first_hour).alias("hour_index")
        totals = (
            self.totals.as_of(snapshot["totals"])
            .read()
            .select(hour_index, "load_total_kw")
        )
        totals_in_range = totals.filter(
            F.col("hour_index").between(0, series.calendar.n_hours - 1)
        )
        joined = series.calendar.join(
            series.rows(*fill_values), totals_in_range, "left"
        )
        return joined.drop("hour_index").fillna({"load_total_kw": 0.0})

    def quarantine(self) -> DataFrame:
        """Return the rejected lines of the current files, with their ``path`` and ``reason``."""
        snapshot = self.store.read_json("published")
        lines = self.rejected.as_of(snapshot["rejected"]).read()
        ledger = self.ledger(snapshot["n_deliveries"])
        return lines.join(ledger, ["file_id", "generation"]).select(
            "path", "line_no", "line", "reason"
        )

    def changes(self) -> DataFrame:
        """Return the files that the latest sync detected as added, appended to, rewritten or deleted."""
        latest_batch_id = self.store.read_json("published")["n_deliveries"] - 1
        return self.store.read(f"deliveries/{latest_batch_id}/changes", CHANGES_SCHEMA)


def sync_exports(spark: SparkSession, files_dir: str, output_dir: str) -> DataFrame:
    """Sync the stored hourly loads and totals with a directory of wide-format load files, and return them.

    Only files whose path, size or modification time changed are opened, and only the new lines of an appended
    file are parsed. Data from rewritten or deleted files is retracted. Rerun the job to recover from an interruption.
    """
    mirrored = MirroredLoads(Store(spark, output_dir))
    mirrored.add_folder(files_dir, mirror=True)
    return mirrored.read()
