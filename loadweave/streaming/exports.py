"""Streaming ingestion of wide-format load files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.sources import exports, text_files
from loadweave.sources.store import Store
from loadweave.streaming.feeds import AppendTable, FileStreamJob


class ExportIngestJob(FileStreamJob):
    """Parses each text file once, using its own header, into the ``readings`` and ``quarantine`` tables."""

    def __init__(self, store: Store):
        super().__init__(store)
        self.readings = AppendTable(store, "readings", exports.READINGS_SCHEMA)
        self.quarantine = AppendTable(store, "quarantine", exports.REJECTS_SCHEMA)

    def stream(self, feed_dir: str) -> DataFrame:
        return text_files.with_file_metadata(
            self.spark.readStream.load(feed_dir, "text", **text_files.LINE_READ_OPTIONS)
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        lines = exports.classify_lines(text_files.number_lines(rows))
        self.quarantine.append(batch_id, exports.get_rejected_lines(lines))
        self.readings.append(batch_id, exports.readings(lines))

    def result(self) -> DataFrame:
        """Return ingestion statistics per file and meter."""
        per_meter = self.readings.read().groupBy("file_id", "meter_id")
        return per_meter.agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("kw").isNull()).alias("n_missing"),
            F.sum(F.coalesce("kw", F.lit(0.0))).alias("sum_kw"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )


def ingest_landed_exports(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the folder's unprocessed wide-format load files and return a summary of the readings table."""
    job = ExportIngestJob(Store(spark, output_dir))
    job.start(feed_dir).awaitTermination()
    return job.result()
