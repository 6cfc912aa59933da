"""Track the processed files of a growing table so that a job's next run reads only new files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.operators.staging import checkpoint_df, create_small_df
from loadweave.sources import files
from loadweave.sources.store import Store
from loadweave.sources.tables import read_table

_FILE_STAMP_SCHEMA = "uri string, stamp string"


class TableFileTracker:
    """Expose an input table's ``rows`` and track its processed files in the job's ``store``.

    A saved file listing is valid only for the ``progress`` value at which it was recorded. If the job
    has advanced since then, even by a partial run, the listing is stale and is ignored.
    """

    def __init__(self, store: Store, data_dir: str, name: str):
        self.store = store
        self.rows = read_table(store.spark, data_dir, name)
        paths = [files.escape_glob(unquote(uri)) for uri in self.rows.inputFiles()]
        listing_df = (
            files.list_files(store.spark, paths)
            if paths
            else create_small_df(store.spark, [], _FILE_STAMP_SCHEMA)
        )
        self.listed = checkpoint_df(listing_df.select("uri", "stamp"))

    def added_rows(self, progress: int) -> DataFrame | None:
        """Return the rows of new files, or None if no listing was saved or a processed file has changed."""
        if not self.store.has(name := f"input_files/{progress}"):
            return None
        processed_df = self.store.read(name, _FILE_STAMP_SCHEMA)
        if not processed_df.subtract(self.listed).isEmpty():
            return None
        new_uris = [row.uri for row in self.listed.subtract(processed_df).collect()]
        return self.rows.filter(F.col("_metadata.file_path").isin(new_uris))

    def record(self, progress: int) -> None:
        """Mark all listed files as processed."""
        self.store.write(f"input_files/{progress}", self.listed)
