"""Versioned storage for a job's outputs.

Every write creates a new numbered version, such as ``<root>/<name>/v000001``, and readers use the latest
committed one. A rerun therefore replaces a table without deleting anything, and a partial write is
never read as a result.
"""

import io
import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow.parquet as pq
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadweave.errors import MissingOutputError
from loadweave.operators.staging import (
    to_arrow_table,
    get_parquet_options,
    create_scratch_dir,
)
from loadweave.sources import files

SUCCESS_MARKER = "_SUCCESS"
_DOCUMENT_FILENAME = "document.json"
_VERSION_PATTERN = re.compile(r"v(\d+)")

log = logging.getLogger(__name__)


class Store:
    """Named tables, documents and models under a root folder, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else create_scratch_dir(spark, "output")
        self._last_written: dict[str, int] = {}

    def child(self, name: str) -> "Store":
        """Return a store rooted at the given subfolder."""
        return Store(self.spark, files.join(self.root, name))

    def _versions(self, name: str) -> list[int]:
        matches = map(
            _VERSION_PATTERN.fullmatch,
            files.list_names(self.spark, files.join(self.root, name)),
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def _version_path(self, name: str, version: int) -> str:
        return files.join(self.root, name, f"v{version:06d}")

    def _newest_complete(self, name: str) -> str | None:
        paths = (self._version_path(name, version) for version in self._versions(name))
        return next(
            (
                path
                for path in paths
                if files.exists(self.spark, files.join(path, SUCCESS_MARKER))
            ),
            None,
        )

    def has(self, name: str) -> bool:
        """Return whether a committed version exists."""
        return self._newest_complete(name) is not None

    def path(self, name: str) -> str:
        """Return the path of the latest committed version."""
        path = self._newest_complete(name)
        if path is None:
            raise MissingOutputError(f"no complete '{name}' is stored in {self.root}")
        return path

    def version(self, name: str) -> str:
        """Return the name of the latest committed version."""
        return self.path(name).rsplit("/", 1)[1]

    def next_path(self, name: str) -> str:
        """Allocate the path for a new version, which is committed once it contains the success marker."""
        version = self._last_written.get(name)
        if version is None or files.exists(
            self.spark, self._version_path(name, version + 1)
        ):
            version = max(self._versions(name), default=0)
        self._last_written[name] = version + 1
        return self._version_path(name, version + 1)

    @contextmanager
    def bundle(self, name: str) -> Iterator["Store"]:
        """Yield a store for a new multi-part version, and commit it only after all parts are written."""
        path = self.next_path(name)
        yield Store(self.spark, path)
        files.write_bytes_atomic(self.spark, files.join(path, SUCCESS_MARKER), b"")

    def export(
        self,
        name: str,
        frame: DataFrame,
        file_format: str,
        *,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> str:
        """Write the rows in their existing order, in any Spark format, and return the output path."""
        path = self.next_path(name)
        writer = (
            frame.write.format(file_format)
            .partitionBy(*partition_by)
            .options(**options)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def write(
        self,
        name: str,
        frame: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str | Column] = (),
    ) -> DataFrame:
        """Write a compressed Parquet table and return a DataFrame that reads it back."""
        output_df = frame.orderBy(*partition_by, *order_by) if order_by else frame
        path = self.export(
            name,
            output_df,
            "parquet",
            partition_by=partition_by,
            **get_parquet_options(frame),
        )
        return self.spark.read.schema(frame.schema).parquet(path).select(frame.columns)

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the columns of ``schema`` from a stored table."""
        struct_type = StructType.fromDDL(schema)
        return (
            self.spark.read.schema(struct_type)
            .parquet(self.path(name))
            .select(struct_type.names)
        )

    def _write_file(self, name: str, file_name: str, content: bytes) -> None:
        with self.bundle(name) as version_store:
            files.write_bytes_atomic(
                self.spark, files.join(version_store.root, file_name), content
            )

    def write_model(self, name: str, model: MLWritable) -> None:
        """Save an MLlib model. To load it, pass ``path(name)`` to the model class's ``load``."""
        with self.bundle(name) as version_store:
            model.save(version_store.root)

    def write_rows(self, name: str, rows: Sequence[dict], schema: str) -> None:
        """Write a few parameter or result rows as a Parquet table, without running a Spark job."""
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table(rows, schema), buffer)
        self._write_file(name, "part-00000.parquet", buffer.getvalue())

    def write_figures(self, name: str, metrics: dict[str, float | None]) -> None:
        """Write numeric metrics as a table with ``key`` and ``value`` columns."""
        rows = [
            {"key": key, "value": None if value is None else float(value)}
            for key, value in metrics.items()
        ]
        self.write_rows(name, rows, "key string, value double")

    def read_rows(self, name: str) -> list[dict]:
        """Read the rows written by ``write_rows``."""
        content = files.read_bytes(
            self.spark, files.join(self.path(name), "part-00000.parquet")
        )
        return pq.ParquetFile(io.BytesIO(content)).read().to_pylist()

    def write_json(self, name: str, document: dict | list) -> None:
        """Write a small JSON document."""
        self._write_file(
            name,
            _DOCUMENT_FILENAME,
            json.dumps(document, indent=2, default=str).encode(),
        )

    def read_json(self, name: str) -> dict | list:
        """Read the document written by ``write_json``."""
        return json.loads(
            files.read_bytes(
                self.spark, files.join(self.path(name), _DOCUMENT_FILENAME)
            )
        )

    def remembered[T](self, name: str, cache_key: dict, compute: Callable[[], T]) -> T:
        """Return the last cached result if ``cache_key`` matches; otherwise run ``compute`` and cache its result."""
        if self.has(name):
            if (cached := self.read_json(name)).get("basis") == cache_key:
                return cached["result"]
            # Invalidate the cache first: even a partial rerun can replace the previous run's other outputs.
            self.write_json(name, {"basis": {}})
        result = compute()
        self.write_json(name, {"basis": cache_key, "result": result})
        return result

    def report(self, name: str, findings: dict | list) -> None:
        """Log findings for the job's operator, and save them under ``reports`` if they have changed."""
        log.info("%s: %s", name, findings)
        name = f"reports/{name}"
        if not (self.has(name) and self.read_json(name) == findings):
            self.write_json(name, findings)
