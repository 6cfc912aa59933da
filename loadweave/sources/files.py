"""Small-file utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.functions.numbers import checksum
from loadweave.limits import parallelism


def join(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the non-empty files at ``paths`` without reading their contents.

    ``uri`` is the file path as reported by a scan. ``stamp`` changes with the ``path``, size or modification time.
    """
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    stamp = F.concat_ws(
        ":", F.xxhash64("path"), "length", F.unix_millis("modificationTime")
    )
    listing_df = files_df.select(
        "path", F.col("_metadata.file_path").alias("uri"), stamp.alias("stamp")
    )
    return listing_df.coalesce(parallelism(spark))


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str | None:
    """Return a checksum of the file stamps from ``list_files``, or None if ``paths`` is empty."""
    return (
        list_files(spark, paths).agg(checksum(["stamp"])).first()[0] if paths else None
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or directory to a new path."""
    delete_source = False
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        delete_source,
        spark._jsc.hadoopConfiguration(),
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, then atomically rename it to ``path``, which must not exist."""
    staging_path = join(path.rsplit("/", 1)[0], f"_draft-{uuid.uuid4().hex}")
    yield staging_path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} was written by another job")
    if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not publish {path}")


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically, so that readers never see a partial write."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def make_scratch_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named temporary directory that is deleted when the application exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
