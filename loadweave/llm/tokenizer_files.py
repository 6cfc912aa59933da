"""Loading of tokenizer files, which are read once on the driver and sent to the executors with the job."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

from loadweave.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer from a URI or local file. Relative paths are resolved against ``$TOKENIZER_DIR`` if set."""
    if "://" in path:
        return files.read_bytes(spark, path)
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
