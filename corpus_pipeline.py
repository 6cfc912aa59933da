"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the full output of the previous one. All but the last preserve the input schema.
The first stage drops null and empty texts; see ``loadweave.llm`` for how other edge cases are handled.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadweave.llm import decontamination, line_dedup, near_dedup, piece_codec, quality
from loadweave.llm.corpus import read_corpus_table
from loadweave.llm.queries import PIECE_MODEL
from loadweave.operators.parallel import repartition_small_scan
from loadweave.sources import files
from loadweave.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents left empty.

    Duplicate documents count once, so they reach the next stage intact, where one of them is kept.
    """
    return line_dedup.drop_common_lines(
        docs, line_dedup.LineDedupConfig(copies_count_once=True)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark", "item_id", "text")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return piece_codec.encode(docs, PIECE_MODEL)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage.

    If ``output_dir`` is set, a rerun on unchanged inputs resumes after the last completed stage.
    """
    store = Store(spark, output_dir)
    docs = read_corpus_table(
        spark, sf_dir, "documents", "doc_id", "text", "lang", "source"
    )
    version = files.fingerprint(
        spark,
        [files.join(sf_dir, f"{name}.parquet") for name in ("documents", "benchmark")],
    )

    def write_stage(name: str, stage: Callable, df: DataFrame) -> str:
        store.write(name, stage(spark, repartition_small_scan(df), sf_dir))
        return store.version(name)

    for name, stage in STAGES:
        version = store.remembered(
            f"finished/{name}",
            {"inputs": version},
            partial(write_stage, name, stage, docs),
        )
        docs = spark.read.parquet(store.path(name))
    return docs
