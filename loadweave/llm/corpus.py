"""Helpers for reading a corpus and joining per-document results back to it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.operators.joins import Lookup
from loadweave.operators.parallel import repartition_small_scan
from loadweave.sources import files
from loadweave.sources.tables import require_columns

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *required_columns: str
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, raising an error if a required column is missing."""
    df = spark.read.parquet(files.join(data_dir, f"{name}.parquet"))
    require_columns(df, required_columns, name)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is too small for Spark to split."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    )


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> Column:
    """Build the ``doc_key`` join key, which matches rows to their results even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_document(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents to per-document results on ``doc_key``, then drop the join key.

    The results table grows with the corpus, so it is never broadcast, however well it compresses.
    """
    join_key = unique_column_name(docs, "doc_key")
    keyed_results = results.withColumnRenamed("doc_key", join_key).hint("merge")
    return (
        docs.withColumn(join_key, document_key())
        .join(keyed_results, join_key, how)
        .drop(join_key)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_key``, keeping all document columns."""
    return join_by_document(docs, excluded.select("doc_key"), "left_anti")


def balanced_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Take a stratified sample by hash of ``doc_id``, giving each ``label`` an equal expected share of ``size``.

    Labels with fewer rows than their share are kept in full. ``weight`` is the inverse sampling probability.
    """
    label_counts = Lookup(
        df.groupBy("label").agg(F.count("*").alias("n_rows")), "label"
    )
    weight = F.greatest(F.col("n_rows") * label_counts.n_rows / size, F.lit(1.0))
    unit_hash = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2.0**53
    return (
        label_counts.attach(df)
        .withColumn("weight", weight)
        .filter(unit_hash * F.col("weight") < 1)
        .drop("n_rows")
    )
