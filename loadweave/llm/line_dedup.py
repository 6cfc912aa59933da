"""Remove boilerplate lines that occur in many documents, using only built-in DataFrame functions."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadweave.functions.text import strip
from loadweave.llm.copy_counts import estimate_copy_counts
from loadweave.llm.corpus import (
    WHITE_SPACE,
    WORD_PATTERN,
    document_key,
    join_by_document,
    unique_column_name,
    sanitized_text,
)
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for common lines: at least ``min_length`` code points after trimming, in at least ``min_documents`` documents."""

    min_documents: int = 10
    min_length: int = 1
    # Count each group of exact or near duplicates as one document. If near-dedup has not run yet, this prevents
    # a heavily duplicated document from having all its lines removed as boilerplate.
    copies_count_once: bool = False


def _lines() -> Column:
    return F.split(sanitized_text(), "\n")


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is equivalent only for ASCII input."""
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )


def _filter_by_group_frequency(
    docs_df: DataFrame, occurrences_df: DataFrame, min_groups: int
) -> DataFrame:
    """Return the line keys that occur in at least ``min_groups`` duplicate groups, weighting each of n copies by 1/n."""
    doc_lines_df = occurrences_df.select("doc_key", "key").distinct()
    copy_counts_df = doc_lines_df.join(
        estimate_copy_counts(docs_df, doc_lines_df).hint("merge"), "doc_key"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    n_groups = F.round(F.sum((1 / F.col("n_copies")).cast("decimal(16, 15)"))).alias(
        "n_groups"
    )
    return staged(
        copy_counts_df.groupBy("key")
        .agg(n_groups)
        .filter(F.col("n_groups") >= min_groups)
        .select("key")
    )


def find_common_lines(
    docs_df: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each ``doc_key`` that contains common lines, with their zero-based ``positions``.

    Lines are compared by a key formed by trimming ASCII whitespace and lowercasing A-Z.
    Only 128-bit hashes of the keys are shuffled, and hot keys are counted across many tasks to avoid skew.
    """
    # Compute the document key first: in the same select as the explode, it would rehash the full text for every line.
    keyed_df = docs_df.select(document_key(), "text")
    lines_df = keyed_df.select(
        "doc_key", F.posexplode(_lines()).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn("line", strip(F.col("line"), WHITE_SPACE)).filter(
        F.length("line") >= config.min_length
    )
    hashed_df = staged(
        trimmed_df.select(
            "doc_key",
            "position",
            F.unhex(F.md5(_ascii_lower(F.col("line")))).alias("key"),
        )
    )
    counts_df = hashed_df.groupBy("key").agg(
        F.count_distinct("doc_key").alias("n_documents")
    )
    common_lookup = Lookup(
        counts_df.filter(F.col("n_documents") >= config.min_documents).select("key"),
        "key",
    )
    occurrences_df = common_lookup.attach(hashed_df)
    if config.copies_count_once:
        occurrences_df = staged(occurrences_df)
        occurrences_df = common_lookup.alike(
            _filter_by_group_frequency(docs_df, occurrences_df, config.min_documents)
        ).attach(occurrences_df)
    return staged(
        occurrences_df.groupBy("doc_key").agg(
            F.collect_set("position").alias("positions")
        )
    )


def with_deduplicated_text(
    docs_df: DataFrame, output_col: str, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Add ``output_col``, a struct of the deduplicated ``text``, ``n_lines`` and ``n_dropped``.

    Common lines are removed and the rest are joined in their original order. Null or empty text counts
    as one empty line. The text is rebuilt within each row, never from shuffled lines.
    """
    dropped_col = unique_column_name(docs_df, f"{output_col}_dropped")
    lines_col = unique_column_name(docs_df, f"{output_col}_lines")
    common_lines_df = find_common_lines(docs_df, config).withColumnRenamed(
        "positions", dropped_col
    )
    joined_df = join_by_document(docs_df, common_lines_df, "left").withColumns(
        {lines_col: _lines(), dropped_col: F.coalesce(dropped_col, F.array())}
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    result = F.struct(
        F.array_join(
            F.transform(
                retained_positions, lambda position: F.col(lines_col)[position]
            ),
            "\n",
        ).alias("text"),
        F.size(lines_col).cast("bigint").alias("n_lines"),
        F.size(dropped_col).cast("bigint").alias("n_dropped"),
    )
    # The explode blocks predicate pushdown. A pushed-down filter would re-split the text for every line.
    return joined_df.withColumn(output_col, F.explode(F.array(result))).drop(
        dropped_col, lines_col
    )


def drop_common_lines(
    docs_df: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove common lines from ``text`` and update ``n_chars`` if that column exists.

    Rows without common lines are unchanged. Rows left with no words after the removal are dropped.
    """
    result_col = unique_column_name(docs_df, "kept")
    result = F.col(result_col)
    is_changed = result["n_dropped"] > 0
    new_values = {"text": result["text"], "n_chars": F.length(result["text"])}
    updates = {
        name: F.when(is_changed, new_values[name]).otherwise(F.col(name))
        for name in new_values.keys() & docs_df.columns
    }
    deduplicated_df = with_deduplicated_text(docs_df, result_col, config)
    return (
        deduplicated_df.filter(~is_changed | result["text"].rlike(WORD_PATTERN))
        .withColumns(updates)
        .drop(result_col)
    )
