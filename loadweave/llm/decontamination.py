"""Benchmark decontamination: detect benchmark items in documents to keep test data out of training data.

See ``item_search`` for the algorithm. Documents are fingerprinted once, regardless of benchmark size. A
benchmark measured to be small is broadcast, which avoids a shuffle. A larger one is joined to the document
fingerprints on their Hamming blocks. Both plans return the same result.

Every item with at least one word is searched for. Duplicate items count once; null and empty items never match.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.llm.batches import apply_in_batches, broadcast_factory
from loadweave.llm.corpus import (
    document_key,
    join_by_document,
    unique_column_name,
    sanitized_text,
)
from loadweave.llm.item_search import (
    MATCHES_TYPE,
    WINDOWS_TYPE,
    ItemIndex,
    BenchmarkItems,
    DecontaminationConfig,
    TokenizedTexts,
    window_size_and_stride,
)
from loadweave.llm.simhash import hamming_join
from loadweave.operators.joins import Lookup
from loadweave.operators.staging import staged


def _find_candidates(
    docs: DataFrame, items: Lookup, rules: DecontaminationConfig
) -> DataFrame:
    """Return each ``doc_key`` that has a window within the Hamming radius of an item window.

    The ``suspects`` column lists the candidate items and the document segments (``stretches``) to verify.
    """

    def fingerprint_windows(
        df: DataFrame, key_col: str, select_windows: Callable[[TokenizedTexts], dict]
    ) -> DataFrame:
        def fingerprint_batch(batch: pa.StringArray) -> pa.ListArray:
            texts = TokenizedTexts(batch)
            return texts.listed(select_windows(texts))

        return staged(
            df.select(
                key_col,
                F.inline(
                    apply_in_batches(sanitized_text(), fingerprint_batch, WINDOWS_TYPE)
                ),
            )
        )

    item_windows = fingerprint_windows(
        items.table, "item", TokenizedTexts.item_windows
    ).withColumnRenamed("start", "offset")
    strides = dict(
        window_size_and_stride(length)
        for _, length in item_windows.groupBy("size").min("n_words").collect()
    )
    doc_windows = fingerprint_windows(
        docs.select(document_key(), "text"),
        "doc_key",
        partial(TokenizedTexts.sliding_windows, strides=strides),
    )
    segment = F.expr("greatest(start - offset, 0) div n_words").alias("stretch")
    window_matches = hamming_join(
        doc_windows.drop("n_words"), item_windows, rules.radius
    ).select("doc_key", "item", segment)
    candidates = staged(
        window_matches.groupBy("doc_key", "item").agg(
            F.collect_set("stretch").alias("stretches")
        )
    )
    candidate_struct = F.struct("item_id", "text", "stretches")
    return (
        items.attach(candidates)
        .groupBy("doc_key")
        .agg(F.collect_list(candidate_struct).alias("suspects"))
    )


def _with_matches(
    docs: DataFrame, output_col: str, benchmark: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Add each document's benchmark matches as ``output_col``, of type ``MATCHES_TYPE``."""
    distinct_items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    items = Lookup(
        staged(distinct_items.withColumn("item", F.monotonically_increasing_id())),
        "item",
        stored=True,
    )
    if items.is_small:
        get_index = broadcast_factory(
            docs.sparkSession,
            partial(ItemIndex, items.table.drop("item").toArrow(), rules),
        )
        return docs.withColumn(
            output_col,
            apply_in_batches(
                sanitized_text(), lambda texts: get_index().matches(texts), MATCHES_TYPE
            ),
        )

    @F.arrow_udf(MATCHES_TYPE)
    def verify_candidates(texts: pa.Array, candidate_items: pa.Array) -> pa.Array:
        ids, item_texts, segments = candidate_items.flatten().flatten()
        item_idx = segments.value_parent_indices()
        candidate_arrays = (
            candidate_items.value_parent_indices().take(item_idx),
            item_idx,
            segments.flatten(),
        )
        candidates = zip(*(array.to_pylist() for array in candidate_arrays))
        return BenchmarkItems(ids, item_texts, rules).verify(
            TokenizedTexts(texts.cast(pa.string())), candidates
        )

    joined_df = join_by_document(
        docs,
        _find_candidates(docs, items, rules).withColumnRenamed("suspects", output_col),
        "left",
    )
    text = F.when(F.col(output_col).isNotNull(), sanitized_text()).otherwise("")
    return joined_df.withColumn(
        output_col, verify_candidates(text, F.coalesce(output_col, F.array()))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per match: ``doc_key``, ``item_id``, ``first_word``, ``similarity`` and ``item_words``."""
    matches_df = _with_matches(
        docs.select("doc_id", "text"), "matches", benchmark, rules
    )
    return matches_df.select(document_key(), "matches").select(
        "doc_key", F.inline("matches")
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of distinct matched item ids (``n_items``).

    ``item_id``, ``first_word`` and ``similarity`` describe the best match, with ties broken by the
    smallest item id. Clean documents, including null and empty ones, have similarity 0 and nulls in
    the other two columns. Very short items, such as "yes", can match by chance; use
    ``longest_item_words`` to identify these false positives.
    """
    matches_df = _with_matches(
        docs.select("doc_id", "text"), "matches", benchmark, rules
    )
    sortable_matches = F.transform(
        "matches", lambda match: F.struct(-match["similarity"], match.alias("match"))
    )
    return matches_df.withColumn(
        "closest", F.array_min(sortable_matches)["match"]
    ).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size(F.array_distinct("matches.item_id")).cast("bigint").alias("n_items"),
        "closest.item_id",
        "closest.first_word",
        F.coalesce("closest.similarity", F.lit(0.0)).alias("similarity"),
        F.coalesce(F.array_max("matches.item_words"), F.lit(0)).alias(
            "longest_item_words"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all input columns."""
    matches_col = unique_column_name(docs, "matches")
    return (
        _with_matches(docs, matches_col, benchmark, rules)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )
