"""Corpus queries over the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadweave.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    piece_codec,
    quality,
    secret_scan,
    token_counts,
)
from loadweave.llm.corpus import read_corpus_table, read_documents
from loadweave.llm.embedding_dedup import EmbeddingDedupConfig, group_embeddings
from loadweave.llm.hard_negatives import mine_hard_negatives
from loadweave.llm.language_id import LanguageIdentifier
from loadweave.llm.license_scan import scan_licenses
from loadweave.llm.manifest import Manifest
from loadweave.llm.minhash import NearDedupConfig
from loadweave.llm.toxicity import ToxicityModel
from loadweave.llm.vectors import read_embeddings
from loadweave.sources.store import Store

PIECE_MODEL = "piece_bpe_32k.model"
ANCHOR_EVERY = 50


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``n_folds`` equals ``fold``, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each document's closest item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark", "item_id", "text")
    return decontamination.contamination(read_documents(spark, data_dir), benchmark)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return quality.assess_quality(read_documents(spark, data_dir)).drop("doc_key")


def group_near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate group, and flag the one to keep per group."""
    config = NearDedupConfig(shingle_words=shingle_words)
    return near_dedup.near_duplicate_groups(
        read_documents(spark, data_dir), config
    ).drop("doc_key")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the secrets in each document.

    ``source`` is treated as the repository, and the part before its first slash as the owner. Spans are
    formatted as ``kind:start:end``; ``base_sha256`` hashes only the spans whose kind is in ``BASE_PATTERNS``.
    """
    source, spans = F.col("source"), F.col("spans")
    findings = secret_scan.secret_spans(
        read_documents(spark, data_dir), source, F.substring_index(source, "/", 1)
    )
    base_kinds = [pattern.name for pattern in secret_scan.BASE_PATTERNS]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter(spans, lambda span: span[field].isin(*values))

    def format_spans(selected_spans: Column) -> Column:
        return F.array_join(
            F.transform(
                selected_spans,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
        format_spans(filter_spans("verdict", "live")).alias("live_spans"),
        F.size(filter_spans("verdict", "example")).cast("bigint").alias("n_examples"),
    )


def identify_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's license from its own notices or from its ``path`` within its ``repository``."""
    return scan_licenses(
        read_corpus_table(
            spark, data_dir, "documents", "doc_id", "repository", "path", "text"
        )
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are ``held_out`` of training for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels", "doc_id", "toxic")
    scores = ToxicityModel.fit(docs, labels.filter(~is_held_out)).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "score", predicted
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's boilerplate lines, and return the SHA-256 of the remaining text."""
    deduplicated = line_dedup.with_deduplicated_text(
        read_documents(spark, data_dir).select("doc_id", "text"), "kept"
    )
    return deduplicated.select(
        "doc_id",
        "kept.n_lines",
        "kept.n_dropped",
        F.sha2("kept.text", 256).alias("kept_sha256"),
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = PIECE_MODEL,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's tokens, and flag documents that exceed the context length ``limit``."""
    counts = token_counts.token_counts(read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def encode_pieces(
    spark: SparkSession, data_dir: str, *, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check whether they decode back to the original text."""
    return piece_codec.encode(read_documents(spark, data_dir), model)


def group_similar_embeddings(
    spark: SparkSession, data_dir: str, *, min_cosine: float = 0.98
) -> DataFrame:
    """Return each embedding's near-duplicate count and group, and flag the one to keep per group."""
    return group_embeddings(
        read_embeddings(spark, data_dir), EmbeddingDedupConfig(min_cosine)
    )


def record_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Merkle manifest of the documents, and return each document's leaf, inclusion proof and root."""
    manifest = Manifest.build(read_documents(spark, data_dir))
    manifest.save(Store(spark, output_dir))
    root = F.lit(manifest.root).cast("string").alias("root")
    return manifest.prove(manifest.leaves).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", root, "proof"
    )


def audit_documents(
    spark: SparkSession, data_dir: str, *, manifest_dir: str
) -> DataFrame:
    """For each document in a saved manifest, verify its copy in ``data_dir`` against the Merkle root."""
    audited = Manifest.load(Store(spark, manifest_dir)).audit(
        read_documents(spark, data_dir)
    )
    return audited.select(
        F.col("id").alias("doc_id"), "leaf", "shown_leaf", "folded_root", "verified"
    )


def mine_negatives(
    spark: SparkSession, data_dir: str, *, anchor_every: int = ANCHOR_EVERY
) -> DataFrame:
    """Mine hard negatives for the positives of each embedding whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        read_embeddings(spark, data_dir), F.col("vec_id") % anchor_every == 0
    )
