"""Approximate search for highly correlated meter pairs using locality-sensitive hashing (LSH).

Each meter gets a random-hyperplane (SimHash) signature: the smaller the angle between two profiles,
the more bits match (Charikar, 2002). Each of several hash tables buckets the meters by a random
sample of those bits. Within a bucket only the compact signatures are compared, and only pairs with
similar signatures have their profiles fetched to compute the exact correlation.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.functions.matrices import to_lists, to_matrix
from loadweave.limits import limit
from loadweave.operators.correlation import EDGES_SCHEMA, Correlations
from loadweave.operators.edge_tiles import EdgeTiles
from loadweave.operators.joins import Lookup
from loadweave.operators.pair_tiles import (
    PairStrip,
    StripReducer,
    meets_threshold,
    reduce_group_pairs,
)
from loadweave.operators.staging import checkpoint_df

_SIGNATURE_BITS = 512
_METERS_PER_BUCKET = 256
# A pair exactly at the threshold shares no bucket with probability _MISS_RATE, and fails the signature filter only
# if its Hamming distance is _SLACK standard deviations above the mean. The combined false negative rate is under 1%.
_MISS_RATE = 0.003
_SLACK = 3.0
_PAIRS_PER_CALL = 256


def _signatures_to_unit_vectors(signatures: pa.ChunkedArray) -> np.ndarray:
    """Convert signatures to unit vectors whose dot products are 1 minus twice the normalised Hamming distance."""
    bits = np.unpackbits(to_matrix(signatures).view(np.uint8), axis=1)
    return (bits - np.float32(0.5)) * np.float32(2 / math.sqrt(_SIGNATURE_BITS))


def _compute_signatures(
    correlations: Correlations, n_tables: int, n_bits: int, seed: int
) -> DataFrame:
    """Return each meter's signature in the ``profile`` column and its ``buckets``, one per hash table."""
    width = correlations.width
    unit_rows = correlations.unit_rows

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        hyperplanes = rng.standard_normal((width, _SIGNATURE_BITS), np.float32)
        sampled_bits = rng.integers(_SIGNATURE_BITS, size=(n_tables, n_bits))
        for batch in batches:
            signs = unit_rows(batch["profile"]).astype(np.float32) @ hyperplanes > 0
            buckets = np.stack(
                [signs[:, bits] @ (1 << np.arange(n_bits)) for bits in sampled_bits],
                axis=1,
            )
            columns = np.packbits(signs, axis=1).view(np.int64), buckets + (
                np.arange(n_tables) << n_bits
            )
            yield pa.record_batch(
                [batch["meter_id"], *map(to_lists, columns)],
                ["meter_id", "profile", "buckets"],
            )

    return correlations.profiles.mapInArrow(
        hash_batches, "meter_id string, profile array<bigint>, buckets array<bigint>"
    )


def _candidates(
    correlations: Correlations, threshold: float, seed: int, bucket_meters: int
) -> DataFrame:
    """Return the distinct pairs that share a bucket and have similar signatures. Large buckets are tiled."""
    p_mismatch = max(math.acos(threshold) / math.pi, 1 / _SIGNATURE_BITS)
    n_bits = math.ceil(math.log2(max(correlations.n_meters / bucket_meters, 2)))
    n_tables = math.ceil(
        math.log(_MISS_RATE) / math.log1p(-((1 - p_mismatch) ** n_bits))
    )
    max_distance = p_mismatch + _SLACK * math.sqrt(
        p_mismatch * (1 - p_mismatch) / _SIGNATURE_BITS
    )

    signatures_df = checkpoint_df(
        _compute_signatures(correlations, n_tables, n_bits, seed)
    )
    members_df = signatures_df.select(
        "meter_id", "profile", F.explode("buckets").alias("group")
    )
    block_size = max(2, limit(correlations.spark, "taskBytes") // (4 * _SIGNATURE_BITS))
    bucket_sizes_df = members_df.groupBy("group").count().filter(F.col("count") > 1)
    buckets = Lookup(
        bucket_sizes_df.select(
            "group", F.ceil(F.col("count") / block_size).alias("n_blocks")
        ),
        "group",
    )
    n_tiles = buckets.n_rows + n_tables * (correlations.n_meters // block_size)
    reducer = StripReducer(
        PairStrip.named,
        "src string, dst string, r float",
        1 - 2 * max_distance,
        _signatures_to_unit_vectors,
    )
    return (
        reduce_group_pairs(buckets.attach(members_df), n_tiles, reducer)
        .select("src", "dst")
        .distinct()
    )


def likely_edges(
    correlations: Correlations,
    threshold: float,
    seed: int,
    bucket_meters: int = _METERS_PER_BUCKET,
) -> DataFrame:
    """Approximate ``correlations.edges(threshold)`` with high recall and no false positives."""
    unit_rows = correlations.unit_rows

    def verify_candidates(pairs: pa.Table, meters: pa.Table) -> pa.Table:
        vectors = unit_rows(meters["vector"])
        endpoints = np.stack(
            [
                pc.index_in(pairs[name], meters["node"].combine_chunks())
                for name in ("src", "dst")
            ]
        )
        chunks = np.split(
            endpoints, range(_PAIRS_PER_CALL, len(pairs), _PAIRS_PER_CALL), axis=1
        )
        r = np.concatenate(
            [np.vecdot(vectors[src], vectors[dst]) for src, dst in chunks]
        ).clip(-1.0, 1.0)
        return pa.table({"src": pairs["src"], "dst": pairs["dst"], "r": r}).filter(
            meets_threshold(r, threshold)
        )

    candidates_df = _candidates(correlations, threshold, seed, bucket_meters)
    tiles = EdgeTiles(
        candidates_df, correlations.n_meters, correlations.width, ["src", "dst"]
    )
    return tiles.map(
        correlations.profiles.toDF("node", "vector"), verify_candidates, EDGES_SCHEMA
    )
