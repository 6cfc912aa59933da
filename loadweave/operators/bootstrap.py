"""A paired block bootstrap for comparing two models' metrics on runs of any size.

Adjacent hours are autocorrelated, so whole blocks of samples are resampled (Carlstein, 1986), with the same
draws for both models. The metrics depend on a block only through its two confusion matrices, so blocks with
identical matrices are grouped into one pattern. A run's patterns are hash-partitioned into shards. Each
resample first allocates the run's draws across shards, which every shard computes identically from the seed,
and then across the patterns within each shard. The result is an exact multinomial sample, even though no
task needs more than one shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.functions.matrices import to_lists, to_matrix
from loadweave.limits import limit
from loadweave.operators.joins import Lookup
from loadweave.operators.metrics import CONFUSION_CELLS
from loadweave.operators.parallel import repartition_by_keys
from loadweave.operators.staging import checkpoint_df

MODELS = ("tree", "gcn")
METRICS = ("accuracy", "precision", "recall", "f1")
INTERVAL_PERCENTS = (2.5, 97.5)

_GAINS_SCHEMA = "run_id bigint, metric string, n_pairs bigint, n_blocks bigint, gain double, gain_low double, gain_high double"
_BYTES_PER_DRAW = 32


def _compute_gains(confusion_counts: np.ndarray) -> np.ndarray:
    """Compute the GCN-minus-tree difference in each of ``METRICS`` for each row of both models' confusion counts."""
    tn, fp, fn, tp = confusion_counts.reshape(-1, len(MODELS), len(CONFUSION_CELLS)).T
    fractions = [
        (tn + tp, tn + fp + fn + tp),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    ]
    scores = np.array(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in fractions]
    )
    return scores[:, 1] - scores[:, 0]


def _confidence_intervals(
    run_id: int, n_blocks: int, confusion_counts: np.ndarray
) -> pa.Table:
    """Build a run's gains and percentile intervals from its observed counts (first row) and resampled counts."""
    gains = _compute_gains(confusion_counts)
    sizes = {
        "n_pairs": int(confusion_counts[0].sum()) // len(MODELS),
        "n_blocks": n_blocks,
    }
    low, high = np.percentile(gains[:, 1:], INTERVAL_PERCENTS, axis=1)
    run_columns = {
        name: [value] * len(METRICS)
        for name, value in ({"run_id": run_id} | sizes).items()
    }
    return pa.table(
        run_columns
        | {"metric": METRICS, "gain": gains[:, 0], "gain_low": low, "gain_high": high}
    )


def _sharded_patterns(
    pairs: DataFrame, block_length: int, patterns_per_shard: int
) -> DataFrame:
    """Return each run's distinct ``cells`` with their ``count`` and ``shard``, plus the sizes of all its ``shards``."""
    outcomes = (
        (model, *outcome) for model in MODELS for outcome in CONFUSION_CELLS.values()
    )
    counts = (
        F.count_if((pairs.y_true == actual) & (pairs[f"{model}_pred"] == predicted))
        for model, actual, predicted in outcomes
    )
    block_id = F.floor(pairs.sample_index.cast("decimal(19)") / block_length)
    blocks = pairs.groupBy("run_id", block_id).agg(F.array(*counts).alias("cells"))
    patterns = checkpoint_df(blocks.groupBy("run_id", "cells").count())
    shard_counts = Lookup(
        patterns.groupBy("run_id").agg(
            F.ceil(F.count("*") / patterns_per_shard).alias("n_shards")
        ),
        "run_id",
    )
    sharded = shard_counts.attach(patterns).withColumn(
        "shard", F.pmod(F.xxhash64("cells"), "n_shards")
    )
    shard_sizes = sharded.groupBy("run_id", "shard").agg(F.sum("count").alias("size"))
    shards_by_run = shard_sizes.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.array("shard", "size"))).alias("shards")
    )
    return Lookup(shards_by_run, "run_id").attach(sharded)


def bootstrap_gains(
    pairs: DataFrame, block_length: int, n_resamples: int, seed: int
) -> DataFrame:
    """Compute the GCN's ``gain`` over the trees, its confidence interval and the ``verdict`` per run and metric.

    ``pairs`` has one row per ``run_id`` and ``sample_index``, with ``y_true``, ``tree_pred`` and ``gcn_pred``.
    The interval is null for a run with a single block. The draws depend only on the seed and the run's own rows.
    """

    def resample(shard: pa.Table) -> tuple[int, int, np.ndarray]:
        first_row = shard[:1].to_pylist()[0]
        confusion_counts = to_matrix(shard["cells"])
        (shard_ids, shard_sizes), order = np.transpose(first_row["shards"]), np.lexsort(
            confusion_counts.T
        )
        counts = shard["count"].to_numpy()[order]
        run_seed = [seed % 2**64, first_row["run_id"] % 2**64]
        draws_by_shard = np.random.default_rng(run_seed).multinomial(
            shard_sizes.sum(), shard_sizes / shard_sizes.sum(), n_resamples
        )
        shard_draws = draws_by_shard[:, np.searchsorted(shard_ids, first_row["shard"])]
        resampled_counts = np.random.default_rng(
            [*run_seed, 1 + first_row["shard"]]
        ).multinomial(shard_draws, counts / counts.sum())
        return (
            first_row["run_id"],
            int(shard_sizes.sum()),
            np.vstack([counts, resampled_counts]) @ confusion_counts[order],
        )

    def compute_partial_sums(shard: pa.Table) -> pa.Table:
        run_id, n_blocks, confusion_counts = resample(shard)
        return pa.table(
            {
                "run_id": [run_id],
                "n_blocks": [n_blocks],
                "cells": to_lists(confusion_counts[None]),
            }
        )

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        confusion_counts = sum(
            to_matrix(batch["cells"]).sum(axis=0) for batch in batches
        )
        yield from _confidence_intervals(
            key[0].as_py(),
            key[1].as_py(),
            confusion_counts.reshape(n_resamples + 1, -1),
        ).to_batches()

    patterns_per_shard = max(
        1, limit(pairs.sparkSession, "taskBytes") // (n_resamples * _BYTES_PER_DRAW)
    )
    patterns = _sharded_patterns(pairs, block_length, patterns_per_shard)
    shard_keys = ["run_id", "shard"]
    single_shard, multi_shard = (
        repartition_by_keys(patterns.filter(condition), *shard_keys).groupBy(shard_keys)
        for condition in ("n_shards = 1", "n_shards > 1")
    )
    partial_sums = multi_shard.applyInArrow(
        compute_partial_sums, "run_id bigint, n_blocks bigint, cells array<bigint>"
    )
    gains = partial_sums.groupBy("run_id", "n_blocks").applyInArrow(
        merge_partial_sums, _GAINS_SCHEMA
    )
    gains = gains.union(
        single_shard.applyInArrow(
            lambda shard: _confidence_intervals(*resample(shard)), _GAINS_SCHEMA
        )
    )
    bounds = {
        name: F.when(F.col("n_blocks") > 1, F.col(name))
        for name in ("gain_low", "gain_high")
    }
    verdict = (
        F.when(F.col("gain_low") > 0, "gcn")
        .when(F.col("gain_high") < 0, "tree")
        .otherwise("unclear")
    )
    return gains.withColumns(bounds).withColumn("verdict", verdict)
