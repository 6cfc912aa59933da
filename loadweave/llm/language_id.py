"""Language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadweave.llm import byte_network
from loadweave.llm.batches import (
    expand_group_indices,
    apply_in_batches,
    offsets_of,
    to_struct_array,
    to_utf8_buffers,
)
from loadweave.llm.byte_network import PAD_BYTE, ByteNetwork, NetworkSettings
from loadweave.llm.corpus import balanced_sample, sanitized_text
from loadweave.sources.store import Store

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# The sample size is random, so target slightly below the limit to avoid truncating the sample.
_BOUND_FRACTION = 0.95


def to_byte_windows(
    texts: pa.StringArray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lowercased texts into padded byte windows and return them with the index of each text's first window."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    n_windows = np.maximum(-(-lengths // window_bytes), 1)
    text_idx, window_idx = expand_group_indices(n_windows)
    windows = np.full((len(text_idx), window_bytes), PAD_BYTE, np.uint8)
    windows[
        np.arange(window_bytes)
        < (lengths[text_idx] - window_bytes * window_idx)[:, None]
    ] = data
    return windows, offsets_of(n_windows)[:-1]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier and its class labels."""

    languages: list[str]
    network: ByteNetwork | None
    window_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_documents: int = 20_000,
        windows_per_document: int = 8,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "LanguageIdentifier":
        """Train on the documents that have a ``lang`` label and contain at least one letter.

        ``max_documents`` is split evenly across languages. Windows are sampled from any position in
        those documents, and only the windows are collected to the driver: at most
        ``max_documents * windows_per_document`` rows.
        """
        labelled_df = docs.select(
            "doc_id",
            sanitized_text().alias("text"),
            F.col("lang").cast("string").alias("label"),
        )
        sample_df = balanced_sample(
            labelled_df.dropna(subset="label"),
            _BOUND_FRACTION * max_documents,
            settings.seed,
        )
        exploded_df = sample_df.withColumn(
            "draw", F.explode(F.sequence(F.lit(1), F.lit(windows_per_document)))
        )
        n_starts = F.greatest(F.length("text") - settings.window_bytes + 1, F.lit(1))
        start = F.pmod(F.hash("doc_id", "draw"), n_starts) + 1
        passages_df = exploded_df.select(
            "label", F.substring("text", start, settings.window_bytes).alias("passage")
        )
        training_df = passages_df.filter(F.col("passage").rlike(_LETTER_PATTERN)).limit(
            max_documents * windows_per_document
        )
        examples = training_df.toArrow().sort_by(
            [("label", "ascending"), ("passage", "ascending")]
        )
        if not examples.num_rows:
            return cls([], None, settings.window_bytes)
        labels = examples["label"].combine_chunks().dictionary_encode()
        windows, first_window_idx = to_byte_windows(
            examples["passage"].combine_chunks().cast(pa.string()),
            settings.window_bytes,
        )
        network = byte_network.train(
            windows[first_window_idx],
            labels.indices.to_numpy(),
            len(labels.dictionary),
            settings,
        )
        return cls(labels.dictionary.to_pylist(), network, settings.window_bytes)

    def save(self, store: Store) -> None:
        """Save the model as a new version of ``language_model``."""
        weights = (
            [param.tolist() for param in self.network.parameters]
            if self.network
            else []
        )
        payload = {
            "languages": self.languages,
            "window_bytes": self.window_bytes,
            "weights": weights,
        }
        store.write_json("language_model", payload)

    @classmethod
    def load(cls, store: Store) -> "LanguageIdentifier":
        """Load a model written by ``save``."""
        payload = store.read_json("language_model")
        weights = [np.array(param, np.float32) for param in payload["weights"]]
        network = ByteNetwork(weights[:-2], *weights[-2:]) if weights else None
        return cls(payload["languages"], network, payload["window_bytes"])

    def _guess(self, texts: pa.StringArray) -> pa.StructArray:
        if self.network is None:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        windows, first_window_idx = to_byte_windows(texts, self.window_bytes)
        n_bytes = (windows != PAD_BYTE).sum(axis=1, keepdims=True)
        class_scores = np.add.reduceat(
            self.network.probabilities(windows) * np.maximum(n_bytes, 1),
            first_window_idx,
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter,
                pa.array(self.languages).take(class_scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(
                has_letter, class_scores.max(axis=1) / class_scores.sum(axis=1), 0.0
            ),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred`` and ``score``, using only its text and without a shuffle.

        Class probabilities are averaged over a text's windows, weighted by byte count. The score is the
        top language's average probability, with ties broken alphabetically. Texts without a letter get
        ``und`` with score 0, as do all texts if there was no training data.
        """
        prediction = apply_in_batches(
            sanitized_text(), self._guess, "lang_pred string, score double"
        )
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )
