"""Language identification with a byte-level convolutional network.

The network is trained on one window per document from a bounded sample of labelled documents. Inference
covers every byte of every text, window by window, and a document's probabilities are the mean over its
windows, weighted by letter count. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tillstar.llm.arrays import flatten_bytes, lengths_to_offsets, offsets_to_run_ids
from tillstar.llm.byte_network import ByteNetwork
from tillstar.llm.sampling import stratified_sample
from tillstar.llm.workers import apply_batch_udf

UNDETERMINED = "und"
WINDOW_BYTES = 96
TRAINING_DOCS = 20_000
TRAINING_STEPS = 600
MIN_SCORE = 0.5

# This byte never occurs in valid UTF-8, so it is safe for padding the last window.
_PADDING_BYTE = 0xFF


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into consecutive byte windows, returning the windows and each one's text index."""
    data, offsets = flatten_bytes(texts)
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
    text_indices = offsets_to_run_ids(window_offsets)
    starts = (
        offsets[text_indices]
        + (np.arange(len(text_indices)) - window_offsets[text_indices]) * WINDOW_BYTES
    )
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    windows[
        np.arange(WINDOW_BYTES) >= (offsets[text_indices + 1] - starts)[:, None]
    ] = _PADDING_BYTE
    return windows, text_indices


def _count_letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the bytes in each window that are ASCII letters or part of a non-ASCII character."""
    lowercased = windows | 0x20
    is_letter = ((lowercased >= ord("a")) & (lowercased <= ord("z"))) | (
        (windows >= 0x80) & (windows != _PADDING_BYTE)
    )
    return np.count_nonzero(is_letter, axis=1)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork

    def predict_batch(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        if self.languages and has_letter.any():
            windows, text_indices = _split_into_windows(texts.filter(has_letter))
            weighted_probs = self.network.probabilities(windows) * _count_letter_bytes(
                windows
            )
            totals = np.array(
                [
                    np.bincount(text_indices, language_probs)
                    for language_probs in weighted_probs
                ]
            )
            labels[has_letter] = np.array(self.languages, object)[totals.argmax(axis=0)]
            scores[has_letter] = totals.max(axis=0) / totals.sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, `lang_pred`, and its probability, `score`."""
        return apply_batch_udf(
            self.predict_batch, text, "struct<lang_pred: string, score: double>"
        )


def train_language_model(
    docs: DataFrame,
    max_docs: int = TRAINING_DOCS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, collecting one window from each of at most `max_docs` rows.

    Rows with a null language or an empty or null text are ignored. If no rows remain, the model has no
    languages and predicts every text as undetermined.
    """
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    text_bytes = col("text").cast("binary")
    start = (
        pmod(sample_hash, greatest(ceil(length(text_bytes) / WINDOW_BYTES), lit(1)))
        * WINDOW_BYTES
        + 1
    )
    window = substring(text_bytes, start.cast("int"), lit(WINDOW_BYTES))
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", sample_hash.alias("draw"), window.alias("window")
    )
    sample = [
        row
        for row in stratified_sample(labelled, "lang", col("draw"), max_docs).collect()
        if row.window
    ]

    languages = sorted({row.lang for row in sample})
    network = ByteNetwork(len(languages), seed)
    if sample:
        windows, _ = _split_into_windows(
            pa.array([row.window for row in sample], pa.binary())
        )
        network.fit(
            windows, np.array([languages.index(row.lang) for row in sample]), steps
        )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score for each input row. Predictions depend only on the text.

    A text that is null or has no letters gets `und` with score 0, and ties go to the language that sorts
    first. Ids pass through unchanged, even if null or duplicated. Empty input returns an empty result.
    """
    return docs.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows whose predicted language is in `languages` (default: any known) and scores at least `min_score`.

    Texts that are null or have no letters are always dropped. The default threshold requires only a
    majority, since a valid document may quote another language at length.
    """
    prediction = model.predict("text")
    allowed = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )
