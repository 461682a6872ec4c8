"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions vote on every document. A generative label model estimates their
accuracies and correlations from the whole corpus and converts the votes into probabilistic labels. A
logistic regression over words, stems and votes is trained on those labels, so it generalizes to words
that no labeling function covers. Ground-truth labels are optional: they anchor the label model and are
used to mine lexicons for additional languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from tillstar.llm.arrays import lengths_to_offsets, offsets_to_run_ids
from tillstar.llm.label_model import LabelModel, fit_label_model
from tillstar.llm.sampling import stratified_sample
from tillstar.llm.toxic_voters import (
    HashedTerms,
    LabelingFunctions,
    compute_pattern_votes,
    extract_terms,
)
from tillstar.llm.workers import apply_batch_udf
from tillstar.operators.dedup import keep_first
from tillstar.operators.joins import skew_join
from tillstar.session import reliable_checkpoint

MAX_TRAINING_DOCS = 12_000
MAX_VOCABULARY_SIZE = 2_000

_TRAINING_STEPS = 400
# L1 penalties: the log-likelihood gain required per unit of weight. They keep spurious terms at zero.
_TERM_PENALTY, _VOTE_PENALTY = 1.5, 0.1


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _build_sparse_features(
    terms: HashedTerms, votes: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the nonzero entries in the binary feature matrix.

    The columns are the `vocabulary` terms (which must be sorted), the votes and an intercept.
    """
    vocab_terms = terms.only(vocabulary)
    vote_rows, vote_columns = np.nonzero(
        np.column_stack([votes, np.ones(terms.n_texts)])
    )
    columns = [
        np.searchsorted(vocabulary, vocab_terms.hashes),
        len(vocabulary) + vote_columns,
    ]
    return np.concatenate([vocab_terms.texts, vote_rows]), np.concatenate(columns)


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    vocabulary: np.ndarray
    weights: np.ndarray

    def score_batch(self, texts: pa.Array) -> pa.Array:
        terms = extract_terms(texts)
        rows, columns = _build_sparse_features(
            terms,
            self.voters.vote(terms, compute_pattern_votes(texts)),
            self.vocabulary,
        )
        return pa.array(_sigmoid(np.bincount(rows, self.weights[columns], len(texts))))


def _select_vocabulary(terms: HashedTerms, targets: np.ndarray) -> np.ndarray:
    """Select the terms most associated with toxic texts.

    Common words are excluded because they would act as a proxy for document length.
    """
    encoded = pa.array(terms.hashes).dictionary_encode()
    scores = np.bincount(encoded.indices.to_numpy(), (targets - 0.5)[terms.texts])
    top_idx = np.argsort(-scores, kind="stable")[:MAX_VOCABULARY_SIZE]
    return np.sort(encoded.dictionary.to_numpy()[top_idx[scores[top_idx] > 1]])


def _fit_logistic(
    rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimize L1-regularized cross-entropy with proximal AdaGrad.

    Only the intercept (the last weight) may be negative, so benign text cannot offset abusive text.
    It is initialized to a low value, so a model with no training data predicts low toxicity.
    """
    weights = np.append(np.zeros(len(penalties) - 1), -3.0)
    squared_grad_sum = np.full(len(penalties), 1e-3)
    for _ in range(_TRAINING_STEPS):
        errors = _sigmoid(np.bincount(rows, weights[columns], len(targets))) - targets
        grad = np.bincount(columns, errors[rows], len(weights)) + penalties
        squared_grad_sum += grad**2
        weights -= 2 * grad / np.sqrt(squared_grad_sum)
        weights[:-1] = weights[:-1].clip(min=0)
    return weights


def _extract_text_features(texts: pa.Array) -> pa.Array:
    terms = extract_terms(texts)
    offsets = lengths_to_offsets(terms.sizes()).astype(np.int32)
    fields = [
        pa.ListArray.from_arrays(offsets, terms.hashes),
        pa.array(compute_pattern_votes(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["terms", "patterns"])


def _collect_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> tuple[HashedTerms, np.ndarray, np.ndarray]:
    """Collect the terms, pattern votes and labels (NaN if unlabeled) of up to `max_docs` documents.

    The sample is deduplicated by text. Half of it is allocated to labeled documents, however small
    their share of the corpus.
    """
    doc_ids = (
        docs.select("doc_id")
        .distinct()
        .join(labels, "doc_id", "left")
        .withColumn("known", isnotnull("label"))
    )
    sampled_ids = stratified_sample(
        reliable_checkpoint(doc_ids), "known", xxhash64("doc_id"), max_docs, power=0
    )
    sampled_docs = docs.join(broadcast(sampled_ids), "doc_id").withColumn(
        "text_hash", xxhash64("text")
    )
    features = keep_first(sampled_docs, ["doc_id"], ["text_hash"]).withColumn(
        "found",
        apply_batch_udf(
            _extract_text_features,
            "text",
            "struct<terms: array<bigint>, patterns: bigint>",
        ),
    )
    sample = features.select("text_hash", "label", "found.*").toArrow()
    order = pc.sort_indices(
        sample, [("text_hash", "ascending"), ("label", "descending")]
    ).to_numpy()
    sample = sample.take(
        order[np.unique(sample["text_hash"].to_numpy()[order], return_index=True)[1]]
    )
    text_idx = offsets_to_run_ids(
        lengths_to_offsets(pc.list_value_length(sample["terms"]).to_numpy())
    )
    terms = HashedTerms(
        pc.list_flatten(sample["terms"]).to_numpy(), text_idx, len(sample)
    )
    return (
        terms,
        sample["patterns"].to_numpy(),
        sample["label"].to_numpy().astype(float),
    )


def _fit_label_model(
    docs: DataFrame, labels: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    """Fit the label model on all documents, collecting only one count per (vote bitmask, label) to the driver."""
    bit_positions = np.arange(len(labeling_functions))

    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(
            labeling_functions.vote(extract_terms(texts), compute_pattern_votes(texts))
            @ (1 << bit_positions)
        )

    doc_votes = docs.select(
        "doc_id", apply_batch_udf(encode_votes, "text", "bigint").alias("ballot")
    )
    vote_counts = (
        skew_join(doc_votes, labels, ["doc_id"], "left")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
    )
    sorted_counts = vote_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    vote_masks, label_values, counts = (
        column.to_numpy() for column in sorted_counts.columns
    )
    return fit_label_model(
        vote_masks[:, None] >> bit_positions & 1, counts, label_values.astype(float)
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> ToxicityModel:
    """Train a toxicity model on `docs`. `labels` has doc_id and `toxic` (0 or 1) for any subset of them.

    The label model is fitted on vote counts from all documents. The lexicons and classifier are fitted
    on terms collected from at most `max_docs` documents. Null labels are treated as missing, conflicting
    labels resolve to toxic, and labels with unknown or null IDs are ignored. Both inputs may be empty.
    """
    docs = docs.select("doc_id", "text")
    labels_by_doc = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    labels = reliable_checkpoint(
        labels_by_doc.agg(
            F.max(col("toxic").cast("boolean").cast("int")).alias("label")
        )
    )
    terms, pattern_bits, sample_labels = _collect_sample(docs, labels, max_docs)
    labeling_functions = LabelingFunctions.learn(terms, sample_labels)
    label_model = _fit_label_model(docs, labels, labeling_functions)

    votes = labeling_functions.vote(terms, pattern_bits)
    targets = np.where(
        np.isnan(sample_labels), label_model.posterior(votes), sample_labels
    )
    vocabulary = _select_vocabulary(terms, targets)
    penalties = np.repeat(
        [_TERM_PENALTY, _VOTE_PENALTY, 0], [len(vocabulary), len(labeling_functions), 1]
    )
    # Add a copy of each example with its votes masked. Otherwise the classifier would only reproduce the votes.
    rows, columns = _build_sparse_features(terms, votes, vocabulary)
    masked_rows, masked_columns = _build_sparse_features(
        terms, np.zeros_like(votes), vocabulary
    )
    rows = np.append(rows, masked_rows + len(targets))
    columns = np.append(columns, masked_columns)
    weights = _fit_logistic(rows, columns, np.tile(targets, 2), penalties)
    return ToxicityModel(labeling_functions, label_model, vocabulary, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per input row: doc_id and `score`, the document-level probability of toxicity.

    The score depends only on the text; null and empty texts get the minimum score. IDs are passed through
    unchanged, including nulls and duplicates. Empty input returns an empty result.
    """
    return docs.select(
        "doc_id", apply_batch_udf(model.score_batch, "text", "double").alias("score")
    )
