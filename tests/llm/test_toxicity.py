from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LABELS,
    to_multiset,
    make_doc,
    random_text,
    read_rows,
    write_documents,
    write_table,
)
from tillstar.llm import queries
from tillstar.llm.label_model import fit_label_model
from tillstar.llm.toxicity import train_toxicity_model
from tillstar.operators.frames import literal_rows


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return queries.toxicity(spark, corpus_dir).collect()


@pytest.mark.parametrize(("scale", "least_recall"), [("sf0.01", 0.6), ("sf0.1", 0.85)])
def test_held_out_precision_and_recall(spark, sample_dir, scale, least_recall):
    input_dir = sample_dir.removesuffix("sf0.01") + scale
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(input_dir, "labels")
    }
    rows = queries.toxicity(spark, input_dir).filter("held_out").collect()
    confusion_matrix = to_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > least_recall
    )


def test_every_row_gets_a_score(scores, corpus_dir):
    expected = [
        (row["doc_id"], is_held_out(row["doc_id"])) for row in read_rows(corpus_dir)
    ]
    assert to_multiset(row[:2] for row in scores) == to_multiset(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (-5, -4, -3)} == {
        min(row.score for row in scores)
    }


def test_scores_ignore_held_out_labels_language_and_source(
    spark, scores, corpus_dir, tmp_path
):
    labels = [
        row | {"toxic": 1} if is_held_out(row["doc_id"]) else row
        for row in read_rows(corpus_dir, "labels")
    ]
    write_table(tmp_path, "labels", labels, LABELS)
    input_dir = write_documents(
        tmp_path,
        [row | {"lang": None, "source": None} for row in read_rows(corpus_dir)],
    )
    new_scores = queries.toxicity(spark, input_dir).collect()
    assert to_multiset(
        (row.doc_id, round(row.score, 6)) for row in new_scores
    ) == to_multiset((row.doc_id, round(row.score, 6)) for row in scores)


def test_weak_supervision_learns_word_not_covered_by_labeling_functions(
    spark, documents
):
    # Synthetic toxic documents in which the invented word "zorblat" co-occurs with known insults.
    insults = ["idiot loser", "scum moron", "pathetic trash", "you are stupid, shut up"]
    toxic_docs = [
        make_doc(doc_id, f"{random_text(30, doc_id)} zorblat {insults[doc_id % 4]}")
        for doc_id in range(80)
    ]
    docs_df = documents(
        toxic_docs
        + [make_doc(doc_id, random_text(30, doc_id)) for doc_id in range(80, 600)]
    )
    model = train_toxicity_model(
        docs_df, literal_rows(spark, [], "doc_id bigint, toxic int")
    )
    texts = [
        random_text(30, -1),
        "zorblat",
        f"{random_text(50_000, -2)} zorblat idiot loser",
    ]
    clean_score, unlisted_word_score, toxic_suffix_score = model.score_batch(
        pa.array(texts)
    ).to_pylist()
    assert clean_score < 0.05
    assert unlisted_word_score > 0.5
    assert toxic_suffix_score > 0.7


def test_label_model_recovers_accuracies_and_downweights_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    true_positive_rates = np.array([0.5, 0.9, 0.7, 0.6])
    false_positive_rates = np.array([0.15, 0.02, 0.05, 0.03])
    votes = (
        rng.random((len(true_labels), 4))
        < np.where(true_labels[:, None], true_positive_rates, false_positive_rates)
    ).astype(int)
    votes = np.column_stack([votes, votes[:, 0], votes[:, 0]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prevalence == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.03
    )
    assert model.correlations[0, 4] > 20 * model.correlations[1, 2]
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[1, 0, 0, 0, 1, 1], [0, 1, 1, 0, 0, 0]])
    )
    assert correlated_posterior < 0.2 < 0.8 < independent_posterior


def test_empty_tables(spark, no_corpus_dir):
    assert queries.toxicity(spark, no_corpus_dir).collect() == []
