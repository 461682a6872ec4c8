from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import to_multiset, make_doc, read_rows, write_documents
from tillstar.llm import language_id, queries
from tillstar.llm.byte_network import ByteNetwork
from tillstar.llm.sampling import stratified_sample


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def has_letter(text):
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def predictions(spark, corpus_dir):
    return queries.language_id(spark, corpus_dir).collect()


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return language_id.train_language_model(
        queries.read_table(spark, corpus_dir, "documents")
    )


def test_held_out_accuracy(predictions, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir)}
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        > 0.97
    )


def test_every_row_has_valid_prediction(predictions, corpus_dir):
    expected = [
        (row["doc_id"], is_held_out(row["doc_id"]), has_letter(row["text"]))
        for row in read_rows(corpus_dir)
    ]
    assert to_multiset(
        (row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions
    ) == to_multiset(expected)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak(spark, predictions, corpus_dir, tmp_path):
    docs = [
        row | {"lang": "xx"} if is_held_out(row["doc_id"]) else row
        for row in read_rows(corpus_dir)
    ]
    new_predictions = queries.language_id(
        spark, write_documents(tmp_path, docs)
    ).collect()
    assert to_multiset(row[:3] for row in new_predictions) == to_multiset(
        row[:3] for row in predictions
    )


def test_prediction_uses_full_text(model, sample_dir):
    docs = read_rows(sample_dir)
    german, french = (
        " ".join(row["text"] for row in docs if row["lang"] == lang)
        for lang in ("de", "fr")
    )
    result = model.predict_batch(
        pa.array([german[:20_000] + french[:60_000], french[:20_000] + german[:60_000]])
    )
    assert result.field("lang_pred").to_pylist() == ["fr", "de"]
    assert result.field("score").to_pylist() == pytest.approx([0.72, 0.72], abs=0.08)


def test_filter_returns_matching_rows_unmodified(model, corpus):
    rows_with_letters = to_multiset(
        language_id.filter_by_language(corpus, model, min_score=0)
    )
    assert rows_with_letters == to_multiset(
        row for row in corpus.collect() if has_letter(row.text)
    )
    filtered_df = language_id.filter_by_language(corpus, model)
    assert filtered_df.filter("doc_id BETWEEN 0 AND 999").count() >= 995
    german_df = language_id.filter_by_language(
        corpus, model, ["de"], min_score=0.8
    ).filter("doc_id BETWEEN 0 AND 999")
    assert {row.lang for row in german_df.collect()} == {"de"}


def test_filter_drops_text_without_dominant_language(model, documents, sample_dir):
    docs = read_rows(sample_dir)
    parts = [
        " ".join(row["text"] for row in docs if row["lang"] == lang)[:5000]
        for lang in ("de", "es", "fr")
    ]
    result = language_id.filter_by_language(
        documents([make_doc(1, " ".join(parts)), make_doc(2, parts[0])]), model
    )
    assert [row.doc_id for row in result.collect()] == [2]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(classes=3)
    network.embeddings, network.output = network.embeddings.astype(
        float
    ), network.output.astype(float)
    network.filters, network.bias = [
        kernel.astype(float) for kernel in network.filters
    ], network.bias.astype(float)
    windows = rng.integers(256, size=(9, 12), dtype=np.uint8)
    labels = rng.integers(3, size=9)

    def compute_loss():
        return -np.log(network.probabilities(windows)[labels, np.arange(9)]).mean()

    for param, grad in zip(network.parameters(), network.gradients(windows, labels)):
        loss_before = compute_loss()
        delta = 1e-8 * rng.standard_normal(param.shape)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (grad * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_stratified_sample_is_bounded_and_includes_rare_classes(spark):
    df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS draw", "if(id < 5, 'rare', 'common') AS lang"
    )
    class_counts = to_multiset(
        stratified_sample(df, "lang", df.draw, 1000).select("lang")
    )
    assert class_counts["rare",] == 5
    assert 900 < class_counts.total() <= 1000


def test_empty_and_unlabeled_tables(spark, no_corpus_dir, tmp_path):
    assert queries.language_id(spark, no_corpus_dir).collect() == []
    (row,) = queries.language_id(
        spark, write_documents(tmp_path, [make_doc(1, "word", lang=None)])
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
