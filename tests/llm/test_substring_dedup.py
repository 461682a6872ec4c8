from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    EDGE_CASE_DOCS,
    to_multiset,
    make_doc,
    random_text,
    read_rows,
    sha256,
    split_on_whitespace,
)
from tests.support import get_physical_plan, settings
from tillstar.llm import queries
from tillstar.llm.substring_dedup import estimate_counts, remove_repeated_passages


def reference_substring_dedup(docs, width):
    def sliding_windows(row):
        words = split_on_whitespace(row["text"])
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    def sort_key(row):
        return math.inf if row["doc_id"] is None else row["doc_id"]

    first_seen = {
        window: sort_key(row)
        for row in sorted(docs, key=sort_key, reverse=True)
        for window in sliding_windows(row)
    }
    for row in docs:
        starts = [
            start
            for start, window in enumerate(sliding_windows(row))
            if first_seen[window] < sort_key(row)
        ]
        removed_positions, words = {
            start + offset for start in starts for offset in range(width)
        }, split_on_whitespace(row["text"])
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield row["doc_id"], len(words), len(removed_positions), deduped_text


def test_substring_dedup_matches_reference(spark, corpus_dir):
    expected = [
        (*row[:3], sha256(row[3]))
        for row in reference_substring_dedup(read_rows(corpus_dir), 13)
    ]
    assert to_multiset(queries.substring_dedup(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("width", [1, 4, 13])
def test_small_block_size_matches_reference(documents, width):
    passage = random_text(20, 9)
    docs_with_passage = [
        make_doc(doc_id, f"{random_text(doc_id % 7, doc_id)} {passage} {doc_id}")
        for doc_id in range(150)
    ]
    docs = [
        row for row in EDGE_CASE_DOCS if len(row["text"] or "") < 1000
    ] + docs_with_passage
    assert to_multiset(
        remove_repeated_passages(documents(docs), width, block_bytes=200)
    ) == to_multiset(reference_substring_dedup(docs, width))


@pytest.mark.parametrize("is_stored", [True, False])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, documents, is_stored):
    docs = [make_doc(1, random_text(15, 1))] + [
        make_doc(None, random_text(20, 1))
    ] * 600
    docs_df = (
        documents(docs)
        if is_stored
        else spark.createDataFrame(documents(docs).toArrow())
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = (
            remove_repeated_passages(docs_df, block_bytes=2000)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:-1] for row in result) == to_multiset(
        reference_substring_dedup(docs, 13)
    )
    assert max(to_multiset([row.task] for row in result).values()) < len(docs) / 3


def test_all_three_passes_reuse_one_text_shuffle(corpus):
    result = remove_repeated_passages(corpus)
    result.collect()
    assert (
        get_physical_plan(result).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_windows_are_matched_on_original_text_and_only_across_documents(documents):
    texts = ["a b c a b c", "x a\tb\nc d e", "b c d y", "a b", "c A B C"]
    result = remove_repeated_passages(
        documents([make_doc(*row) for row in enumerate(texts)]), window_words=3
    )
    assert [row.text for row in sorted(result.collect())] == [
        "a b c a b c",
        "x d e",
        "y",
        "a b",
        "c A B C",
    ]


@pytest.mark.parametrize(("cells_per_tag", "most_false"), [(8, 0.02), (0.01, 1.0)])
def test_sketch_never_underestimates_counts(cells_per_tag, most_false):
    unique_tags = np.random.default_rng(0).permutation(
        np.arange(-50_000, 50_000, dtype=np.int32) * 9973
    )
    estimates = estimate_counts(
        np.concatenate([unique_tags, unique_tags[:500]]), cells_per_tag
    )
    assert (estimates[:500] == 2).all()
    assert np.mean(estimates[500:-500] == 2) <= most_false


def test_empty_table(spark, no_corpus_dir):
    assert queries.substring_dedup(spark, no_corpus_dir).collect() == []
