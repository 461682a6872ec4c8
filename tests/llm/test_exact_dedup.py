from __future__ import annotations

from collections import defaultdict

import duckdb
from pyspark.sql.functions import col, lit, raise_error, when

from tests.llm.support import to_multiset, make_doc, lowercase_ascii, read_rows, sha256
from tillstar.definitions import build_definition_sql
from tillstar.llm import exact_dedup, queries
from tillstar.operators.sieve import sift


def ids_by_text(data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir):
        groups[lowercase_ascii(row["text"])].append(row["doc_id"])
    return groups


def max_id(ids):
    return max((value for value in ids if value is not None), default=None)


def test_duplicate_groups_match_grouping_by_full_text(spark, corpus_dir):
    expected = [
        (doc_id, max_id(ids), len(ids), doc_id == max_id(ids), sha256(text))
        for text, ids in ids_by_text(corpus_dir).items()
        for doc_id in ids
    ]
    result = queries.exact_dedup(spark, corpus_dir)
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert to_multiset(result) == to_multiset(expected)


def test_query_matches_sql_definition(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{corpus_dir}/documents.parquet/*.parquet"
        ).create_view("documents")
        expected = connection.sql(build_definition_sql("exact_dedup")).fetchall()
    assert to_multiset(queries.exact_dedup(spark, corpus_dir)) == to_multiset(expected)


def test_keeps_one_unmodified_row_per_group(corpus, corpus_dir):
    deduped_df = exact_dedup.drop_exact_duplicates(corpus)
    assert deduped_df.dtypes == corpus.dtypes
    rows = deduped_df.collect()
    expected = [(max_id(ids), text) for text, ids in ids_by_text(corpus_dir).items()]
    assert to_multiset(
        (row.doc_id, lowercase_ascii(row.text)) for row in rows
    ) == to_multiset(expected)
    assert to_multiset(rows) <= to_multiset(corpus)


def test_hashes_full_text_only_when_length_and_prefix_match(documents, monkeypatch):
    prefix = "x" * exact_dedup.PREFIX_CHARS
    texts = [
        "a length of its own",
        "same size",
        "same SIZ3",
        prefix + "a",
        prefix + "b",
        prefix + "B",
    ]
    digest = exact_dedup.text_digest()
    guarded_digest = when(col("doc_id") >= 3, digest).otherwise(
        raise_error(lit("hashed in full"))
    )
    monkeypatch.setattr(exact_dedup, "text_digest", lambda: guarded_digest)
    marked_df = exact_dedup.mark_exact_duplicates(
        documents([make_doc(*row) for row in enumerate(texts)])
    )
    assert {row.doc_id: row.keep_id for row in marked_df.collect()} == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        4: 5,
        5: 5,
    }


def test_saturated_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(2000)
    keys_df = spark.range(0, 2000, 7)
    assert to_multiset(
        sift(df, keys_df).filter("maybe_wanted").select("id")
    ) == to_multiset(keys_df)
    assert to_multiset(
        sift(df, keys_df, words=2).filter("maybe_wanted").select("id")
    ) > to_multiset(keys_df)


def test_empty_table(spark, no_corpus_dir, documents):
    assert queries.exact_dedup(spark, no_corpus_dir).collect() == []
    assert exact_dedup.drop_exact_duplicates(documents([])).collect() == []
