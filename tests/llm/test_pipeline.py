from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from tests.llm.support import to_multiset, lowercase_ascii
from tillstar.llm import queries, simhash
from tillstar.llm.bpe import Vocabulary


def test_each_stage_transforms_previous_stage_output(
    spark, corpus, corpus_dir, tmp_path
):
    docs, outputs = corpus, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == corpus.dtypes
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = outputs[name] = spark.read.parquet(str(tmp_path / name))
    filtered, exact_deduped, near_deduped, mixed, encoded = (
        df.collect() for df in outputs.values()
    )

    assert (
        to_multiset(corpus)
        > to_multiset(filtered)
        > to_multiset(exact_deduped)
        > to_multiset(near_deduped)
    )
    assert len(exact_deduped) == len({lowercase_ascii(row.text) for row in filtered})
    assert (
        simhash.group_near_duplicates(outputs["simhash_dedup"])
        .filter("doc_id != component_id")
        .isEmpty()
    )
    assert set(to_multiset(mixed)) < set(to_multiset(near_deduped))
    assert max(to_multiset(mixed).values()) == 3

    vocabulary = Vocabulary.from_file(queries.tokenizer_path(queries.BYTE_RANKS_FILE))
    encoded.sort(key=lambda row: row.sequence)
    assert [row.sequence for row in encoded] == list(range(len(mixed)))
    decoded = vocabulary.decode_batch(
        pa.array([row.token_ids for row in encoded])
    ).to_pylist()
    texts = [(row.doc_id, text.decode()) for row, text in zip(encoded, decoded)]
    expected_rows = corpus_pipeline.mix_sources(
        spark, outputs["simhash_dedup"], corpus_dir
    ).collect()
    assert texts == [(row.doc_id, row.text) for row in expected_rows]


def test_in_memory_rows_are_encoded_with_null_sequence(spark):
    encoded = corpus_pipeline.encode_tokens(
        spark, spark.sql("SELECT 1L AS doc_id, string(NULL) AS text"), ""
    )
    assert to_multiset(encoded) == to_multiset([(1, 0, b"", None)])


def test_empty_table(spark, no_corpus_dir):
    result = corpus_pipeline.run(spark, no_corpus_dir)
    assert result.columns == ["doc_id", "n_tokens", "token_ids", "sequence"]
    assert result.collect() == []
