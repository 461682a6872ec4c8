"""Pipeline that converts raw documents to token ids in training order.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage except the last preserves the document schema, including any extra columns.

Null and empty texts are dropped in the first stage, and long texts are not truncated. A null `lang` only
excludes a row from language model training, and a null `source` is treated as a separate source. Ids may
be null or duplicated: deduplication prefers non-null ids and keeps one of each set of duplicate rows.
Every stage accepts an empty table.

    spark-submit corpus_pipeline.py <directory containing documents.parquet> <new output directory>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import bpe, exact_dedup, language_id, mixing, simhash
from tillstar.llm.queries import BYTE_RANKS_FILE, read_table, tokenizer_path
from tillstar.session import build_session, new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose dominant language is not one of the `lang` labels."""
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to round-robin source weights of 5, 2 and 1, and return them in curriculum order."""
    return mixing.mix_sources(docs, mixing.assign_schedules_round_robin(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, n_tokens, packed token_ids and its training `sequence` number."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path(BYTE_RANKS_FILE))
    return bpe.encode_documents(
        mixing.with_sequence(docs, "doc_id", "text"), vocabulary, carry=["sequence"]
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    data, output = sys.argv[1:]
    run(build_session(), data).write.parquet(output)
