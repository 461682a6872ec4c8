"""Queries that run the corpus operators with production settings on the tables in one folder.

Each query returns a result for every input row. Texts and token ids are reduced to digests, so runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillstar.llm import bpe, mixing, token_files
from tillstar.llm.embedding_dedup import group_near_duplicate_vectors
from tillstar.llm.exact_dedup import mark_exact_duplicates, text_digest
from tillstar.llm.language_id import identify_languages, train_language_model
from tillstar.llm.secret_scan import BASE_RULES, find_secrets
from tillstar.llm.simhash import group_near_duplicates
from tillstar.llm.substring_dedup import remove_repeated_passages
from tillstar.llm.toxicity import score_toxicity, train_toxicity_model
from tillstar.session import configure, new_scratch_path
from tillstar.sources.raw import parquet_path

__all__ = [
    "bpe_round_trip",
    "embedding_dedup",
    "exact_dedup",
    "language_id",
    "packed_token_files",
    "secret_scan",
    "simhash_dedup",
    "source_mix",
    "substring_dedup",
    "toxicity",
]

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXIC_SCORE = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(parquet_path(folder, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in `fold`, one of `n_folds` deterministic folds. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document kept from that group."""
    return mark_exact_duplicates(
        read_table(spark, folder, "documents"),
        carry=[text_digest().alias("text_sha256")],
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(
        tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return bpe.encode_documents(
        read_table(spark, folder, "documents"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def packed_token_files(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_file, END_OF_DOCUMENT, by_word=True
    )
    stored = token_files.read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of suspected credentials in each document, with counts for the three base rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels for a third of the documents are held out to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages found in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents"))
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how often and where in training each document is used, with round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, folder, "documents")
    return mixing.plan_mix(docs, mixing.assign_schedules_round_robin(docs))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return group_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
