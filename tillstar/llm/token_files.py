"""Read and write a tokenized corpus as compressed binary files, sorted by ascending doc_id.

`<folder>/segments` has one file per ID range and one row per segment of consecutive whole documents.
Each row stores the document IDs and lengths, the tokens as patched frame-of-reference (PFOR) blocks,
and the block offsets. `<folder>/parts` stores the starting token offset of each file.

Uncompressed Parquet is only the container format; it lets Spark commit the files on any storage and
retry tasks after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tillstar.llm import pfor
from tillstar.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_entries,
    lengths_to_offsets,
    run_offsets,
    split_words,
)
from tillstar.llm.bpe import TOKEN_ID
from tillstar.llm.workers import map_partitions

SEGMENT_TOKENS = 2**17

_SEGMENT_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "block_starts": pa.list_(pa.int32()),
        "blocks": pa.binary(),
    }
)
_SEGMENT_SPARK_SCHEMA = (
    "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "block_starts array<int>, blocks binary"
)
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 4,
}

_MAX_CACHED_WORDS = 1_300_000
_MAX_CACHED_WORD_LENGTH = 32
_ENCODE_BATCH_SIZE = 2048


class _CachingEncoder:
    """A tokenizer with a bounded per-worker cache of word encodings."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}

    def whole_texts(self, texts: list[str]) -> pa.Array:
        token_ids = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            token_ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        lengths = np.fromiter(map(len, token_ids), np.int64)
        return to_binary_array(
            np.fromiter(chain.from_iterable(token_ids), TOKEN_ID),
            lengths_to_offsets(lengths),
        )

    def _words(self, distinct_words: np.ndarray) -> pa.Array:
        token_ids = np.fromiter(map(self._known.get, distinct_words), object)
        is_cache_miss = np.equal(token_ids, None)
        uncached_words = distinct_words[is_cache_miss].tolist()
        token_ids[is_cache_miss] = self.whole_texts(uncached_words).to_numpy(False)
        if len(self._known) + len(uncached_words) > _MAX_CACHED_WORDS:
            # Evict in LIFO order, since the most recently added words tend to be the rarest.
            for _ in range(len(self._known) // 3):
                self._known.popitem()
        self._known.update(
            entry
            for entry in zip(uncached_words, token_ids[is_cache_miss])
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        return pa.array(token_ids, pa.binary())

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        pretokens = split_words(
            pc.replace_substring_regex(
                words.distinct, r"([A-Za-z])([.,;:!?])", r"\1 \2"
            )
        )
        word_token_ids = concat_entries(
            self._words(pretokens.distinct.to_numpy(False)),
            pretokens.codes,
            pretokens.offsets,
        )
        return concat_entries(word_token_ids, words.codes, words.offsets)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _write_segments(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    end_id: int,
    by_word: bool,
    percentile: float,
) -> Iterator[pa.RecordBatch]:
    encoder = _get_encoder(definition)
    tokens_written = 0
    for batch in batches:
        texts = batch["text"].fill_null("")
        token_bytes, raw_offsets = flatten_bytes(
            encoder.word_by_word(texts)
            if by_word
            else encoder.whole_texts(texts.to_pylist())
        )
        raw_offsets = raw_offsets // TOKEN_ID.itemsize
        token_ids = np.insert(token_bytes.view(TOKEN_ID), raw_offsets[1:], end_id)
        offsets = raw_offsets + np.arange(len(raw_offsets))
        for start, end in pairwise(run_offsets(offsets[:-1] // SEGMENT_TOKENS)):
            tokens = token_ids[offsets[start] : offsets[end]]
            blocks, block_starts = pfor.pack(tokens, percentile)
            segment = {
                "part": batch["part"][start].as_py(),
                "start_in_part": tokens_written,
                "n_tokens": len(tokens),
                "doc_ids": batch["doc_id"][start:end].to_pylist(),
                "doc_lengths": np.diff(offsets[start : end + 1]),
                "block_starts": block_starts.astype(np.int32),
                "blocks": blocks,
            }
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_ARROW_SCHEMA)
            tokens_written += len(tokens)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    percentile: float = pfor.DEFAULT_PERCENTILE,
) -> None:
    """Tokenize each text, append `end_id`, and write the token IDs to a new directory, `folder`.

    Null and empty texts encode to just `end_id`. Every row is written: null IDs sort last, and rows with
    the same ID are ordered by text hash. Empty input produces files with no documents.

    `by_word` tokenizes each distinct word once, which is several times faster. The output is identical
    for any tokenizer that drops whitespace and whose tokens never span whitespace or the boundary
    between a letter and the punctuation that follows it.
    """
    order = [asc_nulls_last("doc_id"), xxhash64("text")]
    input_docs = docs.select(col("doc_id").cast("bigint"), "text")
    sorted_docs = (
        input_docs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("part", spark_partition_id())
    )
    definition = Path(tokenizer_file).read_text("utf-8")
    encode_partition = partial(
        _write_segments,
        definition=definition,
        end_id=end_id,
        by_word=by_word,
        percentile=percentile,
    )
    map_partitions(sorted_docs, encode_partition, _SEGMENT_SPARK_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(f"{folder}/segments")

    part_sizes = (
        _scan_segments(docs.sparkSession, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def _scan_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SPARK_SCHEMA).parquet(f"{folder}/segments")


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_struct_array():
            offsets = lengths_to_offsets(segment["doc_lengths"].values.to_numpy())
            token_ids = pfor.unpack(
                segment["blocks"].as_py(),
                segment["block_starts"].values.to_numpy(),
                0,
                offsets[-1],
            )
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["part_start"].as_py()
                    + segment["start_in_part"].as_py()
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_binary_array(token_ids, offsets),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: doc_id, start (global token offset), n_tokens and packed token_ids."""
    part_offsets = spark.read.parquet(
        f"{folder}/parts"
    )  # One row per file, so small enough to broadcast.
    segments = _scan_segments(spark, folder).join(broadcast(part_offsets), "part")
    return map_partitions(
        segments,
        _decode_segments,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )
