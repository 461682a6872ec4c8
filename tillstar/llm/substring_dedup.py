"""Cross-document substring deduplication with a count-min sketch prefilter.

Documents are partitioned into blocks of a few megabytes, and their word window hashes into shards.
The number of blocks and shards scales with the corpus, so the sketch never saturates and per-task
memory stays bounded.

1. Each block builds a sparse sketch, partitioned by shard. Each shard merges its partial sketches into
   a count-min table and returns the candidate duplicates to each block. Counts are never underestimated.
2. Only the candidate windows are grouped, by a 128-bit digest of their words, to find the first
   document containing each one.
3. Each block removes the windows that first occur in an earlier document.

Windows are deduplicated within each block before the shuffle, so a frequent passage cannot overload a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl, octet_length, pmod
from xxhash import xxh3_128_digest

from tillstar.llm.arrays import (
    concat_entries,
    mix_bits,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    split_words,
)
from tillstar.llm.places import with_location_hash
from tillstar.llm.workers import prepare_workers

WINDOW_WORDS = 13
BLOCK_BYTES = 2**23

_SKETCH_DEPTH = 3
_CELLS_PER_WINDOW = 8
_MAX_DOC_ID = 2**63 - 1
_DIGEST_COLUMNS = ["high", "low"]
_ROUTING_COLUMNS = ["block", "shard"]
_TAGS_SCHEMA = "block int, shard int, tags array<int>"
_CANDIDATES_SCHEMA = "block int, shard int, high array<bigint>, low array<bigint>, first_id array<bigint>"


class _Windows:
    """Sliding word windows over one block of documents."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        self.words = split_words(docs["text"].combine_chunks())
        self._width = width
        doc_idx = offsets_to_run_ids(self.words.offsets)
        self.starts = np.flatnonzero(
            doc_idx[width - 1 :] == doc_idx[: max(len(doc_idx) - width + 1, 0)]
        )
        self.doc_ids = (
            docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[doc_idx[self.starts]]
        )
        digests = b"".join(
            map(xxh3_128_digest, self.words.distinct.cast(pa.binary()).to_numpy(False))
        )
        self._word_digests = dict(
            zip(_DIGEST_COLUMNS, np.frombuffer(digests, "<u8").reshape(-1, 2).T)
        )

    def digests(self, half: str) -> np.ndarray:
        """Return the high or low 64 bits of each window's digest.

        Each step combines the hashes of two spans, doubling the span length up to the window width.
        """
        hashes = self._word_digests[half][self.words.codes]
        span_length = 1
        while span_length < self._width:
            step = min(span_length, self._width - span_length)
            hashes = mix_bits(hashes[:-step]) + hashes[step:]
            span_length = span_length + step
        return hashes[self.starts].view(np.int64)


def _sketch_cells(high: np.ndarray, shards: int) -> np.ndarray:
    """Return each window's sketch cell, with the shard in the upper 32 bits and the tag in the lower 32."""
    return ((high >> 32 & 0xFFFFFFFF) * shards) >> 32 << 32 | high & 0xFFFFFFFF


def _pack(entries: dict[str, np.ndarray]) -> pa.Table:
    """Pack consecutive entries with the same (block, shard) into one row of list columns."""
    offsets = run_offsets(entries["block"].astype(np.int64) << 32 | entries["shard"])
    return pa.table(
        {
            name: (
                values[offsets[:-1]].astype(np.int32)
                if name in _ROUTING_COLUMNS
                else pa.ListArray.from_arrays(offsets.astype(np.int32), values)
            )
            for name, values in entries.items()
        }
    )


def _unpack(table: pa.Table) -> dict[str, np.ndarray]:
    lengths = pc.list_value_length(table.columns[-1]).to_numpy()
    return {
        name: (
            np.repeat(values.to_numpy(), lengths)
            if name in _ROUTING_COLUMNS
            else pc.list_flatten(values).to_numpy()
        )
        for name, values in zip(table.column_names, table.columns)
    }


def _pack_block_entries(
    docs: pa.Table, cells: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    return _pack(
        {
            "block": np.repeat(docs["block"][0].as_py(), len(cells)),
            "shard": cells >> 32,
            **columns,
        }
    )


def _sketch_block(docs: pa.Table, width: int, shards: int) -> pa.Table:
    """Build the block's sparse sketch. Counts are capped at 2, so each tag is emitted at most twice."""
    cells = np.sort(_sketch_cells(_Windows(docs, width).digests("high"), shards))
    cells = np.concatenate([cells[:2], cells[2:][cells[2:] != cells[:-2]]])
    return _pack_block_entries(docs, cells, tags=cells.astype(np.int32))


def estimate_counts(
    tags: np.ndarray, cells_per_tag: float = _CELLS_PER_WINDOW
) -> np.ndarray:
    """Estimate each tag's frequency with a count-min sketch, capping the estimates at 2."""
    sketch_width = 1 << int(len(tags) * cells_per_tag / 2).bit_length()
    hashes = tags.astype(np.uint64)
    estimates = np.full(len(tags), 2, np.uint32)
    for _ in range(_SKETCH_DEPTH):
        hashes = mix_bits(hashes + np.uint64(1))
        buckets = hashes.view(np.int64) & sketch_width - 1
        counters = np.zeros(sketch_width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _merge_sketches(parts: pa.Table) -> pa.Table:
    entries = _unpack(parts)
    is_candidate = estimate_counts(entries["tags"]) > 1
    return _pack({name: values[is_candidate] for name, values in entries.items()})


class _Candidates:
    """A block's candidate duplicate windows (those in flagged sketch cells), grouped by digest.

    Groups are sorted by cell and digest, so group indices are stable across passes over the block.
    """

    def __init__(
        self, windows: _Windows, flagged: dict[str, np.ndarray], shards: int
    ) -> None:
        high = windows.digests("high")
        cells = _sketch_cells(high, shards)
        flagged_cells = flagged["shard"].astype(np.int64) << 32 | flagged["tags"].view(
            np.uint32
        )
        indices = np.flatnonzero(
            pc.is_in(cells, pa.array(flagged_cells)).to_numpy(False)
        )
        keys = np.stack(
            [windows.digests("low")[indices], high[indices], cells[indices]]
        )
        order = np.lexsort(keys)
        indices, keys = indices[order], keys[:, order]
        is_group_start = np.ones(len(indices), bool)
        is_group_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)

        self.starts = windows.starts[indices]
        self.doc_ids = windows.doc_ids[indices]
        self.groups = np.cumsum(is_group_start) - 1
        self.low, self.high, self.cells = keys[:, is_group_start]
        self.first_ids = np.full(len(self.cells), _MAX_DOC_ID)
        np.minimum.at(self.first_ids, self.groups, self.doc_ids)


def _list_candidates(
    docs: pa.Table, repeated: pa.Table, width: int, shards: int
) -> pa.Table:
    """Return the block's distinct candidate windows, each with its minimum doc_id within the block."""
    candidates = _Candidates(_Windows(docs, width), _unpack(repeated), shards)
    return _pack_block_entries(
        docs,
        candidates.cells,
        high=candidates.high,
        low=candidates.low,
        first_id=candidates.first_ids,
    )


def _resolve_first_occurrences(candidates: pa.Table) -> pa.Table:
    """Flag each candidate window that also occurs in an earlier document in another block."""
    entries = _unpack(candidates)
    digests = pa.py_buffer(np.column_stack([entries["high"], entries["low"]]).ravel())
    encoded = pa.Array.from_buffers(
        pa.binary(16), len(entries["high"]), [None, digests]
    ).dictionary_encode()
    group_idx = encoded.indices.to_numpy()
    first_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(first_ids, group_idx, entries["first_id"])
    duplicate_flags = {
        "tags": entries["high"].astype(np.int32),
        "seen_before": first_ids[group_idx] < entries["first_id"],
    }
    return _pack({name: entries[name] for name in _ROUTING_COLUMNS} | duplicate_flags)


def _deduplicate_block(
    docs: pa.Table, verdicts: pa.Table, width: int, shards: int
) -> pa.Table:
    windows = _Windows(docs, width)
    duplicate_flags = _unpack(verdicts.sort_by("shard"))
    candidates = _Candidates(windows, duplicate_flags, shards)
    duplicate_starts = candidates.starts[
        duplicate_flags["seen_before"][candidates.groups]
        | (candidates.doc_ids > candidates.first_ids[candidates.groups])
    ]

    words = windows.words
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + width] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    output_offsets = lengths_to_offsets(keep_mask)[words.offsets]
    padded_words = pc.binary_join_element_wise(
        words.distinct.cast(pa.binary()), b"", b" "
    )
    output_text = pc.binary_slice(
        concat_entries(padded_words, words.codes[keep_mask], output_offsets), 0, -1
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - output_offsets),
            "text": output_text.view(pa.string()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove passages that already occur in an earlier document.

    Returns one row per document: doc_id, n_words, n_removed and `text`, the remaining words joined by spaces.

    Text is split on ASCII whitespace. A word is removed if it falls in a window of `window_words` words
    that also occurs in the input text of a document with a smaller ID; repetition within a document is
    preserved. Null and empty texts have no words. Rows with the same ID are not deduplicated against
    each other, and null IDs sort last. Empty input returns an empty result.

    `block_bytes` only affects partitioning. A task needs about 25 times that much memory; on a large
    corpus, larger blocks produce fewer, larger shuffle rows. Texts are shuffled once, keyed on storage
    location, so even a heavily duplicated row is distributed across all blocks.
    """
    prepare_workers(docs.sparkSession)
    docs = with_location_hash(docs, "doc_id", "text")
    text_bytes = docs.agg(F.sum(nvl(octet_length("text"), lit(0)) + 8)).first()[0] or 1
    shards = math.ceil(text_bytes / block_bytes)
    block = pmod("place", lit(shards)).cast("int").alias("block")
    blocks = docs.select(block, col("doc_id").cast("bigint"), "text")

    def cogroup_with_blocks(
        shard_results: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(shard_results.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block_docs, block_results: func(
                block_docs, block_results, window_words, shards
            ),
            schema,
        )

    sketches = blocks.groupBy("block").applyInArrow(
        lambda block_docs: _sketch_block(block_docs, window_words, shards), _TAGS_SCHEMA
    )
    candidate_tags = sketches.groupBy("shard").applyInArrow(
        _merge_sketches, _TAGS_SCHEMA
    )
    candidates = cogroup_with_blocks(
        candidate_tags, _list_candidates, _CANDIDATES_SCHEMA
    )
    duplicate_flags = candidates.groupBy("shard").applyInArrow(
        _resolve_first_occurrences, f"{_TAGS_SCHEMA}, seen_before array<boolean>"
    )
    return cogroup_with_blocks(
        duplicate_flags,
        _deduplicate_block,
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )
