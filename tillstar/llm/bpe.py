"""Byte-level byte-pair encoding (BPE) and decoding.

The bytes of a batch's distinct pre-tokens form one linked list. Mergeable pairs are bucketed by rank,
a hierarchical bitmap finds the lowest non-empty bucket, and the whole bucket is merged at once. Cost
scales with the total byte count, regardless of the length of any one pre-token. No shuffle is needed.

Token IDs are packed into one binary value per document, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from tillstar.llm.arrays import (
    EncodedWords,
    to_binary_array,
    flatten_bytes,
    concat_entries,
    lengths_to_offsets,
    run_offsets,
)
from tillstar.llm.workers import apply_batch_udf

TOKEN_ID = np.dtype("<u4")

# Pre-tokenization pattern for byte-level vocabularies: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 encoded whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_SENTINEL = -1


class RankQueue:
    """A bucket queue of positions, keyed by merge rank.

    In each level of the bitmap, a set bit marks a nonzero word in the level below.
    """

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels = [[0] * ((n_ranks >> 6) + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) >> 6) + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping positions with no rank."""
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _SENTINEL]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(ranks)
        for index, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            self._buckets[index].append(positions[start:end])
            for level in self._levels:
                index, bit = divmod(index, 64)
                level[index] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * 64 + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, 64)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def _leftmost_disjoint(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    """Select the leftmost non-overlapping pairs: every other pair in an overlapping chain such as "aaaa"."""
    indices = np.arange(len(lefts))
    is_chain_start = np.concatenate([[True], lefts[1:] != rights[:-1]])
    return lefts[(indices - np.maximum.accumulate(indices * is_chain_start)) % 2 == 0]


class Vocabulary:
    """A mapping of byte strings to ranks, which are also their token IDs. Must include all 256 single bytes."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._pattern = pattern
        self._size = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(self._size)], pa.binary()
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (2**63 - 1, _SENTINEL)]
        ).T.copy()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def _rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _SENTINEL
        ).astype(np.int32)

    def _unmerged(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the initial token IDs: one per byte, or a single ID for a pre-token already in the vocabulary."""
        match_ids = (
            pc.index_in(to_binary_array(data, offsets), self._tokens)
            .fill_null(_SENTINEL)
            .to_numpy()
        )
        ids = np.where(
            np.repeat(match_ids == _SENTINEL, np.diff(offsets)),
            self._byte_ids[data],
            _SENTINEL,
        )
        ids[offsets[:-1][match_ids != _SENTINEL]] = match_ids[match_ids != _SENTINEL]
        return ids

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the ID of the token starting at each byte, or `_SENTINEL` if none does.

        Tokens never cross the pre-token boundaries in `offsets`.
        """
        # Each pre-token's linked list starts and ends at the sentinel node `end`, which holds no token.
        end = len(data)
        ids = np.append(self._unmerged(data, offsets), np.int32(_SENTINEL))
        prev_pos = np.arange(-1, end, dtype=np.int32)
        next_pos = np.arange(1, end + 2, dtype=np.int32)
        prev_pos[offsets], next_pos[offsets - 1] = end, end
        pair_ranks = self._rank_of(ids, ids[next_pos])
        queue = RankQueue(self._size)
        queue.push(pair_ranks, np.arange(end + 1))

        while queue:
            rank, candidates = queue.pop()
            # An entry is stale if one of its two tokens has since merged with another neighbour.
            candidates = np.sort(candidates[pair_ranks[candidates] == rank])
            if not len(candidates):
                continue
            pos = _leftmost_disjoint(candidates, next_pos[candidates])
            merged_ids = np.full(len(pos), rank)
            left = prev_pos[pos]
            right = next_pos[next_pos[pos]]
            adjacent = np.flatnonzero(right[:-1] == pos[1:])
            left_ids = ids[left]
            left[adjacent + 1], left_ids[adjacent + 1] = pos[adjacent], rank
            left_rank = self._rank_of(left_ids, merged_ids)
            right_rank = self._rank_of(merged_ids, ids[right])

            # If a merge creates a lower-ranked pair, requeue the remaining merges so that pair is merged first.
            creates_lower_rank = ((0 <= left_rank) & (left_rank < rank)) | (
                (0 <= right_rank) & (right_rank < rank)
            )
            n_merges = (
                creates_lower_rank.argmax() + 1
                if creates_lower_rank.any()
                else len(pos)
            )
            if n_merges < len(pos):
                deferred = candidates[candidates >= pos[n_merges]]
                queue.push(np.full(len(deferred), rank), deferred)
                pos = pos[:n_merges]
                left = left[:n_merges]
                right = right[:n_merges]

            ids[next_pos[pos]] = pair_ranks[next_pos[pos]] = _SENTINEL
            ids[pos], next_pos[pos], prev_pos[right] = rank, right, pos
            pair_ranks[pos] = right_rank[:n_merges]
            pair_ranks[left] = left_rank[:n_merges]
            changed = np.concatenate(
                [left, np.delete(pos, adjacent[adjacent < n_merges - 1])]
            )
            queue.push(pair_ranks[changed], changed)
        return ids[:end]

    def _stretches(self, texts: pa.Array) -> EncodedWords:
        """Split texts into chunks before each word's leading space, where the default pattern always splits."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._pattern == SPLIT_PATTERN:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[
                spaces[~_MAY_BEGIN_SPACE[data[spaces + 1]] & ~is_boundary[spaces + 1]]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        return EncodedWords.of(
            to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        chunks = self._stretches(texts)
        pretokenize = regex.compile(self._pattern).findall
        matches = [
            pretokenize(chunk.decode(errors="replace"))
            for chunk in chunks.distinct.to_numpy(False)
        ]
        pretokens = pa.array(chain.from_iterable(matches), pa.string())
        chunk_offsets = lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
        del matches
        data, offsets = flatten_bytes(pretokens)
        ids = self._merge(data, offsets)
        starts = np.flatnonzero(ids != _SENTINEL)
        packed_ids = to_binary_array(
            ids[starts].astype(TOKEN_ID),
            np.searchsorted(starts, offsets[chunk_offsets]),
        )
        return concat_entries(packed_ids, chunks.codes, chunks.offsets)

    def decode_batch(self, token_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(token_ids)
        return concat_entries(
            self._tokens, data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as packed token IDs. Nulls are treated as empty, and special tokens as ordinary text."""
    return apply_batch_udf(vocabulary.encode_batch, text, "binary")


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token IDs to bytes. Nulls are treated as empty; an out-of-range ID raises an error."""
    return apply_batch_udf(vocabulary.decode_batch, token_ids, "binary")


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ()
) -> DataFrame:
    """Tokenize each input row, returning `doc_id`, `n_tokens`, `token_ids` and the passthrough columns in `carry`.

    Null and empty texts have no tokens. Null or duplicate document IDs are passed through unchanged.
    An empty input gives an empty result.
    """
    encoded = docs.select(
        "doc_id", encode("text", vocabulary).alias("token_ids"), *carry
    )
    return encoded.selectExpr(
        "doc_id",
        f"length(token_ids) DIV {TOKEN_ID.itemsize} AS n_tokens",
        "token_ids",
        *carry,
    )
