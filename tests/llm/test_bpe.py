from __future__ import annotations

import base64
import random
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import to_multiset, read_rows, sha256
from tillstar.llm import queries
from tillstar.llm.bpe import SPLIT_PATTERN, RankQueue, Vocabulary

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_texts(vocabulary, texts):
    packed = vocabulary.encode_batch(pa.array(texts, pa.string()))
    assert vocabulary.decode_batch(packed).to_pylist() == [
        text.encode() for text in texts
    ]
    return [np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(queries.tokenizer_path(queries.BYTE_RANKS_FILE)).read_bytes().splitlines()
    )
    return tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir, expected_ids):
    def build_expected_row(row):
        ids = np.array(expected_ids(row["text"] or ""), "<u4")
        return row["doc_id"], len(ids), sha256(ids.tobytes()), sha256(row["text"] or "")

    result = queries.bpe_round_trip(spark, corpus_dir)
    assert result.dtypes[:2] == [("doc_id", "bigint"), ("n_tokens", "bigint")]
    assert to_multiset(result) == to_multiset(
        map(build_expected_row, read_rows(corpus_dir))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\u00a0\u2003\u3000'stlaéª€あ1.😀", max_size=25),
        max_size=4,
    )
)
def test_whitespace_and_contraction_splitting_matches_tiktoken(
    vocabulary, expected_ids, texts
):
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_unicode_character_classes_match_tiktoken(vocabulary, expected_ids):
    chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    texts = [f"a{char}'s  {char}" for char in chars]
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_very_long_pre_tokens(vocabulary, expected_ids):
    texts = [
        "a" * 30_001,
        "ab" * 10_000,
        " " * 5_000,
        "".join(random.Random(0).choices("etaoinsé", k=30_000)),
    ]
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab ", max_size=40), max_size=4),
    st.sampled_from([SPLIT_PATTERN, r"[ab ]{1,17}"]),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts, pattern):
    ranks = SINGLE_BYTES | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    assert encode_texts(Vocabulary(ranks, pattern), texts) == list(
        map(tiktoken_encoder(ranks, pattern), texts)
    )


def test_rank_queue_pops_in_ascending_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, -1, 4096, 64, 0]), np.arange(6))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, positions.tolist()))
    assert popped == [(0, [5]), (64, [1, 4]), (4096, [3]), (299_999, [0])]


def test_empty_table(spark, no_corpus_dir):
    assert queries.bpe_round_trip(spark, no_corpus_dir).collect() == []
