from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_DOCS, to_multiset, read_rows
from tillstar.llm import pfor, queries, token_files


def packed_ids(tokenizer, text, end_id):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


def test_token_files_round_trip_in_doc_id_order(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.WORD_TOKENIZER_FILE))
    expected = [
        (row["doc_id"], packed_ids(tokenizer, row["text"], 2))
        for row in read_rows(corpus_dir)
    ]
    rows = queries.packed_token_files(spark, corpus_dir).orderBy("start").collect()
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == to_multiset(
        (doc_id, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for doc_id, token_bytes in expected
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark, documents, tmp_path):
    path = queries.tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(
        documents(EDGE_CASE_DOCS), str(tmp_path), path, end_id=50256
    )
    stored_df = token_files.read_token_files(spark, str(tmp_path)).select(
        "doc_id", "token_ids"
    )
    tokenizer = Tokenizer.from_file(path)
    assert to_multiset(stored_df) == to_multiset(
        (row["doc_id"], packed_ids(tokenizer, row["text"], 50256))
        for row in EDGE_CASE_DOCS
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1)), max_size=60),
    st.integers(1, 12),
    st.sampled_from([0, 50, 90, 100]),
    st.data(),
)
def test_pfor_round_trips_any_slice(values, repeats, percentile, data):
    values = np.repeat(np.array(values, "<u4"), repeats)
    packed, index = pfor.pack(values, percentile)
    start = data.draw(st.integers(0, len(values)))
    end = data.draw(st.integers(start, len(values)))
    assert pfor.unpack(packed, index, 0, len(values)).tolist() == values.tolist()
    assert pfor.unpack(packed, index, start, end).tolist() == values[start:end].tolist()


@pytest.mark.parametrize(
    ("outlier", "size"), [(1_000_003, 7 + 3 * 16), (1_400_000, 7 + 3 * 16 + 1 + 2)]
)
def test_pfor_patches_outlier_without_increasing_bit_width(outlier, size):
    values = (1_000_000 + np.arange(128) % 8).astype("<u4")
    values[77] = outlier
    packed, index = pfor.pack(values)
    assert index.tolist() == [0, size] == [0, len(packed)]


def test_empty_table(spark, no_corpus_dir):
    assert queries.packed_token_files(spark, no_corpus_dir).collect() == []
