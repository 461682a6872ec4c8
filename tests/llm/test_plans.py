"""Check that the operators' query plans avoid expensive operations."""

from __future__ import annotations

import re

import pytest

from tests.support import run_and_capture_plans
from tillstar.llm import queries


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.secret_scan, queries.source_mix]
)
def test_uses_only_builtin_functions_and_equi_joins(spark, corpus_dir, query):
    _, plans = run_and_capture_plans(lambda: query(spark, corpus_dir))
    assert not re.findall("Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plans)


def test_encoding_avoids_shuffle_and_prunes_columns(spark, corpus_dir):
    _, plans = run_and_capture_plans(lambda: queries.bpe_round_trip(spark, corpus_dir))
    assert "Exchange" not in plans
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plans
