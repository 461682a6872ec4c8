from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.llm.support import (
    to_multiset,
    make_doc,
    random_text,
    read_rows,
    split_on_whitespace,
    write_documents,
)
from tests.support import get_physical_plan, settings
from tillstar.llm import mixing, queries
from tillstar.operators.frames import literal_rows


def make_schedules(spark, **weights):
    records = [
        {"source": source, "schedule": schedule} for source, schedule in weights.items()
    ]
    return literal_rows(spark, records, "source string, schedule array<double>")


def make_ten_word_docs(counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        make_doc(doc_id, random_text(10, doc_id), source=source)
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_from_capped_sources(spark, tmp_path):
    # Sorted by code point with nulls last, the sources get weights 5, 2, 1, 5 and 2. Of the 6,000-word budget,
    # "Z" is capped at 300 and "é" at 0. Only after redistributing their excess does "a" exceed its cap
    # of 1,800. The remaining 3,900 words are split 1:2.
    docs = make_ten_word_docs({"Z": 10, "a": 60, "b": 400, None: 130}) + [
        make_doc(-1, None, source="é")
    ]
    targets = {"Z": 300, "a": 1800, "b": 1300, "é": 0, None: 2600}
    source_by_id = {row["doc_id"]: row["source"] for row in docs}
    sampled_words = Counter()
    for row in queries.source_mix(spark, write_documents(tmp_path, docs)).collect():
        assert row.target == pytest.approx(targets[source_by_id[row.doc_id]])
        sampled_words[source_by_id[row.doc_id]] += row.taken
    assert sampled_words == Counter(targets)


def test_plan_covers_all_documents_regardless_of_partitioning(
    spark, corpus, corpus_dir
):
    rows = queries.source_mix(spark, corpus_dir).collect()
    sizes = [
        (row["doc_id"], len(split_on_whitespace(row["text"])))
        for row in read_rows(corpus_dir)
    ]
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(sizes)
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in rows
    )

    sources = {(row.source_size, row.target) for row in rows}
    assert sum(target for _, target in sources) == pytest.approx(
        sum(row.size for row in rows)
    )
    for source in sources:
        source_rows = [row for row in rows if (row.source_size, row.target) == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source[1])
            <= max(row.size for row in source_rows) / 2
        )

    first_positions = [row.positions[0] for row in rows if row.positions]
    assert first_positions == sorted(first_positions)
    repartitioned_plan = mixing.plan_mix(
        corpus.repartition(5), mixing.assign_schedules_round_robin(corpus)
    )
    assert Counter(map(str, repartitioned_plan.collect())) == Counter(map(str, rows))


def test_positions_follow_schedule_integral(spark, documents):
    docs = documents(
        make_ten_word_docs({"rising": 100, "pausing": 100, "unlisted": 100})
    )
    plan = mixing.plan_mix(
        docs, make_schedules(spark, rising=[0, 2], pausing=[3, 0, 0, 3]), share=2 / 3
    )
    rising, pausing, unlisted = (
        sorted(
            position
            for row in plan.collect()
            if row.doc_id // 100 == source
            for position in row.positions
        )
        for source in range(3)
    )
    quantiles = [(i + 0.5) / 100 for i in range(100)]
    assert [position**2 for position in rising] == pytest.approx(quantiles)
    assert [
        (1 - (1 - 3 * position) ** 2) / 2 for position in pausing[:50]
    ] == pytest.approx(quantiles[:50])
    assert [1 - position for position in reversed(pausing)] == pytest.approx(pausing)
    assert unlisted == []


def test_mix_returns_all_planned_samples_in_order(corpus):
    schedules = mixing.assign_schedules_round_robin(corpus)
    samples = [
        (pos, row.doc_id)
        for row in mixing.plan_mix(corpus, schedules).collect()
        for pos in row.positions
    ]
    mixed_df = mixing.mix_sources(corpus, schedules)
    assert mixed_df.dtypes == corpus.dtypes
    rows = mixed_df.collect()
    assert to_multiset(
        zip(
            sorted(pos for pos, _ in samples), (row.doc_id for row in rows), strict=True
        )
    ) == to_multiset(samples)
    assert set(to_multiset(rows)) <= set(to_multiset(corpus))


def test_heavily_duplicated_rows_meet_target_with_distinct_positions(spark, documents):
    docs = [make_doc(None, "one two three", source="a")] * 200 + [
        make_doc(7, "four five", source="b")
    ] * 400
    parquet_df = documents(docs)
    plan = mixing.plan_mix(
        parquet_df, mixing.assign_schedules_round_robin(parquet_df)
    ).collect()
    for size in (2, 3):
        rows = [row for row in plan if row.size == size]
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= size / 2
    samples = sorted((position, row.size) for row in plan for position in row.positions)
    assert len(set(samples)) == len(samples)

    in_memory_df = spark.createDataFrame(parquet_df.toArrow())
    mixed_rows = mixing.mix_sources(
        in_memory_df, mixing.assign_schedules_round_robin(in_memory_df)
    ).collect()
    assert [len(row.text.split()) for row in mixed_rows] == [
        size for _, size in samples
    ]


def test_rejects_negative_weight(spark, documents):
    with pytest.raises(PySparkException, match="a schedule needs"):
        mixing.plan_mix(
            documents([make_doc(1, "a")]), make_schedules(spark, web=[1, -1])
        )


def test_empty_table_and_blank_text(spark, no_corpus_dir, tmp_path):
    assert queries.source_mix(spark, no_corpus_dir).collect() == []
    (row,) = queries.source_mix(
        spark, write_documents(tmp_path, [make_doc(1, " ")])
    ).collect()
    assert tuple(row) == (1, 0, 0, 0.0, 0, [])


@pytest.mark.parametrize("limit, is_broadcast", [("10MB", True), ("-1", False)])
def test_sequence_follows_file_order_with_or_without_broadcast(
    spark, tmp_path, limit, is_broadcast
):
    path = str(tmp_path / "mix")
    spark.range(0, 100, 1, 7).write.option("maxRecordsPerFile", 5).parquet(path)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        sequenced_df = mixing.with_sequence(spark.read.parquet(path), "id")
        assert to_multiset(sequenced_df) == to_multiset((i, i) for i in range(100))
        assert ("BroadcastHashJoin" in get_physical_plan(sequenced_df)) is is_broadcast
