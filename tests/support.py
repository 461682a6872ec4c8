"""Helpers for building small test inputs and comparing results with their SQL definitions."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.definitions import build_definition_sql
from tillstar.functions.text import WHITE_SPACE
from tillstar.schemas import INPUT_TABLES, POS_EVENT, to_ddl
from tillstar.sources.files import Folder

BASE_DATE = date(2026, 3, 2)

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def timestamp_at(time_of_day: str, day: date = BASE_DATE) -> datetime:
    return datetime.fromisoformat(f"{day}T{time_of_day}")


MORNING = timestamp_at("10:00")


def days_on(count: int) -> date:
    return BASE_DATE + timedelta(days=count)


def sale(
    transaction_id,
    sku="A",
    *,
    store="S1",
    qty=1,
    price=2.5,
    discount=0.0,
    time=MORNING,
    loaded=BASE_DATE,
):
    """Build a raw_sales row."""
    return transaction_id, store, sku, qty, price, discount, time, loaded


def event(transaction_id, sku="A", *, store="S1", qty=1, price=2.5, time=MORNING):
    """Build a raw_stream_pos row."""
    return transaction_id, store, sku, qty, price, time


def payload(*args, **fields) -> bytes:
    """Build the JSON payload sent by a POS terminal. Takes the same arguments as `event`."""
    record = dict(zip(POS_EVENT, event(*args, **fields), strict=True))
    return json.dumps(record, default=datetime.isoformat).encode()


def count(on_hand, day=BASE_DATE, *, store="S1", sku="A", in_transit=0, loaded=None):
    """Build a raw_inventory row."""
    return store, sku, on_hand, in_transit, day, loaded or day or BASE_DATE


def product(
    sku,
    loaded=BASE_DATE,
    *,
    name="Mint Paste",
    brand="Acme",
    category="oral_care",
    pack=1,
):
    """Build a raw_product_master row."""
    return sku, name, brand, category, pack, loaded


def landing_lines(files: dict[tuple[str, date, int], list[str]]) -> list[tuple]:
    """Build landing_lines rows from a mapping of (feed, day, delivery) to the file's lines."""
    lines = [
        (*file_key, text)
        for file_key, file_lines in files.items()
        for text in file_lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _to_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`. `schema` is either a DDL string or the name of an input table."""
    schema = to_ddl(INPUT_TABLES[schema]) if schema in INPUT_TABLES else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_file(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(to_ddl(INPUT_TABLES[table]), rows), path)


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder`. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_input(folder: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically with a null-safe key, using floats only as tiebreakers."""

    def sort_key(row: tuple) -> list:
        exact_keys = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return [
            *exact_keys,
            *[(False, value) for value in row if isinstance(value, float)],
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order((df.select(*columns) if columns else df).collect())


def assert_rows_equal(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that the rows match in order, comparing floats with a small tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if type(a) is type(b) is float
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"
    assert len(actual) == len(expected)


def assert_matches_definition(
    result: DataFrame, name: str, folder: str, ordered: bool = False
) -> None:
    """Assert that `result` has the schema and rows of SQL definition `name` run on the tables in `folder`."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(build_definition_sql(name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        normalize = list if ordered else in_order
        assert_rows_equal(normalize(result.collect()), normalize(expected.fetchall()))


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan. Once the DataFrame has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue().replace(WHITE_SPACE, "<white space>")


def run_and_capture_plans(query: Callable[[], DataFrame]) -> tuple[DataFrame, str]:
    """Run `query` and return its result and physical plan, including the plans of checkpointed intermediates."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_spy(rows: DataFrame) -> DataFrame:
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", checkpoint_spy)
        result = query()
    return result, "\n".join([*plans, get_physical_plan(result)])


def corrupt_input_files(rows: DataFrame) -> None:
    """Corrupt a DataFrame's input files so that any job that unexpectedly reads them fails."""
    assert rows.inputFiles()
    for file in rows.inputFiles():
        Path(urlparse(file).path).write_bytes(b"not Parquet")


@contextmanager
def crash_before_commit(table: str, version: int = 1):
    """Simulate a crash in the enclosed job after it writes a table version's files but before it commits."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.root.endswith(table) and int(Path(name).stem) == version:
            raise OSError("simulated crash")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override Spark session config for the enclosed block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
