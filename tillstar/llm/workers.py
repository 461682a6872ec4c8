"""Helpers for running this package's vectorized code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillstar.session import new_scratch_path
from tillstar.sources.files import Folder

# Intermediate arrays are about 20x the size of the input text, so cap the batch size to bound worker memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    parent, _, name = new_scratch_path(spark, "code").rpartition("/")
    Folder(spark, parent).create_bytes(f"{name}.zip", archive.getvalue())
    spark.sparkContext.addPyFile(f"{parent}/{name}.zip")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors, which may not have it installed, and cap the Arrow batch size if unset."""
    if spark.sparkContext not in _prepared_contexts:
        _ship_library(spark)
        _prepared_contexts.add(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply `func` to `column` as a vectorized Arrow UDF."""
    prepare_workers(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return func(batch)

    return arrow_udf(apply, return_type)(column)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow record batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)
