"""Row location hashes that distinguish otherwise identical rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from tillstar.session import reliable_checkpoint


def with_location_hash(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and add `place`, a hash of each row's storage location that is stable across task retries.

    Rows read directly from Parquet use their file path and row index. Others get a generated id and are
    checkpointed to shared storage.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            *columns,
            xxhash64(metadata["file_path"], metadata["row_index"]).alias("place"),
        )
    except AnalysisException:
        return reliable_checkpoint(
            df.select(*columns, xxhash64(monotonically_increasing_id()).alias("place"))
        )
