"""Structured Streaming source for files arriving in a folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources import files

BATCH_BYTES_PER_CORE = 512 * 2**20


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read existing and newly arriving files under ``path`` as a stream.

    A backlog is processed in micro-batches of ``batch_bytes``, which limits reprocessing after a restart.
    The default batch size scales with the cluster's default parallelism.
    """
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        folder, filename = posixpath.split(path)
        path = files.join(folder, f"{{{filename}}}")
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.load(
        path, file_format, schema, maxBytesPerTrigger=batch_bytes, **options
    )
