"""Helpers for applying NumPy code to a column inside Spark tasks, in blocks of a few megabytes."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import orderloom
from orderloom.llm.corpus import text_or_empty, columns_except
from orderloom.sources import files
from orderloom.sources.scratch import create_scratch_folder

# Target block size in bytes or list elements. An oversized value is never split; it ends its block.
BLOCK_SIZE = 2 << 20
_ROW_OVERHEAD = 16

# Spark defaults to 64 MB Arrow batches and holds several copies of each off-heap.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library = weakref.WeakSet()


def _add_modules(archive: zipfile.ZipFile, package_dir: Path) -> None:
    for module in sorted(package_dir.rglob("*.py")):
        archive.writestr(
            str(module.relative_to(package_dir.parent)), module.read_bytes()
        )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and set the Arrow batch size to two blocks unless already configured."""
    _distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * BLOCK_SIZE)


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(orderloom.__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_modules(archive, package_dir)
    path = files.join(create_scratch_folder(spark, "code"), "orderloom-workers.zip")
    files.create_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_library.add(sc)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model. Each worker reuses the model and its caches across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def block_ranges(values: pa.Array, block_size: int = BLOCK_SIZE) -> Iterator[slice]:
    """Return consecutive row slices of a string or list array, each of about ``block_size`` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    block_ids = (
        lengths_to_offsets(lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD)[:-1]
        // block_size
    )
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(*pair) for pair in pairwise([*block_starts, len(values)]))


def add_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` maps a block of ``input_col`` to one array per new column.

    Only ``input_col`` is serialised to Python. Existing columns are preserved unless a new column of the same
    name replaces them. ``compute`` processes each row once, regardless of downstream filters on its results.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_schema(output_schema))
    broadcast_compute = share(df.sparkSession, compute)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in block_ranges(batch):
                results = zip(
                    broadcast_compute.value(batch[row_slice]), arrow_fields, strict=True
                )
                yield pa.StructArray.from_arrays(
                    [pa.array(r, field.type) for r, field in results],
                    fields=arrow_fields,
                )

    result = arrow_udf(process_batches, output_schema)(input_col)
    return df.select(*columns_except(df, output_schema.names), inline(array(result)))


def decodable_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8 so that Python can always decode it."""
    return make_valid_utf8(text_or_empty())


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and the offsets of each text."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_values_and_offsets(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of ``lists`` and the offsets of each list. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths.to_numpy())


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array. Inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array. Inverse of ``to_values_and_offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
