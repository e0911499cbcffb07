"""Pack tokenized documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split. Token ids are stored as binary values of little-endian
unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    rpad,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderloom.llm.batches import (
    to_binary_array,
    to_list_array,
    block_ranges,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    prepare_workers,
    decodable_text,
    share,
    to_values_and_offsets,
)
from orderloom.llm.byte_level import END_MARK, TokenizerFile
from orderloom.llm.chunks import TOKEN_ID_DTYPE, split_chunks
from orderloom.llm.corpus import columns_except, unique_column_name

WINDOW_SIZE = 1024
EOS_TOKEN_ID = 0
# Large enough for short pieces to fill the gaps left by long ones, and small enough to balance shards across tasks.
DOCUMENTS_PER_SHARD = 2_500


class _DocumentSplitter:
    """Tokenizes a block of documents and splits each into full windows and a remainder."""

    def __init__(self, tokenizer_path: str, window: int, eos_id: int):
        self._file = TokenizerFile(tokenizer_path)
        self._window, self._end_id = window, eos_id

    def __call__(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        ids, text_offsets = self._token_ids(docs["text"])
        ids = np.insert(ids, text_offsets[1:], self._end_id)
        doc_tokens = np.diff(text_offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_tokens // self._window))
        doc_indices = segment_ids(piece_offsets)
        starts = segment_positions(piece_offsets) * self._window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, self._window)
        token_bytes = to_binary_array(
            ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
        ).cast(pa.binary())
        columns = [
            docs["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            token_bytes,
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def _token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, encoding each distinct chunk once."""
        encode, separators = self._tokenizer
        chunks, text_offsets = split_chunks(texts, separators)
        chunks = chunks.dictionary_encode()
        delimited_ids = encode(
            chunks.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        lengths = np.diff(np.flatnonzero(delimited_ids == END_MARK), prepend=-1) - 1
        ids, chunk_offsets = to_values_and_offsets(
            to_list_array(
                delimited_ids[delimited_ids != END_MARK], lengths_to_offsets(lengths)
            ).take(chunks.indices)
        )
        return ids, chunk_offsets[text_offsets]

    @cached_property
    def _tokenizer(self) -> tuple[Callable[[list[str]], np.ndarray], bytes]:
        return self._file.encoder(), self._file.separators()


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW_SIZE,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into full windows and a remainder.

    Returns one ``(doc_id, start, length, doc_tokens, ids)`` row per piece.
    """
    splitter = share(
        docs.sparkSession, _DocumentSplitter(tokenizer_path, window, eos_id)
    )

    def split_batches(batches):
        return (
            splitter.value(batch[rows])
            for batch in batches
            for rows in block_ranges(batch["text"])
        )

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), decodable_text().alias("text")
    )
    return texts_df.mapInArrow(
        split_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify a piece after loading or re-tokenizing it."""
    return pieces.withColumn("ids_crc32", crc32("ids"))


class OpenWindows:
    """Partially filled windows, indexed by a segment tree with one leaf per remaining capacity.

    A leaf stores its capacity if some window has exactly that much space left, and 0 otherwise. An internal
    node stores the maximum of its children, so the best fit is found in O(log window) steps.
    """

    def __init__(self, window: int):
        self._window = window
        self._first_leaf = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the fullest window it fits in, or to a new one. Return the window index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not suit a window of {self._window}"
            )
        if self._most_room[1] < length:
            window_idx, capacity = self._opened, self._window
            self._opened += 1
        else:
            capacity = self._tightest(length)
            window_idx = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(window_idx)
            self._refresh(capacity - length)
        return window_idx, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        tree = self._most_room
        node = self._first_leaf + capacity
        value = capacity if self._with_room[capacity] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def _pack_sorted_pieces(
    batches: Iterator[pa.RecordBatch], shard_column: str, shards: int, window: int
):
    current_shard, open_windows = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch[shard_column].to_numpy().tolist(), batch["length"].to_numpy().tolist()
        ):
            if shard != current_shard:
                current_shard = shard
                open_windows = OpenWindows(window)
            window_idx, offset = open_windows.place(length)
            sequence_ids.append(window_idx * shards + shard)
            offsets.append(offset)
        packed_batch = batch.drop_columns(shard_column).append_column(
            "sequence_id", pa.array(sequence_ids, pa.int64())
        )
        yield packed_batch.append_column("offset", pa.array(offsets, pa.int64()))


def compute_num_shards(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of independently packed shards to distribute the documents across."""
    return max(1, -(-docs.count() // documents_per_shard))


def best_fit_decreasing(
    pieces: DataFrame, shards: int, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Pieces are hash-partitioned into ``shards`` shards. Spark sorts each shard by descending length, and the pieces
    are packed in a streaming pass, so a task only keeps window indices in memory. The result does not depend on how
    the input is partitioned. Sequence ids are unique but may have gaps.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    shard_column = unique_column_name(pieces, "shard")
    sharded_df = pieces.withColumn(
        shard_column, pmod(xxhash64("doc_id", "start", "length"), lit(shards))
    )
    scalar_columns = columns_except(
        pieces, [name for name, dtype in pieces.dtypes if "<" in dtype]
    )
    sort_keys = [shard_column, desc("length"), "doc_id", "start", *scalar_columns]
    sorted_df = sharded_df.repartition(shard_column).sortWithinPartitions(*sort_keys)
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return sorted_df.mapInArrow(
        partial(
            _pack_sorted_pieces, shard_column=shard_column, shards=shards, window=window
        ),
        schema,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW_SIZE,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Pack documents, returning one ``(doc_id, start, length, doc_tokens, ids, sequence_id, offset)`` row per piece.

    Every token belongs to exactly one piece, and a sequence's pieces are contiguous from offset 0. A null or
    empty text produces a piece containing only ``eos_id``; a long text produces as many full windows as needed.
    Pieces of equal length are placed in ``doc_id`` order, nulls first. Duplicate rows are each packed, empty input
    gives empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    return best_fit_decreasing(
        split_documents(docs, tokenizer_path, window, eos_id),
        compute_num_shards(docs),
        window,
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = WINDOW_SIZE, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Concatenate packed pieces into one ``(sequence_id, doc_ids, offsets, n_tokens, ids)`` row per sequence.

    ``ids`` is padded to the window size unless ``n_tokens`` is a power of two, which is already a usable length.
    """
    pieces = array_sort(collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_bytes = rpad(
        token_bytes, window * TOKEN_ID_DTYPE.itemsize, lit(struct.pack("<I", pad_id))
    )
    return sequences_df.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        when(bit_count("n_tokens") == 1, token_bytes)
        .otherwise(padded_bytes)
        .alias("ids"),
    )
