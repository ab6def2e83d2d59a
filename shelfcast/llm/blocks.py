"""Process texts with NumPy in blocks, so that a task's memory usage scales with the block size.

A block is about one megabyte of consecutive rows, and can exceed that by up to its longest text.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    change_mask,
    mix64,
    counts_to_offsets,
    find_segment_indices,
    ranges,
    find_true_runs,
)

BLOCK_BYTES = 1 << 20

# A word is a run of anything but ASCII whitespace, defined as a regex and as a byte lookup table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64

Columns = Mapping[str, Any]


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded past the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class TextBlock:
    """The concatenated bytes of several texts, with the offsets of the text boundaries."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Build a block from a string or binary column, treating nulls as empty texts."""
        values = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            bytes(memoryview(data)[offsets[0] : offsets[-1]]), offsets - offsets[0]
        )

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> "TextBlock":
        """Return a copy with ASCII letters lowercased."""
        return TextBlock(self.data.lower(), self.offsets)

    def words(self, byte_table: bytes = WORD_BYTE_TABLE) -> "Words":
        """Tokenize the texts into maximal runs of bytes that ``byte_table`` maps to 1."""
        word_mask = np.frombuffer(self.data.translate(byte_table), bool)
        starts, ends = find_true_runs(word_mask, self.offsets)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "TextBlock":
        """Return a copy with the given byte spans removed. Spans must be sorted and disjoint."""
        retained_spans = zip([0, *ends.tolist()], [*starts.tolist(), len(self.data)])
        removed_before = counts_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        data = b"".join(self.data[start:end] for start, end in retained_spans)
        return TextBlock(data, self.offsets - removed_before)


@dataclass(frozen=True)
class Words:
    """The byte spans of a block's words, with the word offsets of the text boundaries."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of each ``width``-word window that fits within one text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(counts_to_offsets(values)[self.offsets])

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, vectorized across words, eight bytes per step."""
        lanes = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(lengths)
            + (lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + lane)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray) -> pa.Array:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a numeric list column's flattened values and per-row lengths (0 for null)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()


def to_block_positions(column: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert lists of text-relative positions to a flat array of block-relative positions."""
    positions, counts = flatten_list_array(column)
    return positions + np.repeat(offsets[:-1], counts)


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted block-relative spans to one list of text-relative spans per text."""
    text_starts = offsets[find_segment_indices(offsets, starts)]
    spans = to_struct_array(start=starts - text_starts, end=ends - text_starts)
    return to_list_array(np.searchsorted(starts, offsets), spans)


def _block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    block_starts = np.flatnonzero(change_mask(np.cumsum(sizes) // block_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*block_starts, len(texts)]))


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def release_memory() -> None:
    """Release freed memory to the operating system.

    Arrow and NumPy each retain freed memory, and neither can reuse the other's. Workers are reused
    across jobs, so a worker would otherwise hold the peak allocation of both, even while idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of rows sized by ``text``. It may return any number of rows."""
    arrow_schema = _arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _block_slices(batch["text"], block_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[block]), arrow_schema)
            del batch
            release_memory()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_pydict(func(group), arrow_schema)
        release_memory()
        return result

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_texts_to_struct(
    texts: Column, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """Compute a struct per text, one block at a time. All other columns stay in the JVM."""
    arrow_schema = _arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute_structs(batch: pa.Array) -> pa.Array:
        results = (func(batch[block]) for block in _block_slices(batch, BLOCK_BYTES))
        output_batches = [
            pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in results
        ]
        release_memory()
        return pa.concat_batches(output_batches).to_struct_array()

    return compute_structs(texts.cast("string"))
