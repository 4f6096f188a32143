"""Sparse NumPy blocks of matrix rows for iterative model training."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class Block(NamedTuple):
    """A few thousand examples in COO format. Entry ``i`` is ``counts[i]`` at ``(rows[i], features[columns[i]])``."""

    labels: np.ndarray
    reserved: np.ndarray
    features: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Block":
        """Build a block from integer ``label`` and ``features`` columns, plus optional ``counts`` and ``reserved``."""
        rows, feature_ids = flatten_lists(batch["features"])
        features, columns = np.unique(feature_ids, return_inverse=True)
        counts = (
            flatten_lists(batch["counts"])[1]
            if "counts" in batch.column_names
            else np.ones(0)
        )
        reserved = (
            batch["reserved"].to_numpy()
            if "reserved" in batch.column_names
            else np.zeros(0)
        )
        arrays = batch["label"].to_numpy(), reserved, features, rows, columns, counts
        return cls(*(array.astype(np.int64) for array in arrays))

    @classmethod
    def from_buffers(cls, buffers: Sequence[bytes | pa.Buffer]) -> "Block":
        """Deserialize a block from a row produced by :func:`pack`."""
        return cls(
            *(
                np.frombuffer(buffer[:-1], f"i{buffer[-1]}").astype(np.int64)
                for buffer in buffers
            )
        )


def pack(examples_df: DataFrame, features: np.ndarray) -> DataFrame:
    """Serialize each :class:`Block` to a row of binary columns, with features as indices into the sorted ``features``.

    Every pass scans all blocks, so each array uses the smallest dtype that fits. A trailing byte stores the item size.
    """

    def serialize_array(array: np.ndarray) -> bytes:
        dtype = np.min_scalar_type(-1 - np.abs(array).max(initial=0))
        return array.astype(dtype).tobytes() + bytes([dtype.itemsize])

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(Block.of, batches):
            block = block._replace(features=features.searchsorted(block.features))
            yield pa.record_batch(
                [[serialize_array(array)] for array in block], names=Block._fields
            )

    return examples_df.mapInArrow(
        pack_batches, ", ".join(f"{name} binary" for name in Block._fields)
    )


def unpack(batch: pa.RecordBatch) -> Iterator[Block]:
    for packed_row in zip(*(batch[name] for name in Block._fields), strict=True):
        yield Block.from_buffers([field.as_buffer() for field in packed_row])


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) >= batch_size:
            combined = pa.concat_batches(pending) if len(pending) > 1 else pending[0]
            yield combined.slice(0, batch_size)
            pending = [combined.slice(batch_size)]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array column into parallel arrays of row indices and values."""
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a 2-D array to an Arrow list array for use as a Spark array column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a 2-D array."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    span_ids = np.repeat(np.arange(len(lengths)), lengths)
    return span_ids, np.arange(len(span_ids)) + (ends - np.cumsum(lengths))[span_ids]
