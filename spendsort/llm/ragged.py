"""Ragged arrays that store text batches in flat NumPy buffers, avoiding per-byte and per-word Python loops."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
# Intermediate arrays can be dozens of times the size of the input text, so batches are processed in chunks.
CHUNK_BYTES = 1 << 20
_ROWS_PER_BATCH = 1 << 15
_CHUNKS_PER_SHARD = 32

OTHER, LETTER, NUMBER, SPACE = range(4)
_SPACES = r"[\t-\r\x{85}\p{Z}]"
_LOWER_CASE = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Texts are stored as rows of bytes."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build byte rows from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from an Arrow list array. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def joined(cls, parts: Iterable["Ragged"]) -> "Ragged":
        """Concatenate one or more ragged arrays, preserving row order."""
        values, lengths = zip(
            *((part.values, part.lengths) for part in parts), strict=True
        )
        return cls(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return offsets_to_row_ids(self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths
        batches = np.array_split(indices, len(indices) // _ROWS_PER_BATCH + 1)
        values = np.concatenate(
            [
                self.values[concat_ranges(self.offsets[batch], lengths[batch])]
                for batch in batches
            ]
        )
        return Ragged(values, lengths_to_offsets(lengths[indices]))

    def pieces(self, size: int = CHUNK_BYTES) -> Iterator["Ragged"]:
        """Yield consecutive chunks of about ``size`` values without splitting rows. Always yields at least one."""
        split_points = np.flatnonzero(np.diff(self.offsets[:-1] // size)) + 1
        for start, end in pairwise([0, *split_points, len(self)]):
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(bytearray(self.values).translate(table), np.uint8)

    def ascii_lower(self) -> "Ragged":
        return Ragged(self.translated(_LOWER_CASE), self.offsets)

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def as_binaries(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def strings(self) -> list[str]:
        return [str(row, "utf-8", "replace") for row in self]


@dataclass(frozen=True)
class Spans:
    """Byte ranges in ``data``. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(cls, texts: Ragged, mask: np.ndarray) -> "Spans":
        """Find the maximal runs of bytes where ``mask`` is true, without crossing text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[texts.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        inclusive_ends = np.flatnonzero(mask & ~continues_run[1:])
        return cls(
            texts.values,
            starts,
            inclusive_ends + 1,
            np.searchsorted(starts, texts.offsets),
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the span contents, returning the indices and the dictionary."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        encoded = (
            Ragged(self.data, boundaries)
            .as_binaries()
            .take(np.arange(1, len(boundaries) - 1, 2))
            .dictionary_encode()
        )
        return encoded.indices.to_numpy(), encoded.dictionary


def map_texts(
    func: Callable[[Ragged], pa.Array],
    text_col: Column | str,
    return_type: str,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text_col`` in chunks, as an Arrow UDF. Null is treated as empty."""

    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in Ragged.of_texts(texts).pieces(piece_bytes)]
        )

    return F.arrow_udf(per_text, return_type)(limit_batch_size(text_col))


def map_shards(
    func: Callable[[Ragged], Iterable[pa.Array]],
    text_col: Column | str,
    return_type: str,
    shard_bytes: int,
) -> Column:
    """Like :func:`map_texts`, for operations that are only efficient on inputs larger than one Arrow batch.

    The Python worker buffers each shard and ``func`` may stream its results, so the JVM holds neither in full.
    """

    def per_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return chain.from_iterable(map(func, iter_shards(batches, shard_bytes)))

    return F.arrow_udf(per_text, return_type)(limit_batch_size(text_col))


def iter_shards(batches: Iterable[pa.Array], shard_bytes: int) -> Iterator[Ragged]:
    """Regroup batches into shards of about ``shard_bytes``, preserving order and never splitting a text.

    Offsets count towards the size, so shards of empty texts are bounded too.
    """
    buffer, n_bytes = [], 0

    def flush() -> Ragged:
        shard = Ragged.joined(buffer)
        buffer.clear()
        return shard

    for batch in batches:
        for chunk in Ragged.of_texts(batch).pieces(
            shard_bytes // _CHUNKS_PER_SHARD + 1
        ):
            buffer.append(chunk)
            n_bytes += chunk.values.nbytes + chunk.offsets.nbytes
            if n_bytes >= shard_bytes:
                n_bytes = 0
                yield flush()
    if buffer:
        yield flush()


def limit_batch_size(text_col: Column | str) -> Column:
    """Cast a UDF input column to string, and cap the session's Arrow batch size unless already configured.

    Each task holds several copies of a batch off-heap, where executor memory is limited.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return as_column(text_col).cast("string")


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def as_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def matrix_rows(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def byte_table(pattern: bytes) -> bytes:
    """Build a lookup table for :meth:`Ragged.translated`: 1 for bytes that match ``pattern``, otherwise 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Reduce the values between consecutive offsets with ``ufunc``. Empty rows give 0."""
    results = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    results[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=dtype)
    return results


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first value always starts a run."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    byte_offsets = 8 * concat_ranges(1, counts)
    block_sizes = np.minimum(np.repeat(lengths[long_spans], counts) - byte_offsets, 8)
    block_hashes = mix64(
        uint64_view[np.repeat(starts[long_spans], counts) + byte_offsets]
        & _LOW_BYTE_MASKS[block_sizes]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(block_hashes + byte_offsets.astype(np.uint64) * _GOLDEN),
        lengths_to_offsets(counts)[:-1],
    )
    return mix64(hashes + lengths.astype(np.uint64) * _GOLDEN)


def character_classes(texts: Ragged) -> np.ndarray:
    """Label each byte with its character's Unicode class: ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    classes = texts.translated(_ASCII_CLASSES)
    non_ascii = np.flatnonzero(texts.values >= 0x80)
    utf8_bytes = texts.values[non_ascii]
    is_lead_byte = utf8_bytes >= 0xC0
    is_lead_byte[:1] = True
    characters = Ragged(
        utf8_bytes, np.append(np.flatnonzero(is_lead_byte), len(non_ascii))
    )
    encoded = characters.as_binaries().dictionary_encode()
    class_lookup = _classify_characters(
        pa.array(Ragged.of_texts(encoded.dictionary).strings(), pa.string())
    )
    classes[non_ascii] = np.repeat(
        class_lookup[encoded.indices.to_numpy()], characters.lengths
    )
    return classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, _SPACES),
    )
    return np.select(
        [np.asarray(mask) for mask in masks], [LETTER, NUMBER, SPACE], OTHER
    ).astype(np.uint8)


_ASCII_CLASSES = (
    _classify_characters(pa.array(map(chr, range(128)))).tobytes().ljust(256, b"\0")
)
