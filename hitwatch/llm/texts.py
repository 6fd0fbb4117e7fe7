"""Vectorised text processing on flat NumPy arrays, with Arrow UDF helpers for text columns."""

import ctypes
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct

# Target chunk size, which keeps a task's arrays small regardless of the Arrow batch size.
# A longer text is never split. Each row's size includes a fixed overhead of ROW_BYTES.
CHUNK_BYTES = 2**19
ROW_BYTES = 256

# Each Arrow batch is buffered twice off-heap and again in the Python worker, so long texts need
# a batch size well below Spark's default.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**23)}

SPACE = ord(" ")

# Odd multiplier for polynomial hashing: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 and convert nulls to empty strings so Python can process the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunks(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split equal-length columns into row-aligned chunks of about ``CHUNK_BYTES``."""
    row_sizes = np.full(len(columns[0]), ROW_BYTES)
    for column in columns:
        if pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
        elif not pa.types.is_primitive(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1))
    for start, end in pairwise([*starts, len(row_sizes)]):
        yield [column[start:end] for column in columns]


def release_memory() -> None:
    """Release unused allocator memory to the operating system.

    Python workers are reused across tasks. Without this, each allocator retains its peak
    allocation, and those peaks accumulate across the steps of a job.
    """
    pa.default_memory_pool().release_unused()
    # NumPy allocates from the C heap, which releasing Arrow's memory pool does not affect.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def apply_chunked_udf(
    func: Callable[..., pa.Array], return_type: str, *inputs: Column | str
) -> Column:
    """Apply ``func`` to chunks of ``inputs`` as an Arrow UDF that returns ``return_type``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()  # Memory held by the previous task's UDF is only freed after it ends.
        for batch in batches:
            for columns in chunks(batch.flatten()):
                yield func(*columns)
        release_memory()

    # Mark as nondeterministic so Catalyst does not evaluate it twice when the result is filtered.
    return arrow_udf(process_batches, return_type).asNondeterministic()(struct(*inputs))


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.record_batch(fields).to_struct_array()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(
        len(is_nonempty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def count_pairs(
    rows: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of each (row, 32-bit id) pair. Return rows, ids and counts, sorted by pair."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def share(numerator: np.ndarray, total_count: np.ndarray) -> np.ndarray:
    """Return ``numerator / total_count``, treating 0 / 0 as 0."""
    return numerator / np.maximum(total_count, 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ bits >> np.uint64(31)


def fold_to_word(character: str) -> int:
    """Return the lowercase code point for a letter, mark or digit, and ``SPACE`` otherwise."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


# Translation table that normalises ASCII, leaving newlines and multibyte characters unchanged.
_FOLDED_BYTES = bytes(
    fold_to_word(chr(n)) if n < 128 and chr(n) != "\n" else n for n in range(256)
)


def split_normalised_lines(text: bytes) -> list[bytes]:
    """Split UTF-8 into lines normalised as in :meth:`Characters.folded`, without decoding ASCII."""
    codes = np.frombuffer(bytearray(text.translate(_FOLDED_BYTES)), np.uint8)
    non_ascii_indices = np.flatnonzero(codes >= 128)
    non_ascii = np.frombuffer(
        codes[non_ascii_indices].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    folded = Characters(non_ascii, counts_to_offsets([len(non_ascii)])).each(
        fold_to_word, np.uint32
    )
    byte_lengths = _utf8_lengths(non_ascii)
    is_space = folded == SPACE
    resized_codes = np.unique(
        non_ascii[~is_space & (_utf8_lengths(folded) != byte_lengths)]
    )
    if len(
        resized_codes
    ):  # Letters whose byte length changes cannot be lowercased in place.
        for letter in map(chr, resized_codes):
            text = text.replace(letter.encode(), chr(fold_to_word(letter)).encode())
        return split_normalised_lines(text)
    padded = folded.repeat(np.where(is_space, byte_lengths, 1))
    codes[non_ascii_indices] = np.frombuffer(
        padded.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] > SPACE
    return [line.rstrip() for line in codes[keep_mask].tobytes().split(b"\n")]


def _utf8_lengths(codes: np.ndarray) -> np.ndarray:
    return np.uint8(1) + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


@dataclass(frozen=True)
class Characters:
    """A batch of texts stored as a flat code point array; text ``i`` starts at ``offsets[i]``."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Decode non-null texts into code points."""
        joined = "".join(texts.to_numpy(zero_copy_only=False))
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        return cls(codes, counts_to_offsets(pc.utf8_length(texts).to_numpy()))

    @classmethod
    def narrow(
        cls, texts: pa.Array, char_counts: np.ndarray | None = None
    ) -> "Characters":
        """Encode each character as its last UTF-8 byte, which is cheaper to hash but can collide.

        Pass ``char_counts`` to avoid recomputing the length of each text.
        """
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [texts.offset, texts.offset + len(texts)]
        ]
        codes = np.frombuffer(data, np.uint8)[start:end]
        is_last_byte = np.ones(len(codes), bool)
        np.greater_equal(codes[1:].view(np.int8), -64, out=is_last_byte[:-1])
        char_counts = (
            pc.utf8_length(texts).to_numpy() if char_counts is None else char_counts
        )
        return cls(codes[is_last_byte], counts_to_offsets(char_counts))

    def rows(self) -> np.ndarray:
        """Return the row index of each character."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), np.diff(self.offsets)
        )

    def each(self, func: Callable[[str], int], dtype: type = bool) -> np.ndarray:
        """Map ``func`` over all characters, calling it once per distinct character."""
        unique_codes = np.union1d(np.arange(128), self.codes[self.codes >= 128])
        lookup_table = np.zeros(unique_codes[-1] + 1, dtype)
        lookup_table[unique_codes] = [func(chr(code)) for code in unique_codes.tolist()]
        return lookup_table.take(self.codes)

    def count(self, predicate: Callable[[str], bool]) -> np.ndarray:
        """Count the characters in each text that satisfy ``predicate``."""
        return segment_sums(self.each(predicate), self.offsets)

    def without(self, drop_mask: np.ndarray) -> "Characters":
        """Return a copy without the characters where ``drop_mask`` is true."""
        dropped_counts = np.searchsorted(np.flatnonzero(drop_mask), self.offsets)
        return Characters(self.codes[~drop_mask], self.offsets - dropped_counts)

    def folded(self, fold_func: Callable[[str], int] = fold_to_word) -> "Characters":
        """Normalise characters with ``fold_func``, collapse repeated spaces and trim each text."""
        codes = self.each(fold_func, np.uint32)
        is_space = codes == SPACE
        follows_boundary = np.concatenate([[True], is_space])
        follows_boundary[self.offsets] = True
        collapsed = Characters(codes, self.offsets).without(
            is_space & follows_boundary[:-1]
        )
        is_last = np.zeros(len(collapsed.codes) + 1, bool)
        is_last[collapsed.offsets] = True
        return collapsed.without(is_last[1:] & (collapsed.codes == SPACE))

    def padded(self, num_spaces: int) -> "Characters":
        """Pad both ends of each text with ``num_spaces`` spaces."""
        insert_indices = np.concatenate([self.offsets[:-1], self.offsets[1:]]).repeat(
            num_spaces
        )
        shifts = 2 * num_spaces * np.arange(len(self.offsets))
        return Characters(
            np.insert(self.codes, insert_indices, SPACE), self.offsets + shifts
        )

    def gram_cells(self, widths: Sequence[int], hash_bits: int) -> np.ndarray:
        """Hash the character n-grams of each size in ``widths`` into packed (row, hash) keys.

        The hash occupies the low ``hash_bits`` bits. One chunk's row indices leave room for 20.
        """
        rows = self.rows() << np.uint32(hash_bits)
        keys_by_width = []
        hashes = np.zeros(len(self.codes), np.uint32)
        for width in range(1, max(widths) + 1):
            last_codes = self.codes[width - 1 :]
            hashes = hashes[: len(last_codes)]
            start_rows = rows[: len(last_codes)]
            hashes ^= hashes >> np.uint32(15)
            hashes += last_codes
            hashes *= np.uint32(GOLDEN_GAMMA >> np.uint64(32))
            if width in widths:
                keys = hashes >> np.uint32(32 - hash_bits)
                keys |= start_rows
                keys_by_width.append(keys[start_rows == rows[width - 1 :]])
        return np.concatenate(keys_by_width)

    def texts(self) -> list[str]:
        """Return the texts as Python strings."""
        joined = self.codes.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in pairwise(self.offsets.tolist())]


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised on ASCII whitespace and encoded as vocabulary indices."""

    ids: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise and dictionary-encode non-null texts."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.int64)
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return cls(ids[is_word], rows, offsets, encoded.dictionary)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Look up each word in ``vocab_values`` by vocabulary index and sum the values per text."""
        return segment_sums(vocab_values[self.ids], self.offsets)

    def shingles(self, width: int) -> "Shingles":
        """Build all shingles of ``width`` words. A shorter non-empty text yields one shingle."""
        counts = self.counts()
        counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        offsets = counts_to_offsets(counts)
        rows = np.repeat(np.arange(len(counts)), counts)
        padded_ids = np.full(len(self.ids) + width * len(self.offsets), -1, np.int32)
        padded_ids[np.arange(len(self.ids)) + width * self.rows] = self.ids
        starts = np.arange(len(rows)) + (self.offsets - offsets)[rows] + width * rows
        return Shingles(
            sliding_window_view(padded_ids, width)[starts],
            rows,
            offsets,
            self.vocabulary,
        )


@dataclass(frozen=True)
class Shingles:
    """Shingles as rows of vocabulary indices, in text order. Short shingles are padded with -1."""

    words: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return 64-bit hashes that are stable across batches, for candidate generation."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.array(
            [*map(xxhash.xxh3_64_intdigest, vocab_bytes), 0], np.uint64
        )
        hashes = np.zeros(len(self.words), np.uint64)
        for column in self.words.T:
            hashes = hashes * GOLDEN_GAMMA + vocab_hashes.take(column)
        return mix64(hashes)

    def exact_ids(self) -> np.ndarray:
        """Dictionary-encode the shingles into collision-free ids, valid only within this batch."""
        binary_type = pa.binary(self.words.itemsize * self.words.shape[1])
        buffer = pa.py_buffer(self.words.tobytes())
        packed = pa.Array.from_buffers(binary_type, len(self.words), [None, buffer])
        return packed.dictionary_encode().indices.to_numpy()
