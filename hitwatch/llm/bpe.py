"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
itself in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix
of a pre-tokenized piece therefore has exactly one valid last token: the suffix that is compatible
with the last token of the preceding bytes. Backtracking through a table of these tokens recovers
the encoding of any prefix. Entries do not depend on later bytes, so appends and edits reuse them.
"""

import base64
import os
import re
import struct
import sys
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from hitwatch.llm.documents import with_struct_fields
from hitwatch.llm.texts import (
    apply_chunked_udf,
    counts_to_offsets,
    sanitize_text,
    make_struct_array,
)
from hitwatch.sources import filesystem

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that splits text into independently encoded pieces, and its maximum
# lookahead in characters past the end of a piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LOOKAHEAD = 2

# Characters with the Unicode White_Space property.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Approximate per-task cache limits. Pieces and prefixes share a budget; token pairs get their own.
MAX_CACHE_ENTRIES = 400_000
MAX_CACHED_PIECE_BYTES = 96

_PREFIX_TABLE_COLUMNS = ("piece_starts", "piece_byte_starts", "last_tokens")
_EDITABLE_SCHEMA = pa.struct(
    [
        ("text", pa.string()),
        *((name, pa.list_(pa.int32())) for name in (*_PREFIX_TABLE_COLUMNS, "ids")),
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast map from the bytes of each token to its rank, which is also its id."""

    ranks: Broadcast


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a rank file (one Base64 token and its rank per line) from any Spark file system.

    ``path`` defaults to ``DEFAULT_RANKS_FILE`` in the local ``$TOKENIZER_DIR`` directory.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a rank file or set TOKENIZER_DIR")
        path = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS_FILE}"
        )
    fields = filesystem.read_bytes(spark, path).split()
    ranks = dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some of the 256 bytes")
    return Vocabulary(spark.sparkContext.broadcast(ranks))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text in full and add the token ``ids``, without special tokens.

    If ``round_trip`` is set, also adds the ``decoded`` bytes in the same pass. Rows are encoded
    independently. Null or empty text yields no ids; invalid UTF-8 becomes replacement characters.
    """
    schema = "ids array<int>" + ", decoded binary" * round_trip
    encode_fn = partial(
        _encode_texts, coder=_Coder(vocabulary.ranks), round_trip=round_trip
    )
    return with_struct_fields(
        docs, apply_chunked_udf(encode_fn, schema, sanitize_text())
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column; null if ``ids`` is null or any id is unknown."""
    decoded = apply_chunked_udf(
        _Coder(vocabulary.ranks).decode, "binary", col("ids").cast("array<long>")
    )
    return encoded.withColumn("decoded", decoded)


def encode_editable(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` and the prefix table required by :func:`append` and :func:`replace_span`.

    ``last_tokens`` holds the last token of every byte prefix of every piece. ``piece_starts`` and
    ``piece_byte_starts`` hold each piece's start offset, followed by the final end offset. Null
    text becomes an empty string.
    """
    empty_state = F.struct(
        lit("").alias("text"),
        F.array(lit(0)).alias("piece_starts"),
        F.array(lit(0)).alias("piece_byte_starts"),
        F.array().cast("array<int>").alias("last_tokens"),
    )
    return _apply_edit(docs, vocabulary, empty_state, lit(0), lit(0), col("text"))


def append(editable: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Append ``suffix`` (no-op if null) to each text and update its prefix table and ``ids``."""
    return replace_span(editable, vocabulary, length("text"), length("text"), suffix)


def replace_span(
    editable: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace the 0-based character range ``[start, end)`` and re-encode incrementally.

    The result matches a full re-encode, but the prefix table is only recomputed from the edit to
    the next unchanged piece boundary. Out-of-range offsets are clamped to the text. A null
    ``start`` defaults to the end of the text, and a null ``end`` defaults to ``start``.
    """
    start = coalesce(start, length("text"))
    state = F.struct("text", *_PREFIX_TABLE_COLUMNS)
    return _apply_edit(
        editable, vocabulary, state, start, coalesce(end, start), replacement
    )


def _apply_edit(
    docs: DataFrame,
    vocabulary: Vocabulary,
    state: Column,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    coder = _Coder(vocabulary.ranks)

    def edit_rows(*columns: pa.Array) -> pa.Array:
        coder.prepare()
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([coder.edit(*row) for row in rows], _EDITABLE_SCHEMA)

    schema = ", ".join(
        ["text string", *(f"{name} array<int>" for name in _EDITABLE_SCHEMA.names[1:])]
    )
    state_cols = (state[name] for name in ("text", *_PREFIX_TABLE_COLUMNS))
    edit_cols = (
        start.alias("start"),
        end.alias("end"),
        sanitize_text(replacement).alias("new"),
    )
    return with_struct_fields(
        docs, apply_chunked_udf(edit_rows, schema, *state_cols, *edit_cols)
    )


def _get_split_regex(text: str) -> re.Pattern:
    """Return the split regex for ``text``, using the much faster BMP-only variant if possible."""
    if not text.isascii() and len(text.encode("utf-16-le")) > 2 * len(text):
        non_bmp_chars = pa.array(re.findall(r"[^\0-\uffff]", text), pa.string())
        if pc.utf8_is_alnum(non_bmp_chars).true_count:
            return _compile_split_regex(sys.maxunicode)
    return _compile_split_regex(0xFFFF)


@cache
def _compile_split_regex(highest: int) -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with its character classes expanded up to code point ``highest``.

    The letter and digit classes, and therefore the token ids, depend on the Unicode version. The
    classes are built from Arrow's tables, which use the same Unicode version as tiktoken.
    """
    code_points = np.r_[:0xD800, 0xE000 : highest + 1]
    characters = pa.array(
        map(chr, code_points.tolist()), pa.string(), size=len(code_points)
    )

    def to_ranges(mask: pa.Array) -> str:
        selected = code_points[mask.to_numpy(zero_copy_only=False)]
        runs = np.split(selected, np.flatnonzero(np.diff(selected) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    letters = to_ranges(pc.utf8_is_alpha(characters))
    digits = to_ranges(pc.utf8_is_numeric(characters))
    classes = {
        r"[^\s\p{L}\p{N}]": f"[^{_WHITE_SPACE}{letters}{digits}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{digits}]",
        r"\s": f"[{_WHITE_SPACE}]",
        r"\S": f"[^{_WHITE_SPACE}]",
    }
    class_pattern = "|".join(map(re.escape, classes))
    return re.compile(
        re.sub(class_pattern, lambda match: classes[match[0]], SPLIT_PATTERN)
    )


def _encode_texts(texts: pa.Array, coder: "_Coder", round_trip: bool) -> pa.Array:
    coder.prepare()
    pretokenized = (_get_split_regex(text).findall(text) for text in texts.to_pylist())
    packed_rows = [b"".join(map(coder.__getitem__, pieces)) for pieces in pretokenized]
    tokens = np.frombuffer(b"".join(packed_rows), np.int32)
    offsets = counts_to_offsets([len(row) // tokens.itemsize for row in packed_rows])
    ids = pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)
    return (
        make_struct_array(ids=ids, decoded=coder.decode(ids))
        if round_trip
        else make_struct_array(ids=ids)
    )


class _Coder(dict):
    """A per-task cache mapping pieces to packed token ids, computed on a cache miss."""

    def __init__(self, ranks: Broadcast):
        self.ranks = ranks
        self.prefixes: dict[bytes, tuple[int, bytes]] = {}
        self.neighbours: dict[int, bool] = {}
        self.spellings: list[bytes | None] = []
        self.rank_of = None
        self.longest = {}
        self.spelling_array = None

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        if len(data) > MAX_CACHED_PIECE_BYTES:
            return array("i", self.walk_back(data, self.extend(data, []))).tobytes()
        if len(self) + len(self.prefixes) >= MAX_CACHE_ENTRIES:
            self.clear()
            self.prefixes.clear()
        token = self.rank_of(data)
        ids = self[piece] = (
            self.solve(data)[1] if token is None else struct.pack("i", token)
        )
        return ids

    def prepare(self) -> None:
        """Read the broadcast ranks and build the token lookup tables, once per task."""
        if not self.spellings:
            ranks = self.ranks.value
            id_to_token = {rank: token for token, rank in ranks.items()}
            self.spellings = [
                id_to_token.get(rank) for rank in range(max(id_to_token) + 1)
            ]
            self.spelling_array = pa.array(self.spellings, pa.binary())
            self.rank_of = ranks.get
            # Maximum token length for each two-byte suffix.
            self.longest = {token[-2:]: len(token) for token in sorted(ranks, key=len)}

    def extend(self, data: bytes, table: list[int]) -> list[int]:
        """Extend ``table`` in place with the last token of each remaining prefix of ``data``."""
        for end in range(len(table) + 1, len(data) + 1):
            max_token_len = self.longest.get(data[max(end - 2, 0) : end], 1)
            for start in range(max(end - max_token_len, 0), end):
                token = self.rank_of(data[start:end])
                if token is not None and self.may_follow(
                    table[start - 1] if start else -1, token
                ):
                    table.append(token)
                    break
        return table

    def solve(self, prefix: bytes) -> tuple[int, bytes]:
        """Return the last token and the packed ids of a short prefix.

        This is the top-down, memoized form of :meth:`extend`. Words share prefixes, so most new
        pieces are one step away from a cached prefix.
        """
        rank_of, prefixes = self.rank_of, self.prefixes
        min_start = len(prefix) - self.longest.get(prefix[-2:], 1)
        for start in range(min_start if min_start > 0 else 0, len(prefix)):
            if (token := rank_of(prefix[start:])) is not None:
                head = prefix[:start]
                if (head_result := prefixes.get(head)) is None:
                    head_result = prefixes[head] = (
                        self.solve(head) if head else (-1, b"")
                    )
                if self.may_follow(head_result[0], token):
                    return token, head_result[1] + struct.pack("i", token)
        raise AssertionError(f"no token ends {prefix!r}")

    def may_follow(self, previous: int, token: int) -> bool:
        """Check whether a token pair re-encodes to itself. ``previous`` is -1 at a piece's start."""
        pair_key = previous << 32 | token
        if (cached := self.neighbours.get(pair_key)) is not None:
            return cached
        if len(self.neighbours) >= MAX_CACHE_ENTRIES:
            self.neighbours.clear()
        rank_of = self.rank_of
        no_rank = len(self.spellings)
        expected = [
            self.spellings[token_id] for token_id in (previous, token) if token_id >= 0
        ]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while merge_ranks := [
            rank_of(left + right, no_rank) for left, right in pairwise(parts)
        ]:
            if (min_rank := min(merge_ranks)) == no_rank:
                break
            merge_idx = merge_ranks.index(min_rank)
            parts[merge_idx : merge_idx + 2] = [self.spellings[min_rank]]
        self.neighbours[pair_key] = parts == expected
        return parts == expected

    def walk_back(self, data: bytes, table: Sequence[int]) -> list[int]:
        """Backtrack through the prefix table to recover a piece's token ids.

        A piece that is in the vocabulary stays a single token, even if no merges produce it.
        """
        if (token := self.rank_of(data)) is not None:
            return [token]
        ids, end = [], len(data)
        while end:
            ids.append(table[end - 1])
            end -= len(self.spellings[ids[-1]])
        return ids[::-1]

    def edit(
        self,
        old_text: str,
        old_starts: list[int],
        old_byte_starts: list[int],
        old_table: list[int],
        start: int,
        end: int,
        replacement: str,
    ) -> tuple:
        """Replace ``old_text[start:end]``; return the new text, piece offsets, table and ids."""
        start = min(max(start, 0), len(old_text))
        end = min(max(end, start), len(old_text))
        text = old_text[:start] + replacement + old_text[end:]
        delta = len(replacement) - (end - start)
        unchanged_bytes = len(old_text[:start].encode())
        num_reused = max(bisect_right(old_starts, start - LOOKAHEAD), 1)
        starts, byte_starts = old_starts[:num_reused], old_byte_starts[:num_reused]
        table = old_table[: byte_starts[-1]]
        for match in _get_split_regex(text).finditer(text, starts[-1]):
            is_after_edit = match.start() >= start + len(replacement)
            old_start = match.start() - delta * is_after_edit
            piece_idx = min(bisect_left(old_starts, old_start), len(old_starts) - 1)
            was_boundary = old_starts[piece_idx] == old_start
            if was_boundary and is_after_edit:
                byte_delta = len(table) - old_byte_starts[piece_idx]
                starts += [offset + delta for offset in old_starts[piece_idx + 1 :]]
                byte_starts += [
                    offset + byte_delta for offset in old_byte_starts[piece_idx + 1 :]
                ]
                table += old_table[old_byte_starts[piece_idx] :]
                break
            data = match[0].encode()
            old_end = old_byte_starts[piece_idx + 1 : piece_idx + 2]
            reuse_end = min(unchanged_bytes, len(table) + len(data), *old_end)
            table += self.extend(
                data, old_table[len(table) : reuse_end] if was_boundary else []
            )
            starts.append(match.end())
            byte_starts.append(len(table))
        data = text.encode()
        piece_ids = (
            self.walk_back(data[a:b], table[a:b]) for a, b in pairwise(byte_starts)
        )
        return (
            text,
            starts,
            byte_starts,
            table,
            [token for ids in piece_ids for token in ids],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        self.prepare()
        tokens = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (tokens < 0) | (tokens >= len(self.spellings))
        token_bytes = self.spelling_array.take(pa.array(tokens, mask=is_unknown))
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
            np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
        )
