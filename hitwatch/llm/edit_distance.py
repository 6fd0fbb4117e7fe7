"""Vectorized bounded edit distance checks for batches of text pairs."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hitwatch.llm.texts import Characters

# Maximum characters compared per step, and the minimum needed to justify a step's overhead.
_STEP_CELLS = 2**20
_FEW_CELLS = 2**10

# Bands are processed in batches of about _BAND_WORDS 64-bit words, _BAND_COLUMNS columns at a time.
# Below _FEW_PAIRS pairs, the per-column call overhead outweighs the savings.
_BAND_WORDS = 2**13
_BAND_COLUMNS = 16
_FEW_PAIRS = 48

# Sentinels outside the Unicode range, so a run of matches always stops at the end of a text.
_LEFT_END, _RIGHT_END = 0x110000, 0x110001


def within_edits(left: Characters, right: Characters, limits: np.ndarray) -> np.ndarray:
    """Return whether the Levenshtein distance of each pair is at most its limit.

    Uses the diagonal transition algorithm from Ukkonen, "Algorithms for Approximate String
    Matching" (1985). The cost is quadratic in the edit distance rather than the text length.
    """
    (a, a_starts), (b, b_starts) = _append_sentinel(left, _LEFT_END), _append_sentinel(
        right, _RIGHT_END
    )
    length_diffs = np.diff(right.offsets) - np.diff(left.offsets)
    within_limit = np.zeros(len(limits), bool)
    dtype = np.int32 if len(a) + len(b) < 2**29 else np.int64
    pair_params = np.array(
        [
            a_starts[1:] - 1,
            b_starts[1:] - 1,
            (b_starts - a_starts)[:-1],
            length_diffs,
            limits,
        ]
    )
    pairs = np.flatnonzero(np.abs(length_diffs) <= limits)
    pair_params = pair_params[:, pairs].astype(dtype, order="C")
    # Furthest position in ``a`` reachable with ``edits`` edits, per diagonal (ascending) and pair.
    furthest = a_starts[None, pairs].astype(dtype)
    min_diag = 0
    edits = 0
    while len(pairs):
        a_end, b_end, shift, length_diff, limit = pair_params
        diagonals = np.arange(min_diag, min_diag + len(furthest), dtype=dtype)[:, None]
        shifts = shift + diagonals
        furthest = np.minimum(furthest, np.minimum(a_end, b_end - shifts), order="C")
        a_pos = furthest.ravel()
        b_pos = (furthest + shifts).ravel()
        matches = np.flatnonzero(
            a.take(a_pos, mode="clip") == b.take(b_pos, mode="clip")
        )
        a_pos[matches] += 1 + _common_prefix_lengths(
            a, a_pos[matches] + 1, b, b_pos[matches] + 1
        )
        target_idx = (length_diff - min_diag).clip(0, len(furthest) - 1)
        reached_end = (target_idx == length_diff - min_diag) & (
            furthest[target_idx, np.arange(len(pairs))] == a_end
        )
        within_limit[pairs[reached_end]] = True
        active = ~reached_end & (edits < limit)
        edits = edits + 1
        if not active.any():
            break
        # Prune diagonals that cannot reach the final cell within the remaining edit budget.
        next_min = max((length_diff - limit)[active].min() + edits, min_diag - 1)
        next_max = min(
            (length_diff + limit)[active].max() - edits, min_diag + len(furthest)
        )
        if not active.all():
            pairs = pairs[active]
            pair_params = pair_params[:, active]
            furthest = furthest[:, active]
        padding = np.full((2, len(pairs)), -2, dtype)
        prev = np.concatenate([padding, furthest, padding])[
            next_min - min_diag + 1 : next_max - min_diag + 4
        ]
        furthest = np.maximum(prev[:-2], np.maximum(prev[1:-1], prev[2:]) + 1)
        min_diag = next_min
    return within_limit


def exceeds_edit_limit(
    longer: Characters,
    shorter: Characters,
    a: np.ndarray,
    b: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Flag pairs (text ``a`` of ``longer``, ``b`` of ``shorter``) known to exceed their limit.

    Each pair's length difference must not exceed its limit. DP matrix columns are stored as bit
    vectors, as in Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit
    Distances" (2003), so even a near miss is cheap. The last few undecided pairs are left to
    :func:`within_edits`.
    """
    exceeds_limit = np.zeros(len(limits), bool)
    if len(limits) < _FEW_PAIRS:
        return exceeds_limit
    lengths = shorter.offsets[b + 1] - shorter.offsets[b]
    length_diffs = longer.offsets[a + 1] - longer.offsets[a] - lengths
    band_offsets = (limits - length_diffs) // 2
    pair_params = np.array(
        [
            longer.offsets[a] - band_offsets,
            shorter.offsets[b],
            lengths,
            band_offsets,
            length_diffs,
            limits,
        ]
    )
    n_batches = min(
        len(limits) * (int(limits.max()) // 64 + 1) // _BAND_WORDS + 1, len(limits)
    )
    for batch in np.array_split(np.arange(len(limits)), n_batches):
        exceeds_limit[batch] = (
            _count_diagonal_edits(longer.codes, shorter.codes, pair_params[:, batch])
            > limits[batch]
        )
    return exceeds_limit


def _count_diagonal_edits(
    a: np.ndarray, b: np.ndarray, pair_params: np.ndarray
) -> np.ndarray:
    """Count each pair's edits along the final cell's diagonal, where the count never decreases.

    Bit 0 of the band represents the diagonal ``band_offsets`` above the main diagonal.
    """
    a_starts, b_starts, lengths, band_offsets, length_diffs, limits = pair_params
    height = int(limits.max()) // 8 * 8 + 8
    pairs = np.arange(len(length_diffs))
    edits = length_diffs.copy()
    padding_bits = (
        (band_offsets - np.arange(0, height, 64)[:, None]).clip(0, 64).astype(np.uint64)
    )
    vert_pos = ~np.uint64(0) << padding_bits
    vert_neg = ~vert_pos
    columns = np.arange(_BAND_COLUMNS)[:, None]
    rows = a.take(a_starts + np.arange(height)[:, None], mode="clip")
    while len(pairs) >= _FEW_PAIRS:
        rows = np.concatenate(
            [rows, a.take(a_starts[pairs] + height + columns, mode="clip")]
        )
        masks = _build_match_bitmasks(
            rows, b.take(b_starts[pairs] + columns, mode="clip")
        )
        for diag_zero in masks:
            diag_zero |= (
                _add_multiword(diag_zero & vert_pos, vert_pos) ^ vert_pos | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            shifted = diag_zero >> 1
            if len(diag_zero) > 1:
                shifted[:-1] |= diag_zero[1:] << 63
            vert_pos = horiz_neg | ~(shifted | horiz_pos)
            vert_neg = shifted & horiz_pos
        word_idx, bit_idx = np.divmod((band_offsets + length_diffs)[pairs], 64)
        masks = masks.reshape(_BAND_COLUMNS, -1).take(
            word_idx * len(pairs) + np.arange(len(pairs)), 1
        )
        is_edit = masks & np.uint64(1) << bit_idx.astype(np.uint64) == 0
        edits[pairs] += (is_edit & (columns < lengths[pairs])).sum(
            axis=0, dtype=np.uint8
        )
        columns = columns + _BAND_COLUMNS
        active = np.flatnonzero(
            (edits[pairs] <= limits[pairs]) & (columns[0] < lengths[pairs])
        )
        state = pairs, rows[_BAND_COLUMNS:], vert_pos, vert_neg
        pairs, rows, vert_pos, vert_neg = (
            array.take(active, axis=-1) for array in state
        )
    return edits


def _build_match_bitmasks(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Build bitmasks of the ``rows[j:]`` equal to column ``j``, indexed by (column, word, pair)."""
    bands = sliding_window_view(rows[:-1], len(columns), axis=0).transpose(0, 2, 1)
    packed = np.zeros((len(bands) // 8, *columns.shape), np.uint8)
    for bit in reversed(range(8)):
        packed += packed
        packed += (bands[bit::8] == columns).view(np.uint8)
    words = np.zeros(
        (len(columns), -(-len(packed) // 8), columns.shape[1], 8), np.uint8
    )
    for byte in range(8):
        words[:, : len(packed[byte::8]), :, byte] = packed[byte::8].transpose(1, 0, 2)
    return words.view("<u8")[..., 0]


def _add_multiword(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add integers stored as 64-bit words along the first axis, least significant word first."""
    total = left + right
    if len(total) > 1:  # Propagate carries through words whose bits are all ones.
        carries = total[:-1] < right[:-1]
        propagates = total[:-1] == 2**64 - 1
        step = 1
        while step < len(carries):
            carries[step:] |= carries[:-step] & propagates[step:]
            propagates[step:] = propagates[step:] & propagates[:-step]
            step *= 2
        total[1:] += carries
    return total


def _append_sentinel(texts: Characters, sentinel: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``sentinel`` to each text and return the code points and updated start offsets."""
    starts = texts.offsets + np.arange(len(texts.offsets))
    return np.insert(texts.codes, texts.offsets[1:], sentinel), starts


def _common_prefix_lengths(
    a: np.ndarray, a_pos: np.ndarray, b: np.ndarray, b_pos: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, scanning in increasing strides."""
    lengths = np.zeros(len(a_pos), np.int64)
    active = (a.take(a_pos) == b.take(b_pos)).nonzero()[0]
    stride = 2
    scanned = 0
    while len(active):
        stride = max(
            min(4 * stride, _STEP_CELLS // len(active)), _FEW_CELLS // len(active), 1
        )
        offsets = np.arange(scanned, scanned + stride)
        a_idx = a_pos.take(active)[:, None] + offsets
        b_idx = b_pos.take(active)[:, None] + offsets
        differs = a.take(a_idx, mode="clip") != b.take(b_idx, mode="clip")
        first_mismatch = differs.argmax(axis=1)
        lengths[active], scanned = scanned + first_mismatch, scanned + stride
        active = active[first_mismatch + differs[:, 0] == 0]
    return lengths
