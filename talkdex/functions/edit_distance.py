"""Levenshtein distance between two sequences, using bit-parallel dynamic programming (Myers, 1999)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

STRIPE_ROWS = 4_096


def edit_distance(
    first: Sequence[Hashable],
    second: Sequence[Hashable],
    stripe_rows: int = STRIPE_ROWS,
) -> int:
    """Return the minimum number of insertions, deletions and substitutions between two sequences.

    The DP table is computed in stripes of rows. Each column of a stripe is stored as two bit
    vectors, so memory usage is linear in the sequence lengths.
    """
    deltas = [1] * len(second)
    for start in range(0, len(first), stripe_rows):
        deltas = _compute_stripe_deltas(
            first[start : start + stripe_rows], second, deltas
        )
    return len(first) + sum(deltas)


def _compute_stripe_deltas(
    rows: Sequence, columns: Sequence, prev_deltas: list[int]
) -> list[int]:
    """Return the horizontal distance deltas along the last row of a stripe."""
    match_masks = {}
    for row, item in enumerate(rows):
        match_masks[item] = match_masks.get(item, 0) | 1 << row
    row_mask = (1 << len(rows)) - 1
    last_row = len(rows) - 1
    v_pos, v_neg, deltas = row_mask, 0, []
    for item, delta in zip(columns, prev_deltas):
        matches = match_masks.get(item, 0) | (delta < 0)
        diag_zero = ((((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg) & row_mask
        h_pos = v_neg | (row_mask ^ (diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        deltas.append((h_pos >> last_row) - (h_neg >> last_row))
        h_pos = h_pos << 1 | (delta > 0)
        h_neg = h_neg << 1 | (delta < 0)
        v_pos = (h_neg | ~(diag_zero | h_pos)) & row_mask
        v_neg = h_pos & diag_zero
    return deltas
