"""Banded bit-parallel edit distance (Myers, JACM 1999; Hyyrö, Nordic Journal of Computing 2003)."""

import numpy as np


def bounded_levenshtein(
    first: np.ndarray, second: np.ndarray, limit: int
) -> int | None:
    """Return the Levenshtein distance of two code point arrays, or None if it exceeds ``limit``.

    Only the ``2 * limit + 1`` diagonals around the main diagonal can affect the result. One column
    of that band is stored as bit vectors of the deltas between adjacent cells, and it shifts down
    one row for each character of the shorter text.
    """
    shorter, longer = sorted((first, second), key=len)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return None
    for _ in range(2):
        mismatches = np.flatnonzero(shorter != longer[: len(shorter)])
        if not len(mismatches):
            return distance
        shorter = shorter[mismatches[0] :][::-1]
        longer = longer[mismatches[0] :][::-1]

    band_mask = (2 << 2 * limit) - 1
    bottom_row_bit = 1 << 2 * limit
    final_diag_bit = 1 << limit + distance
    vert_pos = band_mask >> limit << limit
    vert_neg = 0
    rows, columns = longer.tolist(), shorter.tolist()
    # Per character: a bitmask of the band rows containing it, and the column of its last update.
    char_masks: dict[int, tuple[int, int]] = {}
    for column in range(-limit, len(columns)):
        if column + limit < len(rows):
            mask, updated_at = char_masks.get(rows[column + limit], (0, column))
            char_masks[rows[column + limit]] = (
                mask >> column - updated_at | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        mask, updated_at = char_masks.get(columns[column], (0, column))
        match_mask = mask >> column - updated_at
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & final_diag_bit:
            distance += 1
            if distance > limit:
                return None
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance
