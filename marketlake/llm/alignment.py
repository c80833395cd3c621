"""Banded bit-parallel edit distance: character-level for lines and word-level for documents."""

from collections.abc import Hashable, Sequence

_INITIAL_BAND_WIDTH = 256


def edit_distance(
    a: Sequence[Hashable], b: Sequence[Hashable], max_distance: int
) -> int:
    """Return the Levenshtein distance between two sequences, capped at `max_distance + 1`.

    The band starts narrow and widens as needed, so long, similar sequences stay cheap even if `max_distance` is large.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > max_distance:
        return max_distance + 1
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    a, b = a[prefix_len:], b[prefix_len:]
    suffix_len = next(
        (i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), len(b)
    )
    a, b = a[: len(a) - suffix_len], b[: len(b) - suffix_len]

    band_width = min(max_distance, len(a) - len(b) + _INITIAL_BAND_WIDTH)
    while (
        distance := _banded_distance(a, b, band_width)
    ) > band_width and band_width < max_distance:
        band_width = min(max_distance, 4 * band_width)
    return distance


def _banded_distance(
    longer: Sequence[Hashable], shorter: Sequence[Hashable], max_distance: int
) -> int:
    """Compute banded edit distance using Hyyrö's diagonal variant (2003) of Myers's algorithm.

    Each column of the DP matrix is stored as two bit vectors: its positive (`vp`) and negative (`vn`) vertical deltas.
    `hp` and `hn` are the horizontal deltas, and `d0` marks zero diagonal deltas. Each bit represents a diagonal
    reachable within `max_distance`, so the vectors shift down one row per column.
    """
    distance = length_diff = len(longer) - len(shorter)
    upper_width = (max_distance - length_diff) // 2
    lower_width = (max_distance + length_diff) // 2
    bottom_row_bit = 1 << (upper_width + lower_width)
    final_diagonal_bit = 1 << (upper_width + length_diff)
    band_mask = 2 * bottom_row_bit - 1
    vp = band_mask >> upper_width << upper_width
    vn = 0
    # Maps each symbol to the column where it last entered the band and its row bitmask at that column.
    symbol_masks = {}
    for column in range(-lower_width, len(shorter)):
        if column + lower_width < len(longer):
            symbol = longer[column + lower_width]
            last_column, row_mask = symbol_masks.get(symbol, (column, 0))
            symbol_masks[symbol] = (
                column,
                row_mask >> (column - last_column) | bottom_row_bit,
            )
        if column < 0:
            continue
        last_column, row_mask = symbol_masks.get(shorter[column], (column, 0))
        match_mask = row_mask >> (column - last_column)
        d0 = (((match_mask & vp) + vp) ^ vp | match_mask | vn) & band_mask
        if not d0 & final_diagonal_bit:
            # Distances never decrease along a diagonal, so it is safe to exit once `max_distance` is exceeded.
            distance += 1
            if distance > max_distance:
                break
        hp, hn = vn | band_mask ^ (d0 | vp), d0 & vp
        vp = hn | band_mask ^ (d0 >> 1 | hp)
        vn = d0 >> 1 & hp
    return distance
