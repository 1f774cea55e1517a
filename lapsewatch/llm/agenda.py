"""Merge a sequence of symbols in O(n log n) time using a priority queue of adjacent pairs."""

from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush


def merge_by_priority(
    symbols: Iterable[str], merge_ranks: Mapping[str, float], separator: str = ""
) -> list[str]:
    """Repeatedly merge the adjacent pair with the lowest rank, leftmost on ties, until no ranked pair remains.

    Each key in ``merge_ranks`` is a pair's two symbols joined by ``separator``.

    The symbols form a doubly linked list. A heap entry becomes stale once either of its symbols is part of
    another merge. Stale entries are detected by their recorded combined length and skipped.
    """
    symbols, get_rank = list(symbols), merge_ranks.get
    n_symbols = len(symbols)
    next_indices = list(range(1, n_symbols + 1))
    prev_indices = list(range(-1, n_symbols))
    heap = [
        (rank, left, len(first) + len(second))
        for left, (first, second) in enumerate(zip(symbols, symbols[1:]))
        if (rank := get_rank(f"{first}{separator}{second}")) is not None
    ]
    heapify(heap)
    while heap:
        _, left, pair_length = heappop(heap)
        right = next_indices[left]
        if (
            not symbols[left]
            or right == n_symbols
            or len(symbols[left]) + len(symbols[right]) != pair_length
        ):
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if (
            prev_index >= 0
            and (rank := get_rank(f"{symbols[prev_index]}{separator}{merged}"))
            is not None
        ):
            heappush(heap, (rank, prev_index, len(symbols[prev_index]) + pair_length))
        if (
            next_index < n_symbols
            and (rank := get_rank(f"{merged}{separator}{symbols[next_index]}"))
            is not None
        ):
            heappush(heap, (rank, left, pair_length + len(symbols[next_index])))
    return [symbol for symbol in symbols if symbol]
