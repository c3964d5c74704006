"""Suffix arrays by induced sorting (SA-IS: Nong, Zhang and Chan, 2009), and their LCP arrays.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* if it is larger. An S-type
suffix that follows an L-type one is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, two
scans induce the order of all the others. LMS suffixes are ranked by their LMS substrings, which
run from one LMS position to the next, and ties are broken by recursing on those ranks.
"""

from __future__ import annotations

import numpy as np

from landfall.llm.arrays import read_uint64_windows, ragged_indices, find_true_runs


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. Symbols must be unsigned and at most 32 bits."""
    if not len(data):
        return np.zeros(0, np.int64)
    text = data.astype(np.uint16) + 1 if data.itemsize == 1 else _dense_ranks(data)
    return _sort_suffixes(np.append(text, np.uint8(0)))[1:]


def _dense_ranks(symbols: np.ndarray) -> np.ndarray:
    """Map symbols to dense ranks starting at 1, so that no bucket is empty."""
    sort_indices, sorted_symbols = _stable_sort(symbols)
    sorted_ranks = np.cumsum(
        np.concatenate([[True], sorted_symbols[1:] != sorted_symbols[:-1]])
    )
    ranks = np.empty(len(symbols), np.min_scalar_type(sorted_ranks[-1]))
    ranks[sort_indices] = sorted_ranks
    return ranks


def _stable_sort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted symbols."""
    if symbols.itemsize <= 2:
        order = symbols.argsort(kind="stable")
        return order, symbols.take(order)
    # NumPy has no radix sort for wider integers, and sort is much faster than argsort.
    pairs = symbols.astype(np.uint64) << 32 | np.arange(len(symbols), dtype=np.uint64)
    pairs.sort()
    return pairs.view(np.int64) & 0xFFFFFFFF, pairs >> 32


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of ``text``, which needs at least two symbols and a unique trailing zero."""
    smaller = _classify_suffixes(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    lms_order, is_group_start = _sort_lms_substrings(text, smaller, lms)
    if not is_group_start.all():
        _break_ties(lms_order, is_group_start)
    return _induce(text, smaller, lms[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the S-type mask. In a run of equal symbols, the next distinct symbol sets the type."""
    smaller = np.append(text[:-1] < text[1:], True)
    in_run = text[:-1] == text[1:]
    run_starts, run_ends = find_true_runs(in_run)
    smaller[:-1][in_run] = np.repeat(smaller[run_ends], run_ends - run_starts)
    return smaller


def _sort_lms_substrings(
    text: np.ndarray, smaller: np.ndarray, lms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort LMS suffixes by at least their LMS substrings, comparing 64 bits at a time.

    Return the sort indices and a mask marking the start of each tie group and the end of the last.
    """
    # Encoding the suffix type in each symbol ensures no LMS substring is a proper prefix of another.
    max_symbol = 2 * int(text.max()) - 1
    symbols = text.astype(np.min_scalar_type(max_symbol + 1)) * 2 + smaller - 1
    bits = max_symbol.bit_length()
    lengths = np.diff(lms, append=lms[-1]) + 1
    lms_order = np.arange(len(lms))
    unresolved = np.arange(len(lms))
    depth = 0
    is_group_start = np.zeros(len(lms) + 1, bool)
    is_group_start[[0, -1]] = True
    while len(unresolved):
        members = lms_order[unresolved]
        keys = np.cumsum(is_group_start[unresolved], dtype=np.uint64)
        starts = lms[members]
        for _ in range((64 - int(keys[-1]).bit_length()) // bits):
            keys <<= bits
            keys |= symbols.take(starts + depth, mode="clip")
            depth += 1
        sort_indices = keys.argsort()
        members = members.take(sort_indices)
        keys = keys.take(sort_indices)
        lms_order[unresolved] = members
        is_group_start[unresolved[1:]] = keys[1:] != keys[:-1]
        unresolved = unresolved[
            (lengths[members] > depth)
            & ~(is_group_start[unresolved] & is_group_start[unresolved + 1])
        ]
    return lms_order, is_group_start


def _break_ties(lms_order: np.ndarray, is_group_start: np.ndarray) -> None:
    """Resolve ties in ``lms_order`` in place by suffix-sorting the reduced string of group ids.

    A unique id ends any comparison, so only the first of several consecutive unique ids is kept.
    """
    is_tied = np.empty(len(lms_order), bool)
    is_tied[lms_order] = ~(is_group_start[:-1] & is_group_start[1:])
    keep_mask = is_tied | np.roll(is_tied, 1)
    keep_mask[-1] = True
    ranks = np.flatnonzero(keep_mask[lms_order])
    group_ids = np.cumsum(is_group_start[ranks]) - 1
    reduced_text = np.empty(len(lms_order), np.min_scalar_type(group_ids[-1]))
    reduced_text[lms_order[ranks]] = group_ids
    lms_order[ranks] = np.flatnonzero(keep_mask)[
        _sort_suffixes(reduced_text[keep_mask])
    ]


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Place the sorted ``lms`` at their bucket tails, then induce the L-type and S-type suffixes."""
    type_counts = np.bincount(
        text.astype(np.intp) * 2 + smaller, minlength=2 * int(text.max()) + 2
    )
    bucket_sizes = type_counts[::2] + type_counts[1::2]
    is_l_slot = np.repeat(np.tile([True, False], len(bucket_sizes)), type_counts)
    bucket_ends = np.cumsum(bucket_sizes)

    # An empty slot holds suffix 0, which has no predecessor and so induces nothing.
    order = np.zeros(len(text), np.int64)
    _place(order[::-1], len(text) - bucket_ends, text, lms[::-1])
    _induce_sort(order, is_l_slot, bucket_ends - bucket_sizes, text, ~smaller)
    _induce_sort(
        order[:0:-1], ~is_l_slot[:0:-1], len(text) - bucket_ends, text, smaller
    )
    return order


def _induce_sort(
    order: np.ndarray,
    fill_mask: np.ndarray,
    bucket_heads: np.ndarray,
    text: np.ndarray,
    kind: np.ndarray,
) -> None:
    """Scan ``order`` and insert each suffix's predecessor if the type mask ``kind`` selects it.

    All slots before the next pending slot are final, so they are processed as one batch.
    ``bucket_heads`` holds the first slot of each bucket.
    """
    pending = bytearray(fill_mask.tobytes() + b"\x01")
    pending_view = np.frombuffer(pending, np.uint8)
    can_induce = np.concatenate([[False], kind[:-1]])
    is_repeat = np.concatenate([[False], text[1:] == text[:-1]])
    run_starts = find_true_runs(is_repeat)[0] - 1
    start, free = 0, bucket_heads.copy()
    while start < len(order):
        stop = pending.index(1, start)
        batch = order[start:stop]
        symbol = text[batch[0]]
        if bucket_heads[symbol] <= start and free[symbol] == stop:
            # Once the scan enters a bucket, only the rest of that symbol's runs remain to be inserted.
            remaining = _preceding_run_positions(batch[is_repeat[batch]], run_starts)
            order[stop : stop + len(remaining)] = remaining
            stop += len(remaining)
            batch = order[start:stop]
            batch = batch[~is_repeat[batch]]
        pending_view[
            _place(order, free, text, batch.compress(can_induce.take(batch)) - 1)
        ] = 0
        start = stop


def _preceding_run_positions(starts: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return the positions preceding ``starts`` within their runs, ordered by increasing distance."""
    run_indices, offsets = ragged_indices(
        starts - run_starts[run_starts.searchsorted(starts) - 1]
    )
    return (starts[run_indices] - offsets - 1)[offsets.argsort(kind="stable")]


def _place(
    order: np.ndarray, free: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Append suffixes to their buckets, advance the ``free`` pointers and return the filled slots."""
    sort_indices, symbols = _stable_sort(text.take(starts))
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = symbols[1:] != symbols[:-1]
    (bounds,) = is_boundary.nonzero()
    group_starts = bounds[:-1]
    buckets = symbols[group_starts].astype(np.intp)
    counts = bounds[1:] - group_starts
    slots = (free[buckets] - group_starts).repeat(counts) + np.arange(len(symbols))
    order[slots] = starts.take(sort_indices)
    free[buckets] += counts
    return slots


def build_plcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``order``, in text order.

    If both suffixes are preceded by the same symbol, the length is one less than at the previous
    position (Kärkkäinen, Manzini and Puglisi, 2009). Only the remaining, irreducible
    positions are compared.
    """
    size = len(data)
    symbols_per_window = 8 // data.itemsize
    prev_symbols = np.roll(data, 1).take(order)
    is_irreducible = (
        (prev_symbols[1:] != prev_symbols[:-1]) | (order[1:] == 0) | (order[:-1] == 0)
    )
    ranks = np.flatnonzero(is_irreducible)

    windows = read_uint64_windows(data.view(np.uint8))[:: data.itemsize]
    match_ends = np.zeros(size, np.int64)
    match_ends[order[:1]] = order[:1]
    active = order[1:][ranks]
    pos, prev_pos = active, order[ranks]
    while len(active):
        diff_bits = windows[pos] ^ windows[prev_pos]
        equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        match_lengths = np.minimum(
            equal_bits // (8 * data.itemsize), size - np.maximum(pos, prev_pos)
        )
        match_ends[active] = pos + match_lengths
        matched = np.flatnonzero(match_lengths == symbols_per_window)
        active = active[matched]
        pos = pos[matched] + symbols_per_window
        prev_pos = prev_pos[matched] + symbols_per_window
    np.maximum.accumulate(match_ends, out=match_ends)
    match_ends -= np.arange(size)
    return match_ends
