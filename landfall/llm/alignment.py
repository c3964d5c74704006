"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


def find_best_local_alignment(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best local alignment's score and its ``start, end`` offsets in ``passage``."""
    score, query_end, end = _find_alignment_end(query, passage)
    _, _, length = _find_alignment_end(query[:query_end][::-1], passage[:end][::-1])
    return score, end - length, end


def score_upper_bound(query: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score without computing the scoring matrix.

    Only shared words can match, and every other word in the aligned passage incurs a penalty.
    """
    if not len(query):
        return 0
    sorted_query = np.sort(query)
    starts = sorted_query.searchsorted(passage)
    ends = sorted_query.searchsorted(passage, "right")
    is_shared = starts < ends
    query_counts = np.zeros(len(query), np.int64)
    query_counts[starts[is_shared]] = (ends - starts)[is_shared]
    max_matches = np.minimum(
        query_counts, np.bincount(starts[is_shared], minlength=len(query))
    ).sum()
    prefix_scores = np.concatenate(
        [[0], np.where(is_shared, MATCH_SCORE, max(MISMATCH_SCORE, GAP_SCORE)).cumsum()]
    )
    return int(
        min(
            MATCH_SCORE * max_matches,
            (prefix_scores - np.minimum.accumulate(prefix_scores)).max(),
        )
    )


def _find_alignment_end(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best score and the first cell to reach it, storing only one matrix row."""
    row = np.zeros(len(passage) + 1, np.int64)
    gap_scores = GAP_SCORE * np.arange(len(row))
    best = 0, 0, 0
    for query_end, word in enumerate(query, start=1):
        diagonal_scores = row[:-1] + np.where(
            passage == word, MATCH_SCORE, MISMATCH_SCORE
        )
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP_SCORE), 0)
        # The gap penalty is linear, so horizontal gaps reduce to a running maximum.
        row = np.maximum.accumulate(row - gap_scores) + gap_scores
        end = int(row.argmax())
        if row[end] > best[0]:
            best = int(row[end]), query_end, end
    return best
