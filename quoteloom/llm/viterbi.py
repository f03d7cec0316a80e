"""Batched Viterbi decoding with a constant penalty for switching labels.

Long sequences are split into chunks that are decoded in parallel from an assumed start state, then fixed
up from the true one. The penalty bounds how far a label's score can trail the best, so states converge
quickly and few rows need fixing up (Maleki, Musuvathi and Mytkowicz, PPoPP 2014). The result is exact.
"""

from collections.abc import Callable

import numpy as np

Step = Callable[[np.ndarray, np.ndarray], np.ndarray]

_NO_LABEL = -1


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float, piece_rows: int = 128
) -> np.ndarray:
    """Return the best-path label for each row of ``scores``, which concatenates sequences of ``lengths`` rows.

    Ties go to the next row's label, then to the lowest label index. ``piece_rows`` is the chunk size and
    only affects performance.
    """

    def forward_step(prev_scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        path_scores = np.maximum(prev_scores, -penalty) + scores[rows]
        return path_scores - path_scores.max(axis=1, keepdims=True)

    initial_scores = np.zeros(scores.shape[1], scores.dtype)
    relative_scores = _scan_states(forward_step, initial_scores, lengths, piece_rows)[
        ::-1
    ]
    best_labels = relative_scores.argmax(axis=1, keepdims=True)

    def backtrack_step(next_labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
        keep_label = (next_labels != _NO_LABEL) & (
            relative_scores[rows[:, None], next_labels] >= -penalty
        )
        return np.where(keep_label, next_labels, best_labels[rows])

    return _scan_states(
        backtrack_step, np.array([_NO_LABEL]), lengths[::-1], piece_rows
    )[::-1, 0]


def _scan_states(
    step: Step, initial: np.ndarray, lengths: np.ndarray, piece_rows: int
) -> np.ndarray:
    """Return the state after each row. ``step`` maps previous states and row indices to the next states."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = (
        np.arange(len(sequence_ids)) - (np.cumsum(lengths) - lengths)[sequence_ids]
    )
    is_chunk_start = positions % piece_rows == 0
    chunk_starts = np.flatnonzero(is_chunk_start)
    is_chunk_end = np.roll(is_chunk_start, -1)
    start_states = np.tile(initial, (len(chunk_starts), 1))
    states = np.empty((len(positions), len(initial)), initial.dtype)

    def decode(chunks: np.ndarray, fix_up: bool) -> None:
        if fix_up:
            start_states[chunks] = states[chunk_starts[chunks] - 1]
        rows = chunk_starts[chunks]
        state = start_states[chunks]
        while len(rows):
            state = step(state, rows)
            is_active = ~is_chunk_end[rows]
            if fix_up:
                is_active &= (state != states[rows]).any(axis=1)
            states[rows] = state
            rows = rows[is_active] + 1
            state = state[is_active]

    def find_stale_chunks(chunks: np.ndarray) -> np.ndarray:
        rows = chunk_starts[chunks]
        return chunks[
            (positions[rows] > 0)
            & (start_states[chunks] != states[rows - 1]).any(axis=1)
        ]

    chunks = np.arange(len(chunk_starts))
    decode(chunks, fix_up=False)
    decode(find_stale_chunks(chunks), fix_up=True)
    # Propagate corrections across chunk boundaries sequentially, so no row is decoded more than three times.
    for chunk in find_stale_chunks(chunks).tolist():
        while len(stale_chunks := find_stale_chunks(chunks[chunk : chunk + 1])):
            decode(stale_chunks, fix_up=True)
            chunk += 1
    return states
