"""NumPy helpers shared by the operators' tasks: hashing, sliding windows, runs and ranges."""

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each sliding window by repeatedly doubling its size."""
    if len(values) < window_size:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, current_size = values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-current_size] * pow(_HASH_MULTIPLIER, current_size, 2**64)
            + hashes[current_size:]
        )
        current_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * _HASH_MULTIPLIER + values[current_size:]
            current_size += 1
    return mix64(hashes)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each maximal run of true values, split at segment offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-empty spans and merge overlapping or adjacent ones within each segment."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = change_mask(find_segment_indices(offsets, starts))
    is_new_span[1:] |= starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
