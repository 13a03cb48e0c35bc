"""Hashing of the words and word windows of a single text. ``bytes.split`` splits on exactly the ASCII whitespace."""

from collections.abc import Sequence

import numpy
import xxhash

_HASH_MULTIPLIER = numpy.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: Sequence[bytes], width: int) -> numpy.ndarray:
    """Return a 64-bit hash for each window of ``width`` consecutive words, ordered by start offset."""
    n_windows = max(0, len(words) - width + 1)
    word_hashes = numpy.fromiter(
        map(xxhash.xxh3_64_intdigest, words), numpy.uint64, len(words)
    )
    hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_windows]
    return hashes


def coverage_mask(
    length: int, starts: numpy.ndarray, ends: numpy.ndarray
) -> numpy.ndarray:
    """Return a boolean mask over ``length`` words marking those covered by any of the end-exclusive spans."""
    deltas = numpy.bincount(starts, minlength=length + 1) - numpy.bincount(
        ends, minlength=length + 1
    )
    return deltas.cumsum()[:length] > 0


def find_true_runs(mask: numpy.ndarray) -> numpy.ndarray:
    """Return the start and exclusive end of each run of consecutive true values, one run per row."""
    return numpy.flatnonzero(numpy.diff(mask, prepend=False, append=False)).reshape(
        -1, 2
    )
