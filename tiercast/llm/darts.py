"""Weighted sets of word shingles, and their DartMinHash signatures (Christiani, 2020)."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiercast.llm.batches import flatten_bytes, counts_to_offsets, run_positions

# The constants of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Poisson(1) CDF scaled to 64 bits: a cell has more than n darts if its hash exceeds entry n.
_POISSON_CDF_THRESHOLDS = [
    np.uint64(2**64 * sum(1 / math.factorial(i) for i in range(n + 1)) / math.e)
    for n in range(14)
]


class WeightedSets(NamedTuple):
    """Sparse sets as parallel arrays of set index, element hash and positive weight, sorted by set."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def splitmix64(values: np.ndarray, stream: np.ndarray | int = 0) -> np.ndarray:
    """Return a deterministic 64-bit hash of each value and stream number."""
    bits = values + (np.atleast_1d(stream).astype(np.uint64) + np.uint64(1)) * _GAMMA
    bits ^= bits >> np.uint64(30)
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> np.uint64(27)
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> np.uint64(31)
    return bits


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text. Texts must be non-null."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b" " * 8, b"")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    # Read each word in 8-byte chunks and shift out any bytes past its end.
    chunk_counts = (stops - starts + 7) >> 3
    chunk_idx = run_positions(np.zeros_like(chunk_counts), chunk_counts)
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * chunk_idx
    remaining_bytes = np.repeat(stops, chunk_counts) - chunk_starts
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[chunk_starts]
    chunks <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    hashes = np.add.reduceat(
        splitmix64(chunks, remaining_bytes), counts_to_offsets(chunk_counts)[:-1]
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's distinct shingles of ``shingle_size`` words, weighted by frequency.

    Words are split on ASCII whitespace. A text shorter than ``shingle_size`` yields one shingle.
    """
    hashes, word_counts = word_hashes(texts)
    padded_counts = np.maximum(word_counts, shingle_size)
    starts = counts_to_offsets(padded_counts)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[run_positions(starts[:-1], word_counts)] = hashes
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= _GAMMA
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    sizes = padded_counts - shingle_size + 1
    shingles = rolling_hashes[run_positions(starts[:-1], sizes)]
    offsets = counts_to_offsets(sizes)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_run_start = np.append(True, shingles[1:] != shingles[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    return WeightedSets(
        set_ids[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def shingle_occurrences(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every (shingle, occurrence number) pair.

    The Jaccard similarity of two texts' hashes equals the weighted Jaccard of their shingles.
    """
    set_ids, shingles, weights = shingle_sets(texts, shingle_size)
    hashes = splitmix64(
        np.repeat(shingles, weights), run_positions(np.zeros_like(weights), weights)
    )
    return np.repeat(set_ids, weights), hashes


def required_dart_count(num_hashes: int) -> float:
    """Return the number of darts that fills every signature slot with about 90% probability."""
    return num_hashes * (math.log(num_hashes) + 2)


def signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute a DartMinHash signature of ``num_hashes`` slots for each set.

    Two signatures match in a slot with probability equal to the sets' weighted Jaccard similarity.
    Each element's hash seeds the darts in its (weight, rank) plane, and a dart hits a set if it
    falls below that element's weight. Each dart maps to one slot, which keeps its minimum-rank hit.
    Darts are generated only up to the rank that fills every slot, so a set of n elements costs
    about n + k log k for k slots instead of n * k.
    """
    total_weights = np.bincount(sets.owners, sets.weights)
    # Region r of an element covers a weight range of width 2**r starting at 2**r - 1.
    region_counts = np.ceil(np.log2(1 + sets.weights)).astype(np.int64)
    entry = np.repeat(np.arange(len(region_counts)), region_counts)
    region = run_positions(np.zeros_like(region_counts), region_counts)
    set_ids = sets.owners[entry]
    seeds = splitmix64(sets.elements[entry], region)
    widths = np.exp2(region)
    coverage = (sets.weights[entry] + 1) / widths - 1

    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    rank_limits = required_dart_count(num_hashes) / total_weights
    while len(set_ids):
        _throw_darts(min_ranks, set_ids, seeds, widths, coverage, rank_limits)
        retry = (min_ranks.max(axis=1) > rank_limits)[set_ids]
        set_ids = set_ids[retry]
        seeds = seeds[retry]
        widths = widths[retry]
        coverage = coverage[retry]
        rank_limits *= 2
    return splitmix64(min_ranks.view(np.uint64))


def _throw_darts(
    min_ranks: np.ndarray,
    set_ids: np.ndarray,
    seeds: np.ndarray,
    widths: np.ndarray,
    coverage: np.ndarray,
    rank_limits: np.ndarray,
) -> None:
    """Generate darts in each region's unit-area cells and update ``min_ranks`` in place on hits."""
    num_hashes = min_ranks.shape[1]
    cell_counts = np.ceil(rank_limits[set_ids] * widths).astype(np.int64)
    region = np.repeat(np.arange(len(set_ids)), cell_counts)
    cell = run_positions(np.zeros_like(cell_counts), cell_counts)
    cell_hash = splitmix64(seeds[region], cell)
    for dart, threshold in enumerate(_POISSON_CDF_THRESHOLDS):
        active_idx = np.flatnonzero(cell_hash > threshold)
        if not len(active_idx):
            return
        region = region[active_idx]
        cell = cell[active_idx]
        cell_hash = cell_hash[active_idx]
        bits = splitmix64(cell_hash, dart).view(np.int64)
        is_hit = (bits & 0xFFFF) < coverage[region] * 2**16
        rank = (cell + (bits >> 32 & 0xFFFFFFFF) / 2**32) / widths[region]
        slot = set_ids[region] * num_hashes + ((bits >> 16 & 0xFFFF) * num_hashes >> 16)
        np.minimum.at(min_ranks.reshape(-1), slot, np.where(is_hit, rank, np.inf))
