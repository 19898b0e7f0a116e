"""Find 64-bit fingerprints within a given Hamming distance using bit-sliced comparison.

Fingerprints are transposed into bit planes: word ``w`` of plane ``b`` holds bit ``b`` of the 64 fingerprints in block
``w``. One XOR therefore compares one bit of a probe with a whole block. A block's 64 distances are accumulated in
bit-sliced counters, and the block is pruned as soon as all of them exceed the maximum distance.
"""

from collections.abc import Iterator

import numpy as np

from gatetally.llm.ragged import bounded_slices, expand_ranges

_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 2**14


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``(i, j)`` with ``i < j < stops[i]`` within ``max_distance`` bits, in bounded batches."""
    planes = _to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(np.arange(len(fingerprints)) + 1 < stops)
    start_blocks = (probe_indices + 1) // 64
    stop_blocks = (stops[probe_indices] + 63) // 64
    for batch_slice in bounded_slices(stop_blocks - start_blocks, _BLOCKS_PER_BATCH):
        range_indices, blocks = expand_ranges(
            start_blocks[batch_slice], stop_blocks[batch_slice]
        )
        rows = probe_indices[batch_slice][range_indices]
        lane_masks = _low_bits_mask(stops[rows] - 64 * blocks) & ~_low_bits_mask(
            rows + 1 - 64 * blocks
        )
        match_indices, lane_masks = _compare_blocks(
            planes, fingerprints[rows], blocks, lane_masks, max_distance
        )
        mask_indices, lanes = np.nonzero(unpack_bits(lane_masks))
        yield rows[match_indices[mask_indices]], 64 * blocks[
            match_indices[mask_indices]
        ] + lanes


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits along the last axis into a word, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    return pack_bits(unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).T)


def _low_bits_mask(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts >= 64,
        _ALL_LANES,
        (np.uint64(1) << counts.clip(0, 63).astype(np.uint64)) - np.uint64(1),
    )


def _compare_blocks(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block. Return the indices and lane masks of the matches."""
    # Bias the counters so that they overflow at exactly max_distance + 1.
    counter_width = max(1, max_distance.bit_length())
    bias = 2**counter_width - 1 - max_distance
    counters = [
        np.full(len(probes), _ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(counter_width)
    ]
    candidate_indices = np.arange(len(probes))
    for first_bit in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for bit in range(first_bit, first_bit + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[plane_index][blocks] ^ -(probes >> plane_index & 1)
                for plane_index in (bit, bit + 1)
            )
            # A carry-save adder adds two planes at a time to the least significant counter bit.
            partial_sum = diff_a ^ diff_b
            counters[0], carry = counters[0] ^ partial_sum, (diff_a & diff_b) | (
                counters[0] & partial_sum
            )
            for digit in range(1, counter_width):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        candidate_indices, probes, blocks, lane_masks = (
            candidate_indices[active],
            probes[active],
            blocks[active],
            lane_masks[active],
        )
        counters = [counter[active] for counter in counters]
    return candidate_indices, lane_masks
