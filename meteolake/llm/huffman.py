"""Length-limited canonical Huffman coding for token id sequences.

A canonical code is fully defined by its code lengths: codes are assigned in ascending order of length, then id. The
length limit allows table-based decoding: the next `_longest` bits of the stream index a lookup table of token ids.
"""

import numpy as np
import pyarrow as pa

from meteolake.llm.ragged import (
    to_flat_bytes,
    from_flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)

# A code must fit in four bytes at any bit offset.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits` using package-merge. Unused ids get length 0.

    For ids with equal counts, the higher id never gets a longer code. If only one id is used, it gets one bit.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be given codes of up to {max_bits} bits (at most {MAX_CODE_BITS})"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count].astype(np.int64)
    leaf_masks, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Codec for byte-aligned, MSB-first sequences, with a bit offset checkpoint every `block_ids` ids."""

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self._lengths = lengths
        self._block_ids = block_ids
        self._longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        slot_counts = 1 << (self._longest - lengths[sorted_ids].astype(np.int64))
        self._table = np.repeat(sorted_ids.astype(np.int32), slot_counts)
        # Store each code left-aligned in a 64-bit word.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[sorted_ids] = lengths_to_offsets(slot_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return the encoded bytes and checkpoints for each sequence. `ids` holds the concatenated sequences."""
        code_lengths = self._lengths[ids]
        sequence_offsets = lengths_to_offsets(sizes)
        if not code_lengths.all():
            raise ValueError("An id has no code")
        unpadded_offsets = lengths_to_offsets(code_lengths)
        byte_offsets = lengths_to_offsets(
            (np.diff(unpadded_offsets[sequence_offsets]) + 7) // 8
        )
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[sequence_offsets[:-1]], sizes
        )

        # Pack codes that start in the same 32-bit word into 64 bits; the lower half carries over to the next word.
        word_indices = bit_offsets >> 5
        run_starts = np.flatnonzero(is_run_start(word_indices))
        packed = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        stream = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        stream[word_indices[run_starts]] = packed >> np.uint64(32)
        stream[word_indices[run_starts] + 1] |= packed.astype(np.uint32)

        block_counts, block_starts = self._blocks(sizes)
        checkpoints = unpadded_offsets[block_starts] - np.repeat(
            unpadded_offsets[sequence_offsets[:-1]], block_counts
        )
        encoded = from_flat_bytes(stream.astype(">u4").view(np.uint8), byte_offsets)
        return encoded, pa.ListArray.from_arrays(
            lengths_to_offsets(block_counts), checkpoints
        )

    def decode(
        self, encoded: pa.Array, checkpoints: pa.Array, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the output of `encode`. Blocks are independent, so each vectorised step decodes one id per block."""
        data, byte_offsets = to_flat_bytes(encoded)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        byte_windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        block_counts, block_starts = self._blocks(sizes)
        bit_offsets = checkpoints.flatten().to_numpy() + np.repeat(
            8 * byte_offsets[:-1], block_counts
        )

        ids = np.empty(sizes.sum(), np.int32)
        block_sizes = np.diff(block_starts, append=len(ids))
        longest_first = np.argsort(-block_sizes, kind="stable")
        bit_offsets = bit_offsets[longest_first]
        output_offsets = block_starts[longest_first]
        active_counts = len(block_sizes) - np.cumsum(np.bincount(block_sizes))
        for step, num_active in enumerate(active_counts):
            cursors = bit_offsets[:num_active]
            decoded_ids = self._table[
                byte_windows[cursors >> 3] >> (32 - self._longest - (cursors & 7))
                & (2**self._longest - 1)
            ]
            ids[output_offsets[:num_active] + step] = decoded_ids
            cursors += self._lengths[decoded_ids]
        return ids

    def _blocks(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of blocks per sequence and each block's start offset in the flat id array."""
        block_counts = -(-sizes // self._block_ids)
        return (
            block_counts,
            np.repeat(lengths_to_offsets(sizes)[:-1], block_counts)
            + concat_ranges(0, block_counts) * self._block_ids,
        )
