"""Vectorised word splitting and hashing on the raw bytes of a batch of texts, without allocating a string per word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meteolake.llm.ragged import to_flat_bytes, from_flat_bytes, concat_ranges

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Words in text order, as `starts` and `ends` offsets into `content`. `lengths[i]` is the word count of text i."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash every word with `hash_spans`."""
        return hash_spans(self.content, self.starts, self.ends)

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as strings."""
        offsets = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.content)
        )
        return from_flat_bytes(self.content, offsets, text=True).take(2 * indices)


def split_on_space(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII spaces and control characters, without normalising them."""
    return _split(*to_flat_bytes(texts))


def extract_normalised_words(texts: pa.Array, digits: bool) -> WordSpans:
    """Extract lowercased runs of letters, combining marks and optionally `digits`."""
    content, offsets = to_flat_bytes(texts)
    return _split(_fold(content, "LMN" if digits else "LM"), offsets)


def _split(content: np.ndarray, offsets: np.ndarray) -> WordSpans:
    in_word = np.zeros(len(content) + 2, bool)
    np.greater(content, ord(" "), out=in_word[1:-1])
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_start = next_in_word > prev_in_word
    is_end = prev_in_word > next_in_word
    is_start[offsets], is_end[offsets] = next_in_word[offsets], prev_in_word[offsets]
    starts = np.flatnonzero(is_start)
    return WordSpans(
        content, starts, np.flatnonzero(is_end), np.diff(starts.searchsorted(offsets))
    )


def _fold(content: np.ndarray, categories: str) -> np.ndarray:
    """Replace characters outside the Unicode `categories` with spaces; lowercase others if byte length is preserved."""

    def normalise_character(character: bytes) -> bytes:
        if unicodedata.category(character.decode())[0] not in categories:
            return b" " * len(character)
        lower = character.decode().lower().encode()
        return lower if len(lower) == len(character) else character

    translation_table = b"".join(
        normalise_character(bytes([byte])) for byte in range(128)
    ) + bytes(range(128, 256))
    result = np.frombuffer(bytearray(content).translate(translation_table), np.uint8)
    lead_byte_offsets = np.flatnonzero(content >= 0xC0)
    sizes = (
        2 + (content[lead_byte_offsets] >= 0xE0) + (content[lead_byte_offsets] >= 0xF0)
    )
    for size in (2, 3, 4):
        if len(offsets := lead_byte_offsets[sizes == size]):
            characters = np.ndarray(
                len(result) - size + 1, f"V{size}", result, strides=(1,)
            )
            encoded = from_flat_bytes(
                characters[offsets].tobytes(), size * np.arange(len(offsets) + 1)
            ).dictionary_encode()
            replacements = np.frombuffer(
                b"".join(map(normalise_character, encoded.dictionary.to_pylist())),
                characters.dtype,
            )
            characters[offsets] = replacements[encoded.indices.to_numpy()]
    return result


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    blocks = np.ndarray(
        len(content) + 1, "<u8", np.append(content, np.zeros(8, np.uint8)), strides=(1,)
    )
    sizes = ends - starts
    hashes = blocks[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")
    long_spans = np.flatnonzero(sizes > 8)
    tail_block_counts = (sizes[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_block_counts)
    span_ids = np.repeat(long_spans, tail_block_counts)
    tail_blocks = blocks[starts[span_ids] + offsets] & _BYTE_PREFIX_MASKS.take(
        sizes[span_ids] - offsets, mode="clip"
    )
    np.add.at(
        hashes,
        span_ids,
        mix64(tail_blocks + offsets.view(np.uint64) * _HASH_MULTIPLIERS[0]),
    )
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on all input bits."""
    values = values ^ values >> np.uint64(30)
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal hashes, returning each hash's group id and the index of one representative per group."""
    encoded = pa.array(hashes).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    return group_ids, representatives
