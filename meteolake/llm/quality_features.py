"""Hashed binary n-gram features for text quality scoring.

Features are grouped into families, each with its own range of feature ids:

- word unigrams and bigrams, without normalisation;
- 1- to 3-grams of word *shapes*: a word's case, length, trailing punctuation, and whether it repeats the previous word;
- the text's word count and distinct word count, binned on a log scale.

Each shape n-gram also encodes whether it is rare, common or dominant in the text, since one all-caps word is harmless
but an all-caps text is not.
"""

import numpy as np
import pyarrow as pa

from meteolake.llm.ragged import lengths_to_row_ids, is_run_start
from meteolake.llm.words import WordSpans, split_on_space

_FAMILY_BITS = (19, 17, 10)
FAMILY_OFFSETS = np.cumsum([0, *(2**bits for bits in _FAMILY_BITS)])
NUM_FEATURES = int(FAMILY_OFFSETS[-1])

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_RATIO_THRESHOLDS = (1 / 32, 1 / 4)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as parallel arrays of text indices and feature ids, sorted by both."""
    words = split_on_space(texts)
    text_ids = lengths_to_row_ids(words.lengths)
    word_hashes = words.hashes().astype(np.uint32)
    shapes = _encode_word_shapes(words)
    shapes[1:] += (word_hashes[1:] == word_hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )

    unigram_keys, bigram_keys = (
        _deduplicate_keys(_pack_feature_keys(*ngrams, family=0))
        for ngrams in _hash_ngrams(text_ids, word_hashes, 2)
    )
    shape_keys = np.concatenate(
        [
            _pack_feature_keys(*ngrams, family=1)
            for ngrams in _hash_ngrams(text_ids, shapes, 3)
        ]
    )
    shape_keys, shape_counts = np.unique(shape_keys, return_counts=True)
    freq_bins = np.searchsorted(
        _RATIO_THRESHOLDS, shape_counts / words.lengths[shape_keys >> 32]
    ).astype(np.uint32)
    shape_freq_keys = _pack_feature_keys(
        shape_keys >> 32,
        _extend_hashes(
            _extend_hashes(np.uint32(0), shape_keys.astype(np.uint32)), freq_bins
        ),
        family=1,
    )

    sizes = (words.lengths, np.bincount(unigram_keys >> 32, minlength=len(texts)))
    size_bins = [
        2 * (2 * np.log2(1 + size)).astype(np.uint32) + np.uint32(kind)
        for kind, size in enumerate(sizes)
    ]
    size_keys = [
        _pack_feature_keys(
            np.arange(len(texts)), _extend_hashes(np.uint32(1), bins), family=2
        )
        for bins in size_bins
    ]
    keys = _deduplicate_keys(
        np.concatenate([unigram_keys, bigram_keys, shape_freq_keys, *size_keys])
    )
    return keys >> 32, keys.astype(np.int32)


def _encode_word_shapes(words: WordSpans) -> np.ndarray:
    """Bit-pack each word's log length and the character classes of its first, middle and last byte. Bit 0 is left free."""
    char_classes = np.arange(256, dtype=np.uint32)
    for first, last in ("09", "AZ", "az"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    word_lengths = words.ends - words.starts
    first, middle, last = (
        char_classes[words.content[words.starts + offset]]
        for offset in (0, word_lengths // 2, word_lengths - 1)
    )
    return (
        np.log2(word_lengths, dtype=np.float32).astype(np.uint32) << 22
        | first << 15
        | middle << 8
        | last << 1
    )


def _extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes + values) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint32(15)) * _HASH_MULTIPLIER


def _hash_ngrams(
    text_ids: np.ndarray, values: np.ndarray, max_n: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the text indices and n-gram hashes for each n up to `max_n`, skipping n-grams that cross text boundaries."""
    result = []
    hashes = np.zeros(len(values) + 1, np.uint32)
    for offset in range(max_n):
        hashes = _extend_hashes(hashes[:-1], values[offset:])
        is_same_text = text_ids[offset:] == text_ids[: len(hashes)]
        result.append((text_ids[offset:][is_same_text], hashes[is_same_text]))
    return result


def _pack_feature_keys(
    text_ids: np.ndarray, hashes: np.ndarray, family: int
) -> np.ndarray:
    return (
        text_ids << 32
        | (hashes >> np.uint32(32 - _FAMILY_BITS[family])) + FAMILY_OFFSETS[family]
    )


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[is_run_start(keys)]
