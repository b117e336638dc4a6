"""Tokenisation with the `tokenizers` library, caching token ids so that repeated pieces of text are encoded once.

Byte-level BPE pre-tokenises text with a fixed regex and never merges across the resulting boundaries. Splitting or
concatenating texts at a guaranteed boundary therefore does not change their token ids.
"""

from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from meteolake.llm.ragged import to_flat_bytes, from_flat_bytes, lengths_to_offsets
from meteolake.llm.words import hash_spans

# The cache is cleared when its pieces and token ids exceed this size.
CACHE_BYTES = 96 * 2**20

_SLOT_BITS = 23
_PIECES_PER_CALL = 64
_SPACES = b" \n"
_PUNCTUATION = b".,:;!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


class _GrowableBinaryArray:
    """An append-only binary array that avoids a full copy on each append."""

    def __init__(self):
        self._content = bytearray()
        self._offsets = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._content) + self._offsets.itemsize * len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        content, offsets = to_flat_bytes(values)
        self._offsets.frombytes((offsets[1:] + len(self._content)).tobytes())
        self._content += content.data

    def take(self, indices: np.ndarray) -> pa.Array:
        return from_flat_bytes(
            self._content, np.frombuffer(self._offsets, np.int64)
        ).take(indices)


class PieceTokeniser:
    """A caching tokeniser built from a JSON definition. Encodes whole texts unless the model is byte-level BPE."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")

        # The vocabulary represents each byte as one character, except in added tokens.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._splits_between = _build_safe_split_table(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. No special tokens are added."""
        if not self._splits_between.any():
            return self._ask_library(texts)
        content, offsets = to_flat_bytes(texts)
        is_boundary = self._splits(content)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        cache_indices = self._look_up(content, boundaries)
        ids, id_offsets = to_flat_bytes(self._ids.take(cache_indices))
        return (
            ids.view(self.id_type),
            np.diff(id_offsets[boundaries.searchsorted(offsets)])
            // self.id_type.itemsize,
        )

    def _splits(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed pre-tokeniser boundaries over byte offsets 0 to `len(content)` inclusive."""
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._splits_between[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        for byte in _UNICODE_SPACE_BYTES:
            is_boundary[2:] &= content[:-1] != byte
        return is_boundary

    def _forget(self) -> None:
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        # Unused slots point to the empty entry at index 0 of both arrays.
        self._pieces, self._ids = _GrowableBinaryArray(), _GrowableBinaryArray()

    def _look_up(self, content: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return each piece's cache index, inserting any misses. Bytes are compared to detect hash collisions."""
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        pieces = from_flat_bytes(content, boundaries)
        slots = (
            hash_spans(content, boundaries[:-1], boundaries[1:])
            >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(cache_indices), pieces).to_numpy(
                zero_copy_only=False
            )
        )
        new_pieces = pieces.take(misses).dictionary_encode()
        cache_indices[misses] = self._slots[slots[misses]] = (
            len(self._pieces) + new_pieces.indices.to_numpy()
        )
        self._ids.extend(self._learn(new_pieces.dictionary))
        self._pieces.extend(new_pieces.dictionary)
        return cache_indices

    def _learn(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece. Calls are expensive, so pieces are concatenated and their ids split by byte length."""
        content, offsets = to_flat_bytes(pieces)
        is_batch_start = ~self._splits(content)[offsets]
        is_batch_start[::_PIECES_PER_CALL] = True
        ids, _ = self._ask_library(
            from_flat_bytes(content, offsets[is_batch_start], text=True)
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return from_flat_bytes(ids.view(np.uint8), token_offsets * ids.itemsize)

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )
        return ids, np.array([len(encoding) for encoding in encodings], np.int64)


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Flag the byte pairs that are safe to split: no token can span them and neither side affects the other."""
    is_safe_split = np.zeros((256, 256), bool)
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_by_regex = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_byte_level_bpe = (
        isinstance(model, BPE)
        and not (
            tokenizer.normalizer
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )
    if (
        splits_by_regex
        and is_byte_level_bpe
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    ):
        is_safe_split[ord(" ") + 1 :, list(_SPACES)] = True
        is_safe_split[
            np.ix_(
                [byte for byte in range(128) if chr(byte).isalpha()], list(_PUNCTUATION)
            )
        ] = True
        for token_bytes in (list(token.content.encode()) for token in added_tokens):
            is_safe_split[token_bytes[:-1], token_bytes[1:]] = False
    return is_safe_split.ravel()
