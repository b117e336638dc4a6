"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (`k` consecutive code points) is a closed syncmer if its minimum s-mer (substring of length `s`) is at its start
or end. Selection depends only on the k-mer, so a passage has the same anchors regardless of the surrounding text.
Consecutive anchors are at most `k - s` apart, so texts with a common substring of length `2k - s - 1` share an anchor.

A fingerprint is the Base64-encoded sequence of a text's anchors, each stored as a four-byte hash and a one-byte
position delta from the previous anchor.
"""

import base64
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.chunks import Columns, with_computed_columns
from meteolake.llm.corpus import sanitise_text
from meteolake.llm.ragged import lengths_to_offsets, is_run_start
from meteolake.llm.words import mix64
from meteolake.operators.balance import repartition_if_small

ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("step", "u1")])

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Hashing in blocks of this many k-mers keeps the working arrays in the CPU cache.
_BLOCK_SIZE = 2**16


@dataclass(frozen=True)
class SyncmerScheme:
    """The k-mer and s-mer lengths used to select anchors. Anchor density is about `2 / (k - s + 1)`."""

    k: int = 24
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError(
                "The inner length must be positive, and 1 to 255 less than k"
            )

    def inner_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Return the hash of each s-mer. These hashes define the s-mer ordering."""
        num_smers = len(code_points) - self.s + 1
        hashes = np.zeros(num_smers, np.uint32)
        for offset in range(self.s):
            hashes = (
                hashes + code_points[offset : offset + num_smers]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint32(15)
        return hashes

    def _closed(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the closed syncmers. Requires at least `k` code points."""
        smer_hashes = self.inner_hashes(code_points)
        last_offset = self.k - self.s
        window_min, window_size = smer_hashes, 1
        while window_size <= last_offset:
            step = min(window_size, last_offset + 1 - window_size)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        positions = np.flatnonzero(
            (smer_hashes[:-last_offset] == window_min)
            | (smer_hashes[last_offset:] == window_min)
        )
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, last_offset, self.s), last_offset):
            hashes = mix64(hashes + smer_hashes[positions + offset])
        return positions, hashes.astype(np.uint32)

    def anchors(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's anchors. Text too short for a syncmer is hashed as one anchor; empty text has none."""
        code_points = np.frombuffer(
            ("".join(texts) + " " * self.k).encode("utf-32-le"), np.uint32
        )
        starts = range(0, len(code_points) - self.k + 1, _BLOCK_SIZE)
        blocks = [
            self._closed(code_points[start : start + _BLOCK_SIZE + self.k - 1])
            for start in starts
        ]
        positions = np.concatenate(
            [start + offsets for start, (offsets, _) in zip(starts, blocks)]
        )
        all_anchors = np.empty(len(positions), ANCHOR_DTYPE)
        all_anchors["hash"], all_anchors["step"] = np.concatenate(
            [hashes for _, hashes in blocks]
        ), np.diff(positions, prepend=0)

        result = []
        for text, (start, end) in zip(
            texts, pairwise(lengths_to_offsets([len(text) for text in texts]))
        ):
            start_index, stop_index = positions.searchsorted((start, end - self.k + 1))
            if start_index < stop_index:
                all_anchors["step"][start_index] = positions[start_index] - start
                result.append(all_anchors[start_index:stop_index])
            else:
                result.append(
                    np.array(
                        [(zlib.crc32(text.encode()), 0)] if text else [], ANCHOR_DTYPE
                    )
                )
        return result


def encode_anchors(anchors: np.ndarray) -> str:
    """Encode anchors as a Base64 fingerprint."""
    return base64.b64encode(anchors.tobytes()).decode()


def decode_anchors(fingerprint: str) -> np.ndarray:
    """Decode a fingerprint into anchors. Their positions are the cumulative sum of `step`."""
    return np.frombuffer(base64.b64decode(fingerprint), ANCHOR_DTYPE)


def match_anchors(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions, in each text, of the shared anchors that align.

    The n-th occurrence of a hash is paired with its n-th occurrence in the other text. A pair is kept if its position
    shift is zero or equals that of another pair, as happens for anchors in a shared passage.
    """
    _, left, right = np.intersect1d(
        _build_anchor_keys(one),
        _build_anchor_keys(other),
        assume_unique=True,
        return_indices=True,
    )
    left = one["step"].cumsum(dtype=np.int64)[left]
    right = other["step"].cumsum(dtype=np.int64)[right]
    shifts = left - right
    sorted_shifts = np.sort(shifts)
    is_aligned = (
        sorted_shifts.searchsorted(shifts, "right") - sorted_shifts.searchsorted(shifts)
        > 1
    ) | (shifts == 0)
    return left[is_aligned], right[is_aligned]


def _build_anchor_keys(anchors: np.ndarray) -> np.ndarray:
    """Build a unique key for each anchor from its hash and occurrence index."""
    indices = np.arange(len(anchors), dtype=np.uint64)
    sorted_pairs = np.sort(anchors["hash"].astype(np.uint64) << np.uint64(32) | indices)
    hashes = sorted_pairs >> np.uint64(32)
    original_indices = sorted_pairs.astype(np.uint32)
    keys = np.empty_like(sorted_pairs)
    keys[original_indices] = hashes << np.uint64(32) | indices - np.maximum.accumulate(
        indices * is_run_start(hashes)
    )
    return keys


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Return the fraction of both texts' anchors that match (Dice similarity, 0 to 1). Two empty texts score 1."""
    num_anchors = len(one) + len(other)
    return 2 * len(match_anchors(one, other)[0]) / num_anchors if num_anchors else 1.0


def find_shared_passages(
    one: np.ndarray, other: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """Return `(start, other_start, length)` for each run of two or more overlapping k-mers matched at the same shift."""
    left, right = match_anchors(one, other)
    order = np.lexsort((left, right - left))
    left, right = left[order], right[order]
    run_starts = np.flatnonzero(
        is_run_start(right - left) | (np.diff(left, prepend=0) > k)
    )
    run_ends = run_starts + np.diff(run_starts, append=len(left)) - 1
    run_starts, run_ends = (
        run_starts[run_starts < run_ends],
        run_ends[run_starts < run_ends],
    )
    return sorted(
        zip(
            left[run_starts].tolist(),
            right[run_starts].tolist(),
            (left[run_ends] + k - left[run_starts]).tolist(),
        )
    )


def fingerprint_texts(
    documents: DataFrame,
    against: Sequence[str] = (),
    scheme: SyncmerScheme = SyncmerScheme(),
) -> DataFrame:
    """Add a `fingerprint` of the full `text`. Identical texts get identical fingerprints; null or empty text gets "".

    For each text column in `against`, also add `<name>_fingerprint` and its similarity to `text` as `near_<name>`. All
    s-mers tied for the minimum count. Rows are processed independently without a shuffle, so duplicate rows get
    identical results and empty input gives empty output. Existing columns with the output names are overwritten.
    """

    def compute_fingerprints(*columns: pa.Array) -> Columns:
        text_anchors, *other_anchors = (
            scheme.anchors(texts.to_pylist()) for texts in columns
        )
        fingerprints = [
            list(map(encode_anchors, anchors))
            for anchors in (text_anchors, *other_anchors)
        ]
        return [
            *fingerprints,
            *(list(map(likeness, text_anchors, anchors)) for anchors in other_anchors),
        ]

    fields = [
        "fingerprint string",
        *(f"`{name}_fingerprint` string" for name in against),
    ]
    fields += [f"`near_{name}` double" for name in against]
    texts = [sanitise_text(name) for name in ("text", *against)]
    return with_computed_columns(
        repartition_if_small(documents), texts, compute_fingerprints, ",".join(fields)
    )


def compare_fingerprints(
    pairs: DataFrame, one: str, other: str, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """Compare two fingerprint columns built with `scheme`, adding their `likeness` score and shared `passages`.

    Each passage has a `start`, `other_start` and `length` in code points, computed from the fingerprints alone. If its
    k-mers occur once in each text, each boundary lies less than `k - s` inside the true one. A null fingerprint is
    treated as empty text, which has no passages. Existing columns with the output names are overwritten.
    """

    def compare_batch(*columns: pa.Array) -> Columns:
        anchor_pairs = list(
            zip(*(map(decode_anchors, column.to_pylist()) for column in columns))
        )
        return [likeness(*pair) for pair in anchor_pairs], [
            find_shared_passages(*pair, scheme.k) for pair in anchor_pairs
        ]

    schema = "likeness double, passages array<struct<start: long, other_start: long, length: long>>"
    return with_computed_columns(
        pairs,
        [F.coalesce(name, F.lit("")) for name in (one, other)],
        compare_batch,
        schema,
    )
