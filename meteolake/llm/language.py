"""Word-based language identification, with backoff to progressively shorter character n-grams for unknown words.

A feature is a word or a character n-gram of a word padded with a space on each side. Its *gain* for a language is
`log(relative frequency / floor)`. Rarer and unseen features are clamped to the floor, so their gain is zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.chunks import Columns, map_batches, with_computed_columns
from meteolake.llm.corpus import sanitise_text
from meteolake.llm.ragged import (
    to_flat_bytes,
    lengths_to_offsets,
    lengths_to_row_ids,
    concat_ranges,
)
from meteolake.llm.words import group_by_hash, hash_spans, extract_normalised_words
from meteolake.operators.balance import lookup_join, repartition_if_small
from meteolake.sources.scratch import materialise, tidy

UNDETERMINED = "und"
# Maximum number of model entries to collect and broadcast, at 14 bytes each.
MAX_MODEL_ENTRIES = 20_000_000

# Sentinel order for whole-word features; an n-gram's order is its length.
_WORD_FEATURE_ORDER = 0


@dataclass(frozen=True)
class _GainTable:
    """Gain lookup table for one feature order, sorted by hash, with one entry per (feature, language) pair."""

    hashes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean(
        self, hashes: np.ndarray, row_ids: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's mean gain per language over its known features, and a mask of the rows that have any."""
        group_ids, unique_indices = group_by_hash(hashes)
        starts, ends = (
            np.searchsorted(self.hashes, hashes[unique_indices], side)[group_ids]
            for side in ("left", "right")
        )
        entries = concat_ranges(starts, ends - starts)
        flat_indices = (
            np.repeat(row_ids, ends - starts) * shape[1] + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        known_counts = np.bincount(row_ids[ends > starts], minlength=shape[0])
        return sums / np.maximum(known_counts, 1)[:, None], known_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and a `(hashes, languages, gains)` table per order: words, 1-grams, 2-grams and so on."""

    languages: list[str]
    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def train_language_model(
    documents: DataFrame, longest_ngram: int = 5, frequency_floor: float = 1e-6
) -> LanguageModel:
    """Train on word and n-gram counts from the full `text` of documents with a `lang`. Rows are not deduplicated.

    Features with a relative frequency at or below `frequency_floor` have no gain and are pruned, leaving at most
    `1 / frequency_floor` per language and order regardless of corpus size. Raises `ValueError` if the model exceeds
    `MAX_MODEL_ENTRIES`.
    """
    with tidy():
        counts_df = materialise(
            _aggregate_feature_counts(documents, longest_ngram), "language-counts"
        )
        totals_df = materialise(
            counts_df.groupBy("lang", "order").agg(F.sum("count").alias("total")),
            "language-totals",
        )
        gain = F.log(F.col("count") / F.col("total") / frequency_floor).cast("float")
        gains_df = lookup_join(counts_df, totals_df, ["lang", "order"]).select(
            "order", "hash", "lang", gain.alias("gain")
        )
        gains_df = gains_df.filter(F.col("gain") > 0)
        if gains_df.count() > MAX_MODEL_ENTRIES:
            raise ValueError(
                f"The model has more than {MAX_MODEL_ENTRIES} entries; raise its floor"
            )
        entries = gains_df.toArrow()

    languages = sorted(entries["lang"].unique().to_pylist())
    hashes = entries["hash"].to_numpy().view(np.uint64)
    language_ids = (
        pc.index_in(entries["lang"], pa.array(languages, entries["lang"].type))
        .to_numpy()
        .astype(np.int16)
    )
    sort_indices = np.lexsort((language_ids, hashes))
    orders = entries["order"].to_numpy()[sort_indices]
    indices_by_order = [
        sort_indices[orders == order] for order in range(longest_ngram + 1)
    ]
    return LanguageModel(
        languages,
        [
            (hashes[idx], language_ids[idx], entries["gain"].to_numpy()[idx])
            for idx in indices_by_order
        ],
    )


def _aggregate_feature_counts(documents: DataFrame, longest_ngram: int) -> DataFrame:
    """Count features by `lang`, `order` and `hash`. N-grams are extracted from distinct words, not from full texts."""
    labelled_df = repartition_if_small(
        documents.filter(F.col("lang").isNotNull())
    ).select(sanitise_text(), F.col("lang").cast("string"))
    words_df = map_batches(
        labelled_df, _count_words, "lang string, word string, count long"
    )
    words_df = words_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    count_features = partial(_count_features, longest_ngram=longest_ngram)
    features_df = map_batches(
        words_df, count_features, "lang string, order int, hash long, count long"
    )
    return features_df.groupBy("lang", "order", "hash").agg(
        F.sum("count").alias("count")
    )


def _count_words(chunks: Iterator[list[pa.Array]]) -> Iterator[Columns]:
    for texts, languages in chunks:
        words = extract_normalised_words(texts, digits=False)
        row_ids = lengths_to_row_ids(words.lengths)
        group_ids, unique_indices = _group_by_language(
            words.hashes(), languages, row_ids
        )
        yield languages.take(row_ids[unique_indices]), words.spell(
            unique_indices
        ), np.bincount(group_ids)


def _count_features(
    chunks: Iterator[list[pa.Array]], longest_ngram: int
) -> Iterator[Columns]:
    for languages, words, counts in chunks:
        for order in range(longest_ngram + 1):
            hashes, row_ids = _extract_features(words, order)
            group_ids, unique_indices = _group_by_language(hashes, languages, row_ids)
            totals = np.bincount(group_ids, counts.to_numpy()[row_ids]).astype(np.int64)
            yield languages.take(row_ids[unique_indices]), np.full(
                len(unique_indices), order
            ), hashes[unique_indices].view(np.int64), totals


def _group_by_language(
    hashes: np.ndarray, languages: pa.Array, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return group_by_hash(
        hashes
        + languages.dictionary_encode().indices.to_numpy().astype(np.uint64)[row_ids]
    )


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of the given order and the index of each feature's source word."""
    if order == _WORD_FEATURE_ORDER:
        data, offsets = to_flat_bytes(words)
        return hash_spans(data, offsets[:-1], offsets[1:]), np.arange(len(words))
    data, _ = to_flat_bytes(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    padded_lengths = pc.utf8_length(words).to_numpy() + 2
    ngram_counts = np.maximum(padded_lengths - order + 1, 0)
    starts = concat_ranges(lengths_to_offsets(padded_lengths)[:-1], ngram_counts)
    return hash_spans(
        data, char_offsets[starts], char_offsets[starts + order]
    ), lengths_to_row_ids(ngram_counts)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the language with the highest total gain over the words in `text`, and its probability `score`.

    Null texts and texts without letters get `und` and 0, as do all texts if the model is empty. Ties go to the first
    language in code-point order. Rows are scored independently without a shuffle, so duplicate rows get identical
    results and empty input gives empty output. Existing `lang_pred` and `score` columns are replaced.
    """
    languages = model.languages
    if not languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    tables_broadcast = documents.sparkSession.sparkContext.broadcast(model.orders)

    def predict_batch(texts: pa.Array) -> Columns:
        words = extract_normalised_words(texts, digits=False)
        group_ids, unique_indices = group_by_hash(words.hashes())
        gains = _compute_word_gains(
            words.spell(unique_indices),
            [_GainTable(*table) for table in tables_broadcast.value],
            len(languages),
        )
        row_ids = lengths_to_row_ids(words.lengths)
        total_gains = np.stack(
            [
                np.bincount(row_ids, column[group_ids], len(texts))
                for column in gains.T.copy()
            ],
            axis=1,
        )
        probabilities = 1 / np.exp(
            total_gains - total_gains.max(axis=1, keepdims=True)
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(languages).take(total_gains.argmax(axis=1))
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, probabilities, 0.0
        )

    return with_computed_columns(
        repartition_if_small(documents),
        [sanitise_text()],
        predict_batch,
        "lang_pred string, score double",
    )


def _compute_word_gains(
    words: pa.Array, gain_tables: list[_GainTable], num_languages: int
) -> np.ndarray:
    """Return each word's gain per language, backing off to the longest known n-grams for out-of-vocabulary words."""
    gains = np.zeros((len(words), num_languages))
    unknown_indices = np.arange(len(words))
    for order in (
        _WORD_FEATURE_ORDER,
        *range(len(gain_tables) - 1, _WORD_FEATURE_ORDER, -1),
    ):
        gains[unknown_indices], is_known = gain_tables[order].mean(
            *_extract_features(words.take(unknown_indices), order),
            (len(unknown_indices), num_languages),
        )
        unknown_indices = unknown_indices[~is_known]
    return gains
