"""Latent semantic analysis of passages: TF-IDF vectors reduced by a distributed randomised SVD.

A fixed-rank space can only distinguish a limited number of passages, so one space is fitted per group of benchmark
passages. Its TF-IDF matrix has a row for every corpus and group passage and is never materialised: each pass over the
corpus recomputes the rows in batches and shares them across all spaces. Columns are restricted to the group's
vocabulary, as no other term can add to the cosine similarity with one of its passages. Out-of-vocabulary terms still
count towards a row's norm.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteolake.llm.chunks import sum_over_batches
from meteolake.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_ids,
    concat_ranges,
    is_run_start,
)
from meteolake.llm.words import extract_normalised_words

# Words are hashed to term ids of this many bits. Term 0 is reserved for padding short passages and has zero weight.
_TERM_BITS = 20
NUM_TERM_BUCKETS = 2**_TERM_BITS
OVERSAMPLING = 16
# Total weight of a benchmark group's passages relative to the whole corpus, regardless of corpus size.
BENCHMARK_WEIGHT = 4

# Number of sparse entries whose dense rows are gathered at a time, so that they stay in the CPU cache.
_GATHER_BATCH_SIZE = 1024


class Passages(NamedTuple):
    """One row of `terms` per passage, with its text index (`owners`), batch word offset (`starts`) and word count (`sizes`)."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray


class TfIdfVectors(NamedTuple):
    """L2-normalised TF-IDF vectors in COO format, sorted by row and term. `lengths` holds the original norms."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def entries_in(
        self, term_to_column: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows, columns and values of the entries, dropping terms that `term_to_column` maps to -1."""
        columns = term_to_column.take(self.terms)
        in_vocabulary = np.flatnonzero(columns >= 0)
        return (
            self.rows.take(in_vocabulary),
            columns.take(in_vocabulary),
            self.values.take(in_vocabulary),
        )


class LatentSpace(NamedTuple):
    """The top right singular vectors, one per column of `axes`. `columns` maps each term to its row of `axes`, or -1."""

    columns: np.ndarray
    axes: np.ndarray

    def project(self, vectors: TfIdfVectors) -> np.ndarray:
        """Project each vector into the latent space."""
        return sparse_product(
            *vectors.entries_in(self.columns), self.axes, len(vectors.lengths)
        )


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the term ids of all texts in order, and the term count per text. Case and punctuation are ignored."""
    words = extract_normalised_words(texts, digits=True)
    return (
        np.maximum((words.hashes() >> np.uint64(64 - _TERM_BITS)).astype(np.int32), 1),
        words.lengths,
    )


def split_into_passages(
    terms: np.ndarray, lengths: np.ndarray, width: int, stride: int
) -> Passages:
    """Split each text into sliding windows of `width` words, `stride` apart. The last is aligned to the end of the text."""
    passage_counts = np.where(
        lengths > 0, -(-np.maximum(lengths - width, 0) // stride) + 1, 0
    )
    text_ids = lengths_to_row_ids(passage_counts)
    sizes = np.minimum(lengths, width)[text_ids]
    starts = lengths_to_offsets(lengths)[text_ids] + np.minimum(
        concat_ranges(0, passage_counts) * stride, lengths[text_ids] - sizes
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(terms, (0, width)), width
    )[starts]
    short_rows = np.flatnonzero(sizes < width)
    windows[short_rows] *= np.arange(width) < sizes[short_rows, None]
    return Passages(text_ids, starts, sizes, windows)


def tf_idf(passages: Passages, idf: np.ndarray) -> TfIdfVectors:
    """Compute a normalised TF-IDF vector per passage, weighting each term by `(1 + log count) * idf`."""
    sorted_terms = np.sort(passages.terms, axis=1)
    run_starts = np.flatnonzero(is_run_start(sorted_terms))
    rows = run_starts // sorted_terms.shape[1]
    terms = sorted_terms.take(run_starts)
    values = (
        1 + np.log(np.diff(run_starts, append=sorted_terms.size), dtype=np.float32)
    ) * idf.take(terms)
    norms = np.sqrt(
        np.add.reduceat(
            values * values, rows.searchsorted(np.arange(len(sorted_terms)))
        )
    )
    return TfIdfVectors(rows, terms, values / norms.take(rows), norms)


def compute_idf(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of every term over all passages of a text column, and the passage count."""

    def accumulate_counts(acc: np.ndarray, batch: pa.Array) -> None:
        sorted_terms = np.sort(
            split_into_passages(*extract_terms(batch), width, width).terms, axis=1
        )
        np.add.at(acc, sorted_terms[is_run_start(sorted_terms)], 1.0)
        acc[NUM_TERM_BUCKETS] += len(sorted_terms)

    counts = sum_over_batches(texts, accumulate_counts, (NUM_TERM_BUCKETS + 1,))
    idf = 1 + np.log(
        (1 + counts[NUM_TERM_BUCKETS]) / (1 + counts[:NUM_TERM_BUCKETS]),
        dtype=np.float32,
    )
    idf[0] = 0
    return idf, int(counts[NUM_TERM_BUCKETS])


def sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a row-sorted COO matrix by a dense matrix. Rows with similar entry counts are batched together."""
    lengths = np.bincount(rows, minlength=num_rows)
    row_offsets = lengths_to_offsets(lengths)
    result = np.zeros((num_rows, dense.shape[1]), np.float32)
    padded_widths = np.ceil(
        2 ** (np.ceil(2 * np.log2(np.maximum(lengths, 1))) / 2)
    ).astype(np.int64) * (lengths > 0)
    for width in np.unique(padded_widths[padded_widths > 0]):
        bucket_rows = np.flatnonzero(padded_widths == width)
        is_entry = np.arange(width) < lengths[bucket_rows, None]
        entry_indices = (row_offsets[bucket_rows, None] + np.arange(width)) * is_entry
        weights = (values[entry_indices] * is_entry)[:, None, :]
        gather_indices = columns[entry_indices]
        for start in range(
            0, len(bucket_rows), batch_size := max(_GATHER_BATCH_SIZE // width, 1)
        ):
            batch = slice(start, start + batch_size)
            result[bucket_rows[batch]] = np.matmul(
                weights[batch], dense.take(gather_indices[batch], axis=0)
            )[:, 0]
    return result


def gram_product(
    vectors: TfIdfVectors, term_to_column: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where the rows of A are `vectors`."""
    rows, columns, values = vectors.entries_in(term_to_column)
    projected = sparse_product(rows, columns, values, basis, len(vectors.lengths))
    column_order = np.argsort(
        columns.astype(np.min_scalar_type(len(basis))), kind="stable"
    )
    return sparse_product(
        columns[column_order],
        rows[column_order],
        values[column_order],
        projected,
        len(basis),
    )


def fit_latent_spaces(
    texts: DataFrame,
    width: int,
    idf: np.ndarray,
    num_passages: int,
    groups: Sequence[TfIdfVectors],
    rank: int,
    passes: int,
) -> list[LatentSpace]:
    """Fit a latent space per group of benchmark vectors using randomised SVD (Halko, Martinsson and Tropp, 2011).

    A random basis is multiplied by `A.T @ A` once per pass over the texts, and the Nystrom method extracts the singular
    vectors from the final product. Only matrices of vocabulary size by rank are broadcast or collected.
    """
    vocabularies = [np.setdiff1d(group.terms, [0]) for group in groups]
    column_maps = np.full(
        (len(groups), NUM_TERM_BUCKETS),
        -1,
        np.min_scalar_type(-max(map(len, vocabularies))),
    )
    for term_to_column, vocabulary in zip(column_maps, vocabularies):
        term_to_column[vocabulary] = np.arange(len(vocabulary))

    rng = np.random.default_rng(0)
    products = [
        rng.standard_normal((len(vocabulary), rank + OVERSAMPLING))
        for vocabulary in vocabularies
    ]
    for _ in range(passes):
        bases = [
            np.ascontiguousarray(np.linalg.qr(product)[0], np.float32)
            for product in products
        ]
        products = _compute_gram_products(texts, width, idf, column_maps, bases)
        for product, group, term_to_column, basis in zip(
            products, groups, column_maps, bases
        ):
            product += (
                BENCHMARK_WEIGHT
                * max(num_passages, 1)
                / len(group.lengths)
                * gram_product(group, term_to_column, basis)
            )
    return [
        LatentSpace(term_to_column, _compute_singular_vectors(basis, product, rank))
        for term_to_column, basis, product in zip(column_maps, bases, products)
    ]


def _compute_gram_products(
    texts: DataFrame,
    width: int,
    idf: np.ndarray,
    column_maps: np.ndarray,
    bases: list[np.ndarray],
) -> list[np.ndarray]:
    """Compute the `gram_product` of all passages with each basis in a single pass over the texts."""
    broadcast_params = texts.sparkSession.sparkContext.broadcast(
        (idf, column_maps, bases)
    )
    offsets = lengths_to_offsets([basis.size for basis in bases])

    def accumulate_products(acc: np.ndarray, batch: pa.Array) -> None:
        idf_weights, *maps_and_bases = broadcast_params.value
        vectors = tf_idf(
            split_into_passages(*extract_terms(batch), width, width), idf_weights
        )
        for group_acc, term_to_column, basis in zip(
            np.split(acc, offsets[1:-1]), *maps_and_bases
        ):
            group_acc += gram_product(vectors, term_to_column, basis).ravel()

    totals = np.split(
        sum_over_batches(texts, accumulate_products, (offsets[-1],)), offsets[1:-1]
    )
    broadcast_params.destroy()
    return [total.reshape(basis.shape) for total, basis in zip(totals, bases)]


def _compute_singular_vectors(
    basis: np.ndarray, product: np.ndarray, rank: int
) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    singular_vectors = np.linalg.svd(
        product
        @ eigenvectors[:, is_significant]
        / np.sqrt(eigenvalues[is_significant]),
        full_matrices=False,
    )[0]
    return np.ascontiguousarray(singular_vectors[:, :rank], np.float32)
