"""Detect documents that contain verbatim or paraphrased benchmark items.

Each document window is compared with the benchmark passages by cosine similarity in a latent semantic space. The few
resulting candidates are verified by word-level longest common subsequence (LCS) and by checking for the answer.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteolake.llm import latent
from meteolake.llm.chunks import Columns, map_batches
from meteolake.llm.corpus import document_key, sanitise_text, join_on_document_key
from meteolake.llm.ragged import lengths_to_offsets, lengths_to_row_ids, concat_ranges
from meteolake.operators.balance import repartition_if_small
from meteolake.operators.frames import empty_frame
from meteolake.sources.scratch import materialise

_EVIDENCE_SCHEMA = (
    "item_id long, cosine double, common_share double, answer_found boolean"
)
_MATCH_SCHEMA = (
    f"key struct<unnamed: boolean, doc_id: long, text_hash: long>, {_EVIDENCE_SCHEMA}"
)
# Maximum number of cosine similarities held in memory at once.
_MAX_COSINES_PER_BLOCK = 2**18


@dataclass(frozen=True)
class DecontaminationConfig:
    """Search parameters and thresholds for detecting benchmark leaks."""

    # Document windows overlap by 50%. Items are split into passages two windows long, with a stride of one window.
    window_words: int = 32
    rank: int = 128
    # If passages far outnumber dimensions, a space retains mostly common words and most windows become candidates.
    passages_per_space: int = 256
    svd_passes: int = 2
    # Candidate threshold, as a fraction of the cosine an exact copy would have given the two vector norms.
    candidate_share: float = 0.3
    # Fraction of a passage's words that must appear in order, within a span of at most `max_stretch` times its length.
    leak_share: float = 0.6
    leak_share_with_answer: float = 0.4
    max_stretch: float = 1.5
    # An exact n-gram match of this length makes a candidate a leak, regardless of passage length.
    quoted_words: int = 13
    # Smaller overlaps are inconclusive, so items with fewer words than this never match.
    min_common_words: int = 6
    # Number of trailing words used as the answer when an item has no `answer`.
    closing_words: int = 4
    # The benchmark is collected and broadcast in blocks of about this size, which are searched sequentially.
    block_bytes: int = 2**20


class _BenchmarkIndex(NamedTuple):
    """Search index for the benchmark passages in one latent `space`. All other fields use the same passage order."""

    space: latent.LatentSpace
    points: np.ndarray
    lengths: np.ndarray
    entry_keys: np.ndarray
    entry_values: np.ndarray
    item_ids: list[int]
    words: list[list[int]]
    answers: list[list[int]]


class _VectorisedBatch(NamedTuple):
    """A batch of texts as flat `terms`, per-text offsets (`bounds`), sliding `windows` and their TF-IDF `vectors`."""

    terms: np.ndarray
    bounds: list[int]
    windows: latent.Passages
    vectors: latent.TfIdfVectors


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return a materialised DataFrame of each contaminated document's `key` (see `corpus.document_key`) and evidence.

    `benchmark` has `item_id`, `text` and optionally `answer`. The evidence describes the best match: its `item_id`, the
    window's `cosine`, the fraction of passage words matched (`common_share`), and `answer_found`. Ties go to the lowest
    id. `item_ids` lists the non-null ids of all leaked items; duplicate items are reported under their lowest id.

    Documents are searched in full and their text is never shuffled. Null or empty texts and items never match, and
    duplicate rows count once. The result is empty if either input is empty. Other columns are ignored.
    """
    documents = repartition_if_small(documents)
    texts_df = documents.select(sanitise_text())
    keyed_df = documents.select(document_key(), sanitise_text())
    idf, corpus_size = latent.compute_idf(texts_df, config.window_words)
    match_dfs = [empty_frame(documents.sparkSession, StructType.fromDDL(_MATCH_SCHEMA))]
    for items in _blocks(benchmark, config.block_bytes):
        if indexes := list(_build_indexes(items, texts_df, idf, corpus_size, config)):
            match_dfs.append(_search_indexes(keyed_df, idf, indexes, config))

    matches_df = reduce(DataFrame.unionByName, match_dfs)
    evidence = F.struct(*matches_df.drop("key").columns).alias("evidence")
    best_match = F.min(F.struct(-F.col("common_share"), evidence))["evidence"]
    leaks_df = matches_df.groupBy("key").agg(
        best_match.alias("best"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return materialise(leaks_df.select("key", "best.*", "item_ids"), "leaks")


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add `contaminated` and the `find_leaks` evidence (null for clean documents), replacing same-named columns."""
    flagged_df = join_on_document_key(
        documents, find_leaks(documents, benchmark, config)
    )
    return flagged_df.withColumn("contaminated", F.col("common_share").isNotNull())


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the documents reported by `find_leaks`, preserving all columns."""
    return join_on_document_key(
        documents, find_leaks(documents, benchmark, config).select("key"), "left_anti"
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    answer = sanitise_text("answer") if "answer" in benchmark.columns else F.lit("")
    items_df = benchmark.groupBy(
        sanitise_text().alias("text"), answer.alias("answer")
    ).agg(F.min("item_id").alias("item_id"))
    items_df = materialise(items_df, "benchmark")
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + F.octet_length("answer"))).first()[
            0
        ]
        or 0
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_id in range(num_blocks):
        table = items_df.filter(
            F.pmod(F.xxhash64("text", "answer"), num_blocks) == block_id
        ).toArrow()
        yield table.sort_by([("text", "ascending"), ("answer", "ascending")])


def _build_indexes(
    items: pa.Table,
    texts_df: DataFrame,
    idf: np.ndarray,
    corpus_size: int,
    config: DecontaminationConfig,
) -> Iterator[_BenchmarkIndex]:
    window_size = config.window_words
    terms, lengths = latent.extract_terms(items["text"].combine_chunks())
    passages = latent.split_into_passages(terms, lengths, 2 * window_size, window_size)
    if not (num_spaces := math.ceil(len(passages.owners) / config.passages_per_space)):
        return
    groups = [
        latent.Passages(*fields)
        for fields in zip(*(np.array_split(field, num_spaces) for field in passages))
    ]
    group_vectors = [latent.tf_idf(group, idf) for group in groups]
    spaces = latent.fit_latent_spaces(
        texts_df,
        window_size,
        idf,
        corpus_size,
        group_vectors,
        config.rank,
        config.svd_passes,
    )

    answer_terms, answer_lengths = latent.extract_terms(
        items["answer"].combine_chunks()
    )
    answers = [
        (answer if len(answer) else item[-config.closing_words :]).tolist()
        for item, answer in zip(
            np.split(terms, np.cumsum(lengths)),
            np.split(answer_terms, np.cumsum(answer_lengths)),
        )
    ]
    for group, vectors, space in zip(groups, group_vectors, spaces):
        embeddings = space.project(vectors)
        yield _BenchmarkIndex(
            space=space,
            # The projection is lossy, so rescale to give each passage a cosine of 1 with itself.
            points=embeddings
            / np.maximum((embeddings * embeddings).sum(axis=1, keepdims=True), 1e-9),
            lengths=vectors.lengths,
            entry_keys=vectors.rows * latent.NUM_TERM_BUCKETS + vectors.terms,
            entry_values=vectors.values,
            item_ids=items["item_id"].take(group.owners).to_pylist(),
            words=[row[:size].tolist() for row, size in zip(group.terms, group.sizes)],
            answers=[answers[item_idx] for item_idx in group.owners],
        )


def _search_indexes(
    keyed_df: DataFrame,
    idf: np.ndarray,
    indexes: list[_BenchmarkIndex],
    config: DecontaminationConfig,
) -> DataFrame:
    # Broadcast plain tuples so executors can unpickle them without this package installed.
    index_broadcast = keyed_df.sparkSession.sparkContext.broadcast(
        (idf, [(tuple(space), *rest) for space, *rest in indexes])
    )

    def search_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        idf_weights, index_tuples = index_broadcast.value
        local_indexes = [
            _BenchmarkIndex(latent.LatentSpace(*space), *rest)
            for space, *rest in index_tuples
        ]
        for keys, texts in batches:
            terms, lengths = latent.extract_terms(texts)
            windows = latent.split_into_passages(
                terms, lengths, config.window_words, config.window_words // 2
            )
            batch = _VectorisedBatch(
                terms,
                lengths_to_offsets(lengths).tolist(),
                windows,
                latent.tf_idf(windows, idf_weights),
            )
            if leaks := [
                leak
                for index in local_indexes
                for leak in _find_batch_leaks(batch, index, config)
            ]:
                rows, *evidence = zip(*leaks)
                yield keys.take(list(rows)), *evidence

    matches_df = materialise(
        map_batches(keyed_df, search_partition, _MATCH_SCHEMA), "benchmark-matches"
    )
    index_broadcast.destroy()
    return matches_df


def _find_batch_leaks(
    batch: _VectorisedBatch, index: _BenchmarkIndex, config: DecontaminationConfig
) -> Iterator[tuple]:
    """Yield the row index and evidence for each candidate in the batch that passes verification."""
    full_matches = set()
    for row, window_start, passage_idx, cosine in _find_candidates(
        batch, index, config
    ):
        item_id = index.item_ids[passage_idx]
        passage = index.words[passage_idx]
        answer = index.answers[passage_idx]
        if (row, item_id) in full_matches:
            continue
        max_span = math.ceil(config.max_stretch * len(passage))
        start = window_start - max_span
        end = window_start + config.window_words + max_span + len(answer)
        context = batch.terms[
            max(start, batch.bounds[row]) : min(end, batch.bounds[row + 1])
        ].tolist()
        overlap, answer_found = _verify_candidate(
            passage, answer, context, max_span, config
        )
        if overlap == len(passage):
            full_matches.add((row, item_id))
        if overlap:
            yield row, item_id, cosine, overlap / len(passage), answer_found


def _verify_candidate(
    passage: list,
    answer: list,
    context: list,
    max_span: int,
    config: DecontaminationConfig,
) -> tuple[int, bool]:
    """Return the LCS length of `passage` and `context` (0 if too short for a leak) and whether the answer was found."""
    context_terms = set(context)
    answer_found = context_terms.issuperset(answer) and _contains_sublist(
        context, answer
    )
    min_ratio = config.leak_share_with_answer if answer_found else config.leak_share
    min_overlap = max(min_ratio * len(passage), config.min_common_words)
    ngram_size = config.quoted_words

    # Prefilter on unordered word overlap, which rejects most candidates and is much cheaper than computing the LCS.
    match_mask = bytes(map(context_terms.__contains__, passage))
    ngrams = (passage[i : i + ngram_size] for i in range(len(passage) - ngram_size + 1))
    if bytes([True]) * ngram_size in match_mask and any(
        _contains_sublist(context, ngram) for ngram in ngrams
    ):
        min_overlap = min(min_overlap, ngram_size)
    overlap = (
        _max_window_lcs(passage, context, max_span)
        if sum(match_mask) >= min_overlap
        else 0
    )
    return overlap if overlap >= min_overlap else 0, answer_found


def _find_candidates(
    batch: _VectorisedBatch, index: _BenchmarkIndex, config: DecontaminationConfig
) -> Iterator[tuple]:
    """Yield (row, window start, passage index, exact cosine) where both latent and exact cosines meet the threshold."""
    windows, vectors = batch.windows, batch.vectors
    embeddings = index.space.project(vectors)
    embeddings[windows.sizes < config.min_common_words] = 0
    entry_offsets = lengths_to_offsets(np.bincount(vectors.rows))

    for start in range(
        0, len(embeddings), step := max(_MAX_COSINES_PER_BLOCK // len(index.points), 1)
    ):
        # If one vector's entries are a subset of the other's, their cosine is the ratio of their norms.
        norm_ratios = vectors.lengths[start : start + step, None] / index.lengths
        thresholds = config.candidate_share * np.minimum(norm_ratios, 1 / norm_ratios)
        hits = np.flatnonzero(
            embeddings[start : start + step] @ index.points.T >= thresholds
        )
        window_ids = start + hits // len(index.points)
        passage_ids = hits % len(index.points)

        counts = entry_offsets[window_ids + 1] - entry_offsets[window_ids]
        entries = concat_ranges(entry_offsets[window_ids], counts)
        pair_ids = lengths_to_row_ids(counts)
        keys = passage_ids[pair_ids] * latent.NUM_TERM_BUCKETS + vectors.terms[entries]
        positions = np.minimum(
            index.entry_keys.searchsorted(keys), len(index.entry_keys) - 1
        )
        products = (
            vectors.values[entries]
            * index.entry_values[positions]
            * (index.entry_keys[positions] == keys)
        )
        cosines = np.bincount(pair_ids, products, len(window_ids))
        confirmed = cosines >= thresholds.ravel()[hits]
        columns = (
            windows.owners[window_ids],
            windows.starts[window_ids],
            passage_ids,
            cosines,
        )
        yield from zip(*(column[confirmed].tolist() for column in columns))


def _contains_sublist(terms: list[int], sublist: list[int]) -> bool:
    return any(
        terms[i : i + len(sublist)] == sublist
        for i, term in enumerate(terms)
        if term == sublist[0]
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001)."""
    term_masks = {}
    for i, term in enumerate(left):
        term_masks[term] = term_masks.get(term, 0) | 1 << i
    unmatched = full_mask = (1 << len(left)) - 1
    for term_mask in filter(None, map(term_masks.get, right)):
        matched = unmatched & term_mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


def _max_window_lcs(passage: list[int], context: list[int], max_span: int) -> int:
    """Return the maximum LCS length between `passage` and any `max_span` consecutive words of `context`."""
    vocabulary = set(passage)
    upper_bound = lcs_length(passage, context)
    best = 0
    start = 0
    while best < upper_bound and start < len(context):
        if context[start] not in vocabulary:
            start += 1
            continue
        overlap = lcs_length(passage, context[start : start + max_span])
        best = max(best, overlap)
        # Sliding the window by one word increases the LCS by at most one, so it is safe to skip ahead.
        start += best - overlap + 1
    return best
