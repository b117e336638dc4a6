"""Detect and remove near-duplicate documents using SimHash fingerprints.

Detection never shuffles document text. Fingerprints are deduplicated before comparison, so a group of exact duplicates
costs the same as a single document.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.chunks import Columns, with_computed_columns
from meteolake.llm.components import connected_components
from meteolake.llm.corpus import document_key, sanitise_text, join_on_document_key
from meteolake.llm.popcount_join import find_spanning_edges
from meteolake.operators.balance import lookup_join, repartition_if_small
from meteolake.operators.frames import unused_column_name
from meteolake.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes."""
    # bytes.lower() and bytes.split() are ASCII-only, which matches the fingerprint definition.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in shingles])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2), signed=True
    )


def with_simhash(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit `fingerprint` of the full `text`, lowercasing ASCII letters and counting repeated shingles.

    Text with fewer than `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0. Duplicate
    rows get identical fingerprints, empty input gives empty output, and an existing `fingerprint` column is overwritten.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_computed_columns(
        repartition_if_small(documents),
        [sanitise_text().cast("binary")],
        compute_fingerprints,
        "fingerprint long",
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row. Other input columns are ignored.

    Fingerprints within Hamming distance `max_distance` are linked. `component_id` is the minimum `doc_id` in the
    document's connected component, and is null only if every id in the component is null. Texts without words all have
    fingerprint 0 and therefore share a component. Empty input gives empty output.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each `group_near_duplicates` component, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _assign_components(documents, shingle_words, max_distance).filter(
        "has_copies"
    )
    duplicate_keys = members.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialise(
        duplicate_keys.filter("NOT leads OR count > 1").drop("count"), "duplicates"
    )
    unique_documents = join_on_document_key(documents, duplicate_keys, "left_anti")
    duplicate_leader_keys = duplicate_keys.filter("leads")
    if duplicate_leader_keys.isEmpty():
        return unique_documents
    key_column = unused_column_name("key", documents)
    leader_rows = join_on_document_key(
        documents, duplicate_leader_keys, "left_semi"
    ).withColumn(key_column, document_key())
    return unique_documents.unionByName(
        leader_rows.dropDuplicates([key_column]).drop(key_column)
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, `leader` (the minimum key in its component) and `has_copies` flag."""
    hashed = with_simhash(documents.select("doc_id", "text"), shingle_words)
    fingerprints = materialise(
        hashed.select(document_key().alias("key"), "fingerprint"), "simhashes"
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("rows")
    )
    distinct_fingerprints = materialise(distinct_fingerprints, "distinct-simhashes")
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    # Most documents are in singleton components, so exclude them from the following joins.
    duplicates = lookup_join(
        distinct_fingerprints, roots, ["fingerprint"], "left"
    ).filter("root IS NOT NULL OR rows > 1")
    duplicates = duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = materialise(
        duplicates.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
    )
    leaders = materialise(
        lookup_join(duplicates, leaders, ["root"]).select("fingerprint", "leader"),
        "leaders",
    )
    members = lookup_join(fingerprints, leaders, ["fingerprint"], "left")
    return members.withColumns(
        {
            "has_copies": F.col("leader").isNotNull(),
            "leader": F.coalesce("leader", "key"),
        }
    )
