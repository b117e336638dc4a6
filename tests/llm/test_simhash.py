import random
import re
from itertools import combinations

import pytest
import xxhash

from meteolake.llm.components import connected_components
from meteolake.llm.popcount_join import build_grid_masks, find_spanning_edges
from meteolake.llm.simhash import drop_near_duplicates, group_near_duplicates
from meteolake.sources.scratch import materialise
from tests.comparing import assert_same_rows, rows
from tests.llm.texts import corpus, make_edge_case_rows, prose


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(edges) -> set[frozenset]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_fingerprints_and_groups_match_all_pairs_reference(spark):
    texts = [
        *(f"{prose(0, 900)} {suffix}" for suffix in range(12)),
        "One\x0bTWO",
        "one two",
        "ÉTÉ",
        "été",
        "a\xa0b c\x1cd",
    ]
    records = [
        {"doc_id": 50 - i, "text": text} for i, text in enumerate(texts)
    ] + make_edge_case_rows()
    fingerprints = [reference_simhash(row["text"]) for row in records]
    edges = [
        (a, b)
        for a in range(len(records))
        for b in range(a + 1)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = {
        i: min(records[member]["doc_id"] for member in group)
        for group in reference_components(edges)
        for i in group
    }
    expected = [
        (row["doc_id"], fingerprints[i], component_ids[i])
        for i, row in enumerate(records)
    ]
    assert_same_rows(
        rows(group_near_duplicates(corpus(spark, records, clashing=True))), expected
    )


@pytest.mark.parametrize("distance", [2, 3])
def test_range_join_preserves_connectivity_in_dense_cells(spark, distance):
    rng, points = random.Random(6), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(12))):
        variable_bits = rng.sample(range(64), 16)
        flips = [rng.sample(variable_bits, rng.randint(2, 6)) for _ in range(40)]
        points |= {
            to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in flips
        }
    points_df = materialise(
        spark.createDataFrame([(point,) for point in points], "fingerprint long"),
        "points",
    )
    expected = reference_components(
        pair for pair in combinations(points, 2) if hamming_distance(*pair) <= distance
    )
    assert (
        reference_components(
            rows(find_spanning_edges(points_df, distance, points_per_bucket=4))
        )
        == expected
    )


def test_larger_corpora_use_finer_grids():
    assert len(build_grid_masks(10**3, 2)) < len(build_grid_masks(10**10, 2)) < 100


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(60) if node != 40]
    edges += [(100, leaf) for leaf in range(101, 140)] + [(-1, -2)]
    actual = rows(
        connected_components(
            spark.createDataFrame(edges, "one long, other long"), links_per_task=10
        )
    )
    assert len(actual) == len(dict(actual))
    assert {
        frozenset(node for node, node_root in actual if node_root == root)
        for _, root in actual
    } == reference_components(edges)


def test_deduplication_keeps_one_row_per_group_with_duplicate_rows_and_ids(spark):
    docs_df = corpus(
        spark,
        [*make_edge_case_rows(), {"doc_id": None, "text": prose("twice")}],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        900,
        903,
        904,
        905,
        906,
        907,
        907,
    ]
