import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm.syncmers import (
    SyncmerScheme,
    compare_fingerprints,
    fingerprint_texts,
    likeness,
    match_anchors,
)
from tests.comparing import rows
from tests.llm.texts import corpus, prose

SCHEME = SyncmerScheme()


@pytest.mark.parametrize(
    "scheme", [SCHEME, SyncmerScheme(k=3, s=2), SyncmerScheme(k=17, s=1)]
)
def test_anchors_are_closed_syncmers(scheme):
    texts = [prose(1, 12_000), "a" * 60, "😀é" * 20 + prose(2, 9, "east")]
    for text, anchors in zip(texts, scheme.anchors(texts)):
        s_mer_hashes = scheme.inner_hashes(
            np.array(list(map(ord, text)), np.uint32)
        ).tolist()
        k_mers = [
            s_mer_hashes[i : i + scheme.k - scheme.s + 1]
            for i in range(len(text) - scheme.k + 1)
        ]
        expected = [
            i
            for i, hashes in enumerate(k_mers)
            if min(hashes) in (hashes[0], hashes[-1])
        ]
        assert anchors["step"].cumsum().tolist() == expected
        assert anchors["step"].max() <= scheme.k - scheme.s


def test_locates_passage_embedded_in_other_text():
    passage, prefix = prose(1), prose(2, 33)
    passage_offsets, text_offsets = match_anchors(
        *SCHEME.anchors([passage, prefix + passage + prose(3)])
    )
    assert len(passage_offsets) == len(SCHEME.anchors([passage])[0])
    assert set(text_offsets - passage_offsets) == {len(prefix)}


def test_similarity_approximates_fraction_of_shared_text():
    text = prose(1, 2000)[:9000]
    other_text = prose(2, 2000)
    original, *variants = SCHEME.anchors(
        [
            text,
            *(
                text[:overlap] + other_text[: 9000 - overlap]
                for overlap in (9000, 6000, 3000, 0)
            ),
        ]
    )
    assert [likeness(original, variant) for variant in variants] == pytest.approx(
        [1, 2 / 3, 1 / 3, 0], abs=0.05
    )


def test_fingerprint_comparison_matches_text_comparison(spark):
    pairs_df = corpus(spark, [None, "short", "Short", "ab" * 500, prose(1)]).withColumn(
        "lower", F.lower("text")
    )
    compared_df = compare_fingerprints(
        fingerprint_texts(pairs_df, against=["lower"]),
        "fingerprint",
        "lower_fingerprint",
    )
    assert rows(compared_df, "doc_id", "near_lower", "likeness") == [
        (i, i != 2, i != 2) for i in range(5)
    ]


def test_locates_moved_passages_using_only_fingerprints(spark):
    first = prose(1, 60, "east")
    second = "😀" + prose(2, 40)
    text, reordered = f"{first}#{prose(3)}#{second}", f"{second}|{prose(4, 25)}|{first}"
    records = [
        {"doc_id": i, "text": doc_text, "source": reordered}
        for i, doc_text in enumerate([text, None, "short", prose(5)])
    ]
    fingerprints_df = fingerprint_texts(
        corpus(spark, records), against=["source"]
    ).drop("text", "source")
    compared_df = compare_fingerprints(
        fingerprints_df, "fingerprint", "source_fingerprint"
    )
    matches, *other_matches = (
        row.passages for row in compared_df.orderBy("doc_id").collect()
    )
    assert other_matches == [[]] * 3
    for (start, other_start, length), passage in zip(
        matches, [first, second], strict=True
    ):
        assert (
            text[start : start + length]
            == reordered[other_start : other_start + length]
            in passage
        )
        assert length > len(passage) - 2 * (SCHEME.k - SCHEME.s)
