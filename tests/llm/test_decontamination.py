"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meteolake.llm import latent
from meteolake.llm.decontamination import (
    DecontaminationConfig,
    lcs_length,
    find_leaks,
    flag_contamination,
)
from tests.comparing import rows
from tests.llm.texts import corpus, prose


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(
        items, "item_id long, text string, answer string"
    ).coalesce(1)


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=30)
)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    prev_row = [0] * (len(right) + 1)
    for term in left:
        row = [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if term == candidate else max(row[-1], prev_row[i + 1])
            )
        prev_row = row
    assert lcs_length(left, right) == prev_row[-1]


def test_randomised_svd_captures_nearly_as_much_energy_as_exact_svd(spark):
    texts = [prose(seed, 100) for seed in range(40)]
    items = [prose(f"item {seed}", 25) for seed in range(30)]
    text_df = corpus(spark, texts).select("text")
    idf, passage_count = latent.compute_idf(text_df, 32)
    passages = [
        latent.split_into_passages(*latent.extract_terms(pa.array(batch)), 32, 32)
        for batch in (texts, items)
    ]
    doc_tfidf, item_tfidf = (latent.tf_idf(batch, idf) for batch in passages)
    tiny_tfidf = latent.tf_idf(
        latent.split_into_passages(*latent.extract_terms(pa.array(["ka ri"])), 32, 32),
        idf,
    )
    _, (columns, basis) = latent.fit_latent_spaces(
        text_df, 32, idf, passage_count, [tiny_tfidf, item_tfidf], rank=20, passes=2
    )

    identity = np.eye(len(basis), dtype=np.float32)
    dense = [
        latent.sparse_product(*x.entries_in(columns), identity, len(x.lengths))
        for x in (doc_tfidf, item_tfidf)
    ]
    matrix = np.vstack(
        [
            dense[0],
            dense[1] * np.sqrt(latent.BENCHMARK_WEIGHT * passage_count / len(items)),
        ]
    )
    assert passage_count == 40 * 4
    assert np.sum((matrix @ basis) ** 2) == pytest.approx(
        np.sum(np.linalg.svdvals(matrix)[:20] ** 2), rel=0.01
    )


def test_flags_copied_and_paraphrased_items_but_not_clean_documents(spark):
    rng = random.Random(8)
    items = [prose(f"item {i}", 12 + i) for i in range(120)]

    def paraphrase(item: str) -> str:
        return " ".join(
            word if i % 5 else f"{rng.random():.4f}"[2:]
            for i, word in enumerate(item.split(), 1)
        )

    copies = [
        f"{prose(i, i * 7)} {item.upper()}!! {prose(-i, 50)}"
        for i, item in enumerate(items)
    ]
    paraphrases = [
        f"{prose(i, 90)} {paraphrase(item)} {prose(-i, i)}"
        for i, item in enumerate(items)
    ]
    clean = [prose(f"clean {i}", 600) for i in range(120)]
    flagged = flag_contamination(
        corpus(spark, copies + paraphrases + clean),
        benchmark(spark, [(i, item, None) for i, item in enumerate(items)]),
        DecontaminationConfig(rank=48),
    )
    matches = dict(rows(flagged.filter("contaminated"), "doc_id", "item_id"))
    assert all(
        doc_id < 240 and item_id == doc_id % 120 for doc_id, item_id in matches.items()
    )
    assert matches.keys() >= set(range(120))
    assert len(matches) >= 120 + 0.95 * 120


def test_large_benchmark_maintains_recall_without_extra_scans(spark, tmp_path, work):
    items = [prose(f"item {i}", 50) for i in range(2000)]
    contaminated = [
        " ".join([prose(i, i % 40), *items[i * 10].split()[20:35], prose(-i, 40)])
        for i in range(200)
    ]
    corpus(
        spark, contaminated + [prose(f"clean {i}") for i in range(100)]
    ).write.parquet(f"{tmp_path}/searched")
    with work() as metrics:
        documents = spark.read.parquet(f"{tmp_path}/searched")
        leaks = find_leaks(
            documents,
            benchmark(spark, [(i, item, None) for i, item in enumerate(items)]),
        )
    matches = rows(leaks, "key.doc_id", "item_id")
    assert all(item_id == 10 * doc_id for doc_id, item_id in matches)
    assert len(matches) >= 0.9 * len(contaminated)
    assert metrics.read("searched") == 4 * 300


def test_loose_paraphrase_requires_answer_and_quote_requires_min_length(spark):
    question = "Which narrow northern strait separates the frozen island of Varn from mainland Ostrel today?"
    paraphrase = (
        "Name the narrow strait that separates icy Varn from the mainland of Ostrel:"
    )
    items = [(7, question, "Kelm Sound"), (5, question, "Kelm Sound")]
    items += [(8, None, None), (9, "ka ri", ""), (None, prose(3), "")]
    texts = [
        f"{prose(1)} {paraphrase} Kelm Sound. {prose(2)}",
        f"{prose(1)} {paraphrase} {prose(2)}",
        "ka ri",
        None,
        prose(3),
    ]
    texts += [
        " ".join([prose(4), *prose(3).split()[20 : 20 + quote_length], prose(5)])
        for quote_length in (8, 18)
    ]
    flagged = flag_contamination(
        corpus(spark, texts),
        benchmark(spark, items),
        DecontaminationConfig(block_bytes=400),
    )
    matches = rows(flagged.filter("contaminated"), "doc_id", "item_id", "answer_found")
    assert matches == [(0, 5, True), (4, None, True), (6, None, False)]


def test_lists_all_matching_items_across_benchmark_blocks(spark):
    items = [prose(f"item {i}", 30) for i in range(5)]
    texts = [
        " ".join([items[3], prose(1), items[0], prose(2), items[4], items[3]]),
        prose(3),
    ]
    benchmark_df = benchmark(spark, [(i, item, None) for i, item in enumerate(items)])
    flagged = flag_contamination(
        corpus(spark, texts), benchmark_df, DecontaminationConfig(block_bytes=600)
    )
    assert [row.item_ids for row in flagged.orderBy("doc_id").collect()] == [
        [0, 3, 4],
        None,
    ]
