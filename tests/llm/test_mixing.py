from collections import Counter
from itertools import accumulate

import pytest

from meteolake.llm import mixing
from tests.comparing import rows
from tests.llm.texts import corpus

BUDGETS = [0.4, 1.5, 9.0]
# In code-point order the sources are B, a, b, é and null, with total sizes 100, 1000, 300, 0 and 100.
SIZES = {
    "a": [4, 16] * 50,
    "B": [10] * 10,
    "b": [1, 9, 20] * 10,
    "é": [0],
    None: [25] * 4,
}


@pytest.fixture(scope="module")
def documents(spark):
    texts = [
        (source, "word\t" * size or None)
        for source, doc_sizes in SIZES.items()
        for size in doc_sizes
    ]
    return corpus(
        spark,
        [
            {"doc_id": i, "source": source, "text": text}
            for i, (source, text) in enumerate(texts)
        ],
        True,
    )


@pytest.fixture(scope="module")
def sizes(documents):
    return mixing.measure_documents(documents)


@pytest.fixture(scope="module")
def mix(sizes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "BUCKET_BITS", 4)
        return mixing.plan_mix(
            sizes, mixing.assign_cyclic_weights(sizes, [3, 1, 2]), BUDGETS
        )


def test_redistributes_excess_budget_from_capped_sources(mix):
    def get_targets(budget: float) -> dict:
        return dict(rows(mix.filter(mix.budget == budget), "source", "target"))

    assert get_targets(0.4) == pytest.approx(
        {"B": 200, "a": 100, "b": 200, "é": 0, None: 100}
    )
    assert get_targets(1.5) == pytest.approx(
        {"B": 200, "a": 1250, "b": 600, "é": 0, None: 200}
    )
    assert get_targets(9.0) == {
        source: 2 * sum(doc_sizes) for source, doc_sizes in SIZES.items()
    }


def test_thresholds_match_sort_based_sampling_and_mixes_are_nested(sizes, mix):
    mixes = [
        mixing.count_copies(sizes, mix, budget).orderBy("lot").collect()
        for budget in BUDGETS
    ]
    for mix_rows in mixes:
        for source in SIZES:
            source_rows = [row for row in mix_rows if row.source == source]
            cumulative_sizes = accumulate(
                (row.size for row in source_rows * 2), initial=0
            )
            min_error = min(
                abs(total - source_rows[0].target) for total in cumulative_sizes
            )
            assert abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            ) == pytest.approx(min_error)
    assert all(
        small.copies <= medium.copies <= large.copies <= 2
        for small, medium, large in zip(*mixes, strict=True)
    )


def test_sample_mix_preserves_columns_and_matches_copy_counts(documents, sizes, mix):
    sampled_df = mixing.sample_mix(documents, mix, 0.4)
    assert sampled_df.columns == documents.columns
    copy_counts = dict(rows(mixing.count_copies(sizes, mix, 0.4), "doc_id", "copies"))
    assert Counter(doc_id for (doc_id,) in rows(sampled_df, "doc_id")) == Counter(
        copy_counts
    )
