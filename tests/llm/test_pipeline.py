from collections import Counter

import pytest

import corpus_pipeline
from meteolake.operators import balance
from meteolake.sources.scratch import materialise
from tests.comparing import rows
from tests.llm.texts import corpus, make_edge_case_rows, prose

BENCHMARK_ITEM = prose("item", 30)
GOOD = range(120)
SHOUTED = range(120, 160)
COPY = 160
LEAK = 161


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    labels = [
        *((doc_id, int(doc_id in GOOD)) for doc_id in range(0, 160, 2)),
        (None, 1),
        (1, None),
        (2, 1),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").coalesce(1).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, data_dir):
    # Deliberately corrupt these texts with upper case and excessive punctuation.
    corrupted_texts = [prose(doc_id).upper().replace(" ", "!! ") for doc_id in SHOUTED]
    texts = [
        *map(prose, GOOD),
        *corrupted_texts,
        prose(0),
        f"{prose('x')} {BENCHMARK_ITEM}",
    ]
    records = [
        {"doc_id": doc_id, "text": text, "source": "abc"[doc_id % 3]}
        for doc_id, text in enumerate(texts)
    ]
    docs_df = corpus(spark, records + make_edge_case_rows(), clashing=True)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    columns, stage_id_counts = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialise(stage(spark, docs_df, data_dir), name)
        stage_id_counts.append(
            Counter(
                doc_id
                for (doc_id,) in docs_df.select("doc_id")
                .filter("doc_id < 900")
                .collect()
            )
        )

    filtered, deduplicated, decontaminated, mixed, encoded = stage_id_counts
    assert [filtered, deduplicated, decontaminated] == [
        Counter([*GOOD, COPY, LEAK]),
        Counter([*GOOD, LEAK]),
        Counter(GOOD),
    ]
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert encoded == mixed


@pytest.mark.parametrize("records", [[], [{}, {}]], ids=["no rows", "only nulls"])
def test_pipeline_returns_no_rows_for_empty_or_all_null_input(spark, data_dir, records):
    corpus(spark, records).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_pipeline_resumes_after_last_completed_stage(
    spark, data_dir, root, monkeypatch
):
    corpus(spark, ["a", "b", "c"]).write.parquet(f"{data_dir}/documents.parquet")
    input_counts = []

    def drop_one_row(_spark, df, _data_dir):
        input_counts.append(df.count())
        if len(input_counts) == 2:
            raise KeyboardInterrupt
        return df.limit(input_counts[-1] - 1)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_one_row), ("second", drop_one_row)]
    )
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, data_dir, root)
    assert (corpus_pipeline.run(spark, data_dir, root).count(), input_counts) == (
        1,
        [3, 2, 2],
    )


def test_stages_return_same_rows_with_broadcast_disabled(
    spark, data_dir, monkeypatch, settings
):
    texts = [*map(prose, range(20)), *[prose(0)] * 20, *[BENCHMARK_ITEM] * 5]
    docs_df = corpus(
        spark,
        [{"doc_id": i // 2, "text": text} for i, text in enumerate(texts)],
        clashing=True,
    )
    stages = [stage for _, stage in corpus_pipeline.STAGES[1:4]]
    expected = [rows(stage(spark, docs_df, data_dir)) for stage in stages]
    monkeypatch.setattr(balance, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert [rows(stage(spark, docs_df, data_dir)) for stage in stages] == expected
