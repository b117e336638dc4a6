"""Contract tests for how all column-adding operators handle edge-case rows and empty tables."""

import pytest
from pyspark.sql import functions as F

from meteolake.llm.decontamination import flag_contamination
from meteolake.llm.language import identify_language, train_language_model
from meteolake.llm.personal_data import find_personal_data
from meteolake.llm.quality import score_quality, train_quality_model
from meteolake.llm.secret_scan import find_secrets
from meteolake.llm.simhash import with_simhash
from meteolake.llm.syncmers import fingerprint_texts
from tests.comparing import assert_same_rows, rows
from tests.llm.texts import corpus, make_edge_case_rows, prose


def make_benchmark(spark, text: str):
    return corpus(spark, [text, None], clashing=True).withColumnRenamed(
        "doc_id", "item_id"
    )


# Each operator is keyed by one of its output columns.
OPERATORS = {
    "secrets": find_secrets,
    "personal_data": find_personal_data,
    "lang_pred": lambda df: identify_language(df, train_language_model(df)),
    "near_source": lambda df: fingerprint_texts(df, against=["source"]),
    "fingerprint": with_simhash,
    "score": lambda df: score_quality(
        df, train_quality_model(df.withColumn("quality", F.col("doc_id") % 2))
    ),
    "contaminated": lambda df: flag_contamination(
        df, make_benchmark(df.sparkSession, prose("twice"))
    ),
}


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_edge_case_rows_and_populates_output_column(spark, added):
    docs_df = corpus(spark, make_edge_case_rows(), clashing=True)
    result = (
        OPERATORS[added](docs_df.withColumn(added, F.lit("stale")))
        .select(added, *docs_df.columns)
        .collect()
    )
    assert_same_rows([row[1:] for row in result], rows(docs_df))
    output_by_text = {}
    for row in result:
        assert row[0] not in (None, "stale")
        assert output_by_text.setdefault(row.text or "", row[0]) == row[0]


@pytest.mark.parametrize("added", OPERATORS)
def test_null_and_empty_texts_get_same_non_null_result(spark, added):
    (first,), (second,) = (
        OPERATORS[added](corpus(spark, [None, ""])).select(added).collect()
    )
    assert first == second is not None


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_no_rows(spark, added):
    assert OPERATORS[added](corpus(spark, [])).select(added).collect() == []
