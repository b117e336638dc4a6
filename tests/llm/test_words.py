import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteolake.llm import chunks
from meteolake.llm.words import extract_normalised_words, split_on_space
from tests.comparing import rows
from tests.llm.texts import corpus


def words_to_strings(words) -> list[str]:
    return words.spell(np.arange(len(words.starts))).to_pylist()


@given(st.lists(st.text("ab \né😀", max_size=40), max_size=6))
def test_splits_words_per_text_and_hashes_without_collisions(texts):
    words = split_on_space(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in text.split()]
    assert (words_to_strings(words), words.lengths.tolist()) == (
        expected,
        [len(text.split()) for text in texts],
    )
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_normalisation_lowercases_and_strips_punctuation_in_any_script():
    texts = pa.array(["“ÉTÉ”—Да, x2😀y", "東京。𐐀"])
    assert words_to_strings(extract_normalised_words(texts, digits=True)) == [
        "été",
        "да",
        "x2",
        "y",
        "東京",
        "𐐨",
    ]
    assert words_to_strings(extract_normalised_words(texts, digits=False))[2] == "x"


def test_chunking_keeps_results_aligned_with_input_rows(spark, monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 10)
    texts = ["x" * length for length in (0, 25, 3, 3, 3, 3, 40, 0)]
    doubled_df = chunks.with_computed_columns(
        corpus(spark, texts),
        [F.col("text")],
        lambda chunk: [[2 * text for text in chunk.to_pylist()]],
        "twice string",
    )
    assert rows(doubled_df, "text", "twice") == [
        (text, 2 * text) for text in sorted(texts)
    ]
