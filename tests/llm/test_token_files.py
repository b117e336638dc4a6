import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meteolake.llm import tokenising
from meteolake.llm.huffman import HuffmanCode, compute_code_lengths
from meteolake.llm.token_files import (
    get_default_tokenizer_path,
    read_token_range,
    verify_token_files,
    write_token_files,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import corpus, make_edge_case_rows, prose

EDGE_CASE_FRAGMENTS = [
    *"ab.,!' \n\t1é😀\xa0\x85\x1c\x00 　 ",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
SEQUENCES = st.lists(st.lists(st.integers(0, 29), max_size=70), min_size=1, max_size=5)
DUPLICATE_DOCS = [{"doc_id": -3, "text": "again"}] * 30


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(get_default_tokenizer_path()))


@pytest.fixture(scope="module")
def tokeniser(library):
    return tokenising.PieceTokeniser(library.to_str())


def assert_same_encoding(tokeniser, library: Tokenizer, texts: list[str]) -> None:
    ids, sizes = tokeniser.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (ids.tolist(), sizes.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_piecewise_encoding_matches_reference_tokeniser(tokeniser, library, texts):
    assert_same_encoding(tokeniser, library, texts)


def test_cache_eviction_does_not_change_encoding(tokeniser, library, monkeypatch):
    monkeypatch.setattr(tokenising, "CACHE_BYTES", 2000)
    for seed in range(4):
        assert_same_encoding(tokeniser, library, [prose(seed, 300)])


def test_other_tokeniser_types_fall_back_to_whole_text_encoding():
    word_bpe = Tokenizer.from_file(
        str(get_default_tokenizer_path().with_name("word_bpe_49k.json"))
    )
    assert_same_encoding(
        tokenising.PieceTokeniser(word_bpe.to_str()),
        word_bpe,
        ["", "Two  Words. " + prose(1)],
    )


@settings(max_examples=25)
@given(st.lists(st.integers(1, 60), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_length):
    valid_lengths = [
        candidate
        for candidate in product(range(1, max_length + 1), repeat=len(counts))
        if sum(2.0**-bits for bits in candidate) <= 1
    ]
    lengths = compute_code_lengths(np.array([0, *counts]), max_length).tolist()
    assert lengths[0] == 0 and tuple(lengths[1:]) in valid_lengths
    assert np.dot(counts, lengths[1:]) == (np.array(valid_lengths) @ counts).min()


def test_codes_are_canonical_and_each_block_has_a_checkpoint():
    # The codes are 10, 0, 110 and 111.
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block_ids=2)
    encoded, checkpoints = code.encode(np.array([3, 1, 0, 2, 1, 0]), np.array([5, 1]))
    assert encoded.to_pylist() == [bytes([0b11101011, 0b00000000]), bytes([0b10000000])]
    assert checkpoints.to_pylist() == [[0, 4, 9], [0]]
    assert code.decode(encoded[:1], pa.array([[4]]), np.array([2])).tolist() == [0, 2]


@given(SEQUENCES, st.integers(1, 20), st.integers(5, 18))
def test_huffman_round_trip_preserves_token_ids(sequences, block_size, max_length):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(30), max_length), block_size)
    ids = np.array(sum(sequences, []), np.uint16)
    sizes = np.array(list(map(len, sequences)))
    assert code.decode(*code.encode(ids, sizes), sizes).tolist() == ids.tolist()


@pytest.mark.parametrize(
    "records", [make_edge_case_rows() + DUPLICATE_DOCS, [{"doc_id": 1, "text": None}]]
)
def test_token_files_round_trip_all_rows_in_doc_id_order(spark, root, library, records):
    write_token_files(
        corpus(spark, records, clashing=True), root, get_default_tokenizer_path()
    )
    actual = verify_token_files(spark, root).orderBy("start").collect()
    encodings = library.encode_batch(
        [row["text"] or "" for row in records], add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    expected = [
        (row["doc_id"], len(ids), zlib.crc32(ids))
        for row, ids in zip(records, token_ids)
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert actual == sorted(
        actual, key=lambda row: (row.doc_id is not None, row.doc_id)
    )


def test_range_read_returns_expected_ids_and_prunes_shards(spark, root, library, work):
    texts = [prose(seed, 30) for seed in range(40)]
    write_token_files(
        corpus(spark, texts), root, get_default_tokenizer_path(), block_ids=16
    )
    stream = [
        token
        for encoding in library.encode_batch(texts, add_special_tokens=False)
        for token in (*encoding.ids, 0)
    ]
    for start, stop in [
        (-5, 10**12),
        (16, 32),
        (500, 2001),
        (20, 20),
        (len(stream), len(stream) + 9),
        (37, 38),
    ]:
        with work() as metrics:
            parts = sorted(read_token_range(spark, root, start, stop).collect())
        ids = [np.frombuffer(part.ids, "<u4").tolist() for part in parts]
        assert sum(ids, []) == stream[max(start, 0) : stop]
        assert [part.start for part in parts] == list(
            accumulate(map(len, ids), initial=max(start, 0))
        )[:-1]
    assert 0 < metrics.read("shards") < len(texts)


def test_verification_fails_on_missing_shard(spark, root):
    write_token_files(corpus(spark, ["one", "two"]), root, get_default_tokenizer_path())
    max(Path(root, "shards").glob("part-*")).unlink()
    with pytest.raises(ValueError, match="was written with"):
        verify_token_files(spark, root)
