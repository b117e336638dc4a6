import math
from collections import Counter

import pytest

from meteolake.llm.language import identify_language, train_language_model
from tests.comparing import rows
from tests.llm.texts import SYLLABLES, corpus, prose

FLOOR = 1e-4
TRAINING_DOCS = [
    {"text": prose(seed, 200, lang), "lang": lang}
    for lang in SYLLABLES
    for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        corpus(spark, [*TRAINING_DOCS, {"text": "unlabelled"}, {"lang": "mute"}]),
        3,
        FLOOR,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    unseen_docs = [
        {"text": prose(seed, 8, lang).upper(), "lang": lang}
        for lang in SYLLABLES
        for seed in range(100, 130)
    ]
    assert (
        identify_language(corpus(spark, unseen_docs), model)
        .filter("lang = lang_pred AND score > 0.9")
        .count()
        == 90
    )


def test_scores_match_reference_ngram_backoff(spark, model):
    def extract_features(word: str, order: int) -> list[str]:
        return (
            [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
            if order
            else [word]
        )

    languages, log_ratios = sorted(SYLLABLES), {}
    for lang in languages:
        words = [
            word.strip(".,")
            for row in TRAINING_DOCS
            if row["lang"] == lang
            for word in row["text"].split()
        ]
        for order in range(4):
            counts = Counter(
                feature for word in words for feature in extract_features(word, order)
            )
            frequencies = {
                feature: count / counts.total() for feature, count in counts.items()
            }
            log_ratios[lang, order] = {
                feature: math.log(freq / FLOOR)
                for feature, freq in frequencies.items()
                if freq > FLOOR
            }

    def reference_prediction(word: str) -> tuple:
        for order in (0, 3, 2, 1):
            if known := [
                feature
                for feature in extract_features(word, order)
                if any(feature in log_ratios[lang, order] for lang in languages)
            ]:
                odds = [
                    math.exp(
                        sum(
                            log_ratios[lang, order].get(feature, 0) for feature in known
                        )
                        / len(known)
                    )
                    for lang in languages
                ]
                return word, languages[odds.index(max(odds))], max(odds) / sum(odds)

    words = ["ka", "berberberberber", "qkq", "qяq", "東京"]
    actual = rows(
        identify_language(corpus(spark, words), model), "text", "lang_pred", "score"
    )
    assert actual == [
        pytest.approx(reference_prediction(word), abs=1e-5) for word in sorted(words)
    ]


def test_language_is_undetermined_without_letters_or_training_data(spark, model):
    no_letters_df = corpus(spark, [None, "", "12 + 3", "😀 ́"])
    assert (
        rows(identify_language(no_letters_df, model), "lang_pred", "score")
        == [("und", 0.0)] * 4
    )
    empty_model = train_language_model(corpus(spark, []))
    assert rows(identify_language(corpus(spark, ["ka"]), empty_model), "lang_pred") == [
        ("und",)
    ]


def test_breaks_language_ties_alphabetically(spark):
    tied_df = corpus(spark, [{"text": "ka ri", "lang": lang} for lang in "ba"])
    assert (
        rows(
            identify_language(tied_df, train_language_model(tied_df)),
            "lang_pred",
            "score",
        )
        == [("a", 0.5)] * 2
    )
