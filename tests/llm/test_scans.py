"""All keys, passwords, addresses and numbers here are synthetic test data."""

import random
import re
import string
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from meteolake.llm import randomness
from meteolake.llm.personal_data import find_personal_data
from meteolake.llm.secret_scan import find_secrets
from meteolake.llm.spans import redact
from tests.comparing import explain_plan, rows
from tests.llm.texts import corpus, prose


def is_luhn_valid(value: str) -> bool:
    digits = re.findall(r"\d", value)[::-1]
    total = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and total % 10 == 0


# Unoptimised reference regexes, each paired with a predicate that validates its matches.
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        lambda m: len(m[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_luhn_valid(m[0])),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: 9 <= len(re.findall(r"\d", m[0])) <= 15,
    ),
}
FRAGMENTS = [
    *"token= SECRET: 'api_key': PassWd=\" toKen= AKIA AKIAABCDEFGH12345 0123456789abcde f Z _ = @ a@b.c x.y".split(),
    *"4111 4111111111111111 1.2.3.4 255 256 000 .1 . - +1 (555) 555-0100 0 é 😀".split(),
    *"   \n",
]


@pytest.fixture(scope="module")
def jumbles() -> list[str]:
    rng = random.Random(2)
    return [
        "".join(rng.choices(FRAGMENTS, k=length)) for length in [*[40] * 150, 20_000]
    ]


def find_spans_brute_force(text: str, rules: dict) -> list[tuple]:
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m)
    ]


def collect_spans(df) -> list[list]:
    return [spans for _, spans in sorted(df.select("doc_id", df.columns[-1]).collect())]


def test_secret_spans_match_reference_regexes(spark, jumbles):
    actual = collect_spans(find_secrets(corpus(spark, jumbles)))
    expected = [
        sorted(find_spans_brute_force(text, SECRET_RULES), key=lambda span: span[1])
        for text in jumbles
    ]
    assert {span[0] for span in expected[-1]} == SECRET_RULES.keys()
    assert [
        [span[:3] for span in spans if span.kind in SECRET_RULES] for spans in actual
    ] == expected


def test_pii_spans_match_reference_regexes(spark, jumbles):
    actual = collect_spans(find_personal_data(corpus(spark, jumbles)))
    expected = [find_spans_brute_force(text, PII_RULES) for text in jumbles]
    assert {span[0] for span in expected[-1]} == PII_RULES.keys()
    assert [
        [span[:3] for span in spans if span.kind in PII_RULES] for spans in actual
    ] == expected


def test_randomness_checks_flag_keys_in_every_encoding_but_not_text(spark):
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in randomness.ALPHABETS.values()
        for _ in range(15)
    ]
    texts = [
        "AbstractSingletonProxyFactoryBean getUserAccountSettingsById2 /usr/local/lib/python3/site-packages",
        "weather_report_for_2024_03_10_final Donaudampfschifffahrtsgesellschaft 314159265358979323846264338",
        f"{string.ascii_lowercase}0123456789 {'a1' * 20} {'deadbeef00' * 4} {prose(1, 2000)}",
    ]
    all_spans = collect_spans(find_secrets(corpus(spark, keys + texts)))
    random_spans = [
        [span for span in spans if span.kind == "random"] for spans in all_spans
    ]
    assert sum(map(len, random_spans[: len(keys)])) >= 0.93 * len(keys)
    assert random_spans[len(keys) :] == [[]] * len(texts)


def test_each_randomness_check_detects_its_target_pattern(spark):
    tokens_df = corpus(
        spark,
        ["0f" * 16, "00112233445566778899aabbccddeeff", "abcdefbdfacefedcbaacebdf"],
    )
    surprisals = randomness.compute_surprisals(
        F.col("text"), F.lit(randomness.ALPHABETS["hex"])
    )
    alternating, ascending, letters_only = (
        row[0] for row in tokens_df.orderBy("doc_id").select(surprisals).collect()
    )
    assert (
        min(
            alternating.symbols,
            alternating.runs,
            ascending.serial,
            letters_only.classes,
        )
        > 10
        > ascending.symbols
    )


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.85)],
        "pay GB82 WEST 1234 5698 7654 33 NOW": [],
        "card 4111 1111 1111 1111": [("card", 1.0)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.3)],
        "SSN 123-45-6789 or 000-45-6789": [("ssn", 0.8)],
        "invoice 123-45-6789": [],
        "routing 123456780 not 123456781": [("routing", 0.6)],
        "just 123456780 and 212-555-0100": [],
        "call (212) 555-0100": [("local_phone", 0.6)],
    }
    actual = collect_spans(find_personal_data(corpus(spark, list(cases))))
    assert [[(span.kind, span.score) for span in spans] for spans in actual] == list(
        cases.values()
    )


@pytest.mark.parametrize("scan", [find_secrets, find_personal_data])
def test_scans_run_in_jvm_and_handle_pathological_regex_input(spark, scan):
    result_df = scan(
        corpus(
            spark,
            [part * 40_000 for part in ("1", "1 ", "1.", "a-", "+1")]
            + ["@" + "a" * 200_000],
        )
    )
    assert not re.search("Python|Arrow|Exchange", explain_plan(result_df, "simple"))
    assert len(collect_spans(result_df)) == 6


def test_redact_merges_overlapping_spans(spark):
    spans = [("b", 3, 6), ("a", 1, 4), ("c", 4, 5), ("d", 6, 7)]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    df = spark.createDataFrame([("😀1234567", spans), ("none", [])], schema)
    assert rows(df.select(redact(F.col("text"), F.col("spans")))) == [
        ("none",),
        ("😀[a][d]7",),
    ]


def test_redact_handles_long_text_with_many_spans(spark):
    gaps = ["é😀\n" * size for size in [0, 1, 85, 86, 300, *[9] * 50_000]]
    spans = [("x", end - 3, end) for end in accumulate(len(gap) + 3 for gap in gaps)]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    df = spark.createDataFrame(
        [("123".join([*gaps, "end"]), spans), (None, [])], schema
    )
    redacted = [
        text for (text,) in df.select(redact(F.col("text"), F.col("spans"))).collect()
    ]
    assert redacted == ["[x]".join([*gaps, "end"]), None]
