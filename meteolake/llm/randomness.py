"""Statistical randomness tests for short tokens, implemented as column expressions.

Each test returns a *surprisal*: the negative log of its p-value under the null hypothesis that the token's symbols are
drawn uniformly and independently from its encoding alphabet. Random keys have low surprisal, while the surprisal of
words, names and paths grows with their length.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.llm.spans import let, total

# Alphabets used to encode keys, ordered from smallest to largest.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
NUM_TESTS = 4
# Lower bound on the surprisal that each symbol of ordinary text adds.
TEXT_SURPRISAL_PER_SYMBOL = 0.5

_SYMBOL_CLASSES = ("[a-z]", "[A-Z]", "[^A-Za-z]")


def detect_alphabet(token: Column) -> Column:
    """Return the smallest alphabet that contains every symbol in the token, or null if none does."""
    alphabets = ALPHABETS.values()
    return F.coalesce(
        *[
            F.when(F.translate(token, alphabet, "") == "", alphabet)
            for alphabet in alphabets
        ]
    )


def compute_surprisals(token: Column, alphabet: Column) -> Column:
    """Return a struct with the surprisal of each test: `symbols`, `classes`, `runs` and `serial`."""
    symbols = F.split(token, "")
    centred = F.transform(
        symbols,
        lambda symbol: F.position(symbol, alphabet) - (F.length(alphabet) + 1) / 2,
    )
    return let(
        centred,
        lambda values: F.struct(
            _symbol_uniformity_surprisal(token, alphabet).alias("symbols"),
            _class_uniformity_surprisal(token, alphabet).alias("classes"),
            _runs_test_surprisal(values).alias("runs"),
            _serial_correlation_surprisal(values, F.length(alphabet)).alias("serial"),
        ),
    )


def text_probability(token: Column) -> Column:
    """Estimate the probability that a token is text rather than a random key (the local false discovery rate).

    By Fisher's method, the total surprisal of a key follows a gamma distribution with shape `NUM_TESTS`. Text is
    modelled with a shape that grows with token length, and the two classes have equal priors. The tests have little
    power on short tokens, so a short token must look more random than a long one to get the same probability.
    """

    def compute_posterior(surprisals: Column) -> Column:
        total_surprisal = (
            surprisals["symbols"]
            + surprisals["classes"]
            + surprisals["runs"]
            + surprisals["serial"]
        )
        extra_shape = TEXT_SURPRISAL_PER_SYMBOL * F.length(token)
        log_odds = (
            extra_shape * F.log(F.greatest(total_surprisal, F.lit(1e-9)))
            + math.lgamma(NUM_TESTS)
            - _log_gamma(NUM_TESTS + extra_shape)
        )
        return 1 / (1 + F.exp(-log_odds))

    def score_token(alphabet: Column) -> Column:
        is_testable = alphabet.isNotNull() & (F.length(token) > 1)
        return F.when(
            is_testable, let(compute_surprisals(token, alphabet), compute_posterior)
        ).otherwise(1.0)

    return let(detect_alphabet(token), score_token)


def _symbol_uniformity_surprisal(token: Column, alphabet: Column) -> Column:
    """Return the surprisal of Pearson's chi-squared test for uniform symbol frequencies."""
    token_length = F.length(token)
    alphabet_size = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (token_length - F.length(F.replace(token, symbol))) ** 2,
    )
    return _chi_squared_surprisal(
        total(squared_counts) * alphabet_size / token_length - token_length,
        alphabet_size - 1,
    )


def _class_uniformity_surprisal(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared surprisal over lowercase, uppercase and other symbols. Pooling suits short tokens."""

    def compute_term(pattern: Column) -> Column:
        expected = (
            F.regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        return F.try_divide((F.regexp_count(token, pattern) - expected) ** 2, expected)

    class_terms = F.array_compact(
        F.transform(F.lit(list(_SYMBOL_CLASSES)), compute_term)
    )
    return let(
        class_terms,
        lambda terms: _chi_squared_surprisal(total(terms), F.size(terms) - 1),
    )


def _adjacent_products(values: Column) -> Column:
    num_pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, num_pairs),
        F.slice(values, 2, num_pairs),
        lambda left, right: left * right,
    )


def _runs_test_surprisal(values: Column) -> Column:
    """Return the surprisal of a runs test: symbols should switch alphabet halves with probability 0.5."""
    num_pairs = F.size(values) - 1
    sign_changes = F.size(
        F.filter(_adjacent_products(values), lambda product: product < 0)
    )
    return _two_sided_surprisal((2 * sign_changes - num_pairs) / F.sqrt(num_pairs))


def _serial_correlation_surprisal(values: Column, alphabet_size: Column) -> Column:
    """Return the surprisal of a lag-1 serial correlation test on the symbols' alphabet positions."""
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _two_sided_surprisal(
        total(_adjacent_products(values)) / variance / F.sqrt(F.size(values) - 1)
    )


def _chi_squared_surprisal(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the upper-tail chi-squared surprisal using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)

    def upper_tail_surprisal(score: Column) -> Column:
        return let(
            _normal_tail_surprisal(score),
            lambda tail: F.when(score >= 0, tail).otherwise(-F.log1p(-F.exp(-tail))),
        )

    return let(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance),
        upper_tail_surprisal,
    )


def _two_sided_surprisal(score: Column) -> Column:
    return let(score, _normal_tail_surprisal) - math.log(2)


def _normal_tail_surprisal(score: Column) -> Column:
    """Return the standard normal tail surprisal of a z-score (Börjesson-Sundberg approximation, within 0.3%)."""
    return score**2 / 2 + F.log(
        math.sqrt(2 * math.pi)
        * (0.661 * F.abs(score) + 0.339 * F.sqrt(score**2 + 5.51))
    )


def _log_gamma(value: Column) -> Column:
    """Approximate the log-gamma function using Stirling's series."""
    return (
        (value - 0.5) * F.log(value)
        - value
        + math.log(2 * math.pi) / 2
        + 1 / (12 * value)
    )
