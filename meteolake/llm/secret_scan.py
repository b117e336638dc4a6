"""Finding passwords and keys with built-in functions only.

Three patterns find the secrets that show by their form. Any other long token is put through the randomness tests, and
reported as `random` if it is not told apart from a generated key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.corpus import sanitise_text
from meteolake.llm.randomness import text_probability
from meteolake.llm.spans import let, find_regex_matches, prefix_scan, sorted_by, span
from meteolake.operators.balance import repartition_if_small

PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_ASSIGNED_CHARS = 12

# A text is searched for a pattern only if it has one of these.
_MARKERS = {"assign": [":", "="], "access": ["AKIA"], "hex": [""]}
# A plain number, or words of one case each, are not in any encoding of keys.
_NON_ENCODED_PATTERN = r"^(?:[0-9+/_-]++|(?:[A-Z]?[a-z]++|[A-Z]++)?(?:[+/_-]++(?:[A-Z]?[a-z]++|[A-Z]++)?)*+)$"


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = 0.1, min_token_chars: int = 20
) -> DataFrame:
    """Add `secrets`: the spans found in the whole `text`, by start and then by kind as in `PATTERNS`, `random` last.

    A pattern's spans cover its whole match and score 1. A `random` span scores the chance that it is a key; a document
    gets as many of these as keep the expected share of false ones within `false_discovery_rate`. Spans of different
    kinds may overlap; `spans.redact` masks them.

    A null or empty text has no spans. Rows are handled one by one without a shuffle, so repeated rows get equal spans
    and an empty table stays empty. An input column `secrets` is replaced.
    """

    def find_all(text: Column) -> Column:
        by_form = [_find_pattern_spans(text, kind) for kind in PATTERNS]
        by_tests = _filter_by_fdr(
            _score_token_randomness(text, min_token_chars), false_discovery_rate
        )
        return sorted_by(F.concat(*by_form, by_tests), lambda one: one["start"])

    return repartition_if_small(documents).withColumn(
        "secrets", let(sanitise_text(), find_all)
    )


def _find_pattern_spans(text: Column, kind: str) -> Column:
    found = find_regex_matches(text, PATTERNS[kind])
    if kind == "assign":
        found = F.filter(
            found,
            lambda match: F.length(F.regexp_extract(match["value"], PATTERNS[kind], 2))
            >= MIN_ASSIGNED_CHARS,
        )
    spans = F.transform(found, lambda match: span(kind, match, F.lit(1.0)))
    return F.when(
        F.exists(F.lit(_MARKERS[kind]), lambda marker: text.contains(marker)), spans
    ).otherwise(F.array())


def _score_token_randomness(text: Column, min_chars: int) -> Column:
    tokens = find_regex_matches(text, f"[A-Za-z0-9+/_-]{{{min_chars},}}")
    encoded = F.filter(
        tokens, lambda match: ~match["value"].rlike(_NON_ENCODED_PATTERN)
    )
    return F.transform(
        encoded,
        lambda match: span("random", match, 1 - text_probability(match["value"])),
    )


def _filter_by_fdr(candidates: Column, rate: float) -> Column:
    """The step-up rule of Sun and Cai: take the best candidates while their mean chance of being false is in bounds.

    Of equal scores the earlier comes first. Sure finds never carry along one that is more likely false than not.
    """

    def step_up(ranked: Column) -> Column:
        false_so_far = prefix_scan(F.transform(ranked, lambda one: 1 - one["score"]))
        return let(
            false_so_far,
            lambda false: F.filter(
                ranked, lambda _, rank: false[rank] <= rate * (rank + 1)
            ),
        )

    plausible = F.filter(candidates, lambda one: one["score"] > 0.5)
    return let(sorted_by(plausible, lambda one: -one["score"]), step_up)
