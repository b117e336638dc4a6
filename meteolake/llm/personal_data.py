"""Finding personal data with built-in functions only.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words nearby raise or lower
their score. All patterns take linear time and constant stack, whatever the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.corpus import sanitise_text
from meteolake.llm.spans import let, find_regex_matches, span, total
from meteolake.operators.balance import repartition_if_small

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Words which suggest that a number nearby names a thing rather than a person.
_NON_PII_CONTEXT_PATTERN = (
    "build|invoice|isbn|order|release|serial|sku|tracking|version"
)
# The lengths of account numbers in the most used countries of the IBAN registry.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|PK|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|EG|UA",
    31: "MT",
}


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data.

    A match of `pattern` that `confirms` accepts starts with `score`, and gains if one of the `context` words is near.
    A `certain` kind is reported whatever its score. Texts in which the cheap pattern `marker` is not found are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False
    marker: str = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def passes_luhn(value: Column) -> Column:
    """Whether the digits in `value` end in their Luhn check digit."""
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    from_right = F.reverse(_extract_digits(value))
    terms = F.transform(
        from_right,
        lambda digit, place: F.when(place % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return total(terms) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, with its head moved to the end and A to Z as 10 to 35."""
    symbols = F.regexp_extract_all(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))),
        F.lit("[0-9A-Z]"),
        0,
    )
    numbers = F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int"))
    left = F.aggregate(
        numbers,
        F.lit(0),
        lambda rest, new: (rest * F.when(new < 10, 10).otherwise(100) + new) % 97,
    )
    return left == 1


def _is_card_number(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(13, 19) & passes_luhn(value)


def _is_routing_number(value: Column) -> Column:
    return (
        total(
            F.transform(
                _extract_digits(value),
                lambda digit, place: digit * F.lit([3, 7, 1])[place % 3],
            )
        )
        % 10
        == 0
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    known = [
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    forms = "|".join([*known, "[A-Z0-9]{15,34}"])
    return f"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{forms})(?![A-Za-z0-9])"


RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        score=0.7,
        context="contact|e-?mail|mail|mailto|write",
        certain=True,
        marker="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip_address,
        score=0.6,
        context="address|client|host|ip|login|server",
        certain=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        _is_card_number,
        score=0.7,
        context="amex|card|carte|credit|debit|karte|mastercard|payment|tarjeta|visa",
        certain=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.size(_extract_digits(value)).between(9, 15),
        score=0.6,
        context="call|cell|fax|mobile|phone|tel|telefon|telephone",
        certain=True,
    ),
    Recogniser(
        "iban",
        _iban_pattern(),
        passes_mod_97,
        score=0.85,
        context="account|bank|compte|cuenta|iban|konto",
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issued_ssn,
        score=0.5,
        context="social security|ssn|taxpayer",
    ),
    Recogniser(
        "routing",
        r"[0-9](?<![\w.+-][0-9])[0-9]{8}(?![\w-])",
        _is_routing_number,
        score=0.3,
        context="aba|bank|routing|wire",
    ),
    Recogniser(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![\w-])",
        lambda value: _extract_digits(value)[0] >= 2,
        score=0.3,
        context="call|cell|fax|mobile|phone|tel|telephone",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `personal_data`: the spans found in the whole `text`, by kind as listed and then by start.

    Spans of one kind never overlap, those of different kinds may; `spans.redact` masks them. A null or empty text has
    none. Rows are handled one by one without a shuffle, so repeated rows get equal spans and an empty table stays
    empty. An input column `personal_data` is replaced.
    """
    markers = sorted({recogniser.marker for recogniser in recognisers})

    def find_all(text: Column) -> Column:
        def where_marked(marked: Column) -> Column:
            found = [
                F.when(
                    marked[markers.index(one.marker)],
                    _find_pii_spans(text, one, min_score),
                )
                for one in recognisers
            ]
            return F.flatten(F.array_compact(F.array(found)))

        return let(F.array([text.rlike(marker) for marker in markers]), where_marked)

    return repartition_if_small(documents).withColumn(
        "personal_data", let(sanitise_text(), find_all)
    )


def _find_pii_spans(text: Column, recogniser: Recogniser, min_score: float) -> Column:
    def scored(match: Column) -> Column:
        helps, harms = (
            match["context"].rlike(rf"(?i)\b(?:{words})\b")
            for words in (recogniser.context, _NON_PII_CONTEXT_PATTERN)
        )
        score = recogniser.score + CONTEXT_WEIGHT * (
            helps.cast("int") - harms.cast("int")
        )
        return span(
            recogniser.kind,
            match,
            F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 2),
        )

    proposed = find_regex_matches(text, recogniser.pattern, CONTEXT_CHARS)
    found = F.transform(
        F.filter(proposed, lambda match: recogniser.confirms(match["value"])), scored
    )
    return (
        found
        if recogniser.certain
        else F.filter(found, lambda one: one["score"] >= min_score)
    )
