"""Helpers for building small synthetic test corpora."""

import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ka ri to mu se na lo vi ek ar un ji".split(),
    "south": "sch ber ung eit pf ö ach ge lich tz en ü".split(),
    "east": "да ви ко лу ме ня ры ту жи ще зо бы".split(),
}
# Names that the operators use for their internal temporary columns.
CLASHING_COLUMNS = [
    "key",
    "_key",
    "_computed",
    "_salt",
    "_tasks",
    "_rule",
    "_copy",
    "_score",
    "size",
    "lot",
    "count",
    "leads",
]

_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def _build_vocabulary(language: str) -> list[str]:
    rng = random.Random(language)
    lengths = (1 + min(rank // 8, rng.randint(1, 4)) for rank in range(4000))
    return ["".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths]


_WORDS = {language: _build_vocabulary(language) for language in SYLLABLES}
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(4000)))


def prose(seed, words: int = 80, language: str = "north") -> str:
    """Generate sentences with Zipf-distributed word frequencies, as in natural language."""
    rng = random.Random(seed)
    sampled_words = rng.choices(
        _WORDS[language], cum_weights=_ZIPF_CUM_WEIGHTS, k=words
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in sampled_words
    ).strip()


def make_edge_case_rows() -> list[dict]:
    """Return rows covering nulls in every column, blank and very long texts, duplicates, and one id with two texts."""
    texts = [
        None,
        "",
        " \t\n",
        "12 345",
        "😀 Größe 東京",
        prose("long", 30_000),
        "x" * 50_000,
        prose("twice"),
    ]
    rows = [
        {"doc_id": 900 + i, "text": text, "lang": "north", "source": "a"}
        for i, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        {**rows[-1], "text": prose("other")},
        {"doc_id": None, "text": prose("unnamed")},
    ]


def corpus(
    spark: SparkSession, rows: list[dict | str | None], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from texts (assigned ids from 0) or dictionaries (missing columns are null)."""
    records = [
        row if isinstance(row, dict) else {"doc_id": i, "text": row}
        for i, row in enumerate(rows)
    ]
    extra_columns = dict.fromkeys(CLASHING_COLUMNS if clashing else [], "mine")
    schema = pa.schema({**_TYPES, **dict.fromkeys(extra_columns, pa.string())})
    return spark.createDataFrame(
        pa.Table.from_pylist([record | extra_columns for record in records], schema)
    ).coalesce(2)
