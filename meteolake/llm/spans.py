"""Column expressions for locating regex matches and manipulating text spans.

Offsets are zero-based and measured in code points. A span's `end` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside array functions, Spark would re-evaluate each reference."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    numbers: Column,
    combine: Callable[[Column, Column], Column] = lambda acc, x: acc + x,
) -> Column:
    """Return the inclusive prefix scan of non-negative numbers using `combine` (a cumulative sum by default).

    Appending to an array copies it, so long arrays are scanned in blocks, each seeded with the aggregate of the
    preceding blocks.
    """

    def fold(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), combine)

    def scan_block(block: Column, initial: Column) -> Column:
        prefixes = F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )
        return F.slice(prefixes, 2, _BLOCK_SIZE)

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK_SIZE)
        )
        return F.transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def scan_all_blocks(blocks: Column) -> Column:
        return let(
            F.transform(blocks, fold),
            lambda partials: F.transform(
                blocks,
                lambda block, index: scan_block(
                    block, fold(F.slice(partials, 1, index))
                ),
            ),
        )

    return F.flatten(let(let(numbers, split_into_blocks), scan_all_blocks))


def find_regex_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as structs of `start`, `end`, `value` and `context`.

    The context covers up to `context_chars` characters on each side, stopping at adjacent matches. Offsets are
    cumulative sums of match and gap lengths, so the text is scanned twice regardless of the number of matches, or once
    if there are none. The pattern must not match the empty string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            context_parts = F.right(gaps[index], F.lit(context_chars)), F.left(
                gaps[index + 1], F.lit(context_chars)
            )
            return F.struct(
                (end.cast("long") - F.length(values[index])).alias("start"),
                end.cast("long").alias("end"),
                values[index].alias("value"),
                F.concat_ws(" ", *context_parts).alias("context"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths), build_match)

    def locate_matches_if_any(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches_if_any)


def span(kind: str, match: Column, score: Column) -> Column:
    """Build a span struct with `kind`, `start`, `end` and a `score` from 0 to 1."""
    fields = {
        "kind": F.lit(kind),
        "start": match["start"],
        "end": match["end"],
        "score": score.cast("double"),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def sorted_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array by `key` in ascending order. The sort is stable."""
    keyed = F.transform(
        items,
        lambda item, index: F.struct(
            key(item).alias("key"), index.alias("at"), item.alias("item")
        ),
    )
    return F.sort_array(keyed)["item"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda item: F.concat_ws(":", item["kind"], item["start"], item["end"]),
        ),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with `[kind]`. Overlapping spans are merged and use the first span's kind.

    Spark resolves an offset by scanning from the start of the string, so the text is split into blocks first. This
    keeps the runtime linear regardless of the number of spans.
    """

    def replace_spans(sorted_spans: Column, max_ends: Column, blocks: Column) -> Column:
        def render_segment(item: Column, index: Column) -> Column:
            gap = _substring_from_blocks(
                blocks, max_ends[index], (item["start"] - max_ends[index]).cast("int")
            )
            return F.when(
                item["start"] >= max_ends[index],
                F.concat(gap, F.lit("["), item["kind"], F.lit("]")),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            sorted_spans["end"], lambda acc, x: F.greatest(acc, x)
        ).cast("array<int>")
        blocks = F.when(
            F.size(sorted_spans) > 0,
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0),
        )
        bindings = F.struct(
            F.array_prepend(max_ends, 0).alias("covered"), blocks.alias("blocks")
        )
        return let(
            bindings,
            lambda bound: replace_spans(
                sorted_spans, bound["covered"], bound["blocks"]
            ),
        )

    return let(sorted_by(spans, lambda item: item["start"]), redact_sorted)


def _substring_from_blocks(blocks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from text stored in blocks of `_BLOCK_SIZE` code points."""
    covering_blocks = F.slice(
        blocks,
        (start / _BLOCK_SIZE).cast("int") + 1,
        (length / _BLOCK_SIZE).cast("int") + 2,
    )
    return F.substring(
        F.array_join(covering_blocks, ""), start % _BLOCK_SIZE + 1, length
    )
