"""Mix sources to target weights using deterministic hash-based sampling.

Each source is repeated in full as many times as fit into its target. The remainder is sampled: every document has a
fixed sampling hash (`lot`), and those below the source's threshold get one extra copy. The threshold comes from a
histogram of sizes bucketed by the hash's leading bits; only the boundary bucket is refined using the next bits.
Documents are never sorted. The hashes do not depend on the budget, so a smaller budget's mix is a subset of a larger
one's.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.corpus import WORD_PATTERN, sanitise_text
from meteolake.operators.balance import lookup_join, repartition_if_small
from meteolake.operators.frames import unused_column_name
from meteolake.operators.numbering import number_rows
from meteolake.sources.scratch import materialise

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 12


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), sanitise_text()),
        64 - SAMPLE_HASH_BITS,
    )


def measure_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Materialise each row's `doc_id`, `source`, `size` in words (0 for null text) and sampling hash (`lot`)."""
    word_count = (
        F.regexp_count(sanitise_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialise(
        repartition_if_small(documents).select(
            "doc_id", "source", word_count, _sample_hash(seed).alias("lot")
        ),
        "sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` to the sources round-robin, in code-point order with nulls last."""
    ranked_sources = number_rows(
        sizes.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, budgets: Sequence[float], max_repeats: int = 2
) -> DataFrame:
    """Materialise a plan with the `source_size`, `target`, full `passes` and `threshold` per `budget` and `source`.

    `sizes` is the output of `measure_documents`. A budget is a multiple of the total corpus size, split across sources
    in proportion to their `weight` in `weights`. Null is treated as a regular source, and sources without a positive
    weight get a target of zero. Targets are capped at `max_repeats` times the source size, and the excess is
    redistributed to the other sources.
    """
    bucket = F.shiftright("lot", SAMPLE_HASH_BITS - BUCKET_BITS).alias("bucket")
    keyed_sizes = sizes.select(_source_key().alias("key"), "size", "lot")
    histogram = materialise(_build_histogram(keyed_sizes, bucket), "histogram")
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight")
    )
    sources = (
        histogram.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
    )
    sources = materialise(sources.fillna({"weight": 0.0}), "sources")

    targets = reduce(
        DataFrame.unionByName,
        [
            _allocate_targets(sources, budget, max_repeats)
            for budget in sorted(set(budgets))
        ],
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumns(
        {"passes": passes, "wanted": F.col("target") - passes * F.col("source_size")}
    )
    thresholds = _find_sampling_thresholds(
        keyed_sizes,
        histogram,
        targets.filter(F.col("wanted") > 0).select("budget", "key", "wanted"),
    )
    plan = targets.join(thresholds, ["budget", "key"], "left").fillna({"threshold": 0})
    return materialise(
        plan.select(
            "budget", "key.source", "source_size", "target", "passes", "threshold"
        ),
        "mix-plan",
    )


def _allocate_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add `budget` and `target` by water-filling: raise the words per unit of weight until the budget is allocated."""
    cap = max_repeats * F.col("source_size").cast("double")
    weight = F.col("weight")
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (words_per_weight * weight < cap)
        total_size, capped_size, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when((weight > 0) & ~is_uncapped, cap).otherwise(0.0)),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return sources.withColumns(
                {
                    "budget": F.lit(float(budget)),
                    "target": F.least(words_per_weight * weight, cap),
                }
            )
        words_per_weight = max(
            words_per_weight, (budget * total_size - capped_size) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped


def _build_histogram(rows: DataFrame, bucket: Column) -> DataFrame:
    return rows.groupBy("key", bucket).agg(
        F.sum("size").alias("size"),
        F.min("lot").alias("lowest"),
        F.max("lot").alias("highest"),
    )


def _find_sampling_thresholds(
    rows: DataFrame, histogram: DataFrame, pending: DataFrame
) -> DataFrame:
    """For each `budget` and `key`, find the hash `threshold` that brings the sampled size closest to `wanted`."""
    pending = pending.withColumn("prefix", F.lit(0).cast("long"))
    resolved = []
    shift = SAMPLE_HASH_BITS - BUCKET_BITS
    # Each window partition holds at most one row per bucket.
    cumulative_size = F.sum("size").over(
        Window.partitionBy("budget", "key").orderBy("bucket")
    )
    while True:
        buckets = histogram.withColumn(
            "prefix", F.shiftright("bucket", BUCKET_BITS)
        ).join(pending, ["key", "prefix"])
        buckets = buckets.withColumn(
            "wanted", F.col("wanted") - (cumulative_size - F.col("size"))
        )
        boundary_buckets = materialise(
            buckets.filter("wanted > 0 AND wanted <= size"), "boundaries"
        )

        # A bucket with a single hash value cannot be split, so include it if at least half of its size is needed.
        threshold = F.col("lowest") + (2 * F.col("wanted") >= F.col("size")).cast(
            "long"
        )
        resolved.append(
            boundary_buckets.filter("lowest = highest").select(
                "budget", "key", threshold.alias("threshold")
            )
        )
        pending = boundary_buckets.filter("lowest < highest").selectExpr(
            "budget", "key", "wanted", "bucket AS prefix"
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, resolved)
        boundary_rows = lookup_join(
            rows.withColumn("prefix", F.shiftright("lot", shift)),
            pending,
            ["key", "prefix"],
            "left_semi",
        )
        rows = materialise(boundary_rows, "boundary-rows")
        shift = shift - BUCKET_BITS
        histogram = _build_histogram(rows, F.shiftright("lot", shift).alias("bucket"))


def _join_mix_plan(
    rows: DataFrame, plan: DataFrame, budget: float, name: str
) -> DataFrame:
    """Join each row to its source's plan entry, added as the struct column `name`."""
    join_key = unused_column_name("key", rows)
    rules = plan.filter(F.col("budget") == budget).select(
        _source_key().alias(join_key), F.struct(*plan.columns).alias(name)
    )
    return lookup_join(
        rows.withColumn(join_key, _source_key()), rules, [join_key]
    ).drop(join_key)


def _copy_count(rule: Column, lot: Column) -> Column:
    return rule["passes"] + (lot < rule["threshold"]).cast("long")


def count_copies(sizes: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add `source_size`, the source's `target` and the number of `copies` in the mix to every row of `sizes`.

    Documents are never split, so a source misses its target by at most half the size of the document at its threshold.
    Rows with the same `doc_id` and `text` share a sampling hash and are included or excluded together. Empty input
    returns no rows.
    """
    copies = _copy_count(F.col("rule"), F.col("lot")).alias("copies")
    return _join_mix_plan(sizes, plan, budget, "rule").select(
        *sizes.columns, "rule.source_size", "rule.target", copies
    )


def sample_mix(
    documents: DataFrame, plan: DataFrame, budget: float, seed: int = 0
) -> DataFrame:
    """Build the mix by emitting each row as many times as `count_copies` reports, preserving the input schema.

    `seed` must match the one passed to `measure_documents`.
    """
    rule_col = unused_column_name("rule", documents)
    copy_col = unused_column_name("copy", documents)
    copies = F.explode(
        F.array_repeat(
            F.lit(0), _copy_count(F.col(rule_col), _sample_hash(seed)).cast("int")
        )
    )
    return (
        _join_mix_plan(documents, plan, budget, rule_col)
        .withColumn(copy_col, copies)
        .drop(rule_col, copy_col)
    )
