"""Compare operators with brute-force results, using skewed keys and thresholds low enough to be exceeded."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise, permutations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meteolake.operators import balance, components, propagation, proximity
from meteolake.operators.keyed import max_row_per_key, min_row_per_key
from meteolake.operators.numbering import number_rows
from meteolake.operators.sequences import runs, compute_rolling_stats, with_next_row
from meteolake.sources.scratch import materialise
from tests.comparing import assert_same_rows, explain_plan, rows
from tests.samples import at

POINT_SCHEMA = "point struct<latitude: double, longitude: double>"


@pytest.fixture(scope="module")
def points() -> dict[int, list[tuple]]:
    """Sorted (time, value) series by key: one dense with long gaps, one constant, and one with a single point."""
    rng = random.Random(3)
    hours = sorted(
        {rng.choice([0, 30, 100, 200]) + rng.randrange(80) / 2 for _ in range(220)}
    )
    return {
        1: [(at(hour), rng.choice([1.0] * 6 + [2.5])) for hour in hours],
        2: [(at(hour), 293.17) for hour in range(-50, 150, 6)],
        3: [(at(), 7.0)],
    }


@pytest.fixture(scope="module")
def series(spark, points):
    records = [
        (key, *point) for key, key_points in points.items() for point in key_points
    ]
    return spark.createDataFrame(records, "key int, time timestamp_ntz, value double")


def test_min_and_max_row_per_key_keep_whole_rows_and_rank_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 2, None), (1, 1, "c"), (None, 1, "d")],
        "key int, rank int, text string",
    )
    assert rows(max_row_per_key(df, ["key"], ["rank"], n=F.count("*"))) == [
        (None, 1, "d", 1),
        (1, 2, None, 3),
    ]
    assert rows(min_row_per_key(df, ["key"], ["rank"])) == [
        (None, 1, "d"),
        (1, None, "a"),
    ]


@pytest.fixture
def lopsided(spark, monkeypatch):
    """A skewed DataFrame (one third key 0, one third null keys) and a lookup table too large to broadcast."""
    monkeypatch.setattr(balance, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 100)
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    lookup_df = spark.range(0, 6000, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("found")
    )
    return spark.range(6000, numPartitions=20).select(key.alias("key")), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(lopsided, how):
    skewed_df, lookup_df = lopsided
    assert rows(balance.lookup_join(skewed_df, lookup_df, ["key"], how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(lopsided, many_tasks, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 30)
    joined = balance.lookup_join(*lopsided, ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = Counter(row.task for row in joined.collect())
    assert max(rows_per_task.values()) < 1000


def test_salted_join_splits_all_hot_keys_from_single_partition(
    spark, lopsided, many_tasks, settings, monkeypatch
):
    monkeypatch.setattr(balance, "KEY_SLOTS", 1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(6000, numPartitions=1).withColumn(
        "key", F.col("id") % 3 * 2
    )
    joined = (
        balance.lookup_join(skewed_df, lopsided[1], ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(joined) == 6000
    assert all(
        len({row.task for row in joined if row.key == key}) > 4 for key in (0, 2, 4)
    )


def test_salted_join_accepts_keys_with_different_width_and_nullability(spark, lopsided):
    skewed_df = spark.range(500).select(
        F.struct((F.col("id") % 2).alias("n")).alias("key"), F.lit(7).alias("other")
    )
    lookup_df = materialise(
        skewed_df.distinct().withColumn("other", F.lit(7).cast("long")), "table"
    )
    assert (
        balance.lookup_join(
            skewed_df.withColumn("key", F.struct(F.expr("0L AS n"))),
            lookup_df,
            lookup_df.columns,
        ).count()
        == 500
    )


def test_broadcasts_only_tables_of_known_small_size(spark):
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    assert not balance.is_broadcastable(unknown_size_df)
    assert "BroadcastHashJoin" in explain_plan(
        balance.lookup_join(
            spark.range(9), materialise(unknown_size_df, "small"), ["id"]
        )
    )


@pytest.mark.parametrize("groups", [["name"], []])
def test_number_rows_matches_row_number_across_tasks_and_files(
    spark, many_tasks, settings, groups
):
    settings("spark.sql.files.maxRecordsPerFile", 40)
    name = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 5 > 0, (F.col("id") % 37).cast("string")
    )
    df = spark.range(1000).withColumn("name", name)
    window = Window.partitionBy(*groups)
    expected = df.select(
        "id",
        F.row_number().over(window.orderBy(F.desc("id"))),
        F.count("*").over(window),
    )
    assert rows(
        number_rows(df, groups, [F.desc("id")]), "id", "position", "group_size"
    ) == rows(expected)


@pytest.mark.parametrize("hours", [0.5, 6])
def test_with_next_row_crosses_block_boundaries(series, points, hours):
    max_gap = timedelta(hours=hours)
    expected = [
        (
            key,
            time,
            next_point[0] if next_point and next_point[0] - time <= max_gap else None,
        )
        for key, key_points in points.items()
        for (time, _), next_point in pairwise([*key_points, None])
    ]
    assert_same_rows(
        rows(
            with_next_row(series, ["key"], "time", ["value"], max_gap),
            "key",
            "time",
            "next.time",
        ),
        expected,
    )


@pytest.mark.parametrize("hours", [1, 5, 1000])
def test_runs_are_independent_of_block_length(series, points, hours):
    expected = []
    for key, key_points in points.items():
        key_runs = [
            list(run) for _, run in groupby(key_points, lambda point: point[1] > 2)
        ]
        for run, next_run in pairwise([*key_runs, None]):
            expected.append(
                (
                    key,
                    run[0][0],
                    run[-1][0],
                    next_run and next_run[0][0],
                    len(run),
                    sum(value for _, value in run),
                )
            )
    # Null states form runs just as non-null states do.
    actual = runs(
        series,
        ["key"],
        "time",
        F.when(F.col("value") > 2, True),
        {"value": F.sum},
        timedelta(hours=hours),
    )
    assert_same_rows(
        rows(actual, "key", "first_time", "last_time", "next_time", "rows", "value"),
        expected,
    )


def test_rolling_stats_match_brute_force(series, points):
    window_length, expected = timedelta(hours=24), []
    for key, key_points in points.items():
        for time, value in key_points:
            window = [
                prior_value
                for prior_time, prior_value in key_points
                if time - window_length <= prior_time < time
            ]
            mean = statistics.fmean(window) if window else None
            expected.append(
                (
                    key,
                    time,
                    value,
                    len(window),
                    mean,
                    statistics.stdev(window) if window[1:] else None,
                )
            )
    assert_same_rows(
        rows(compute_rolling_stats(series, ["key"], "time", "value", window_length)),
        expected,
    )


def chord_distance_km(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
    )


def test_pairs_within_radius_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(proximity, "POINTS_PER_TILE", 4)
    rng = random.Random(5)
    coords = [(90 - rng.random() * 0.4, rng.uniform(-180, 180)) for _ in range(40)]
    coords += [
        (rng.uniform(-0.4, 0.4), (rng.uniform(-0.4, 0.4) + 360) % 360 - 180)
        for _ in range(80)
    ]
    distances = [
        (a, b, chord_distance_km(coords[a], coords[b]))
        for a, b in product(range(len(coords)), repeat=2)
    ]
    tiles = proximity.tiles_with_halos(
        spark.createDataFrame(list(enumerate(coords)), f"node long, {POINT_SCHEMA}"), 25
    )
    expected = [pair for pair in distances if pair[2] <= 25]
    assert_same_rows(rows(proximity.find_pairs_within_radius(tiles, 25)), expected)
    assert_same_rows(
        rows(
            proximity.find_pairs_within_radius(
                proximity.split_large_halos(tiles), 25
            ).distinct()
        ),
        expected,
    )


def test_distance_clusters_match_brute_force_in_dense_cells(spark, monkeypatch):
    monkeypatch.setattr(components, "POINTS_PER_BUCKET", 3)
    rng = random.Random(11)
    # A line of dense clusters separated by gaps just above or below the distance threshold.
    coords = [
        (rng.uniform(0, 0.05), cluster * 0.265 + rng.uniform(0, 0.05))
        for cluster in range(12)
        for _ in range(30)
    ]
    points = [(key % 2, key, coord) for key, coord in enumerate(coords)]
    labels = list(range(len(coords)))
    for a, b in permutations(range(len(coords)), 2):
        if (
            a % 2 == b % 2
            and labels[a] != labels[b]
            and chord_distance_km(coords[a], coords[b]) <= 25
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    assert 4 < len(set(labels)) < 20

    points_df = materialise(
        spark.createDataFrame(points, f"layer long, id long, {POINT_SCHEMA}"), "points"
    )
    assert rows(components.cluster_by_distance(points_df, 25), "id", "group") == list(
        enumerate(labels)
    )


def test_label_propagation_across_tiles_matches_bellman_ford(spark, monkeypatch):
    monkeypatch.setattr(propagation, "LINKS_PER_TILE", 30)
    monkeypatch.setattr(propagation, "PASSES_BETWEEN_MERGES", 2)
    rng = random.Random(7)
    # A long chain with a few shortcut edges, plus an isolated node.
    node_pairs = [(node, node + 1) for node in range(60)] + [
        (node, node + 2) for node in range(0, 60, 7)
    ]
    forward_edges = [
        (source, target, rng.uniform(1, 9)) for source, target in node_pairs
    ]
    edges = forward_edges + [
        (target, source, length) for source, target, length in forward_edges
    ]
    min_labels = {
        (0, 0): 0.0,
        (0, 99): 0.0,
        **{(40, node): 1000.0 - 10 * node for node in range(60) if node != 25},
    }
    labels_df = spark.createDataFrame(
        [(*key, label) for key, label in min_labels.items()],
        "layer long, node long, label double",
    )
    edges_df = spark.createDataFrame(
        [(*edge, (10.0, 10 + edge[0] / 10)) for edge in edges],
        f"source long, target long, length double, {POINT_SCHEMA}",
    )
    actual = propagation.propagate_labels(edges_df, materialise(labels_df, "labels"))

    for _ in range(62):
        for layer in (0, 40):
            for source, target, length in edges:
                if (layer, source) in min_labels:
                    min_labels[layer, target] = min(
                        min_labels.get((layer, target), math.inf),
                        min_labels[layer, source] + length,
                    )
    assert_same_rows(rows(actual), [(*key, label) for key, label in min_labels.items()])
