"""Tests for the generic operators, checked against brute-force implementations."""

import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from costloom.operators import graph
from costloom.operators.graph import connected_components, shortest_hops
from costloom.operators.lookup import Lookup
from costloom.operators.runs import build_validity_intervals
from costloom.operators.spelling import build_one_edit_edges, match_within_two_edits
from costloom.reports.lines import with_hash_keys
from tests.support import get_executed_plan, rows_of, override_settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(6000).select(F.col("id").alias("line_id"), key.alias("key"))


def make_squares_df(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * F.col("id")).alias("square")
    )


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    joined_df = Lookup(make_squares_df(spark), ["key"]).attach(skewed)
    assert "BroadcastHashJoin" in get_executed_plan(
        joined_df
    ) and "hashpartitioning" not in get_executed_plan(joined_df)


def test_large_lookup_matches_left_join_without_partition_skew(
    spark, skewed, without_broadcast
):
    joined_df = Lookup(make_squares_df(spark), ["key"]).attach(skewed)
    assert rows_of(joined_df) == rows_of(
        skewed.join(make_squares_df(spark), "key", "left"), *joined_df.columns
    )
    with override_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"},
    ):
        joined_df = Lookup(make_squares_df(spark), ["key"]).attach(skewed)
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("square"))
            .collect()
        )
    assert max(size for _, size, _ in partition_sizes) < 6000 / 6


def test_large_lookup_leaves_rows_failing_condition_unmatched(
    spark, skewed, without_broadcast
):
    joined_df = Lookup(make_squares_df(spark), ["key"]).attach(
        skewed, only=F.col("key") == 3
    )
    assert rows_of(joined_df.groupBy("square").count()) == [(None, 5996), (9, 4)]


def find_connected_components(edges):
    """Return the connected components with two or more nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {component for component in component_by_node.values() if len(component) > 1}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, 1001 + n) for n in range(100)]
        + [(5000, 5000)]
    )
    edges += [
        (2000 + rng.randrange(200), 2000 + rng.randrange(200)) for _ in range(120)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_shortest_hops_matches_breadth_first_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(85)]
    long_chain = [(0, 100), *((n, n + 1) for n in range(100, 400)), (400, 7)]
    # This path into the chain has fewer hops but takes more iterations because its edges are bidirectional.
    shortcut = [
        (130, 500),
        (500, 501),
        (501, 500),
        (501, 502),
        (502, 501),
        (502, 503),
        (503, 502),
        (503, 160),
    ]
    unreachable_cycle = [(600, 601), (601, 602), (602, 600), (602, 3)]
    edges += long_chain + shortcut + unreachable_cycle
    expected = frontier = {node: (0, node) for node in (0, 1, 2, 999)}
    while frontier:
        candidates = sorted(
            ((frontier[a][0] + 1, frontier[a][1]), b) for a, b in edges if a in frontier
        )
        frontier = {
            node: path for path, node in reversed(candidates) if node not in expected
        }
        expected = expected | frontier
    origins_df = spark.createDataFrame([(0,), (1,), (2,), (999,)], "node int")
    hops_df = shortest_hops(
        spark.createDataFrame(edges, "source int, target int"), origins_df
    )
    assert rows_of(hops_df, "node", "hops", "origin") == sorted(
        (node, *path) for node, path in expected.items()
    )


def test_long_bidirectional_chain_converges_in_under_50_iterations(spark, monkeypatch):
    iterations = []
    original_best_paths = graph._best_paths
    monkeypatch.setattr(
        graph,
        "_best_paths",
        lambda paths: iterations.append(1) or original_best_paths(paths),
    )
    edges = [edge for n in range(999) for edge in ((n, n + 1), (n + 1, n))]
    edges_df = spark.createDataFrame(edges, "source int, target int")
    hops_df = shortest_hops(edges_df, spark.createDataFrame([(0,)], "node int"))
    assert rows_of(hops_df, "node", "hops") == [(n, n) for n in range(1000)]
    assert len(iterations) < 50


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def generate_misspellings(seed, lengths):
    """Generate variants within three edits of one random word per length."""
    word_rng = random.Random(0)
    edit_rng = random.Random(seed)
    names = set()
    for length in lengths:
        word = "".join(word_rng.choices("abc果🌲", k=length))
        for n_edits in (0, 1, 1, 1, 2, 2, 2, 3):
            name = word
            for _ in range(n_edits):
                pos = edit_rng.randint(0, len(name))
                name = (
                    name[:pos]
                    + edit_rng.choice(["", "a", "🌲"])
                    + name[pos + edit_rng.randint(0, 1) :]
                )
            names.add(name)
    return [(name,) for name in names]


def test_matches_all_names_within_two_edits_across_lengths(spark):
    names, known_names = (
        generate_misspellings(seed, [0, 1, 3, 9, 39, 40, 41, 43, 70]) for seed in (1, 2)
    )
    known_names_df = spark.createDataFrame(known_names, "known_name string")
    matches_df = match_within_two_edits(
        spark.createDataFrame(names, "name string"), known_names_df
    )
    pairs = [
        (a, b, edit_distance(a, b))
        for (a,) in names
        for (b,) in known_names
        if abs(len(a) - len(b)) <= 2
    ]
    assert rows_of(matches_df) == sorted(pair for pair in pairs if pair[2] <= 2)


def test_one_edit_edges_yield_same_components_as_pairwise_comparison(spark):
    names = generate_misspellings(1, [5, 6, 7, 12, 63, 64, 65])
    eligible_names = [name for (name,) in names if len(name) >= 6]
    pairs = [
        (a, b)
        for a in eligible_names
        for b in eligible_names
        if a < b and edit_distance(a, b) == 1
    ]
    assert find_connected_components(
        build_one_edit_edges(spark.createDataFrame(names, "name string"), 6).collect()
    ) == find_connected_components(pairs)


def test_validity_intervals_span_chunk_boundaries(spark):
    rng = random.Random(5)
    rows, expected = [], []
    for key in range(20):
        times = [
            datetime(1969, 12, 1) + timedelta(hours=hour)
            for hour in sorted(rng.sample(range(2000), 1 + 3 * key))
        ]
        observations = [(time, rng.choice("aaaab")) for time in times]
        starts = [
            next(run)
            for _, run in groupby(observations, lambda observation: observation[1])
        ]
        ends = [time for time, _ in starts[1:]] + [None]
        rows += [(key, *observation) for observation in observations]
        expected += [
            (key, n + 1, value, time, ends[n]) for n, (time, value) in enumerate(starts)
        ]
    observations_df = spark.createDataFrame(
        rows, "key int, time timestamp_ntz, value string"
    )
    assert (
        rows_of(build_validity_intervals(observations_df, "key", "time", "value"))
        == expected
    )


def test_adds_hash_keys_and_flags_collisions(spark):
    ids = [*map(str, range(60)), "7", None, "nan", " 7", "果"]
    hashes = {
        text: hashlib.sha512(text.encode()).hexdigest()[:2] for text in ids if text
    }
    hash_counts = Counter(hashes.values())
    expected = [
        (n, text, hashes[text or "nan"], hash_counts[hashes[text or "nan"]] > 1)
        for n, text in enumerate(ids)
    ]
    bill_df = spark.createDataFrame(
        list(enumerate(ids)), "line_id long, record_id string"
    )
    assert rows_of(with_hash_keys(bill_df, digits=2)) == expected
    assert {has_collision for *_, has_collision in expected} == {True, False}
