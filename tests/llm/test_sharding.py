import math
import re
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import xxhash

from costloom.llm.queries import shard_manifest
from costloom.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.support import read_table_rows
from tests.support import get_executed_plan, rows_of, override_settings

N_KEYS = 40_000
INT = struct.Struct("<i")


def count_shard_moves(spark, before: ShardTree, after: ShardTree) -> Counter:
    pairs = spark.range(N_KEYS).select(
        before.shard_of("id").alias("old"), after.shard_of("id").alias("new")
    )
    return Counter(
        {
            (old, new): count
            for old, new, count in pairs.groupBy("old", "new").count().collect()
        }
    )


def assert_shares_follow_weights(move_counts: Counter, tree: ShardTree) -> None:
    sizes = Counter(new for _, new in move_counts.elements())
    assert set(sizes) == set(range(len(tree.weights)))
    for shard, weight in enumerate(tree.weights):
        expected = N_KEYS * weight / sum(tree.weights)
        assert abs(sizes[shard] - expected) < 4 * expected**0.5


def assert_contiguous_slots(rows: list) -> None:
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


@pytest.mark.parametrize("n_shards", [1, 4, 6, 12, 13, 23, 24, 25, 28])
def test_adding_shard_rebalances_keys_only_to_new_shard(spark, n_shards):
    tree = ShardTree.even(n_shards)
    move_counts = count_shard_moves(spark, tree, tree.grown())
    assert {new for old, new in move_counts if old != new} == {n_shards}
    assert_shares_follow_weights(move_counts, tree.grown())


def test_shifting_weight_within_rack_moves_keys_only_within_that_rack(spark):
    reweighted = ShardTree([1] * 4 + [0.5, 1.5] + [1] * 18)
    move_counts = count_shard_moves(spark, ShardTree.even(24), reweighted)
    assert all(
        {old, new} <= {4, 5, 6, 7} and (old == 4 or new == 5)
        for old, new in move_counts
        if old != new
    )
    assert_shares_follow_weights(move_counts, reweighted)


def test_increasing_shard_weight_moves_keys_only_into_its_region(spark):
    reweighted = ShardTree([1] * 13 + [5] + [1] * 17)
    move_counts = count_shard_moves(spark, ShardTree.even(31), reweighted)
    assert {new // 12 for old, new in move_counts if old != new} == {1}
    assert_shares_follow_weights(move_counts, reweighted)


def test_shard_tree_rejects_empty_or_zero_weights():
    for weights in ([], [1, 0]):
        with pytest.raises(ValueError):
            ShardTree(weights)


def test_slots_are_contiguous_with_null_and_duplicate_keys_and_column_collisions(spark):
    rows = (
        [(None, None)] * 30
        + [(7, "same")] * 30
        + [(n, "" if n % 2 else "x" * 5000) for n in range(200)]
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.selectExpr(
        "*",
        *(
            f"'{name}' AS {name}"
            for name in ("shard", "slot", "row", "block", "offset")
        ),
    )
    sharded = assign_shards(docs, ShardTree.even(5))
    assert sharded.columns == [
        "doc_id",
        "text",
        "row",
        "block",
        "offset",
        "shard",
        "slot",
    ]
    assert rows_of(sharded, "doc_id", "text", "block") == rows_of(
        docs, "doc_id", "text", "block"
    )
    assert_contiguous_slots(sharded.collect())
    assert assign_shards(docs.limit(0), ShardTree.even(5)).collect() == []


def test_slots_are_independent_of_partitioning_and_written_in_order(spark, root):
    sharded = assign_shards(spark.range(500), ShardTree.even(3), "id")
    with override_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert rows_of(
            assign_shards(spark.range(500).repartition(7), ShardTree.even(3), "id")
        ) == rows_of(sharded)
    write_shards(sharded, root, rows_per_file=100)
    for shard, size in sharded.groupBy("shard").count().collect():
        part_files = sorted(Path(root).glob(f"shard={shard}/part=*/*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ] == list(range(size))


def test_write_shards_preserves_existing_part_column(spark, root):
    df = spark.range(20).selectExpr("id", "id + 100 AS Part", "'own' AS part_")
    write_shards(assign_shards(df, ShardTree.even(2), "id"), root)
    assert rows_of(spark.read.parquet(root), *df.columns) == rows_of(df)


def test_shard_manifest_on_sample_documents(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(sample_dir, "documents")
    }
    rows = manifest.collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(manifest))


def reference_shard(key: int, weights: list[float]) -> int:
    """Descend a full tree (3 racks per region, 4 shards per rack), picking the lowest rendezvous score at each level."""

    def rendezvous_score(level: int, node: int, span: int) -> float:
        state = 42
        for data in (
            struct.pack("<Q", xxhash.xxh64_intdigest(b"%d" % key, 42)),
            *map(INT.pack, (level, node)),
        ):
            state = xxhash.xxh64_intdigest(data, state)
        return -math.log(((state >> 11) + 1) / 2**53) / sum(
            weights[node * span : (node + 1) * span]
        )

    node = 0
    for level, (fanout, span) in enumerate([(len(weights) // 12, 12), (3, 4), (4, 1)]):
        node = min(
            range(node * fanout, (node + 1) * fanout),
            key=lambda child: rendezvous_score(level, child, span),
        )
    return node


def test_shard_assignment_matches_reference(spark):
    weights = [1.0 + shard * shard % 7 for shard in range(36)]
    actual = rows_of(spark.range(2000).select("id", ShardTree(weights).shard_of("id")))
    assert actual == [(key, reference_shard(key, weights)) for key in range(2000)]
