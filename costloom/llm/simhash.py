"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002) and exact tiled comparison.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. They are then grouped into tiles of
equal popcount. Hamming distances between two tiles are computed with XOR and popcount. Tile pairs whose popcounts
differ by more than the radius are skipped, since they cannot contain a match.

That alone would still be quadratic, so tiles are built within buckets. If the 64 bits are split into blocks, two
matching fingerprints differ in at most `radius` blocks. A bucket is defined by a choice of the remaining blocks and
the value of their bits (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Fingerprints
within the radius always share a bucket, so there are no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize, materialize_with_metrics
from costloom.llm.rows import document_key, wrap_with_key
from costloom.llm.texts import map_texts
from costloom.operators.graph import connected_components
from costloom.operators.lookup import Lookup
from costloom.settings import shuffle_partitions

SHINGLE_WORDS = 3
RADIUS = 3

_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a text as a signed long.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates. Text shorter than one shingle is treated as a single shingle.
    Text that is null or has no words hashes to 0.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(data, shingle_words)
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, hash_texts, "long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return `doc_id`, the hex `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `radius` are connected, and each connected component is labelled with its
    smallest id. Null and empty texts are matched like any other. Rows with a null id still connect other rows, and
    `component_id` is null only if no member has an id. Duplicate rows are preserved; other columns are ignored.
    """
    fingerprints, canonical_keys = _cluster_fingerprints(docs, shingle_words, radius)
    return canonical_keys.attach(fingerprints, spread_by="key").select(
        "key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.coalesce("leader", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns.

    Null ids sort last, and ties are broken by text hash, then row hash. Identical rows are deduplicated.
    """
    fingerprints, canonical_keys = _cluster_fingerprints(docs, shingle_words, radius)
    clustered = canonical_keys.attach(fingerprints, spread_by="key").where(
        F.isnotnull("leader")
    )
    key_counts = clustered.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = Lookup(
        key_counts.where(~F.col("leads") | (F.col("count") > 1)).drop("count"), ["key"]
    )
    flagged = duplicate_keys.attach(wrap_with_key(docs), spread_by="key")
    deduplicated = flagged.where(F.isnull("leads")).select("row")
    if not duplicate_keys.table.where("leads").isEmpty():
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row")))
        deduplicated = deduplicated.union(
            flagged.where("leads").groupBy("key").agg(canonical_row).drop("key")
        )
    return deduplicated.select("row.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, Lookup]:
    """Return each row's `key` and `fingerprint`, and a lookup of canonical keys (`leader`) for multi-row groups."""
    fingerprints = docs.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    stats = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("line_count")
    )
    stats, n_distinct = materialize_with_metrics(stats, F.count("*"))
    components = connected_components(
        find_near_duplicate_edges(stats.select("fingerprint"), n_distinct, radius)
    )
    members = materialize(
        stats.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    min_keys = Lookup(
        members.groupBy("component").agg(F.min("first").alias("leader")), ["component"]
    )
    near_matches = min_keys.attach(members, spread_by="fingerprint").select(
        "fingerprint", "leader"
    )
    exact_matches = stats.where(F.col("line_count") > 1).select(
        "fingerprint", F.col("first").alias("leader")
    )
    canonical_keys = (
        near_matches.union(exact_matches)
        .groupBy("fingerprint")
        .agg(F.min("leader").alias("leader"))
    )
    return fingerprints, Lookup(canonical_keys, ["fingerprint"], stats)


def find_near_duplicate_edges(
    df: DataFrame,
    n_fingerprints: int,
    radius: int = RADIUS,
    bucket_rows: int = 2048,
    tile_rows: int = 512,
) -> DataFrame:
    """Return `source`, `target` edges that give the same connected components as all pairs within `radius`.

    `df` holds distinct `fingerprint` values. Their count and the average bucket and tile sizes only affect performance.
    """
    n_buckets = max(1, math.ceil(n_fingerprints / bucket_rows))
    buckets = [
        table * n_buckets
        + F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(n_buckets))
        for table, mask in enumerate(_block_masks(n_buckets, radius))
    ]
    bucketed = df.withColumn("bits", F.bit_count("fingerprint")).withColumn(
        "bucket", F.explode(F.array(*buckets))
    )

    # Split skewed buckets into more tiles, so each tile pair can run in a separate task.
    max_counts = (
        bucketed.groupBy("bucket", "bits")
        .count()
        .groupBy("bucket")
        .agg(F.max("count").alias("count"))
    )
    skewed = max_counts.select(
        "bucket", F.ceil(F.col("count") / tile_rows).alias("slices")
    ).where(F.col("slices") > 1)
    salted = (
        Lookup(skewed, ["bucket"])
        .attach(bucketed, spread_by="fingerprint")
        .fillna({"slices": 1})
    )
    salted = salted.withColumn("slice", F.pmod(F.hash("fingerprint"), "slices"))
    tiles = materialize(
        salted.groupBy("bucket", "bits", "slice", "slices").agg(
            F.collect_list("fingerprint").alias("tile")
        )
    )

    replicas = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    replicas = replicas.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.lit(radius)))
    )
    join_keys = ["bucket", "low_bits", "gap", "low_slice", "high_slice"]
    low = replicas.select("bucket", "bits", "gap", "slice", "other", "tile").toDF(
        *join_keys, "low"
    )
    high = replicas.select(
        "bucket", F.col("bits") - F.col("gap"), "gap", "other", "slice", "tile"
    ).toDF(*join_keys, "high")
    is_ordered_pair = (F.col("gap") > 0) | (F.col("low_slice") <= F.col("high_slice"))
    n_partitions = shuffle_partitions(df.sparkSession)
    low, high = (
        side.where(is_ordered_pair).repartition(n_partitions, *join_keys)
        for side in (low, high)
    )
    compare = partial(_compare_tiles, radius=radius)
    return (
        low.join(high, join_keys)
        .select("low", "high")
        .mapInArrow(compare, "source long, target long")
    )


def _block_masks(n_buckets: int, radius: int) -> list[int]:
    """Build masks wide enough for `n_buckets`, such that fingerprints within `radius` agree under at least one."""
    min_bits = min(math.log2(n_buckets) + 2, 64 - radius)
    n_blocks = next(
        n for n in range(radius + 1, 65) if 64 * (n - radius) / n >= min_bits
    )
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    return (
        np.array(
            [sum(combo) for combo in combinations(blocks, n_blocks - radius)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each tile pair's matches, so a dense group produces no more edges than nodes."""
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for low_tile, high_tile in zip(batch["low"], batch["high"]):
            low = low_tile.values.to_numpy()
            high = high_tile.values.to_numpy()
            distances = np.bitwise_count((low[:, None] ^ high).view(np.uint64))
            rows, columns = np.divmod(
                np.flatnonzero((distances <= radius) & (distances > 0)), len(high)
            )
            if len(rows):
                forests.append(_to_star_edges(np.stack([low[rows], high[columns]])))
        yield pa.record_batch(
            list(_to_star_edges(np.hstack(forests))), ["source", "target"]
        )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
