"""Placing rows in shards through a weighted hash tree, written with built-in functions only.

Shards stand in racks, and racks in regions. A key descends the tree: at each level every child draws an
exponential waiting time from a hash of the key and its own number, divided by its weight, and the earliest
child is entered (the "straw" draw of Weil et al., "CRUSH", 2006). A draw depends on no other child, so a key
moves only into or out of a subtree whose weight has changed.

Shards fill the racks in order, which leaves vacant places in the last region. These still draw, as the shards
that will one day stand there. A subtree in which a vacant place comes first is late by the time until its first
real shard. As waiting times have no memory, every shard still gets exactly its weight's share, and a new shard
takes keys only into itself.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costloom.llm.arrays import let
from costloom.operators.lookup import Lookup
from costloom.settings import shuffle_partitions

_REGION, _RACK, _SHARD = range(3)
_NEW_SHARD_WEIGHT = 1.0
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class ShardTree:
    """Shard `i` has `weights[i]`. Racks and regions weigh as much as the places in them."""

    weights: Sequence[float]
    shards_per_rack: int = 4
    racks_per_region: int = 3

    def __post_init__(self) -> None:
        if not self.weights or min(self.weights) <= 0:
            raise ValueError("A tree needs at least one shard, and weights above zero")

    @classmethod
    def even(cls, n_shards: int, **shape: int) -> "ShardTree":
        return cls((_NEW_SHARD_WEIGHT,) * n_shards, **shape)

    def grown(self) -> "ShardTree":
        """The tree with one more shard, of weight 1."""
        return replace(self, weights=(*self.weights, _NEW_SHARD_WEIGHT))

    def shard_of(self, key: Column | str) -> Column:
        """The key's shard. Keys count by their text, so 7 and "7" go together, and so do all nulls."""
        return let(
            F.xxhash64(F.concat(key).cast("string")),
            lambda seed: _TreeDescent(self, seed).shard(),
        )


class _TreeDescent:
    """The draws of one key. Nodes are numbered from 0 across each level."""

    def __init__(self, tree: ShardTree, seed: Column):
        self.seed = seed
        n_shards = len(tree.weights)
        per_region = tree.shards_per_rack * tree.racks_per_region
        places = np.pad(
            np.array(tree.weights, float),
            (0, -n_shards % per_region),
            constant_values=_NEW_SHARD_WEIGHT,
        )
        spans = per_region, tree.shards_per_rack, 1
        self.weights = [F.lit(places.reshape(-1, span).sum(axis=1)) for span in spans]
        self.last_used = [(n_shards - 1) // span for span in spans]
        self.siblings = (
            len(places) // per_region,
            tree.racks_per_region,
            tree.shards_per_rack,
        )

    def shard(self) -> Column:
        region = self._earliest(_REGION, F.lit(0))["node"]
        rack = let(region, lambda parent: self._earliest(_RACK, parent)["node"])
        return let(rack, lambda parent: self._earliest(_SHARD, parent)["node"])

    def _children(self, level: int, parent: Column) -> Column:
        return F.sequence(
            parent * self.siblings[level], (parent + 1) * self.siblings[level] - 1
        )

    def _draw(self, level: int, node: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(self.seed, F.lit(level), node), 11) + 1
        ) / 2**53
        return -F.log(uniform) / F.get(self.weights[level], node)

    def _earliest(self, level: int, parent: Column) -> Column:
        """The `time` and `node` of the child in which the key first reaches a real shard."""
        last = self.last_used[level]

        def arrival(node: Column) -> Column:
            time = self._draw(level, node) + F.when(
                node == last, self._lateness(level)
            ).otherwise(0)
            return F.struct(time.alias("time"), node.alias("node"))

        return F.array_min(
            F.transform(
                F.filter(self._children(level, parent), lambda node: node <= last),
                arrival,
            )
        )

    def _lateness(self, level: int) -> Column:
        """How long vacant places hold the key up in the last used node of a level. Zero if that is full."""
        if level == _SHARD:
            return F.lit(0.0)
        node = F.lit(self.last_used[level])
        draws = F.transform(
            self._children(level + 1, node), lambda child: self._draw(level + 1, child)
        )
        return self._earliest(level + 1, node)["time"] - F.array_min(draws)


def assign_shards(
    rows: DataFrame, tree: ShardTree, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add or replace `shard`, and `slot`: the row's place in its shard, gapless from 0. All else is kept.

    Slots follow a hash of the key and the `ties` columns, which is a shuffled order that does not depend on
    partitioning. Rows with null or repeated keys each get a slot of their own; name `ties` to order and spread
    them. No task numbers a whole shard: it is cut into ranges of the hash, which are counted and offset.
    """
    blocks = math.ceil(
        _BLOCKS_PER_TASK * shuffle_partitions(rows.sparkSession) / len(tree.weights)
    )
    order = F.xxhash64(key, *ties)
    placed = rows.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        F.struct(order, key, *ties).alias("order"),
        tree.shard_of(key).alias("shard"),
        F.shiftright(order, 64 - blocks.bit_length()).alias("block"),
    )
    counts = placed.groupBy("shard", "block").count()
    ahead = F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col(
        "count"
    )
    offsets = Lookup(
        counts.select("shard", "block", ahead.alias("offset")), ["shard", "block"]
    )
    slot = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("shard", "block").orderBy("order"))
        - 1
    )
    return offsets.attach(placed, spread_by="order").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows with a shard and slot to a new folder, as `shard=S/part=P/`, each part one file in slot order.

    If the rows have a `part` column of their own, it is kept, and the folders' name gets underscores appended.
    """
    part = "part"
    taken = {name.lower() for name in assigned.columns}
    while part in taken:
        part += "_"
    parts = assigned.withColumn(part, F.floor(F.col("slot") / rows_per_file))
    in_order = parts.repartition("shard", part).sortWithinPartitions(
        "shard", part, "slot"
    )
    in_order.write.partitionBy("shard", part).parquet(path)
