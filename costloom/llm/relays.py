"""Multi-hop shuffle that routes packed entries from blocks to hash bins and returns their ids.

The numbers of blocks and bins both grow with the corpus. In an all-to-all shuffle, the row count would grow
quadratically until each row held a single entry, so each sender is limited to `fan_out` rows. If there are more bins
than that, senders write to relays, each serving a range of bins for a subset of senders. A relay holds as much data as
a bin. It aggregates duplicate entries, forwards them like a block, and later splits the responses among its senders.
"""

from collections.abc import Callable, Mapping
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from costloom.llm.packed import pack, unpack
from costloom.llm.texts import sizes_to_offsets

FAN_OUT = 1024

RESPONSE_SCHEMA = "bin long, block long, ids binary"


class MergedEntries(NamedTuple):
    """Deduplicated entries of a group of rows: their 32-bit `hashes` and per-column functions that pack a selection.

    `sizes` is the entry count of each input row, and `slots` maps each input entry to its deduplicated index.
    """

    hashes: np.ndarray
    packers: Mapping[str, Callable[[np.ndarray], bytes]]
    slots: np.ndarray
    sizes: list[int]


MergeFn = Callable[[pa.Table], MergedEntries]


class ShufflePlan:
    """Routing plan for `n_bins` bins (at least `min_bins`). Each hop splits a hash range into `branches` subranges."""

    def __init__(self, min_bins: int, fan_out: int = FAN_OUT):
        if fan_out < 2:
            raise ValueError("A sender must be able to write at least two rows")
        self.n_hops = next(hops for hops in count(1) if fan_out**hops >= min_bins)
        self.branches = next(
            branches for branches in count(1) if branches**self.n_hops >= min_bins
        )
        self.n_bins = self.branches**self.n_hops

    def carry(
        self, requests: DataFrame, merge: MergeFn
    ) -> tuple[GroupedData, Callable[[DataFrame], DataFrame]]:
        """Route first-hop `requests` and return them grouped by final bin, with a function that routes responses back.

        A request holds its sender in `block` and its hash range in `bin`. Its response has both columns plus `ids`.
        """
        stages = []
        for hop in range(1, self.n_hops):
            relays_per_range = self.branches ** (self.n_hops - hop)
            relay = F.col("bin") * relays_per_range + F.pmod(
                F.xxhash64("block"), F.lit(relays_per_range)
            )
            stages.append(requests.withColumn("relay", relay).groupBy("relay"))
            requests = stages[-1].applyInArrow(
                _make_forwarder(merge, self.branches ** (hop + 1)), requests.schema
            )

        def route_responses(responses: DataFrame) -> DataFrame:
            for relays in reversed(stages):
                responses = relays.cogroup(responses.groupBy("block")).applyInArrow(
                    _make_response_splitter(merge), RESPONSE_SCHEMA
                )
            return responses

        return requests.groupBy("bin"), route_responses


def pack_rows_by_bin(
    block: int, bins: np.ndarray, **packers: Callable[[slice], bytes]
) -> pa.RecordBatch:
    """Build one row per run of equal `bins`, with a binary column from each packer."""
    run_starts = np.flatnonzero(np.diff(bins, prepend=-1))
    runs = [slice(start, stop) for start, stop in pairwise([*run_starts, len(bins)])]
    packed = {
        name: pa.array(list(map(packer, runs)), pa.binary())
        for name, packer in packers.items()
    }
    return pa.record_batch(
        {"bin": bins[run_starts], "block": np.full(len(run_starts), block), **packed}
    )


def pack_responses(ids: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.array(
        [pack(ids[start:stop]) for start, stop in pairwise(sizes_to_offsets(sizes))],
        pa.binary(),
    )


def unpack_response_ids(responses: pa.Table) -> np.ndarray:
    """Return the ids for all of one sender's entries, in the order they were sent."""
    return np.concatenate(
        [
            np.zeros(0, np.int64),
            *map(unpack, responses.sort_by("bin")["ids"].to_pylist()),
        ]
    )


def _make_forwarder(merge: MergeFn, n_ranges: int) -> Callable[[pa.Table], pa.Table]:
    def forward_requests(requests: pa.Table) -> pa.Table:
        merged, order = _merge_in_send_order(requests, merge)
        packers = {
            name: lambda run, packer=packer: packer(order[run])
            for name, packer in merged.packers.items()
        }
        return pa.table(
            pack_rows_by_bin(
                requests["relay"][0].as_py(),
                merged.hashes[order] * n_ranges >> 32,
                **packers
            )
        )

    return forward_requests


def _make_response_splitter(merge: MergeFn) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def split_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        merged, order = _merge_in_send_order(requests, merge)
        ids = np.empty(len(order), np.int64)
        ids[order] = unpack_response_ids(responses)
        senders = requests.select(["bin", "block"]).sort_by("block")
        return senders.append_column(
            "ids", pack_responses(ids[merged.slots], merged.sizes)
        )

    return split_responses


def _merge_in_send_order(
    requests: pa.Table, merge: MergeFn
) -> tuple[MergedEntries, np.ndarray]:
    """Merge and order entries independently of row order, so retries and the response path get the same result."""
    merged = merge(requests.sort_by("block"))
    return merged, np.argsort(merged.hashes, kind="stable")
