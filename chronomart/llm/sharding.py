"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

Each row is routed from the root to a leaf. At each level, every child gets an exponential waiting time, derived from
a hash of the row's key and the child's name and divided by the child's capacity. The child with the shortest time is
selected (based on Weil et al., "CRUSH", 2006). A child's time is independent of its siblings, so rows move only into
or out of subtrees whose capacity changes.

A shard whose weight is below its capacity rejects a proportional fraction of rows. For each rejected row, another
waiting time is added to that region's total while the other regions' totals stay the same. As a result, changing a
shard's weight within its capacity, or activating a placeholder shard, moves rows only into or out of that shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from chronomart.llm.prefix_sums import with_prefix_sum
from chronomart.llm.texts import temp_column_name, with_struct_fields
from chronomart.sources.scratch import materialize

# The increment and the two multipliers of the SplitMix64 generator.
GAMMA, FIRST_MIX, SECOND_MIX = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

DRAWS_PER_BATCH = 1 << 16


class Shard(NamedTuple):
    """A leaf that receives rows in proportion to `weight`. Any `capacity` above that is headroom for growth."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    capacity: float = 0.0


class ShardTree:
    """The shard hierarchy, stored as arrays indexed by region, rack and position within the rack."""

    def __init__(self, shards: Iterable[Shard]):
        shards = sorted(shards)
        if len({shard.number for shard in shards}) < len(shards):
            raise ValueError("every shard needs a number of its own")
        if (
            not any(shard.weight for shard in shards)
            or min(shard.weight for shard in shards) < 0
        ):
            raise ValueError(
                "at least one shard must have a weight, and none a negative one"
            )
        regions = defaultdict(lambda: defaultdict(list))
        for shard in shards:
            regions[shard.region][shard.rack].append(shard)
        shards_by_index = {
            (region, rack, position): shard
            for region, racks in enumerate(regions.values())
            for rack, rack_shards in enumerate(racks.values())
            for position, shard in enumerate(rack_shards)
        }
        shape = tuple(np.max(list(shards_by_index), axis=0) + 1)
        self._numbers = np.zeros(shape, np.int32)
        self._weights = np.zeros(shape)
        capacities = np.zeros(shape)
        self._salts = [np.zeros(shape[:depth], np.uint64) for depth in (1, 2, 3)]
        for index, shard in shards_by_index.items():
            self._numbers[index], self._weights[index] = shard.number, shard.weight
            capacities[index] = max(shard.weight, shard.capacity)
            names = (shard.region, shard.rack, str(shard.number))
            for depth, salts in enumerate(self._salts, start=1):
                salts[index[:depth]] = xxh64_intdigest(
                    "\0".join(names[:depth]).encode()
                )
        self._capacities = [
            capacities.sum(axis=(1, 2)),
            capacities.sum(axis=2),
            capacities,
        ]

    @classmethod
    def regular(
        cls, n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0.

        The last region is padded with zero-weight placeholders, so adding a shard moves rows only to the new shard.
        """
        per_region = shards_per_rack * racks_per_region
        return cls(
            Shard(
                number,
                f"region{number // per_region}",
                f"rack{number // shards_per_rack}",
                number < n_shards,
                1.0,
            )
            for number in range(n_shards + -n_shards % per_region)
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for a key of any type, treating null as an ordinary key.

        Keys are hashed as strings, so widening an id's type does not change its shard.
        """

        def lookup_shards(hashes: pa.Array) -> pa.Array:
            return pa.array(self.descend(hashes.to_numpy().view(np.uint64)))

        key = col(key) if isinstance(key, str) else key
        return arrow_udf(lookup_shards, "int")(xxhash64(key.cast("string")))

    def descend(self, keys: np.ndarray) -> np.ndarray:
        """Map hashed keys to shard numbers."""
        num_batches = 1 + len(keys) * max(self._numbers.shape) // DRAWS_PER_BATCH
        return np.concatenate(
            [self._descend(batch) for batch in np.array_split(keys, num_batches)]
        )

    def _descend(self, keys: np.ndarray) -> np.ndarray:
        shard_numbers = np.empty(len(keys), np.int32)
        pending = np.arange(len(keys))
        arrival_times = self._waiting_times(keys, ())
        attempts = np.zeros(arrival_times.shape, np.uint64)
        while len(pending):
            region = arrival_times[pending].argmin(axis=1)
            attempts[pending, region] += 1
            seeds = _mix_bits(keys[pending] + attempts[pending, region] * GAMMA)
            rack = self._waiting_times(seeds, (region,)).argmin(axis=1)
            leaf = (
                region,
                rack,
                self._waiting_times(seeds, (region, rack)).argmin(axis=1),
            )
            shard_numbers[pending] = self._numbers[leaf]
            rejected = (
                _hash_to_uniform(seeds, ~self._salts[2][leaf])
                * self._capacities[2][leaf]
                > self._weights[leaf]
            )
            pending = pending[rejected]
            region = region[rejected]
            arrival_times[pending, region] += self._waiting_times(seeds[rejected], ())[
                np.arange(len(region)), region
            ]
        return shard_numbers

    def _waiting_times(
        self, seeds: np.ndarray, parent: tuple[np.ndarray, ...]
    ) -> np.ndarray:
        """Sample an exponential waiting time per row and child of `parent`, using the child's capacity as the rate."""
        samples = -np.log(
            _hash_to_uniform(seeds[:, None], self._salts[len(parent)][parent])
        )
        with np.errstate(divide="ignore"):
            return samples / self._capacities[len(parent)][parent]


def assign_shards(
    df: DataFrame, tree: ShardTree, key_column: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based position within its shard, ordered by key with nulls first.

    The shard depends only on the key, so rows with the same key, including null, get consecutive slots in one shard.
    All rows and columns are preserved, except that existing `shard` and `slot` columns are overwritten. Assigning
    slots shuffles every column, so pass only the columns you need.
    """
    packed = df.select(struct("*"), col(key_column), tree.shard_of(key_column)).toDF(
        "row", "key", "shard"
    )
    # Identical rows can be in any order. Breaking ties by source partition spreads a skewed group across tasks.
    keyed = packed.withColumns(
        {"tie": xxhash64(col("row").cast("string")), "origin": spark_partition_id()}
    )
    temp_col = temp_column_name()
    # Range partitioning reads its input twice, so materialize the rows and their shard assignments first.
    ranked = with_prefix_sum(
        materialize(keyed), "shard", ["key", "tie", "origin"], lit(1), "slot"
    )
    return with_struct_fields(
        ranked.select("row.*", struct("shard", "slot").alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key_column: str = "doc_id"
) -> None:
    """Write the rows as Parquet, partitioned into `shard=<number>` folders. Large shards are split across tasks."""
    sharded = df.withColumn("shard", tree.shard_of(key_column))
    sharded.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")


def _hash_to_uniform(seeds: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash salted seeds to uniform values in the open interval (0, 1)."""
    return ((_mix_bits(seeds ^ salts) >> 12) + 0.5) / 2**52


def _mix_bits(state: np.ndarray) -> np.ndarray:
    state = (state ^ (state >> 30)) * FIRST_MIX
    state = (state ^ (state >> 27)) * SECOND_MIX
    return state ^ (state >> 31)
