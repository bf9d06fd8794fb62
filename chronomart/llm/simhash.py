"""Near-duplicate text detection using SimHash and an exact, tiled Hamming distance search.

Fingerprints are deduplicated, then partitioned into tiles by popcount. The Hamming distance between two fingerprints
is at least the difference in their popcounts, so tile pairs whose popcounts differ by more than the radius are
pruned. Each remaining pair is one unit of work: it is compared with XOR and popcount in numpy, and only a spanning
forest of the matches is emitted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from chronomart.llm.groups import UnionFind, assign_components
from chronomart.llm.texts import per_text, temp_column_name, words
from chronomart.operators.joins import lookup_join
from chronomart.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64

# Batch sizes for unpacking hashes and comparing pairs, small enough to fit in the CPU cache.
HASHES_AT_ONCE, PAIRS_AT_ONCE = 1 << 12, 1 << 16


@dataclass(frozen=True)
class SimHash:
    """Configuration for fingerprinting and comparing texts.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        radius: Maximum Hamming distance at which two fingerprints match.
        seed: Seed for hashing shingles with XXH64.
        tile_size: Upper bound on the average number of fingerprints per tile.
        field_size: Upper bound on the average number of fingerprints per bucket (`field`). Tiles are paired only
            within a bucket, which avoids quadratic work; see `field_masks`. Neither size affects the result.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    tile_size: int = 1 << 13
    field_size: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_size, self.field_size) < 1
            or not 0 <= self.radius < FINGERPRINT_BITS
        ):
            raise ValueError(
                f"sizes must be positive, and the radius from 0 to {FINGERPRINT_BITS - 1}"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the strict bitwise majority of the shingle hashes as a signed integer, or 0 if there are no words."""
        shifted = (
            islice(copy, skip, None)
            for skip, copy in enumerate(tee(words(text.lower()), self.shingle_words))
        )
        shingles = map(b" ".join, zip(*list(shifted), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8")
        if not len(hashes) and (full_text := b" ".join(words(text.lower()))):
            hashes = np.array([xxh64_intdigest(full_text, self.seed)], "<u8")
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), HASHES_AT_ONCE):
            bits = np.unpackbits(hashes[start : start + HASHES_AT_ONCE].view(np.uint8))
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])

    def field_masks(self, num_fingerprints: int) -> list[int]:
        """Return bit masks for bucketing, such that any two matching fingerprints are equal under at least one.

        When split into `radius` + k blocks of bits, matching fingerprints share at least k blocks. This uses the
        smallest k that makes the buckets small enough. For up to `field_size` fingerprints k is 0, which gives one
        zero mask and a single bucket.
        """
        for k in count():
            blocks = np.array_split(
                np.uint64(1) << np.arange(FINGERPRINT_BITS, dtype=np.uint64),
                max(self.radius + k, 1),
            )
            if (
                num_fingerprints
                <= self.field_size * 2 ** (FINGERPRINT_BITS * k / len(blocks))
                or len(blocks) == FINGERPRINT_BITS
            ):
                break
        masks = [
            sum(int(block.sum()) for block in subset)
            for subset in combinations(blocks, k)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def group_near_duplicates(
    docs: DataFrame,
    config: SimHash | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, bigint `fingerprint` and `component_id` (the minimum id in its connected component).

    Words are split on ASCII whitespace, and only A to Z are lowercased. Null or blank text has fingerprint 0 and is
    matched like any other. Duplicate rows are preserved. Rows with null ids are also matched, but `component_id` is
    null only if every id in the group is null. Other columns are ignored.
    """
    grouped = _with_components(docs, config or SimHash(), id_column, text_column)
    return grouped.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHash | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate each `group_near_duplicates` group to exactly one row with the minimum id, keeping all columns.

    Ties are broken deterministically by the text hash, then by the full row hash. Texts are shuffled once. They are
    sorted only when rows share both id and text, so that those rows can be deduplicated before the shuffle.
    """
    grouped = materialize(
        _with_components(docs, config or SimHash(), id_column, text_column).select(
            "root", "id", "identity"
        )
    )
    members, metrics = materialize_with_metrics(
        _get_duplicate_members(grouped), repeated=count_if(col("count") > 1)
    )
    join_key = temp_column_name()
    keyed = docs.withColumn(join_key, _identity(id_column, text_column))
    if metrics["repeated"]:
        keyed = _deduplicate_by_key(keyed, join_key)
    # The duplicates grow with the corpus, so use a shuffle hash join: each task holds one partition and streams texts.
    duplicates = (
        members.filter(~col("is_first"))
        .select(col("identity").alias(join_key))
        .hint("shuffle_hash")
    )
    return keyed.join(duplicates, join_key, "left_anti").drop(join_key)


def link_fingerprints(
    nodes: DataFrame, num_fingerprints: int, config: SimHash
) -> DataFrame:
    """Return edges (`node`, `other`) that give the same connected components as all pairs within the radius.

    `nodes` must contain the `num_fingerprints` distinct fingerprints in its `node` column.
    """
    masks = lit(config.field_masks(num_fingerprints)).cast("array<bigint>")
    node_masks = nodes.select("node", explode(masks).alias("mask"))
    bucket_key = xxhash64("mask", col("node").bitwiseAND(col("mask")))
    bucketed = node_masks.select(
        "node", bucket_key.alias("field"), bit_count("node").alias("ones")
    )
    tile_counts = bucketed.groupBy("field", "ones").agg(
        ceil(F.count("*") / config.tile_size).alias("parts")
    )
    tile_key = struct(
        "field", "ones", pmod(xxhash64("node"), col("parts")).alias("part")
    )
    with_tile_counts = lookup_join(bucketed, tile_counts, ["field", "ones"], "inner")
    tiles = materialize(
        with_tile_counts.groupBy(tile_key.alias("tile")).agg(
            collect_list("node").alias("nodes")
        )
    )

    within_radius = sequence("tile.ones", col("tile.ones") + config.radius)
    lower = tiles.select(
        col("tile").alias("left"), "tile.field", explode(within_radius).alias("ones")
    )
    upper = tiles.select(col("tile").alias("right"), "tile.field", "tile.ones")
    pairs = (
        lower.join(upper, ["field", "ones"])
        .filter(col("left") <= col("right"))
        .select("left", "right")
    )
    pair_nodes = pairs.join(tiles.toDF("left", "left_nodes"), "left").join(
        tiles.toDF("right", "right_nodes"), "right"
    )
    # Tile pairs are small but CPU-intensive, so set the partition count explicitly instead of leaving it to AQE.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = pair_nodes.repartition(num_partitions, "left", "right").select(
        "left_nodes", "right_nodes", expr("left = right")
    )
    return candidates.mapInArrow(
        partial(_link_tiles, config.radius), "node bigint, other bigint"
    )


def _identity(id_column: str, text_column: str) -> Column:
    """Build a row key from the id and text hashes, to distinguish rows with null or duplicate ids."""
    return concat_ws("/", F.hex(xxhash64(id_column)), F.hex(xxhash64(text_column)))


def _with_components(
    docs: DataFrame, config: SimHash, id_column: str, text_column: str
) -> DataFrame:
    fingerprint = per_text(config.fingerprint, "bigint", text_column)
    fingerprinted = docs.select(
        id_column, _identity(id_column, text_column), fingerprint
    )
    df = materialize(fingerprinted.toDF("id", "identity", "node"))
    nodes, metrics = materialize_with_metrics(
        df.groupBy("node").agg(F.min("id").alias("least_id")), nodes=F.count("*")
    )
    return lookup_join(
        df,
        assign_components(nodes, link_fingerprints(nodes, metrics["nodes"], config)),
        ["node"],
    )


def _get_duplicate_members(grouped: DataFrame) -> DataFrame:
    """Return each `identity` in a multi-row group, with its row `count` and whether it ranks first (`is_first`)."""
    sort_key = struct(isnull("id"), "id", "identity")
    groups = grouped.groupBy("root").agg(
        F.min(sort_key)["identity"].alias("first"), F.count("*").alias("members")
    )
    members = lookup_join(grouped, groups.filter(col("members") > 1), ["root"], "inner")
    return members.groupBy(
        "identity", (col("identity") == col("first")).alias("is_first")
    ).count()


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the smallest hash for each key. Each task deduplicates locally before the shuffle."""
    rank_col = temp_column_name()
    hashed = df.withColumn(rank_col, xxhash64(struct("*").cast("string")))
    ranked = hashed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(rank_col))
    )
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left, right, same_tile in zip(*batch.columns, strict=True):
            edges.append(
                _spanning_links(
                    left.values.to_numpy(),
                    right.values.to_numpy(),
                    same_tile.as_py(),
                    radius,
                )
            )
        yield pa.record_batch(
            list(np.concatenate(edges, axis=1)), names=["node", "other"]
        )


def _spanning_links(
    left: np.ndarray, right: np.ndarray, same_tile: bool, radius: int
) -> np.ndarray:
    """Return a spanning forest of the matches between two tiles. A self-comparison scans the upper triangle."""
    nodes = left if same_tile else np.concatenate([left, right])
    bits = nodes.view(np.uint64)
    forest = UnionFind(len(nodes))
    batch_size = max(1, PAIRS_AT_ONCE // len(right))
    for start in range(0, len(left), batch_size):
        right_start = start + 1 if same_tile else len(left)
        distances = np.bitwise_count(
            bits[start : min(start + batch_size, len(left)), None] ^ bits[right_start:]
        )
        if distances.min(initial=FINGERPRINT_BITS) <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            forest.link(rows + start, columns + right_start)
    return nodes[np.stack(forest.edges())]
