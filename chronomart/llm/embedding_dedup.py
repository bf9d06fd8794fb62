"""Find near-duplicate embeddings using E8 lattice LSH for candidates and cosine similarity for verification.

Identical vectors are deduplicated first. In each hash table, a vector is a base vector in its home cell, and a query
vector in both its home cell and the cells it probes. Column names call these roles `host` and `guest` respectively.
Each cell compares its query vectors with its base vectors, and large cells are split into tiles across tasks. Tasks
emit link counts and a spanning forest instead of every matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    exists,
    first,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from chronomart.llm.groups import UnionFind, assign_components
from chronomart.llm.lattice import LatticeHash, rescale_vectors, probes_home_cell
from chronomart.operators.joins import lookup_join
from chronomart.sources.scratch import materialize, materialize_with_metrics

TILE_KEY = ["cell", "dimensions", "guest_part", "host_part"]
ROWS_PER_RESULT = 10_000


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and LSH search parameters.

    Attributes:
        threshold: Minimum cosine similarity for a link. Pairs below it are never linked.
        recall: Probability of finding a pair exactly at the threshold. Determines the number of hash tables.
        probes: Number of neighbouring cells each vector probes per table.
        cell_size: Maximum average number of unrelated vectors per cell. Cells get finer as the input grows.
        tile_size: Number of vectors on each side that a task compares at a time. Does not affect the result.
    """

    threshold: float = 0.9
    recall: float = 0.9999
    probes: int = 2
    cell_size: int = 512
    tile_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")


def group_similar_vectors(
    vectors: DataFrame,
    search: CosineSearch | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near duplicates and return one row per vector with its id, `n_links`, `component_id` and `kept`.

    `n_links` counts the other rows directly linked to it, including exact duplicates. `component_id` is the minimum
    id in its connected component, and `kept` is true when that is the row's own id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Repeated rows count as ordinary duplicates. `component_id` is null only if every
    id in the component is null. Other columns are ignored.
    """
    search = search or CosineSearch()
    selected = vectors.select(
        col(id_column).alias("id"), col(vector_column).alias("vector")
    )
    # xxhash64 skips null elements, so one half of the digest also includes the array size.
    digest = struct(
        xxhash64("vector").alias("low"),
        xxhash64(size("vector"), "vector").alias("high"),
    )
    hashed = selected.withColumn("digest", digest)
    by_digest = hashed.filter(_is_finite_nonzero(col("vector"))).groupBy("digest")
    deduplicated = by_digest.agg(
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("id").alias("least_id"),
    )
    nodes, metrics = materialize_with_metrics(
        deduplicated.withColumn("node", monotonically_increasing_id()), nodes=count("*")
    )

    min_cells = metrics["nodes"] / search.cell_size
    lattice = LatticeHash.tuned(
        search.threshold, search.recall, min_cells, search.probes, search.seed
    )
    compare = partial(_compare_tiles, lattice, search.threshold)
    tiles = _build_tiles(nodes, lattice, search.tile_size)
    edges = materialize(
        tiles.mapInArrow(compare, "node bigint, other bigint, links bigint")
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    with_counts = nodes.drop("vector").join(link_counts, "node", "left")
    with_components = lookup_join(
        hashed.drop("vector"), assign_components(with_counts, edges), ["digest"]
    )
    component_id = coalesce("component_id", "id")
    return with_components.select(
        col("id").alias(id_column),
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        equal_null("id", component_id).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # NaN sorts above infinity, and a null element makes the result null.
    return forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )


def _build_tiles(nodes: DataFrame, lattice: LatticeHash, tile_size: int) -> DataFrame:
    """Assign vectors to tiles, with each tile's rows contiguous. Vectors are joined last so they move only once."""
    vectors = nodes.select("node", "vector")
    entries = materialize(
        vectors.mapInArrow(
            partial(_assign_cells, lattice), "node bigint, cell bigint, home boolean"
        )
    )
    cell_sizes = entries.groupBy("cell").agg(
        count("*").alias("guests"), count_if("home").alias("hosts")
    )
    candidates = lookup_join(
        entries,
        cell_sizes.filter((col("hosts") > 0) & (col("guests") > 1)),
        ["cell"],
        "inner",
    )

    n_query_parts, n_base_parts = (
        ceil(col(role) / tile_size).cast("int") for role in ("guests", "hosts")
    )
    node_query_part, node_base_part = (
        pmod(F.hash("node"), n_parts) for n_parts in (n_query_parts, n_base_parts)
    )

    def build_tile(query_part: Column, base_part: Column) -> Column:
        role_flags = (query_part == node_query_part).alias("is_guest"), (
            col("home") & (base_part == node_base_part)
        ).alias("is_host")
        return struct(
            query_part.alias("guest_part"), base_part.alias("host_part"), *role_flags
        )

    query_tiles = transform(
        sequence(lit(0), n_base_parts - 1),
        lambda part: build_tile(node_query_part, part),
    )
    base_tiles = transform(
        sequence(lit(0), n_query_parts - 1),
        lambda part: build_tile(part, node_base_part),
    )
    base_only_tiles = F.filter(
        base_tiles, lambda tile: tile["is_host"] & ~tile["is_guest"]
    )
    assignments = candidates.select(
        "node", "cell", "home", inline(concat(query_tiles, base_only_tiles))
    )
    with_vectors = assignments.join(
        nodes.select("node", "copies", "vector", size("vector").alias("dimensions")),
        "node",
    )
    return with_vectors.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)


def _assign_cells(
    lattice: LatticeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            sub_batch = batch.filter(pc.equal(lengths, length))
            cells = lattice.cells(
                sub_batch["vector"].flatten().to_numpy().reshape(len(sub_batch), -1)
            )
            nodes = np.repeat(sub_batch["node"].to_numpy(), cells[0].size)
            is_home = np.broadcast_to(np.arange(cells.shape[2]) == 0, cells.shape)
            yield pa.record_batch(
                {"node": nodes, "cell": cells.ravel(), "home": is_home.ravel()}
            )


def _compare_tiles(
    lattice: LatticeHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = [np.empty((3, 0), np.int64)]
    buffered_rows = 0
    for key, chunks in groupby(_iter_tile_chunks(batches), key=itemgetter(0)):
        columns = map(np.concatenate, zip(*map(itemgetter(1), chunks), strict=True))
        if (result := _compare_tile(lattice, threshold, key[0], *columns)) is not None:
            results.append(result)
            buffered_rows += result.shape[1]
        if buffered_rows >= ROWS_PER_RESULT:
            yield pa.record_batch(
                list(np.concatenate(results, axis=1)), names=["node", "other", "links"]
            )
            results, buffered_rows = results[:1], 0
    yield pa.record_batch(
        list(np.concatenate(results, axis=1)), names=["node", "other", "links"]
    )


def _iter_tile_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield each tile's key and columns. A tile that crosses a batch boundary is yielded in several chunks."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in TILE_KEY])
        bounds = [
            0,
            *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1,
            len(batch),
        ]
        column_names = "node", "copies", "home", "is_guest", "is_host"
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in column_names]
        values = batch["vector"].values.to_numpy()
        offsets = batch["vector"].offsets.to_numpy()
        for start, stop in pairwise(bounds):
            vectors = values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
            yield keys[start].tolist(), [
                vectors,
                *(column[start:stop] for column in columns),
            ]


def _compare_tile(
    lattice: LatticeHash,
    threshold: float,
    cell: int,
    vectors: np.ndarray,
    nodes: np.ndarray,
    row_counts: np.ndarray,
    is_home: np.ndarray,
    is_query: np.ndarray,
    is_base: np.ndarray,
) -> np.ndarray | None:
    """Return the node, local component root and link count of each vector with links assigned to this tile."""
    query_idx = np.flatnonzero(is_query)
    base_idx = np.flatnonzero(is_base)
    scaled, norms = rescale_vectors(vectors)
    is_similar = (
        scaled[query_idx]
        @ scaled[base_idx].T
        / np.outer(norms[query_idx], norms[base_idx])
        >= threshold
    )
    # Vectors with the same home cell match in both directions, so keep only one direction.
    rows, columns = np.nonzero(
        is_similar
        & (~is_home[query_idx, None] | (nodes[query_idx, None] < nodes[base_idx]))
    )
    if not len(rows):
        return None
    query_idx, base_idx = _deduplicate_pairs(
        lattice, cell, vectors, nodes, query_idx[rows], base_idx[columns]
    )
    link_counts = np.bincount(
        query_idx, row_counts[base_idx], len(nodes)
    ) + np.bincount(base_idx, row_counts[query_idx], len(nodes))
    forest = UnionFind(len(nodes))
    forest.link(query_idx, base_idx)
    return np.stack([nodes, nodes[forest.root], link_counts.astype(np.int64)])[
        :, link_counts > 0
    ]


def _deduplicate_pairs(
    lattice: LatticeHash,
    cell: int,
    vectors: np.ndarray,
    nodes: np.ndarray,
    query_idx: np.ndarray,
    base_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs assigned to `cell`, so a link found in several cells is counted once.

    A link is assigned to the first hash table in which its vectors collide. If they collide in both directions
    there, the direction with the lower node id as the query is kept.
    """
    is_linked = np.zeros(len(vectors), bool)
    is_linked[query_idx] = is_linked[base_idx] = True
    cells = np.zeros((len(vectors), lattice.tables, lattice.probes + 1), np.int64)
    cells[is_linked] = lattice.cells(vectors[is_linked])
    *earlier_tables, current_table = cells.swapaxes(0, 1)[
        : np.argmax(cells[base_idx[0], :, 0] == cell) + 1
    ]
    for table in earlier_tables:
        no_collision = table[:, 0][query_idx] != table[:, 0][base_idx]
        query_idx = query_idx[no_collision]
        base_idx = base_idx[no_collision]
        no_collision = ~(
            probes_home_cell(table[query_idx], table[base_idx])
            | probes_home_cell(table[base_idx], table[query_idx])
        )
        query_idx = query_idx[no_collision]
        base_idx = base_idx[no_collision]
    is_canonical = (nodes[query_idx] < nodes[base_idx]) | ~probes_home_cell(
        current_table[base_idx], current_table[query_idx]
    )
    return query_idx[is_canonical], base_idx[is_canonical]
