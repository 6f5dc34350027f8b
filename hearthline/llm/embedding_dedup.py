"""Near-duplicate embeddings: an inverted multi-index generates candidate pairs, which are verified by exact cosine.

Every distinct vector is indexed in its nearest cell and probes the neighbouring cells. It skips cells with a higher id
than its own, since their vectors probe its cell, so each pair is compared at most once and can be counted locally.
Tasks emit counts and a spanning forest, never the pairs.

In an oversized cell, the vectors within half the maximum angle of its mean direction form its core. By the triangle
inequality they all link with each other, so a near-duplicate cluster of any size is counted without pairwise comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    format_string,
    hypot,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from hearthline.functions.arrays import let
from hearthline.llm.columns import Arrays, named, map_arrow_partitions
from hearthline.llm.components import label_connected_components, with_component_id
from hearthline.llm.product_grid import ProductGrid, l2_normalize
from hearthline.llm.ragged import Ragged, lengths_to_offsets
from hearthline.llm.tiles import Tiles, compare_in_tiles
from hearthline.operators.dimension import Dimension
from hearthline.sources.scratch import materialize_columnar

_VECTOR_BATCH_SIZE = 256
# Each row holds a partial link count for a node, and one node in the same connected component.
_LINK_RESULT_SCHEMA = "node long, links long, partner long"


def group_by_embedding_similarity(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = 0.95,
    target_recall: float = 0.99,
    sample_size: int = 16_384,
    cell_size: int = 512,
    tile_side: int = 4096,
    seed: int = 42,
) -> DataFrame:
    """Group near-duplicate vectors and return one row per vector: its id, n_links, component_id and kept.

    Vectors link if they are a candidate pair and their double-precision cosine is at least `min_cosine`. Enough cells
    are probed to find `target_recall` of the pairs at exactly that cosine; `estimate_link_recall` measures the actual
    recall. Codebooks are fitted on at most `sample_size` vectors, for cells of about `cell_size`, and every vector is
    indexed. component_id is the smallest id in the connected component, and the vector with that id is kept.

    A vector that is null, empty, zero or has a null or non-finite element has no links, and vectors of different
    dimensions never link. Equal vectors always link, including duplicate rows. A row with a null id has no links and
    no component_id, and is kept. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    rows = _with_vector_digest(embeddings, id_column, vector_column)
    nodes = (
        rows.filter(isnotnull("digest"))
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    )
    nodes = materialize_columnar(
        nodes.withColumn("node", monotonically_increasing_id())
    )

    sample = nodes.select("digest").orderBy("digest").limit(sample_size)
    sample = (
        nodes.join(broadcast(sample), "digest")
        .select("digest", "vector")
        .toArrow()
        .sort_by("digest")
    )
    n_codewords = math.ceil(math.sqrt(max(nodes.count(), 1) / cell_size))
    vectors = _dominant_dimension_vectors(sample["vector"].combine_chunks())
    grid = ProductGrid.fit(vectors, n_codewords, min_cosine, target_recall, seed)

    link_results = materialize_columnar(
        _find_links(_build_index(nodes, grid), min_cosine, tile_side)
    )
    link_counts = link_results.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = materialize_columnar(
        nodes.drop("vector").join(link_counts, "node").filter(col("links") > 1)
    )
    groups = with_component_id(
        linked_nodes, link_results.filter(col("node") != col("partner"))
    )
    component_id = coalesce("component_id", "id")
    return (
        Dimension.of(groups.select("digest", "links", "component_id"), ["digest"])
        .attach_to(materialize_columnar(rows.drop("vector")))
        .select(
            col("id").alias(id_column),
            # Exclude each vector's match with itself.
            zeroifnull(col("links") - 1).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def estimate_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = 0.95,
    max_queries: int = 2_000,
) -> float:
    """Estimate the recall of `group_by_embedding_similarity`, or return 1 if there are no true links.

    At most `max_queries` vectors, sampled by id hash, are compared with all others by brute force. Ids must be unique.
    """
    rows = _with_vector_digest(embeddings, id_column, vector_column).filter(
        isnotnull("digest")
    )
    sample = materialize_columnar(rows.orderBy(xxhash64("id")).limit(max_queries))
    query_batches = [
        vectors
        for _, vectors in _batch_by_dimension(
            sample.toArrow()["vector"].combine_chunks()
        )
    ]

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            for _, vectors in _batch_by_dimension(batch["vector"]):
                same_dimension = [
                    queries
                    for queries in query_batches
                    if queries.shape[1] == vectors.shape[1]
                ]
                yield [
                    [
                        _are_linked(queries, vectors, min_cosine).sum()
                        for queries in same_dimension
                    ]
                ]

    n_matches = (
        map_arrow_partitions(rows.select("vector"), count_matches, "links long")
        .agg(F.sum("links"))
        .first()[0]
        or 0
    )
    true_links = n_matches - sum(map(len, query_batches))
    found_links = groups.select(named(id_column).alias("id"), "n_links").join(
        broadcast(sample.select("id")), "id"
    )
    return (
        found_links.agg(F.sum("n_links")).first()[0] / true_links if true_links else 1.0
    )


def _with_vector_digest(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return (id, vector, digest). Equal vectors share a 128-bit digest, which is null for a row that can't link."""
    vector = col("vector")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = isnotnull("id") & is_finite & exists(vector, lambda value: value != 0)
    digest = format_string(
        "%016x%016x", xxhash64(vector), xxhash64(size(vector), vector)
    )
    rows = embeddings.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    return rows.withColumn("digest", when(is_valid, digest))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack same-dimension vectors as doubles, scaling each by a power of two, which is exact and prevents overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _batch_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) for bounded batches of vectors with the same dimension."""
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for batch_indices in np.array_split(
            indices, math.ceil(len(indices) / _VECTOR_BATCH_SIZE)
        ):
            yield batch_indices, _to_scaled_matrix(vectors.take(batch_indices))


def _dominant_dimension_vectors(sample: pa.Array) -> np.ndarray:
    """Return the L2-normalised vectors that have the sample's most common dimension."""
    if not len(sample):
        return np.ones((1, 1))
    dimensions = sample.value_lengths().to_numpy()
    return l2_normalize(
        _to_scaled_matrix(sample.filter(dimensions == np.bincount(dimensions).argmax()))
    )


def _are_linked(left: np.ndarray, right: np.ndarray, min_cosine: float) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        >= min_cosine
    )


def _build_index(nodes: DataFrame, grid: ProductGrid) -> DataFrame:
    """Emit one indexed (`resident`) entry and several probes per vector. Each non-grid dimension has its own bucket."""

    def traverse_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            for indices, vectors in _batch_by_dimension(batch["vector"]):
                if vectors.shape[1] == grid.dimensions:
                    probe_rows, cells = map(
                        np.concatenate,
                        zip(*grid.traverse(l2_normalize(vectors)), strict=True),
                    )
                else:
                    probe_rows = np.arange(len(indices))
                    cells = np.full(len(indices), -vectors.shape[1])
                nearest_cells = cells[: len(indices)]
                should_probe = cells <= nearest_cells[probe_rows]
                probe_rows = probe_rows[should_probe]
                cells = cells[should_probe]
                probed_cells = Ragged(
                    cells[np.argsort(probe_rows)],
                    lengths_to_offsets(np.bincount(probe_rows)),
                )
                yield nearest_cells, probed_cells.to_lists(), *batch.take(
                    indices
                ).columns

    vector_type = nodes.schema["vector"].dataType.simpleString()
    schema = (
        f"home long, visits array<long>, node long, copies long, vector {vector_type}"
    )
    assigned = materialize_columnar(
        map_arrow_partitions(
            nodes.select("node", "copies", "vector"), traverse_grid, schema
        )
    )
    entries = assigned.select(
        "*", posexplode(concat(array("home"), "visits")).alias("stop", "bucket")
    )
    return entries.selectExpr(
        "bucket",
        "stop = 0 AS resident",
        "bucket = home AS at_home",
        "node",
        "copies",
        "vector",
    )


def _find_links(entries: DataFrame, min_cosine: float, tile_side: int) -> DataFrame:
    """Count links: a probe counts all matching indexed vectors, an indexed vector only probes from other cells."""

    def verify_tiles(tiles: Tiles) -> Iterator[Arrays]:
        for start, middle, end in zip(
            tiles.starts, tiles.middles, tiles.ends, strict=True
        ):
            yield _verify_tile(tiles.rows[start:end], middle - start, min_cosine)

    indexed = entries.filter("resident")
    oversized_buckets = Dimension.of(
        indexed.groupBy("bucket").count().filter(col("count") > tile_side), ["bucket"]
    )
    if oversized_buckets.is_empty:
        return compare_in_tiles(entries, verify_tiles, _LINK_RESULT_SCHEMA, tile_side)
    pivots = _compute_pivots(
        oversized_buckets.attach_to(indexed).filter(isnotnull("count"))
    )
    core_links, remaining = _count_core_links(entries, pivots, min_cosine)
    return compare_in_tiles(
        remaining, verify_tiles, _LINK_RESULT_SCHEMA, tile_side
    ).union(core_links)


def _count_core_links(
    entries: DataFrame, pivots: DataFrame, min_cosine: float
) -> tuple[DataFrame, DataFrame]:
    """Return the link results within each pivot's core, and the entries to compare for all remaining links."""
    is_indexed = col("resident")
    in_core = col("in_core")
    cosine = col("cosine")
    max_angle, tolerance = math.acos(min_cosine), 1e-9
    products = zip_with(
        _l2_normalize(col("vector")), "pivot", lambda left, right: left * right
    )
    classified = (
        Dimension.of(pivots, ["bucket"])
        .attach_to(entries)
        .withColumn("cosine", when(isnotnull("pivot"), _array_sum(products)))
        .withColumn(
            "in_core",
            coalesce(cosine >= math.cos(max_angle / 2) + tolerance, lit(False)),
        )
    )

    core = materialize_columnar(classified.filter(in_core).drop("vector", "pivot"))
    totals = core.groupBy("bucket").agg(
        F.sum(when(is_indexed, col("copies"))).alias("residents"),
        F.sum(when(~col("at_home"), col("copies"))).alias("strangers"),
        F.min(when(is_indexed, col("node"))).alias("partner"),
    )
    link_count = zeroifnull(
        when(is_indexed, col("strangers")).otherwise(col("residents"))
    ).alias("links")
    core_links = (
        Dimension.of(totals, ["bucket"])
        .attach_to(core)
        .select("node", link_count, "partner")
    )

    # Compare indexed vectors outside the core with all probes, and those inside it only with nearby non-core probes.
    near_core = ~in_core & (cosine >= math.cos(1.5 * max_angle) - tolerance)
    sub_buckets = array(
        when(~(is_indexed & in_core), 0),
        when(when(is_indexed, in_core).otherwise(near_core), 1),
    )
    exploded = classified.select(
        *entries.columns, explode(array_compact(sub_buckets)).alias("part")
    )
    remaining = exploded.withColumn("bucket", col("bucket") * 2 + col("part")).drop(
        "part"
    )
    return core_links.filter(isnotnull("partner")), remaining


def _verify_tile(tile: pa.RecordBatch, n_probes: int, min_cosine: float) -> Arrays:
    vectors = _to_scaled_matrix(tile["vector"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    cross_cell_copies = copies * ~tile["at_home"].to_numpy(zero_copy_only=False)
    links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for start in range(0, n_probes, _VECTOR_BATCH_SIZE):
        probe_batch = vectors[start : min(start + _VECTOR_BATCH_SIZE, n_probes)]
        probe_rows, indexed_rows = np.nonzero(
            _are_linked(probe_batch, vectors[n_probes:], min_cosine)
        )
        probe_rows = probe_rows + start
        indexed_rows = indexed_rows + n_probes
        np.add.at(links, probe_rows, copies[indexed_rows])
        np.add.at(links, indexed_rows, cross_cell_copies[probe_rows])
        labels = label_connected_components(
            len(tile), labels[probe_rows], labels[indexed_rows]
        )[labels]
    is_linked = (links > 0) | (nodes[labels] != nodes)
    return nodes[is_linked], links[is_linked], nodes[labels][is_linked]


def _compute_pivots(indexed: DataFrame) -> DataFrame:
    """Return (bucket, pivot), where pivot is the mean direction of the bucket's indexed vectors."""
    return (
        indexed.select("bucket", posexplode(_l2_normalize(col("vector"))))
        .groupBy("bucket", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("bucket")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("totals"))
        .select("bucket", _l2_normalize(col("totals")).alias("pivot"))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    l2_norm = aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))
    return let(
        l2_norm,
        lambda norm: transform(
            vector, lambda value: try_divide(value.cast("double"), norm)
        ),
    )
