"""Near-duplicate document detection using SimHash and multi-index hashing.

Each 64-bit fingerprint is split into segments, and each segment keys one hash table. Fingerprints within a small
Hamming distance are even closer in at least one segment, so probing a small Hamming ball around each segment finds
every neighbour (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Candidate
pairs are then verified on all 64 bits. The result is exact.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, inline, isnotnull, when
from xxhash import xxh64_intdigest

from hearthline.llm.columns import Arrays, named, apply_text_udf, text_or_empty
from hearthline.llm.components import to_star_edges, with_component_id
from hearthline.llm.ragged import Ragged, chunk_slices, concat_ranges
from hearthline.llm.tiles import Tiles, compare_in_tiles
from hearthline.llm.words import Words, lower_ascii
from hearthline.operators.dimension import Dimension
from hearthline.sources.scratch import materialize_columnar

_SEED = 42
_PAIR_BATCH_SIZE = 1 << 19
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long. Each bit is a majority vote over the XXH64 hashes of its shingles.

    ASCII letters are lowercased, duplicate shingles each count, and a tie gives 0. A text shorter than `shingle_words`
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_simhash(texts: Ragged) -> Arrays:
        words = Words.of(lower_ascii(texts))
        widths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
        row_ids = np.repeat(np.arange(len(texts)), n_shingles)
        first = concat_ranges(words.offsets[:-1], n_shingles)
        spaced = words.spaced()
        data = spaced.values.tobytes()
        starts = spaced.offsets[first]
        ends = spaced.offsets[first + widths[row_ids]] - 1
        digests = (
            xxh64_intdigest(data[start:end], _SEED)
            for start, end in zip(starts.data, ends.data, strict=True)
        )
        hashes = np.fromiter(digests, "<u8", len(first))
        bit_counts = [
            np.bincount(row_ids * 256 + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
        return [np.packbits(majority, bitorder="little").view("<i8")]

    return apply_text_udf(compute_simhash, "bits long", text)["bits"]


def group_by_simhash(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    n_segments: int = 3,
    tile_size: int = 4096,
) -> DataFrame:
    """Group near-duplicates, returning each document's id, fingerprint (16 hex digits), component_id and kept flag.

    Fingerprints within Hamming distance `max_distance` are connected. component_id is the minimum id in the connected
    component, and the document with that id is kept. Fingerprints are deduplicated before indexing.

    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not truncated. Duplicate
    rows are preserved and get the same result. A row with a null id matches nothing, has a null component_id and is
    kept. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = documents.select(
        named(id_column).cast("long").alias("id"),
        fingerprint(text_or_empty(text_column), shingle_words).alias("node"),
    )
    fingerprints = materialize_columnar(fingerprints)
    nodes = materialize_columnar(
        fingerprints.filter(isnotnull("id"))
        .groupBy("node")
        .agg(F.min("id").alias("first_id"))
    )
    components = with_component_id(
        nodes, find_hamming_links(nodes, max_distance, n_segments, tile_size)
    )
    component_id = when(isnotnull("id"), col("component_id"))
    return (
        Dimension.of(components.select("node", "component_id"), ["node"])
        .attach_to(fingerprints)
        .select(
            col("id").alias(id_column),
            format_string("%016x", "node").alias("fingerprint"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def find_hamming_links(
    nodes: DataFrame, max_distance: int, n_segments: int, tile_size: int
) -> DataFrame:
    """Return edges (node, partner) connecting all distinct 64-bit `node` values within Hamming distance `max_distance`.

    Fewer segments mean longer keys, so fewer false positives to verify but larger Hamming balls to probe. With three
    segments, each fingerprint makes about 24 probes, and each probe collides with one in two million others by chance.
    """
    if not 2 <= n_segments <= 32 or max_distance < 0:
        raise ValueError(
            "a fingerprint takes 2 to 32 segments, and a distance can't be negative"
        )

    def verify_candidates(tiles: Tiles) -> Iterator[Arrays]:
        hashes = tiles.rows["node"].to_numpy()
        n_probes = tiles.middles - tiles.starts
        queries = hashes[concat_ranges(tiles.starts, n_probes)]
        starts = np.repeat(tiles.middles, n_probes)
        counts = np.repeat(tiles.ends - tiles.middles, n_probes)
        for batch in chunk_slices(counts, _PAIR_BATCH_SIZE):
            left = np.repeat(queries[batch], counts[batch])
            right = hashes[concat_ranges(starts[batch], counts[batch])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield to_star_edges(left[is_match], right[is_match])

    probes = nodes.select("node", inline(_build_probes(max_distance, n_segments)))
    base_key = expr("shiftrightunsigned(node, shift) & mask")
    key = base_key.bitwiseXOR(col("flips"))
    # Hamming distance is symmetric, so probing only smaller or equal keys still finds every pair.
    entries = probes.filter(key <= base_key).select(
        (key * n_segments + col("segment")).alias("bucket"), "resident", "node"
    )
    return compare_in_tiles(
        entries, verify_candidates, "node long, partner long", tile_size
    )


def _build_probes(max_distance: int, n_segments: int) -> Column:
    """Build each segment's index entry (`resident`) and one probe for every point in its Hamming ball.

    The sum of (radius + 1) over all segments is max_distance + 1, so a pair outside every ball exceeds `max_distance`.
    """
    probes, shift = [], 0
    for segment in range(n_segments):
        width, radius = (63 - segment) // n_segments + 1, (
            max_distance - segment
        ) // n_segments
        bits = [1 << bit for bit in range(width)]
        flip_masks = [
            sum(flipped)
            for distance in range(radius + 1)
            for flipped in combinations(bits, distance)
        ]
        segment_fields = f"{segment} AS segment, {shift} AS shift, {sum(bits)}L AS mask"
        probes += (
            [f"struct({segment_fields}, 0L AS flips, true AS resident)"]
            if flip_masks
            else []
        )
        probes += [
            f"struct({segment_fields}, {flips}L AS flips, false AS resident)"
            for flips in flip_masks
        ]
        shift += width
    return expr(f"array({', '.join(probes)})")
