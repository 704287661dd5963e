"""Near-duplicate detection with SimHash (Charikar, 2002) and exact tiled comparison.

The difference in two fingerprints' population counts is a lower bound on their Hamming distance.
The bound also holds for each segment of the 64 bits, and is additive across segments. Fingerprints
are therefore partitioned into tiles by their per-segment population counts, and a pair of tiles is
pruned if the total difference exceeds the radius. The remaining pairs are compared exhaustively
with XOR and a bit count.

With one segment, a third of all pairs would remain, so larger corpora use more segments to limit
the number of candidate tiles. The links are the same for any number of segments.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pandas_udf,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from skyledger.llm.components import connected_components
from skyledger.llm.corpus import row_key, select_rows_by_key
from skyledger.llm.expressions import complex_lit, text_or_empty
from skyledger.operators.lookup import Lookup
from skyledger.storage import materialize

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_RADIUS = 2
TILE_ROWS = 512

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_LINK_BATCH_SIZE = 1 << 20
# Beyond these limits on segments and neighbouring cells, pruning costs more than it saves.
_MAX_SEGMENTS = 16
_MAX_NEARBY_CELLS = 1000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the component's
    smallest id), ``kept`` and ``row_key``. Fingerprints are deduplicated before comparison, so a
    group of exact duplicates can be arbitrarily large.

    Null and blank texts have fingerprint 0 and are linked like any other. Long texts use all their
    shingles. Null ids sort last, and duplicate rows get the same values. Other columns are ignored,
    and empty input returns an empty result.
    """
    fingerprint = shingle_simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed = materialize(
        docs.select(row_key("text").alias("row_key"), fingerprint), "fingerprints"
    )
    sort_key = struct(col("row_key.doc_id").isNull().alias("no_id"), col("row_key"))
    classes = hashed.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    classes = materialize(classes, "classes")

    roots = connected_components(
        link_fingerprints(classes.select("fingerprint"), radius)
    )
    components = classes.join(roots, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first", "rows", coalesce("root", "fingerprint").alias("root")
    )
    representatives = components.groupBy("root").agg(
        F.min("first")["row_key"].alias("leader"), count("*").alias("classes")
    )
    mapping = Lookup(representatives, ["root"], weight="classes").attach(components)
    mapping = Lookup(
        mapping.select("fingerprint", "rows", "leader"), ["fingerprint"], weight="rows"
    )
    return mapping.attach(hashed).select(
        "row_key.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("row_key") == col("leader")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` component, preserving all columns."""
    keys = (
        find_near_duplicates(docs, shingle_words, radius)
        .where("kept")
        .select("row_key")
        .distinct()
    )
    return select_rows_by_key(docs, row_key("text"), keys.withColumn("copies", lit(1)))


def shingle_simhash(text: Column, shingle_words: int = DEFAULT_SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text's word shingles.

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates.
    Words are split on ASCII whitespace, and only A to Z are lowercased. Text shorter than a shingle
    is treated as a single shingle, and text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must have at least one word")

    @pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [_simhash(bytes(text), shingle_words) for text in texts], dtype="int64"
        )

    return simhash(text.cast("binary"))


def link_fingerprints(
    distinct_df: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect all fingerprints within ``radius`` bits.

    Each task reduces its matching pairs to a spanning forest, so dense clusters emit few edges.
    """
    if radius < 0:
        raise ValueError("The radius must not be negative")
    widths = _segment_widths(distinct_df.count(), radius, tile_rows)
    # Encode counts as digits in a base large enough that an offset never carries into another cell.
    base = max(widths) + 2 * radius + 1
    bucketed = distinct_df.withColumn("cell", _cell(col("fingerprint"), widths, base))
    sizes = bucketed.groupBy("cell").agg(count("*").alias("rows"))
    cells = Lookup(
        sizes.withColumn("parts", ceil(col("rows") / tile_rows)), ["cell"], "rows"
    )
    tiles = (
        cells.attach(bucketed)
        .groupBy("cell", pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    tiles = materialize(tiles, "tiles")

    offsets = [
        offset
        for offset in _nearby_cell_offsets(len(widths), radius, base)
        if offset >= 0
    ]
    probes = tiles.select(
        col("members").alias("visitors"),
        struct("cell", "part").alias("home"),
        explode(complex_lit(offsets, "array<bigint>")).alias("step"),
    ).withColumn("cell", col("home.cell") + col("step"))
    tile_pairs = (
        cells.attach(probes, "inner")
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .where(col("home") <= struct("cell", "part"))
        .join(tiles.hint("merge"), ["cell", "part"])
    )
    return tile_pairs.select("visitors", "members").mapInArrow(
        lambda batches: _compare_tiles(batches, radius), "node bigint, other bigint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    hash_bytes = np.fromiter(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hash_bytes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hash_bytes[start : start + _SHINGLE_BATCH_SIZE], axis=1)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hash_bytes)).view(np.int64).item()


def _segment_widths(num_fingerprints: int, radius: int, tile_rows: int) -> list[int]:
    """Return widths for the fewest segments at which a random fingerprint's cell should fit a tile."""
    for num_segments in range(1, _MAX_SEGMENTS + 1):
        widths = [len(range(i, 64, num_segments)) for i in range(num_segments)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        offsets = islice(
            _nearby_cell_offsets(num_segments + 1, radius, 1), _MAX_NEARBY_CELLS + 1
        )
        if (
            num_fingerprints * collision_prob <= tile_rows
            or len(list(offsets)) > _MAX_NEARBY_CELLS
        ):
            break
    return widths


def _cell(fingerprint: Column, widths: list[int], base: int) -> Column:
    cell, bit_offset = lit(0).cast("bigint"), 0
    for width in widths:
        segment = shiftleft(shiftrightunsigned(fingerprint, bit_offset), 64 - width)
        cell = cell * base + bit_count(segment)
        bit_offset = bit_offset + width
    return cell


def _nearby_cell_offsets(num_segments: int, radius: int, base: int) -> Iterator[int]:
    """Yield offsets to the cells whose population counts are within L1 distance ``radius``."""
    if not num_segments:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        for prefix in _nearby_cell_offsets(num_segments - 1, radius - abs(delta), base):
            yield prefix * base + delta


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edges, num_buffered = [], 0
    for batch in batches:
        for left_tile, right_tile in zip(batch["visitors"], batch["members"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            if len(left_idx):
                edges.append(np.stack([left[left_idx], right[right_idx]]))
                num_buffered += len(left_idx)
            if num_buffered >= _LINK_BATCH_SIZE:
                yield _spanning_stars(np.hstack(edges))
                edges, num_buffered = [], 0
    if edges:
        yield _spanning_stars(np.hstack(edges))


def _spanning_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while np.ptp(endpoint_roots := root[endpoints], axis=0).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "other": nodes[root[is_child]]})
