"""Link 64-bit codes within a small Hamming distance using a distributed Gray-order index.

Codes are bucketed into cells by blocks of their bits, so that any two codes within the distance
threshold share a cell. Each cell is sorted by Gray rank and split into tiles of bounded size, which
are searched with ``GrayIndex``. For oversized cells, the index levels above the tiles are stored as
DataFrames of nodes that Spark traverses level by level. Two tiles are joined only if their common
bits do not rule out a match.

Tasks emit a spanning forest rather than all matching pairs, so the number of edges in a dense
cluster is roughly the number of codes.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.gray_index import GrayIndex
from evenkeel.operators.reuse import checkpoint

UPPER_FAN_OUT = 16
_TILE_SCHEMA = (
    "cell long, first long, ones long, zeros long, whole boolean, codes array<long>"
)


def gray_rank(code: Column) -> Column:
    """Return a signed sort key that orders 64-bit codes in reflected Gray code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(2**63))


def build_routing_masks(
    code_count: int, max_distance: int, cell_codes: int
) -> list[int]:
    """Build signed bit masks such that any two codes within ``max_distance`` match under at least one.

    Bits are assigned round-robin to blocks, and two such codes differ in at most ``max_distance``
    blocks. Larger corpora use more blocks and wider masks, so that a cell holds at most
    ``cell_codes`` codes when they are uniformly distributed.
    """
    bits_needed = math.log2(max(1.0, code_count / cell_codes))
    blocks_per_mask = next(
        count
        for count in itertools.count(1)
        if 64 * count / (count + max_distance) >= bits_needed
    )
    block_count = blocks_per_mask + max_distance
    block_masks = [
        sum(1 << bit for bit in range(start, 64, block_count))
        for start in range(block_count)
    ]
    return [
        (sum(combination) ^ 2**63) - 2**63
        for combination in itertools.combinations(block_masks, blocks_per_mask)
    ]


def find_spanning_edges(
    codes: DataFrame, max_distance: int, cell_codes: int = 256, tile_codes: int = 2048
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the connected components of codes within ``max_distance``.

    ``codes`` must be a materialized DataFrame of distinct ``code`` values. ``cell_codes`` and
    ``tile_codes`` only control how the work is partitioned and do not affect the components.
    """
    masks = build_routing_masks(codes.count(), max_distance, cell_codes)
    routed = codes.select(
        "code",
        gray_rank(F.col("code")).alias("rank"),
        F.explode(F.lit(masks)).alias("mask"),
    )
    tiles = checkpoint(
        routed.selectExpr("xxhash64(mask, code & mask) AS cell", "rank", "code")
        .repartitionByRange("cell", "rank")
        .sortWithinPartitions("cell", "rank")
        .mapInArrow(partial(_split_into_tiles, tile_codes), _TILE_SCHEMA)
    )
    partial_tiles = tiles.filter("NOT whole")
    paired_tiles = (
        _find_candidate_tile_pairs(partial_tiles.drop("codes"), max_distance)
        .join(
            partial_tiles.selectExpr(
                "cell", "first AS earlier", "codes AS earlier_codes"
            ),
            ["cell", "earlier"],
        )
        .join(
            partial_tiles.selectExpr("cell", "first AS later", "codes AS later_codes"),
            ["cell", "later"],
        )
        .repartition("cell", "earlier", "later")
        .selectExpr("concat(earlier_codes, later_codes) AS codes")
    )
    return (
        tiles.select("codes")
        .union(paired_tiles)
        .mapInArrow(partial(_search_batches, max_distance), "one long, other long")
    )


def _split_into_tiles(
    tile_codes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted cells into tiles. A tile is ``whole`` if it is guaranteed to contain its entire cell."""
    for batch in batches:
        cells, ranks, codes = (column.to_numpy() for column in batch.columns)
        index_in_cell = np.arange(len(cells)) - np.searchsorted(cells, cells)
        starts = np.flatnonzero(index_in_cell % tile_codes == 0)
        offsets = np.append(starts, len(codes))
        is_cell_boundary = cells[starts[1:]] != cells[starts[:-1]]
        is_whole_cell = np.append(False, is_cell_boundary) & np.append(
            is_cell_boundary, False
        )
        tiles = {
            "cell": cells[starts],
            "first": ranks[starts],
            "ones": np.bitwise_and.reduceat(codes, starts),
            "zeros": np.bitwise_and.reduceat(~codes, starts),
            "whole": is_whole_cell,
            "codes": pa.ListArray.from_arrays(offsets.astype(np.int32), codes),
        }
        yield pa.record_batch(tiles).filter(~is_whole_cell | (np.diff(offsets) > 1))


def _find_candidate_tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return the (``earlier``, ``later``) tile pairs in each ``cell`` that the upper index levels cannot prune."""
    gray_order_window = Window.partitionBy("cell").orderBy("first")
    indexed_tiles = checkpoint(
        tiles.withColumn("tile", F.row_number().over(gray_order_window) - 1)
    )
    max_tile_index = indexed_tiles.agg(F.max("tile")).first()[0] or 0
    width = 1
    while width * UPPER_FAN_OUT <= max_tile_index:
        width *= UPPER_FAN_OUT

    roots = _group_nodes_by_parent(indexed_tiles, width)
    pairs = _find_candidate_child_pairs(
        roots.selectExpr("cell", "nodes AS earlier_nodes", "nodes AS later_nodes"),
        max_distance,
    )
    while width > 1:
        width //= UPPER_FAN_OUT
        level = _group_nodes_by_parent(indexed_tiles, width)
        expanded_pairs = (
            pairs.selectExpr("cell", "earlier.node AS earlier", "later.node AS later")
            .join(level.toDF("cell", "earlier", "earlier_nodes"), ["cell", "earlier"])
            .join(level.toDF("cell", "later", "later_nodes"), ["cell", "later"])
        )
        pairs = _find_candidate_child_pairs(expanded_pairs, max_distance)
    cross_tile_pairs = pairs.filter("earlier.node < later.node")
    return cross_tile_pairs.selectExpr(
        "cell", "earlier.first AS earlier", "later.first AS later"
    )


def _group_nodes_by_parent(tiles: DataFrame, width: int) -> DataFrame:
    """Aggregate every ``width`` tiles into a node with their common 1 and 0 bits, and group nodes by parent."""
    return (
        tiles.groupBy("cell", F.expr(f"tile div {width}").alias("node"))
        .agg(
            F.min("first").alias("first"),
            F.bit_and("ones").alias("ones"),
            F.bit_and("zeros").alias("zeros"),
        )
        .groupBy("cell", F.expr(f"node div {UPPER_FAN_OUT}").alias("parent"))
        .agg(F.collect_list(F.struct("node", "first", "ones", "zeros")).alias("nodes"))
    )


def _find_candidate_child_pairs(
    parent_pairs: DataFrame, max_distance: int
) -> DataFrame:
    return (
        parent_pairs.selectExpr(
            "cell", "explode(earlier_nodes) AS earlier", "later_nodes"
        )
        .selectExpr("cell", "earlier", "explode(later_nodes) AS later")
        .filter("earlier.node <= later.node")
        .filter(
            f"bit_count(earlier.ones & later.zeros | earlier.zeros & later.ones) <= {max_distance}"
        )
    )


def _search_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = batch.column("codes")
        group_sizes = groups.value_lengths().to_numpy()
        # Process about 65,000 codes at a time so that the index arrays fit in the CPU cache.
        _, chunk_starts = np.unique(np.cumsum(group_sizes) >> 16, return_index=True)
        for start, stop in itertools.pairwise([*chunk_starts, len(group_sizes)]):
            codes = groups[start:stop].flatten().to_numpy()
            roots = codes[GrayIndex(codes, group_sizes[start:stop]).roots(max_distance)]
            yield pa.record_batch({"one": codes, "other": roots}).filter(codes != roots)
