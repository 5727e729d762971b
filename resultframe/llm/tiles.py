"""Find connected components within groups by a pairwise test, without listing pairs or loading a whole group in a task.

Each group is split into blocks, and a few pivots are replicated to every block. Members that reach the same pivot are
"settled": they are already connected and need no further comparison with each other. Only the unsettled members are
then compared with all others, in tiles of two blocks. A group of near-duplicates therefore takes linear work, and no
edge between different components is missed. Groups with too many unsettled members for this to be linear, such as
pages generated from one template, are first split into smaller groups.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from resultframe.llm.batches import Batches, rebatch_by_group
from resultframe.llm.rows import saved
from resultframe.operators.joins import with_auto_join_hint
from resultframe.operators.picking import last_per_key
from resultframe.session import task_count

NUM_PIVOTS = 12
MAX_UNLINKED_BLOCKS = 2
_BATCHES_PER_FOREST = 100

# Maps each row of one tile to the index of the first row in its connected component.
FindRoots = Callable[[pa.RecordBatch], np.ndarray]
# Assigns distinct, ungrouped nodes to new groups such that every linked pair still shares a group.
Regroup = Callable[[DataFrame], DataFrame]


def find_spanning_edges(
    members: DataFrame, find_roots: FindRoots, regroup: Regroup
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that span the components formed by links within groups.

    ``members`` must have the long columns group and node, the group's n_members and n_blocks, and any columns that
    the pairwise test needs.
    """
    # A node gets one edge per group it belongs to. Once its edges are co-located, nearly all turn out to be redundant.
    # Sort on both columns so that a retried task keeps the same edges.
    edges = (
        _find_group_roots(members, find_roots, regroup)
        .filter("node != root")
        .select("node", "root")
        .distinct()
    )
    ordered = edges.repartition("node").sortWithinPartitions("node", "root")
    return ordered.mapInArrow(_compact_edges, "node long, parent long")


def find_component_roots(
    adjacency: np.ndarray, verify: Callable[[int, np.ndarray], np.ndarray] | None = None
) -> np.ndarray:
    """Return the first row of each row's connected component, using the ``adjacency`` pairs that ``verify`` accepts.

    A row already assigned to a component is never passed to ``verify`` as a candidate again.
    """
    roots = np.arange(len(adjacency))
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            row = frontier.pop()
            (neighbours,) = (adjacency[row] & unvisited).nonzero()
            if len(neighbours):
                neighbours = (
                    neighbours[verify(row, neighbours)] if verify else neighbours
                )
                roots[neighbours], unvisited[neighbours] = root, False
                frontier.extend(neighbours.tolist())
    return roots


def _find_group_roots(
    members: DataFrame, find_roots: FindRoots, regroup: Regroup | None
) -> DataFrame:
    n_blocks = col("n_blocks")
    blocks = when(_is_pivot(), sequence(lit(0), n_blocks - 1)).otherwise(
        array(_assign_block(n_blocks))
    )
    roots = _find_roots_in_tiles(members, blocks, find_roots)

    multi_block_roots = roots.filter(n_blocks > 1).distinct()
    component_sizes = multi_block_roots.groupBy(
        "group", "root", "n_members", "n_blocks"
    ).agg(count("*").alias("n_settled"))
    has_many_unsettled = expr(
        f"n_blocks * (n_members - n_settled) > {MAX_UNLINKED_BLOCKS} * n_members"
    )
    largest = last_per_key(component_sizes, ["group"], ["n_settled", "root"]).filter(
        "n_settled < n_members"
    )
    largest = saved(
        largest.select(
            "group",
            "root",
            "n_settled",
            (has_many_unsettled & bool(regroup)).alias("is_crowd"),
        )
    )
    if not (groups_to_split := largest.filter("is_crowd")).isEmpty():
        ungrouped = members.join(
            with_auto_join_hint(groups_to_split), "group", "semi"
        ).drop("group", "n_members", "n_blocks")
        roots = roots.union(
            _find_group_roots(
                regroup(saved(ungrouped.dropDuplicates(["node"]))),
                find_roots,
                regroup=None,
            )
        )
    if not (groups_to_tile := largest.filter("NOT is_crowd")).isEmpty():
        settled = multi_block_roots.select(
            "group", "root", "node", lit(True).alias("is_settled")
        )
        pending = members.join(with_auto_join_hint(groups_to_tile), "group").join(
            settled, ["group", "root", "node"], "left"
        )
        roots = roots.union(
            _find_roots_in_tiles(pending, _block_pair_tiles(), find_roots)
        )
    return roots


def _is_pivot() -> Column:
    return pmod(xxhash64("node", lit("pivot")), col("n_members")) < NUM_PIVOTS


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _block_pair_tiles() -> Column:
    """Return a member's tile ids. Unsettled members fill the first blocks, each of which is paired with every other block."""

    def count_blocks(n_rows: Column) -> Column:
        return ceil(col("n_blocks") * n_rows / col("n_members"))

    is_unsettled = col("is_settled").isNull()
    n_unsettled_blocks = count_blocks(col("n_members") - col("n_settled"))
    n_total_blocks = n_unsettled_blocks + count_blocks(col("n_settled"))
    block = when(is_unsettled, _assign_block(n_unsettled_blocks)).otherwise(
        n_unsettled_blocks + _assign_block(n_total_blocks - n_unsettled_blocks)
    )
    paired_blocks = array_remove(
        sequence(
            lit(0), when(is_unsettled, n_total_blocks).otherwise(n_unsettled_blocks) - 1
        ),
        block,
    )
    return transform(
        paired_blocks,
        lambda other: least(block, other) * n_total_blocks + greatest(block, other),
    )


def _find_roots_in_tiles(
    members: DataFrame, tiles: Column, find_roots: FindRoots
) -> DataFrame:
    partitioned = members.withColumn("tile", explode(tiles)).repartition(
        task_count(members.sparkSession), "group", "tile"
    )
    ordered = partitioned.sortWithinPartitions(
        "group", "tile", _is_pivot().desc(), "node"
    )
    schema = "group long, node long, n_members long, n_blocks long, root long"
    return saved(ordered.mapInArrow(partial(_find_tile_edges, find_roots), schema))


def _find_tile_edges(
    find_roots: FindRoots, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, ["group", "tile"]):
        tiles = pairwise(bounds.tolist())
        roots = np.concatenate(
            [
                start + find_roots(batch.slice(start, end - start))
                for start, end in tiles
            ]
        )
        edges = batch.select(["group", "node", "n_members", "n_blocks"]).append_column(
            "root", batch["node"].take(roots)
        )
        yield edges.filter(
            (roots != np.arange(len(roots))) | (batch["n_blocks"].to_numpy() > 1)
        )


def _compact_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Reduce each bounded chunk of edges to one edge from each node to the smallest node in its component."""
    for chunk in batched(batches, _BATCHES_PER_FOREST):
        edges = pa.concat_batches(chunk)
        nodes, (src, dst) = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        parents = np.arange(len(nodes))
        while (parents[src] != parents[dst]).any():
            np.minimum.at(
                parents,
                np.maximum(parents[src], parents[dst]),
                np.minimum(parents[src], parents[dst]),
            )
            while (parents != parents[parents]).any():
                parents = parents[parents]
        yield pa.record_batch({"node": nodes, "parent": nodes[parents]}).filter(
            nodes != nodes[parents]
        )
