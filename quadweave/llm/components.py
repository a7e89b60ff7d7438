"""Connected components for graphs with bigint node ids."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.llm.arrays import splitmix64
from quadweave.llm.tasks import Batches, map_groups
from quadweave.plans.joins import join
from quadweave.plans.scratch import LoopState, materialize

LINKS_PER_TASK = 500_000


def _min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node in `range(n_nodes)`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_within_blocks(
    links: DataFrame, n_blocks: int, iteration: int
) -> DataFrame:
    """Hash-partition nodes into blocks and return (node, component) using each block's links only.

    Each component is represented by a pseudorandom member, so even a long chain shrinks by a
    constant factor in every iteration.
    """

    def contract_block(batches: Batches) -> Batches:
        block = pa.Table.from_batches(batches)
        endpoints = np.concatenate(
            [block["node"].to_numpy(), block["other"].to_numpy()]
        )
        priorities = splitmix64(endpoints.view(np.uint64) + np.uint64(iteration))
        _, first_indices, local_ids = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        roots = _min_reachable_nodes(len(first_indices), *np.split(local_ids, 2))
        nodes = endpoints[first_indices]
        in_block = first_indices < len(block)
        yield pa.record_batch(
            {"node": nodes[in_block], "component": nodes[roots[in_block]]}
        )

    symmetric_links = links.union(links.select("other", "node"))
    block_id = F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(n_blocks))
    return map_groups(
        symmetric_links.withColumn("block", block_id),
        ["block"],
        contract_block,
        "node bigint, component bigint",
    )


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, component) for every endpoint in `links` (node, other).

    The component id is an arbitrary member of the component. Nodes are hash-partitioned into blocks
    of about `links_per_task` links. Each block contracts its local components, and the contracted
    graph is repartitioned until no links remain. All links of a node go to the same task, so node
    degrees must be bounded.
    """
    loop, mappings = LoopState(links.sparkSession), []
    links, metrics = loop.save(links.select("node", "other").distinct())
    while True:
        n_blocks = max(math.ceil(metrics["rows"] / links_per_task), 1)
        mappings.append(
            materialize(_contract_within_blocks(links, n_blocks, len(mappings)))
        )
        if n_blocks == 1:
            break
        contracted = join(links, mappings[-1].toDF("node", "a"), "node")
        contracted = join(contracted, mappings[-1].toDF("other", "b"), "other").where(
            "a != b"
        )
        contracted = contracted.select(
            F.least("a", "b").alias("node"), F.greatest("a", "b").alias("other")
        )
        links, metrics = loop.save(contracted.distinct())

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = join(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        components = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
