"""PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadweave.plans.frames import get_shuffle_partitions
from quadweave.plans.joins import join
from quadweave.plans.scratch import LoopState, materialize, materialize_with_metrics

_ITERATIONS_PER_PASS = 10
_DANGLING_VERTEX_ID = -1


def page_rank(
    vertices: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (vertex, rank) after a fixed number of iterations from uniform ranks. Ranks sum to 1.

    Both endpoints of every link must be in `vertices`. The rank of dangling vertices (those with no
    outgoing links) is redistributed evenly. Their total is tracked as the rank of a virtual vertex,
    which links to every vertex and receives a copy of each contribution to a dangling vertex. Each
    iteration is then one join and one aggregation on numeric ids, with no separate pass for the
    total. The virtual vertex's join key is salted, with one salt per task, to avoid skew.
    """
    links = materialize(links)
    degrees = links.groupBy("src").count().toDF("vertex", "degree")
    with_degree = vertices.join(degrees, "vertex", "left")
    indexed_vertices, metrics = materialize_with_metrics(
        with_degree.withColumn("id", F.monotonically_increasing_id()),
        dead_ends=F.count_if(F.isnull("degree")),
    )
    uniform_weight = 1 / max(metrics["rows"], 1)

    num_salts = get_shuffle_partitions(links.sparkSession)
    sources = indexed_vertices.selectExpr(
        "vertex AS src", "id AS sender", "1 / degree AS share"
    )
    targets = indexed_vertices.selectExpr(
        "vertex AS dst", "id", "degree IS NULL AS is_dead_end"
    )
    salted_sender = _DANGLING_VERTEX_ID - F.pmod(F.xxhash64("id"), F.lit(num_salts))
    virtual_links = targets.withColumns(
        {"sender": salted_sender, "share": F.lit(uniform_weight)}
    )
    dangling_copy_expr = f"stack(2, id, share, {_DANGLING_VERTEX_ID}L, if(is_dead_end, share, 0)) AS (id, share)"
    transitions = materialize(
        join(join(links, sources, "src"), targets, "dst")
        .drop("src")
        .unionByName(virtual_links)
        .selectExpr("sender", dangling_copy_expr)
        .where(f"share > 0 OR sender <= {_DANGLING_VERTEX_ID}")
        .groupBy("sender", "id")
        .agg(F.sum("share").alias("share"))
    )

    initial_rank = F.when(
        F.col("id") == _DANGLING_VERTEX_ID, metrics["dead_ends"] * uniform_weight
    ).otherwise(uniform_weight)
    ranks = (
        transitions.where(F.col("sender") <= _DANGLING_VERTEX_ID)
        .select("id")
        .distinct()
        .withColumn("rank", initial_rank)
    )
    updated_rank = (
        (1 - damping) * initial_rank + damping * F.sum(F.col("share") * F.col("sent"))
    ).alias("rank")
    sender_expr = f"explode(sequence(id, if(id = {_DANGLING_VERTEX_ID}, {_DANGLING_VERTEX_ID - num_salts + 1}, id))) AS sender"
    loop = LoopState(links.sparkSession)
    for iteration in range(1, iterations + 1):
        sender_ranks = ranks.selectExpr(sender_expr, "rank AS sent")
        ranks = (
            join(transitions, sender_ranks, "sender").groupBy("id").agg(updated_rank)
        )
        if iteration % _ITERATIONS_PER_PASS == 0 or iteration == iterations:
            ranks, _ = loop.save(ranks)
    return indexed_vertices.join(ranks, "id").select("vertex", "rank")
