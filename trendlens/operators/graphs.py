"""Graph analyses of the hashtag co-occurrence graph, as iterated DataFrame joins.

Both algorithms keep one small row per node and one per edge and iterate
joins + aggregates until they converge.  Each round's state is checkpointed
to the shared checkpoint folder, so lineage stays short and a lost executor
only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir


def undirected(edges: DataFrame, a: str = "tag_a", b: str = "tag_b", weight: str | None = None) -> DataFrame:
    """Both directions of every edge: ``src, dst[, w]``."""
    extra = [F.col(weight).cast("double").alias("w")] if weight else []
    fwd = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), *extra)
    back = edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), *extra)
    return fwd.unionByName(back)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id (string order) of each component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself, its neighbours and its label's label.  Labels
    only decrease, and the loop stops when a round changes none.

    ``nodes``: column ``node``; ``edges``: columns ``src, dst`` in both directions.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").distinct().checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    while True:
        from_nbrs = edges.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label"
        )
        jumped = labels.alias("l").join(labels.alias("p"), F.col("l.label") == F.col("p.node")).select(
            F.col("l.node").alias("node"), F.col("p.label").alias("label")
        )
        new = (
            labels.unionByName(from_nbrs)
            .unionByName(jumped)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
            .checkpoint(eager=True)
        )
        changed = new.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 2e-5,
    rounds_per_job: int = 10,
    max_rounds: int = 1000,
    symmetric: bool = False,
) -> DataFrame:
    """``node, rank`` on a weighted graph in which every node has an edge in; one of weight 0 will do.

    ``rank(v) = (1 - d) / N + d * sum_u rank(u) * w(u, v) / W(u)``, solved by
    power iteration.  The normalized edge table is hash-partitioned by source
    once and checkpointed, and ranks come out of each round partitioned by
    node, so the round's join needs no shuffle: a round is one partial +
    final aggregate.  Rounds are unrolled ``rounds_per_job`` at a time into
    one plan, then checkpointed; iteration stops when no rank can be off by
    more than ``rel_tol`` of itself.  Every node has an edge, so every node
    receives a contribution each round.

    A round shrinks the total error by ``d`` at least, so the change over some
    rounds bounds what is left, and no rank is below ``(1 - d) / N``.  If
    ``symmetric`` (each edge is there both ways with one positive weight), a round
    also shrinks the largest error per ``W`` by ``d``.  That bound is far closer
    on large graphs, since it does not hold the sum of all errors against the smallest rank.

    ``edges``: ``src, dst, w`` with both directions of each undirected edge.  Every node must occur as a ``src``.
    What nodes without weight out of them would pass on is lost; dividing by the sum of ranks spreads it evenly.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    norm = (
        edges.join(out_w, "src")
        .select("src", "dst", F.coalesce(F.try_divide("w", "w_out"), F.lit(0.0)).alias("p"))
        .repartition(parts, "src")
        .checkpoint(eager=True)
    )
    stats = out_w.agg(F.count(F.lit(1)), F.sum("w_out")).first()
    n, total_w = int(stats[0]), stats[1]
    if n == 0:
        return out_w.select(F.col("src").alias("node"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    left = damping**rounds_per_job / (1.0 - damping**rounds_per_job)  # error that remains for each unit of change
    # Start from the weighted-degree distribution, the walk's stationary
    # distribution without teleporting; it is close to the answer, so fewer
    # rounds are needed than from the uniform vector.
    start = ranks = (
        out_w.select(F.col("src").alias("node"), (F.col("w_out") / F.lit(total_w)).alias("rank"))
        .repartition(parts, "node")
        .checkpoint(eager=True)
    )
    done = 0
    while done < max_rounds:
        new = ranks
        for _ in range(rounds_per_job):
            new = (
                norm.join(new.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank"))
            )
        new = new.checkpoint(eager=True)
        done += rounds_per_job
        both = new.join(ranks.withColumnRenamed("rank", "old"), "node").join(start.withColumnRenamed("rank", "weight"), "node")
        change = F.abs(F.col("rank") - F.col("old"))
        total, per_weight, weight = both.agg(F.sum(change), F.max(F.try_divide(change, "weight")), F.max(F.col("weight") / F.col("rank"))).first()
        error = left * (min(total / base, per_weight * weight) if symmetric else total / base)
        ranks = new
        if error < rel_tol:
            return ranks
    raise RuntimeError(f"ranks may still be off by {error} of themselves after {done} rounds")
