"""Graph algorithms over edge DataFrames, iterated as Spark jobs.

Every iteration is a join and a group-by; lineage is cut with
``checkpoint()`` into the cluster's shared checkpoint folder, so a lost
executor recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlake.session import ensure_checkpoint_dir


def _with_least(links: DataFrame) -> DataFrame:
    """Each link with ``least``: the smallest node among ``src`` and all that it links to."""
    least = links.groupBy("src").agg(F.min("dst").alias("least"))
    return links.join(least, "src").withColumn("least", F.least("src", "least"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    ``nodes`` has a ``node`` column, ``edges`` has ``src`` and ``dst``.
    Every step hangs a node's larger neighbours, then its smaller ones, on the
    smallest node around it, so the links shrink to one star per component in
    a number of steps that grows with the logarithm of the component's size.
    Returns ``node``, ``component`` and the component's ``size``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    larger, smaller = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    links = edges.where(F.col("src") != F.col("dst")).select(larger, smaller).distinct().checkpoint()
    state = None
    while True:
        reached = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if reached == state:
            break
        state = reached
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hung = _with_least(both).where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        near = _with_least(hung.distinct())
        ends = F.explode(F.array(F.struct("src", "least"), F.struct(F.col("dst").alias("src"), "least"))).alias("link")
        links = near.select(ends).select("link.src", F.col("link.least").alias("dst"))
        links = links.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node").distinct().join(links.withColumnRenamed("src", "node"), "node", "left")
    labels = labels.select("node", F.coalesce("dst", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-14,
    steps_per_check: int = 10,
    max_iterations: int = 2000,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    ``edges`` holds weighted directed links (``src``, ``dst``, ``weight``).
    Because teleport and dangling redistribution are both uniform, the ranks
    are proportional to the solution of ``x = u + d P^T x`` with ``u``
    uniform, which power iteration reaches without any global sum inside an
    iteration: each step joins every link with its source's value (one row
    per link) and adds the contributions per target.  Every
    ``steps_per_check`` steps the lineage is cut with ``checkpoint()`` and
    the largest change is checked; iteration stops once it falls below
    ``tolerance`` times the largest value.  The result is normalised to sum 1.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    ids = nodes.select("node").distinct().checkpoint()
    n = ids.count()
    if n == 0:
        return ids.select("node", F.lit(None).cast("double").alias("rank"))
    linked = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    out_weight = linked.groupBy("src").agg(F.sum("w").alias("total"))
    links = linked.join(out_weight, "src").where(F.col("total") > 0).select(
        "src", "dst", (F.lit(damping) * F.col("w") / F.col("total")).alias("p")
    ).checkpoint()
    base = 1.0 / n
    values = ids.select("node", F.lit(base).alias("x")).checkpoint()
    every_node = ids.select("node", F.lit(base).alias("inflow"))
    done = 0
    while True:
        previous = values
        for _ in range(steps_per_check):
            flow = links.join(values.withColumnRenamed("node", "src"), "src").select(
                F.col("dst").alias("node"), (F.col("p") * F.col("x")).alias("inflow")
            )
            values = flow.unionByName(every_node).groupBy("node").agg(F.sum("inflow").alias("x"))
        values = values.checkpoint()
        done += steps_per_check
        change = values.join(previous.withColumnRenamed("x", "old"), "node").agg(
            F.max(F.abs(F.col("x") - F.col("old"))).alias("change"), F.max("x").alias("top")
        ).first()
        if change["change"] <= tolerance * change["top"]:
            break
        if done >= max_iterations:
            raise RuntimeError(f"PageRank did not converge within {max_iterations} iterations")
    total = values.agg(F.sum("x")).first()[0]
    return values.select("node", (F.col("x") / F.lit(total)).alias("rank"))
