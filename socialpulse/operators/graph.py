"""Graph algorithms on edge DataFrames: PageRank, connected components and triangles.

For PageRank, the edge list is written once as a table bucketed on the source node, in the shared
checkpoint folder.  Each step joins it with the current per-node state (hashed per
bucket, the edges streamed past it: neither shuffled nor sorted) and aggregates on the
receiving node with a partial aggregate, so only per-node partial results cross the
network.  The state is checkpointed every few steps: plans stay short, and a lost
executor recomputes from the last checkpoint instead of from the first step.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialpulse.session import checkpoint_dir, scratch_path, written


def _bucketed_by_source(edges: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``edges`` written once as a table bucketed on ``src``, in the shared checkpoint folder.

    A bucketed scan reports its hash partitioning to the planner (a checkpoint under
    adaptive execution does not), so every join of the edges with per-node state, itself
    hash-partitioned on the node by its aggregate, leaves the edges where they are: each
    step shuffles per-node partial sums only, never the edge list.  Returns the table and
    its name, to be dropped from the catalog once the iterations are done (the files stay
    in the checkpoint folder, like every checkpoint).
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    edges.repartition(parts, "src").write.bucketBy(parts, "src").option("path", scratch_path(spark, table)).saveAsTable(
        table
    )
    return spark.table(table), table


def _checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut.

    Under adaptive execution the checkpoint does not report the partitioning it was
    written with, so the next join shuffles it again; only per-node state is
    checkpointed here, and the edges it meets are in a bucketed table instead.

    The rows are cached first so that the checkpoint writes them instead of computing the
    iteration a second time; the cache is released once the checkpoint holds them.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    state = cached.checkpoint(eager=True)
    cached.unpersist()
    return state


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-5,
    steps_per_checkpoint: int = 5,
    max_iterations: int = 300,
) -> DataFrame:
    """PageRank of every node, scores summing to 1.

    ``nodes`` has a column ``node``; ``edges`` has distinct ``src, dst`` pairs between
    nodes, without self-loops, and passes rank from ``src`` to ``dst``.  A node without
    out-edges spreads its score evenly over all nodes.

    Solved as the linear system ``y = (1 - d) / N + d * P^T y`` (P without the rows of
    dangling nodes), whose solution, scaled to sum 1, is the PageRank vector (Del Corso,
    Gulli and Romani, 2005).  Each power step is then one join of the edges with the
    current scores and one partial aggregate on the receiving node; no global sum of
    dangling scores is needed between steps, so ``steps_per_checkpoint`` steps run as
    one Spark job before the scores are checkpointed.  Starting from ``(1 - d) / N``
    the scores rise monotonically to the solution; iteration stops once no score has
    changed by more than ``tolerance`` relative to itself over the last block of steps;
    with the increments shrinking geometrically at rate at most ``d``, the error left is
    then below about ``tolerance`` relative (measured on the follow graph: 6e-6 left at
    a tolerance of 1e-5).
    """
    checkpoint_dir(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("pagerank")).limit(0)
    base = F.lit((1.0 - damping) / n)
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    weighted, weighted_table = _bucketed_by_source(
        edges.join(out_degree, "src").select("src", "dst", (F.lit(damping) / F.col("out_degree")).alias("w")),
        "pagerank_edges",
    )

    def step(scores: DataFrame | None) -> DataFrame:
        # Scores are kept only for nodes with in-edges; any other source scores the base.
        if scores is None:
            passed = weighted.select("dst", (base * F.col("w")).alias("part"))
        else:
            # Hash the per-node scores of each bucket and stream the edges past them: the
            # edges are neither shuffled nor sorted.
            scores = scores.select(F.col("node").alias("src"), "r").hint("shuffle_hash")
            passed = weighted.join(scores, "src", "left").select(
                "dst", (F.coalesce("r", base) * F.col("w")).alias("part")
            )
        return passed.groupBy(F.col("dst").alias("node")).agg((base + F.sum("part")).alias("r"))

    state = None
    done = 0
    while done < max_iterations:
        block = state
        for _ in range(min(steps_per_checkpoint, max_iterations - done)):
            block = step(block)
            done += 1
        if state is None:
            state = _checkpointed(block)
            continue
        compared = _checkpointed(block.join(state.select("node", F.col("r").alias("r_prev")), "node", "left"))
        change = compared.agg(F.max(F.abs(F.col("r") - F.coalesce("r_prev", base)) / F.col("r"))).first()[0]
        state = compared.select("node", "r")
        # No change to measure means no node has an in-edge: every score is the base.
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank has not converged within max_iterations={max_iterations} steps")
    nodes.sparkSession.sql(f"DROP TABLE IF EXISTS {weighted_table}")
    in_edges = state.agg(F.sum("r"), F.count(F.lit(1))).first()
    total = (in_edges[0] or 0.0) + (n - in_edges[1]) * (1.0 - damping) / n
    scored = nodes.join(state, "node", "left").select(
        "node", (F.coalesce("r", base) / F.lit(total)).alias("pagerank")
    )
    return scored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component as ``label``, ignoring edge direction.

    ``nodes`` has a column ``node``; ``edges`` has ``src, dst`` of the same type, which only
    needs an order.  Edges with a null end or from a node to itself connect nothing.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every edge is
    pulled towards the smallest neighbour of its ends until each node hangs directly on the
    smallest node of its component.  Chains shrink geometrically, and the loop ends only
    when that state is reached.  The smallest neighbours are written before the edges are
    joined with them, so that adaptive execution can split the edges of a hot node.
    """
    spark = edges.sparkSession

    def written(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "components")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    links = written(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
        .distinct()
    )
    while not links.isEmpty():
        nearest = written(
            links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
            .groupBy("node")
            .agg(F.min("low").alias("nearest"))
            .select(F.col("node").alias("low"), F.least("node", "nearest").alias("nearest"))
        )
        pulled = written(links.join(nearest, "low").select("node", F.col("nearest").alias("low")).distinct())
        lowest = written(pulled.groupBy("node").agg(F.min("low").alias("lowest")))
        rest = pulled.join(lowest, "node").where(F.col("low") != F.col("lowest"))
        links = written(
            rest.select(F.col("low").alias("node"), F.col("lowest").alias("low"))
            .unionByName(lowest.select("node", F.col("lowest").alias("low")))
            .distinct()
        )
        # Done when every node has one link, and that link's end has none of its own.
        roots = links.select(F.col("low").alias("node")).distinct()
        hanging = links.join(roots, "node", "left_semi")
        if links.count() == lowest.count() and hanging.isEmpty():
            break
    return nodes.select("node").join(links, "node", "left").select("node", F.coalesce("low", "node").alias("label"))


def triangles_per_node(links: DataFrame) -> DataFrame:
    """``node, triangles``: in how many triangles of the undirected graph ``links`` each node is.

    ``links`` has each pair ``low, high`` once, ``low`` below ``high``.  Every link is directed from the end with
    fewer links to the one with more.  No node then has more than the square root of twice the
    number of links going out, so that pairing those stays small even around a celebrity, whose
    links nearly all come in.  A triangle is found once, at its lowest end, where the link between the two
    others closes it.  Nodes without triangles are left out.
    """
    ends = links.select(F.explode(F.array("low", "high")).alias("node"))
    degrees = written(ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree")), "degrees")
    placed = links
    for end in ("low", "high"):
        place = degrees.select(F.col("node").alias(end), F.struct("degree", "node").alias(f"{end}_place"))
        placed = placed.join(place, end)
    directed = placed.select(F.least("low_place", "high_place").alias("a"), F.greatest("low_place", "high_place").alias("b"))
    directed = written(directed.select(F.col("a.node").alias("src"), "b"), "directed-links")
    pairs = directed.join(directed.select("src", F.col("b").alias("c")), "src").where(F.col("b") < F.col("c"))
    closing = directed.select(F.col("src").alias("second"), F.col("b.node").alias("third"))
    corners = pairs.select(F.col("src").alias("first"), F.col("b.node").alias("second"), F.col("c.node").alias("third"))
    found = corners.join(closing, ["second", "third"])
    nodes = found.select(F.explode(F.array("first", "second", "third")).alias("node"))
    return nodes.groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))


def modularity_communities(links: DataFrame, tolerance: float = 8e-3, max_steps: int = 60) -> DataFrame:
    """``node, community``: groups of nodes with far more links inside than chance would give.

    ``links`` has each pair ``low, high`` once.  Louvain's method (Blondel et al., 2008) with all nodes deciding at
    once: every node looks for the neighbouring community that would raise modularity most.  Only
    half of the nodes, drawn anew for every step, may move, as two neighbours would otherwise keep
    swapping places.  When the steps of a level add less than ``tolerance``, its communities
    become the nodes of the next level, until none merge.  A node only ever joins a community that it is linked
    to.  Communities are named after one of their nodes.

    The links of a level stay where they are, bucketed by one end; each step sends the community of that end
    to those nodes only that may move.
    """
    both = links.select(F.col("low").alias("src"), F.col("high").alias("dst"))
    both = both.unionAll(links.select("high", "low")).withColumn("weight", F.lit(1.0))
    edges, table = _bucketed_by_source(both, "community_links")
    ends = edges.count()
    members = None
    while True:
        strengths = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength"))
        state = written(strengths.withColumn("community", F.col("node")), "communities")
        nodes = state.count()
        between = edges.where("src <> dst")
        rises: list[float] = []
        while len(rises) < max_steps and (len(rises) < 2 or sum(rises[-2:]) > tolerance):
            # Few nodes are sent to all tasks; more are hashed beside the links, which are then not sorted.
            state = written(_moved(between, state, ends, len(rises), hashed=nodes > 200_000), "communities")
            rises.append(state.agg(F.coalesce(F.sum("rise"), F.lit(0.0))).first()[0])
        joined = state.select("node", "community")
        if members is None:
            members = joined
        else:
            joined = joined.withColumnRenamed("community", "joined")
            members = members.join(joined, F.col("community") == joined["node"]).select(members["node"], F.col("joined").alias("community"))
            members = written(members, "community-members")
        merged = state.select("community").distinct().count() < nodes
        if merged:
            for end in ("src", "dst"):
                edges = edges.join(state.select(F.col("node").alias(end), "community"), end).drop(end).withColumnRenamed("community", end)
            edges, next_table = _bucketed_by_source(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "community_links")
        links.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
        if not merged:
            return members
        table = next_table


def _moved(between: DataFrame, state: DataFrame, ends: int, step: int, hashed: bool = True) -> DataFrame:
    """``state`` (``node, strength, community``) after one step, with the ``rise`` in modularity of each move."""
    totals = state.groupBy("community").agg(F.sum("strength").alias("total"))
    placed = state.select("node", "strength", "community").join(totals, "community")

    def may_move(node: str) -> Column:
        return F.pmod(F.xxhash64(node, F.lit(step)), F.lit(2)) == 0

    # Links run both ways, so a node hears from each neighbour as the ``src`` of a link to it.
    told = placed.select(F.col("node").alias("src"), F.col("community").alias("other"), "total")
    told = told.hint("shuffle_hash") if hashed else told
    near = between.where(may_move("dst")).join(told, "src").select(F.col("dst").alias("node"), "other", "weight", "total")
    # Dealt out by node once, which serves the sums per community, the join and the choice.
    near = near.repartition("node").groupBy("node", "other").agg(F.sum("weight").alias("shared"), F.max("total").alias("other_total"))
    own = F.col("other") == F.col("community")
    gain = F.col("shared") - F.col("strength") * F.col("other_total") / ends
    # A node's own share of its community's total must not count against staying.
    staying = F.max(F.when(own, F.col("shared"))).alias("own_shared")
    best = F.max(F.when(~own, F.struct(gain.alias("gain"), F.col("other").alias("other")))).alias("best")
    choice = near.join(placed, "node").groupBy("node").agg(best, staying)
    stay = F.coalesce("own_shared", F.lit(0.0)) - F.col("strength") * (F.col("total") - F.col("strength")) / ends
    rise = F.col("best.gain") - stay
    moves = may_move("node") & (rise > 1e-9)
    return placed.join(choice, "node", "left").select(
        "node",
        "strength",
        F.when(moves, F.col("best.other")).otherwise(F.col("community")).alias("community"),
        F.when(moves, 2 * rise / ends).otherwise(0.0).alias("rise"),
    )
