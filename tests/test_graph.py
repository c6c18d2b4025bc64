"""PageRank, connected components and communities against direct computations on small random graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from socialpulse.operators.graph import connected_components, pagerank
from socialpulse.plans import follows as follow_plans
from socialpulse.sources.tables import load_tables
from tests.conftest import data_root
from tests.network import network


def _graph(spark, n, edges):
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 1)], "node bigint")
    return nodes, spark.createDataFrame(sorted(edges), "src bigint, dst bigint")


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    n = 60
    edges = {(rng.randint(1, n), rng.randint(1, n)) for _ in range(240)}
    edges = {(a, b) for a, b in edges if a != b}
    nodes, edge_df = _graph(spark, n, edges)
    got = {r["node"]: r["pagerank"] for r in pagerank(nodes, edge_df).collect()}
    out = np.zeros(n)
    for a, _ in edges:
        out[a - 1] += 1
    r = np.full(n, 1 / n)
    for _ in range(2000):
        contrib = np.zeros(n)
        for a, b in edges:
            contrib[b - 1] += r[a - 1] / out[a - 1]
        r = 0.15 / n + 0.85 * contrib + 0.85 * r[out == 0].sum() / n
    expected = {i + 1: r[i] for i in range(n)}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - expected[k]) / expected[k] for k in expected) < 1e-4


def test_components_match_union_find(spark):
    rng = random.Random(5)
    n = 80
    edges = {(rng.randint(1, n), rng.randint(1, n)) for _ in range(50)}
    edges |= {(i, i + 1) for i in range(60, 79)}
    nodes, edge_df = _graph(spark, n, edges)
    got = {r["node"]: r["label"] for r in connected_components(nodes, edge_df).collect()}
    parent = list(range(n + 1))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in range(1, n + 1):
        members.setdefault(find(i), []).append(i)
    expected = {i: min(group) for group in members.values() for i in group}
    assert got == expected


def test_follower_pagerank_matches_power_iteration_on_tables(spark):
    import os

    import pyarrow.parquet as pq

    from socialpulse.plans.follows import follower_pagerank
    from socialpulse.sources.tables import load_tables

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r["user_id"]: r["pagerank"] for r in follower_pagerank(load_tables(spark, folder)).collect()}
    users = np.unique(pq.read_table(f"{folder}/users.parquet").column("id").to_numpy())
    follows = pq.read_table(f"{folder}/follows.parquet").to_pandas()
    follows = follows[
        (follows.follower_id != follows.followee_id)
        & follows.follower_id.isin(users)
        & follows.followee_id.isin(users)
    ].drop_duplicates(["follower_id", "followee_id"])
    index = {u: i for i, u in enumerate(users)}
    n = len(users)
    src = follows.follower_id.map(index).to_numpy()
    dst = follows.followee_id.map(index).to_numpy()
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        step = 0.15 / n + 0.85 * np.bincount(dst, weights=r[src] / out[src], minlength=n) + 0.85 * r[out == 0].sum() / n
        done = np.abs(step - r).max() < 1e-16
        r = step
        if done:
            break
    assert set(got) == set(users.tolist())
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[u] - r[i]) / r[i] for i, u in enumerate(users)) < 1e-4


def test_pagerank_without_edges_is_uniform(spark):
    nodes, edge_df = _graph(spark, 7, set())
    got = {r["node"]: r["pagerank"] for r in pagerank(nodes, edge_df).collect()}
    assert set(got) == set(range(1, 8))
    assert all(abs(v - 1 / 7) < 1e-12 for v in got.values())


def test_pagerank_of_a_star_matches_closed_form(spark):
    # Leaves 2..n follow node 1, which follows nobody: node 1 is the only dangling node.
    n = 5
    nodes, edge_df = _graph(spark, n, {(i, 1) for i in range(2, n + 1)})
    got = {r["node"]: r["pagerank"] for r in pagerank(nodes, edge_df).collect()}
    # Solve r1 = (1 - d) / n + d * (r1 / n + (n - 1) * leaf), leaf = (1 - d) / n + d * r1 / n.
    d = 0.85
    a = np.array([[1 - d / n, -d * (n - 1)], [-d / n, 1.0]])
    r1, leaf = np.linalg.solve(a, np.array([(1 - d) / n, (1 - d) / n]))
    assert abs(got[1] - r1) / r1 < 1e-4
    assert all(abs(got[i] - leaf) / leaf < 1e-4 for i in range(2, n + 1))
    assert abs(sum(got.values()) - 1) < 1e-9


def test_bucketed_edges_meet_node_state_without_a_shuffle(spark):
    from pyspark.sql import functions as F

    from socialpulse.operators.graph import _bucketed_by_source

    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 2)], "src bigint, dst bigint")
    table, name = _bucketed_by_source(edges, "plan_check")
    try:
        state = table.groupBy(F.col("dst").alias("src")).agg(F.count(F.lit(1)).alias("r")).hint("shuffle_hash")
        joined = table.join(state, "src", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        # The only exchange is the aggregate's; the bucketed edges are read in place.
        assert plan.count("Exchange hashpartitioning") == 1
        assert "Bucketed: true" in plan
        assert sorted(tuple(r) for r in joined.select("src", "dst", "r").collect()) == [
            (1, 2, 1), (2, 3, 2), (3, 1, 1), (3, 2, 1)
        ]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_communities_find_planted_circles(spark):
    """Circles of twenty users with a few follows between them, a pair apart and users without follows."""
    dice = random.Random(2)
    circle = {user: user // 20 for user in range(160)}
    follows = [(a, b) for a in circle for b in dice.sample(range(a // 20 * 20, a // 20 * 20 + 20), 6)]
    follows += [(dice.randrange(160), dice.randrange(160)) for _ in range(60)] + [(200, 201), (201, 200), (202, 202), (203, 999)]
    users = [(user, "u", None) for user in [*circle, 200, 201, 202, 203, 203]]
    t = network(spark, users=users, follows=[(a, b, None) for a, b in follows])
    found = {row["user_id"]: (row["community_id"], row["members"]) for row in follow_plans.follow_communities(t).collect()}
    want = {user: (user // 20 * 20, 20) for user in circle}
    want |= {200: (200, 2), 201: (200, 2), 202: (202, 1), 203: (203, 1)}
    assert found == want


def test_communities_of_the_follow_graph_are_as_good_as_greedy_ones(spark):
    t = load_tables(spark, f"{data_root()}/sf0.001")
    links = [tuple(row) for row in follow_plans.follow_links(t).collect()]
    group = {row["user_id"]: row["community_id"] for row in follow_plans.follow_communities(t).collect()}

    def modularity(label):
        ends = Counter(label[user] for link in links for user in link)
        inside = sum(label[a] == label[b] for a, b in links) / len(links)
        return inside - sum((n / (2 * len(links))) ** 2 for n in ends.values())

    # Plain greedy moves of single users, one after another, until none helps.
    near, label = defaultdict(list), {user: user for user in group}
    for a, b in links:
        near[a].append(b)
        near[b].append(a)
    total = Counter({user: len(others) for user, others in near.items()})
    moved = True
    while moved:
        moved = False
        for user, others in near.items():
            total[label[user]] -= len(others)
            shared = Counter(label[other] for other in others)
            shared[label[user]] += 0
            best = max(shared, key=lambda c: (shared[c] - len(others) * total[c] / (2 * len(links)), c == label[user]))
            moved |= best != label[user]
            label[user] = best
            total[best] += len(others)
    assert modularity(group) >= modularity(label)


def test_a_community_step_moves_links_once_and_only_to_nodes_that_may_move(spark):
    from pyspark.sql import functions as F

    from socialpulse.operators.graph import _bucketed_by_source, _moved

    links = [(a, b, 1.0) for a in range(40) for b in range(40) if a != b and a // 8 == b // 8]
    edges, name = _bucketed_by_source(spark.createDataFrame(links, "src bigint, dst bigint, weight double"), "step_check")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        state = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("strength")).withColumn("community", F.col("node"))
        state = state.localCheckpoint()
        lines = _moved(edges, state, len(links), 0)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    # What lies above the scan of the links, from the scan up.
    at = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    above, depth = [], len(lines[at])
    for line in reversed(lines[: at + 1]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            above.append(line[indent:])
            depth = indent
    exchanges = [i for i, line in enumerate(above) if line.startswith("Exchange")]
    assert len(exchanges) == 1
    assert any(line.startswith("Filter") and "xxhash64" in line for line in above[: exchanges[0]])
