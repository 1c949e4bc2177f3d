"""Route graph jobs against plain SQL and a NumPy version of the PageRank recurrence."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as graph_ops
from quarry.operators import reach, successors
from quarry.plans import graph
from quarry.sources.tables import BucketedFiles, VersionedTable
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (graph.route_edges, graph.ROUTE_EDGES_SQL),
    (graph.airport_vertices, graph.AIRPORT_VERTICES_SQL),
    (graph.out_neighbors, graph.OUT_NEIGHBORS_SQL),
    (graph.common_neighbor_count, graph.COMMON_NEIGHBOR_COUNT_SQL),
    (graph.route_triplets, graph.ROUTE_TRIPLETS_SQL),
    (graph.country_pair_routes, graph.COUNTRY_PAIR_ROUTES_SQL),
    (graph.top_hubs_by_out_degree, graph.TOP_HUBS_SQL),
    (graph.route_validation, graph.ROUTE_VALIDATION_SQL),
    (graph.airport_degrees, graph.AIRPORT_DEGREES_SQL),
    (graph.route_reciprocity, graph.ROUTE_RECIPROCITY_SQL),
    (graph.airport_graph_job, graph.COMMON_NEIGHBORS_SQL),
    (graph.fewest_flights_from_airport, graph.FEWEST_FLIGHTS_SQL),
    (graph.airport_pagerank_ten_rounds, graph.PAGERANK_TEN_ROUNDS_SQL),
    (graph.airport_clustering, graph.CLUSTERING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir).collect(), duck_rows(data_dir, sql), rel=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_airline_networks_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)  # the statement's formula for distances is less exact for short ones
    assert_same_rows(graph.airline_network_report(spark, data_dir).collect(), duck_rows(data_dir, graph.AIRLINE_NETWORKS_SQL), rel=1e-6)


def _delta_pagerank(ids, edges, tol, reset=0.15, weighted=False):
    """Plain NumPy version of the delta-propagation recurrence, for comparison."""
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    src = np.array([index[s] for s, _, _ in edges], dtype=np.int64)
    dst = np.array([index[d] for _, d, _ in edges], dtype=np.int64)
    w = np.array([float(x) for _, _, x in edges])
    deg = np.bincount(src, minlength=n).astype(float)
    wsum = np.bincount(src, weights=w, minlength=n)
    share = w / wsum[src] if weighted else 1.0 / deg[src]
    rank = np.full(n, reset)
    delta = np.full(n, reset)
    has_out = deg > 0
    while True:
        sending = has_out & (delta > tol)
        if not sending.any():
            break
        msg = np.where(sending[src], delta[src] * share, 0.0)
        delta = (1 - reset) * np.bincount(dst, weights=msg, minlength=n)
        rank = rank + delta
    return dict(zip(ids, rank))


@pytest.mark.parametrize("weighted", [False, True])
def test_pagerank_matches_numpy(spark, small_dir, weighted):
    ids = [r.id for r in graph.airport_vertices(spark, small_dir).collect()]
    edges = [(r.src, r.dst, r.weight) for r in graph.route_edges(spark, small_dir).collect()]
    expected = _delta_pagerank(ids, edges, 1e-4, weighted=weighted)
    query = graph.weighted_airport_pagerank if weighted else graph.airport_pagerank
    got = {r.id: r.rank for r in query(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9)
    assert min(got.values()) >= 0.15


def test_normalized_ranks_sum_to_vertex_count(spark, small_dir):
    ranks = graph.airport_pagerank_normalized(spark, small_dir)
    n, total = ranks.agg(F.count("*"), F.sum("rank")).first()
    assert total == pytest.approx(n, rel=1e-9)


def test_pagerank_resumes_from_stored_rounds(spark, tmp_path):
    # A made-up five-vertex graph with a dead end and a self-loop.
    edges = spark.createDataFrame(
        [(1, 2, 1), (2, 3, 1), (3, 1, 2), (3, 4, 1), (5, 5, 1), (5, 1, 3)], "src bigint, dst bigint, weight bigint"
    )
    ids = spark.createDataFrame([(i,) for i in range(1, 6)], "id bigint")
    state = str(tmp_path / "pr")
    with pytest.raises(RuntimeError, match="did not converge within 3 rounds"):
        graph_ops.pagerank(spark, ids, edges, state, tol=1e-4, max_iter=3)
    assert VersionedTable(spark, f"{state}/rounds").latest_version() == 3
    resumed = {r.id: r.rank for r in graph_ops.pagerank(spark, ids, edges, state, tol=1e-4).collect()}
    fresh = {r.id: r.rank for r in graph_ops.pagerank(spark, ids, edges, str(tmp_path / "pr2"), tol=1e-4).collect()}
    expected = _delta_pagerank([1, 2, 3, 4, 5], [tuple(r) for r in edges.collect()], 1e-4)
    for k in expected:
        assert resumed[k] == pytest.approx(expected[k], rel=1e-12)
        assert fresh[k] == pytest.approx(expected[k], rel=1e-12)


def test_a_round_leaves_the_edges_in_place(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph_ops, "EDGES_PER_PART", 4)
    edges = spark.createDataFrame([(i % 7, i, 1) for i in range(100)], "src bigint, dst bigint, weight bigint")
    files = BucketedFiles(spark, graph_ops.EDGE_SHARES_DDL, ["src", "part"], 8)
    files.write(graph_ops.edge_shares(edges, weighted=False), str(tmp_path / "shares"))
    shares = files.read(str(tmp_path / "shares"))
    assert shares.groupBy("src", "part").count().agg(F.max("count")).first()[0] < 15  # a hub is spread over parts
    state = spark.range(100).selectExpr("id", "1D AS rank", "1D AS delta", "IF(id < 7, 4, 0) AS parts")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = graph_ops.next_ranks(state, shares, F.col("parts") > 0, 0.15)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    at = next(i for i, line in enumerate(lines) if "FileScan" in line)
    depth, above = lines[at].index("FileScan"), []
    for line in reversed(lines[:at]):  # steps that the edges go through, nearest first
        start = line.index("- ") + 2 if "- " in line else 0
        if start < depth:
            depth = start
            above.append(line[start:].split()[0])
    assert "Bucketed: true" in lines[at] and "SortMergeJoin" in above
    assert "Exchange" not in above[: above.index("SortMergeJoin")]


def test_common_successors_of_a_hub(spark):
    # A made-up hub with 100,000 successors, each of which leads back to it and to the next one.
    n = 100_000
    ring = spark.range(1, n + 1).selectExpr(f"stack(3, 0L, id, id, 0L, id, id % {n} + 1) AS (src, dst)")
    edges = ring.withColumn("weight", F.lit(1))
    counts = graph_ops.common_neighbor_count(edges)
    # The hub and a vertex share the next vertex; two neighbours on the ring share the hub.
    assert {tuple(r) for r in counts.groupBy((F.col("src") == 0).alias("from_hub"), "n_common").count().collect()} == {(True, 1, n), (False, 1, 2 * n)}


@pytest.mark.parametrize("seed", [3, 4])
def test_common_successors_match_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    pairs = {(int(a) ** 2 // 30, int(b)) for a, b in rng.integers(0, 30, size=(260, 2))}
    edges = spark.createDataFrame([(a, b, 1) for a, b in pairs], "src bigint, dst bigint, weight bigint")
    after = {v: {b for a, b in pairs if a == v} for v in range(30)}
    got = {(r.src, r.dst): r.common for r in graph_ops.common_neighbors(edges).collect()}
    assert got == {(a, b): sorted(after[a] & after[b], reverse=True) for a, b in pairs}


def test_edges_leave_the_lookup_whole(spark):
    # Made-up edges of different weight; nothing leads on from 4.
    weights = {(1, 2): 5, (1, 3): 6, (2, 3): 7, (2, 1): 8, (3, 4): 9, (1, 4): 10, (2, 4): 11}
    edges = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "src bigint, dst bigint, weight bigint")
    common = graph_ops.common_neighbors(edges)
    assert {(r.src, r.dst): (r.weight, r.common) for r in common.collect()} == {
        (1, 2): (5, [4, 3]), (1, 3): (6, [4]), (2, 3): (7, [4]), (2, 1): (8, [4, 3]), (3, 4): (9, []), (1, 4): (10, []), (2, 4): (11, [])
    }
    plan = common._jdf.queryExecution().optimizedPlan().toString()
    # The shared successors are the bulk of the data: nothing may join or sort them once they are found.
    above = plan[: plan.index("FlatMapGroupsInArrow")]
    assert "Join" not in above and "Sort" not in above


def test_successors_are_copied_once_per_block(spark):
    # 120 made-up airports that all lead to one another: an edge's row per shared successor would make 1.7 million.
    n = 120
    edges = spark.range(n).toDF("src").crossJoin(spark.range(n).toDF("dst")).withColumn("weight", F.lit(1))
    copies = successors._cells(edges, 4).agg(F.sum(F.size("others"))).first()[0]
    assert copies <= (2 * 4 + 1) * n * n
    assert [tuple(r) for r in graph_ops.common_neighbor_count(edges).groupBy("n_common").count().collect()] == [(n, n * n)]


def test_a_round_broadcasts_nothing(spark):
    state = spark.createDataFrame([(1, 0.15, 0.15, 1), (2, 0.15, 0.15, 0)], graph_ops.PAGERANK_STATE_DDL)
    shares = spark.createDataFrame([(1, 0, 2, 1.0)], graph_ops.EDGE_SHARES_DDL)
    following = graph_ops.next_ranks(state, shares, F.col("parts") > 0, 0.15)
    assert {r.id: round(r["rank"], 6) for r in following.collect()} == {1: 0.15, 2: 0.2775}
    assert "Broadcast" not in following._jdf.queryExecution().executedPlan().toString()


def test_leaderboard_and_lookup(spark, small_dir):
    ranked = (
        graph.airport_pagerank(spark, small_dir)
        .join(graph_ops.listed_airports(spark.read.parquet(f"{small_dir}/airports.parquet")), "id")
        .collect()
    )
    top = graph.country_top10_airports(spark, small_dir).collect()
    for country in graph.TOP_COUNTRIES:
        mine = sorted((r for r in ranked if r.country == country), key=lambda r: (-round(r.rank, 12), r.id))[:10]
        got = sorted((r for r in top if r.country == country), key=lambda r: r.pos)
        assert [r.id for r in got] == [r.id for r in mine]
        assert [r.pos for r in got] == list(range(1, len(mine) + 1))
    lookup = graph.airport_rank_lookup(spark, small_dir).collect()
    named = sorted((r for r in ranked if r.name == graph.LOOKUP_NAME), key=lambda r: r.id)
    if not named:
        assert lookup == []
    else:
        t = named[0]
        assert lookup[0].id == t.id
        assert lookup[0].world_rank == 1 + sum(1 for r in ranked if round(r.rank, 12) > round(t.rank, 12))
        assert lookup[0].country_rank == 1 + sum(
            1 for r in ranked if r.country == t.country and round(r.rank, 12) > round(t.rank, 12)
        )


def test_distinct_destinations_estimate(spark, small_dir):
    est = {r.src: (r.n_routes, r.n_dest) for r in graph.distinct_destinations_approx(spark, small_dir).collect()}
    exact = duck_rows(
        small_dir,
        "SELECT src_airport_id, count(*), count(DISTINCT dst_airport_id) FROM routes "
        "WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL GROUP BY 1",
    )
    assert len(est) == len(exact)
    for src, n, d in exact:
        assert est[src][0] == n
        if d < 100:
            assert est[src][1] == d
        else:
            assert abs(est[src][1] - d) <= 0.05 * d


def test_rank_in_country_matches_brute_force(spark, small_dir):
    rows = graph.airport_rank_in_country(spark, small_dir).collect()
    ranks = {r.id: r.rank for r in graph.airport_pagerank(spark, small_dir).collect()}
    listed = graph_ops.listed_airports(spark.read.parquet(f"{small_dir}/airports.parquet")).collect()
    assert sorted(r.id for r in rows) == sorted(a.id for a in listed)
    by_country = {}
    for a in listed:
        by_country.setdefault(a.country, []).append(round(ranks[a.id], 12))
    for r in rows:
        mine = round(ranks[r.id], 12)
        assert r.country_rank == 1 + sum(1 for x in by_country[r.country] if x > mine)


def test_pagerank_by_country_sums(spark, small_dir):
    got = {r.country: r for r in graph.pagerank_by_country(spark, small_dir).collect()}
    ranks = {r.id: r.rank for r in graph.airport_pagerank(spark, small_dir).collect()}
    listed = graph_ops.listed_airports(spark.read.parquet(f"{small_dir}/airports.parquet")).collect()
    total = sum(ranks.values())
    expected = {}
    for a in listed:
        n, s = expected.get(a.country, (0, 0.0))
        expected[a.country] = (n + 1, s + ranks[a.id])
    assert set(got) == set(expected)
    for country, (n, s) in expected.items():
        assert got[country].n_airports == n
        assert got[country].rank_sum == pytest.approx(s, rel=1e-9)
        assert got[country].share == pytest.approx(s / total, rel=1e-9)


def _reachable(start, successors):
    seen, todo = {start}, [start]
    while todo:
        for nxt in successors.get(todo.pop(), ()):
            if nxt not in seen:
                seen.add(nxt)
                todo.append(nxt)
    return seen


@pytest.mark.parametrize("seed", [1, 2])
def test_mutual_groups_match_brute_force(spark, tmp_path, seed):
    # Made-up sparse graph: cycles, chains, self-loops and vertices without edges.
    rng = np.random.default_rng(seed)
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, 40, size=(55, 2))}
    edges = spark.createDataFrame([(a, b, 1) for a, b in pairs], "src bigint, dst bigint, weight bigint")
    got = {r.id: r.group_id for r in reach.mutual_groups(spark, spark.range(45), edges, str(tmp_path / "g")).collect()}
    successors = {}
    for a, b in pairs:
        successors.setdefault(a, set()).add(b)
    seen = {v: _reachable(v, successors) for v in range(45)}
    assert got == {v: min(u for u in seen[v] if v in seen[u]) for v in range(45)}


def test_round_trip_groups_cover_every_airport(spark, small_dir):
    rows = graph.airport_round_trip_groups(spark, small_dir).collect()
    edges = [(r.src, r.dst) for r in graph.route_edges(spark, small_dir).collect()]
    assert sorted(r.id for r in rows) == sorted(r.id for r in graph.airport_vertices(spark, small_dir).collect())
    group = {r.id: r.group_id for r in rows}
    successors, before = {}, {}
    for a, b in edges:
        successors.setdefault(a, set()).add(b)
        before.setdefault(b, set()).add(a)
    for lowest in set(group.values()):
        members = {v for v, g in group.items() if g == lowest}
        assert members == _reachable(lowest, successors) & _reachable(lowest, before) and min(members) == lowest
    assert all(r.n_airports == sum(1 for g in group.values() if g == r.group_id) for r in rows)
