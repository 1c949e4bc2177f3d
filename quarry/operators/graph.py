"""Directed graph operators over edge and vertex tables.

Edges are ``[src, dst, weight]`` and vertices ``[id, name, country, known]``.
Everything is joins and aggregates; PageRank is a driver loop whose rounds are
stored in the shared folder, which both cuts the lineage each round and lets a
stopped run resume from its last completed round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators.successors import shared_successor_counts, shared_successors
from quarry.sources.tables import BucketedFiles, VersionedTable, stored

MISSING = "Missing"
EARTH_RADIUS_KM = 6371
PAGERANK_STATE_DDL = "id bigint, rank double, delta double, parts int"
EDGE_SHARES_DDL = "src bigint, part int, dst bigint, share double"
EDGES_PER_PART = 1 << 16  # a vertex with more edges has them in several parts


def route_edges(routes: DataFrame, src: str = "src_airport_id", dst: str = "dst_airport_id") -> DataFrame:
    """One directed edge per (src, dst) pair, weighted by its number of rows.

    Rows with a null endpoint are dropped; self-loops are kept.  The count is
    partially aggregated, so a hub that sources a large share of the rows is
    pre-counted in every map task.
    """
    return (
        routes.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def listed_airports(airports: DataFrame) -> DataFrame:
    """``[id, name, country]`` once per airport id (repeated rows are copies)."""
    return airports.select(F.col("airport_id").alias("id"), "name", "country").dropDuplicates(["id"])


def graph_vertices(listed: DataFrame, edges: DataFrame) -> DataFrame:
    """Every listed vertex plus every edge endpoint; unlisted ones are 'Missing'."""
    endpoints = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    unlisted = endpoints.join(listed.select("id"), "id", "left_anti").select(
        "id", F.lit(MISSING).alias("name"), F.lit(MISSING).alias("country"), F.lit(False).alias("known")
    )
    return listed.withColumn("known", F.lit(True)).unionByName(unlisted)


def out_neighbors(edges: DataFrame) -> DataFrame:
    """Sorted distinct successors of every vertex with an outgoing edge."""
    return (
        edges.groupBy(F.col("src").alias("id"))
        .agg(F.sort_array(F.collect_set("dst")).alias("neighbors"))
        .withColumn("n", F.size("neighbors"))
    )


def common_neighbors(edges: DataFrame) -> DataFrame:
    """For every edge, the successors shared by its two endpoints, descending; ``[]`` if there are none."""
    return shared_successors(edges)


def common_neighbor_count(edges: DataFrame) -> DataFrame:
    """For every edge, how many successors its two endpoints share."""
    return shared_successor_counts(edges).select("src", "dst", "n_common")


def clustering(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``[id, n_linked, n_triangles, clustering]``: how many of a vertex's neighbours are linked with one another.

    Direction and self-loops do not count.  Each link is turned towards the end
    with more neighbours; every triangle then has one link whose two ends lead
    to its third vertex, and is found there once.
    """
    pairs = edges.filter("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    links = stored(pairs, "links")
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_linked"))
    sized = links.join(degrees.toDF("a", "a_n"), "a").join(degrees.toDF("b", "b_n"), "b")
    upwards = F.col("a_n") <= F.col("b_n")  # a is the smaller id, which decides between equal ones
    turned = stored(sized.select(F.when(upwards, F.col("a")).otherwise(F.col("b")).alias("src"), F.when(upwards, F.col("b")).otherwise(F.col("a")).alias("dst"), F.lit(1).cast("bigint").alias("weight")), "links")
    n = F.size("common").cast("bigint")
    ends = F.array(F.struct(F.col("src").alias("id"), n.alias("n")), F.struct(F.col("dst").alias("id"), n.alias("n")))
    thirds = F.transform("common", lambda v: F.struct(v.alias("id"), F.lit(1).cast("bigint").alias("n")))
    corners = shared_successors(turned).select(F.inline(F.concat(ends, thirds)))
    triangles = corners.groupBy("id").agg(F.sum("n").alias("n_triangles"))
    zero = F.lit(0).cast("bigint")
    counted = vertices.select("id").join(degrees, "id", "left").join(triangles, "id", "left").select(
        "id", F.coalesce("n_linked", zero).alias("n_linked"), F.coalesce("n_triangles", zero).alias("n_triangles")
    )
    possible = F.col("n_linked") * (F.col("n_linked") - 1) / 2
    return counted.withColumn("clustering", F.when(F.col("n_linked") >= 2, F.col("n_triangles") / possible))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two places given in degrees, on a sphere of the Earth's mean radius."""
    half_lat, half_lon = (F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2)
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def airline_networks(routes: DataFrame, places: DataFrame) -> DataFrame:
    """Per airline: connections, those it alone flies, airports served, mean and greatest length.

    ``places`` has one row per airport with ``id``, ``latitude`` and
    ``longitude``; routes between other airports, and from one to itself, are
    left out.  Route rows are reduced to distinct connections before any join.
    """
    flown = routes.filter("src_airport_id <> dst_airport_id").select("airline", F.col("src_airport_id").alias("src"), F.col("dst_airport_id").alias("dst")).distinct()
    known = stored(
        flown.join(places.toDF("src", "lat1", "lon1"), "src").join(places.toDF("dst", "lat2", "lon2"), "dst")
        .select("airline", "src", "dst", great_circle_km(*[F.col(c) for c in ("lat1", "lon1", "lat2", "lon2")]).alias("km")),
        "connections",
    )
    sizes = known.groupBy("airline").agg(F.count(F.lit(1)).alias("n_connections"), F.avg("km").alias("mean_km"), F.max("km").alias("longest_km"))
    alone = known.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"), F.min("airline").alias("airline")).filter("n = 1")
    sole = alone.groupBy("airline").agg(F.count(F.lit(1)).alias("n_sole"))
    served = known.select("airline", F.explode(F.array("src", "dst")).alias("id")).distinct().groupBy("airline").agg(F.count(F.lit(1)).alias("n_airports"))
    return sizes.join(sole, "airline", "left").join(served, "airline").select(
        "airline", "n_connections", F.coalesce("n_sole", F.lit(0)).cast("bigint").alias("n_sole"), "n_airports", "mean_km", "longest_km"
    )


def triplets(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges with name and country of both endpoints."""
    s = vertices.select(F.col("id").alias("src"), F.col("name").alias("src_name"), F.col("country").alias("src_country"))
    d = vertices.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"), F.col("country").alias("dst_country"))
    return edges.join(s, "src", "left").join(d, "dst", "left").select(
        "src", "dst", "weight",
        F.coalesce("src_name", F.lit(MISSING)).alias("src_name"),
        F.coalesce("src_country", F.lit(MISSING)).alias("src_country"),
        F.coalesce("dst_name", F.lit(MISSING)).alias("dst_name"),
        F.coalesce("dst_country", F.lit(MISSING)).alias("dst_country"),
    )


def edge_shares(edges: DataFrame, weighted: bool) -> DataFrame:
    """``[src, part, dst, share]``: what part of a vertex's rank each of its edges passes on.

    The edges of a vertex are numbered off into as many parts as keep each
    near ``EDGES_PER_PART``, so those of a hub can lie in different places.
    """
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"), F.sum("weight").alias("wsum"))
    share = F.col("weight") / F.col("wsum") if weighted else F.lit(1.0) / F.col("deg")
    part = F.pmod(F.xxhash64("dst"), F.ceil(F.col("deg") / EDGES_PER_PART)).cast("int")
    return edges.join(out, "src").select("src", part.alias("part"), "dst", share.cast("double").alias("share"))


def next_ranks(state: DataFrame, shares: DataFrame, sending: Column, reset: float) -> DataFrame:
    """The state after one round in which the ``sending`` vertices pass on their last change.

    With ``shares`` bucketed by ``src`` and ``part`` only the vertices travel to
    the edges, and the sums that the edges give back.  Neither side is broadcast:
    that would take it through the driver again in every round.
    """
    senders = state.filter(sending).select(F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "delta")
    received = (
        senders.join(shares.hint("merge"), ["src", "part"])
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("delta") * F.col("share")).alias("received"))
    )
    delta = (F.lit(1.0 - reset) * F.coalesce(F.col("received"), F.lit(0.0))).alias("delta")
    return state.join(received.hint("merge"), "id", "left").select("id", (F.col("rank") + delta).alias("rank"), delta, "parts")


def pagerank(
    spark: SparkSession,
    vertex_ids: DataFrame,
    edges: DataFrame,
    state_dir: str,
    tol: float | None = 1e-4,
    reset: float = 0.15,
    max_iter: int = 1000,
    weighted: bool = False,
) -> DataFrame:
    """Delta-propagation PageRank; returns ``[id, rank]`` for every vertex.

    Every vertex starts at ``rank = delta = reset``.  Each round, vertices with
    ``delta > tol`` (all vertices when ``tol`` is None) send ``delta`` along
    their out-edges, split evenly (or by edge weight when ``weighted``); a
    vertex's new delta is ``(1 - reset)`` times what it receives and is added
    to its rank.  The loop stops after a round in which nothing is sent, or
    after ``max_iter`` rounds, which is an error if a tolerance was given.  With ``tol=None`` and ``max_iter=k`` this is
    exactly ``k`` synchronous rounds of ``r = reset + (1 - reset) * sum(r/deg)``.

    The edges are stored once, bucketed, and stay where they are.  Round ``k``
    is committed to ``state_dir`` as version ``k``; calling again with the same
    folder resumes from the last committed round.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = BucketedFiles(spark, EDGE_SHARES_DDL, ["src", "part"], buckets)
    shares_table = VersionedTable(spark, f"{state_dir}/edge_shares_{buckets}")
    if not shares_table.exists():
        shares_table.commit_with(0, lambda path, attempt: files.write(edge_shares(edges, weighted), path))
    shares = files.read(shares_table.path(0))

    table = VersionedTable(spark, f"{state_dir}/rounds")
    latest = table.latest_version()
    if latest is None:
        parts = shares.groupBy(F.col("src").alias("id")).agg((F.max("part") + 1).alias("parts"))
        start = vertex_ids.select("id").join(parts, "id", "left").select(
            "id", F.lit(reset).alias("rank"), F.lit(reset).alias("delta"), F.coalesce("parts", F.lit(0)).alias("parts")
        )
        latest = table.commit(start, 0)

    sending = F.col("parts") > 0 if tol is None else (F.col("parts") > 0) & (F.col("delta") > tol)
    # Senders of the next round are counted while each round is written
    # (an observed metric of the write), so checking for convergence costs
    # no extra pass; only a resumed run counts its starting round once.
    senders = table.read(latest, schema=PAGERANK_STATE_DDL).filter(sending).limit(1).count()
    k = latest
    while senders and k < max_iter:
        following = next_ranks(table.read(k, schema=PAGERANK_STATE_DDL), shares, sending, reset)
        watch = Observation(f"pagerank-round-{k + 1}")
        table.commit(following.observe(watch, F.count_if(sending).alias("senders")), k + 1)
        senders = watch.get["senders"]
        k += 1
    if senders and tol is not None:
        raise RuntimeError(f"PageRank did not converge within {max_iter} rounds; call again with a higher max_iter to go on")
    return table.read(schema=PAGERANK_STATE_DDL).select("id", "rank")


def normalized_ranks(ranks: DataFrame) -> DataFrame:
    """Ranks rescaled to sum to the number of vertices (scalar subqueries, no join)."""
    v, r = ranks.agg(F.count(F.lit(1)).alias("v"), F.sum("rank").alias("r")).first()
    return ranks.select("id", (F.col("rank") * v / r).alias("rank"))


def rank_key(rank: Column, digits: int = 12) -> Column:
    """The rank rounded for ordering and ties.

    Sums of the same messages in a different order differ in the last bits;
    rounding to 12 decimals makes mathematically equal ranks compare equal.
    """
    return F.round(rank, digits)
