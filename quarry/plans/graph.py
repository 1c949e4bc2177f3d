"""Airport route graph jobs: edges, vertices, PageRank, leaderboards, neighbours.

Vertices are airports (``airports``) plus any route endpoint not listed there;
edges are airport pairs with routes (``routes``), weighted by route count.
PageRank results are stored in the shared folder under an identity made of the
input tables' sizes and times and the parameters, so the leaderboard and
lookup jobs reuse one ranking, and an interrupted ranking resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph, ranking, reach
from quarry.session import job_dir, run_dir
from quarry.sources.sinks import checked_sink, single_file_sink
from quarry.sources.tables import input_signature, read_table, stored

TOP_COUNTRIES = ["China", "United States"]
LOOKUP_NAME = "Varnel Ridge International Airport"


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


def _listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.listed_airports(read_table(spark, data_dir, "airports"))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.route_edges(_routes(spark, data_dir))


def _vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_vertices(_listed(spark, data_dir), _edges(spark, data_dir))


def _ranks(
    spark: SparkSession, data_dir: str, tol: float | None = 1e-4, max_iter: int = 1000, weighted: bool = False
) -> DataFrame:
    identity = (input_signature(spark, data_dir, ["airports", "routes"]), tol, max_iter, weighted)
    state = job_dir(spark, "pagerank", *identity)
    return graph.pagerank(
        spark, _vertices(spark, data_dir), _edges(spark, data_dir), state, tol=tol, max_iter=max_iter, weighted=weighted
    )


def _ranked_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of listed airports only, with name and country."""
    return _ranks(spark, data_dir).join(_listed(spark, data_dir), "id").select("id", "name", "country", "rank")


def route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed weighted edges of the route graph."""
    return _edges(spark, data_dir)


def airport_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed airports plus unlisted endpoints marked 'Missing'."""
    return _vertices(spark, data_dir)


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted PageRank to tolerance 0.0001, not rescaled."""
    return _ranks(spark, data_dir)


def airport_pagerank_ten_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted PageRank after exactly ten synchronous rounds."""
    return _ranks(spark, data_dir, tol=None, max_iter=10)


def weighted_airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank passing rank in proportion to route counts."""
    return _ranks(spark, data_dir, weighted=True)


def airport_pagerank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank rescaled so the ranks sum to the number of vertices."""
    return graph.normalized_ranks(_ranks(spark, data_dir))


def country_top10_airports(spark: SparkSession, data_dir: str, countries: list[str] | None = None) -> DataFrame:
    """The ten highest-ranked listed airports of each named country."""
    countries = countries or TOP_COUNTRIES
    ranked = _ranked_listed(spark, data_dir).filter(F.col("country").isin(countries))
    order = [graph.rank_key(F.col("rank")).desc(), F.col("id").asc()]
    top = ranking.top_k_per_group(ranked, ["country"], order, 10)
    return top.select("country", "pos", "id", "name", "rank")


def airport_rank_lookup(spark: SparkSession, data_dir: str, target_name: str = LOOKUP_NAME) -> DataFrame:
    """World and in-country rank of the listed airport with the given name (lowest id)."""
    ranked = _ranked_listed(spark, data_dir)
    target = ranked.filter(F.col("name") == target_name).orderBy("id").limit(1)
    found = target.select("rank", "country").first()
    if found is None:
        return target.select("id", "country", "rank", F.lit(None).cast("bigint").alias("world_rank"),
                             F.lit(None).cast("bigint").alias("country_rank"))
    t_rank = graph.rank_key(F.lit(found["rank"]))
    t_country = found["country"]
    key = graph.rank_key(F.col("rank"))
    counts = ranked.agg(
        ranking.count_strictly_greater_rank(key, t_rank).alias("world_rank"),
        ranking.count_strictly_greater_rank(F.when(F.col("country") == t_country, key), t_rank).alias("country_rank"),
    )
    world, country = counts.first()
    return target.select(
        "id", "country", "rank",
        F.lit(world).cast("bigint").alias("world_rank"),
        F.lit(country).cast("bigint").alias("country_rank"),
    )


def airport_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed airport's competition rank within its own country."""
    ranked = _ranked_listed(spark, data_dir)
    return ranking.rank_in_group(ranked.withColumn("_k", graph.rank_key(F.col("rank"))), "country", "_k", "country_rank").select(
        "id", "country", "rank", "country_rank"
    )


def pagerank_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's listed airports, their summed PageRank and its share of the total.

    The share is over all vertices, unlisted ones included, so the shares of
    listed countries sum to less than one when unlisted endpoints hold rank.
    """
    ranks = _ranks(spark, data_dir)
    total = ranks.agg(F.sum("rank")).first()[0]
    per_country = _ranked_listed(spark, data_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_airports"), F.sum("rank").alias("rank_sum")
    )
    return per_country.withColumn("share", F.col("rank_sum") / F.lit(float(total)))


def fewest_flights_from_airport(spark: SparkSession, data_dir: str, start_name: str = LOOKUP_NAME) -> DataFrame:
    """The fewest flights from the named airport to every vertex; null where none lead there.

    The listed airport of exactly that name with the lowest id is the start;
    without one there are no rows.
    """
    vertices = _vertices(spark, data_dir).select("id")
    start = _listed(spark, data_dir).filter(F.col("name") == start_name).agg(F.min("id")).first()[0]
    if start is None:
        return vertices.select("id", F.lit(None).cast("int").alias("flights")).limit(0)
    state = job_dir(spark, "fewest_flights", input_signature(spark, data_dir, ["routes"]), start)
    reached = reach.fewest_hops(spark, _edges(spark, data_dir), start, state)
    return vertices.join(reached, "id", "left").select("id", F.col("hops").alias("flights"))


def airport_round_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of airports that can all be flown to from one another and back, with their size."""
    state = job_dir(spark, "round_trip_groups", input_signature(spark, data_dir, ["airports", "routes"]))
    groups = reach.mutual_groups(spark, _vertices(spark, data_dir), _edges(spark, data_dir), state)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_airports"))
    return groups.join(sizes, "group_id").select("id", "group_id", "n_airports")


def airport_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole graph job: rank, report leaderboards and the lookup, write common successors.

    Reports go to Parquet tables in the job folder; the common-successor rows
    are written as one file and returned as read back from it.
    """
    out = run_dir(spark, "airport_graph_job")
    country_top10_airports(spark, data_dir).write.parquet(f"{out}/country_top10")
    airport_rank_lookup(spark, data_dir).write.parquet(f"{out}/rank_lookup")
    common = graph.common_neighbors(stored(_edges(spark, data_dir), "edges"))
    single_file_sink(common, f"{out}/common_successors")
    return spark.read.parquet(f"{out}/common_successors")


def out_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted destinations of every airport with outgoing routes."""
    return graph.out_neighbors(_edges(spark, data_dir))


def common_neighbor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of destinations shared by the two ends of each edge."""
    return graph.common_neighbor_count(stored(_edges(spark, data_dir), "edges"))


def airport_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each airport's neighbours are linked with one another, to tell hubs from meshed regions."""
    return graph.clustering(_vertices(spark, data_dir), _edges(spark, data_dir))


def airline_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many connections and airports each airline serves, which it alone flies, and how far they reach."""
    places = read_table(spark, data_dir, "airports").select(F.col("airport_id").alias("id"), "latitude", "longitude").dropDuplicates(["id"])
    return graph.airline_networks(_routes(spark, data_dir), places)


def route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with both endpoints' names and countries."""
    return graph.triplets(_edges(spark, data_dir), _vertices(spark, data_dir))


def country_pair_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows and distinct airport pairs between listed airports, by country pair.

    Routes are first counted per airport pair (partial aggregation), so the
    joins to the airport table see one row per pair, not per route.
    """
    pairs = _edges(spark, data_dir)
    listed = _listed(spark, data_dir)
    s = listed.select(F.col("id").alias("src"), F.col("country").alias("src_country"))
    d = listed.select(F.col("id").alias("dst"), F.col("country").alias("dst_country"))
    return (
        pairs.join(s, "src").join(d, "dst")
        .groupBy("src_country", "dst_country")
        .agg(F.sum("weight").alias("n_routes"), F.count(F.lit(1)).alias("n_pairs"))
    )


def top_hubs_by_out_degree(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vertices with the most distinct destinations."""
    degrees = _edges(spark, data_dir).groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("weight").alias("n_routes")
    )
    top = ranking.top_k(degrees, [F.col("out_degree").desc(), F.col("id").asc()], k)
    names = _listed(spark, data_dir).select("id", "name")
    return top.join(names, "id", "left").select(
        "pos", "id", F.coalesce("name", F.lit(graph.MISSING)).alias("name"), "out_degree", "n_routes"
    )


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex's distinct destinations and origins and its route counts each way.

    Both directions are partial aggregates over the edge table (one row per
    airport pair), so a hub is reduced in every map task; the two sides meet
    in one full outer join on vertex id, then take names from the vertex table.
    """
    edges = _edges(spark, data_dir)
    out = edges.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("weight").alias("routes_out")
    )
    inc = edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("weight").alias("routes_in")
    )
    zero = F.lit(0).cast("bigint")
    return (
        _vertices(spark, data_dir)
        .join(out, "id", "left")
        .join(inc, "id", "left")
        .select(
            "id", "name", "country",
            F.coalesce("out_degree", zero).alias("out_degree"),
            F.coalesce("in_degree", zero).alias("in_degree"),
            F.coalesce("routes_out", zero).alias("routes_out"),
            F.coalesce("routes_in", zero).alias("routes_in"),
        )
    )


def route_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin country: directed edges, how many have the reverse edge, and that share.

    The reverse test is a left semi-style equi-join of the edge table with
    itself on swapped endpoints (one row per airport pair on each side), so
    no pairs are generated beyond the edges themselves.  Self-loops count as
    their own reverse.  Unlisted origins fall under 'Missing'.
    """
    edges = _edges(spark, data_dir).select("src", "dst")
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(True).alias("_r"))
    flagged = edges.join(reverse, ["src", "dst"], "left")
    countries = _vertices(spark, data_dir).select(F.col("id").alias("src"), "country")
    return (
        flagged.join(countries, "src", "left")
        .groupBy(F.coalesce("country", F.lit(graph.MISSING)).alias("country"))
        .agg(F.count(F.lit(1)).alias("n_edges"), F.count("_r").alias("n_reciprocated"))
        .withColumn("share", F.col("n_reciprocated") / F.col("n_edges"))
    )


def route_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count route rows by endpoint status; store the unusable rows with their status."""
    routes = _routes(spark, data_dir)
    ids = _listed(spark, data_dir).select("id")
    s = ids.select(F.col("id").alias("src_airport_id"), F.lit(True).alias("_s"))
    d = ids.select(F.col("id").alias("dst_airport_id"), F.lit(True).alias("_d"))
    status = (
        F.when(F.col("src_airport_id").isNull() | F.col("dst_airport_id").isNull(), F.lit("null_endpoint"))
        .when(F.col("_s").isNull() | F.col("_d").isNull(), F.lit("unknown_airport"))
        .otherwise(F.lit("ok"))
    )
    classified = (
        routes.join(s, "src_airport_id", "left").join(d, "dst_airport_id", "left")
        .withColumn("status", status)
        .select(*routes.columns, "status")
    )
    statuses = checked_sink(classified, F.col("status") != "ok", ["status"], run_dir(spark, "route_quarantine"))
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def distinct_destinations_approx(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Route rows and an HLL estimate of distinct destinations per source.

    The sketch holds exact coupons while a source has few destinations and
    switches to HLL registers (relative error about 0.8% at ``lg_k=14``)
    beyond that; sketches merge across partitions, so a hub is pre-aggregated
    in every map task.
    """
    routes = _routes(spark, data_dir).filter(
        F.col("src_airport_id").isNotNull() & F.col("dst_airport_id").isNotNull()
    )
    return routes.groupBy(F.col("src_airport_id").alias("src")).agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("dst_airport_id", lg_k)).alias("n_dest"),
    )


# Plain SQL (DuckDB dialect) for the exact graph results.
EDGES_CTE = """
edges AS (
  SELECT src_airport_id AS src, dst_airport_id AS dst, count(*)::BIGINT AS weight FROM routes
  WHERE src_airport_id IS NOT NULL AND dst_airport_id IS NOT NULL GROUP BY ALL
),
listed AS (SELECT airport_id AS id, any_value(name) AS name, any_value(country) AS country FROM airports GROUP BY 1)
"""

ROUTE_EDGES_SQL = f"WITH {EDGES_CTE} SELECT src, dst, weight FROM edges"

AIRPORT_VERTICES_SQL = f"""WITH {EDGES_CTE},
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT id, name, country, true AS known FROM listed
UNION ALL SELECT id, 'Missing', 'Missing', false FROM ends WHERE id NOT IN (SELECT id FROM listed)"""

OUT_NEIGHBORS_SQL = f"""WITH {EDGES_CTE}
SELECT src AS id, list_sort(list(DISTINCT dst)) AS neighbors, count(DISTINCT dst)::INTEGER AS n FROM edges GROUP BY src"""

COMMON_NEIGHBOR_COUNT_SQL = f"""WITH {EDGES_CTE}
SELECT e.src, e.dst, count(b.dst)::BIGINT AS n_common
FROM edges e LEFT JOIN edges a ON a.src = e.src LEFT JOIN edges b ON b.src = e.dst AND b.dst = a.dst
GROUP BY e.src, e.dst"""

COMMON_NEIGHBORS_SQL = f"""WITH {EDGES_CTE},
nb AS (SELECT src AS id, list(dst) AS nbrs FROM edges GROUP BY src)
SELECT e.src, e.dst, e.weight,
       list_reverse_sort(list_intersect(coalesce(s.nbrs, []), coalesce(d.nbrs, []))) AS common
FROM edges e LEFT JOIN nb s ON s.id = e.src LEFT JOIN nb d ON d.id = e.dst"""

ROUTE_TRIPLETS_SQL = f"""WITH {EDGES_CTE}
SELECT e.src, e.dst, e.weight,
       coalesce(s.name, 'Missing') AS src_name, coalesce(s.country, 'Missing') AS src_country,
       coalesce(d.name, 'Missing') AS dst_name, coalesce(d.country, 'Missing') AS dst_country
FROM edges e LEFT JOIN listed s ON s.id = e.src LEFT JOIN listed d ON d.id = e.dst"""

CLUSTERING_SQL = f"""WITH {EDGES_CTE},
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM listed),
links AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
n AS (SELECT a AS id, count(*)::BIGINT AS n FROM links GROUP BY a),
t AS (SELECT x.a AS id, count(*)::BIGINT AS t FROM links x JOIN links y ON x.a = y.a AND x.b < y.b JOIN links z ON z.a = x.b AND z.b = y.b GROUP BY 1)
SELECT id, coalesce(n, 0)::BIGINT AS n_linked, coalesce(t, 0)::BIGINT AS n_triangles,
       CASE WHEN n >= 2 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM ends LEFT JOIN n USING (id) LEFT JOIN t USING (id)"""

AIRLINE_NETWORKS_SQL = """
WITH places AS (SELECT airport_id AS id, any_value(radians(latitude)) AS lat, any_value(radians(longitude)) AS lon FROM airports GROUP BY 1),
c AS (
  SELECT DISTINCT airline, s.id AS src, d.id AS dst,
         6371 * acos(greatest(-1, least(1, sin(s.lat) * sin(d.lat) + cos(s.lat) * cos(d.lat) * cos(s.lon - d.lon)))) AS km
  FROM routes JOIN places s ON s.id = src_airport_id JOIN places d ON d.id = dst_airport_id WHERE s.id <> d.id
),
shared AS (SELECT *, count(*) OVER (PARTITION BY src, dst) AS airlines FROM c)
SELECT airline, count(*)::BIGINT AS n_connections, count(*) FILTER (WHERE airlines = 1)::BIGINT AS n_sole,
       (SELECT count(DISTINCT p) FROM (SELECT src AS p FROM c x WHERE x.airline = shared.airline UNION ALL SELECT dst FROM c x WHERE x.airline = shared.airline))::BIGINT AS n_airports,
       avg(km) AS mean_km, max(km) AS longest_km
FROM shared GROUP BY airline"""

COUNTRY_PAIR_ROUTES_SQL = f"""WITH {EDGES_CTE}
SELECT s.country AS src_country, d.country AS dst_country, sum(weight)::BIGINT AS n_routes, count(*)::BIGINT AS n_pairs
FROM edges e JOIN listed s ON s.id = e.src JOIN listed d ON d.id = e.dst GROUP BY 1, 2"""

TOP_HUBS_SQL = f"""WITH {EDGES_CTE},
deg AS (SELECT src AS id, count(*)::BIGINT AS out_degree, sum(weight)::BIGINT AS n_routes FROM edges GROUP BY src)
SELECT (row_number() OVER (ORDER BY out_degree DESC, deg.id))::INTEGER AS pos, deg.id,
       coalesce(l.name, 'Missing') AS name, out_degree, n_routes
FROM deg LEFT JOIN listed l ON l.id = deg.id ORDER BY out_degree DESC, deg.id LIMIT 10"""

AIRPORT_DEGREES_SQL = f"""WITH {EDGES_CTE},
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM listed),
o AS (SELECT src AS id, count(*)::BIGINT AS d, sum(weight)::BIGINT AS r FROM edges GROUP BY src),
i AS (SELECT dst AS id, count(*)::BIGINT AS d, sum(weight)::BIGINT AS r FROM edges GROUP BY dst)
SELECT ends.id, coalesce(l.name, 'Missing') AS name, coalesce(l.country, 'Missing') AS country,
       coalesce(o.d, 0)::BIGINT AS out_degree, coalesce(i.d, 0)::BIGINT AS in_degree,
       coalesce(o.r, 0)::BIGINT AS routes_out, coalesce(i.r, 0)::BIGINT AS routes_in
FROM ends LEFT JOIN listed l USING (id) LEFT JOIN o USING (id) LEFT JOIN i USING (id)"""

ROUTE_RECIPROCITY_SQL = f"""WITH {EDGES_CTE}
SELECT coalesce(l.country, 'Missing') AS country, count(*)::BIGINT AS n_edges,
       count(r.src)::BIGINT AS n_reciprocated, count(r.src) / count(*) AS share
FROM edges e LEFT JOIN edges r ON r.src = e.dst AND r.dst = e.src LEFT JOIN listed l ON l.id = e.src
GROUP BY 1"""

FEWEST_FLIGHTS_SQL = f"""WITH RECURSIVE {EDGES_CTE},
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM listed),
start AS (SELECT min(id) AS id FROM listed WHERE name = '{LOOKUP_NAME}'),
walk(id, flights) AS (
  SELECT id, 0 FROM start WHERE id IS NOT NULL
  UNION SELECT e.dst, w.flights + 1 FROM walk w JOIN edges e ON e.src = w.id WHERE w.flights < 30
),
best AS (SELECT id, min(flights)::INTEGER AS flights FROM walk GROUP BY id)
SELECT ends.id, best.flights FROM ends LEFT JOIN best USING (id) WHERE (SELECT id FROM start) IS NOT NULL"""

ROUTE_VALIDATION_SQL = f"""WITH {EDGES_CTE}
SELECT CASE WHEN src_airport_id IS NULL OR dst_airport_id IS NULL THEN 'null_endpoint'
            WHEN src_airport_id NOT IN (SELECT id FROM listed) OR dst_airport_id NOT IN (SELECT id FROM listed)
            THEN 'unknown_airport' ELSE 'ok' END AS status, count(*)::BIGINT AS n
FROM routes GROUP BY 1"""



def _unrolled_pagerank_sql(rounds: int) -> str:
    """``rounds`` synchronous PageRank steps from 0.15, one CTE per step."""
    steps = [
        f"""r{k + 1} AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(m.s, 0) AS rank FROM ends v LEFT JOIN (
    SELECT e.dst, sum(r.rank / deg.d) AS s FROM r{k} r JOIN edges e ON e.src = r.id JOIN deg ON deg.src = r.id
    GROUP BY e.dst) m ON m.dst = v.id
)"""
        for k in range(rounds)
    ]
    return f"""WITH {EDGES_CTE},
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT id FROM listed),
deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
r0 AS (SELECT id, 0.15::DOUBLE AS rank FROM ends),
{", ".join(steps)}
SELECT id, rank FROM r{rounds}"""


PAGERANK_TEN_ROUNDS_SQL = _unrolled_pagerank_sql(10)
