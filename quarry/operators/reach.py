"""Who can be reached from where in a directed graph: fewest edges and mutual reachability.

Both walk the edges in rounds.  A round sends the rows that changed in the one
before along their edges and keeps the smallest value a vertex has received, so
it is one join and one partially aggregated minimum, whatever the size of a hub.
Rounds are stored in the shared folder: that cuts the lineage, and a stopped run
goes on from its last one.  The number of rounds follows the longest shortest
path, which is short in networks with hubs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import VersionedTable

HOPS_DDL = "id bigint, hops int, changed boolean"
LINKS_DDL = "id bigint, other bigint, forward boolean"
LABELS_DDL = "id bigint, lowest_before bigint, lowest_after bigint, changed boolean"


def _until_settled(table: VersionedTable, start: DataFrame, step: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Store ``start``, then ``step`` of the last stored round, until no row is marked ``changed``."""
    k = table.latest_version()
    if k is None:
        k = table.commit(start, 0)
    active = table.read(k, schema=schema).filter("changed").limit(1).count()
    while active:
        watch = Observation(f"round-{k + 1}")
        following = step(table.read(k, schema=schema)).observe(watch, F.count_if("changed").alias("active"))
        k = table.commit(following, k + 1)
        active = watch.get["active"]
    return table.read(k, schema=schema)


def fewest_hops(spark: SparkSession, edges: DataFrame, start: int, state_dir: str) -> DataFrame:
    """``[id, hops]`` for every vertex that edges lead to from ``start``, itself included with 0."""
    stored_edges = VersionedTable(spark, f"{state_dir}/edges")
    if not stored_edges.exists():
        stored_edges.commit(edges.filter("src != dst").select(F.col("src").alias("id"), "dst"), 0)
    steps = stored_edges.read(0, schema="id bigint, dst bigint")

    def step(reached: DataFrame) -> DataFrame:
        onward = reached.filter("changed").join(steps, "id")
        arrivals = onward.select(F.col("dst").alias("id"), (F.col("hops") + 1).alias("hops"), F.lit(True).alias("arrived"))
        known = reached.select("id", "hops", F.lit(False).alias("arrived"))
        # A vertex first reached now has arrivals only; later arrivals at a known one are never shorter.
        return known.unionByName(arrivals).groupBy("id").agg(F.min("hops").alias("hops"), F.bool_and("arrived").alias("changed"))

    first = spark.createDataFrame([(start, 0, True)], HOPS_DDL)
    return _until_settled(VersionedTable(spark, f"{state_dir}/reached"), first, step, HOPS_DDL).select("id", "hops")


def _spread_labels(links: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """One round of passing on the lowest id before a vertex (along edges) and after it (against them)."""

    def step(labels: DataFrame) -> DataFrame:
        none = F.lit(None).cast("bigint")
        sent = labels.filter("changed").join(links, "id").select(
            F.col("other").alias("id"),
            F.when(F.col("forward"), F.col("lowest_before")).alias("before"),
            F.when(~F.col("forward"), F.col("lowest_after")).alias("after"),
            none.alias("old_before"),
            none.alias("old_after"),
        )
        own = labels.select(
            "id", F.col("lowest_before").alias("before"), F.col("lowest_after").alias("after"),
            F.col("lowest_before").alias("old_before"), F.col("lowest_after").alias("old_after"),
        )
        lower = (F.min("before") < F.min("old_before")) | (F.min("after") < F.min("old_after"))
        return own.unionByName(sent).groupBy("id").agg(
            F.min("before").alias("lowest_before"), F.min("after").alias("lowest_after"), lower.alias("changed")
        )

    return step


def mutual_groups(spark: SparkSession, vertex_ids: DataFrame, edges: DataFrame, state_dir: str) -> DataFrame:
    """``[id, group_id]``: vertices that reach each other share the lowest id among them.

    Every vertex learns the lowest id that leads to it and the lowest that it
    leads to.  Where both are the same id, the vertex is in that id's group.
    The members of a group agree on both, so edges between vertices that do not
    agree are dropped, and the vertices left over start again.  The lowest vertex
    of every connected part is settled each time, so this ends.
    """
    links_table = VersionedTable(spark, f"{state_dir}/links")
    if not links_table.exists():
        plain = edges.filter("src != dst")
        onward = plain.select(F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(True).alias("forward"))
        back = plain.select(F.col("dst").alias("id"), F.col("src").alias("other"), F.lit(False).alias("forward"))
        links_table.commit(onward.unionByName(back), 0)
    settled = F.col("lowest_before") == F.col("lowest_after")
    groups = []
    open_ids = vertex_ids.select("id")
    while True:
        turn = len(groups)
        links = links_table.read(turn, schema=LINKS_DDL)
        start = open_ids.select("id", F.col("id").alias("lowest_before"), F.col("id").alias("lowest_after"), F.lit(True).alias("changed"))
        labels = _until_settled(VersionedTable(spark, f"{state_dir}/labels-{turn}"), start, _spread_labels(links), LABELS_DDL)
        groups.append(labels.filter(settled).select("id", F.col("lowest_before").alias("group_id")))
        unsettled = labels.filter(~settled).select("id", "lowest_before", "lowest_after")
        if not unsettled.limit(1).count():
            return reduce(DataFrame.unionByName, groups)
        if not links_table.has_version(turn + 1):
            agreeing = ["other", "lowest_before", "lowest_after"]
            kept = links.join(unsettled, "id").join(unsettled.withColumnRenamed("id", "other"), agreeing, "left_semi")
            links_table.commit(kept.select("id", "other", "forward"), turn + 1)
        open_ids = unsettled
