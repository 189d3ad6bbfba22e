"""Graph jobs over line-ups and results.

* ``teammate_components``       - connected clusters of the teammate graph
* ``player_separation_degrees`` - teammate-link distance from one player
* ``team_pagerank``             - PageRank of teams per competition over defeats

The teammate graph is never materialised as player pairs: a line-up of n
players is linked as a star (every player to the line-up's smallest name),
which has the same connected components with n - 1 edges instead of
n(n - 1)/2, and distances are walked on the bipartite player-line-up graph.
Both iterate joins until nothing changes; each round cuts its lineage with a
table written to the shared checkpoint folder.

PageRank is a power iteration over DataFrames for all competitions at once, on
the aggregated result graph (one weighted edge per ordered pair of teams).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import matches as M
from pitchline.session import cut_lineage, materialize
from pitchline.sources.tables import match_stats


def _players(arr: str) -> Column:
    return F.array_distinct(F.filter(F.transform(F.col(arr), lambda x: F.trim(x)), lambda x: x.isNotNull()))


def lineups(df: DataFrame) -> DataFrame:
    """One row per side of each distinct record: (lineup, players)."""
    recs = df.select(*M.record_fingerprint(df), "team1_startings", "team2_startings") \
             .dropDuplicates(["_fp"])
    sides = recs.select("_fp", F.inline(F.array(
        F.struct(F.lit(1).alias("side"), _players("team1_startings").alias("players")),
        F.struct(F.lit(2).alias("side"), _players("team2_startings").alias("players")))))
    return sides.where(F.size("players") > 0).select(
        F.struct("_fp", "side").alias("lineup"), "players")


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's result in the shared checkpoint folder."""
    return materialize(df, "graph-round")


# ------------------------------------------------------------- components

def teammate_components(df: DataFrame) -> DataFrame:
    """Min-label propagation with pointer jumping over star edges."""
    ups = lineups(df)
    edges = ups.select(F.array_min("players").alias("a"), F.explode("players").alias("b")) \
               .where(F.col("a") != F.col("b")).distinct()
    edges = _cut(edges)
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = _cut(ups.select(F.explode("players").alias("node")).distinct()
                  .withColumn("label", F.col("node")))
    while True:
        offers = both.join(labels.withColumnRenamed("node", "a"), "a") \
                     .select(F.col("b").alias("node"), "label")
        merged = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        # pointer jumping: take the label of the label, which halves chain lengths
        jumped = (merged.alias("m").join(merged.alias("p"), F.col("m.label") == F.col("p.node"), "left")
                  .select(F.col("m.node").alias("node"),
                          F.least(F.col("m.label"), F.coalesce(F.col("p.label"), F.col("m.label")))
                          .alias("label")))
        jumped = _cut(jumped)
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("player"),
                                              F.col("label").alias("component"), "component_size")


# ------------------------------------------------------------- separation

def most_started_player(df: DataFrame) -> str | None:
    """The name found on a side in the most rows, ties by name."""
    names = df.select(F.explode(F.array_distinct(F.concat(
        F.coalesce(_players("team1_startings"), F.array().cast("array<string>")),
        F.coalesce(_players("team2_startings"), F.array().cast("array<string>"))))).alias("player"))
    top = names.groupBy("player").agg(F.count(F.lit(1)).alias("n")) \
               .orderBy(F.desc("n"), "player").limit(1).collect()
    return top[0].player if top else None


def player_separation_degrees(df: DataFrame, source: str | None = None) -> DataFrame:
    """Breadth-first search from ``source`` over the player-line-up graph."""
    spark = df.sparkSession
    source = source if source is not None else most_started_player(df)
    members = _cut(lineups(df).select("lineup", F.explode("players").alias("player")))
    visited = spark.createDataFrame([(source, 0)], "player string, hops long") \
        .join(members.select("player").distinct(), "player", "left_semi")
    frontier = visited
    hops = 0
    while frontier.limit(1).count() > 0:
        hops += 1
        reached = members.join(frontier.select("player"), "player", "left_semi").select("lineup").distinct()
        nxt = (members.join(reached, "lineup", "left_semi").select("player").distinct()
               .join(visited, "player", "left_anti").withColumn("hops", F.lit(hops).cast("long")))
        nxt = _cut(nxt)
        visited = _cut(visited.unionByName(nxt))
        frontier = nxt
    return visited


# ------------------------------------------------------------- pagerank

DAMPING = 0.85
#: Largest relative change of a rank in the last round.
TOLERANCE = 1e-8


def _power_iteration(nodes: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """PageRank of all nodes (competition, team), whose ranks sum to one in each competition."""
    key = ["competition", "team"]
    n = nodes.groupBy("competition").agg(F.count(F.lit(1)).alias("n"))
    out = edges.groupBy("competition", "src").agg(F.sum("w").alias("out"))
    links = cut_lineage(edges.join(out, ["competition", "src"])
                 .select("competition", "src", F.col("dst").alias("team"), (F.col("w") / F.col("out")).alias("share")))
    sinks = cut_lineage(nodes.join(out.select("competition", F.col("src").alias("team")), key, "left_anti"))
    sized = cut_lineage(nodes.join(n, "competition"))
    ranks = cut_lineage(sized.select(*key, "n", (1.0 / F.col("n")).alias("r")))
    while True:
        flow = links.join(ranks.select("competition", F.col("team").alias("src"), "r"), ["competition", "src"]) \
            .select(*key, F.lit(0.0).alias("old"), (F.col("r") * F.col("share")).alias("c"), F.lit(None).cast("long").alias("n"))
        spill = ranks.join(sinks, key, "left_semi").groupBy("competition").agg(F.sum("r").alias("d"))
        spread = sized.join(spill, "competition").select(
            *key, F.lit(0.0).alias("old"), (F.col("d") / F.col("n")).alias("c"), F.lit(None).cast("long").alias("n"))
        base = ranks.select(*key, F.col("r").alias("old"), F.lit(0.0).alias("c"), "n")
        new = (base.unionByName(flow).unionByName(spread).groupBy(*key)
               .agg(F.max("n").alias("n"), F.sum("old").alias("old"), F.sum("c").alias("c"))
               .select(*key, "n", "old", ((1 - DAMPING) / F.col("n") + DAMPING * F.col("c")).alias("r")))
        new = cut_lineage(new)
        change = new.agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("r"))).first()[0] or 0.0
        ranks = new.drop("old")
        if change < tolerance:
            return ranks.select(*key, F.col("r").alias("rank"))


def team_pagerank(df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    m = M.scored_matches(df)
    nodes = (m.select("competition", F.explode(F.array("team1", "team2")).alias("team"))
             .where(F.col("team").isNotNull()).distinct())
    decided = m.where((F.col("goals1") != F.col("goals2")) & F.col("team1").isNotNull() & F.col("team2").isNotNull())
    one = F.col("goals1") > F.col("goals2")
    edges = (decided.select("competition",
                            F.when(one, F.col("team2")).otherwise(F.col("team1")).alias("src"),
                            F.when(one, F.col("team1")).otherwise(F.col("team2")).alias("dst"))
             .groupBy("competition", "src", "dst").agg(F.count(F.lit(1)).alias("w")))
    return _power_iteration(cut_lineage(nodes), cut_lineage(edges), tolerance)


# ------------------------------------------------------- folder entry points

def teammate_components_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return teammate_components(match_stats(spark, data_dir))


def player_separation_degrees_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_separation_degrees(match_stats(spark, data_dir))


def team_pagerank_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_pagerank(match_stats(spark, data_dir))
